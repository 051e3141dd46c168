"""DuckDB reference SQL for the batch scoring queries."""

from churnworks.queries.common_sql import (
    CATEGORICAL_FEATURES,
    DERIVED_FEATURES,
    DERIVED_NEW_CUSTOMERS,
    NUMERIC_FEATURES,
    RISK_BANDS,
    SCORED_HOLDOUT,
    SEGMENTS,
    risk_band,
    round_half_even,
    encode_features,
    with_churn_probability,
    with_nearest_segment,
)

_SCORED_CUSTOMERS = with_nearest_segment(
    with_churn_probability(
        DERIVED_NEW_CUSTOMERS,
        "customerid",
        NUMERIC_FEATURES + DERIVED_FEATURES,
        CATEGORICAL_FEATURES,
    )
)

CUSTOMER_SCORES = f"""
    SELECT customerid, IF(p > 0.5, 'Churned', 'Retained') AS churn_prediction,
           {round_half_even("p", 4)} AS churn_probability, segment AS customer_segment,
           IF(p > 0.5, 'Send recovery offer immediately', 'Launch retention campaign') AS recommendation
    FROM {_SCORED_CUSTOMERS}"""

HOLDOUT_PREDICTIONS = f"SELECT customerid, p AS probability, (p > 0.5)::INT AS prediction FROM {SCORED_HOLDOUT}"

SCORE_CONTRIBUTIONS = f"""
    WITH RECURSIVE
    cells AS MATERIALIZED {encode_features(DERIVED_NEW_CUSTOMERS, "customerid", NUMERIC_FEATURES + DERIVED_FEATURES, CATEGORICAL_FEATURES)},
    nodes AS MATERIALIZED (FROM saved_forest LEFT JOIN saved_encoder USING (feature)),
    roots AS (SELECT count(*) AS trees, avg(churn_share) AS baseline FROM nodes WHERE node_no = 0),
    walk(id, tree_no, node_no, tested, share_before) AS (
        SELECT id, tree_no, 0, NULL::VARCHAR, churn_share FROM (SELECT DISTINCT id FROM cells), nodes WHERE node_no = 0
        UNION ALL
        SELECT id, tree_no, IF(value <= threshold, left_no, right_no), source_column, churn_share
        FROM walk LEFT JOIN nodes USING (tree_no, node_no) LEFT JOIN cells USING (id, slot) WHERE left_no >= 0),
    steps AS MATERIALIZED (FROM walk JOIN saved_forest USING (tree_no, node_no)),
    scores AS (SELECT id, avg(churn_share) AS probability FROM steps WHERE left_no < 0 GROUP BY id),
    credits AS (SELECT id, tested AS source_column, sum(churn_share - share_before) AS credit FROM steps GROUP BY ALL)
    SELECT id AS customerid, source_column, coalesce(credit, 0) / trees AS contribution,
           row_number() OVER (PARTITION BY id ORDER BY contribution DESC, source_column)::INT AS rank,
           baseline, probability
    FROM scores CROSS JOIN roots CROSS JOIN (SELECT DISTINCT source_column FROM saved_encoder)
    LEFT JOIN credits USING (id, source_column)"""

SPENDING_AT_RISK = f"""
    SELECT segments.segment, risk, count(p) AS customers, avg(p) AS mean_probability,
           coalesce(sum(monetarytotal), 0) AS total_spend
    FROM {SEGMENTS} CROSS JOIN {RISK_BANDS}
    LEFT JOIN {_SCORED_CUSTOMERS} assessed ON assessed.segment = segments.segment AND risk = {risk_band("p")}
    GROUP BY segments.segment, risk"""

RECOVERY_OFFERS = f"""
    SELECT customerid, segment_name, {round_half_even("p", 4)} AS churn_probability,
           row_number() OVER (PARTITION BY segment ORDER BY churn_probability DESC, customerid) AS priority
    FROM {_SCORED_CUSTOMERS} JOIN {SEGMENTS} USING (segment) WHERE p > 0.5"""
