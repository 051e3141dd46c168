"""DuckDB reference SQL for the encoding queries."""

from churnworks.queries.common_sql import (
    BOTH_SPLITS,
    CATEGORICAL_FEATURES,
    DERIVED_FEATURES,
    DERIVED_NEW_CUSTOMERS,
    FORM_NUMERIC_COLUMNS,
    NUMERIC_FEATURES,
    MODEL_NUMERIC_COLUMNS,
    NEW_CUSTOMERS,
    ORDINAL_FEATURES,
    REQUESTS,
    TRAINING_LEAK_PATTERN,
    NOMINAL_FEATURES,
    render_per_column,
    encode_features,
    unpivot,
)

_VOCABULARY = f"""(
    SELECT *, (row_number() OVER (PARTITION BY name ORDER BY value) - 1)::INT AS code,
           count(*) OVER (PARTITION BY name) AS category_count
    FROM (SELECT DISTINCT place, name, value FROM {unpivot("cohort_train", "customerid", CATEGORICAL_FEATURES, "VARCHAR")}))"""

ONE_HOT_INDICATORS = f"""
    SELECT split, customerid, 'onehot__' || name || '_' || value AS feature, slot
    FROM {unpivot(BOTH_SPLITS, "split, customerid", NOMINAL_FEATURES, "VARCHAR")}
    JOIN (SELECT *, (row_number() OVER (ORDER BY place, value) - 1)::INT AS slot FROM {_VOCABULARY})
    USING (name, value)"""

_ORDINAL_CODE_TEMPLATE = "coalesce((SELECT code FROM vocabulary WHERE name = '@' AND value = customers.@), -1) AS @"

ORDINAL_CODES = f"""
    WITH vocabulary AS {_VOCABULARY} SELECT split, customerid, {render_per_column(ORDINAL_FEATURES, _ORDINAL_CODE_TEMPLATE)} FROM {BOTH_SPLITS} customers"""

ENCODER_LAYOUT = f"""
    WITH vocabulary AS {_VOCABULARY},
    features(feature, kind, source_column, category_count, place) AS (
        SELECT 'onehot__' || name || '_' || value, 'onehot', name, category_count, place
        FROM vocabulary WHERE name IN {NOMINAL_FEATURES}
        UNION SELECT 'ordinal__' || name, 'ordinal', name, category_count, place
        FROM vocabulary WHERE name IN {ORDINAL_FEATURES}
        UNION SELECT 'remainder__' || name, 'remainder', name, NULL, place
        FROM {unpivot("cohort_train", "customerid", MODEL_NUMERIC_COLUMNS)})
    SELECT feature, kind, source_column, category_count, leaked,
           IF(leaked, NULL, row_number() OVER (PARTITION BY leaked ORDER BY kind, place, feature) - 1)::INT AS slot
    FROM (SELECT *, regexp_matches(lower(feature), {TRAINING_LEAK_PATTERN}) AS leaked FROM features)"""

FULL_MATRIX = f"""(
    WITH layout AS ({ENCODER_LAYOUT})
    SELECT split, customerid, churn, feature, slot,
           IF(kind = 'onehot', (feature = 'onehot__' || name || '_' || value)::INT, coalesce(code, -1))::DOUBLE AS value
    FROM {unpivot(BOTH_SPLITS, "split, customerid, churn", CATEGORICAL_FEATURES, "VARCHAR")}
    LEFT JOIN {_VOCABULARY} USING (name, value) JOIN layout ON source_column = name AND NOT leaked
    UNION ALL
    SELECT split, customerid, churn, feature, slot, value
    FROM {unpivot(BOTH_SPLITS, "split, customerid, churn", MODEL_NUMERIC_COLUMNS)} JOIN layout ON source_column = name)"""

NONZERO_CELLS = f"SELECT * EXCLUDE (churn) FROM {FULL_MATRIX} WHERE value <> 0"

DUMMY_INDICATORS = f"""
    SELECT customerid, name || '_' || value AS feature, (dense_rank() OVER (ORDER BY place, value) - 1)::INT AS slot
    FROM {unpivot(NEW_CUSTOMERS, "customerid", CATEGORICAL_FEATURES, "VARCHAR")} WHERE value IS NOT NULL"""

ALIGNED_FEATURES = f"""
    SELECT id AS customerid, feature, slot, value
    FROM {encode_features(NEW_CUSTOMERS, "customerid", NUMERIC_FEATURES, CATEGORICAL_FEATURES)}"""

FORM_FEATURES = f"""
    WITH valid AS (FROM {REQUESTS} WHERE status = 'ok')
    SELECT id AS request_id, feature, slot, value
    FROM {encode_features("valid", "request_id", FORM_NUMERIC_COLUMNS, ["gender", "region"])} WHERE value <> 0"""

INPUT_DEFAULTS = f"""
    WITH cells AS {unpivot(DERIVED_NEW_CUSTOMERS, "customerid", NUMERIC_FEATURES + CATEGORICAL_FEATURES + DERIVED_FEATURES, "VARCHAR")},
    sources AS (SELECT source_column, bool_or(kind <> 'remainder') AS categorical,
                       flatten(list(categories)) AS known FROM saved_encoder GROUP BY source_column),
    counts AS (SELECT source_column, name, value, count(*) AS n,
                      categorical AND NOT list_contains(known, value) AS unseen
               FROM sources LEFT JOIN cells ON name = source_column GROUP BY ALL),
    total AS (SELECT count(DISTINCT customerid) AS customers FROM new_customers)
    SELECT source_column, count(name) = 0 AS absent, customers,
           (customers - coalesce(sum(n) FILTER (WHERE value IS NOT NULL), 0))::BIGINT AS missing_count,
           coalesce(sum(n) FILTER (WHERE unseen), 0)::BIGINT AS unseen_count,
           first(value ORDER BY n DESC, value) FILTER (WHERE unseen) AS top_unseen
    FROM counts, total GROUP BY source_column, customers"""
