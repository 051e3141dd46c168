"""DuckDB SQL for the expected output of the streaming jobs after all available data is processed."""

from churnworks.queries.common_sql import (
    CATEGORICAL_FEATURES,
    DERIVED_FEATURES,
    DERIVED_CUSTOMERS,
    FORM_NUMERIC_COLUMNS,
    NUMERIC_FEATURES,
    MODE_IMPUTED_CATEGORIES,
    NEW_CUSTOMERS,
    REQUESTS,
    SCORED_REQUESTS,
    blank,
    with_derived_features,
    render_per_column,
    impute_with_knn,
    risk_band,
    round_half_even,
    with_churn_probability,
)
from churnworks.queries.ingestion_sql import TYPED_RECORDS

FORM_RESPONSES = f"""
    SELECT request_id, status, (p > 0.5)::INT AS prediction,
           CASE prediction WHEN 1 THEN 'Churned' WHEN 0 THEN 'Retained' END AS label,
           {round_half_even("100 * p", 1)} AS probability, {risk_band("p")} AS risk,
           CASE risk WHEN 'Critical' THEN '#ef4444' WHEN 'High' THEN '#f97316' WHEN 'Medium' THEN '#f59e0b'
                     WHEN 'Low' THEN '#22c55e' END AS risk_color
    FROM {SCORED_REQUESTS}"""

CURRENT_RISKS = f"""
    SELECT customerid, request_id, submitted_at, {round_half_even("100 * p", 1)} AS probability, {risk_band("p")} AS risk
    FROM {SCORED_REQUESTS} WHERE status = 'ok' AND customerid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY submitted_at DESC, request_id DESC) = 1"""

DAILY_RISK_COUNTS = f"""
    SELECT submitted_at::DATE AS request_date, coalesce({risk_band("p")}, 'Rejected') AS risk,
           count(*) AS requests, avg(p) AS mean_probability
    FROM {SCORED_REQUESTS} GROUP BY request_date, risk"""

ENRICHED_SCORES = f"""
    WITH posted AS MATERIALIZED (FROM {REQUESTS} WHERE status = 'ok'),
    merged AS (
        SELECT request_id, stored.* REPLACE (
                   {render_per_column(FORM_NUMERIC_COLUMNS, "coalesce(posted.@, stored.@) AS @")},
                   {render_per_column(["gender", "region"], f"IF({blank('posted.@')}, stored.@, posted.@) AS @")})
        FROM posted JOIN {DERIVED_CUSTOMERS} stored USING (customerid)),
    unknown AS (FROM posted ANTI JOIN retail_customers USING (customerid))
    SELECT request_id, customerid, true AS matched, p AS probability, {risk_band("p")} AS risk
    FROM {with_churn_probability("merged", "request_id", NUMERIC_FEATURES + DERIVED_FEATURES, CATEGORICAL_FEATURES)}
    UNION ALL
    SELECT request_id, customerid, false, p, {risk_band("p")}
    FROM {with_churn_probability("unknown", "request_id", FORM_NUMERIC_COLUMNS, ["gender", "region"])}"""

EXPORT_FEATURES = f"""
    SELECT customerid, {render_per_column(DERIVED_FEATURES, "@")}, churn FROM {with_derived_features(f"({TYPED_RECORDS})", "registrationdate")}"""

IMPUTED_NEW_CUSTOMERS = f"""
    SELECT customerid, {render_per_column(NUMERIC_FEATURES, "@")}, {MODE_IMPUTED_CATEGORIES}
    FROM {impute_with_knn(NEW_CUSTOMERS, render_per_column(["customerid", *CATEGORICAL_FEATURES], "@"))}"""
