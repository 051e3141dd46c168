"""DuckDB reference SQL for the evaluation queries."""

from churnworks.queries.common_sql import (
    CATEGORICAL_FEATURES,
    MODEL_NUMERIC_COLUMNS,
    RISK_BANDS,
    SCORED_HOLDOUT,
    SCORED_REQUESTS,
    render_per_column,
    risk_band,
    with_churn_probability,
)

_PREDICTIONS = f"(SELECT *, (p > 0.5)::INT AS prediction FROM {SCORED_HOLDOUT})"
_METRICS = ['"precision"', "recall", "f1"]


def _class_metrics_sql(label: str) -> str:
    return f"""
        coalesce(avg((churn = prediction)::INT) FILTER (WHERE prediction = {label}), 0) AS "precision",
        coalesce(avg((churn = prediction)::INT) FILTER (WHERE churn = {label}), 0) AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1"""


CONFUSION_MATRIX = f"""
    WITH classes(number, name) AS (VALUES (0, 'Retained'), (1, 'Churned'))
    SELECT a.name AS actual, b.name AS predicted, count(customerid) AS customers
    FROM classes a CROSS JOIN classes b LEFT JOIN {_PREDICTIONS} ON churn = a.number AND prediction = b.number
    GROUP BY a.name, b.name"""

CLASS_METRICS = f"""
    WITH classes AS MATERIALIZED (
        SELECT number::VARCHAR AS label, {_class_metrics_sql("number")}, count(*) FILTER (WHERE churn = number) AS support
        FROM range(2) classes(number), {_PREDICTIONS} GROUP BY number)
    SELECT * FROM classes
    UNION ALL SELECT 'macro avg', {render_per_column(_METRICS, "avg(@)")}, sum(support)::BIGINT FROM classes
    UNION ALL SELECT 'weighted avg', {render_per_column(_METRICS, "sum(@ * support) / sum(support)")}, sum(support)::BIGINT
    FROM classes"""

SUMMARY_METRICS = f"""
    SELECT customers, accuracy, f1 FROM (
        SELECT count(*) AS customers, avg((churn = prediction)::INT) AS accuracy, {_class_metrics_sql("1")}
        FROM {_PREDICTIONS})"""

REGION_METRICS = f"""
    SELECT region, count(*) AS customers, sum(churn)::BIGINT AS churned,
           avg((churn = prediction)::INT) AS accuracy, {_class_metrics_sql("1")}
    FROM {_PREDICTIONS} GROUP BY region"""

BAND_CALIBRATION = f"""
    SELECT risk, count(p) AS customers, count(*) FILTER (WHERE churn = 1) AS churned, avg(churn) AS churn_rate,
           avg(p) AS mean_probability
    FROM {RISK_BANDS} LEFT JOIN {SCORED_HOLDOUT} ON risk = {risk_band("p")} GROUP BY risk"""

THRESHOLD_METRICS = f"""
    SELECT threshold, sum(prediction)::BIGINT AS offers, avg((churn = prediction)::INT) AS accuracy, {_class_metrics_sql("1")}
    FROM (SELECT churn, step / 20 AS threshold, (p > threshold)::INT AS prediction
          FROM {SCORED_HOLDOUT}, range(1, 20) steps(step))
    GROUP BY threshold"""

_ABLATION_INPUTS = """(
    SELECT row_number() OVER () AS trial, *
    FROM cohort_test, (SELECT DISTINCT source_column AS left_out FROM saved_encoder))"""

ABLATION_METRICS = f"""
    SELECT left_out AS source_column, count(*) AS customers, sum(churn)::BIGINT AS churned,
           avg((churn = prediction)::INT) AS accuracy, {_class_metrics_sql("1")}
    FROM (SELECT *, (p > 0.5)::INT AS prediction
          FROM {with_churn_probability(_ABLATION_INPUTS, "trial", MODEL_NUMERIC_COLUMNS, CATEGORICAL_FEATURES, absent="left_out")})
    GROUP BY left_out"""

FORM_OUTCOMES = f"""
    SELECT risk, count(p) AS requests, count(DISTINCT customerid) AS customers,
           count(DISTINCT customerid) FILTER (WHERE churn = 1) AS churned, churned / nullif(customers, 0) AS churn_rate
    FROM {RISK_BANDS} LEFT JOIN (
        SELECT p, customerid, churn FROM {SCORED_REQUESTS} JOIN retail_customers USING (customerid)
        WHERE churn IN (0, 1)) ON risk = {risk_band("p")}
    GROUP BY risk"""
