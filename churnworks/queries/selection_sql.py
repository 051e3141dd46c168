"""The feature-selection queries in DuckDB SQL."""

from collections.abc import Sequence

from churnworks.queries.common_sql import (
    CUSTOMER_COLUMNS,
    CUSTOMER_NUMERIC_COLUMNS,
    CUSTOMERS,
    DERIVED_FEATURES,
    DERIVED_CUSTOMERS,
    PREPARATION_LEAK_PATTERN,
    TRAINING_LEAK_PATTERN,
    correlation_agg,
    render_per_column,
    round_half_even,
    unpivot,
)
from churnworks.queries.encoding_sql import FULL_MATRIX

_ALL_FEATURES = [
    c for c in CUSTOMER_COLUMNS[1:-1] if c not in ("registrationdate", "lastloginip")
] + DERIVED_FEATURES


def _profile_columns(source: str, columns: Sequence[str]) -> str:
    def build_column_query(name: str) -> str:
        variance = (
            f"var_pop({name})"
            if name in (*CUSTOMER_NUMERIC_COLUMNS, "churn")
            else "NULL::DOUBLE"
        )
        return f"""SELECT '{name}' AS column_name, {columns.index(name) + 1} AS column_no, count(*) AS row_count,
                          count(*) - count({name}) AS missing_count, missing_count / row_count AS missing_share,
                          count(DISTINCT {name}) AS distinct_count, {variance} AS variance FROM profiled"""

    return f"""(
        WITH profiled AS MATERIALIZED {source}
        SELECT *, CASE WHEN distinct_count <= 1 THEN 'constant' WHEN missing_share > 0.5 THEN 'sparse'
                       ELSE 'kept' END AS verdict
        FROM ({render_per_column(columns, build_column_query, " UNION ALL ")}))"""


def _pairwise_correlations(source: str, columns: Sequence[str]) -> str:
    return f"""(
        WITH cells AS MATERIALIZED {unpivot(source, "customerid", columns)}
        SELECT column_a, column_b, a, b, count(x) AS pair_count, {correlation_agg("x", "y")} AS r
        FROM (SELECT l.name AS column_a, r.name AS column_b, l.place AS a, r.place AS b,
                     IF(r.value IS NULL, NULL, l.value) AS x, IF(l.value IS NULL, NULL, r.value) AS y
              FROM cells l JOIN cells r USING (customerid))
        GROUP BY column_a, column_b, a, b)"""


_CUSTOMER_PAIRS = _pairwise_correlations(CUSTOMERS, CUSTOMER_NUMERIC_COLUMNS)

_LABEL_CORRELATIONS = f"""(
    SELECT name AS feature, abs({correlation_agg("value", "IF(value IS NULL, NULL, churn)")}) AS abs_r
    FROM {unpivot(DERIVED_CUSTOMERS, "churn", CUSTOMER_NUMERIC_COLUMNS + DERIVED_FEATURES)} WHERE churn IN (0, 1) GROUP BY name)"""

LEAK_FREE_CUSTOMERS = f"""
    SELECT customerid, COLUMNS(lambda name: NOT regexp_matches(name, {PREPARATION_LEAK_PATTERN})), churn FROM {CUSTOMERS}"""

LEAK_AUDIT = f"""
    SELECT column_name, IF(feature IS NULL, 'categorical', 'numeric') AS kind,
           CASE WHEN regexp_matches(column_name, {PREPARATION_LEAK_PATTERN}) THEN 'preparation'
                WHEN regexp_matches(column_name, {TRAINING_LEAK_PATTERN}) THEN 'training' END AS removed_by, abs_r
    FROM (SELECT unnest({_ALL_FEATURES}) AS column_name) LEFT JOIN {_LABEL_CORRELATIONS} ON feature = column_name"""

LEAK_VERDICTS = f"""
    SELECT stage, count(*)::INT AS feature_count,
           first(feature ORDER BY abs_r DESC, feature) FILTER (WHERE abs_r IS NOT NULL) AS top_feature,
           coalesce(max(abs_r), 0) AS peak, peak > 0.7 AS suspected
    FROM (VALUES ('raw', '^$'), ('preparation', {PREPARATION_LEAK_PATTERN}), ('training', {TRAINING_LEAK_PATTERN})) t(stage, leak)
    JOIN {_LABEL_CORRELATIONS} ON NOT regexp_matches(feature, leak) GROUP BY stage"""

STRONGEST_CORRELATIONS = f"""
    SELECT feature, row_number() OVER (ORDER BY round(abs_r, 12) DESC NULLS LAST, feature)::INT AS rank, abs_r
    FROM {_LABEL_CORRELATIONS} WHERE NOT regexp_matches(feature, {PREPARATION_LEAK_PATTERN}) QUALIFY rank <= 15"""

STRONGEST_ENCODED_CORRELATIONS = f"""
    SELECT *, rank = 1 AND coalesce(abs_r > 0.7, false) AS suspected FROM (
        SELECT feature, row_number() OVER (ORDER BY round(abs_r, 12) DESC NULLS LAST, feature)::INT AS rank, abs_r
        FROM (SELECT feature, abs({correlation_agg("value", "churn")}) AS abs_r
              FROM {FULL_MATRIX} WHERE split = 'train' GROUP BY feature))
    WHERE rank <= 15"""

COLUMN_PROFILE = f"SELECT * EXCLUDE (column_no, verdict) FROM {_profile_columns(CUSTOMERS, CUSTOMER_COLUMNS)}"

LOW_INFORMATION_SCREENING = f"SELECT column_name, verdict, missing_share FROM {_profile_columns(CUSTOMERS, CUSTOMER_COLUMNS[1:-1])}"

CORRELATION_MATRIX = f"SELECT column_a, column_b, pair_count, r FROM {_CUSTOMER_PAIRS}"

CORRELATED_PAIRS = f"""
    SELECT column_a, column_b, {round_half_even("r", 3)} AS r FROM {_CUSTOMER_PAIRS} pairs WHERE a < b AND abs(pairs.r) > 0.8"""

COLLINEARITY_SCREENING = f"""
    SELECT column_b AS column_name, max(abs(r)) FILTER (WHERE a < b) AS max_abs_r,
           coalesce(max_abs_r > 0.85, false) AS dropped,
           first(column_a ORDER BY a) FILTER (WHERE a < b AND abs(r) > 0.85) AS dropped_for
    FROM {_CUSTOMER_PAIRS} GROUP BY column_b"""

FEATURE_SELECTION_REPORT = f"""
    WITH early AS MATERIALIZED (
        SELECT column_name, column_no, IF(regexp_matches(column_name, {PREPARATION_LEAK_PATTERN}), 'leak', verdict) AS fate
        FROM {_profile_columns(DERIVED_CUSTOMERS, _ALL_FEATURES)}),
    collinear AS (
        SELECT column_b FROM {_pairwise_correlations(DERIVED_CUSTOMERS, CUSTOMER_NUMERIC_COLUMNS + DERIVED_FEATURES)}
        JOIN early ON column_name = column_a WHERE a < b AND abs(r) > 0.85 AND fate = 'kept')
    SELECT column_name, column_no,
           CASE WHEN fate <> 'kept' THEN fate WHEN column_name IN (FROM collinear) THEN 'collinear'
                WHEN regexp_matches(column_name, {TRAINING_LEAK_PATTERN}) THEN 'training_leak' ELSE 'kept' END AS fate
    FROM early"""
