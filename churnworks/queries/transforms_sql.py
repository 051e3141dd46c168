"""The imputation and scaling queries in DuckDB SQL."""

from churnworks.queries.common_sql import (
    BOTH_SPLITS,
    COHORT_NUMERIC_COLUMNS,
    CUSTOMERS,
    MODE_IMPUTED_CATEGORIES,
    NEW_CUSTOMERS,
    render_per_column,
    impute_with_knn,
    unpivot,
)

_TRAIN_AND_NEW_CUSTOMERS = f"""(
    SELECT 'train' AS source, * FROM {CUSTOMERS} UNION ALL BY NAME SELECT 'new' AS source, * FROM {NEW_CUSTOMERS})"""

KNN_IMPUTED_CUSTOMERS = (
    f"SELECT * FROM {impute_with_knn(_TRAIN_AND_NEW_CUSTOMERS, 'source, customerid')}"
)

MODE_IMPUTED_CUSTOMERS = f"SELECT source, customerid, {MODE_IMPUTED_CATEGORIES} FROM {_TRAIN_AND_NEW_CUSTOMERS}"

_STANDARDIZE_TEMPLATE = """(@ - (SELECT avg(@) FROM cohort_train))
             / (SELECT IF(min(@) = max(@), 1, stddev_pop(@)) FROM cohort_train) AS @"""

STANDARDIZED_SPLITS = f"SELECT split, customerid, {render_per_column(COHORT_NUMERIC_COLUMNS, _STANDARDIZE_TEMPLATE)} FROM {BOTH_SPLITS}"

INPUT_DRIFT = f"""
    SELECT name AS feature, train_mean, train_deviation, count(value) AS present_count,
           avg((value - train_mean) / divisor) AS scaled_mean,
           stddev_pop((value - train_mean) / divisor) AS scaled_deviation
    FROM (SELECT name, avg(value) AS train_mean, stddev_pop(value) AS train_deviation,
                 IF(min(value) = max(value), 1, train_deviation) AS divisor
          FROM {unpivot("cohort_train", "customerid", COHORT_NUMERIC_COLUMNS[:8])} GROUP BY name)
    JOIN {unpivot(NEW_CUSTOMERS, "customerid", COHORT_NUMERIC_COLUMNS[:8])} USING (name)
    GROUP BY name, train_mean, train_deviation"""
