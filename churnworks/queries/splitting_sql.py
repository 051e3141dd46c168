"""The split summary and class weight queries in DuckDB SQL."""

from churnworks.queries.common_sql import BOTH_SPLITS

SPLIT_SIZES = f"""
    SELECT side AS split, count(churn) AS row_count,
           (SELECT count(*) - 2 FROM (DESCRIBE cohort_train))::INT AS feature_count,
           count(*) FILTER (WHERE churn = 0) AS retained, count(*) FILTER (WHERE churn = 1) AS churned,
           avg(churn) AS churn_share
    FROM (VALUES ('train'), ('test'), ('all')) sides(side)
    LEFT JOIN {BOTH_SPLITS} customers ON side IN (customers.split, 'all') GROUP BY side"""

CLASS_WEIGHTS = """
    SELECT customerid, churn,
           count(*) OVER () / (count(DISTINCT churn) OVER () * count(*) OVER (PARTITION BY churn)) AS weight
    FROM cohort_train"""
