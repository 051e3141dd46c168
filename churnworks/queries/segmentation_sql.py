"""DuckDB reference SQL for the segmentation queries that use the saved centroids."""

from churnworks.queries.common_sql import (
    BOTH_SPLITS,
    MODEL_NUMERIC_COLUMNS,
    SEGMENTS,
    render_per_column,
    with_nearest_segment,
)

NEAREST_SEGMENTS = f"""
    SELECT split, customerid, segment, distance, segment_name, description, color
    FROM {with_nearest_segment(BOTH_SPLITS)} JOIN {SEGMENTS} USING (segment)"""

SEGMENT_PROFILES = f"""
    SELECT segment, segment_name, count(customerid) AS customers,
           count(customerid) / sum(count(customerid)) OVER () AS customer_share, avg(churn) AS churn_rate,
           {render_per_column(["frequency", "monetarytotal", "customertenure"], "avg(@) AS mean_@")}
    FROM {SEGMENTS} LEFT JOIN {with_nearest_segment(BOTH_SPLITS)} USING (segment) GROUP BY segment, segment_name"""

SILHOUETTES = f"""
    WITH points AS MATERIALIZED {with_nearest_segment("cohort_train")},
    means AS (
        SELECT x.customerid, x.segment = y.segment AS own,
               avg(sqrt({render_per_column(MODEL_NUMERIC_COLUMNS, "(x.@ - y.@) * (x.@ - y.@)", " + ")})) AS distance
        FROM points x JOIN points y ON x.customerid <> y.customerid GROUP BY x.customerid, x.segment, y.segment),
    scores AS (
        SELECT customerid, min(distance) FILTER (WHERE own) AS a, min(distance) FILTER (WHERE NOT own) AS b
        FROM means GROUP BY customerid)
    SELECT coalesce(segment, -1) AS segment, count(*) AS customers,
           avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS silhouette
    FROM points LEFT JOIN scores USING (customerid) GROUP BY ROLLUP (segment)"""
