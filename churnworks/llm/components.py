"""Connected components of a graph represented as an edge list DataFrame."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from churnworks.sources.store import Store

EDGES_PER_TASK = 1_000_000


def _orient_edges(
    edges: DataFrame, src: Column | str, dst: Column | str, *extra_columns: Column
) -> DataFrame:
    """Direct each edge from its larger id (``node``) to its smaller id (``lower``) and drop self-loops."""
    oriented = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("lower"), *extra_columns
    )
    return oriented.where(col("node") != col("lower"))


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Return ``(node, component)`` for each non-root node, where ``component`` is the smallest reachable node id.

    ``edges`` has two columns of node ids. In each iteration, a node picks its smallest neighbour as its parent,
    reassigns its other edges to that parent and shortcuts to its grandparent (Liu and Tarjan, 2019). The edge count
    never grows, and even long chains converge in a few iterations. Each iteration is materialized in ``store``,
    which also backs the result. Joining materialized tables also lets Spark split partitions skewed by
    high-degree nodes.
    """
    edges = store.write("edges-0", _orient_edges(edges, *edges.columns))
    num_partitions = max(
        store.spark.sparkContext.defaultParallelism, edges.count() // EDGES_PER_TASK
    )
    for iteration in count(1):
        parents = edges.groupBy("node").agg(F.min("lower").alias("parent"))
        parents = store.write(f"parents-{iteration}", parents.coalesce(num_partitions))
        edges_with_parents = edges.join(parents, "node").join(
            parents.toDF("lower", "beyond"), "lower", "left"
        )

        is_parent_edge = col("lower") == col("parent")
        has_changed = (~is_parent_edge | col("beyond").isNotNull()).alias("moved")
        new_src = when(is_parent_edge, col("node")).otherwise(col("parent"))
        updated_edges = _orient_edges(
            edges_with_parents, new_src, coalesce("beyond", "lower"), has_changed
        )
        updated_edges = updated_edges.groupBy("node", "lower").agg(
            bool_or("moved").alias("moved")
        )
        updated_edges = store.write(
            f"edges-{iteration}", updated_edges.coalesce(num_partitions)
        )
        edges = updated_edges.drop("moved")
        if updated_edges.where("moved").isEmpty():
            return edges.toDF("node", "component")
