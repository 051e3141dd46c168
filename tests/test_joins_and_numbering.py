from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from churnworks.operators import joins
from churnworks.operators.joins import Lookup
from churnworks.operators.numbering import number_rows
from churnworks.runtime import get_checkpoint_dir
from tests.helpers import physical_plan, rows_of, session_setting


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have join key 0 and another third have a null key."""
    return spark.range(3000, numPartitions=8).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def names(spark):
    return spark.range(2000).selectExpr(
        "id AS key", "'name ' || id AS name", "array(map(1, id)) AS nested"
    )


def max_partition_size(df) -> int:
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


def test_small_lookup_table_is_broadcast(skewed, names):
    assert "Exchange hashpartitioning" not in physical_plan(
        Lookup(names, ["key"]).attach(skewed)
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_lookup_join_avoids_partition_skew_from_hot_keys(
    spark, skewed, names, how, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        joined_df = Lookup(names, ["key"]).attach(skewed, how)
        assert max_partition_size(joined_df) < 700
        assert rows_of(joined_df.select("id", "name")) == rows_of(
            skewed.join(names, "key", how).select("id", "name")
        )


def test_number_rows_matches_window_row_number_without_partition_skew(spark):
    df = spark.range(4000).selectExpr(
        "id", "nullif(id % 10 = 0, true) AS grp", "greatest(id % 7, 4) AS score"
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        numbered_df = number_rows(df, "n", by=["grp"], order=[desc("score"), "id"])
    expected_df = df.selectExpr(
        "id", "row_number() OVER (PARTITION BY grp ORDER BY score DESC, id)"
    )
    assert rows_of(numbered_df.select("id", "n")) == rows_of(expected_df)
    assert max_partition_size(numbered_df) < 1000


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
