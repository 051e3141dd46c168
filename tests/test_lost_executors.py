"""Test that job results are unchanged when executors lose all shuffle output and cached blocks between actions."""

import pytest

from churnworks.queries import scoring, transforms
from tests.helpers import assert_same_table


def simulate_executor_data_loss(spark) -> None:
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize("query", [transforms.knn_impute, scoring.recovery_offer_list])
def test_query_recovers_from_lost_shuffle_files_and_cached_blocks(
    spark, small_tables, monkeypatch, query
):
    baseline_df = query(spark, small_tables)
    expected = baseline_df.toArrow()

    def inject_data_loss_after(action):
        def wrapper(*args):
            result = action(*args)
            simulate_executor_data_loss(spark)
            return result

        return wrapper

    for name in ("checkpoint", "collect", "toArrow"):
        monkeypatch.setattr(
            type(baseline_df),
            name,
            inject_data_loss_after(getattr(type(baseline_df), name)),
        )
    assert_same_table(query(spark, small_tables).toArrow(), expected)
