"""Train/test splits, cross-validation folds and class weights."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from churnworks.operators import sampling
from churnworks.plans.prepare import summarise_splits
from churnworks.runtime import run_concurrently
from churnworks.schema import KEY, LABEL
from churnworks.sources.splits import Splits
from churnworks.sources.store import Store


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the labelled customers 80/20 into train and test, with exact stratification by class.

    The number of customers without a valid label is written to the ``label_counts`` report.
    """
    customers = Store(spark, folder).read("retail_customers").select(KEY, LABEL)
    write_report = partial(
        Store.scratch(spark, "split-report").write,
        "label_counts",
        sampling.label_report(customers),
    )
    return run_concurrently(
        spark, [partial(sampling.with_split, customers), write_report]
    )[0]


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the training customers to five folds that preserve class proportions."""
    return sampling.with_folds(
        Store(spark, folder).read("cohort_train").select(KEY, LABEL)
    )


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the size and class balance per split and overall."""
    return summarise_splits(Splits.load(Store(spark, folder)))


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each training customer a weight that balances the churned and retained classes."""
    train = Store(spark, folder).read("cohort_train")
    return train.select(
        KEY, LABEL, sampling.class_weight(sampling.class_sizes(train)).alias("weight")
    )
