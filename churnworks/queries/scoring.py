"""Batch scoring queries that use the saved models."""

from pyspark.sql import DataFrame, SparkSession

from churnworks.operators.classifier import ChurnClassifier
from churnworks.operators.features import derive_features, deduplicate_by_key
from churnworks.plans.score import (
    Scorer,
    recovery_offers,
    score,
    score_prepared,
    spending_at_risk,
)
from churnworks.runtime import repartition_if_small
from churnworks.schema import KEY
from churnworks.sources.store import Store


def score_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write each new customer's churn label, probability, segment and recommended action."""
    store = Store(spark, folder)
    return score(
        store.read("new_customers"), Scorer.load(store), Store.scratch(spark, "scores")
    )


def score_prepared_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Write the churn probability and predicted class for each row of a prepared feature table."""
    store = Store(spark, folder)
    output_store = Store.scratch(spark, "scores")
    return score_prepared(
        store.read("cohort_test"), ChurnClassifier.load(store), output_store, [KEY]
    )


def churn_score_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return each input's signed contribution to each new customer's churn probability, ranked in descending order."""
    store = Store(spark, folder)
    return ChurnClassifier.load(store).explain(
        derive_features(
            repartition_if_small(deduplicate_by_key(store.read("new_customers")))
        )
    )


def segment_risk_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate new customer counts and spend by segment and risk band."""
    store = Store(spark, folder)
    scorer = Scorer.load(store)
    return spending_at_risk(scorer.assess(store.read("new_customers")), scorer.centres)


def recovery_offer_list(spark: SparkSession, folder: str) -> DataFrame:
    """Write all new customers who qualify for a recovery offer, ranked within each segment."""
    store = Store(spark, folder)
    offers = recovery_offers(Scorer.load(store).assess(store.read("new_customers")))
    return Store.scratch(spark, "offers").write("recovery_offers", offers)
