"""Batch scoring job and the campaign lists built from its scores."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr

from churnworks.functions import outcomes
from churnworks.functions.values import as_number, quote
from churnworks.operators.classifier import ChurnClassifier
from churnworks.operators.features import derive_features, deduplicate_by_key
from churnworks.operators.imputation import Imputer
from churnworks.operators.numbering import number_rows
from churnworks.operators.registry import ModelRegistry
from churnworks.operators.segments import Centres
from churnworks.runtime import (
    run_concurrently,
    materialize,
    small_table,
    repartition_if_small,
)
from churnworks.schema import KEY, require_column
from churnworks.sources.store import Store


@dataclass(frozen=True)
class Scorer:
    """Saved models used for scoring. Without an imputer, numeric nulls default to 0 and null categories to unknown."""

    classifier: ChurnClassifier
    centres: Centres
    imputer: Imputer | None = None

    @classmethod
    def load(cls, model_store: Store, imputer_store: Store | None = None) -> Self:
        """Load the active classifier and the centroids, which must exist, and optionally an imputer."""
        loaders = [
            ModelRegistry(model_store).in_service,
            partial(Centres.load, model_store),
        ]
        if imputer_store is not None:
            loaders.append(partial(Imputer.load, imputer_store))
        return cls(*run_concurrently(model_store.spark, loaders))

    def assess(self, customers: DataFrame, key: str = KEY) -> DataFrame:
        """Score raw records, returning ``probability``, ``prediction``, ``segment`` and ``spend`` per customer.

        No scaling is applied, because the models are trained on unscaled features. Deduplication runs last,
        after the rows have been projected down to these few columns.
        """
        features = derive_features(repartition_if_small(customers))
        if self.imputer is not None:
            features = self.imputer.transform(materialize(features))
        scored = self.centres.assign(self.classifier.score(features))
        spend_expr = f"{as_number(scored, 'monetarytotal')} AS spend"
        return deduplicate_by_key(
            scored.selectExpr(
                quote(key), "probability", "prediction", "segment", spend_expr
            ),
            key,
        )


def _rounded_probability() -> Column:
    return outcomes.round_half_even(col("probability"), 4).alias("churn_probability")


def score(
    customers: DataFrame, scorer: Scorer, output_store: Store, key: str = KEY
) -> DataFrame:
    """Write and return ``scored_customers``: label, probability, segment and recommendation for each customer."""
    prediction = col("prediction")
    scored = scorer.assess(customers, require_column(customers, key)).select(
        quote(key),
        outcomes.class_name(prediction).alias("churn_prediction"),
        _rounded_probability(),
        col("segment").alias("customer_segment"),
        outcomes.recommendation(prediction).alias("recommendation"),
    )
    return output_store.write("scored_customers", scored)


def score_prepared(
    features: DataFrame,
    classifier: ChurnClassifier,
    output_store: Store,
    keys: Sequence[str],
) -> DataFrame:
    """Write and return ``predictions``: the ``keys``, probability and class of each row of a prepared table."""
    key_columns = [quote(require_column(features, name)) for name in keys]
    return output_store.write(
        "predictions",
        classifier.score(features).select(*key_columns, "probability", "prediction"),
    )


def recovery_offers(scored: DataFrame) -> DataFrame:
    """Return predicted churners with a 1-based ``priority`` per segment, by descending churn probability."""
    rounded_scores = materialize(
        scored.select(KEY, "segment", "prediction", _rounded_probability())
    )
    order = [desc("churn_probability"), KEY]
    ranked = number_rows(
        rounded_scores.where("prediction = 1"), "priority", by=["segment"], order=order
    )
    segment_name = outcomes.segment_name(col("segment")).alias("segment_name")
    return ranked.select(KEY, segment_name, "churn_probability", "priority")


def spending_at_risk(scored: DataFrame, centroids: Centres) -> DataFrame:
    """Aggregate customer count, mean probability and spend by segment and risk band, including empty groups."""
    group_keys = itertools.product(
        centroids.segments, [name for _, name, _ in outcomes.RISK_BANDS]
    )
    placeholders = small_table(
        scored.sparkSession, group_keys, "segment int, risk string"
    )
    with_risk = scored.withColumn("risk", outcomes.risk_band(col("probability")))
    padded = with_risk.unionByName(placeholders, allowMissingColumns=True)
    return padded.groupBy("segment", "risk").agg(
        expr("count(probability) AS customers"),
        expr("avg(probability) AS mean_probability"),
        expr("coalesce(sum(spend), 0D) AS total_spend"),
    )
