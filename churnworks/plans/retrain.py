"""Retraining job: publish a new classifier only if it outperforms the current model on the holdout split."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from churnworks.functions.outcomes import predicted_class
from churnworks.functions.values import quote
from churnworks.operators.classifier import ChurnClassifier
from churnworks.operators.forest import ForestSettings
from churnworks.operators.metrics import summary_metrics, confusion_counts
from churnworks.operators.registry import ModelRegistry
from churnworks.runtime import run_concurrently, cache_statistics, small_table
from churnworks.schema import LABEL
from churnworks.sources.splits import Splits
from churnworks.sources.store import Store

DECISION_SCHEMA = (
    "current_f1 double, candidate_f1 double, published boolean, model_version bigint"
)


def retrain(
    splits: Splits,
    registry: ModelRegistry,
    report_store: Store,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train a candidate model and publish it if its class-1 F1 is strictly higher than the current model's.

    Writes ``holdout_predictions`` and ``holdout_scores`` for both models, plus the ``decision`` table. Returns the
    predictions with the decision columns appended. The registry is not modified until the candidate is published.
    """
    models = {
        "current": registry.in_service(),
        "candidate": ChurnClassifier.fit(splits.train, settings, splits.key),
    }
    scored = splits.test
    for name, model in models.items():
        scored = model.score(scored, splits.test.columns).withColumnRenamed(
            "probability", f"{name}_probability"
        )
    columns = [
        *map(quote, splits.identifiers),
        LABEL,
        *[f"{name}_probability" for name in models],
    ]
    predictions = report_store.write("holdout_predictions", scored.select(columns))

    def evaluate_model(name: str) -> DataFrame:
        predicted = predictions.withColumn(
            "prediction", predicted_class(col(f"{name}_probability"))
        )
        return cache_statistics(
            summary_metrics(confusion_counts(predicted)).select(
                lit(name).alias("model"), "*"
            )
        )

    current_metrics, candidate_metrics = run_concurrently(
        report_store.spark, [partial(evaluate_model, name) for name in models]
    )
    report_store.write("holdout_scores", current_metrics.union(candidate_metrics))
    decision = {
        "current_f1": current_metrics.first().f1,
        "candidate_f1": candidate_metrics.first().f1,
    }
    decision["published"] = decision["candidate_f1"] > decision["current_f1"]
    version = registry.publish(models["candidate"]) if decision["published"] else None
    report_store.write(
        "decision",
        small_table(
            report_store.spark, [(*decision.values(), version)], DECISION_SCHEMA
        ),
    )
    return predictions.withColumns(
        {name: lit(value) for name, value in decision.items()}
    )
