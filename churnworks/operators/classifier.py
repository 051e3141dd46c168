"""The churn classifier: a feature encoder and a forest trained on the encoded features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from churnworks.functions.outcomes import predicted_class
from churnworks.functions.values import text_literal
from churnworks.operators.encoding import Encoder
from churnworks.operators.forest import Forest, ForestSettings
from churnworks.operators.leaks import TRAINING_LEAKS
from churnworks.operators.tree_growth import ResourceConfig, TrainingTable
from churnworks.runtime import run_concurrently
from churnworks.schema import KEY, find_column
from churnworks.sources.store import Store


def get_non_leaking_columns(columns: Sequence[str]) -> list[str]:
    """Return the columns that do not leak the label and can be used for scoring."""
    return [name for name in columns if not TRAINING_LEAKS.matches(name)]


@dataclass(frozen=True)
class ChurnClassifier:
    encoder: Encoder
    forest: Forest

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        settings: ForestSettings = ForestSettings(),
        key: str = KEY,
        encoder: Encoder | None = None,
        resources: ResourceConfig = ResourceConfig(),
    ) -> Self:
        """Train on all non-leaking columns of ``train``, or on the features of ``encoder`` if given."""
        encoder = encoder or Encoder.fit(train, key)
        return cls(
            encoder,
            TrainingTable.of(train, encoder, settings.min_leaf, key).grow(
                settings, resources
            ),
        )

    def save(self, store: Store) -> None:
        run_concurrently(
            store.spark,
            [partial(self.encoder.save, store), partial(self.forest.save, store)],
        )

    @classmethod
    def load(cls, store: Store) -> Self:
        return cls(Encoder.load(store), Forest.load(store))

    @cached_property
    def _scoring_encoder(self) -> Encoder:
        return self.encoder.narrowed_to(self.forest.nodes)

    def score(
        self,
        df: DataFrame,
        input_cols: Sequence[str] | None = None,
        conditions: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add ``probability`` and ``prediction`` columns.

        The model reads only ``input_cols`` (all columns by default) and always excludes columns that leak the
        label. ``conditions`` maps column names to SQL predicates; see ``Encoder.with_cells``.
        """
        encoded = self._scoring_encoder.with_cells(
            df, get_non_leaking_columns(input_cols or df.columns), conditions
        )
        scored = self.forest.with_probability(encoded, self._scoring_encoder)
        return scored.withColumn("prediction", predicted_class(col("probability")))

    def score_without_each_input(self, df: DataFrame) -> DataFrame:
        """Run a feature ablation: score every row once per ``source_column``, treating that column as absent."""
        sources = list(self.encoder.source_columns())
        conditions = {
            find_column(df, name): f"source_column != {text_literal(name)}"
            for name in sources
        }
        return self.score(
            df.withColumn("source_column", explode(lit(sources))),
            df.columns,
            conditions,
        )

    def explain(self, df: DataFrame, key: str = KEY) -> DataFrame:
        """Return the score ``contribution`` and its ``rank`` for each input row and ``source_column``.

        The ``baseline`` and a row's contributions sum to its ``probability``.
        """
        sources = sorted(self.encoder.source_columns())
        encoded = self._scoring_encoder.with_cells(
            df, get_non_leaking_columns(df.columns)
        )
        explained = self.forest.with_contributions(
            encoded, self._scoring_encoder, sources
        )
        sorted_contributions = sort_array(
            transform(
                "contributions",
                lambda value, i: struct(-value, i.alias("place"), value.alias("value")),
            )
        )
        exploded_contributions = posexplode(sorted_contributions).alias(
            "before", "reason"
        )
        ranked = explained.select(
            key, "baseline", "probability", exploded_contributions
        )
        return ranked.select(
            key,
            lit(sources)[col("reason.place")].alias("source_column"),
            col("reason.value").alias("contribution"),
            (col("before") + 1).alias("rank"),
            "baseline",
            "probability",
        )

    def importances(self) -> DataFrame:
        return self.forest.importances(self.encoder.names)
