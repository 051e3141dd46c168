"""Model registries for versioned churn classifiers, published by training jobs and loaded by scoring jobs.

In both registry implementations, version 0 is the classifier saved directly in the root folder, if there is one.
"""

from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from churnworks.operators.classifier import ChurnClassifier
from churnworks.operators.encoding import Encoder
from churnworks.operators.forest import NODES_SCHEMA, Forest
from churnworks.operators.layout import LAYOUT_SCHEMA
from churnworks.sources.store import Store

PUBLISHED = "_PUBLISHED"

# Maps each complete version to its effective-from timestamp; None means it is effective at any time.
Schedule = dict[int, datetime | None]


class Versions(Protocol):
    def schedule(self) -> Schedule: ...

    def load(self, version: int) -> ChurnClassifier: ...


def _with_saved_model(store: Store, published: Schedule) -> Schedule:
    schedule = (
        {0: None} if store.has("saved_encoder") or store.has("saved_forest") else {}
    ) | published
    if not schedule:
        raise FileNotFoundError(
            f"A saved or published model was not found in {store.folder}"
        )
    return schedule


@dataclass(frozen=True)
class ModelRegistry:
    """Stores version ``n`` in subfolder ``n``. A version is visible only once its commit marker, written last, exists."""

    store: Store

    def _folders(self) -> dict[int, Store]:
        return {
            int(name): self.store.child(name)
            for name in self.store.children()
            if name.isdecimal()
        }

    def publish(
        self, classifier: ChurnClassifier, effective_from: datetime | None = None
    ) -> int:
        """Save the classifier as the next version. Concurrent publishers are not supported.

        With ``effective_from``, streams use it only for posts that were submitted at or after that time.
        """
        version = max(self._folders(), default=0) + 1
        folder = self.store.child(str(version))
        classifier.save(folder)
        folder.mark(
            "_EFFECTIVE_FROM", effective_from.isoformat() if effective_from else ""
        )
        folder.mark(PUBLISHED)
        return version

    def schedule(self) -> Schedule:
        published = {
            version: folder
            for version, folder in self._folders().items()
            if folder.is_marked(PUBLISHED)
        }
        raw_timestamps = {
            version: folder.note("_EFFECTIVE_FROM")
            for version, folder in published.items()
        }
        effective_times = {
            version: datetime.fromisoformat(ts) if ts else None
            for version, ts in raw_timestamps.items()
        }
        return _with_saved_model(self.store, effective_times)

    def load(self, version: int) -> ChurnClassifier:
        return ChurnClassifier.load(
            self.store.child(str(version)) if version else self.store
        )

    def in_service(self) -> ChurnClassifier:
        """Load the highest complete version."""
        return self.load(max(self.schedule()))


@dataclass(frozen=True)
class ReleaseTables:
    """Registry backed by the ``model_releases``, ``release_encoders`` and ``release_forests`` tables.

    Uploads can be partial, so a release is visible only if it matches its declared feature and tree counts
    and no tree is missing a node.
    """

    store: Store

    def schedule(self) -> Schedule:
        feature_counts_df = (
            self.store.read("release_encoders")
            .groupBy("model_version")
            .agg(count("*").alias("feature_count"))
        )
        node_refs_df = self.store.read("release_forests").selectExpr(
            "model_version",
            "tree_no",
            "posexplode(array(node_no, 0, left_no, right_no)) AS (role, node)",
        )
        refs_by_node = node_refs_df.where("node != -1").groupBy(
            "model_version", "tree_no", "node"
        )
        nodes_df = refs_by_node.agg(expr("bool_or(role = 0) AS uploaded"))
        forest_stats_df = nodes_df.groupBy("model_version").agg(
            expr("count_if(node = 0) AS tree_count"),
            expr("bool_and(uploaded) AS whole"),
        )
        complete_df = (
            self.store.read("model_releases")
            .where("published_at IS NOT NULL")
            .join(feature_counts_df, ["model_version", "feature_count"])
            .join(forest_stats_df.where("whole"), ["model_version", "tree_count"])
        )
        return _with_saved_model(
            self.store,
            dict(complete_df.select("model_version", "published_at").collect()),
        )

    def load(self, version: int) -> ChurnClassifier:
        if not version:
            return ChurnClassifier.load(self.store)

        def read_artifact(table: str, schema: str) -> DataFrame:
            releases_df = self.store.read(table, f"model_version bigint, {schema}")
            return releases_df.where(col("model_version") == version).drop(
                "model_version"
            )

        encoder = Encoder.from_table(
            read_artifact("release_encoders", f"{LAYOUT_SCHEMA}, first_code int")
        )
        return ChurnClassifier(
            encoder, Forest(read_artifact("release_forests", NODES_SCHEMA))
        )
