"""Upserts into plain Parquet, without rewriting the table for every micro-batch."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct

from churnworks.sources.store import Store

BATCHES_PER_FOLD = 8
COMMIT_MARKER = "_COMMITTED"
PART_NAME_PATTERN = re.compile(r"batches=(\d+)-(\d+)")


def newest_per_key(
    rows: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``version``. With partial aggregation, a hot key shuffles one row per task."""
    value_columns = [name for name in rows.columns if name not in key]
    latest = max_by(struct(*value_columns), struct(*version)).alias("latest")
    return rows.groupBy(*key).agg(latest).select(*key, "latest.*").select(rows.columns)


@dataclass
class KeyedTable:
    """A merge-on-read table for streaming upserts. ``combine`` reduces any subset of its rows to one per key.

    The table is a series of immutable parts, each holding the changes of a range of micro-batches. A part is written
    to a new directory and becomes visible once its commit marker exists. Every ``BATCHES_PER_FOLD`` parts of equal
    span are compacted into one, which keeps the part count low and rewrites older rows less and less often.
    Superseded parts are retained until the next compaction for in-flight readers. A job then deletes only those
    that it wrote itself.
    """

    store: Store
    name: str
    combine: Callable[[DataFrame], DataFrame]
    _written: set[range] = field(default_factory=set)

    @property
    def _folder(self) -> Store:
        return Store(self.store.spark, self.store.table_path(self.name))

    def _part(self, batch_range: range) -> Store:
        return self._folder.child(f"batches={batch_range[0]}-{batch_range[-1]}")

    def _current_parts(self) -> list[range]:
        """Return the batch ranges of committed parts not superseded by compaction, oldest first."""
        matches = filter(
            None, map(PART_NAME_PATTERN.fullmatch, self._folder.children())
        )
        parts = []
        for batch_range in sorted(
            (range(int(m[1]), int(m[2]) + 1) for m in matches),
            key=lambda r: (r.start, -r.stop),
        ):
            if (not parts or batch_range.start >= parts[-1].stop) and self._part(
                batch_range
            ).is_marked(COMMIT_MARKER):
                parts.append(batch_range)
        return parts

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch exactly once. The latest batch may be replayed; an earlier one raises an error."""
        parts = self._current_parts()
        last_batch_id = parts[-1][-1] if parts else -1
        if batch_id < last_batch_id:
            raise FileExistsError(
                f"{self._folder.folder} is at batch {last_batch_id}, but the stream is back at {batch_id}"
            )
        if batch_id == last_batch_id:
            # Force evaluation: Spark rebuilds the stream's state only if the replayed batch is computed.
            changes.write.save(format="noop", mode="overwrite")
            return

        compaction_span = 1
        while (batch_id + 1) % (compaction_span * BATCHES_PER_FOLD) == 0:
            compaction_span *= BATCHES_PER_FOLD
        parts_to_compact = [
            batch_range
            for batch_range in parts
            if batch_range.start > batch_id - compaction_span
        ]
        if parts_to_compact:
            existing_df = changes.sparkSession.read.parquet(
                *[self._part(batch_range).folder for batch_range in parts_to_compact]
            )
            changes = self.combine(changes.unionByName(existing_df))
            for batch_range in self._written.difference(parts):
                self._part(batch_range).discard()
                self._written.remove(batch_range)

        new_range = range(
            parts_to_compact[0].start if parts_to_compact else batch_id, batch_id + 1
        )
        changes.write.parquet(self._part(new_range).folder, mode="overwrite")
        self._part(new_range).mark(COMMIT_MARKER)
        self._written.add(new_range)

    def read(self) -> DataFrame:
        part_paths = [
            self._part(batch_range).folder for batch_range in self._current_parts()
        ]
        if not part_paths:
            raise FileNotFoundError(
                f"Table '{self.name}' not found at {self._folder.folder}"
            )
        return self.combine(self.store.spark.read.parquet(*part_paths))
