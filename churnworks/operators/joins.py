"""Skew-tolerant joins between a large table and a lookup table with one row per join key."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    struct,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from churnworks.functions.values import quote
from churnworks.runtime import materialize

BROADCAST_BYTES = 48 * 2**20

# A join key with more rows than this is a hot key: too large for a single task.
HOT_KEY_ROWS = 500_000

# Caps the broadcast size for hot keys. The most frequent are chosen, so any other key has under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000

# Hot keys cannot be detected up front in a stream, so every key is salted across this many buckets.
STREAM_SALTS = 16


def _estimate_bytes(expr: str, kind: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in a row, erring on the high side."""
    if isinstance(kind, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({expr}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "16L",
                *[_estimate_bytes(f"{expr}.{quote(f.name)}", f.dataType) for f in kind],
            ]
        )
    if isinstance(kind, MapType):
        key_bytes = _estimate_bytes(f"map_keys({expr})", ArrayType(kind.keyType))
        return f"{key_bytes} + {_estimate_bytes(f'map_values({expr})', ArrayType(kind.valueType))}"
    if isinstance(kind, ArrayType):
        element_bytes = _estimate_bytes("element", kind.elementType)
        return f"24L + coalesce(aggregate({expr}, 0L, (total, element) -> total + {element_bytes}), 0L)"
    return "8L"


@dataclass(frozen=True)
class Lookup:
    """A lookup table and its join keys. The table size is estimated once and reused across joins."""

    table: DataFrame
    on: Sequence[str]

    @cached_property
    def fits_broadcast(self) -> bool:
        row_bytes = " + ".join(
            _estimate_bytes(quote(f.name), f.dataType) for f in self.table.schema
        )
        return (
            self.table.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
            <= BROADCAST_BYTES
        )

    def narrowed_to(self, rows: DataFrame) -> "Lookup":
        """Filter a large lookup table to the keys in ``rows`` without shuffling it, if the keys can be broadcast."""
        keys = Lookup(materialize(rows.select(*self.on).distinct()), self.on)
        return (
            Lookup(materialize(keys.attach(self.table, "inner")), self.on)
            if keys.fits_broadcast
            else self
        )

    def attach(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Left or inner join ``rows`` to the table. A small table is broadcast; otherwise a stream is salted."""
        join_keys = list(self.on)
        if self.fits_broadcast:
            return rows.join(broadcast(self.table), join_keys, how)
        if rows.isStreaming:
            salted_df = rows.withColumn(
                "_salt", pmod(F.hash(to_json(struct("*"))), lit(STREAM_SALTS))
            )
            replicated_df = self.table.withColumn(
                "_salt", explode(lit(list(range(STREAM_SALTS))))
            )
            return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop(
                "_salt"
            )
        return self.attach_shuffled(rows, how)

    def attach_shuffled(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join ``rows`` to a large lookup table, shuffling only the rows whose keys are not skewed.

        Rows with hot keys, which may include null, are broadcast joined to their few matching lookup rows.
        """
        join_keys = list(self.on)
        key_counts = rows.groupBy(struct(*join_keys).alias("_hot_key")).count()
        top_keys = (
            key_counts.where(col("count") > HOT_KEY_ROWS)
            .orderBy(desc("count"))
            .limit(MAX_HOT_KEYS)
        )
        hot_keys = materialize(top_keys.select("_hot_key"))
        if hot_keys.isEmpty():
            return rows.join(self.table, join_keys, how)

        def filter_keys(df: DataFrame, hot: bool) -> DataFrame:
            is_hot = struct(*join_keys) == col("_hot_key")
            return df.join(
                broadcast(hot_keys), is_hot, "left_semi" if hot else "left_anti"
            )

        hot_rows = filter_keys(rows, hot=True).join(
            broadcast(filter_keys(self.table, hot=True)), join_keys, how
        )
        return (
            filter_keys(rows, hot=False)
            .join(self.table, join_keys, how)
            .unionByName(hot_rows)
        )
