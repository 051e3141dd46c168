"""Approximate nearest neighbour search by inner product, using an LSH Forest (Bawa, Condie and Ganesan, 2005).

Each tree hashes a vector to one bit per random hyperplane and is stored as a sorted array, so hashes that share a
prefix are adjacent. A query descends to its longest matching prefix. It then ascends all trees together, shortening
the prefix one bit at a time and scoring each candidate exactly. It stops once any vector closer than its k-th result
would have been found with the target probability (Aumüller et al., 2019), so easy queries stop early and
hard ones score as many candidates as they need.

Vectors are sharded by a hash of their id, so identical vectors cause no skew, and queries are sent to every shard in
blocks. One shard holds too few of a query's neighbours to decide when to stop, so the search runs in two passes:

1. All shards ascend to the same depth, at which the whole table yields a few hundred candidates. Spark merges their
   results, and a query is complete if its k-th result is close enough.
2. The remaining queries ascend further, using that result's score as a lower bound (``floor``). This ends the search
   sooner, and shards return only matches that score at least as high.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    xxhash64,
)

from churnworks.llm.columns import get_shuffle_partitions
from churnworks.operators.matrices import to_matrix
from churnworks.runtime import materialize

# Bits per hash. The remaining high bits of a 64-bit word store the tree index, so one array holds the whole forest.
HASH_BITS = 48

# Approximate minimum number of unrelated vectors the first pass scores per requested result, regardless of table size.
EXPECTED_RANDOM_COLLISIONS = 16

MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class SearchSettings:
    """Search parameters. ``recall`` is the minimum probability of finding each true neighbour; 1 means exact search."""

    recall: float = 0.95
    trees: int = 64
    shard_rows: int = 16_384
    block_rows: int = 16_384
    seed: int = 42

    def first_depth(self, num_vectors: int, k: int) -> int:
        """Return the prefix length at which the first pass ends."""
        return min(
            HASH_BITS,
            int(
                math.log2(
                    max(2, self.trees * num_vectors / (EXPECTED_RANDOM_COLLISIONS * k))
                )
            ),
        )

    def sure_cosine(self, depth: int) -> float:
        """Return the cosine above which a ``depth``-bit prefix matches in some tree with probability >= ``recall``."""
        if not depth:
            return -math.inf
        bit_match_prob = (1 - (1 - self.recall) ** (1 / self.trees)) ** (1 / depth)
        return (
            math.cos(math.pi * (1 - bit_match_prob)) if bit_match_prob < 1 else math.inf
        )


def _expand_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integers in each ``[start, end)`` range."""
    lengths = ends - starts
    return np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum())


class PrefixForest:
    """LSH Forest index for one shard."""

    def __init__(self, vectors: np.ndarray, settings: SearchSettings):
        self.vectors, self.settings = vectors, settings
        shape = (settings.trees, vectors.shape[1] + 1, HASH_BITS)
        self.planes = np.random.default_rng(settings.seed).standard_normal(
            shape, np.float32
        )
        # An extra coordinate maps all vectors onto a sphere, where a larger inner product means a smaller angle.
        norms = np.linalg.norm(vectors, axis=1)
        self.radius = norms.max()
        hashes = self._strings(
            vectors / self.radius, np.sqrt(1 - (norms / self.radius) ** 2)
        ).ravel()
        order = np.argsort(hashes)
        self.strings = hashes[order]
        self.rows = order // settings.trees

    def _strings(self, vectors: np.ndarray, extra_coords: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([vectors, extra_coords]).astype(np.float32)
        hash_bytes = np.zeros((len(vectors), self.settings.trees, 8), np.uint8)
        for tree, planes in enumerate(self.planes):
            hash_bytes[:, tree, : HASH_BITS // 8] = np.packbits(
                augmented @ planes > 0, axis=1
            )
        return hash_bytes.view("<u8")[:, :, 0] | (
            np.arange(self.settings.trees, dtype=np.uint64) << HASH_BITS
        )

    def query_strings(self, queries: np.ndarray) -> np.ndarray:
        """Compute each query's hash for each tree."""
        return self._strings(
            queries / np.linalg.norm(queries, axis=1, keepdims=True),
            np.zeros(len(queries)),
        )

    def longest_matches(self, hashes: np.ndarray) -> np.ndarray:
        """Return the length in bits of each query's longest prefix match in any tree (the descent phase)."""
        positions = np.searchsorted(self.strings, hashes)
        min_xor = np.minimum(
            *(
                self.strings.take(positions - offset, mode="clip") ^ hashes
                for offset in (0, 1)
            )
        )
        _, suffix_bits = np.frexp(min_xor.min(axis=1))
        return HASH_BITS - suffix_bits

    def ascend(
        self,
        query: np.ndarray,
        hashes: np.ndarray,
        depths: range,
        allowed: np.ndarray,
        k: int,
        min_score: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ``allowed`` rows found at or above ``min_score``, with scores. Earlier rows win ties."""
        low = high = np.searchsorted(self.strings, hashes)
        unseen = allowed.copy()
        scale = self.radius * np.linalg.norm(query)
        rows, scores = np.empty(0, int), np.empty(0)
        for depth in depths:
            suffix_mask = np.uint64((1 << (HASH_BITS - depth)) - 1)
            new_low = np.searchsorted(self.strings, hashes & ~suffix_mask)
            new_high = np.searchsorted(self.strings, hashes | suffix_mask, side="right")
            matched = np.zeros_like(unseen)
            matched[
                self.rows[
                    _expand_ranges(
                        np.concatenate([new_low, high]), np.concatenate([low, new_high])
                    )
                ]
            ] = True
            low, high = new_low, new_high

            candidates = np.flatnonzero(matched & unseen)
            unseen[candidates] = False
            rows = np.concatenate([rows, candidates])
            scores = np.concatenate(
                [scores, np.einsum("ij,j->i", self.vectors[candidates], query)]
            )
            if len(rows) >= k:
                min_score = max(min_score, np.partition(scores, -k)[-k])
            rows = rows[scores >= min_score]
            scores = scores[scores >= min_score]
            if min_score / scale > self.settings.sure_cosine(depth):
                break
        top_k = np.lexsort([rows, -scores])[:k]
        return rows[top_k], scores[top_k]


def _prepare_vectors(df: DataFrame, key: str, vector_col: str) -> DataFrame:
    """Return valid ``(id, vector)`` rows, deduplicated by id so that duplicates cannot skew a shard or block."""
    is_finite = forall("vector", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    vectors = df.select(
        col(key).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    vectors = vectors.where(
        col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )
    return materialize(vectors.groupBy("id").agg(F.min("vector").alias("vector")))


def _norm(vector_col: str) -> Column:
    return sqrt(aggregate(vector_col, lit(0.0), lambda acc, x: acc + F.pow(x, 2)))


def _best(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` distinct matches with their ``rank``. Tasks drop the rest before the shuffle."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        matches.select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(col("rank") <= k)
        .distinct()
    )


@dataclass(frozen=True)
class _SearchPass:
    """One search pass, covering prefix lengths from at most ``longest`` bits down to ``shortest`` bits."""

    longest: int
    shortest: int
    k: int
    settings: SearchSettings
    skip_own_id: bool

    def in_tile(self, shard: pa.Table, block: pa.Table) -> pa.Table:
        """Search an ``(id, vector)`` shard for ``(id, vector, floor)`` queries and return ``MATCH_SCHEMA`` rows."""
        if not len(shard) or not len(block):
            return MATCH_SCHEMA.empty_table()
        shard, dim = shard.sort_by("id"), len(shard["vector"][0])
        vectors, queries = (
            to_matrix(table["vector"], dim).astype(float) for table in (shard, block)
        )
        ids = shard["id"].to_numpy()
        query_ids = block["id"].to_numpy()
        min_scores = block["floor"].to_numpy()

        forest = PrefixForest(vectors, self.settings)
        hashes = forest.query_strings(queries)
        starts = np.minimum(forest.longest_matches(hashes), self.longest)
        results = [(ids[:0], ids[:0], min_scores[:0])]
        for i in np.flatnonzero(starts >= self.shortest):
            depths = range(starts[i], self.shortest - 1, -1)
            allowed = (ids != query_ids[i]) | (not self.skip_own_id)
            rows, scores = forest.ascend(
                queries[i], hashes[i], depths, allowed, self.k, min_scores[i]
            )
            results.append((np.full(len(rows), query_ids[i]), ids[rows], scores))
        return pa.table(
            [np.concatenate(column) for column in zip(*results)], MATCH_SCHEMA
        )

    def matches(self, vectors: DataFrame, shards: int, queries: DataFrame) -> DataFrame:
        """Cogroup every query block with every shard by vector dimension, and search each pair."""
        spark = vectors.sparkSession
        min_blocks = spark.sparkContext.defaultParallelism / shards
        blocks = math.ceil(max(queries.count() / self.settings.block_rows, min_blocks))

        def to_tiles(
            df: DataFrame,
            bucket_col: str,
            buckets: int,
            replica_col: str,
            replicas: int,
        ):
            tiled = df.withColumns(
                {
                    bucket_col: pmod(xxhash64("id"), lit(buckets)).cast("int"),
                    "width": size("vector"),
                }
            )
            tiled = tiled.withColumn(
                replica_col, explode(sequence(lit(0), lit(replicas - 1)))
            )
            tile_keys = ["shard", "block", "width"]
            return tiled.repartition(get_shuffle_partitions(spark), *tile_keys).groupBy(
                *tile_keys
            )

        left = to_tiles(vectors, "shard", shards, "block", blocks)
        right = to_tiles(queries, "block", blocks, "shard", shards)
        return left.cogroup(right).applyInArrow(
            lambda shard, block: self.in_tile(shard, block),
            "query_id long, vec_id long, score double",
        )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
    skip_own_id: bool = True,
    key: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k`` vectors by inner product as ``(query_id, rank, vec_id, score)``.

    Scores are exact, in double precision, and ties go to the smaller id. A query with fewer than ``k`` candidates
    returns them all. Rows with a null id are dropped, as are vectors that are null, empty, zero or contain a null or
    non-finite value. Only vectors of the same dimension are compared. Rows are deduplicated by id, keeping the vector
    that sorts first. Other columns are ignored, and the result is empty if either input is empty.
    """
    vectors = _prepare_vectors(vectors, key, vector_col)
    queries = _prepare_vectors(queries, key, vector_col)
    count, radius = vectors.agg(
        F.count("*"), coalesce(F.max(_norm("vector")), lit(1.0))
    ).first()
    shards = max(1, math.ceil(count / settings.shard_rows))
    depth = settings.first_depth(count, k)

    first_pass = _SearchPass(HASH_BITS, depth, k, settings, skip_own_id)
    top_k = materialize(
        _best(
            first_pass.matches(
                vectors, shards, queries.withColumn("floor", lit(-math.inf))
            ),
            k,
        )
    )

    min_scores = top_k.where(col("rank") == k).select(
        col("query_id").alias("id"), col("score").alias("floor")
    )
    queries = queries.join(min_scores, "id", "left").fillna(-math.inf, "floor")
    # No shard's radius exceeds the global radius, so a positive score above this threshold suffices for every shard.
    stop_threshold = max(0.0, settings.sure_cosine(depth)) * radius * _norm("vector")
    pending_queries = materialize(queries.where(col("floor") <= stop_threshold))
    if pending_queries.isEmpty():
        return top_k
    second_pass = _SearchPass(depth - 1, 0, k, settings, skip_own_id)
    return _best(
        second_pass.matches(vectors, shards, pending_queries).unionByName(
            top_k.drop("rank")
        ),
        k,
    )
