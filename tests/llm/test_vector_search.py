import numpy as np
import pytest

from churnworks.llm import queries, vector_search
from churnworks.llm.vector_search import (
    HASH_BITS,
    PrefixForest,
    SearchSettings,
    nearest_neighbours,
)
from churnworks.runtime import small_table
from tests.helpers import physical_plan, run_sql
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple]:
    rows = []
    for query_idx in np.flatnonzero(ids % 20 == 0):
        scores = (vectors * vectors[query_idx]).sum(axis=1)
        nearest = [idx for idx in np.lexsort([ids, -scores]) if idx != query_idx][:k]
        rows += [
            (ids[query_idx], rank, ids[idx], scores[idx])
            for rank, idx in enumerate(nearest, 1)
        ]
    return sorted(rows)


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def search(spark, vectors: np.ndarray, k: int, settings: SearchSettings) -> list[tuple]:
    df = small_table(spark, enumerate(vectors.tolist()), SCHEMA).repartition(3)
    return sorted(
        nearest_neighbours(df, df.where("vec_id % 20 = 0"), k, settings).collect()
    )


def test_full_recall_search_is_exact_with_many_duplicate_vectors(spark):
    vectors = np.random.default_rng(0).integers(1, 5, (600, 6)) * np.array(
        [1.0, -1] * 3
    )
    vectors[::3] = vectors[0] * 2
    actual = search(
        spark, vectors, 7, SearchSettings(recall=1, shard_rows=150, block_rows=8)
    )
    assert actual == brute_force_knn(np.arange(600), vectors, 7)


def test_recall_holds_for_inner_products_of_unequal_norms_across_shards(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3_000, 32)) * rng.lognormal(0, 1, (3_000, 1))
    actual = search(spark, vectors, 20, SearchSettings(shard_rows=1_000))
    assert recall(actual, brute_force_knn(np.arange(3_000), vectors, 20)) >= 0.95


def test_query_with_close_neighbours_scores_few_candidates(monkeypatch):
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(200, 32)), 20, axis=0) + 0.1 * rng.normal(
        size=(4_000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = PrefixForest(vectors, SearchSettings())
    candidate_counts = []
    monkeypatch.setattr(
        np,
        "einsum",
        lambda _, candidates, query: candidate_counts.append(len(candidates))
        or candidates @ query,
    )
    query_hashes = forest.query_strings(vectors[:1])
    depths = range(forest.longest_matches(query_hashes)[0], -1, -1)
    rows, _ = forest.ascend(
        vectors[0], query_hashes[0], depths, np.ones(4_000, bool), 10, -np.inf
    )
    assert (
        set(rows) == set(np.argsort(-(vectors @ vectors[0]))[:10])
        and sum(candidate_counts) < 40
    )


def test_finds_longest_prefix_match_across_trees():
    vectors, query_vectors = np.split(
        np.random.default_rng(3).normal(size=(60, 4)), [40]
    )
    forest = PrefixForest(vectors, SearchSettings(trees=3))
    query_hashes = forest.query_strings(query_vectors)
    tree_hashes = forest.strings.reshape(3, 40)
    expected = [
        HASH_BITS
        - min(int(bits).bit_length() for bits in (tree_hashes ^ hashes[:, None]).flat)
        for hashes in query_hashes
    ]
    assert forest.longest_matches(query_hashes).tolist() == expected


def test_neighbours_spread_across_shards_need_no_second_pass(spark, monkeypatch):
    rng = np.random.default_rng(4)
    clustered = np.repeat(rng.normal(size=(200, 32)), 20, axis=0) + 0.1 * rng.normal(
        size=(4_000, 32)
    )
    vectors = np.vstack([clustered, rng.normal(size=(100, 32))])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    top_k_inputs = []
    original_top_k = vector_search._best
    monkeypatch.setattr(
        vector_search,
        "_best",
        lambda matches, k: top_k_inputs.append(matches) or original_top_k(matches, k),
    )

    actual = search(spark, vectors, 10, SearchSettings(shard_rows=100))
    assert recall(actual, brute_force_knn(np.arange(4_100), vectors, 10)) >= 0.95
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in range(0, 4_100, 20) for rank in range(1, 11)
    ]
    first_pass, both_passes = (set(matches.collect()) for matches in top_k_inputs)
    assert {row.query_id for row in both_passes - first_pass} <= set(
        range(4_000, 4_100)
    ) and len(both_passes - first_pass) < 5 * 41


def test_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-2.0, 1.0]),
        (2, [3.0, 5.0]),
        (2, [3.0, 5.0]),
        (3, [1.0, 1, 1]),
    ]
    valid_rows += [(2, [4.0, 0.0])] * 5_000
    invalid_vectors = [None, [], [0.0, 0.0], [None, 1.0], [np.nan, 1.0], [-np.inf, 1.0]]
    rows = [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 4)]
    df = with_conflicting_columns(
        small_table(spark, rows, SCHEMA), "id", "score", "rank", "shard"
    )
    neighbours_df = nearest_neighbours(df, df.where("vec_id NOT IN (1, 2)"), 20)
    assert sorted(neighbours_df.collect()) == [(0, 1, 2, 3.0), (0, 2, 1, -2.0)]
    assert nearest_neighbours(df.limit(0), df, 3).isEmpty()
    assert nearest_neighbours(df, df.limit(0), 3).isEmpty()


def test_embedding_neighbours_recall_and_scores(spark, medium_tables):
    embeddings = run_sql("FROM embeddings", medium_tables)
    ids = embeddings["vec_id"].to_numpy()
    vectors = np.array(embeddings["embedding"].to_pylist())
    neighbours_df = queries.embedding_neighbours(spark, medium_tables)
    actual = sorted(neighbours_df.collect())
    expected = brute_force_knn(ids, vectors, 20)
    assert [row[:2] for row in actual] == [row[:2] for row in expected] and recall(
        actual, expected
    ) >= 0.95
    vectors_by_id = dict(zip(ids, vectors))
    assert [row.score for row in actual] == pytest.approx(
        [vectors_by_id[a] @ vectors_by_id[b] for a, _, b, _ in actual], abs=1e-14
    )
    assert "Cartesian" not in physical_plan(neighbours_df)
