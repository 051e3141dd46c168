import itertools
import random

import numpy as np
import pytest

from churnworks.llm import queries, queries_sql
from churnworks.llm.bottom_k import EMPTY_SENTINEL, Similarity
from churnworks.llm.components import connected_components
from churnworks.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from churnworks.operators import joins
from churnworks.runtime import get_checkpoint_dir, small_table
from churnworks.sources.store import Store
from tests.helpers import assert_same_table, collect_as_dict, rows_of, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    with_conflicting_columns,
    words,
)


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_groups(texts: list[str | None], width: int) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), min_id, min_id == doc_id)
        for doc_id, min_id in reference_connected_components(
            range(len(shingle_sets)), edges
        ).items()
    ]


def build_edge_case_corpus() -> list[str | None]:
    """Generate large duplicate groups, groups above and below the threshold, a chain, a shared passage and short texts."""
    high_sim_base = words(150, "dense")
    low_sim_base = words(100, "loose")
    passage = words(60, "passage")
    chain = words(400, "chain")
    word_lists = [
        *[high_sim_base] * 100,
        *(
            replace_random_words(high_sim_base, 1 + seed % 3, seed)
            for seed in range(100)
        ),
        *(
            replace_random_words(low_sim_base, 1 + seed % 7, ("loose", seed))
            for seed in range(100)
        ),
        *(words(seed % 25, seed) + passage for seed in range(75)),
        *(chain[start : start + 100] for start in range(0, 300, 10)),
        *(words(1 + seed % 9, seed, vocabulary=2) for seed in range(60)),
        *(words(200, seed, vocabulary=12) for seed in range(30)),
    ]
    texts = [
        *map(" ".join, word_lists),
        "\t".join(high_sim_base).upper(),
        "ÄB cd",
        "äb cd",
        *EDGE_CASE_TEXTS * 2,
    ]
    return random.Random(0).sample(texts, len(texts))


@pytest.mark.parametrize(
    "width, block_rows", [(2, 16), (5, 256)], ids=["small blocks", "defaults"]
)
def test_groups_match_brute_force_reference(spark, monkeypatch, width, block_rows):
    if block_rows == 16:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    texts = build_edge_case_corpus()
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, enumerate(texts)), Similarity(width), block_rows
    )
    assert rows_of(groups_df) == brute_force_duplicate_groups(texts, width)
    assert not any(
        name.startswith("near-duplicates-")
        for name in Store(spark, get_checkpoint_dir(spark)).children()
    )


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    base_words = words(104, "base")
    full_text, at_threshold, below_threshold = (
        " ".join(part) for part in (base_words, base_words[:84], base_words[-83:])
    )
    rows = [
        (5, full_text),
        *[(3, at_threshold)] * 2,
        (4, below_threshold),
        *[(None, full_text)] * 2,
        (6, None),
        (7, None),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "kept", "rows", "component_id", "label"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(*row, *["unrelated"] * 4) for row in rows[2:]]
    assert sorted(map(tuple, deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_union_sketch_estimate_matches_definition():
    settings = Similarity(sketch_size=16, miss_odds=0.01)
    rng = random.Random(0)
    sketches = [
        sorted(rng.sample(range(40), rng.randint(1, 36)))[:16] for _ in range(200)
    ]
    padded = np.array(
        [sketch + [EMPTY_SENTINEL] * (16 - len(sketch)) for sketch in sketches],
        np.uint64,
    )
    for left, row in zip(sketches[:20], padded):
        unions = [sorted({*left, *right})[:16] for right in sketches]
        estimates = [
            len({*left} & {*right} & {*union}) / len(union)
            for right, union in zip(sketches, unions)
        ]
        expected = [estimate >= settings.least_shared / 16 for estimate in estimates]
        assert list(settings.estimate_allows(row, padded)) == expected


def test_connected_components_on_chain_star_and_random_graphs(spark, store):
    rng = random.Random(0)
    edges = [
        *itertools.pairwise(rng.sample(range(-100, 0), 100)),
        *((900, leaf) for leaf in range(600, 900)),
        *((rng.randrange(400), rng.randrange(400)) for _ in range(220)),
    ]
    components_df = connected_components(
        small_table(spark, edges * 2 + [(None, 1)], "a long, b long"), store
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_as_dict(components_df, "node", "component") == {
        node: min_id for node, min_id in expected.items() if min_id != node
    }


def test_near_duplicate_query_matches_reference_sql(spark, medium_tables):
    expected = run_sql(queries_sql.NEAR_DUPLICATE_GROUPS, medium_tables)
    assert_same_table(
        queries.near_duplicate_documents(spark, medium_tables).toArrow(), expected
    )
