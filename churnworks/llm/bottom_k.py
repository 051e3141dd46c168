"""Bottom-k sketches: per-task document sketching, candidate generation within a tile, and group verification.

A sketch is the k smallest hashes of a document's shingles under one hash function (Broder, 1997). The k smallest
values of two merged sketches are a uniform sample of the two sets' union, and the fraction present in both sketches
estimates the Jaccard similarity. ``near_duplicates`` combines these steps into a Spark job.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from churnworks.llm.batches import (
    assign_group_ids,
    to_list_array,
    rebatch_by_group,
    hash_words,
)

SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, bitmap binary, sketch array<long>"
)

# The odd multiplier of the SplitMix64 finalizer.
MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

# Padding value for the sketch of a set with fewer than k shingles.
EMPTY_SENTINEL = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class Similarity:
    """Documents match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    ``miss_odds`` bounds the sketches' false negative rate at that threshold; the rate drops sharply above it.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_odds: float = 1e-6

    @cached_property
    def least_shared(self) -> int:
        """Minimum number of values in a full union sketch that a pair must share to qualify for verification."""
        k, p = self.sketch_size, self.percent / 100
        binomial_cdf = accumulate(
            math.comb(k, n_shared) * p**n_shared * (1 - p) ** (k - n_shared)
            for n_shared in range(k)
        )
        return max(
            1, sum(probability <= self.miss_odds for probability in binomial_cdf)
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of the text's shingles, after lowercasing ASCII letters."""
        word_hashes = hash_words(text.lower())
        if not len(word_hashes):
            return word_hashes
        width = min(self.shingle_words, len(word_hashes))
        hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
        for offset in range(width):
            hashes = (
                hashes + word_hashes[offset : offset + len(hashes)]
            ) * MIX_MULTIPLIER
            hashes ^= hashes >> 31
        hashes.sort()
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def sizes_allow(
        self, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        return 100 * np.minimum(left_sizes, right_sizes) >= self.percent * np.maximum(
            left_sizes, right_sizes
        )

    def estimate_allows(self, sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the ``candidates`` that share enough of their union sketch with ``sketch``."""
        merged = np.sort(
            np.hstack([np.broadcast_to(sketch, candidates.shape), candidates]), axis=1
        )
        is_valid = merged != EMPTY_SENTINEL
        is_duplicate = is_valid & (
            merged == np.insert(merged[:, :-1], 0, EMPTY_SENTINEL, axis=1)
        )
        rank = np.cumsum(is_valid & ~is_duplicate, axis=1)
        n_shared = (is_duplicate & (rank <= self.sketch_size)).sum(axis=1)
        return n_shared * self.sketch_size >= self.least_shared * np.minimum(
            rank[:, -1], self.sketch_size
        )

    def are_linked(
        self, shingles: np.ndarray, candidates: list[np.ndarray]
    ) -> np.ndarray:
        """Check a non-empty shingle set's exact Jaccard similarity to each candidate against the threshold."""
        sizes = np.array([len(candidate) for candidate in candidates])
        values = np.concatenate(candidates)
        is_shared = (
            shingles.take(np.searchsorted(shingles, values), mode="clip") == values
        )
        intersection_sizes = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes)
        return 100 * intersection_sizes >= self.percent * (
            len(shingles) + sizes - intersection_sizes
        )


def sketch_documents(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Map ``(doc_id, text)`` to ``SKETCH_SCHEMA``: the shingle set's size, digest, sketch bitmap and sketch."""
    n_bits = 64 * math.ceil(similarity.sketch_size / 16)
    for batch in batches:
        shingle_sets = [similarity.shingles(text) for text in batch["text"].to_pylist()]
        sketches = [shingles[: similarity.sketch_size] for shingles in shingle_sets]
        bitmaps = np.zeros((len(shingle_sets), n_bits), bool)
        for row, sketch in enumerate(sketches):
            bitmaps[row, sketch % n_bits] = True
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "digest": pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
                "bitmap": pa.array(
                    map(bytes, np.packbits(bitmaps, axis=1)), pa.binary()
                ),
                "sketch": to_list_array(
                    [sketch.view(np.int64) for sketch in sketches], np.int64
                ),
            }
        )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the row pairs ``(left, right)`` with a vectorised union-find and return each row's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left_roots = roots[left[is_disjoint]]
        right_roots = roots[right[is_disjoint]]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def overlapping_groups(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Find candidate groups of documents whose sketches may overlap enough, within each tile of a posting list.

    The Hamming distance between two bitmaps is a lower bound on the size of their sketches' symmetric difference,
    so the bitmap filter has no false negatives. Yields membership rows ``(doc_id, label, tile, hub)`` instead of
    pairs, where ``hub`` is the smallest id in the connected component. Pairs with the same label are skipped.
    """
    for table in rebatch_by_group(batches, ["value", "tile"]):
        tile_ids = np.append(assign_group_ids(table, ["value", "tile"]), -1)
        doc_ids, labels, sizes, min_overlaps = (
            table[name].to_numpy() for name in ("doc_id", "label", "n_shingles", "need")
        )
        bitmaps = np.frombuffer(
            b"".join(table["bitmap"].to_pylist()), np.uint64
        ).reshape(len(table), -1)
        sketch_sizes = np.minimum(sizes, similarity.sketch_size)

        # Rows are sorted by size within a tile. Each vectorised pass compares row i with row i + offset.
        roots = np.arange(len(table))
        active_rows = np.arange(len(table))
        offset = 0
        while len(active_rows):
            offset += 1
            active_rows = active_rows[
                tile_ids[active_rows] == tile_ids[active_rows + offset]
            ]
            active_rows = active_rows[
                similarity.sizes_allow(sizes[active_rows], sizes[active_rows + offset])
            ]
            left = active_rows[
                (labels[active_rows] != labels[active_rows + offset])
                & (roots[active_rows] != roots[active_rows + offset])
            ]
            right = left + offset
            max_distance = (
                sketch_sizes[left]
                + sketch_sizes[right]
                - 2 * np.maximum(min_overlaps[left], min_overlaps[right])
            )
            is_candidate = (
                np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(axis=1)
                <= max_distance
            )
            roots = _union_roots(roots, left[is_candidate], right[is_candidate])

        hubs = doc_ids.copy()
        np.minimum.at(hubs, roots, doc_ids)
        members = table.select(["doc_id", "label", "tile"]).append_column(
            "hub", pa.array(hubs[roots])
        )
        yield from members.filter(np.bincount(roots)[roots] > 1).to_batches()


def _find_spanning_edges(
    labels: np.ndarray, shingle_sets: list[np.ndarray], similarity: Similarity
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest over the labels of matching documents, merging ``labels`` in place."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    sketches = np.full((len(shingle_sets), similarity.sketch_size), EMPTY_SENTINEL)
    for row, shingles in enumerate(shingle_sets):
        sketches[row, : len(shingles)] = shingles[: similarity.sketch_size]

    for row, shingles in enumerate(shingle_sets):
        later_rows = slice(row + 1, None)
        is_candidate = (labels[later_rows] != labels[row]) & similarity.sizes_allow(
            sizes[row], sizes[later_rows]
        )
        candidates = row + 1 + np.flatnonzero(is_candidate)
        if not len(candidates):
            continue
        for batch in batched(
            candidates[similarity.estimate_allows(sketches[row], sketches[candidates])],
            64,
        ):
            matches = np.array(batch)[
                similarity.are_linked(
                    shingles, [shingle_sets[candidate] for candidate in batch]
                )
            ]
            min_label, *merged_labels = np.unique(
                labels[np.append(matches, row)]
            ).tolist()
            labels[np.isin(labels, merged_labels)] = min_label
            yield from ((label, min_label) for label in merged_labels)


def verified_links(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Map ``(hub, tile, label, text)`` rows, sorted by group, to edges ``(one, other)`` verified by exact Jaccard."""

    def generate_edges() -> Iterator[tuple[int, int]]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, members in groupby(rows, itemgetter("hub", "tile")):
            labels, shingle_sets = zip(
                *(
                    (member["label"], similarity.shingles(member["text"]))
                    for member in members
                )
            )
            yield from _find_spanning_edges(
                np.array(labels), list(shingle_sets), similarity
            )

    for edge_batch in batched(generate_edges(), 10_000):
        yield pa.record_batch(
            [pa.array(endpoints, pa.int64()) for endpoints in zip(*edge_batch)],
            ["one", "other"],
        )
