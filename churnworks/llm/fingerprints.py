"""FracMinHash sketches, which keep shingle hashes below a fixed fraction of the hash range (Broder, 1997; Irber, 2022).

Sketch size grows with text length, and a given shingle is retained in either all texts or none. Containment of a
short text in a long one can therefore be estimated from their sketches, and sketches can be merged by union.

A very short text may have no hash below the threshold. Its minimum hash is then used as a placeholder, flagged by the
sign bit, so that short texts remain distinguishable. Two placeholders match with probability equal to their texts'
Jaccard similarity. They carry no containment information and are dropped when merged with a retained hash.

Sketches are sorted ``array<long>`` columns. Only built-in Spark functions are used.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_remove,
    array_union,
    coalesce,
    col,
    conv,
    count,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from churnworks.llm.columns import let, or_empty
from churnworks.operators.joins import Lookup

MAX_HASH = 2**63 - 1
PLACEHOLDER_BIT = -(2**63)


def _retained_hashes(sketch: Column | str, threshold: int = MAX_HASH) -> Column:
    return F.filter(sketch, lambda value: value.between(0, threshold))


def _truncate_sketch(threshold: int, sketch: Column | str) -> Column:
    """Return the sorted distinct hashes up to ``threshold``, or the minimum hash as a placeholder if none qualify."""

    def truncate(hashes: Column) -> Column:
        placeholder = array_compact(array(array_min(hashes).bitwiseOR(PLACEHOLDER_BIT)))
        retained = sort_array(array_distinct(_retained_hashes(hashes, threshold)))
        return let(
            retained,
            lambda values: when(size(values) == 0, placeholder).otherwise(values),
        )

    return let(sketch, truncate)


@dataclass(frozen=True)
class ScaledSketch:
    """Samples one in ``scale`` of a text's distinct shingles, each made of ``shingle_words`` lowercased words."""

    shingle_words: int = 5
    scale: int = 8

    def of(self, text: Column | str) -> Column:
        """Compute the sketch of a full text.

        A text shorter than ``shingle_words`` counts as one shingle. Only null or blank text has an empty sketch.
        """

        def hash_shingles(words: Column) -> Column:
            def hash_shingle(first_word: Column, index: Column) -> Column:
                # Out-of-range lookups in a short text return null, which xxhash64 ignores.
                next_words = [
                    get(words, index + offset)
                    for offset in range(1, self.shingle_words)
                ]
                return shiftrightunsigned(xxhash64(first_word, *next_words), 1)

            num_shingles = greatest(size(words) - self.shingle_words + 1, lit(1))
            return transform(F.slice(words, 1, num_shingles), hash_shingle)

        words = array_remove(split(lower(or_empty(text)), r"\s+"), "")
        return self.thinned(let(words, hash_shingles))

    def thinned(self, sketch: Column | str) -> Column:
        """Downsample a finer-grained sketch to this scale without needing the original text."""
        return _truncate_sketch(MAX_HASH // self.scale, sketch)


def with_sketches(
    docs: DataFrame, columns: Mapping[str, str], sketch: ScaledSketch = ScaledSketch()
) -> DataFrame:
    """Add a sketch column for each ``{new name: text column}``, row by row and without a shuffle."""
    return docs.withColumns({name: sketch.of(text) for name, text in columns.items()})


def to_fingerprint(sketch: Column | str) -> Column:
    """Serialize a sketch as a string with 16 hexadecimal digits per hash."""
    return array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")


def from_fingerprint(fingerprint: Column | str) -> Column:
    hex_hashes = regexp_extract_all(fingerprint, lit(".{16}"), 0)
    return transform(hex_hashes, lambda value: conv(value, 16, -10).cast("long"))


def merged(left: Column | str, right: Column | str) -> Column:
    """Merge two sketches into one that represents the union of their texts' shingles."""
    return _truncate_sketch(MAX_HASH, array_union(left, right))


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate Jaccard similarity from two sketches. Identical sketches return 1, even if both are empty."""
    intersection_size = size(array_intersect(left, right))
    union_size = size(array_union(left, right))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of ``query``'s shingles found in ``reference``; null if ``query`` retains no hashes."""
    return try_divide(
        size(array_intersect(query, reference)), size(_retained_hashes(query))
    )


def build_corpus_sketch(docs: DataFrame, sketch_column: str = "sketch") -> DataFrame:
    """Merge the sketches of all rows. The result has one row per ``hash``, as it is too large for a single array."""
    return (
        docs.select(explode_outer(_retained_hashes(sketch_column)).alias("hash"))
        .dropna()
        .distinct()
    )


def containment_in_corpus(
    docs: DataFrame,
    corpus: DataFrame,
    key: str = "doc_id",
    sketch_column: str = "sketch",
) -> DataFrame:
    """Estimate each key's ``containment`` in a ``build_corpus_sketch`` result; null if it retains no hashes."""
    hashes = docs.select(
        col(key).alias("key"),
        explode_outer(_retained_hashes(sketch_column)).alias("hash"),
    )
    joined = Lookup(corpus.select("hash", lit(True).alias("found")), ["hash"]).attach(
        hashes
    )
    scores = joined.groupBy("key").agg(
        try_divide(count("found"), count("hash")).alias("containment")
    )
    return scores.withColumnRenamed("key", key)
