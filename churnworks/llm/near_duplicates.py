"""Near-duplicate detection using bottom-k MinHash sketches, verified against full shingle sets.

1. Deduplicate documents with identical shingle sets.
2. Build an inverted index on sketch values. Two sketches that share ``need`` values must share one outside their
   ``need - 1`` most frequent, so those are not indexed. This prefix filter excludes common phrases without losing
   any matches.
3. Generate candidate groups of overlapping documents from each posting list. Fetch their texts, filter pairs by the
   union-sketch estimate, and verify the rest by exact Jaccard similarity. Tasks emit spanning edges, never all pairs.
4. Search long posting lists first in blocks that share a few probe documents, which connects a large near-duplicate
   group in linear time. Then compare documents outside the list's largest component against the whole list, one
   pair of blocks per task, so no edge is missed and no list is truncated.

Intermediate tables are materialized in the shared directory. Joins between them are plain shuffle joins, so adaptive
query execution can split partitions skewed by a hot sketch value or a large duplicate group.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from churnworks.functions.values import quote
from churnworks.llm.batches import use_small_batches
from churnworks.llm.bottom_k import (
    SKETCH_SCHEMA,
    Similarity,
    overlapping_groups,
    sketch_documents,
    verified_links,
)
from churnworks.llm.columns import unique_column_name, get_shuffle_partitions, to_utf8
from churnworks.llm.components import connected_components
from churnworks.operators.joins import Lookup
from churnworks.sources.store import Store

# For every this many rows in a block, about one probe document is replicated to all blocks of a long posting list.
BLOCK_ROWS_PER_PROBE = 8


def _build_inverted_index(
    unique_docs: DataFrame, similarity: Similarity, store: Store
) -> DataFrame:
    """Build an index with one row per document per posting list, skipping values that occur in only one sketch."""
    postings = unique_docs.select("row", explode("sketch").alias("value"))
    frequencies = store.write(
        "frequencies", postings.groupBy("value").count().where("count > 1")
    )

    k = similarity.sketch_size
    min_overlap = ceil(least("n_shingles", lit(k)) * similarity.least_shared / k).alias(
        "need"
    )
    doc_metadata = unique_docs.select(
        "row", "doc_id", "n_shingles", "bitmap", min_overlap
    )
    shared_postings = postings.join(frequencies, "value").join(doc_metadata, "row")
    frequency_rank = row_number().over(
        Window.partitionBy("row").orderBy(desc("count"), "value")
    )
    prefix_postings = shared_postings.withColumn("place", frequency_rank).where(
        col("place") >= col("need")
    )
    return store.write(
        "entries",
        prefix_postings.select("value", "doc_id", "n_shingles", "bitmap", "need"),
    )


def _block_count(num_rows: Column, block_rows: int) -> Column:
    """Round the block count up to a power of two, so similar posting lists split alike and yield the same groups."""
    return F.pow(2, ceil(log2(greatest(num_rows / block_rows, lit(1))))).cast("long")


def _build_initial_tiles(
    postings: DataFrame, long_lists: DataFrame, block_rows: int
) -> DataFrame:
    """Build one tile per block of each posting list. Short lists fit in one block, so they are searched in full."""
    joined = postings.join(long_lists, "value", "left").withColumn(
        "blocks", _block_count(col("count"), block_rows)
    )
    num_blocks = col("blocks")
    is_probe = (
        pmod(xxhash64("doc_id", lit("scout")), num_blocks * BLOCK_ROWS_PER_PROBE) == 0
    )
    block_id = pmod(xxhash64("doc_id"), num_blocks)
    target_blocks = when(is_probe, sequence(lit(0), num_blocks - 1)).otherwise(
        array(block_id)
    )
    return joined.withColumn("block", explode(target_blocks)).withColumns(
        {"tile": num_blocks + col("block"), "label": col("doc_id")}
    )


def _build_remaining_tiles(
    postings: DataFrame, components: DataFrame, block_rows: int, store: Store
) -> DataFrame | None:
    """Build tiles pairing each posting list's outliers (documents outside its largest component) with all its members.

    Outliers are assigned to the list's first blocks. Return None if there are no outliers.
    """
    labelled = postings.join(components.toDF("doc_id", "label"), "doc_id", "left")
    labelled = store.write(
        "labelled", labelled.withColumn("label", coalesce("label", "doc_id"))
    )
    unresolved_lists = (
        labelled.groupBy("value", "label")
        .count()
        .groupBy("value")
        .agg(
            F.max(struct("count", "label")).alias("largest"),
            F.sum("count").alias("members"),
        )
        .where(col("members") > col("largest.count"))
        .select(
            "value",
            col("largest.label").alias("main_label"),
            _block_count(col("members") - col("largest.count"), block_rows).alias(
                "stray_blocks"
            ),
            _block_count(col("largest.count"), block_rows).alias("main_blocks"),
        )
    )
    unresolved_lists = store.write("unsettled_lists", unresolved_lists)
    if unresolved_lists.isEmpty():
        return None

    outlier_blocks = col("stray_blocks")
    main_blocks = col("main_blocks")
    is_outlier = col("label") != col("main_label")
    block_id = when(is_outlier, pmod(xxhash64("doc_id"), outlier_blocks)).otherwise(
        outlier_blocks + pmod(xxhash64("doc_id"), main_blocks)
    )
    partner_blocks = sequence(
        lit(0),
        when(is_outlier, outlier_blocks + main_blocks).otherwise(outlier_blocks) - 1,
    )
    paired = labelled.join(unresolved_lists, "value").withColumn(
        "partner", explode(partner_blocks)
    )
    return paired.withColumn(
        "tile",
        xxhash64(
            outlier_blocks,
            main_blocks,
            least(block_id, "partner"),
            greatest(block_id, "partner"),
        ),
    )


def _find_verified_edges(
    tiles: DataFrame, texts: DataFrame, similarity: Similarity, store: Store
) -> DataFrame:
    """Return verified near-duplicate edges between the labels of documents that share a tile."""
    num_partitions = get_shuffle_partitions(store.spark)
    group_members = (
        tiles.select("value", "tile", "doc_id", "label", "n_shingles", "bitmap", "need")
        .repartition(num_partitions, "value", "tile")
        .sortWithinPartitions("value", "tile", "n_shingles")
        .mapInArrow(
            partial(overlapping_groups, similarity=similarity),
            "doc_id long, label long, tile long, hub long",
        )
    )
    # Many posting lists yield the same group. Deduplicate so that each text is fetched once per group.
    candidates = group_members.groupBy("doc_id", "label").agg(
        collect_set(struct("hub", "tile")).alias("groups")
    )
    # Blank texts are never indexed, but may share a join key with a text that is.
    has_words = col("text").cast("string").rlike(r"\S")
    return (
        Lookup(store.write("wanted", candidates), ["doc_id"])
        .attach(texts.where(has_words), "inner")
        .select(inline("groups"), "label", "text")
        .repartition(num_partitions, "hub", "tile")
        .sortWithinPartitions("hub", "tile", "label")
        .mapInArrow(
            partial(verified_links, similarity=similarity), "one long, other long"
        )
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_rows: int = 256,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``(key, n_shingles, component_id, kept)`` for every row of ``docs``; other columns are ignored.

    ``component_id`` is the smallest key in the row's connected component, and the document with that key is marked
    ``kept``. Words are split on ASCII whitespace, and a text shorter than a shingle counts as one shingle. Null or
    blank texts have no shingles and never match. Rows that share a key are treated as one document. Rows with a
    null key never match, have no component and are kept. Empty input produces no rows.

    ``block_rows`` limits the work per task and does not affect the result.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    texts = docs.select(
        col(key).cast("long").alias("doc_id"), to_utf8(text).alias("text")
    )
    with Store.temporary(spark, "near-duplicates") as store:
        sketches = texts.mapInArrow(
            partial(sketch_documents, similarity=similarity), SKETCH_SCHEMA
        )
        sketches = store.write("sketches", sketches)
        valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
        sketch_aggs = [
            first(name).alias(name) for name in ("n_shingles", "bitmap", "sketch")
        ]
        aggs = [
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            *sketch_aggs,
        ]
        unique_docs = valid_sketches.groupBy("digest").agg(*aggs)
        unique_docs = store.write(
            "originals", unique_docs.withColumn("row", monotonically_increasing_id())
        )
        duplicate_digests = unique_docs.where("copies > 1").select(
            "digest", col("doc_id").alias("original")
        )
        exact_match_edges = valid_sketches.join(duplicate_digests, "digest").select(
            "doc_id", "original"
        )

        postings = _build_inverted_index(unique_docs, similarity, store)
        long_lists = store.write(
            "long_lists",
            postings.groupBy("value").count().where(col("count") > block_rows),
        )
        pass1_store = store.child("first")
        pass2_store = store.child("second")
        edges = _find_verified_edges(
            _build_initial_tiles(postings, long_lists, block_rows),
            texts,
            similarity,
            pass1_store,
        )
        components = connected_components(edges.union(exact_match_edges), pass1_store)
        if not long_lists.isEmpty():
            tiles = _build_remaining_tiles(
                postings.join(long_lists, "value", "left_semi"),
                components,
                block_rows,
                pass2_store,
            )
            if tiles is not None:
                components = connected_components(
                    _find_verified_edges(tiles, texts, similarity, pass2_store).union(
                        components
                    ),
                    pass2_store,
                )

        groups = sketches.join(
            components.toDF("doc_id", "component"), "doc_id", "left"
        ).select(
            col("doc_id").alias(key),
            "n_shingles",
            coalesce("component", "doc_id").alias("component_id"),
            col("component").isNull().alias("kept"),
        )
        return Store.scratch(spark, "near-duplicate-groups").write("groups", groups)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key in each near-duplicate group, unchanged. Rows with a null key are all kept.

    If several rows share a retained key, one is selected by a hash of its text.
    """
    groups = find_near_duplicate_groups(docs, similarity, key=key, text=text).where(
        col(key).isNotNull()
    )
    key_stats = groups.groupBy(key).agg(
        bool_and("kept").alias("kept"), count("*").alias("rows")
    )
    keep_column = unique_column_name(docs, "kept")
    duplicate_keys = key_stats.where("NOT kept OR rows > 1").select(
        key, col("kept").alias(keep_column)
    )
    duplicate_keys = Store.scratch(docs.sparkSession, "near-duplicate-keys").write(
        "exceptions", duplicate_keys
    )

    flagged_docs = Lookup(duplicate_keys, [key]).attach(docs)
    columns = [quote(name) for name in docs.columns]
    unique_docs = flagged_docs.where(col(keep_column).isNull()).select(columns)
    if duplicate_keys.where(keep_column).isEmpty():
        return unique_docs
    canonical_row = min_by(struct(*columns), xxhash64(text)).alias(keep_column)
    return unique_docs.union(
        flagged_docs.where(keep_column)
        .groupBy(key)
        .agg(canonical_row)
        .select(f"{keep_column}.*")
    )
