"""Predefined queries using the corpus operators. Each is a function ``(spark, folder) -> DataFrame`` over full tables.

Vocabulary files are read from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from churnworks.llm import byte_bpe, packing, url_filter, warc
from churnworks.llm.bottom_k import Similarity
from churnworks.llm.document_tokens import DocumentTokenizer
from churnworks.llm.language_id import LanguageModel
from churnworks.llm.near_duplicates import find_near_duplicate_groups
from churnworks.llm.repeated_spans import remove_repeated_spans
from churnworks.llm.vector_search import nearest_neighbours
from churnworks.runtime import small_table
from churnworks.sources.store import Store

SEQUENCE_TOKENS = 2_048

# URL filter rules for the crawl, as (host, path, verdict).
SITE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def get_vocabulary_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


def load_word_tokenizer() -> DocumentTokenizer:
    """Load the tokenizer used for sequence packing. It drops whitespace, so words can be encoded independently."""
    return DocumentTokenizer.from_file(
        get_vocabulary_path("word_bpe_49k.json"), end_id=0, by_word=True
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. One third are excluded from training (``held_out``) to measure accuracy."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = Store(spark, folder).read("documents").withColumn("held_out", held_out)
    model = LanguageModel.fit(docs.where(~col("held_out")))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """For each embedding whose id is divisible by 20, find the 20 nearest other embeddings by inner product."""
    embeddings = Store(spark, folder).read("embeddings")
    return nearest_neighbours(
        embeddings, embeddings.where(col("vec_id") % 20 == 0), k=20
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply ``SITE_RULES`` to each page's URL and return the verdict and the rule that determined it."""
    rules = small_table(spark, SITE_RULES, url_filter.RULE_SCHEMA)
    verdicts = url_filter.judge_urls(Store(spark, folder).read("pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking those with at least 80% word bigram similarity."""
    return find_near_duplicate_groups(
        Store(spark, folder).read("documents"), Similarity(shingle_words=2)
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages and return each document's remaining text, removed character count and removed spans."""
    docs = (
        Store(spark, folder)
        .read("documents")
        .select("doc_id", "text", length("text").alias("before"))
    )
    removed_chars = (
        coalesce(col("before") - length("text"), lit(0))
        .cast("long")
        .alias("removed_chars")
    )
    return remove_repeated_spans(docs, removed="removed_spans").select(
        "doc_id", "text", removed_chars, "removed_spans"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    docs = Store(spark, folder).read("documents")
    pieces = packing.tokenize_into_pieces(docs, load_word_tokenizer(), SEQUENCE_TOKENS)
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(
        checksummed, SEQUENCE_TOKENS, packing.compute_lane_count(docs)
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE; return the token count and digests of the ids and text."""
    vocabulary = byte_bpe.Vocabulary.from_file(
        get_vocabulary_path("byte_bpe_50k.tiktoken")
    )
    docs = Store(spark, folder).read("documents").select("doc_id", "text")
    return byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files in shared scratch storage, read them back and return each record's metadata."""
    archive = Store.scratch(spark, "archive")
    warc.write_archives(Store(spark, folder).read("pages"), archive)
    return warc.read_archives(archive).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
