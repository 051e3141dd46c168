"""Pipeline that turns raw documents into packed training sequences.

Every stage is a function ``(spark, docs, sf_dir) -> DataFrame``, and all but the last preserve their input
columns. See each operator for how it handles edge-case rows and empty tables.
"""

import argparse
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from churnworks.llm import packing
from churnworks.llm.columns import unique_column_name
from churnworks.llm.language_id import LanguageModel
from churnworks.llm.near_duplicates import drop_near_duplicates
from churnworks.llm.queries import SEQUENCE_TOKENS, load_word_tokenizer
from churnworks.llm.repeated_spans import remove_repeated_spans
from churnworks.runtime import session_builder
from churnworks.sources.store import Store, get_path_fingerprint


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents, and drop documents with no letters or no clear language."""
    return LanguageModel.fit(docs).keep_identified(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% overlap of five-word shingles), keeping the first of each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier spans, update ``n_chars``, and drop documents left blank as a result."""
    removed_spans_col = unique_column_name(docs, "cuts")
    has_removed_spans = size(removed_spans_col) > 0
    cleaned = remove_repeated_spans(docs, removed=removed_spans_col).where(
        ~has_removed_spans | col("text").rlike(r"\S")
    )
    return cleaned.withColumn(
        "n_chars", when(has_removed_spans, length("text")).otherwise(col("n_chars"))
    ).drop(removed_spans_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, their checksum and its position in a packed sequence."""
    chunks = packing.tokenize_into_pieces(docs, load_word_tokenizer(), SEQUENCE_TOKENS)
    packed_df = packing.pack_pieces(
        chunks, SEQUENCE_TOKENS, packing.compute_lane_count(docs)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in a shared scratch store."""
    output_store = Store.scratch(spark, "corpus")
    docs = Store(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        docs = output_store.write(name, stage(spark, docs, sf_dir))
    return docs


def run_resumably(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like ``run``, but save results in ``output`` and skip stages already completed for the same input.

    Every stage attempt writes a new table, so nothing is overwritten while being read. The manifest ``<stage>.json``
    records the latest complete table, its input and its row count.
    """
    input_store = Store(spark, sf_dir)
    output_store = Store(spark, output)
    docs = input_store.read("documents")
    input_id = str(get_path_fingerprint(spark, input_store.table_path("documents")))
    for name, stage in STAGES:
        manifest = json.loads(output_store.note(f"{name}.json") or "{}")
        if manifest.get("input") != input_id or not output_store.has(manifest["table"]):
            table = f"{name}-{uuid.uuid4().hex}"
            manifest = {
                "input": input_id,
                "table": table,
                "rows": output_store.write(table, stage(spark, docs, sf_dir)).count(),
            }
            output_store.mark(f"{name}.json", json.dumps(manifest))
        docs = output_store.read(manifest["table"])
        input_id = manifest["table"]
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's number of rows and table."""
    parser = argparse.ArgumentParser("corpus_pipeline", description=main.__doc__)
    parser.add_argument(
        "--tables", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the stages' tables"
    )
    args = parser.parse_args(arguments)
    output_store = Store(session_builder().getOrCreate(), args.output)
    run_resumably(output_store.spark, args.tables, args.output)
    for name, _ in STAGES:
        manifest = json.loads(output_store.note(f"{name}.json"))
        print(name, manifest["rows"], output_store.table_path(manifest["table"]))


if __name__ == "__main__":
    main()
