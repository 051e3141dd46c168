"""Apply one corpus operator to a Parquet table. The output directory must not exist, so nothing is overwritten."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from churnworks.llm import byte_bpe, fingerprints, packing, url_filter, warc
from churnworks.llm.bottom_k import Similarity
from churnworks.llm.chat_format import build_prefix_examples
from churnworks.llm.document_tokens import DocumentTokenizer
from churnworks.llm.language_id import LanguageModel
from churnworks.llm.near_duplicates import drop_near_duplicates
from churnworks.llm.repeated_spans import remove_repeated_spans
from churnworks.llm.vector_search import SearchSettings, nearest_neighbours
from churnworks.runtime import session_builder
from churnworks.sources.store import Store, exists, require_path


def identify_languages(docs: DataFrame, output: str, labelled: str) -> None:
    """Train a language classifier on the LABELLED documents, and add lang_pred and score to every row."""
    LanguageModel.fit(docs.sparkSession.read.parquet(labelled)).predict(
        docs
    ).write.parquet(output)


def find_neighbours(
    vectors: DataFrame,
    output: str,
    queries: str,
    k: int = 20,
    recall: float = SearchSettings.recall,
) -> None:
    """Find the K vectors with the largest inner product for each of the QUERIES."""
    query_vectors = vectors.sparkSession.read.parquet(queries)
    nearest_neighbours(
        vectors, query_vectors, k, SearchSettings(recall=recall)
    ).write.parquet(output)


def judge_urls(pages: DataFrame, output: str, rules: str) -> None:
    """Add a URL filter verdict to every page using RULES, a table of host, path and verdict."""
    url_filter.judge_urls(pages, pages.sparkSession.read.parquet(rules)).write.parquet(
        output
    )


def format_chats(
    turns: DataFrame, output: str, trained_role: str = "assistant"
) -> None:
    """Build one training example with a loss mask for each TRAINED_ROLE turn."""
    build_prefix_examples(turns, trained_role).write.parquet(output)


def fingerprint(
    docs: DataFrame, output: str, scale: int = fingerprints.ScaledSketch.scale
) -> None:
    """Replace each text with a sketch that samples one in SCALE of its shingles."""
    sketched = fingerprints.with_sketches(
        docs, {"sketch": "text"}, fingerprints.ScaledSketch(scale=scale)
    )
    sketched.drop("text").write.parquet(output)


def deduplicate(
    docs: DataFrame,
    output: str,
    shingle_words: int = Similarity.shingle_words,
    percent: int = Similarity.percent,
) -> None:
    """Keep one document from each group of near-duplicates that share PERCENT of their shingles."""
    drop_near_duplicates(docs, Similarity(shingle_words, percent)).write.parquet(output)


def cut_repeats(docs: DataFrame, output: str) -> None:
    """Remove text spans that repeat an earlier occurrence, and list the removed spans."""
    remove_repeated_spans(docs).write.parquet(output)


def pack(
    docs: DataFrame, output: str, tokenizer: str, end_id: int, capacity: int = 2_048
) -> None:
    """Tokenize documents with the TOKENIZER JSON file and pack them into sequences of at most CAPACITY tokens."""
    pieces = packing.tokenize_into_pieces(
        docs, DocumentTokenizer.from_file(tokenizer, end_id), capacity
    )
    packing.assemble_sequences(
        packing.pack_pieces(pieces, capacity, packing.compute_lane_count(docs))
    ).write.parquet(output)


def encode(docs: DataFrame, output: str, ranks: str) -> None:
    """Add byte-level BPE token ids for each text using RANKS, a .tiktoken file."""
    byte_bpe.encode(docs, byte_bpe.Vocabulary.from_file(ranks)).write.parquet(output)


def archive(pages: DataFrame, output: str) -> None:
    """Write the pages to dictionary-compressed WARC files with an index."""
    warc.write_archives(pages, Store(pages.sparkSession, output))


# Each command takes the input DataFrame and the output directory. Any further parameters become CLI options.
COMMANDS = (
    identify_languages,
    find_neighbours,
    judge_urls,
    format_chats,
    fingerprint,
    deduplicate,
    cut_repeats,
    pack,
    encode,
    archive,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("churnworks.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("--input", required=True)
        for option in list(inspect.signature(command).parameters.values())[1:]:
            flag = f"--{option.name.replace('_', '-')}"
            required = option.default is option.empty
            subparser.add_argument(
                flag, type=option.annotation, default=option.default, required=required
            )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(arguments))
    command = options.pop("command")
    input_path = options.pop("input")
    spark = session_builder().getOrCreate()
    if exists(spark, options["output"]):
        raise FileExistsError(f"Not writing to {options['output']}: it exists already")
    command(
        spark.read.parquet(require_path(spark, input_path, "Input table")), **options
    )
