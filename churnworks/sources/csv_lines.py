"""Assemble raw CSV records from the lines of text files.

Spark's CSV reader drops lines that contain only spaces, and it cannot split a file with multiline quoted fields.
Reading the files as plain text avoids both problems.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    format_string,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    replace,
    sort_array,
    struct,
    when,
    xxhash64,
)

from churnworks.operators.joins import Lookup
from churnworks.runtime import materialize

# Split on line feeds only, to preserve carriage returns inside quoted fields.
TEXT_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

# Match zero or more complete fields followed by a quoted field that is still open at the end of the line.
QUOTED_TEXT = '"(?:[^"]++|"")*+'
ENDS_INSIDE_QUOTES = rf'^(?:(?:{QUOTED_TEXT}"|(?!"))[^,]*+,)*+{QUOTED_TEXT}\z'


def _flag_run_starts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    previous = None
    for batch in batches:
        values = batch.to_numpy()
        yield pa.array(np.append(values[:1] != previous, values[1:] != values[:-1]))
        previous = values[-1] if len(values) else previous


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Return each text ``line`` with its source ``file``, ``block`` start offset and ``is_header`` flag.

    No built-in identifies a file's first line in a stream, so this uses a UDF. Only a hash of the file path and
    block offset is sent to Python.
    """
    lines = df.selectExpr(
        "value AS line",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
    )
    is_block_start = arrow_udf(_flag_run_starts, "boolean").asNondeterministic()(
        xxhash64("file", "block")
    )
    return lines.withColumn("is_header", is_block_start & (col("block") == 0))


def strip_carriage_return(column: str) -> Column:
    return when(col(column).endswith("\r"), left(column, length(column) - 1)).otherwise(
        col(column)
    )


def _clean_records(records: DataFrame) -> DataFrame:
    return records.withColumn("line", strip_carriage_return("line")).where("line != ''")


def parse_single_line_records(lines: DataFrame) -> DataFrame:
    """Return each non-empty line as a record.

    A line with an unclosed quote raises an error instead of being quarantined, because the following lines may
    continue the quoted field and would be mistaken for records.
    """
    message = format_string(
        "A quote is not closed in this line of %s; is it multiline CSV? %.300s",
        "file",
        "line",
    )
    has_unclosed_quote = col("line").contains('"') & col("line").rlike(
        ENDS_INSIDE_QUOTES
    )
    return _clean_records(
        lines.where(when(has_unclosed_quote, raise_error(message)).otherwise(True))
    )


def merge_multiline_records(lines: DataFrame, ordered: bool) -> DataFrame:
    """Merge lines into records delimited by unquoted newlines. If ``ordered``, preserve line order within blocks.

    Lines with an odd number of quotes alternately open and close a multiline record. Counting them per block gives
    each block's initial quote state, so a large file can still be read in parallel. If there are no such lines,
    every line is a record and the lines are not shuffled.
    """
    quote_count = octet_length("line") - octet_length(replace("line", lit('"')))
    indexed_lines = materialize(
        lines.select(
            "file", "block", "line", monotonically_increasing_id().alias("place")
        )
    )
    indexed_lines = indexed_lines.withColumn("flip", quote_count % 2)

    file_window = Window.partitionBy("file").orderBy("block")
    blocks = indexed_lines.groupBy("file", "block").agg(F.sum("flip").alias("flips"))
    blocks = materialize(
        blocks.withColumn("earlier", F.sum("flips").over(file_window) - col("flips"))
    )
    if blocks.where("flips > 0").isEmpty():
        return _clean_records(indexed_lines.select("file", "block", "place", "line"))
    if (
        unclosed := blocks.groupBy("file")
        .agg(F.sum("flips").alias("flips"))
        .where("flips % 2 = 1")
        .first()
    ):
        raise ValueError(f"A quote is never closed in {unclosed.file}")

    block_window = (
        Window.partitionBy("file", "block")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    line_states = Lookup(blocks.drop("flips"), ["file", "block"]).attach(indexed_lines)
    line_states = line_states.withColumn(
        "before", col("earlier") + F.sum("flip").over(block_window) - col("flip")
    )
    is_single_line = expr("before % 2 = 0 AND flip = 0")

    sorted_parts = sort_array(collect_list(struct("block", "place", "line"))).alias(
        "parts"
    )
    grouped = (
        line_states.where(~is_single_line)
        .groupBy("file", expr("before DIV 2"))
        .agg(sorted_parts)
    )
    merged = grouped.selectExpr(
        "file", "parts[0].block", "parts[0].place", "array_join(parts.line, '\\n')"
    )
    records = _clean_records(
        line_states.where(is_single_line)
        .select("file", "block", "place", "line")
        .union(merged)
    )
    return (
        records.repartition("file", "block").sortWithinPartitions(
            "file", "block", "place"
        )
        if ordered
        else records
    )
