"""Readers for the raw customer export: CSV with a header, null markers, invalid values and malformed lines.

An export is read in two steps. The readers return *text records*: one string column per header column, with
missing-value markers replaced by null, plus ``OVERLONG``, which holds the raw line if it has more fields than the
header. ``cast_to_schema`` then casts text records to a declared or inferred schema.

An export is either a directory of CSV files or an *archive*: a table with one row per line
(``line_id, file_name, line_no, line``), in which line 0 of each file is the header. Files, streams and archives
are all read as lines of text and parsed by the same function, so they produce the same records.
"""

import csv
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_csv,
    inline_outer,
    lit,
    lower,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from churnworks.functions.values import (
    array_of,
    parse_digits,
    parse_number,
    parse_whole_number,
    quote,
    text_literal,
    transform_text_columns,
    with_sql_columns,
)
from churnworks.operators.columnwise import aggregate_cells
from churnworks.operators.numbering import number_presorted_rows
from churnworks.runtime import repartition_if_small
from churnworks.schema import text_columns
from churnworks.sources import csv_lines
from churnworks.sources.store import Store, require_path

# Field values that are parsed as null.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

LINE_ID = "line_id"
OVERLONG = "overlong_line"
QUARANTINED = "quarantined"

# Restored files are split into parts of this many lines, so that no single task has to write a huge file.
LINES_PER_PART = 250_000

CSV_DIALECT = {"escape": '"', "columnNameOfCorruptRecord": OVERLONG}


def _fields(line: Column | str, columns: Sequence[str]) -> Column:
    schema = StructType(
        [StructField(name, StringType()) for name in (*columns, OVERLONG)]
    )
    return from_csv(line, schema.toDDL(), CSV_DIALECT)


def _parse_header(header: str) -> list[str]:
    return next(csv.reader([header.removeprefix("\ufeff")]))


def _parse_text_records(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each ``line`` and replace missing-value markers with null. Only lines with too many fields are flagged."""
    # Unpacking with a generator keeps later filters from being pushed down and parsing each line again.
    parsed = lines.select(
        *lines.drop("line").columns, inline_outer(array(_fields("line", columns)))
    )
    markers = ", ".join(map(text_literal, MISSING_MARKERS))
    records = transform_text_columns(
        parsed, columns, lambda field: f"IF({field} IN ({markers}), NULL, {field})"
    )
    delimiter_count = (
        f"""regexp_count(regexp_replace({OVERLONG}, '"[^"]*"', ''), ',')"""
    )
    overlong_sql = f"CASE WHEN {delimiter_count} >= {len(columns)} THEN {OVERLONG} END"
    return with_sql_columns(records, {OVERLONG: overlong_sql})


def _validate_and_drop_headers(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop each file's header, raising an error if it does not match ``columns``."""
    expected = struct(
        *[lit(name.lower()) for name in columns], lit(None).cast("string")
    )
    error_message = concat(
        lit(f"CSV header does not conform to the columns {list(columns)} in "), "file"
    )
    is_valid = _fields(
        lower(csv_lines.strip_carriage_return("line")), columns
    ).eqNullSafe(expected)
    return lines.where(
        when(~col("is_header"), True)
        .when(is_valid, False)
        .otherwise(raise_error(error_message))
    )


def read_files(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    numbered: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV file or directory as text records. Headers must match ``columns`` (default: the first header).

    Quoted fields may span lines only with ``multiline``, which requires a shuffle. An unclosed quote at the end
    of a line (or of a file, with ``multiline``) is an error. With ``numbered``, ``LINE_ID`` numbers the records by
    file name and position in the file, so it is deterministic regardless of how Spark splits the files.
    """
    text = spark.read.options(**csv_lines.TEXT_READ_OPTIONS).text(
        require_path(spark, path, "CSV export")
    )
    if columns is None:
        header = text.where("_metadata.file_block_start = 0").first()
        if header is None:
            raise ValueError(f"The CSV export at {path} has no header line")
        columns = _parse_header(header.value)
    lines = _validate_and_drop_headers(csv_lines.with_file_metadata(text), columns)
    records = (
        csv_lines.merge_multiline_records(lines, ordered=numbered)
        if multiline
        else csv_lines.parse_single_line_records(lines)
    )
    if numbered:
        records = number_presorted_rows(records, LINE_ID, run=struct("file", "block"))
        return _parse_text_records(records.select(LINE_ID, "line"), columns)
    return _parse_text_records(records.select("line"), columns)


def stream_files(
    spark: SparkSession, path: str, columns: Sequence[str], **options: str
) -> DataFrame:
    """Stream text records from CSV files arriving in a directory. Multiline records are not supported."""
    text = spark.readStream.options(**csv_lines.TEXT_READ_OPTIONS, **options).text(
        require_path(spark, path, "CSV export")
    )
    lines = _validate_and_drop_headers(csv_lines.with_file_metadata(text), columns)
    return _parse_text_records(
        csv_lines.parse_single_line_records(lines).select("line"), columns
    )


def read_csv_strict(spark: SparkSession, path: str) -> DataFrame:
    """Read well-formed CSV, such as a prepared split, as strings. A record with too many fields is an error."""
    overlong_error = raise_error(
        concat(lit(f"A record in {path} has too many fields: "), OVERLONG)
    )
    records = read_files(spark, path, multiline=True)
    return records.where(
        when(col(OVERLONG).isNull(), True).otherwise(overlong_error)
    ).drop(OVERLONG)


def _read_archive_header(archive: DataFrame) -> str:
    header = archive.where("line_no = 0").select("line").first()
    if header is None:
        raise ValueError("The archived export has no header line")
    return header.line


def read_archive(archive: DataFrame) -> DataFrame:
    """Parse an archived export into text records, each with its ``LINE_ID``."""
    lines = repartition_if_small(
        archive.where("line_no > 0").select(
            LINE_ID, col("file_name").alias("file"), "line"
        )
    )
    return _parse_text_records(
        csv_lines.parse_single_line_records(lines).drop("file"),
        _parse_header(_read_archive_header(archive)),
    )


def restore_files(archive: DataFrame, path: str) -> str:
    """Write an archived export to the new directory ``path`` as CSV files with headers."""
    lines = archive.selectExpr(
        "file_name", f"line_no DIV {LINES_PER_PART} AS part", "line_no", "line"
    )
    headers = lines.where("part > 0").select("file_name", "part").distinct()
    headers = headers.withColumns(
        {"line_no": lit(0), "line": lit(_read_archive_header(archive))}
    )
    parts = lines.unionByName(headers).repartition("file_name", "part")
    sorted_df = parts.sortWithinPartitions("file_name", "part", "line_no").drop(
        "line_no"
    )
    sorted_df.write.partitionBy("file_name", "part").text(path)
    return path


def infer_column_types(records: DataFrame) -> DataFrame:
    """Infer each column's type from all its values, and count its records and nulls.

    A column is ``bigint`` if every non-null value is a digit string, else ``double`` if every one is numeric
    (or all values are null), else ``string``. Lines with too many fields are excluded.
    """
    columns = text_columns(records, exclude=[OVERLONG])
    valid_df = (
        records.where(f"{OVERLONG} IS NULL") if OVERLONG in records.columns else records
    )
    fields = valid_df.selectExpr(
        f"posexplode({array_of(map(quote, columns), 'string')}) AS (place, field)"
    )
    type_rank_sql = f"""CASE
        WHEN field IS NULL THEN -1
        WHEN {parse_digits("field")} IS NOT NULL THEN 0
        WHEN {parse_number("field")} IS NOT NULL THEN 1
        ELSE 2
    END"""
    return aggregate_cells(
        fields.selectExpr("place", f"{type_rank_sql} AS kind"),
        columns,
        "place + 1 AS column_no",
        "CASE max(kind) WHEN 0 THEN 'bigint' WHEN 2 THEN 'string' ELSE 'double' END AS inferred_type",
        "count(kind) AS records",
        "count_if(kind = -1) AS missing_count",
    )


def infer_schema(records: DataFrame, identifiers: Sequence[str] = ()) -> StructType:
    """Infer the schema. Non-integer ``identifiers`` stay strings, because casting to double could alter them."""
    id_columns = set(map(str.lower, identifiers))
    types = {
        name: "string" if name.lower() in id_columns and dtype == "double" else dtype
        for _, name, dtype in sorted(
            infer_column_types(records)
            .select("column_no", "column_name", "inferred_type")
            .collect()
        )
    }
    return StructType.fromDDL(
        ", ".join(f"{quote(name)} {dtype}" for name, dtype in types.items())
    )


def _try_cast_sql(kind: DataType, text: str) -> str:
    if isinstance(kind, IntegralType):
        return parse_whole_number(text, kind.simpleString())
    return f"try_cast({parse_number(text) if isinstance(kind, NumericType) else text} AS {kind.simpleString()})"


def cast_to_schema(records: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to the types in ``schema``. Values that cannot be cast become null."""
    for dtype in dict.fromkeys(
        field.dataType for field in schema if field.dataType != StringType()
    ):
        columns = [field.name for field in schema if field.dataType == dtype]
        records = transform_text_columns(
            records, columns, partial(_try_cast_sql, dtype)
        )
    return records


def flag_quarantined(records: DataFrame) -> DataFrame:
    """Add the ``QUARANTINED`` partition column, which is true for records with too many fields."""
    return records.withColumn(QUARANTINED, col(OVERLONG).isNotNull())


def filter_accepted(table: DataFrame) -> DataFrame:
    """Return the accepted records of a table partitioned by ``QUARANTINED``."""
    return table.where(f"NOT boolean({QUARANTINED})").drop(QUARANTINED, OVERLONG)


def ingest(
    path: str,
    schema: StructType,
    output: Store,
    table: str = "customers",
    multiline: bool = False,
) -> DataFrame:
    """Load CSV files into a typed table, and return its accepted records.

    Records with too many fields are written, with their raw text, to the table's ``quarantined=true`` partition.
    """
    records = cast_to_schema(
        read_files(output.spark, path, schema.names, multiline=multiline), schema
    )
    return filter_accepted(output.write(table, flag_quarantined(records), QUARANTINED))
