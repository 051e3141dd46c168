"""Exchange tables with other tools as CSV with a header row, using options that round-trip losslessly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnworks.functions.values import quote
from churnworks.operators.features import nullify_missing
from churnworks.schema import require_column
from churnworks.sources import raw_export
from churnworks.sources.store import Store, require_path

# Strings may contain line breaks, so the files are not splittable; small files preserve read parallelism.
ROWS_PER_FILE = 250_000

LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
}


def write_csv(df: DataFrame, store: Store, name: str) -> None:
    """Write or overwrite the CSV dataset ``name``. Missing values and empty strings become empty fields."""
    writer = nullify_missing(df).write.options(
        **LOSSLESS_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(store.output_path(name), mode="overwrite")


def read_csv(store: Store, name: str, schema: StructType) -> DataFrame:
    """Read a dataset written by ``write_csv``, failing if a header or value does not match the schema."""
    reader = store.spark.read.options(
        **LOSSLESS_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.schema(schema).csv(
        require_path(store.spark, store.path(name), f"CSV data set '{name}'")
    )


def read_for_scoring(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Read an external CSV, inferring types only for ``keys``.

    The other columns remain strings, which the model parses according to their training types.
    """
    records = raw_export.read_csv_strict(spark, path)
    key_values = records.select([quote(require_column(records, name)) for name in keys])
    return raw_export.cast_to_schema(
        records, raw_export.infer_schema(key_values, identifiers=keys)
    )
