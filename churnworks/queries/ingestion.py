"""CSV ingestion and export queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnworks.schema import CUSTOMER_SCHEMA
from churnworks.sources import raw_export
from churnworks.sources.csv_tables import read_csv, write_csv
from churnworks.sources.splits import Splits
from churnworks.sources.store import Store


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the archived export files and load them as a typed table, setting overlong lines aside."""
    output_store = Store.scratch(spark, "ingest")
    files = raw_export.restore_files(
        Store(spark, folder).read("retail_csv"), output_store.path("export")
    )
    return raw_export.ingest(files, StructType.fromDDL(CUSTOMER_SCHEMA), output_store)


def csv_infer_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each export column's type from all its values, and report its record and missing-value counts."""
    return raw_export.infer_column_types(
        raw_export.read_archive(Store(spark, folder).read("retail_csv"))
    )


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the customers as CSV with a header row, and read the files back."""
    customers = Store(spark, folder).read("retail_customers")
    output_store = Store.scratch(spark, "export")
    write_csv(customers, output_store, "customers")
    return read_csv(output_store, "customers", customers.schema)


def csv_multiline_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Export the customers as CSV, including multiline notes, and re-ingest the files as a raw export."""
    output_store = Store.scratch(spark, "reingest")
    write_csv(Store(spark, folder).read("retail_customers"), output_store, "export")
    return raw_export.ingest(
        output_store.path("export"),
        StructType.fromDDL(CUSTOMER_SCHEMA),
        output_store,
        multiline=True,
    )


def split_store_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Save both splits as feature and label CSVs, reload them with the labels matched up, and return their union."""
    csv_store = Store.scratch(spark, "splits")
    Splits.load(Store(spark, folder)).save_csv(csv_store)
    return Splits.load_csv(csv_store).stacked()
