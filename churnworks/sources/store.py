"""A directory of named Parquet tables, on any file system that Spark supports."""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnworks.runtime import run_concurrently, get_checkpoint_dir

# Matches the entries Spark writes to an output directory: data files, commit markers and partition directories.
SPARK_OUTPUT_ENTRY = re.compile(r"part-\d+|[_.]|\w+=")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return ``path`` if it exists; otherwise raise a FileNotFoundError that includes ``description``."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{description} not found at {path}")
    return path


def get_path_fingerprint(spark: SparkSession, path: str) -> tuple[int, int | None]:
    """Return a metadata-only fingerprint that changes when a file at or below ``path`` is added, removed or rewritten."""
    files = spark.read.load(
        require_path(spark, path, "Input"), "binaryFile", recursiveFileLookup=True
    )
    return tuple(
        files.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
    )


@dataclass(frozen=True)
class Store:
    """Storage for data, models and reports. Table ``name`` is stored at ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Self:
        """Return a new, empty store in the cluster's shared checkpoint directory."""
        return cls(spark, get_checkpoint_dir(spark)).child(
            f"{prefix}-{uuid.uuid4().hex}"
        )

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession, prefix: str) -> Iterator[Self]:
        """Yield a scratch store that is deleted on exit. DataFrames that read from it must not outlive the block."""
        store = cls.scratch(spark, prefix)
        try:
            yield store
        finally:
            store.discard()

    def discard(self) -> None:
        """Recursively delete the directory. Use only on directories created by the current job."""
        fs, hadoop_path = _resolve_hadoop_path(self.spark, self.folder)
        fs.delete(hadoop_path, True)

    @property
    def uri(self) -> str:
        """The directory's fully qualified URI, for readers that do not know Spark's default file system."""
        fs, hadoop_path = _resolve_hadoop_path(self.spark, str(self.folder))
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}"

    def table_path(self, name: str) -> str:
        return self.path(f"{name}.parquet")

    def child(self, name: str) -> Self:
        return type(self)(self.spark, self.path(name))

    def children(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        fs, hadoop_path = _resolve_hadoop_path(self.spark, str(self.folder))
        if not fs.exists(hadoop_path):
            return []
        return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]

    def output_path(self, name: str) -> str:
        """Return a path that is safe to overwrite. Raise FileExistsError if it holds anything but Spark output."""
        unexpected_entries = [
            entry
            for entry in self.child(name).children()
            if not SPARK_OUTPUT_ENTRY.match(entry)
        ]
        if unexpected_entries:
            raise FileExistsError(
                f"Not replacing {self.path(name)}: '{unexpected_entries[0]}' is not the output of a job"
            )
        return self.path(name)

    def has(self, name: str) -> bool:
        return exists(self.spark, self.table_path(name))

    def read(self, name: str, schema: str | StructType | None = None) -> DataFrame:
        """Read a table, which must exist. Passing ``schema`` avoids a schema inference job."""
        path = require_path(self.spark, self.table_path(name), f"Table '{name}'")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(path)

    def write(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write a table, overwriting any existing one, and return it read back from storage."""
        path = self.output_path(f"{name}.parquet")
        df.write.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """``write`` several tables concurrently."""
        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark,
                    [partial(self.write, *table) for table in tables.items()],
                ),
            )
        )

    def mark(self, marker: str, content: str = "") -> None:
        """Write a marker file to signal to readers that all preceding writes are complete."""
        fs, hadoop_path = _resolve_hadoop_path(self.spark, self.path(marker))
        with closing(fs.create(hadoop_path)) as file:
            file.write(content.encode())

    def is_marked(self, marker: str) -> bool:
        return exists(self.spark, self.path(marker))

    def note(self, marker: str) -> str | None:
        """Return the content of a marker file, or None if it does not exist."""
        if not self.is_marked(marker):
            return None
        fs, hadoop_path = _resolve_hadoop_path(self.spark, self.path(marker))
        with closing(fs.open(hadoop_path)) as file:
            return file.readAllBytes().decode()
