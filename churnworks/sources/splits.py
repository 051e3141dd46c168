"""Train and test splits, written by data preparation and read by training.

A split's first column is its key, and it includes the label. Splits are normally stored as two Parquet tables. For
other tools they can be stored as four CSV datasets instead, with features and labels separate. Each includes the
join key, because row order is not preserved across multiple files. The customer id is kept even if it is not the key.
"""

from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from churnworks.functions.values import quote
from churnworks.operators.features import with_clean_label
from churnworks.runtime import run_concurrently
from churnworks.schema import KEY, LABEL, SPLIT, find_column, require_column
from churnworks.sources import raw_export
from churnworks.sources.csv_tables import read_csv, write_csv
from churnworks.sources.store import Store, exists, require_path

SPLIT_NAMES = ("train", "test")

# An empty table stored alongside the CSV datasets to record their schema.
TYPES_TABLE = "split_types"
SIZES_TABLE = "split_sizes"


def _get_id_columns(df: DataFrame) -> list[str]:
    return list(dict.fromkeys([df.columns[0], find_column(df, KEY) or df.columns[0]]))


def _read_split_as_text(store: Store, side: str) -> DataFrame:
    """Read one split's features and label as strings, from directories or single ``.csv`` files."""

    def read_dataset(name: str) -> DataFrame:
        path = store.path(
            f"{name}.csv" if exists(store.spark, store.path(f"{name}.csv")) else name
        )
        return raw_export.read_csv_strict(
            store.spark, require_path(store.spark, path, f"CSV data set '{name}'")
        )

    features = read_dataset(f"{side}_features")
    labels = read_dataset(f"{side}_labels")
    join_key = require_column(labels, features.columns[0])
    return features.join(
        with_clean_label(labels).select(quote(join_key), LABEL), join_key
    )


class Splits(NamedTuple):
    train: DataFrame
    test: DataFrame

    @property
    def key(self) -> str:
        return self.train.columns[0]

    @property
    def identifiers(self) -> list[str]:
        """The key column, followed by the customer id column if it is different."""
        return _get_id_columns(self.train)

    @classmethod
    def of(cls, train: DataFrame, test: DataFrame) -> Self:
        """Create splits from two DataFrames, aligning the test columns with the training columns."""
        require_column(train, LABEL)
        return cls(
            train,
            test.selectExpr(
                *[quote(require_column(test, name)) for name in train.columns]
            ),
        )

    @classmethod
    def unstack(cls, stacked_df: DataFrame) -> Self:
        """Separate a DataFrame into train and test by its ``split`` column."""
        return cls(
            *[
                stacked_df.where(col(SPLIT) == split).drop(SPLIT)
                for split in SPLIT_NAMES
            ]
        )

    def stacked(self) -> DataFrame:
        """Union both splits into one DataFrame, with ``split`` as its first column."""
        train, test = (
            df.selectExpr(f"'{split}' AS {SPLIT}", "*")
            for split, df in zip(SPLIT_NAMES, self)
        )
        return train.unionByName(test)

    @classmethod
    def load(cls, store: Store) -> Self:
        return cls.of(
            *run_concurrently(
                store.spark,
                [partial(store.read, f"cohort_{split}") for split in SPLIT_NAMES],
            )
        )

    def save(self, store: Store) -> Self:
        """Write both splits, overwriting existing ones, and return them read back from storage."""
        return type(self)(
            *store.write_all(
                {f"cohort_{split}": df for split, df in zip(SPLIT_NAMES, self)}
            ).values()
        )

    @classmethod
    def load_csv(cls, store: Store) -> Self:
        """Read the four CSV datasets, all of which must exist, and join features to labels on the key.

        If no schema was saved, it is inferred from the training split.
        """
        if not store.has(TYPES_TABLE):
            text_splits = cls.of(
                *run_concurrently(
                    store.spark,
                    [
                        partial(_read_split_as_text, store, split)
                        for split in SPLIT_NAMES
                    ],
                )
            )
            with Store.temporary(store.spark, "text-splits") as temp_store:
                # Inference and casting both scan the training split, so materialize it to parse and join only once.
                parsed = text_splits._replace(
                    train=temp_store.write("train", text_splits.train)
                )
                return parsed._with_inferred_types().save(
                    Store.scratch(store.spark, "typed-splits")
                )
        schema_df = store.read(TYPES_TABLE)
        join_key = schema_df.columns[0]
        label = require_column(schema_df, LABEL)

        def read_split(side: str) -> DataFrame:
            features = read_csv(store, f"{side}_features", schema_df.drop(LABEL).schema)
            labels = read_csv(
                store,
                f"{side}_labels",
                schema_df.select(*map(quote, _get_id_columns(schema_df)), label).schema,
            )
            return features.join(labels.select(quote(join_key), label), join_key)

        return cls(*map(read_split, SPLIT_NAMES))

    def _with_inferred_types(self) -> Self:
        schema = raw_export.infer_schema(self.train, self.identifiers)
        # A feature with only integers in the training split may still have fractional values in the test split.
        integer_features = {
            field.name for field in schema if field.dataType == LongType()
        }.difference(self.identifiers)
        widened_schema = StructType(
            [
                StructField(f.name, DoubleType()) if f.name in integer_features else f
                for f in schema
            ]
        )
        return type(self)(
            raw_export.cast_to_schema(self.train, schema),
            raw_export.cast_to_schema(self.test, widened_schema),
        )

    def save_csv(self, store: Store, with_types: bool = True) -> None:
        """Write the four CSV datasets, overwriting existing ones, and save the split sizes to ``SIZES_TABLE``."""
        feature_count = len(self.train.columns) - len(self.identifiers) - 1
        train_size, test_size = (
            df.selectExpr(
                f"'{split}' AS {SPLIT}",
                "count(*) AS row_count",
                f"{feature_count} AS feature_count",
            )
            for split, df in zip(SPLIT_NAMES, self)
        )
        tables = {SIZES_TABLE: train_size.union(test_size)} | (
            {TYPES_TABLE: self.train.limit(0)} if with_types else {}
        )
        actions = [partial(store.write_all, tables)]
        for split, df in zip(SPLIT_NAMES, self):
            actions += [
                partial(write_csv, df.drop(LABEL), store, f"{split}_features"),
                partial(
                    write_csv,
                    df.select(*map(quote, self.identifiers), LABEL),
                    store,
                    f"{split}_labels",
                ),
            ]
        run_concurrently(store.spark, actions)
