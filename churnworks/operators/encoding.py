"""Encoding of categorical and numeric columns as indexed features for the random forest.

See ``layout`` for the feature kinds. A feature is 0 for every row if its source column is missing, and strings
are always matched exactly. Features are stored by slot (vector index) rather than as named columns, because their
names contain category values and may differ only in case, while Spark column names are case-insensitive.
"""

from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, map_from_entries

from churnworks.functions.values import (
    array_of,
    as_number,
    as_text,
    int_array,
    quote,
    text_literal,
    with_sql_columns,
)
from churnworks.operators.joins import Lookup
from churnworks.operators.layout import (
    LAYOUT_SCHEMA,
    Feature,
    collect_if_small,
    fit_layout,
    list_sources,
)
from churnworks.operators.leaks import NO_LEAKS, TRAINING_LEAKS, LeakRules, drop_leaks
from churnworks.runtime import materialize, small_table
from churnworks.schema import KEY, LABEL, ORDINAL_FEATURES, find_column
from churnworks.sources.store import Store

FEATURES_COLUMN = "features"
CELLS_COLUMN = "_cells"
CELL_TYPE = "struct<slot: int, value: double>"


class _InputColumns(NamedTuple):
    """The encoder's input columns. A column in ``only_if`` is treated as absent where its SQL condition is false."""

    table: DataFrame
    only_if: Mapping[str, str]

    def where_present(self, column: str, value: str) -> str:
        condition = self.only_if.get(find_column(self.table, column))
        return value if condition is None else f"IF({condition}, {value}, 0D)"


class _Cell(NamedTuple):
    """A sparse vector entry. ``slot`` and ``value`` are SQL; ``slot`` evaluates to one of ``slots``, or -1 for none."""

    slots: list[int]
    slot: str
    value: str


def _category_index(categories: Sequence[str], value_sql: str) -> str:
    """Build SQL for a value's zero-based index in ``categories``, or -1 if it is null or unknown."""
    return f"int(coalesce(array_position({array_of(map(text_literal, categories), 'string')}, {value_sql}), 0)) - 1"


def _inline_cells(
    features: Iterable[Feature], inputs: _InputColumns
) -> Iterator[_Cell]:
    """Yield cell expressions. A column's one-hot features share a cell, so each row needs one lookup per column."""
    onehot_slots = defaultdict(dict)
    occurrences = Counter()
    for _, slot, kind, column, categories in features:
        if slot is None or find_column(inputs.table, column) is None:
            continue
        if kind == "onehot":
            # Each additional one-hot feature for the same category needs its own cell.
            occurrences[column, categories[0]] += 1
            onehot_slots[column, occurrences[column, categories[0]]][
                categories[0]
            ] = slot
        elif kind == "ordinal":
            code = _category_index(categories, as_text(inputs.table, column))
            yield _Cell(
                [slot], str(slot), inputs.where_present(column, f"double({code})")
            )
        else:
            number = as_number(inputs.table, column)
            yield _Cell(
                [slot],
                str(slot),
                inputs.where_present(column, f"coalesce({number}, 0D)"),
            )
    for (column, _), slots in onehot_slots.items():
        slot = f"coalesce(get({int_array(slots.values())}, {_category_index(list(slots), as_text(inputs.table, column))}), -1)"
        yield _Cell(list(slots.values()), slot, inputs.where_present(column, "1D"))


def _with_joined_cells(
    df: DataFrame, layout_df: DataFrame, inputs: _InputColumns
) -> DataFrame:
    """Append ``CELLS_COLUMN`` by joining categories to the layout table, one source column at a time."""
    active_df = layout_df.where("slot IS NOT NULL")
    categories_df = active_df.selectExpr(
        "*", "posexplode(categories) AS (code, _category)"
    )

    def join_vocab(
        rows_df: DataFrame, column: str, vocab_df: DataFrame, agg_sql: str
    ) -> DataFrame:
        lookup = Lookup(
            vocab_df.groupBy("_category").agg(expr(f"{agg_sql} AS _found")),
            ["_category"],
        )
        rows_df = with_sql_columns(
            rows_df, {"_category": as_text(inputs.table, column)}
        )
        # A shuffle lookup scans its input several times; materialize it so rescans don't multiply across columns.
        return lookup.attach(
            rows_df
            if lookup.fits_broadcast or rows_df.isStreaming
            else materialize(rows_df)
        )

    arrays = [array_of([], CELL_TYPE)]
    temp_columns = []
    sources = (
        active_df.selectExpr("kind", "source_column", "IF(kind = 'onehot', -1, slot)")
        .distinct()
        .collect()
    )
    for kind, column, slot in sorted(
        row for row in sources if find_column(inputs.table, row.source_column)
    ):
        name = f"_found{len(arrays)}"
        value = f"coalesce({as_number(inputs.table, column)}, 0D)"
        temp_columns.append(name)
        if kind == "onehot":
            vocab_df = categories_df.where(
                (col("source_column") == column) & (col("kind") == kind)
            )
            df = join_vocab(
                df, column, vocab_df, "collect_list(slot)"
            ).withColumnRenamed("_found", name)
            slots = f"coalesce({name}, array())"
            value = inputs.where_present(column, "1D")
            arrays.append(
                f"CAST(arrays_zip({slots}, array_repeat({value}, size({slots}))) AS array<{CELL_TYPE}>)"
            )
            continue
        if kind == "ordinal":
            vocab_df = categories_df.where(col("slot") == slot)
            df = join_vocab(
                df, column, vocab_df, "min(first_code + code)"
            ).withColumnRenamed("_found", name)
            value = f"coalesce({name}, -1D)"
        arrays.append(
            array_of(
                [f"struct({slot}, {inputs.where_present(column, value)})"], CELL_TYPE
            )
        )
    # A single concat without lambdas supports codegen; one concat per column would recopy the earlier cells each time.
    return with_sql_columns(df, {CELLS_COLUMN: f"concat({', '.join(arrays)})"}).drop(
        "_category", *temp_columns
    )


@dataclass(frozen=True)
class Encoder:
    """A feature encoder backed by a fitted ``layout`` table. Small layouts are also held as a list in ``inline``."""

    layout: DataFrame
    inline: list[Feature] | None

    @classmethod
    def of(cls, spark: SparkSession, layout: list[Feature] | DataFrame) -> Self:
        if isinstance(layout, DataFrame):
            return cls(layout, None)
        return cls(
            small_table(spark, layout, LAYOUT_SCHEMA).selectExpr(
                "*", "0 AS first_code"
            ),
            layout,
        )

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        key: str = KEY,
        rules: LeakRules = TRAINING_LEAKS,
        ordinals: Iterable[str] = ORDINAL_FEATURES,
        orders: Mapping[str, Sequence[str]] | None = None,
        kind_in_name: bool = True,
    ) -> Self:
        """Fit an encoder on every column except the key and the label.

        The leakage ``rules`` are applied first to columns, then to full feature names, including the category.
        ``orders`` overrides the default alphabetical category order of ordinal columns.
        """
        features_df = drop_leaks(train.drop(key, LABEL), rules, keep=())
        orders = orders or {}
        sources = list_sources(features_df, [*ordinals, *orders], kind_in_name)
        return cls.of(
            train.sparkSession, fit_layout(features_df, sources, orders, rules)
        )

    @classmethod
    def dummies(cls, df: DataFrame, key: str = KEY) -> Self:
        """Fit one-hot features named ``<column>_<value>`` on ``df``'s categories, for use without a trained model."""
        return cls.fit(df, key, rules=NO_LEAKS, ordinals=(), kind_in_name=False)

    def save(self, store: Store) -> None:
        layout_df = (
            self.layout if self.inline is None else self.layout.drop("first_code")
        )
        store.write("saved_encoder", layout_df.where("slot IS NOT NULL"))

    @classmethod
    def load(cls, store: Store) -> Self:
        return cls.from_table(
            store.read("saved_encoder", f"{LAYOUT_SCHEMA}, first_code int")
        )

    @classmethod
    def from_table(cls, layout_df: DataFrame) -> Self:
        return cls.of(
            layout_df.sparkSession, collect_if_small(layout_df.fillna(0, "first_code"))
        )

    def narrowed_to(self, features_df: DataFrame) -> Self:
        """Prune a large vocabulary to the ``feature`` names in ``features_df``. Inline encoders are returned as is."""
        if self.inline is not None:
            return self
        pruned_df = self.layout.join(
            features_df.select("feature").distinct(), "feature", "left_semi"
        )
        return type(self)(materialize(pruned_df), None)

    @property
    def names(self) -> DataFrame:
        """The ``feature, slot`` mapping for every feature that has a slot."""
        return self.layout.where("slot IS NOT NULL AND first_code = 0").select(
            "feature", "slot"
        )

    def locate(self, names: Collection[str]) -> dict[str, tuple[int, str]]:
        """Look up slots and source columns by feature name, omitting unknown features."""
        rows = self.inline
        if rows is None:
            names_df = small_table(
                self.layout.sparkSession, zip(names), "feature string"
            )
            rows = (
                self.layout.where("first_code = 0")
                .drop("categories")
                .join(names_df, "feature", "left_semi")
                .collect()
            )
        return {
            row.feature: (row.slot, row.source_column)
            for row in rows
            if row.slot is not None
        }

    @cached_property
    def width(self) -> int:
        if self.inline is None:
            summary_df = self.names.selectExpr(
                "coalesce(max(slot), -1)", "count(*) = count(DISTINCT feature)"
            )
            max_slot, has_unique_names = summary_df.first()
        else:
            slots = {
                row.slot: row.feature for row in self.inline if row.slot is not None
            }
            max_slot = max(slots, default=-1)
            has_unique_names = len(slots) == len(set(slots.values()))
        if not has_unique_names:
            raise ValueError(
                "Two features have the same name; rename one of their source columns"
            )
        return max_slot + 1

    def source_columns(self) -> dict[str, bool]:
        """Map each source column to whether it is categorical."""
        rows = (
            self.inline
            or self.layout.select("source_column", "kind").distinct().collect()
        )
        categorical_columns = {
            row.source_column for row in rows if row.kind != "remainder"
        }
        return {
            row.source_column: row.source_column in categorical_columns for row in rows
        }

    def describe(self) -> DataFrame:
        """Return one row per feature, including leaking features, with its source column's vocabulary size."""
        vocab_sizes_df = self.layout.groupBy("source_column").agg(
            expr("sum(size(categories)) AS size")
        )
        features_df = self.layout.where("first_code = 0").join(
            broadcast(vocab_sizes_df), "source_column"
        )
        return features_df.selectExpr(
            "feature",
            "kind",
            "source_column",
            "IF(kind = 'remainder', NULL, size) AS category_count",
            "slot IS NULL AS leaked",
            "slot",
        )

    def with_cells(
        self,
        df: DataFrame,
        inputs: Sequence[str] | None = None,
        only_if: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Append ``CELLS_COLUMN``, each row's sparse (slot, value) entries, reading only the ``inputs`` columns.

        There is about one entry per source column, regardless of layout width. Entries with slot -1 are ignored.
        ``only_if`` maps optional columns to SQL conditions; a column is treated as absent unless its condition holds.
        """
        input_columns = _InputColumns(
            df if inputs is None else df.selectExpr(*map(quote, inputs)), only_if or {}
        )
        if self.inline is None:
            return _with_joined_cells(df, self.layout, input_columns)
        cells = [
            f"struct({cell.slot}, {cell.value})"
            for cell in _inline_cells(self.inline, input_columns)
        ]
        return with_sql_columns(df, {CELLS_COLUMN: array_of(cells, CELL_TYPE)})

    def with_vector(
        self, df: DataFrame, inputs: Sequence[str] | None = None
    ) -> DataFrame:
        """Append ``FEATURES_COLUMN``, a dense ``array<double>`` in slot order, for callers that need explicit zeros."""
        input_columns = _InputColumns(
            df if inputs is None else df.selectExpr(*map(quote, inputs)), {}
        )
        if self.inline is None:
            sparse_df = self.with_cells(df, inputs).withColumn(
                CELLS_COLUMN, map_from_entries(CELLS_COLUMN)
            )
            dense = f"transform(array_repeat(0D, {self.width}), (zero, slot) -> coalesce({CELLS_COLUMN}[slot], zero))"
            return with_sql_columns(sparse_df, {FEATURES_COLUMN: dense}).drop(
                CELLS_COLUMN
            )

        slot_exprs, values = {}, ["0D"] * self.width
        for i, cell in enumerate(_inline_cells(self.inline, input_columns)):
            slot_exprs[f"_slot{i}"] = cell.slot
            for slot in cell.slots:
                values[slot] = f"IF(_slot{i} = {slot}, {cell.value}, 0D)"
        return with_sql_columns(
            with_sql_columns(df, slot_exprs), {FEATURES_COLUMN: array_of(values)}
        ).drop(*slot_exprs)

    def cells(
        self, df: DataFrame, id_columns: Sequence[str], zeros: bool = False
    ) -> DataFrame:
        """Return the feature matrix in long format, as ``id_columns`` plus ``feature, slot, value``."""
        id_columns = list(map(quote, id_columns))
        if zeros:
            cells_df = self.with_vector(df).selectExpr(
                *id_columns, f"posexplode({FEATURES_COLUMN}) AS (slot, value)"
            )
        else:
            cells_df = (
                self.with_cells(df)
                .selectExpr(*id_columns, f"inline_outer({CELLS_COLUMN})")
                .where("slot >= 0 AND value != 0")
            )
        if self.inline is None:
            return (
                Lookup(self.names, ["slot"])
                .attach(cells_df)
                .selectExpr(*id_columns, "feature", "slot", "value")
            )
        names_by_slot = {row.slot: text_literal(row.feature) for row in self.inline}
        names = array_of(
            [names_by_slot.get(slot, "NULL") for slot in range(self.width)], "string"
        )
        return cells_df.selectExpr(
            *id_columns, f"{names}[slot] AS feature", "slot", "value"
        )
