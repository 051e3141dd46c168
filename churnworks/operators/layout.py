"""Feature vector layout: the encoded features and the slot assigned to each.

A feature has a name, a ``slot``, a source column and one of three kinds:

* ``onehot``: 1 if the value equals the feature's single category, else 0.
* ``ordinal``: the value's index in the feature's categories; -1 if it is null or not listed.
* ``remainder``: the numeric value, passed through; 0 if it is missing.

A layout is a list of ``Feature`` or, for high-cardinality data, a DataFrame with the same columns plus
``first_code``. There, an ordinal's categories span several rows, each starting at its ``first_code``.
A feature whose name matches a target leakage rule has no slot.
"""

import itertools
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import BooleanType, NumericType

from churnworks.functions.values import array_of, int_array, quote
from churnworks.operators.leaks import LeakRules
from churnworks.operators.numbering import number_rows
from churnworks.runtime import materialize, small_table
from churnworks.schema import columns_of_type, text_columns

# Maximum number of categories to hold on the driver and inline in query plans.
INLINE_CATEGORIES = 300

LAYOUT_SCHEMA = "feature string, slot int, kind string, source_column string, categories array<string>"


class Feature(NamedTuple):
    feature: str
    slot: int | None
    kind: str
    source_column: str
    categories: list[str]


class SourceColumn(NamedTuple):
    """A column to encode. ``stem`` is its feature name or, for one-hot features, the prefix before the category."""

    place: int
    kind: str
    source_column: str
    stem: str


def list_sources(
    features: DataFrame, ordinals: Iterable[str], kind_in_name: bool
) -> list[SourceColumn]:
    """List the columns to encode: one-hot, then ordinal, then numeric, each in schema order."""
    ordinals, string_columns = set(map(str.lower, ordinals)), text_columns(
        features, exclude=()
    )
    columns = [
        *[
            ("onehot", name, f"{name}_")
            for name in string_columns
            if name.lower() not in ordinals
        ],
        *[
            ("ordinal", name, name)
            for name in string_columns
            if name.lower() in ordinals
        ],
        *[
            ("remainder", name, name)
            for name in columns_of_type(
                features, (NumericType, BooleanType), exclude=()
            )
        ],
    ]
    return [
        SourceColumn(
            index, kind, name, f"{kind}__{base_name}" if kind_in_name else base_name
        )
        for index, (kind, name, base_name) in enumerate(columns)
    ]


def fit_layout(
    features: DataFrame,
    sources: Sequence[SourceColumn],
    orders: Mapping[str, Sequence[str]],
    rules: LeakRules,
) -> list[Feature] | DataFrame:
    """Build the layout for ``sources``, sorting categories by code point unless ``orders`` specifies them."""
    orders = {name.lower(): list(order) for name, order in orders.items()}
    explicit = {
        s.place: orders[s.source_column.lower()]
        for s in sources
        if s.source_column.lower() in orders
    }
    value_exprs = [
        "NULL" if s.place in explicit else quote(s.source_column)
        for s in sources
        if s.kind != "remainder"
    ]
    exploded_df = features.selectExpr(
        f"posexplode({array_of(value_exprs, 'string')}) AS (place, category)"
    )
    learned = exploded_df.where("category IS NOT NULL").distinct()

    rows = learned.limit(INLINE_CATEGORIES + 1).collect()
    if len(rows) <= INLINE_CATEGORIES:
        groups = itertools.groupby(sorted(rows), key=lambda row: row.place)
        vocabulary = {index: [row.category for row in group] for index, group in groups}
        return _build_layout_list(sources, vocabulary | explicit, rules)

    predefined = [
        (index, category, code)
        for index, order in explicit.items()
        for code, category in enumerate(order)
    ]
    predefined = small_table(
        features.sparkSession, predefined, "place int, category string, given_code int"
    )
    return _build_layout_table(
        sources,
        materialize(learned.unionByName(predefined, allowMissingColumns=True)),
        rules,
    )


def _build_layout_list(
    sources: Sequence[SourceColumn],
    vocabulary: Mapping[int, list[str]],
    rules: LeakRules,
) -> list[Feature]:
    layout, slots = [], itertools.count()
    for index, kind, column, base_name in sources:
        categories = vocabulary.get(index, [])
        feature_specs = (
            [(base_name + c, [c]) for c in categories]
            if kind == "onehot"
            else [(base_name, categories)]
        )
        for name, feature_categories in feature_specs:
            layout.append(
                Feature(
                    name,
                    None if rules.matches(name) else next(slots),
                    kind,
                    column,
                    feature_categories,
                )
            )
    return layout


def _build_layout_table(
    sources: Sequence[SourceColumn], vocabulary: DataFrame, rules: LeakRules
) -> DataFrame:
    """Number the categories within each column, then offset its slots by the width of the preceding columns."""
    columns = small_table(
        vocabulary.sparkSession,
        sources,
        "place int, kind string, source_column string, stem string",
    )
    without_categories = columns.select("place").join(
        vocabulary.select("place").distinct(), "place", "left_anti"
    )
    features = (
        vocabulary.unionByName(without_categories, allowMissingColumns=True)
        .join(broadcast(columns), "place")
        .withColumn("feature", expr("IF(kind = 'onehot', stem || category, stem)"))
        .where("feature IS NOT NULL")
        .withColumn("leaked", rules.matches_column(col("feature")))
    )
    numbered = number_rows(
        materialize(features),
        "number",
        by=["place", "leaked"],
        order=["given_code", "category"],
    )
    numbered = numbered.withColumn(
        "offset", expr("IF(kind = 'onehot', int(number) - 1, 0)")
    )

    widths = dict(
        numbered.where("NOT leaked").groupBy("place").agg(F.max("offset") + 1).collect()
    )
    start_slots = itertools.accumulate(
        (widths.get(source.place, 0) for source in sources), initial=0
    )
    layout = numbered.selectExpr(
        "feature",
        f"IF(leaked, NULL, {int_array(start_slots)}[place] + `offset`) AS slot",
        "kind",
        "source_column",
        "array_compact(array(category)) AS categories",
        "IF(kind = 'ordinal', int(number) - 1, 0) AS first_code",
    )
    return materialize(layout)


def collect_if_small(table: DataFrame) -> list[Feature] | DataFrame:
    """Collect a stored layout to the driver if it is small. The size check collects only a bounded amount of data."""
    max_rows = 2 * INLINE_CATEGORIES
    truncated_df = table.withColumn(
        "categories", F.slice("categories", 1, INLINE_CATEGORIES + 1)
    )
    rows = truncated_df.limit(max_rows + 1).collect()
    too_large = (
        len(rows) > max_rows
        or sum(len(row.categories) for row in rows) > INLINE_CATEGORIES
    )
    if too_large or any(row.first_code for row in rows):
        return table
    return [Feature(*[row[name] for name in Feature._fields]) for row in rows]
