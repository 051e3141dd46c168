"""Name-based detection of columns that cause target leakage.

These columns are either derived from churn or only known after it, so a model that used them would score well in
evaluation but have no predictive value. Note that ``spendperday`` is derived from ``recency`` but matches no rule
here; add it with ``LeakRules.plus`` to exclude it from training.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_contains, lower

from churnworks.functions.values import quote
from churnworks.operators.features import nullify_missing
from churnworks.runtime import small_table
from churnworks.schema import KEY, LABEL, feature_columns, require_column

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LeakRules:
    """Flags a column as leaking if its lowercase name equals one of ``names`` or contains one of ``keywords``."""

    names: tuple[str, ...] = ()
    keywords: tuple[str, ...] = ()

    def plus(self, *keywords: str) -> Self:
        return type(self)(self.names, (*self.keywords, *map(str.lower, keywords)))

    def matches(self, name: str) -> bool:
        lowered = name.lower()
        return lowered in self.names or any(
            keyword in lowered for keyword in self.keywords
        )

    def matches_column(self, name: Column) -> Column:
        """Column expression version of ``matches``, for names stored in a DataFrame, as in a very wide encoding."""
        lowered = lower(name)
        conditions = [
            lowered.isin(*self.names),
            *[lowered.contains(keyword) for keyword in self.keywords],
        ]
        return array_contains(array(*conditions), True)


# Names and keywords of the leaking columns dropped during data preparation.
PREPARATION_LEAKS = LeakRules(
    names=(
        "customerid",
        "recency",
        "favoriteseason",
        "customertenuredays",
        "preferredmonth",
    ),
    keywords=(
        "churn",
        "risk",
        "accountstatus",
        "customertype",
        "perdu",
        "closed",
        "loyaltylevel",
        "rfmsegment",
        "spendingcat",
        "satisfaction",
        "supportticket",
    ),
)

# Training and scoring are stricter: the exact names count as keywords too, which catches ``recencyratio``.
TRAINING_LEAKS = PREPARATION_LEAKS.plus(*PREPARATION_LEAKS.names)

NO_LEAKS = LeakRules()


def drop_leaks(
    df: DataFrame, rules: LeakRules, keep: Iterable[str] = (KEY, LABEL)
) -> DataFrame:
    """Drop and log the leaking columns. Columns in ``keep`` are preserved because they are not features."""
    leaking_columns = [
        name for name in feature_columns(df, keep) if rules.matches(name)
    ]
    log.info("Leaking columns removed: %s", ", ".join(leaking_columns) or "none")
    return df.drop(*leaking_columns)


def leak_report(
    df: DataFrame, rules: LeakRules, keep: Iterable[str] = (KEY, LABEL)
) -> DataFrame:
    """Return a DataFrame with the ``column_name`` of each column that ``drop_leaks`` removes."""
    return small_table(
        df.sparkSession,
        zip(filter(rules.matches, feature_columns(df, keep))),
        "column_name string",
    )


def separate_label(df: DataFrame, key: str = KEY) -> DataFrame:
    """Order the columns as key, features, label, and convert missing values to null. The label must exist."""
    columns = [
        require_column(df, key),
        *feature_columns(df, (key, LABEL)),
        require_column(df, LABEL),
    ]
    return nullify_missing(df.selectExpr(*map(quote, columns)))
