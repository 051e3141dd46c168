"""SQL expression builders for missing values, blank strings and numeric parsing.

These helpers are applied to every column of wide tables, so they build SQL strings for ``selectExpr``. That takes
one JVM call per column, whereas Column objects would take one per operator.
"""

import math
import sys
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, StringType

from churnworks.schema import find_column

NUMERIC_PATTERN = r"^ *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
INTEGER_PATTERN = r"^ *[+-]?[0-9]++ *\z"


def quote(name: str) -> str:
    """Quote a column name as an SQL identifier. The name may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Format text as an SQL string literal. The dollar sign is escaped because Spark would expand ``${...}``."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def number_literal(number: float) -> str:
    """Format a number as a full-precision SQL double."""
    return f"({float(number)!r}D)" if math.isfinite(number) else f"double('{number}')"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinities with null. One comparison suffices because Spark orders NaN above infinity."""
    return f"IF(abs({number}) <= {sys.float_info.max}D, {number}, NULL)"


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or only spaces."""
    return f"coalesce(trim({text}) = '', true)"


def parse_number(text: str) -> str:
    """Parse a plain, finite decimal number. Other text, such as ``240d`` or ``1,480.20``, becomes null."""
    return f"CASE WHEN {text} RLIKE r'{NUMERIC_PATTERN}' THEN {finite_or_null(f'try_cast({text} AS double)')} END"


def parse_digits(text: str, sql_type: str = "bigint") -> str:
    """Parse an optionally signed digit string as ``sql_type``. Other text and out-of-range values become null."""
    return f"CASE WHEN {text} RLIKE r'{INTEGER_PATTERN}' THEN try_cast({text} AS {sql_type}) END"


def parse_whole_number(text: str, sql_type: str = "bigint") -> str:
    """Like ``parse_digits``, but also parse ``41.0`` and ``4.1e1`` as 41. ``41.5`` becomes null."""
    decimal_expr = f"try_cast({text} AS decimal(38, 19))"
    return f"""CASE
        WHEN {text} RLIKE r'{INTEGER_PATTERN}' THEN try_cast({text} AS {sql_type})
        WHEN {text} RLIKE r'{NUMERIC_PATTERN}' THEN CASE
            WHEN double({text}) = 0 THEN CAST(0 AS {sql_type})
            WHEN abs(double({text})) >= 1 AND {decimal_expr} % 1 = 0 THEN try_cast({decimal_expr} AS {sql_type})
        END
    END"""


def null_if_missing(df: DataFrame, name: str) -> str:
    """Replace NaN and infinities in the column with null, preserving its type."""
    is_float = isinstance(df.schema[name].dataType, (DoubleType, FloatType))
    return finite_or_null(quote(name)) if is_float else quote(name)


def as_number(df: DataFrame, name: str) -> str:
    """Cast the column to double. The result is null for invalid or non-finite values, or if the column is missing."""
    column = find_column(df, name)
    if column is None:
        return "double(NULL)"
    if isinstance(df.schema[column].dataType, StringType):
        return parse_number(quote(column))
    return f"double({null_if_missing(df, column)})"


def as_text(df: DataFrame, name: str) -> str:
    """Cast the column to string. The result is null if the column is missing from ``df``."""
    column = find_column(df, name)
    return (
        "string(NULL)" if column is None else f"string({null_if_missing(df, column)})"
    )


def array_of(items: Iterable[str], sql_type: str = "double") -> str:
    """Build an SQL array that has the given element type even when it is empty."""
    return f"CAST(array({', '.join(items)}) AS array<{sql_type}>)"


def int_array(values: Iterable[int]) -> str:
    """Build a constant SQL int array of any length. Encoded as JSON, it parses as one token rather than thousands."""
    return f"from_json('{[int(value) for value in values]}', 'array<int>')"


def with_sql_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Like ``withColumns``, but for SQL strings: replace existing columns in place and append new ones."""
    select_exprs = {name.lower(): quote(name) for name in df.columns}
    for name, sql in columns.items():
        select_exprs[name.lower()] = (
            sql if sql == quote(name) else f"{sql} AS {quote(name)}"
        )
    return df.selectExpr(*select_exprs.values())


def with_sql_columns_once(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Append expensive columns, evaluating each once per row and dropping existing columns of the same name.

    Predicate pushdown inlines projected expressions into downstream filters, which can evaluate a parser or
    an entire random forest many times per row. Wrapping the expressions in a generator blocks the pushdown.
    """
    replaced_names = {name.lower() for name in columns}
    fields = ", ".join(f"{sql} AS {quote(name)}" for name, sql in columns.items())
    passthrough_columns = [
        quote(name) for name in df.columns if name.lower() not in replaced_names
    ]
    return df.selectExpr(*passthrough_columns, f"inline(array(struct({fields})))")


def transform_text_columns(
    df: DataFrame, columns: Sequence[str], rule: Callable[[str], str]
) -> DataFrame:
    """Apply ``rule`` to each of the given string columns, replacing their values.

    The expression is built once and mapped over an array of the columns. Repeating it for every column would
    generate a method too large for the JVM to JIT-compile, which runs several times slower.
    """
    transform_expr = f"transform({array_of(map(quote, columns), 'string')}, _text -> {rule('_text')})"
    column_exprs = {
        name: f"get(_mapped, {index})" for index, name in enumerate(columns)
    }
    return with_sql_columns(
        with_sql_columns(df, {"_mapped": transform_expr}), column_exprs
    ).drop("_mapped")
