"""Row-level preprocessing of customer data: missing values, deduplication, labels and derived features."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode_outer, expr

from churnworks.functions.addresses import address_version, is_private_address
from churnworks.functions.dates import parse_date
from churnworks.functions.values import (
    as_number,
    as_text,
    finite_or_null,
    null_if_missing,
    quote,
    with_sql_columns,
)
from churnworks.schema import KEY, LABEL, find_column, require_column

# Ratio name -> (numerator, denominator, offset added to the denominator).
RATIOS = {
    "spendperday": ("monetarytotal", "recency", 1),
    "basketavg": ("monetarytotal", "frequency", 0),
    "recencyratio": ("recency", "customertenure", 0),
}

# Accepted names for the registration date column, in order of preference.
DATE_COLUMNS = ("registrationdate", "registdate")
DATE_PARTS = {
    "regyear": "year",
    "regmonth": "month",
    "regday": "day",
    "regweekday": "weekday",
}
REGISTERED_ON = "registered_on"

ADDRESS_COLUMN = "lastloginip"
ADDRESS_FEATURES = {"privateip": is_private_address, "ipver": address_version}

DERIVED_FEATURES = (*RATIOS, *DATE_PARTS, *ADDRESS_FEATURES)


def nullify_missing(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null, the only missing value that Spark functions skip."""
    return with_sql_columns(
        df, {name: null_if_missing(df, name) for name in df.columns}
    )


def deduplicate_by_key(df: DataFrame, key: str = KEY) -> DataFrame:
    """Keep one row per key. Assumes that rows with the same key are exact duplicates."""
    return df.dropDuplicates([key])


def with_clean_label(df: DataFrame) -> DataFrame:
    """Normalize the label to an integer 0, 1 or null, regardless of its input type."""
    label = as_number(df, require_column(df, LABEL))
    return with_sql_columns(
        df, {LABEL: f"CASE {label} WHEN 0 THEN 0 WHEN 1 THEN 1 END"}
    )


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows whose label is 0 or 1."""
    return df.where(f"{quote(require_column(df, LABEL))} IN (0, 1)")


def _find_date_column(df: DataFrame) -> str | None:
    return next((name for name in DATE_COLUMNS if find_column(df, name)), None)


def with_spend_ratios(df: DataFrame) -> DataFrame:
    """Append each ratio whose input columns exist. A missing value or zero denominator yields null."""
    ratios = {
        name: finite_or_null(
            f"try_divide({as_number(df, numerator)}, {as_number(df, denominator)} + {offset})"
        )
        for name, (numerator, denominator, offset) in RATIOS.items()
        if find_column(df, numerator) and find_column(df, denominator)
    }
    return with_sql_columns(df, ratios)


def with_date_parts(df: DataFrame, day_first: bool = True) -> DataFrame:
    """Append the parsed registration date and its year, month, day and weekday (Monday is 0)."""
    date_column = _find_date_column(df)
    if date_column is None:
        return df
    # A generator expression parses the string once; a plain column would be reparsed in each filter on a date part.
    parsed_date = explode_outer(
        array(parse_date(expr(as_text(df, date_column)), day_first))
    )
    date_parts = {
        name: f"{function}({REGISTERED_ON})" for name, function in DATE_PARTS.items()
    }
    return with_sql_columns(df.withColumn(REGISTERED_ON, parsed_date), date_parts)


def with_address_features(df: DataFrame) -> DataFrame:
    """Append the private-network flag and the IP version of the last login."""
    if not find_column(df, ADDRESS_COLUMN):
        return df
    ip_address = expr(as_text(df, ADDRESS_COLUMN))
    return df.withColumns(
        {name: feature_fn(ip_address) for name, feature_fn in ADDRESS_FEATURES.items()}
    )


def derive_features(df: DataFrame, day_first: bool = True) -> DataFrame:
    """Append every derived feature whose input columns exist, and drop the raw date and IP address columns.

    This is a row-level projection, so it also works on streaming DataFrames.
    """
    derived_df = with_address_features(
        with_date_parts(with_spend_ratios(df), day_first)
    )
    raw_columns = [name for name in (_find_date_column(df), ADDRESS_COLUMN) if name]
    return nullify_missing(derived_df.drop(REGISTERED_ON, *raw_columns))
