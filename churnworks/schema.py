"""Column names and schemas for the retail data, plus generic column selection helpers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

KEY = "customerid"
LABEL = "churn"
SPLIT = "split"
SEED = 42

NUMERIC_FEATURES = (
    "frequency",
    "monetarytotal",
    "monetaryavg",
    "customertenure",
    "uniqueproducts",
    "age",
    "webvisits",
    "pageviews",
    "cartadds",
    "returnratio",
)

# Ordered categorical features, which are ordinal-encoded rather than one-hot encoded.
ORDINAL_FEATURES = (
    "agecategory",
    "basketsizecategory",
    "preferredtimeofday",
    "productdiversity",
    "weekendpreference",
)

CATEGORICAL_FEATURES = ("gender", "region", "channel", *ORDINAL_FEATURES)

CUSTOMER_SCHEMA = """
    customerid bigint, recency bigint, frequency bigint, monetarytotal double, monetaryavg double,
    customertenure bigint, uniqueproducts bigint, age bigint, webvisits bigint, pageviews bigint,
    cartadds bigint, returnratio double, surveyscore double, vatpercent double, gender string,
    region string, channel string, agecategory string, basketsizecategory string,
    preferredtimeofday string, productdiversity string, weekendpreference string, newsletter string,
    registrationdate string, lastloginip string, agentnote string, accountstatus string,
    churnrisk string, customertenuredays bigint, customertype string, favoriteseason string,
    loyaltylevel string, preferredmonth bigint, rfmsegment string, satisfaction bigint,
    spendingcat string, supporttickets bigint, closedcases bigint, churn int
"""

FORM_SCHEMA = """
    request_id bigint, customerid bigint, submitted_at timestamp_ntz, frequency string,
    monetarytotal string, monetaryavg string, customertenure string, uniqueproducts string, age string,
    gender string, region string, recency string, churnrisk string, agentnote string
"""


def find_column(df: DataFrame, name: str) -> str | None:
    """Return the column name matching ``name``, or None. Matching is case-insensitive, as in Spark."""
    return next(
        (column for column in df.columns if column.lower() == name.lower()), None
    )


def require_column(df: DataFrame, name: str) -> str:
    """Return the column name matching ``name`` case-insensitively, or raise ValueError if it is missing."""
    column = find_column(df, name)
    if column is None:
        raise ValueError(
            f"The table has no column '{name}'; its columns are {df.columns}"
        )
    return column


def columns_of_type(
    df: DataFrame,
    data_type: type | tuple[type, ...],
    exclude: Iterable[str] = (KEY, LABEL),
) -> list[str]:
    """Return the columns of the given Spark types in schema order, excluding the key and label by default."""
    excluded = {name.lower() for name in exclude}
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, data_type) and f.name.lower() not in excluded
    ]


def feature_columns(df: DataFrame, exclude: Iterable[str] = (KEY, LABEL)) -> list[str]:
    return columns_of_type(df, object, exclude)


def numeric_columns(df: DataFrame, exclude: Iterable[str] = (KEY, LABEL)) -> list[str]:
    return columns_of_type(df, NumericType, exclude)


def text_columns(df: DataFrame, exclude: Iterable[str] = (KEY, LABEL)) -> list[str]:
    return columns_of_type(df, StringType, exclude)
