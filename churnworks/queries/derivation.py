"""Queries for row-level feature derivation and type coercion of form fields."""

from pyspark.sql import DataFrame, SparkSession

from churnworks.operators import features
from churnworks.operators.forms import REQUEST_ID
from churnworks.operators.profiling import convert_numeric_text, profile_numeric_text
from churnworks.runtime import materialize, cache_statistics
from churnworks.schema import KEY, text_columns
from churnworks.sources.store import Store


def spend_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's spend per day since the last order, average basket value and recency-to-tenure ratio."""
    customers = Store(spark, folder).read("retail_customers")
    return features.with_spend_ratios(customers).select(KEY, *features.RATIOS)


def registration_date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each customer's registration date (day first) and extract its year, month, day and weekday."""
    customers = Store(spark, folder).read("retail_customers")
    return features.with_date_parts(customers).select(
        KEY, features.REGISTERED_ON, *features.DATE_PARTS
    )


def login_ip_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the private-network flag and IP version of each customer's last login."""
    customers = Store(spark, folder).read("retail_customers")
    return features.with_address_features(customers).select(
        KEY, *features.ADDRESS_FEATURES
    )


def derive_features(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate new customers, append all derived features and drop the raw date and IP address columns."""
    return features.derive_features(
        features.deduplicate_by_key(Store(spark, folder).read("new_customers"))
    )


def coerce_form_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Write the requests with all-numeric string columns cast to numbers, and report why the others were not cast."""
    requests = materialize(
        features.deduplicate_by_key(
            Store(spark, folder).read("form_requests"), REQUEST_ID
        )
    )
    column_profiles = cache_statistics(
        profile_numeric_text(requests, text_columns(requests))
    )
    Store.scratch(spark, "requests").write(
        "typed_requests", convert_numeric_text(requests, column_profiles)
    )
    return column_profiles
