"""Validation and scoring of form submissions, which arrive as partial, untyped records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from churnworks.functions.outcomes import (
    class_name,
    percent,
    predicted_class,
    risk_band,
    risk_color,
)
from churnworks.functions.values import (
    as_number,
    as_text,
    is_blank,
    parse_number,
    quote,
    with_sql_columns,
    with_sql_columns_once,
)
from churnworks.operators.classifier import ChurnClassifier, get_non_leaking_columns
from churnworks.operators.encoding import Encoder
from churnworks.operators.features import (
    derive_features,
    filter_labelled,
    deduplicate_by_key,
)
from churnworks.operators.joins import Lookup
from churnworks.operators.metrics import group_by_risk_band
from churnworks.runtime import materialize
from churnworks.schema import KEY, LABEL

REQUEST_ID = "request_id"

# Supported form fields. Any other submitted field is ignored.
REQUIRED_FIELDS = ("frequency", "monetarytotal")
NUMERIC_FIELDS = (
    *REQUIRED_FIELDS,
    "monetaryavg",
    "customertenure",
    "uniqueproducts",
    "age",
)
CHOICE_FIELDS = ("gender", "region")
FORM_FIELDS = (*NUMERIC_FIELDS, *CHOICE_FIELDS)


def validate_posts(submissions_df: DataFrame) -> DataFrame:
    """Select each submission's IDs, timestamp and form fields, parse the numeric fields, and add ``status``.

    The status is ``missing_field`` if a required field is blank, else ``bad_number`` if a non-blank numeric
    field cannot be parsed, else ``ok``.
    """
    is_missing = " OR ".join(map(is_blank, REQUIRED_FIELDS))
    is_malformed = " OR ".join(
        f"({name}_number IS NULL AND NOT {is_blank(name)})" for name in NUMERIC_FIELDS
    )
    parsed_df = with_sql_columns_once(
        submissions_df,
        {f"{name}_number": parse_number(name) for name in NUMERIC_FIELDS},
    )
    return parsed_df.selectExpr(
        REQUEST_ID,
        KEY,
        "submitted_at",
        f"CASE WHEN {is_missing} THEN 'missing_field' WHEN {is_malformed} THEN 'bad_number' ELSE 'ok' END AS status",
        *[f"{name}_number AS {name}" for name in NUMERIC_FIELDS],
        *CHOICE_FIELDS,
    )


def deduplicate_requests(df: DataFrame) -> DataFrame:
    """Deduplicate submissions by request ID and validate them. When streaming, every ID is kept in state."""
    return validate_posts(
        deduplicate_by_key(
            df.select(REQUEST_ID, KEY, "submitted_at", *FORM_FIELDS), REQUEST_ID
        )
    )


def filter_valid_requests(requests_df: DataFrame) -> DataFrame:
    return requests_df.where("status = 'ok'")


def score_requests(requests_df: DataFrame, classifier: ChurnClassifier) -> DataFrame:
    """Append the ``probability`` predicted from the form fields alone, or null for invalid requests."""
    scored_df = classifier.score(requests_df, FORM_FIELDS).drop("prediction")
    return with_sql_columns(
        scored_df, {"probability": "IF(status = 'ok', probability, NULL)"}
    )


def build_responses(scored_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Build the form response for each scored request: class, label, percentage and risk band."""
    probability = col("probability")
    return scored_df.select(
        REQUEST_ID,
        *passthrough_columns,
        "status",
        predicted_class(probability).alias("prediction"),
        class_name(predicted_class(probability)).alias("label"),
        percent(probability).alias("probability"),
        risk_band(probability).alias("risk"),
        risk_color(probability).alias("risk_color"),
    )


def build_customer_lookup(customers_df: DataFrame, encoder: Encoder) -> Lookup:
    """Build a materialized lookup of customers and their derived features, pruned to the model's input columns."""
    derived_df = derive_features(customers_df)
    non_form_columns = set(map(str.lower, encoder.source_columns())) - set(FORM_FIELDS)
    columns = [
        name
        for name in get_non_leaking_columns(derived_df.columns)
        if name.lower() in non_form_columns
    ]
    lookup_df = derived_df.selectExpr(
        KEY,
        "true AS matched",
        *map(quote, columns),
        *[f"{as_number(derived_df, name)} AS stored_{name}" for name in NUMERIC_FIELDS],
        *[f"{as_text(derived_df, name)} AS stored_{name}" for name in CHOICE_FIELDS],
    )
    return Lookup(materialize(lookup_df), [KEY])


def score_with_records(
    requests_df: DataFrame, customer_lookup: Lookup, classifier: ChurnClassifier
) -> DataFrame:
    """Score valid requests, filling blank fields and non-form columns from the stored customer record.

    Requests with no matching customer are scored on their form fields alone.
    """
    enriched_df = with_sql_columns(
        customer_lookup.attach(requests_df),
        {
            "matched": "coalesce(matched, false)",
            **{name: f"coalesce({name}, stored_{name})" for name in NUMERIC_FIELDS},
            **{
                name: f"IF(matched AND {is_blank(name)}, stored_{name}, {name})"
                for name in CHOICE_FIELDS
            },
        },
    )
    only_if_matched = dict.fromkeys(
        get_non_leaking_columns(customer_lookup.table.columns), "matched"
    )
    scored_df = classifier.score(
        enriched_df, [*FORM_FIELDS, *only_if_matched], only_if_matched
    )
    return scored_df.select(
        REQUEST_ID,
        KEY,
        "matched",
        "probability",
        risk_band(col("probability")).alias("risk"),
    )


def summarize_churn_by_band(scored_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Count requests, distinct customers and churned customers per risk band, and compute the churn rate.

    Requests are pre-aggregated by customer and band to avoid join skew: even a customer with a third of all
    requests contributes at most four rows to the join.
    """
    banded_df = scored_df.where(f"{KEY} IS NOT NULL").select(
        KEY, risk_band(col("probability")).alias("risk")
    )
    labelled_df = (
        banded_df.groupBy(KEY, "risk")
        .count()
        .join(filter_labelled(customers_df).select(KEY, LABEL), KEY)
    )
    return group_by_risk_band(labelled_df).agg(
        expr("coalesce(sum(count), 0) AS requests"),
        expr(f"count({LABEL}) AS customers"),
        expr(f"count_if({LABEL} = 1) AS churned"),
        expr(f"avg({LABEL}) AS churn_rate"),
    )
