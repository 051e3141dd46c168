"""Streaming jobs that replay stored tables until all available data is processed. Each returns its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnworks.operators.classifier import ChurnClassifier
from churnworks.operators.forms import FORM_FIELDS
from churnworks.operators.imputation import Imputer
from churnworks.operators.registry import ModelRegistry, ReleaseTables
from churnworks.schema import (
    CATEGORICAL_FEATURES,
    CUSTOMER_SCHEMA,
    KEY,
    LABEL,
    NUMERIC_FEATURES,
)
from churnworks.sources import raw_export
from churnworks.sources.splits import Splits
from churnworks.sources.store import Store
from churnworks.streaming import io, posts, records


def _read_request_stream(store: Store) -> DataFrame:
    return posts.stream_form_requests(store.spark, store.table_path("form_requests"))


def _read_table_stream(store: Store, name: str) -> DataFrame:
    return io.stream_parquet(
        store.spark, store.table_path(name), store.read(name).schema
    )


def score_form_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return each form request's status and, if valid, its prediction, label, churn percentage and risk band."""
    store = Store(spark, folder)
    output = Store.scratch(spark, "answers")
    posts.answer_posts(
        _read_request_stream(store), ChurnClassifier.load(store), output
    ).awaitTermination()
    return io.read_batches(output, posts.RESPONSES_TABLE)


def stream_current_risk_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each customer's current risk from their latest valid request."""
    store = Store(spark, folder)
    output = Store.scratch(spark, "current-risk")
    posts.track_current_risk(
        _read_request_stream(store), ChurnClassifier.load(store), output
    ).awaitTermination()
    return posts.current_risk_table(output).read()


def stream_daily_risk_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests per day and risk band, with rejected requests counted separately."""
    store = Store(spark, folder)
    output = Store.scratch(spark, "daily-risk")
    posts.count_daily_risk(
        _read_request_stream(store), ChurnClassifier.load(store), output
    ).awaitTermination()
    return posts.daily_risk_table(output).read()


def stream_enriched_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each valid request after filling missing fields from the customer's stored record."""
    store = Store(spark, folder)
    output = Store.scratch(spark, "enriched")
    customers = store.read("retail_customers")
    classifier = ChurnClassifier.load(store)
    posts.score_enriched_requests(
        _read_request_stream(store), customers, classifier, output
    ).awaitTermination()
    return io.read_batches(output, posts.ENRICHED_SCORES_TABLE)


def stream_model_switch(spark: SparkSession, folder: str) -> DataFrame:
    """Score each request with the latest model in effect at submission time, and record the model version.

    The saved model is version 0. A random forest trained on the form fields is published as version 1, effective
    from the midpoint of the requests' time range.
    """
    store = Store(spark, folder)
    output = Store.scratch(spark, "rollout")
    min_ts, max_ts = (
        store.read("form_requests")
        .selectExpr("min(submitted_at)", "max(submitted_at)")
        .first()
    )
    registry = ModelRegistry(output.child("models"))
    ChurnClassifier.load(store).save(registry.store)
    retrained_model = ChurnClassifier.fit(
        store.read("cohort_train").select(KEY, *FORM_FIELDS, LABEL)
    )
    registry.publish(
        retrained_model, effective_from=min_ts and min_ts + (max_ts - min_ts) / 2
    )
    posts.score_with_latest_model(
        _read_request_stream(store), registry, output
    ).awaitTermination()
    return io.read_batches(output, posts.VERSIONED_RESPONSES_TABLE)


def stream_release_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Score each request with the latest complete release as of submission, falling back to the saved model."""
    store = Store(spark, folder)
    output = Store.scratch(spark, "releases")
    posts.score_with_latest_model(
        _read_request_stream(store), ReleaseTables(store), output
    ).awaitTermination()
    return io.read_batches(output, posts.VERSIONED_RESPONSES_TABLE)


def stream_csv_features(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the restored CSV export file by file and derive features for every record."""
    output = Store.scratch(spark, "derived")
    schema = StructType.fromDDL(CUSTOMER_SCHEMA)
    files = raw_export.restore_files(
        Store(spark, folder).read("retail_csv"), output.path("export")
    )
    records.derive_from_exports(files, schema, output).awaitTermination()
    return records.read_derived(output, schema)


def stream_impute_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the imputers, then use them to impute missing values in the stream of new customers."""
    store = Store(spark, folder)
    output = Store.scratch(spark, "filled")
    model_store = output.child("models")
    Imputer.fit(
        store.read("retail_customers"), NUMERIC_FEATURES, CATEGORICAL_FEATURES
    ).save(model_store)
    customer_stream = _read_table_stream(store, "new_customers").select(
        KEY, *NUMERIC_FEATURES, *CATEGORICAL_FEATURES
    )
    records.impute_records(
        customer_stream, Imputer.load(model_store), output
    ).awaitTermination()
    return io.read_batches(output, records.IMPUTED_CUSTOMERS_TABLE)


def stream_score_trained_model(spark: SparkSession, folder: str) -> DataFrame:
    """Deploy a newly trained random forest on a stream and return its streaming and batch scores for comparison."""
    store = Store(spark, folder)
    output = Store.scratch(spark, "deployed")
    splits = Splits.load(store)
    model_store = output.child("models")
    ChurnClassifier.fit(splits.train).save(model_store)
    classifier = ChurnClassifier.load(model_store)
    records.score_records(
        _read_table_stream(store, "cohort_test"), classifier, output
    ).awaitTermination()
    batch_scores = classifier.score(splits.test).selectExpr(
        KEY, "probability AS batch_probability"
    )
    joined_scores = io.read_batches(output, records.SCORES_TABLE).join(
        batch_scores, KEY
    )
    return joined_scores.select(
        KEY, LABEL, "probability", "batch_probability", "label", "risk"
    )
