"""Streaming jobs that process requests posted from the scoring form.

None of them uses a watermark: late requests are always processed, and redeliveries are never counted twice. Each
job scores one micro-batch at a time as a batch DataFrame, so a model of any size is applied just as it is in batch.
"""

from functools import lru_cache, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from churnworks.functions.outcomes import risk_band
from churnworks.operators import forms
from churnworks.operators.classifier import ChurnClassifier
from churnworks.operators.registry import Schedule, Versions
from churnworks.runtime import materialize
from churnworks.schema import FORM_SCHEMA, KEY
from churnworks.sources.store import Store
from churnworks.streaming import io
from churnworks.streaming.keyed_table import KeyedTable, newest_per_key

RESPONSES_TABLE = "answers"
VERSIONED_RESPONSES_TABLE = "versioned_answers"
ENRICHED_SCORES_TABLE = "enriched_scores"

# Number of model versions to cache, since late requests may need an earlier one.
MODEL_CACHE_SIZE = 4


def stream_form_requests(spark: SparkSession, path: str) -> DataFrame:
    return io.stream_parquet(spark, path, FORM_SCHEMA)


def current_risk_table(output: Store) -> KeyedTable:
    keep_latest = partial(
        newest_per_key, key=[KEY], version=["submitted_at", forms.REQUEST_ID]
    )
    return KeyedTable(output, "current_risk", keep_latest)


def _aggregate_daily_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("request_date", "risk").agg(
        expr("sum(requests) AS requests"),
        expr("sum(requests * mean_probability) / sum(requests) AS mean_probability"),
    )


def daily_risk_table(output: Store) -> KeyedTable:
    return KeyedTable(output, "daily_risk", _aggregate_daily_totals)


def answer_posts(
    posts: DataFrame,
    classifier: ChurnClassifier,
    output: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one response per request to ``RESPONSES_TABLE``. Invalid requests get a rejection reason."""

    def score_batch(requests: DataFrame) -> DataFrame:
        return forms.build_responses(forms.score_requests(requests, classifier))

    return io.append_batches(
        forms.deduplicate_requests(posts),
        score_batch,
        output,
        RESPONSES_TABLE,
        interval,
    )


def _effective_model_version(schedule: Schedule) -> Column:
    """Return the highest model version in effect at ``submitted_at``, falling back to the lowest version."""
    effective_versions = [
        (
            lit(version)
            if start is None
            else expr(f"IF(submitted_at >= TIMESTAMP_NTZ '{start}', {version}, NULL)")
        )
        for version, start in schedule.items()
    ]
    return greatest(lit(min(schedule)), *effective_versions).cast("bigint")


def score_with_latest_model(
    posts: DataFrame, registry: Versions, output: Store, interval: str | None = None
) -> StreamingQuery:
    """Append responses to ``VERSIONED_RESPONSES_TABLE``, each with the ``model_version`` that produced it.

    Every micro-batch checks for newly completed versions, so a new model goes live without a restart.
    """
    load_model = lru_cache(MODEL_CACHE_SIZE)(registry.load)
    load_model(max(registry.schedule()))

    def score_with_version(version: int, requests: DataFrame) -> DataFrame:
        scored = forms.score_requests(
            requests.where(col("model_version") == version), load_model(version)
        )
        return forms.build_responses(scored, "model_version")

    def score_batch(requests: DataFrame) -> DataFrame:
        schedule = registry.schedule()
        requests = materialize(
            requests.withColumn("model_version", _effective_model_version(schedule))
        )
        required_versions = [
            row[0] for row in requests.select("model_version").distinct().collect()
        ] or [max(schedule)]
        return reduce(
            DataFrame.union,
            [
                score_with_version(version, requests)
                for version in sorted(required_versions)
            ],
        )

    return io.append_batches(
        forms.deduplicate_requests(posts),
        score_batch,
        output,
        VERSIONED_RESPONSES_TABLE,
        interval,
    )


def score_enriched_requests(
    posts: DataFrame,
    customers: DataFrame,
    classifier: ChurnClassifier,
    output: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Fill valid requests' missing fields from customer records, score them and append to ``ENRICHED_SCORES_TABLE``.

    Customer records are read when the job starts; restart it to pick up newer ones.
    """
    lookup = forms.build_customer_lookup(customers, classifier.encoder)

    def score_batch(requests: DataFrame) -> DataFrame:
        if lookup.fits_broadcast:
            return forms.score_with_records(requests, lookup, classifier)
        requests = materialize(requests)
        return forms.score_with_records(
            requests, lookup.narrowed_to(requests), classifier
        )

    return io.append_batches(
        forms.filter_valid_requests(forms.deduplicate_requests(posts)),
        score_batch,
        output,
        ENRICHED_SCORES_TABLE,
        interval,
    )


def track_current_risk(
    posts: DataFrame,
    classifier: ChurnClassifier,
    output: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the score of each customer's latest valid request into ``current_risk_table``.

    The query is stateless, and scores only the latest request per customer in each micro-batch.
    """
    table = current_risk_table(output)

    def upsert_batch(requests: DataFrame, batch_id: int) -> None:
        responses = forms.build_responses(
            forms.score_requests(table.combine(requests), classifier),
            KEY,
            "submitted_at",
        )
        table.upsert(
            responses.select(
                KEY, forms.REQUEST_ID, "submitted_at", "probability", "risk"
            ),
            batch_id,
        )

    requests = forms.filter_valid_requests(
        forms.validate_posts(posts.where(f"{KEY} IS NOT NULL"))
    )
    return io.for_each_batch(requests, upsert_batch, output, table.name, interval)


def count_daily_risk(
    posts: DataFrame,
    classifier: ChurnClassifier,
    output: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain request counts per day and risk band in ``daily_risk_table``. Invalid requests count as 'Rejected'."""
    table = daily_risk_table(output)

    def upsert_batch(requests: DataFrame, batch_id: int) -> None:
        counts = forms.score_requests(requests, classifier).select(
            col("submitted_at").cast("date").alias("request_date"),
            coalesce(risk_band(col("probability")), lit("Rejected")).alias("risk"),
            lit(1).alias("requests"),
            col("probability").alias("mean_probability"),
        )
        table.upsert(table.combine(counts), batch_id)

    return io.for_each_batch(
        forms.deduplicate_requests(posts), upsert_batch, output, table.name, interval
    )
