"""Streaming jobs for incoming customer records: feature derivation, imputation and scoring."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from churnworks.functions.outcomes import class_name, risk_band
from churnworks.operators.classifier import ChurnClassifier
from churnworks.operators.features import (
    DERIVED_FEATURES,
    derive_features,
    deduplicate_by_key,
)
from churnworks.operators.imputation import Imputer
from churnworks.runtime import materialize, small_table
from churnworks.schema import KEY, LABEL, find_column
from churnworks.sources import raw_export
from churnworks.sources.store import Store
from churnworks.streaming import io

DERIVED_FEATURES_TABLE = "derived_features"
IMPUTED_CUSTOMERS_TABLE = "filled_customers"
SCORES_TABLE = "scores"


def _existing_columns(df: DataFrame, *names: str) -> list[str]:
    return [name for name in names if find_column(df, name)]


def _derive_features(records: DataFrame) -> DataFrame:
    derived_df = derive_features(records)
    features = derived_df.select(
        _existing_columns(
            derived_df, KEY, *DERIVED_FEATURES, LABEL, raw_export.OVERLONG
        )
    )
    return raw_export.flag_quarantined(features)


def derive_from_exports(
    path: str, schema: StructType, output: Store, interval: str | None = None
) -> StreamingQuery:
    """Derive features from each CSV file that arrives in ``path`` and append them to ``DERIVED_FEATURES_TABLE``.

    Lines with too many fields are written, with their raw text, to the ``quarantined=true`` partition in the same commit.
    """
    records = raw_export.stream_files(
        output.spark, path, schema.names, **io.SOURCE_OPTIONS
    )
    return io.append(
        _derive_features(raw_export.cast_to_schema(records, schema)),
        output,
        DERIVED_FEATURES_TABLE,
        interval,
        raw_export.QUARANTINED,
    )


def read_derived(output: Store, schema: StructType) -> DataFrame:
    """Read the accepted rows of ``DERIVED_FEATURES_TABLE`` for an export schema, even if no export has arrived yet."""
    empty_df = small_table(output.spark, [], schema).selectExpr(
        "*", f"string(NULL) AS {raw_export.OVERLONG}"
    )
    return raw_export.filter_accepted(
        output.read(DERIVED_FEATURES_TABLE, _derive_features(empty_df).schema)
    )


def impute_records(
    customers: DataFrame, imputer: Imputer, output: Store, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate customers, impute from the saved donors and modes, and append to ``IMPUTED_CUSTOMERS_TABLE``."""
    return io.append_batches(
        deduplicate_by_key(customers),
        lambda batch_df: imputer.transform(materialize(batch_df)),
        output,
        IMPUTED_CUSTOMERS_TABLE,
        interval,
    )


def score_records(
    prepared_df: DataFrame,
    classifier: ChurnClassifier,
    output: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the probability, predicted label and risk band of each prepared record to ``SCORES_TABLE``.

    A record's first column is its key. Its actual label, if it has one, is passed through for monitoring.
    """

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return classifier.score(batch_df).select(
            *_existing_columns(batch_df, batch_df.columns[0], LABEL),
            "probability",
            class_name(col("prediction")).alias("label"),
            risk_band(col("probability")).alias("risk"),
        )

    return io.append_batches(prepared_df, score_batch, output, SCORES_TABLE, interval)
