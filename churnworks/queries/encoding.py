"""Feature matrices in long format: one row per customer and feature, so the schema is the same for any layout."""

from pyspark.sql import DataFrame, SparkSession

from churnworks.operators import forms
from churnworks.operators.audits import audit_inputs
from churnworks.operators.encoding import FEATURES_COLUMN, Encoder
from churnworks.operators.features import derive_features, deduplicate_by_key
from churnworks.operators.leaks import NO_LEAKS
from churnworks.schema import (
    CATEGORICAL_FEATURES,
    KEY,
    ORDINAL_FEATURES,
    SPLIT,
    text_columns,
)
from churnworks.sources.splits import Splits
from churnworks.sources.store import Store


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode both splits' nominal features using the training categories, and return the nonzero indicators."""
    splits = Splits.load(Store(spark, folder))
    encoder = Encoder.fit(
        splits.train.select(text_columns(splits.train, exclude=ORDINAL_FEATURES)),
        rules=NO_LEAKS,
    )
    return encoder.cells(splits.stacked(), [SPLIT, KEY]).drop("value")


def ordinal_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Encode both splits' ordinal features with codes fitted on the training split; unseen values map to -1."""
    splits = Splits.load(Store(spark, folder))
    encoder = Encoder.fit(splits.train.select(*ORDINAL_FEATURES), kind_in_name=False)
    slots_by_column = encoder.locate(ORDINAL_FEATURES)
    code_exprs = [
        f"int({FEATURES_COLUMN}[{slots_by_column[name][0]}]) AS {name}"
        for name in ORDINAL_FEATURES
    ]
    return encoder.with_vector(splits.stacked()).selectExpr(SPLIT, KEY, *code_exprs)


def encoder_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the encoder, and list each feature with its slot and a name-based target leakage flag."""
    encoder = Encoder.fit(Store(spark, folder).read("cohort_train"))
    encoder.save(Store.scratch(spark, "encoder"))
    return encoder.describe()


def encode_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nonzero entries of the feature matrix used to train and test the forest."""
    splits = Splits.load(Store(spark, folder))
    return Encoder.fit(splits.train).cells(splits.stacked(), [SPLIT, KEY])


def dummy_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Dummy-encode new customers using that table's own categories, and return the nonzero indicators."""
    customers = (
        Store(spark, folder).read("new_customers").select(KEY, *CATEGORICAL_FEATURES)
    )
    return (
        Encoder.dummies(customers)
        .cells(deduplicate_by_key(customers), [KEY])
        .drop("value")
    )


def align_to_model(spark: SparkSession, folder: str) -> DataFrame:
    """Align raw new customer records to the saved encoder's full feature set, filling missing values with zero."""
    store = Store(spark, folder)
    return Encoder.load(store).cells(
        deduplicate_by_key(store.read("new_customers")), [KEY], zeros=True
    )


def prepare_form_input(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each valid form request with the saved encoder and return the nonzero features."""
    store = Store(spark, folder)
    requests = forms.filter_valid_requests(
        forms.deduplicate_requests(store.read("form_requests"))
    )
    return Encoder.load(store).cells(
        requests.select(forms.REQUEST_ID, *forms.FORM_FIELDS), [forms.REQUEST_ID]
    )


def scoring_input_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per input column of the saved model, where scoring new customers silently falls back to defaults."""
    store = Store(spark, folder)
    return audit_inputs(
        derive_features(deduplicate_by_key(store.read("new_customers"))),
        Encoder.load(store),
    )
