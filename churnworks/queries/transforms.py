"""Transforms fitted on training data: imputation, scaling and PCA."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from churnworks.operators.components import PrincipalComponents
from churnworks.operators.features import deduplicate_by_key
from churnworks.operators.imputation import ModeImputer, NeighbourImputer
from churnworks.operators.neighbours import SearchBudget
from churnworks.operators.scaling import Scaler
from churnworks.plans.prepare import write_components
from churnworks.schema import (
    CATEGORICAL_FEATURES,
    KEY,
    NUMERIC_FEATURES,
    SPLIT,
    find_column,
    numeric_columns,
)
from churnworks.sources.splits import Splits
from churnworks.sources.store import Store

# The approximate search probes at most five regions per missing value, regardless of table size, and skips
# donors that could be only slightly closer than those already found.
APPROX_SEARCH_PARAMS = SearchBudget(probes=5, slack=0.5)


def _read_train_and_combined(
    store: Store, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the training customers and their union with the deduplicated new customers, tagged by ``source``."""
    train = store.read("retail_customers").selectExpr(
        "'train' AS source", KEY, *columns
    )
    new_customers = deduplicate_by_key(store.read("new_customers")).selectExpr(
        "'new' AS source", KEY, *columns
    )
    return train, train.unionByName(new_customers)


def knn_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing numeric values for training and new customers from the five nearest training neighbours."""
    train, combined = _read_train_and_combined(Store(spark, folder), NUMERIC_FEATURES)
    return NeighbourImputer.fit(train, NUMERIC_FEATURES).transform(combined)


def knn_impute_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return each imputed numeric value and its donors, using approximate KNN with a fixed number of probes."""
    customers = Store(spark, folder).read("retail_customers")
    imputations = NeighbourImputer.fit(customers, NUMERIC_FEATURES).explain(
        customers, effort=APPROX_SEARCH_PARAMS
    )
    return imputations.selectExpr(
        KEY, "column_name", "array_join(donors, ',') AS donor_ids", "value"
    )


def mode_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing categorical values for training and new customers with each column's training mode."""
    train, combined = _read_train_and_combined(
        Store(spark, folder), CATEGORICAL_FEATURES
    )
    return ModeImputer.fit(train, CATEGORICAL_FEATURES).transform(combined)


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a scaler on the training split, save it, and scale the numeric features of both splits."""
    splits = Splits.load(Store(spark, folder))
    columns = numeric_columns(splits.train)
    scaler = Scaler.fit(splits.train, columns)
    scaler.save(Store.scratch(spark, "scaler"))
    return scaler.transform(splits.stacked().select(SPLIT, KEY, *columns))


def scaled_input_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift in the new customers' numeric features, in training standard deviations."""
    store = Store(spark, folder)
    train = store.read("cohort_train")
    new_customers = store.read("new_customers")
    common_columns = [
        name for name in numeric_columns(train) if find_column(new_customers, name)
    ]
    return Scaler.fit(train, common_columns).drift(deduplicate_by_key(new_customers))


def pca_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the explained variance per principal component, marking those needed to retain 95% of the total."""
    train = Store(spark, folder).read("cohort_train")
    return PrincipalComponents.fit(train, numeric_columns(train)).explained_variance(
        spark
    )


def pca_loadings(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the PCA model, and return the feature loadings of each retained component."""
    train = Store(spark, folder).read("cohort_train")
    pca = PrincipalComponents.fit(train, numeric_columns(train))
    pca.save(Store.scratch(spark, "components"))
    return pca.loadings(spark)


def pca_project(spark: SparkSession, folder: str) -> DataFrame:
    """Write the PCA projections of both splits, and return one score per customer and retained component."""
    splits = Splits.load(Store(spark, folder))
    pca = PrincipalComponents.fit(splits.train, numeric_columns(splits.train))
    projected = write_components(
        splits, pca, Store.scratch(spark, "components")
    ).stacked()
    scores = projected.selectExpr(
        SPLIT, KEY, f"posexplode(array({', '.join(pca.names)})) AS (place, score)"
    )
    return scores.selectExpr(SPLIT, KEY, "place + 1 AS component", "score")
