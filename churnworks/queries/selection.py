"""Feature selection: profiling, correlation analysis, and removal of leaky, low-information and collinear columns."""

from pyspark.sql import DataFrame, SparkSession

from churnworks.operators import audits, correlation, profiling
from churnworks.operators.encoding import Encoder
from churnworks.operators.features import derive_features
from churnworks.operators.leaks import (
    PREPARATION_LEAKS,
    drop_leaks,
    leak_report,
    separate_label,
)
from churnworks.plans.train import check_encoded_leaks
from churnworks.runtime import cache_statistics
from churnworks.schema import feature_columns, numeric_columns
from churnworks.sources.store import Store


def _read_customers(spark: SparkSession, folder: str) -> DataFrame:
    return Store(spark, folder).read("retail_customers")


def drop_leaks_prep(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer key, features and label, dropping columns whose names indicate target leakage.

    The dropped column names are written to the ``removed_columns`` report.
    """
    customers = _read_customers(spark, folder)
    Store.scratch(spark, "leak-report").write(
        "removed_columns", leak_report(customers, PREPARATION_LEAKS)
    )
    return separate_label(drop_leaks(customers, PREPARATION_LEAKS))


def leak_column_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List each raw and derived feature with the leakage filter that removes it and its correlation with churn."""
    return audits.audit_leaks(derive_features(_read_customers(spark, folder)))


def leak_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Check for suspiciously high correlations with churn before and after each leakage filter."""
    return audits.audit_leak_stages(derive_features(_read_customers(spark, folder)))


def top_churn_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15 numeric features most correlated with churn after dropping leaky columns."""
    candidates = drop_leaks(
        derive_features(_read_customers(spark, folder)), PREPARATION_LEAKS
    )
    correlations = correlation.label_correlations(
        candidates, numeric_columns(candidates)
    )
    return correlation.rank_label_correlations(correlations).drop("suspected")


def encoded_leak_diagnostic(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15 encoded training features most correlated with churn, with a leakage flag for the top one."""
    train = Store(spark, folder).read("cohort_train")
    return check_encoded_leaks(train, Encoder.fit(train))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the missing values, exact distinct count and variance of every customer column."""
    return profiling.profile_columns(_read_customers(spark, folder))


def column_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Profile form requests in one scan: approximate distinct counts, exact missing counts and pruning verdicts."""
    return profiling.profile_columns_approx(Store(spark, folder).read("form_requests"))


def drop_low_info(spark: SparkSession, folder: str) -> DataFrame:
    """Write the customers without constant and mostly missing columns, and return each column's verdict."""
    customers = _read_customers(spark, folder)
    verdicts = cache_statistics(
        profiling.screen_low_information_columns(customers, feature_columns(customers))
    )
    Store.scratch(spark, "informative").write(
        "customers", profiling.drop_uninformative(customers, verdicts)
    )
    return verdicts


def corr_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation matrix of the numeric customer columns using pairwise-complete rows."""
    customers = _read_customers(spark, folder)
    return correlation.to_full_matrix(
        correlation.compute_correlations(customers, numeric_columns(customers))
    )


def corr_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pairs of numeric customer columns with an absolute correlation above 0.8."""
    customers = _read_customers(spark, folder)
    return correlation.find_correlated_pairs(
        correlation.compute_correlations(customers, numeric_columns(customers))
    )


def drop_collinear(spark: SparkSession, folder: str) -> DataFrame:
    """Write the customers without columns collinear with an earlier one, and report which were dropped and why."""
    customers = _read_customers(spark, folder)
    verdicts = cache_statistics(
        correlation.flag_collinear_columns(
            correlation.compute_correlations(customers, numeric_columns(customers))
        )
    )
    Store.scratch(spark, "decorrelated").write(
        "customers", correlation.drop_collinear(customers, verdicts)
    )
    return verdicts


def feature_selection_report(spark: SparkSession, folder: str) -> DataFrame:
    """List each raw and derived feature with the pruning stage that removes it."""
    return audits.trace_feature_selection(
        derive_features(_read_customers(spark, folder))
    )
