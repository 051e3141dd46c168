"""Preparation job: transform the raw export into imputed train and test splits without target leakage.

The output directory contains:

* ``cohort_train``, ``cohort_test``: the unscaled splits. ``was_missing`` lists each record's imputed features,
  and ``customerid`` is passed through but is not a feature.
* ``column_log``: whether each raw and derived column was kept or dropped, and why.
* ``components_train``, ``components_test``: the same records projected onto the principal components.
* ``quarantine``: overlong lines and unlabelled records, each with its ``quarantine_reason``.
* ``models/``: the imputers, the scaler and the PCA model.
* ``reports/``: record counts, split sizes, correlations, the leakage check and the explained variance.
"""

import itertools
import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, count, lit

from churnworks.functions.values import array_of, parse_number, quote, text_literal
from churnworks.operators import correlation, profiling, sampling
from churnworks.operators.components import VARIANCE_TARGET, PrincipalComponents
from churnworks.operators.features import derive_features, with_clean_label
from churnworks.operators.imputation import Imputer
from churnworks.operators.leaks import (
    PREPARATION_LEAKS,
    LeakRules,
    drop_leaks,
    separate_label,
)
from churnworks.runtime import run_concurrently, cache_statistics, small_table
from churnworks.schema import (
    KEY,
    LABEL,
    SEED,
    SPLIT,
    feature_columns,
    find_column,
    numeric_columns,
    require_column,
    text_columns,
)
from churnworks.sources.csv_tables import write_csv
from churnworks.sources.raw_export import (
    LINE_ID,
    OVERLONG,
    infer_schema,
    cast_to_schema,
)
from churnworks.sources.splits import SPLIT_NAMES, Splits
from churnworks.sources.store import Store

log = logging.getLogger(__name__)

QUARANTINE_REASON = "quarantine_reason"
WAS_MISSING = "was_missing"
NON_FEATURE_COLUMNS = (LINE_ID, KEY, LABEL, SPLIT, WAS_MISSING)

COLUMN_LOG = "column_log"
COLUMN_LOG_SCHEMA = """column_name string, missing_share double, screening string,
                       max_abs_r double, dropped_for string, kept boolean"""


@dataclass(frozen=True)
class PreparationSettings:
    leaks: LeakRules = PREPARATION_LEAKS
    sparse_share: float = profiling.SPARSE_THRESHOLD
    test_share: float = sampling.TEST_FRACTION
    collinear_correlation: float = correlation.COLLINEARITY_THRESHOLD
    variance_target: float = VARIANCE_TARGET
    seed: int = SEED


def _with_quarantine_reason(records: DataFrame) -> DataFrame:
    if conflicting_columns := [
        name
        for name in (SPLIT, WAS_MISSING, QUARANTINE_REASON)
        if find_column(records, name)
    ]:
        raise ValueError(
            f"The export uses column names that preparation needs for itself: {conflicting_columns}"
        )
    label_expr = parse_number(quote(require_column(records, LABEL)))
    reason_expr = f"""CASE
        WHEN {OVERLONG} IS NOT NULL THEN 'overlong line'
        WHEN NOT coalesce({label_expr} IN (0, 1), false) THEN 'no label'
    END"""
    return records.selectExpr("*", f"{reason_expr} AS {QUARANTINE_REASON}")


def _screen_columns(
    records: DataFrame, work: Store, settings: PreparationSettings
) -> tuple[DataFrame, list[Row]]:
    """Cast the valid records, derive features and drop leaking or low-information columns.

    Return the resulting DataFrame and the screening result for each column.
    """
    schema = infer_schema(records.drop(QUARANTINE_REASON), identifiers=[KEY])
    valid_df = with_clean_label(
        cast_to_schema(
            records.where(f"{QUARANTINE_REASON} IS NULL").drop(
                QUARANTINE_REASON, OVERLONG
            ),
            schema,
        )
    )
    derived_df = derive_features(valid_df)
    candidates_df = work.write(
        "candidates",
        separate_label(
            drop_leaks(derived_df, settings.leaks, keep=NON_FEATURE_COLUMNS), LINE_ID
        ),
    )

    candidate_columns = feature_columns(candidates_df, NON_FEATURE_COLUMNS)
    parsed_columns = feature_columns(valid_df, derived_df.columns)
    leaking_columns = feature_columns(derived_df, [LINE_ID, LABEL, *candidate_columns])

    def collect_screening(
        df: DataFrame, columns: list[str], status_expr: str
    ) -> list[Row]:
        results_df = profiling.screen_low_information_columns(
            df, columns, settings.sparse_share
        )
        return results_df.selectExpr(
            "column_name", "missing_share", f"{status_expr} AS screening"
        ).collect()

    steps = [
        partial(
            collect_screening,
            candidates_df,
            candidate_columns,
            "replace(verdict, 'kept', 'passed')",
        ),
        partial(collect_screening, valid_df, parsed_columns, "'parsed'"),
        partial(collect_screening, derived_df, leaking_columns, "'leak'"),
    ]
    candidate_results, *dropped_results = run_concurrently(work.spark, steps)
    screened_df = candidates_df.drop(
        *[row.column_name for row in candidate_results if row.screening != "passed"]
    )
    return screened_df, [*candidate_results, *itertools.chain(*dropped_results)]


def _build_column_log(
    screening_results: list[Row], collinearity_df: DataFrame
) -> DataFrame:
    collinearity_by_column = {
        row.column_name: (row.max_abs_r, row.dropped_for)
        for row in collinearity_df.collect()
    }
    rows = [
        (*row, *collinearity_by_column.get(row.column_name, (None, None)))
        for row in screening_results
    ]
    entries = [(*row, row[2] == "passed" and row[-1] is None) for row in rows]
    return small_table(collinearity_df.sparkSession, entries, COLUMN_LOG_SCHEMA)


def _flag_missing_values(df: DataFrame) -> DataFrame:
    missing_exprs = [
        f"IF({quote(name)} IS NULL, {text_literal(name)}, NULL)"
        for name in feature_columns(df, NON_FEATURE_COLUMNS)
    ]
    return df.selectExpr(
        "*", f"array_compact({array_of(missing_exprs, 'string')}) AS {WAS_MISSING}"
    )


def write_components(
    splits: Splits, components: PrincipalComponents, output: Store
) -> Splits:
    """Write each split's key and principal component scores, and return the written tables."""
    component_dfs = [
        components.transform(df).select(quote(splits.key), *components.names)
        for df in splits
    ]
    return Splits(
        *output.write_all(
            {f"components_{split}": df for split, df in zip(SPLIT_NAMES, component_dfs)}
        ).values()
    )


def export_csv(output: Store, with_types: bool = True) -> None:
    """Export a completed preparation run's features, labels and component tables as CSV for external tools."""
    splits = Splits(*[df.drop(WAS_MISSING) for df in Splits.load(output)])
    component_writers = [
        partial(
            write_csv, output.read(f"components_{split}"), output, f"components_{split}"
        )
        for split in SPLIT_NAMES
    ]
    run_concurrently(
        output.spark, [partial(splits.save_csv, output, with_types), *component_writers]
    )


def summarise_splits(splits: Splits) -> DataFrame:
    """Return the size and class balance of each split and of the combined dataset."""
    num_features = len(
        feature_columns(splits.train, (splits.key, *NON_FEATURE_COLUMNS))
    )

    def build_summary(name: str, predicate: str) -> str:
        churned_expr = f"count_if({predicate} AND {LABEL} = 1)"
        return f"""struct(
            '{name}' AS {SPLIT}, count_if({predicate}) AS row_count, {num_features} AS feature_count,
            count_if({predicate} AND {LABEL} = 0) AS retained, {churned_expr} AS churned,
            try_divide({churned_expr}, count_if({predicate})) AS churn_share)"""

    summary_exprs = [
        *[build_summary(split, f"{SPLIT} = '{split}'") for split in SPLIT_NAMES],
        build_summary("all", "true"),
    ]
    return splits.stacked().selectExpr(f"inline(array({', '.join(summary_exprs)}))")


def _impute_splits(df: DataFrame, model_store: Store, work: Store) -> DataFrame:
    """Fit the imputers on the training split, then impute both splits and save the imputers concurrently."""
    numeric_features = numeric_columns(df, NON_FEATURE_COLUMNS)
    text_features = text_columns(df, NON_FEATURE_COLUMNS)
    imputer = Imputer.fit(
        Splits.unstack(df).train, numeric_features, text_features, LINE_ID
    )
    steps = [
        lambda: work.write("filled", imputer.transform(_flag_missing_values(df))),
        partial(imputer.save, model_store),
    ]
    return run_concurrently(model_store.spark, steps)[0]


def _report_correlations(triangle: DataFrame, kept: list[str], reports: Store) -> None:
    """Write pairwise correlations for all numeric features, and label correlations for the ``kept`` features."""
    feature_corr_df, label_corr_df = (
        triangle.where(f"column_b {operator} '{LABEL}'") for operator in ("!=", "=")
    )
    scores_df = label_corr_df.where(col("column_a").isin(kept)).selectExpr(
        "column_a AS feature", "abs(r) AS abs_r"
    )
    tables = {
        "label_correlations": correlation.rank_label_correlations(scores_df),
        "correlation_matrix": correlation.to_full_matrix(feature_corr_df),
        "correlated_pairs": correlation.find_correlated_pairs(feature_corr_df),
    }
    correlation.warn_about_leak(reports.write_all(tables)["label_correlations"])


def prepare(
    records: DataFrame,
    output: Store,
    settings: PreparationSettings = PreparationSettings(),
) -> Splits:
    """Prepare the raw export (string-typed records with line IDs) and return the written splits.

    Everything after the train/test split is fitted on the training records only. Intermediate results are staged as
    Parquet in shared storage, so each step reads only the columns and rows it needs.
    """
    with Store.temporary(output.spark, "preparation") as temp_store:
        records = temp_store.write("records", _with_quarantine_reason(records))
        outcome = coalesce(QUARANTINE_REASON, lit("usable")).alias("outcome")
        counts_df = records.groupBy(outcome).agg(count("*").alias("records"))
        steps = [
            partial(_screen_columns, records, temp_store, settings),
            partial(
                output.write,
                "quarantine",
                records.where(f"{QUARANTINE_REASON} IS NOT NULL"),
            ),
            partial(output.child("reports").write, "record_counts", counts_df),
        ]
        (screened_df, screening_results), *_ = run_concurrently(output.spark, steps)
        split_df = sampling.with_split(
            screened_df, LINE_ID, settings.test_share, settings.seed
        )
        return _finalize_splits(
            _impute_splits(split_df, output.child("models"), temp_store),
            screening_results,
            output,
            settings,
        )


def _finalize_splits(
    imputed_df: DataFrame,
    screening_results: list[Row],
    output: Store,
    settings: PreparationSettings,
) -> Splits:
    """Drop collinear columns, fit the PCA model and write all outputs."""
    spark = output.spark
    model_store = output.child("models")
    report_store = output.child("reports")
    # Scan the training records once and reuse the correlations for the collinearity check, leakage check and PCA.
    numeric_features = numeric_columns(imputed_df, NON_FEATURE_COLUMNS)
    corr_df = cache_statistics(
        correlation.compute_correlations(
            Splits.unstack(imputed_df).train, [*numeric_features, LABEL]
        )
    )
    feature_corr_df = corr_df.where(f"column_b != '{LABEL}'")
    collinearity_df = cache_statistics(
        correlation.flag_collinear_columns(
            feature_corr_df, settings.collinear_correlation
        )
    )
    splits = Splits.unstack(correlation.drop_collinear(imputed_df, collinearity_df))
    selected_features = numeric_columns(splits.train, NON_FEATURE_COLUMNS)
    components = PrincipalComponents.from_correlations(
        corr_df, selected_features, variance_target=settings.variance_target
    )

    summaries = {
        "split_summary": summarise_splits(splits),
        "explained_variance": components.explained_variance(spark),
    }
    writers = [
        partial(splits.save, output),
        partial(
            output.write,
            COLUMN_LOG,
            _build_column_log(screening_results, collinearity_df),
        ),
        partial(write_components, splits, components, output),
        partial(components.save, model_store),
        partial(report_store.write_all, summaries),
        partial(_report_correlations, corr_df, selected_features, report_store),
    ]
    saved_splits, *_ = run_concurrently(spark, writers)
    log.info(
        "Prepared %d features in %s",
        len(feature_columns(saved_splits.train, NON_FEATURE_COLUMNS)),
        output.folder,
    )
    return saved_splits


def unpivot_splits(splits: Splits) -> DataFrame:
    """Unpivot the prepared splits to long format, so the schema does not depend on which features were selected."""
    df = splits.stacked()
    numeric_features = numeric_columns(df, NON_FEATURE_COLUMNS)

    def build_feature_struct(name: str) -> str:
        number_expr, category_expr = (
            (quote(name), "NULL") if name in numeric_features else ("NULL", quote(name))
        )
        return f"struct({text_literal(name)}, double({number_expr}) AS number, string({category_expr}) AS category)"

    struct_type = "struct<feature: string, number: double, category: string>"
    features_expr = array_of(
        map(build_feature_struct, feature_columns(df, NON_FEATURE_COLUMNS)), struct_type
    )
    was_missing_expr = f"array_contains({WAS_MISSING}, feature) AS {WAS_MISSING}"
    long_df = df.selectExpr(
        LINE_ID, LABEL, SPLIT, WAS_MISSING, f"inline({features_expr})"
    )
    return long_df.selectExpr(
        LINE_ID, "feature", SPLIT, LABEL, was_missing_expr, "number", "category"
    )
