"""Audit reports on pruned features, remaining label leakage and fallbacks to defaults during scoring."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer, expr

from churnworks.functions.values import as_number, as_text, text_literal
from churnworks.operators import correlation
from churnworks.operators.encoding import Encoder
from churnworks.operators.leaks import NO_LEAKS, PREPARATION_LEAKS, TRAINING_LEAKS
from churnworks.operators.profiling import screen_low_information_columns
from churnworks.runtime import small_table
from churnworks.schema import feature_columns, find_column, numeric_columns

LEAK_STAGES = {
    "raw": NO_LEAKS,
    "preparation": PREPARATION_LEAKS,
    "training": TRAINING_LEAKS,
}


def audit_leaks(df: DataFrame) -> DataFrame:
    """Report each feature's kind, the first leakage filter that removes it, and its correlation with the label."""
    numeric = numeric_columns(df)
    rows = [
        (
            name,
            "numeric" if name in numeric else "categorical",
            next(
                (stage for stage, rules in LEAK_STAGES.items() if rules.matches(name)),
                None,
            ),
        )
        for name in feature_columns(df)
    ]
    features = small_table(
        df.sparkSession, rows, "column_name string, kind string, removed_by string"
    )
    correlations = correlation.label_correlations(df, numeric).withColumnRenamed(
        "feature", "column_name"
    )
    return features.join(correlations, "column_name", "left")


def audit_leak_stages(
    df: DataFrame, threshold: float = correlation.LEAK_THRESHOLD
) -> DataFrame:
    """Report, for each stage, the retained numeric feature most strongly correlated with the label."""
    numeric = numeric_columns(df)
    spark = df.sparkSession
    retained = {
        stage: [name for name in numeric if not rules.matches(name)]
        for stage, rules in LEAK_STAGES.items()
    }
    stages = small_table(
        spark, retained.items(), "stage string, features array<string>"
    )
    stage_features = stages.select("stage", explode_outer("features").alias("feature"))
    scored = stage_features.join(
        correlation.label_correlations(df, numeric), "feature", "left"
    )
    return scored.groupBy("stage").agg(
        expr("int(count(feature)) AS feature_count"),
        expr(
            "min_by(feature, struct(-abs_r, feature)) FILTER (WHERE abs_r IS NOT NULL) AS top_feature"
        ),
        expr("coalesce(max(abs_r), 0D) AS peak"),
        expr(f"coalesce(max(abs_r), 0D) > {threshold} AS suspected"),
    )


def trace_feature_selection(df: DataFrame) -> DataFrame:
    """Report each feature's selection outcome in ``fate``: the first pruning stage that removes it, or 'kept'."""
    columns = feature_columns(df)
    drop_reasons = {name: "leak" for name in columns if PREPARATION_LEAKS.matches(name)}

    results = screen_low_information_columns(
        df, [name for name in columns if name not in drop_reasons]
    ).collect()
    drop_reasons |= {
        row.column_name: row.verdict for row in results if row.verdict != "kept"
    }

    correlations = correlation.compute_correlations(
        df, [name for name in numeric_columns(df) if name not in drop_reasons]
    )
    results = correlation.flag_collinear_columns(correlations).collect()
    drop_reasons |= {row.column_name: "collinear" for row in results if row.dropped}

    rows = [
        (
            name,
            position,
            drop_reasons.get(
                name, "training_leak" if TRAINING_LEAKS.matches(name) else "kept"
            ),
        )
        for position, name in enumerate(columns, 1)
    ]
    return small_table(
        df.sparkSession, rows, "column_name string, column_no int, fate string"
    )


def audit_inputs(df: DataFrame, encoder: Encoder) -> DataFrame:
    """Count how often encoding ``df`` falls back to a default, for each of the encoder's source columns.

    A default is used when the column is absent, a value is missing, or a category was not seen in training.
    """
    sources = encoder.source_columns()

    def build_cell_sql(column: str) -> str:
        value = as_text(df, column) if sources[column] else as_number(df, column)
        return f"struct({text_literal(column)}, {value} IS NULL, {value if sources[column] else 'string(NULL)'})"

    cells = df.selectExpr(
        f"inline(array({', '.join(map(build_cell_sql, sources))})) AS (source_column, missing, category)"
    )
    known_categories = encoder.layout.selectExpr(
        "source_column", "explode(categories) AS category", "true AS known"
    ).distinct()
    counts = (
        cells.groupBy(*cells.columns)
        .count()
        .join(known_categories, ["source_column", "category"], "left")
    )

    absent_flags = [(column, find_column(df, column) is None) for column in sources]
    placeholders = small_table(
        df.sparkSession, absent_flags, "source_column string, absent boolean"
    )
    combined = counts.unionByName(placeholders, allowMissingColumns=True)
    is_unseen = "category IS NOT NULL AND known IS NULL"
    return combined.groupBy("source_column").agg(
        expr("bool_or(absent) AS absent"),
        expr("coalesce(sum(count), 0) AS customers"),
        expr("sum(IF(missing, count, 0)) AS missing_count"),
        expr(f"sum(IF({is_unseen}, count, 0)) AS unseen_count"),
        expr(
            f"min(IF({is_unseen}, struct(-count, category), NULL)).category AS top_unseen"
        ),
    )
