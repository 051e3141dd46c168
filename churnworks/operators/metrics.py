"""Classification metrics. A single aggregation computes the confusion matrix, and the reports derive from it.

Throughout, class 1 is churn and 0 / 0 is treated as 0.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, expr

from churnworks.functions.outcomes import CLASS_NAMES, RISK_BANDS, risk_band
from churnworks.functions.values import array_of, number_literal
from churnworks.runtime import small_table
from churnworks.schema import LABEL

# Maps (actual, predicted) to its confusion matrix cell.
OUTCOMES = {(0, 0): "tn", (0, 1): "fp", (1, 0): "fn", (1, 1): "tp"}
TOTAL_COUNT_SQL = "tn + fp + fn + tp"

THRESHOLD_STEPS = 20


def _safe_divide(dividend: str, divisor: str) -> str:
    return f"coalesce(try_divide({dividend}, {divisor}), 0D)"


def _class_metrics(label: int) -> dict[str, str]:
    tp = OUTCOMES[label, label]
    fp = OUTCOMES[1 - label, label]
    fn = OUTCOMES[label, 1 - label]
    return {
        "precision": _safe_divide(tp, f"{tp} + {fp}"),
        "recall": _safe_divide(tp, f"{tp} + {fn}"),
        "f1": _safe_divide(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
        "support": f"({tp} + {fn})",
    }


def confusion_counts(scored_df: DataFrame, *by: str, weight: str = "1") -> DataFrame:
    """Count the true and false positives and negatives of ``prediction``, overall or per group.

    ``weight`` is a SQL expression for the number of customers that each row represents.
    """
    count_exprs = [
        expr(
            f"coalesce(sum(IF({LABEL} = {actual} AND prediction = {predicted}, {weight}, 0)), 0) AS {name}"
        )
        for (actual, predicted), name in OUTCOMES.items()
    ]
    return scored_df.groupBy(*by).agg(*count_exprs)


def confusion_cells(counts_df: DataFrame) -> DataFrame:
    cells = [
        f"struct('{CLASS_NAMES[actual]}' AS actual, '{CLASS_NAMES[predicted]}' AS predicted, {name} AS customers)"
        for (actual, predicted), name in OUTCOMES.items()
    ]
    return counts_df.selectExpr(f"inline(array({', '.join(cells)}))")


def per_class_report(counts_df: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support per class, followed by macro and support-weighted averages."""
    retained = _class_metrics(0)
    churned = _class_metrics(1)

    def average_metrics(weight_0: str, weight_1: str) -> dict[str, str]:
        sums = {
            name: f"{weight_0} * {retained[name]} + {weight_1} * {churned[name]}"
            for name in retained
        }
        return {
            name: _safe_divide(total, f"{weight_0} + {weight_1}")
            for name, total in sums.items()
        } | {"support": TOTAL_COUNT_SQL}

    report_rows = {
        "0": retained,
        "1": churned,
        "macro avg": average_metrics("1", "1"),
        "weighted avg": average_metrics(retained["support"], churned["support"]),
    }
    structs = [
        f"struct('{label}' AS label, {', '.join(f'{sql} AS `{name}`' for name, sql in metrics.items())})"
        for label, metrics in report_rows.items()
    ]
    return counts_df.selectExpr(f"inline(array({', '.join(structs)}))")


def summary_metrics(counts_df: DataFrame, *by: str) -> DataFrame:
    """Compute row counts, accuracy (null if there are no rows) and the churn class's precision, recall and F1."""
    metrics = _class_metrics(1)
    return counts_df.selectExpr(
        *by,
        f"{TOTAL_COUNT_SQL} AS customers",
        f"{metrics.pop('support')} AS churned",
        f"try_divide(tn + tp, {TOTAL_COUNT_SQL}) AS accuracy",
        *[f"{sql} AS `{name}`" for name, sql in metrics.items()],
    )


def group_by_risk_band(banded_df: DataFrame) -> GroupedData:
    """Group by ``risk``, adding one otherwise-null placeholder row per band so that empty bands still appear."""
    placeholders_df = small_table(
        banded_df.sparkSession, [(name,) for _, name, _ in RISK_BANDS], "risk string"
    )
    return banded_df.unionByName(placeholders_df, allowMissingColumns=True).groupBy(
        "risk"
    )


def calibration(scored_df: DataFrame) -> DataFrame:
    """Compute the observed churn rate and the mean predicted probability for each risk band."""
    return group_by_risk_band(
        scored_df.withColumn("risk", risk_band(col("probability")))
    ).agg(
        expr(f"count({LABEL}) AS customers"),
        expr(f"count_if({LABEL} = 1) AS churned"),
        expr(f"avg({LABEL}) AS churn_rate"),
        expr("avg(probability) AS mean_probability"),
    )


def counts_by_threshold(
    scored_df: DataFrame, steps: int = THRESHOLD_STEPS
) -> DataFrame:
    """Compute ``confusion_counts`` for each ``threshold`` from 1/steps up, predicting 1 for probabilities above it.

    Rows are aggregated once, binned by how many thresholds they exceed, so only the few bin counts are exploded.
    """
    thresholds = array_of(number_literal(step / steps) for step in range(1, steps))
    num_exceeded = expr(
        f"size(filter({thresholds}, threshold -> probability > threshold)) AS exceeded"
    )
    bins_df = (
        scored_df.groupBy(num_exceeded, LABEL)
        .count()
        .selectExpr("*", f"posexplode({thresholds}) AS (place, threshold)")
    )
    return confusion_counts(
        bins_df.selectExpr("*", "int(place < exceeded) AS prediction"),
        "threshold",
        weight="count",
    )
