"""Business-facing labels and formatting for churn probabilities and segment ids."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, rint, when

CHURN_THRESHOLD = 0.5

# Class names and the recommended action for classes 0 and 1.
CLASS_NAMES = ("Retained", "Churned")
RECOMMENDATIONS = ("Launch retention campaign", "Send recovery offer immediately")

# Risk bands: minimum probability, name and colour.
RISK_BANDS = (
    (0.75, "Critical", "#ef4444"),
    (0.50, "High", "#f97316"),
    (0.25, "Medium", "#f59e0b"),
    (0.00, "Low", "#22c55e"),
)

# Segments 0 to 3: name, description and colour.
SEGMENTS = (
    ("Champions", "Frequent buyers, high value", "#22c55e"),
    ("Loyal", "Regular customers, good retention", "#3b82f6"),
    ("Potential", "Active but not yet consistent", "#f59e0b"),
    ("Dormant", "Inactive, high churn risk", "#ef4444"),
)


def round_half_even(number: Column, decimals: int) -> Column:
    """Round a probability, percentage or correlation, with ties going to the even digit.

    The value is first rounded to ``decimals + 8`` places to remove floating-point error, so tie detection
    for a mean does not depend on summation order.
    """
    return rint(rint(number * 10.0 ** (decimals + 8)) / 1e8) / 10.0**decimals


def percent(probability: Column) -> Column:
    return round_half_even(probability * 100, 1)


def predicted_class(probability: Column) -> Column:
    """Return 1 if the probability is strictly above the threshold, else 0."""
    return (probability > CHURN_THRESHOLD).cast("int")


def class_name(prediction: Column) -> Column:
    return get(lit(list(CLASS_NAMES)), prediction)


def recommendation(prediction: Column) -> Column:
    return get(lit(list(RECOMMENDATIONS)), prediction)


def risk_band(probability: Column) -> Column:
    return coalesce(
        *[when(probability >= threshold, name) for threshold, name, _ in RISK_BANDS]
    )


def risk_color(probability: Column) -> Column:
    return coalesce(
        *[when(probability >= threshold, color) for threshold, _, color in RISK_BANDS]
    )


def segment_name(segment: Column) -> Column:
    return get(lit([name for name, _, _ in SEGMENTS]), segment)


def segment_labels(segment: Column) -> dict[str, Column]:
    """Return segment name, description and colour columns for ``withColumns``; null for an unknown segment id."""
    return {
        "segment_name": segment_name(segment),
        "description": get(
            lit([description for _, description, _ in SEGMENTS]), segment
        ),
        "color": get(lit([color for _, _, color in SEGMENTS]), segment),
    }
