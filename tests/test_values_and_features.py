from datetime import date
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, struct

from churnworks.functions import outcomes
from churnworks.functions.addresses import address_version, is_private_address
from churnworks.functions.dates import parse_date
from churnworks.functions.values import (
    number_literal,
    parse_number,
    parse_whole_number,
    text_literal,
)
from churnworks.operators.features import derive_features
from churnworks.runtime import small_table


def evaluate_expression(spark, sql_type, inputs, expression) -> dict:
    """Evaluate an expression over column ``x`` and return a mapping from each input to its result."""
    return dict(
        small_table(spark, zip(inputs), f"x {sql_type}")
        .select("x", expression)
        .collect()
    )


def test_parse_number_accepts_only_plain_finite_numbers(spark):
    expected = {" 12 ": 12.0, "+.5": 0.5, "5.": 5.0, "-1E-2": -0.01}
    expected |= dict.fromkeys(["", "240d", "1,480.20", "NaN", "Infinity", "1e999"])
    expected |= dict.fromkeys(["0x1p3", "7\n", "\uff11\uff12", None])
    assert (
        evaluate_expression(spark, "string", expected, expr(parse_number("x")))
        == expected
    )


def test_parse_whole_number_preserves_precision(spark):
    expected = {
        "41.0": 41,
        "4.1e1": 41,
        "-0.0": 0,
        "9007199254740993.0": 2**53 + 1,
        str(-(2**63)): -(2**63),
    }
    expected |= dict.fromkeys(
        ["41.5", "1e-30", "1e400", str(2**63), "41.0000000000000001", "many"]
    )
    assert (
        evaluate_expression(spark, "string", expected, expr(parse_whole_number("x")))
        == expected
    )


@settings(max_examples=15, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text() | st.text("\\'\"${}`%_u0\n\0:env"), min_size=1, max_size=20
    ),
    numbers=st.lists(st.floats(allow_nan=False), min_size=1, max_size=20),
)
def test_literals_round_trip_through_sql_parser(spark, texts, numbers):
    row = (
        spark.range(1)
        .selectExpr(*map(text_literal, texts), *map(number_literal, numbers))
        .first()
    )
    assert list(row) == texts + numbers


def test_parse_date_defaults_to_day_first_with_month_first_fallback(spark):
    expected = dict.fromkeys(
        ["03/04/2011", "2011-04-03", "03/04/11", " 3/4/2011 "], date(2011, 4, 3)
    )
    expected |= {
        "12/25/2010": date(2010, 12, 25),
        "1/1/69": date(1969, 1, 1),
        "1/1/68": date(2068, 1, 1),
    }
    expected |= dict.fromkeys(
        ["31/02/2010", "2011-4-3", "1/1/0000", "3/4/201", "junk", "", None]
    )
    assert (
        evaluate_expression(spark, "string", expected, parse_date(col("x"))) == expected
    )


def test_parse_date_supports_month_first(spark):
    expected = {"03/04/2011": date(2011, 3, 4), "25/12/2010": date(2010, 12, 25)}
    assert (
        evaluate_expression(
            spark, "string", expected, parse_date(col("x"), day_first=False)
        )
        == expected
    )


def test_ip_address_features(spark):
    # These IP addresses are synthetic test data.
    expected = {
        "172.31.0.1": (1, 4),
        "172.32.0.1": (0, 4),
        "\t192.168.1.1 ": (1, 4),
        "127.0.0.1": (0, 4),
        "999.1.1.1": (0, 4),
        "10.x": (1, 0),
        "::1": (0, 6),
        "": (0, 0),
        None: (None, None),
    }
    features = struct(is_private_address(col("x")), address_version(col("x")))
    assert evaluate_expression(spark, "string", expected, features) == expected


def test_probability_of_one_half_is_high_risk_but_retained(spark):
    expected = {
        0.2499: ("Low", "Retained"),
        0.25: ("Medium", "Retained"),
        0.5: ("High", "Retained"),
        0.75: ("Critical", "Churned"),
        None: (None, None),
    }
    labels = struct(
        outcomes.risk_band(col("x")),
        outcomes.class_name(outcomes.predicted_class(col("x"))),
    )
    assert evaluate_expression(spark, "double", expected, labels) == expected


def test_round_half_even_tolerates_floating_point_error(spark):
    expected = {
        0.12345: 0.1234,
        0.12345 + 1e-16: 0.1234,
        0.12355 - 1e-16: 0.1236,
        0.12345001: 0.1235,
    }
    assert (
        evaluate_expression(
            spark, "double", expected, outcomes.round_half_even(col("x"), 4)
        )
        == expected
    )


@pytest.mark.parametrize(
    "row, ratios",
    [
        ((100.0, 9, 4, 18), (10.0, 25.0, 0.5)),
        ((100.0, -1, 0, 0), (None, None, None)),
        ((nan, 2, 1, 4), (None, None, 0.5)),
        ((inf, 2**63 - 1, 1, None), (None, None, None)),
    ],
)
def test_ratios_are_finite_or_null(spark, row, ratios):
    df = small_table(
        spark,
        [row],
        "MonetaryTotal double, Recency bigint, Frequency int, CustomerTenure int",
    )
    assert (
        derive_features(df).select("spendperday", "basketavg", "recencyratio").first()
        == ratios
    )


def test_features_with_missing_input_columns_are_skipped(spark):
    df = small_table(
        spark,
        [(10.0, 4, "1/2/03")],
        "monetarytotal double, frequency int, RegistDate string",
    )
    assert derive_features(df).first().asDict() == {
        "monetarytotal": 10.0,
        "frequency": 4,
        "basketavg": 2.5,
        "regyear": 2003,
        "regmonth": 2,
        "regday": 1,
        "regweekday": 5,
    }
