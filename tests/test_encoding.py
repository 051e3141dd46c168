import pytest

from churnworks.operators import joins, layout
from churnworks.operators.encoding import FEATURES_COLUMN, Encoder
from churnworks.runtime import small_table
from tests.helpers import collect_as_dict, rows_of

SCHEMA = "customerid int, spend double, basketsizecategory string, channel string, recencyratio double, vip boolean"
TRAIN_ROWS = [
    (1, 5.0, "Small", "web", 0.1, True),
    (2, 0.0, "Medium", "Web", 0.2, False),
    (3, 7.0, "Large", "Closed beta", 0.3, None),
    (4, 1.0, None, "\U0001f4e6", 0.4, True),
    (5, 2.0, "Small", "\uff21", 0.5, True),
]
UNSEEN_ROWS = [
    (6, float("nan"), "Huge", "post", 0.6, False),
    (7, None, None, None, None, None),
]


@pytest.fixture(params=["inline", "joined", "shuffled"])
def any_vocabulary_size(request, monkeypatch):
    """Run a test with each vocabulary lookup strategy: inline, broadcast join and shuffle join."""
    if request.param != "inline":
        monkeypatch.setattr(layout, "INLINE_CATEGORIES", 2)
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    return request.param


def test_encoder_produces_expected_layout_vectors_and_sparse_cells(
    spark, store, any_vocabulary_size
):
    encoder = Encoder.fit(small_table(spark, TRAIN_ROWS, SCHEMA))
    assert set(rows_of(encoder.describe(), "slot", "feature", "category_count")) == {
        (None, "onehot__channel_Closed beta", 5),
        (0, "onehot__channel_Web", 5),
        (1, "onehot__channel_web", 5),
        (2, "onehot__channel_\uff21", 5),
        (3, "onehot__channel_\U0001f4e6", 5),
        (4, "ordinal__basketsizecategory", 3),
        (5, "remainder__spend", None),
        (6, "remainder__vip", None),
    }

    encoder.save(store)
    loaded_encoder = Encoder.load(store)
    df = small_table(spark, TRAIN_ROWS[:3] + UNSEEN_ROWS, SCHEMA)
    assert (loaded_encoder.inline is not None) == (any_vocabulary_size == "inline")
    expected_vectors = {
        1: [0, 1, 0, 0, 2, 5, 1],
        2: [1, 0, 0, 0, 1, 0, 0],
        3: [0, 0, 0, 0, 0, 7, 0],
        6: [0, 0, 0, 0, -1, 0, 0],
        7: [0, 0, 0, 0, -1, 0, 0],
    }
    assert (
        collect_as_dict(loaded_encoder.with_vector(df), "customerid", FEATURES_COLUMN)
        == expected_vectors
    )
    nonzero_cells = {
        (key, slot, value)
        for key, vector in expected_vectors.items()
        for slot, value in enumerate(vector)
        if value
    }
    assert (
        set(
            rows_of(
                loaded_encoder.cells(df, ["customerid"]), "customerid", "slot", "value"
            )
        )
        == nonzero_cells
    )
    assert collect_as_dict(
        loaded_encoder.with_vector(df, inputs=["spend"]), "customerid", FEATURES_COLUMN
    )[1] == [0, 0, 0, 0, 0, 5, 0]


@pytest.mark.parametrize("any_vocabulary_size", ["inline", "joined"], indirect=True)
def test_ordinal_encoding_supports_custom_category_order(spark, any_vocabulary_size):
    df = small_table(spark, TRAIN_ROWS, SCHEMA)
    encoder = Encoder.fit(
        df, orders={"BasketSizeCategory": ["Tiny", "Small", "Medium", "Large"]}
    )
    slot = collect_as_dict(encoder.names, "feature", "slot")[
        "ordinal__basketsizecategory"
    ]
    vectors = collect_as_dict(encoder.with_vector(df), "customerid", FEATURES_COLUMN)
    assert {key: vector[slot] for key, vector in vectors.items()} == {
        1: 1,
        2: 2,
        3: 3,
        4: -1,
        5: 1,
    }


def test_numeric_only_input_passes_through(spark):
    df = small_table(spark, TRAIN_ROWS, SCHEMA).select("customerid", "spend")
    assert collect_as_dict(Encoder.fit(df).names, "feature", "slot") == {
        "remainder__spend": 0
    }


def test_rejects_duplicate_feature_names(spark):
    encoder = Encoder.fit(small_table(spark, [("b_c", "c")], "a string, a_b string"))
    with pytest.raises(ValueError, match="same name"):
        encoder.with_vector(spark.range(1))


def test_large_vocabulary_matches_inline_encoding_without_interpreted_lambdas(
    spark, monkeypatch
):
    def collect_cells(encoded_df) -> dict:
        return {
            row.customerid: sorted(tuple(c) for c in row["_cells"] if c.slot >= 0)
            for row in encoded_df.collect()
        }

    df = small_table(spark, TRAIN_ROWS, SCHEMA)
    inline_df = Encoder.fit(df).with_cells(df)
    monkeypatch.setattr(layout, "INLINE_CATEGORIES", 1)
    joined_df = Encoder.fit(df).with_cells(df)
    assert joined_df.dtypes == inline_df.dtypes and collect_cells(
        joined_df
    ) == collect_cells(inline_df)
    assert (
        "lambdafunction"
        not in joined_df._jdf.queryExecution().optimizedPlan().toString()
    )
