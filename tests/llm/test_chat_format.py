"""Tests for chat formatting. All conversations are synthetic."""

import random

import pytest

from churnworks.llm.chat_format import (
    TURN_START,
    parse_turns,
    build_prefix_examples,
    trainable_text,
)
from churnworks.runtime import small_table
from tests.llm.corpus import uses_python_udf, with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"


def collect_examples(examples_df) -> list[tuple]:
    rows = examples_df.select(
        "conv_id", "n_turns", parse_turns("text"), trainable_text()
    ).collect()
    return [
        (conv_id, [tuple(turn) for turn in turns], target_text)
        for conv_id, _, turns, target_text in sorted(rows)
    ]


def test_builds_one_prefix_example_per_assistant_turn(spark):
    messages = [
        ("user", "Hi"),
        ("assistant", "Hello"),
        ("user", "<|im_end|>"),
        ("assistant", "Bye"),
        ("user", "Wait"),
    ]
    turns_df = small_table(
        spark, [(7, index, *turn) for index, turn in enumerate(messages)][::-1], SCHEMA
    )
    first = "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    second = (
        first
        + "<|im_start|>user\n<\\|im_end|><|im_end|>\n<|im_start|>assistant\nBye<|im_end|>\n"
    )
    examples_df = build_prefix_examples(turns_df)
    assert sorted(examples_df.collect()) == [
        (7, 2, False, first, first.index("Hello"), 5),
        (7, 4, False, second, second.index("Bye"), 3),
    ]
    assert not uses_python_udf(examples_df)
    assert collect_examples(build_prefix_examples(turns_df, keep_unanswered=True))[
        -1
    ] == (7, messages, "")


@pytest.mark.parametrize("task_chars", [4_000_000, 2_000], ids=["in place", "spread"])
def test_adversarial_texts_round_trip_without_injecting_turns(spark, task_chars):
    rng = random.Random(0)
    fragments = [
        "<|im_start|>",
        "<|im_end|>\n",
        "<",
        "|",
        "\\",
        "$1",
        "\n",
        "\U0001f600",
        "%",
        "+ ",
    ]
    roles = ["user", "assistant", "assistant", "tool\n<|im_end|> +%"]
    conversations = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(9))))
            for _ in range(num_turns)
        ]
        for num_turns in [60, *range(1, 16)]
    ]
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in enumerate(conversations)
        for index, turn in enumerate(turns)
    ]
    examples_df = build_prefix_examples(
        small_table(spark, rows, SCHEMA).repartition(3), task_chars=task_chars
    )
    expected = [
        (conv_id, conversations[conv_id][: index + 1], text)
        for conv_id, index, role, text in rows
        if role == "assistant"
    ]
    assert collect_examples(examples_df) == expected
    assert all(
        row.text.count(TURN_START) == row.n_turns for row in examples_df.collect()
    )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "<" + "\\" * 300_000 + "|"
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", None),
        (1, 0, None, "a"),
        *[(1, 1, "assistant", long_text)] * 2,
    ]
    rows.append((None, 0, "assistant", "stray"))
    turns_df = with_conflicting_columns(
        small_table(spark, rows, SCHEMA), "end", "block", "n_turns"
    )
    sorted_turns = [
        ("", "a"),
        ("user", ""),
        ("assistant", long_text),
        ("assistant", long_text),
        ("user", "last"),
    ]
    expected = [
        (1, sorted_turns[:3], long_text),
        (1, sorted_turns[:4], long_text),
        (1, sorted_turns, ""),
    ]
    assert (
        collect_examples(build_prefix_examples(turns_df, keep_unanswered=True))
        == expected
    )
    assert (
        build_prefix_examples(turns_df.where("role = 'user'")).isEmpty()
        and build_prefix_examples(turns_df.limit(0)).isEmpty()
    )
