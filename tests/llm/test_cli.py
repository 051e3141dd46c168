from functools import partial

import pytest

from churnworks.llm import cli, queries, warc
from churnworks.llm.url_filter import RULE_SCHEMA
from churnworks.runtime import run_concurrently, small_table
from tests.helpers import collect_as_dict, rows_of
from tests.llm.test_language_id import make_language_text

TEXTS = [
    (0, make_language_text("aa", 80, 0), "aa"),
    (1, make_language_text("bb", 80, 1), "bb"),
    (2, make_language_text("aa", 80, 0), "aa"),
]

# These columns let one synthetic table serve as document, vector, page and conversation input.
EXTRA_COLUMN_EXPRS = [
    "doc_id AS vec_id",
    "array(1D, doc_id) AS embedding",
    "doc_id AS page_id",
    "if(doc_id = 1, 'http://a.net/', 'http://a.org/') AS url",
    "text AS html",
    "7 AS conv_id",
    "doc_id AS turn",
    "if(doc_id = 1, 'bot', 'user') AS role",
]


def test_every_command_writes_expected_output(spark, store):
    input_df = small_table(
        spark, TEXTS, "doc_id long, text string, lang string"
    ).selectExpr("*", *EXTRA_COLUMN_EXPRS)
    store.write_all(
        {
            "input": input_df,
            "rules": small_table(spark, queries.SITE_RULES, RULE_SCHEMA),
        }
    )
    input_path = store.table_path("input")
    command_args = {
        "deduplicate": [],
        "identify-languages": ["--labelled", input_path],
        "find-neighbours": ["--queries", input_path, "--k", "1", "--recall", "1"],
        "judge-urls": ["--rules", store.table_path("rules")],
        "format-chats": ["--trained-role", "bot"],
        "fingerprint": ["--scale", "1"],
        "cut-repeats": [],
        "pack": [
            "--tokenizer",
            str(queries.get_vocabulary_path("word_bpe_49k.json")),
            "--end-id",
            "0",
        ],
        "encode": [
            "--ranks",
            str(queries.get_vocabulary_path("byte_bpe_50k.tiktoken")),
        ],
        "archive": [],
    }
    invocations = [
        [name, "--input", input_path, "--output", store.table_path(name), *args]
        for name, args in command_args.items()
    ]
    run_concurrently(spark, [partial(cli.main, argv) for argv in invocations])

    assert len(command_args) == len(cli.COMMANDS)
    assert rows_of(store.read("deduplicate"), "doc_id") == [(0,), (1,)]
    assert collect_as_dict(store.read("identify-languages"), "doc_id", "lang_pred") == {
        0: "aa",
        1: "bb",
        2: "aa",
    }
    assert collect_as_dict(store.read("find-neighbours"), "query_id", "vec_id") == {
        0: 1,
        1: 2,
        2: 1,
    }
    assert collect_as_dict(store.read("judge-urls"), "page_id", "verdict") == {
        0: "allow",
        1: "block",
        2: "allow",
    }
    assert rows_of(store.read("format-chats"), "n_turns", "loss_length") == [
        (2, len(TEXTS[1][1]))
    ]
    assert rows_of(store.read("cut-repeats").where("size(removed) > 0"), "doc_id") == [
        (2,)
    ]
    assert [len(row.parts) for row in store.read("pack").collect()] == [3]
    for name, column in [("fingerprint", "sketch"), ("encode", "token_ids")]:
        values = collect_as_dict(store.read(name), "doc_id", column)
        assert values[0] == values[2] != values[1]
    records_df = warc.read_archives(store.child("archive.parquet"))
    assert collect_as_dict(records_df, "page_id", "refers_to") == {
        0: 2,
        1: None,
        2: None,
    }


def test_rejects_existing_output_and_missing_input(store):
    with pytest.raises(FileExistsError):
        cli.main(["cut-repeats", "--input", store.folder, "--output", store.folder])
    with pytest.raises(FileNotFoundError):
        cli.main(
            [
                "cut-repeats",
                "--input",
                store.path("absent"),
                "--output",
                store.path("new"),
            ]
        )
