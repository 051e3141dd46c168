import itertools
import random
import re

import pytest

from churnworks.llm import queries, queries_sql, url_filter
from churnworks.llm.url_filter import RULE_SCHEMA, judge_urls
from churnworks.operators import joins
from churnworks.runtime import small_table
from tests.helpers import assert_same_table, physical_plan, rows_of, run_sql
from tests.llm.corpus import with_conflicting_columns

VERDICT_COLUMNS = ("host", "path", "rule", "verdict")


def create_pages_df(spark, urls):
    return small_table(spark, enumerate(urls), "page_id long, url string")


def brute_force_verdict(url: str, rules: list[tuple]) -> tuple:
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), rule[2] == "block", len(rule[0])),
        default=None,
    )
    return (
        (host, path, best[0] + best[1], best[2])
        if best
        else (host, path, None, "allow")
    )


@pytest.fixture(params=["columns", "rows", "rows without broadcast"])
def each_plan(request, monkeypatch):
    if request.param == "rows":
        monkeypatch.setattr(url_filter, "MOST_SHAPES_AS_COLUMNS", 0)
    if request.param == "rows without broadcast":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)


def test_verdicts_for_typical_and_edge_case_urls(spark, each_plan):
    long_path = "/en" * 30_000
    long_host = "a." * 30_000 + "example.net"
    expected = {
        "https://WWW.Example.NET/en/a?x=/de/": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/en": ("example.net", "/en", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.com/DE/": ("example.com", "/DE/", None, "allow"),
        "http://a.org#x://example.net/": ("a.org", "", None, "allow"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "x://Ä.ORG/fr/\n": ("Ä.org", "/fr/\n", "org/fr/", "allow"),
        f"http://{long_host}{long_path}": (
            long_host,
            long_path,
            "example.net/en/",
            "allow",
        ),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    ignored_rules = [(None, "/", "block"), ("", "", "block"), ("com", "/", None)]
    rules_df = small_table(spark, queries.SITE_RULES * 2 + ignored_rules, RULE_SCHEMA)
    pages_df = with_conflicting_columns(
        create_pages_df(spark, expected),
        "host",
        "rule",
        "digest",
        "short",
        "winner",
        "suspects",
    )
    verdicts_df = judge_urls(pages_df.union(pages_df), rules_df)
    assert rows_of(verdicts_df, *VERDICT_COLUMNS, "digest") == [
        (*row, "unrelated") for row in expected.values() for _ in range(2)
    ]


def test_verdicts_match_brute_force_with_prefix_collisions_and_ties(
    spark, monkeypatch, each_plan
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    rng = random.Random(0)
    hosts = [
        ".".join(labels)
        for depth in (1, 2, 3, 4)
        for labels in itertools.product("abc", repeat=depth)
    ]
    paths = [
        "",
        *(
            "/" + "".join(chars)
            for length in range(4)
            for chars in itertools.product("xy/", repeat=length)
        ),
    ]
    rules = [
        (rng.choice(hosts[:39]), rng.choice(paths), rng.choice(["allow", "block"]))
        for _ in range(250)
    ]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(600)] + [
        "http://a.b/x/"
    ] * 300
    verdicts_df = judge_urls(
        create_pages_df(spark, urls),
        small_table(spark, rules, RULE_SCHEMA),
        prefix_bytes=1,
    )
    assert rows_of(verdicts_df, *VERDICT_COLUMNS) == [
        brute_force_verdict(url, rules) for url in urls
    ]


def test_handles_empty_tables_and_rejects_unknown_verdicts(spark):
    pages_df = create_pages_df(spark, ["http://a.net/"])
    rules_df = small_table(spark, queries.SITE_RULES, RULE_SCHEMA)
    assert judge_urls(pages_df.limit(0), rules_df).isEmpty()
    assert rows_of(
        judge_urls(pages_df, rules_df.limit(0), default="block"), "rule", "verdict"
    ) == [(None, "block")]
    with pytest.raises(ValueError, match="not 'deny'"):
        judge_urls(pages_df, small_table(spark, [("net", "/", "deny")], RULE_SCHEMA))


def test_url_verdicts_match_reference_sql(spark, medium_tables):
    expected = run_sql(queries_sql.URL_VERDICTS, medium_tables)
    assert_same_table(queries.url_verdicts(spark, medium_tables).toArrow(), expected)


def test_small_rule_set_scans_once_without_shuffle_and_supports_streaming(spark, store):
    pages_df = store.write(
        "pages", create_pages_df(spark, ["http://a.net/", "http://a.org/", None])
    )
    plan = physical_plan(queries.url_verdicts(spark, store.folder))
    assert plan.count("FileScan") == 1 and "hashpartitioning" not in plan

    stream_df = spark.readStream.schema(pages_df.schema).parquet(
        store.table_path("pages")
    )
    verdicts_df = judge_urls(
        stream_df, small_table(spark, queries.SITE_RULES, RULE_SCHEMA)
    )
    writer = verdicts_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", store.path("progress")
    )
    writer.start(store.table_path("judged")).awaitTermination()
    assert rows_of(store.read("judged"), "rule", "verdict") == [
        ("net/", "block"),
        (None, "allow"),
        (None, "allow"),
    ]
