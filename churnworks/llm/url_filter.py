"""Match URLs against allow and block rules using hash prefixes, as in Safe Browsing lists.

Each URL is expanded into every expression (a host suffix plus a path prefix) that could match a rule.
Expressions are joined to the rules on a short SHA-256 prefix, and candidates are verified against the full digest.
Two query plans produce the same verdicts:

- If the rules can be broadcast and have few shapes (pairs of host depth and path length), each expression is a column
  with its own join. The pages are read once and not shuffled, so streaming input is also supported.
- Otherwise each expression is a row. The hash prefixes are much smaller than the rules, so they can usually still be
  broadcast to filter out most rows. The highest-precedence matches are then joined back to the pages.
"""

import string

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    bool_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    conv,
    explode,
    get,
    greatest,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

from churnworks.functions.values import quote
from churnworks.llm.columns import unique_column_name, or_empty
from churnworks.operators.joins import Lookup
from churnworks.runtime import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

# Beyond this many chained joins, query planning and codegen overhead outweigh the savings.
MOST_SHAPES_AS_COLUMNS = 16


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if missing."""
    return _ascii_lower(regexp_extract(or_empty(url), "://([^/?#]*+)", 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(or_empty(url), "://[^/?#]*+([^?#]*+)", 1)


def _digest(host: Column | str, path: Column | str) -> Column:
    # A URL's host and path cannot contain a question mark, so it is an unambiguous separator.
    return unhex(sha2(concat_ws("?", host, path), 256))


def _short_hash(digest: str, prefix_bytes: int) -> Column:
    return conv(F.hex(substring(digest, 1, min(prefix_bytes, 7))), 16, 10).cast("long")


def _host_depth(host: str) -> Column:
    return size(split(host, r"\."))


def _with_expression_digests(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode URLs into one ``digest`` per expression, using only host depths and path lengths found in the rules."""
    depths, dir_lengths, other_lengths = rules.agg(
        collect_set(_host_depth("rule_host")),
        collect_set(when(col("rule_path").endswith("/"), F.length("rule_path"))),
        collect_set(when(~col("rule_path").endswith("/"), F.length("rule_path"))),
    ).first()

    def get_path_prefixes(lengths: list[int]) -> Column:
        valid_lengths = F.filter(
            lit(lengths).cast("array<int>"), lambda length: length <= F.length("path")
        )
        return transform(valid_lengths, lambda length: substring("path", 1, length))

    suffixes = array(*[substring_index("host", ".", -depth) for depth in depths]).cast(
        "array<string>"
    )
    dir_prefixes = F.filter(
        get_path_prefixes(dir_lengths), lambda prefix: prefix.endswith("/")
    )
    return (
        urls.withColumn("suffix", explode(array_distinct(suffixes)))
        .withColumn(
            "prefix",
            explode(array_union(dir_prefixes, get_path_prefixes(other_lengths))),
        )
        .select("host", "path", _digest("suffix", "prefix").alias("digest"))
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Validate and deduplicate rules by expression, adding a ``digest`` and a ``precedence`` (highest wins)."""
    normalized = rules.select(
        _ascii_lower(col("host")).alias("rule_host"),
        or_empty("path").alias("rule_path"),
        "verdict",
    ).where((col("rule_host") != "") & col("verdict").isNotNull())
    if invalid_rule := normalized.where(~col("verdict").isin(ALLOW, BLOCK)).first():
        raise ValueError(
            f"A rule's verdict must be '{ALLOW}' or '{BLOCK}', not '{invalid_rule.verdict}'"
        )
    merged = normalized.groupBy("rule_host", "rule_path").agg(
        bool_or(col("verdict") == BLOCK).alias("blocks")
    )
    rule = concat("rule_host", "rule_path")
    precedence = struct(
        F.length(rule), "blocks", F.length("rule_host"), rule.alias("rule")
    )
    return materialize(
        merged.withColumns(
            {"digest": _digest("rule_host", "rule_path"), "precedence": precedence}
        )
    )


def _match_as_columns(
    pages: DataFrame,
    rules: DataFrame,
    shapes: list[Row],
    prefix_bytes: int,
    match_col: str,
) -> DataFrame:
    """Add the best matching rule's precedence as ``match_col``, using one broadcast join per rule shape."""
    digest, join_key, candidates = (
        unique_column_name(pages, name) for name in ("digest", "short", "suspects")
    )
    lookup = rules.groupBy(_short_hash("digest", prefix_bytes).alias(join_key))
    lookup = broadcast(
        materialize(
            lookup.agg(collect_list(struct("digest", "precedence")).alias(candidates))
        )
    )
    precedence = get(F.filter(candidates, lambda rule: rule.digest == col(digest)), 0)[
        "precedence"
    ]

    pages = pages.withColumn(
        match_col, lit(None).cast(rules.schema["precedence"].dataType)
    )
    for depth, length in shapes:
        expression = _digest(
            substring_index("host", ".", -depth), substring("path", 1, length)
        )
        hashed = pages.withColumn(digest, expression).withColumn(
            join_key, _short_hash(digest, prefix_bytes)
        )
        matched = hashed.join(lookup, join_key, "left").withColumn(
            match_col, greatest(match_col, precedence)
        )
        pages = matched.drop(digest, join_key, candidates)
    return pages


def _match_as_rows(
    pages: DataFrame, rules: Lookup, prefix_bytes: int, match_col: str
) -> DataFrame:
    """Add the best matching rule's precedence as ``match_col``, for any number of rules and shapes."""
    join_key = _short_hash("digest", prefix_bytes).alias("short")
    lookup = Lookup(materialize(rules.table.select(join_key).distinct()), ["short"])
    candidates = lookup.attach(
        _with_expression_digests(pages.select("host", "path"), rules.table).select(
            "*", join_key
        ),
        "inner",
    )
    best_matches = (
        rules.attach(candidates, "inner")
        .groupBy("host", "path")
        .agg(F.max("precedence").alias(match_col))
    )
    return Lookup(materialize(best_matches), ["host", "path"]).attach_shuffled(pages)


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = 4,
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` to every row, including duplicates.

    ``rules`` follows ``RULE_SCHEMA``. A rule matches its host and all subdomains if its path is a prefix of the URL's
    path. The longest matching rule wins; ties prefer block rules, then the longer host. If no rule matches, such as
    when the URL is null or lacks ``://``, the rule is null and the verdict is ``default``. A rule without a host or
    verdict is ignored, and one without a path matches every path. Either input may be empty.
    """
    compiled = Lookup(_compile_rules(rules), ["digest"])
    pages = pages.withColumns({"host": url_host(url), "path": url_path(url)}).drop(
        "rule", "verdict"
    )
    match_col = unique_column_name(pages, "winner")

    shapes = compiled.table.select(
        _host_depth("rule_host"), F.length("rule_path")
    ).distinct()
    shapes = sorted(shapes.take(MOST_SHAPES_AS_COLUMNS + 1))
    if len(shapes) <= MOST_SHAPES_AS_COLUMNS and compiled.fits_broadcast:
        matched = _match_as_columns(
            pages, compiled.table, shapes, prefix_bytes, match_col
        )
    else:
        matched = _match_as_rows(pages, compiled, prefix_bytes, match_col)

    verdict = (
        when(col(match_col).isNull(), default)
        .when(col(match_col)["blocks"], BLOCK)
        .otherwise(ALLOW)
    )
    return matched.select(
        *map(quote, pages.columns),
        col(match_col)["rule"].alias("rule"),
        verdict.alias("verdict"),
    )
