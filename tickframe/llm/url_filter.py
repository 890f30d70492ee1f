"""Allow or block pages by URL using only DataFrame operations.

Rules and blocklisted URLs are combined into one lookup table of canonical keys. Each URL is exploded into a few
candidate keys, a blocked Bloom filter prefilters them, and an exact join removes the false positives.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    explode_outer,
    isnull,
    left,
    length,
    lit,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from tickframe.llm.bloom import bloom_join
from tickframe.llm.urls import canonicalize_url, host, path
from tickframe.workspace import materialize

ALLOW, BLOCK = "allow", "block"


def build_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Convert rules such as ``{"example.org/private/": "block"}`` to a DataFrame of ``rule`` and ``verdict``."""
    rule_map = create_map(*(lit(part) for pair in verdicts.items() for part in pair))
    return spark.range(1).select(
        explode(rule_map.cast("map<string, string>")).alias("rule", "verdict")
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    bits_per_key: float = 16,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``is_listed`` for each page.

    A ``rule`` is a lowercase host followed by a path prefix. It matches URLs with that prefix on the host and its
    subdomains. The longest matching rule sets the verdict; ties go to ``BLOCK``, then to the rule that sorts last.
    If no rule matches, a page is blocked only if its canonical URL equals that of a ``url`` in ``blocklist``.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Null rules and blocklist entries
    are dropped, and the rest are deduplicated. Duplicate pages produce duplicate rows, empty input produces no rows,
    and extra columns are ignored.
    """
    rules = materialize(
        rules.select("rule", "verdict")
        .dropna()
        .groupBy("rule")
        .agg(F.max("verdict").alias("verdict"))
    )
    lookup = rules.select(
        _rule_key(_rule_host(), _rule_path()).alias("key"), "rule", "verdict"
    )
    if blocklist is not None:
        blocked_keys = (
            blocklist.select(canonicalize_url("url").alias("key")).dropna().distinct()
        )
        lookup = lookup.unionByName(blocked_keys, allowMissingColumns=True)
    page = struct("page_id", "url").alias("page")
    parsed = pages.select(page, host("url").alias("host"), path("url").alias("path"))
    keys = array_compact(
        array_append(_candidate_rule_keys(rules), canonicalize_url("page.url"))
    )
    matches = bloom_join(
        parsed.select("page", explode_outer(keys).alias("key")),
        lookup,
        "key",
        ["page"],
        bits_per_key,
    )
    page_matches = matches.groupBy("page").agg(
        F.max(struct(length("rule"), "verdict", "rule")).alias("longest"),
        bool_or(isnull("rule")).alias("is_listed"),
    )
    return parsed.join(page_matches, "page", "left").select(
        "page.page_id",
        "host",
        "path",
        "longest.rule",
        coalesce("longest.verdict", when(col("is_listed"), BLOCK), lit(ALLOW)).alias(
            "verdict"
        ),
        coalesce("is_listed", lit(False)).alias("is_listed"),
    )


def _rule_host() -> Column:
    return substring_index("rule", "/", 1)


def _rule_path() -> Column:
    return substr("rule", length(_rule_host()) + 1)


def _rule_key(rule_host: Column, rule_path: Column) -> Column:
    """Build a rule's join key. Canonical URLs never contain ``#``, so it cannot collide with a blocklist key."""
    return concat(rule_host, lit("#"), rule_path)


def _candidate_rule_keys(rules: DataFrame) -> Column:
    """Build candidate join keys by truncating ``host`` and ``path`` to the lengths found in ``rules``."""
    # The number of (label count, path length) pairs is bounded by the longest rule's length, not by the rule count.
    rule_lengths = (
        rules.select(size(split(_rule_host(), r"\.")), length(_rule_path()))
        .distinct()
        .collect()
    )

    def build_key(lengths: Column) -> Column:
        host_suffix = call_function(
            "substring_index", col("host"), lit("."), -lengths[0]
        )
        return _rule_key(host_suffix, left("path", lengths[1]))

    return array_distinct(
        transform(
            lit(sorted(map(list, rule_lengths))).cast("array<array<int>>"), build_key
        )
    )
