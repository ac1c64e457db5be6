"""URL allowlists and blocklists, evaluated with Bloom filter cascades instead of joins."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    greatest,
    inline,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from thermcast.llm.bloom_cascade import BloomCascade
from thermcast.llm.texts import ascii_lower
from thermcast.llm.workspace import checkpoint_result

ALLOW, BLOCK = "allow", "block"

# The cascades for this many rules take about 20 MB, even when built against a trillion keys.
RULES_PER_SHARD = 4_000_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a rule table for ``apply_url_rules`` from a few (verdict, host, path) tuples."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_array = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1).select(inline(typed_array))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_shard: int = RULES_PER_SHARD,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns to ``pages`` (url).

    The host follows the first ``://`` and is ASCII-lowercased; the path excludes any query or
    fragment. Both are empty if the URL is null or has no ``://``. Each row of ``rules`` (verdict,
    host, path) matches its host and all subdomains when its path is a prefix of the URL's path.
    The longest matching ``rule`` (host and path concatenated) determines the verdict, and ties go
    to the longer host. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A rule listed with both verdicts blocks. Rules with a null host or verdict are ignored, and a
    null path matches every path. The cascades are built against all lookup keys of these pages, so
    results are exact and the pages are neither joined nor shuffled. Rule lists of any size are
    hash-partitioned into shards of about ``rules_per_shard``, each with its own cascades and one
    pass over the pages. Duplicate rows get the same verdict, and empty input gives empty output.
    """
    rules = _validate_rules(rules)
    shapes = (
        rules.select(size(split("host", r"\.")), length("path")).distinct().collect()
    )
    url = coalesce("url", lit(""))
    parsed_df = pages.withColumns(
        {
            "host": ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)),
            "path": regexp_extract(url, _HOST_AND_PATH, 2),
        }
    )
    keys = _keys(col("host"), col("path"), shapes)
    num_shards = max(1, math.ceil(rules.count() / rules_per_shard))
    result_df = parsed_df.withColumn(
        "rule", _longest_matching_rule(parsed_df, keys, rules, 0, num_shards)
    )
    for shard in range(1, num_shards):
        result_df = checkpoint_result(result_df)
        match = _longest_matching_rule(parsed_df, keys, rules, shard, num_shards)
        result_df = result_df.withColumn("rule", greatest("rule", match))
    verdict = coalesce("rule.verdict", lit(default))
    return result_df.withColumns({"rule": col("rule.key"), "verdict": verdict})


def _longest_matching_rule(
    pages: DataFrame, keys: Column, rules: DataFrame, shard: int, num_shards: int
) -> Column:
    """Return the longest rule in ``shard`` among a page's ``keys``, with its verdict, or null."""

    def in_shard(key: Column) -> Column:
        return pmod(xxhash64(key), lit(num_shards)) == shard

    rules = rules.filter(in_shard(col("key")))
    lookup_keys_df = pages.select(explode(keys).alias("key")).filter(
        in_shard(col("key"))
    )
    rule_filter = BloomCascade.build(rules, lookup_keys_df)
    block_filter = BloomCascade.build(rules.filter(col("verdict") == BLOCK), rules)

    def match_key(key: Column, shape_index: Column) -> Column:
        verdict = when(block_filter.contains(key), BLOCK).otherwise(ALLOW)
        fields = {
            "length": length(key),
            "shape": shape_index,
            "key": key,
            "verdict": verdict,
        }
        match = struct(*(value.alias(name) for name, value in fields.items()))
        return when(in_shard(key) & rule_filter.contains(key), match)

    return array_max(transform(keys, match_key))


def _validate_rules(rules: DataFrame) -> DataFrame:
    rules = rules.dropna(subset=["host", "verdict"]).select(
        "verdict",
        ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    is_valid = col("verdict").isin(ALLOW, BLOCK) & col("path").rlike(r"\A(/|\z)")
    if invalid_rule := rules.filter(~is_valid | col("host").contains("/")).first():
        raise ValueError(
            f"a rule must allow or block a host and a path from '/', unlike {invalid_rule}"
        )
    return rules.withColumn("key", concat("host", "path"))


def _keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """Build a URL's lookup keys, one per rule shape (host label count, path length)."""
    shape_array = from_json(lit(str(sorted(map(list, shapes)))), "array<array<int>>")

    def build_key(shape: Column) -> Column:
        domain = call_function("substring_index", host, lit("."), -shape[0])
        return concat(domain, substring(path, 1, shape[1]))

    return transform(shape_array, build_key)
