import random

import pytest
from pyspark.sql.functions import col

from tests.llm.made_up import sorted_tuples, with_conflicting_columns
from thermcast.llm.bloom_cascade import BloomCascade
from thermcast.llm.queries import URL_RULES
from thermcast.llm.urls import apply_url_rules, create_rule_table


def make_pages_df(spark, urls):
    return with_conflicting_columns(
        spark.createDataFrame([(url,) for url in urls], "url string")
    )


def test_bloom_cascade_is_compact_and_exact_over_its_universe(spark):
    universe_df = spark.range(60_000).select(
        "id", col("id").cast("string").alias("key")
    )
    cascade = BloomCascade.build(universe_df.filter("id % 20 = 0"), universe_df)

    assert universe_df.filter(
        cascade.contains(col("key")) != (col("id") % 20 == 0)
    ).isEmpty()
    assert len(cascade.levels) > 2
    assert sum(64 * len(level.words) for level in cascade.levels) < 16 * 3000


def test_known_urls_get_expected_verdicts_without_join_or_shuffle(spark):
    expected = [
        (
            "https://A.Example.NET/en/x?q=/de/#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?x=/", "example.net", "", None, "allow"),
        ("ftp://É.org/fr/a://b", "É.org", "/fr/a://b", "org/fr/", "allow"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        *[
            (
                "://example.com/de/\n1",
                "example.com",
                "/de/\n1",
                "example.com/de/",
                "block",
            )
        ]
        * 2,
        (f"x://{'a.' * 50_000}net/", f"{'a.' * 50_000}net", "/", "net/", "block"),
        *[(url, "", "", None, "allow") for url in ("example.net/", "", None)],
    ]
    result_df = apply_url_rules(
        make_pages_df(spark, [row[0] for row in expected]),
        create_rule_table(spark, URL_RULES),
    )

    actual = result_df.select("url", "host", "path", "rule", "verdict").collect()
    assert sorted_tuples(actual) == sorted_tuples(expected)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("rules_per_shard", [1000, 60])
def test_large_rule_set_matches_brute_force(spark, rules_per_shard):
    rng = random.Random(11)

    def make_host_and_path():
        host = ".".join(rng.choices(["a", "b", "cd", "ef"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), *make_host_and_path()) for _ in range(150)
    ]
    url_parts = [make_host_and_path() for _ in range(1500)]

    def get_expected_row(host, path):
        matching_rules = [
            (len(h + p), len(h), verdict, h + p)
            for verdict, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return host, path, *max(matching_rules, default=(0, 0, "block", None))[2:]

    rules_df = spark.createDataFrame(
        [*rules, (None, "a", "/")], "verdict string, host string, path string"
    )
    pages_df = make_pages_df(spark, [f"http://{h}{p}" for h, p in url_parts])
    result_df = apply_url_rules(pages_df, rules_df, "block", rules_per_shard)
    actual = result_df.select("host", "path", "verdict", "rule").collect()
    assert sorted_tuples(actual) == sorted_tuples(
        get_expected_row(*parts) for parts in url_parts
    )


def test_empty_rules_default_to_allow_and_invalid_verdict_raises(spark):
    pages_df = make_pages_df(spark, ["http://a.net/"])
    result_df = apply_url_rules(pages_df, create_rule_table(spark, []))
    assert result_df.select("rule", "verdict").first() == (None, "allow")
    with pytest.raises(ValueError, match="allow or block"):
        apply_url_rules(pages_df, create_rule_table(spark, [("deny", "net", "/")]))
