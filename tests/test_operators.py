"""Unit tests for the column functions and general-purpose DataFrame operators."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, explode, lit, rank

from tests.helpers import assert_same_rows, collect_sorted, utc
from thermcast.functions import dates, measures
from thermcast.functions.text import with_strict_json
from thermcast.operators import splits
from thermcast.operators.asof import Viewpoint, as_of_join
from thermcast.operators.ranking import magnitude_bucket, rank_descending
from thermcast.operators.sequences import prepend_history, with_windows

START = date(2024, 1, 1)
SINGLE_FEATURE_SET = splits.FeatureSet(("cold",))


def evaluate(spark, column_fn, data_type, values):
    df = spark.range(1).select(
        explode(lit(values).cast(f"array<{data_type}>")).alias("value")
    )
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def make_history(spark, num_rows, min_rows=60):
    """Build a chronologically split history for one zone, with a row every other day."""
    rows = [
        (1, START + timedelta(days=2 * i), float(i), float(i)) for i in range(num_rows)
    ]
    features = spark.createDataFrame(
        rows, "zone_id bigint, gas_date date, cold double, demand_mcm double"
    )
    return splits.chronological_split(features, SINGLE_FEATURE_SET, min_rows=min_rows)


def test_heating_degree_days_and_outage_severity(spark):
    temperatures = [10.0, 15.5, 20.0, None]
    degree_days = evaluate(spark, measures.heating_degree_days, "double", temperatures)
    assert degree_days == [5.5, 0, 0, None]
    assert evaluate(spark, measures.outage_severity, "double", [0.0, 100.0, 100.1]) == [
        "normal",
        "warning",
        "danger",
    ]


def test_is_overfit_requires_gap_above_half_the_test_error(spark):
    flags = evaluate(
        spark,
        lambda train: measures.is_overfit(lit(10.0), train),
        "double",
        [5.0, 4.99, None],
    )
    assert flags == [False, True, None]


def test_mape_uses_denominator_of_one_for_zero_actual(spark):
    df = spark.createDataFrame(
        [(100.0, 110.0), (200.0, 190.0), (0.0, 2.0)], ["actual", "predicted"]
    )
    metrics = measures.regression_metrics(col("actual"), col("predicted"))
    assert df.agg(*measures.alias_columns(metrics)).first() == (8.25, 7.33, 71.7)


def test_utc_date_handles_midnight_and_epoch_boundaries(spark):
    timestamps = [
        utc(2025, 2, 14, 23, 59, 59, 999999),
        utc(2025, 2, 15),
        utc(1969, 12, 31, 23, 59, 59, 5),
    ]
    assert evaluate(spark, dates.utc_date, "timestamp", timestamps) == [
        ts.date() for ts in timestamps
    ]
    assert (
        evaluate(spark, dates.utc_minute_text, "timestamp", timestamps)[0]
        == "2025-02-14T23:59"
    )


def test_strict_json_accepts_only_well_formed_documents_matching_schema(spark):
    # Synthetic documents that are deliberately malformed or do not match the schema.
    invalid_docs = [
        '[{"a": 1}',
        '[{"a": 1}] x',
        '{"a": 1}',
        "[{'a': 1}]",
        '[{"a": "b"}]',
        "[],[]",
        "[]]}",
        "null",
        "",
        None,
    ]
    raw_df = spark.createDataFrame(
        [(text,) for text in [*invalid_docs, ' [{"a": 1, "b": 2}]\n', "[]"]],
        "text string",
    )
    parsed_df = with_strict_json(raw_df, "value", col("text"), "array<struct<a:int>>")
    assert [row.value for row in parsed_df.collect()] == [None] * len(invalid_docs) + [
        [(1,)],
        [],
    ]


def test_bucketed_rank_matches_window_rank(spark):
    rng = random.Random(1)
    values = [
        None,
        0.0,
        -0.0,
        1e-300,
        1e300,
        -2.5,
        7.0,
        7.0000001,
        *[rng.gauss(0, 9) for _ in range(40)],
    ]
    df = spark.createDataFrame(
        [(i, i % 3, rng.choice(values)) for i in range(400)],
        "id int, key int, size double",
    )
    window_rank = rank().over(
        Window.partitionBy("key").orderBy(desc_nulls_last("size"))
    )
    ranked_df = rank_descending(
        df, ["key"], "size", magnitude_bucket(col("size")), "rank"
    )
    assert_same_rows(ranked_df, df.withColumn("rank", window_rank))


def test_as_of_join_matches_brute_force_scan(spark):
    rng = random.Random(2)
    timestamps = [utc(2025, 1, 1) + timedelta(hours=6 * i) for i in range(40)]
    facts = [
        (key, ts, rng.random()) for key in (1, 2) for ts in rng.sample(timestamps, 7)
    ]
    lookups = [(i, rng.choice([1, 2, 3]), rng.choice(timestamps)) for i in range(200)]
    joined_df = as_of_join(
        spark.createDataFrame(lookups, "id int, key int, asked_at timestamp"),
        spark.createDataFrame(facts, "key int, known_at timestamp, value double"),
        ["key"],
        "asked_at",
        "known_at",
    )
    assert collect_sorted(joined_df, "id", "value") == [
        (
            i,
            max(
                (fact for fact in facts if fact[0] == key and fact[1] <= ts),
                default=[None],
            )[-1],
        )
        for i, key, ts in lookups
    ]


def test_latest_records_are_selected_independently_per_as_of_date(spark):
    versions = [
        (1, START + timedelta(days=day), copy)
        for day in (0, 1, 4, 5, 9)
        for copy in "ab"
    ]
    df = spark.createDataFrame(versions, "zone_id bigint, day date, copy string")
    as_of_dates = Viewpoint([START + timedelta(days=day) for day in (7, -1, 2, 4)])
    latest_df = as_of_dates.newest(df, ["zone_id"], col("day"), ["day"], keep_ties=True)
    assert collect_sorted(latest_df, F.day("as_of"), F.day("day"), "copy") == [
        (as_of, day, copy) for as_of, day in ((3, 2), (5, 5), (8, 6)) for copy in "ab"
    ]


@pytest.mark.parametrize("days, cuts", [(59, []), (60, [(48, 12)]), (64, [(51, 13)])])
def test_holdout_split_trains_on_first_80_percent(spark, days, cuts):
    assert (
        collect_sorted(
            splits.holdout_cutoffs(make_history(spark, days)),
            "train_rows",
            "valid_rows",
        )
        == cuts
    )


def test_expanding_folds_end_on_the_last_row(spark):
    cutoffs = splits.expanding_cutoffs(make_history(spark, 200))
    assert collect_sorted(cutoffs, "train_rows", "valid_rows") == [
        (train_rows, 33) for train_rows in (35, 68, 101, 134, 167)
    ]


def test_remainder_rows_are_assigned_to_first_blocks(spark):
    ends = evaluate(
        spark, lambda block: splits.block_end(lit(62), block), "int", list(range(6))
    )
    assert ends == [0, 13, 26, 38, 50, 62]


@pytest.mark.parametrize("include_current, first_target", [(False, 3), (True, 2)])
def test_windows_are_row_based_across_date_gaps(spark, include_current, first_target):
    windows = with_windows(
        make_history(spark, 60),
        inputs=["cold"],
        length=3,
        include_current=include_current,
    )
    first = windows.orderBy("gas_date").first()
    assert (first.inputs, first.demand_mcm) == ([[0], [1], [2]], first_target)
    assert (first.first_date, first.last_date) == (START, START + timedelta(days=4))


def test_prepend_history_uses_only_rows_available_at_as_of_date(spark):
    as_of_dates = [START + timedelta(days=day) for day in (3, 8)]
    horizon = spark.createDataFrame(
        [(1, as_of, as_of + timedelta(days=1), 99.0) for as_of in as_of_dates],
        "zone_id bigint, as_of date, gas_date date, cold double",
    )
    df = prepend_history(
        horizon, make_history(spark, 10, min_rows=1), ["cold"], context_rows=3
    )
    assert collect_sorted(df, "as_of", "cold") == [
        (as_of_dates[1], cold) for cold in (2, 3, 4, 99)
    ]
