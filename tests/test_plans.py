"""Test the query plan properties that determine performance at scale."""

import re

import pytest

from thermcast.operators import horizon
from thermcast.operators.asof import Viewpoint
from thermcast.queries import features, ingest, reports, training
from thermcast.queries.common import TODAY
from thermcast.sources.schemas import GAS_READINGS, WEATHER, WEATHER_PAYLOADS
from thermcast.sources.tables import read_table


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_optimized_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.fixture(autouse=True)
def full_scan_details(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    "query",
    [ingest.flatten_publications, ingest.explode_hourly, ingest.hourly_to_daily],
    ids=lambda query: query.__name__,
)
def test_payloads_are_shuffled_once_and_parsed_once(spark, odd_dir, query):
    plan = get_physical_plan(query(spark, odd_dir))
    assert plan.count("from_json(") == 1 and shuffles(plan) == 1


def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir):
    assert re.search(
        r"WindowGroupLimit .* 8, Partial",
        get_physical_plan(reports.top_outages(spark, odd_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [
        features.build_features,
        features.horizon_features,
        reports.outages_in_force,
        reports.model_drift,
    ],
    ids=lambda query: query.__name__,
)
def test_queries_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, odd_dir, query
):
    plan = get_physical_plan(query(spark, odd_dir))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python|Arrow", plan)


@pytest.mark.parametrize(
    "operator, spec",
    [
        (horizon.newest_runs, WEATHER),
        (horizon.latest_linepack, GAS_READINGS),
        (horizon.pooled_daily_weather, WEATHER_PAYLOADS),
    ],
    ids=["runs", "linepack", "answers"],
)
def test_zone_semi_join_is_pushed_below_aggregates(spark, odd_dir, operator, spec):
    requests = spark.createDataFrame([(1, TODAY)], "zone_id bigint, as_of date")
    df = operator(read_table(spark, odd_dir, spec), Viewpoint([TODAY], requests))
    plan = get_optimized_plan(df)
    assert (
        re.findall("Aggregate|Window|Join LeftSemi", plan.partition("Relation")[0])[-1][
            0
        ]
        == "J"
    )


def test_forecast_payloads_are_parsed_only_for_zones_without_a_stored_run(
    spark, odd_dir
):
    plan = get_optimized_plan(features.weather_fallback(spark, odd_dir))
    assert plan.rindex("from_json(") < plan.index("Join LeftAnti")


def test_ridge_solver_udf_is_evaluated_once(spark, odd_dir):
    assert (
        get_physical_plan(training.ridge_cv(spark, odd_dir)).count("ArrowEvalPython")
        == 1
    )
