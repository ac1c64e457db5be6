"""Test each report on a small dataset against hand-calculated expected values."""

from datetime import date
from math import sqrt

import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import collect_sorted, table, utc
from tests.made_up import at, day
from thermcast.functions.text import with_strict_json
from thermcast.queries.common import RUN_AT, TODAY
from thermcast.reports import accuracy, dashboard, history, what_if
from thermcast.settings import MODEL_INPUTS
from thermcast.sources import schemas

OLD_RUN_AT = utc(2025, 2, 10)


@pytest.fixture(scope="module")
def readings(spark):
    """Gas readings with demand of 100, 200 and 0 on the last three days, and 50 on January 31."""
    values_by_item = {
        "actual_demand": {-14: 50, -3: 100, -2: 200, -1: 0},
        "demand_forecast": {-3: 105, -2: 205},
        "total_supply": {-31: 1, -14: 40, -3: 130, -2: 190},
    }
    rows = [
        (1, at(offset), item, float(value), None, RUN_AT)
        for item, values in values_by_item.items()
        for offset, value in values.items()
    ]
    return table(spark, schemas.GAS_READINGS, rows)


@pytest.fixture(scope="module")
def forecasts(spark):
    past = [
        (-3, "linear", 110, OLD_RUN_AT),
        (-2, "linear", 190, OLD_RUN_AT),
        (-1, "linear", 2, OLD_RUN_AT),
    ]
    future = [
        (1, "linear", 10, RUN_AT),
        (1, "gbm", 30, RUN_AT),
        (2, "gbm", 40, OLD_RUN_AT),
    ]
    rows = [
        (1, day(n), model, float(mcm), 3.0, 4.0, run_at)
        for n, model, mcm, run_at in past + future
    ]
    return table(spark, schemas.FORECASTS, rows)


@pytest.fixture(scope="module")
def weather(spark):
    steps = [
        ("11", "a", 0, 4.5),
        ("11", "b", 0, 6.5),
        ("12", "a", 0, 20.0),
        ("10", "a", 24, 7.5),
    ]
    rows = [(1, f"202502{dom}", *step, 2.0, None, None, RUN_AT) for dom, *step in steps]
    return table(spark, schemas.WEATHER, rows)


def make_outages_df(spark, *outages):
    rows = [
        (
            f"n{n}",
            1,
            "Active",
            "No",
            capacity,
            at(start),
            end and at(end),
            "x" * 40,
            None,
        )
        for n, (capacity, start, end) in enumerate(outages)
    ]
    archived_row = ("old", 1, "Active", "Yes", 999.0, at(-9), None, None, None)
    return table(spark, schemas.OUTAGES, [*rows, archived_row])


def approx_rows(*rows):
    return [pytest.approx(row) for row in rows]


def test_charts(readings, forecasts, weather):
    chart_df = dashboard.actuals_and_forecasts(readings, forecasts, TODAY, days=2)
    assert collect_sorted(
        chart_df.filter(chart_df.gas_date < TODAY), "series", "value_mcm"
    ) == [
        ("Actual", 0),
        ("Actual", 200),
        ("Linear Model", 2),
        ("Linear Model", 190),
        ("NGT Forecast", 205),
    ]
    supply_df = dashboard.supply_vs_demand(readings, TODAY)
    assert collect_sorted(supply_df, "demand_mcm", "supply_mcm") == [
        (0, None),
        (50, 40),
        (100, 130),
        (200, 190),
    ]
    scatter_df = dashboard.hdd_vs_demand(readings, weather)
    assert collect_sorted(scatter_df, "avg_t2m", "hdd", "demand_mcm") == [
        (5.5, 10, 100),
        (20, 0, 200),
    ]


def test_forecast_panels(spark, forecasts):
    assert collect_sorted(
        dashboard.latest_forecasts(forecasts), "forecast_demand_mcm"
    ) == [40]
    assert collect_sorted(
        dashboard.outlook(forecasts, TODAY), "row_no", "model_name"
    ) == [(1, "gbm"), (2, "linear")]
    assert dashboard.model_range(forecasts, TODAY).collect() == [
        (1, day(1), 2, 10, 20, 30, "linear", "gbm")
    ]

    outages_df = make_outages_df(spark, (60.0, -3, None), (45.26, -2, 4))
    summary_df = dashboard.kpi_summary(
        table(spark, schemas.ZONES, [{"zone_id": 1}]), forecasts, outages_df
    )
    columns = ["forecast_date", "linear_mcm", "gbm_mcm", "umm_count", "severity"]
    assert collect_sorted(summary_df, *columns) == [(day(2), None, 40, 2, "danger")]
    assert collect_sorted(
        dashboard.kpi_cards(summary_df), "card", "headline", "detail"
    ) == [
        ("gbm", "40 mcm/d", "HDD 3.0, wind 4.0 m/s"),
        ("linear", None, None),
        ("outages", "2", "105 mcm/d unavailable"),
        ("run", "2025-02-16", "Run at 2025-02-10T00:00"),
    ]
    active_df = dashboard.active_outages(outages_df)
    top_df = dashboard.top_outages(outages_df)
    assert collect_sorted(active_df, "capacity_rank", "notice_id") == [
        (1, "n0"),
        (2, "n1"),
    ]
    assert collect_sorted(top_df, "place", "asset", "capacity_text", "to_text") == [
        (1, "x" * 30, "60.0", None),
        (2, "x" * 30, "45.3", "2025-02-18"),
    ]


def test_forecast_errors(readings, forecasts, weather):
    assert accuracy.forecast_accuracy(forecasts, readings).collect() == [
        (1, "linear", 3, 8.25, 7.33, 71.7)
    ]
    assert accuracy.operator_benchmark(forecasts, readings).collect() == [
        (1, "linear", 2, 10, 10, 5, 5, 2)
    ]
    by_lead_df = accuracy.accuracy_by_lead(forecasts.union(forecasts), readings)
    assert collect_sorted(
        by_lead_df, "lead_days", "pairs", "mae_mcm", "mape_pct"
    ) == approx_rows((1, 1, 10, 10), (2, 1, 10, 5), (3, 1, 2, 200))
    quantiles_df = accuracy.forecast_error_quantiles(forecasts, readings)
    assert collect_sorted(quantiles_df, "model_name", "month_start") == [
        ("linear", date(2025, 2, 1))
    ]
    assert collect_sorted(quantiles_df, "pairs", "p05", "p50", "p95") == approx_rows(
        (3, -5, 10, 200)
    )
    assert accuracy.weather_error_by_lead(weather).collect() == [(1, 1, 1, 2, 2, 0, 2)]


def test_model_evaluation_reports(spark, readings, forecasts):
    def make_evaluation_row(model, rmse, train_rmse, trained_at):
        return 1, model, rmse, 1.0, 1.0, train_rmse, 14.8, 2.049, trained_at, 80, 20

    runs = [
        ("linear", 5.0, 4.0, utc(2025, 2, 1)),
        ("linear", 10.0, 5.0, RUN_AT),
        ("gbm", 8.0, 3.0, OLD_RUN_AT),
    ]
    evaluations_df = table(
        spark, schemas.EVALUATIONS, [make_evaluation_row(*run) for run in runs]
    )

    assert collect_sorted(
        dashboard.latest_evaluation(evaluations_df), "model", "rmse_mcm"
    ) == [("linear", 10)]
    assert dashboard.evaluation_panel(evaluations_df).collect() == [
        (1, "linear", "10.00", "1.00", "1.0%")
    ]
    assert collect_sorted(
        dashboard.leaderboard(evaluations_df),
        "rmse_rank",
        "model",
        "gap_mcm",
        "overfit",
        "cv_text",
    ) == [
        (1, "gbm", 5, True, "14.80 ± 2.05"),
        (2, "linear", 5, False, "14.80 ± 2.05"),
    ]
    drift_df = accuracy.model_drift(forecasts, readings, evaluations_df)
    assert collect_sorted(drift_df, "days", "drift_ratio") == approx_rows(
        (1, 2), (2, 2), (3, sqrt(68) / 5)
    )


def test_cold_spells_and_trend_line(spark):
    hdd_by_day = {1: 11, 2: 14, 3: 14, 4: 10, 5: 12, 6: 12, 8: 12}
    rows = [(1, day(n), float(hdd), 3.0 + 2 * hdd) for n, hdd in hdd_by_day.items()]
    daily_df = spark.createDataFrame(
        rows, "zone_id bigint, gas_date date, hdd double, demand_mcm double"
    )

    assert history.cold_spells(daily_df).collect() == [
        (1, day(1), day(3), 3, 39, 29, 31, day(2))
    ]
    points = collect_sorted(
        dashboard.hdd_trend_line(daily_df), "hdd", "trend_mcm", "slope"
    )
    assert len(points) == 100 and points[::99] == approx_rows((10, 23, 2), (14, 31, 2))


def test_outages_in_force_keeps_precision_after_extreme_capacities_expire(
    spark, readings
):
    outages_df = make_outages_df(
        spark,
        (0.25, -20, None),
        (1e300, -15, -14),
        (1e20, -14, -3),
        (2.0, -2, -2),
        (7.0, -1, -2),
    )
    in_force_df = history.outages_in_force(outages_df, readings)
    assert collect_sorted(
        in_force_df, "gas_date", "notices", "started", "capacity_mcm"
    ) == [
        (day(-31), 0, 0, 0),
        (day(-14), 3, 1, 1e300),
        (day(-3), 2, 0, 1e20),
        (day(-2), 2, 1, 2.25),
        (day(-1), 1, 0, 0.25),
    ]


def test_model_versions_are_compared_on_same_dates(spark):
    def make_constant_model(name, prediction):
        base_row = {"zone_id": 1, "file_name": f"{name}.pkl"}
        if name.startswith("rf"):
            return {**base_row, "trees": [[(None, None, None, None, prediction)]]}
        return {**base_row, "intercept": prediction, "terms": [("hdd", 0.0, 1.0, 0.0)]}

    predictions = {
        "linear": 13.0,
        "linear_20250101T000000": 13.0,
        "linear_20250102T000000": 7.0,
        "linear_20250103T000000": 20.0,
        "linear_20250211T235959": None,
        "rf_20250101T000000": 10.0,
    }
    model_files_df = table(
        spark,
        schemas.MODEL_FILES,
        [make_constant_model(*item) for item in predictions.items()],
    )
    demand_rows = [(1, day(-3), 16.0), (1, day(-2), 10.0), (1, day(-1), 10.0)]
    daily_df = spark.createDataFrame(
        demand_rows, "zone_id bigint, gas_date date, demand_mcm double"
    )

    comparison_df = what_if.compare_versions(
        model_files_df, daily_df.withColumns(dict.fromkeys(MODEL_INPUTS, lit(1.0)))
    )

    assert collect_sorted(
        comparison_df, "model", "version", "days", "mae_mcm", "is_current", "is_best"
    ) == [
        ("linear", "20250101T000000", 2, 3, True, False),
        ("linear", "20250102T000000", 2, 3, False, True),
        ("linear", "20250103T000000", 2, 10, False, False),
        ("rf", "20250101T000000", 3, 2, False, True),
    ]


def test_strict_json_rejects_envelope_injection(spark):
    # Deliberately malformed bodies that only parse once wrapped in the JSON envelope.
    malformed_bodies = [
        '[1]],"x":[1',
        '[1],"x":[2]',
        '[1]},"x":{"y":1',
        '[1]},"_values":{"v":[2]',
        "[1]}}",
        "[1],[2]",
    ]
    bodies_df = spark.createDataFrame(
        [(body,) for body in [" [1] ", "", None, *malformed_bodies]], "body string"
    )
    parsed_df = with_strict_json(bodies_df, "numbers", col("body"), "array<int>")
    assert parsed_df.dropna().collect() == [(" [1] ", [1])]
