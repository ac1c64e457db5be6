"""Datasets for each panel of the operations dashboard, computed for all zones at once."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    concat,
    count,
    desc,
    desc_nulls_last,
    expr,
    inline,
    lit,
    min_by,
    regr_sxx,
    regr_sxy,
    row_number,
    struct,
    substring,
    trunc,
    try_divide,
)

from thermcast.functions.dates import midnight_literal, utc_minute_text
from thermcast.functions.measures import is_overfit, outage_severity
from thermcast.functions.text import format_decimal, recode
from thermcast.operators.daily import (
    GAS_COLUMNS,
    pivot_daily_readings,
    daily_weather,
    get_complete_days,
)
from thermcast.operators.outages import NO_OUTAGES, filter_active_notices, outage_totals
from thermcast.operators.ranking import (
    latest_rows_with_ties,
    latest_snapshot,
    magnitude_bucket,
    rank_descending,
    top_n_per_group,
)
from thermcast.settings import HDD_BASE_C, ZONE

# Display labels for chart series. Models not listed here appear under their own names.
READING_LABELS = {"demand_mcm": "Actual", "ngt_forecast_mcm": "NGT Forecast"}
MODEL_LABELS = {"linear": "Linear Model", "gbm": "GBM Model"}

DEMAND_CHART_DAYS = 60
SUPPLY_CHART_DAYS = 30


def _filter_readings_since(readings: DataFrame, start_date: date) -> DataFrame:
    return readings.filter(col("applicable_at") >= midnight_literal(start_date))


def actuals_and_forecasts(
    readings: DataFrame,
    forecasts: DataFrame,
    today: date,
    days: int = DEMAND_CHART_DAYS,
) -> DataFrame:
    """Return recent demand, the operator's forecast and all model forecasts in long format."""
    start_date = today - timedelta(days=days)
    is_charted = col("data_item").isin([GAS_COLUMNS[name] for name in READING_LABELS])
    published = (
        pivot_daily_readings(
            _filter_readings_since(readings, start_date).filter(is_charted),
            list(READING_LABELS),
        )
        .withColumnsRenamed(READING_LABELS)
        .unpivot(
            [ZONE, "gas_date"], list(READING_LABELS.values()), "series", "value_mcm"
        )
        .filter("value_mcm is not null")
    )
    predicted = forecasts.filter(col("forecast_date") >= lit(start_date)).select(
        ZONE,
        col("forecast_date").alias("gas_date"),
        recode(col("model_name"), MODEL_LABELS).alias("series"),
        col("forecast_demand_mcm").alias("value_mcm"),
    )
    return published.unionByName(predicted)


def supply_vs_demand(
    readings: DataFrame, today: date, days: int = SUPPLY_CHART_DAYS
) -> DataFrame:
    """Return recent daily demand, supply and linepack."""
    recent = _filter_readings_since(readings, today - timedelta(days=days))
    return pivot_daily_readings(recent, ["demand_mcm", "supply_mcm", "linepack"])


def latest_forecasts(forecasts: DataFrame, on: date | None = None) -> DataFrame:
    """Return each zone's predictions for its latest forecast date, or for ``on`` if given."""
    if on is not None:
        return forecasts.filter(col("forecast_date") == lit(on))
    return latest_rows_with_ties(forecasts, [ZONE], "forecast_date")


def _get_latest_upcoming_forecasts(forecasts: DataFrame, today: date) -> DataFrame:
    latest_run = latest_rows_with_ties(forecasts, [ZONE], "created_at")
    return latest_run.filter(col("forecast_date") >= lit(today))


def outlook(forecasts: DataFrame, today: date) -> DataFrame:
    """Return each zone's latest run from ``today`` onward, with no fallback to older runs."""
    zone_window = Window.partitionBy(ZONE).orderBy("forecast_date", "model_name")
    return (
        _get_latest_upcoming_forecasts(forecasts, today)
        .drop("created_at")
        .withColumn("row_no", row_number().over(zone_window))
    )


def model_range(forecasts: DataFrame, today: date) -> DataFrame:
    """Return the min, mean and max forecast per outlook day, with the lowest and highest model."""
    value = col("forecast_demand_mcm")
    return (
        _get_latest_upcoming_forecasts(forecasts, today)
        .filter(value.isNotNull())
        .groupBy(ZONE, "forecast_date")
        .agg(
            count("*").cast("int").alias("model_count"),
            F.min(value).alias("low_mcm"),
            avg(value).alias("mean_mcm"),
            F.max(value).alias("high_mcm"),
            min_by("model_name", struct(value, "model_name")).alias("low_model"),
            min_by("model_name", struct(-value, "model_name")).alias("high_model"),
        )
    )


def active_outages(outages: DataFrame) -> DataFrame:
    """Return active outage notices, ranked by unavailable capacity within each zone."""
    notices = filter_active_notices(outages).select(
        ZONE,
        "notice_id",
        "event_status",
        "unavailable_capacity",
        "event_start",
        "event_stop",
        "affected_asset_name",
        "remarks",
    )
    bucket = magnitude_bucket(col("unavailable_capacity"))
    return rank_descending(
        notices, [ZONE], "unavailable_capacity", bucket, "capacity_rank"
    )


def top_outages(outages: DataFrame, limit: int = 8, asset_width: int = 30) -> DataFrame:
    """Return each zone's largest active outages, formatted for the outage panel."""
    tie_breakers = ["notice_id", "event_start", "event_stop", "affected_asset_name"]
    order = [
        desc_nulls_last("unavailable_capacity"),
        *map(asc_nulls_last, tie_breakers),
    ]
    return top_n_per_group(
        filter_active_notices(outages), [ZONE], order, limit, "place"
    ).select(
        ZONE,
        "place",
        "notice_id",
        substring("affected_asset_name", 1, asset_width).alias("asset"),
        format_decimal(col("unavailable_capacity"), 1).alias("capacity_text"),
        col("event_start").cast("date").cast("string").alias("from_text"),
        col("event_stop").cast("date").cast("string").alias("to_text"),
    )


def hdd_vs_demand(
    readings: DataFrame, weather: DataFrame, hdd_base: float = HDD_BASE_C
) -> DataFrame:
    """Return heating degree days (HDD) and demand for every day that has both."""
    return (
        daily_weather(weather, hdd_base)
        .filter("avg_t2m is not null")
        .join(get_complete_days(readings, "demand_mcm"), [ZONE, "gas_date"])
        .select(ZONE, "gas_date", "avg_t2m", "demand_mcm", "hdd")
    )


def compute_trend_sums(days: DataFrame, *periods: Column) -> DataFrame:
    """Aggregate ``hdd_vs_demand`` rows into regression statistics by zone and any ``periods``.

    Sums of squares and cross products are centered on each period's means, so merging them is
    numerically stable.
    """
    return days.groupBy(ZONE, *periods).agg(
        count("*").alias("days"),
        F.min("hdd").alias("mildest"),
        F.max("hdd").alias("coldest"),
        avg("hdd").alias("mean_hdd"),
        avg("demand_mcm").alias("mean_mcm"),
        regr_sxx("demand_mcm", "hdd").alias("squares"),
        regr_sxy("demand_mcm", "hdd").alias("products"),
    )


def compute_monthly_trend_sums(days: DataFrame) -> DataFrame:
    return compute_trend_sums(days, trunc("gas_date", "month").alias("month_start"))


def merge_trend_sums(sums: DataFrame, *group_cols: str) -> DataFrame:
    """Merge partial ``compute_trend_sums`` results by zone and any ``group_cols``.

    Uses the parallel variance algorithm (Chan, Golub and LeVeque 1979).
    """
    window = Window.partitionBy(ZONE, *group_cols)
    overall_means = {
        f"all_{name}": expr(f"sum(days * mean_{name})").over(window)
        / F.sum("days").over(window)
        for name in ("hdd", "mcm")
    }
    agg_exprs = [
        "sum(days) as days",
        "min(mildest) as mildest",
        "max(coldest) as coldest",
        "max(all_hdd) as mean_hdd",
        "max(all_mcm) as mean_mcm",
        "sum(squares + days * (mean_hdd - all_hdd) * (mean_hdd - all_hdd)) as squares",
        "sum(products + days * (mean_hdd - all_hdd) * (mean_mcm - all_mcm)) as products",
    ]
    return (
        sums.withColumns(overall_means)
        .groupBy(ZONE, *group_cols)
        .agg(*map(expr, agg_exprs))
    )


def hdd_trend_line(
    days: DataFrame, num_points: int = 100, min_days: int = 6
) -> DataFrame:
    """Fit a least-squares line to each zone's ``hdd_vs_demand`` rows and sample it evenly."""
    return trend_line_from_sums(compute_trend_sums(days), num_points, min_days)


def trend_line_from_sums(
    sums: DataFrame, num_points: int = 100, min_days: int = 6
) -> DataFrame:
    """Compute the sampled trend line from one ``compute_trend_sums`` row per zone."""
    coefficients = (
        sums.filter(f"days >= {min_days} and mildest < coldest")
        .withColumn("slope", try_divide("products", "squares"))
        .withColumn("intercept", expr("mean_mcm - slope * mean_hdd"))
    )
    return (
        coefficients.selectExpr(
            "*", f"explode(sequence(0, {num_points - 1})) as point_no"
        )
        .selectExpr(
            "*", f"mildest + (coldest - mildest) * (point_no / {num_points - 1}) as hdd"
        )
        .selectExpr(
            ZONE,
            "point_no",
            "hdd",
            "intercept + slope * hdd as trend_mcm",
            "slope",
            "intercept",
        )
    )


def latest_evaluation(evaluations: DataFrame) -> DataFrame:
    """Return the test metrics from each zone's most recent training run."""
    columns = [
        ZONE,
        "model",
        "rmse_mcm",
        "mae_mcm",
        "mape_pct",
        "trained_at",
        "train_rows",
        "test_rows",
    ]
    return latest_snapshot(evaluations.select(*columns), [ZONE], "trained_at")


def evaluation_panel(evaluations: DataFrame) -> DataFrame:
    """Format ``latest_evaluation`` as text for the model panel."""
    return latest_evaluation(evaluations).select(
        ZONE,
        "model",
        format_decimal(col("rmse_mcm"), 2).alias("rmse_text"),
        format_decimal(col("mae_mcm"), 2).alias("mae_text"),
        concat(format_decimal(col("mape_pct"), 1), lit("%")).alias("mape_text"),
    )


def leaderboard(evaluations: DataFrame) -> DataFrame:
    """Rank each zone's models by their latest test RMSE and flag overfitting."""
    test_rmse = col("rmse_mcm")
    train_rmse = col("train_rmse_mcm")
    cv_mean, cv_std = (
        format_decimal(col(name), 2) for name in ("cv_rmse_mcm", "cv_rmse_std")
    )
    latest = latest_rows_with_ties(
        evaluations.distinct(), [ZONE, "model"], "trained_at"
    )
    scored = latest.withColumn("_merit", -test_rmse)
    bucket = magnitude_bucket(col("_merit"))
    return rank_descending(scored, [ZONE], "_merit", bucket, "rmse_rank").select(
        ZONE,
        "model",
        "trained_at",
        train_rmse,
        test_rmse,
        (test_rmse - train_rmse).alias("gap_mcm"),
        "mape_pct",
        concat(cv_mean, lit(" ± "), cv_std).alias("cv_text"),
        is_overfit(test_rmse, train_rmse).alias("overfit"),
        "rmse_rank",
    )


def kpi_summary(
    zones: DataFrame, forecasts: DataFrame, outages: DataFrame
) -> DataFrame:
    """Return each zone's linear and GBM forecasts for its latest date, with outage totals."""

    def model_kpi_columns(model: str) -> list[Column]:
        columns_by_suffix = {
            "mcm": "forecast_demand_mcm",
            "hdd": "hdd",
            "wind_ms": "avg_wind_ms",
        }
        return [
            expr(f"max(if(model_name = '{model}', {column}, null))").alias(
                f"{model}_{suffix}"
            )
            for suffix, column in columns_by_suffix.items()
        ]

    daily_kpis = forecasts.groupBy(ZONE, "forecast_date").agg(
        F.max("created_at").alias("run_at"),
        *model_kpi_columns("linear"),
        *model_kpi_columns("gbm"),
    )
    latest_kpis = top_n_per_group(
        daily_kpis, [ZONE], [desc("forecast_date")], 1, "_place"
    ).drop("_place")
    return (
        zones.select(ZONE)
        .join(latest_kpis.withColumn("run_at", utc_minute_text("run_at")), ZONE, "left")
        .join(
            outage_totals(outages).select(
                ZONE, "umm_count", "umm_capacity_unavailable"
            ),
            ZONE,
            "left",
        )
        .fillna(NO_OUTAGES)
        .withColumn("severity", outage_severity(col("umm_capacity_unavailable")))
    )


def kpi_cards(summary: DataFrame) -> DataFrame:
    """Format ``kpi_summary`` as a ``headline`` and a ``detail`` string per zone and card."""

    def concat_text(*parts: str | Column) -> Column:
        return concat(*[lit(part) if isinstance(part, str) else part for part in parts])

    def build_card(name: str, headline: Column, detail: Column) -> Column:
        return struct(
            lit(name).alias("card"), headline.alias("headline"), detail.alias("detail")
        )

    def build_forecast_card(model: str) -> Column:
        demand, hdd, wind = (
            col(f"{model}_{suffix}") for suffix in ("mcm", "hdd", "wind_ms")
        )
        return build_card(
            model,
            concat_text(format_decimal(demand, 0), " mcm/d"),
            concat_text(
                "HDD ",
                format_decimal(hdd, 1),
                ", wind ",
                format_decimal(wind, 1),
                " m/s",
            ),
        )

    capacity = format_decimal(col("umm_capacity_unavailable"), 0, grouped=True)
    cards = array(
        *map(build_forecast_card, MODEL_LABELS),
        build_card(
            "outages",
            col("umm_count").cast("string"),
            concat_text(capacity, " mcm/d unavailable"),
        ),
        build_card(
            "run",
            col("forecast_date").cast("string"),
            concat_text("Run at ", col("run_at")),
        ),
    )
    return summary.select(ZONE, inline(cards))
