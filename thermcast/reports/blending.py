"""Blend each zone's models into a single daily forecast, weighted by recent accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    try_divide,
    unix_date,
    when,
)

from thermcast.functions.dates import utc_date
from thermcast.operators.daily import get_complete_days
from thermcast.settings import ZONE

LOOKBACK_DAYS = 60

_ZONE_DAY_KEY = [ZONE, "forecast_date"]
_MIN_MSE = 1e-6


def blend_forecasts(
    forecasts: DataFrame, readings: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return ``blend_mcm`` and the actual ``demand_mcm`` per zone and day.

    Each model is weighted by its inverse MSE (Bates and Granger 1969) over the ``lookback_days``
    before a cutoff: the date of the day's latest prediction, or the forecast date if earlier. This
    prevents look-ahead bias. Models with no error history in that window get zero weight; if no
    model has any, the blend is a simple average.
    """
    actuals = get_complete_days(readings, "demand_mcm").withColumnRenamed(
        "gas_date", "forecast_date"
    )
    latest_run_date = utc_date(
        F.max("created_at").over(Window.partitionBy(*_ZONE_DAY_KEY))
    )
    error = col("forecast_demand_mcm") - col("demand_mcm")

    # Explode each prediction into two rows: one holds its squared error at the forecast date, and
    # the other (``asks``) looks up the model's trailing MSE as of the cutoff.
    events = expr("""inline(array(
        (forecast_date as day, squared_error as error, false as asks),
        (cut_off as day, null as error, true as asks)))""")
    model_window = Window.partitionBy(ZONE, "model_name").orderBy(unix_date("day"))
    weight = when(isnotnull("record"), 1 / greatest("record", lit(_MIN_MSE)))
    weighted_avg = try_divide(F.sum(weight * col("forecast_demand_mcm")), F.sum(weight))
    return (
        forecasts.dropna(subset="forecast_demand_mcm")
        .join(actuals, _ZONE_DAY_KEY, "left")
        .withColumns(
            {
                "cut_off": least(latest_run_date, "forecast_date"),
                "squared_error": error * error,
            }
        )
        .select(
            *_ZONE_DAY_KEY, "model_name", "forecast_demand_mcm", "demand_mcm", events
        )
        .withColumn(
            "record", avg("error").over(model_window.rangeBetween(-lookback_days, -1))
        )
        .filter("asks")
        .groupBy(*_ZONE_DAY_KEY)
        .agg(
            count("*").cast("int").alias("model_count"),
            count("record").cast("int").alias("rated_models"),
            coalesce(weighted_avg, avg("forecast_demand_mcm")).alias("blend_mcm"),
            F.max("demand_mcm").alias("demand_mcm"),
        )
    )
