"""Historical reports on cold weather, supply and demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_sub,
    expr,
    floor,
    min_by,
    struct,
    trunc,
)

from thermcast.functions.measures import snap_to_zero
from thermcast.operators.daily import pivot_daily_readings, get_complete_days
from thermcast.operators.outages import with_outages_in_force
from thermcast.reports.accuracy import compute_percentile_bands
from thermcast.settings import ZONE


def cold_spells(
    daily_df: DataFrame, min_hdd: float = 10.0, min_days: int = 3
) -> DataFrame:
    """Aggregate demand over runs of consecutive ``hdd_vs_demand`` days above ``min_hdd``."""
    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    row_number = F.row_number().over(Window.partitionBy(ZONE).orderBy("gas_date"))
    return (
        daily_df.filter(F.round("hdd", 6) > min_hdd)
        .withColumn("_spell", date_sub("gas_date", row_number))
        .groupBy(ZONE, "_spell")
        .agg(
            F.min("gas_date").alias("start_date"),
            F.max("gas_date").alias("end_date"),
            count("*").cast("int").alias("days"),
            F.sum("hdd").alias("total_hdd"),
            avg("demand_mcm").alias("mean_demand_mcm"),
            F.max("demand_mcm").alias("peak_demand_mcm"),
            min_by("gas_date", struct(-col("demand_mcm"), "gas_date")).alias(
                "peak_date"
            ),
        )
        .filter(col("days") >= min_days)
        .drop("_spell")
    )


def hdd_demand_bands(daily_df: DataFrame) -> DataFrame:
    """Compute demand percentiles per integer HDD band, normalised by each zone's mean demand."""
    with_mean_df = daily_df.withColumn(
        "_mean", avg("demand_mcm").over(Window.partitionBy(ZONE))
    )
    band = floor(F.round("hdd", 6)).cast("int").alias("hdd_band")
    return compute_percentile_bands(
        with_mean_df.filter("_mean > 0"), [band], expr("demand_mcm / _mean"), "days"
    )


def outages_in_force(outages_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Join daily supply with each day's active outage notices and unavailable capacity."""
    return with_outages_in_force(
        pivot_daily_readings(readings_df, ["supply_mcm"]), outages_df
    )


def monthly_balance(readings_df: DataFrame) -> DataFrame:
    """Compute monthly supply minus demand and its running total, using days with both readings."""
    balance = col("supply_mcm") - col("demand_mcm")
    cumulative_window = Window.partitionBy(ZONE).orderBy("month_start")
    return (
        get_complete_days(readings_df, "supply_mcm", "demand_mcm")
        .groupBy(ZONE, trunc("gas_date", "month").alias("month_start"))
        .agg(
            count("*").cast("int").alias("days"),
            F.sum("supply_mcm").alias("supply_mcm"),
            F.sum("demand_mcm").alias("demand_mcm"),
            count_if(balance < 0).cast("int").alias("short_days"),
        )
        .withColumns(
            {
                "balance_mcm": snap_to_zero(balance, 1e-6),
                "running_balance_mcm": snap_to_zero(
                    F.sum(balance).over(cumulative_window), 1e-6
                ),
            }
        )
    )
