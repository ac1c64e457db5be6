"""Filter active outage notices and aggregate their unavailable capacity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from thermcast.settings import ZONE

# Ten billion capacities below this limit can be summed without decimal overflow.
_HUGE = 10**10

NO_OUTAGES = {"umm_capacity_unavailable": 0.0, "umm_count": 0}


def filter_active_notices(outages_df: DataFrame) -> DataFrame:
    """Return notices that are active and known not to be archived, regardless of their dates.

    The scraped flags vary in case and trailing spaces, so both are ignored.
    """
    return outages_df.filter(
        "lower(rtrim(event_status)) = 'active' and lower(rtrim(is_archived)) != 'yes'"
    )


def _outage_aggregates() -> list[Column]:
    return [
        coalesce(F.sum("unavailable_capacity"), lit(0.0)).alias(
            "umm_capacity_unavailable"
        ),
        count("*").alias("umm_count"),
    ]


def outage_totals(outages_df: DataFrame) -> DataFrame:
    """Return the unavailable capacity and count of active notices per zone."""
    return filter_active_notices(outages_df).groupBy(ZONE).agg(*_outage_aggregates())


def daily_outages(outages_df: DataFrame) -> DataFrame:
    """Return the unavailable capacity and count of active notices per zone and start date."""
    return (
        filter_active_notices(outages_df)
        .filter("event_start is not null")
        .groupBy(ZONE, col("event_start").cast("date").alias("gas_date"))
        .agg(*_outage_aggregates())
    )


def with_outages_in_force(days_df: DataFrame, outages_df: DataFrame) -> DataFrame:
    """Add the active ``notices`` in effect, those ``started``, and their capacity per zone and day.

    Uses a running sum of deltas: +1 on a notice's first day and -1 on the day after its last, so
    the cost is independent of notice duration. Capacity is summed as a decimal, so an ended
    notice cancels out exactly. The rare values that could overflow are summed separately per day.
    """
    intervals_df = (
        filter_active_notices(outages_df)
        .selectExpr(
            ZONE,
            "cast(event_start as date) as first_day",
            "cast(event_stop as date) as final_day",
            f"if(abs(unavailable_capacity) < {_HUGE}, unavailable_capacity, null)"
            " :: decimal(38, 18) as capacity",
            f"if(abs(unavailable_capacity) < {_HUGE}, null, unavailable_capacity) as huge",
        )
        .filter("first_day <= coalesce(final_day, first_day)")
    )
    deltas_df = (
        intervals_df.selectExpr(
            ZONE,
            "stack(2, first_day, 1, capacity, date_add(final_day, 1), -1, -capacity)"
            " as (gas_date, step, capacity)",
        )
        .filter("gas_date is not null")
        .groupBy(ZONE, "gas_date")
        .agg(
            F.sum("step").alias("_step"),
            count_if(col("step") > 0).alias("_started"),
            F.sum("capacity").alias("_capacity"),
        )
    )
    is_in_effect = expr("gas_date between first_day and coalesce(final_day, gas_date)")
    overflow_totals_df = (
        intervals_df.filter("huge is not null")
        .join(days_df.select(ZONE, "gas_date").distinct(), ZONE)
        .filter(is_in_effect)
        .groupBy(ZONE, "gas_date")
        .agg(F.sum("huge").alias("_huge"), lit(0).alias("_step"))
    )
    date_window = Window.partitionBy(ZONE).orderBy("gas_date")
    cumulative_window = date_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    same_day_window = date_window.rangeBetween(Window.currentRow, Window.currentRow)
    return (
        days_df.unionByName(deltas_df, allowMissingColumns=True)
        .unionByName(overflow_totals_df, allowMissingColumns=True)
        .select(
            *days_df.columns,
            "_step",
            F.sum("_step").over(cumulative_window).alias("notices"),
            F.sum("_started").over(same_day_window).alias("started"),
            F.sum("_capacity")
            .over(cumulative_window)
            .cast("double")
            .alias("capacity_mcm"),
            F.sum("_huge").over(same_day_window).alias("_huge"),
        )
        .filter("_step is null")
        .fillna(0, ["notices", "started", "capacity_mcm", "_huge"])
        .withColumn("capacity_mcm", col("capacity_mcm") + col("_huge"))
        .drop("_step", "_huge")
    )
