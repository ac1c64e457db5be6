"""Rolling sensitivity of each zone's demand to cold, computed from monthly regression sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, expr, month, try_divide, year

from thermcast.functions.measures import snap_to_zero
from thermcast.reports.dashboard import merge_trend_sums
from thermcast.settings import ZONE

WINDOW_MONTHS = 12
MIN_DAYS = 30

# Over a narrower range of degree days, such as a single summer, the slope is mostly noise.
MIN_HDD_RANGE = 1.0


def hdd_sensitivity(
    monthly_sums_df: DataFrame, months: int = WINDOW_MONTHS, min_days: int = MIN_DAYS
) -> DataFrame:
    """Regress demand on HDD per zone and month, over a trailing ``months``-month window.

    ``slope`` is the demand per degree day and ``intercept`` is the demand at zero HDD.
    ``slope_change`` is the difference from the preceding non-overlapping window: a large change
    means that models trained on the full history are stale. Months without data, and windows
    with fewer than ``min_days`` days or too narrow an HDD range, are omitted.

    Each month's sums are merged into every window that contains it, so daily rows are not re-read.
    """
    if months < 1:
        raise ValueError("a span needs at least one month")
    exploded_df = monthly_sums_df.selectExpr(
        "*", f"explode(sequence(0, {months - 1})) as _later"
    )
    exploded_df = exploded_df.withColumn(
        "month_start", add_months("month_start", "_later")
    )
    month_window = Window.partitionBy(ZONE, "month_start")
    # Repartition by zone once so that all windows and aggregations below share one shuffle.
    with_gap_df = exploded_df.repartition(ZONE).withColumn(
        "_gap", F.min("_later").over(month_window)
    )
    month_index = year("month_start") * 12 + month("month_start")
    lag_window = (
        Window.partitionBy(ZONE).orderBy(month_index).rangeBetween(-months, -months)
    )
    return (
        merge_trend_sums(with_gap_df.filter("_gap = 0"), "month_start")
        .filter(
            f"days >= {min_days} and round(coldest - mildest, 6) >= {MIN_HDD_RANGE}"
        )
        .withColumn("slope", try_divide("products", "squares"))
        .select(
            ZONE,
            "month_start",
            "days",
            "slope",
            expr("mean_mcm - slope * mean_hdd").alias("intercept"),
            snap_to_zero(col("slope") - F.max("slope").over(lag_window)).alias(
                "slope_change"
            ),
        )
    )
