"""Point-in-time lookups and as-of joins that do not leak future data."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc,
    expr,
    greatest,
    last,
    lit,
    rank,
    row_number,
    struct,
    unix_date,
)

from thermcast.functions.dates import utc_date
from thermcast.settings import ZONE


@dataclass(frozen=True)
class Viewpoint:
    """The dates on which forecasts are issued, for all zones or a subset.

    A batch run has a single date, today. A listener that catches up on a backlog has several,
    and processes them all in one pass. ``requests`` (``zone_id``, ``as_of``) restricts processing
    to the requested zones and dates.
    """

    days: Collection[date]
    requests: DataFrame | None = None

    @classmethod
    def of(cls, today: date | Viewpoint) -> Viewpoint:
        return today if isinstance(today, Viewpoint) else cls([today])

    @property
    def last_day(self) -> date:
        return max(self.days)

    def asked(self, df: DataFrame) -> DataFrame:
        """Filter to the requested zones. Apply this at the scan, before other transformations."""
        if self.requests is None:
            return df
        return df.join(self.requests.select(ZONE), ZONE, "left_semi")

    def newest(
        self,
        df: DataFrame,
        keys: Sequence[str],
        known_on: Column,
        version_cols: Sequence[str],
        keep_ties: bool = False,
    ) -> DataFrame:
        """Return the latest row per group and ``as_of`` date with ``known_on`` up to that date.

        Rows are first deduplicated to the latest per group and day, with earlier days clamped to
        the first as-of date. Each remaining row is then valid until the date of the next one.
        """
        days = sorted(self.days)
        version_window = Window.partitionBy(*keys, "_from").orderBy(
            *map(desc, version_cols)
        )
        daily_latest = (
            df.filter(known_on <= lit(days[-1]))
            .withColumn("_from", greatest(known_on, lit(days[0])))
            .withColumn(
                "_place", (rank() if keep_ties else row_number()).over(version_window)
            )
            .filter("_place = 1")
        )
        if len(days) == 1:
            snapshots = daily_latest.withColumnRenamed("_from", "as_of")
        else:
            later_days_window = (
                Window.partitionBy(*keys)
                .orderBy(unix_date("_from").desc())
                .rangeBetween(Window.unboundedPreceding, -1)
            )
            snapshots = (
                daily_latest.withColumn(
                    "_until", F.min("_from").over(later_days_window)
                )
                .withColumn("_days", lit(days))
                .selectExpr(
                    "*",
                    "explode(filter(_days, d -> d >= _from and (_until is null or d < _until)))"
                    " as as_of",
                )
            )
        if self.requests is not None:
            snapshots = snapshots.join(self.requests, [ZONE, "as_of"], "left_semi")
        return snapshots.select(*df.columns, "as_of")


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
) -> DataFrame:
    """Join each left row to the latest right row at or before its time, with nulls if none.

    ``right`` must be unique per key and timestamp. Both sides are unioned into one timeline to
    avoid a range join. The timeline is partitioned by day, and only each day's last right row is
    carried forward, so a skewed key is never sorted in a single task.
    """
    value_cols = [name for name in right.columns if name not in keys]
    left_rows = left.select(
        *keys, col(left_time).alias("_at"), struct("*").alias("_left")
    )
    right_rows = right.select(
        *keys, col(right_time).alias("_at"), struct(*value_cols).alias("_right")
    )
    timeline = left_rows.unionByName(right_rows, allowMissingColumns=True).withColumn(
        "_day", utc_date("_at")
    )

    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_rows = (
        timeline.groupBy(*keys, "_day")
        .agg(
            expr("max_by(_right, _at) filter (where _right is not null)").alias(
                "_closing"
            )
        )
        .select(
            *keys,
            "_day",
            last("_closing", True).over(prior_days_window).alias("_right"),
        )
    )

    intraday_window = (
        Window.partitionBy(*keys, "_day")
        .orderBy(asc_nulls_first("_at"), col("_left").isNotNull())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.unionByName(opening_rows, allowMissingColumns=True)
        .select("_left", last("_right", True).over(intraday_window).alias("_right"))
        .filter("_left is not null")
        .select("_left.*", "_right.*")
    )
