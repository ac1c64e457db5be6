"""Filter a large table to each zone's relevant range before it is shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from thermcast.session import broadcast_if_small, materialize
from thermcast.settings import ZONE


def zone_spans(df: DataFrame, column: str) -> DataFrame:
    """Return the minimum and maximum of ``column`` per zone, as ``_first`` and ``_last``."""
    spans_df = df.groupBy(ZONE).agg(
        F.min(column).alias("_first"), F.max(column).alias("_last")
    )
    return broadcast_if_small(materialize(spans_df))


def filter_within_spans(df: DataFrame, spans_df: DataFrame, column: str) -> DataFrame:
    """Return the rows whose ``column`` is within their zone's span, bounds inclusive."""
    join_condition = expr(f"{ZONE} = _zone and `{column}` between _first and _last")
    return df.join(
        spans_df.withColumnRenamed(ZONE, "_zone"), join_condition, "left_semi"
    )
