"""Skew-tolerant selection and ranking of rows within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    floor,
    log1p,
    signum,
    struct,
)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``n``
    rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def latest_row_per_group(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``version_cols`` in each group. Nulls rank lowest."""
    order_by = [desc_nulls_last(name) for name in version_cols]
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def latest_rows_with_ties(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return all rows tied for the maximum ``column`` in their group.

    Intended for few ties (a single run, say). Scans once; each task shuffles only its latest rows.
    """
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(desc(column)))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def latest_snapshot(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Like ``latest_rows_with_ties``, for tables that may hold any number of duplicate rows."""
    max_df = df.groupBy(*keys).agg(F.max(column).alias(column))
    return df.join(max_df, [*keys, column], "left_semi").select(*df.columns)


def magnitude_bucket(value: Column) -> Column:
    """Return an order-preserving log-scale bucket about 0.4% wide, for ranking at any magnitude."""
    return floor(signum(value) * log1p(F.abs(value)) * 256)


def rank_descending(
    df: DataFrame, keys: Sequence[str], column: str, bucket: Column, rank_col: str
) -> DataFrame:
    """Add ``rank_col``, the descending rank of ``column`` within each group. Nulls tie for last.

    Equivalent to SQL's ``rank()``, without sorting a whole group in one task. Rows are first
    counted per value. ``bucket``, which must preserve the order of ``column``, then splits each
    group into buckets that are ranked independently and offset by the sizes of higher buckets.
    """

    def count_preceding_rows(partition_cols: Sequence[str], order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(desc_nulls_last(order_col))
        return F.sum("_rows").over(window) - col("_rows")

    # Structs with null fields compare equal, so wrapping these join keys makes them null-safe.
    counts_df = (
        df.groupBy(*keys, column)
        .agg(count("*").alias("_rows"))
        .withColumns({"_band": struct(bucket.alias("band")), "_value": struct(column)})
    )
    offsets_df = (
        counts_df.groupBy(*keys, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .select(*keys, "_band", count_preceding_rows(keys, "_band").alias("_offset"))
    )
    ranks_df = (
        counts_df.withColumn("_inside", count_preceding_rows([*keys, "_band"], column))
        .join(offsets_df, [*keys, "_band"])
        .select(
            *keys, "_value", expr("cast(_offset + _inside + 1 as int)").alias(rank_col)
        )
    )
    ranked_df = df.withColumn("_value", struct(column)).join(
        ranks_df, [*keys, "_value"], "left"
    )
    return ranked_df.select(*df.columns, rank_col)
