"""Build sliding windows of preceding days for sequence models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add

from thermcast.operators.splits import as_of_cutoffs
from thermcast.settings import MODEL_INPUTS, WINDOW_ROWS, ZONE


def with_windows(
    df: DataFrame,
    keys: Sequence[str] = (ZONE,),
    inputs: Sequence[str] = MODEL_INPUTS,
    length: int = WINDOW_ROWS,
    include_current: bool = False,
) -> DataFrame:
    """Add ``inputs``, an array of the preceding ``length`` rows, oldest first, and its date range.

    Windows are row-based, so they span gaps in the dates. Rows without a full window are dropped.
    With ``include_current``, the window ends on the current row.
    """
    date_window = Window.partitionBy(*keys).orderBy("gas_date")
    min_lag = 0 if include_current else 1
    lags = range(min_lag + length - 1, min_lag - 1, -1)
    return (
        df.withColumn("_step", array(*inputs).cast("array<float>"))
        .withColumns(
            {
                "first_date": F.lag("gas_date", lags[0]).over(date_window),
                "last_date": F.lag("gas_date", lags[-1]).over(date_window),
                "inputs": array(
                    *[F.lag("_step", lag).over(date_window) for lag in lags]
                ),
            }
        )
        .filter("first_date is not null")
        .drop("_step")
    )


def prepend_history(
    horizon_df: DataFrame,
    history_df: DataFrame,
    inputs: Sequence[str] = MODEL_INPUTS,
    context_rows: int = WINDOW_ROWS,
) -> DataFrame:
    """Prepend to each horizon (``zone_id``, ``as_of``) the latest history rows as of that date.

    Zones with fewer than ``context_rows`` such rows are excluded.
    """
    columns = [ZONE, "as_of", "gas_date", *inputs]
    next_days_df = horizon_df.select(ZONE, date_add("as_of", 1).alias("as_of"))
    context_df = (
        as_of_cutoffs(history_df, next_days_df, context_rows)
        .selectExpr(
            ZONE,
            "date_sub(as_of, 1) as as_of",
            f"explode(sequence(train_rows - {context_rows - 1}, train_rows)) as row_no",
        )
        .join(history_df, [ZONE, "row_no"])
        .select(*columns)
    )
    has_context = F.min("gas_date").over(Window.partitionBy(ZONE, "as_of")) <= col(
        "as_of"
    )
    return (
        horizon_df.unionByName(context_df, allowMissingColumns=True)
        .withColumn("_has_context", has_context)
        .filter("_has_context")
        .drop("_has_context")
    )
