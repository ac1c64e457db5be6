"""Simulate delivery to a flaky receiver and summarize what it received."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    from_json,
    isnull,
    lit,
    struct,
    when,
)

from thermcast.session import materialize
from thermcast.settings import ZONE
from thermcast.sources.outbox import Outbox
from thermcast.sources.schemas import FORECASTS, TableSpec, to_ddl
from thermcast.sources.warehouse import Warehouse

# One row per delivery attempt that reached the receiver. The message is null if it was rejected.
RECEIVED = TableSpec.flat(
    "received", "zone_id bigint, run_at timestamp, message string", optional=True
)

_RUN_KEY = [ZONE, "run_at"]


def make_flaky_receiver(warehouse: Warehouse, num_rejections: Column) -> Outbox:
    """Build a receiver that rejects each run's first ``num_rejections`` delivery attempts.

    Every later attempt is stored, including duplicates.
    """

    def send(messages: DataFrame) -> DataFrame:
        prior_attempts_df = warehouse.read(RECEIVED).groupBy(*_RUN_KEY).count()
        accepted_message = when(
            coalesce("count", lit(0)) >= num_rejections, col("message")
        )
        attempts_df = materialize(
            messages.join(prior_attempts_df, _RUN_KEY, "left").withColumn(
                "message", accepted_message
            )
        )
        warehouse.append(RECEIVED, attempts_df)
        return attempts_df.filter("message is null").selectExpr(
            "message_id", "'busy' as error"
        )

    return send


def summarize_deliveries(received_df: DataFrame, forecasts_df: DataFrame) -> DataFrame:
    """Summarize each run's rejections, stored copies, payload totals and rows still current."""
    fields = {
        name: data_type for name, data_type in FORECASTS.columns.items() if name != ZONE
    }
    deliveries_df = received_df.groupBy(*_RUN_KEY).agg(
        count_if(isnull("message")).cast("int").alias("refused"),
        count("message").cast("int").alias("copies"),
        from_json(F.max("message"), f"array<struct<{to_ddl(fields)}>>").alias("rows"),
    )
    current_df = forecasts_df.select(
        ZONE, struct(*fields).alias("row"), lit(True).alias("is_current")
    )
    return (
        deliveries_df.withColumn("row", explode_outer("rows"))
        .join(current_df, [ZONE, "row"], "left")
        .groupBy(ZONE, col("run_at").alias("created_at"), "refused", "copies")
        .agg(
            count("row").alias("row_count"),
            F.sum("row.forecast_demand_mcm").alias("total_mcm"),
            count("is_current").alias("current_rows"),
        )
    )
