"""Test that a small incremental update to a long history shuffles few rows."""

from datetime import date

from pyspark.sql.functions import col

from tests.helpers import collect_sorted, shuffled_rows
from thermcast.plans.feature_table import FEATURES, rebuild_features, update_features
from thermcast.sources.schemas import GAS_READINGS, OUTAGES, WEATHER
from thermcast.sources.tables import empty_table


def make_january_df(spark):
    """Return one row per ``day`` of January 2025 for each of 40 zones."""
    day_expr = "date'2025-01-01' + int(id % 31) as day"
    return spark.range(40 * 31, numPartitions=1).selectExpr(
        "id div 31 as zone_id", day_expr
    )


def test_updating_last_day_does_not_shuffle_earlier_days(spark, warehouse):
    january_df = make_january_df(spark)
    linepack_exprs = (
        "'linepack' as data_item",
        "if(day(day) <= 3, day(day), null) as value",
    )
    observation_exprs = "date_format(day, 'yyyyMMdd') as run_date", "0 as step_hours"
    warehouse.replace(
        GAS_READINGS,
        january_df.selectExpr("zone_id", "day as applicable_at", *linepack_exprs),
    )
    warehouse.replace(
        WEATHER, january_df.selectExpr("zone_id", *observation_exprs, "5 as t2m_c")
    )
    warehouse.replace(OUTAGES, empty_table(spark, OUTAGES))
    rebuild_features(warehouse)
    warehouse.replace(
        WEATHER, january_df.selectExpr("zone_id", *observation_exprs, "9 as t2m_c")
    )

    with shuffled_rows(spark) as counts:
        update_features(
            warehouse, january_df.filter("day(day) = 31").toDF("zone_id", "gas_date")
        )

    updated_df = warehouse.read(FEATURES).filter(col("avg_t2m") == 9)
    assert collect_sorted(updated_df, "gas_date", "linepack") == 40 * [
        (date(2025, 1, 31), 3)
    ]
    assert 0 < max(counts) < 4 * 40
