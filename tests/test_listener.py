"""Test that the listener tolerates bad messages and models and uses the latest landed data."""

import pytest
from pyspark.sql.functions import expr
from tests.helpers import collect_sorted, table
from thermcast.models.registry import Registry
from thermcast.models.ridge import RidgeModel
from thermcast.operators.splits import FeatureSet
from thermcast.queries.common import RUN_AT
from thermcast.sources import schemas
from thermcast.streaming.listener import Landing, ForecastListener
from thermcast.streaming.runner import await_streams

LINEAR_REGISTRY = Registry(RidgeModel())


def step(zone, run_date, hours, t2m_c):
    return zone, run_date, "town", hours, t2m_c, 3.0, None, None, RUN_AT


def make_message(message_id, zone, sent_at=RUN_AT):
    return message_id, zone, "/queue/gas.weather", sent_at, None


def make_identity_model(zone, feature):
    """Return a saved-model row that predicts the value of the given feature."""
    terms = [(feature, 0.0, 1.0, 1.0)]
    return {
        "zone_id": zone,
        "file_name": "linear.pkl",
        "intercept": 0.0,
        "terms": terms,
    }


@pytest.fixture
def stocked(spark, warehouse):
    """Seed zones 1 and 2 with models that predict HDD. Only zone 1 has a stored weather run."""
    zones = [
        {"zone_id": zone, "locations": [("town", 50.0, zone * 1.0)]} for zone in (1, 2)
    ]
    for spec, rows in (
        (
            schemas.MODEL_FILES,
            [make_identity_model(1, "hdd"), make_identity_model(2, "hdd")],
        ),
        (schemas.WEATHER, [step(1, "20250213", 48, 10.5)]),
        (schemas.GAS_READINGS, []),
        (schemas.ZONES, zones),
    ):
        warehouse.replace(spec, table(spark, spec, rows))
    return warehouse


def forecasts(warehouse):
    return collect_sorted(
        warehouse.read(schemas.FORECASTS), "zone_id", "forecast_demand_mcm"
    )


def test_forecast_uses_newly_landed_weather_run_and_custom_feature(
    spark, stocked, land
):
    stocked.replace(
        schemas.MODEL_FILES,
        table(spark, schemas.MODEL_FILES, [make_identity_model(1, "chill")]),
    )
    listener = ForecastListener(
        stocked,
        LINEAR_REGISTRY,
        landed=[
            Landing(
                schemas.WEATHER, land(schemas.WEATHER, [step(1, "20250214", 24, 0.5)])
            )
        ],
        feature_set=FeatureSet(("chill",)),
        add_inputs=lambda df: df.withColumn("chill", expr("hdd * avg_wind_ms")),
    )
    await_streams(
        [listener.on_messages(land(schemas.QUEUE_MESSAGES, [make_message(1, 1)]))]
    )
    assert forecasts(stocked) == [(1, 15.0 * 3)]


def test_redelivered_message_is_deduplicated(stocked, land):
    published = []
    listener = ForecastListener(
        stocked, LINEAR_REGISTRY, outbox=lambda df: published.extend(df.collect())
    )
    land(schemas.QUEUE_MESSAGES, [make_message(1, 1)])
    await_streams(
        [listener.on_messages(land(schemas.QUEUE_MESSAGES, [make_message(1, 1)]))]
    )
    assert [(row.zone_id, row.batch_id) for row in published] == [(1, 0)]
