"""Test forecast run outputs and incremental updates to the feature table."""

import json
from datetime import date

from tests import made_up
from tests.helpers import assert_same_rows, collect_sorted, table
from thermcast.models.versions import expired_versions, list_versions
from thermcast.operators.features import build_features
from thermcast.plans.feature_table import FEATURES, rebuild_features, update_features
from thermcast.sources.schemas import (
    FORECASTS,
    GAS_READINGS,
    MODEL_FILES,
    OUTAGES,
    WEATHER,
)


def test_retention_drops_exactly_the_expired_versions(odd_warehouse):
    files = odd_warehouse.read(MODEL_FILES)
    odd_warehouse.exchange(MODEL_FILES, expired_versions)
    retained = odd_warehouse.read(MODEL_FILES)
    dropped = files.join(retained, ["zone_id", "file_name"], "left_anti")
    assert (
        collect_sorted(dropped, "file_name")
        == collect_sorted(list_versions(files).filter("expired"), "file_name")
        != []
    )
    assert list_versions(retained).filter("expired").isEmpty()


def test_linepack_revision_propagates_forward_without_rewriting_earlier_partitions(
    spark, odd_warehouse
):
    rebuild_features(odd_warehouse)
    before = odd_warehouse.read(FEATURES)
    revision = (5, made_up.at(-25), "linepack", 5.0, None, made_up.LATER)
    odd_warehouse.upsert(GAS_READINGS, table(spark, GAS_READINGS, [revision]))
    changed_keys = spark.createDataFrame(
        [(5, made_up.day(-25))], "zone_id bigint, gas_date date"
    )
    for _ in range(2):
        update_features(odd_warehouse, changed_keys)
    after = odd_warehouse.read(FEATURES)
    assert_same_rows(
        after,
        build_features(*map(odd_warehouse.read, (GAS_READINGS, WEATHER, OUTAGES))),
    )
    assert after.filter("linepack = 5").count() > 10
    rewritten_files = set(after.inputFiles()) - set(before.inputFiles())
    assert {path.split("period=")[1][:7] for path in rewritten_files} == {
        "2025-01",
        "2025-02",
    }
