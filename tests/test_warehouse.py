"""Tests for warehouse upserts, partition rewrites, write failures and schema validation."""

import re
from datetime import date
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import (
    explode,
    lit,
    raise_error,
    regexp_extract,
    spark_partition_id,
)

from tests import made_up
from tests.helpers import assert_same_rows, collect_sorted, shuffled_rows, table, utc
from thermcast.operators.upsert import upsert, upsert_few
from thermcast.sources import commits
from thermcast.sources import warehouse as warehouses
from thermcast.sources.schemas import (
    EVALUATIONS,
    FORECASTS,
    GAS_READINGS,
    OUTAGES,
    QUEUE_MESSAGES,
    WEATHER,
    TableSpec,
)
from thermcast.sources.tables import SchemaMismatchError, check_schema, read_table
from thermcast.sources.warehouse import Warehouse


def predictions(spark, *rows):
    """Build a forecasts DataFrame from (month, value, run hour) tuples."""
    full_rows = [
        (1, date(2025, month, 1), "rf", value, None, None, utc(2025, 1, 1, hour))
        for month, value, hour in rows
    ]
    return table(spark, FORECASTS, full_rows)


def values(warehouse):
    return [
        value
        for _, value in collect_sorted(
            warehouse.read(FORECASTS), "forecast_date", "forecast_demand_mcm"
        )
    ]


def list_files(warehouse):
    return set(Path(warehouse.root).rglob("*"))


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    stored=st.dictionaries(st.integers(0, 5), st.integers(0, 3)),
    incoming=st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3)), max_size=20),
)
def test_upsert_keeps_latest_version_and_is_idempotent(spark, stored, incoming):
    expected = {key: (version, "stored") for key, version in stored.items()}
    for key, version in incoming:
        if key not in expected or version >= expected[key][0]:
            expected[key] = (version, "incoming")

    def make_df(rows, origin):
        return spark.createDataFrame(
            [(*row, origin) for row in rows], "key int, version int, origin string"
        )

    merged_df = upsert(
        make_df(stored.items(), "stored"),
        make_df(incoming, "incoming"),
        ["key"],
        ["version"],
    )
    assert sorted(merged_df.collect()) == [
        (key, *expected[key]) for key in sorted(expected)
    ]
    unchanged_df, upserted_df = upsert_few(
        merged_df, make_df(reversed(incoming), "incoming"), ["key"], ["version"]
    )
    assert sorted(unchanged_df.collect() + upserted_df.collect()) == sorted(
        merged_df.collect()
    )


@pytest.mark.parametrize("limit", [0, 2**20], ids=["shuffled", "broadcast"])
def test_upsert_creates_table_then_rewrites_only_affected_partitions(
    spark, warehouse, monkeypatch, limit
):
    monkeypatch.setattr(warehouses, "BROADCAST_KEYS", limit)
    warehouse.upsert(
        FORECASTS, predictions(spark, (1, 1.0, 5), (2, 2.0, 5), (3, 3.0, 5))
    )
    before_df = warehouse.read(FORECASTS)
    warehouse.upsert(
        FORECASTS, predictions(spark, (2, None, 5), (3, 9.0, 4), (4, 4.0, 0))
    )
    assert values(warehouse) == [1.0, None, 3.0, 4.0]
    [unchanged_file] = set(before_df.inputFiles()) & set(
        warehouse.read(FORECASTS).inputFiles()
    )
    assert "2025-01-01" in unchanged_file
    assert collect_sorted(before_df, "forecast_demand_mcm") == [1.0, 2.0, 3.0]
    assert warehouse.read(FORECASTS, days={date(2025, 4, 20)}).count() == 1


@pytest.mark.parametrize("size", [1000, 3000])
def test_upsert_bounds_rows_per_task_as_input_grows(spark, monkeypatch, size):
    monkeypatch.setattr("thermcast.operators.upsert.ROWS_PER_TASK", 100)
    stored_df = spark.range(size, numPartitions=1).selectExpr("id", "0 as version")
    updates_df = spark.range(10, numPartitions=1).selectExpr("id", "1 as version")
    merged_df = upsert(stored_df, updates_df, ["id"], ["version"])
    result_pdf = merged_df.withColumn("task", spark_partition_id()).toPandas()
    assert len(result_pdf) == size and result_pdf.version.sum() == 10
    assert result_pdf.task.value_counts().max() < 150


@pytest.mark.parametrize(
    "keys, shuffled", [(600, 600), (2, 6)], ids=["distinct", "hot"]
)
def test_upsert_deduplicates_before_shuffle_only_for_hot_keys(
    spark, monkeypatch, keys, shuffled
):
    monkeypatch.setattr("thermcast.operators.upsert.ROWS_PER_TASK", 100)
    incoming_df = spark.range(600, numPartitions=2).selectExpr(
        f"id % {keys} as key", "id as version"
    )
    merged_df = upsert(incoming_df.limit(0), incoming_df, ["key"], ["version"])
    with shuffled_rows(spark) as counts:
        assert collect_sorted(merged_df, "version") == list(range(600 - keys, 600))
    assert sum(counts) == shuffled


def test_upsert_avoids_extra_sort_for_partitioned_write(spark):
    stored_df = spark.range(100).selectExpr("id", "id % 3 as month", "0 as version")
    merged_df = upsert(
        stored_df, stored_df.where("id < 5"), ["id"], ["version"], ["month"]
    )
    plan = (
        merged_df.sortWithinPartitions("month")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Sort [") == 1


def test_small_upsert_into_large_seed_bounds_rows_per_write_task(
    spark, odd_warehouse, monkeypatch
):
    seed_df = odd_warehouse.read(GAS_READINGS)
    rows_per_task = seed_df.count() // 20
    monkeypatch.setattr(warehouses, "BROADCAST_KEYS", rows_per_task)
    monkeypatch.setattr("thermcast.operators.upsert.ROWS_PER_TASK", rows_per_task)
    new_df = table(
        spark, GAS_READINGS, [(99, made_up.at(0), "linepack", 1.0, None, made_up.LATER)]
    )
    odd_warehouse.upsert(GAS_READINGS, new_df)

    written_df = odd_warehouse.read(GAS_READINGS)
    assert_same_rows(written_df, seed_df.unionByName(new_df))
    task_counts_df = written_df.groupBy(
        regexp_extract("_metadata.file_name", r"part-(\d+)", 1)
    ).count()
    assert max(collect_sorted(task_counts_df, "count")) < 1.5 * rows_per_task


def make_zone_forecasts(spark, zone_ids, value, hour):
    """Build one January and one February forecast for each zone."""
    monthly_df = predictions(spark, (1, value, hour), (2, value, hour))
    return monthly_df.withColumn("zone_id", explode(lit(list(zone_ids))))


@pytest.mark.parametrize("limit", [0, 2**20], ids=["shuffled", "broadcast"])
def test_single_key_update_rewrites_one_bucket(spark, tmp_path, monkeypatch, limit):
    monkeypatch.setattr(warehouses, "BROADCAST_KEYS", limit)
    Warehouse(spark, tmp_path, buckets=4).upsert(
        FORECASTS, make_zone_forecasts(spark, range(40), 1.0, 5)
    )
    warehouse = Warehouse(spark, tmp_path)
    before = set(warehouse.state(FORECASTS).partitions)
    warehouse.upsert(FORECASTS, predictions(spark, (2, 9.0, 6)))
    after = set(warehouse.state(FORECASTS).partitions)
    assert (len(before), len(before - after), len(after - before)) == (8, 1, 1)
    assert sorted(values(warehouse)) == 79 * [1.0] + [9.0]


def test_large_seed_is_bucketed_and_table_can_be_repartitioned(
    odd_warehouse, monkeypatch
):
    monkeypatch.setattr(
        warehouses, "CELL_BYTES", odd_warehouse.seed_extent(FORECASTS).size / 100
    )
    seed_df = odd_warehouse.read(FORECASTS)
    odd_warehouse.upsert(FORECASTS, seed_df.limit(0))
    assert (
        odd_warehouse.state(FORECASTS).buckets == 3
        and odd_warehouse.state(OUTAGES).buckets == 1
    )
    odd_warehouse.rearrange(FORECASTS, "week", 2)
    odd_warehouse.upsert(FORECASTS, seed_df)
    state = odd_warehouse.state(FORECASTS)
    assert (state.period, state.buckets) == ("week", 2)
    assert_same_rows(odd_warehouse.read(FORECASTS), seed_df)


def test_reads_prune_partitions_by_period_and_bucket(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, buckets=4)
    warehouse.upsert(FORECASTS, make_zone_forecasts(spark, range(40), 1.0, 5))
    updates_df = predictions(spark, (2, 9.0, 6))
    warehouse.upsert(FORECASTS, updates_df)

    def get_partition_filters(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        return re.search(r"PartitionFilters: \[(.*?)PushedFilters", plan)[1]

    february_df = warehouse.scan(FORECASTS).where("month(period) = 2")
    assert (
        "month(period" in get_partition_filters(february_df)
        and february_df.count() == 40
    )
    assert "period" in get_partition_filters(
        warehouse.read(FORECASTS, since=date(2025, 2, 3))
    )
    bucket_df = warehouse.read(FORECASTS, zones=updates_df)
    assert "bucket" in get_partition_filters(bucket_df)
    assert 1 in collect_sorted(bucket_df, "zone_id") and bucket_df.count() < 40


def test_insert_new_skips_existing_keys_and_compacts_small_files(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouses, "MAX_PIECES", 2)
    timestamps = [
        utc(2025, 1, 1),
        utc(2025, 1, 1, 23, 59, 59, 999999),
        utc(2025, 1, 2),
        utc(2025, 1, 9),
    ]

    def insert_messages(*message_ids):
        rows = [
            (message_id, 1, None, timestamps[message_id], None)
            for message_id in message_ids
        ]
        warehouse.insert_new(QUEUE_MESSAGES, table(spark, QUEUE_MESSAGES, rows))
        return collect_sorted(warehouse.read(QUEUE_MESSAGES), "message_id"), len(
            warehouse.state(QUEUE_MESSAGES).partitions
        )

    assert insert_messages(0, 1, 1) == ([0, 1], 1)
    assert insert_messages(0, 1) == ([0, 1], 1)
    assert insert_messages(1, 2) == ([0, 1, 2], 2)
    assert insert_messages(3, 0) == ([0, 1, 2, 3], 1)


def test_failed_or_empty_write_leaves_table_unchanged(spark, warehouse):
    forecasts_df = predictions(spark, (1, 1.0, 5))
    warehouse.upsert(FORECASTS, forecasts_df)
    files_before = list_files(warehouse)
    failing_df = forecasts_df.withColumn("hdd", raise_error("the disk is full"))
    for write in (warehouse.upsert, warehouse.append, warehouse.replace):
        with pytest.raises(Exception, match="the disk is full"):
            write(FORECASTS, failing_df)
    warehouse.upsert(FORECASTS, forecasts_df.limit(0))
    assert list_files(warehouse) == files_before and values(warehouse) == [1.0]


def test_concurrent_upserts_do_not_lose_rows(spark, warehouse, monkeypatch):
    concurrent_writer = Warehouse(spark, warehouse.root)

    def upsert_after_concurrent_commit(*args, **kwargs):
        monkeypatch.undo()
        concurrent_writer.upsert(FORECASTS, predictions(spark, (2, 2.0, 5)))
        return upsert_few(*args, **kwargs)

    monkeypatch.setattr(warehouses, "upsert_few", upsert_after_concurrent_commit)
    warehouse.upsert(FORECASTS, predictions(spark, (1, 1.0, 5)))
    assert values(warehouse) == [1.0, 2.0]
    assert len(list(Path(warehouse.root).glob("forecasts/data-*"))) == 2


def test_seed_is_copied_on_first_write_and_never_modified(
    spark, odd_dir, odd_warehouse
):
    seed_count = len(made_up.forecasts())
    odd_warehouse.upsert(FORECASTS, predictions(spark, (9, 1.0, 5)))
    assert (
        Warehouse(spark, odd_warehouse.root).read(FORECASTS).count() == seed_count + 1
    )
    assert read_table(spark, odd_dir, FORECASTS).count() == seed_count
    assert (
        Warehouse.copy_of(spark, odd_dir, unseeded=[FORECASTS])
        .read(FORECASTS)
        .isEmpty()
    )


def test_append_supports_schema_evolution_without_rewriting_files(spark, warehouse):
    old_spec = TableSpec.flat(
        "evaluations", "zone_id bigint, rmse_mcm double, trained_at timestamp"
    )
    row = {
        "zone_id": 1,
        "rmse_mcm": 3.0,
        "cv_rmse_mcm": 4.0,
        "trained_at": utc(2025, 1, 1),
    }
    warehouse.append(old_spec, table(spark, EVALUATIONS, [row]))
    old_files = set(warehouse.read(EVALUATIONS).inputFiles())
    warehouse.append(EVALUATIONS, table(spark, EVALUATIONS, [row, row]))
    log_df = warehouse.read(EVALUATIONS)
    assert collect_sorted(log_df, "rmse_mcm", "cv_rmse_mcm") == [
        (3.0, None),
        (3.0, 4.0),
        (3.0, 4.0),
    ]
    assert old_files < set(log_df.inputFiles())


def test_job_deletes_only_its_own_replaced_files(spark, warehouse, monkeypatch):
    monkeypatch.setattr(commits, "GRACE_SECONDS", 0)
    Warehouse(spark, warehouse.root).replace(FORECASTS, predictions(spark, (1, 0.0, 0)))
    [other_run_dir] = Path(warehouse.root).glob("forecasts/data-*")
    for value in (1.0, 2.0, 3.0):
        warehouse.replace(FORECASTS, predictions(spark, (1, value, 0)))
    remaining_dirs = set(Path(warehouse.root).glob("forecasts/data-*"))
    assert other_run_dir in remaining_dirs and len(remaining_dirs) == 2
    assert warehouse.replaced_folders(grace_seconds=3600) == []
    assert warehouse.replaced_folders(grace_seconds=0) == [
        f"{other_run_dir.parent}/commit-0000000001",
        str(other_run_dir),
    ]
    assert values(warehouse) == [3.0]


def test_table_keeps_its_original_partition_period(spark, warehouse):
    Warehouse(spark, warehouse.root, period="week").upsert(
        FORECASTS, predictions(spark, (1, 1.0, 5))
    )
    warehouse.upsert(FORECASTS, predictions(spark, (1, 2.0, 6)))
    [file] = warehouse.read(FORECASTS).inputFiles()
    assert "2024-12-30" in file and values(warehouse) == [2.0]


def test_only_optional_tables_may_be_missing(spark, warehouse, tmp_path):
    for outages_df in (read_table(spark, tmp_path, OUTAGES), warehouse.read(OUTAGES)):
        assert outages_df.isEmpty() and dict(outages_df.dtypes) == OUTAGES.columns
    with pytest.raises(AnalysisException):
        read_table(spark, tmp_path, GAS_READINGS)
    with pytest.raises(FileNotFoundError):
        warehouse.read(GAS_READINGS)


def test_corrupt_optional_table_raises(spark, tmp_path):
    (tmp_path / "outages.parquet").write_text("made-up bytes that are not Parquet")
    with pytest.raises(Exception, match="outages.parquet"):
        read_table(spark, tmp_path, OUTAGES).collect()


def test_schema_check_reports_each_mismatch(spark, tmp_path):
    invalid_spec = TableSpec.flat(
        "weather", "zone_id bigint, run_date date, location string, step_hours int"
    )
    made_up.write_rows(
        tmp_path / "weather.parquet", invalid_spec, [(1, date(2025, 1, 1), "north", 0)]
    )
    with pytest.raises(
        SchemaMismatchError, match="run_date is date, not string; created_at is missing"
    ):
        check_schema(spark, tmp_path, WEATHER)
