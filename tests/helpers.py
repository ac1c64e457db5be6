"""Helpers for building small test DataFrames and comparing results."""

import uuid
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from thermcast.sources.schemas import to_ddl


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def table(spark, spec, rows):
    """Create a DataFrame with a table's schema from tuples or from dicts that may omit columns."""
    full_rows = [
        [row.get(name) for name in spec.columns] if isinstance(row, dict) else row
        for row in rows
    ]
    return spark.createDataFrame(full_rows, to_ddl(spec.columns)).coalesce(2)


def collect_sorted(df, *columns):
    """Collect the given columns as a sorted list of tuples, or of values for a single column."""
    rows = sorted(
        (tuple(row) for row in df.select(*columns).collect()), key=_nulls_first_key
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _nulls_first_key(row):
    return [(value is not None, value) for value in row]


def run_sql(data_dir, query):
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return conn.sql(query).to_arrow_table()


def _in_order(arrow_table):
    exact_cols = [
        c
        for c in arrow_table.columns
        if not (pa.types.is_floating(c.type) or pa.types.is_nested(c.type))
    ]
    rounded_cols = [
        pc.round(c, 6) for c in arrow_table.columns if pa.types.is_floating(c.type)
    ]
    sort_keys = pa.table(
        {str(i): column for i, column in enumerate(exact_cols + rounded_cols)}
    )
    return arrow_table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(actual, expected):
    """Assert that columns and rows match, ignoring row order, within floating-point tolerance."""
    actual, expected = (
        _in_order(r if isinstance(r, pa.Table) else r.toArrow())
        for r in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.null_count == expected_col.null_count, name
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), 1e-9, 1e-9, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


@contextmanager
def shuffled_rows(spark):
    """Yield a list that, on exit, holds the shuffle write record count of each stage run."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    counts = []
    sc.addJobTag(tag)
    try:
        yield counts
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if sc.statusTracker().getStageInfo(stage_id):
            counts.append(
                jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
            )
