"""Intermediate tables in the cluster's shared directory, and joins that are safe at any scale."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from thermcast.session import held_setting, materialize, get_shared_dir
from thermcast.sources.folders import Directory, ScratchDirectory

# A step's shuffle files are no longer needed once its result is stored. Rows hold whole documents,
# so default-sized Arrow batches would be too large for a Python worker.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(4 << 20)}


@contextmanager
def step_settings(
    spark: SparkSession, overrides: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Run actions with small Arrow batches, skew join optimization and shuffle file cleanup.

    The settings are session-wide, so when steps overlap, the last one to finish restores them.
    """
    with ExitStack() as stack:
        for name, value in (_STEP_SETTINGS | dict(overrides or {})).items():
            stack.enter_context(held_setting(spark, name, value))
        yield


def write_table(df: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and read the table back."""
    spark = df.sparkSession
    with step_settings(spark):
        df.write.options(**_PARQUET_OPTIONS).parquet(path, mode)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_result(df: DataFrame) -> DataFrame:
    """Checkpoint a result so that it outlives the workspace it was computed from."""
    with step_settings(df.sparkSession):
        return materialize(df.select("*"))


class Workspace:
    """A private scratch directory for an operator's intermediate tables, deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = ScratchDirectory(
            spark, Directory(spark, get_shared_dir(spark)), "work"
        )
        self._numbers = itertools.count()

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.discard()

    def path(self) -> str:
        """Return a new, unused path in the workspace."""
        return f"{self._folder.uri}/{next(self._numbers)}"

    def table(self, df: DataFrame) -> DataFrame:
        return write_table(df, self.path())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def left_join_results(
    df: DataFrame, key: Column, results_df: DataFrame, results_key: str
) -> DataFrame:
    """Left join the non-key columns of ``results_df``, which must have at most one match per row.

    ``df`` is the outer side of the join, so adaptive execution can split a hot key across tasks.
    """
    join_key = unique_column_name(df, "link")
    result_columns = [name for name in results_df.columns if name != results_key]
    keyed_df = df.withColumn(join_key, key).drop(*result_columns)
    return keyed_df.join(
        results_df.withColumnRenamed(results_key, join_key), join_key, "left"
    ).drop(join_key)
