"""Read-only access to a directory of ``NAME.parquet`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermcast.sources.folders import Directory
from thermcast.sources.schemas import TableSpec, to_ddl


class SchemaMismatchError(ValueError):
    """A table's files do not match its declared schema."""


def table_path(base_dir: str, spec: TableSpec) -> str:
    return f"{str(base_dir).rstrip('/')}/{spec.name}.parquet"


def table_exists(spark: SparkSession, base_dir: str, spec: TableSpec) -> bool:
    return Directory(spark, base_dir).has(f"{spec.name}.parquet")


def empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Return an empty DataFrame in the table's schema, which Spark prunes from joins and unions."""
    return spec.conform(spark.range(1).limit(0)).select(*spec.columns)


def read_table(spark: SparkSession, base_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table using its declared schema.

    A missing optional table reads as empty. Any other problem raises an exception.
    """
    if spec.optional and not table_exists(spark, base_dir, spec):
        return empty_table(spark, spec)
    return spark.read.schema(to_ddl(spec.columns)).parquet(table_path(base_dir, spec))


def check_schema(spark: SparkSession, base_dir: str, spec: TableSpec) -> None:
    """Raise ``SchemaMismatchError`` if a column has the wrong type or a required one is missing.

    The zone, key, version and date columns are required. Other columns may have been added after
    the files were written, in which case they read as null.
    """
    if spec.optional and not table_exists(spark, base_dir, spec):
        return
    actual_types = dict(spark.read.parquet(table_path(base_dir, spec)).dtypes)
    required_cols = {"zone_id", *spec.key, *spec.version, spec.dated_by}
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, not {expected_type}"
        for name, expected_type in spec.columns.items()
        if actual_types.get(name) != expected_type
        and (name in actual_types or name in required_cols)
    ]
    if mismatches:
        raise SchemaMismatchError(f"{spec.name}: {'; '.join(mismatches)}")


def stream_table(
    spark: SparkSession,
    base_dir: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a file stream, picking up new files as they arrive."""
    reader = spark.readStream.schema(to_ddl(spec.columns))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a path to a single file, but accepts a glob that matches one.
    return reader.parquet(f"{str(base_dir).rstrip('/')}/{{{spec.name}}}.parquet")
