import os
from pathlib import Path

import pytest

from tests import made_up
from thermcast.session import build_session
from thermcast.sources.tables import stream_table
from thermcast.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    """A SparkSession set far from UTC to expose time zone dependencies. Tasks are retried once."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        # On tables this small, query planning and codegen take longer than execution.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session("thermcast tests", "local[*,2]", spark_conf, memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    made_up.write_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    """An empty warehouse."""
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def odd_warehouse(spark, tmp_path, odd_dir):
    return Warehouse(spark, tmp_path / "warehouse", odd_dir)


@pytest.fixture
def land(spark, tmp_path):
    """A function that writes rows to a new landing file and returns the table's stream."""

    def land_rows(spec, rows):
        table_dir = tmp_path / "landing" / f"{spec.name}.parquet"
        made_up.write_rows(
            table_dir / f"{len(list(table_dir.glob('*')))}.parquet", spec, rows
        )
        return stream_table(spark, table_dir.parent, spec, files_per_batch=1)

    return land_rows
