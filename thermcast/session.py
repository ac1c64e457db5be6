"""Spark session setup and the shared checkpoint directory for intermediate results."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from typing import TypeVar
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.util import inheritable_thread_target

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 1_000_000
ROWS_PER_PARTITION = 1_000_000

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Maps (session, config key) to (reference count, value before the first override).
_ACTIVE_CONF_OVERRIDES: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_CONF_OVERRIDE_LOCK = threading.Lock()


def build_session(
    app_name: str = "thermcast",
    master: str | None = None,
    extra_conf: Mapping[str, str] | None = None,
    memory: str | None = None,
) -> SparkSession:
    """Get or create a session with the configuration the jobs are tuned for.

    ``memory`` sets the driver memory, and only applies if this call starts a local JVM.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if memory:
        builder = builder.config("spark.driver.memory", memory)
    return builder.config(map={**_SESSION_DEFAULTS, **(extra_conf or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Only a local-mode session may leave it unset. It then gets its own temporary directory,
    which is deleted when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir() or ""
    shared_dir = (spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir).rstrip(
        "/"
    )
    if not shared_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder shared by the cluster"
            )
        shared_dir = tempfile.mkdtemp(prefix="thermcast-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if (
        not checkpoint_dir
        or f"{urlsplit(shared_dir).path}/" not in f"{checkpoint_dir}/"
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/thermcast-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def broadcast_if_small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``MAX_BROADCAST_ROWS`` rows.

    Assumes fixed-width rows. ``rows`` is an optional precomputed upper bound on the row count.
    """
    rows = df.count() if rows is None else rows
    return broadcast(df) if rows <= MAX_BROADCAST_ROWS else df


def get_task_count(spark: SparkSession, tasks_per_core: int = 1) -> int:
    """Return the number of tasks to use for CPU-bound work, regardless of data size.

    Setting ``spark.sql.shuffle.partitions`` above the core-based count gives more, shorter tasks.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return max(
        tasks_per_core * spark.sparkContext.defaultParallelism, shuffle_partitions
    )


@contextmanager
def held_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a config value. If overrides overlap, the last to exit restores it."""
    with _CONF_OVERRIDE_LOCK:
        ref_count, original_value = _ACTIVE_CONF_OVERRIDES.get((spark, name)) or (
            0,
            spark.conf.get(name),
        )
        spark.conf.set(name, value)
        _ACTIVE_CONF_OVERRIDES[spark, name] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _CONF_OVERRIDE_LOCK:
            ref_count, _ = _ACTIVE_CONF_OVERRIDES.pop((spark, name))
            if ref_count > 1:
                _ACTIVE_CONF_OVERRIDES[spark, name] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)


def scale_shuffle_partitions(
    spark: SparkSession, rows: int
) -> AbstractContextManager[None]:
    """Temporarily raise the initial shuffle partition count if it is too low for ``rows`` rows.

    Adaptive execution coalesces small partitions, but never splits an aggregation's large ones.
    """
    configured = spark.conf.get(_INITIAL_PARTITIONS_KEY) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    required = math.ceil(rows / ROWS_PER_PARTITION)
    if required <= int(configured):
        return nullcontext()
    return held_setting(spark, _INITIAL_PARTITIONS_KEY, str(required))


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int | None = None,
) -> list[T]:
    """Run independent Spark actions concurrently so that stragglers do not idle the cluster.

    At most ``max_workers`` actions run at a time; the rest are queued.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        # Spark keeps the running query's id in the local properties, so each action needs a copy.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
