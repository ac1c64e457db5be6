"""Per-zone models that are fitted in NumPy inside Spark tasks.

A zone's history has at most one row per calendar day, regardless of the raw data volume, so each
fit is small. The number of fits is large, however: zones times folds times trials. Spark builds
the table of fits, distributes it across the cluster and aggregates the predictions.
"""

from __future__ import annotations

import io
import json
import logging
from abc import abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import replace
from functools import partial
from typing import NamedTuple
from zipfile import BadZipFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    desc,
    get_json_object,
    inline,
    sort_array,
    struct,
    xxhash64,
)

from thermcast.functions.measures import once
from thermcast.models.base import (
    ERROR,
    PREDICTION_COL,
    InvalidModelError,
    DemandModel,
    format_error,
)
from thermcast.models.sharing import apply_with_shared_parts
from thermcast.operators.splits import DEFAULT_FEATURES, FeatureSet
from thermcast.session import get_task_count
from thermcast.settings import ZONE
from thermcast.sources.schemas import MODEL_CONTENT_COLUMNS, to_ddl

log = logging.getLogger(__name__)

Arrays = Mapping[str, np.ndarray]
Scorer = Callable[[np.ndarray], np.ndarray]
ScorerLoader = Callable[[pa.StructScalar, Sequence[str], Mapping[str, Arrays]], Scorer]

DOUBLE_LIST_TYPE = pa.list_(pa.float64())

# Fits are trained in batches of about this many rows, which keeps their arrays in the CPU cache.
_ROWS_PER_BATCH = 14_000


class FitTask(NamedTuple):
    """The input of a single fit: the configured model and its training rows in time order."""

    settings: SeriesModel
    x: np.ndarray
    y: np.ndarray


class FitResult(NamedTuple):
    """The result of a fit. For iterative models, ``curve`` holds the error after each iteration."""

    arrays: Arrays
    importances: np.ndarray | None = None
    curve: np.ndarray | None = None


def batch_fit_tasks(tasks: Iterable[FitTask]) -> Iterator[list[FitTask]]:
    batch, row_count = [], 0
    for task in tasks:
        batch.append(task)
        row_count += len(task.y)
        if row_count >= _ROWS_PER_BATCH:
            yield batch
            batch, row_count = [], 0
    if batch:
        yield batch


def pack_series(history: DataFrame, feature_set: FeatureSet) -> DataFrame:
    """Collect each zone's history into one row, with a ``_series`` array sorted by date."""
    values = array(*feature_set.columns).cast("array<double>").alias("values")
    days = sort_array(collect_list(struct("gas_date", values)))
    return history.groupBy(ZONE).agg(days.alias("_series"))


def series_to_matrix(series: pa.ListScalar) -> np.ndarray:
    """Convert a packed series to a matrix with one row per day and the target in the last column."""
    days = series.values
    return days.field("values").flatten().to_numpy().reshape(len(days), -1)


def repartition_jobs(jobs: DataFrame, size: str, tasks_per_core: int) -> DataFrame:
    """Repartition a small number of compute-heavy rows across the cluster.

    By default, Spark would size these partitions by bytes and coalesce them into a few tasks. With
    several tasks per core, the largest jobs are scheduled first to avoid stragglers. With one task
    per core, every partition gets a mix of job sizes.
    """
    sort_key = desc(size) if tasks_per_core > 1 else xxhash64(ZONE, size)
    return jobs.repartitionByRange(
        get_task_count(jobs.sparkSession, tasks_per_core), sort_key, ZONE
    )


def to_bytes(arrays: Arrays, inputs: Sequence[str]) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, input_names=np.array(inputs), **arrays)
    return buffer.getvalue()


def deserialize_arrays(
    state: bytes | None, inputs: Sequence[str] | None = None
) -> Arrays:
    """Load the arrays from a saved ``state``. Pickle is disabled, so loading never executes code."""
    try:
        arrays = dict(np.lib.npyio.NpzFile(io.BytesIO(state), allow_pickle=False))
        saved_inputs = arrays.pop("input_names").tolist()
    except (BadZipFile, KeyError, ValueError) as error:
        raise InvalidModelError(f"the saved state cannot be read: {error}") from error
    if inputs is not None and saved_inputs != list(inputs):
        raise InvalidModelError(f"the model was trained on {saved_inputs}")
    return arrays


def load_saved_arrays(model_row: pa.StructScalar, inputs: Sequence[str]) -> Arrays:
    return deserialize_arrays(model_row["state"].as_py(), inputs)


def _load_readable_parts(parts: Mapping[str, bytes]) -> dict[str, Arrays]:
    arrays = {}
    for name, state in parts.items():
        with suppress(InvalidModelError):
            arrays[name] = deserialize_arrays(state)
    return arrays


def _matrix_to_list_array(values: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array, with null for rows that have non-finite values."""
    offsets = np.arange(0, values.size + 1, values.shape[1], np.int32)
    null_mask = pa.array(~np.isfinite(values).all(axis=1))
    return pa.ListArray.from_arrays(
        offsets, values.astype(float).reshape(-1), mask=null_mask
    )


class ArrayModel(DemandModel):
    """Base class for models scored in NumPy, with one vectorised call per fitted model."""

    @abstractmethod
    def restore(
        self,
        model_row: pa.StructScalar,
        inputs: Sequence[str],
        shared: Mapping[str, Arrays],
    ) -> Scorer:
        """Load a fitted model as a scoring function. ``shared`` holds state shared across zones."""

    def samples(
        self, rows: DataFrame, feature_set: FeatureSet, on: Sequence[str]
    ) -> DataFrame:
        """Add an ``inputs`` column with the flat feature vector passed to ``apply`` for each row."""
        return rows.withColumn(
            "inputs", array(*feature_set.inputs).cast("array<double>")
        )

    def predict(self, fitted, rows, feature_set=DEFAULT_FEATURES, on=(ZONE,)):
        scored_df = self.outputs(fitted, rows, feature_set, on, self.restore)
        return scored_df.select(*rows.columns, col("outputs")[0].alias(PREDICTION_COL))

    def try_predict(self, fitted, rows, feature_set=DEFAULT_FEATURES, on=(ZONE,)):
        scored_df = self.outputs(
            fitted, rows, feature_set, on, self.restore, catching=True
        )
        return scored_df.select(
            *rows.columns, col("outputs")[0].alias(PREDICTION_COL), ERROR
        )

    def outputs(
        self,
        fitted: DataFrame,
        rows: DataFrame,
        feature_set: FeatureSet,
        on: Sequence[str],
        load_scorer: ScorerLoader,
        catching: bool = False,
        beside: DataFrame | None = None,
    ) -> DataFrame:
        """Score each row with its matching model and add the resulting values as ``outputs``.

        Rows are collected into one list per model before the join, so a large model is neither
        copied nor deserialized per row. An ``InvalidModelError`` drops only that model's rows. Any
        other exception fails the job or, if ``catching`` is set, is recorded in the ``error``
        column of that model's rows. The columns of ``beside`` are joined to the model row that is
        passed to ``load_scorer``.
        """

        def score_group(
            model_row: pa.StructScalar, samples: pa.ListArray, shared: Mapping
        ) -> tuple:
            try:
                x = samples.flatten().to_numpy().reshape(len(samples), -1)
                values = load_scorer(model_row, feature_set.inputs, shared)(x)
                return _matrix_to_list_array(values.reshape(len(x), -1)), None
            except InvalidModelError as error:
                log.warning(
                    "zone %s: unusable %s model: %s", model_row[ZONE], self.name, error
                )
                return pa.nulls(len(samples), DOUBLE_LIST_TYPE), None
            except Exception as error:
                if not catching or isinstance(error, MemoryError):
                    raise
                return pa.nulls(len(samples), DOUBLE_LIST_TYPE), format_error(error)

        grouped_df = (
            self.samples(rows.dropna(subset=list(feature_set.inputs)), feature_set, on)
            .groupBy(*on)
            .agg(collect_list(struct(*rows.columns, "inputs")).alias("_day"))
        )

        def score_zones(zones: DataFrame, parts: Mapping[str, bytes]) -> DataFrame:
            parts_bc = parts and zones.sparkSession.sparkContext.broadcast(
                _load_readable_parts(parts)
            )

            @arrow_udf(f"outputs array<array<double>>, {ERROR} string")
            def score(models: pa.Array, samples: pa.Array) -> pa.Array:
                shared = parts_bc.value if parts_bc else {}
                results = [
                    score_group(model, group.values, shared)
                    for model, group in zip(models, samples)
                ]
                group_outputs, errors = zip(*results)
                offsets = np.cumsum([0, *map(len, group_outputs)], dtype=np.int32)
                outputs = pa.ListArray.from_arrays(
                    offsets, pa.concat_arrays(group_outputs)
                )
                columns = [outputs, pa.array(errors, pa.string())]
                return pa.StructArray.from_arrays(columns, ["outputs", ERROR])

            model_cols = [
                name for name in zones.columns if name in MODEL_CONTENT_COLUMNS
            ]
            if beside is not None:
                zones, model_cols = (
                    zones.join(beside, list(on)),
                    model_cols + beside.drop(*on).columns,
                )
            return (
                zones.select(*on, struct(ZONE, *model_cols).alias("_saved"))
                .join(grouped_df.hint("merge"), list(on))
                .select(
                    "_day",
                    once(score(col("_saved"), col("_day.inputs"))).alias("_scored"),
                )
                .select("_day", "_scored.*")
                .select(inline(arrays_zip("_day", "outputs")), ERROR)
                .filter(f"outputs is not null or {ERROR} is not null")
                .select("_day.*", "outputs", ERROR)
                .drop("inputs")
            )

        return apply_with_shared_parts(fitted, score_zones)


class SeriesModel(ArrayModel):
    """Base class for per-zone models: hyperparameter dataclasses with ``learn`` and ``apply``.

    A cutoff may override hyperparameters for its own fit with a JSON object in a ``params``
    column. Hyperparameter searches draw these from ``grid`` (lists of values) or ``ranges``
    (of ``tuning.ParamRange``).
    """

    tasks_per_core: int = 3

    # The hyperparameter, if any, that determines how many iterations a fit takes.
    paced_by: str | None = None

    @abstractmethod
    def learn(self, tasks: Sequence[FitTask]) -> Iterable[FitResult]:
        """Train a batch of independent fits. Results must not depend on how tasks are batched."""

    @abstractmethod
    def apply(self, arrays: Arrays, x: np.ndarray) -> np.ndarray:
        """Predict ``x`` from the learned arrays of one fit."""

    def restore(self, model_row, inputs, shared):
        return partial(self.apply, load_saved_arrays(model_row, inputs))

    def problem(
        self, matrix: np.ndarray, train_rows: int, params: str | None
    ) -> FitTask:
        settings = replace(self, **json.loads(params)) if params else self
        return FitTask(settings, matrix[:train_rows, :-1], matrix[:train_rows, -1])

    def learn_in_batches(self, tasks: Iterable[FitTask]) -> Iterator[FitResult]:
        for batch in batch_fit_tasks(tasks):
            yield from self.learn(batch)

    def fit(self, history, cutoffs, feature_set=DEFAULT_FEATURES):
        """Fit each cutoff, also returning its learning ``curve``."""

        def serialize_result(result: FitResult, _: np.ndarray) -> dict[str, pa.Array]:
            return {
                "state": pa.array([to_bytes(result.arrays, feature_set.inputs)]),
                "importances": pa.array([result.importances], DOUBLE_LIST_TYPE),
                "curve": pa.array([result.curve], DOUBLE_LIST_TYPE),
            }

        result_schema = "state binary, importances array<double>, curve array<double>"
        return self._run(
            self._jobs(history, cutoffs, feature_set), serialize_result, result_schema
        )

    def backtest(self, history, cutoffs, feature_set=DEFAULT_FEATURES):
        """Fit and score in the same Spark task, so temporary models are never shuffled."""
        if self.context_rows:
            return super().backtest(history, cutoffs, feature_set)

        def score(result: FitResult, x: np.ndarray) -> dict[str, pa.Array]:
            return {
                PREDICTION_COL: pa.array(
                    [self.apply(result.arrays, x)], DOUBLE_LIST_TYPE
                )
            }

        actuals_expr = (
            "transform(slice(_series, train_rows + 1, valid_rows),"
            " day -> struct(day.gas_date, element_at(day.values, -1) as actual)) as _day"
        )
        jobs = self._jobs(history, cutoffs.filter("valid_rows > 0"), feature_set)
        return (
            self._run(
                jobs.selectExpr("*", actuals_expr),
                score,
                f"{PREDICTION_COL} array<double>",
            )
            .select(*cutoffs.columns, inline(arrays_zip("_day", PREDICTION_COL)))
            .selectExpr(
                *cutoffs.columns,
                "_day.gas_date",
                f"_day.actual as `{feature_set.target}`",
                PREDICTION_COL,
            )
        )

    def _jobs(
        self, history: DataFrame, cutoffs: DataFrame, feature_set: FeatureSet
    ) -> DataFrame:
        """Join each cutoff to its zone's series, shuffling one copy per zone and ``train_rows``."""
        grouped_df = cutoffs.groupBy(ZONE, "train_rows").agg(
            collect_list(struct("*")).alias("_cuts")
        )
        joined_df = grouped_df.hint("merge").join(
            pack_series(history, feature_set), ZONE
        )
        repartitioned_df = repartition_jobs(
            joined_df, "train_rows", self.tasks_per_core
        )
        jobs = repartitioned_df.select(inline("_cuts"), "_series")
        if self.paced_by is None or "params" not in cutoffs.columns:
            return jobs
        # A batch takes as long as its slowest fit, so group fits with similar iteration counts.
        sort_key = get_json_object("params", f"$.{self.paced_by}").cast("double")
        return jobs.sortWithinPartitions(sort_key)

    def _run(
        self,
        jobs: DataFrame,
        build_columns: Callable[[FitResult, np.ndarray], dict[str, pa.Array]],
        result_schema: str,
    ) -> DataFrame:
        """Fit every job and append the ``result_schema`` columns.

        ``build_columns`` computes them from the fit result and the job's validation features.
        """

        def fit_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                passthrough = batch.drop_columns(["_series"])
                cutoff_cols = {"train_rows", "valid_rows", "params"} & set(
                    batch.column_names
                )
                cutoffs = batch.select(list(cutoff_cols)).to_pylist()
                matrices = [series_to_matrix(series) for series in batch["_series"]]
                results = self.learn_in_batches(
                    self.problem(matrix, cutoff["train_rows"], cutoff.get("params"))
                    for cutoff, matrix in zip(cutoffs, matrices)
                )
                for i, (cutoff, matrix, result) in enumerate(
                    zip(cutoffs, matrices, results)
                ):
                    x_valid = matrix[cutoff["train_rows"] :][
                        : cutoff["valid_rows"], :-1
                    ]
                    row = passthrough.slice(i, 1)
                    for name, column in build_columns(result, x_valid).items():
                        row = row.append_column(name, column)
                    yield row

        return jobs.mapInArrow(
            fit_partition,
            f"{to_ddl(dict(jobs.drop('_series').dtypes))}, {result_schema}",
        )
