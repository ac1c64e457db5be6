"""Wrap any Spark ML regressor as a demand model, without custom fit, predict or save code."""

from __future__ import annotations

import io
import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce
from zipfile import BadZipFile, ZipFile

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, lit, struct, try_divide

from thermcast.functions.measures import is_finite, once
from thermcast.models.base import PREDICTION_COL, InvalidModelError
from thermcast.models.sharing import PooledModel, apply_with_shared_parts
from thermcast.operators.scaling import fit_scales
from thermcast.operators.splits import (
    DEFAULT_FEATURES,
    FeatureSet,
    training_rows_for_cutoffs,
)
from thermcast.session import (
    broadcast_if_small,
    run_concurrently,
    materialize,
    get_shared_dir,
)
from thermcast.settings import ZONE
from thermcast.sources.folders import Directory, ScratchDirectory

log = logging.getLogger(__name__)

_DEFAULT_COLUMN_PARAMS = {
    "featuresCol": "features",
    "labelCol": "label",
    "predictionCol": "prediction",
}


@dataclass(frozen=True)
class EstimatorModel(PooledModel):
    """Wraps a regressor or ``Pipeline`` that maps ``features`` and ``label`` to ``prediction``.

    It trains on all zones together, standardizing each zone with its own training statistics. A
    saved version holds the zone's scaling parameters in ``terms`` and references the fitted
    pipeline, which is stored once in Spark's native format. Loading a pipeline instantiates the
    classes it names, so only load from a trusted warehouse. ``grid`` and ``ranges`` define the
    hyperparameter search spaces, keyed by Spark ML param name.
    """

    name: str
    estimator: Estimator
    grid: Mapping[str, Sequence] | None = None
    ranges: Mapping[str, object] | None = None

    def with_params(self, params):
        estimator = self.estimator.copy()
        defaults = {
            name: value
            for name, value in _DEFAULT_COLUMN_PARAMS.items()
            if estimator.hasParam(name)
        }
        for name, value in (defaults | dict(params)).items():
            estimator.set(estimator.getParam(name), value)
        return replace(self, estimator=estimator)

    def fit_pool(self, history, cutoffs, feature_set):
        num_zones, num_rows = cutoffs.agg(count("*"), F.sum("train_rows")).first()
        train_sizes_df = broadcast_if_small(
            cutoffs.select(ZONE, "train_rows"), num_zones
        )
        # Sum in date order so the scaling parameters are bit-for-bit reproducible across runs.
        sorted_df = (
            training_rows_for_cutoffs(history, train_sizes_df)
            .repartition(ZONE)
            .sortWithinPartitions(ZONE, "row_no")
        )
        scales_df = fit_scales(sorted_df, feature_set.columns).select(
            ZONE, _terms_column(feature_set)
        )
        zones_df = materialize(cutoffs.join(scales_df, ZONE))
        *input_cols, _ = scaled_cols = [*_input_names(feature_set), "label"]
        terms_df = broadcast_if_small(
            zones_df.select(ZONE, "train_rows", "terms"), num_zones * len(scaled_cols)
        )
        scaled_df = training_rows_for_cutoffs(history, terms_df).select(
            ZONE, "row_no", *_scores(feature_set, scaled_cols)
        )
        train_df = self.in_fixed_order(scaled_df, num_rows)
        assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
        pipeline = Pipeline(stages=[assembler, self.estimator]).fit(train_df)
        importances = lit(_extract_importances(pipeline, len(input_cols))).cast(
            "array<double>"
        )
        return zones_df.withColumn("importances", importances), packed(
            train_df.sparkSession, pipeline
        )

    def predict(self, fitted_df, df, feature_set=DEFAULT_FEATURES, on=(ZONE,)):
        spark = df.sparkSession
        target_term = col("terms")[len(feature_set.inputs)]
        complete_df = df.dropna(subset=list(feature_set.inputs))
        empty_df = df.limit(0).withColumn(PREDICTION_COL, lit(0.0))

        def score_ensemble(
            zones_df: DataFrame, name: str, pipeline_bytes: bytes
        ) -> DataFrame:
            try:
                pipeline = unpacked(spark, pipeline_bytes)
            except InvalidModelError as error:
                log.warning("unusable %s model %s: %s", self.name, name, error)
                return empty_df
            features_match = col("terms.feature") == lit(list(feature_set.columns))
            terms_df = zones_df.filter(
                (col("ensemble") == name) & features_match
            ).select(*on, "terms")
            scaled_df = complete_df.join(terms_df, list(on)).select(
                struct(*df.columns).alias("_row"),
                "terms",
                *_scores(feature_set, _input_names(feature_set)),
            )
            prediction = col("prediction") * target_term["scale"] + target_term["mean"]
            return (
                pipeline.transform(scaled_df.dropna())
                .select("_row.*", once(prediction).alias(PREDICTION_COL))
                .filter(is_finite(col(PREDICTION_COL)))
            )

        def score_all(zones_df: DataFrame, ensembles: Mapping[str, bytes]) -> DataFrame:
            scored_dfs = run_concurrently(
                spark,
                [
                    partial(score_ensemble, zones_df, *item)
                    for item in ensembles.items()
                ],
            )
            return reduce(DataFrame.unionByName, scored_dfs, empty_df)

        return apply_with_shared_parts(fitted_df, score_all)


def _input_names(feature_set: FeatureSet) -> list[str]:
    return [f"input_{index}" for index in range(len(feature_set.inputs))]


def _terms_column(feature_set: FeatureSet) -> Column:
    def build_term(name: str) -> Column:
        stats = [
            col(f"{stat}_{name}").cast("double").alias(stat)
            for stat in ("mean", "scale")
        ]
        null_coef = lit(None).cast("double").alias("coef")
        return struct(lit(name).alias("feature"), *stats, null_coef)

    return array(*map(build_term, feature_set.columns)).alias("terms")


def _scores(feature_set: FeatureSet, aliases: Sequence[str]) -> Iterator[Column]:
    """Yield the feature set's leading columns, one per alias, standardized using ``terms``."""
    for position, (column, alias) in enumerate(zip(feature_set.columns, aliases)):
        term = get("terms", position)
        yield try_divide(col(f"`{column}`") - term["mean"], term["scale"]).alias(alias)


def _extract_importances(
    pipeline: PipelineModel, num_features: int
) -> list[float] | None:
    for name in ("featureImportances", "coefficients"):
        if len(weights := getattr(pipeline.stages[-1], name, ())) == num_features:
            return weights.toArray().tolist()
    return None


@contextmanager
def _temp_folder(spark: SparkSession) -> Iterator[ScratchDirectory]:
    temp_dir = ScratchDirectory(
        spark, Directory(spark, get_shared_dir(spark)), "pipeline"
    )
    try:
        yield temp_dir
    finally:
        temp_dir.discard()


def packed(spark: SparkSession, pipeline: PipelineModel) -> bytes:
    """Serialize a pipeline to a zip archive, so it is committed and expired like any other row."""
    buffer = io.BytesIO()
    with _temp_folder(spark) as temp_dir, ZipFile(buffer, "w") as archive:
        pipeline.save(temp_dir.uri)
        files_df = spark.read.load(temp_dir.uri, "binaryFile", recursiveFileLookup=True)
        for path, content in files_df.select("path", "content").collect():
            archive.writestr(path.partition(f"{temp_dir.name}/")[2], content)
    return buffer.getvalue()


def unpacked(spark: SparkSession, pipeline_bytes: bytes) -> PipelineModel:
    try:
        with ZipFile(io.BytesIO(pipeline_bytes)) as archive:
            files = {name: archive.read(name) for name in archive.namelist()}
    except BadZipFile as error:
        raise InvalidModelError(
            f"the saved pipeline cannot be read: {error}"
        ) from error
    if any(".." in name for name in files) or not any(
        n.startswith("metadata/") for n in files
    ):
        raise InvalidModelError("the saved files are not those of a pipeline")
    with _temp_folder(spark) as temp_dir:
        for name, content in files.items():
            temp_dir.write_bytes(name, content)
        return PipelineModel.load(temp_dir.uri)
