"""The demand model interface used by the training and forecast jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from thermcast.operators.splits import (
    DEFAULT_FEATURES,
    FeatureSet,
    validation_rows_for_cutoffs,
)
from thermcast.session import materialize
from thermcast.settings import ZONE

PREDICTION_COL = "predicted_mcm"
ERROR = "error"


class InvalidModelError(ValueError):
    """A saved model is unreadable or was trained on different features."""


def format_error(error: Exception) -> str:
    return str(error) or type(error).__name__


class DemandModel(ABC):
    """Base class for zone demand models. Instances hold hyperparameters; fitted state is in rows.

    Subclass this to implement a model with DataFrame operations, or ``SeriesModel`` to implement
    it in NumPy. ``EstimatorModel`` wraps an existing Spark ML regressor. Any of these can be passed
    to the jobs like a built-in model.
    """

    name: str

    # Number of preceding rows required for each prediction.
    context_rows: int = 0

    # Hyperparameter search spaces for the random and the adaptive search, respectively.
    grid: Mapping[str, Sequence] | None = None
    ranges: Mapping[str, object] | None = None

    @abstractmethod
    def fit(
        self,
        history: DataFrame,
        cutoffs: DataFrame,
        feature_set: FeatureSet = DEFAULT_FEATURES,
    ) -> DataFrame:
        """Fit one model per cutoff on the first ``train_rows`` rows of that zone's history.

        Returns the cutoffs with the fitted parameters in any of the saved model columns
        (``intercept``, ``terms``, ``trees``, ``state``), and optionally ``importances``, one per
        feature. State shared by several zones may be added in rows with a null zone, as ``shared``
        bytes under an ``ensemble`` name that the zone rows reference.
        """

    @abstractmethod
    def predict(
        self,
        fitted_df: DataFrame,
        df: DataFrame,
        feature_set: FeatureSet = DEFAULT_FEATURES,
        on: Sequence[str] = (ZONE,),
    ) -> DataFrame:
        """Add ``predicted_mcm`` to ``df``, matching rows to fitted models by the join keys ``on``.

        Rows that cannot be scored because their model is missing or corrupt are dropped.
        """

    def try_predict(
        self,
        fitted_df: DataFrame,
        df: DataFrame,
        feature_set: FeatureSet = DEFAULT_FEATURES,
        on: Sequence[str] = (ZONE,),
    ) -> DataFrame:
        """Like ``predict``, but keep a failed model's rows, with an ``error`` and no prediction.

        NumPy models get this behavior automatically. DataFrame-based models should override it to
        report errors instead of raising them, so the job does not have to search for the failure.
        """
        scored_df = self.predict(fitted_df, df, feature_set, on)
        return scored_df.withColumn(ERROR, lit(None).cast("string"))

    def backtest(
        self,
        history: DataFrame,
        cutoffs: DataFrame,
        feature_set: FeatureSet = DEFAULT_FEATURES,
    ) -> DataFrame:
        """Return each cutoff's validation days with ``gas_date``, the target and ``predicted_mcm``.

        Cutoffs with at most ``context_rows`` training rows cannot be fitted and produce no rows.
        """
        cutoffs = cutoffs.filter(f"train_rows > {self.context_rows}")
        validation_df = validation_rows_for_cutoffs(history, cutoffs, self.context_rows)
        fitted_df = materialize(
            self.fit(history, cutoffs, feature_set).drop("importances")
        )
        scored_df = self.predict(
            fitted_df, validation_df, feature_set, on=cutoffs.columns
        )
        return scored_df.select(
            *cutoffs.columns, "gas_date", feature_set.target, PREDICTION_COL
        )
