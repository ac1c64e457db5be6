"""Registries of the models that a job uses for training or forecasting."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from thermcast.models.base import DemandModel
from thermcast.models.boosting import BoostedTrees
from thermcast.models.forest import RandomForest
from thermcast.models.lstm import SequenceModel
from thermcast.models.ridge import RidgeModel
from thermcast.models.zone_trees import ZoneBoostedTrees, ZoneForest
from thermcast.session import run_concurrently


class Registry:
    """An immutable list of models with distinct names."""

    def __init__(self, *models: DemandModel):
        self.names = [model.name for model in models]
        if not models or len(set(self.names)) < len(models):
            raise ValueError(
                f"need one or more models with distinct names, got {self.names}"
            )
        if not all(re.fullmatch(r"\w+", name, re.ASCII) for name in self.names):
            raise ValueError(
                f"model names become file names, so keep them plain: {self.names}"
            )
        self._models = models

    def __iter__(self) -> Iterator[DemandModel]:
        return iter(self._models)

    def register(self, *models: DemandModel) -> Registry:
        """Return a new registry with ``models`` appended."""
        return Registry(*self._models, *models)

    def only(self, names: Iterable[str]) -> Registry:
        by_name = dict(zip(self.names, self._models))
        return Registry(*[by_name[name] for name in names])

    def stack(
        self, build_df: Callable[[DemandModel], DataFrame], name_col: str = "model"
    ) -> DataFrame:
        """Union the result of ``build_df`` for every model, with the model name in ``name_col``."""
        dfs = [build_df(model).withColumn(name_col, lit(model.name)) for model in self]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)

    def stack_together(
        self, spark: SparkSession, build_df: Callable[[DemandModel], DataFrame]
    ) -> DataFrame:
        """Like ``stack``, but call ``build_df`` concurrently, for steps that trigger Spark jobs."""
        dfs = run_concurrently(spark, [partial(build_df, model) for model in self])
        return self.stack(lambda model: dfs[self.names.index(model.name)])


# Both tree models use MLlib and are trained on all zones at once.
SHARED_MODELS = Registry(RidgeModel(), BoostedTrees(), RandomForest())

# Separate tree models for each zone, as required for per-zone tuning.
ZONE_MODELS = Registry(RidgeModel(), ZoneBoostedTrees(), ZoneForest())

# A training run fits each model six times, and MLlib runs four sequential jobs per boosted tree:
# 24,000 jobs regardless of data size. Any of these registries can score models saved by another.
DEFAULT_MODELS = Registry(RidgeModel(), ZoneBoostedTrees(), RandomForest())

# The sequence model is costly to train for every zone, so it is opt-in.
ALL_MODELS = DEFAULT_MODELS.register(SequenceModel())
