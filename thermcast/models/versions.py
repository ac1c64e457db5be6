"""Versioning of saved models, stored as rows of the ``model_files`` table.

``MODEL_yyyyMMddTHHmmss.pkl`` names a version and ``MODEL.pkl`` the current copy, which is what
forecasts use. The suffix is only a naming convention: no row holds a pickle.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    explode,
    expr,
    lit,
    regexp_extract,
    substring,
)

from thermcast.functions.dates import as_utc
from thermcast.models.registry import ALL_MODELS
from thermcast.operators.ranking import rank_descending, top_n_per_group
from thermcast.settings import VERSIONS_TO_KEEP, ZONE
from thermcast.sources.schemas import MODEL_FILES

_SUFFIX = ".pkl"


def get_current_models(model_files: DataFrame, name: str) -> DataFrame:
    """Return each zone's current copy of a model, without falling back to versioned files."""
    return model_files.filter(col("file_name") == name + _SUFFIX)


def _parse_version_name(names: Iterable[str]) -> dict[str, Column]:
    """Extract ``model`` and ``version`` from ``file_name``; both are empty if it is unversioned."""
    pattern = rf"\A({'|'.join(names)})_(\d{{8}}T\d{{6}})\{_SUFFIX}\z"
    return {
        "model": regexp_extract("file_name", pattern, 1),
        "version": regexp_extract("file_name", pattern, 2),
    }


def get_version_files(model_files: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return the key, ``model`` and ``version`` of each versioned file of the given models."""
    parsed = model_files.select(ZONE, "file_name").withColumns(
        _parse_version_name(names)
    )
    return parsed.filter("version != ''")


def list_versions(
    model_files: DataFrame,
    keep: int = VERSIONS_TO_KEEP,
    names: Iterable[str] = ALL_MODELS.names,
) -> DataFrame:
    """List every version with its ``age_rank`` (1 is the latest) and an ``expired`` flag."""
    version_date = substring("version", 1, 8)
    ranked = rank_descending(
        get_version_files(model_files, names),
        [ZONE, "model"],
        "version",
        version_date,
        "age_rank",
    )
    return ranked.withColumn("expired", col("age_rank") > keep)


def expired_versions(
    model_files: DataFrame,
    keep: int = VERSIONS_TO_KEEP,
    names: Iterable[str] = ALL_MODELS.names,
) -> DataFrame:
    """Return keys of all but each model's latest ``keep`` versions. Other files never expire."""
    key_cols = list(MODEL_FILES.key)
    versions = get_version_files(model_files, names)
    retained = top_n_per_group(
        versions, [ZONE, "model"], [desc("version")], keep, "_age"
    )
    return versions.join(retained, key_cols, "left_anti").select(*key_cols)


def format_version(saved_at: datetime) -> str:
    return f"{as_utc(saved_at):%Y%m%dT%H%M%S}"


def to_model_files(fitted: DataFrame, saved_at: datetime) -> DataFrame:
    """Build two rows for each zone's fitted ``model``: a versioned file and the current copy."""
    suffixes = lit([f"_{format_version(saved_at)}{_SUFFIX}", _SUFFIX])
    file_cols = {
        "file_name": concat("model", "_ending"),
        "modified_at": lit(as_utc(saved_at)),
    }
    copies = fitted.dropna(subset=ZONE).withColumn("_ending", explode(suffixes))
    return MODEL_FILES.conform(copies.withColumns(file_cols))


def with_ensembles(model_files: DataFrame, ensembles: DataFrame) -> DataFrame:
    """Append the shared tree ensembles to the model files, as current copies with a null zone."""
    ensemble_files = ensembles.withColumn(
        "file_name", concat("model", lit(_SUFFIX))
    ).drop("model")
    return model_files.unionByName(ensemble_files, allowMissingColumns=True)


def model_inventory(
    model_files: DataFrame, names: Iterable[str] = ALL_MODELS.names
) -> DataFrame:
    """Summarize the versions per zone and model, and whether a current copy exists."""
    names = list(names)
    current_model = regexp_extract(
        "file_name", rf"\A({'|'.join(names)})\{_SUFFIX}\z", 1
    )
    return (
        model_files.withColumns(
            {**_parse_version_name(names), "_current": current_model}
        )
        .withColumn("model", concat("model", "_current"))
        .filter("model != ''")
        .groupBy(ZONE, "model")
        .agg(
            expr("count_if(version != '')").alias("versions"),
            expr("max(nullif(version, ''))").alias("newest_version"),
            expr("bool_or(_current != '')").alias("has_current"),
            expr("max(if(_current != '', modified_at, null))").alias("current_since"),
        )
    )
