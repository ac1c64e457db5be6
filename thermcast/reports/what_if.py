"""What-if reports on saved models: weather scenarios, version comparison and missing forecasts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    desc,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    sha2,
    struct,
    to_json,
    when,
)

from thermcast.functions.measures import heating_degree_days, mae, rmse, snap_to_zero
from thermcast.models.base import PREDICTION_COL, DemandModel
from thermcast.models.evaluation import ZONE_MODEL_KEY, score_saved_models
from thermcast.models.registry import DEFAULT_MODELS, Registry
from thermcast.models.versions import get_current_models, get_version_files
from thermcast.settings import HORIZON_DAYS, MODEL_INPUTS, TARGET, ZONE
from thermcast.sources.schemas import MODEL_CONTENT_COLUMNS, MODEL_FILES

TEMPERATURE_SHIFTS = tuple(range(-5, 6))
WIND_SHIFTS = (-5, 0, 5)


def weather_scenarios(
    horizon_df: DataFrame,
    model_files_df: DataFrame,
    t2m_shifts: Sequence[int] = TEMPERATURE_SHIFTS,
    wind_shifts: Sequence[int] = WIND_SHIFTS,
    models: Registry = DEFAULT_MODELS,
) -> DataFrame:
    """Score each temperature (°C) and wind (m/s) shift pair and report the change from baseline."""
    shifted_wind = col("avg_wind_ms") + col("wind_shift")
    scenarios_df = (
        horizon_df.withColumn("t2m_shift", explode(lit(sorted({0, *t2m_shifts}))))
        .withColumn("wind_shift", explode(lit(sorted({0, *wind_shifts}))))
        .withColumn("hdd", heating_degree_days(col("avg_t2m") + col("t2m_shift")))
        .withColumn(
            "avg_wind_ms",
            when((shifted_wind > 0) | (col("wind_shift") == 0), shifted_wind).otherwise(
                0.0
            ),
        )
    )
    baseline = F.max(
        expr(f"if(t2m_shift = 0 and wind_shift = 0, {PREDICTION_COL}, null)")
    )
    change = col(PREDICTION_COL) - baseline.over(
        Window.partitionBy(ZONE, "gas_date", "model_name")
    )
    measure_cols = ("hdd", "avg_wind_ms", PREDICTION_COL, "change_mcm")
    return (
        score_saved_models(model_files_df, scenarios_df, models)
        .withColumn("change_mcm", change)
        .filter(
            col("t2m_shift").isin(*t2m_shifts) & col("wind_shift").isin(*wind_shifts)
        )
        .dropna(subset="change_mcm")
        .select(
            ZONE,
            col("gas_date").alias("forecast_date"),
            "model_name",
            "t2m_shift",
            "wind_shift",
            *[snap_to_zero(col(name)).alias(name) for name in measure_cols],
        )
    )


def missing_forecasts(
    zones_df: DataFrame,
    horizon_df: DataFrame,
    model_files_df: DataFrame,
    today: date,
    horizon_days: int = HORIZON_DAYS,
    models: Registry = DEFAULT_MODELS,
) -> DataFrame:
    """List forecasts that ``horizon_df`` cannot produce, with the first applicable ``reason``."""
    join_keys = [ZONE, "gas_date", "model_name"]
    expected_df = zones_df.select(
        ZONE, explode(lit(models.names)).alias("model_name")
    ).withColumn(
        "gas_date", explode(sequence(lit(today) + 1, lit(today) + horizon_days))
    )
    scored_df = score_saved_models(
        model_files_df, horizon_df.dropna(subset=list(MODEL_INPUTS)), models
    )
    current_models_df = models.stack(
        lambda model: get_current_models(model_files_df, model.name).select(
            ZONE, "file_name"
        ),
        "model_name",
    )
    return (
        expected_df.join(scored_df, join_keys, "left_anti")
        .join(current_models_df, [ZONE, "model_name"], "left")
        .join(horizon_df.select(ZONE, "source").distinct(), ZONE, "left")
        .join(horizon_df.drop("source"), [ZONE, "gas_date"], "left")
        .selectExpr(
            ZONE,
            "gas_date as forecast_date",
            "model_name",
            """case when file_name is null then 'no_model'
                    when source is null then 'no_weather'
                    when as_of is null then 'day_missing'
                    when hdd is null or avg_wind_ms is null then 'incomplete_weather'
                    else 'damaged_model' end as reason""",
            "source",
        )
    )


def compare_versions(
    model_files_df: DataFrame, daily_df: DataFrame, models: Registry = DEFAULT_MODELS
) -> DataFrame:
    """Evaluate every saved version on the complete days after its model's latest version.

    No version was trained on these holdout days, so the metrics show whether retraining helped
    or a rollback would. Versions that cannot score every holdout day are excluded.
    """
    versions_df = get_version_files(model_files_df, models.names)
    version_key = [*ZONE_MODEL_KEY, "version"]
    latest_df = versions_df.groupBy(*ZONE_MODEL_KEY).agg(
        F.max("version").substr(1, 8).alias("_newest")
    )
    holdout_df = daily_df.join(latest_df, ZONE).filter(
        date_format("gas_date", "yyyyMMdd") > col("_newest")
    )
    eval_df = holdout_df.join(versions_df, ZONE_MODEL_KEY)

    def predict_holdout(model: DemandModel) -> DataFrame:
        files_df = model_files_df.filter(col("file_name").startswith(model.name))
        return model.predict(
            files_df, eval_df.filter(col("model") == model.name), on=MODEL_FILES.key
        )

    metric_inputs = col(TARGET), col(PREDICTION_COL)
    n_days = count("*").cast("int").alias("days")
    metrics_df = (
        models.stack(predict_holdout)
        .groupBy(*version_key, "file_name")
        .agg(
            n_days,
            rmse(*metric_inputs).alias("rmse_mcm"),
            mae(*metric_inputs).alias("mae_mcm"),
        )
    )
    content_hash = sha2(to_json(struct(*MODEL_CONTENT_COLUMNS)), 256).alias("_content")
    hashes_df = model_files_df.select(*MODEL_FILES.key, content_hash)
    current_hashes_df = models.stack(
        lambda model: get_current_models(hashes_df, model.name).selectExpr(
            ZONE, "_content as _current"
        )
    )
    rank_window = Window.partitionBy(*ZONE_MODEL_KEY).orderBy(
        F.round("rmse_mcm", 6), desc("version")
    )
    return (
        metrics_df.join(
            holdout_df.groupBy(*ZONE_MODEL_KEY).agg(n_days), [*ZONE_MODEL_KEY, "days"]
        )
        .join(hashes_df, list(MODEL_FILES.key))
        .join(current_hashes_df, ZONE_MODEL_KEY, "left")
        .select(
            *version_key,
            "days",
            "rmse_mcm",
            "mae_mcm",
            col("_content").eqNullSafe(col("_current")).alias("is_current"),
            (row_number().over(rank_window) == 1).alias("is_best"),
        )
    )
