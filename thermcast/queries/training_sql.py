"""Reference SQL for ``best_trials``, a training query that requires no model fitting."""

from thermcast.queries.common_sql import round_decimal

BEST_TRIALS = f"""
WITH full_trials AS (
    SELECT study_id, trial, arg_min(zone_id, fold) AS zone_id, arg_min(model, fold) AS model,
           arg_min(params, fold) AS params, sum(rmse_mcm ORDER BY fold) / 5 AS mean,
           stddev_pop(rmse_mcm) AS deviation
    FROM (SELECT DISTINCT * FROM tuning_trials WHERE fold BETWEEN 1 AND 5)
    GROUP BY study_id, trial HAVING count(rmse_mcm) = 5
)
SELECT study_id, zone_id, model, count(*) OVER (PARTITION BY study_id)::INT AS full_trials, trial,
       params, {round_decimal("mean", 4)} AS cv_rmse_mcm, {round_decimal("deviation", 4)} AS cv_rmse_std
FROM full_trials QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY mean, trial) = 1
"""
