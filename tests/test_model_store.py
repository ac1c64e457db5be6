"""Test shared tree models against MLlib predictions, and the rewrites and cleanup on save."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col
from thermcast.models.boosting import BoostedTrees
from thermcast.models.forest import RandomForest
from thermcast.operators.splits import DEFAULT_FEATURES, holdout_cutoffs
from thermcast.queries import common
from thermcast.sources.schemas import MODEL_FILES


@pytest.mark.parametrize(
    "model",
    [BoostedTrees(n_estimators=6, learning_rate=0.6), RandomForest(n_estimators=6)],
    ids=lambda model: model.name,
)
def test_shared_trees_match_mllib_predictions_rescaled_to_zone(spark, odd_dir, model):
    history = common.load_history(spark, odd_dir).where("zone_id = 1")
    fitted = model.fit(history, holdout_cutoffs(history))
    zone_fit = fitted.where("zone_id = 1").first()

    matrix = (
        history.orderBy("gas_date")
        .toPandas()[list(DEFAULT_FEATURES.columns)]
        .to_numpy(float)
    )
    train_matrix = matrix[: int(zone_fit.train_rows * model.fit_share)]
    mean = train_matrix.mean(axis=0)
    std = train_matrix.std(axis=0)
    z_scores = ((train_matrix - mean) / std).astype(np.float32).tolist()
    rows = [
        (1, n, Vectors.dense(row[:-1]), row[-1])
        for n, row in enumerate(z_scores, start=1)
    ]
    rows = spark.createDataFrame(rows, ["zone_id", "row_no", "features", "label"])
    rows = model.in_fixed_order(
        rows.withColumn("row_no", col("row_no").cast("int")), len(z_scores)
    )
    estimator = model.estimator(6)
    if zone_fit.curve:
        estimator.setMaxIter(int(np.argmin(zone_fit.curve)) + 1)
    predicted = (
        estimator.fit(rows).transform(rows).orderBy("row_no").toPandas().prediction
    )
    expected = predicted * std[-1] + mean[-1]

    actual = model.predict(fitted, history).orderBy("gas_date").toPandas().predicted_mcm
    np.testing.assert_allclose(actual[: len(train_matrix)], expected)
