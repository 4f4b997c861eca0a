"""The forest in a machine-learning pipeline, and its scores by stretches of a single feature."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from rowvet.operators.forest_stage import IsolationForestEstimator
from rowvet.operators.iforest import IsolationForest, _walk_trees


@pytest.fixture(scope="module")
def amounts(spark):
    draws = np.random.default_rng(1).lognormal(6, 1, 600).round(2).tolist()
    return spark.createDataFrame([(i, a, a and a % 7) for i, a in enumerate(draws + [None])], "id int, amount double, other double").persist()


def test_pipeline_survives_saving(spark, amounts, scratch):
    stages = [
        SQLTransformer(statement="SELECT *, ln(amount) AS size FROM __THIS__"),
        IsolationForestEstimator(inputCols=["size", "other"], numTrees=20, contamination=0.1, scoreCol="s", outlierCol="odd"),
    ]
    Pipeline(stages=stages).save(f"{scratch}/pipeline")
    model = Pipeline.load(f"{scratch}/pipeline").fit(amounts)
    model.save(f"{scratch}/model")
    rows, again = (m.transform(amounts).orderBy("id").collect() for m in (model, PipelineModel.load(f"{scratch}/model")))
    assert rows == again
    assert sum(r.odd for r in rows) == pytest.approx(60, abs=5)
    assert rows[-1].s is None and not rows[-1].odd


def test_single_feature_scores_equal_the_trees(amounts):
    model = IsolationForest(features=["amount"], n_trees=30, identity=["id"]).fit(amounts.where("amount > 20"))
    arrays = model.arrays()
    edges = arrays["breaks"]
    values = np.concatenate([edges, np.nextafter(edges, -np.inf), np.nextafter(edges, np.inf), [0.0, -5.0, 1e300, np.inf, -np.inf, np.nan]])
    assert np.array_equal(model.score_numpy(values[:, None]), _walk_trees(arrays, values[:, None]), equal_nan=True)
    scored = model.transform(amounts).agg(F.count("score")).first()[0]
    assert scored == 600
