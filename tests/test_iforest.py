"""The isolation forest: constants, determinism, persistence and flag rules."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowvet.operators.iforest import IsolationForest, IsolationForestModel, average_path_length, flag_anomalous_keys


def _amounts(spark, values):
    rows = [("t", 0, i, float(v) if v is not None else None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, amount double")


@pytest.fixture(scope="module")
def training(spark):
    # Made-up amounts, normally distributed so that both tails are sparse.
    rng = np.random.default_rng(7)
    values = np.round(rng.normal(25000.0, 5000.0, 3000), 2)
    return _amounts(spark, values).persist()


@pytest.fixture(scope="module")
def model(training):
    return IsolationForest(identity=("topic", "partition", "offset")).fit(training)


def test_average_path_length():
    assert average_path_length([256])[0] == pytest.approx(10.244770920119917, abs=1e-12)
    assert list(average_path_length([0, 1, 2])) == [0.0, 0.0, 1.0]


def test_tree_laws(model):
    nodes = model.nodes
    assert set(nodes["tree_id"]) == set(range(100))
    roots = nodes[nodes["node_id"] == 0]
    assert (roots["size"] == 256).all()
    by = {(t, i): r for t, i, r in zip(nodes["tree_id"], nodes["node_id"], nodes.itertuples())}
    for (t, i), r in by.items():
        if not np.isnan(r.split):
            left, right = by[(t, 2 * i + 1)], by[(t, 2 * i + 2)]
            assert left.size + right.size == r.size


def test_share_flagged_and_both_tails(model, training):
    scored = model.transform(training)
    share = scored.agg(F.avg(F.col("ml_flag").cast("double"))).first()[0]
    assert 0.04 <= share <= 0.06
    lo, hi = training.agg(F.min("amount"), F.max("amount")).first()
    probe = _amounts(training.sparkSession, [lo - 1000, lo - 5000, hi * 10, hi * 100, None])
    out = {r.offset: r for r in model.transform(probe).collect()}
    assert out[0].score == out[1].score
    assert out[2].ml_flag and out[2].score == out[3].score
    assert out[4].score is None and out[4].ml_flag is False
    median = training.approxQuantile("amount", [0.5], 0.0)[0]
    flagged = scored.where("ml_flag")
    assert flagged.where(F.col("amount") < median).count() > 0
    assert flagged.where(F.col("amount") > median).count() > 0


def test_refit_is_partition_independent(model, training):
    again = IsolationForest(identity=("topic", "partition", "offset")).fit(training.repartition(5))
    assert again.nodes.equals(model.nodes)
    assert again.threshold == model.threshold


def test_save_and_load_score_identically(spark, model, training, scratch):
    model.save(spark, scratch + "/m")
    loaded = IsolationForestModel.load(spark, scratch + "/m")
    a = model.transform(training).select("offset", "score").orderBy("offset").collect()
    b = loaded.transform(training).select("offset", "score").orderBy("offset").collect()
    assert a == b
    with pytest.raises(FileNotFoundError):
        IsolationForestModel.load(spark, scratch + "/missing")


def test_constant_column_flags_nothing(spark):
    m = IsolationForest(n_trees=10).fit(_amounts(spark, [5.0] * 50))
    assert m.transform(_amounts(spark, [5.0] * 50)).where("ml_flag").count() == 0


def test_too_few_rows_is_an_error(spark):
    with pytest.raises(ValueError):
        IsolationForest().fit(_amounts(spark, [5.0]))


def test_shared_id_is_flagged_in_its_batch(spark, model):
    # Made-up records: one ID with a normal and an extreme amount, and a null ID.
    rows = [("t", 0, 0, 0, "X", 25000.0), ("t", 0, 1, 0, "X", 1.0e7), ("t", 0, 2, 0, None, 1.0e7),
            ("t", 0, 3, 1, "X", 25000.0)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, batch_id int, transaction_id string, amount double")
    out = {r.offset: r.ml_anomaly for r in flag_anomalous_keys(df, model).collect()}
    assert out == {0: True, 1: True, 2: False, 3: False}
