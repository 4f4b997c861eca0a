import math

import numpy as np
from pyspark.sql import functions as F

import rowvet.llm.neighbours as neighbours
from rowvet.llm.neighbours import nearest_vectors

SCHEMA = "vec_id long, embedding array<{}>, rank int"


def nearest(rows, query, k):
    scores = [(-(np.array(v) * query[1]).sum(), i) for i, v in rows if i != query[0]]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def check(spark, rows, k, kind="double"):
    table = spark.createDataFrame([(i, [float(x) for x in v], 0) for i, v in rows], SCHEMA.format(kind))
    got = nearest_vectors(table, F.col("vec_id") % 5 == 0, k).orderBy("query_id", "rank").collect()
    want = [(q[0], r, *hit) for q in sorted(rows, key=lambda r: r[0]) if q[0] % 5 == 0 for r, hit in enumerate(nearest(rows, q, k), 1)]
    assert [tuple(r) for r in got] == want


def test_agrees_with_all_products(spark, monkeypatch):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(300, 12)) * 10.0 ** draw.integers(-3, 4, size=(300, 1))
    vectors[50:120] = vectors[50]  # many equal vectors, so that ids decide
    rows = [(i, v) for i, v in enumerate(vectors)]
    check(spark, rows, 7)
    monkeypatch.setattr(neighbours, "BLOCK_BYTES", 4000)  # several blocks on both sides
    monkeypatch.setattr(neighbours, "MERGED", 3)
    check(spark, rows, 7)
    check(spark, [(i, v.astype(np.float32).astype(float)) for i, v in rows], 400, "float")


def test_odd_vectors(spark):
    odd = [(None, [1.0, 1.0]), (10, None), (15, []), (20, [0.0, 0.0]), (25, [math.nan, 1.0]), (30, [math.inf, 1.0]), (35, [None, 1.0]), (40, [1.0])]
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [3.0, 0.0]), (2, [-1.0, -0.0]), (2, [-1.0, 0.0]), (3, [1e-320, 0.0])]
    table = spark.createDataFrame([(i, v, 1) for i, v in odd + rows], SCHEMA.format("double"))
    got = nearest_vectors(table, F.col("vec_id") % 5 == 0, 3).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 3.0), (0, 2, 3, 1e-320), (0, 3, 2, -1.0)]


def test_empty_table(spark):
    assert nearest_vectors(spark.createDataFrame([], SCHEMA.format("float")), F.lit(True)).collect() == []
