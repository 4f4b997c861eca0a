"""Duplicates across batches, per-batch metrics and the headline figures."""

from pyspark.sql import functions as F

from rowvet.operators import reports as R
from rowvet.operators.duplicates import ANY_EARLIER
from rowvet.plans.labelling import label_records, to_silver
from tests.helpers import envelopes, record

# Made-up records of four batches; batch 2 is empty.  Letters are IDs.
BATCHES = [
    (0, record(transaction_id="A")), (0, record(transaction_id="A")),
    (0, record(transaction_id="B", amount=-5)), (0, record(transaction_id=None)),
    (1, record(transaction_id="A")), (1, record(transaction_id="B")),
    (1, record(transaction_id=None)), (1, record(transaction_id="C", amount=200000)),
    (3, record(transaction_id="C", amount=200000)), (3, record(transaction_id="D")),
]


def _labelled(spark, scope="prior_batch"):
    df = envelopes(spark, [p for _, p in BATCHES], [b for b, _ in BATCHES])
    return label_records(df, scope=scope)


def test_statuses_by_batch(spark):
    rows = sorted(_labelled(spark).select("offset", "quality_status").collect())
    assert [r.quality_status for r in rows] == [
        "VALID", "VALID", "INVALID", "INVALID",
        "DUPLICATE", "DUPLICATE", "INVALID", "ANOMALY",
        "DUPLICATE", "VALID",
    ]


def test_metrics_per_batch(spark):
    m = {r.batch_id: r for r in R.batch_metrics(_labelled(spark)).collect()}
    assert sorted(m) == [0, 1, 3]
    got = {b: (r.total_records, r.valid_records, r.invalid_records, r.duplicate_records,
               r.schema_violations, r.anomalies, r.quality_score) for b, r in m.items()}
    assert got == {0: (4, 2, 2, 0, 0, 0, 50.0), 1: (4, 0, 1, 2, 0, 1, 0.0), 3: (2, 1, 0, 1, 0, 1, 50.0)}


def test_kpis(spark):
    k = R.kpis(to_silver(_labelled(spark))).first()
    assert (k.total_records, k.valid_records, k.invalid_records, k.duplicate_records, k.anomaly_records) == (10, 3, 3, 3, 1)
    assert k.quality_score == 30.0


def test_any_earlier_marks_repeats_inside_a_batch(spark):
    prior = {r.offset: r.quality_status for r in _labelled(spark).collect()}
    any_ = {r.offset: r.quality_status for r in _labelled(spark, ANY_EARLIER).collect()}
    assert any_[1] == "DUPLICATE" and prior[1] == "VALID"
    assert all(any_[o] == "DUPLICATE" for o, s in prior.items() if s == "DUPLICATE")
    firsts = _labelled(spark, ANY_EARLIER).where(F.col("transaction_id").isNotNull())
    per_id = firsts.groupBy("transaction_id").agg(F.count_if(F.col("quality_status") != "DUPLICATE").alias("n"))
    assert {r.n for r in per_id.collect()} == {1}


def test_repartitioning_changes_nothing(spark):
    base = sorted((tuple(r) for r in to_silver(_labelled(spark)).drop("timestamp").collect()), key=repr)
    df = envelopes(spark, [p for _, p in BATCHES], [b for b, _ in BATCHES]).repartition(7)
    again = sorted((tuple(r) for r in to_silver(label_records(df)).drop("timestamp").collect()), key=repr)
    assert base == again
