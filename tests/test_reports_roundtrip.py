"""Report queries against brute-force Python, and the JSON sink as an exact round trip."""

import math

import pytest
from pyspark.sql import functions as F

from rowvet.operators import reports as R
from rowvet.operators.payload import check_schema, parse_payload, to_json_payload
from rowvet.plans.checks import flag_history_duplicates
from rowvet.plans.labelling import label_records, to_silver
from rowvet.plans.more_jobs import fault_detection_matrix
from rowvet.schemas import TRANSACTION_FIELDS
from rowvet.sources.tables import table


@pytest.fixture(scope="module")
def silver(spark, data_root):
    return to_silver(label_records(table(spark, f"{data_root}/odd", "bronze_landing"))).persist()


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_json_sink_round_trip(silver):
    published = to_json_payload(silver).select("topic", "partition", "offset", "payload", *TRANSACTION_FIELDS)
    back = check_schema(parse_payload(published.drop(*TRANSACTION_FIELDS).withColumnRenamed("payload", "raw_json")))
    assert back.where(F.col("schema_error").isNotNull()).count() == 0
    got = {(r.partition, r.offset): r for r in back.collect()}
    for r in silver.collect():
        g = got[(r.partition, r.offset)]
        assert all(_same(r[f], g[f]) for f in TRANSACTION_FIELDS)


def test_recent_is_the_latest_twenty(silver):
    rows = silver.collect()
    rows.sort(key=lambda r: (-r.timestamp.timestamp(), r.topic, r.partition, r.offset))
    got = R.recent(silver, 20).collect()
    assert [(r.partition, r.offset) for r in got] == [(r.partition, r.offset) for r in rows[:20]]


def test_preview_takes_first_twenty_per_batch(silver):
    rows = silver.collect()
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r.batch_id, []).append((r.topic, r.partition, r.offset))
    expected = {(b, p, o) for b, keys in by_batch.items() for (_, p, o) in sorted(keys)[:20]}
    got = {(r.batch_id, r.partition, r.offset) for r in R.preview(silver, 20).collect()}
    assert got == expected


def test_problem_rows_and_valid_rows_partition_the_records(silver):
    problems = R.problem_rows(silver).count()
    valid = silver.where(F.col("quality_status") == "VALID").count()
    assert problems + valid == silver.count()


def test_history_duplicates_match_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.001"
    history = parse_payload(table(spark, folder, "bronze_landing"))
    first = {}
    for r in history.select("transaction_id", "batch_id").collect():
        if r.transaction_id is not None:
            first[r.transaction_id] = min(first.get(r.transaction_id, r.batch_id), r.batch_id)
    out = flag_history_duplicates(spark, folder).collect()
    assert len(out) == table(spark, folder, "txn_messages").select("topic", "partition", "offset").distinct().count()
    for r in out:
        assert r.first_batch_id == (first.get(r.transaction_id) if r.transaction_id is not None else None)
        assert r.in_history == (r.first_batch_id is not None)


def test_fault_matrix_laws(spark, data_root):
    rows = fault_detection_matrix(spark, f"{data_root}/sf0.01").collect()
    expect = {"normal": {"VALID"}, "missing_value": {"INVALID"}, "invalid_value": {"INVALID"},
              "schema_violation": {"SCHEMA_VIOLATION"}, "anomaly": {"ANOMALY"}}
    for r in rows:
        if r.issue_type in expect:
            assert r.quality_status in expect[r.issue_type], r
    assert any(r.issue_type == "duplicate" and r.quality_status == "DUPLICATE" for r in rows)
