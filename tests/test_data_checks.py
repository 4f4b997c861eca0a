"""Checks on the landing data against brute-force Python versions of the same rules."""

import json
import math

import pytest
from pyspark.sql import functions as F

from rowvet.operators import duplicates as D
from rowvet.operators.approx import approx_distinct_keys, approx_flag_duplicates
from rowvet.operators.payload import check_schema, collapse_copies, decode_envelope, parse_payload
from rowvet.plans.labelling import label_records
from rowvet.schemas import TRANSACTION_FIELDS
from rowvet.sources.tables import table


def _strict_message(raw):
    """Python's reading of the schema rule: one JSON object, NaN allowed."""
    if raw is None:
        return "Malformed JSON"
    try:
        obj = json.loads(raw)
    except ValueError:
        return "Malformed JSON"
    if not isinstance(obj, dict):
        return "Malformed JSON"
    missing = sorted(set(TRANSACTION_FIELDS) - set(obj))
    extra = sorted(set(obj) - set(TRANSACTION_FIELDS))
    if missing:
        return "Missing fields: " + ", ".join(missing)
    if extra:
        return "Unexpected fields: " + ", ".join(extra)
    return None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def landing(request, spark, data_root):
    return table(spark, f"{data_root}/{request.param}", "bronze_landing")


def test_schema_check_matches_python(landing):
    rows = check_schema(collapse_copies(landing)).select("raw_json", "schema_error").collect()
    bad = [(r.raw_json, r.schema_error) for r in rows if _strict_message(r.raw_json) != r.schema_error]
    assert bad == []


def test_parse_matches_python_on_strict_objects(landing):
    rows = parse_payload(collapse_copies(landing)).collect()
    for r in rows:
        try:
            obj = json.loads(r.raw_json)
        except (TypeError, ValueError):
            continue
        if not isinstance(obj, dict):
            assert all(r[f] is None for f in TRANSACTION_FIELDS)
            continue
        tid = obj.get("transaction_id")
        expect = tid if isinstance(tid, str) or tid is None else json.dumps(tid)
        assert r.transaction_id == expect
        amount = obj.get("amount")
        if isinstance(amount, bool) or not isinstance(amount, (int, float)):
            assert r.amount is None
        elif math.isnan(amount):
            assert math.isnan(r.amount)
        else:
            assert r.amount == pytest.approx(float(amount))


def test_prior_batch_duplicates_match_brute_force(landing):
    ids = parse_payload(collapse_copies(landing)).select("offset", "partition", "batch_id", "transaction_id").collect()
    first = {}
    for r in ids:
        if r.transaction_id is not None:
            first[r.transaction_id] = min(first.get(r.transaction_id, r.batch_id), r.batch_id)
    flagged = D.flag_duplicates(parse_payload(collapse_copies(landing)))
    for r in flagged.select("transaction_id", "batch_id", "duplicate").collect():
        expect = r.transaction_id is not None and r.batch_id > first[r.transaction_id]
        assert r.duplicate == expect


def test_label_laws(landing):
    silver = label_records(landing)
    n = collapse_copies(landing).count()
    assert silver.count() == n
    counts = {r.quality_status: r["count"] for r in silver.groupBy("quality_status").count().collect()}
    assert sum(counts.values()) == n
    assert silver.where((F.col("quality_reason") == "") != (F.col("quality_status") == "VALID")).count() == 0


def test_approx_duplicates_have_no_misses(landing):
    records = parse_payload(collapse_copies(landing))
    exact = D.flag_duplicates(records).select("partition", "offset", F.col("duplicate").alias("exact"))
    approx = approx_flag_duplicates(records).select("partition", "offset", "duplicate")
    both = exact.join(approx, ["partition", "offset"])
    assert both.where(F.col("exact") & ~F.col("duplicate")).count() == 0
    negatives = both.where(~F.col("exact")).count()
    assert both.where(~F.col("exact") & F.col("duplicate")).count() <= 0.01 * negatives


def test_approx_distinct_within_five_percent(landing):
    records = parse_payload(collapse_copies(landing))
    est = {r.batch_id: r.approx_ids for r in approx_distinct_keys(records).collect()}
    exact = {r.batch_id: r.n for r in records.groupBy("batch_id").agg(F.countDistinct("transaction_id").alias("n")).collect()}
    exact[None] = records.select("transaction_id").where("transaction_id is not null").distinct().count()
    for b, n in exact.items():
        assert abs(est[b] - n) <= 0.05 * n


def test_decode_replaces_bad_bytes(spark):
    # Made-up message values: one valid, one with a stray byte, one empty, one null.
    rows = [(bytearray(b'{"a": "ok"}'),), (bytearray(b'{"a": "ab\xe9cd"}'),), (bytearray(b""),), (None,)]
    df = spark.createDataFrame(rows, "value binary").select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"), "value")
    got = [r.raw_json for r in decode_envelope(df).collect()]
    assert got == ['{"a": "ok"}', '{"a": "ab�cd"}', "", None]
