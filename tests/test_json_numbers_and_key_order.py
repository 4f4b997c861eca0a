"""Numbers that JSON lacks, nulls in configured lists, and batches that arrive out of order."""

import json

import pytest
from pyspark.sql import types as T

from rowvet.operators.configs import validate_configs
from rowvet.operators.payload import check_schema, parse_payload, to_json_payload
from rowvet.schemas import TRANSACTION_SCHEMA
from rowvet.sources import layers as L
from tests.helpers import envelopes, record


def test_only_usual_infinities_are_numbers(spark):
    good = ["NaN", "Infinity", "-Infinity"]
    bad = ["+INF", "-INF", "INF", "+Infinity"]
    payloads = [record().replace("250.5", n) for n in good + bad] + [record(location='INF +Infinity "x\\'), record(location=None)]
    rows = check_schema(envelopes(spark, payloads)).orderBy("offset").collect()
    assert [r.schema_error for r in rows] == [None] * 3 + ["Malformed JSON"] * 4 + [None] * 2


def test_numbers_of_any_length_are_read(spark):
    long = "1" + "0" * 1_100
    payloads = [record().replace("250.5", f"0.{long}"), record(location="L1").replace('"L1"', long)]
    rows = parse_payload(check_schema(envelopes(spark, payloads))).orderBy("offset").collect()
    assert [(r.schema_error, r.amount) for r in rows] == [(None, 0.1), (None, 250.5)]
    assert rows[1].location == long


def test_nan_is_written_bare(spark):
    row = ("T1", "C", float("nan"), 'a "amount":"NaN"', "x", "y", "z")
    text = to_json_payload(spark.createDataFrame([row], TRANSACTION_SCHEMA)).first()["payload"]
    assert '"amount":NaN' in text
    assert json.loads(text)["payment_method"] == 'a "amount":"NaN"'


@pytest.mark.parametrize("methods,ok", [(["a"], True), ([], True), ([None], False), (["a", None], False)])
def test_lists_with_null_are_refused(spark, methods, ok):
    rates = dict.fromkeys(("normal", "missing_value", "duplicate", "invalid_value", "schema_violation", "anomaly"), 0.1)
    rules = {"min_transaction_amount": 1, "max_transaction_amount": 2, "valid_payment_methods": methods, "valid_statuses": ["s"]}
    body = {"generation_interval_seconds": 1, "quality_injection_rates": rates, "business_rules": rules}
    df = spark.createDataFrame([("c", None, json.dumps(body))], "config_id string, published_at timestamp, body string")
    assert validate_configs(df).first()["ok"] is ok


def test_seen_keys_do_not_depend_on_batch_order(spark, scratch):
    layers = L.Layers(spark, scratch)
    schema = T.StructType([T.StructField("key", T.StringType()), T.StructField("first_batch_id", T.LongType())])
    for batch in (5, 2, 4):
        layers.write(L.SEEN_KEYS, spark.createDataFrame([("k", batch)], schema))
    assert [tuple(r) for r in layers.read(L.SEEN_KEYS).collect()] == [("k", 2)]
