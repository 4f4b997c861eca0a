"""Trusted records, lost offsets, rule changes and senders: laws over the tables, and made-up cases."""

import duckdb
import pytest
from pyspark.sql import functions as F

from rowvet.operators.conflicts import key_conflicts
from rowvet.operators.customers import customer_features
from rowvet.operators.field_history import field_history
from rowvet.functions.json import with_strict_keys
from rowvet.operators.configs import validate_configs
from rowvet.operators.offsets import offset_gaps
from rowvet.operators.rules import DEFAULT_RULES
from rowvet.operators.trusted import quarantined_records, trusted_records
from rowvet.plans import operations_jobs as jobs
from rowvet.plans.checks import labelled_landing
from rowvet.plans.labelling import label_records
from rowvet.sources.tables import table
from tests.helpers import envelopes, record


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_first_clean_record_is_trusted(spark):
    data = [(1, "a", "INVALID", "x"), (2, "a", "VALID", "y"), (3, "a", "VALID", "z"), (4, "b", "ANOMALY", "x"), (5, None, "INVALID", "x"), (6, "b", "INVALID", "w")]
    labelled = spark.createDataFrame(data, "at int, k string, quality_status string, v string").withColumns(
        {c: F.lit(0) for c in ("topic", "partition")} | {"offset": F.col("at")}
    )
    trusted = trusted_records(labelled, "k", ["k", "at", "v"], order=["at"])
    assert rows(trusted) == [("a", 2, "y", 3)]
    assert [r[0] for r in rows(quarantined_records(labelled, trusted, "k").select("at"))] == [4, 5, 6]


def test_trusted_and_quarantined_records_are_all_records(spark, folder):
    trusted = jobs.publish_trusted_transactions(spark, folder)
    out = trusted.inputFiles()[0].rsplit("/", 2)[0]
    quarantine = spark.read.parquet(f"{out}/quarantine")
    identity = ["topic", "partition", "offset"]
    records = table(spark, folder, "bronze_landing").select(identity).union(table(spark, folder, "txn_messages").select(identity)).distinct()
    attempts = trusted.agg(F.sum("attempts")).first()[0]
    assert attempts + quarantine.count() == records.count()
    assert trusted.count() == trusted.select("transaction_id").distinct().count()
    assert quarantine.where("quality_reason = ''").isEmpty()
    assert quarantine.join(trusted, "transaction_id").isEmpty()


def test_gaps_do_not_depend_on_the_stretches(spark):
    held = [0, 1, 1, 2, 5, 6, 9, 10, 11, 30, 31]
    data = [("t", p, o, o * 10) for p in (0, 1) for o in held if p or o < 7] + [("u", 0, 4, 0)]
    messages = spark.createDataFrame(data, "topic string, partition int, offset long, s long").withColumn("timestamp", F.timestamp_seconds("s"))
    for span in (1, 3, 10, 1000):
        got = offset_gaps(messages, span).select("topic", "partition", "first_missing", "last_missing", "missing_records", F.unix_seconds("seen_before"), F.unix_seconds("seen_after"))
        assert rows(got) == [("t", 0, 3, 4, 2, 20, 50), ("t", 1, 12, 29, 18, 110, 300), ("t", 1, 3, 4, 2, 20, 50), ("t", 1, 7, 8, 2, 60, 90)]


def test_gap_report_matches_its_sql(spark, folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("bronze_landing", "txn_messages"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    want = con.execute(f"SELECT topic, \"partition\", first_missing, last_missing, missing_records, epoch_us(seen_before), epoch_us(seen_after) FROM ({jobs.OFFSET_GAPS_SQL})").fetchall()
    got = jobs.offset_gap_report(spark, folder).withColumns({c: F.unix_micros(c) for c in ("seen_before", "seen_after")})
    assert rows(got) == sorted(want, key=repr)


def test_rule_changes_equal_labelling_again(spark, folder):
    changes = jobs.rule_change_impact(spark, folder).persist()
    bronze = table(spark, folder, "bronze_landing")
    current = label_records(bronze).select("topic", "partition", "offset", F.col("quality_status").alias("current")).persist()
    usable = validate_configs(table(spark, folder, "rule_configs")).where("ok").collect()
    assert {r.config_id for r in changes.collect()} == {c.config_id for c in usable}
    for config in usable[:3]:
        lists = {"valid_payment_methods": config.payment_methods, "valid_statuses": config.statuses}
        new = label_records(bronze, DEFAULT_RULES.with_config({"business_rules": lists}))
        want = current.join(new, ["topic", "partition", "offset"]).groupBy("current", "quality_status").count()
        assert rows(changes.where(F.col("config_id") == config.config_id).drop("config_id")) == rows(want)


def test_customers_add_up_to_their_batch(spark, folder):
    shares = jobs.quality_by_customer(spark, folder).persist()
    totals = shares.groupBy("batch_id").agg(F.sum("total_records"), F.sum("problem_records"))
    want = labelled_landing(spark, folder).groupBy("batch_id").agg(F.count("*"), F.count_if(F.col("quality_status") != "VALID"))
    assert rows(totals) == rows(want)
    assert {r[0] for r in shares.where("customer_id is null").select("problem_share").collect()} <= {1.0}
    assert shares.where("problem_share <> problem_records / total_records").isEmpty()


def test_conflicts_name_the_fields_that_differ(spark):
    nan = float("nan")
    data = [  # made-up payments: key, amount, place, second
        ("a", 1.0, "x", 1), ("a", 1.0, "x", 5), ("b", 1.0, None, 2), ("b", 1.0, "x", 3), ("b", 1.0, "x", 9),
        ("c", nan, None, 1), ("c", nan, None, 2), ("d", 2.0, "x", 1), ("d", nan, "X", 0), (None, 1.0, "x", 1), (None, 2.0, "x", 1),
    ]
    got = key_conflicts(spark.createDataFrame(data, "k string, amount double, place string, at int"), "k", ["amount", "place"], "at")
    assert rows(got) == [("b", 3, 2, ["place"], 2, 9), ("d", 2, 2, ["amount", "place"], 0, 1)]


def test_conflicts_of_all_records(spark, folder):
    got = {r.transaction_id: r for r in jobs.transaction_id_conflicts(spark, folder).collect()}
    contents = {}
    parsed = jobs.parse_payload(jobs.all_envelopes(spark, folder)).drop("raw_json").dropDuplicates(["topic", "partition", "offset"])
    for r in parsed.where("transaction_id is not null").collect():
        contents.setdefault(r.transaction_id, []).append(repr(r[-6:]))
    want = {k: (len(v), len(set(v))) for k, v in contents.items() if len(set(v)) > 1}
    assert {k: (r.records, r.versions) for k, r in got.items()} == want
    assert all(r.differing_fields and r.first_seen <= r.last_seen for r in got.values())


def test_field_types_are_those_written(spark):
    payloads = [
        '{"a": 1, "b": "1", "c": null, "d": true, "e": {"b": 1}, "f": [1]}', '{"a": NaN, "b": "NaN"}', '{"a": 1.50, "a": "x"}',
        '{"a": {"x": 1, "x": 2}, "b": "true", "d": false, "c": null, "g": 7}', "{'a': 1}", '{"a": 1} x', "[]", "null", "{}", None,
    ]
    got = {(r.field, r.json_type): r.records for r in field_history(envelopes(spark, payloads).union(envelopes(spark, payloads))).collect()}
    assert got == {
        ("a", "number"): 2, ("a", "string"): 1, ("a", "object"): 1, ("b", "string"): 3, ("c", "null"): 2,
        ("d", "boolean"): 2, ("e", "object"): 1, ("f", "array"): 1, ("g", "number"): 1,
    }


def test_field_history_counts_every_well_formed_record(spark, folder):
    history = jobs.payload_field_history(spark, folder).groupBy("field").agg(F.sum("records"))
    bare = jobs.collapse_copies(jobs.all_envelopes(spark, folder))
    want = with_strict_keys(bare, "raw_json", "keys").select(F.explode("keys")).groupBy("col").count()
    assert rows(history) == rows(want)


def test_customer_patterns(spark):
    payloads = [record(transaction_id="1", amount=100), record(transaction_id="2", amount=300000, status="FAILED"), record(transaction_id="3", amount=-1), record(transaction_id="4", customer_id="other", amount=7)]
    got = customer_features(label_records(envelopes(spark, payloads)))
    assert rows(got) == [("CUST1000", 2, 150050.0, 300000.0, 0.5), ("other", 1, 7.0, 7.0, 0.0)]


def test_unusual_customers_are_about_one_in_twenty(spark, data_root):
    got = jobs.unusual_customers(spark, f"{data_root}/sf0.001").persist()
    n, unusual, low, high = got.agg(F.count("*"), F.count_if("unusual"), F.min("score"), F.max("score")).first()
    assert n >= 100 and 0 < low <= high < 1 and 0.04 * n <= unusual <= 0.06 * n
    assert got.groupBy("transactions", "mean_amount", "largest_amount", "failed_share").agg(F.count_distinct("score").alias("n")).where("n > 1").isEmpty()
