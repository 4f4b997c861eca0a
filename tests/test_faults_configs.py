"""Fault injection laws and rule-configuration validation."""

import math

from pyspark.sql import functions as F

from rowvet.operators import faults
from rowvet.operators.configs import usable_config, validate_configs
from rowvet.operators.payload import check_schema
from rowvet.operators.rules import DEFAULT_RULES, VALID, missing_field
from rowvet.plans.labelling import label_records, to_silver
from rowvet.schemas import LINEAGE, TRANSACTION_FIELDS
from rowvet.sources.tables import table


def _clean(spark, folder):
    silver = to_silver(label_records(table(spark, folder, "bronze_landing")))
    return silver.where(F.col("quality_status") == VALID).select(*LINEAGE, "timestamp", "batch_id", *TRANSACTION_FIELDS)


def _within(count, n, p):
    return abs(count - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1


def test_missing_names_its_field_and_is_partition_independent(spark, medium):
    clean = _clean(spark, medium)
    out = faults.inject_missing(clean, 7)
    assert out.where(missing_field(TRANSACTION_FIELDS) != F.col("fault_field")).count() == 0
    again = faults.inject_missing(clean.repartition(3), 7)
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)
    n = out.count()
    for f in faults.MISSING_FIELDS:
        assert _within(out.where(F.col("fault_field") == f).count(), n, 0.25)


def test_invalid_records_relabel_invalid(spark, medium):
    out = faults.inject_invalid(_clean(spark, medium), 7)
    for kind in faults.INVALID_KINDS:
        rows = out.where(F.col("fault_kind") == kind)
        flags = rows.select([r.expr().alias(r.flag) for r in DEFAULT_RULES.invalid])
        assert flags.where(~(F.col("invalid_amount") | F.col("invalid_payment_method") | F.col("invalid_status"))).count() == 0
    amounts = out.where(F.col("fault_kind") == "amount").agg(F.min("amount"), F.max("amount")).first()
    assert amounts[0] >= -5000 and amounts[1] <= -100


def test_schema_drift_message(spark, medium):
    out = check_schema(faults.inject_schema_drift(_clean(spark, medium), 7), raw="payload")
    for r in out.select("fault_kind", "schema_error").distinct().collect():
        if r.fault_kind == "add":
            assert r.schema_error == "Unexpected fields: unexpected_field"
        else:
            assert r.schema_error == "Missing fields: " + r.fault_kind.split(":")[1]


def test_duplicates_copy_earlier_unpicked_records(spark, medium):
    clean = _clean(spark, medium)
    out = faults.inject_duplicate(clean, 0.05, 7)
    n = out.count()
    copied = out.where("copied")
    assert _within(copied.count(), n, 0.05)
    originals = clean.select(*TRANSACTION_FIELDS).distinct()
    assert copied.select(*TRANSACTION_FIELDS).join(originals, list(TRANSACTION_FIELDS), "left_anti").count() == 0
    same = out.where(~F.col("copied")).join(clean, list(LINEAGE)).count()
    assert same == n - copied.count()


def test_fault_mix_rates(spark, medium):
    rates = {"normal": 0.9, "missing_value": 0.02, "duplicate": 0.02, "invalid_value": 0.02,
             "schema_violation": 0.01, "anomaly": 0.03}
    out = faults.inject_fault_mix(_clean(spark, medium), rates, 7)
    n = out.count()
    got = {r.issue_type: r["count"] for r in out.groupBy("issue_type").count().collect()}
    for name, p in rates.items():
        assert _within(got.get(name, 0), n, p)


def test_config_validation(spark, medium):
    rows = {r.config_id: r for r in validate_configs(table(spark, medium, "rule_configs")).collect()}
    assert rows["dq-2026-01-base"].ok and rows["dq-2026-01-base"].error is None
    assert rows["dq-2026-03-empty"].error == "Missing body"
    assert rows["dq-2026-03-broken"].error == "Malformed JSON"
    assert rows["dq-2026-03-partial"].error == "Missing key: generation_interval_seconds"
    assert rows["dq-2026-03-rates-over"].ok
    assert list(rows["dq-2026-02-draft"].payment_methods) == [" upi", "Card ", "NETBANKING", "CASH "]
    base = usable_config(table(spark, medium, "rule_configs"), "dq-2026-01-base")
    assert DEFAULT_RULES.with_config(base) == DEFAULT_RULES


def test_config_problems_in_order(spark):
    # Made-up configuration bodies, each with one problem.
    good = {"generation_interval_seconds": 5,
            "quality_injection_rates": {"normal": 0.9, "missing_value": 0.02, "duplicate": 0.02,
                                        "invalid_value": 0.02, "schema_violation": 0.01, "anomaly": 0.03},
            "business_rules": {"min_transaction_amount": 100, "max_transaction_amount": 50000,
                               "valid_payment_methods": ["UPI"], "valid_statuses": ["SUCCESS"]}}
    import copy
    import json

    def variant(change):
        body = copy.deepcopy(good)
        change(body)
        return json.dumps(body)

    cases = {
        "ok": (json.dumps(good), None),
        "rate_text": (variant(lambda b: b["quality_injection_rates"].update(normal="0.9")),
                      "Bad value: quality_injection_rates.normal"),
        "no_rules": (variant(lambda b: b.pop("business_rules")), "Missing key: business_rules"),
        "list_of_numbers": (variant(lambda b: b["business_rules"].update(valid_statuses=[1, 2])),
                            "Bad value: business_rules.valid_statuses"),
        "not_object": ("[1, 2]", "Malformed JSON"),
        "trailing": (json.dumps(good) + " x", "Malformed JSON"),
    }
    df = spark.createDataFrame([(k, None, v[0]) for k, v in cases.items()], "config_id string, published_at timestamp, body string")
    got = {r.config_id: r.error for r in validate_configs(df).collect()}
    assert got == {k: v[1] for k, v in cases.items()}


def test_rule_set_round_trips_through_json():
    import json

    from rowvet.operators.rules import RuleSet

    assert RuleSet.from_json(json.dumps(DEFAULT_RULES.to_dict())) == DEFAULT_RULES
