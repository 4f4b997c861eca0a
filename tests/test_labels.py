"""Single-record labels: each check, the status priority and the reason text."""

import json

import pytest

from rowvet.plans.labelling import label_records
from tests.helpers import envelopes, record

NO_REASON = ""

CASES = [
    (record(), "VALID", NO_REASON),
    (record(amount=0.01), "VALID", NO_REASON),
    (record(amount=75000), "VALID", NO_REASON),
    (record(amount=100000), "VALID", NO_REASON),
    (record(location=""), "VALID", NO_REASON),
    (record(transaction_timestamp="junk"), "VALID", NO_REASON),
    (record(transaction_id=None), "INVALID", "Missing value: transaction_id"),
    (record(amount=None, location=None), "INVALID", "Missing value: amount"),
    (record(amount="12.5"), "INVALID", "Missing value: amount"),
    (record(amount=0), "INVALID", "Invalid amount"),
    (record(payment_method="upi"), "INVALID", "Invalid payment method"),
    (record(payment_method="BITCOIN"), "INVALID", "Invalid payment method"),
    (record(amount=-5, payment_method="BITCOIN", status="UNKNOWN"), "INVALID",
     "Invalid amount, Invalid payment method, Invalid status"),
    (record(amount=200000, status="UNKNOWN"), "INVALID", "Invalid status, High amount anomaly"),
    (record(amount=100000.01), "ANOMALY", "High amount anomaly"),
    (record().replace('"amount": 250.5', '"amount": NaN'), "ANOMALY", "High amount anomaly"),
    (record(drop=["amount"]), "SCHEMA_VIOLATION", "Missing fields: amount, Missing value: amount"),
    (record(drop=["customer_id", "amount"]), "SCHEMA_VIOLATION",
     "Missing fields: amount, customer_id, Missing value: customer_id"),
    (record(z=1, a=2), "SCHEMA_VIOLATION", "Unexpected fields: a, z"),
    (json.dumps({**json.loads(record(drop=["status"])), "z": 1}), "SCHEMA_VIOLATION",
     "Missing fields: status, Missing value: status"),
    ("{}", "SCHEMA_VIOLATION",
     "Missing fields: amount, customer_id, location, payment_method, status, transaction_id, "
     "transaction_timestamp, Missing value: transaction_id"),
    ("[]", "SCHEMA_VIOLATION", "Malformed JSON, Missing value: transaction_id"),
    ("5", "SCHEMA_VIOLATION", "Malformed JSON, Missing value: transaction_id"),
    ("null", "SCHEMA_VIOLATION", "Malformed JSON, Missing value: transaction_id"),
    ("", "SCHEMA_VIOLATION", "Malformed JSON, Missing value: transaction_id"),
    (None, "SCHEMA_VIOLATION", "Malformed JSON, Missing value: transaction_id"),
    (record().replace('"', "'"), "SCHEMA_VIOLATION", "Malformed JSON"),
    (record() + " trailing", "SCHEMA_VIOLATION", "Malformed JSON"),
]


@pytest.fixture(scope="module")
def labelled(spark):
    payloads = [c[0] for c in CASES]
    out = label_records(envelopes(spark, payloads), collapse=False)
    return {r["offset"]: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_single_record(labelled, i):
    _, status, reason = CASES[i]
    row = labelled[i]
    assert (row["quality_status"], row["quality_reason"]) == (status, reason)


def test_lenient_fields_survive_strict_failure(labelled):
    row = labelled[len(CASES) - 1]
    assert row["transaction_id"] == "T1" and row["amount"] == 250.5


def test_number_in_string_field_becomes_text(spark):
    out = label_records(envelopes(spark, [record(customer_id=4821)]), collapse=False).first()
    assert out["customer_id"] == "4821"
    assert out["quality_status"] == "VALID"
