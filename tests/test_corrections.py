"""Corrected payloads: made-up cases, and laws over the landed records."""

import json

import pytest
from pyspark.sql import functions as F

from rowvet.operators.corrections import parse_corrected
from rowvet.plans.operations_jobs import correct_records, label_corrected
from rowvet.schemas import TRANSACTION_FIELDS
from rowvet.sources.tables import table
from tests.helpers import BASE, envelopes, record

# Made-up payloads: what changes in the record, and its amount, method, status and schema message.
CASES = [
    (record(), 250.5, "UPI", "SUCCESS", None),
    (record(amount="1,234.50"), 1234.5, "UPI", "SUCCESS", None),
    (record(amount="-1234567"), -1234567.0, "UPI", "SUCCESS", None),
    (record(amount="12,5"), None, "UPI", "SUCCESS", None),
    (record(amount="12.5\n"), None, "UPI", "SUCCESS", None),
    (record(amount="1e5"), None, "UPI", "SUCCESS", None),
    (record(payment_method=" upi\n", status="\tpending "), 250.5, "UPI", "PENDING", None),
    (record(payment_method="BITCOIN", status="SUCC ESS"), 250.5, "BITCOIN", "SUCC ESS", None),
    (record(drop=["amount"], Amount=7), 7.0, "UPI", "SUCCESS", None),
    (record(drop=["amount"], Amount=123456789012.5), 123456789012.5, "UPI", "SUCCESS", None),
    (record(drop=["amount"], AMOUNT="1,000"), 1000.0, "UPI", "SUCCESS", None),
    (record(drop=["amount"], Amount=7, AMOUNT=8), None, "UPI", "SUCCESS", "Missing fields: amount"),
    (record(Amount=7), 250.5, "UPI", "SUCCESS", "Unexpected fields: Amount"),
    (record(drop=["status"], Status="failed", extra=1), 250.5, "UPI", "FAILED", "Unexpected fields: extra"),
    (record(payment_method="upi")[:-1], None, None, None, "Malformed JSON"),
    (record(payment_method="upi") + " x", 250.5, "upi", "SUCCESS", "Malformed JSON"),
    (None, None, None, None, "Malformed JSON"),
]


def test_cases(spark):
    got = parse_corrected(envelopes(spark, [c[0] for c in CASES])).orderBy("offset").collect()
    for case, r in zip(CASES, got, strict=True):
        assert (r.amount, r.payment_method, r.status, r.schema_error) == case[1:], case[0]


def test_a_name_corrected_into_the_key_makes_duplicates(spark):
    moved = json.dumps({("Transaction_ID" if k == "transaction_id" else k): v for k, v in BASE.items()})
    got = label_corrected(envelopes(spark, [record(), moved], batch_ids=[0, 1])).orderBy("offset").collect()
    assert [(r.old_status, r.quality_status, r.corrected) for r in got] == [
        ("VALID", "VALID", False), ("SCHEMA_VIOLATION", "DUPLICATE", True),
    ]


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_every_record_stays_and_correcting_again_changes_nothing(spark, data_root, size):
    landed = table(spark, f"{data_root}/{size}", "bronze_landing")
    got = correct_records(spark, f"{data_root}/{size}").persist()
    assert got.count() == landed.select("topic", "partition", "offset").distinct().count()
    assert got.where("old_status = 'VALID' and corrected").isEmpty()
    well_formed = got.where(~F.col("quality_reason").contains("Malformed JSON") & ~F.col("quality_reason").contains("fields: "))
    again = well_formed.select("topic", "partition", "offset", "timestamp", "batch_id",
                               F.to_json(F.struct(*TRANSACTION_FIELDS), {"ignoreNullFields": "false"}).alias("raw_json"))
    fields = ["offset", "partition", *TRANSACTION_FIELDS]
    assert parse_corrected(again).select(fields).exceptAll(well_formed.select(fields)).isEmpty()
