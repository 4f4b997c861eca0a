"""Jobs for the people who run the checks: trusted records, lost messages, rule changes, senders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowvet.operators.conflicts import key_conflicts
from rowvet.operators.corrections import parse_corrected
from rowvet.operators.customers import CUSTOMER_FEATURES, customer_features
from rowvet.operators.configs import validate_configs
from rowvet.operators.duplicates import flag_duplicates
from rowvet.operators.field_history import field_history
from rowvet.operators.iforest import IsolationForest, IsolationForestModel
from rowvet.operators.impact import status_changes
from rowvet.operators.offsets import offset_gaps
from rowvet.operators.payload import collapse_copies, decode_envelope, parse_payload
from rowvet.operators.reports import problem_shares
from rowvet.operators.rules import apply_rule_set, label
from rowvet.operators.trusted import ARRIVAL, quarantined_records, trusted_records
from rowvet.plans.checks import labelled_landing
from rowvet.plans.labelling import check_records, label_records, to_silver
from rowvet.schemas import ENVELOPE, LINEAGE, TRANSACTION_FIELDS
from rowvet.session import run_folder
from rowvet.sources.tables import table


def all_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """The landed history and the topic's messages as envelopes."""
    landed = table(spark, folder, "bronze_landing").select(*ENVELOPE)
    return landed.union(decode_envelope(table(spark, folder, "txn_messages")).select(*ENVELOPE))


def publish_trusted_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Write one trusted row per transaction of both deployments, and the rest to quarantine.

    The run folder gets the tables ``records`` (every record checked), ``trusted`` and
    ``quarantine``; the trusted one is returned.
    """
    out = run_folder(spark, "trusted-transactions")
    checked = label(check_records(all_envelopes(spark, folder))).select(*TRANSACTION_FIELDS, *ARRIVAL, "quality_status", "quality_reason")
    collapse_copies(checked).write.parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    trusted_records(records, "transaction_id", [*TRANSACTION_FIELDS, *LINEAGE, "timestamp"]).write.parquet(f"{out}/trusted")
    trusted = spark.read.parquet(f"{out}/trusted")
    quarantined = quarantined_records(records, trusted, "transaction_id")
    quarantined.select("transaction_id", *LINEAGE, "timestamp", "quality_reason").write.parquet(f"{out}/quarantine")
    return trusted


def offset_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of offsets that neither the landed history nor the topic holds."""
    columns = [*LINEAGE, "timestamp"]
    landed, topic = (table(spark, folder, name).select(*columns) for name in ("bronze_landing", "txn_messages"))
    return offset_gaps(landed.union(topic))


def rule_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Landed records by current status and status under each usable stored configuration."""
    usable = validate_configs(table(spark, folder, "rule_configs")).where("ok")
    lists = {r.config_id: {"payment_method": r.payment_methods, "status": r.statuses} for r in usable.collect()}
    return status_changes(labelled_landing(spark, folder), lists)


def quality_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Share of records with a problem per landed batch and customer."""
    return problem_shares(labelled_landing(spark, folder), "batch_id", "customer_id")


def transaction_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction IDs that stand for different payments, with the fields that differ."""
    parsed = parse_payload(all_envelopes(spark, folder)).select(*LINEAGE, "timestamp", *TRANSACTION_FIELDS)
    return key_conflicts(collapse_copies(parsed), TRANSACTION_FIELDS[0], TRANSACTION_FIELDS[1:])


def payload_field_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every field and JSON type that payloads carried, with first and last sight."""
    return field_history(all_envelopes(spark, folder))


def unusual_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose payments are unusual as a whole, by a saved forest over four features."""
    out = run_folder(spark, "unusual-customers")
    customer_features(labelled_landing(spark, folder)).write.parquet(f"{out}/features")
    customers = spark.read.parquet(f"{out}/features")
    forest = IsolationForest(features=CUSTOMER_FEATURES, identity=["customer_id"], n_trees=100, contamination=0.05, seed=42)
    forest.fit(customers).save(spark, f"{out}/model")
    saved = IsolationForestModel.load(spark, f"{out}/model")
    return saved.transform(customers, flag_col="unusual")


def label_corrected(bronze: DataFrame) -> DataFrame:
    """Silver rows of corrected records, with their status before and whether a field changed."""
    checked = apply_rule_set(parse_corrected(bronze)).drop("raw_json")
    new = to_silver(label(flag_duplicates(collapse_copies(checked))))
    before = F.struct(*TRANSACTION_FIELDS)
    old = label_records(bronze).select(*LINEAGE, F.col("quality_status").alias("old_status"), before.alias("_before"))
    joined = new.join(old, list(LINEAGE))
    return joined.select(*new.columns, "old_status", (~F.col("_before").eqNullSafe(before)).alias("corrected"))


def correct_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the landed records with corrected payloads as a layer of their own, and return it."""
    out = run_folder(spark, "corrected-records")
    label_corrected(table(spark, folder, "bronze_landing")).write.parquet(f"{out}/silver")
    return spark.read.parquet(f"{out}/silver")


# Reference SQL (DuckDB) for offset_gap_report.
OFFSET_GAPS_SQL = """
WITH held AS (
  SELECT topic, "partition", "offset", min("timestamp") AS seen
  FROM (SELECT topic, "partition", "offset", "timestamp" FROM bronze_landing
        UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM txn_messages)
  GROUP BY ALL
), steps AS (
  SELECT *, lag("offset") OVER w AS before, lag(seen) OVER w AS seen_before
  FROM held WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")
)
SELECT topic, "partition", before + 1 AS first_missing, "offset" - 1 AS last_missing,
       "offset" - before - 1 AS missing_records, seen_before, seen AS seen_after
FROM steps WHERE "offset" - before > 1
"""
