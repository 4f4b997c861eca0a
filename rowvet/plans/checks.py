"""Record-check jobs over the landing layer: each reads its tables from a folder.

Every job takes ``(spark, folder)`` where ``folder`` holds the input tables as
``<name>.parquet``, and returns a DataFrame without collecting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowvet.operators import duplicates as D
from rowvet.operators.payload import check_schema as add_schema_error
from rowvet.operators.payload import collapse_copies, decode_envelope as decode, parse_payload as parse
from rowvet.operators.reports import batch_metrics as metrics_of
from rowvet.operators.rules import DEFAULT_RULES, apply_rule_set as apply_rules, check_missing as add_missing
from rowvet.plans.labelling import label_records as label_all, to_silver
from rowvet.schemas import LINEAGE, TRANSACTION_SCHEMA
from rowvet.sources.tables import table

ID_ONLY = T.StructType([T.StructField("transaction_id", T.StringType())])


def landed_records(spark: SparkSession, folder: str) -> DataFrame:
    """bronze_landing with retried copies collapsed: one row per (topic, partition, offset)."""
    return collapse_copies(table(spark, folder, "bronze_landing"))


def parsed_records(spark: SparkSession, folder: str, schema: T.StructType = TRANSACTION_SCHEMA) -> DataFrame:
    """The payload fields of each landed record; payload texts are parsed first and not shuffled."""
    return collapse_copies(parse(table(spark, folder, "bronze_landing"), schema).drop("raw_json"))


def labelled_landing(spark: SparkSession, folder: str, scope: str = D.PRIOR_BATCH) -> DataFrame:
    """label_records of bronze_landing with its check columns (no model)."""
    return label_all(table(spark, folder, "bronze_landing"), DEFAULT_RULES, scope)


def decode_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Message rows of txn_messages as envelopes, re-delivered copies included."""
    return decode(table(spark, folder, "txn_messages"))


def bronze_retry_copies_removed(spark: SparkSession, folder: str) -> DataFrame:
    """bronze_landing with one row per record; all columns unchanged."""
    return landed_records(spark, folder)


def check_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Schema message of each landed record: malformed JSON, missing keys, unexpected keys, or null."""
    out = add_schema_error(table(spark, folder, "bronze_landing"))
    return collapse_copies(out.select(*LINEAGE, "schema_error"))


def parse_payload(spark: SparkSession, folder: str) -> DataFrame:
    """The seven transaction fields of each landed record, read leniently, with lineage and batch."""
    return parsed_records(spark, folder).select(*LINEAGE, "batch_id", *TRANSACTION_SCHEMA.fieldNames())


def check_missing(spark: SparkSession, folder: str) -> DataFrame:
    """The first null transaction field of each landed record, in schema order."""
    return add_missing(parsed_records(spark, folder)).select(*LINEAGE, "missing_field")


def _flag_only(spark: SparkSession, folder: str, flag: str) -> DataFrame:
    rule = next(r for r in (*DEFAULT_RULES.invalid, *DEFAULT_RULES.anomalies) if r.flag == flag)
    return parsed_records(spark, folder).select(*LINEAGE, rule.expr().alias(flag))


def check_amount_range(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each landed record's amount is zero or negative."""
    return _flag_only(spark, folder, "invalid_amount")


def check_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each landed record's payment method is outside the allowed list."""
    return _flag_only(spark, folder, "invalid_payment_method")


def check_status_value(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each landed record's status is outside the allowed list."""
    return _flag_only(spark, folder, "invalid_status")


def check_high_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each landed record's amount is above the anomaly bound (NaN counts as above)."""
    return _flag_only(spark, folder, "amount_anomaly")


def apply_rule_set(spark: SparkSession, folder: str) -> DataFrame:
    """All rule columns of the default rule set for each landed record, in one projection."""
    out = apply_rules(parsed_records(spark, folder), DEFAULT_RULES)
    return out.select(
        *LINEAGE, *TRANSACTION_SCHEMA.fieldNames(), "missing_field",
        "invalid_amount", "invalid_payment_method", "invalid_status", "amount_anomaly",
    )


def quality_status(spark: SparkSession, folder: str) -> DataFrame:
    """The quality status of each landed record by fixed priority, without a model."""
    return labelled_landing(spark, folder).select(*LINEAGE, "batch_id", "quality_status")


def quality_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Every failed check of each landed record as one text, in fixed order."""
    return labelled_landing(spark, folder).select(*LINEAGE, "quality_reason")


def label_records(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows of the landing layer: fields, verdict, lineage and batch of every record."""
    return to_silver(labelled_landing(spark, folder))


def label_records_any_earlier(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows where any earlier record with the same ID, in arrival order, makes a duplicate."""
    return to_silver(labelled_landing(spark, folder, D.ANY_EARLIER))


def _ids(spark: SparkSession, folder: str) -> DataFrame:
    """Landed records with only the transaction ID parsed (a narrow JSON read)."""
    return parsed_records(spark, folder, ID_ONLY)


def flag_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each landed record's ID came in a strictly earlier batch."""
    out = D.flag_duplicates(_ids(spark, folder))
    return out.select(*LINEAGE, "batch_id", "transaction_id", "duplicate")


def flag_duplicates_any_earlier(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each landed record's ID came in any earlier record, in arrival order."""
    out = D.flag_duplicates(_ids(spark, folder), scope=D.ANY_EARLIER)
    return out.select(*LINEAGE, "batch_id", "transaction_id", "duplicate")


def distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null transaction IDs of each landed batch."""
    return D.distinct_keys(parse(table(spark, folder, "bronze_landing"), ID_ONLY))


def flag_history_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """txn_messages records (re-deliveries collapsed) against the landed history's IDs."""
    messages = parse(decode(table(spark, folder, "txn_messages")), ID_ONLY)
    records = collapse_copies(messages.drop("raw_json"))
    history = parse(table(spark, folder, "bronze_landing"), ID_ONLY)
    out = D.flag_history(records, history)
    return out.select(*LINEAGE, "transaction_id", "in_history", F.col("first_batch_id").cast("int"))


def _metrics(spark: SparkSession, folder: str) -> DataFrame:
    return metrics_of(labelled_landing(spark, folder))


def batch_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per landed batch, in total and by status."""
    return _metrics(spark, folder).select(
        "batch_id", "total_records", "valid_records", "invalid_records", "duplicate_records", "schema_violations"
    )


def batch_anomaly_count(spark: SparkSession, folder: str) -> DataFrame:
    """Records per landed batch carrying an anomaly flag, whatever their status."""
    return _metrics(spark, folder).select("batch_id", "anomalies")


def batch_quality_score(spark: SparkSession, folder: str) -> DataFrame:
    """The share of VALID records per landed batch, as a percentage."""
    return _metrics(spark, folder).select("batch_id", "quality_score")


def batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The per-batch metrics row (counts, anomalies, score) of the landing layer, in one pass."""
    return _metrics(spark, folder)
