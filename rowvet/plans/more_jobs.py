"""Jobs for rule configurations, the events rule set, approximate statistics,
fault injection and the report page."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowvet.operators import approx, faults
from rowvet.operators import reports as R
from rowvet.operators.configs import usable_config, validate_configs
from rowvet.operators.duplicates import flag_duplicates
from rowvet.operators.rules import (
    AllowedValuesRule, BoundRule, DEFAULT_RULES, RuleSet, VALID, apply_rule_set, label,
)
from rowvet.plans.checks import ID_ONLY, labelled_landing, parsed_records
from rowvet.plans.labelling import label_records, to_silver
from rowvet.schemas import LINEAGE, TRANSACTION_FIELDS
from rowvet.session import run_folder
from rowvet.sources.tables import table

BASE_CONFIG = "dq-2026-01-base"
WALLET_CONFIG = "dq-2026-02-wallet"
FAULT_SEED = 42

# The events rule set: values must be positive, event types come from a fixed list,
# values above 100000 are anomalies, and events repeat by event_id across days.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)
EVENT_TYPES = ("click", "view", "signup", "purchase", "error")
EVENT_RULES = RuleSet(
    key="event_id",
    fields=tuple(EVENT_SCHEMA.fieldNames()),
    invalid=(
        BoundRule("value", "<=", 0.0, "invalid_value", "Invalid value"),
        AllowedValuesRule("event_type", EVENT_TYPES, "invalid_event_type", "Invalid event_type"),
    ),
    anomalies=(BoundRule("value", ">", 100000.0, "value_anomaly", "High value anomaly"),),
    duplicate_reason="Duplicate event_id",
)


def rule_config_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored rule configuration, validated: usable, or quarantined with its first problem."""
    return validate_configs(table(spark, folder, "rule_configs")).select(
        "config_id", "published_at", "ok", "error", "payment_methods", "statuses", "min_amount", "max_amount"
    )


def rules_from_config(spark: SparkSession, folder: str, config_id: str) -> tuple[RuleSet, dict]:
    """The default rule set with a stored configuration's value lists, and the configuration."""
    config = usable_config(table(spark, folder, "rule_configs"), config_id)
    return DEFAULT_RULES.with_config(config), config


def apply_rule_set_from_config(spark: SparkSession, folder: str, config_id: str = WALLET_CONFIG) -> DataFrame:
    rules, _ = rules_from_config(spark, folder, config_id)
    out = label_records(table(spark, folder, "bronze_landing"), rules)
    return out.select(*LINEAGE, "quality_status", "quality_reason")


def events_rule_check(spark: SparkSession, folder: str) -> DataFrame:
    """The same checks on events: batch = whole days of ts since 1970-01-01, repeats kept."""
    events = table(spark, folder, "events")
    batch = F.datediff(F.to_date(F.col("ts")), F.lit("1970-01-01").cast("date")).cast("int")
    staged = apply_rule_set(events.withColumn("batch_id", batch), EVENT_RULES)
    flagged = flag_duplicates(staged, "event_id", "batch_id", identity=staged.columns)
    return label(flagged, EVENT_RULES).select("event_id", "batch_id", "quality_status", "quality_reason")


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct transaction IDs per landed batch and overall."""
    return approx.approx_distinct_keys(parsed_records(spark, folder, ID_ONLY))


def approx_duplicate_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Prior-batch duplicate flags from a Bloom filter: no misses, few false alarms."""
    out = approx.approx_flag_duplicates(parsed_records(spark, folder, ID_ONLY), seed=FAULT_SEED)
    return out.select(*LINEAGE, "batch_id", "transaction_id", "duplicate")


def clean_records(spark: SparkSession, folder: str) -> DataFrame:
    """The VALID records of the landing layer, with lineage, message time and batch."""
    silver = to_silver(labelled_landing(spark, folder))
    return silver.where(F.col("quality_status") == F.lit(VALID)).select(
        *LINEAGE, "timestamp", "batch_id", *TRANSACTION_FIELDS
    )


def written_clean_records(spark: SparkSession, folder: str) -> DataFrame:
    """The clean records, written once for jobs that read them several times."""
    path = run_folder(spark, "clean-records")
    clean_records(spark, folder).write.parquet(path)
    return spark.read.parquet(path)


def inject_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Clean records with one of customer, amount, method or location nulled."""
    out = faults.inject_missing(clean_records(spark, folder), FAULT_SEED)
    return out.select(*LINEAGE, "fault_field", *TRANSACTION_FIELDS)


def inject_invalid(spark: SparkSession, folder: str) -> DataFrame:
    """Clean records with one invalid value each."""
    out = faults.inject_invalid(clean_records(spark, folder), FAULT_SEED)
    return out.select(*LINEAGE, "fault_kind", *TRANSACTION_FIELDS)


def inject_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Clean records as JSON with one expected key removed or an unexpected key added."""
    out = faults.inject_schema_drift(clean_records(spark, folder), FAULT_SEED)
    return out.select(*LINEAGE, "fault_kind", "payload")


def inject_outlier(spark: SparkSession, folder: str) -> DataFrame:
    """Clean records with a high outlier amount."""
    return faults.inject_outlier(clean_records(spark, folder), FAULT_SEED).select(*LINEAGE, *TRANSACTION_FIELDS)


def inject_duplicate(spark: SparkSession, folder: str) -> DataFrame:
    """Clean records, a share of them replaced by copies of earlier records."""
    out = faults.inject_duplicate(written_clean_records(spark, folder), 0.02, FAULT_SEED)
    return out.select(*LINEAGE, "batch_id", "copied", *TRANSACTION_FIELDS)


def fault_mix(spark: SparkSession, folder: str, config_id: str = BASE_CONFIG) -> DataFrame:
    """Clean records with one outcome each, drawn at a stored configuration's fault rates."""
    _, config = rules_from_config(spark, folder, config_id)
    return faults.inject_fault_mix(written_clean_records(spark, folder), config["quality_injection_rates"], FAULT_SEED)


def inject_fault_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The fault mix with lineage, batch, outcome label and JSON payload."""
    return fault_mix(spark, folder).select(*LINEAGE, "batch_id", "issue_type", "payload")


def fault_detection_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Relabel injected records and count them per injected issue and resulting status."""
    mixed = fault_mix(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    envelopes = mixed.select(*LINEAGE, "timestamp", F.col("payload").alias("raw_json"), "batch_id", "issue_type")
    labelled = label_records(envelopes, collapse=False)
    return labelled.groupBy("issue_type", "quality_status").agg(F.count(F.lit(1)).alias("records"))


def fault_injection_run(spark: SparkSession, folder: str) -> DataFrame:
    """Corrupt the clean records at the base configuration's rates and publish them as JSON lines."""
    mixed = fault_mix(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    path = run_folder(spark, "fault_injection_run")
    # The payloads already carry their faults; publish them as they are, one per line.
    mixed.select("payload").write.text(path + "/records")
    return mixed.select(*LINEAGE, "issue_type", "payload")


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh every report panel from rebuilt layers labelled with a trained model.

    Each panel is written as a table of its own under ``panels`` of the run folder.
    Returns their rows: the panel's name and the row as JSON (null values left out).
    """
    from rowvet.plans.layer_jobs import rebuild_layers
    from rowvet.plans.model_jobs import saved_amount_model
    from rowvet.sources import layers as L

    model, _ = saved_amount_model(spark, folder, "dashboard_model")
    layers = rebuild_layers(spark, folder, "dashboard", model=model)
    silver, metrics = layers.read(L.SILVER), layers.read(L.METRICS)
    panels = {
        "kpis": R.kpis(silver),
        "status_distribution": R.status_distribution(silver),
        "score_trend": R.score_trend(metrics),
        "model_anomalies": R.ml_anomalies(silver),
        "problem_rows": R.problem_rows(silver),
        "recent": R.recent(silver, 20),
    }
    for name, df in panels.items():
        df.write.parquet(f"{layers.root}/panels/{name}")
    contents = [
        spark.read.parquet(f"{layers.root}/panels/{name}").select(F.lit(name).alias("panel"), F.to_json(F.struct("*")).alias("content"))
        for name in panels
    ]
    return reduce(DataFrame.union, contents)


# Reference SQL (DuckDB) for events_rule_check, over the events table.
EVENTS_RULE_CHECK_SQL = """
WITH e AS (
  SELECT event_id, ts, user_id, event_type, value, props,
         CAST(datediff('day', DATE '1970-01-01', CAST(ts AS DATE)) AS INTEGER) AS batch_id
  FROM events
), firsts AS (
  SELECT event_id, min(batch_id) AS first_batch
  FROM e WHERE event_id IS NOT NULL AND batch_id IS NOT NULL GROUP BY event_id
), f AS (
  SELECT e.event_id, e.batch_id,
    coalesce(e.batch_id > firsts.first_batch, false) AS duplicate,
    CASE WHEN e.event_id IS NULL THEN 'event_id' WHEN e.ts IS NULL THEN 'ts'
         WHEN e.user_id IS NULL THEN 'user_id' WHEN e.event_type IS NULL THEN 'event_type'
         WHEN e.value IS NULL THEN 'value' WHEN e.props IS NULL THEN 'props' END AS missing_field,
    coalesce(e.value <= 0, false) AS invalid_value,
    coalesce(e.event_type NOT IN ('click', 'view', 'signup', 'purchase', 'error'), false) AS invalid_event_type,
    coalesce(e.value > 100000 OR isnan(e.value), false) AS value_anomaly
  FROM e LEFT JOIN firsts ON e.event_id = firsts.event_id
)
SELECT event_id, batch_id,
  CASE WHEN duplicate THEN 'DUPLICATE'
       WHEN missing_field IS NOT NULL OR invalid_value OR invalid_event_type THEN 'INVALID'
       WHEN value_anomaly THEN 'ANOMALY' ELSE 'VALID' END AS quality_status,
  concat_ws(', ',
    CASE WHEN duplicate THEN 'Duplicate event_id' END,
    CASE WHEN missing_field IS NOT NULL THEN 'Missing value: ' || missing_field END,
    CASE WHEN invalid_value THEN 'Invalid value' END,
    CASE WHEN invalid_event_type THEN 'Invalid event_type' END,
    CASE WHEN value_anomaly THEN 'High value anomaly' END) AS quality_reason
FROM f
"""
