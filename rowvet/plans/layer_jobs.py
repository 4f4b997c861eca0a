"""Jobs that write the output layers and read them back.

Outputs go to a new folder under the session's checkpoint folder for each run,
so reruns never collide; the returned DataFrame reads the written layer back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowvet.functions.clock import utc_now_iso
from rowvet.operators import duplicates as D
from rowvet.operators import reports as R
from rowvet.operators.payload import to_json_payload
from rowvet.operators.rules import DEFAULT_RULES
from rowvet.plans.checks import labelled_landing
from rowvet.plans.labelling import to_quality_results, to_silver
from rowvet.plans.table_job import reprocess_bronze as rebuild
from rowvet.schemas import LINEAGE, TRANSACTION_FIELDS
from rowvet.session import run_folder
from rowvet.sources import layers as L
from rowvet.sources.tables import table


def rebuild_layers(spark: SparkSession, folder: str, name: str, model=None) -> L.Layers:
    """Rebuild all layers from bronze_landing under a new run folder."""
    return rebuild(table(spark, folder, "bronze_landing"), run_folder(spark, name), model=model)


def reprocess_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all layers from bronze_landing, twice (the rerun must change nothing); read Silver back."""
    layers = rebuild_layers(spark, folder, "reprocess_bronze")
    rebuild(table(spark, folder, "bronze_landing"), layers.root)
    return layers.read(L.SILVER)


def scan_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Silver of a rebuilt root, read back with its declared schema."""
    return rebuild_layers(spark, folder, "scan_layers").read(L.SILVER)


def report_score_trend(spark: SparkSession, folder: str) -> DataFrame:
    return R.score_trend(rebuild_layers(spark, folder, "report_score_trend").read(L.METRICS))


def _replay_last_batch(layers: L.Layers, layer: str, rows: DataFrame) -> None:
    """Write every batch, then the last batch once more, as a retried micro-batch would."""
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        layers.write(layer, rows)
        last = rows.agg(F.max("batch_id")).first()[0]
        if last is not None:
            layers.write(layer, rows.where(F.col("batch_id") == last))
    finally:
        rows.unpersist()


def sink_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Write Silver batch by batch, write the last batch again, and read the layer back."""
    layers = L.Layers(spark, run_folder(spark, "sink_silver"))
    _replay_last_batch(layers, L.SILVER, to_silver(labelled_landing(spark, folder)))
    return layers.read(L.SILVER)


def sink_quality_results(spark: SparkSession, folder: str) -> DataFrame:
    """Write quality results batch by batch, write the last batch again, and read them back."""
    layers = L.Layers(spark, run_folder(spark, "sink_quality_results"))
    _replay_last_batch(layers, L.QUALITY_RESULTS, to_quality_results(labelled_landing(spark, folder)))
    return layers.read(L.QUALITY_RESULTS)


def sink_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Write per-batch metrics stamped with the UTC time, rewrite the last batch, and read them back."""
    layers = L.Layers(spark, run_folder(spark, "sink_metrics"))
    metrics = R.batch_metrics(labelled_landing(spark, folder), DEFAULT_RULES, stamp=utc_now_iso)
    _replay_last_batch(layers, L.METRICS, metrics)
    return layers.read(L.METRICS)


def merge_seen_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Seen keys of all landed batches, written, then the last batch merged again."""
    from rowvet.plans.checks import ID_ONLY
    from rowvet.operators.payload import parse_payload

    layers = L.Layers(spark, run_folder(spark, "merge_seen_keys"))
    records = parse_payload(table(spark, folder, "bronze_landing"), ID_ONLY)
    layers.write(L.SEEN_KEYS, D.merge_seen_keys(records))
    seen = layers.read(L.SEEN_KEYS)
    last = records.agg(F.max("batch_id")).first()[0]
    again = D.new_seen_keys(records.where(F.col("batch_id") == last), seen)
    layers.write(L.SEEN_KEYS, again)
    return layers.read(L.SEEN_KEYS)


def publish_json(records: DataFrame, path: str | None = None, fields=TRANSACTION_FIELDS,
                 kafka_servers: str | None = None, topic: str | None = None) -> DataFrame:
    """Serialise ``fields`` of each record as one JSON object (nulls kept) and publish it.

    With ``kafka_servers`` each payload becomes one message of ``topic`` (Spark's
    Kafka sink); otherwise payloads are written one per line to a new folder
    ``path`` (an existing folder is an error, never overwritten).
    """
    out = to_json_payload(records, fields).select(*LINEAGE, "payload")
    if kafka_servers:
        (
            out.select(F.col("payload").alias("value")).write.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers).option("topic", topic).save()
        )
    else:
        out.select("payload").write.text(path)
    return out


def sink_json_records(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every Silver record's seven fields as one JSON line; returns lineage and payload."""
    path = run_folder(spark, "sink_json_records")
    return publish_json(to_silver(labelled_landing(spark, folder)), path)
