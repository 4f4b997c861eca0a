"""Replay-safe layers: rewriting a batch changes nothing; missing layers read empty."""

import os

from pyspark.sql import functions as F

from rowvet.operators import duplicates as D
from rowvet.operators.reports import batch_metrics
from rowvet.plans.labelling import label_records, to_silver
from rowvet.schemas import SILVER_SCHEMA
from rowvet.sources import layers as L
from rowvet.sources.tables import table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_missing_layer_reads_empty_with_schema(spark, scratch):
    df = L.Layers(spark, scratch).read(L.SILVER)
    assert df.count() == 0 and df.schema == SILVER_SCHEMA


def test_rewriting_a_batch_changes_nothing(spark, small, scratch):
    labelled = label_records(table(spark, small, "bronze_landing"))
    silver = to_silver(labelled).where(F.col("batch_id") < 40)
    layers = L.Layers(spark, scratch)
    layers.write(L.SILVER, silver)
    once = _rows(layers.read(L.SILVER))
    layers.write(L.SILVER, silver.where(F.col("batch_id") == 7))
    assert _rows(layers.read(L.SILVER)) == once
    assert len(once) == silver.count()


def test_a_write_of_many_batches_makes_few_files(spark, small, scratch):
    silver = to_silver(label_records(table(spark, small, "bronze_landing"))).where("batch_id < 300").coalesce(2)
    layers = L.Layers(spark, scratch)
    layers.write(L.SILVER, silver)
    assert len(layers.read_raw(L.SILVER).inputFiles()) <= 2
    assert _rows(layers.read(L.SILVER)) == _rows(silver)


def test_a_write_cut_short_is_not_read(spark, small, scratch):
    silver = to_silver(label_records(table(spark, small, "bronze_landing"))).where("batch_id < 20")
    layers = L.Layers(spark, scratch)
    layers.write(L.SILVER, silver)
    silver.where("batch_id > 10").write.parquet(f"{layers.path(L.SILVER)}/write=cut-short")
    assert _rows(layers.read(L.SILVER)) == _rows(silver)


def test_metrics_keep_one_row_per_batch(spark, small, scratch):
    labelled = label_records(table(spark, small, "bronze_landing")).where(F.col("batch_id") < 40)
    layers = L.Layers(spark, scratch)
    layers.write(L.METRICS, batch_metrics(labelled, stamp="2026-01-01T00:00:00.000000+00:00"))
    layers.write(L.METRICS, batch_metrics(labelled.where("batch_id = 3"), stamp="2026-01-02T00:00:00.000000+00:00"))
    m = layers.read(L.METRICS)
    assert m.count() == m.select("batch_id").distinct().count()
    assert m.where("batch_id = 3").first().metric_timestamp.startswith("2026-01-02")


def test_seen_keys_remerge_adds_nothing(spark, small, scratch):
    records = label_records(table(spark, small, "bronze_landing"))
    layers = L.Layers(spark, scratch)
    layers.write(L.SEEN_KEYS, D.merge_seen_keys(records))
    before = _rows(layers.read_raw(L.SEEN_KEYS))
    layers.write(L.SEEN_KEYS, D.merge_seen_keys(records.where("batch_id = 5")))
    assert _rows(layers.read_raw(L.SEEN_KEYS)) == before


def test_compaction_keeps_rows_and_survives_interruption(spark, small, scratch):
    labelled = label_records(table(spark, small, "bronze_landing")).persist()
    layers = L.Layers(spark, scratch)

    def append(part):
        layers.write(L.METRICS, batch_metrics(labelled.where(part), stamp="now"))
        layers.write(L.SEEN_KEYS, D.merge_seen_keys(labelled.where(part)))

    for part in ("batch_id < 100", "batch_id between 100 and 500", "batch_id between 100 and 500"):
        append(part)
    small_layers = (L.METRICS, L.SEEN_KEYS)
    before = {name: _rows(layers.read(name)) for name in small_layers}
    os.makedirs(f"{scratch}/metrics/v1/_temporary")  # what a rewrite leaves that was cut short
    for _ in range(2):
        for name in small_layers:
            layers.compact(name)
            assert _rows(layers.read(name)) == before[name]
            assert len(layers.read_raw(name).inputFiles()) == 1
    append("batch_id >= 400")
    assert _rows(layers.read(L.SEEN_KEYS)) == _rows(D.merge_seen_keys(labelled))
    assert _rows(layers.read(L.METRICS)) == _rows(batch_metrics(labelled, stamp="now"))
    labelled.unpersist()
