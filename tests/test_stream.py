"""The monitor stream: equals the table path, resumes from its checkpoint, refuses a used root."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowvet.operators.reports import batch_metrics
from rowvet.plans.labelling import label_records, to_silver
from rowvet.schemas import BRONZE_SCHEMA, MESSAGE_SCHEMA
from rowvet.sources import layers as L
from rowvet.sources.tables import table
from rowvet.streaming.monitor import Monitor


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def _stage(df, folder, parts):
    for i, part in enumerate(parts):
        df.where(part).coalesce(1).write.parquet(f"{folder}/arrival-{i:03d}")


def test_landing_replay_equals_table_path(spark, small, scratch):
    bronze = table(spark, small, "bronze_landing").where(F.col("batch_id") < 120)
    _stage(bronze, scratch + "/in", [F.col("batch_id") < 40, (F.col("batch_id") >= 40) & (F.col("batch_id") < 80),
                                     F.col("batch_id") >= 80])
    source = spark.readStream.schema(BRONZE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(scratch + "/in/*")
    layers = Monitor(spark, scratch + "/out", batch_column="batch_id").run_available(source)
    cols = ["topic", "partition", "offset", "batch_id", "quality_status", "quality_reason"]
    expected = label_records(bronze)
    assert _rows(layers.read(L.SILVER), cols) == _rows(expected, cols)
    m_cols = ["batch_id", "total_records", "valid_records", "invalid_records", "duplicate_records",
              "schema_violations", "anomalies", "quality_score"]
    assert _rows(layers.read(L.METRICS), m_cols) == _rows(batch_metrics(expected), m_cols)


def test_used_root_without_checkpoint_is_refused(spark, small, scratch):
    bronze = table(spark, small, "bronze_landing").where(F.col("batch_id") < 5)
    L.Layers(spark, scratch).write(L.SILVER, to_silver(label_records(bronze)))
    os.makedirs(scratch + "/inbox")
    source = spark.readStream.schema(MESSAGE_SCHEMA).parquet(scratch + "/inbox")
    with pytest.raises(RuntimeError):
        Monitor(spark, scratch).start(source)


def test_empty_batch_writes_nothing(spark, small, scratch):
    monitor = Monitor(spark, scratch, batch_column="batch_id")
    monitor.process_batch(table(spark, small, "bronze_landing").where(F.lit(False)), 0)
    assert not monitor.layers.has_output()
