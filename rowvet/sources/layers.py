"""The output layers under one root: Bronze, Silver, quality results, metrics, seen keys.

Record layers (Bronze, Silver, quality results) are Parquet; Silver and quality results have
the fields of the caller's record schema.  Every write goes to a folder of its own, however many
batches it holds, and then notes in the layer's ``batches`` table which batches it wrote.  Readers take each
batch from its latest write, so writing a batch again, after a retry or a replay, leaves the layer
as if it ran once and never touches other batches.  A write that was cut short is not noted and
never read.

Metrics (one row per batch), seen keys (one row per key) and offsets (one row per
topic partition and batch) are small-row, append-only tables, so a batch adds one file instead of a partition folder per
batch.  They resolve on read: the latest metrics row of each batch wins, and a
key keeps its smallest first batch; writers also skip keys already present, so a
replayed batch adds nothing.

Append-only layers gather many small files.  ``compact`` rewrites one into a new version of
its folder, ``v1``, ``v2`` and so on.  A version counts once Spark has marked it as complete, which is
a single step: readers and writers then use it, and until then the one before.

Readers use the declared schema, read only ``*.parquet`` files (so files of
other writers and uncommitted task output are ignored), and get zero rows, not an
error, for a missing layer.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowvet.schemas import (
    BRONZE_SCHEMA, LINEAGE, METRICS_SCHEMA, OFFSETS_SCHEMA, SEEN_KEYS_SCHEMA, TRANSACTION_SCHEMA,
    quality_results_schema, silver_schema,
)
from rowvet.session import child_names, folder_bytes, has_files, path_exists

ROWS_PER_FILE = 1_000_000
# Per-batch size tables up to this many rows are broadcast.
MAX_BROADCAST_BATCHES = 1_000_000

COMPACT_FILE_BYTES = 1 << 30

BRONZE = "bronze"
SILVER = "silver"
QUALITY_RESULTS = "quality_results"
METRICS = "metrics"
SEEN_KEYS = "seen_keys"
OFFSETS = "offsets"

LAYERS = (BRONZE, SILVER, QUALITY_RESULTS, METRICS, SEEN_KEYS, OFFSETS)
RECORD_LAYERS = (BRONZE, SILVER, QUALITY_RESULTS)

_WRITTEN_AT = "written_at"
_WRITE = "write"
_BATCHES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.IntegerType()),
        T.StructField(_WRITE, T.StringType()),
        T.StructField(_WRITTEN_AT, T.TimestampType()),
    ]
)


def cluster_by_batch(df: DataFrame, sizes: DataFrame, batch: str = "batch_id",
                     rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Repartition so each output file holds one batch and about ``rows_per_file`` rows.

    ``sizes`` holds ``(batch, total_records)``, one row per batch, and is broadcast:
    it grows with the number of batches, not with the rows.
    """
    parts = sizes.select(
        F.col(batch), F.greatest(F.ceil(F.col("total_records") / F.lit(rows_per_file)), F.lit(1)).alias("__parts")
    )
    stats = parts.agg(F.sum("__parts").alias("groups"), F.count(F.lit(1)).alias("batches")).first()
    groups, batches = int(stats["groups"] or 1), int(stats["batches"] or 0)
    # A fixed task count: adaptive coalescing would otherwise pack many small
    # batches into one task, which then writes every batch folder alone.
    tasks = max(1, min(groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    ident = [c for c in LINEAGE if c in df.columns] or df.columns
    per_batch = F.broadcast(parts) if batches <= MAX_BROADCAST_BATCHES else parts
    with_parts = df.join(per_batch, batch, "left")
    salted = with_parts.withColumn("__split", F.pmod(F.xxhash64(*ident), F.coalesce("__parts", F.lit(1))))
    return salted.repartition(tasks, batch, "__split").drop("__parts", "__split")


def write_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Replace the ``partition`` values present in ``df`` under ``path``; keep the rest."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a layer with its declared schema; empty with that schema when absent."""
    if not has_files(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).option("pathGlobFilter", "*.parquet").parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


@dataclass(frozen=True)
class Layers:
    """The layers of one output root, for records with the fields of ``record``."""

    spark: SparkSession
    root: str
    record: T.StructType = TRANSACTION_SCHEMA

    def schema(self, layer: str) -> T.StructType:
        if layer == SILVER:
            return silver_schema(self.record)
        if layer == QUALITY_RESULTS:
            return quality_results_schema(self.record)
        return {BRONZE: BRONZE_SCHEMA, METRICS: METRICS_SCHEMA, SEEN_KEYS: SEEN_KEYS_SCHEMA, OFFSETS: OFFSETS_SCHEMA}[layer]

    def path(self, layer: str) -> str:
        """The folder that holds the layer; for an append-only one, its newest complete version."""
        folder = f"{self.root.rstrip('/')}/{layer}"
        if layer in RECORD_LAYERS:
            return f"{folder}/records"
        return f"{folder}/v{max(self._versions(folder, complete=True), default=0)}"

    def _versions(self, folder: str, complete: bool) -> list[int]:
        # The first version grows batch by batch; every other one is written whole.
        names = child_names(self.spark, folder)
        found = [int(name[1:]) for name in names if name[:1] == "v" and name[1:].isdigit()]
        return [v for v in found if not complete or v == 0 or path_exists(self.spark, f"{folder}/v{v}/_SUCCESS")]

    def compact(self, layer: str, file_bytes: int = COMPACT_FILE_BYTES) -> None:
        """Rewrite an append-only layer into files of about ``file_bytes``, one if it is smaller.

        Readers see the same rows before and after.  Whatever interrupts the rewrite, the version
        before stays in use.  Nothing may be appended meanwhile: call this between
        micro-batches, or let the monitor do it.  Earlier versions are left for readers that
        still use them, and for the storage's own clean-up.
        """
        if layer in RECORD_LAYERS:
            raise ValueError(f"{layer} is not append-only")
        old = self.path(layer)
        if not has_files(self.spark, old):
            return
        files = folder_bytes(self.spark, old) // file_bytes + 1
        folder = f"{self.root.rstrip('/')}/{layer}"
        new = max(self._versions(folder, complete=False)) + 1
        rows = self._resolved(layer)
        (rows.coalesce(1) if files == 1 else rows.repartition(files)).write.parquet(f"{folder}/v{new}")

    @property
    def checkpoint(self) -> str:
        return f"{self.root.rstrip('/')}/_checkpoint"

    def _batches(self, layer: str) -> str:
        """The table of which write holds which batch of a record layer."""
        return f"{self.root.rstrip('/')}/{layer}/batches"

    def write_records(self, layer: str, rows: DataFrame) -> DataFrame:
        """Write whole batches to a record layer, replacing these batches; returns them as stored."""
        write = uuid.uuid4().hex
        path = f"{self.path(layer)}/{_WRITE}={write}"
        rows.write.parquet(path)
        stored = self.spark.read.schema(self.schema(layer)).parquet(path)
        batches = stored.select("batch_id").distinct().select("batch_id", F.lit(write).alias(_WRITE), F.current_timestamp().alias(_WRITTEN_AT))
        batches.coalesce(1).write.mode("append").parquet(self._batches(layer))
        return stored

    def _records(self, layer: str) -> DataFrame:
        """The rows of a record layer, each batch from its latest write."""
        schema = self.schema(layer)
        batches = read_parquet(self.spark, self._batches(layer), _BATCHES_SCHEMA)
        latest = batches.groupBy("batch_id").agg(F.max_by(_WRITE, _WRITTEN_AT).alias(_WRITE))
        rows = read_parquet(self.spark, self.path(layer), T.StructType([*schema.fields, _BATCHES_SCHEMA[_WRITE]]))
        current = (rows["batch_id"].eqNullSafe(latest["batch_id"])) & (rows[_WRITE] == latest[_WRITE])
        return rows.join(latest, current, "left_semi").select(*schema.fieldNames())

    def write(self, layer: str, df: DataFrame, fresh: bool = False) -> None:
        """Write ``df`` to ``layer``.  For seen keys, ``fresh=True`` means the caller has
        already removed keys present in the layer; otherwise they are removed here."""
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema(layer).fields])
        if layer == METRICS:
            stamp = F.current_timestamp().alias(_WRITTEN_AT)
            rows.select("*", stamp).write.mode("append").parquet(self.path(layer))
        elif layer == SEEN_KEYS:
            if not fresh and has_files(self.spark, self.path(layer)):
                # An earlier batch may arrive later; its smaller number must still be stored.
                stored = self.read_raw(SEEN_KEYS).select(F.col("key").alias("_key"), F.col("first_batch_id").alias("_first"))
                known = (F.col("key") == F.col("_key")) & (F.col("_first") <= F.col("first_batch_id"))
                rows = rows.join(stored, known, "left_anti")
            rows.write.mode("append").parquet(self.path(layer))
        elif layer == OFFSETS:
            rows.write.mode("append").parquet(self.path(layer))
        else:
            self.write_records(layer, rows)

    def read(self, layer: str) -> DataFrame:
        return self._resolved(layer).select(*self.schema(layer).fieldNames())

    def _resolved(self, layer: str) -> DataFrame:
        """The rows that count, with all stored columns."""
        schema = self.schema(layer)
        if layer in RECORD_LAYERS:
            return self._records(layer)
        if layer == METRICS:
            stored = T.StructType(schema.fields + [T.StructField(_WRITTEN_AT, T.TimestampType())])
            rows = read_parquet(self.spark, self.path(layer), stored)
            latest = F.max_by(F.struct(*stored.fieldNames()), F.col(_WRITTEN_AT)).alias("m")
            return rows.groupBy("batch_id").agg(latest).select("m.*")
        rows = read_parquet(self.spark, self.path(layer), schema)
        if layer == SEEN_KEYS:
            return rows.groupBy("key").agg(F.min("first_batch_id").alias("first_batch_id"))
        return rows

    def read_raw(self, layer: str) -> DataFrame:
        """Stored rows without read-time resolution (for inspection)."""
        schema = self.schema(layer)
        return read_parquet(self.spark, self.path(layer), schema)

    def has_output(self) -> bool:
        return any(has_files(self.spark, f"{self.root.rstrip('/')}/{layer}") for layer in LAYERS)

    # -- taking over an earlier deployment ---------------------------------
    @property
    def earlier_keys(self) -> str:
        """The seen keys that a stream on this root starts with."""
        return f"{self.root.rstrip('/')}/taken_over/keys"

    def hand_over(self) -> None:
        """Note what a stream needs to continue these layers."""
        self.read(SEEN_KEYS).write.parquet(self.earlier_keys)
        last = self.read(BRONZE).agg(F.coalesce(F.max("batch_id") + 1, F.lit(0)).alias("first_batch"))
        last.write.parquet(f"{self.root.rstrip('/')}/taken_over/start")

    def first_batch(self) -> int | None:
        """The first batch number of a stream on layers that were taken over, else None."""
        path = f"{self.root.rstrip('/')}/taken_over/start"
        return self.spark.read.parquet(path).first()[0] if path_exists(self.spark, f"{path}/_SUCCESS") else None
