"""The monitor stream: every micro-batch is decoded, checked, labelled and written.

``Monitor.process_batch`` is the ``foreachBatch`` callback.  Per micro-batch:

1. message rows become envelopes; copies inside the batch collapse, and messages
   already landed in Bronze by an earlier batch are re-deliveries and are dropped.
   Only messages at or below the highest offset of earlier batches can be
   re-deliveries, so only those few are looked up in Bronze (with Kafka's in-order
   delivery they are exactly the re-deliveries);
2. an empty batch writes nothing at all;
3. Bronze is written before any labelling;
4. records are checked and labelled; a record is a duplicate when an earlier batch had
   its key, which the stream's key state tells (see ``key_state``).  Batches handed to
   ``process_batch`` without a stream look their keys up in the seen-keys layer;
5. Silver, quality results, metrics, new seen keys and offsets are written.

Every write replaces only the batch's own partitions or resolves to one row per
batch or key on read, so a batch re-run after a failure between two sinks ends
as if it ran once.  Batch ``b`` reads history with ``first_batch_id < b`` only,
so its own earlier attempt never makes its records duplicates.

Batches are numbered by the stream's own micro-batch id, after those of an earlier
deployment whose layers were taken over.  With ``batch_column`` they have the numbers in
that column (landed layers replayed as a stream); one micro-batch may then carry several
batches, and they have to arrive in order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rowvet.functions.clock import utc_now_iso
from rowvet.functions.text import decode_utf8
from rowvet.operators.duplicates import PRIOR_BATCH, flag_duplicates, merge_seen_keys
from rowvet.operators.payload import parse_payload
from rowvet.operators.reports import batch_metrics
from rowvet.operators.rules import DEFAULT_RULES, RuleSet, label
from rowvet.plans.labelling import check_records, to_quality_results, to_silver
from rowvet.schemas import BRONZE_SCHEMA, ENVELOPE, LINEAGE, SEEN_KEYS_SCHEMA, TRANSACTION_SCHEMA
from rowvet.session import has_files
from rowvet.sources import layers as L
from rowvet.streaming.key_state import KIND, flag_seen, split_rows, with_new_keys

# Largest number of batch keys broadcast for the history lookup.
BROADCAST_KEYS = 2_000_000
# Tasks that read and parse a micro-batch, for each core of the cluster.
TASKS_PER_CORE = 2


class Monitor:
    """Record checks over a stream, feeding the layers under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: RuleSet = DEFAULT_RULES,
        model_path: str | None = None,
        batch_column: str | None = None,
        clock: Callable[[], str] = utc_now_iso,
        key_state: bool = True,
        schema: T.StructType = TRANSACTION_SCHEMA,
        compact_every: int = 1000,
    ):
        self.spark = spark
        self.layers = L.Layers(spark, root, schema)
        self.schema = schema
        self.rules = rules
        self.model_path = model_path
        self.batch_column = batch_column
        self.clock = clock
        self.key_state = key_state
        self.compact_every = compact_every
        self.first_batch = 0
        self._marks: dict[tuple[str, int], int] = {}
        self._marked_to: int | None = None
        self._cached: list[DataFrame] = []
        self._model = None
        self._model_version = None

    # -- model -------------------------------------------------------------
    def model(self):
        """The saved model, reloaded when its version changes; None without a model."""
        if not self.model_path:
            return None
        from rowvet.operators.iforest import IsolationForestModel

        version = IsolationForestModel.saved_version(self.spark, self.model_path)
        if version is None:
            return None
        if version != self._model_version:
            self._model = IsolationForestModel.load(self.spark, self.model_path)
            self._model_version = version
        return self._model

    # -- one micro-batch ---------------------------------------------------
    def envelopes(self, batch_df: DataFrame, batch: int) -> DataFrame:
        """Envelope rows with ``batch_id``, copies collapsed and re-deliveries dropped."""
        env = self.decoded(batch_df)
        if self.batch_column:
            return self._without_copies(env)
        return self._drop_redelivered(self._without_copies(env.withColumn("batch_id", F.lit(batch))), batch)

    def _without_copies(self, env: DataFrame) -> DataFrame:
        """One row per record identity.  Copies are few, so they are looked up and no payload is shuffled.

        ``env`` must come from persisted rows, whose order stays the same.
        """
        rows = env.withColumn("__row", F.monotonically_increasing_id())
        same = rows.groupBy(*LINEAGE).agg(F.min("__row").alias("__kept"), F.count(F.lit(1)).alias("__n"))
        copied = same.where(F.col("__n") > 1).drop("__n").persist(StorageLevel.MEMORY_AND_DISK)
        self._cached.append(copied)
        n = copied.count()
        if n == 0:
            return env
        here = [rows[c].eqNullSafe(copied[c]) for c in LINEAGE]
        probe = F.broadcast(copied) if n <= BROADCAST_KEYS else copied
        return rows.join(probe, [*here, rows["__row"] > copied["__kept"]], "left_anti").drop("__row")

    def decoded(self, rows: DataFrame) -> DataFrame:
        """Message or envelope rows as envelopes, with ``batch_id`` if a column has the batches."""
        if "value" in rows.columns:
            rows = rows.withColumn("raw_json", decode_utf8(F.col("value")))
        batch = [F.col(self.batch_column).cast("int").alias("batch_id")] if self.batch_column else []
        return rows.select(*ENVELOPE, *batch)

    def highest_offsets(self, batch: int) -> dict[tuple[str, int], int]:
        """The highest offset of each topic partition before ``batch``.

        Read once from the layer, then kept up to date, one number per topic partition.
        """
        if self._marked_to is None or self._marked_to > batch:
            earlier = self.layers.read(L.OFFSETS).where(F.col("batch_id") < batch)
            rows = earlier.groupBy("topic", "partition").agg(F.max("max_offset")).collect()
            self._marks = {(topic, partition): offset for topic, partition, offset in rows}
            self._marked_to = batch
        return self._marks

    def _drop_redelivered(self, env: DataFrame, batch: int) -> DataFrame:
        marks = [(*place, offset) for place, offset in self.highest_offsets(batch).items()]
        if not marks:
            return env
        mark = self.spark.createDataFrame(marks, "topic string, partition int, __mark long")
        marked = env.join(F.broadcast(mark), ["topic", "partition"], "left")
        below = marked.where(F.col("offset") <= F.col("__mark"))
        candidates = below.select(*LINEAGE).persist(StorageLevel.MEMORY_AND_DISK)
        self._cached.append(candidates)
        n, low, high = candidates.agg(F.count("*"), F.min("offset"), F.max("offset")).first()
        if n == 0:
            return marked.drop("__mark")
        probe = F.broadcast(candidates) if n <= BROADCAST_KEYS else candidates
        landed = (
            self.layers.read(L.BRONZE)
            .where((F.col("batch_id") < batch) & F.col("offset").between(low, high))
            .select(*LINEAGE)
            .join(probe, list(LINEAGE), "left_semi").withColumn("__landed", F.lit(True))
        )
        fresh = marked.join(landed, list(LINEAGE), "left").where(F.col("__landed").isNull())
        return fresh.drop("__mark", "__landed")

    def history(self, records: DataFrame, first_batch: int) -> tuple[DataFrame, DataFrame]:
        """Seen keys matching the batch's keys: (all of them, those from batches before ``first_batch``)."""
        key = self.rules.key
        keys = records.where(F.col(key).isNotNull()).select(F.col(key).cast("string").alias("key")).distinct()
        keys = keys.persist(StorageLevel.MEMORY_AND_DISK)
        self._cached.append(keys)
        n_keys = keys.count()
        probe = F.broadcast(keys) if n_keys <= BROADCAST_KEYS else keys
        matched = self.layers.read_raw(L.SEEN_KEYS).join(probe, "key", "left_semi")
        matched = matched.groupBy("key").agg(F.min("first_batch_id").alias("first_batch_id"))
        matched = matched.persist(StorageLevel.MEMORY_AND_DISK)
        return matched, matched.where(F.col("first_batch_id") < F.lit(int(first_batch)))

    def label_batch(self, env: DataFrame, earlier: DataFrame | None, new_keys: DataFrame | None) -> DataFrame:
        checked = check_records(env, self.rules, self.schema).drop("raw_json")
        if new_keys is None:
            flagged = flag_duplicates(checked, self.rules.key, "batch_id", PRIOR_BATCH, history=earlier)
        else:
            flagged = flag_seen(checked, new_keys, self.rules.key)
            if self.batch_column:  # the batches of one micro-batch
                within = flag_duplicates(flagged, self.rules.key, "batch_id", PRIOR_BATCH, out="__within", occurrences=checked)
                flagged = within.withColumn("duplicate", F.col("duplicate") | F.col("__within")).drop("__within")
        model = self.model()
        if model is not None:
            from rowvet.operators.iforest import flag_anomalous_keys

            flagged = flag_anomalous_keys(flagged, model, self.rules.key, "batch_id")
        return label(flagged, self.rules)

    def write_outputs(self, labelled: DataFrame, matched: DataFrame, env: DataFrame) -> None:
        self.layers.write(L.SILVER, to_silver(labelled, self.schema))
        self.layers.write(L.QUALITY_RESULTS, to_quality_results(labelled, self.schema))
        self.layers.write(L.METRICS, batch_metrics(labelled, self.rules, stamp=self.clock))
        fresh = merge_seen_keys(labelled.where(~F.col("duplicate")), None, self.rules.key)
        if matched is not None:
            stored = matched.select(F.col("key").alias("_key"), F.col("first_batch_id").alias("_first"))
            known = (F.col("key").cast("string") == F.col("_key")) & (F.col("_first") <= F.col("first_batch_id"))
            fresh = fresh.join(stored, known, "left_anti")
        # A batch that runs again may append its keys again; readers keep the smallest
        # first batch of each.
        self.layers.write(L.SEEN_KEYS, fresh, fresh=True)
        if self.batch_column is None:
            marks = env.groupBy("topic", "partition", "batch_id").agg(F.max("offset").alias("max_offset")).collect()
            self.layers.write(L.OFFSETS, self.spark.createDataFrame(marks, "topic string, partition int, batch_id int, max_offset long"))
            for row in marks:  # one per topic partition
                place = (row["topic"], row["partition"])
                self._marks[place] = max(row["max_offset"], self._marks.get(place, row["max_offset"]))
                self._marked_to = row["batch_id"] + 1

    def process_batch(self, batch_df: DataFrame, epoch_id: int) -> None:
        if epoch_id and epoch_id % self.compact_every == 0:
            for layer in (L.METRICS, L.SEEN_KEYS, L.OFFSETS):
                self.layers.compact(layer)
        # Read once, so that the key state is asked once.
        batch_df = batch_df.persist(StorageLevel.MEMORY_AND_DISK)
        self._cached.append(batch_df)
        new_keys = matched = earlier = None
        try:
            if batch_df.isEmpty():
                return
            if KIND in batch_df.columns:
                batch_df, new_keys = split_rows(batch_df)
            rows = self.envelopes(batch_df, self.first_batch + int(epoch_id))
            if rows.isEmpty():
                return
            # Everything else starts from what Bronze now holds, as jobs of the monitor's own session:
            # Spark does not adapt plans in that of a stream with state.
            env = self.layers.write_records(L.BRONZE, rows.select(*BRONZE_SCHEMA.fieldNames()))
            if new_keys is None:
                first_batch = env.agg(F.min("batch_id")).first()[0]
                matched, earlier = self.history(self._keys_of(env), first_batch)
            labelled = self.label_batch(env, earlier, new_keys).persist(StorageLevel.MEMORY_AND_DISK)
            self._cached.append(labelled)
            self.write_outputs(labelled, matched, env)
        finally:
            for df in self._cached:
                df.unpersist()
            self._cached.clear()

    def _keys_of(self, env: DataFrame) -> DataFrame:
        return parse_payload(env, T.StructType([self.schema[self.rules.key]]))

    # -- the query ---------------------------------------------------------
    def check_root(self) -> None:
        """Refuse a root that holds output but neither a checkpoint nor layers to continue: a new
        checkpoint restarts batch numbering and would overwrite earlier batches."""
        started = has_files(self.spark, f"{self.layers.checkpoint}/commits") or has_files(
            self.spark, f"{self.layers.checkpoint}/offsets"
        )
        if not started and self.layers.has_output() and self.layers.first_batch() is None:
            raise RuntimeError(f"{self.layers.root} already holds output but has no stream checkpoint")

    def with_key_state(self, source: DataFrame) -> DataFrame:
        """The source as envelopes, with rows for the keys that each micro-batch is the first to hold."""
        earlier = None
        if self.layers.first_batch() is not None:
            earlier = self.spark.readStream.schema(SEEN_KEYS_SCHEMA).parquet(self.layers.earlier_keys)
        return with_new_keys(self.decoded(self.spread(source)), self.schema[self.rules.key], earlier)

    def spread(self, source: DataFrame) -> DataFrame:
        """The rows dealt evenly over the cluster, however few topic partitions or files they come from.

        Payloads are decoded, parsed and stored from here on, which costs far more than moving them.
        """
        tasks = TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism
        return source.repartition(tasks, *LINEAGE)

    def start(self, source: DataFrame, available_now: bool = True, processing_time: str | None = None,
              query_name: str | None = None) -> StreamingQuery:
        self.check_root()
        self.first_batch = self.layers.first_batch() or 0
        if self.key_state:
            source = self.with_key_state(source)
        writer = (
            source.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.layers.checkpoint)
        )
        if query_name:
            writer = writer.queryName(query_name)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def run_available(self, source: DataFrame) -> L.Layers:
        """Process everything the source holds now, then stop."""
        query = self.start(source, available_now=True)
        query.awaitTermination()
        return self.layers
