"""Maintenance of a landing layer partitioned by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowvet.schemas import BRONZE_SCHEMA, LINEAGE
from rowvet.session import checkpoint_root
from rowvet.sources.layers import read_parquet, write_partitions


def remove_retried_copies(spark: SparkSession, path: str, schema=BRONZE_SCHEMA,
                          batch: str = "batch_id") -> DataFrame:
    """Rewrite, in place, the batches of a landing layer that hold copies of a record.

    Rows sharing (topic, partition, offset) are copies; each record keeps one row,
    in its smallest batch.  Only batches touched by copies are rewritten; their
    new content is checkpointed first, so the overwrite never reads the files it
    replaces.  Returns the layer read back.

    No files are deleted: a batch that holds nothing but copies of an earlier batch's
    records keeps them until its folder is removed by hand.
    """
    checkpoint_root(spark)
    layer = read_parquet(spark, path, schema)
    copies = (
        layer.groupBy(*LINEAGE)
        .agg(F.count(F.lit(1)).alias("__n"), F.min(batch).alias("__keep"))
        .where(F.col("__n") > 1)
        .drop("__n")
    )
    touched = layer.join(copies, list(LINEAGE), "left_semi").select(batch).distinct()
    rows = layer.join(touched, batch, "left_semi").join(copies, list(LINEAGE), "left")
    kept = rows.where(F.col("__keep").isNull() | (F.col(batch) == F.col("__keep"))).drop("__keep")
    cleaned = kept.dropDuplicates([*LINEAGE, batch]).checkpoint(eager=True)
    if not cleaned.isEmpty():
        write_partitions(cleaned.select(*schema.fieldNames()), path, batch)
    return read_parquet(spark, path, schema)
