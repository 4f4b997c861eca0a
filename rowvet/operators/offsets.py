"""Runs of missing message offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPAN = 1_000_000


def offset_gaps(messages: DataFrame, span: int = SPAN) -> DataFrame:
    """Every longest run of offsets missing between the first and last of a topic partition.

    One row per run: ``topic``, ``partition``, ``first_missing``, ``last_missing``,
    ``missing_records``, and the timestamps of the records around it, ``seen_before`` and
    ``seen_after``.  Copies of a message are harmless.

    A topic partition is cut into stretches of ``span`` offsets, each sorted by a task of its own.
    Gaps between stretches come from their first and last messages alone.
    """
    place = ["topic", "partition"]
    at = F.struct("offset", "timestamp")
    rows = messages.select(*place, F.floor(F.col("offset") / span).alias("stretch"), at.alias("at"))
    edges = rows.groupBy(*place, "stretch").agg(F.min("at").alias("at"), F.max("at").alias("last"))

    inside = Window.partitionBy(*place, "stretch").orderBy("at")
    between = Window.partitionBy(*place).orderBy("stretch")
    steps = rows.select(*place, "at", F.lag("at").over(inside).alias("before")).unionByName(
        edges.select(*place, "at", F.lag("last").over(between).alias("before"))
    )
    missing = F.col("at.offset") - F.col("before.offset") - 1
    return steps.where(missing > 0).select(
        *place,
        (F.col("before.offset") + 1).alias("first_missing"),
        (F.col("at.offset") - 1).alias("last_missing"),
        missing.alias("missing_records"),
        F.col("before.timestamp").alias("seen_before"),
        F.col("at.timestamp").alias("seen_after"),
    )
