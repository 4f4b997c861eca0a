"""Per-batch metrics and the report queries over Silver and metrics.

All counts come from one aggregate per query (``count_if`` columns side by side),
so a metrics row costs one pass with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowvet.functions.clock import utc_now_iso
from rowvet.operators.rules import (
    ANOMALY, DEFAULT_RULES, DUPLICATE, INVALID, SCHEMA_VIOLATION, VALID, RuleSet,
)
from rowvet.schemas import LINEAGE, REPORT_COLUMNS


def _is(status: str) -> Column:
    return F.col("quality_status") == F.lit(status)


def score(valid: Column, total: Column) -> Column:
    """``valid / total * 100`` as a double, unrounded; 0.0 when ``total`` is 0."""
    return F.coalesce(F.try_divide(valid.cast("double"), total.cast("double")) * F.lit(100.0), F.lit(0.0))


def anomaly_flag(df: DataFrame, rules: RuleSet = DEFAULT_RULES, ml_anomaly: str = "ml_anomaly") -> Column:
    """True when any anomaly rule or the model flag holds, whatever the status."""
    flags = [F.coalesce(F.col(f), F.lit(False)) for f in rules.anomaly_flags if f in df.columns]
    if ml_anomaly in df.columns:
        flags.append(F.coalesce(F.col(ml_anomaly), F.lit(False)))
    out = F.lit(False)
    for f in flags:
        out = out | f
    return out


def batch_metrics(
    labelled: DataFrame,
    rules: RuleSet = DEFAULT_RULES,
    batch: str = "batch_id",
    stamp: str | Callable[[], str] | None = None,
) -> DataFrame:
    """One metrics row per batch holding a record.

    Counts by status, ``anomalies`` (records carrying an anomaly flag, whatever
    their status) and the quality score.  With ``stamp`` a ``metric_timestamp``
    column is added: a fixed text, or a callable evaluated now.
    """
    aggs = [
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(_is(VALID)).alias("valid_records"),
        F.count_if(_is(INVALID)).alias("invalid_records"),
        F.count_if(_is(DUPLICATE)).alias("duplicate_records"),
        F.count_if(_is(SCHEMA_VIOLATION)).alias("schema_violations"),
        F.count_if(anomaly_flag(labelled, rules)).alias("anomalies"),
    ]
    out = labelled.groupBy(batch).agg(*aggs)
    out = out.withColumn("quality_score", score(F.col("valid_records"), F.col("total_records")))
    if stamp is not None:
        text = stamp() if callable(stamp) else stamp
        out = out.select(batch, F.lit(text).alias("metric_timestamp"), *[c for c in out.columns if c != batch])
    return out


def metrics_row(labelled: DataFrame, rules: RuleSet = DEFAULT_RULES, batch: str = "batch_id",
                stamp: Callable[[], str] = utc_now_iso) -> DataFrame:
    """Metrics rows stamped with the UTC wall-clock time of writing."""
    return batch_metrics(labelled, rules, batch, stamp)


def kpis(silver: DataFrame) -> DataFrame:
    """All-time totals by status and the overall quality score, as one row."""
    out = silver.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(_is(VALID)).alias("valid_records"),
        F.count_if(_is(INVALID)).alias("invalid_records"),
        F.count_if(_is(DUPLICATE)).alias("duplicate_records"),
        F.count_if(_is(ANOMALY)).alias("anomaly_records"),
    )
    return out.withColumn("quality_score", score(F.col("valid_records"), F.col("total_records")))


def status_distribution(silver: DataFrame) -> DataFrame:
    """Rows per quality status, largest first, ties by status."""
    return (
        silver.groupBy("quality_status")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("quality_status"))
    )


def score_trend(metrics: DataFrame, batch: str = "batch_id") -> DataFrame:
    """Quality score per batch, in batch order."""
    return metrics.select(batch, "quality_score").orderBy(batch)


def recent(silver: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` records with the latest message time, ties by topic, partition, offset.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps ``n`` rows.
    """
    cols = [*REPORT_COLUMNS, "timestamp", "partition", "offset"]
    if "timestamp" not in silver.columns:
        return silver.select(*[c for c in cols if c in silver.columns])
    return (
        silver.orderBy(F.desc_nulls_last("timestamp"), *[F.asc(c) for c in LINEAGE])
        .limit(n)
        .select(*cols)
    )


def ml_anomalies(silver: DataFrame, phrase: str = "isolation forest anomaly") -> DataFrame:
    """Records whose reason mentions the model anomaly, ignoring case, whatever their status."""
    hit = F.lower(F.coalesce(F.col("quality_reason"), F.lit(""))).contains(phrase.lower())
    return silver.where(hit).select(*REPORT_COLUMNS, "partition", "offset")


def problem_rows(silver: DataFrame) -> DataFrame:
    """Records whose status is not VALID; a null status counts as a problem."""
    return silver.where(~F.col("quality_status").eqNullSafe(VALID)).select(*REPORT_COLUMNS, "partition", "offset")


def preview(labelled: DataFrame, n: int = 20, batch: str = "batch_id",
            order: Sequence[str] = LINEAGE) -> DataFrame:
    """Per batch, the ``n`` records first in ``order``.

    A rank filter over a window is planned with a per-task group limit before
    the shuffle, so a batch holding many rows sends only ``n`` per task.
    """
    w = Window.partitionBy(batch).orderBy(*[F.asc(c) for c in order])
    ranked = labelled.withColumn("__rowvet_rank", F.row_number().over(w))
    return ranked.where(F.col("__rowvet_rank") <= n).select(batch, "partition", "offset", *REPORT_COLUMNS)


def problem_shares(labelled: DataFrame, *groups: str) -> DataFrame:
    """``total_records``, ``problem_records`` (not VALID) and ``problem_share`` of every group.

    Null is a group of its own.  Counts are aggregated before the shuffle, so a group may hold any
    share of the records.
    """
    counts = labelled.groupBy(*groups).agg(
        F.count("*").alias("total_records"), F.count_if(~_is(VALID)).alias("problem_records")
    )
    return counts.withColumn("problem_share", F.col("problem_records") / F.col("total_records"))


def metrics_with_new_keys(metrics: DataFrame, seen_keys: DataFrame) -> DataFrame:
    """Metrics rows with ``new_keys``, the number of keys that the batch was the first to hold."""
    news = seen_keys.groupBy(F.col("first_batch_id").cast("int").alias("batch_id")).agg(F.count("*").alias("new_keys"))
    return metrics.join(news, "batch_id", "left").fillna(0, ["new_keys"])
