"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in hashed order, passed at most
``max_passes`` times.  A document's virtual finish time is the number of words that its
source has sent up to and including it, divided by the source's target.  The mix is the
sequence of all documents by finish time, cut where the total budget is used up, so
sources advance in step with their targets at every point.

Running sums are taken in two levels (sums of slices, then sums inside a slice), so
neither a hot source nor the global order ever passes through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowvet.llm.words import word_count
from rowvet.session import checkpoint_root

SLICES = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_passes: int) -> DataFrame:
    """``_source``, ``_source_size`` and ``_target`` of each source.

    Sources in code-point order, null last, take the ``weights`` in turn and share
    ``share`` times all words.  No target exceeds ``max_passes`` times its source's
    words; what is over goes to the other sources by weight until none is above.  The
    fixed point has a closed form: sorted by limit per weight, the first sources get
    their limit and the others share what these leave.
    """
    sources = sizes.groupBy("_source").agg(F.sum("_size").alias("_source_size"))
    order = Window.orderBy(F.col("_source").asc_nulls_last())
    pick = F.array(*[F.lit(float(w)) for w in weights])
    rows = sources.withColumn("_w", F.get(pick, (F.row_number().over(order) - 1) % len(weights)))
    rows = rows.withColumn("_limit", F.col("_source_size") * F.lit(float(max_passes)))
    everything = Window.partitionBy(F.lit(0))
    filled = Window.orderBy(F.col("_limit") / F.col("_w"), F.col("_source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    rest = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rows = rows.withColumns(
        {
            "_left": F.sum("_source_size").over(everything) * F.lit(share)
            - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)),
            "_weights_left": F.sum("_w").over(rest),
        }
    )
    # The level is the share per unit of weight at the first source that stays under its limit.
    under = F.col("_left") / F.col("_weights_left") < F.col("_limit") / F.col("_w")
    rows = rows.withColumn(
        "_level", F.min(F.when(under, F.struct(F.col("_limit") / F.col("_w"), F.col("_left") / F.col("_weights_left")))).over(everything)
    )
    target = F.when(F.col("_level").isNull(), F.col("_limit")).otherwise(
        F.least(F.col("_limit"), F.col("_level.col2") * F.col("_w"))
    )
    return rows.select("_source", "_source_size", target.alias("_target"))


def _running_sum(rows: DataFrame, queue: list[str], slice_col: str, order: list[str], value: str, out: str) -> DataFrame:
    """Adds ``out``: the sum of ``value`` up to each row within ``queue``, by slice, then ``order``."""
    sums = rows.groupBy(*queue, slice_col).agg(F.sum(value).alias("_in_slice"))
    earlier = Window.partitionBy(*queue).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        *[F.col(c).alias(f"_q_{c}") for c in [*queue, slice_col]],
        F.coalesce(F.sum("_in_slice").over(earlier), F.lit(0)).alias("_before"),
    )
    same: Column = F.lit(True)
    for c in [*queue, slice_col]:
        same = same & F.col(c).eqNullSafe(F.col(f"_q_{c}"))
    inside = Window.partitionBy(*queue, slice_col).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumn("_inside", F.sum(value).over(inside))
        .join(sums, same)
        .withColumn(out, F.col("_before") + F.col("_inside"))
        .drop("_inside", "_before", *[f"_q_{c}" for c in [*queue, slice_col]])
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    max_passes: int = 2,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per input row: ``id_col``, ``size``, ``source_size``, ``target``, ``taken``.

    ``size`` counts the words of the text (null: 0), ``taken`` the words that the mix
    takes from it, each repeat counted.  Null is a source of its own.  Documents
    without words are never taken.  Repeated rows are separate documents.  The order
    depends only on ids and ``seed``, so reruns agree.  An empty table gives an empty
    result.  Other input columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    sizes = docs.select(
        F.col(id_col).alias("_id"),
        F.col(source_col).alias("_source"),
        word_count(F.col(text_col)).alias("_size"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("_draw"),
        F.monotonically_increasing_id().alias("_row"),
    ).checkpoint()  # a few numbers per document; the texts are read once

    queued = _running_sum(
        sizes.withColumn("_slice", F.pmod("_draw", F.lit(SLICES)).cast("int")),
        ["_source"], "_slice", ["_draw", "_id", "_row"], "_size", "_sent",
    )
    targets = source_targets(sizes, weights, share, max_passes).withColumnRenamed("_source", "_of")
    queued = queued.join(targets, F.col("_source").eqNullSafe(F.col("_of"))).drop("_of")

    passes = queued.where("_size > 0").select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1))).alias("_pass")
    )
    finish = (F.col("_pass") * F.col("_source_size") + F.col("_sent")) / F.col("_target")
    passes = passes.withColumn("_finish", finish).withColumn(
        "_time_slice", F.least(F.floor(F.col("_finish") * (SLICES // 2)), F.lit(SLICES * 4)).cast("int")
    )
    budget = targets.agg(F.sum("_target").alias("_budget"))
    mixed = _running_sum(
        passes.select("_row", "_size", "_draw", "_pass", "_finish", "_time_slice"),
        [], "_time_slice", ["_finish", "_draw", "_row", "_pass"], "_size", "_total",
    )
    taken = (
        mixed.where(F.col("_total") <= budget.scalar() + 0.5)
        .groupBy(F.col("_row").alias("_taken_row"))
        .agg(F.sum("_size").alias("_taken"))
    )
    return queued.join(taken, F.col("_row") == F.col("_taken_row"), "left").select(
        F.col("_id").alias(id_col),
        F.col("_size").alias("size"),
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        F.coalesce("_taken", F.lit(0)).cast("long").alias("taken"),
    )
