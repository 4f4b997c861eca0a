"""Duplicate detection by key, on tables and across stream batches.

Nothing is dropped: records get a boolean flag.  The first occurrence of each key
is found with a grouped aggregate (partially aggregated before the shuffle, so a
key holding a large share of rows costs one row per map task) and joined back to
the records.  Null keys never match and would otherwise all hash to one reducer,
so they are spread over many join partitions by a salt taken from the row
identity; a hot non-null key on the record side is split by adaptive skew-join
handling, since the aggregated side holds one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowvet.schemas import LINEAGE

PRIOR_BATCH = "prior_batch"
ANY_EARLIER = "any_earlier"
NULL_KEY_SPREAD = 256

_JK = "__rowvet_jk"
_SALT = "__rowvet_salt"
_FIRST = "__rowvet_first"


def _placeholder(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BinaryType):
        return F.lit(b"")
    return F.lit(0).cast(dtype)


def with_join_key(df: DataFrame, key: str, identity: Sequence[str] | None = None,
                  spread: int = NULL_KEY_SPREAD) -> DataFrame:
    """Add a null-safe, salted join key for the record side of a key join.

    Non-null keys keep salt 0; null keys get a placeholder value and a salt in
    1..spread drawn from the row identity, so they never match and spread out.
    """
    if identity is None:
        identity = LINEAGE if all(c in df.columns for c in LINEAGE) else df.columns
    ident = [F.col(c) for c in identity]
    dtype = df.schema[key].dataType
    return df.withColumns(
        {
            _JK: F.coalesce(F.col(key), _placeholder(dtype)),
            _SALT: F.when(F.col(key).isNull(), F.pmod(F.xxhash64(*ident), F.lit(spread)) + 1)
            .otherwise(F.lit(0)),
        }
    )


def keyed_side(df: DataFrame, key: str) -> DataFrame:
    """The aggregated side of a key join: rename the key and add salt 0."""
    return df.withColumnRenamed(key, _JK).withColumn(_SALT, F.lit(0))


def join_on_key(records: DataFrame, keyed: DataFrame, key: str,
                identity: Sequence[str] | None = None) -> DataFrame:
    """Left-join ``keyed`` (one row per non-null ``key``) to ``records`` on ``key``."""
    left = with_join_key(records, key, identity)
    joined = left.join(keyed_side(keyed, key), [_JK, _SALT], "left")
    return joined.drop(_JK, _SALT)


def first_batches(df: DataFrame, key: str = "transaction_id", batch: str = "batch_id") -> DataFrame:
    """Smallest ``batch`` per non-null key, ignoring rows without a batch."""
    return (
        df.where(F.col(key).isNotNull() & F.col(batch).isNotNull())
        .groupBy(key)
        .agg(F.min(batch).alias(_FIRST))
    )


def flag_duplicates(
    df: DataFrame,
    key: str = "transaction_id",
    batch: str = "batch_id",
    scope: str = PRIOR_BATCH,
    order: Sequence[str] | None = None,
    out: str = "duplicate",
    history: DataFrame | None = None,
    identity: Sequence[str] | None = None,
    occurrences: DataFrame | None = None,
) -> DataFrame:
    """Flag records whose key occurred earlier; drop nothing.

    ``prior_batch``: some record with the same key has a strictly smaller batch,
    so repeats inside one batch are not duplicates.  ``any_earlier``: some record
    precedes it in ``order`` (default batch, timestamp, partition, offset, topic),
    so exactly the first record of each key is not a duplicate.  A null key never
    is one and never makes one; nor does a row without a batch.

    ``history`` holds keys of earlier batches as ``(key, first_batch_id)``; every
    key in it counts as earlier than every record of ``df``.  ``occurrences``, when
    given, supplies the key occurrences instead of ``df`` (for instance the rows
    before exact copies were collapsed, which have the same first occurrences and
    need only the key parsed).

    The null-key group is aggregated like any other (one partial row per task)
    and never joins, so no filter on the key is needed before the aggregate.
    """
    if scope not in (PRIOR_BATCH, ANY_EARLIER):
        raise ValueError(f"unknown duplicate scope {scope!r}")
    valid = (occurrences if occurrences is not None else df).where(F.col(batch).isNotNull())
    if scope == PRIOR_BATCH:
        firsts = valid.groupBy(key).agg(F.min(batch).alias(_FIRST))
        if history is not None:
            hist = history.select(F.col("key").cast(df.schema[key].dataType).alias(key), F.col("first_batch_id").cast(df.schema[batch].dataType).alias(_FIRST))
            firsts = firsts.unionByName(hist).groupBy(key).agg(F.min(_FIRST).alias(_FIRST))
        flag = F.coalesce(F.col(batch) > F.col(_FIRST), F.lit(False))
    else:
        cols = list(order or (batch, "timestamp", "partition", "offset", "topic"))
        rank = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(cols)])
        firsts = valid.groupBy(key).agg(F.min(rank).alias(_FIRST))
        if history is not None:
            hist_rank = F.struct(
                F.col("first_batch_id").cast(df.schema[cols[0]].dataType).alias("k0"),
                *[F.lit(None).cast(df.schema[c].dataType).alias(f"k{i}") for i, c in enumerate(cols) if i > 0],
            )
            hist = history.select(F.col("key").cast(df.schema[key].dataType).alias(key), hist_rank.alias(_FIRST))
            firsts = firsts.unionByName(hist).groupBy(key).agg(F.min(_FIRST).alias(_FIRST))
        flag = F.coalesce(F.col(batch).isNotNull() & (rank > F.col(_FIRST)), F.lit(False))
    joined = join_on_key(df, firsts, key, identity)
    return joined.withColumn(out, flag).drop(_FIRST)


def distinct_keys(df: DataFrame, key: str = "transaction_id", batch: str = "batch_id") -> DataFrame:
    """Distinct non-null keys per batch."""
    return df.where(F.col(key).isNotNull()).select(batch, key).distinct()


def merge_seen_keys(
    df: DataFrame,
    seen: DataFrame | None = None,
    key: str = "transaction_id",
    batch: str = "batch_id",
) -> DataFrame:
    """Seen-keys history ``(key, first_batch_id)``: the smallest batch per non-null key.

    Merging is a min per key, so re-merging a batch, or merging in any order,
    gives the same table.
    """
    new = (
        df.where(F.col(key).isNotNull() & F.col(batch).isNotNull())
        .groupBy(F.col(key).alias("key"))
        .agg(F.min(F.col(batch)).cast("long").alias("first_batch_id"))
    )
    if seen is None:
        return new
    return (
        new.unionByName(seen.select("key", F.col("first_batch_id").cast("long")))
        .groupBy("key")
        .agg(F.min("first_batch_id").alias("first_batch_id"))
    )


def new_seen_keys(batch_df: DataFrame, seen: DataFrame, key: str = "transaction_id",
                  batch: str = "batch_id") -> DataFrame:
    """Keys whose first batch in ``batch_df`` is smaller than in ``seen``, or that it lacks."""
    fresh = merge_seen_keys(batch_df, None, key, batch)
    stored = seen.select(F.col("key").alias("_key"), F.col("first_batch_id").alias("_first"))
    known = (F.col("key") == F.col("_key")) & (F.col("_first") <= F.col("first_batch_id"))
    return fresh.join(stored, known, "left_anti")


def flag_history(
    df: DataFrame,
    history: DataFrame,
    key: str = "transaction_id",
    batch: str = "batch_id",
    identity: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``first_batch_id`` (smallest ``history`` batch holding the key) and ``in_history``."""
    firsts = first_batches(history, key, batch).withColumnRenamed(_FIRST, "first_batch_id")
    joined = join_on_key(df, firsts, key, identity)
    return joined.withColumn("in_history", F.col("first_batch_id").isNotNull())
