"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Texts are equal when they are identical after deleting all separators (see
``words``).  Length and prefix hash are cheap to compare; the full hash is taken only
of texts whose length and prefix occur more than once.  Which (length, prefix) groups
recur is kept as a set of at most ``SLOTS`` integers, so it can be broadcast whatever
the size of the corpus; two groups sharing a slot only cost some extra hashing.  No text
is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowvet.llm.words import without_spaces
from rowvet.session import checkpoint_root

PREFIX_CHARS = 64
SLOTS = 1 << 20


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """One row per input row: ``id_col``, ``keep_id``, ``group_size``, ``kept``, and ``carry``.

    ``keep_id`` names the row of the group that stays: the one with most code points in
    the original text, then the smallest id.  Null texts count as empty, and all empty
    texts form one group.  Rows that repeat an id count as separate members and share
    its verdict.  An empty table gives an empty result.  Other input columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    bare = without_spaces(F.col(text_col))
    rows = docs.select(
        F.col(id_col).alias("_id"),
        *[F.col(c).alias(f"_carry_{i}") for i, c in enumerate(carry)],
        F.coalesce(F.length(text_col), F.lit(0)).alias("_chars"),
        bare.alias("_bare"),
    ).withColumns(
        {"_len": F.length("_bare"), "_prefix": F.xxhash64(F.substring("_bare", 1, PREFIX_CHARS))}
    )

    # Groups by length; those with one member are done.  The rest split by prefix.
    prefixes = rows.groupBy("_len", "_prefix").agg(F.count("*").alias("_n"))
    lengths = prefixes.groupBy("_len").agg(F.sum("_n").alias("_same_len")).where("_same_len > 1")
    slot = F.pmod(F.xxhash64("_len", "_prefix"), F.lit(SLOTS)).cast("int")
    recurring = (
        prefixes.where("_n > 1").join(lengths, "_len", "left_semi").select(slot.alias("_slot")).distinct()
    )
    candidates = F.broadcast(recurring.withColumn("_recurs", F.lit(True)))  # at most SLOTS integers

    hashed = (
        rows.withColumn("_slot", slot)
        .join(candidates, "_slot", "left")
        .withColumn(
            "_key",
            # A text alone with its length and prefix needs no hash of its content.
            F.when(F.col("_recurs"), F.sha2("_bare", 256)).otherwise(F.concat_ws(" ", "_len", "_prefix")),
        )
        .drop("_bare", "_slot", "_recurs", "_prefix", "_len")
        .checkpoint()  # a few values per document; texts are read once for the hashes
    )
    groups = (
        hashed.groupBy("_key")
        .agg(
            F.min(F.struct((-F.col("_chars")).alias("c"), F.col("_id").alias("i"))).alias("_best"),
            F.count("*").alias("_size"),
        )
        .where("_size > 1")
    )
    return hashed.join(groups, "_key", "left").select(
        F.col("_id").alias(id_col),
        F.when(F.col("_size").isNull(), F.col("_id")).otherwise(F.col("_best.i")).alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("_id").eqNullSafe(F.col("_best.i")) | F.col("_size").isNull(), F.lit(True)).alias("kept"),
        *[F.col(f"_carry_{i}").alias(c) for i, c in enumerate(carry)],
    )
