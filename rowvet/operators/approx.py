"""Approximate key statistics with bounded state.

``approx_distinct_keys`` uses a mergeable HyperLogLog sketch (``hll_sketch_agg``),
which counts small sets almost exactly and keeps 2^lg_k registers for large ones.  ``approx_flag_duplicates``
keeps prior-batch membership in a Bloom filter whose bits remember the first
batch that set them: the filter "as of batch b" is the set of bits first set
before b, so one pass answers every batch without per-key state.  A key seen in
an earlier batch always finds all its bits set earlier (no misses); an unseen key
matches only by collision (false alarms at about the configured rate).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowvet.schemas import LINEAGE


def approx_distinct_keys(df: DataFrame, key: str = "transaction_id", batch: str = "batch_id",
                         lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-null keys per batch plus one overall row (``batch`` null).

    With ``lg_k = 14`` the relative standard error is about 0.8%.
    """
    est = F.hll_sketch_estimate(F.hll_sketch_agg(F.col(key), lg_k)).cast("double").alias("approx_ids")
    return df.rollup(batch).agg(est).select(F.col(batch).cast("int").alias(batch), "approx_ids")


def bloom_shape(n_keys: int, false_positive_rate: float) -> tuple[int, int]:
    """Bits and hash count of a Bloom filter for ``n_keys`` keys at the given rate."""
    n = max(1, n_keys)
    bits = int(math.ceil(-n * math.log(false_positive_rate) / (math.log(2) ** 2)))
    hashes = max(1, int(round(bits / n * math.log(2))))
    return bits, hashes


def approx_flag_duplicates(
    df: DataFrame,
    key: str = "transaction_id",
    batch: str = "batch_id",
    false_positive_rate: float = 0.002,
    seed: int = 42,
    identity=LINEAGE,
    out: str = "duplicate",
) -> DataFrame:
    """Flag records whose key may have come in an earlier batch; null keys never are."""
    n = df.agg(F.approx_count_distinct(F.col(key), 0.02)).first()[0] or 0
    bits, hashes = bloom_shape(int(n * 1.1) + 1, false_positive_rate)
    positions = F.array(*[F.pmod(F.xxhash64(F.lit(seed), F.lit(i), F.col(key)), F.lit(bits)) for i in range(hashes)])
    keyed = df.where(F.col(key).isNotNull() & F.col(batch).isNotNull())
    first_set = (
        keyed.select(F.col(batch).alias("__first"), F.explode(positions).alias("__bit"))
        .groupBy("__bit").agg(F.min("__first").alias("__first"))
    )
    probes = keyed.select(*identity, F.col(batch).alias("__batch"), F.explode(F.array_distinct(positions)).alias("__bit"))
    n_bits = F.size(F.array_distinct(positions))
    verdict = (
        probes.join(first_set, "__bit", "left")
        .groupBy(*identity, "__batch")
        .agg(F.count_if(F.col("__first") < F.col("__batch")).alias("__earlier"), F.count(F.lit(1)).alias("__probed"))
        .where(F.col("__earlier") == F.col("__probed"))
        .select(*identity, F.lit(True).alias("__hit"))
    )
    flagged = df.join(verdict, list(identity), "left")
    return flagged.withColumn(out, F.coalesce(F.col("__hit"), F.lit(False)) & F.col(key).isNotNull()).drop("__hit")
