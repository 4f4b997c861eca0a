"""One trusted record per key, and quarantine for the keys that have none."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowvet.operators.duplicates import join_on_key
from rowvet.operators.rules import VALID
from rowvet.schemas import LINEAGE

ARRIVAL = ("timestamp", *LINEAGE)


def trusted_records(labelled: DataFrame, key: str, columns: Sequence[str], order: Sequence[str] = ARRIVAL) -> DataFrame:
    """``columns`` of the first clean record of each key, and ``attempts``, the records of the key.

    ``labelled`` is checked and labelled without a duplicate flag, so that a repeated record can be
    clean; a faulty first record does not hide a corrected one.  Keys without a clean record,
    and records without a key, give no row.  Tasks aggregate their own rows before the
    shuffle, so a key may have any number of records.
    """
    clean = F.col("quality_status") == VALID
    place = F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(order)], *[F.col(c).alias(f"c_{c}") for c in columns])
    found = labelled.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.min(F.when(clean, place)).alias("_first"), F.count("*").alias("attempts")
    )
    return found.where(F.col("_first").isNotNull()).select(*[F.col(f"_first.c_{c}").alias(c) for c in columns], "attempts")


def quarantined_records(labelled: DataFrame, trusted: DataFrame, key: str) -> DataFrame:
    """The records without a key, and those whose key has no trusted record."""
    faulty = labelled.where(F.col("quality_status") != VALID)  # a clean record's key is trusted
    joined = join_on_key(faulty, trusted.select(key, F.lit(True).alias("_trusted")), key)
    return joined.where(F.col("_trusted").isNull()).drop("_trusted")
