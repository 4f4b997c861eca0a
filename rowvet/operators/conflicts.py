"""Keys that were used for different contents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_conflicts(records: DataFrame, key: str, fields: Sequence[str], at: str = "timestamp") -> DataFrame:
    """One row per non-null ``key`` whose records differ in ``fields``; equal records are resends.

    ``records`` counts all records of the key and ``versions`` their different contents;
    ``differing_fields`` names the fields with more than one value, in the order given;
    ``first_seen`` and ``last_seen`` are the smallest and largest ``at``.  Null is a value of its
    own, and equals null; so does NaN.

    Records are counted per content first, so a key with very many resends is spread over tasks.
    """
    contents = records.where(F.col(key).isNotNull()).groupBy(key, *fields).agg(
        F.count("*").alias("_records"), F.min(at).alias("_first"), F.max(at).alias("_last")
    )
    differs = [
        F.when((F.min(f) != F.max(f)) | F.count(f).between(1, F.count("*") - 1), F.lit(f)) for f in fields
    ]
    return contents.groupBy(key).agg(
        F.sum("_records").alias("records"),
        F.count("*").alias("versions"),
        F.array_compact(F.array(*differs)).alias("differing_fields"),
        F.min("_first").alias("first_seen"),
        F.max("_last").alias("last_seen"),
    ).where("versions > 1")
