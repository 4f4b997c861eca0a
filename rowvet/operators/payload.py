"""Envelope decoding, strict schema checks and lenient payload parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowvet.functions.json import ANY_NUMBER, bare_nan, schema_message, with_strict_keys
from rowvet.functions.text import decode_utf8
from rowvet.schemas import LINEAGE, TRANSACTION_FIELDS, TRANSACTION_SCHEMA


def decode_envelope(messages: DataFrame, value: str = "value") -> DataFrame:
    """Message rows to envelopes: four lineage columns and the payload as text.

    Invalid UTF-8 is replaced, never fatal; ``key`` and ``timestampType`` are dropped.
    """
    return messages.select(
        "topic", "partition", "offset", "timestamp", decode_utf8(F.col(value)).alias("raw_json")
    )


def collapse_copies(df: DataFrame, keys: Sequence[str] = LINEAGE) -> DataFrame:
    """One row per record identity; rows sharing ``keys`` are copies of one record.

    Each task first collapses the copies it reads, so a large group of copies is not
    shuffled whole.  Drop wide columns before: all that are left go through a sort.
    """
    return df.dropDuplicates(list(keys))


def check_schema(
    df: DataFrame,
    expected: Sequence[str] = TRANSACTION_FIELDS,
    raw: str = "raw_json",
    out: str = "schema_error",
) -> DataFrame:
    """Add the schema message: malformed JSON, missing keys, unexpected keys, or null."""
    keys = "__rowvet_keys"
    with_keys = with_strict_keys(df, raw, keys)
    return with_keys.withColumn(out, schema_message(F.col(keys), expected)).drop(keys)


def parse_payload(
    df: DataFrame, schema: T.StructType = TRANSACTION_SCHEMA, raw: str = "raw_json"
) -> DataFrame:
    """Add the payload fields, read leniently: wrong-typed values become null.

    Single quotes and trailing text are accepted; arrays, scalars, truncated or
    empty payloads give all fields null.  One bad field never nulls another.
    """
    parsed = "__rowvet_payload"
    with_struct = df.withColumn(parsed, F.from_json(F.col(raw), schema, ANY_NUMBER))
    return with_struct.select(
        *[c for c in df.columns if c not in schema.fieldNames()],
        *[F.col(f"{parsed}.{f.name}").alias(f.name) for f in schema.fields],
    )


def to_json_payload(df: DataFrame, fields: Sequence[str] = TRANSACTION_FIELDS) -> DataFrame:
    """Add ``payload``: one JSON object of ``fields`` in order, nulls written as null."""
    payload = F.to_json(F.struct(*[F.col(c) for c in fields]), {"ignoreNullFields": "false"})
    for name, kind in df.select(*fields).dtypes:
        if kind in ("double", "float"):
            payload = bare_nan(payload, name, F.col(name))
    return df.withColumn("payload", payload)
