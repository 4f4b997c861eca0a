"""Which fields payloads carried, and with which JSON types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowvet.functions.json import keys_of_parsed, strict_parse
from rowvet.operators.payload import collapse_copies
from rowvet.schemas import LINEAGE

#: What ``schema_of_variant`` calls the JSON types; everything else is a number.
NAMES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}


def _type_of(value: Column) -> Column:
    written = F.schema_of_variant(value)
    kind = F.when(value.isNull(), "null")
    for spark_name, json_name in NAMES.items():
        kind = kind.when(written.startswith(spark_name), json_name)
    return kind.otherwise("number")


def _type_of_text(field: Column, text: Column, raw: Column) -> Column:
    quoted = F.concat(F.lit('"'), field, F.lit('":"'))
    return (
        F.when(text.isNull(), "null")
        .when(F.regexp_replace(raw, r"\s", "").contains(F.regexp_replace(quoted, r"\s", "")), "string")
        .when(text.startswith("{"), "object")
        .when(text.startswith("["), "array")
        .when(text.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _fields(parsed: Column, kind) -> Column:
    """Name and type of each top-level field; the last value of a repeated name counts."""
    found = F.transform(F.map_entries(parsed.getItem(0)), lambda e: F.struct(e["key"].alias("field"), kind(e).alias("json_type")))
    names = F.map_keys(parsed.getItem(0))
    last = F.filter(found, lambda e, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), e["field"]))
    return F.when(keys_of_parsed(parsed).isNotNull(), F.array_sort(last))


def with_field_types(df: DataFrame, raw: str = "raw_json", out: str = "fields") -> DataFrame:
    """Add ``out``, an array of (``field``, ``json_type``), or null where the payload is malformed.

    Objects inside a value that repeat a name can't be read with their types.  Such payloads are read
    as text, where a value counts as a string if its name stands before a quote anywhere.
    """
    typed, text = "__rowvet_typed", "__rowvet_text"
    df = df.withColumn(typed, strict_parse(F.col(raw), "variant"))
    df = df.withColumn(text, F.when(F.col(typed).isNull(), strict_parse(F.col(raw))))
    fields = F.coalesce(
        _fields(F.col(typed), lambda e: _type_of(e["value"])),
        _fields(F.col(text), lambda e: _type_of_text(e["key"], e["value"], F.col(raw))),
    )
    return df.withColumn(out, fields).drop(typed, text)


def field_history(envelopes: DataFrame) -> DataFrame:
    """One row per top-level field and JSON type that well-formed payloads carried.

    ``records`` counts the records, copies once; ``first_seen`` and ``last_seen`` are their smallest
    and largest timestamp.  Records are counted by the whole set of their fields first, of which
    there are few, and only these sets are taken apart.
    """
    records = collapse_copies(with_field_types(envelopes).select(*LINEAGE, "timestamp", "fields"))
    sets = records.where(F.col("fields").isNotNull()).groupBy("fields").agg(
        F.count("*").alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )
    return sets.select(F.inline("fields"), "n", "first", "last").groupBy("field", "json_type").agg(
        F.sum("n").alias("records"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen")
    )
