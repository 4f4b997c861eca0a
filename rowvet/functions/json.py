"""Strict JSON object checks built from Spark's JSON reader.

Spark's ``from_json`` is lenient: it accepts single quotes and ignores text after
the value.  To test that a payload is exactly one JSON object we parse it inside
a two-element array whose second element is a fixed marker object, with single
quotes disabled.  Trailing text, a second value or truncation break the array,
so the parse fails or the marker is missing.  The reader also takes ``+INF``, ``-INF``
and ``+Infinity`` as numbers; these are refused.  A payload that forges the marker
could pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MARKER_KEY = "~rowvet.end-of-payload~"
#: Numbers may have any number of digits; the reader's own limit is 1,000.
ANY_NUMBER = {"maxNumLen": str((1 << 31) - 1)}
_STRICT_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"} | ANY_NUMBER


def strict_parse(raw: Column, values: str = "string") -> Column:
    """The payload parsed strictly inside the marker array (see the module docstring).

    ``values`` is the type of the fields: their text, or ``variant`` to keep the JSON types.
    """
    wrapped = F.concat(F.lit("["), raw, F.lit(',{"' + _MARKER_KEY + '":0}]'))
    parsed = F.from_json(wrapped, f"array<map<string,{values}>>", _STRICT_OPTIONS)
    suspect = raw.contains("INF") | raw.contains("+Infinity")
    outside_strings = F.regexp_replace(raw, r'"[^"\\]*+(?:\\.[^"\\]*+)*+"', '""')
    return F.when(~(suspect & outside_strings.rlike(r"INF|\+Infinity")), parsed)


def bare_nan(payload: Column, name: str, value: Column) -> Column:
    """``payload`` with a NaN number written bare, where Spark's writer quotes it."""
    quoted, bare = f'"{name}":"NaN"', f'"{name}":NaN'
    return F.when(F.isnan(value), F.replace(payload, F.lit(quoted), F.lit(bare))).otherwise(payload)


def keys_of_parsed(parsed: Column) -> Column:
    """Top-level keys from a :func:`strict_parse` result, or null when malformed."""
    well_formed = (
        (F.size(parsed) == 2)
        & parsed.getItem(0).isNotNull()
        & F.coalesce(parsed.getItem(1).getItem(_MARKER_KEY).cast("string") == F.lit("0"), F.lit(False))
    )
    return F.when(well_formed, F.array_distinct(F.map_keys(parsed.getItem(0))))


def json_object_keys_strict(raw: Column) -> Column:
    """Distinct top-level keys of ``raw`` when it is one well-formed JSON object, else null.

    Keys are exact and case-sensitive; a repeated key appears once.  The empty
    object gives an empty array, so null means "malformed".  For large tables use
    :func:`with_strict_keys`, which parses each payload once.
    """
    return keys_of_parsed(strict_parse(raw))


def with_strict_keys(df: DataFrame, raw: str, out: str) -> DataFrame:
    """Add ``out``, the strict key array of column ``raw``.

    The parse is its own column, referenced several times by the next
    projection, so the optimizer keeps it as one evaluation per row instead of
    inlining a copy of the parser into every reference.
    """
    tmp = "__rowvet_strict"
    parsed = df.withColumn(tmp, strict_parse(F.col(raw)))
    return parsed.withColumn(out, keys_of_parsed(F.col(tmp))).drop(tmp)


def schema_message(keys: Column, expected: Sequence[str]) -> Column:
    """Schema message for a key array from :func:`json_object_keys_strict`.

    ``Malformed JSON`` when ``keys`` is null, else ``Missing fields: ...`` for absent
    expected names, else ``Unexpected fields: ...`` for other names, else null.
    Names are sorted by code point and joined by ", ".
    """
    wanted = F.array(*[F.lit(name) for name in expected])
    missing = F.array_sort(F.array_except(wanted, keys))
    extra = F.array_sort(F.array_except(keys, wanted))
    return (
        F.when(keys.isNull(), F.lit("Malformed JSON"))
        .when(F.size(missing) > 0, F.concat(F.lit("Missing fields: "), F.array_join(missing, ", ")))
        .when(F.size(extra) > 0, F.concat(F.lit("Unexpected fields: "), F.array_join(extra, ", ")))
    )
