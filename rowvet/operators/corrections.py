"""Corrections of payloads that fail a check only by spelling or number format."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowvet.functions.json import keys_of_parsed, schema_message, strict_parse
from rowvet.operators.payload import parse_payload
from rowvet.operators.rules import DEFAULT_RULES, AllowedValuesRule, RuleSet
from rowvet.schemas import TRANSACTION_SCHEMA

#: A decimal number, with commas between all its thousands or none.
PLAIN_NUMBER = r"\A-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?\z"
#: How the JSON reader spells very large, very small and non-finite numbers.
OTHER_NUMBER = r'\A"?(-?[0-9]+\.[0-9]+E-?[0-9]+|NaN|-?Infinity)"?\z'
SPACES = " \t\r\n"


def _lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _allowed(value: Column, values: tuple[str, ...]) -> Column:
    """The allowed value that ``value`` equals but for case and outer spaces, else ``value``."""
    bare = _lower(F.btrim(value, F.lit(SPACES)))
    spelled = F.when(value.isin(*values), value)
    for allowed in values:
        spelled = spelled.when(bare == _lower(F.btrim(F.lit(allowed), F.lit(SPACES))), F.lit(allowed))
    return spelled.otherwise(value)


def parse_corrected(
    df: DataFrame, rules: RuleSet = DEFAULT_RULES, schema: T.StructType = TRANSACTION_SCHEMA, raw: str = "raw_json"
) -> DataFrame:
    """Like ``check_schema`` and ``parse_payload`` together, with well-formed payloads corrected.

    - An absent field takes over the one unexpected name that differs from it by ASCII case alone.
    - A number written as text counts if it is a plain decimal number: ``1,234.50``, not ``12,5``.
    - Fields with allowed values lose outer spaces and other case where that gives an allowed value.

    Everything else, and every malformed payload, is read as ``parse_payload`` reads it.
    """
    text, keys, places = "__rowvet_text", "__rowvet_keys", "__rowvet_places"
    names = schema.fieldNames()
    df = parse_payload(df, schema, raw).withColumn(text, strict_parse(F.col(raw)))
    df = df.withColumn(keys, keys_of_parsed(F.col(text)))

    def place(name: str) -> Column:
        alike = F.filter(keys, lambda k: (_lower(k) == _lower(F.lit(name))) & ~k.isin(*names))
        return F.when(F.array_contains(keys, name), F.lit(name)).when(F.size(alike) == 1, F.get(alike, F.lit(0)))

    df = df.withColumn(places, F.struct(*[place(name).alias(name) for name in names]))
    lists = {r.column: r.values for r in rules.invalid if isinstance(r, AllowedValuesRule)}

    def value(field: T.StructField) -> Column:
        at, read = F.col(f"{places}.{field.name}"), F.col(field.name)
        entries = F.filter(F.map_entries(F.col(text).getItem(0)), lambda e: e["key"] == at)
        written = F.try_element_at(entries, F.lit(-1))["value"]
        moved = at != field.name
        if isinstance(field.dataType, T.StringType):
            found = F.when(moved, written).otherwise(read)
            return _allowed(found, lists[field.name]) if field.name in lists else found
        number = F.when(written.rlike(PLAIN_NUMBER), F.replace(written, F.lit(","), F.lit("")))
        number = number.when(moved & written.rlike(OTHER_NUMBER), F.replace(written, F.lit('"'), F.lit("")))
        return F.coalesce(read, number.try_cast(field.dataType))

    used = F.array_compact(F.array(*[F.col(f"{places}.{name}") for name in names]))
    held = F.array_compact(F.array(*[F.when(F.col(f"{places}.{name}").isNotNull(), F.lit(name)) for name in names]))
    corrected = {f.name: F.when(F.col(keys).isNull(), F.col(f.name)).otherwise(value(f)) for f in schema.fields}
    message = schema_message(F.concat(F.array_except(F.col(keys), used), held), names)
    return df.withColumns(corrected | {"schema_error": message}).drop(text, keys, places)
