"""Rule configurations stored as JSON text: validation, quarantine and lookup.

Validation is a projection over the configuration rows: the body is checked
strictly, then each required value is typed through Spark's variant reader.  A
row is usable (``ok``) or quarantined with the first problem found, in a fixed
order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowvet.functions.json import json_object_keys_strict

NUMBER = "number"
OBJECT = "object"
STRINGS = "strings"

# Required paths in check order, with the kind of value each must hold.
REQUIRED = (
    ("generation_interval_seconds", NUMBER),
    ("quality_injection_rates", OBJECT),
    ("quality_injection_rates.normal", NUMBER),
    ("quality_injection_rates.missing_value", NUMBER),
    ("quality_injection_rates.duplicate", NUMBER),
    ("quality_injection_rates.invalid_value", NUMBER),
    ("quality_injection_rates.schema_violation", NUMBER),
    ("quality_injection_rates.anomaly", NUMBER),
    ("business_rules", OBJECT),
    ("business_rules.min_transaction_amount", NUMBER),
    ("business_rules.max_transaction_amount", NUMBER),
    ("business_rules.valid_payment_methods", STRINGS),
    ("business_rules.valid_statuses", STRINGS),
)

RATE_NAMES = ("normal", "missing_value", "duplicate", "invalid_value", "schema_violation", "anomaly")

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def _at(v: Column, path: str) -> Column:
    return F.variant_get(v, f"$.{path}", "variant")


def _kind_ok(t: Column, kind: str) -> Column:
    if kind == NUMBER:
        return t.rlike(_NUMBER_TYPES)
    if kind == OBJECT:
        return t.startswith("OBJECT")
    return t.isin("ARRAY<STRING>", "ARRAY<VOID>")


def _holds_null(v: Column, path: str, kind: str) -> Column:
    """Whether a list of strings has a null among its elements."""
    if kind != STRINGS:
        return F.lit(False)
    return F.coalesce(F.exists(F.try_variant_get(v, f"$.{path}", "array<string>"), lambda x: x.isNull()), F.lit(False))


def validate_configs(configs: DataFrame, body: str = "body") -> DataFrame:
    """One row per configuration: ``ok``, ``error`` and the typed rule values (null unless ok)."""
    raw = F.col(body)
    v = F.try_parse_json(raw)
    problems = [
        F.when(raw.isNull(), F.lit("Missing body")),
        F.when(json_object_keys_strict(raw).isNull() | v.isNull(), F.lit("Malformed JSON")),
    ]
    for path, kind in REQUIRED:
        node = _at(v, path)
        problems.append(
            F.when(node.isNull(), F.lit(f"Missing key: {path}"))
            .when(~_kind_ok(F.schema_of_variant(node), kind) | _holds_null(v, path, kind), F.lit(f"Bad value: {path}"))
        )
    error = F.coalesce(*problems)
    ok = error.isNull()

    def value(path: str, dtype: str) -> Column:
        return F.when(ok, F.try_variant_get(v, f"$.{path}", dtype))

    return configs.select(
        "config_id", "published_at", ok.alias("ok"), error.alias("error"),
        value("business_rules.valid_payment_methods", "array<string>").alias("payment_methods"),
        value("business_rules.valid_statuses", "array<string>").alias("statuses"),
        value("business_rules.min_transaction_amount", "double").alias("min_amount"),
        value("business_rules.max_transaction_amount", "double").alias("max_amount"),
        *[value(f"quality_injection_rates.{r}", "double").alias(f"rate_{r}") for r in RATE_NAMES],
    )


def usable_config(configs: DataFrame, config_id: str) -> dict:
    """The validated configuration ``config_id`` as a dict; an error when absent or not ok.

    Reads a single row: configurations are small and keyed by id.
    """
    row = validate_configs(configs).where(F.col("config_id") == F.lit(config_id)).first()
    if row is None:
        raise KeyError(f"no rule configuration {config_id!r}")
    if not row["ok"]:
        raise ValueError(f"rule configuration {config_id!r} is not usable: {row['error']}")
    return {
        "business_rules": {
            "valid_payment_methods": list(row["payment_methods"]),
            "valid_statuses": list(row["statuses"]),
            "min_transaction_amount": row["min_amount"],
            "max_transaction_amount": row["max_amount"],
        },
        "quality_injection_rates": {r: row[f"rate_{r}"] for r in RATE_NAMES},
    }
