"""Record rules and the verdict built from them.

A :class:`RuleSet` names the key, the fields checked for missing values, the
invalid-value rules and the anomaly rules, each with the flag column it adds and
the reason text it contributes.  Every rule becomes a plain Spark ``Column``, so
the whole rule set is one projection inside whole-stage codegen.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowvet.schemas import TRANSACTION_FIELDS

_OPS = {
    "<=": lambda c, b: c <= b,
    "<": lambda c, b: c < b,
    ">": lambda c, b: c > b,
    ">=": lambda c, b: c >= b,
}

# Verdicts, highest priority first after the duplicate and schema checks.
DUPLICATE = "DUPLICATE"
SCHEMA_VIOLATION = "SCHEMA_VIOLATION"
INVALID = "INVALID"
ANOMALY = "ANOMALY"
VALID = "VALID"
STATUSES = (VALID, INVALID, DUPLICATE, SCHEMA_VIOLATION, ANOMALY)


@dataclass(frozen=True)
class BoundRule:
    """Flag rows whose ``column`` compares true against ``bound``; null never flags.

    Spark orders NaN above every number, so NaN fails ``<=`` bounds and passes
    ``>`` bounds, i.e. it counts as a high value.
    """

    column: str
    op: str
    bound: float
    flag: str
    reason: str

    def expr(self) -> Column:
        return F.coalesce(_OPS[self.op](F.col(self.column), F.lit(self.bound)), F.lit(False))

    def to_dict(self) -> dict:
        return {"type": "bound", "column": self.column, "op": self.op, "bound": self.bound,
                "flag": self.flag, "reason": self.reason}


@dataclass(frozen=True)
class AllowedValuesRule:
    """Flag rows whose ``column`` is not exactly one of ``values``; null never flags."""

    column: str
    values: tuple[str, ...]
    flag: str
    reason: str

    def expr(self) -> Column:
        return F.coalesce(~F.col(self.column).isin(list(self.values)), F.lit(False))

    def to_dict(self) -> dict:
        return {"type": "allowed", "column": self.column, "values": list(self.values),
                "flag": self.flag, "reason": self.reason}


def _rule_from_dict(d: Mapping) -> BoundRule | AllowedValuesRule:
    if d.get("type") == "allowed":
        return AllowedValuesRule(d["column"], tuple(d["values"]), d["flag"], d["reason"])
    return BoundRule(d["column"], d["op"], float(d["bound"]), d["flag"], d["reason"])


@dataclass(frozen=True)
class RuleSet:
    """Checks applied to every record, in reason order."""

    key: str = "transaction_id"
    fields: tuple[str, ...] = TRANSACTION_FIELDS
    invalid: tuple[BoundRule | AllowedValuesRule, ...] = ()
    anomalies: tuple[BoundRule, ...] = ()
    duplicate_reason: str = "Duplicate transaction_id"
    model_reason: str = "Isolation Forest anomaly"

    @property
    def invalid_flags(self) -> tuple[str, ...]:
        return tuple(r.flag for r in self.invalid)

    @property
    def anomaly_flags(self) -> tuple[str, ...]:
        return tuple(r.flag for r in self.anomalies)

    def with_allowed_values(self, column: str, values: Sequence[str]) -> "RuleSet":
        """A copy whose allowed-values rule on ``column`` uses ``values`` exactly."""
        rules = tuple(
            replace(r, values=tuple(values)) if isinstance(r, AllowedValuesRule) and r.column == column else r
            for r in self.invalid
        )
        return replace(self, invalid=rules)

    def with_config(self, config: Mapping) -> "RuleSet":
        """Apply a rule configuration's value lists.

        Only ``business_rules.valid_payment_methods`` and ``valid_statuses`` become
        checks; the configured transaction amount bounds describe generated traffic
        and are deliberately not turned into rules.
        """
        rules = config.get("business_rules", config)
        out = self
        if rules.get("valid_payment_methods") is not None:
            out = out.with_allowed_values("payment_method", rules["valid_payment_methods"])
        if rules.get("valid_statuses") is not None:
            out = out.with_allowed_values("status", rules["valid_statuses"])
        return out

    def to_dict(self) -> dict:
        return {
            "key": self.key,
            "fields": list(self.fields),
            "invalid": [r.to_dict() for r in self.invalid],
            "anomalies": [r.to_dict() for r in self.anomalies],
            "duplicate_reason": self.duplicate_reason,
            "model_reason": self.model_reason,
        }

    @classmethod
    def from_dict(cls, d: Mapping) -> "RuleSet":
        return cls(
            key=d["key"],
            fields=tuple(d["fields"]),
            invalid=tuple(_rule_from_dict(r) for r in d.get("invalid", ())),
            anomalies=tuple(_rule_from_dict(r) for r in d.get("anomalies", ())),
            duplicate_reason=d.get("duplicate_reason", f"Duplicate {d['key']}"),
            model_reason=d.get("model_reason", "Isolation Forest anomaly"),
        )

    @classmethod
    def from_json(cls, text: str) -> "RuleSet":
        return cls.from_dict(json.loads(text))


# The transaction rule set: amount must be positive, methods and statuses come from
# fixed lists, and amounts above 100000 are anomalies.
DEFAULT_PAYMENT_METHODS = ("UPI", "CARD", "NETBANKING", "CASH")
DEFAULT_STATUSES = ("SUCCESS", "FAILED", "PENDING")
DEFAULT_RULES = RuleSet(
    key="transaction_id",
    fields=TRANSACTION_FIELDS,
    invalid=(
        BoundRule("amount", "<=", 0.0, "invalid_amount", "Invalid amount"),
        AllowedValuesRule("payment_method", DEFAULT_PAYMENT_METHODS, "invalid_payment_method", "Invalid payment method"),
        AllowedValuesRule("status", DEFAULT_STATUSES, "invalid_status", "Invalid status"),
    ),
    anomalies=(BoundRule("amount", ">", 100000.0, "amount_anomaly", "High amount anomaly"),),
    duplicate_reason="Duplicate transaction_id",
    model_reason="Isolation Forest anomaly",
)


def missing_field(fields: Sequence[str]) -> Column:
    """Name of the first null field in ``fields`` order, or null.  NaN and '' are values."""
    return F.coalesce(*[F.when(F.col(f).isNull(), F.lit(f)) for f in fields])


def check_missing(df: DataFrame, rules: RuleSet = DEFAULT_RULES, out: str = "missing_field") -> DataFrame:
    return df.withColumn(out, missing_field(rules.fields))


def apply_rule_set(df: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Add ``missing_field`` and one boolean column per rule, in a single projection."""
    cols = {"missing_field": missing_field(rules.fields)}
    for rule in (*rules.invalid, *rules.anomalies):
        cols[rule.flag] = rule.expr()
    return df.withColumns(cols)


def _flag(df: DataFrame, name: str | None) -> Column:
    if name and name in df.columns:
        return F.coalesce(F.col(name), F.lit(False))
    return F.lit(False)


def _text(df: DataFrame, name: str | None) -> Column:
    if name and name in df.columns:
        return F.col(name)
    return F.lit(None).cast("string")


def quality_status(
    df: DataFrame,
    rules: RuleSet = DEFAULT_RULES,
    duplicate: str = "duplicate",
    schema_error: str = "schema_error",
    ml_anomaly: str = "ml_anomaly",
) -> Column:
    """One status by priority: duplicate, schema violation, invalid, anomaly, valid."""
    invalid = _text(df, "missing_field").isNotNull()
    for name in rules.invalid_flags:
        invalid = invalid | _flag(df, name)
    anomaly = _flag(df, ml_anomaly)
    for name in rules.anomaly_flags:
        anomaly = anomaly | _flag(df, name)
    return (
        F.when(_flag(df, duplicate), F.lit(DUPLICATE))
        .when(_text(df, schema_error).isNotNull(), F.lit(SCHEMA_VIOLATION))
        .when(invalid, F.lit(INVALID))
        .when(anomaly, F.lit(ANOMALY))
        .otherwise(F.lit(VALID))
    )


def quality_reason(
    df: DataFrame,
    rules: RuleSet = DEFAULT_RULES,
    duplicate: str = "duplicate",
    schema_error: str = "schema_error",
    ml_anomaly: str = "ml_anomaly",
) -> Column:
    """Every failed check in fixed order, joined by ", "; '' when none failed."""
    missing = _text(df, "missing_field")
    parts = [
        F.when(_flag(df, duplicate), F.lit(rules.duplicate_reason)),
        _text(df, schema_error),
        F.when(missing.isNotNull(), F.concat(F.lit("Missing value: "), missing)),
    ]
    parts += [F.when(_flag(df, r.flag), F.lit(r.reason)) for r in (*rules.invalid, *rules.anomalies)]
    parts.append(F.when(_flag(df, ml_anomaly), F.lit(rules.model_reason)))
    return F.concat_ws(", ", *parts)


def label(df: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Add ``quality_status`` and ``quality_reason`` from the check columns present."""
    return df.withColumns(
        {"quality_status": quality_status(df, rules), "quality_reason": quality_reason(df, rules)}
    )
