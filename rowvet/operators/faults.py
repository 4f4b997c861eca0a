"""Fault injection: corrupt clean records at scale to test a rule set.

Every draw is a hash of (seed, purpose, record identity), so a record gets the
same fault however the table is partitioned or ordered.  Each operator keeps the
record's lineage and labels the fault it applied.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowvet.functions.draws import choice_index, uniform
from rowvet.functions.json import bare_nan
from rowvet.schemas import LINEAGE, TRANSACTION_FIELDS
from rowvet.session import checkpoint_root

MISSING_FIELDS = ("customer_id", "amount", "payment_method", "location")
INVALID_KINDS = ("amount", "payment_method", "status")
DRIFT_KEYS = ("customer_id", "amount", "payment_method")
ISSUES = ("normal", "missing_value", "duplicate", "invalid_value", "schema_violation", "anomaly")
ARRIVAL_ORDER = ("batch_id", "timestamp", "partition", "offset")

# Values written by the invalid-value and schema-drift faults.
INVALID_METHOD = "BITCOIN"
INVALID_STATUS = "UNKNOWN"
UNEXPECTED_FIELD = "unexpected_field"
UNEXPECTED_VALUE = "INVALID_FIELD"


def _pick(names: Sequence[str], idx: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), idx + 1)


def missing_fields(seed: int, identity: Sequence[str] = LINEAGE) -> dict[str, Column]:
    """Field expressions with one of ``MISSING_FIELDS`` nulled, and the ``fault_field`` chosen."""
    pick = choice_index(seed, "missing_field", len(MISSING_FIELDS), *identity)
    cols = {f: F.col(f) for f in TRANSACTION_FIELDS}
    for i, f in enumerate(MISSING_FIELDS):
        null = F.lit(None).cast("double" if f == "amount" else "string")
        cols[f] = F.when(pick == i, null).otherwise(F.col(f))
    return {"fault_field": _pick(MISSING_FIELDS, pick), **cols}


def inject_missing(df: DataFrame, seed: int = 42, identity: Sequence[str] = LINEAGE) -> DataFrame:
    """Null one of customer, amount, payment method or location per record, keeping its ID."""
    return df.withColumns(missing_fields(seed, identity))


def invalid_fields(seed: int, identity: Sequence[str] = LINEAGE) -> dict[str, Column]:
    kind = choice_index(seed, "invalid_kind", len(INVALID_KINDS), *identity)
    bad_amount = -(F.lit(100) + F.floor(uniform(seed, "invalid_amount", *identity) * F.lit(4901)))
    return {
        "fault_kind": _pick(INVALID_KINDS, kind),
        "amount": F.when(kind == 0, F.least(bad_amount, F.lit(-100)).cast("double")).otherwise(F.col("amount")),
        "payment_method": F.when(kind == 1, F.lit(INVALID_METHOD)).otherwise(F.col("payment_method")),
        "status": F.when(kind == 2, F.lit(INVALID_STATUS)).otherwise(F.col("status")),
    }


def inject_invalid(df: DataFrame, seed: int = 42, identity: Sequence[str] = LINEAGE) -> DataFrame:
    """Give each record one invalid value: a whole amount in -5000..-100, BITCOIN, or UNKNOWN."""
    return df.withColumns(invalid_fields(seed, identity))


def outlier_amount(seed: int, identity: Sequence[str] = LINEAGE, low: float = 100000.0,
                   high: float = 1000000.0) -> Column:
    return F.round(F.lit(low) + uniform(seed, "outlier", *identity) * F.lit(high - low), 2)


def inject_outlier(df: DataFrame, seed: int = 42, identity: Sequence[str] = LINEAGE) -> DataFrame:
    """Replace the amount by a value uniform in [100000, 1000000], rounded to 2 decimals."""
    return df.withColumn("amount", outlier_amount(seed, identity))


def json_of(cols: Mapping[str, Column]) -> Column:
    """One JSON object of ``cols`` in order, nulls written as null."""
    payload = F.to_json(F.struct(*[c.alias(k) for k, c in cols.items()]), {"ignoreNullFields": "false"})
    return bare_nan(payload, "amount", cols["amount"]) if "amount" in cols else payload


def drift_payload(seed: int, identity: Sequence[str] = LINEAGE) -> tuple[Column, Column]:
    """(fault_kind, payload): half the records lose one key, the others gain an unexpected one."""
    fields = {f: F.col(f) for f in TRANSACTION_FIELDS}
    remove = uniform(seed, "drift_mode", *identity) < F.lit(0.5)
    which = choice_index(seed, "drift_key", len(DRIFT_KEYS), *identity)
    kind = F.when(remove, F.concat(F.lit("remove:"), _pick(DRIFT_KEYS, which))).otherwise(F.lit("add"))
    payload = F.when(~remove, json_of({**fields, UNEXPECTED_FIELD: F.lit(UNEXPECTED_VALUE)}))
    for i, k in enumerate(DRIFT_KEYS):
        payload = payload.when(which == i, json_of({f: c for f, c in fields.items() if f != k}))
    return kind, payload


def inject_schema_drift(df: DataFrame, seed: int = 42, identity: Sequence[str] = LINEAGE) -> DataFrame:
    kind, payload = drift_payload(seed, identity)
    return df.withColumns({"fault_kind": kind, "payload": payload})


def earlier_count(df: DataFrame, counted: Column, order: Sequence[str], identity: Sequence[str]) -> DataFrame:
    """Add ``__before``: rows with ``counted`` true strictly before each row in ``order``.

    The rows are range-partitioned on ``order`` (balanced by sampling, so a large
    batch spreads over many tasks), counted per range, and numbered within each
    range by a running sum; range offsets come from the per-range counts, one row
    per range.  The ranged rows are checkpointed so both passes see the same
    partitioning.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    narrow = df.select(*identity, *[c for c in order if c not in identity], counted.cast("long").alias("__c"))
    ranged = (
        narrow.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("__pid"), F.monotonically_increasing_id().alias("__mid"))
        .checkpoint(eager=True)
    )
    per_range = ranged.groupBy("__pid").agg(F.sum("__c").alias("__n"))
    offsets = per_range.select(
        "__pid", F.coalesce(F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
                            F.lit(0)).alias("__offset")
    )
    running = Window.partitionBy("__pid").orderBy("__mid").rowsBetween(Window.unboundedPreceding, -1)
    numbered = ranged.join(F.broadcast(offsets), "__pid").withColumn(
        "__before", F.col("__offset") + F.coalesce(F.sum("__c").over(running), F.lit(0))
    )
    return numbered.select(*identity, "__c", "__before")


def duplicate_sources(df: DataFrame, picked: Column, seed: int, order: Sequence[str] = ARRIVAL_ORDER,
                      identity: Sequence[str] = LINEAGE) -> DataFrame:
    """For each picked record with an earlier unpicked one: the identity of a uniformly
    drawn earlier unpicked record, as ``src_<col>`` columns."""
    numbered = earlier_count(df, ~picked, order, identity)
    unpicked = numbered.where(F.col("__c") == 1).select(
        F.col("__before").alias("__target"), *[F.col(c).alias(f"src_{c}") for c in identity]
    )
    draw = uniform(seed, "duplicate_source", *identity)
    wanted = numbered.where((F.col("__c") == 0) & (F.col("__before") >= 1)).select(
        *identity, F.least(F.floor(draw * F.col("__before")), F.col("__before") - 1).cast("long").alias("__target")
    )
    return wanted.join(unpicked, "__target").drop("__target")


def inject_duplicate(df: DataFrame, rate: float = 0.02, seed: int = 42, order: Sequence[str] = ARRIVAL_ORDER,
                     identity: Sequence[str] = LINEAGE, fields: Sequence[str] = TRANSACTION_FIELDS) -> DataFrame:
    """Replace a ``rate`` share of records by copies of earlier unpicked records.

    A copied record takes all ``fields`` of the source and keeps its own lineage
    and batch; the first record has no earlier record and stays unchanged.
    """
    picked = uniform(seed, "duplicate_pick", *identity) < F.lit(rate)
    sources = duplicate_sources(df, picked, seed, order, identity)
    src_fields = df.select(*[F.col(c).alias(f"src_{c}") for c in identity], *[F.col(f).alias(f"__v_{f}") for f in fields])
    pairs = sources.join(src_fields, [f"src_{c}" for c in identity]).drop(*[f"src_{c}" for c in identity])
    pairs = pairs.withColumn("__copied", F.lit(True))
    out = df.join(pairs, list(identity), "left")
    copied = F.coalesce(F.col("__copied"), F.lit(False))
    return out.withColumns(
        {"copied": copied, **{f: F.when(copied, F.col(f"__v_{f}")).otherwise(F.col(f)) for f in fields}}
    ).drop(*[f"__v_{f}" for f in fields], "__copied")


def cumulative_issue(rates: Mapping[str, float], seed: int, identity: Sequence[str] = LINEAGE) -> Column:
    """One outcome per record by cumulative rates in ``ISSUES`` order; any remainder is normal."""
    u = uniform(seed, "issue", *identity)
    acc = 0.0
    expr = None
    for name in ISSUES:
        acc += float(rates.get(name, 0.0) or 0.0)
        cond = u < F.lit(acc)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("normal"))


def inject_fault_mix(df: DataFrame, rates: Mapping[str, float], seed: int = 42,
                     order: Sequence[str] = ARRIVAL_ORDER, identity: Sequence[str] = LINEAGE) -> DataFrame:
    """Pick one outcome per record and apply it; adds ``issue_type`` and the JSON ``payload``.

    A duplicate takes the payload of a uniformly drawn earlier record whose own
    outcome is not a duplicate (its fault included); with none earlier it is sent
    unchanged.
    """
    issue = cumulative_issue(rates, seed, identity)
    staged = df.withColumn("issue_type", issue)
    fields = {f: F.col(f) for f in TRANSACTION_FIELDS}
    missing = missing_fields(seed, identity)
    invalid = invalid_fields(seed, identity)
    _, drift = drift_payload(seed, identity)
    t = F.col("issue_type")
    payload = (
        F.when(t == "missing_value", json_of({f: missing[f] for f in TRANSACTION_FIELDS}))
        .when(t == "invalid_value", json_of({**fields, **{k: v for k, v in invalid.items() if k in fields}}))
        .when(t == "schema_violation", drift)
        .when(t == "anomaly", json_of({**fields, "amount": outlier_amount(seed, identity)}))
        .otherwise(json_of(fields))
    )
    staged = staged.withColumn("payload", payload)
    sources = duplicate_sources(staged, t == "duplicate", seed, order, identity)
    src_payload = staged.select(*[F.col(c).alias(f"src_{c}") for c in identity], F.col("payload").alias("__src_payload"))
    pairs = sources.join(src_payload, [f"src_{c}" for c in identity]).drop(*[f"src_{c}" for c in identity])
    out = staged.join(pairs, list(identity), "left")
    return out.withColumn("payload", F.coalesce(F.col("__src_payload"), F.col("payload"))).drop("__src_payload")
