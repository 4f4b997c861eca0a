"""What other allowed-value lists would change in the verdicts of labelled records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowvet.operators.rules import (
    DEFAULT_RULES, DUPLICATE, INVALID, SCHEMA_VIOLATION, AllowedValuesRule, RuleSet, quality_status,
)


def status_changes(
    labelled: DataFrame, lists: Mapping[str, Mapping[str, Sequence[str]]], rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """``config_id``, ``current_status``, ``new_status`` and their ``records``.

    ``lists`` has for each configuration the allowed values by column.  The records are read once
    for all configurations: they are first counted by status and by the values that the lists
    are about, and only these counts meet the configurations.
    """
    columns = sorted({c for allowed in lists.values() for c in allowed})
    other_rules = replace(
        rules, invalid=tuple(r for r in rules.invalid if not (isinstance(r, AllowedValuesRule) and r.column in columns))
    )
    # The status as far as the lists have no say in it; some statuses outrank them.
    settled = quality_status(labelled, other_rules)
    open_ = ~settled.isin(DUPLICATE, SCHEMA_VIOLATION, INVALID)
    counts = labelled.select(
        F.col("quality_status").alias("current_status"),
        settled.alias("settled"),
        *[F.when(open_, F.col(c)).alias(f"v_{c}") for c in columns],
    )
    counts = counts.groupBy(*counts.columns).agg(F.count("*").alias("records"))

    outcomes = []
    for name, allowed in lists.items():
        refused = F.lit(False)
        for column, values in allowed.items():
            refused = refused | F.coalesce(~F.col(f"v_{column}").isin(list(values)), F.lit(False))
        outcomes.append(F.struct(F.lit(name).alias("config_id"), F.when(refused, F.lit(INVALID)).otherwise(F.col("settled")).alias("new_status")))
    empty = F.array().cast("array<struct<config_id:string,new_status:string>>")
    judged = counts.select("current_status", "records", F.explode(F.array(*outcomes) if outcomes else empty).alias("o"))
    return judged.groupBy("o.config_id", "current_status", "o.new_status").agg(F.sum("records").alias("records"))
