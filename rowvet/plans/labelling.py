"""The record-labelling plan shared by the table job and each stream batch.

envelope -> schema check -> lenient parse -> rules -> duplicate flag
-> optional model flag -> status and reason.  Everything is one chain of
projections plus the duplicate join (and the model join when a model is given).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rowvet.operators.duplicates import PRIOR_BATCH, flag_duplicates
from rowvet.operators.payload import check_schema, collapse_copies, parse_payload
from rowvet.operators.rules import DEFAULT_RULES, RuleSet, apply_rule_set, label
from rowvet.schemas import LINEAGE, TRANSACTION_SCHEMA, quality_results_schema, silver_schema


def check_records(
    envelopes: DataFrame,
    rules: RuleSet = DEFAULT_RULES,
    schema: T.StructType = TRANSACTION_SCHEMA,
    raw: str = "raw_json",
) -> DataFrame:
    """Schema message, parsed fields and rule flags for each envelope row."""
    checked = check_schema(envelopes, [f.name for f in schema.fields], raw)
    parsed = parse_payload(checked, schema, raw)
    return apply_rule_set(parsed, rules)


def label_records(
    bronze: DataFrame,
    rules: RuleSet = DEFAULT_RULES,
    scope: str = PRIOR_BATCH,
    model=None,
    batch: str = "batch_id",
    history: DataFrame | None = None,
    collapse: bool = True,
    identity: Sequence[str] = LINEAGE,
    schema: T.StructType = TRANSACTION_SCHEMA,
) -> DataFrame:
    """Label every record of ``bronze``; nothing is dropped, whatever its status.

    Returns the Silver columns plus the check columns (``schema_error``,
    ``missing_field``, the rule flags, ``duplicate`` and ``ml_anomaly`` when a
    model is given), which metrics need and Silver does not store.
    """
    # Payload texts are parsed before copies collapse, so no shuffle carries them.
    checked = check_records(bronze, rules, schema).drop("raw_json")
    if collapse:
        checked = collapse_copies(checked, identity)
    # First occurrences do not change when exact copies collapse, so they come from
    # the uncollapsed rows with only the key parsed.
    key_only = T.StructType([schema[rules.key]])
    occurrences = parse_payload(bronze, key_only).select(rules.key, batch, *[c for c in ("timestamp", "partition", "offset", "topic") if c in bronze.columns and scope != PRIOR_BATCH])
    flagged = flag_duplicates(checked, rules.key, batch, scope, history=history, identity=identity,
                              occurrences=occurrences)
    if model is not None:
        from rowvet.operators.iforest import flag_anomalous_keys

        flagged = flag_anomalous_keys(flagged, model, rules.key, batch, identity=identity)
    return label(flagged, rules)


def to_silver(labelled: DataFrame, schema: T.StructType = TRANSACTION_SCHEMA) -> DataFrame:
    return labelled.select(*silver_schema(schema).fieldNames())


def to_quality_results(labelled: DataFrame, schema: T.StructType = TRANSACTION_SCHEMA) -> DataFrame:
    return labelled.select(*quality_results_schema(schema).fieldNames())
