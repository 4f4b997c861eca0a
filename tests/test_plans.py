"""Plan shape: the rule path stays in the JVM and reads only the columns it needs."""

import re

import pytest

from rowvet.plans.checks import check_missing, check_schema, flag_duplicates, label_records


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_labelling_runs_no_python(spark, small):
    plan = _plan(label_records(spark, small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_duplicate_flags_read_only_needed_columns(spark, small):
    plan = _plan(flag_duplicates(spark, small))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("timestamp" not in s for s in schemas)
    assert "EvalPython" not in plan


def test_labelling_parses_the_strict_form_once(spark, small):
    spark.catalog.clearCache()  # the plan of a cached result would be shown too
    plan = label_records(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(ArrayType(MapType") == 1


@pytest.mark.parametrize("job", [check_missing, check_schema, flag_duplicates, label_records])
def test_no_shuffle_carries_payload_texts(spark, small, job):
    formatted = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = job(spark, small)._jdf.queryExecution().explainString(formatted)
    shuffled = re.findall(r"\) Exchange\s+Input \[\d+\]: \[(.*?)\]\n", plan)
    assert shuffled and not any("raw_json" in columns for columns in shuffled)
