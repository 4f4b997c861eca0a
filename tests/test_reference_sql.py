"""Queries compared with their reference SQL run by DuckDB over the same tables."""

import duckdb
import pytest

from rowvet.plans.more_jobs import EVENTS_RULE_CHECK_SQL, events_rule_check


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_events_rule_check(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW events AS SELECT * FROM '{folder}/events.parquet'")
    expected = sorted((tuple(r) for r in con.execute(EVENTS_RULE_CHECK_SQL).fetchall()), key=repr)
    got = sorted((tuple(r) for r in events_rule_check(spark, folder).collect()), key=repr)
    assert got == expected
