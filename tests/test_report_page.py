"""The refreshed report page against the single report jobs."""

import json
from collections import defaultdict

from rowvet.plans.more_jobs import dashboard_refresh
from rowvet.plans.reports import report_recent


def test_report_page_holds_the_contents_of_every_panel(spark, small):
    panels = defaultdict(list)
    for panel, content in dashboard_refresh(spark, small).collect():
        panels[panel].append(json.loads(content))
    (totals,) = panels["kpis"]
    statuses = {r["quality_status"]: r for r in panels["status_distribution"]}
    assert len(panels["problem_rows"]) == totals["total_records"] - totals["valid_records"]
    assert set(statuses) == {"VALID"} | {r["quality_status"] for r in panels["problem_rows"]}
    assert panels["score_trend"]
    ids = [r["transaction_id"] for r in report_recent(spark, small).collect() if r["transaction_id"]]
    assert sorted(r["transaction_id"] for r in panels["recent"] if "transaction_id" in r) == sorted(ids)
