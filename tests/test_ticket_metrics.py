"""Ticket metrics equal their reference SQL on the test tables."""

from __future__ import annotations

import pytest

from deskpulse.plans import ticket_queries, ticket_sql
from tests.oracle import assert_same_rows

NAMES = [
    "ticket_first_response", "ticket_backlog", "ticket_resolution_time", "technician_workload", "work_after_solution",
    "daily_ticket_volume", "category_monthly_pivot", "repeat_requesters", "ticket_sla_breach", "ticket_task_effort",
    "satisfaction_by_category", "location_rollup", "ticket_validation", "roster_validation", "category_tree_paths",
    "location_tree_paths", "ticket_sla_at_risk", "ticket_status_periods", "ticket_reopen_rate", "ticket_backlog_flow",
    "ticket_trending_words",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    sql = getattr(ticket_sql, f"{name.upper()}_SQL")
    assert_same_rows(getattr(ticket_queries, name)(spark, root), root, sql)
