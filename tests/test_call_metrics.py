"""Call facts, metrics and feed audits equal their reference SQL on the test tables."""

from __future__ import annotations

import pytest

from deskpulse.plans import call_queries, call_sql
from tests.oracle import assert_same_rows

NAMES = [
    "call_facts", "agent_daily_calls", "agent_handle_time_daily", "hourly_call_volume", "ivr_daily_summary", "extension_answer_rate",
    "route_class_mix", "top_external_callers", "call_leg_chains", "talk_time_histogram", "frequent_numbers",
    "agent_monthly_rank", "service_level_daily", "monthly_call_kpis", "repeat_callers", "caller_sessions",
    "unanswered_callbacks", "agent_call_gaps", "agent_handoffs", "agent_peak_concurrency", "trunk_peak_concurrency",
    "call_durations", "ivr_port_load", "roster_unmatched_devices", "queue_wait_daily", "hunt_group_waits", "cdr_duplicate_records",
    "late_cdr_rows", "cdr_quality_summary", "cdr_file_audit",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    sql = getattr(call_sql, f"{name.upper()}_SQL")
    assert_same_rows(getattr(call_queries, name)(spark, root), root, sql)
