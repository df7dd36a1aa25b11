"""The ticket queries equal their reference SQL, and the report keeps its order."""

from __future__ import annotations

import pytest

from deskpulse.plans import ticket_queries, ticket_sql
from tests.oracle import assert_same_rows

CASES = [
    ("category_dimension", ticket_sql.CATEGORY_DIMENSION_SQL, False),
    ("ticket_report", ticket_sql.TICKET_REPORT_SQL, True),
    ("ticket_report_backfill", ticket_sql.TICKET_REPORT_BACKFILL_SQL, True),
    ("requester_list", ticket_sql.REQUESTER_LIST_SQL, False),
    ("ticket_actor_roles", ticket_sql.TICKET_ACTOR_ROLES_SQL, False),
    ("ticket_children", ticket_sql.TICKET_CHILDREN_SQL, False),
    ("ticket_service_levels", ticket_sql.TICKET_SERVICE_LEVELS_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, sql, ordered):
    root = request.getfixturevalue(folder)
    assert_same_rows(getattr(ticket_queries, name)(spark, root), root, sql, ordered=ordered)


def test_report_has_one_row_per_ticket(spark, sf001):
    df = ticket_queries.ticket_report(spark, sf001)
    assert df.count() == df.select("ID").distinct().count() > 0
