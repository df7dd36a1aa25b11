"""Status history metrics on one small history, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from deskpulse.operators import ticket_history as history


def at(day: int, hour: int = 9) -> dt.datetime:
    return dt.datetime(2026, 1, day, hour)


@pytest.fixture(scope="module")
def changes(spark):
    """Ticket 1 is solved, logged as solved again, reopened and closed; ticket 2 stays open; ticket 3 is not live."""
    rows = [
        (1, 1, at(1), 1), (2, 1, at(2), 5), (3, 1, at(2, 10), 5), (4, 1, at(4), 2), (5, 1, at(5), 6),
        (6, 2, at(2), 1), (7, 2, None, 5), (8, 3, at(2), 1),
    ]
    return spark.createDataFrame(rows, "id long, tickets_id long, date timestamp_ntz, new_status int")


@pytest.fixture(scope="module")
def tickets(spark):
    return spark.createDataFrame([(1, 0, 6, 0), (2, 0, 1, 0), (3, 1, 1, 0)], "id long, is_deleted int, status int, itilcategories_id long")


def test_periods_merge_repeated_entries_and_the_last_is_open(changes):
    rows = history.status_periods(changes).where("tickets_id = 1").orderBy("period").collect()
    assert [(r.period, r.status, r.seconds) for r in rows] == [(1, 1, 86400), (2, 5, 172800), (3, 2, 86400), (4, 6, None)]


def test_reopened_tickets_count_in_the_month_of_their_first_solution(spark, changes, tickets):
    categories = spark.createDataFrame([], "id long, completename string")
    rows = history.reopen_rate(tickets, changes, categories).collect()
    assert [(r.month, r.solved, r.reopened, r.reopen_rate) for r in rows] == [("2026-01", 1, 1, 1.0)]


def test_backlog_carries_history_from_before_the_first_day(changes, tickets):
    rows = history.backlog_flow(tickets, changes, dt.date(2026, 1, 2), dt.date(2026, 1, 5)).orderBy("day").collect()
    assert [tuple(r)[1:] for r in rows] == [(1, 1, 0, 1), (0, 0, 0, 1), (0, 0, 1, 2), (0, 1, 0, 1)]
