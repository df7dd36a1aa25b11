"""Queries across calls and tickets: reference SQL on the test tables, and edges worked out by hand on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from deskpulse.operators import contacts
from deskpulse.plans import call_store, contact_queries, contact_sql
from deskpulse.streaming import ticket_stream
from tests.oracle import assert_same_rows

NAMES = ["first_contact_resolution", "contact_cases", "agent_channel_workload", "dashboard_star_schema", "live_ticket_board"]
T0 = dt.datetime(2026, 5, 4, 10)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    assert_same_rows(getattr(contact_queries, name)(spark, root), root, getattr(contact_sql, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_figures_as_known(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_rows(call_store.call_figures_as_known(spark, root), root, contact_sql.CALL_FIGURES_AS_KNOWN_SQL)


def later(seconds: int) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_a_return_after_exactly_a_week_counts_and_one_second_later_does_not(spark):
    week = 604_800
    rows = [(1, 7, None, T0), (2, 7, later(week), None), (3, 8, None, T0), (4, 8, later(week + 1), None), (5, 9, None, T0), (6, 10, None, T0), (7, 11, None, T0), (8, 12, later(5), T0)]
    tickets = spark.createDataFrame([(i, u, opened, solved, 0, 1, 0) for i, u, opened, solved in rows], "id long, u long, date timestamp_ntz, solvedate timestamp_ntz, is_deleted int, status int, itilcategories_id long")
    links = tickets.select(F.col("id").alias("tickets_id"), F.col("u").alias("users_id"), F.lit(1).alias("type"), F.lit(None).cast("string").alias("alternative_email"))
    users = spark.createDataFrame([(9, " 900 "), (10, "901"), (11, "902")], "id long, mobile string")
    categories = spark.createDataFrame([], "id long, completename string")
    at = int((T0 - dt.datetime(1970, 1, 1)).total_seconds()) + 18_000
    facts = spark.createDataFrame([("inbound", "900", at + week), ("ivr", "901", at + week + 1), ("ivr", "902", at)], "direction string, caller string, started long")
    row = contacts.first_contact_resolution(tickets, links, users, categories, facts).collect()
    # Came back: users 7 and 9.  A ticket opened after its own solution (user 12) is no return.
    assert [(r.month, r.solved, r.no_return) for r in row] == [("2026-05", 6, 4)]


def test_tokens_link_people_and_hide_the_secret(spark, sf0001, caplog):
    one, again = (contact_queries.deidentified_release(spark, sf0001, "a secret made up for this test") for _ in range(2))
    other = contact_queries.deidentified_release(spark, sf0001, "another")
    tokens = lambda df: {(r.kind, r.source_id): r.person_token for r in df.collect()}
    assert tokens(one) == tokens(again)
    first, second = ({t for t in tokens(df).values() if t} for df in (one, other))
    assert first and len(first) == len(second) and not first & second
    numbers = spark.createDataFrame([("987",), ("987",), (" 987",), ("",), (None,)], "n string").select("n", contacts.person_token(F.col("n"), "xyzzy-secret").alias("t"))
    rows = [r.t for r in numbers.collect()]
    assert rows[0] == rows[1] != rows[2] and rows[3:] == [None, None]
    assert "xyzzy-secret" not in numbers._jdf.queryExecution().toString()


def test_board_is_the_same_in_any_order_and_after_restarts(spark, tmp_path):
    schema = "id long, tickets_id long, date timestamp_ntz, new_status int"
    changes = [(1, 1, T0, 1), (2, 1, later(60), 5), (3, 2, later(10), 1), (4, 2, later(10), 2), (5, 3, None, 4), (6, 4, later(99), 1)]
    boards = []
    for name, order in (("a", changes), ("b", changes[::-1] + changes[:2])):
        landing, work = str(tmp_path / name), str(tmp_path / f"{name}-work")
        for row in order:
            spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(landing)
            ticket_stream.latest_changes_stream(spark.readStream.schema(schema).parquet(landing), work + "/t", work + "/c")
        boards.append(sorted(map(tuple, ticket_stream.ticket_board(spark, work + "/t").collect())))
    assert boards[0] == boards[1] == [(1, 1, later(99)), (2, 1, later(10)), (5, 1, later(60))]


def test_updates_in_any_steps_give_the_same_calls(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(call_store, "COMPACT_AFTER", 2)
    raw, roster = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("cdr_records", "agent_roster"))
    cuts = [dt.datetime(2026, m, 1) for m in (3, 6, 9)] + [dt.datetime(2030, 1, 1)]
    whole, steps = str(tmp_path / "whole"), str(tmp_path / "steps")
    assert call_store.update_calls(spark, raw, roster, whole) > 0 == call_store.update_calls(spark, raw, roster, whole)
    for before, cut in zip([dt.datetime(2000, 1, 1), *cuts], cuts, strict=False):
        call_store.update_calls(spark, raw.filter(F.col("landed_at").between(F.lit(str(before)).cast("timestamp_ntz"), F.lit(str(cut)).cast("timestamp_ntz"))), roster, steps)
    rows = [sorted(map(str, call_store.stored_calls(spark, path).collect())) for path in (whole, steps)]
    assert rows[0] == rows[1]
    june = call_store.stored_calls(spark, steps, dt.date(2026, 6, 1), dt.date(2026, 6, 30))
    assert 0 < june.count() < len(rows[0]) and "PartitionFilters: [isnotnull(day" in june._jdf.queryExecution().toString()
