"""Erasure of people: counts against reference SQL, cells by hand on made-up people, and a run that was stopped."""

from __future__ import annotations

import os

import pytest

from deskpulse.plans import contact_sql, erasure_jobs
from tests.oracle import assert_same_rows

USER = "id long, name string, realname string, firstname string, phone string, mobile string, is_active int"
CALL = "callingPartyNumber string, originalCalledPartyNumber string, finalCalledPartyNumber string, lastRedirectDn string, pkid string"


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_counts_equal_reference_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_rows(erasure_jobs.personal_data_erasure(spark, root), root, contact_sql.PERSONAL_DATA_ERASURE_SQL)


@pytest.fixture
def root(spark, tmp_path):
    def save(name: str, rows: list, schema: str) -> None:
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    save("desk_users", [(1, "gone", None, "Gil", "", " 900000001 ", 0), (2, "stays", "S", "Sue", "5", "900000002", 1), (3, None, None, None, None, None, 0)],
         USER)
    save("ticket_links", [(1, 10, 1, 1, "gil@example.org"), (2, 11, 1, 2, None), (3, 11, 2, 1, "sue@example.org")],
         "id long, tickets_id long, users_id long, type int, alternative_email string")
    save("help_tickets", [(10, "Gil's mouse", None, 1), (11, "Sue's screen", "broken", 0)], "id long, name string, content string, is_deleted int")
    save("ticket_tasks", [(1, 10, "called Gil"), (2, 11, "called Sue")], "id long, tickets_id long, content string")
    save("ticket_satisfactions", [(1, 10, None), (2, 11, "thanks")], "id long, tickets_id long, comment string")
    save("cdr_records", [("900000001", "4001", "4001", None, "a")] * 2 + [("4001", "900000002", " 900000001", "900000001", "b"), (None, "", "4001", "4001", "c")], CALL)
    return str(tmp_path)


CLEANED = {
    "desk_users": [(1, None, None, None, None, None, 0), (2, "stays", "S", "Sue", "5", "900000002", 1), (3, None, None, None, None, None, 0)],
    "ticket_links": [(1, 10, 1, 1, None), (2, 11, 1, 2, None), (3, 11, 2, 1, "sue@example.org")],
    "help_tickets": [(10, None, None, 1), (11, "Sue's screen", "broken", 0)],
    "ticket_tasks": [(1, 10, None), (2, 11, "called Sue")],
    "ticket_satisfactions": [(1, 10, None), (2, 11, "thanks")],
    "cdr_records": [(None, "4001", "4001", None, "a")] * 2 + [("4001", "900000002", " 900000001", None, "b"), (None, "", "4001", "4001", "c")],
}
COUNTS = {("desk_users", 3, 1), ("ticket_links", 3, 1), ("help_tickets", 2, 1), ("ticket_tasks", 2, 1), ("ticket_satisfactions", 2, 0), ("cdr_records", 4, 3)}


def test_a_stopped_run_is_finished_for_the_same_people(spark, root, monkeypatch):
    target, write = f"{root}/cleaned", erasure_jobs._write

    def stops(rows, name, folder):
        if name == "help_tickets":
            rows.write.parquet(f"{folder}/{name}-unfinished")
            raise KeyboardInterrupt
        write(rows, name, folder)

    monkeypatch.setattr(erasure_jobs, "_write", stops)
    with pytest.raises(KeyboardInterrupt):
        erasure_jobs.erase_people(spark, root, target)
    monkeypatch.setattr(erasure_jobs, "_write", write)
    before = set(os.listdir(target))
    # In the meantime another account became inactive: it belongs to the next erasure.
    spark.createDataFrame([(2, "stays", "S", "Sue", "5", "900000002", 0)], USER).write.mode("append").parquet(f"{root}/desk_users.parquet")
    found = erasure_jobs.erase_people(spark, root, target)
    assert {tuple(r) for r in found.collect()} == COUNTS
    assert before < set(os.listdir(target))
    for name, rows in CLEANED.items():
        assert sorted(map(tuple, erasure_jobs.read_cleaned(spark, target, name).collect()), key=str) == sorted(rows, key=str), name
    with pytest.raises(ValueError, match="other people"):
        erasure_jobs.erase_people(spark, root, target, spark.createDataFrame([(2,)], "id long"))


def test_no_people_changes_nothing(spark, root):
    nobody = spark.createDataFrame([], "id long")
    found = erasure_jobs.erase_people(spark, root, f"{root}/same", nobody).collect()
    assert {r.erased_rows for r in found} == {0} and len(found) == 6
    for name in CLEANED:
        left, right = spark.read.parquet(f"{root}/{name}.parquet"), erasure_jobs.read_cleaned(spark, f"{root}/same", name)
        assert left.schema == right.schema and left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()
