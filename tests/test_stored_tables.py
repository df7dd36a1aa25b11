"""Merges, reruns and file reads with rows worked out by hand; all input is made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from deskpulse.config import CDR_RECORD_COLUMNS
from deskpulse.operators import call_reports, forecasting, ticket_metrics
from deskpulse.plans import  ticket_queries
from deskpulse.sources.partitions import read_partitions, write_partitions

DAY = 86400


def records(spark, rows):
    """Raw records from (pkid, origination epoch text, hour of landing)."""
    data = spark.createDataFrame(rows, "pkid string, dateTimeOrigination string, hour int")
    others = [F.lit("0").alias(c) if c.startswith("dateTime") else F.lit("1" if c == "cdrRecordType" else None).cast("string").alias(c)
              for c in CDR_RECORD_COLUMNS if c not in ("pkid", "dateTimeOrigination")]
    landed = F.expr("make_timestamp_ntz(2026, 5, 1, hour, 0, 0)").alias("landed_at")
    return data.select("*", *others, F.lit("f").alias("source_file"), landed).drop("hour").select(*CDR_RECORD_COLUMNS, "source_file", "landed_at")


def test_emptied_partitions_read_as_empty(spark, tmp_path):
    path, day = str(tmp_path / "t"), lambda n: dt.date(2026, 1, n)
    rows = spark.createDataFrame([(1, day(1)), (2, day(2))], "x int, day date")
    write_partitions(rows, "day", path)
    write_partitions(rows.filter("x = 3"), "day", path, rows.filter("x = 1").select("day"))
    assert [tuple(r) for r in read_partitions(spark, "day", path).collect()] == [(2, day(2))]


def write_file(folder, name, text, age_days=0):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)
    if age_days:
        then = os.path.getmtime(path) - age_days * DAY
        os.utime(path, (then, then))


def test_one_wrong_day_does_not_stop_the_hourly_grid(spark):
    facts = spark.createDataFrame([(dt.date(2026, 1, 1),), (dt.date(2026, 1, 3),)], "day date")
    assert forecasting.hourly_grid(facts).count() == 72
    assert forecasting.hourly_grid(facts.filter("day is null")).count() == 0


def test_extensions_lose_all_white_space(spark):
    roster = spark.createDataFrame([("\t123 ",), (" \n",)], "extension string")
    found = {r.extension for r in call_reports.extension_set(roster).collect()}
    assert "123" in found and "" not in found


def land(landing, name, *calls, age_days=0):
    """A landed file of calls (pkid, start, connect, end) of the softphone SEP1."""
    lines = [",".join(CDR_RECORD_COLUMNS)]
    for pkid, start, connect, end in calls:
        values = {"cdrRecordType": "1", "pkid": pkid, "origDeviceName": "SEP1", "dateTimeOrigination": str(start),
                  "dateTimeConnect": str(connect), "dateTimeDisconnect": str(end)}
        lines.append(",".join(values.get(c, "") for c in CDR_RECORD_COLUMNS))
    write_file(landing, name, "\n".join(lines) + "\n", age_days)


def test_checked_rows_are_set_apart(spark, tmp_path):
    roster = spark.createDataFrame([("A", "Ann", "1"), ("B", "Bo", "x"), ("C", " Cy", "")], "device_name string, agent_name string, extension string")
    for _ in range(2):
        bad = ticket_queries.quarantine(ticket_metrics.check_roster(roster), str(tmp_path))
    found = sorted((r.device_name, r.issue) for r in ticket_metrics.issue_rows(bad, "device_name").collect())
    assert found == [("B", "non_digit_extension"), ("C", "missing_extension"), ("C", "padded_name")]
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "clean")).collect()] == [("A", "Ann", "1")]


def test_written_reports_keep_their_order_and_replace_earlier_ones(spark, tmp_path):
    path = str(tmp_path / "report")
    for n in (50, 30):
        rows = ticket_queries.written_report(spark.range(n).orderBy(F.desc("id")), path)
        assert [r.id for r in rows.collect()] == list(range(n))[::-1]
    assert spark.read.parquet(path).count() == 30


def jobs_of(spark, query):
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId)))
