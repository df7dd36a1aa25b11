"""Properties: enrichment equals date arithmetic; reports keep their invariants; results ignore time zone and partitions."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deskpulse.config import UTC_OFFSET_SECONDS
from deskpulse.operators.cdr import with_call_times
from deskpulse.plans import call_queries, ticket_queries
from tests.oracle import spark_rows

EPOCH = dt.datetime(1970, 1, 1)
DAY = 86400


def _local(epoch: int) -> tuple[dt.date, str]:
    wall = EPOCH + dt.timedelta(seconds=epoch - UTC_OFFSET_SECONDS)
    return wall.date(), wall.strftime("%H:%M:%S")


def _hms(seconds: int | None) -> str | None:
    if seconds is None:
        return None
    return f"{seconds // 3600:02d}:{seconds % 3600 // 60:02d}:{seconds % 60:02d}"


def _within(duration: int) -> int | None:
    days = duration // DAY
    return duration - days * DAY if 0 <= days <= 500 else None


def _expected(o: int, c: int, d: int) -> dict:
    connect = d if c == 0 else c
    talk = 0 if c == 0 else d - c
    ring = connect - o
    o_date, o_time = _local(o)
    c_date, c_time = _local(connect)
    d_date, d_time = _local(d) if d != 0 else (None, None)
    return {
        "dateTimeOrigination_date": o_date, "dateTimeOrigination_hour": o_time,
        "dateTimeConnect_date": c_date, "dateTimeConnect_hour": c_time,
        "dateTimeDisconnect_date": d_date, "dateTimeDisconnect_hour": d_time,
        "Disconnect_Connect": talk, "Disconnect_Connect_days": talk // DAY,
        "Disconnect_Connect_seconds": _within(talk), "Disconnect_Connect_time": _hms(_within(talk)),
        "Dur_timbrado": ring, "Dur_timbrado_days": ring // DAY,
        "Dur_timbrado_seconds": _within(ring), "Dur_timbrado_time": _hms(_within(ring)),
    }


_epoch = st.one_of(st.just(0), st.integers(min_value=1_500_000_000, max_value=1_900_000_000))
_calls = st.lists(st.tuples(st.integers(1_500_000_000, 1_900_000_000), _epoch, _epoch), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(_calls)
def test_enrichment_equals_date_arithmetic(spark, calls):
    # Made-up epochs: connect and disconnect may be 0 (did not happen) or fall before origination.
    rows = [(f"p{i}", o, c, d) for i, (o, c, d) in enumerate(calls)]
    df = spark.createDataFrame(rows, "pkid string, dateTimeOrigination long, dateTimeConnect long, "
                                     "dateTimeDisconnect long")
    got = {r["pkid"]: r.asDict() for r in with_call_times(df).collect()}
    for pkid, o, c, d in rows:
        row = got[pkid]
        for name, value in _expected(o, c, d).items():
            assert row[name] == value, (name, o, c, d)


def _rows(df) -> Counter:
    return Counter(spark_rows(df))


@pytest.mark.parametrize("query", [call_queries.ivr_report, call_queries.call_facts, ticket_queries.ticket_report,
                                   call_queries.trunk_peak_concurrency])
def test_session_time_zone_does_not_change_results(spark, sf0001, query):
    base = _rows(query(spark, sf0001))
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        # A zone with a daylight-saving gap and one far from the desk's offset.
        for zone in ("America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert _rows(query(spark, sf0001)) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize("query", [call_queries.repeat_callers, call_queries.agent_call_gaps,
                                   call_queries.agent_handle_time_daily, ticket_queries.ticket_resolution_time])
def test_partition_count_does_not_change_results(spark, odd, query):
    base = _rows(query(spark, odd))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            assert _rows(query(spark, odd)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_invariants_on_the_tables(spark, request, folder):
    root = request.getfixturevalue(folder)
    # One row per ticket, even where the links repeat a ticket.
    ids = [r["ID"] for r in ticket_queries.ticket_report(spark, root).select("ID").collect()]
    assert len(ids) == len(set(ids))
    # The outbound report only holds answered calls.
    statuses = {r[0] for r in call_queries.outbound_report(spark, root).select("Tipo_Resp_Llamada").distinct().collect()}
    assert statuses <= {"R"}
    # Duration text is the clock form of duration seconds, and both are null together.
    enriched = call_queries.cdr_enrich(spark, root)
    for stem in ("Disconnect_Connect", "Dur_timbrado"):
        for row in enriched.select(f"{stem}_seconds", f"{stem}_time").distinct().collect():
            seconds, text = row
            assert (seconds is None) == (text is None)
            if seconds is not None:
                hours, minutes, secs = (int(part) for part in text.split(":"))
                assert hours * 3600 + minutes * 60 + secs == seconds and minutes < 60 and secs < 60
