"""Run reference SQL with DuckDB over the Parquet tables and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "cdr_records", "agent_roster", "help_tickets", "ticket_links", "desk_users", "ticket_tasks",
    "ticket_satisfactions", "ticket_categories", "ticket_locations", "request_types", "sla_levels", "ola_levels",
    "ticket_status_changes", "hunt_group_members",
)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def spark_rows(df) -> list[tuple]:
    return normalise(tuple(r) for r in df.collect())


def assert_same_rows(df, root: str, sql: str, ordered: bool = False) -> None:
    cols, expected = duckdb_rows(root, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    got = spark_rows(df)
    expected = normalise(expected)
    if ordered:
        assert got == expected
    else:
        diff_missing = Counter(expected) - Counter(got)
        diff_extra = Counter(got) - Counter(expected)
        assert not diff_missing and not diff_extra, (
            f"missing {list(diff_missing.items())[:5]} extra {list(diff_extra.items())[:5]}"
        )
