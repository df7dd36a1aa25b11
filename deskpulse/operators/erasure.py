"""Removal of the personal data of people who must be forgotten from calls and tickets.

Only cells become null; every row stays, repeated ones included, so counts and
durations over the cleaned tables are those of before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERASED = "_erased"

# Columns of each table that hold personal data, by the column that says whose.
USER_CELLS = {"id": ["name", "realname", "firstname", "phone", "mobile"]}
LINK_CELLS = {"users_id": ["alternative_email"]}
TICKET_CELLS = {"id": ["name", "content"]}
TASK_CELLS = {"tickets_id": ["content"]}
SURVEY_CELLS = {"tickets_id": ["comment"]}
CALL_CELLS = {c: [c] for c in ("callingPartyNumber", "originalCalledPartyNumber", "finalCalledPartyNumber", "lastRedirectDn")}


def erase_cells(rows: DataFrame, forgotten: DataFrame, cells: dict[str, list[str]]) -> DataFrame:
    """``rows`` with nulls in the ``cells`` of each key column whose value is in ``forgotten`` (one column).

    The last column, ``_erased``, says whether a value was lost in the row.  A
    null key matches nothing.
    """
    keys = forgotten.toDF("_key").distinct()
    marked = rows
    for number, key in enumerate(cells):
        hits = keys.select(F.col("_key").alias(f"_key{number}"))
        marked = marked.join(hits, F.col(key) == F.col(f"_key{number}"), "left")
    hit = {cell: F.col(f"_key{number}").isNotNull() for number, names in enumerate(cells.values()) for cell in names}
    lost = F.lit(False)
    for cell, is_hit in hit.items():
        lost = lost | (is_hit & F.col(cell).isNotNull())
    kept = [F.when(~hit[c], F.col(c)).alias(c) if c in hit else F.col(f"`{c}`") for c in rows.columns]
    return marked.select(*kept, lost.alias(ERASED))


def phone_numbers(users: DataFrame, people: DataFrame) -> DataFrame:
    """The mobile numbers of ``people`` (column ``id``), without spaces around them."""
    number = F.trim("mobile")
    return users.join(people, "id", "left_semi").filter(number != "").select(number.alias("number")).distinct()


def requested_tickets(links: DataFrame, people: DataFrame) -> DataFrame:
    """The tickets that ``people`` asked for."""
    asked = links.filter(F.col("type") == 1).join(people.select(F.col("id").alias("users_id")), "users_id", "left_semi")
    return asked.select("tickets_id").distinct()


def without_people(people: DataFrame, users: DataFrame, links: DataFrame, tickets: DataFrame, tasks: DataFrame,
                   surveys: DataFrame, calls: DataFrame) -> dict[str, DataFrame]:
    """The six tables by name without the personal data of ``people`` (column ``id``), each with ``_erased``."""
    theirs = requested_tickets(links, people)
    return {
        "desk_users": erase_cells(users, people, USER_CELLS),
        "ticket_links": erase_cells(links, people, LINK_CELLS),
        "help_tickets": erase_cells(tickets, theirs, TICKET_CELLS),
        "ticket_tasks": erase_cells(tasks, theirs, TASK_CELLS),
        "ticket_satisfactions": erase_cells(surveys, theirs, SURVEY_CELLS),
        "cdr_records": erase_cells(calls, phone_numbers(users, people), CALL_CELLS),
    }
