"""Metrics from the status history of tickets.

A ticket's changes are ordered by date, then id; changes without a date or a
ticket are ignored.  The old status that a change records plays no part, as
entries may be lost: what counts is the change before it.  Sequences use the
bucketed running scan, so no ticket's history has to fit one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.config import TICKET_RULES, TicketRules
from deskpulse.functions.epochs import month_text, ntz_literal
from deskpulse.operators.scans import Running, keyed_running
from deskpulse.operators.tickets import level_target, live_tickets, user_names, with_bucket

OPEN_STATUSES = (1, 2, 3, 4)
DONE_STATUSES = (5, 6)
_PLACE = ("date", "id", "new_status")


def dated_changes(changes: DataFrame) -> DataFrame:
    return changes.filter(F.col("date").isNotNull() & F.col("tickets_id").isNotNull()).select("tickets_id", *_PLACE)


def _running(changes: DataFrame, spec: Running, reverse: bool = False) -> DataFrame:
    order = [F.col(c) for c in _PLACE]
    return keyed_running(changes, ["tickets_id"], F.to_date("date"), order, [spec], reverse)


def with_change_before(changes: DataFrame) -> DataFrame:
    """Add ``before``, the ticket's change before each one; null for its first."""
    return _running(changes, Running("before", F.struct(*_PLACE), "max", include_current=False))


def status_periods(changes: DataFrame) -> DataFrame:
    """One row per stretch that a ticket spent in one status, numbered from 1; the last has no end."""
    rows = with_change_before(dated_changes(changes))
    same = F.col("before").isNotNull() & F.col("before.new_status").eqNullSafe(F.col("new_status"))
    starts = rows.filter(~same).drop("before")
    numbered = _running(starts, Running("period", F.lit(1), "sum"))
    ended = _running(numbered, Running("until", F.col("date"), "min", include_current=False), reverse=True)
    return ended.select(
        "tickets_id",
        F.col("period").cast("int").alias("period"),
        F.col("new_status").alias("status"),
        F.col("date").alias("since"),
        "until",
        F.timestamp_diff("SECOND", F.col("date"), F.col("until")).alias("seconds"),
    )


def reopen_rate(tickets: DataFrame, changes: DataFrame, categories: DataFrame,
                rules: TicketRules = TICKET_RULES) -> DataFrame:
    """Per month of first solution and category bucket: live tickets solved, and how many were opened again.

    A ticket was reopened when its last open status is later than its first
    solution, so two aggregates per ticket are enough.
    """
    place = F.struct("date", "id")
    ends = dated_changes(changes).groupBy("tickets_id").agg(
        F.min(F.when(F.col("new_status").isin(*DONE_STATUSES), place)).alias("solved"),
        F.max(F.when(F.col("new_status").isin(*OPEN_STATUSES), place)).alias("last_open"),
    ).filter(F.col("solved").isNotNull())
    live = with_bucket(live_tickets(tickets, rules).select("id", "itilcategories_id"), categories, rules)
    rows = live.join(ends, live["id"] == ends["tickets_id"])
    counted = rows.groupBy(month_text(F.col("solved.date")).alias("month"), "bucket").agg(
        F.count(F.lit(1)).alias("solved"), F.count(F.when(F.col("last_open") > F.col("solved"), 1)).alias("reopened")
    )
    return counted.withColumn("reopen_rate", F.col("reopened") / F.col("solved"))


def backlog_flow(tickets: DataFrame, changes: DataFrame, first_day: dt.date, last_day: dt.date,
                 rules: TicketRules = TICKET_RULES) -> DataFrame:
    """Per calendar day: live tickets that arrived, were solved and reopened, and those open at its end."""
    known = dated_changes(changes).filter(F.col("new_status").isin(*OPEN_STATUSES, *DONE_STATUSES))
    live = live_tickets(tickets, rules).select(F.col("id").alias("tickets_id"))
    rows = with_change_before(known.join(live, "tickets_id", "left_semi"))
    is_open, was_open = F.col("new_status").isin(*OPEN_STATUSES), F.col("before.new_status").isin(*OPEN_STATUSES)

    def times(condition: Column) -> Column:
        return F.count(F.when(condition, F.lit(1)))

    # All history before the first day counts as the day before it.
    opening = F.lit(first_day - dt.timedelta(days=1))
    daily = rows.withColumn("day", F.greatest(F.to_date("date"), opening)).groupBy("day").agg(
        times(F.col("before").isNull() & is_open).alias("arrived"),
        times(~is_open & was_open).alias("solved"),
        times(is_open & ~was_open).alias("reopened"),
    )
    calendar = changes.sparkSession.range(1).select(F.explode(F.sequence(opening, F.lit(last_day))).alias("day"))
    filled = calendar.join(daily, "day", "left").fillna(0)
    # One row per calendar day, whatever the number of tickets.
    until_now = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    flow = F.sum(F.col("arrived") + F.col("reopened") - F.col("solved")).over(until_now)
    return filled.withColumn("open_at_end", flow).filter(F.col("day") > opening)


def sla_at_risk(tickets: DataFrame, slas: DataFrame, users: DataFrame, as_of: dt.datetime, hours: int = 24,
                rules: TicketRules = TICKET_RULES) -> DataFrame:
    """Live tickets unsolved at a moment that reach their time-to-resolve target within the next hours.

    Tickets already past their target are left out.  Ordered by technician and due time.
    """
    moment, horizon = ntz_literal(as_of), ntz_literal(as_of + dt.timedelta(hours=hours))
    not_yet = [F.col(c).isNull() | (F.col(c) > moment) for c in ("solvedate", "closedate")]
    waiting = live_tickets(tickets, rules).filter((F.col("date") <= moment) & (F.col("slas_id_ttr") != 0) & not_yet[0] & not_yet[1])
    targets = level_target(slas, "sla", rules).select("_sla_id", "_sla_seconds")
    due = waiting.join(targets, F.col("slas_id_ttr") == F.col("_sla_id")).select(
        "id", F.col("users_id_lastupdater").alias("users_id"),
        F.timestamp_add("SECOND", F.col("_sla_seconds"), F.col("date")).alias("due_at"),
    ).filter(F.col("due_at").between(moment, horizon))
    names = user_names(users, due.select(F.col("users_id").alias("id"))).select(F.col("id").alias("_user"), F.col("name").alias("tech_name"))
    named = due.join(names, F.col("users_id") == F.col("_user"), "left")
    left = F.timestamp_diff("SECOND", moment, F.col("due_at")).alias("seconds_left")
    return named.select("id", "users_id", "tech_name", "due_at", left).orderBy("users_id", "due_at", "id")
