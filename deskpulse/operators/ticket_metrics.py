"""Ticket metrics: backlog, resolution times, workload, volumes, surveys and data validation.

Dimension lookups (categories, locations, request types, levels) are joins
without hints; the planner broadcasts them by measured size.  Aggregates are
grouped with map-side combine; the one ordered sequence (repeat requesters)
uses the bucketed running scan, so a requester with very many tickets does
not land in one task.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.config import TICKET_RULES, TicketRules
from deskpulse.functions.epochs import month_text, ntz_literal
from deskpulse.functions.rules import exact_label
from deskpulse.operators.scans import Running, grouped_quantile, keyed_running
from deskpulse.operators.tickets import level_target, live_tickets, user_names, with_bucket


def _seconds_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("SECOND", start, end)


def _exact_seconds(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def week_start(day: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))


def first_response(tickets: DataFrame, tasks: DataFrame, rules: TicketRules = TICKET_RULES) -> DataFrame:
    """Per live ticket: first logged task time and seconds from opening to it."""
    first = tasks.filter(F.col("date").isNotNull()).groupBy("tickets_id").agg(F.min("date").alias("first_task_at"))
    live = live_tickets(tickets, rules).select("id", "date")
    joined = live.join(first, live["id"] == first["tickets_id"], "left")
    return joined.select(
        "id",
        "first_task_at",
        _seconds_between(F.col("date"), F.col("first_task_at")).alias("response_seconds"),
        F.col("first_task_at").isNotNull().alias("responded"),
    )


def backlog(tickets: DataFrame, categories: DataFrame, as_of: dt.date, rules: TicketRules = TICKET_RULES) -> DataFrame:
    """Open live tickets per bucket as of a date, with the oldest opening and mean age in days."""
    as_of_col = F.lit(as_of)

    def done(column: str) -> Column:
        return F.coalesce(F.to_date(F.col(column)) <= as_of_col, F.lit(False))

    open_ = (
        live_tickets(tickets, rules)
        .filter((F.to_date("date") <= as_of_col) & ~done("solvedate") & ~done("closedate"))
        .select("id", "date", "itilcategories_id")
    )
    bucketed = with_bucket(open_, categories, rules)
    return bucketed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("open_tickets"),
        F.min("date").alias("oldest_opened"),
        F.avg(F.datediff(as_of_col, F.to_date("date"))).cast("double").alias("avg_age_days"),
    )


def resolution_time(tickets: DataFrame, categories: DataFrame, rules: TicketRules = TICKET_RULES) -> DataFrame:
    """Monthly solved count, mean and median hours to solution per bucket."""
    solved = live_tickets(tickets, rules).filter(
        F.col("solvedate").isNotNull() & (F.col("solvedate") >= F.col("date"))
    ).select("id", "date", "solvedate", "itilcategories_id")
    hours = _exact_seconds(F.col("date"), F.col("solvedate")) / 3600.0
    rows = with_bucket(solved, categories, rules).withColumns({"hours": hours, "month": month_text(F.col("solvedate"))})
    summary = rows.groupBy("month", "bucket").agg(
        F.count(F.lit(1)).alias("solved"),
        F.avg("hours").cast("double").alias("avg_hours"),
    )
    # The median is exact but never holds a (month, bucket) group in one task.
    median = grouped_quantile(rows, ["month", "bucket"], "hours", 0.5, out="median_hours")
    return summary.join(median, ["month", "bucket"], "left")


def work_after_solution(tickets: DataFrame, tasks: DataFrame, categories: DataFrame,
                        rules: TicketRules = TICKET_RULES) -> DataFrame:
    """Per month of solution and category bucket: solved tickets, and how many had a task logged after solving.

    A task dated after the solution time means the ticket needed more work,
    so the share is a reopen signal.  Tasks are first reduced to their latest
    date per ticket (partial aggregation, so a ticket with very many tasks is
    spread over many tasks of the job), then joined one-to-one to tickets.
    """
    solved = live_tickets(tickets, rules).filter(F.col("solvedate").isNotNull()).select(
        "id", "solvedate", "itilcategories_id"
    )
    last_task = tasks.filter(F.col("date").isNotNull()).groupBy("tickets_id").agg(
        F.max("date").alias("_last_task")
    )
    joined = with_bucket(solved, categories, rules).join(
        last_task, F.col("id") == F.col("tickets_id"), "left"
    )
    after = F.coalesce(F.col("_last_task") > F.col("solvedate"), F.lit(False))
    return joined.groupBy(month_text(F.col("solvedate")).alias("month"), "bucket").agg(
        F.count(F.lit(1)).alias("solved"),
        F.count(F.when(after, F.lit(1))).alias("worked_after"),
        (F.count(F.when(after, F.lit(1))) / F.count(F.lit(1))).cast("double").alias("share_worked_after"),
    )


def technician_workload(tickets: DataFrame, tasks: DataFrame, users: DataFrame,
                        rules: TicketRules = TICKET_RULES) -> DataFrame:
    """Weekly tickets last updated and closed, tasks and hours logged, per user.

    Both sources are reshaped to one row layout and unioned before a single
    grouped aggregate, instead of a full outer join of two aggregates.
    """
    updated = live_tickets(tickets, rules).filter(F.col("date_mod").isNotNull()).select(
        F.col("users_id_lastupdater").alias("users_id"),
        week_start(F.to_date("date_mod")).alias("week"),
        F.lit(1).alias("_updated"),
        F.when(F.col("status") == 6, 1).otherwise(0).alias("_closed"),
        F.lit(0).alias("_task"),
        F.lit(0).cast("long").alias("_action"),
    )
    logged = tasks.filter(F.col("date").isNotNull()).select(
        "users_id",
        week_start(F.to_date("date")).alias("week"),
        F.lit(0).alias("_updated"),
        F.lit(0).alias("_closed"),
        F.lit(1).alias("_task"),
        F.col("actiontime").cast("long").alias("_action"),
    )
    per_week = updated.unionByName(logged).groupBy("users_id", "week").agg(
        F.sum("_updated").cast("long").alias("tickets_updated"),
        F.sum("_closed").cast("long").alias("closed"),
        F.sum("_task").cast("long").alias("tasks"),
        (F.coalesce(F.sum("_action"), F.lit(0)) / 3600.0).cast("double").alias("action_hours"),
    )
    names = user_names(users, per_week.select(F.col("users_id").alias("id")))
    joined = per_week.join(names, per_week["users_id"] == names["id"], "left")
    return joined.select(
        "users_id", "week", F.trim(F.col("name")).alias("tech_name"), "tickets_updated", "closed", "tasks",
        "action_hours",
    )


def daily_volume(tickets: DataFrame, request_types: DataFrame, rules: TicketRules = TICKET_RULES) -> DataFrame:
    """Live tickets opened per day and request channel, and how many were solved that day."""
    live = live_tickets(tickets, rules).select("date", "solvedate", "requesttypes_id")
    channels = request_types.select(F.col("id").alias("_rt"), F.col("name").alias("request_type"))
    rows = live.join(channels, live["requesttypes_id"] == channels["_rt"], "left").withColumn(
        "day", F.to_date("date")
    )
    return rows.groupBy("day", "request_type").agg(
        F.count(F.lit(1)).alias("opened"),
        F.count(F.when(F.to_date("solvedate") == F.col("day"), F.lit(1))).alias("solved_same_day"),
    )


def bucket_column_name(label: str) -> str:
    """A bucket label as a column name: accents dropped, spaces as underscores."""
    plain = "".join(ch for ch in unicodedata.normalize("NFKD", label) if not unicodedata.combining(ch))
    return plain.replace(" ", "_")


def category_monthly_pivot(tickets: DataFrame, categories: DataFrame, rules: TicketRules = TICKET_RULES) -> DataFrame:
    """Monthly live tickets, one column per bucket (fixed list, so no extra pass for pivot values), plus total."""
    labels = rules.bucket_labels
    rows = with_bucket(live_tickets(tickets, rules).select("id", "date", "itilcategories_id"), categories, rules)
    rows = rows.withColumn("month", month_text(F.col("date")))
    pivoted = rows.groupBy("month").pivot("bucket", list(labels)).agg(F.count(F.lit(1)))
    counts = [F.coalesce(F.col(f"`{label}`"), F.lit(0)).cast("long").alias(bucket_column_name(label)) for label in labels]
    total = None
    for label in labels:
        part = F.coalesce(F.col(f"`{label}`"), F.lit(0)).cast("long")
        total = part if total is None else total + part
    return pivoted.select("month", *counts, total.alias("total"))


def requester_key(rules: TicketRules = TICKET_RULES) -> Column:
    """A requester's identity: the user id as text, or the trimmed lower-cased address for no account."""
    address = F.lower(F.trim(F.col("alternative_email")))
    return F.when(F.col("users_id") != 0, F.col("users_id").cast("string")).otherwise(
        F.when(address != "", address)
    )


def repeat_requesters(tickets: DataFrame, links: DataFrame, window_seconds: int = 604800,
                      rules: TicketRules = TICKET_RULES) -> DataFrame:
    """Requesters opening another live ticket within ``window_seconds`` of a previous one."""
    live = live_tickets(tickets, rules).select("id", "date")
    requesters = links.filter(F.col("type") == rules.requester_link_type).select(
        F.col("tickets_id"), requester_key(rules).alias("requester")
    ).filter(F.col("requester").isNotNull())
    pairs = requesters.join(live, requesters["tickets_id"] == live["id"], "inner").select(
        "requester", "id", "date"
    ).distinct()
    scanned = keyed_running(
        pairs, ["requester"], F.to_date("date"), [F.col("date"), F.col("id")],
        [Running("_prev", F.col("date"), "max", include_current=False)],
    )
    repeat = F.col("_prev").isNotNull() & (_exact_seconds(F.col("_prev"), F.col("date")) <= window_seconds)
    return (
        scanned.groupBy("requester")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.count(F.when(repeat, F.lit(1))).alias("repeats"),
            F.max("date").alias("last_opened"),
        )
        .filter(F.col("repeats") > 0)
    )


def sla_breach(tickets: DataFrame, slas: DataFrame, as_of: dt.datetime, rules: TicketRules = TICKET_RULES) -> DataFrame:
    """Live tickets with a time-to-resolve target that missed it, as of a moment."""
    moment = ntz_literal(as_of)
    live = live_tickets(tickets, rules).filter((F.col("date") <= moment) & (F.col("slas_id_ttr") != 0)).select(
        "id", "date", "solvedate", "slas_id_ttr"
    )
    targets = level_target(slas, "sla", rules).select("_sla_id", F.col("_sla_seconds").alias("target_seconds"))
    rows = live.join(targets.filter(F.col("target_seconds").isNotNull()), F.col("slas_id_ttr") == F.col("_sla_id"))
    resolved = F.when(
        F.col("solvedate").isNotNull() & (F.col("solvedate") <= moment), _seconds_between(F.col("date"), F.col("solvedate"))
    )
    rows = rows.withColumn("resolution_seconds", resolved)
    breached = F.when(
        F.col("resolution_seconds").isNotNull(), F.col("resolution_seconds") > F.col("target_seconds")
    ).otherwise(_exact_seconds(F.col("date"), moment) > F.col("target_seconds"))
    return rows.select("id", "target_seconds", "resolution_seconds", breached.alias("breached"))


def task_effort(tasks: DataFrame) -> DataFrame:
    """Monthly effort per assigned technician: tasks, tickets, hours, private and done tasks."""
    rows = tasks.filter((F.col("users_id_tech") != 0) & F.col("date").isNotNull()).withColumn(
        "month", month_text(F.col("date"))
    )
    return rows.groupBy("users_id_tech", "month").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_distinct("tickets_id").alias("tickets"),
        (F.coalesce(F.sum("actiontime"), F.lit(0)) / 3600.0).cast("double").alias("action_hours"),
        F.count(F.when(F.col("is_private") == 1, F.lit(1))).alias("private_tasks"),
        F.count(F.when(F.col("state") == 2, F.lit(1))).alias("done_tasks"),
    )


def satisfaction_by_category(satisfactions: DataFrame, tickets: DataFrame, categories: DataFrame,
                             rules: TicketRules = TICKET_RULES) -> DataFrame:
    """Monthly answered surveys per bucket: count, mean score and share scoring 4 or 5."""
    answered = satisfactions.filter(
        F.col("satisfaction").between(1, 5) & F.col("date_answered").isNotNull()
    ).select("tickets_id", "satisfaction", "date_answered")
    with_ticket = answered.join(
        tickets.select(F.col("id").alias("tickets_id"), "itilcategories_id"), "tickets_id", "inner"
    )
    rows = with_bucket(with_ticket, categories, rules).withColumn("month", month_text(F.col("date_answered")))
    return rows.groupBy("month", "bucket").agg(
        F.count(F.lit(1)).alias("surveys"),
        F.avg("satisfaction").cast("double").alias("avg_score"),
        F.avg(F.when(F.col("satisfaction") >= 4, 1.0).otherwise(0.0)).cast("double").alias("satisfied_share"),
    )


def location_rollup(tickets: DataFrame, locations: DataFrame, rules: TicketRules = TICKET_RULES) -> DataFrame:
    """Live tickets rolled up over region, district and school, with a grand total."""
    live = live_tickets(tickets, rules).select("id", "locations_id")
    loc = locations.select(F.col("id").alias("_loc"), "completename")
    rows = live.join(loc, live["locations_id"] == loc["_loc"], "left")
    parts = F.split(F.col("completename"), ">")
    levels = {f"l{i + 1}": F.trim(F.get(parts, i)) for i in range(3)}
    rows = rows.withColumns(levels)
    rolled = rows.rollup("l1", "l2", "l3").agg(F.count(F.lit(1)).alias("tickets"), F.grouping_id().alias("_gid"))
    level = exact_label(F.col("_gid"), ((0, 3), (1, 2), (3, 1), (7, 0)), None).cast("int")
    return rolled.select(level.alias("grouping_level"), "l1", "l2", "l3", "tickets")


def _with_issues(df: DataFrame, checks: list[tuple[str, Column, Column]], keep: list[str]) -> DataFrame:
    """The kept columns and ``issues``: the name and value of every check that a row fails."""
    issue_structs = [
        F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(name).alias("issue"), value.cast("string").alias("value")))
        for name, cond, value in checks
    ]
    return df.select(*keep, F.filter(F.array(*issue_structs), lambda x: x.isNotNull()).alias("issues"))


def split_by_issues(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with issues, rows without, these in their original columns) of a checked table."""
    return checked.filter(F.size("issues") > 0), checked.filter(F.size("issues") == 0).drop("issues")


def issue_rows(quarantined: DataFrame, *columns: str) -> DataFrame:
    """One row per row and issue: ``columns``, ``issue`` and ``value``."""
    return quarantined.select(*columns, F.explode("issues").alias("_i")).select(*columns, "_i.issue", "_i.value")


def _ts_text(c: Column) -> Column:
    # Formatting would go through the session's time zone.
    return F.substring(c.cast("string"), 1, 19)


def check_tickets(tickets: DataFrame, categories: DataFrame, locations: DataFrame, request_types: DataFrame,
                  rules: TicketRules = TICKET_RULES) -> DataFrame:
    """All tickets with their ``issues``: impossible codes, dates or references."""
    def known(dim: DataFrame, alias: str) -> DataFrame:
        return dim.select(F.col("id").alias(alias)).distinct().select(alias, F.lit(True).alias(f"{alias}_ok"))

    joined = (
        tickets.join(known(categories, "_cat"), tickets["itilcategories_id"] == F.col("_cat"), "left")
        .join(known(locations, "_loc"), tickets["locations_id"] == F.col("_loc"), "left")
        .join(known(request_types, "_rt"), tickets["requesttypes_id"] == F.col("_rt"), "left")
    )
    checks = [
        ("bad_status", ~F.col("status").isin(*rules.live_statuses), F.col("status")),
        ("bad_deleted", ~F.col("is_deleted").isin(0, 1), F.col("is_deleted")),
        ("no_open_date", F.col("date").isNull(), _ts_text(F.col("date"))),
        ("closed_before_open", F.col("closedate") < F.col("date"), _ts_text(F.col("closedate"))),
        ("solved_before_open", F.col("solvedate") < F.col("date"), _ts_text(F.col("solvedate"))),
        ("unknown_category", (F.col("itilcategories_id") != 0) & F.col("_cat_ok").isNull(), F.col("itilcategories_id")),
        ("unknown_location", (F.col("locations_id") != 0) & F.col("_loc_ok").isNull(), F.col("locations_id")),
        ("unknown_request_type", (F.col("requesttypes_id") != 0) & F.col("_rt_ok").isNull(), F.col("requesttypes_id")),
    ]
    return _with_issues(joined, checks, [tickets[c] for c in tickets.columns])


def check_roster(roster: DataFrame) -> DataFrame:
    """All roster rows with their ``issues``: what would break or multiply call attribution."""
    device = F.col("device_name")
    counts = roster.filter(device.isNotNull()).groupBy("device_name").agg(F.count(F.lit(1)).alias("_n"))
    joined = roster.join(counts, "device_name", "left")
    ext = F.trim(F.col("extension"))
    checks = [
        ("null_device", device.isNull(), F.lit(None)),
        ("duplicate_device", F.col("_n") > 1, F.lit(None)),
        ("lowercase_device", device != F.upper(device), F.lit(None)),
        ("missing_extension", F.col("extension").isNull() | (ext == ""), F.lit(None)),
        ("non_digit_extension", (ext != "") & ~ext.rlike("^[0-9]+$"), F.lit(None)),
        ("padded_name", F.col("agent_name") != F.trim(F.col("agent_name")), F.lit(None)),
    ]
    return _with_issues(joined, checks, roster.columns)
