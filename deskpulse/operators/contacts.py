"""Metrics that follow people across both channels, calls and tickets.

A requester is known in calls by the mobile number of their account.  Several
people may share one, and then each of its calls belongs to all of them.
"""

from __future__ import annotations

import hashlib
import hmac

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from deskpulse.config import TICKET_RULES, UTC_OFFSET_SECONDS, TicketRules
from deskpulse.functions.epochs import local_wall_time, month_text
from deskpulse.operators.scans import Running, events_between, keyed_running
from deskpulse.operators.tickets import live_tickets, requester_choice, with_bucket

WEEK = 7


def outside_number() -> Column:
    """The outside party of a call fact; null for internal and other calls."""
    return F.when(F.col("direction").isin("inbound", "ivr"), F.col("caller")).when(F.col("direction") == "outbound", F.col("callee"))


def requested_tickets(tickets: DataFrame, links: DataFrame, rules: TicketRules = TICKET_RULES) -> DataFrame:
    """Live tickets with the ``users_id`` of their requester; null without an account."""
    chosen = requester_choice(links, rules).select("tickets_id", F.nullif("requester_id", F.lit(0)).alias("users_id"))
    live = live_tickets(tickets, rules)
    return live.join(chosen, live["id"] == chosen["tickets_id"], "left").drop("tickets_id")


def mobiles(users: DataFrame) -> DataFrame:
    """``users_id, number`` of accounts with a mobile number."""
    return users.select(F.col("id").alias("users_id"), F.trim("mobile").alias("number")).filter(F.col("number") != "")


def first_contact_resolution(tickets: DataFrame, links: DataFrame, users: DataFrame, categories: DataFrame,
                             facts: DataFrame, days: int = WEEK, offset: int = UTC_OFFSET_SECONDS,
                             rules: TicketRules = TICKET_RULES) -> DataFrame:
    """Per month of solution and category bucket: solved tickets, and those whose requester did not come back.

    Coming back is a call, or the opening of another ticket, within ``days`` after the solution.
    """
    asked = requested_tickets(tickets, links, rules).filter(F.col("users_id").isNotNull())
    until = F.col("solvedate") + F.make_dt_interval(days=F.lit(days))
    solved = asked.filter(F.col("solvedate").isNotNull()).select("id", "users_id", "itilcategories_id", "date", F.col("solvedate").alias("after"), until.alias("until"))
    opened = asked.filter(F.col("date").isNotNull()).select("users_id", F.col("date").alias("at"))
    called = facts.filter(F.col("direction").isin("inbound", "ivr")).select(F.col("caller").alias("number"), local_wall_time(F.col("started"), offset).alias("at")).filter(F.col("at").isNotNull())
    spans = solved.join(mobiles(users), "users_id").select("number", "id", "after", "until")
    again = events_between(solved, opened, "users_id").withColumnRenamed("events", "tickets")
    calls = events_between(spans, called, "number").withColumnRenamed("events", "calls")
    # A ticket that was solved before it was opened is not another one.
    own = F.coalesce((F.col("date") > F.col("after")) & (F.col("date") <= F.col("until")), F.lit(False)).cast("long")
    rows = with_bucket(solved, categories, rules).join(again, "id", "left").join(calls, "id", "left")
    returned = F.coalesce("tickets", F.lit(0)) - own + F.coalesce("calls", F.lit(0))
    counted = rows.groupBy(month_text(F.col("after")).alias("month"), "bucket").agg(F.count(F.lit(1)).alias("solved"), F.count_if(returned == 0).alias("no_return"))
    return counted.withColumn("resolution_rate", F.col("no_return") / F.col("solved"))


def contact_cases(tickets: DataFrame, links: DataFrame, users: DataFrame, tasks: DataFrame, facts: DataFrame,
                  days: int = WEEK, offset: int = UTC_OFFSET_SECONDS, rules: TicketRules = TICKET_RULES) -> DataFrame:
    """Each requester's calls and tickets, joined into cases that ``days`` without a contact set apart."""
    asked = requested_tickets(tickets, links, rules).filter(F.col("users_id").isNotNull())
    people = asked.select("users_id").distinct()
    effort = tasks.groupBy("tickets_id").agg(F.sum("actiontime").alias("task_seconds"))
    opened = asked.filter(F.col("date").isNotNull()).join(effort, F.col("id") == F.col("tickets_id"), "left")
    opened = opened.select("users_id", F.col("date").alias("at"), F.lit(1).alias("is_ticket"), F.col("id").cast("string").alias("tie"), F.col("task_seconds").alias("seconds"))
    calls = facts.select(outside_number().alias("number"), local_wall_time(F.col("started"), offset).alias("at"), F.col("pkid").alias("tie"), F.col("talk_seconds").alias("seconds"))
    calls = calls.filter(F.col("at").isNotNull()).join(mobiles(users).join(people, "users_id", "left_semi"), "number")
    contacts = opened.unionByName(calls.select("users_id", "at", F.lit(0).alias("is_ticket"), "tie", "seconds"))

    order, day = [F.col("at"), F.col("is_ticket"), F.col("tie")], F.to_date("at")
    linked = keyed_running(contacts, ["users_id"], day, order, [Running("before", F.col("at"), "max", include_current=False)])
    begins = F.col("before").isNull() | (F.col("at") > F.col("before") + F.make_dt_interval(days=F.lit(days)))
    linked = keyed_running(linked, ["users_id"], day, order, [Running("case_start", F.when(begins, F.col("at")), "max")])
    is_ticket = F.col("is_ticket") == 1

    def seconds(kind: Column) -> Column:
        return F.coalesce(F.sum(F.when(kind, F.col("seconds"))), F.lit(0))

    return linked.groupBy("users_id", "case_start").agg(
        F.max("at").alias("case_end"), F.count_if(~is_ticket).alias("calls"), F.count_if(is_ticket).alias("tickets"),
        seconds(~is_ticket).alias("talk_seconds"), seconds(is_ticket).alias("task_seconds"),
    )


def agent_channel_workload(roster: DataFrame, users: DataFrame, tasks: DataFrame, facts: DataFrame) -> DataFrame:
    """Per agent extension and month: answered calls and talk time beside ticket tasks and logged time.

    An extension may have several devices and technicians, and each of them
    several extensions.  Work is summed per device and technician first, so only
    these small tables meet, and a repeated roster line adds nothing.
    """
    extension = F.trim(F.col("extension").cast("string"))
    lines = roster.select(extension.alias("extension"), "device_name").filter(F.col("extension") != "")
    calls = facts.filter(F.col("answered") & F.col("day").isNotNull()).groupBy(F.col("agent_device").alias("device_name"), month_text(F.col("day")).alias("month"))
    calls = calls.agg(F.count(F.lit(1)).alias("answered_calls"), F.coalesce(F.sum("talk_seconds"), F.lit(0)).alias("talk"))
    logged = tasks.filter(F.col("date").isNotNull()).groupBy("users_id", month_text(F.col("date")).alias("month"))
    logged = logged.agg(F.count(F.lit(1)).alias("tasks"), F.sum("actiontime").alias("logged"))
    technicians = users.select(F.col("id").alias("users_id"), F.trim("phone").alias("extension")).join(lines.select("extension"), "extension", "left_semi")
    by_phone = lines.distinct().join(calls, "device_name").select("extension", "month", "answered_calls", "talk", F.lit(0).alias("tasks"), F.lit(0).alias("logged"))
    by_ticket = technicians.join(logged, "users_id").select("extension", "month", F.lit(0).alias("answered_calls"), F.lit(0).alias("talk"), "tasks", "logged")
    both = by_phone.unionByName(by_ticket).groupBy("extension", "month").agg(*(F.sum(c).alias(c) for c in ("answered_calls", "talk", "tasks", "logged")))
    talk, task = F.col("talk") / 3600, F.col("logged") / 3600
    return both.select("extension", "month", "answered_calls", talk.alias("talk_hours"), "tasks", task.alias("task_hours"), (talk / F.nullif(talk + task, F.lit(0.0))).alias("phone_share"))


def person_token(number: Column, secret: str) -> Column:
    """A token that is the same for the same number, by a keyed hash (HMAC-SHA-256).

    Without the secret it cannot be found by hashing all numbers.  The secret
    travels inside the function, so no plan or log shows it.
    """
    key = secret.encode()

    @F.arrow_udf(StringType())
    def token(numbers: pa.Array) -> pa.Array:
        return pa.array([n and hmac.new(key, n.encode(), hashlib.sha256).hexdigest() for n in numbers.to_pylist()], pa.string())

    return token(F.nullif(number, F.lit("")))


def deidentified(tickets: DataFrame, links: DataFrame, users: DataFrame, categories: DataFrame, facts: DataFrame,
                 secret: str, rules: TicketRules = TICKET_RULES) -> DataFrame:
    """Calls and live tickets as ``kind, source_id, day, topic, person_token``, without any personal data."""
    calls = facts.select(F.lit("call").alias("kind"), F.col("pkid").alias("source_id"), "day", F.col("direction").alias("topic"), outside_number().alias("number"))
    asked = with_bucket(requested_tickets(tickets, links, rules), categories, rules).join(mobiles(users), "users_id", "left")
    opened = asked.select(F.lit("ticket").alias("kind"), F.col("id").cast("string").alias("source_id"), F.to_date("date").alias("day"), F.col("bucket").alias("topic"), "number")
    return calls.unionByName(opened).withColumn("person_token", person_token(F.col("number"), secret)).drop("number")
