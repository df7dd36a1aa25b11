"""Links between tickets and calls: the requester's latest outside call before a ticket opened.

Matching calls to tickets by number and time is a range condition.  Instead
of pairing every ticket with every call of the number, ticket window starts,
ticket openings and calls are merged into one time-ordered sequence per
number; a bucketed running count and running latest call give, at each
ticket's opening, how many calls fell in its window and which was the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.config import TICKET_RULES, UTC_OFFSET_SECONDS, TicketRules
from deskpulse.functions.epochs import epoch_of_local
from deskpulse.operators.scans import Running, keyed_running
from deskpulse.operators.tickets import live_tickets, requester_choice

_CALL = "struct<started:bigint,pkid:string>"


def calls_near_tickets(tickets: DataFrame, links: DataFrame, users: DataFrame, facts: DataFrame,
                       window_seconds: int = 3600, offset: int = UTC_OFFSET_SECONDS,
                       rules: TicketRules = TICKET_RULES) -> DataFrame:
    """Per live ticket whose requester's mobile called in the hour before opening: latest call and count."""
    live = live_tickets(tickets, rules).select("id", "date")
    chosen = requester_choice(links.join(live.select(F.col("id").alias("tickets_id")), "tickets_id", "left_semi"),
                              rules)
    mobiles = users.select(F.col("id").alias("requester_id"), F.trim(F.col("mobile")).alias("number")).filter(
        F.col("number") != ""
    )
    asked = (
        live.join(chosen, live["id"] == chosen["tickets_id"], "inner")
        .filter(F.col("requester_id") != 0)
        .join(mobiles, "requester_id", "inner")
        .select("id", F.col("requester_id").alias("users_id"), "number",
                epoch_of_local(F.col("date"), offset).alias("opened"))
    )
    no_call = F.lit(None).cast(_CALL)
    starts = asked.select("number", (F.col("opened") - window_seconds).alias("t"), F.lit(0).alias("kind"),
                          F.col("id").cast("string").alias("tie"), F.lit(0).alias("is_call"), no_call.alias("call"),
                          "id")
    ends = asked.select("number", F.col("opened").alias("t"), F.lit(2).alias("kind"),
                        F.col("id").cast("string").alias("tie"), F.lit(0).alias("is_call"), no_call.alias("call"),
                        "id")
    calls = facts.filter(F.col("direction").isin("inbound", "ivr") & F.col("caller").isNotNull()).select(
        F.col("caller").alias("number"), F.col("started").alias("t"), F.lit(1).alias("kind"),
        F.col("pkid").alias("tie"), F.lit(1).alias("is_call"),
        F.struct(F.col("started").alias("started"), F.col("pkid").alias("pkid")).alias("call"),
        F.lit(None).cast("bigint").alias("id"),
    )
    # Only calls of numbers that asked for a ticket go on to the shuffle.
    calls = calls.join(asked.select("number").distinct(), "number", "left_semi")
    events = starts.unionByName(ends).unionByName(calls)
    scanned = keyed_running(
        events, ["number"], F.floor(F.col("t") / 3600), [F.col("t"), F.col("kind"), F.col("tie")],
        [Running("cum_calls", F.col("is_call"), "sum"), Running("last_call", F.col("call"), "max")],
    )
    at_start = scanned.filter(F.col("kind") == 0).select("id", F.col("cum_calls").alias("_before"))
    at_end = scanned.filter(F.col("kind") == 2).select("id", "t", "cum_calls", "last_call")
    joined = at_end.join(at_start, "id").join(asked.select("id", "users_id"), "id")
    found = joined.filter(
        F.col("last_call").isNotNull() & (F.col("last_call.started") >= F.col("t") - window_seconds)
    )
    return found.select(
        "id",
        "users_id",
        F.col("last_call.pkid").alias("pkid"),
        (F.col("t") - F.col("last_call.started")).alias("seconds_before"),
        (F.col("cum_calls") - F.col("_before")).cast("long").alias("calls_in_hour"),
    )
