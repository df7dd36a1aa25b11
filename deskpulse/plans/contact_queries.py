"""Queries across calls and tickets over a folder of tables: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators import contacts
from deskpulse.operators.call_facts import call_facts
from deskpulse.operators.star_schema import star_schema, unknown_facts
from deskpulse.session import run_dir
from deskpulse.sources import sinks
from deskpulse.sources.tables import DeskTables, stream_table
from deskpulse.streaming import ticket_stream


def _facts(t: DeskTables) -> DataFrame:
    return call_facts(t.cdr_records, t.agent_roster)


def first_contact_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Share of solved tickets whose requester did not come back within a week."""
    t = DeskTables(spark, root)
    return contacts.first_contact_resolution(t.help_tickets, t.ticket_links, t.desk_users, t.ticket_categories, _facts(t))


def contact_cases(spark: SparkSession, root: str) -> DataFrame:
    """Each requester's calls and tickets joined into cases."""
    t = DeskTables(spark, root)
    return contacts.contact_cases(t.help_tickets, t.ticket_links, t.desk_users, t.ticket_tasks, _facts(t))


def agent_channel_workload(spark: SparkSession, root: str) -> DataFrame:
    """Monthly calls and ticket work of each agent extension."""
    t = DeskTables(spark, root)
    return contacts.agent_channel_workload(t.agent_roster, t.desk_users, t.ticket_tasks, _facts(t))


def deidentified_release(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Publish calls and tickets without personal data into a new run folder and return them.

    The secret comes from the caller or DESK_RELEASE_SECRET.  Without one a
    fresh one is made and forgotten, so the tokens match those of no other release.
    """
    t, target = DeskTables(spark, root), run_dir(spark, "deidentified_release")
    secret = secret or os.environ.get("DESK_RELEASE_SECRET") or secrets.token_hex(32)
    release = contacts.deidentified(t.help_tickets, t.ticket_links, t.desk_users, t.ticket_categories, _facts(t), secret)
    sinks.publish(spark, {"release": release}, target)
    return sinks.read_published(spark, target, "release")


def publish_star_schema(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Publish the six tables of the dashboard together; returns ``table_name, rows, unknown_facts``."""
    t = DeskTables(spark, root)
    tables = star_schema(_facts(t), t.agent_roster, t.help_tickets, t.ticket_categories, t.ticket_locations)
    written = sinks.publish(spark, tables, target)
    unknown = [unknown_facts(sinks.read_published(spark, target, name)) for name in ("fact_calls", "fact_tickets")]
    by_table = unknown[0].unionByName(unknown[1]).groupBy(F.concat(F.lit("dim_"), F.regexp_replace("key", "_key$", "")).alias("output")).agg(F.sum("facts").alias("unknown_facts"))
    return written.join(by_table, "output", "left").select(F.col("output").alias("table_name"), "rows", "unknown_facts")


def dashboard_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Publish the dashboard's tables into a new run folder."""
    return publish_star_schema(spark, root, run_dir(spark, "dashboard_star_schema"))


def live_ticket_board(spark: SparkSession, root: str) -> DataFrame:
    """Read the status changes as a stream and return the board after the last one."""
    folder = run_dir(spark, "live_ticket_board")
    ticket_stream.latest_changes_stream(stream_table(spark, root, "ticket_status_changes"), f"{folder}/latest", f"{folder}/checkpoint")
    return ticket_stream.ticket_board(spark, f"{folder}/latest")
