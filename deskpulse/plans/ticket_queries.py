"""Ticket queries over a folder of tables: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from deskpulse.operators import call_facts as call_facts_ops
from deskpulse.operators import call_tickets, hierarchy, models, similar_tickets, ticket_history, ticket_words
from deskpulse.operators import ticket_metrics as metrics
from deskpulse.operators import tickets as ops
from deskpulse.session import run_dir
from deskpulse.sources.sinks import write_report
from deskpulse.sources.tables import DeskTables

# Run date of the registered report queries: the day after the first school
# day, whose tickets the daily report then covers.
DEFAULT_RUN_DATE = dt.date(2026, 3, 3)


def report_for(t: DeskTables, first_day: dt.date, last_day: dt.date) -> DataFrame:
    return ops.ticket_report(
        t.help_tickets, t.ticket_links, t.desk_users, t.ticket_categories, t.ticket_locations, t.request_types,
        first_day, last_day,
    )


def daily_report(spark: SparkSession, root: str, run_date: dt.date) -> DataFrame:
    """The ticket report of ``run_date``: live tickets opened the day before."""
    day = run_date - dt.timedelta(days=1)
    return report_for(DeskTables(spark, root), day, day)


def written_report(report: DataFrame, path: str) -> DataFrame:
    """Write a report as the data set ``path``, replacing an earlier one, and return its rows in their order.

    The rows are computed once, into a checkpoint, as files are not read back in order.
    """
    rows = report.checkpoint()
    write_report(rows, path)
    return rows


def ticket_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily ticket report for the default run date, written into a new run folder."""
    path = run_dir(spark, "ticket_report") + "/ticket_report"
    return written_report(daily_report(spark, root, DEFAULT_RUN_DATE), path)


def backfill_report(spark: SparkSession, root: str, run_date: dt.date, days_from: int = 29,
                    days_to: int = 15) -> DataFrame:
    """The ticket report over tickets opened ``days_from`` to ``days_to`` days before ``run_date``."""
    return report_for(
        DeskTables(spark, root), run_date - dt.timedelta(days=days_from), run_date - dt.timedelta(days=days_to)
    )


def ticket_report_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Backfill variant of the ticket report for the default run date, written into a new run folder."""
    path = run_dir(spark, "ticket_report_backfill") + "/ticket_report_backfill"
    return written_report(backfill_report(spark, root, DEFAULT_RUN_DATE), path)


def category_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Category levels and report bucket per category."""
    return ops.category_dimension(DeskTables(spark, root).ticket_categories)


def requester_list(spark: SparkSession, root: str) -> DataFrame:
    """Joined list of each ticket's distinct requester entries."""
    return ops.requester_list(DeskTables(spark, root).ticket_links)


def ticket_actor_roles(spark: SparkSession, root: str) -> DataFrame:
    """Every person linked to a ticket, by role."""
    t = DeskTables(spark, root)
    return ops.ticket_actor_roles(t.ticket_links, t.desk_users)


def ticket_children(spark: SparkSession, root: str) -> DataFrame:
    """Tasks, logged time, task authors and survey answer per ticket."""
    t = DeskTables(spark, root)
    return ops.ticket_children(t.help_tickets, t.ticket_tasks, t.ticket_satisfactions)


def ticket_service_levels(spark: SparkSession, root: str) -> DataFrame:
    """Time-to-resolve SLA and OLA targets per ticket."""
    t = DeskTables(spark, root)
    return ops.ticket_service_levels(t.help_tickets, t.sla_levels, t.ola_levels)


# Ticket metrics --------------------------------------------------------------------------------------------

# Dates the registered as-of queries look at: the end of the data's year.
DEFAULT_AS_OF_DATE = dt.date(2026, 12, 31)
DEFAULT_AS_OF = dt.datetime(2027, 1, 1, 0, 0, 0)


def ticket_first_response(spark: SparkSession, root: str) -> DataFrame:
    """Time from opening to the first task per live ticket."""
    t = DeskTables(spark, root)
    return metrics.first_response(t.help_tickets, t.ticket_tasks)


def ticket_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Open backlog per category bucket as of the default date."""
    t = DeskTables(spark, root)
    return metrics.backlog(t.help_tickets, t.ticket_categories, DEFAULT_AS_OF_DATE)


def ticket_resolution_time(spark: SparkSession, root: str) -> DataFrame:
    """Monthly time to resolve per category bucket."""
    t = DeskTables(spark, root)
    return metrics.resolution_time(t.help_tickets, t.ticket_categories)


def work_after_solution(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of solved tickets that still had a task logged after solving, per category bucket."""
    t = DeskTables(spark, root)
    return metrics.work_after_solution(t.help_tickets, t.ticket_tasks, t.ticket_categories)


def technician_workload(spark: SparkSession, root: str) -> DataFrame:
    """Weekly technician workload."""
    t = DeskTables(spark, root)
    return metrics.technician_workload(t.help_tickets, t.ticket_tasks, t.desk_users)


def daily_ticket_volume(spark: SparkSession, root: str) -> DataFrame:
    """Tickets opened per day and channel."""
    t = DeskTables(spark, root)
    return metrics.daily_volume(t.help_tickets, t.request_types)


def category_monthly_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Monthly live tickets, one column per category bucket."""
    t = DeskTables(spark, root)
    return metrics.category_monthly_pivot(t.help_tickets, t.ticket_categories)


def repeat_requesters(spark: SparkSession, root: str) -> DataFrame:
    """Requesters opening another ticket within seven days."""
    t = DeskTables(spark, root)
    return metrics.repeat_requesters(t.help_tickets, t.ticket_links)


def ticket_sla_breach(spark: SparkSession, root: str) -> DataFrame:
    """Live tickets that missed their time-to-resolve SLA as of the default moment."""
    t = DeskTables(spark, root)
    return metrics.sla_breach(t.help_tickets, t.sla_levels, DEFAULT_AS_OF)


def ticket_sla_at_risk(spark: SparkSession, root: str) -> DataFrame:
    """Unsolved live tickets that reach their target within a day of the evening of the first school day."""
    t = DeskTables(spark, root)
    return ticket_history.sla_at_risk(t.help_tickets, t.sla_levels, t.desk_users, dt.datetime(2026, 3, 2, 18))


def ticket_status_periods(spark: SparkSession, root: str) -> DataFrame:
    """How long each ticket spent in each status, to see where tickets wait."""
    return ticket_history.status_periods(DeskTables(spark, root).ticket_status_changes)


def ticket_reopen_rate(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of solved tickets that were opened again, per category bucket."""
    t = DeskTables(spark, root)
    return ticket_history.reopen_rate(t.help_tickets, t.ticket_status_changes, t.ticket_categories)


def ticket_backlog_flow(spark: SparkSession, root: str) -> DataFrame:
    """Daily arrivals, solutions, reopenings and open tickets of 2026, from recorded status changes."""
    t = DeskTables(spark, root)
    return ticket_history.backlog_flow(t.help_tickets, t.ticket_status_changes, dt.date(2026, 1, 1), dt.date(2026, 12, 31))


def ticket_task_effort(spark: SparkSession, root: str) -> DataFrame:
    """Monthly effort logged per assigned technician."""
    return metrics.task_effort(DeskTables(spark, root).ticket_tasks)


def satisfaction_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Monthly survey results per category bucket."""
    t = DeskTables(spark, root)
    return metrics.satisfaction_by_category(t.ticket_satisfactions, t.help_tickets, t.ticket_categories)


def location_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Live tickets rolled up over the location hierarchy."""
    t = DeskTables(spark, root)
    return metrics.location_rollup(t.help_tickets, t.ticket_locations)


def quarantine(checked: DataFrame, folder: str) -> DataFrame:
    """Write a checked table as two data sets, ``quarantine`` and ``clean``; returns the quarantined rows."""
    failing, passing = metrics.split_by_issues(checked)
    write_report(passing, f"{folder}/clean")
    return checked.sparkSession.read.parquet(write_report(failing, f"{folder}/quarantine"))


def ticket_validation(spark: SparkSession, root: str) -> DataFrame:
    """Ticket rows with impossible values, one row per issue, set apart from the clean ones."""
    t = DeskTables(spark, root)
    checked = metrics.check_tickets(t.help_tickets, t.ticket_categories, t.ticket_locations, t.request_types)
    return metrics.issue_rows(quarantine(checked, run_dir(spark, "ticket_validation")), "id")


def roster_validation(spark: SparkSession, root: str) -> DataFrame:
    """Roster rows that would break call attribution, one row per issue, set apart from the clean ones."""
    checked = metrics.check_roster(DeskTables(spark, root).agent_roster)
    rows = quarantine(checked, run_dir(spark, "roster_validation"))
    return metrics.issue_rows(rows, "device_name", "agent_name", "extension").drop("value")


def category_tree_paths(spark: SparkSession, root: str) -> DataFrame:
    """Category paths rebuilt from parent links."""
    return hierarchy.category_tree_paths(DeskTables(spark, root).ticket_categories)


def location_tree_paths(spark: SparkSession, root: str) -> DataFrame:
    """Location paths rebuilt from parent links, with live tickets under each node."""
    t = DeskTables(spark, root)
    return hierarchy.location_tree_paths(t.ticket_locations, ops.live_tickets(t.help_tickets))


def ticket_category_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Suggested category bucket of live tickets opened after the split date."""
    t = DeskTables(spark, root)
    return models.ticket_category_classifier(t.help_tickets, t.ticket_categories)


def calls_near_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Each live ticket's latest requester call in the hour before opening."""
    t = DeskTables(spark, root)
    call_rows = call_facts_ops.call_facts(t.cdr_records, t.agent_roster)
    return call_tickets.calls_near_tickets(t.help_tickets, t.ticket_links, t.desk_users, call_rows)


def ticket_trending_words(spark: SparkSession, root: str) -> DataFrame:
    """Words in many more of a day's live tickets than the four weeks before suggest."""
    return ticket_words.trending_words(DeskTables(spark, root).help_tickets)


def similar_solved_tickets(spark: SparkSession, root: str) -> DataFrame:
    """The five solved tickets most alike in wording to each open one."""
    return similar_tickets.similar_solved_tickets(DeskTables(spark, root).help_tickets)
