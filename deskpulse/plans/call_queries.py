"""Call queries over a folder of tables: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskpulse.operators import call_facts as call_facts_ops
from deskpulse.operators import call_metrics as metrics
from deskpulse.operators import call_reports, cdr
from deskpulse.operators import call_sequences as sequences
from deskpulse.operators import cdr_audit as audit
from deskpulse.operators import forecasting, models
from deskpulse.session import run_dir
from deskpulse.sources.sinks import write_report
from deskpulse.sources.tables import read_table


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cdr_records")


def _roster(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "agent_roster")


def cdr_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Clean call records in the 30-column enriched layout plus pkid; the others are written to a rejects data set."""
    raw = _raw(spark, root)
    write_report(cdr.reject_records(raw), run_dir(spark, "cdr_enrich") + "/rejects")
    return cdr.enrich(raw)


def cdr_reject_rows(spark: SparkSession, root: str) -> DataFrame:
    """Non-type call records with an epoch that is not an integer."""
    return cdr.reject_records(_raw(spark, root))


def ivr_report(spark: SparkSession, root: str) -> DataFrame:
    """IVR report over the clean call records."""
    return call_reports.ivr_report(cdr.enrich(_raw(spark, root)))


def outbound_report(spark: SparkSession, root: str) -> DataFrame:
    """Outbound report over the clean call records and the roster."""
    return call_reports.outbound_report(cdr.enrich(_raw(spark, root)), _roster(spark, root))


def inbound_report(spark: SparkSession, root: str) -> DataFrame:
    """Inbound report over the clean call records and the roster."""
    return call_reports.inbound_report(cdr.enrich(_raw(spark, root)), _roster(spark, root))


def inbound_diversion_labels(spark: SparkSession, root: str) -> DataFrame:
    """Inbound report keeping the switchboard diversion label on answered calls."""
    return call_reports.inbound_report(cdr.enrich(_raw(spark, root)), _roster(spark, root), keep_labels=True)


def extension_set(spark: SparkSession, root: str) -> DataFrame:
    """Known extensions: roster extensions plus switchboard numbers."""
    return call_reports.extension_set(_roster(spark, root))


# Facts and metrics -------------------------------------------------------------------------------------------


def facts(spark: SparkSession, root: str) -> DataFrame:
    """One deduplicated fact row per call record."""
    return call_facts_ops.call_facts(_raw(spark, root), _roster(spark, root))


def call_facts(spark: SparkSession, root: str) -> DataFrame:
    """One deduplicated fact row per call record."""
    return facts(spark, root)


def _first_enriched(spark: SparkSession, root: str) -> DataFrame:
    return cdr.deduplicated_enriched(_raw(spark, root))


def call_durations(spark: SparkSession, root: str) -> DataFrame:
    """True talk and ring durations per record, whole days kept."""
    return call_facts_ops.call_durations(_first_enriched(spark, root))


def agent_daily_calls(spark: SparkSession, root: str) -> DataFrame:
    """Daily inbound and outbound activity per agent device."""
    return metrics.agent_daily_calls(facts(spark, root))


def agent_handle_time_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily answered calls and talk-time spread (mean, median, 90th percentile) per agent device."""
    return metrics.agent_handle_time_daily(facts(spark, root))


def hourly_call_volume(spark: SparkSession, root: str) -> DataFrame:
    """Calls per local day, hour and direction."""
    return metrics.hourly_call_volume(facts(spark, root))


def ivr_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily IVR load."""
    return metrics.ivr_daily_summary(facts(spark, root))


def extension_answer_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of inbound calls answered per agent device."""
    return metrics.extension_answer_rate(facts(spark, root))


def route_class_mix(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mix of answered outbound calls by route class."""
    return metrics.route_class_mix(facts(spark, root))


def top_external_callers(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 outside numbers per month."""
    return metrics.top_external_callers(facts(spark, root))


def call_leg_chains(spark: SparkSession, root: str) -> DataFrame:
    """Call legs grouped by global call id."""
    return metrics.call_leg_chains(facts(spark, root))


def talk_time_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Answered talk durations by direction in fixed buckets."""
    return metrics.talk_time_histogram(facts(spark, root))


def ring_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate ring time percentiles per day for inbound and IVR calls."""
    return metrics.ring_time_quantiles(facts(spark, root))


def distinct_callers_daily(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct callers per day."""
    return metrics.distinct_callers_daily(facts(spark, root))


def frequent_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Numbers making up at least 0.1 % of party occurrences."""
    return metrics.frequent_numbers(facts(spark, root))


def agent_monthly_rank(spark: SparkSession, root: str) -> DataFrame:
    """Monthly ranking of agent devices by answered calls."""
    return metrics.agent_monthly_rank(facts(spark, root))


def service_level_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily inbound service level at 20 seconds."""
    return metrics.service_level_daily(facts(spark, root))


def monthly_call_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Monthly contact-centre dashboard figures."""
    return metrics.monthly_call_kpis(facts(spark, root))


def ivr_port_load(spark: SparkSession, root: str) -> DataFrame:
    """Monthly load per IVR port."""
    return metrics.ivr_port_load(_first_enriched(spark, root))


def repeat_callers(spark: SparkSession, root: str) -> DataFrame:
    """Outside callers calling again within 24 hours."""
    return sequences.repeat_callers(facts(spark, root))


def caller_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Outside callers' calls grouped into sessions."""
    return sequences.caller_sessions(facts(spark, root))


def unanswered_callbacks(spark: SparkSession, root: str) -> DataFrame:
    """Missed outside calls and the agents' callbacks within four hours."""
    return sequences.unanswered_callbacks(facts(spark, root))


def agent_call_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Idle time between an agent's answered calls."""
    return sequences.agent_call_gaps(facts(spark, root))


def agent_handoffs(spark: SparkSession, root: str) -> DataFrame:
    """Monthly handoffs between agent softphones within one call."""
    return sequences.agent_handoffs(facts(spark, root))


def agent_peak_concurrency(spark: SparkSession, root: str) -> DataFrame:
    """Most simultaneous answered calls per agent device and day."""
    return sequences.agent_peak_concurrency(facts(spark, root))


def trunk_peak_concurrency(spark: SparkSession, root: str) -> DataFrame:
    """Daily peak of simultaneous outside calls."""
    return sequences.trunk_peak_concurrency(facts(spark, root))


# Feed audits -----------------------------------------------------------------------------------------------


def cdr_duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    """Records delivered more than once."""
    return audit.duplicate_records(_raw(spark, root))


def late_cdr_rows(spark: SparkSession, root: str) -> DataFrame:
    """Records landing more than a day after the call."""
    return audit.late_rows(_raw(spark, root))


def cdr_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-file quality counts."""
    return audit.quality_summary(_raw(spark, root))


def cdr_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Files, rows and landing span per directory."""
    return audit.file_audit(_raw(spark, root))


def roster_unmatched_devices(spark: SparkSession, root: str) -> DataFrame:
    """Softphones seen in calls but missing from the roster."""
    return audit.unmatched_devices(_first_enriched(spark, root), _roster(spark, root))


def queue_wait_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily queueing per hunt pilot."""
    return audit.queue_wait_daily(_raw(spark, root))


def hunt_group_waits(spark: SparkSession, root: str) -> DataFrame:
    """Monthly queueing per hunt pilot and agent group."""
    return audit.hunt_group_waits(_raw(spark, root), read_table(spark, root, "hunt_group_members"))


# Traffic analysis and models -------------------------------------------------------------------------------


def hourly_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Hours departing strongly from the same hour and weekday of the four previous weeks."""
    return forecasting.hourly_volume_anomalies(facts(spark, root))


def erlang_staffing(spark: SparkSession, root: str) -> DataFrame:
    """Agents needed per hour for inbound traffic, by Erlang C."""
    return forecasting.erlang_staffing(facts(spark, root))


def call_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast of hourly outside call volume over the last four weeks."""
    return forecasting.call_volume_forecast(facts(spark, root))


def abandonment_model(spark: SparkSession, root: str) -> DataFrame:
    """Abandonment probability of outside calls after the split date."""
    return models.abandonment_model(facts(spark, root))
