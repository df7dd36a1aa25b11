"""One deduplicated fact row per call record, and the true call durations.

The fact table is the common input of the call metrics: direction, agent
device, parties, answered flag, ring and talk seconds, local day and hour.
Roster membership is decided by two left joins against the distinct roster
devices; the distinct device list is dimension-sized, so the planner
broadcasts it when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.config import CALL_RULES, CallRules
from deskpulse.functions.epochs import clock_text, local_date, local_hour
from deskpulse.operators.call_reports import route_class
from deskpulse.operators.cdr import clean_records, first_copies

FACT_COLUMNS = (
    "pkid", "call_id", "started", "ended", "day", "hour", "direction", "agent_device", "caller", "callee",
    "answered", "ring_seconds", "talk_seconds", "route",
)


def _first_clean_copies(raw: DataFrame, columns: tuple[str, ...], rules: CallRules) -> DataFrame:
    clean = clean_records(raw, rules).select("pkid", *columns, "landed_at", "source_file")
    return first_copies(clean)


def roster_device_set(roster: DataFrame) -> DataFrame:
    """Distinct non-null roster device names."""
    return roster.select(F.col("device_name").alias("device")).filter(F.col("device").isNotNull()).distinct()


FACT_INPUT_COLUMNS = (
    "globalCallID_callId", "dateTimeOrigination", "dateTimeConnect", "dateTimeDisconnect",
    "callingPartyNumber", "finalCalledPartyNumber", "origDeviceName", "destDeviceName",
    "finalCalledPartyNumberPartition",
)


def call_facts(raw: DataFrame, roster: DataFrame, rules: CallRules = CALL_RULES) -> DataFrame:
    """Fact rows: one per record id (first-landed copy), records with origination 0 left out."""
    return facts_from_records(_first_clean_copies(raw, FACT_INPUT_COLUMNS, rules), roster, rules)


def facts_from_records(records: DataFrame, roster: DataFrame, rules: CallRules = CALL_RULES) -> DataFrame:
    """Fact rows of clean records that are already one per pkid; origination 0 is left out."""
    return classified_records(records.filter(F.col("dateTimeOrigination") != 0), roster, rules)


def classified_records(records: DataFrame, roster: DataFrame, rules: CallRules = CALL_RULES, keep: tuple[str, ...] = ()) -> DataFrame:
    """The fact columns of every clean record, and any ``keep`` columns after them."""
    devices = roster_device_set(roster)
    dest = devices.select(F.col("device").alias("_dest_hit"))
    orig = devices.select(F.col("device").alias("_orig_hit"))
    joined = records.join(dest, records["destDeviceName"] == dest["_dest_hit"], "left").join(
        orig, records["origDeviceName"] == orig["_orig_hit"], "left"
    )
    o, c, d = F.col("dateTimeOrigination"), F.col("dateTimeConnect"), F.col("dateTimeDisconnect")
    in_dest, in_orig = F.col("_dest_hit").isNotNull(), F.col("_orig_hit").isNotNull()
    is_ivr = F.coalesce(F.col("destDeviceName").contains(rules.ivr_device_marker), F.lit(False))
    by_roster = F.when(in_dest & in_orig, "internal").when(in_dest, "inbound").when(in_orig, "outbound").otherwise("other")
    # Apart from the rest, so that Spark leaves the joins out where only calls to the voice menu are asked for.
    direction = F.when(is_ivr, "ivr").otherwise(by_roster)
    answered = c > 0
    ring_end = F.when(answered, c).otherwise(F.when(d != 0, d))
    ring = F.try_subtract(ring_end, o)
    talk = F.when(~answered, F.lit(0).cast("long")).when((d >= c) & (c > 0), F.try_subtract(d, c))
    return joined.select(
        "pkid",
        F.col("globalCallID_callId").alias("call_id"),
        o.alias("started"),
        F.nullif(d, F.lit(0)).alias("ended"),
        local_date(o, rules.utc_offset_seconds).alias("day"),
        local_hour(o, rules.utc_offset_seconds).alias("hour"),
        direction.alias("direction"),
        F.when(in_dest, F.col("destDeviceName")).when(in_orig, F.col("origDeviceName")).alias("agent_device"),
        F.col("callingPartyNumber").alias("caller"),
        F.col("finalCalledPartyNumber").alias("callee"),
        answered.alias("answered"),
        F.when(ring >= 0, ring).alias("ring_seconds"),
        talk.alias("talk_seconds"),
        route_class(F.col("finalCalledPartyNumberPartition"), rules).alias("route"),
        *keep,
    )


def _clock(seconds):
    return clock_text(seconds, pad_hours=False)


def call_durations(enriched_first: DataFrame, rules: CallRules = CALL_RULES) -> DataFrame:
    """True talk and ring durations of first-landed enriched rows, whole days kept."""
    limit = (rules.max_days + 1) * 86400
    talk = F.col("Disconnect_Connect")
    ring = F.col("Dur_timbrado")
    talk_ok = F.when((talk >= 0) & (talk < limit), talk)
    ring_ok = F.when((ring >= 0) & (ring < limit), ring)
    return enriched_first.select(
        "pkid",
        talk_ok.alias("talk_seconds"),
        _clock(talk_ok).alias("talk_text"),
        ring_ok.alias("ring_seconds"),
        _clock(ring_ok).alias("ring_text"),
    )
