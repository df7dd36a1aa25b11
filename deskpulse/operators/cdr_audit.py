"""Audits of the raw call-record feed: duplicates, late files, per-file quality and unknown devices.

Each audit is a single scan with a grouped aggregate (map-side combine), so
its cost grows linearly with the feed and no group is materialised whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.config import CALL_RULES, CDR_RECORD_COLUMNS, CallRules
from deskpulse.functions.epochs import is_integer_text, local_date, local_wall_time, month_text, parse_integer_text
from deskpulse.operators.cdr import EPOCH_COLUMNS, clean_records, drop_type_rows, first_copies, not_type_row


def duplicate_records(raw: DataFrame, rules: CallRules = CALL_RULES) -> DataFrame:
    """Record ids delivered more than once: copies, files, whether copies agree, landing span.

    Copies agree when the least and greatest record (as a struct of the 28
    record columns, nulls comparing equal) are the same.  Repeated ids are found
    first, from the id column alone, so whole records are shuffled only for them.
    """
    rows = drop_type_rows(raw, rules)
    repeated = rows.groupBy("pkid").agg(F.count(F.lit(1)).alias("_copies")).filter(F.col("_copies") > 1).select("pkid")
    record = F.struct(*[F.col(c) for c in CDR_RECORD_COLUMNS])
    return rows.join(repeated, "pkid", "left_semi").groupBy("pkid").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("source_file").alias("files"),
        F.min(record).eqNullSafe(F.max(record)).alias("identical"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def late_rows(raw: DataFrame, lateness_seconds: int = 86400, rules: CallRules = CALL_RULES) -> DataFrame:
    """Clean records that landed more than ``lateness_seconds`` after the call started."""
    o = F.col("dateTimeOrigination")
    clean = clean_records(raw, rules).filter(o > 0)
    call_at = local_wall_time(o, rules.utc_offset_seconds)
    late = clean.select("pkid", "source_file", call_at.alias("call_at"), "landed_at").withColumn(
        "lateness_seconds", F.timestamp_diff("SECOND", F.col("call_at"), F.col("landed_at"))
    )
    return late.filter(F.col("lateness_seconds") > lateness_seconds)


def quality_summary(raw: DataFrame, rules: CallRules = CALL_RULES) -> DataFrame:
    """Per landed file: type rows, null types, bad and zero epochs, negative and day-long talk."""
    non_type = not_type_row(raw, rules)
    valid = None
    for name in EPOCH_COLUMNS:
        check = is_integer_text(F.col(name))
        valid = check if valid is None else valid & check
    clean = non_type & valid
    o, c, d = (parse_integer_text(F.col(n)) for n in EPOCH_COLUMNS)

    def count_if(condition):
        return F.count(F.when(F.coalesce(condition, F.lit(False)), F.lit(1)))

    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(~non_type).alias("type_rows"),
        count_if(F.col("cdrRecordType").isNull()).alias("null_type"),
        count_if(non_type & ~valid).alias("bad_epoch"),
        count_if(clean & (o == 0)).alias("zero_origination"),
        count_if(clean & (c == 0)).alias("zero_connect"),
        count_if(clean & (d == 0)).alias("zero_disconnect"),
        count_if(clean & (c > 0) & (d > 0) & (d < c)).alias("negative_talk"),
        count_if(clean & (c > 0) & (F.try_subtract(d, c) >= 86400)).alias("long_talk"),
    )


def directory_of(path_column: str = "source_file"):
    """A path up to, not including, its last '/'."""
    return F.regexp_extract(F.col(path_column), r"^(.*)/[^/]*$", 1)


def file_audit(raw: DataFrame, rules: CallRules = CALL_RULES) -> DataFrame:
    """Per directory of landed files: files, rows, type rows, first and last landing time."""
    return raw.withColumn("directory", directory_of()).groupBy("directory").agg(
        F.count_distinct("source_file").alias("files"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("cdrRecordType") == rules.type_row_marker, F.lit(1))).alias("type_rows"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def unmatched_devices(enriched_first: DataFrame, roster: DataFrame, prefix: str = "CSF") -> DataFrame:
    """Softphone devices seen in calls but not in the roster (exact, case-sensitive match)."""
    devices = F.explode(F.array_distinct(F.array(F.col("origDeviceName"), F.col("destDeviceName"))))
    seen = enriched_first.select(
        devices.alias("device"), "dateTimeOrigination", "dateTimeOrigination_date"
    ).filter(F.col("device").startswith(prefix))
    known = roster.select(F.col("device_name").alias("device")).filter(F.col("device").isNotNull())
    unknown = seen.join(known, "device", "left_anti")
    dated = F.when(F.col("dateTimeOrigination") > 0, F.col("dateTimeOrigination_date"))
    return unknown.groupBy("device").agg(
        F.count(F.lit(1)).alias("calls"), F.min(dated).alias("first_day"), F.max(dated).alias("last_day")
    )


def queued_calls(raw: DataFrame, rules: CallRules = CALL_RULES) -> DataFrame:
    """First-landed clean records of calls that were queued, with their ``wait`` in seconds where it is a number."""
    needed = clean_records(raw, rules).select(
        "pkid", "dateTimeOrigination", "dateTimeConnect", "wasCallQueued", "totalWaitTimeInQueue", "huntPilotDN",
        "finalCalledPartyNumber", "landed_at", "source_file",
    )
    records = first_copies(needed).filter((F.col("dateTimeOrigination") > 0) & (F.col("wasCallQueued") == "1"))
    wait_text = F.trim(F.col("totalWaitTimeInQueue"))
    return records.withColumn("wait", F.when(wait_text.rlike(r"^[0-9]+$"), wait_text.try_cast("long")))


def _queue_figures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("queued"),
        F.count(F.when(F.col("dateTimeConnect") > 0, F.lit(1))).alias("answered"),
        F.avg("wait").cast("double").alias("avg_wait"),
        F.max("wait").alias("max_wait"),
    ]


def queue_wait_daily(raw: DataFrame, rules: CallRules = CALL_RULES) -> DataFrame:
    """Daily queueing per hunt pilot over first-landed clean records that were queued."""
    day = local_date(F.col("dateTimeOrigination"), rules.utc_offset_seconds).alias("day")
    return queued_calls(raw, rules).groupBy("huntPilotDN", day).agg(*_queue_figures())


def hunt_group_waits(raw: DataFrame, members: DataFrame, rules: CallRules = CALL_RULES) -> DataFrame:
    """Monthly queueing per hunt pilot and agent group, by the groups that the called agent was in at the time.

    A call counts once in each of its groups, however often the membership is
    listed, and under a null group when there is none.
    """
    calls = queued_calls(raw, rules).withColumn("start", local_wall_time(F.col("dateTimeOrigination"), rules.utc_offset_seconds))
    since, until, start = F.col("member_since"), F.col("member_until"), F.col("start")
    belongs = (
        (F.col("huntPilotDN") == F.col("hunt_pilot")) & (F.col("finalCalledPartyNumber") == F.trim("extension"))
        & (since.isNull() | (since <= start)) & (until.isNull() | (start < until))
    )
    grouped = calls.join(members, belongs, "left").dropDuplicates(["pkid", "group_name"])
    return grouped.groupBy("huntPilotDN", "group_name", month_text(start).alias("month")).agg(*_queue_figures())
