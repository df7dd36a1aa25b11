"""The stored call fact table: one row per call record, by day, brought up to date from newly landed files.

Every update writes its new facts and their record ids into folders of its
own and then one row to the log, which makes them count.  An update that failed left
nothing in the log, so it never shows.  Record ids lie in parts by hash
(``sources.record_index``): an update looks its own ids up in the parts they
fall into and never reads the facts.  Metrics read a range of days, or all.

Updates take files in the order they landed, as ids that are known stay as they are.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.config import CALL_RULES, CallRules
from deskpulse.functions.epochs import ntz_literal
from deskpulse.operators.call_facts import FACT_COLUMNS, FACT_INPUT_COLUMNS, facts_from_records
from deskpulse.operators.cdr import clean_records, first_copies
from deskpulse.session import run_dir
from deskpulse.sources.record_index import PART, entries, index_part, read_or_none
from deskpulse.sources.tables import read_table

_LOG = "version long, folder string, whole boolean"
# Updates after which their small files are written together.
COMPACT_AFTER = 50


def _folders(spark: SparkSession, path: str) -> tuple[int, list[str]]:
    """The last version and the folders that count: those since the last compaction."""
    log = read_or_none(spark, f"{path}/_log")
    rows = [] if log is None else log.orderBy("version").collect()
    since = max((i for i, r in enumerate(rows) if r.whole), default=0)
    return rows[-1].version if rows else 0, [r.folder for r in rows[since:]]


def _log(spark: SparkSession, path: str, version: int, folder: str, whole: bool) -> None:
    spark.createDataFrame([(version, folder, whole)], _LOG).coalesce(1).write.mode("append").parquet(f"{path}/_log")


def _read(spark: SparkSession, path: str, table: str, folders: list[str]) -> DataFrame | None:
    parts = [spark.read.parquet(f"{path}/{folder}/{table}") for folder in folders]
    result = parts[0] if parts else None
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def _write(facts: DataFrame, ids: DataFrame, folder: str) -> None:
    # By a hash of the id too, so the tasks of one busy day share its rows.
    facts.repartition("day", F.pmod(F.xxhash64("pkid"), F.lit(8))).write.partitionBy("day").parquet(f"{folder}/facts")
    ids.repartition(PART).write.partitionBy(PART).parquet(f"{folder}/seen")


def update_calls(spark: SparkSession, landed: DataFrame, roster: DataFrame, path: str, rules: CallRules = CALL_RULES) -> int:
    """Take in newly landed raw records and return how many of them were new.

    Of several copies the first-landed one counts, and a record that the table
    has stays as it is, so a repeated update changes nothing.
    """
    path = path.rstrip("/")
    version, folders = _folders(spark, path)
    records = first_copies(clean_records(landed, rules).select("pkid", *FACT_INPUT_COLUMNS, "landed_at", "source_file"))
    known = entries(_read(spark, path, "seen", folders), records)
    new = (records if known is None else records.join(known.select("pkid"), "pkid", "left_anti")).checkpoint(eager=True)
    n = new.count()
    if n or not folders:
        folder = f"update-{uuid.uuid4().hex}"
        facts = facts_from_records(new, roster, rules).join(new.select("pkid", F.to_date("landed_at").alias("known_on")), "pkid")
        _write(facts.select(*FACT_COLUMNS, "known_on"), new.select("pkid", index_part().alias(PART)), f"{path}/{folder}")
        _log(spark, path, version + 1, folder, False)
        if len(folders) >= COMPACT_AFTER:
            compact(spark, path)
    return n


def compact(spark: SparkSession, path: str) -> None:
    """Write the table anew in few files.  The folders before stay until their owner removes them."""
    path = path.rstrip("/")
    version, folders = _folders(spark, path)
    folder = f"update-{uuid.uuid4().hex}"
    _write(_read(spark, path, "facts", folders), _read(spark, path, "seen", folders), f"{path}/{folder}")
    _log(spark, path, version + 1, folder, True)


def stored_calls(spark: SparkSession, path: str, first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """The fact rows and the day on which each was ``known_on``; with days given, only their folders are read."""
    path = path.rstrip("/")
    facts = _read(spark, path, "facts", _folders(spark, path)[1])
    if facts is None:
        raise ValueError(f"no calls are stored at {path}")
    if first_day:
        facts = facts.filter(F.col("day") >= F.lit(first_day))
    if last_day:
        facts = facts.filter(F.col("day") <= F.lit(last_day))
    return facts.select(*[F.col(c).cast("date") if c == "day" else F.col(c) for c in FACT_COLUMNS], "known_on")


def figures_as_known(facts: DataFrame) -> DataFrame:
    """Each day's figures on every date when more of its calls became known.

    The row with the latest ``known_on`` up to a date has the figures as they were known then.
    """
    daily = facts.groupBy("day", "known_on").agg(
        F.count(F.lit(1)).alias("new_calls"), F.count_if("answered").alias("_answered"), F.coalesce(F.sum("talk_seconds"), F.lit(0)).alias("_talk")
    )
    # At most one row for each day that files landed on.
    so_far = Window.partitionBy("day").orderBy("known_on").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "day", "known_on", "new_calls", F.sum("new_calls").over(so_far).alias("calls"),
        F.sum("_answered").over(so_far).alias("answered"), F.sum("_talk").over(so_far).alias("talk_seconds"),
    )


# Landing times up to which the registered query takes files in, one update after the other.
DEFAULT_UPDATES = (dt.datetime(2026, 5, 1), dt.datetime(2026, 9, 1))


def call_figures_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Bring a new call table up to date in three steps and return each day's figures as they were known."""
    path = run_dir(spark, "call_figures_as_known")
    raw, roster, start = read_table(spark, root, "cdr_records"), read_table(spark, root, "agent_roster"), None
    for end in (*DEFAULT_UPDATES, None):
        landed = raw if end is None else raw.filter(F.col("landed_at") <= ntz_literal(end))
        update_calls(spark, landed if start is None else landed.filter(F.col("landed_at") > ntz_literal(start)), roster, path)
        start = end
    return figures_as_known(stored_calls(spark, path))
