"""The job that writes the desk's tables without the people who must be forgotten.

The cleaned tables go to a folder of their own, into which no erased value is
ever written, not even for a moment.  The tables that were read stay as they
are: switch readers to the new folder, then remove the old one.  Use a new
folder for each erasure.

A journal in the folder names the people and each finished table.  A run that
was stopped goes on after the last finished table when it is started again, for
the same people, even if the accounts have changed since.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators.erasure import ERASED, without_people
from deskpulse.session import run_dir
from deskpulse.sources.record_index import read_or_none
from deskpulse.sources.tables import DeskTables

_JOURNAL = "table_name string, folder string, rows long, erased_rows long"
_PEOPLE = "_people"


def _journal(spark: SparkSession, target: str) -> DataFrame:
    found = read_or_none(spark, f"{target}/_journal")
    return spark.createDataFrame([], _JOURNAL) if found is None else found


def _write(rows: DataFrame, name: str, target: str) -> None:
    """Write one table into a new folder, then enter it in the journal: an unfinished folder is never read."""
    spark, folder, counts = rows.sparkSession, f"{name}-{uuid.uuid4().hex}", Observation()
    counted = rows.observe(counts, F.count(F.lit(1)).alias("rows"), F.count_if(F.col(ERASED)).alias("erased_rows"))
    counted.drop(ERASED).write.parquet(f"{target}/{folder}")
    entry = (name, folder, counts.get["rows"], counts.get["erased_rows"])
    spark.createDataFrame([entry], _JOURNAL).coalesce(1).write.mode("append").parquet(f"{target}/_journal")


def read_cleaned(spark: SparkSession, target: str, name: str) -> DataFrame:
    """One cleaned table of ``erase_people``."""
    entry = _journal(spark, target.rstrip("/")).filter(F.col("table_name") == name).first()
    if entry is None:
        raise ValueError(f"{name!r} is not finished at {target}")
    return spark.read.parquet(f"{target.rstrip('/')}/{entry.folder}")


def erase_people(spark: SparkSession, root: str, target: str, user_ids: DataFrame | None = None) -> DataFrame:
    """Write the six tables with personal data to ``target`` without that of ``user_ids`` (one column).

    The default is everyone whose account is inactive.  Returns ``table_name,
    rows, erased_rows``, the last counting the rows that lost a value.
    """
    t, target = DeskTables(spark, root), target.rstrip("/")
    done = {r.table_name for r in _journal(spark, target).collect()}
    if user_ids is not None:
        user_ids = user_ids.toDF("id").select(F.col("id").cast("long")).distinct()
    if _PEOPLE not in done:
        people = t.desk_users.filter("is_active = 0").select("id").distinct() if user_ids is None else user_ids
        _write(people.withColumn(ERASED, F.lit(False)), _PEOPLE, target)
    people = read_cleaned(spark, target, _PEOPLE)
    if user_ids is not None and not (people.exceptAll(user_ids).isEmpty() and user_ids.exceptAll(people).isEmpty()):
        raise ValueError(f"{target} holds an erasure of other people; use a new folder")
    cleaned = without_people(people, t.desk_users, t.ticket_links, t.help_tickets, t.ticket_tasks, t.ticket_satisfactions, t.cdr_records)
    for name, rows in cleaned.items():
        if name not in done:
            _write(rows, name, target)
    return _journal(spark, target).filter(F.col("table_name") != _PEOPLE).select("table_name", "rows", "erased_rows")


def personal_data_erasure(spark: SparkSession, root: str) -> DataFrame:
    """Write the tables without the people whose accounts are inactive into a new run folder."""
    return erase_people(spark, root, run_dir(spark, "personal_data_erasure"))
