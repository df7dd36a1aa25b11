"""Live wall board of tickets: how many stand in each status now, and since when.

Spark's state store keeps the latest change of every ticket, by date, then id.
A change that arrives late loses against a newer one however late it is, and
one that arrives twice changes nothing, so the order of arrival, the batches
and restarts do not matter.  Each batch writes only the tickets whose latest
change is new.  That takes a ticket out of its old status, because the board
counts the latest row of each ticket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.sources.record_index import read_or_none
from deskpulse.streaming.cdr_stream import run_stream, write_batch

_LATEST = "latest struct<date:timestamp_ntz,id:long,new_status:int>"


def latest_changes_stream(changes: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
                          processing_time: str = "10 seconds"):
    """Keep the latest change of each ticket of a stream of ``tickets_id, date, id, new_status``; rows without a date are ignored."""
    dated = changes.filter(F.col("date").isNotNull())
    latest = dated.groupBy("tickets_id").agg(F.max(F.struct("date", "id", "new_status")).alias("latest"))

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, table_path, [])

    return run_stream(latest.writeStream.outputMode("update").foreachBatch(process), checkpoint, available_now, processing_time)


def ticket_board(spark: SparkSession, table_path: str) -> DataFrame:
    """``status, tickets, oldest_change`` over the latest change of every ticket."""
    written = read_or_none(spark, table_path)
    if written is None:
        written = spark.createDataFrame([], f"tickets_id long, {_LATEST}")
    current = written.groupBy("tickets_id").agg(F.max("latest").alias("latest"))
    return current.groupBy(F.col("latest.new_status").alias("status")).agg(
        F.count(F.lit(1)).alias("tickets"), F.min("latest.date").alias("oldest_change")
    )
