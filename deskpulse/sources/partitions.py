"""Tables partitioned by one column whose partitions are replaced, also by nothing.

Spark's dynamic overwrite only replaces partitions that get new rows.  A
partition that has become empty gets one marker row instead, which readers
leave out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "_empty"


def write_partitions(rows: DataFrame, column: str, path: str, touched: DataFrame | None = None) -> None:
    """Replace the partitions that ``rows`` has, and those in ``touched`` (one column) that it has not.

    Without ``touched`` the whole table is replaced.
    """
    marked = rows.withColumn(MARKER, F.lit(False))
    writer_options = {}
    if touched is not None:
        found = rows.select(F.col(column).alias("_found")).distinct()
        emptied = touched.distinct().join(found, F.col(column).eqNullSafe(F.col("_found")), "left_anti")
        marked = marked.unionByName(emptied.withColumn(MARKER, F.lit(True)), allowMissingColumns=True)
        writer_options["partitionOverwriteMode"] = "dynamic"
    # A partition's rows come together first; else every task writes a file into every partition.
    marked.hint("rebalance", column).write.mode("overwrite").options(**writer_options).partitionBy(column).parquet(path)


def read_partitions(spark: SparkSession, column: str, path: str) -> DataFrame:
    """The table without markers, its partition column read as a date."""
    table = spark.read.option("basePath", path).parquet(path)
    return table.filter(~F.col(MARKER)).drop(MARKER).withColumn(column, F.col(column).cast("date"))
