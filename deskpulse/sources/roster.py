"""The agent roster: any Spark-readable source, first seven columns, extension as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROSTER_COLUMNS = 7


def roster_columns(df: DataFrame, keep: int = ROSTER_COLUMNS, text_column: str = "extension") -> DataFrame:
    """The first ``keep`` columns in order, values unchanged, ``text_column`` as text."""
    names = df.columns[:keep]
    return df.select(*[F.col(f"`{n}`").cast("string").alias(n) if n == text_column else F.col(f"`{n}`")
                       for n in names])


def read_roster(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Load a roster from ``path``; text formats are read with every column as text."""
    reader = spark.read.format(fmt).options(**options)
    if fmt == "csv":
        reader = reader.option("header", "true").option("inferSchema", "false")
    return roster_columns(reader.load(path))
