"""Access to the desk's tables stored as Parquet data sets under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int = 100) -> DataFrame:
    """The files of one table as a stream, in the order they were written."""
    # As a pattern, because a stream cannot name a single file outright.
    pattern = f"{root.rstrip('/')}/{name}.parque[t]"
    reader = spark.readStream.schema(read_table(spark, root, name).schema).options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
    return reader.parquet(pattern)


class DeskTables:
    """Lazy readers for the tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
