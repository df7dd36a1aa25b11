"""Ticket database tables read over JDBC in parallel partitions.

Each base table is read with a numeric partition column split into ranges,
so the joins of the ticket report run in Spark instead of in the database,
and one reader task per range pulls its rows concurrently.  A query can also
be passed through whole when the database should do the work.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

TICKET_TABLES = ("help_tickets", "ticket_links", "desk_users", "ticket_categories", "ticket_locations",
                 "request_types")


def table_options(url: str, table: str, partition_column: str | None = None, lower: int | None = None,
                  upper: int | None = None, partitions: int = 1, fetch_size: int = 10000,
                  properties: Mapping[str, str] | None = None) -> dict[str, str]:
    """JDBC reader options for a table, range-partitioned when a partition column is given."""
    opts = {"url": url, "dbtable": table, "fetchsize": str(fetch_size)}
    if partition_column is not None:
        if lower is None or upper is None or partitions < 1:
            raise ValueError("a partitioned read needs lower and upper bounds and at least one partition")
        opts.update({"partitionColumn": partition_column, "lowerBound": str(lower), "upperBound": str(upper),
                     "numPartitions": str(partitions)})
    opts.update(dict(properties or {}))
    return opts


def read_table(spark: SparkSession, url: str, table: str, **kwargs) -> DataFrame:
    """One database table as a DataFrame; filters and column selections are pushed to the database."""
    return spark.read.format("jdbc").options(**table_options(url, table, **kwargs)).load()


def read_query(spark: SparkSession, url: str, query: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """A query's result as a DataFrame, evaluated by the database."""
    opts = {"url": url, "query": query, **dict(properties or {})}
    return spark.read.format("jdbc").options(**opts).load()


def read_ticket_tables(spark: SparkSession, url: str, partitions: Mapping[str, tuple[str, int, int, int]] | None = None,
                       properties: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """The six tables the ticket report needs; ``partitions`` maps a table to (column, lower, upper, count)."""
    result = {}
    for name in TICKET_TABLES:
        spec = (partitions or {}).get(name)
        if spec is None:
            result[name] = read_table(spark, url, name, properties=properties)
        else:
            column, lower, upper, count = spec
            result[name] = read_table(spark, url, name, partition_column=column, lower=lower, upper=upper,
                                      partitions=count, properties=properties)
    return result
