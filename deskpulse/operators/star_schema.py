"""The dashboard's model: call and ticket facts with dimensions whose keys always match.

Every dimension has one more row, its unknown member.  A fact whose value is
null or not in the dimension points there, so a join neither loses nor
multiplies facts.  A key is the value's text after ``=``, which no unknown key begins with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.config import TICKET_RULES, TicketRules
from deskpulse.operators.tickets import category_dimension, live_tickets

UNKNOWN = "unknown"


def _key(value: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(UNKNOWN))


def _dimension(rows: DataFrame, value: str, key: str) -> DataFrame:
    """``rows`` under their key, and the unknown member with nulls in all other columns."""
    unknown = rows.sparkSession.range(1).select(F.lit(UNKNOWN).alias(key))
    return rows.select(_key(F.col(value)).alias(key), "*").unionByName(unknown, allowMissingColumns=True)


def _pointing(facts: DataFrame, dimension: DataFrame, value: str, key: str) -> DataFrame:
    """``facts`` with the key of their ``value``, or of the unknown member."""
    known = dimension.select(F.col(key).alias("_known"))
    return facts.join(known, _key(F.col(value)) == F.col("_known"), "left").withColumn(key, F.coalesce("_known", F.lit(UNKNOWN))).drop("_known")


def star_schema(facts: DataFrame, roster: DataFrame, tickets: DataFrame, categories: DataFrame, locations: DataFrame,
                rules: TicketRules = TICKET_RULES) -> dict[str, DataFrame]:
    """The six tables by name."""
    live = live_tickets(tickets, rules)
    agents = _dimension(roster.select("device_name").filter(F.col("device_name").isNotNull()).distinct(), "device_name", "agent_key")
    buckets = _dimension(category_dimension(categories, rules), "id", "category_key")
    places = _dimension(locations, "id", "location_key")
    days = facts.select("day").distinct().unionByName(live.select(F.to_date("date").alias("day")).distinct()).distinct().filter(F.col("day").isNotNull())
    calendar = days.select("day", F.year("day").alias("year"), F.month("day").alias("month"), (F.weekday("day") + 1).alias("weekday"))
    # Every day of a fact is in the calendar, so this key needs no join.
    calls = _pointing(facts, agents, "agent_device", "agent_key").withColumn("date_key", _key(F.col("day")))
    opened = _pointing(_pointing(live, buckets, "itilcategories_id", "category_key"), places, "locations_id", "location_key")
    return {
        "fact_calls": calls,
        "fact_tickets": opened.withColumn("date_key", _key(F.to_date("date"))),
        "dim_agent": agents,
        "dim_category": buckets,
        "dim_location": places,
        "dim_date": _dimension(calendar, "day", "date_key"),
    }


def unknown_facts(facts: DataFrame) -> DataFrame:
    """``key, facts``: how many facts point to the unknown member by each of their keys."""
    keys = [c for c in facts.columns if c.endswith("_key")]
    counts = facts.agg(*(F.count_if(F.col(k) == UNKNOWN).alias(k) for k in keys))
    return counts.unpivot([], keys, "key", "facts")
