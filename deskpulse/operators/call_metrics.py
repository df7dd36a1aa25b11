"""Call metrics over the fact table: volumes, answer rates, service levels and rankings.

All of them are grouped aggregates with map-side partial aggregation.  Where
a result needs a window (shares, ranks, top callers), the window runs over
the already aggregated rows, never over raw calls; top callers per month are
chosen in two steps (per hash shard, then per month) so a month with very
many callers is not sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.config import CALL_RULES, CallRules
from deskpulse.functions.epochs import month_text
from deskpulse.operators.call_reports import is_external
from deskpulse.operators.scans import grouped_quantiles

OUTSIDE_DIRECTIONS = ("inbound", "ivr")


def _count_if(condition: Column) -> Column:
    return F.count(F.when(condition, F.lit(1)))


def _sum_or_zero(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast("long")


def agent_daily_calls(facts: DataFrame) -> DataFrame:
    """Per agent device and day: inbound and outbound calls, answered counts and talk time."""
    inbound = F.col("direction") == "inbound"
    outbound = F.col("direction") == "outbound"
    return (
        facts.filter(F.col("direction").isin("inbound", "outbound"))
        .groupBy("agent_device", "day")
        .agg(
            _count_if(inbound).alias("inbound_calls"),
            _count_if(inbound & F.col("answered")).alias("inbound_answered"),
            _count_if(outbound).alias("outbound_calls"),
            _count_if(outbound & F.col("answered")).alias("outbound_answered"),
            _sum_or_zero(F.col("talk_seconds")).alias("talk_seconds"),
        )
    )


def agent_handle_time_daily(facts: DataFrame) -> DataFrame:
    """Per agent device and day: answered calls and their mean, median and 90th percentile talk seconds.

    The quantiles are exact; they are computed from counts per distinct talk
    time with a bucketed scan, so a device carrying a large share of all
    calls is not held in one task.
    """
    answered = facts.filter(
        F.col("direction").isin("inbound", "outbound") & F.col("answered") & F.col("agent_device").isNotNull()
        & F.col("day").isNotNull() & F.col("talk_seconds").isNotNull()
    ).select("agent_device", "day", "talk_seconds")
    keys = ["agent_device", "day"]
    summary = answered.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("answered_calls"),
        F.avg("talk_seconds").cast("double").alias("avg_talk_seconds"),
    )
    spread = grouped_quantiles(
        answered, keys, "talk_seconds", {"median_talk_seconds": 0.5, "p90_talk_seconds": 0.9},
        bucket=F.floor(F.col("talk_seconds") / 60),
    )
    return summary.join(spread, keys, "left")


def hourly_call_volume(facts: DataFrame) -> DataFrame:
    """Per local day, hour and direction: calls, answered, talk time and mean ring time."""
    return facts.groupBy("day", "hour", "direction").agg(
        F.count(F.lit(1)).alias("calls"),
        _count_if(F.col("answered")).alias("answered"),
        _sum_or_zero(F.col("talk_seconds")).alias("talk_seconds"),
        F.avg("ring_seconds").cast("double").alias("avg_ring_seconds"),
    )


def ivr_daily_summary(facts: DataFrame) -> DataFrame:
    """Per day of IVR calls: calls, answered, abandoned, distinct callers, mean talk time."""
    return (
        facts.filter(F.col("direction") == "ivr")
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            _count_if(F.col("answered")).alias("answered"),
            F.count_distinct("caller").alias("callers"),
            F.avg(F.when(F.col("answered"), F.col("talk_seconds"))).cast("double").alias("avg_talk_seconds"),
        )
        .select("day", "calls", "answered", (F.col("calls") - F.col("answered")).alias("abandoned"), "callers",
                "avg_talk_seconds")
    )


def extension_answer_rate(facts: DataFrame) -> DataFrame:
    """Share of inbound calls each agent device answered."""
    return (
        facts.filter(F.col("direction") == "inbound")
        .groupBy("agent_device")
        .agg(F.count(F.lit(1)).alias("calls"), _count_if(F.col("answered")).alias("answered"))
        .withColumn("answer_rate", (F.col("answered") / F.col("calls")).cast("double"))
    )


def route_class_mix(facts: DataFrame) -> DataFrame:
    """Monthly mix of answered outbound calls by route class."""
    per_route = (
        facts.filter((F.col("direction") == "outbound") & F.col("answered"))
        .withColumn("month", month_text(F.col("day")))
        .groupBy("month", "route")
        .agg(F.count(F.lit(1)).alias("calls"), _sum_or_zero(F.col("talk_seconds")).alias("talk_seconds"))
    )
    month_total = F.sum("calls").over(Window.partitionBy("month"))
    return per_route.withColumn("share", (F.col("calls") / month_total).cast("double"))


def outside_calls(facts: DataFrame, rules: CallRules = CALL_RULES) -> DataFrame:
    """Inbound and IVR calls from outside numbers."""
    return facts.filter(F.col("direction").isin(*OUTSIDE_DIRECTIONS) & is_external(F.col("caller"), rules))


def top_per_group(counts: DataFrame, group: str, item: str, measure: str, k: int, shards: int = 64) -> DataFrame:
    """Top ``k`` items per group by ``measure`` desc, then item asc, with a 1-based ``rank``.

    Each item lives in exactly one hash shard, so the top ``k`` of a group is
    among the top ``k`` of its shards: the first window ranks within (group,
    shard), the second only among at most ``shards * k`` survivors per group.
    """
    order = [F.col(measure).desc(), F.col(item).asc()]
    sharded = counts.withColumn("_shard", F.pmod(F.xxhash64(item), F.lit(shards)))
    local = sharded.withColumn("_r", F.row_number().over(Window.partitionBy(group, "_shard").orderBy(*order)))
    survivors = local.filter(F.col("_r") <= k).drop("_r", "_shard")
    ranked = survivors.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.filter(F.col("rank") <= k)


def top_external_callers(facts: DataFrame, k: int = 20, rules: CallRules = CALL_RULES) -> DataFrame:
    """Top ``k`` outside numbers per month by calls into the agents and the IVR."""
    counts = (
        outside_calls(facts, rules)
        .withColumn("month", month_text(F.col("day")))
        .groupBy("month", "caller")
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    ranked = top_per_group(counts, "month", "caller", "calls", k)
    return ranked.select("month", F.col("rank").cast("int").alias("rank"), "caller", "calls")


def call_leg_chains(facts: DataFrame) -> DataFrame:
    """Legs of one call grouped by global call id."""
    return facts.groupBy("call_id").agg(
        F.count(F.lit(1)).alias("legs"),
        F.array_join(F.array_sort(F.collect_set("direction")), ",").alias("directions"),
        F.min("started").alias("first_started"),
        F.max("ended").alias("last_ended"),
        _count_if(F.col("answered")).alias("answered_legs"),
        F.count_distinct("agent_device").alias("agents"),
    )


def talk_time_histogram(facts: DataFrame, bounds: tuple[int, ...] = (0, 30, 60, 120, 300, 600, 1800, 3600)) -> DataFrame:
    """Answered talk durations by direction in buckets [low, high); the last bucket has no high."""
    talk = F.col("talk_seconds")
    low = None
    high = None
    for i in range(len(bounds) - 1, -1, -1):
        upper = bounds[i + 1] if i + 1 < len(bounds) else None
        cond = talk >= bounds[i]
        low = F.when(cond, F.lit(bounds[i])) if low is None else low.when(cond, F.lit(bounds[i]))
        value = F.lit(upper).cast("long")
        high = F.when(cond, value) if high is None else high.when(cond, value)
    counts = (
        facts.filter(F.col("answered") & talk.isNotNull())
        .withColumns({"low": low.cast("long"), "high": high.cast("long")})
        .filter(F.col("low").isNotNull())
        .groupBy("direction", "low", "high")
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    total = F.sum("calls").over(Window.partitionBy("direction"))
    return counts.withColumn("share", (F.col("calls") / total).cast("double"))


def ring_time_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile ring time per day and direction (inbound, IVR)."""
    ring = F.col("ring_seconds")
    return (
        facts.filter(F.col("direction").isin(*OUTSIDE_DIRECTIONS) & ring.isNotNull())
        .groupBy("day", "direction")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.percentile_approx(ring, [0.5, 0.9, 0.99], accuracy).alias("_q"),
        )
        .select("day", "direction", "calls", *[F.col("_q")[i].cast("long").alias(n)
                                                for i, n in enumerate(("p50", "p90", "p99"))])
    )


def distinct_callers_daily(facts: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct calling numbers per day (HyperLogLog++), with exact call counts."""
    return facts.groupBy("day").agg(
        F.approx_count_distinct("caller", rsd).alias("callers"),
        F.count(F.lit(1)).alias("calls"),
    )


def party_occurrences(facts: DataFrame, rules: CallRules = CALL_RULES) -> DataFrame:
    """Every outside-length caller and callee of every fact row, one row each."""
    parties = F.explode(F.array(F.col("caller"), F.col("callee"))).alias("number")
    return facts.select(parties).filter(is_external(F.col("number"), rules))


def frequent_numbers(facts: DataFrame, share: float = 0.001, rules: CallRules = CALL_RULES) -> DataFrame:
    """Numbers making up at least ``share`` of all party occurrences, with exact counts.

    Counting is a grouped aggregate with map-side combine; the total is a
    scalar subquery, so no row travels to the driver.
    """
    counts = party_occurrences(facts, rules).groupBy("number").agg(F.count(F.lit(1)).alias("occurrences"))
    total = counts.select(F.sum("occurrences")).scalar()
    return counts.filter(F.col("occurrences") >= F.lit(share) * total)


def agent_monthly_rank(facts: DataFrame) -> DataFrame:
    """Monthly rank of agent devices by answered inbound and outbound calls (ties share a rank)."""
    per_agent = (
        facts.filter(F.col("direction").isin("inbound", "outbound") & F.col("answered")
                     & F.col("agent_device").isNotNull())
        .withColumn("month", month_text(F.col("day")))
        .groupBy("month", "agent_device")
        .agg(F.count(F.lit(1)).alias("answered"), _sum_or_zero(F.col("talk_seconds")).alias("talk_seconds"))
    )
    rank = F.rank().over(Window.partitionBy("month").orderBy(F.col("answered").desc()))
    return per_agent.select("month", "agent_device", "answered", rank.cast("int").alias("rank"), "talk_seconds")


def service_level_daily(facts: DataFrame, threshold: int = 20) -> DataFrame:
    """Daily share of offered inbound calls answered within ``threshold`` seconds of ringing."""
    within = F.col("answered") & (F.col("ring_seconds") <= threshold)
    return (
        facts.filter(F.col("direction") == "inbound")
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("offered"),
            _count_if(F.col("answered")).alias("answered"),
            _count_if(within).alias("within_threshold"),
        )
        .withColumn("service_level", (F.col("within_threshold") / F.col("offered")).cast("double"))
    )


def monthly_call_kpis(facts: DataFrame, threshold: int = 20) -> DataFrame:
    """Monthly dashboard: inbound answer rate and service level, handle time, outbound and IVR volume."""
    d = F.col("direction")
    inbound, outbound, ivr = d == "inbound", d == "outbound", d == "ivr"
    handled = (inbound | outbound) & F.col("answered")
    agg = (
        facts.withColumn("month", month_text(F.col("day")))
        .groupBy("month")
        .agg(
            _count_if(inbound).alias("inbound_offered"),
            _count_if(inbound & F.col("answered")).alias("_in_answered"),
            _count_if(inbound & F.col("answered") & (F.col("ring_seconds") <= threshold)).alias("_in_within"),
            F.avg(F.when(handled, F.col("talk_seconds"))).cast("double").alias("aht_seconds"),
            _count_if(outbound & F.col("answered")).alias("outbound_answered"),
            _count_if(ivr).alias("ivr_calls"),
            _count_if(ivr & ~F.col("answered")).alias("_ivr_abandoned"),
        )
    )

    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, (F.col(part) / F.col(whole)).cast("double"))

    return agg.select(
        "month",
        "inbound_offered",
        share("_in_answered", "inbound_offered").alias("inbound_answer_rate"),
        share("_in_within", "inbound_offered").alias("service_level"),
        "aht_seconds",
        "outbound_answered",
        "ivr_calls",
        share("_ivr_abandoned", "ivr_calls").alias("ivr_abandon_rate"),
    )


def ivr_port_load(enriched_first: DataFrame, rules: CallRules = CALL_RULES) -> DataFrame:
    """Monthly calls, answered calls and talk time per IVR port, over first-landed enriched rows."""
    answered = F.col("dateTimeConnect") > 0
    talk = F.col("Disconnect_Connect")
    return (
        enriched_first.filter(F.coalesce(F.col("destDeviceName").contains(rules.ivr_device_marker), F.lit(False)))
        .withColumn("month", month_text(F.col("dateTimeConnect_date")))
        .groupBy("destDeviceName", "month")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            _count_if(answered).alias("answered"),
            _sum_or_zero(F.when(answered & (talk >= 0), talk)).alias("talk_seconds"),
        )
    )
