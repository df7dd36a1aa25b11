"""Hourly traffic analysis: anomaly flags, Erlang C staffing and volume forecasts.

Hourly series are built on a complete day x hour grid generated from the
first and last day present, so missing hours count as 0.  Windows over the grid are partitioned by hour of day and
hold one row per day: their size grows with the time span, not the call
volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hourly_grid(facts: DataFrame) -> DataFrame:
    """Every (day, hour) from the least to the greatest day of ``facts``."""
    span = facts.agg(F.min(F.unix_date("day")).alias("first"), F.max(F.unix_date("day")).alias("last")).first()
    # A range of its own, split over tasks: one wrong date can make the span very long.
    days = facts.sparkSession.range(span.first or 0, (-1 if span.last is None else span.last) + 1)
    days = days.select(F.date_from_unix_date(F.col("id").cast("int")).alias("day"))
    return days.select("day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))


def hourly_series(facts: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Calls per (day, hour) of ``rows`` (default all facts) over the grid of ``facts``; 0 when none."""
    rows = facts if rows is None else rows
    counts = rows.groupBy("day", "hour").agg(F.count(F.lit(1)).alias("calls"))
    return hourly_grid(facts).join(counts, ["day", "hour"], "left").select(
        "day", "hour", F.coalesce(F.col("calls"), F.lit(0)).cast("long").alias("calls")
    )


def hourly_volume_anomalies(facts: DataFrame, weeks: int = 4, threshold: float = 3.0) -> DataFrame:
    """Hours whose volume departs from the same hour and weekday of the previous ``weeks`` weeks."""
    series = hourly_series(facts)
    by_hour = Window.partitionBy("hour").orderBy("day")
    history = [F.lag("calls", 7 * k).over(by_hour) for k in range(1, weeks + 1)]
    staged = series.withColumns({f"_h{k}": h for k, h in enumerate(history)})
    hs = [F.col(f"_h{k}") for k in range(weeks)]
    complete = None
    total: Column = F.lit(0)
    for h in hs:
        complete = h.isNotNull() if complete is None else complete & h.isNotNull()
        total = total + h
    baseline = F.when(complete, total / F.lit(float(weeks)))
    staged = staged.withColumn("baseline", baseline.cast("double"))
    var = F.lit(0.0)
    for h in hs:
        var = var + (h - F.col("baseline")) * (h - F.col("baseline"))
    std = F.sqrt(var / F.lit(float(weeks)))
    z = F.when(F.col("baseline").isNotNull() & (std != 0), (F.col("calls") - F.col("baseline")) / std)
    staged = staged.withColumn("z", z.cast("double"))
    return staged.select(
        "day", "hour", "calls", "baseline", "z",
        F.coalesce(F.abs(F.col("z")) >= threshold, F.lit(False)).alias("anomaly"),
    )


def erlang_agents(erlangs: Column, aht: Column, target: float = 0.8, answer_seconds: float = 20.0) -> Column:
    """Least agent count N > A meeting the service level, by Erlang C, as one JVM-side expression.

    Walks N = 1, 2, ... with the Erlang B recursion B(N) = A B(N-1) / (N + A B(N-1)),
    C(N) = N B / (N - A (1 - B)), S(N) = 1 - C(N) exp(-(N - A) t / aht), and
    keeps the first N > A with S(N) >= target.  The walk ends at A + x, where
    the target is met for certain: by the tail bound of the Poisson
    distribution C(A + x) <= 2 (A + 1) exp(-x^2 / (2 (A + x / 3))), which is at
    most 1 - target for the x below.
    """
    if not 0 < target < 1:
        raise ValueError(f"a service level lies between 0 and 1, not at {target}")
    tail = F.log(F.lit(2.0 / (1.0 - target)) * (erlangs + F.lit(1.0)))
    limit = F.ceil(erlangs + tail + F.sqrt(F.lit(2.0) * tail * erlangs)).cast("int") + 1
    steps = F.sequence(F.lit(1), limit)
    init = F.struct(F.lit(1.0).alias("b"), F.lit(None).cast("int").alias("n"))

    def step(acc: Column, n: Column) -> Column:
        nd = n.cast("double")
        b = erlangs * acc["b"] / (nd + erlangs * acc["b"])
        above = nd > erlangs
        c = F.when(above, nd * b / (nd - erlangs * (F.lit(1.0) - b)))
        level = F.lit(1.0) - c * F.exp(-(nd - erlangs) * F.lit(answer_seconds) / aht)
        meets = acc["n"].isNull() & above & F.coalesce(level >= target, F.lit(False))
        return F.struct(b.alias("b"), F.when(meets, n).otherwise(acc["n"]).alias("n"))

    return F.aggregate(steps, init, step)["n"]


def erlang_staffing(facts: DataFrame, target: float = 0.8, answer_seconds: float = 20.0) -> DataFrame:
    """Agents needed per hour for inbound traffic to meet the service level, by Erlang C."""
    inbound = facts.filter(F.col("direction") == "inbound")
    talk = F.when(F.col("answered") & F.col("talk_seconds").isNotNull(), F.col("talk_seconds"))
    hourly = inbound.groupBy("day", "hour").agg(
        F.count(F.lit(1)).alias("calls"), F.avg(talk).cast("double").alias("aht")
    ).filter(F.col("aht").isNotNull() & (F.col("aht") > 0))
    hourly = hourly.withColumn("erlangs", (F.col("calls") * F.col("aht") / 3600.0).cast("double"))
    return hourly.withColumn("agents", erlang_agents(F.col("erlangs"), F.col("aht"), target, answer_seconds))


def seasonal_forecast(series: DataFrame, holdout_days: int = 28, weeks: int = 8) -> DataFrame:
    """Forecast the last ``holdout_days`` of an hourly series from earlier hours only.

    The forecast of an hour is the median of the same weekday and hour over
    the last ``weeks`` weeks before the held-out period: a seasonal profile
    learned from training data, with the median because it minimises the
    absolute error of a count.
    """
    # The cutoff is a scalar subquery: one value computed once, never a window over the whole series.
    cutoff = F.date_sub(series.select(F.max("day")).scalar(), holdout_days - 1)
    tagged = series.withColumn("_cut", cutoff)
    train = tagged.filter(F.col("day") < F.col("_cut")).filter(F.col("day") >= F.date_sub(F.col("_cut"), 7 * weeks))
    profile = train.groupBy(F.dayofweek("day").alias("_dow"), "hour").agg(
        F.percentile(F.col("calls"), 0.5).alias("forecast")
    )
    held = tagged.filter(F.col("day") >= F.col("_cut")).withColumn("_dow", F.dayofweek("day"))
    return held.join(profile, ["_dow", "hour"], "left").select(
        "day", "hour", F.col("calls").alias("actual"),
        F.greatest(F.coalesce(F.col("forecast"), F.lit(0.0)), F.lit(0.0)).cast("double").alias("forecast"),
    )


def call_volume_forecast(facts: DataFrame, holdout_days: int = 28, weeks: int = 8) -> DataFrame:
    """Hourly outside call volume (inbound and IVR) forecast over the last four weeks."""
    outside = facts.filter(F.col("direction").isin("inbound", "ivr"))
    return seasonal_forecast(hourly_series(facts, outside), holdout_days, weeks)
