"""Running (prefix and suffix) aggregates per key that stay balanced under key skew.

A window partitioned by a key alone puts every row of a hot key (one caller
making a third of all calls) in one task.  ``keyed_running`` splits each key's
sequence into time buckets instead:

1. a window over (key, bucket) computes the aggregate within each bucket;
2. a grouped aggregate gives one total per (key, bucket), with map-side
   partial aggregation;
3. a window over those totals, partitioned by key, carries the aggregate of
   all earlier (or later) buckets; it holds one row per bucket, bounded by the
   time span, not by the data volume;
4. a join on (key, bucket) combines both parts.

The result equals the plain per-key window exactly, for aggregates that
combine associatively: max, min and sum.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``op`` of ``value`` over the rows before (and maybe at) each row."""

    out: str
    value: Column
    op: str = "max"
    include_current: bool = True


_OPS = {"max": F.max, "min": F.min, "sum": F.sum}


def _combine(op: str, within: Column, carry: Column) -> Column:
    if op == "sum":
        return F.coalesce(within, F.lit(0)) + F.coalesce(carry, F.lit(0))
    if op == "max":
        return F.greatest(within, carry)
    return F.least(within, carry)


def keyed_running(
    df: DataFrame,
    keys: list[str],
    bucket: Column,
    order: list[Column],
    specs: list[Running],
    reverse: bool = False,
) -> DataFrame:
    """Add each spec's running aggregate per key along ``order``.

    ``bucket`` must not decrease along ``order`` (a time bucket when the order
    starts with time).  Keys must not be null: the carry from earlier buckets
    is joined on the key, so a null key would see only its own bucket.  With ``reverse`` the aggregates run from the end: each
    row sees the rows after (and maybe at) it.
    """
    staged = df.withColumn("_bucket", bucket).withColumns({f"_v_{s.out}": s.value for s in specs})
    part = [*keys, "_bucket"]
    ordering = [o.desc() for o in order] if reverse else list(order)
    base = Window.partitionBy(*part).orderBy(*ordering)
    within = {}
    for s in specs:
        frame = base.rowsBetween(Window.unboundedPreceding, 0 if s.include_current else -1)
        within[f"_w_{s.out}"] = _OPS[s.op](F.col(f"_v_{s.out}")).over(frame)
    staged = staged.withColumns(within)

    totals = staged.groupBy(*part).agg(*[_OPS[s.op](F.col(f"_v_{s.out}")).alias(f"_t_{s.out}") for s in specs])
    bucket_order = F.col("_bucket").desc() if reverse else F.col("_bucket").asc()
    earlier = Window.partitionBy(*keys).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    carries = totals.select(
        *part, *[_OPS[s.op](F.col(f"_t_{s.out}")).over(earlier).alias(f"_c_{s.out}") for s in specs]
    )
    joined = staged.join(carries, part, "left")
    result = joined.withColumns({s.out: _combine(s.op, F.col(f"_w_{s.out}"), F.col(f"_c_{s.out}")) for s in specs})
    helper = ["_bucket", *[f"_{p}_{s.out}" for s in specs for p in ("v", "w", "c")]]
    return result.drop(*helper)


def events_between(spans: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """How many ``events`` (key, ``at``) of its key each span (key, ``id``, ``after``, ``until``) covers: ``id, events``.

    A span covers later moments than ``after``, up to and including ``until``.
    Both ends and all events form one sequence for each key, and the difference of two running
    counts is the answer, so no pairs are made.
    """
    wanted = events.join(spans.select(key).distinct(), key, "left_semi")
    rows = wanted.select(key, "at", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("id"))
    for kind, end in ((1, "after"), (2, "until")):
        rows = rows.unionByName(spans.select(key, F.col(end).alias("at"), F.lit(kind).alias("kind"), "id"))
    counted = keyed_running(rows, [key], F.to_date("at"), [F.col("at"), F.col("kind")], [Running("_seen", (F.col("kind") == 0).cast("long"), "sum")])
    sign = F.when(F.col("kind") == 2, F.col("_seen")).otherwise(-F.col("_seen"))
    return counted.filter(F.col("kind") > 0).groupBy("id").agg(F.sum(sign).alias("events"))


def grouped_quantiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    quantiles: dict[str, float],
    bucket: Column | None = None,
) -> DataFrame:
    """Exact quantiles of ``value`` per group, interpolated linearly as ``percentile`` does.

    ``quantiles`` maps each output column to its fraction.  A percentile
    aggregate keeps every distinct value of a group in one task, which fails
    when one group holds a large share of the rows.  Here the rows are first
    counted per distinct value (spread by value), one bucketed running count
    then gives each distinct value the sorted positions it covers, and only
    the values at the quantiles' positions are kept.  ``bucket`` must not
    decrease with the value (default: its floor).  Null values are ignored;
    a group with only nulls is absent.  Keys must not be null.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    totals = counts.groupBy(*keys).agg(F.sum("_n").alias("_total"))
    scanned = keyed_running(
        counts, keys, F.floor(F.col(value)) if bucket is None else bucket, [F.col(value)],
        [Running("_cum", F.col("_n"), "sum")],
    )

    def covers(p: Column) -> Column:
        # A distinct value covers the 0-based sorted positions cum - n .. cum - 1.
        return (F.col("_cum") - F.col("_n") <= p) & (p <= F.col("_cum") - 1)

    wanted = F.lit(False)
    parts = []
    outputs = []
    for name, q in quantiles.items():
        position = (F.col("_total") - 1) * F.lit(q)
        lower, upper = F.floor(position), F.ceil(position)
        wanted = wanted | covers(lower) | covers(upper)
        parts += [
            F.min(F.when(covers(lower), F.col(value))).alias(f"_lo_{name}"),
            F.max(F.when(covers(upper), F.col(value))).alias(f"_hi_{name}"),
            F.max(position - lower).alias(f"_frac_{name}"),
        ]
        lo, hi = F.col(f"_lo_{name}"), F.col(f"_hi_{name}")
        outputs.append((lo + (hi - lo) * F.col(f"_frac_{name}")).cast("double").alias(name))
    picked = scanned.join(totals, keys).filter(wanted).groupBy(*keys).agg(*parts)
    return picked.select(*keys, *outputs)


def grouped_quantile(
    df: DataFrame,
    keys: list[str],
    value: str,
    q: float,
    bucket: Column | None = None,
    out: str = "quantile",
) -> DataFrame:
    """Exact ``q`` quantile of ``value`` per group; see ``grouped_quantiles``."""
    return grouped_quantiles(df, keys, value, {out: q}, bucket)
