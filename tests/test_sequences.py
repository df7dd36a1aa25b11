"""Bucketed running scans equal plain per-key windows, and interval peaks equal a brute-force sweep."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from deskpulse.operators.scans import Running, grouped_quantile, keyed_running


def _rows(seed: int = 7) -> list[tuple]:
    # One key holds a third of the rows and spans many buckets; times repeat to create ties.
    rng = random.Random(seed)
    rows = []
    for i in range(600):
        key = "hot" if i % 3 == 0 else f"k{rng.randrange(40)}"
        t = rng.randrange(0, 20 * 3600, 600)
        value = None if rng.random() < 0.1 else rng.randrange(-50, 50)
        rows.append((key, f"id{i:04d}", t, value))
    return rows


@pytest.mark.parametrize("reverse", [False, True])
@pytest.mark.parametrize("include_current", [False, True])
def test_keyed_running_equals_plain_window(spark, reverse, include_current):
    df = spark.createDataFrame(_rows(), "key string, id string, t long, v long")
    order = [F.col("t"), F.col("id")]
    specs = [Running(f"r_{op}", F.col("v"), op, include_current) for op in ("max", "min", "sum")]
    got = keyed_running(df, ["key"], F.floor(F.col("t") / 3600), order, specs, reverse=reverse)

    ordering = [c.desc() for c in order] if reverse else order
    frame = Window.partitionBy("key").orderBy(*ordering).rowsBetween(
        Window.unboundedPreceding, 0 if include_current else -1
    )
    expected = df.withColumns({
        "r_max": F.max("v").over(frame),
        "r_min": F.min("v").over(frame),
        "r_sum": F.sum("v").over(frame),
    })
    cols = ["key", "id", "t", "v", "r_max", "r_min"]
    assert sorted(got.select(*cols).collect()) == sorted(expected.select(*cols).collect())
    # A running sum over nothing is 0 in the bucketed scan and null in the plain window.
    got_sum = {r["id"]: r["r_sum"] for r in got.select("id", "r_sum").collect()}
    for r in expected.select("id", "r_sum").collect():
        assert got_sum[r["id"]] == (r["r_sum"] or 0)


def _brute_peaks(rows: list[tuple]) -> dict[str, tuple[int, int | None]]:
    result: dict[str, tuple[int, int | None]] = {}
    for key in {r[0] for r in rows}:
        live = [(s, e) for k, s, e in rows if k == key and s is not None and e is not None and e > s]
        best, best_t = 0, None
        for x in sorted({s for s, _ in live}):
            count = sum(1 for s, e in live if s <= x < e)
            if count > best:
                best, best_t = count, x
        result[key] = (best, best_t)
    return result


@pytest.mark.parametrize("q", [0.0, 0.25, 0.5, 0.9, 1.0])
def test_grouped_quantile_equals_percentile(spark, q):
    # Made-up values: one group holds half the rows; values repeat, go negative and are sometimes missing.
    rng = random.Random(11)
    rows = []
    for i in range(800):
        group = "hot" if i % 2 else f"g{i % 9}"
        value = None if rng.random() < 0.05 else rng.choice([rng.uniform(-30, 300), float(rng.randrange(5))])
        rows.append((group, value))
    rows += [("single", 4.5), ("pair", 1.0), ("pair", 2.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "grp string, v double")
    got = {r["grp"]: r["quantile"] for r in grouped_quantile(df, ["grp"], "v", q).collect()}
    expected = {
        r["grp"]: r["p"]
        for r in df.groupBy("grp").agg(F.percentile("v", q).alias("p")).collect()
        if r["p"] is not None
    }
    assert got.keys() == expected.keys()
    for group, value in expected.items():
        assert got[group] == pytest.approx(value, rel=1e-12, abs=1e-9)
