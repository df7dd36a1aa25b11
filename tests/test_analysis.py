"""Traffic analysis, approximate aggregates and learned models: reference SQL, error bounds and quality laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from deskpulse.operators import forecasting
from deskpulse.plans import call_queries, call_sql, ticket_queries, ticket_sql
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("name,module,sql", [
    ("hourly_volume_anomalies", call_queries, call_sql.HOURLY_VOLUME_ANOMALIES_SQL),
    ("erlang_staffing", call_queries, call_sql.ERLANG_STAFFING_SQL),
    ("calls_near_tickets", ticket_queries, ticket_sql.CALLS_NEAR_TICKETS_SQL),
])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, module, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(getattr(module, name)(spark, root), root, sql)


def test_ring_quantiles_within_rank_error(spark, sf001):
    got = {(r.day, r.direction): r for r in call_queries.ring_time_quantiles(spark, sf001).collect()}
    facts = call_queries.facts(spark, sf001).filter(
        F.col("direction").isin("inbound", "ivr") & F.col("ring_seconds").isNotNull()
    )
    groups = facts.groupBy("day", "direction").agg(F.sort_array(F.collect_list("ring_seconds")).alias("v")).collect()
    assert groups
    for g in groups:
        row = got[(g.day, g.direction)]
        n = len(g.v)
        assert row.calls == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(g.v) if x == value]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_distinct_callers_within_ten_percent(spark, sf001):
    got = {r.day: r for r in call_queries.distinct_callers_daily(spark, sf001).collect()}
    exact = call_queries.facts(spark, sf001).groupBy("day").agg(
        F.count_distinct("caller").alias("callers"), F.count(F.lit(1)).alias("calls")
    ).collect()
    for r in exact:
        assert got[r.day].calls == r.calls
        assert abs(got[r.day].callers - r.callers) <= 0.1 * r.callers


def test_erlang_answer_meets_the_service_level(spark, sf001):
    for r in call_queries.erlang_staffing(spark, sf001).collect():
        a, aht, n = r.erlangs, r.aht, r.agents
        def level(k):
            b = 1.0
            for i in range(1, k + 1):
                b = a * b / (i + a * b)
            c = k * b / (k - a * (1 - b))
            return 1 - c * math.exp(-(k - a) * 20 / aht)
        assert n > a and level(n) >= 0.8
        assert n - 1 <= a or level(n - 1) < 0.8


@pytest.mark.parametrize("folder", ["sf001"])
def test_forecast_beats_same_hour_last_week(spark, request, folder):
    root = request.getfixturevalue(folder)
    forecast = call_queries.call_volume_forecast(spark, root)
    facts = call_queries.facts(spark, root)
    series = forecasting.hourly_series(facts, facts.filter(F.col("direction").isin("inbound", "ivr")))
    lag7 = series.select(F.date_add("day", 7).alias("day"), "hour", F.col("calls").alias("lag7"))
    r = forecast.join(lag7, ["day", "hour"], "left").agg(
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae"),
        F.avg(F.abs(F.col("lag7") - F.col("actual"))).alias("base"),
        F.count(F.lit(1)).alias("n"), F.min("forecast").alias("lo"),
    ).collect()[0]
    assert r.n == 28 * 24 and r.lo >= 0
    assert r.mae < r.base


def test_abandonment_model_beats_constant_rate(spark, sf001):
    scored = call_queries.abandonment_model(spark, sf001)
    facts = call_queries.facts(spark, sf001).filter(F.col("direction").isin("inbound", "ivr"))
    rate = facts.filter(F.col("day") < F.lit("2026-11-01").cast("date")).agg(
        F.avg(F.when(~F.col("answered"), 1.0).otherwise(0.0))
    ).collect()[0][0]
    loss = F.when(F.col("actual"), -F.log("probability")).otherwise(-F.log(1 - F.col("probability")))
    const = F.when(F.col("actual"), -math.log(rate)).otherwise(-math.log(1 - rate))
    r = scored.agg(F.avg(loss).alias("model"), F.avg(const).alias("const"), F.min("probability").alias("lo"),
                   F.max("probability").alias("hi")).collect()[0]
    assert 0 <= r.lo and r.hi <= 1
    assert r.model < r.const


def test_classifier_beats_the_most_frequent_label(spark, sf001):
    scored = ticket_queries.ticket_category_classifier(spark, sf001)
    labelled = scored.filter(F.col("actual").isNotNull())
    accuracy = labelled.agg(F.avg(F.when(F.col("actual") == F.col("predicted"), 1.0).otherwise(0.0))).collect()[0][0]
    from deskpulse.operators.tickets import category_dimension, live_tickets
    from deskpulse.sources.tables import DeskTables
    t = DeskTables(spark, sf001)
    dim = category_dimension(t.ticket_categories)
    train = live_tickets(t.help_tickets).filter(F.col("date") < F.lit("2026-11-01").cast("timestamp_ntz"))
    counts = train.join(dim, train["itilcategories_id"] == dim["id"]).groupBy("bucket").count()
    share = counts.select((F.max("count") / F.sum("count")).alias("s")).collect()[0].s
    assert accuracy > share
    assert scored.filter((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0
