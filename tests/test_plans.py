"""Physical plans keep their shape: no Python in hot paths, pushed filters, broadcast lookups, few fact scans."""

from __future__ import annotations

import pytest

from deskpulse.plans import call_queries, ticket_queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    """The formatted physical plan: the node tree, then one block of details per node."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def nodes(plan: str) -> list[str]:
    """Node names from the detail headers, such as 'Exchange' from '(12) Exchange'."""
    return [line.split(")", 1)[1].strip().split(" [")[0] for line in plan.splitlines() if line.startswith("(")]


def scan_blocks(plan: str, table: str) -> list[str]:
    blocks = [b.strip() for b in plan.split("\n\n")]
    return [b for b in blocks if b.startswith("(") and "Scan parquet" in b.split("\n", 1)[0]
            and f"{table}.parquet" in b]


def day_report(spark, root):
    """The ticket report as it is computed, before it is written."""
    return ticket_queries.daily_report(spark, root, ticket_queries.DEFAULT_RUN_DATE)


@pytest.mark.parametrize("query", [
    call_queries.cdr_enrich, call_queries.ivr_report, call_queries.outbound_report, call_queries.inbound_report,
    call_queries.call_facts, call_queries.repeat_callers, call_queries.unanswered_callbacks,
    call_queries.trunk_peak_concurrency, call_queries.agent_handle_time_daily, day_report,
    ticket_queries.ticket_resolution_time,
])
def test_no_python_evaluation(spark, sf001, query):
    assert not set(PYTHON_NODES) & set(nodes(plan_text(query(spark, sf001))))


def test_enrichment_does_not_shuffle(spark, sf001):
    plan = plan_text(call_queries.cdr_enrich(spark, sf001))
    assert "Exchange" not in nodes(plan)
    assert "[codegen id" in plan


def test_enrichment_reads_only_needed_columns(spark, sf001):
    (block,) = scan_blocks(plan_text(call_queries.cdr_enrich(spark, sf001)), "cdr_records")
    read_schema = block[block.index("ReadSchema: struct<"):].split("\n", 1)[0]
    assert "landed_at" not in read_schema and "source_file" not in read_schema


def test_ticket_report_pushes_the_date_range_to_the_scan(spark, sf001):
    blocks = scan_blocks(plan_text(day_report(spark, sf001)), "help_tickets")
    assert blocks
    for block in blocks:
        pushed = block[block.index("PushedFilters:"):].split("\n", 1)[0]
        assert "GreaterThanOrEqual(date," in pushed and "LessThan(date," in pushed


def test_roster_and_extension_joins_are_broadcast(spark, sf001):
    for query in (call_queries.outbound_report, call_queries.inbound_report):
        found = nodes(plan_text(query(spark, sf001)))
        assert "BroadcastHashJoin" in found
        assert "SortMergeJoin" not in found


def test_interval_peaks_scan_the_call_table_at_most_twice(spark, sf001):
    scans = scan_blocks(plan_text(call_queries.trunk_peak_concurrency(spark, sf001)), "cdr_records")
    assert 1 <= len(scans) <= 2


def test_sla_breaches_read_the_tickets_once(spark, sf001):
    assert len(scan_blocks(plan_text(ticket_queries.ticket_sla_breach(spark, sf001)), "help_tickets")) == 1


def test_scored_calls_are_not_worked_out_again(spark, sf001):
    assert not scan_blocks(plan_text(call_queries.abandonment_model(spark, sf001)), "cdr_records")
