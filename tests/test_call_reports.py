"""The call reports equal their reference SQL on the test tables, including the dirty copy."""

from __future__ import annotations

import datetime as dt

import pytest

from deskpulse.plans import call_queries, call_sql
from tests.oracle import assert_same_rows

CASES = [
    ("cdr_enrich", call_sql.CDR_ENRICH_SQL),
    ("cdr_reject_rows", call_sql.CDR_REJECT_ROWS_SQL),
    ("ivr_report", call_sql.IVR_REPORT_SQL),
    ("outbound_report", call_sql.OUTBOUND_REPORT_SQL),
    ("inbound_report", call_sql.INBOUND_REPORT_SQL),
    ("inbound_diversion_labels", call_sql.INBOUND_DIVERSION_LABELS_SQL),
    ("extension_set", call_sql.EXTENSION_SET_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(getattr(call_queries, name)(spark, root), root, sql)


@pytest.mark.parametrize("name", ["ivr_report", "inbound_report"])
def test_reports_are_in_connect_time_order(spark, sf001, name):
    rows = getattr(call_queries, name)(spark, sf001).select("Fecha", "Hora").collect()
    keys = [(dt.datetime.strptime(r.Fecha, "%d/%m/%Y").date(), r.Hora) for r in rows]
    assert keys == sorted(keys)
    assert len({k[0].month for k in keys}) > 1


def test_rejects_and_clean_rows_cover_all_non_type_rows(spark, odd):
    from deskpulse.operators import cdr
    from deskpulse.sources.tables import read_table

    raw = read_table(spark, odd, "cdr_records")
    non_type = cdr.drop_type_rows(raw).count()
    assert cdr.clean_records(raw).count() + cdr.reject_records(raw).count() == non_type
