"""Rule options: origination fallback, strict epochs and accent-insensitive category buckets."""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F

from deskpulse.config import CALL_RULES, TICKET_RULES
from deskpulse.functions.people import category_bucket
from deskpulse.operators import cdr


def _epochs(spark, rows):
    return spark.createDataFrame(rows, "pkid string, dateTimeOrigination long, dateTimeConnect long, "
                                       "dateTimeDisconnect long")


def test_zero_origination_keeps_epoch_zero_by_default(spark):
    got = cdr.with_call_times(_epochs(spark, [("a", 0, 0, 1_700_000_000)])).first()
    assert got["dateTimeOrigination_date"] == dt.date(1969, 12, 31)
    assert got["dateTimeOrigination_hour"] == "19:00:00"


def test_zero_origination_falls_back_to_disconnect_when_asked(spark):
    rules = dataclasses.replace(CALL_RULES, origination_fallback=True)
    got = cdr.with_call_times(_epochs(spark, [("a", 0, 0, 1_700_000_000), ("b", 1_700_000_100, 0, 0)]), rules)
    rows = {r["pkid"]: r for r in got.collect()}
    # 1_700_000_000 is 2023-11-14 22:13:20 UTC, 17:13:20 at UTC-5.
    assert rows["a"]["dateTimeOrigination_date"] == dt.date(2023, 11, 14)
    assert rows["a"]["dateTimeOrigination_hour"] == "17:13:20"
    assert rows["b"]["dateTimeOrigination_hour"] == "17:15:00"


def _raw(spark, rows):
    return spark.createDataFrame(rows, "cdrRecordType string, pkid string, source_file string, "
                                       "dateTimeOrigination string, dateTimeConnect string, dateTimeDisconnect string")


def test_strict_enrichment_raises_on_a_bad_epoch(spark):
    # Made-up rows: one type row, one clean row and one with a non-integer connect epoch.
    raw = _raw(spark, [("INTEGER", "INTEGER", "f1", "INTEGER", "INTEGER", "INTEGER"),
                       ("1", "ok", "f1", "1700000000", "0", "1700000100"),
                       ("1", "bad", "f2", "1700000000", "12.5", "1700000100")])
    with pytest.raises(ValueError, match="'bad' in 'f2' has dateTimeConnect = '12.5'"):
        cdr.require_clean(raw)
    clean = raw.filter(F.col("pkid") != "bad")
    cdr.require_clean(clean)


def test_accent_insensitive_buckets_are_an_option(spark):
    df = spark.createDataFrame(
        [("Perueduca", "x"), ("PERÚEDUCA", "x"), ("Soporte", "Asistencia tecnologica"), (None, None)],
        "cat_1 string, cat_2 string",
    )
    loose = dataclasses.replace(TICKET_RULES, accent_insensitive=True)
    exact = [r[0] for r in df.select(category_bucket(F.col("cat_1"), F.col("cat_2"))).collect()]
    folded = [r[0] for r in df.select(category_bucket(F.col("cat_1"), F.col("cat_2"), loose)).collect()]
    assert exact == ["SIN DEFINICION", "PerúEduca", "SIN DEFINICION", "SIN DEFINICION"]
    assert folded == ["PerúEduca", "PerúEduca", "TABLETAS", "SIN DEFINICION"]
