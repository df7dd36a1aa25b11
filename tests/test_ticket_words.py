"""Trending words on made-up tickets, with figures worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
from deskpulse.operators.ticket_words import trending_words


def test_a_sudden_word_is_found_and_a_steady_one_is_not(spark):
    first = dt.datetime(2026, 4, 1, 23, 59, 59)
    rows = [(first + dt.timedelta(days=d), "correo", 0, 1) for d in range(28) for _ in range(2)]
    last = first + dt.timedelta(days=28)
    rows += [(last, "correo CORREO caído", 0, 1)] * 4 + [(last, "correo", 0, 1)] * 5
    rows += [(last, "caído", 1, 1), (last, "caído", 0, 7), (None, "caído", 0, 1)]
    tickets = spark.createDataFrame([(*r, None) for r in rows], "date timestamp_ntz, name string, is_deleted int, status int, content string")
    found = trending_words(tickets).collect()
    share = 1 / 58
    assert [(r.day, r.word, r.tickets) for r in found] == [(last.date(), "caído", 4)]
    assert math.isclose(found[0].expected, 9 * share)
    assert math.isclose(found[0].score, (4 - 9 * share) / math.sqrt(9 * share * (1 - share)))
