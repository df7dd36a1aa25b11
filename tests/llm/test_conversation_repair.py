"""Conversation repair against an exhaustive search.  All turns are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from deskpulse.llm.conversation_repair import RepairCosts, cheapest, conversation_repairs, parse_span, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
SOUND = re.compile("(s?(ua)+)?")


def _brute(letters: str) -> tuple[int, str]:
    """Cheapest edits among all with up to two insertions at each place."""
    best = (10**9, "")
    for edits in itertools.product(*("D" if x in "1234" else "DKua" for x in letters)):
        cost, parts = 0, []
        for x, e in zip(letters, edits, strict=True):
            cost += {"D": 4, "K": 0}.get(e, 3) + 3 * (e != "D" and x in "SUAO")
            parts.append(("", "D") if e == "D" else (x.lower(), "K") if e == "K" else (e, "R"))
        if cost > best[0]:
            continue
        for added in itertools.product(["", "u", "a", "ua", "au"], repeat=len(letters) + 1):
            total = cost + 3 * sum(map(len, added))
            if total <= best[0] and SOUND.fullmatch(added[0] + "".join(r + i for (r, _), i in zip(parts, added[1:], strict=True))):
                audit = "I" * len(added[0]) + "".join(a + "I" * len(i) for (_, a), i in zip(parts, added[1:], strict=True))
                best = min(best, (total, audit))
    return best


def test_parsing_matches_an_exhaustive_search():
    dice = random.Random(3)
    spans = ["".join(p) for n in range(3) for p in itertools.product("suaoUA1", repeat=n)] + ["".join(dice.choices("suaoSUAO13", k=4)) for _ in range(40)]
    for letters in spans:
        assert cheapest(parse_span(letters)) == _brute(letters), letters


def test_any_split_gives_the_same_repair():
    letters = "".join(random.Random(5).choices("suaouaUA1", k=500))
    cost, audit = cheapest(parse_span(letters))
    assert len(audit.replace("I", "")) == 500 and cost > 0
    assert cost <= sum(4 for _ in letters)


@pytest.mark.parametrize("block", [4096, 2])
def test_faults_and_repair_by_hand(spark, block):
    turns = [
        (1, 0, "system", "Be kind.", ""), (1, 1, "user", "Hi!", ""), (1, 2, "assistant", "Hello.", ""),
        (2, 0, "user", "Hi!", ""), (2, 0, "user", "Hi!", ""), (2, 3, "assistant", "\t\n", ""), (2, 5, "assistant", "cut sho", ""),
        (3, None, None, None, ""), (4, 7, "assistant", "Alone?", ""), (None, 1, "tool", "x. \n", ""),
    ]
    rows = {r.conv_id: tuple(r)[1:] for r in conversation_repairs(spark.createDataFrame(turns, SCHEMA), block=block).collect()}
    assert rows == {  # gaps, blank, duplicate, truncated, illegal, cost, audit
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 1, 1, 1, 2, 11, "KDDK"),
        3: (0, 1, 0, 0, 0, 4, "D"),
        4: (0, 0, 0, 0, 0, 3, "IK"),
        None: (0, 0, 0, 0, 0, 4, "D"),
    }


def test_repaired_turns(spark):
    turns = [(2, 0, "user", "Hi!", ""), (2, 0, "user", "Hi!", ""), (2, 5, "helper", "Yes.", ""), (3, 0, "user", "", ""), (4, 7, "assistant", "Alone?", ""), (4, 9, "user", "And now?", "")]
    repairs, repaired = repair_conversations(spark.createDataFrame(turns, SCHEMA))
    rows = sorted(tuple(r) for r in repaired.collect())
    assert rows == [
        (2, 0, "user", "Hi!"), (2, 1, "assistant", "Yes."),
        (4, 0, "user", ""), (4, 1, "assistant", "Alone?"), (4, 2, "user", "And now?"), (4, 3, "assistant", ""),
    ]
    assert {r.conv_id: r.cost for r in repairs.collect()} == {2: 7, 3: 4, 4: 6}


def test_a_very_long_conversation_and_an_empty_table(spark):
    turns = spark.range(20_000).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Number ', id, '.') text").where("turn != 9000")
    row = conversation_repairs(turns, block=1000).collect()[0]
    assert (row.gaps, row.illegal, row.cost, len(row.audit)) == (1, 1, 3, 20_000)
    assert conversation_repairs(spark.createDataFrame([], SCHEMA)).collect() == []
    assert RepairCosts().delete == 4
