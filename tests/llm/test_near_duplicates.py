"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import defaultdict

from deskpulse.llm import near_duplicates
from deskpulse.llm.components import connected_components

SCHEMA = "doc_id long, text string, node string, n_links string"


def plain_classes(texts, threshold=0.8, n=5):
    """Classes, links and copies by comparing all pairs of sets."""
    sets = []
    for t in texts:
        w = (t or "").split()
        sets.append(frozenset(tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))) if w else frozenset())
    ids = defaultdict(list)
    for i, s in enumerate(sets):
        ids[s].append(i)
    different = [s for s in ids if s]
    near = {s: [o for o in different if o is not s and len(s & o) >= threshold * len(s | o)] for s in different}
    out = {}
    for i, s in enumerate(sets):
        if not s:
            out[i] = (i, 0, 1)
            continue
        seen, todo = {s}, [s]
        while todo:
            for o in near[todo.pop()]:
                if o not in seen:
                    seen.add(o)
                    todo.append(o)
        out[i] = (min(min(ids[o]) for o in seen), len(near[s]), len(ids[s]))
    return out


def edited(words, dice, times):
    words = list(words)
    for _ in range(times):
        words[dice.randrange(len(words))] = f"e{dice.randrange(10**6)}"
    return " ".join(words)


def test_classes_and_links_equal_all_pairs(spark, monkeypatch):
    """Groups of edited copies; small blocks make one group span many tiles."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    dice = random.Random(11)
    texts = [None, "", " ", "one two", "one two", "one three"]
    for group in range(12):
        base = [f"w{dice.randrange(5000)}" for _ in range(dice.choice([8, 60, 300]))]
        size = 90 if group == 0 else dice.randint(1, 8)
        texts += [edited(base, dice, dice.choice([0, 1, len(base) // 60, len(base) // 25])) for _ in range(size)]
    texts += ["hot copy of a text with more than five words"] * 300
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA).repartition(6)
    found = {r.doc_id: (r.class_id, r.n_links, r.n_copies) for r in near_duplicates.near_duplicates(docs).collect()}
    expected = plain_classes(texts)
    wrong = {i: (found[i], expected[i]) for i in expected if found[i] != expected[i]}
    assert not wrong, list(wrong.items())[:5]


def test_repeated_and_null_ids_and_no_rows(spark):
    one, two = "a b c d e f g h", "q r s t u v w x"
    docs = spark.createDataFrame([(7, one, "", ""), (7, two, "", ""), (8, one, "", ""), (None, two, "", ""), (9, two + " y", "", "")], SCHEMA)
    rows = [(r.doc_id, r.class_id, r.n_links) for r in near_duplicates.near_duplicates(docs).collect()]
    assert sorted(rows, key=str) == sorted([(7, 7, 0), (8, 7, 0), (7, None, 1), (None, None, 1), (9, None, 1)], key=str)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    dice = random.Random(1)
    names = list(range(200))
    dice.shuffle(names)
    edges = [(names[i], names[i + 1]) for i in range(199) if i != 99] + [(5, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    parts = [set(names[:100]), set(names[100:])]
    assert found == {n: min(p) for p in parts for n in p}
