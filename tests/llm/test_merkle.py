"""Merkle manifests against a plain recursion over small groups of documents."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from deskpulse.llm.merkle import folded_root, merkle_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, node string"


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """Root and, for each node, its siblings from bottom to top."""
    siblings, above = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(above):
            start = at - at % fanout
            siblings[leaf] += [x for i, x in enumerate(nodes[start : start + fanout], start) if i != at]
        nodes, above = [_hash(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)], [at // fanout for at in above]
    return nodes[0], siblings


def _expected(rows: list[tuple], fanout: int) -> dict:
    leaf = {r: _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:5])) for r in rows}
    groups: dict = {}
    for r in sorted(rows, key=lambda r: ((r[1] is not None, (r[1] or "").encode()), (r[0] is not None, r[0] or 0), leaf[r])):
        groups.setdefault(r[1], []).append(r)
    trees = {s: _tree([leaf[r] for r in own], fanout) for s, own in groups.items()}
    root, upper = _tree([t[0] for t in trees.values()], fanout)
    return {r: (leaf[r], trees[s][0], root, "".join(trees[s][1][i] + upper[k])) for k, (s, own) in enumerate(groups.items()) for i, r in enumerate(own)}


@pytest.mark.parametrize(("fanout", "levels"), [(3, 0), (2, 2), (3, 9)])
def test_matches_a_plain_tree(spark, fanout, levels):
    sizes = {None: 1, "": 2, "a": 47, "é": 9, "b": 28, "z": 3}
    rows = [(100 * k + i, s, None if i % 3 else "en", i, f"text {i}\n" * (i % 4), "x") for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [(None, "a", None, None, None, None), (101, "a", "en", 0, "same id", "x")]
    made = merkle_manifest(spark.createDataFrame(rows, SCHEMA), fanout=fanout, levels=levels, keep={"n_chars": F.col("n_chars"), "text": F.col("text")})
    found = made.withColumn("folded", folded_root(F.col("leaf"), F.col("proof"))).collect()
    expected = {v[0]: v for v in _expected(rows, fanout).values()}
    assert len(found) == len(rows)
    assert {r.leaf: (r.leaf, r.subroot, r.root, "".join(s.before + s.after for s in r.proof)) for r in found} == expected
    assert all(r.folded == r.root for r in found)


def test_repeated_rows_single_row_and_empty_table(spark):
    twice = merkle_manifest(spark.createDataFrame([(1, "a", "en", 1, "x", "")] * 2, SCHEMA)).collect()
    assert len(twice) == 2 and twice[0].root == _hash(twice[0].leaf, twice[1].leaf)
    one = merkle_manifest(spark.createDataFrame([(1, "a", "en", 1, "x", "")], SCHEMA)).collect()[0]
    assert one.leaf == one.subroot == one.root and not one.proof
    assert merkle_manifest(spark.createDataFrame([], SCHEMA)).collect() == []
