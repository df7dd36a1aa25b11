"""Encoding, token files and packing against the tokenizers library and exact round trips."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deskpulse.llm import bpe_table, packing, token_files, tokenizer
from deskpulse.llm.tokenizer import default_vocabulary

SCHEMA = "doc_id long, text string, ids string, length string, part string"


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_vocabulary())


@pytest.fixture(scope="module")
def texts():
    """Odd texts made up for the test, and random ones over awkward parts."""
    dice = random.Random(7)
    parts = ["a", "the", "ing", " ", " ", "  ", "\n", "\t", "é", "漢字", "😀", "'s", "!", "12", "<|endoftext|>", "\x85", "zz"]
    fixed = [None, "", " ", "  ", "a" * 3000, "ab " * 2000, "x \n y", " lead", "trail  ", "It's we'll  don't", "same", "same"]
    return fixed + ["".join(dice.choices(parts, k=dice.randint(1, 80))) for _ in range(400)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with clashing column names, and one id that repeats."""
    rows = [(i if i else None, t, "x", None, "y") for i, t in enumerate(texts)] + [(5, "again", "x", None, "y")]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_encode_equals_the_library_and_decodes(docs, library):
    rows = docs.select("text", bpe_table.encode(F.col("text")).alias("found")).select("text", "found", bpe_table.decode(F.col("found")).alias("back")).collect()
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.found == ids
        assert row.back == library.decode(ids, skip_special_tokens=False) == (row.text or "")


def test_very_long_white_space(spark, library, tmp_path):
    texts = [" " * 1_000_000, "a" + " " * 1_000_000 + "b", "\n" * 20_000 + "x" + "\t" * 10_000 + "<|endoftext|>" + " \u3000" * 6000 + " 1", "é" + "\n " * 9000 + "\n"]
    encoder = tokenizer.fast_encoder(tokenizer.read_vocabulary())
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(encoder.encode(t), "<u4").tolist() for t in texts] == expected
    docs = spark.createDataFrame([(i, t, "", "", "") for i, t in enumerate(texts)], SCHEMA)
    stored = token_files.read_token_files(token_files.write_token_files(docs, str(tmp_path))).collect()
    assert {r.doc_id: r.ids for r in stored} == {i: [*ids, 0] for i, ids in enumerate(expected)}
    assert packing.pack(packing.token_pieces(docs)).agg(F.sum("length")).first()[0] == sum(len(ids) + 1 for ids in expected)


def test_token_files_hold_all_ids_in_order(spark, docs, library, tmp_path):
    files = token_files.write_token_files(docs, str(tmp_path))
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in rows)
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]
    expected = Counter(tuple(library.encode(r.text or "", add_special_tokens=False).ids) + (0,) for r in docs.collect())
    assert Counter(tuple(r.ids) for r in rows) == expected
    empty = token_files.write_token_files(docs.limit(0), str(tmp_path / "none"))
    assert token_files.read_token_files(empty).count() == 0


@pytest.mark.parametrize("most", [8, 12, 20])
def test_code_lengths_are_limited_and_complete(most):
    counts = np.array([0, *np.random.default_rng(3).zipf(1.3, 200)])
    lengths = token_files.code_lengths(counts, most)
    assert lengths[0] == 0 and lengths.max() <= most
    assert sum(2.0 ** -int(x) for x in lengths if x) == 1.0


def test_code_lengths_are_optimal_without_a_tight_limit():
    """Against plain Huffman coding, whose cost is the sum of all merged weights."""
    import heapq

    counts = np.random.default_rng(5).integers(1, 500, 60)
    heap, cost = counts.tolist(), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        heapq.heappush(heap, merged := heapq.heappop(heap) + heapq.heappop(heap))
        cost += merged
    assert int((token_files.code_lengths(counts) * counts).sum()) == cost


def check_packing(rows, capacity):
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


def test_packing_covers_every_document_without_gaps(docs, library):
    rows = packing.pack(packing.token_pieces(docs, capacity=64), capacity=64, rounds=50).collect()
    used = check_packing(rows, 64)
    assert used <= 1.03 * sum(r.length for r in rows) / 64 + 2
    pieces = defaultdict(list)
    for r in rows:
        if r.doc_id != 5:
            pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    for row in docs.where("doc_id is null or doc_id != 5").collect():
        ids = [*library.encode(row.text or "", add_special_tokens=False).ids, 0]
        found = sorted(pieces[row.doc_id])
        assert [p[0] for p in found] == list(range(len(found)))
        assert all(p[2] == 64 for p in found[1:]) and sum(p[2] for p in found) == len(ids)
        for _, start, length, crc in found:
            assert crc == zlib.crc32(np.array(ids[start : start + length], "<u4").tobytes())


def test_packing_of_a_table_and_of_nothing(spark, sf001, docs):
    tables = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    rows = packing.pack(packing.token_pieces(tables)).collect()
    assert check_packing(rows, packing.SEQUENCE) <= 1.01 * sum(r.length for r in rows) / packing.SEQUENCE + 1
    assert packing.pack(packing.token_pieces(docs.limit(0))).count() == 0


def test_plan_stays_near_the_bound_for_hard_lengths():
    """Lengths just over a third and a half leave gaps unless they are combined well."""
    histogram = {1025: 4000, 683: 4000, 340: 4000, 700: 300, 1300: 500}
    plan = packing.plan_packing(histogram)
    assert plan.n_sequences <= 1.02 * max(4500, sum(s * n for s, n in histogram.items()) / 2048)
