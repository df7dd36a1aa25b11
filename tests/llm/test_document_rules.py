"""Repetition rules, exact deduplication and language identification on small tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from deskpulse.llm import exact_dedup, language_id, quality_rules, queries

SCHEMA = "doc_id long, text string, lang string, score string, id string, edge string"


def table(spark, texts, langs=None):
    langs = langs or [None] * len(texts)
    return spark.createDataFrame([(i, t, g, "x", None, "y") for i, (t, g) in enumerate(zip(texts, langs, strict=True))], SCHEMA).repartition(4)


def plain_signals(text):
    """The signals worked out the slow way."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = defaultdict(list)
    for i in range(len(words) - 7):
        windows[tuple(words[i : i + 8])].append(i)
    repeated = {i + k for found in windows.values() if len(found) > 1 for i in found for k in range(8)}
    lines, seen, dup = text.split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated), failed


def test_signals_equal_the_plain_count(spark):
    dice = random.Random(2)
    texts = [None, "", " \n ", "one", "a b\n" * 30, "é 漢 \x85x\n \n" * 9, "w " * 5000]
    texts += ["".join(dice.choices(["aa", "b#", "ç", " ", " ", " ", "\n", "\t"], k=dice.randint(1, 400))) for _ in range(200)]
    rows = table(spark, texts).select("text", quality_rules.quality_signals(F.col("text")).alias("s")).collect()
    for row in rows:
        assert tuple(row.s)[:6] == plain_signals(row.text)
        assert not (row.s.base_failed and row.s.kept)


def test_repeated_phrases_go_and_clean_texts_stay(spark):
    clean = " ".join(f"word{i} goes{i * 7 % 13}" for i in range(60))
    phrase = " ".join(f"p{i}" for i in range(6))
    varied = " ".join(f"{phrase} x{i}" for i in range(20))
    docs = table(spark, [clean, varied, None, "too short"])
    kept = quality_rules.keep_good_documents(docs)
    assert [r.text for r in kept.collect()] == [clean]
    assert kept.columns == docs.columns
    assert quality_rules.keep_good_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_duplicates_equal_grouping(spark, keep):
    dice = random.Random(4)
    texts = ["hot"] * 700 + [dice.choice([None, "", "a", "b", "b ", "é", "long" * 9000, f"t{i}"]) for i in range(500)]
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    rows = exact_dedup.exact_duplicates(table(spark, texts), keep=keep).collect()
    assert len(rows) == len(texts)
    for r in rows:
        same = groups[texts[r.doc_id] or ""]
        best = max(same) if keep == "largest" else min(same)
        assert (r.keep_id, r.group_size, r.kept) == (best, len(same), r.doc_id == best)
        assert r.text_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_exact_duplicates_after_normalising_and_of_nothing(spark):
    docs = table(spark, ["A  b", "a b", "c"])
    rows = exact_dedup.exact_duplicates(docs, F.lower(F.regexp_replace("text", r"\s+", " "))).collect()
    assert {r.doc_id: r.keep_id for r in rows} == {0: 0, 1: 0, 2: 2}
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_languages_of_held_out_documents(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    rows = [r for r in queries.document_languages(spark, sf001).collect() if r.held_out]
    assert len(rows) > 100
    assert sum(truth[r.doc_id] == r.lang_pred for r in rows) >= 0.97 * len(rows)


def test_mixed_and_odd_texts(spark):
    """Two invented languages; a text made of both has both in its mixture."""
    dice = random.Random(9)
    one = lambda n: " ".join("".join(dice.choices("abcde", k=4)) for _ in range(n))
    two = lambda n: " ".join("".join(dice.choices("vwxyz", k=4)) for _ in range(n))
    train = table(spark, [one(200), two(200), None, "x"], ["aa", "zz", "aa", None])
    model = language_id.fit_language_model(train)
    docs = table(spark, [one(50) + " " + two(100), one(5), None, "123 !", ""])
    rows = {r.doc_id: r.p for r in docs.select("doc_id", language_id.predict_language(F.col("text"), model).alias("p")).collect()}
    assert rows[0].lang == "zz" and 0.55 < rows[0].score < 0.75 and set(rows[0].mixture) == {"aa", "zz"}
    assert rows[1].lang == "aa" and rows[1].score == 1.0
    assert all(rows[i].lang == "und" and rows[i].score == 0.0 for i in (2, 3, 4))
    nothing = language_id.fit_language_model(train.limit(0))
    assert {r.p.lang for r in docs.select(language_id.predict_language(F.col("text"), nothing).alias("p")).collect()} == {"und"}
    assert language_id.keep_known_languages(docs, model).columns == docs.columns


def test_texts_in_unknown_languages_go(spark, sf001):
    """Languages that no labelled document is in, beside all documents that have a label."""
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    model = language_id.fit_language_model(docs)
    foreign = ["Suomen kieli on uralilaisten kielten itämerensuomalaiseen ryhmään kuuluva kieli.", "Русский язык принадлежит к восточнославянской группе.", "Türkçe, Güneydoğu Avrupa ve Batı Asya'da konuşulan bir dildir."]
    assert language_id.keep_known_languages(table(spark, foreign), model).count() == 0
    clean = docs.where("lang is not null and length(text) > 100")
    assert language_id.keep_known_languages(clean, model).count() >= 0.99 * clean.count()


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_a_null_id_never_beats_another(spark, keep):
    docs = spark.createDataFrame([(None, "same"), (7, "same"), (9, "same"), (None, "alone")], "doc_id long, text string")
    kept = {(r.text, r.doc_id) for r in exact_dedup.drop_exact_duplicates(docs, keep).collect()}
    assert kept == {("same", 7 if keep == "smallest" else 9), ("alone", None)}
