"""The whole pipeline on a table made for the test, and its row-dropping stages."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from deskpulse.llm import exact_dedup

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark):
    dice = random.Random(5)
    text = lambda letters, n: " ".join("".join(dice.choices(letters, k=5)) for _ in range(n))
    good = [text("abcdefgh", 80) for _ in range(30)] + [text("stuvwxyz", 80) for _ in range(30)]
    near = good[0].split()
    near[40] = "changed"
    odd = ["", None, "12 34 " * 15, "same words here " * 40]
    rows = [(i, t, "aa" if t and t[0] < "i" else "zz", "s", 1) for i, t in enumerate([*good, good[1], good[1], " ".join(near), *odd])]
    return spark.createDataFrame(rows + [rows[2]], COLUMNS), len(good)


def test_stages_keep_one_of_each_clean_document(spark, tmp_path):
    docs, n_good = documents(spark)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted({r.doc_id for r in packed.collect()}) == list(range(n_good))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [c.split(" ")[0] for c in COLUMNS.split(", ")]
    assert docs.count() == n_good


def test_stages_take_empty_tables(spark, tmp_path):
    docs = documents(spark)[0].limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).count() == 0


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_one_row_of_each_text_stays_across_partitions(spark, keep):
    dice = random.Random(6)
    rows = [(i, dice.choice(["hot", "hot", "hot", None, "", "x", f"t{i % 50}"]), "part", "row") for i in range(900)]
    docs = spark.createDataFrame(rows + rows[:20], "doc_id long, text string, part string, row string").repartition(5)
    best = min if keep == "smallest" else max
    expected = {t: best(i for i, x, *_ in rows if (x or "") == t) for t in {r[1] or "" for r in rows}}
    found = exact_dedup.drop_exact_duplicates(docs, keep).select(F.coalesce("text", F.lit("")), "doc_id", "part").collect()
    assert len(found) == len(expected) and {r[0]: r[1] for r in found} == expected
