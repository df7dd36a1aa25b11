"""Toxic spans, quality scores and url verdicts: held-out accuracy, brute force and odd rows."""

from __future__ import annotations

import itertools
import os
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from deskpulse.llm import quality_model, queries, toxicity, url_filter


def held_out_rows(spark, root, found, label):
    labels = spark.read.parquet(os.path.join(root, "labels.parquet")).select("doc_id", label)
    return found.where("held_out").join(labels, "doc_id").collect()


def test_quality_of_held_out_documents(spark, sf001):
    rows = held_out_rows(spark, sf001, queries.document_quality(spark, sf001), "quality")
    assert len(rows) > 50 and sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)


def test_toxicity_of_held_out_documents(spark, sf001):
    rows = held_out_rows(spark, sf001, queries.toxic_documents(spark, sf001), "toxic")
    assert len(rows) > 50 and sum(r.predicted == r.toxic for r in rows) >= 0.9 * len(rows)


def test_odd_texts_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None, "x"), (None, "", "x"), (1, "! " * 50_000, "x"), (2, "word", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, None, 1), (2, 1, None)], "doc_id long, toxic int, quality int")
    model = toxicity.fit_toxicity(docs, labels)
    assert model is None
    assert [tuple(r.t) for r in docs.select(toxicity.toxicity(F.col("text"), model).alias("t")).collect()] == [(0.0, [])] * 4
    stats = docs.select("doc_id", quality_model.statistics(F.col("text")).alias("stats"))
    assert all(np.isfinite(r.stats).all() for r in stats.collect())
    nothing = quality_model.fit_quality_model(stats.join(labels.withColumnRenamed("quality", "label"), "doc_id"))
    assert nothing is None
    assert {r.s for r in stats.select(quality_model.quality_score(F.col("stats"), nothing).alias("s")).collect()} == {0.5}


def test_marginals_equal_the_sum_over_all_taggings():
    chain = toxicity.ToxicChain(("bad", "awful"), np.array([-1.0, 2.0, 3.0]), np.array([[0.5, -1.0], [0.2, 0.7]]))
    cues = np.array([0, 1, 0, 0, 2, 2, 0, 0, 0])
    total, toxic = 0.0, np.zeros(len(cues))
    for tags in itertools.product((0, 1), repeat=len(cues)):
        weight = np.exp(sum(chain.transition[a, b] + b * chain.emission[c] for a, b, c in zip((0, *tags), tags, cues)))
        total += weight
        toxic += weight * np.array(tags)
    places = np.flatnonzero(cues)
    assert np.allclose(chain.marginals(places, cues[places], len(cues)), (toxic / total)[places])


def test_words_that_clean_texts_use_too_are_toxic_only_together(spark):
    """Made-up words: 'vile' occurs once in a tenth of the clean texts and three times in each toxic one."""
    fill = " ".join(f"w{k}" for k in range(40))
    text = lambda i: f"{fill} vile {fill} vile vile" if i % 4 == 0 else f"{fill} vile {fill}" if i % 10 == 1 else f"{fill} {fill}"
    docs = spark.createDataFrame([(i, text(i)) for i in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scores = dict(docs.where("doc_id < 12").select("doc_id", toxicity.toxicity(F.col("text"), model)["score"]).collect())
    assert scores[0] > 0.8 and scores[1] < 0.3 and scores[2] == 0.0


def test_spans_point_at_the_toxic_words(spark):
    """Texts made up for the test; every second one holds the invented insult."""
    dice = random.Random(3)
    words = lambda n: [f"w{dice.randrange(4000)}" for _ in range(n)]
    texts = [" ".join([*words(20), *(["Grubnik"] if i % 2 else []), *words(20)]) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    rows = docs.where("doc_id >= 200").select("doc_id", "text", toxicity.toxicity(F.col("text"), toxicity.fit_toxicity(docs, labels)).alias("t")).collect()
    for r in rows:
        assert (r.t.score > 0.5) == bool(r.doc_id % 2)
        assert [r.text[s.start : s.stop] for s in r.t.spans] == ["Grubnik"] * (r.doc_id % 2)


def test_rare_insults_are_found(spark):
    """Made-up texts: an invented insult in 12 of 1,000 toxic ones, which no other marks, and copies of a text with the common one."""
    dice = random.Random(5)
    words = lambda n: [f"w{dice.randrange(3000)}" for _ in range(n)]
    copied = " ".join([*(f"copied{k}" for k in "abcdefgh"), "grubnik", *words(20)])
    insult = lambda i: "zarfling" if i < 12 else "grubnik"
    texts = [copied if 20 <= i < 35 else " ".join([*words(15), *([insult(i)] if i < 1000 else []), *words(15)]) for i in range(4000)]
    docs = spark.createDataFrame([*enumerate(texts), (5000, "a new zarfling here"), (5001, "copieda copiedb are words")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 1000)) for i in range(4000)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    rows = docs.where("doc_id >= 5000").select("doc_id", toxicity.toxicity(F.col("text"), model).alias("t")).collect()
    found = {r.doc_id: r.t for r in rows}
    assert found[5000].score > 0.5 and [(s.start, s.stop) for s in found[5000].spans] == [(6, 14)]
    assert found[5001].score == 0.0


def test_hosts_paths_and_longest_rules(spark):
    urls = {
        "http://A.Example.ORG/es/1?q=/x#y": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/10": ("example.org", "/en/10", "example.org/en/1", "block"),
        "https://example.org/en/20": ("example.org", "/en/20", "org/", "allow"),
        "x://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.com/de/x": ("a.com", "/de/x", "com/de/", "block"),
        "http://a.com?x=http://b.org/": ("a.com", "", None, "allow"),
        "http://b.org": ("b.org", "", None, "allow"),
        "": ("", "", None, "allow"),
        "no scheme/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, shape string")
    rows = url_filter.judge_urls(pages, queries.URL_RULES).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == dict(enumerate(urls.values()))
    assert url_filter.judge_urls(pages.limit(0), queries.URL_RULES).count() == 0


def test_templates_are_rejected_by_purity(spark):
    """Ids become wildcards, names that all differ too; a mostly blocked branch takes its unlabelled pages along."""
    shape = lambda *s: list(s)
    rows = [("h", shape("ads", f"n{chr(97 + i % 26)}{chr(97 + i // 26)}"), True if i < 80 else None) for i in range(100)]
    rows += [("h", shape("news", "*"), False)] * 300 + [("h", shape("news", "*"), None), ("new", shape("ads", "*"), None), ("h", [], None)]
    found = url_filter.template_verdicts(spark.createDataFrame(rows, "host string, shape array<string>, blocked boolean"))
    seen = {(r.host, r.template): r.rejected for r in found.collect()}
    assert seen == {("h", "/ads/*"): True, ("h", "/news/*"): False, ("new", "/ads/*"): False, ("h", "/"): False}


def test_similar_siblings_are_judged_together(spark):
    """Fifteen branches with three blocked pages each are one branch of 45, beside as many allowed ones."""
    rows = [("h", [f"ad{chr(97 + i)}"], True) for i in range(15) for _ in range(3)]
    rows += [("h", [f"news{chr(97 + i)}"], False) for i in range(15) for _ in range(3)]
    rows += [("even", [f"x{chr(97 + i)}"], i % 2 == 0) for i in range(18)]
    rules = url_filter.TemplateRules(variable_least=100)
    found = url_filter.template_verdicts(spark.createDataFrame(rows, "host string, shape array<string>, blocked boolean"), rules).collect()
    assert {r.template for r in found if r.rejected} == {f"/ad{chr(97 + i)}" for i in range(15)}
    assert len({r.purity for r in found if r.host == "even"}) == 1


def plain_purity(templates, rules):
    """Purity of each (host, segments) with its (labelled, blocked) pages, worked out node by node."""
    whole = sum(b for _, b in templates.values()) / max(1, sum(n for n, _ in templates.values()))
    nodes = defaultdict(lambda: [0, 0])
    for (host, path), (n, b) in templates.items():
        for k in range(len(path) + 1):
            nodes[host, path[:k]][0] += n
            nodes[host, path[:k]][1] += b

    def evidence(host, path):
        """Counts that correct the share from above: of the merged branch, and the node's own if it differs."""
        n, b = nodes[host, path]
        family = [v for (h, p), v in nodes.items() if h == host and len(p) == len(path) and p[:-1] == path[:-1]]
        known = [v for v in family if v[0]]
        if not known:
            return []
        common = sum(v[1] for v in known) / sum(v[0] for v in known)
        spread = sum(v[1] ** 2 / v[0] for v in known) - sum(v[1] for v in known) * common
        if spread / max(common * (1 - common), 1e-9) > len(known) - 1 + rules.alike * (2 * (len(known) - 1)) ** 0.5:
            if not n:
                return []
            known = [v for v in known if (v[1] / v[0] > common) == (b / n > common)]
        pooled = [sum(v[0] for v in known), sum(v[1] for v in known)]
        share = pooled[1] / pooled[0]
        differs = n and abs(b / n - share) > rules.alike * (max(share * (1 - share), 1e-9) / n) ** 0.5
        return [pooled, [n, b]] if differs else [pooled]

    out = {}
    for host, path in templates:
        p = whole
        for k in range(len(path) + 1):
            for n, b in evidence(host, path[:k]):
                p = (b + rules.prior_weight * p) / (n + rules.prior_weight)
        out[host, path] = p
    return out


def test_purity_equals_the_plain_tree(spark):
    dice, rules = random.Random(8), url_filter.TemplateRules()
    templates = {}
    for _ in range(300):
        path = tuple(dice.choices("abcdef", k=dice.randint(0, 3)))
        n = dice.choice([0, 1, 3, 20])
        templates[dice.choice("xyz"), path] = (n, sum(dice.random() < (0.9 if path[:1] in (("a",), ("b",)) else 0.2) for _ in range(n)))
    rows = [(h, list(p), n, b) for (h, p), (n, b) in templates.items()]
    found = url_filter.branch_purity(spark.createDataFrame(rows, "host string, segments array<string>, labelled long, blocked long"), rules).collect()
    expected = plain_purity(templates, rules)
    assert len(found) == len(expected)
    for r in found:
        assert abs(r.purity - expected[r.host, tuple(r.segments)]) < 1e-9
