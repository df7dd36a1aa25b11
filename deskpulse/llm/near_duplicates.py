"""Join of all documents whose sets of word n-grams have a Jaccard similarity of at least a threshold.

1. Documents with the same set are one text from here on, however many there are.
2. Texts that agree in all MinHash values of a band share a bucket.  Chains of
   shared buckets form neighbourhoods, and every candidate pair lies in one.
3. A neighbourhood is compared in tiles of two blocks of texts.  MinHash values
   are compared a few at a time: with m of n equal and any similarity equally
   likely at first, the chance that the similarity reaches the threshold is a
   binomial tail, and pairs for which it falls below a tolerance are dropped.
   The rest is verified on the whole sets.
4. A tile returns one row for each text, with its number of links and the
   smallest text it is tied to, so no list of pairs is ever made.

The work of step 3 grows with the square of the number of different texts in a
neighbourhood, as each link is counted; copies add nothing to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from deskpulse.llm.components import connected_components
from deskpulse.session import run_dir

BLOCK = 256


@dataclass(frozen=True)
class SimilarityRules:
    """``bands`` of ``rows`` MinHash values each find candidates: with the
    defaults a pair at the threshold is missed once in 14,000."""

    ngram: int = 5
    threshold: float = 0.8
    bands: int = 24
    rows: int = 5
    step: int = 8
    tolerance: float = 1e-6

    def least_equal(self) -> dict[int, int]:
        """For each number of compared values, how many must be equal to go on."""
        out, t = {}, self.threshold
        for n in range(self.step, self.bands * self.rows + 1, self.step):
            tail, m = 0.0, -1
            while tail < self.tolerance:
                m += 1
                tail += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
            out[n] = m
        return out


def word_ngrams(text: str, n: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of n words; a shorter text is one run, one without words has none."""
    words = text.encode().split()
    if not words:
        return np.zeros(0, np.uint64)
    n = min(n, len(words))
    values = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    rolled = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        rolled = (rolled ^ rolled >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) + values[k : k + len(rolled)]
    return np.unique(rolled)


def minhash(grams: np.ndarray, n: int) -> np.ndarray:
    """The smallest value of the set under each of n hash functions."""
    dice = np.random.default_rng(20)
    factors = dice.integers(1, 1 << 63, n, np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = dice.integers(0, 1 << 63, n, np.uint64)
    smallest = np.full(n, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(grams), 512):
        hashed = (grams[i : i + 512, None] * factors + shifts) >> np.uint64(32)
        np.minimum(smallest, hashed.min(axis=0).astype(np.uint32), out=smallest)
    return smallest


def tile_links(grams: list[np.ndarray], signatures: np.ndarray, side: np.ndarray, rules: SimilarityRules) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) of similar texts in one tile; with two sides, only pairs across them."""
    i, j = np.triu_indices(len(grams), 1)
    if side.any() and not side.all():
        i, j = (x[side[i] != side[j]] for x in (i, j))
    equal = np.zeros(len(i), np.int16)
    for n, least in rules.least_equal().items():
        part = signatures[:, n - rules.step : n]
        equal += (part[i] == part[j]).sum(axis=1, dtype=np.int16)
        going = equal >= least
        i, j, equal = i[going], j[going], equal[going]
    if not len(i):
        return i, j
    # Shared n-grams of all remaining texts at once, as products of 0/1 matrices.
    rest = np.unique(np.concatenate([i, j]))
    row = np.repeat(np.arange(len(rest)), [len(grams[k]) for k in rest])
    _, column, times = np.unique(np.concatenate([grams[k] for k in rest]), return_inverse=True, return_counts=True)
    several = times > 1
    place = np.cumsum(several) - 1
    row, column = row[several[column]], place[column[several[column]]]
    shared = np.zeros((len(rest), len(rest)), np.float32)
    by_column = np.argsort(column, kind="stable")
    row, column = row[by_column], column[by_column]
    width = 4096
    for start in range(0, int(several.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        has = np.zeros((len(rest), width), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        shared += has @ has.T
    both = shared[np.searchsorted(rest, i), np.searchsorted(rest, j)]
    sizes = np.array([len(g) for g in grams])
    similar = both >= rules.threshold * (sizes[i] + sizes[j] - both) - 1e-3
    return i[similar], j[similar]


def _smallest_tied(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For n nodes and links i < j, the smallest node that each is tied to."""
    tied = np.arange(n)
    while True:
        before = tied.copy()
        np.minimum.at(tied, j, tied[i])
        np.minimum.at(tied, i, tied[j])
        tied = tied[tied]
        if (tied == before).all():
            return tied


def near_duplicates(docs: DataFrame, rules: SimilarityRules = SimilarityRules()) -> DataFrame:
    """One row per document: ``doc_id, class_id, n_links, n_copies``.

    ``class_id`` is the smallest doc_id of all documents tied by chains of
    similar pairs; ``n_links`` counts the other texts that are similar to this
    one, and ``n_copies`` the documents with exactly its set of n-grams.  A
    text without words (null, empty) is similar to none and is its own class.
    Words are runs of characters other than ASCII white space.  Rows that
    repeat a doc_id are compared like any others; a null doc_id is smaller
    than all others.
    """
    spark, n_values = docs.sparkSession, rules.bands * rules.rows

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [word_ngrams(t or "", rules.ngram) for t in batch.column("text").to_pylist()]
            keys = [xxh3_128_digest(g.tobytes()) if len(g) else None for g in sets]
            values = [minhash(g, n_values).tobytes() if len(g) else None for g in sets]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(keys, pa.binary()), pa.array(values, pa.binary())], ["doc_id", "text_key", "minhash"])

    lowest = F.lit(-(2**63))
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), lowest).alias("doc_id"), "text")
    folder = run_dir(spark, "sketches")
    keyed.mapInArrow(sketch, "doc_id long, text_key binary, minhash binary").write.parquet(folder)
    sketches = spark.read.parquet(folder)
    copies = sketches.where("text_key is not null").groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies"), F.first("minhash").alias("minhash"))
    folder = run_dir(spark, "texts")
    copies.write.parquet(folder)
    texts = spark.read.parquet(folder)

    width = 4 * rules.rows
    bands = F.array(*(F.xxhash64(F.lit(b), F.substring("minhash", 1 + width * b, width)) for b in range(rules.bands)))
    banded = texts.select("text_key", F.explode(bands).alias("band"))
    buckets = banded.groupBy("band").agg(F.min("text_key").alias("a"), F.count("*").alias("n")).where("n > 1").select("band", "a")
    near = connected_components(banded.join(buckets, "band").select("a", F.col("text_key").alias("b")))
    shared = run_dir(spark, "neighbourhoods")
    near.write.parquet(shared)
    near = spark.read.parquet(shared)

    # Blocks of a neighbourhood: each text meets every block once.
    sizes = near.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = near.join(sizes, "component").join(texts, F.col("node") == F.col("text_key"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    members = placed.select("component", "node", "first_id", "minhash", "blocks", block.alias("block"))
    found = keyed.join(members, F.col("doc_id") == F.col("first_id"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    tiles = found.select("component", "node", "minhash", "text", "block", other).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), (F.col("block") > F.col("other")).alias("side"), "node", "minhash", "text"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(tile: list[tuple]) -> pa.RecordBatch:
            tile = sorted({t[1]: t for t in tile}.values(), key=lambda t: t[1])
            nodes = [t[1] for t in tile]
            i, j = tile_links([t[3] for t in tile], np.array([t[2] for t in tile]), np.array([t[0] for t in tile]), rules)
            counts = np.bincount(np.concatenate([i, j]), minlength=len(tile))
            tied = _smallest_tied(len(tile), i, j)
            return pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array([nodes[k] for k in tied], pa.binary()), pa.array(counts)], ["node", "tied", "n_links"])

        now, tile = None, []
        for batch in batches:
            for component, low, high, side, node, values, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (component, low, high) != now:
                    if len(tile) > 1:
                        yield links(tile)
                    now, tile = (component, low, high), []
                grams = word_ngrams(text or "", rules.ngram)
                # Another row may share the doc_id with another text.
                if xxh3_128_digest(grams.tobytes()) == node:
                    tile.append((side, node, np.frombuffer(values, np.uint32), grams))
        if len(tile) > 1:
            yield links(tile)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = ["component", "low", "high"]
    compared = tiles.repartition(parts, *key).sortWithinPartitions(*key).mapInArrow(compare, "node binary, tied binary, n_links long").checkpoint()
    classes = connected_components(compared.select(F.col("tied").alias("a"), F.col("node").alias("b")))
    counted = compared.groupBy("node").agg(F.sum("n_links").alias("n_links")).where("n_links > 0")
    tied = counted.join(classes, "node").join(texts.select(F.col("text_key").alias("node"), "first_id"), "node")
    smallest = tied.groupBy("component").agg(F.min("first_id").alias("class_id"))
    of_text = tied.join(smallest, "component").select(F.col("node").alias("text_key"), "class_id", "n_links")
    known = texts.select("text_key", "first_id", "n_copies").join(of_text, "text_key", "left")
    joined = sketches.select("doc_id", "text_key").join(known, "text_key", "left")
    real = lambda c: F.when(c != lowest, c)
    return joined.select(
        real(F.col("doc_id")).alias("doc_id"),
        real(F.coalesce("class_id", "first_id", "doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
    )


def drop_near_duplicates(docs: DataFrame, rules: SimilarityRules = SimilarityRules()) -> DataFrame:
    """The document with the smallest doc_id of each class, with all columns.

    Rows that share a doc_id stay or go together.
    """
    found = near_duplicates(docs, rules).where(F.col("doc_id").eqNullSafe(F.col("class_id")))
    stays = found.select(F.col("doc_id").alias("_stays"))
    return docs.join(stays, F.col("doc_id").eqNullSafe(F.col("_stays")), "left_semi")
