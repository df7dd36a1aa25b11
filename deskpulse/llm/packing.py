"""Packing of documents into training sequences of a fixed length.

Only the number of pieces of each length matters, so the problem is a
cutting-stock one over a histogram with one bar for each length.  A linear
program over configurations (sets of lengths that fit a sequence) is solved by
multiplicative weights: lengths that are covered too little gain weight, and a
knapsack dynamic program finds the configuration of the largest weight.  The
solution is rounded down, and what it leaves is packed largest first, each gap
by the longest piece that fits.  The driver holds a plan whose size depends on
the length of a sequence, not on the number of documents.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.tokenizer import fast_encoder, read_vocabulary
from deskpulse.session import run_dir

SEQUENCE = 2048
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _best_configuration(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> Counter:
    """Lengths (with repetition) of the largest total price that fit the capacity."""
    best, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes[0]), capacity + 1):
        n = np.searchsorted(sizes, room, side="right")
        values = best[room - sizes[:n]] + prices[:n]
        top = int(values.argmax())
        best[room], taken[room] = values[top], top
    found, room = Counter(), capacity
    while taken[room] >= 0:
        found[int(taken[room])] += 1
        room -= int(sizes[taken[room]])
    return found


def fractional_configurations(sizes: np.ndarray, counts: np.ndarray, capacity: int, rounds: int, rate: float = 0.5) -> dict[tuple, float]:
    """Approximate solution of the configuration program: how often to use each configuration."""
    weights, covered = np.log(sizes * counts.astype(float)), np.zeros(len(sizes))
    use: dict[tuple, float] = {}
    for _ in range(rounds):
        prices = np.exp(weights - weights.max()) / counts
        found = _best_configuration(sizes, prices / prices.max(), capacity)
        which, times = np.array(list(found)), np.array(list(found.values()))
        step = float((counts[which] / times).min())
        use[key] = use.get(key := tuple(sorted(found.items())), 0.0) + step
        share = step * times / counts[which]
        covered[which] += share
        weights[which] -= rate * share
    scale = max(float(np.average(covered, weights=sizes * counts)), 1e-9)
    return {k: v / scale for k, v in use.items()}


@dataclass(frozen=True)
class PackingPlan:
    """Where the pieces of each length go, by their rank among equals.

    Row i holds for the ranks of ``length[i]`` from ``rank[i]`` on: the first
    sequence, how many of them a sequence takes, and the place of the first.
    """

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    each: np.ndarray
    offset: np.ndarray
    n_sequences: int

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces given by length and rank."""
        i = np.searchsorted((self.length << 44) + self.rank, (length << 44) + rank, side="right") - 1
        past = rank - self.rank[i]
        return self.sequence[i] + past // self.each[i], self.offset[i] + past % self.each[i] * length


def plan_packing(histogram: dict[int, int], capacity: int = SEQUENCE, rounds: int = 300) -> PackingPlan:
    """Plan for all pieces of a histogram {length: pieces}, lengths from 1 to the capacity."""
    rows, ranks, n_sequences = [], Counter(), 0
    left = {s: int(n) for s, n in histogram.items() if n and s}

    def use(configuration: dict[int, int], times: int) -> None:
        nonlocal n_sequences
        offset = 0
        for size, each in configuration.items():
            rows.append((size, ranks[size], n_sequences, each, offset))
            ranks[size] += each * times
            left[size] -= each * times
            offset += size * each
        n_sequences += times

    if left.get(capacity):
        use({capacity: 1}, left[capacity])
    sizes = np.array(sorted(s for s, n in left.items() if n), np.int64)
    if len(sizes):
        solution = fractional_configurations(sizes, np.array([left[s] for s in sizes.tolist()]), capacity, rounds)
        for configuration, amount in sorted(solution.items(), key=lambda x: (-x[1], x[0])):
            chosen = {int(sizes[i]): n for i, n in configuration}
            times = min(int(amount), *(left[s] // n for s, n in chosen.items()))
            if times and sum(s * n for s, n in chosen.items()) == capacity:
                use(chosen, times)
    open_sizes = [s for s in sorted(left) if left[s]]
    while open_sizes:
        chosen, room = Counter(), capacity
        i = len(open_sizes) - 1
        while i >= 0:
            size = open_sizes[i]
            fit = min(room // size, left[size])
            if fit:
                chosen[size] = fit
                room -= fit * size
            i = min(i - 1, int(np.searchsorted(open_sizes, room, side="right")) - 1)
        use(chosen, min(left[s] // n for s, n in chosen.items()))
        open_sizes = [s for s in open_sizes if left[s]]
    columns = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    return PackingPlan(*columns, n_sequences)


def token_pieces(docs: DataFrame, capacity: int = SEQUENCE, vocabulary: str | None = None, end_id: int = 0) -> DataFrame:
    """Pieces of at most ``capacity`` ids: ``doc_id, piece, start, length, ids_crc32``.

    Every whole text (null: empty) is encoded and closed with ``end_id``.
    Longer documents are cut so that only their first piece is short.  The
    checksum is that of the piece's ids as little-endian 32-bit integers.
    """
    spec, end = read_vocabulary(vocabulary), int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = fast_encoder(spec)
        for batch in batches:
            rows = []
            for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = encoder.encode(text or "") + end
                n = len(ids) // 4
                starts = [0, *range(n % capacity or capacity, n, capacity), n]
                rows += [(key, i, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(starts, starts[1:], strict=False))]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def pack(pieces: DataFrame, capacity: int = SEQUENCE, rounds: int = 300) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; sequences have no gaps.

    Reads ``length`` and, to number pieces of equal length, ``doc_id`` and
    ``piece``.  Pieces are ranked in many small groups, so a length that most
    pieces share is no hot key.  A null or zero length belongs to no sequence
    and is an error.
    """
    spark = pieces.sparkSession
    scratch = run_dir(spark, "pieces")
    pieces.write.parquet(scratch)
    stored = spark.read.parquet(scratch)
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = stored.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    counted = dealt.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    histogram = {r["length"]: r["n"] for r in stored.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if any(s is None or not 0 < s <= capacity for s in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    plan = plan_packing(histogram, capacity, rounds)
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    bases = counted.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        found = plan.place(length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(x) for x in found], ["sequence_id", "offset"])

    ranked = dealt.withColumn("_rank", F.row_number().over(within)).join(bases, ["length", "_group"])
    placed = ranked.withColumn("_place", place(F.col("length"), F.col("_rank") + F.col("_base") - 1))
    return placed.select(*stored.columns, "_place.sequence_id", "_place.offset")
