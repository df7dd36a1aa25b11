"""Token ids of a corpus in compact binary files.

Ids are written in a canonical Huffman code whose lengths come from the counts
over the whole corpus and are limited, so that one table lookup decodes an id.
A file holds whole documents in ascending order of doc_id.  Every document
begins at a byte, and a checkpoint notes the bit where each block of
``BLOCK`` ids begins: all blocks of a file are decoded side by side.

Layout of a file, numbers little-endian:

    8 bytes   ``IDFILE01``
    4 x u64   documents, blocks, bytes of code lengths, bytes of codes
    i64[]     doc_id of each document
    u64[]     ids of each document
    u64[]     first bit of each block
    bytes     code length of each id (zlib), then the codes, first bit highest
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.tokenizer import fast_encoder, read_vocabulary
from deskpulse.session import run_dir

MAGIC = b"IDFILE01"
BLOCK = 512
MAX_CODE_BITS = 20
FILE_BYTES = 16 << 20
#: Ids coded at once; a longer document is coded alone.
CODED_IDS = 1 << 20
MANIFEST = "path string, part int, file int, n_docs long, n_ids long"


def code_lengths(counts: np.ndarray, most: int = MAX_CODE_BITS) -> np.ndarray:
    """Huffman code lengths of at most ``most`` bits, by package-merge; 0 for ids that never occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << most:
        raise ValueError(f"{len(used)} ids need codes of more than {most} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.int64)
    level, is_leaf = leaves, [np.ones(len(leaves), bool)]
    for _ in range(most - 1):
        even = len(level) // 2 * 2
        merged = np.concatenate([leaves, level[:even].reshape(-1, 2).sum(axis=1)])
        by_weight = np.argsort(merged, kind="stable")
        level = merged[by_weight]
        is_leaf.append(by_weight < len(leaves))
    take = 2 * len(leaves) - 2
    for leaf in reversed(is_leaf):
        n = int(leaf[:take].sum())
        lengths[order[:n]] += 1
        take = 2 * (take - n)
    return lengths


@dataclass(frozen=True)
class CodeBook:
    """Canonical codes: shorter ones first, of equal length by id."""

    lengths: np.ndarray

    @property
    def codes(self) -> np.ndarray:
        used = np.flatnonzero(self.lengths)
        used = used[np.argsort(self.lengths[used], kind="stable")]
        bits = self.lengths[used].astype(np.int64)
        steps = np.int64(1) << (MAX_CODE_BITS - bits)
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[used] = (np.cumsum(steps) - steps) >> (MAX_CODE_BITS - bits)
        return codes

    def table(self) -> np.ndarray:
        """The id that each string of MAX_CODE_BITS bits begins with."""
        used = np.flatnonzero(self.lengths)
        used = used[np.argsort(self.lengths[used], kind="stable")]
        table = np.repeat(used, 1 << (MAX_CODE_BITS - self.lengths[used].astype(np.int64))).astype(np.int32)
        return np.pad(table, (0, (1 << MAX_CODE_BITS) - len(table)))

    def encode(self, ids: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Codes of several documents; ``starts`` has each one's first place in ``ids`` and the end.

        Returns the bytes, each document's first byte and the end, and the bit where each id begins.
        """
        bits = self.lengths[ids].astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(bits)])
        at_byte = np.concatenate([[0], np.cumsum((ends[starts[1:]] - ends[starts[:-1]] + 7) // 8)])
        at = ends[:-1] + np.repeat(at_byte[:-1] * 8 - ends[starts[:-1]], np.diff(starts))
        words = np.zeros(at_byte[-1] // 4 + 2, np.uint32)
        if len(ids):
            placed = codes[ids] << (64 - bits - (at & 31)).astype(np.uint64)
            word = at >> 5
            first = np.flatnonzero(np.diff(word, prepend=-1))
            words[word[first]] = np.add.reduceat(placed >> np.uint64(32), first)
            words[word[first] + 1] |= np.add.reduceat(placed & np.uint64(0xFFFFFFFF), first).astype(np.uint32)
        return words.astype(">u4").view(np.uint8), at_byte, at


def decode_blocks(data: bytes, first_bits: np.ndarray, sizes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Ids of all blocks, one after the other; each step decodes one id of every block."""
    table = CodeBook(lengths).table()
    padded = data + bytes(8)
    windows = np.ndarray((len(padded) - 3,), ">u4", padded, strides=(1,))
    order = np.argsort(-sizes, kind="stable")
    at, to = first_bits[order].astype(np.int64), (np.cumsum(sizes) - sizes)[order]
    ids = np.empty(int(sizes.sum()), np.int32)
    running = np.searchsorted(-sizes[order], -np.arange(int(sizes.max(initial=0))), side="left")
    for step, n in enumerate(running):
        p = at[:n]
        found = table[(windows[p >> 3].astype(np.uint32) << (p & 7).astype(np.uint32)) >> np.uint32(32 - MAX_CODE_BITS)]
        ids[to[:n] + step] = found
        at[:n] += lengths[found]
    return ids


def _file(docs: list[tuple], lengths: np.ndarray) -> bytes:
    """One file from rows (doc_id, ids, codes, block bits)."""
    sizes = np.array([len(d[2]) for d in docs], np.int64)
    base = (np.cumsum(sizes) - sizes) * 8
    blocks = [np.frombuffer(d[3], "<u8") + b for d, b in zip(docs, base, strict=True)]
    first_bits, packed = np.concatenate(blocks).astype("<u8"), zlib.compress(lengths.tobytes())
    head = np.array([len(docs), len(first_bits), len(packed), sizes.sum()], "<u8")
    keys, counts = np.array([d[0] for d in docs], "<i8"), np.array([d[1] for d in docs], "<u8")
    return b"".join([MAGIC, *(x.tobytes() for x in (head, keys, counts, first_bits)), packed, *(d[2] for d in docs)])


def parse_file(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """doc_ids, ids of each document, and all their ids, for one run of a file's documents after the other."""
    if data[:8] != MAGIC:
        raise ValueError("not a token id file")
    n_docs, n_blocks, n_lengths, _ = np.frombuffer(data, "<u8", 4, 8).astype(int)
    keys = np.frombuffer(data, "<i8", n_docs, 40)
    counts = np.frombuffer(data, "<u8", n_docs, 40 + 8 * n_docs).astype(np.int64)
    first_bits = np.frombuffer(data, "<u8", n_blocks, 40 + 16 * n_docs)
    at = 40 + 16 * n_docs + 8 * n_blocks
    lengths = np.frombuffer(zlib.decompress(data[at : at + n_lengths]), np.uint8)
    codes = data[at + n_lengths :]
    blocks = np.concatenate([[0], np.cumsum(-(-counts // BLOCK))])
    sizes = np.full(n_blocks, BLOCK, np.int64)
    sizes[blocks[1:][counts > 0] - 1] = (counts[counts > 0] - 1) % BLOCK + 1
    runs = np.flatnonzero(np.diff(np.cumsum(counts) // CODED_IDS, prepend=-1, append=-1))
    for a, b in zip(runs, runs[1:], strict=False):
        own = slice(blocks[a], blocks[b])
        yield keys[a:b], counts[a:b], decode_blocks(codes, first_bits[own], sizes[own], lengths)


def write_token_files(docs: DataFrame, folder: str, vocabulary: str | None = None, end_id: int | None = 0) -> DataFrame:
    """Encode every whole ``text`` and write all ids to files under ``folder``.

    Returns the list of files: ``path, part, file, n_docs, n_ids, start``, with
    ``start`` the number of ids in all files before it.  A null text counts as
    empty; ``end_id`` (if not None) follows each document.  A null doc_id is
    written as the lowest one.  Rows that repeat a doc_id are all written, in
    any order.  Files of failed or repeated tasks are not in the list.
    """
    spark, spec = docs.sparkSession, read_vocabulary(vocabulary)
    end = b"" if end_id is None else int(end_id).to_bytes(4, "little")

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = fast_encoder(spec)
        for batch in batches:
            packed = [encoder.encode(t or "") + end for t in batch.column("text").to_pylist()]
            # Ids below 65,536 take two bytes here.
            ids = [a.astype("<u2").tobytes() if (a := np.frombuffer(p, "<u4")).max(initial=0) < 1 << 16 else p for p in packed]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(p) // 4 for p in packed]), pa.array(ids, pa.binary())], ["doc_id", "n", "ids"])

    def unpack(n: int, ids: bytes) -> np.ndarray:
        return np.frombuffer(ids, "<u2" if len(ids) == 2 * n else "<u4")

    scratch = run_dir(spark, "token-ids")
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"), "text")
    keyed.mapInArrow(tokenise, "doc_id long, n long, ids binary").write.option("compression", "zstd").parquet(scratch)
    tokens = spark.read.parquet(scratch)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fast_encoder.cache_clear()  # all texts are encoded, and the stages from here on need its memory
        total = np.zeros(0, np.int64)
        for batch in batches:
            for n, ids in zip(batch.column("n").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                seen = np.bincount(unpack(n, ids), minlength=len(total))
                seen[: len(total)] += total
                total = seen
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counted = tokens.select("n", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, np.int64)
    counts[counted["id"].to_numpy(int)] = counted["n"].to_numpy(int)
    book = CodeBook(code_lengths(counts))

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = np.array(sorted(set(tokens.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts))), float)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = book.codes
        for whole in batches:
            group = np.cumsum(whole.column("n").to_numpy()) // CODED_IDS
            cuts_at = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), whole.num_rows]
            for batch in (whole.slice(a, b - a) for a, b in zip(cuts_at, cuts_at[1:], strict=False)):
                keys, ns = batch.column("doc_id"), batch.column("n").to_numpy()
                starts = np.concatenate([[0], np.cumsum(ns)])
                ids = np.concatenate([np.zeros(0, "<u2"), *(unpack(n, i) for n, i in zip(ns, batch.column("ids").to_pylist(), strict=True))])
                data, at_byte, at = book.encode(ids, starts, codes)
                coded = [data[a:b].tobytes() for a, b in zip(at_byte, at_byte[1:], strict=False)]
                blocks = [(at[a:b:BLOCK] - byte * 8).astype("<u8").tobytes() for a, b, byte in zip(starts, starts[1:], at_byte, strict=False)]
                part = np.searchsorted(cuts, keys.to_numpy().astype(float), side="right").astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(part), keys, batch.column("n"), pa.array(coded, pa.binary()), pa.array(blocks, pa.binary())], ["part", "doc_id", "n", "codes", "blocks"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, size, made = TaskContext.get().partitionId(), [], 0, []
        fs, path = pafs.FileSystem.from_uri(folder)
        fs.create_dir(path, recursive=True)

        def close() -> None:
            name = f"ids-{part:05d}-{len(made):04d}-{uuid.uuid4().hex[:8]}.bin"
            with fs.open_output_stream(f"{path}/{name}") as out:
                out.write(_file(held, book.lengths))
            made.append((f"{folder}/{name}", part, len(made), len(held), sum(d[1] for d in held)))

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "n", "codes", "blocks")), strict=True):
                held.append(row)
                size += len(row[2]) + len(row[3]) + 16
                if size >= FILE_BYTES:
                    close()
                    held, size = [], 0
        if held:
            close()
        kinds = [pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array([m[k] for m in made], kind) for k, kind in enumerate(kinds)], ["path", "part", "file", "n_docs", "n_ids"])

    coded = tokens.mapInArrow(compress, "part int, doc_id long, n long, codes binary, blocks binary")
    sorted_docs = coded.repartitionById(len(cuts) + 1, F.col("part")).sortWithinPartitions("doc_id")
    files = sorted_docs.mapInArrow(write, MANIFEST).toPandas().sort_values(["part", "file"])
    files["start"] = files["n_ids"].cumsum() - files["n_ids"]
    schema = f"{MANIFEST}, start long"
    return spark.createDataFrame(list(files.itertuples(index=False, name=None)), schema)


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents of the listed files: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before one.  One task reads one
    file at a time.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                fs, place = pafs.FileSystem.from_uri(path)
                with fs.open_input_file(place) as source:
                    data = source.read()
                for keys, counts, ids in parse_file(data):
                    offsets = np.concatenate([[0], np.cumsum(counts)])
                    lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(start + offsets[:-1]), pa.array(counts), lists], ["doc_id", "start", "n_tokens", "ids"])
                    start += int(offsets[-1])

    n = max(1, files.count())
    return files.select("path", "start").repartition(n, "path").mapInArrow(read, "doc_id long, start long, n_tokens long, ids array<int>")
