"""Exact deduplication by sorting texts.

Sampled splitters range-partition the rows by the first characters and a hash
of the text and by the id, each partition is sorted with Spark's external sort,
and one pass compares every text with its neighbour.  Splitters stay short
however long the texts are.  As the id is part of the sort key, a text that fills a third of
the table spreads over many partitions; what a run of equal texts has on both
sides of a border is joined from one or two summary rows per partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.session import shared_dir

MARKS = "id long, text_sha256 string, part int, local_id long, local_size long, edge boolean"


def _mark_runs(batches: Iterator[pa.RecordBatch], largest: bool) -> Iterator[pa.RecordBatch]:
    """For each row of one sorted partition: the hash of its text, and the id
    to keep and size of its run.  ``edge`` marks the first and the last run,
    which may go on in a neighbouring partition.

    Memory holds one batch of texts and the ids of one run.
    """
    part = TaskContext.get().partitionId()
    text, ids, first = None, [], True

    def run(edge: bool) -> pa.RecordBatch:
        flat = pa.concat_arrays(ids)
        keep = (pc.max if largest else pc.min)(flat).as_py()
        n, sha = len(flat), hashlib.sha256(text.as_py().encode()).hexdigest()
        values = [sha, part, keep, n, edge]
        kinds = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.bool_()]
        return pa.RecordBatch.from_arrays(
            [flat, *(pa.repeat(pa.scalar(v, k), n) for v, k in zip(values, kinds, strict=True))],
            ["id", "text_sha256", "part", "local_id", "local_size", "edge"],
        )

    done: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        texts, keys = batch.column("text"), batch.column("id")
        changes = pc.not_equal(texts.slice(1), texts.slice(0, len(texts) - 1))
        cuts = [0, *(i + 1 for i in pc.indices_nonzero(changes).to_pylist()), len(texts)]
        for start, stop in zip(cuts, cuts[1:], strict=False):
            if text is None or texts[start] != text:
                if text is not None:
                    done.append(run(first))
                    first = False
                text, ids = texts[start], []
            ids.append(keys.slice(start, stop - start))
        if done:
            yield from pa.Table.from_batches(done).combine_chunks().to_batches()
            done = []
    if text is not None:
        yield run(True)


def exact_duplicates(docs: DataFrame, normalised: Column | None = None, keep: str = "smallest") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``normalised`` is the text to compare (the ``text`` column as it is by
    default); null counts as the empty text.  Of equal texts the row with the
    ``smallest`` or ``largest`` doc_id stays.  Where rows repeat a doc_id with
    the same text, each of them is ``kept`` if that id stays; a null doc_id
    comes first in order and never stays beside another.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep is smallest or largest, not {keep!r}")
    text = F.coalesce(F.col("text") if normalised is None else normalised, F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), text.alias("text"))
    shared_dir(docs.sparkSession)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.substring("text", 1, 12), F.xxhash64("text")]
    ordered = rows.repartitionByRange(parts, *order, "id").sortWithinPartitions(*order, "text", "id").select("id", "text")
    marks = ordered.mapInArrow(lambda batches: _mark_runs(batches, keep == "largest"), MARKS).checkpoint()

    best = F.max if keep == "largest" else F.min
    runs = marks.where("edge").select("text_sha256", "part", "local_id", "local_size").distinct()
    edges = runs.groupBy(F.col("text_sha256").alias("edge_sha")).agg(
        best("local_id").alias("edge_id"), F.sum("local_size").alias("edge_size")
    )
    # At most two rows for each partition, whatever the number of documents.
    joined = marks.join(F.broadcast(edges), marks.edge & (marks.text_sha256 == edges.edge_sha), "left")
    keep_id = F.when(F.col("edge"), F.col("edge_id")).otherwise(F.col("local_id"))
    return joined.select(
        F.col("id").alias("doc_id"),
        keep_id.alias("keep_id"),
        F.coalesce("edge_size", "local_size").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row of each different ``text``, with all columns: that of the ``smallest`` or ``largest`` doc_id.

    Null counts as the empty text, and a null doc_id never beats another.  Rows are sorted as for
    ``exact_duplicates`` and the first of each run stays; where a run began in
    an earlier partition, the first row of this one goes too.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep is smallest or largest, not {keep!r}")
    text = F.coalesce(F.col("row.text"), F.lit(""))
    key = (F.col("row.doc_id") if keep == "smallest" else -F.col("row.doc_id")).asc_nulls_last()
    order = [F.substring(text, 1, 12), F.xxhash64(text)]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    ordered = rows.repartitionByRange(parts, *order, key).sortWithinPartitions(*order, text, key)

    def firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last = TaskContext.get().partitionId(), None
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = pc.fill_null(batch.column("row").field("text"), "")
            begins = pa.concat_arrays([pa.array([last is None or texts[0].as_py() != last]), pc.not_equal(texts.slice(1), texts.slice(0, len(texts) - 1))])
            n = len(texts)
            sha = [None] * n
            if last is None:
                sha[0] = hashlib.sha256(texts[0].as_py().encode()).hexdigest()
            last = texts[n - 1].as_py()
            out = pa.RecordBatch.from_arrays([batch.column("row"), pa.repeat(pa.scalar(part, pa.int32()), n), pa.array(sha, pa.string())], ["row", "part", "first_sha"])
            yield out.filter(begins)
        if last is not None:
            end = pa.RecordBatch.from_arrays([pa.nulls(1, batch.column("row").type), pa.array([part], pa.int32()), pa.array([hashlib.sha256(last.encode()).hexdigest()])], ["row", "part", "first_sha"])
            yield end

    found = ordered.mapInArrow(firsts, f"row {rows.schema['row'].dataType.simpleString()}, part int, first_sha string")
    # One row for the first and one for the last text of each partition.
    borders = found.where("first_sha is not null").groupBy(F.col("first_sha").alias("border")).agg(F.min("part").alias("from_part"))
    joined = found.where("row is not null").join(F.broadcast(borders), F.col("first_sha") == F.col("border"), "left")
    return joined.where("from_part is null or part = from_part").select("row.*")
