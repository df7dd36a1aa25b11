"""Merkle manifest of a data set: one root hash for all rows, and for each row the proof that it belongs to it.

Rows are hashed where they lie, and only the hashes are sorted and placed.  The
leaves of a group then lie in blocks of ``fanout ** levels``, and each block
hashes its own subtree.  From there on blocks work as in a butterfly exchange.
In round r, ``fanout`` blocks whose numbers differ in digit r only swap the roots of
the subtrees that they have so far, and each of them hashes the common parent.
After the last round every block holds the root and all siblings on its way
there, so nothing has to be passed down again.

The groups' own roots are the leaves of one more tree, made in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.session import run_dir

STEPS = "array<struct<before:string,after:string>>"


def leaf_hash(*values: Column) -> Column:
    """Hash of a row's values: each is ``-`` if null, else its size in bytes, a colon and its text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the siblings of its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _climb(nodes: list[str], rounds: int | None, fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The node above ``nodes`` after so many rounds (None: until one is left),
    and for each round the siblings before and after every node."""
    steps: list[list[tuple[str, str]]] = []
    while len(nodes) > 1 if rounds is None else len(steps) < rounds:
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        steps.append([("".join(run[:k]), "".join(run[k + 1 :])) for run in runs for k in range(len(run))])
        nodes = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
    return nodes[0], steps


def _placed(leaves: DataFrame, order: list[str], width: int) -> DataFrame:
    """``leaves`` with their ``position`` in their group, its size ``n`` and their ``block``.

    A range partitioning spreads a large group over many tasks, and the places
    before each of them come from one count for each group and partition.
    """
    spark = leaves.sparkSession
    parts, folder = int(spark.conf.get("spark.sql.shuffle.partitions")), run_dir(spark, "merkle-order")
    ordered = leaves.repartitionByRange(parts, "group", *order).sortWithinPartitions("group", *order)
    ordered.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder).withColumn("part", F.shiftright("row", 33))
    runs = rows.groupBy("group", "part").agg(F.min("row").alias("first"), F.count("*").alias("size"))
    group = Window.partitionBy("group")
    earlier = F.sum("size").over(group.orderBy("part")) - F.col("size")
    runs = runs.select("group", "part", (earlier - F.col("first")).alias("shift"), F.sum("size").over(group).alias("n"))
    placed = rows.join(runs, ["group", "part"]).withColumn("position", F.col("row") + F.col("shift"))
    return placed.withColumn("block", F.floor(F.col("position") / width)).drop("row", "part", "shift")


def _swap_roots(blocks: DataFrame, fanout: int) -> DataFrame:
    """Give each block (``group, block, blocks, node``) the ``top`` of its group and the ``steps`` up to it.

    In round r the lanes are the last r digits of the block numbers.  Where the
    last subtree of a group has too few blocks to serve every lane, its blocks
    serve several.  A lane never has more than ``fanout`` rows.
    """
    most = blocks.agg(F.max("blocks").alias("n")).first().n or 1
    state, width = blocks.withColumn("steps", F.array().cast(STEPS)), 1
    while width < most:
        subtree, lane = F.floor(F.col("block") / width), F.col("block") % width
        going = F.col("blocks") > width
        members = F.least(F.lit(width), F.col("blocks") - subtree * width)
        lanes = F.when(going, F.sequence(lane, F.lit(width - 1).cast("long"), members)).otherwise(F.array(lane))
        sent = state.withColumns({"subtree": subtree, "own": lane, "above": F.when(going, F.floor(subtree / fanout)).otherwise(-1 - F.col("block"))})
        sent = sent.withColumn("lane", F.explode(lanes)).withColumn("own", F.col("own") == F.col("lane"))
        row = F.struct("subtree", "node", "own", "block", "blocks", F.when(F.col("own"), F.col("steps")).alias("steps"))
        met = sent.groupBy("group", "above", "lane").agg(F.sort_array(F.collect_list(row)).alias("met"))
        each = met.select("group", "above", "met", F.explode("met").alias("me")).where("me.own")

        def nodes(side) -> Column:
            return F.array_join(F.transform(F.filter("met", side), lambda m: m["node"]), "")

        before, after = nodes(lambda m: m["subtree"] < F.col("me.subtree")), nodes(lambda m: m["subtree"] > F.col("me.subtree"))
        each = each.select("group", "above", "me.*", before.alias("before"), after.alias("after"))
        grown = F.concat("steps", F.array(F.struct("before", "after")))
        parent = F.sha2(F.concat("before", "node", "after"), 256)
        done = F.col("above") < 0
        state = each.select("group", "block", "blocks", F.when(done, F.col("node")).otherwise(parent).alias("node"), F.when(done, F.col("steps")).otherwise(grown).alias("steps"))
        width *= fanout
    return state.withColumnRenamed("node", "top")


def _proofs(leaves: DataFrame, order: list[str], fanout: int, levels: int, above=None) -> DataFrame:
    """``leaves`` (``group, node`` and others) with the ``proof`` and the ``top`` of their group.

    ``above`` may lengthen the steps of the blocks before the leaves get them.
    """
    spark, width = leaves.sparkSession, fanout**levels
    placed = _placed(leaves, order, width)

    def sorted_nodes(table: pa.Table) -> tuple[pa.Table, str, list]:
        table = table.sort_by("position")
        n = table.column("n")[0].as_py()
        return table, *_climb(table.column("node").to_pylist(), levels if n > width else None, fanout)

    def block_root(table: pa.Table) -> pa.Table:
        table, node, _ = sorted_nodes(table)
        return table.slice(0, 1).select(["group", "block"]).append_column("blocks", pa.array([-(-table.column("n")[0].as_py() // width)], pa.int64())).append_column("node", pa.array([node]))

    folder = run_dir(spark, "merkle-blocks")
    placed.select("group", "block", "position", "n", "node").groupBy("group", "block").applyInArrow(block_root, "group string, block long, blocks long, node string").write.parquet(folder)
    tops = _swap_roots(spark.read.parquet(folder), fanout)
    if above is not None:
        folder = run_dir(spark, "merkle-tops")
        tops.write.parquet(folder)
        tops = above(spark.read.parquet(folder))
    extra = [c for c in tops.columns if c not in ("group", "block", "blocks", "steps")]

    def prove(table: pa.Table, top: pa.Table) -> pa.Table:
        table, _, steps = sorted_nodes(table)
        own = top.to_pylist()[0]
        place, levels_at, first = np.arange(table.num_rows), [], 0
        for k, level in enumerate(steps):
            levels_at.append(first + place // fanout**k)
            first += len(level)
        upper = [(s["before"], s["after"]) for s in own["steps"]]
        levels_at += [np.full(table.num_rows, first + k) for k in range(len(upper))]
        flat = [s for level in steps for s in level] + upper
        sides = pa.StructArray.from_arrays([pa.array([s[k] for s in flat], pa.string()) for k in (0, 1)], ["before", "after"])
        at = np.stack(levels_at, axis=1).ravel() if levels_at else np.zeros(0, int)
        offsets = (np.arange(table.num_rows + 1) * len(levels_at)).astype(np.int32)
        table = table.select(kept).append_column("proof", pa.ListArray.from_arrays(pa.array(offsets), sides.take(pa.array(at))))
        for name in extra:
            table = table.append_column(name, pa.repeat(pa.scalar(own[name], pa.string()), table.num_rows))
        return table

    kept = leaves.columns
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema.fields), f"proof {STEPS}", *(f"{c} string" for c in extra)])
    key = ["group", "block"]
    return placed.groupBy(*key).cogroup(tops.groupBy(*key)).applyInArrow(prove, schema)


def merkle_manifest(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
                    keep: dict[str, Column] | None = None, fanout: int = 3, levels: int = 7) -> DataFrame:
    """One row per document: ``doc_id, leaf, proof, subroot, root`` and the ``keep`` columns, which are worked out from ``docs``.

    ``leaf`` is the hash of the named ``columns``.  The documents of each
    ``source`` form a tree in the order of doc_id (a null one first, rows with
    the same doc_id by their hash), and the sources' roots, a null source first,
    form the tree of ``root``.  A parent is the hash of its children's hashes as
    text; a run at the end may be shorter, down to one node.  ``folded_root``
    of ``leaf`` and ``proof`` gives ``root`` for every untouched document.
    Repeated rows are leaves of their own; an empty table has no root.
    """
    spark, keep = docs.sparkSession, keep or {}
    group = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))  # null before all others
    folder = run_dir(spark, "merkle-leaves")
    docs.select("doc_id", group.alias("group"), leaf_hash(*map(F.col, columns)).alias("node"), *(c.alias(name) for name, c in keep.items())).write.parquet(folder)

    def with_root(tops: DataFrame) -> DataFrame:
        subroots = tops.groupBy("group").agg(F.first("top").alias("node"))
        trunk = _proofs(subroots.select(F.lit("").alias("group"), F.col("group").alias("source"), "node"), ["source"], fanout, levels)
        trunk = trunk.select(F.col("source").alias("group"), F.col("proof").alias("upper"), F.col("top").alias("root"))
        return tops.join(trunk, "group").select("group", "block", F.concat("steps", "upper").alias("steps"), F.col("top").alias("subroot"), "root")

    proofs = _proofs(spark.read.parquet(folder), ["doc_id", "node"], fanout, levels, with_root)
    return proofs.select("doc_id", F.col("node").alias("leaf"), *keep, "proof", "subroot", "root")
