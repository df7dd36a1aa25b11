"""Cheapest repair of conversations whose turns were lost, repeated, emptied or given a wrong role.

A sound conversation may begin with a system turn and then alternates between
user and assistant, who has the last word.  Weighted parsing finds the cheapest
edits that lead there.  The repair grammar is in Chomsky normal form, with one
symbol for each pair of places in that pattern: ``(p, q)`` derives all turns
that lead from place p to place q, so its rules are ``(p, q) -> (p, r) (r, q)``,
and a single turn is kept, given another role or deleted.  A cell holds the least
(cost, audit) of each symbol over a span, closed under insertions on both
sides.  Cells are combined bottom-up by span length.  As a symbol fixes the places at both
ends, every split of a span gives the same cell, and halves are enough.

For the same reason a very long conversation is parsed in blocks of turn
numbers by several tasks, which then combine like any other spans.  Parsing
sees one letter for each turn; texts stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.session import run_dir

WHITE_SPACE = " \t\n\x0b\f\r"
#: Places in the pattern: at the start, after a system, a user and an assistant turn.  Each may end at 0 or 3.
START, SYSTEM, USER, ASSISTANT = range(4)
MOVES = {"s": ((START, SYSTEM),), "u": ((START, USER), (SYSTEM, USER), (ASSISTANT, USER)), "a": ((USER, ASSISTANT),)}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: One letter for each turn: its role's initial (``o``: any other); sound, truncated (upper case) or to be deleted.
SOUND, TRUNCATED, DOOMED = "suao", "SUAO", "1234"

Cell = dict[tuple[int, int], tuple[int, str]]


@dataclass(frozen=True)
class RepairCosts:
    """Keeping a turn is free; one that stays although it is cut short costs ``truncated`` more."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


def _add(cell: Cell, symbol: tuple[int, int], found: tuple[int, str]) -> None:
    if symbol not in cell or found < cell[symbol]:
        cell[symbol] = found


def _join(left: Cell, right: Cell) -> Cell:
    cell: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for (s, q), (more, rest) in right.items():
            if r == s and ((p, q) not in cell or cost + more <= cell[p, q][0]):
                _add(cell, (p, q), (cost + more, audit + rest))
    return cell


def combine(cells: list[Cell]) -> Cell:
    """The cell of the span that these cells make up, from pairs to ever longer spans."""
    while len(cells) > 1:
        cells = [_join(*cells[i : i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0]


@lru_cache(maxsize=64)
def insertions(costs: RepairCosts) -> Cell:
    """The cell of no turn at all: any number of inserted ones."""
    once: Cell = {(p, p): (0, "") for p in range(4)}
    for role in "ua":
        for move in MOVES[role]:
            _add(once, move, (costs.insert, "I"))
    return combine([once] * 4)


@lru_cache(maxsize=1024)
def turn_cell(letter: str, costs: RepairCosts) -> Cell:
    """The cell of one turn."""
    cell: Cell = {(p, p): (costs.delete, "D") for p in range(4)}
    if letter not in DOOMED:
        extra = costs.truncated if letter in TRUNCATED else 0
        for role in "ua":
            for move in MOVES[role]:
                _add(cell, move, (costs.rerole + extra, "R"))
        for move in MOVES.get(letter.lower(), ()):
            _add(cell, move, (extra, "K"))
    return combine([insertions(costs), cell, insertions(costs)])


@lru_cache(maxsize=50_000)
def _short_span(letters: str, costs: RepairCosts) -> Cell:
    return combine([turn_cell(x, costs) for x in letters])


def parse_span(letters: str, costs: RepairCosts = RepairCosts()) -> Cell:
    """The cell of some turns; those of runs of eight are remembered, as most are alike."""
    return combine([_short_span(letters[i : i + 8], costs) for i in range(0, len(letters), 8)]) if letters else insertions(costs)


def cheapest(cell: Cell) -> tuple[int, str]:
    """Cost and audit of a whole conversation: one letter for each edit (Keep, Rerole, Delete, Insert)."""
    return min(cell[START, q] for q in (START, ASSISTANT) if (START, q) in cell)


def next_place(place: int, initial: str) -> int:
    """The place after a turn that was kept (by its role's initial) or else made to fit."""
    return SYSTEM if initial == "s" else ASSISTANT if place == USER else USER


def _text_key() -> Column:
    """Equal for the same role and text, and the order of turns with the same number and role."""
    return F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"))


def _turn_letters(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, key`` of the different turns, with ``fault``, ``initial``, ``fresh`` and the number of ``copies``.

    Copies are counted before the shuffle, so a turn that repeats a million times is one row.
    """
    last = F.substring(F.rtrim(F.col("text"), F.lit(WHITE_SPACE)), -1, 1)
    fault = F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated").otherwise("")
    initial = F.substring("role", 1, 1)
    rows = turns.select("conv_id", "turn", "role", _text_key().alias("key"), fault.alias("fault"), F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"))
    rows = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    lowest = F.lit(-(2**63))
    firsts = rows.groupBy(F.col("conv_id").alias("_conv"), F.col("key").alias("_key")).agg(F.min(F.coalesce("turn", lowest)).alias("_first"))
    joined = rows.join(firsts, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("key") == F.col("_key")))
    return joined.withColumn("fresh", F.coalesce("turn", lowest) == F.col("_first")).drop("_conv", "_key", "_first")


def _groups(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Sorted rows by their first ``width`` columns, across batches."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    return groupby(rows, lambda row: row[:width])


def _tables(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == 5000:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def _prepared(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))


def conversation_repairs(turns: DataFrame, costs: RepairCosts = RepairCosts(), block: int = 4096) -> DataFrame:
    """Faults and cheapest repair of each conversation of ``turns`` (``conv_id, turn, role, text``).

    Turns follow each other by ``turn``, those without a number first; with equal
    numbers by role, then in a fixed order of their texts.  Returns ``conv_id``;
    ``gaps``, the missing numbers between the first and last turn; ``blank,
    duplicate, truncated``, each turn under its first fault only; ``illegal``,
    neighbours whose roles may not follow each other; ``cost`` and ``audit``, one letter
    for each edit, of equally cheap ones the first in the alphabet.  Blank and duplicate turns
    are always deleted.  A null role or text is empty; a null conv_id is a conversation of its own.
    ``block`` is the range of turn numbers that one task parses at once.
    """
    spark = turns.sparkSession
    parts, conv = int(spark.conf.get("spark.sql.shuffle.partitions")), dict(turns.dtypes)["conv_id"]
    rows = _turn_letters(_prepared(turns)).withColumn("block", F.coalesce(F.floor(F.col("turn") / block), F.lit(-(2**62))))
    key = ["conv_id", "block"]
    ordered = rows.repartition(parts, *key).sortWithinPartitions(*key, "turn", "role", "key").select(*key, "turn", "fault", "initial", "fresh", "copies")
    counts = ["blank", "duplicate", "truncated", "illegal", "numbers"]
    cell_type = pa.list_(pa.struct([("p", pa.int32()), ("q", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block_rows() -> Iterator[dict]:
            for (conv_id, number), own in _groups(batches, 2):
                letters, initials, turns_seen, seen = [], [], [], dict.fromkeys(counts, 0)
                for _, _, turn, fault, initial, fresh, copies in own:
                    repeated = 0 if fault == "blank" else copies - fresh
                    doomed = copies if fault == "blank" else repeated
                    kind = (TRUNCATED if fault == "truncated" else SOUND)["suao".index(initial)]
                    letters.append(kind * (copies - doomed) + DOOMED["suao".index(initial)] * doomed)
                    initials.append(initial * copies)
                    seen["duplicate"] += repeated
                    if fault:
                        seen[fault] += copies - repeated
                    if turn is not None and (not turns_seen or turns_seen[-1] != turn):
                        seen["numbers"] += 1
                        turns_seen = [turns_seen[0] if turns_seen else turn, turn]
                chain = "".join(initials)
                seen["illegal"] = sum(a + b not in ("su", "ua", "au") for a, b in zip(chain, chain[1:], strict=False))
                cell = [{"p": p, "q": q, "cost": c, "audit": a} for (p, q), (c, a) in parse_span("".join(letters), costs).items()]
                yield {"conv_id": conv_id, "block": number, "ends": chain[0] + chain[-1], "low": turns_seen[0] if turns_seen else None, "high": turns_seen[-1] if turns_seen else None, "cell": cell, **seen}

        yield from _tables(block_rows(), block_schema)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[dict]:
            for (conv_id,), own in _groups(batches, 1):
                blocks = [dict(zip(block_schema.names, row, strict=True)) for row in own]
                total = {name: sum(b[name] for b in blocks) for name in counts}
                total["illegal"] += sum(a["ends"][1] + b["ends"][0] not in ("su", "ua", "au") for a, b in zip(blocks, blocks[1:], strict=False))
                numbered = [b for b in blocks if b["low"] is not None]
                gaps = numbered[-1]["high"] - numbered[0]["low"] + 1 - total["numbers"] if numbered else 0
                cost, audit = cheapest(combine([{(c["p"], c["q"]): (c["cost"], c["audit"]) for c in b["cell"]} for b in blocks]))
                yield {"conv_id": conv_id, "gaps": gaps, "cost": cost, "audit": audit, **total}

        yield from _tables(conversations(), result_schema)

    id_type = pa.string() if conv == "string" else pa.int32() if conv == "int" else pa.int64()
    longs = [(name, pa.int64()) for name in counts]
    block_schema = pa.schema([("conv_id", id_type), ("block", pa.int64()), ("ends", pa.string()), ("low", pa.int64()), ("high", pa.int64()), ("cell", cell_type), *longs])
    result_schema = pa.schema([("conv_id", id_type), ("gaps", pa.int64()), *longs[:4], ("cost", pa.int64()), ("audit", pa.string())])
    count_types = ", ".join(f"{name} long" for name in counts)
    blocks = ordered.mapInArrow(parse, f"conv_id {conv}, block long, ends string, low long, high long, cell array<struct<p:int,q:int,cost:long,audit:string>>, {count_types}")
    whole = blocks.repartition(parts, "conv_id").sortWithinPartitions("conv_id", "block")
    return whole.mapInArrow(finish, f"conv_id {conv}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns after the edits of ``repairs``: ``conv_id, position, role, text``, in order within each task.

    Inserted turns have an empty text.  The audit of a conversation comes before its turns, which
    then pass through their task one batch at a time.
    """
    parts, conv = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), dict(turns.dtypes)["conv_id"]
    rows = _prepared(turns).withColumn("key", _text_key()).unionByName(repairs.select("conv_id", "audit"), allowMissingColumns=True)
    ordered = rows.repartition(parts, "conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "key")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, audit, at, position, place = None, "", 0, 0, START
        for batch in batches:
            out: list[tuple] = []

            def emit(role: str | None, text: str) -> None:
                nonlocal position, place
                place = next_place(place, (role or "")[:1])
                out.append((conv_id, position, role or ROLES[place], text))
                position += 1

            def insert() -> None:
                nonlocal at
                while at < len(audit) and audit[at] == "I":
                    emit(None, "")
                    at += 1

            for own_id, role, text, own_audit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own_audit is not None:
                    conv_id, audit, at, position, place = own_id, own_audit, 0, 0, START
                else:
                    edit_letter, at = audit[at], at + 1
                    if edit_letter != "D":
                        emit(role if edit_letter == "K" else None, text)
                insert()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True) if out else [[]] * 4, (batch.schema.field(0).type, pa.int64(), pa.string(), pa.string()), strict=True)], ["conv_id", "position", "role", "text"])

    return ordered.select("conv_id", "role", "text", "audit").mapInArrow(edit, f"conv_id {conv}, position long, role string, text string")


def repair_conversations(turns: DataFrame, costs: RepairCosts = RepairCosts()) -> tuple[DataFrame, DataFrame]:
    """``conversation_repairs``, stored once, and the ``repaired_turns`` that follow from them."""
    folder = run_dir(turns.sparkSession, "conversation-repairs")
    conversation_repairs(turns, costs).write.parquet(folder)
    repairs = turns.sparkSession.read.parquet(folder)
    return repairs, repaired_turns(turns, repairs)
