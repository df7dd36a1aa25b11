"""Chat formatting: the turns of each conversation as one training text with a loss mask.

Rows are sorted by conversation and turn, and each task writes whole batches of
them at once.  The lengths of all segments (markers, roles, texts) give their
places in one preallocated buffer by a running sum, and their bytes are
scattered there with numpy; no string is built for a turn.  The buffer then
becomes the Arrow column of formatted texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text from which rows are written out, even in the middle of a conversation.
PIECE_BYTES = 16 << 20
#: Bytes of text that are looked at before the next decision to write.
STEP_BYTES = PIECE_BYTES >> 3
#: A longer text is copied as one slice instead of byte by byte through an index.
LONG_TEXT = 1 << 16


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``before_role`` role ``before_text`` text ``after_text``.

    These control strings and the ``reserved`` ones, which some tokenizers read
    as special tokens, never occur inside a formatted role or text: a backslash
    follows their first character there.  Where text already has backslashes at
    that place it gets one more, so ``parse_chat`` restores every text.
    """

    before_role: str = "<|im_start|>"
    before_text: str = "<|im_sep|>"
    after_text: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    learned_role: str = "assistant"

    def __post_init__(self) -> None:
        controls = (self.before_role, self.before_text, self.after_text, *self.reserved)
        firsts = {c[:1] for c in controls}
        if "" in firsts or "\\" in "".join(controls) or any(f in c[1:] for f in firsts for c in controls):
            raise ValueError("a control string needs a first character that occurs nowhere else in one, and no backslash")

    def escaped_place(self) -> str:
        """Regular expression for the two sides of the place where the backslash goes."""
        controls = (self.before_role, self.before_text, self.after_text, *self.reserved)
        firsts, rests = (sorted({re.escape(part) for part in parts}) for parts in ([c[0] for c in controls], [c[1:] for c in controls]))
        return f"({'|'.join(firsts)})%s(\\\\*(?:{'|'.join(rests)}))"

    def escape(self, texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(texts, self.escaped_place() % "", r"\1\\\2")


def parse_chat(text: str, template: ChatTemplate = ChatTemplate()) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted text, as they were before."""
    marks = [re.escape(m) for m in (template.before_role, template.before_text, template.after_text)]
    turns = re.findall("(?s){}(.*?){}(.*?){}".format(*marks), text)
    return [(unescape(role, template), unescape(said, template)) for role, said in turns]


def unescape(text: str, template: ChatTemplate = ChatTemplate()) -> str:
    """A part of a formatted text without its escapes."""
    return re.sub(template.escaped_place() % r"\\", r"\1\2", text) if "\\" in text else text


def _scatter(out: np.ndarray, at: np.ndarray, column: pa.Array) -> None:
    """Copy the bytes of each value of a string column to its place in ``out``."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if offsets[0] == offsets[-1]:
        return
    data, sizes = np.frombuffer(column.buffers()[2], np.uint8), np.diff(offsets)
    long = sizes > LONG_TEXT
    for i in np.flatnonzero(long):
        out[at[i] : at[i] + sizes[i]] = data[offsets[i] : offsets[i + 1]]
    short, begins = np.where(long, 0, sizes), offsets[:-1]
    within = np.arange(short.sum()) - np.repeat(np.cumsum(short) - short, short)
    out[np.repeat(at, short) + within] = data[np.repeat(begins, short) + within]


def assemble(roles: pa.Array, texts: pa.Array, firsts: np.ndarray, template: ChatTemplate) -> tuple[pa.Array, pa.Array]:
    """Formatted texts of the conversations that begin at the rows ``firsts``,
    and for each the character ranges of what the model shall learn to say."""
    learned = pc.equal(roles, template.learned_role).to_numpy(zero_copy_only=False)
    roles, texts = template.escape(roles), template.escape(texts)
    marks = [np.frombuffer(m.encode(), np.uint8) for m in (template.before_role, template.before_text, template.after_text)]
    sizes = np.empty((len(roles), 5), np.int64)
    sizes[:, 0::2] = [len(m) for m in marks]
    for k, column in ((1, roles), (3, texts)):
        sizes[:, k] = pc.binary_length(column).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes.ravel()).reshape(sizes.shape)
    begins = ends - sizes
    out = np.empty(ends[-1, -1], np.uint8)
    for k, mark in enumerate(marks):
        out[begins[:, 2 * k, None] + np.arange(len(mark))] = mark
    _scatter(out, begins[:, 1], roles)
    _scatter(out, begins[:, 3], texts)

    borders = np.append(begins[firsts, 0], len(out))
    formatted = pa.StringArray.from_buffers(len(firsts), pa.py_buffer(borders.astype(np.int32)), pa.py_buffer(out))
    # Characters before each byte: all bytes but those that continue a character.
    characters = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
    rows = np.flatnonzero(learned)
    start_of = np.repeat(characters[borders[:-1]], np.diff(np.append(firsts, len(learned))))[rows]
    start, stop = (characters[x[rows, 3]] - start_of for x in (begins, ends))
    ranges = pa.StructArray.from_arrays([pa.array(start, pa.int64()), pa.array(stop, pa.int64())], ["start", "stop"])
    per_text = np.append(np.searchsorted(rows, firsts), len(rows)).astype(np.int32)
    return formatted, pa.ListArray.from_arrays(pa.array(per_text), ranges)


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate(), spread: int | None = None) -> DataFrame:
    """Conversations (``conv_id, turn, role, text``) as ``conv_id, section, part, formatted, loss``.

    Turns follow each other by ``turn``, those without one first; of equal
    turns the smaller role, then text comes first, and repeated rows stay.  A
    null role or text is empty, a null conv_id is a conversation of its own.
    ``loss`` lists the character ranges of ``formatted`` (``start, stop``) that
    are assistant texts.  Other columns are left out.

    A conversation is one row, but a longer one comes in several parts of 16 MiB
    or a little more, cut between turns, so no task holds more than a part.  With ``spread`` each
    run of so many turn numbers is a ``section`` that a task of its own may
    format; concatenated by section and part they give the same text.
    """
    section = F.floor(F.col("turn") / spread) if spread else F.lit(0)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", F.coalesce(section, F.lit(-1)).cast("long").alias("section"), "turn", role.alias("role"), text.alias("text"))
    key = ["conv_id", "section"] if spread else ["conv_id"]
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartition(parts, *key).sortWithinPartitions("conv_id", "section", "turn", "role", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, going, part = None, None, 0

        def formatted(table: pa.Table, keys: list, firsts: list[int]) -> pa.RecordBatch:
            columns = [c.combine_chunks() if c.num_chunks != 1 else c.chunk(0) for c in table.columns]
            texts, loss = assemble(columns[2], columns[3], np.array(firsts), template)
            numbers = [part if keys[i] == going else 0 for i in firsts]
            return pa.RecordBatch.from_arrays([columns[0].take(pa.array(firsts)), columns[1].take(pa.array(firsts)), pa.array(numbers, pa.int32()), texts, loss], ["conv_id", "section", "part", "formatted", "loss"])

        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            for start in range(0, table.num_rows, rows_at_once := max(1, table.num_rows * STEP_BYTES // max(table.nbytes, STEP_BYTES))):
                now = table.slice(start, rows_at_once)
                now = now if held is None else pa.concat_tables([held, now])
                keys = list(zip(now.column(0).to_pylist(), now.column(1).to_pylist(), strict=True))
                firsts = [i for i, k in enumerate(keys) if not i or k != keys[i - 1]]
                last = firsts[-1]
                if now.slice(last).nbytes >= PIECE_BYTES:
                    yield formatted(now, keys, firsts)
                    going, part, held = keys[last], part + 1 if keys[last] == going else 1, None
                    continue
                if last:
                    yield formatted(now.slice(0, last), keys, firsts[:-1])
                held = now.slice(last)
        if held is not None:
            yield formatted(held, [(held.column(0)[0].as_py(), held.column(1)[0].as_py())], [0])

    kind = dict(turns.dtypes)["conv_id"]
    schema = f"conv_id {kind}, section long, part int, formatted string, loss array<struct<start:long,stop:long>>"
    return ordered.select("conv_id", "section", "role", "text").mapInArrow(write, schema)
