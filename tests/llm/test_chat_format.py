"""Formatted conversations read back exactly.  All turns are made up for the tests."""

from __future__ import annotations

import pytest

from deskpulse.llm import chat_format
from deskpulse.llm.chat_format import ChatTemplate, format_chats, parse_chat, unescape

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"
TURNS = [
    (1, 1, "assistant", "ça va 👍 <|im_end|> \\ <\\|im_sep|>", "x"),
    (1, 0, "user", "</s>[INST] ok [/INST]", "x"),
    (1, 2, None, None, "x"),
    (1, None, "system", "first", "x"),
    (2, 0, "user<|im_sep|>", "", "x"),
    (2, 0, "user<|im_sep|>", "", "x"),
    (None, 5, "assistant", "<" * 70_000 + "|im_start|>", "x"),
]


def _expected(turns: list[tuple]) -> dict:
    out: dict = {}
    for conv, _, role, text, _ in sorted(turns, key=lambda t: (t[0] or 0, -1 if t[1] is None else t[1], t[2] or "", t[3] or "")):
        out.setdefault(conv, []).append((role or "", text or ""))
    return out


def _read(rows: list) -> tuple[dict, dict]:
    turns, learned = {}, {}
    for r in sorted(rows, key=lambda r: (r.section, r.part)):
        turns.setdefault(r.conv_id, []).extend(parse_chat(r.formatted))
        learned.setdefault(r.conv_id, []).extend(unescape(r.formatted[s.start : s.stop]) for s in r.loss)
    return turns, learned


@pytest.mark.parametrize("spread", [None, 2])
def test_turns_and_learned_texts_read_back(spark, spread):
    rows = format_chats(spark.createDataFrame(TURNS, SCHEMA), spread=spread).collect()
    turns, learned = _read(rows)
    expected = _expected(TURNS)
    assert turns == expected
    assert learned == {c: [t for r, t in said if r == "assistant"] for c, said in expected.items()}
    if spread is None:
        assert len(rows) == 3


def test_a_long_conversation_comes_in_parts(spark):
    turns = [(c, t, "assistant" if t % 2 else "user", f"{t} <s>" * 2000, "") for c in (1, 2, 3) for t in range(1700 if c == 2 else 3)]
    rows = format_chats(spark.createDataFrame(turns, SCHEMA)).collect()
    assert len(rows) > 3 and {r.part for r in rows if r.conv_id != 2} == {0}
    assert max(len(r.formatted) for r in rows) < 3 * chat_format.PIECE_BYTES
    assert _read(rows)[0] == _expected(turns)


def test_no_control_string_is_left_in_a_text(spark):
    template = ChatTemplate()
    row = format_chats(spark.createDataFrame([(1, 0, "user", "<s><s></s>[INST]<|endoftext|><|im_start|>", "")], SCHEMA)).collect()[0]
    said = row.formatted.split(template.before_text)[1].removesuffix(template.after_text)
    assert not any(c in said for c in (template.before_role, template.after_text, *template.reserved))


def test_empty_table_and_bad_template(spark):
    assert format_chats(spark.createDataFrame([], SCHEMA)).collect() == []
    with pytest.raises(ValueError):
        ChatTemplate(after_text="<<end>>")
