"""Repetition rules: how much of a text lies inside repeated n-grams and lines.

Words are runs of characters other than ASCII white space.  A rolling hash of
every n-word window is compared within the text; characters of words inside
windows seen earlier in the text count as repeated.  One window length catches
copied phrases, the longer ones copied sentences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"
SIGNALS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"


@dataclass(frozen=True)
class RepetitionRules:
    """Limits of the rules.

    ``ngram_chars`` maps a window length to the largest share of word
    characters that may lie in windows seen earlier in the text; the line
    limits hold for lines equal to an earlier line.
    """

    min_words: int = 20
    base_ngram: int = 8
    base_repeat_percent: int = 30
    ngram_chars: tuple[tuple[int, float], ...] = ((5, 0.15), (6, 0.14), (7, 0.13), (8, 0.12), (9, 0.11), (10, 0.10))
    dup_lines: float = 0.30
    dup_line_chars: float = 0.20


def _windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """Rolling polynomial hash of every window of n words."""
    rolled = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(rolled)]
    return rolled


def _covered(starts: np.ndarray, n: int, n_words: int) -> np.ndarray:
    """Which words lie in a window that begins where ``starts`` is true."""
    edges = np.zeros(n_words + 1, np.int32)
    edges[:-1][: len(starts)] += starts
    edges[n : n + len(starts)] -= starts
    return np.cumsum(edges[:-1]) > 0


def _repeats(hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Words in n-word windows that occur twice or more, and words in all but
    the first occurrence; None if no window repeats."""
    if len(hashes) <= n:
        return None
    rolled = _windows(hashes, n)
    ordered = np.sort(rolled)
    if not (ordered[1:] == ordered[:-1]).any():
        return None
    order = np.argsort(rolled, kind="stable")
    same = rolled[order][1:] == rolled[order][:-1]
    later, every = np.zeros(len(rolled), bool), np.zeros(len(rolled), bool)
    later[order[1:]] = same
    every[order[1:]] = same
    every[order[:-1]] |= same
    return _covered(every, n, len(hashes)), _covered(later, n, len(hashes))


def text_signals(text: str, rules: RepetitionRules) -> tuple[int, int, int, int, int, bool, bool]:
    """The signals of one text, in the order of ``SIGNALS``."""
    data = text.encode()
    words = data.split()
    n_words = len(words)
    by_byte = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    word_chars = int(by_byte.sum() - by_byte[128:192].sum() - by_byte[list(WHITE_SPACE)].sum())
    lines = [line for line in data.split(b"\n") if line.strip()]
    n_dup_lines = len(lines) - len(set(lines))

    hashes = np.fromiter(map(hash, words), np.int64, n_words).astype(np.uint64)
    n_repeat, within = 0, True
    lengths = None
    for n in sorted({n for n, _ in rules.ngram_chars} | {rules.base_ngram}):
        found = _repeats(hashes, n)
        if found is None:  # then no longer window repeats either
            break
        every, later = found
        if n == rules.base_ngram:
            n_repeat = int(every.sum())
        if (limit := dict(rules.ngram_chars).get(n)) is not None:
            if lengths is None:
                lengths = np.fromiter((len(w.decode()) for w in words), np.int64, n_words)
            within &= int(lengths[later].sum()) <= limit * word_chars
    if n_dup_lines:
        seen: set[bytes] = set()
        repeated = sum(len(line) for line in lines if line in seen or seen.add(line))
        within &= n_dup_lines <= rules.dup_lines * len(lines)
        within &= repeated <= rules.dup_line_chars * sum(map(len, lines))
    failed = n_words < rules.min_words or 100 * n_repeat > rules.base_repeat_percent * n_words
    return n_words, word_chars, int(by_byte[list(SYMBOLS)].sum()), n_dup_lines, n_repeat, failed, within and not failed


def quality_signals(text: Column, rules: RepetitionRules = RepetitionRules()) -> Column:
    """Struct of the signals in ``SIGNALS`` for each text.

    A null text counts as empty, and an empty text has no words, so it fails
    the minimum.  Whole texts are measured, whatever their length.
    """

    @F.arrow_udf(f"struct<{SIGNALS.replace(' ', ':').replace(',:', ',')}>")
    def measure(texts: pa.Array) -> pa.Array:
        rows = [text_signals(t or "", rules) for t in texts.to_pylist()]
        columns = list(zip(*rows, strict=True)) or [()] * 7
        kinds = [pa.int64()] * 5 + [pa.bool_()] * 2
        names = [field.split(" ")[0] for field in SIGNALS.split(", ")]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return measure(text)


def keep_good_documents(docs: DataFrame, rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """The rows whose ``text`` passes the rules, with all their columns."""
    return docs.where(quality_signals(F.col("text"), rules)["kept"])
