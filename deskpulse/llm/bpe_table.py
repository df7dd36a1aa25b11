"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Every prefix of a piece has exactly one possible last token.  An automaton
finds all tokens that end at a position; of those, the one that can stand
after the last token of the prefix before it is stored.  Following the stored
tokens back from the end gives the ids that merging pairs in order of rank
would give, in time linear in the piece.
"""

from __future__ import annotations

from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from deskpulse.llm.tokenizer import PIECES, Encoder, IdCache, Vocabulary, byte_alphabet, id_lists, read_vocabulary

#: Bounds the memory of a worker; what is forgotten is worked out again.
REMEMBERED_PAIRS = 500_000


class PrefixTable:
    """Finds the ids of one piece of text through the table of last tokens."""

    def __init__(self, vocabulary: Vocabulary):
        self._rank = {(a, b): r for r, (a, b, _) in enumerate(vocabulary.merges)}
        self._made_at = {m: r for r, (_, _, m) in reversed(list(enumerate(vocabulary.merges)))}
        self._halves = {m: (a, b) for a, b, m in reversed(vocabulary.merges)}
        self._spines: dict[tuple[int, int], list[tuple[int, float]]] = {}
        self._fits: dict[tuple[int, int], bool] = {}
        self._to_chars = {b: c for c, b in byte_alphabet().items()}
        self._byte_chars = str.maketrans({b: c for b, c in self._to_chars.items() if chr(b) != c})
        self._automaton = ahocorasick.Automaton()
        for token, i in vocabulary.ids.items():
            if token not in vocabulary.specials and self._stands(i):
                self._automaton.add_word(token, (len(token), i))
        self._automaton.make_automaton()

    def _stands(self, token: int) -> bool:
        """Whether merging the token's own bytes gives the token back."""
        halves = self._halves.get(token)
        return halves is None or self._joins(*halves, self._made_at[token])

    def _spine(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that hold one end of ``token`` while it is built, each
        with the rank of the merge that takes it up."""
        found = self._spines.get((token, side))
        if found is None:
            found, part, until = [(token, float("inf"))], token, self._made_at.get(token)
            while part in self._halves:
                part = self._halves[part][side]
                found.append((part, until))
                until = self._made_at.get(part)
            self._spines[token, side] = found
        return found

    def _joins(self, left: int, right: int, own: float = float("inf")) -> bool:
        """Whether no merge across the border comes before the merges that
        build both tokens, other than the merge of the two at rank ``own``."""
        ranks, right_spine = self._rank, self._spine(right, 0)
        for a, a_until in self._spine(left, 1):
            for b, b_until in right_spine:
                # Of equal pairs the leftmost is merged first.
                if (a, b) in ranks and (rank := ranks[a, b]) < a_until and rank <= b_until and rank != own:
                    return False
        return True

    def encode(self, piece: str) -> list[int]:
        """Ids of one piece, which no merge crosses."""
        chars = piece.encode().decode("latin-1").translate(self._byte_chars)
        size = len(chars)
        last: list[int | None] = [None] * (size + 1)
        steps, fits = [0] * (size + 1), self._fits
        if len(fits) > REMEMBERED_PAIRS:
            fits.clear()
        for end, (length, token) in self._automaton.iter(chars):
            end += 1
            if last[end] is None:
                if length < end:
                    pair = (last[end - length], token)
                    fit = fits.get(pair)
                    if fit is None:
                        fit = fits[pair] = pair[0] is not None and self._joins(*pair)
                    if not fit:
                        continue
                last[end], steps[end] = token, length
        ids = []
        while size:
            ids.append(last[size])
            size -= steps[size]
        ids.reverse()
        return ids


@lru_cache(maxsize=2)
def _codec(spec: str) -> tuple[Encoder, Vocabulary]:
    """Encoder and vocabulary of a file's text, kept for the life of the worker."""
    vocabulary, cut = Vocabulary(spec), regex.compile(PIECES).findall
    table = PrefixTable(vocabulary)
    ids = IdCache(lambda piece: array("I", table.encode(piece)).tobytes())
    return Encoder(vocabulary.specials, lambda text: b"".join(map(ids.__getitem__, cut(text)))), vocabulary


def encode(text: Column, vocabulary: str | None = None) -> Column:
    """Array of token ids of each whole text; a null or empty text has none.

    ``vocabulary`` is the path of a ``tokenizers`` JSON file with a byte-level
    BPE model, by default the one in TOKENIZER_DIR.
    """
    spec = read_vocabulary(vocabulary)

    @F.arrow_udf("array<int>")
    def to_ids(texts: pa.Array) -> pa.Array:
        encoder = _codec(spec)[0]
        return id_lists([encoder.encode(t or "") for t in texts.to_pylist()])

    return to_ids(text)


def decode(ids: Column, vocabulary: str | None = None) -> Column:
    """Text of each array of token ids; a null array gives the empty text."""
    spec = read_vocabulary(vocabulary)

    @F.arrow_udf("string")
    def to_text(lists: pa.Array) -> pa.Array:
        known, values, at = _codec(spec)[1], lists.values.to_numpy(), np.asarray(lists.offsets)
        return pa.array((known.decode(values[a:b].tolist()) for a, b in zip(at, at[1:], strict=False)), pa.string())

    return to_text(ids)
