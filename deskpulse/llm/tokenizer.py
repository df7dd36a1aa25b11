"""Byte-level BPE vocabularies of the ``tokenizers`` file format, and a fast
encoder for whole texts that gives the ids that library gives."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

#: The split pattern of byte-level BPE vocabularies of this kind.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bounds the memory of a worker.
CACHED_CHUNKS = 600_000
_RUN_BEFORE_SPACE = re.compile(r"\s ")
#: The split pattern's white space in runs that its regular expression engine has no room for.
_LONG_BLANKS = re.compile("([\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,})")


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_vocabulary(path: str | None = None) -> str:
    """Text of a ``tokenizers`` JSON file, read once by the caller and sent to the tasks."""
    return Path(path or default_vocabulary()).read_text(encoding="utf-8")


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable bytes stand for themselves, the others for the characters from
    U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Token ids, bytes and merges of a byte-level BPE ``tokenizers`` file."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        alphabet = byte_alphabet()
        self.ids: dict[str, int] = data["model"]["vocab"]
        self.specials: dict[str, int] = {t["content"]: t["id"] for t in data["added_tokens"]}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"])
        self.merges = [(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in pairs]
        size = max([*self.ids.values(), *self.specials.values()]) + 1
        self.token_bytes = [b""] * size
        for token, i in self.ids.items():
            if token not in self.specials:
                self.token_bytes[i] = bytes(alphabet[c] for c in token)
        for token, i in self.specials.items():
            self.token_bytes[i] = token.encode()

    def decode(self, ids: Iterable[int]) -> str:
        """Text of the ids; byte sequences that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


class IdCache(dict):
    """Packed ids by chunk of text.  When it is full, later chunks are worked
    out each time; common ones come early and stay."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self._encode = encode

    def __missing__(self, chunk: str) -> bytes:
        packed = self._encode(chunk)
        if len(self) < CACHED_CHUNKS and len(chunk) < 64:
            self[chunk] = packed
        return packed


class Encoder:
    """Encodes whole texts to packed ids, little-endian and unsigned, 32 bits each.

    ``plain`` encodes text without special tokens; those written out in a text
    get their own ids.  A single space always starts a new piece of text, so
    texts are cut there and the ids of common chunks are looked up.
    """

    def __init__(self, specials: dict[str, int], plain: Callable[[str], bytes]):
        self._whole = plain
        self._after_space = IdCache(lambda chunk: plain(" " + chunk))
        self._specials = {t: array("I", [i]).tobytes() for t, i in specials.items()}
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(specials, key=len, reverse=True))) + ")") if specials else None

    def _plain(self, text: str) -> bytes:
        if _RUN_BEFORE_SPACE.search(text):
            return self._whole(text)
        first, *rest = text.split(" ")
        return self._whole(first) + b"".join(map(self._after_space.__getitem__, rest))

    def encode(self, text: str) -> bytes:
        """All ids of ``text``."""
        if self._special is None or not self._special.search(text):
            return self._plain(text)
        parts = self._special.split(text)
        return b"".join(self._specials[p] if i % 2 else self._plain(p) for i, p in enumerate(parts) if p)


@lru_cache(maxsize=2)
def fast_encoder(spec: str) -> Encoder:
    """Encoder for a vocabulary file's text, kept for the life of the worker.

    Merges of these files are listed in the order of their ids, so the ids
    serve as merge ranks.
    """
    vocabulary = Vocabulary(spec)
    ranks = {vocabulary.token_bytes[i]: i for t, i in vocabulary.ids.items() if t not in vocabulary.specials}
    bpe = tiktoken.Encoding("byte-bpe", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
    return Encoder(vocabulary.specials, lambda text: array("I", plain_ids(bpe, text)).tobytes())


def plain_ids(bpe: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of ``text`` without special tokens, however long its runs of white space are.

    The split pattern takes such a run as one piece, but leaves its last
    character to the word that follows.
    """
    if len(text) < 10_000 or not _LONG_BLANKS.search(text):
        return bpe.encode_ordinary(text)
    parts, ids, lead = _LONG_BLANKS.split(text), [], ""
    for i in range(0, len(parts), 2):
        ids += bpe.encode_ordinary(lead + parts[i])
        if i + 1 < len(parts):
            run, text_ends = parts[i + 1], i + 3 == len(parts) and not parts[i + 2]
            piece, lead = (run, "") if text_ends else (run[:-1], run[-1])
            ids += bpe._encode_single_piece(piece)
    return ids


def id_lists(packed: list[bytes]) -> pa.ListArray:
    """An Arrow array of id lists from packed ids."""
    offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), "<i4")))
