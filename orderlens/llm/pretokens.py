"""Byte-level BPE by pre-token: merges never cross pre-tokens, so each distinct one is encoded once.

Encoders keep the ids of up to twice ``KEPT`` pre-tokens, or as many as they are told: when those seen lately fill their half, the other half goes,
so frequent ones stay. Very long texts are encoded in parts of about ``PART`` characters, so memory is bounded.
"""

from __future__ import annotations

import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import regex

#: The split pattern of public byte-level vocabularies of about 50,000 tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT = 150_000
PART = 100_000

#: Unicode's White_Space property. Python's own \s also takes U+001C to U+001F.
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
BEFORE_WORD = re.compile(rf"(?<=[^{SPACES}])(?= [^{SPACES}])")


def _latin(kind: str) -> str:
    return "".join(c for c in map(chr, range(256)) if unicodedata.category(c)[0] == kind)


def splitter(pattern: str = PATTERN) -> Callable[[str], list[str]]:
    """Cuts a text into pre-tokens. Latin-1 texts take the standard library's faster matcher with the same classes."""
    whole = regex.compile(pattern.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")).findall
    latin = pattern.replace(r"[^\s", f"[^{SPACES}").replace(r"\s", f"[{SPACES}]").replace(r"\S", f"[^{SPACES}]")
    for kind in "LN":
        latin = latin.replace(rf"[^{SPACES}\p{{L}}\p{{N}}]", f"[^{SPACES}{_latin('L')}{_latin('N')}]").replace(rf"\p{{{kind}}}", f"[{_latin(kind)}]")
    fast = re.compile(latin).findall if r"\p" not in latin else whole

    def split(text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return whole(text)
        return fast(text)

    return split


def _parts(text: str) -> Iterator[str]:
    """The text in parts that each begin before a word, where no pre-token is cut."""
    start = 0
    while len(text) - start > PART and (cut := BEFORE_WORD.search(text, start + PART)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


class PreTokenEncoder:
    """Encodes whole texts with ``encode_many``, which maps distinct pre-tokens to their lists of ids."""

    def __init__(self, encode_many: Callable[[list[str]], list[list[int]]], pattern: str = PATTERN, kept: int | None = None):
        self.encode_many, self.split, self.kept = encode_many, splitter(pattern), kept or KEPT
        self.pieces: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def ids(self, text: str | None) -> np.ndarray:
        """The ids of a text as unsigned 32-bit integers; none for NULL."""
        return np.frombuffer(b"".join(map(self._coded, _parts(text or ""))), np.uint32)

    def _coded(self, text: str) -> bytes:
        if len(self.pieces) > self.kept:
            self.older, self.pieces = self.pieces, {}
        parts = self.split(text)
        unseen = set(parts).difference(self.pieces)
        again = {p: self.older[p] for p in unseen if p in self.older}
        self.pieces.update(again)
        new = list(unseen.difference(again))
        self.pieces.update(zip(new, (array("I", x).tobytes() for x in self.encode_many(new)), strict=True))
        return b"".join(map(self.pieces.__getitem__, parts))


class _Pieces(dict):
    """Ids by pre-token. One that is missing is taken from ``older`` or encoded, and kept."""

    def __init__(self, encode: Callable[[str], bytes], older: dict[str, bytes]):
        self.encode, self.older = encode, older

    def __missing__(self, piece: str) -> bytes:
        found = self[piece] = self.older.get(piece) or self.encode(piece)
        return found


class SinglePreTokenEncoder(PreTokenEncoder):
    """Encodes each pre-token when a text first needs it. That saves a pass over the text where a model takes one at a time anyway."""

    def __init__(self, encode_one: Callable[[str], list[int]], pattern: str = PATTERN, kept: int | None = None):
        super().__init__(lambda parts: list(map(encode_one, parts)), pattern, kept)
        self.encode_one = lambda piece: array("I", encode_one(piece)).tobytes()
        self.pieces = _Pieces(self.encode_one, self.older)

    def _coded(self, text: str) -> bytes:
        if len(self.pieces) > self.kept:
            self.older, self.pieces.older = self.pieces, {}
            self.pieces = _Pieces(self.encode_one, self.older)
        return b"".join(map(self.pieces.__getitem__, self.split(text)))
