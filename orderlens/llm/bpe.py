"""Byte-level BPE through a sentencepiece model that is written straight from a vocabulary of ranks.

A piece is a token's bytes, each shown as one printable character, and scores minus its rank, so the
model merges in the order of the ranks. Normalisation is off. Texts are encoded pre-token by pre-token;
decoding maps the pieces' characters back to bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto

from orderlens.llm.pretokens import PATTERN, PreTokenEncoder

Ranks = dict[bytes, int]


def read_ranks(path: str) -> Ranks:
    """A rank file: a token's bytes in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_characters() -> list[str]:
    """For each byte a printable character: its own in Latin-1 where that prints, else one from U+0100 on."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in prints else chr(next(spare)) for b in range(256)]


def sentencepiece_model(ranks: Ranks) -> bytes:
    """The vocabulary as a serialised sentencepiece BPE model; piece n is the token with the n-th lowest rank."""
    shown = byte_characters()
    model = proto.ModelProto()
    for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
        model.pieces.add(piece="".join(shown[b] for b in token), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(ranks)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    spec = model.normalizer_spec
    spec.name, spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces = "identity", False, False, False
    return model.SerializeToString()


class ByteLevelBpe:
    """Encodes texts to ids (ranks) and decodes ids to bytes with one sentencepiece model."""

    def __init__(self, ranks: Ranks, pattern: str = PATTERN):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(ranks))
        self.ranks, self.rank_of = ranks, sorted(ranks.values())
        self.shown = byte_characters()
        back = {c: b for b, c in enumerate(self.shown)}
        self.bytes_of = {r: bytes(back[c] for c in self.model.id_to_piece(n)) for n, r in enumerate(self.rank_of)}
        self.map = dict(enumerate(self.shown))
        self.ids = PreTokenEncoder(self._encode, pattern).ids

    def _encode(self, parts: list[str]) -> list[list[int]]:
        raw = [p.encode("utf-8", "replace") for p in parts]
        coded = self.model.encode([b.decode("latin-1").translate(self.map) for b in raw], num_threads=1)
        # A pre-token that is itself a token stays whole, whatever the merges would give.
        return [[self.ranks[b]] if b in self.ranks else [self.rank_of[n] for n in ids] for b, ids in zip(raw, coded, strict=True)]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _codec(ranks: tuple[tuple[bytes, int], ...], pattern: str) -> ByteLevelBpe:
    return ByteLevelBpe(dict(ranks), pattern)


def _encoded(codec: ByteLevelBpe, texts: pa.Array) -> pa.Array:
    """Lists of ids that share one buffer, so a batch holds neither copies of its texts nor an array for each."""
    ids, ends = bytearray(), [0]
    for text in texts:
        ids += codec.ids(text.as_py()).tobytes()
        ends.append(len(ids) // 4)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(ids)]))


def encode_text(ranks: Ranks, text: Column, pattern: str = PATTERN) -> Column:
    """The ids of each whole text as array<int>; an empty array for NULL and empty texts."""
    vocabulary = tuple(ranks.items())

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(partial(_encoded, _codec(vocabulary, pattern)), batches)

    return encode(text)


def decode_ids(ranks: Ranks, ids: Column, pattern: str = PATTERN) -> Column:
    """The bytes that each array of ids stands for; empty for NULL."""
    vocabulary = tuple(ranks.items())

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(vocabulary, pattern)
        for batch in batches:
            yield pd.Series([b"" if x is None else codec.decode(np.asarray(x)) for x in batch], dtype=object)

    return decode(ids)


def vocabulary_path(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
