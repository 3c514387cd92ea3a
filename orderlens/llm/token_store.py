"""Token ids of a corpus as a compact binary table in document order.

Ids get canonical Huffman codes of limited length from their counts over the whole corpus. A document's
ids are coded in blocks of ``BLOCK``; the bit at which each block starts is kept beside them, so blocks
decode independently, thousands at a time, with one table look-up for each id.

A stored row has part, doc_id, start (ids of the part's documents before it), n_tokens, bits, and offsets (a bit
for each block). Each part is a file; parts follow each other in doc_id order, by number and name, and are sorted within.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm.bpe import byte_characters
from orderlens.llm.pretokens import SinglePreTokenEncoder
from orderlens.session import fresh_path

BLOCK, MAX_BITS = 256, 16
END = 0
#: Characters of text that one part of the table holds, about.
PART = 32_000_000
#: Half the pre-tokens whose ids a worker keeps, at about 150 bytes each. Fewer would be encoded again more often.
KEPT = 300_000
#: Ids of documents that are packed together, about.
TOGETHER = 50_000


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths up to ``max_bits`` for ids 0 to n-1 by their counts (package-merge); 0 for ids that don't occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    max_bits = max(max_bits, int(len(used) - 1).bit_length())
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.int64)
    row, single = leaves, [np.ones(len(leaves), bool)]
    for _ in range(max_bits - 1):
        pairs = row[: len(row) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([leaves, pairs])
        rank = np.argsort(both, kind="stable")
        row = both[rank]
        single.append(rank < len(leaves))
    take = 2 * len(leaves) - 2
    for flags in reversed(single):
        alone = int(flags[:take].sum())
        lengths[order[:alone]] += 1
        take = 2 * (take - alone)
    return lengths


class HuffmanCode:
    """Encodes and decodes lists of ids by their code lengths alone."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.width = int(max(1, self.lengths.max(initial=1)))
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[self.lengths[order] > 0]
        room = 1 << (self.width - self.lengths[order])
        self.codes = np.zeros(len(lengths), np.int64)
        self.codes[order] = (np.cumsum(room) - room) >> (self.width - self.lengths[order])
        self.table = np.zeros(1 << self.width, np.uint32)
        self.table[: room.sum()] = np.repeat(order, room)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of ids, the last byte filled up with zeros, and the bit at which each block starts."""
        return self.encode_many([ids])[0]

    def encode_many(self, documents: list[np.ndarray]) -> list[tuple[bytes, np.ndarray]]:
        """What ``encode`` gives for each document, computed for all together."""
        ids, last = np.concatenate(documents), np.cumsum([0, *map(len, documents)])
        size = self.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(size)])
        first = np.cumsum([0, *((np.diff(ends[last]) + 7) >> 3)])
        # Each document begins with a new byte.
        at = ends[:-1] + np.repeat(first[:-1] * 8 - ends[last[:-1]], np.diff(last))
        code, byte = self.codes[ids] << (32 - size - (at & 7)), at >> 3
        # Codes that begin in one byte don't overlap, so their sum holds the bits of all; it reaches into the next three bytes.
        word = np.bincount(byte, code, first[-1] + 1).astype(np.int64)
        out = np.zeros(len(word) + 3, np.uint8)
        for k in range(4):
            out[k : k + len(word)] |= (word >> (24 - 8 * k)).astype(np.uint8)
        bits, cuts = out.tobytes(), list(zip(first.tolist(), first[1:].tolist(), last.tolist(), last[1:].tolist(), strict=False))
        return [(bits[b:c], at[i:j:BLOCK] - b * 8) for b, c, i, j in cuts]

    def decode(self, streams: list[bytes], offsets: list[np.ndarray], sizes: list[int]) -> list[np.ndarray]:
        """The ids of several documents; all their blocks advance together."""
        b = np.frombuffer(b"".join([*streams, bytes(4)]), np.uint8).astype(np.uint32)
        four = (b[:-3] << 24) | (b[1:-2] << 16) | (b[2:-1] << 8) | b[3:]
        first = np.cumsum([0, *map(len, streams)])[:-1] * 8
        blocks = np.array([len(o) for o in offsets], np.int64)
        at = np.concatenate([np.zeros(0, np.int64), *offsets]).astype(np.int64) + np.repeat(first, blocks)
        k = np.arange(len(at)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        left = np.minimum(np.repeat(np.array(sizes, np.int64), blocks) - k * BLOCK, BLOCK)
        order = np.argsort(-left, kind="stable")
        at, live = at[order], np.searchsorted(-left[order], -np.arange(BLOCK), "left")
        out = np.zeros((len(at), BLOCK), np.uint32)
        for step in range(BLOCK):
            n = live[step]
            if not n:
                break
            here = at[:n]
            found = self.table[(four[here >> 3] >> (32 - self.width - (here & 7)).astype(np.uint32)) & np.uint32((1 << self.width) - 1)]
            out[order[:n], step] = found
            at[:n] += self.lengths[found]
        flat, ends = out.reshape(-1), np.cumsum(blocks) * BLOCK
        return [flat[e - n * BLOCK : e - n * BLOCK + s] for e, n, s in zip(ends.tolist(), blocks.tolist(), sizes, strict=True)]


@lru_cache(maxsize=1)
def byte_level_encoder(path: str) -> Callable[[str | None], np.ndarray]:
    """Encodes texts with a byte-level BPE tokenizer file, without special tokens. A worker's tasks share one encoder."""
    model, shown = Tokenizer.from_file(path).model, dict(enumerate(byte_characters()))

    def characters(piece: str) -> str:
        # Of the printable characters in ASCII, only the space is shown as another one.
        if piece.isascii() and piece.isprintable():
            return piece.replace(" ", shown[32])
        return piece.encode("utf-8", "replace").decode("latin-1").translate(shown)

    return SinglePreTokenEncoder(lambda piece: [t.id for t in model.tokenize(characters(piece))], kept=KEPT).ids


def write_token_store(docs: DataFrame, tokenizer_path: str, path: str) -> np.ndarray:
    """Encode every text of ``docs`` (doc_id, text; NULL as empty), end each with id 0, and store them at ``path``.

    Returns the code lengths, which ``read_token_store`` needs. Rows that repeat a doc_id are stored side by side.
    """
    spark = docs.sparkSession
    vocabulary = Tokenizer.from_file(tokenizer_path).get_vocab_size()
    kind = "<u2" if vocabulary <= 1 << 16 else "<u4"

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = byte_level_encoder(tokenizer_path)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": [np.append(encode(t), END).astype(kind).tobytes() for t in batch["text"]]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(vocabulary, np.int64)
        for batch in batches:
            seen += np.bincount(np.frombuffer(b"".join(batch["ids"]), kind), minlength=vocabulary)
        used = np.flatnonzero(seen)
        yield pd.DataFrame({"id": used, "n": seen[used]})

    plain = fresh_path(spark, "token-ids")
    docs.select("doc_id", "text").mapInPandas(tokenize, "doc_id long, ids binary").write.option("compression", "zstd").parquet(plain)
    tokens = spark.read.parquet(plain)
    totals = tokens.select("ids").mapInPandas(count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(vocabulary, np.int64)
    counts[totals["id"].to_numpy(int)] = totals["n"]
    lengths = code_lengths(counts)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        code, before = HuffmanCode(lengths), 0
        for batch in batches:
            sizes = (batch["ids"].str.len() // np.dtype(kind).itemsize).astype("int64")
            together = batch["ids"].groupby(sizes.cumsum() // TOGETHER)
            coded = [c for _, group in together for c in code.encode_many([np.frombuffer(x, kind) for x in group])]
            start = before + sizes.cumsum() - sizes
            before += int(sizes.sum())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "start": start, "n_tokens": sizes, "bits": [c[0] for c in coded], "offsets": [c[1] for c in coded]})

    parts = max(1, -(-int(counts.sum()) * 3 // PART))
    ordered = tokens.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    packed = ordered.mapInPandas(pack, "doc_id long, start long, n_tokens long, bits binary, offsets array<long>")
    packed.select(F.spark_partition_id().alias("part"), "*").write.option("compression", "none").parquet(path)
    return lengths


def read_token_store(spark: SparkSession, path: str, lengths: np.ndarray) -> DataFrame:
    """doc_id, start, n_tokens, ids (little-endian unsigned 32-bit integers) and their crc32, from the stored bits."""

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        code = HuffmanCode(lengths)
        for batch in batches:
            for i in range(0, len(batch), 1000):
                rows = batch.iloc[i : i + 1000]
                ids = [x.astype("<u4").tobytes() for x in code.decode(rows["bits"].tolist(), rows["offsets"].tolist(), rows["n_tokens"].tolist())]
                yield rows[["doc_id", "start", "n_tokens"]].assign(ids=ids, ids_crc32=[zlib.crc32(x) for x in ids])

    stored = spark.read.schema("part int, doc_id long, start long, n_tokens long, bits binary, offsets array<long>").parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    # One row for each file.
    before = F.broadcast(sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    placed = stored.join(before, "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "bits", "offsets")
    return placed.mapInPandas(unpack, "doc_id long, start long, n_tokens long, ids binary, ids_crc32 long")
