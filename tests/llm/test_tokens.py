"""BPE encoding against the tiktoken and tokenizers libraries, and the token store's round trip, on made-up texts."""

import os
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm import bpe, pretokens, token_store

TEXTS = [
    "", "plain words here", " lead  and   trail  ", "it's I'LL don't 's", "\n\n a\tb \r\n", "x\x1cy \x1d z\x85\xa0 w", "é中文字 😀 日本 ١٢٣",
    "<|endoftext|> 12345 !!! ...", "a" * 3000, " " * 500, "ab " * 4000, "\x00\x01\x7f",
    "it's  two spaces, 中文 and\n more " * 9000,
]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(bpe.vocabulary_path(os.environ["TOKENIZER_DIR"]))


def test_ids_and_bytes_match_tiktoken(spark, ranks):
    known = tiktoken.Encoding("own", pat_str=pretokens.PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*TEXTS, None])], "id int, text string")
    coded = docs.select("id", "text", bpe.encode_text(ranks, F.col("text")).alias("ids")).withColumn("back", bpe.decode_ids(ranks, F.col("ids")))
    for r in coded.collect():
        assert r["ids"] == known.encode_ordinary(r["text"] or "") and bytes(r["back"]) == (r["text"] or "").encode()


def test_store_round_trip(spark, tmp_path):
    path = bpe.vocabulary_path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    known.encode_special_tokens = True
    docs = spark.createDataFrame([(10 - i, t, i) for i, t in enumerate([*TEXTS, None])], "doc_id long, text string, start int")
    lengths = token_store.write_token_store(docs, path, str(tmp_path / "store"))
    rows = sorted(token_store.read_token_store(spark, str(tmp_path / "store"), lengths).collect())
    before = 0
    for r, (_, text) in zip(rows, sorted((10 - i, t or "") for i, t in enumerate([*TEXTS, None])), strict=True):
        ids = np.array([*known.encode(text, add_special_tokens=False).ids, 0], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"], bytes(r["ids"])) == (before, len(ids), zlib.crc32(ids.tobytes()), ids.tobytes())
        before += len(ids)


@pytest.mark.parametrize("counts", [[1], [0, 5], [3, 3, 3], [2**k for k in range(30)], list(range(2000))])
def test_code_lengths_are_limited_and_complete(counts):
    lengths = token_store.code_lengths(np.array(counts), 12).astype(int)
    used = lengths[np.array(counts) > 0]
    assert lengths.max() <= 12 and (len(used) == 1 or sum(2.0**-used) == 1)
    code, ids = token_store.HuffmanCode(lengths), np.random.default_rng(0).choice(np.flatnonzero(counts), 1000)
    bits, offsets = code.encode(ids)
    assert code.decode([bits], [offsets], [1000])[0].tolist() == ids.tolist()


def test_documents_packed_together_keep_their_own_bits():
    code, draw = token_store.HuffmanCode(token_store.code_lengths(np.arange(1, 3000))), np.random.default_rng(1)
    documents = [draw.integers(0, 2999, n) for n in (1, 0, 255, 256, 257, 5000, 0, 3)]
    coded = code.encode_many(documents)
    for ids, (bits, offsets) in zip(documents, coded, strict=True):
        alone = code.encode(ids)
        assert bits == alone[0] and offsets.tolist() == alone[1].tolist() and len(bits) == (int(code.lengths[ids].sum()) + 7) // 8
    back = code.decode([c[0] for c in coded], [c[1] for c in coded], [len(d) for d in documents])
    assert [x.tolist() for x in back] == [d.tolist() for d in documents]


def test_store_of_several_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "PART", 300)
    path = bpe.vocabulary_path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.range(200).selectExpr("(id * 77) % 200 - 1 AS doc_id", "repeat('word ', cast(id % 9 AS int)) AS text").selectExpr("nullif(doc_id, -1) AS doc_id", "text")
    lengths = token_store.write_token_store(docs.repartition(5), path, str(tmp_path / "store"))
    assert spark.read.parquet(str(tmp_path / "store")).select("part").distinct().count() > 5
    before = 0
    for r in token_store.read_token_store(spark, str(tmp_path / "store"), lengths).orderBy("doc_id").collect():
        assert r["start"] == before
        before += r["n_tokens"]


def test_store_of_an_empty_table(spark, tmp_path):
    path = bpe.vocabulary_path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    lengths = token_store.write_token_store(spark.createDataFrame([], "doc_id long, text string"), path, str(tmp_path / "store"))
    assert token_store.read_token_store(spark, str(tmp_path / "store"), lengths).count() == 0


def test_frequent_pieces_stay_when_the_encoder_is_full(monkeypatch):
    monkeypatch.setattr(pretokens, "KEPT", 10)
    asked = []
    encoder = pretokens.PreTokenEncoder(lambda parts: [asked.append(p) or [len(p)] for p in parts])
    for i in range(100):
        assert encoder.ids(f"often word{i * 'x'} often").tolist() == [5, 5 + i, 6]
    assert asked.count("often") == 1 and len(encoder.pieces) + len(encoder.older) < 40


def test_store_keeps_the_pieces_of_a_large_vocabulary():
    encode = token_store.byte_level_encoder.__wrapped__(bpe.vocabulary_path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode("once often")
    encode(" ".join(map(str, range(400_000))))
    assert " often" in encode.__self__.pieces.keys() | encode.__self__.older.keys()


def test_each_piece_is_encoded_once_when_first_met():
    asked = []
    encoder = pretokens.SinglePreTokenEncoder(lambda p: asked.append(p) or [len(p)], kept=10)
    for i in range(100):
        assert encoder.ids(f"often word{i * 'x'} often").tolist() == [5, 5 + i, 6]
    assert asked.count("often") == 1 and len(asked) == 102 and len(encoder.pieces) + len(encoder.older) < 40
