"""Shards against a plain search for the smallest capacity, on made-up sizes and texts."""

import random
import zlib

import pytest

from orderlens.llm import jobs, sharding


def plain_capacity(sizes, shards):
    """Fills the shards in turn with one capacity after the other."""
    capacity = max([-(-sum(sizes) // shards), *sizes])
    while True:
        used, room = 1, capacity
        for s in sizes:
            if s > room:
                used, room = used + 1, capacity
            room -= s
        if used <= shards:
            return capacity
        capacity += 1


@pytest.mark.parametrize(("seed", "shards", "bits"), [(1, 16, 4), (2, 3, 1), (3, 5, 2), (4, 16, 16)])
def test_smallest_capacity(spark, monkeypatch, seed, shards, bits):
    monkeypatch.setattr(sharding, "CELLS", bits)
    monkeypatch.setattr(sharding, "FINER", 6)
    draw = random.Random(seed)
    groups = sorted((draw.randrange(-(1 << 63), 1 << 63), draw.choice([1, 5, 30, 200]) * draw.randrange(1, 9)) for _ in range(300))
    if seed == 3:
        groups[100] = (groups[100][0], 20_000)
    rows = [(h, part) for h, s in groups for part in (s - s // 2, s // 2)]
    cuts = sharding.find_cuts(spark.createDataFrame(rows, "hash long, size long"), shards)
    taken = [0] * shards
    for h, s in groups:
        taken[sum(c < h for c in cuts)] += s
    assert len(cuts) == shards - 1
    assert max(taken) == plain_capacity([s for _, s in groups], shards)


def test_copies_share_a_shard_and_slots_have_no_gaps(spark, tmp_path):
    texts = ["copy" * 50] * 400 + [None, ""] * 3 + [f"é {i} " * (i % 40) for i in range(900)] + ["long " * 3000]
    docs = spark.createDataFrame([(i // 2 if i < 10 else i, t, "clash", 7, 1) for i, t in enumerate(texts)], "doc_id long, text string, shard string, place long, text_hash int")
    found = sharding.write_shards(docs.repartition(7), str(tmp_path / "shards"), 4)
    assert found.columns == ["doc_id", "text", "place", "text_hash", "shard", "slot"]
    rows = found.collect()
    assert sorted((r["doc_id"], r["text"] or "", r["place"]) for r in rows) == sorted((r["doc_id"], r["text"] or "", 7) for r in docs.collect())
    assert len({(r["text"] or "", r["shard"]) for r in rows}) == len({t or "" for t in texts})
    sizes = []
    for k in range(4):
        own = sorted(r["slot"] for r in rows if r["shard"] == k)
        assert own == list(range(len(own)))
        sizes.append(sum(len((r["text"] or "").encode()) + 1 for r in rows if r["shard"] == k))
    assert max(sizes) - min(sizes) < 2 * max(400 * 201, 15001)


def test_few_texts_and_none(spark, tmp_path):
    few = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b"), (None, None)], "doc_id long, text string")
    rows = sharding.write_shards(few, str(tmp_path / "few")).collect()
    assert len(rows) == 4 and len({r["shard"] for r in rows if r["text"]}) == 2
    assert sharding.write_shards(few.limit(0), str(tmp_path / "none")).collect() == []


def test_job_describes_every_document(spark, data_root):
    docs = {r["doc_id"]: (r["text"] or "").encode() for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    rows = jobs.sharded_documents(spark, f"{data_root}/sf0.001").collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) for r in rows} == {i: (len(t) + 1, zlib.crc32(t), "bytes", None) for i, t in docs.items()}
    assert len(rows) == len(docs) and {r["shard"] for r in rows} == set(range(16))
