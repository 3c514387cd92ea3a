"""Documents joined by the Jaccard similarity of their word shingles, exactly and without comparing all pairs.

Similarity of at least t is a distance of at most r = 1 - t, and that distance is a metric:

1. Documents with equal sets are one class; its smallest doc_id stands for it from here on.
2. Similar sets must share some of the first few shingles in any fixed order. Shingles that many documents
   hold come last in that order, so few documents meet there. The smallest document that meets others at a
   shingle is their pivot; pivot and documents form a region, and every similar pair shares one.
3. A region is joined recursively: new pivots divide it into Voronoi cells, and a document also enters the
   cells whose pivot is at most 2r farther than its own, so by the triangle inequality no similar pair is parted.
4. Regions too large for one task are dealt out in parts. Documents within r of the region's pivot are linked
   through it; only those farther away meet the other parts.

The result names connected components, so pairs that are already connected need no link of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.bytetext import flat_bytes, slices
from orderlens.llm.components import components
from orderlens.llm.storage import settled

#: Shingles that are put last, at most: the most frequent ones. They only order the search, so no pair depends on them.
COMMON = 200_000
#: Shingles that one part of a region holds, about.
PART = 600_000
LEAF, PIVOTS = 192, 8

SEPARATES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


LETTER = np.where(SEPARATES, np.uint64(0), _mixed(np.arange(1, 257, dtype=np.uint64)))


def shingle_sets(texts: Sequence[str | None], words: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``words`` words as sorted 64-bit hashes.

    Words are parted by ASCII white space, A-Z lowered. Fewer words are one shingle; none give an empty set.
    """
    raw, ends = flat_bytes(texts, b" ")
    gap = SEPARATES[raw]
    starts = np.flatnonzero(gap[:-1] & ~gap[1:]) if len(raw) else np.zeros(0, np.int64)
    if not len(starts):
        return [np.zeros(0, np.uint64) for _ in texts]
    power = np.full(len(raw), MULTIPLIER, np.uint64)
    back = np.full(len(raw), INVERSE, np.uint64)
    np.multiply.accumulate(power, out=power)
    np.multiply.accumulate(back, out=back)
    word = _mixed(np.add.reduceat(LETTER[LOWER[raw]] * power, starts) * back[starts])
    edge = np.searchsorted(starts, ends)
    joined = np.zeros(max(0, len(word) - words + 1), np.uint64)
    for k in range(words):
        joined = joined * np.uint64(MULTIPLIER) + word[k : k + len(joined)]
    joined = _mixed(joined)
    sets = []
    for a, b in zip(edge[:-1].tolist(), edge[1:].tolist(), strict=True):
        if b - a >= words:
            sets.append(np.unique(joined[a : b - words + 1]))
        else:
            short = np.full(min(1, b - a), b - a, np.uint64)
            for w in word[a:b]:
                short = _mixed(short + w)
            sets.append(short)
    return sets


def _batched_sets(texts: Sequence[str | None], words: int) -> Iterator[tuple[int, np.ndarray]]:
    for i, j in slices(texts, 1_000_000):
        yield from enumerate(shingle_sets(texts[i:j], words), i)


def _head(n: int, percent: int) -> int:
    """How many of its first shingles a set of n looks at. Similar sets share so many shingles that at least
    1 + m // 20 of them are among those looked at on either side, m being the smaller set's size."""
    return n - -(-n * percent // 100) + 1 + n // 20


def _overlaps(sets: list[np.ndarray], others: list[np.ndarray] | None = None) -> np.ndarray:
    """Sizes of the intersections of all sets with the others, or with each other."""
    every = sets + (others or [])
    _, column = np.unique(np.concatenate(every), return_inverse=True)
    row = np.repeat(np.arange(len(every)), [len(s) for s in every])
    shared = np.bincount(column) > 1
    column, row = (np.cumsum(shared) - 1)[column[shared[column]]], row[shared[column]]
    n, found = len(sets), np.zeros((len(sets), len(others) if others else len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    for c in range(0, int(shared.sum()), 4096):
        i, j = np.searchsorted(column, [c, c + 4096])
        held = np.zeros((len(every), 4096), np.float32)
        held[row[i:j], column[i:j] - c] = 1
        found += held[:n] @ held[n if others else 0 :].T
    return found


class _Forest:
    """Which of a region's documents are connected."""

    def __init__(self, n: int):
        self.up = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.up[a], self.up[b]
            if (x == y).all():
                return
            np.minimum.at(self.up, np.maximum(x, y), np.minimum(x, y))
            while (self.up != self.up[self.up]).any():
                self.up = self.up[self.up]


def link_region(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set of a region the position of the first one that it is connected with."""
    forest, size = _Forest(len(sets)), np.array([len(s) for s in sets])
    reach = 2 * (1 - percent / 100) + 1e-9

    def compare(x: np.ndarray, y: np.ndarray | None = None) -> None:
        both = _overlaps([sets[i] for i in x], None if y is None else [sets[i] for i in y])
        y = x if y is None else y
        i, j = np.nonzero(both * 100 >= percent * (size[x][:, None] + size[y] - both))
        forest.link(x[i], y[j])

    def join(members: np.ndarray) -> None:
        if len(members) <= LEAF:
            return compare(members)
        pivots = members[np.linspace(0, len(members) - 1, PIVOTS).astype(int)]
        both = np.concatenate([_overlaps([sets[i] for i in members[k : k + 1024]], [sets[i] for i in pivots]) for k in range(0, len(members), 1024)])
        far = 1 - both / (size[members][:, None] + size[pivots] - both)
        cells = [members[c] for c in (far <= far.min(1, keepdims=True) + reach).T]
        if max(map(len, cells)) <= 0.7 * len(members):
            for cell in cells:
                join(cell)
            return
        for i in range(0, len(members), 512):  # nothing parts these: compare them block by block
            for j in range(i, len(members), 512):
                compare(members[i : i + 512], members[j : j + 512] if j > i else None)

    join(np.arange(len(sets)))
    return forest.up


def _common_shingles(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and their counts. Each stretch of a few thousand documents reports those it holds several times."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for i, j in slices(texts, 4_000_000):
                sets = [s for _, s in _batched_sets(texts[i:j], words)]
                value, n = np.unique(np.concatenate(sets), return_counts=True)
                yield pd.DataFrame({"shingle": value[n > 2].view(np.int64), "n": n[n > 2]})

    counts = docs.select("text").mapInPandas(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counts.where("n > 20").orderBy(F.desc("n"), "shingle").limit(COMMON).toPandas()
    value = rows["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(value)
    return value[order], rows["n"].to_numpy(np.int64)[order]


def _signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, n shingles, the set's 128-bit name (h1, h2), and the shingles at which it looks for similar sets."""
    common, times = _common_shingles(docs, words)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for _, s in _batched_sets(batch["text"].tolist(), words):
                n = len(s)
                head = s
                if len(common) and n:
                    at = np.minimum(np.searchsorted(common, s), len(common) - 1)
                    often = common[at] == s
                    if often.any():
                        head = np.concatenate([s[~often], s[often][np.lexsort((s[often], times[at[often]]))]])
                names = np.array([s.sum(dtype=np.uint64), _mixed(s).sum(dtype=np.uint64)], np.uint64).view(np.int64)
                rows.append((n, *names.tolist(), head[: _head(n, percent)].view(np.int64) if n else np.zeros(0, np.int64)))
            out = pd.DataFrame(rows, columns=["n", "h1", "h2", "head"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return docs.select("doc_id", "text").mapInPandas(sign, "doc_id long, n long, h1 long, h2 long, head array<long>")


def _with_partners(met: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """(region, doc_id, n) of the regions in which documents have to look for similar ones.

    ``met`` has (region, doc_id, shared), ``sizes`` (doc_id, least, n), the sizes of a document's smallest and
    largest set, which differ if its doc_id stands on several texts. Similar documents meet at more than ``spare``
    shingles (see _head; the smaller has at least percent / 100 of the other's). So a document that meets others at
    fewer has no similar one, and each may leave out the regions that it shares least, up to half of ``spare``:
    what two similar documents leave out is never all that they share.
    """
    regions_of = Window.partitionBy("doc_id")
    least_first = regions_of.orderBy("shared", "region").rowsBetween(Window.unboundedPreceding, 0)
    sums = met.join(sizes, "doc_id").select("*", F.sum("shared").over(regions_of).alias("all"), F.sum("shared").over(least_first).alias("so_far"))
    kept = sums.withColumn("spare", F.expr(f"least * {percent} div 100 div 20")).where("all > spare AND 2 * so_far > spare")
    # Sizes of similar documents lie in the same band or in neighbouring ones.
    band = lambda n: F.floor(F.log(n) / (math.log(100 / percent) + 1e-6))
    banded = kept.select("region", "doc_id", "n", F.explode(F.sequence(band("least"), band("n"))).alias("band"))
    held = banded.groupBy("region", "band").agg(F.count("*").alias("members"))
    around = held.select("region", F.explode(F.expr("sequence(band - 1, band + 1)")).alias("band"), "members")
    several = around.groupBy("region", "band").agg(F.sum("members").alias("members")).where("members > 1")
    return banded.join(several, ["region", "band"]).select("region", "doc_id", "n").distinct()


def _without_nested(regions: DataFrame) -> DataFrame:
    """``regions`` (region, doc_id, n) without those that lie wholly in the first region of their own pivot."""
    first = regions.groupBy(F.col("doc_id").alias("region")).agg(F.min("region").alias("outer"))
    inner = regions.join(first.where("outer <> region"), "region").select("region", "outer", "doc_id")
    held = regions.select(F.col("region").alias("outer"), "doc_id", F.lit(1).alias("held"))
    nested = inner.join(held, ["outer", "doc_id"], "left").groupBy("region").agg(F.count("*").alias("all"), F.count("held").alias("held")).where("held = all")
    return regions.join(nested.select("region"), "region", "left_anti")


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` with their texts compressed, which halves what is shuffled."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        press = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "packed": [press((t or "").encode("utf-8", "replace")) for t in batch["text"]]})

    return docs.mapInPandas(pack, "doc_id long, packed binary")


def _link_parts(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Join each (region, part) of rows (region, part, doc_id, packed) within itself: (region, doc_id, root, near).

    ``root`` is a document of the part that doc_id is connected with, ``near`` whether it is connected with the region's pivot.
    """

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple] = []
        found: list[tuple] = []

        def close() -> None:
            if held:
                region, ids, up = held[0][0], np.array([h[2] for h in held]), link_region([h[3] for h in held], percent)
                pivot = np.flatnonzero(ids == region)
                near = up == up[pivot[0]] if len(pivot) else np.zeros(len(ids), bool)
                found.extend(zip([region] * len(ids), ids.tolist(), ids[up].tolist(), near.tolist(), strict=True))
                held.clear()

        for batch in batches:
            keys = zip(batch["region"].tolist(), batch["part"].tolist(), batch["doc_id"].tolist(), strict=True)
            texts = [zstandard.decompress(x).decode() for x in batch["packed"]]
            for key, (_, s) in zip(keys, _batched_sets(texts, words), strict=True):
                if held and held[0][:2] != key[:2]:
                    close()
                held.append((*key, s))
            yield pd.DataFrame(found, columns=["region", "doc_id", "root", "near"])
            found.clear()
        close()
        yield pd.DataFrame(found, columns=["region", "doc_id", "root", "near"])

    dealt = rows.select("region", "part", "doc_id", "packed").repartition("region", "part").sortWithinPartitions("region", "part")
    return dealt.mapInPandas(link, "region long, doc_id long, root long, near boolean")


def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id long, text).

    Two documents are linked when their shingle sets have a Jaccard similarity of ``percent`` or more. The
    component is the smallest doc_id reachable over links, the document's own included. Documents without
    words are alone. Rows that repeat a doc_id count as one document with all their links; a NULL doc_id is
    alone and its component NULL.
    """
    docs = docs.select("doc_id", "text")
    signed = settled(_signatures(docs, words, percent))
    classes = signed.where("n > 0 AND doc_id IS NOT NULL").groupBy("n", "h1", "h2").agg(F.min("doc_id").alias("first"))
    # Both uses of heads need both of its columns, so Spark shuffles it once.
    heads = signed.join(classes.select(F.col("first").alias("doc_id")).distinct(), "doc_id").select("doc_id", F.explode("head").alias("shingle")).repartition("shingle")
    pivots = heads.groupBy("shingle").agg(F.min("doc_id").alias("region"), F.max("doc_id").alias("last")).where("region < last")
    met = settled(heads.join(pivots, "shingle").groupBy("region", "doc_id").agg(F.count("*").alias("shared")))
    sizes = signed.where("n > 0").groupBy("doc_id").agg(F.min("n").alias("least"), F.max("n").alias("n"))
    regions = settled(_without_nested(settled(_with_partners(met, sizes, percent))))
    parts = regions.groupBy("region").agg(F.ceil(F.sum("n") / PART).alias("parts"))
    members = regions.join(parts, "region").withColumn("part", F.expr("pmod(xxhash64(doc_id), parts)"))
    large = members.where("parts > 1")
    # The pivot goes to every part of its region.
    dealt = members.where("doc_id <> region OR parts = 1").select("region", "part", "doc_id").union(
        large.where("doc_id = region").select("region", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "doc_id")
    )
    linked = settled(_link_parts(dealt.join(_packed(docs), "doc_id"), words, percent))
    links = linked.select("doc_id", "root")
    far = settled(linked.where("NOT near").join(large.select("region", "doc_id", "n", "part", "parts"), ["region", "doc_id"]))
    if not far.isEmpty():
        # Documents that the pivot doesn't connect meet all parts of their region, a share of them at a time.
        shares = far.groupBy("region").agg(F.ceil(F.sum("n") / PART).alias("shares"))
        few = far.join(shares, "region").withColumn("share", F.expr("pmod(xxhash64(doc_id, 1), shares)"))
        guests = few.select("region", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("at"), "share", "shares", "doc_id")
        hosts = large.join(shares, "region").select("region", F.col("part").alias("at"), F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), "shares", "doc_id")
        again = guests.union(hosts).distinct().select("region", (F.col("at") * F.col("shares") + F.col("share")).alias("part"), "doc_id")
        links = links.union(_link_parts(again.join(_packed(docs), "doc_id"), words, percent).select("doc_id", "root"))
    same = signed.join(classes, ["n", "h1", "h2"]).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    found = components(links.toDF("a", "b").union(same).where("a <> b"))
    return signed.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )
