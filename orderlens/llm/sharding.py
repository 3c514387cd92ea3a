"""Documents written to shards of nearly equal size, with all copies of a text in one shard.

Copies of a text form a group that is never split. Groups stand in the order of a hash of their text, so a
shard is a stretch of that order and a random part of the corpus. A binary search finds the smallest capacity
with which the shards hold all groups; a greedy pass, which fills one shard after the other, checks each candidate.

The search doesn't need every group: it starts with the totals of ``CELLS`` ranges of hashes. A cut in a range of
several groups could fall anywhere in it or only at its ends, which gives a lower and an upper bound of the
capacity, and the few ranges that make them differ are looked at more finely until they agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.llm.storage import free_name, settled

#: Bits of the hash that tell the first ranges apart, and those that each closer look adds.
CELLS, FINER = 16, 8


class Cells:
    """Ranges of groups in order: ``first`` and ``last`` hash, ``size``, and the ``shift`` that made the range."""

    def __init__(self, table: pd.DataFrame):
        self.table = table.sort_values("first", ignore_index=True)
        self.ends = np.cumsum([0, *self.table["size"].tolist()], dtype=np.int64)
        self.open = (self.table["first"] != self.table["last"]).to_numpy(bool)
        self.total = int(self.ends[-1])

    def cuts(self, capacity: int, shards: int, anywhere: bool) -> list[int]:
        """Where the shards end when each takes all it can; ``anywhere`` allows cuts within ranges of several groups."""
        at, found = 0, []
        for _ in range(shards):
            full = int(np.searchsorted(self.ends, at + capacity, "right")) - 1
            inside = anywhere and full < len(self.open) and self.open[full]
            at = at + capacity if inside else max(at, int(self.ends[full]))
            found.append(at)
        return found

    def capacity(self, shards: int, anywhere: bool) -> int:
        """The smallest capacity with which the shards hold everything."""
        low, high = -(-self.total // shards), self.total
        while low < high:
            middle = (low + high) // 2
            if self.cuts(middle, shards, anywhere)[-1] >= self.total:
                high = middle
            else:
                low = middle + 1
        return low

    def undecided(self, shards: int) -> np.ndarray:
        """Which ranges of several groups must be looked at more finely: heavy ones first, then those where a cut could fall."""
        size = np.diff(self.ends)
        heavy = self.open & (size * 64 * shards > self.total)
        if heavy.any():
            return heavy
        least, most = self.cuts(self.capacity(shards, True), shards, False), self.cuts(self.capacity(shards, False), shards, True)
        reached = np.zeros(len(size), bool)
        for a, b in zip(least, most, strict=True):
            reached |= (self.ends[:-1] < b) & (self.ends[1:] > a)
        return self.open & reached

    def even_cuts(self, shards: int) -> list[int]:
        """The last hash of each shard but the last one: of all cuts that keep to the smallest capacity, those nearest to equal shares."""
        capacity = self.capacity(shards, False)
        earliest = [self.total]
        for _ in range(shards - 1):
            earliest.append(int(self.ends[np.searchsorted(self.ends, earliest[-1] - capacity)]))
        at, found = 0, []
        for left in range(shards, 1, -1):
            share = at + (self.total - at) / left
            low, high = np.searchsorted(self.ends, earliest[left - 1]), np.searchsorted(self.ends, at + capacity, "right") - 1
            near = int(np.clip(np.searchsorted(self.ends, share), low, high))
            if near > low and share - self.ends[near - 1] < self.ends[near] - share:
                near -= 1
            at = int(self.ends[near])
            found.append(int(self.table["last"][near - 1]) if near else -(1 << 63))
        return found


def _cells(sizes: DataFrame, shift: int) -> pd.DataFrame:
    found = sizes.groupBy(F.shiftright("hash", shift)).agg(F.min("hash").alias("first"), F.max("hash").alias("last"), F.sum("size").alias("size"))
    return found.select("first", "last", "size").toPandas().assign(shift=shift)


def find_cuts(sizes: DataFrame, shards: int) -> list[int]:
    """Hashes that end the shards but the last, for ``sizes`` (hash, size): rows of equal hash stay together.

    What reaches Spark's driver is bounded by the number of ranges, whatever the number of rows.
    """
    cells = Cells(_cells(sizes, 64 - CELLS))
    while cells.total and (undecided := cells.undecided(shards)).any():
        shift = int(cells.table["shift"][undecided].max())
        now = undecided & (cells.table["shift"] == shift).to_numpy(bool)
        wanted = pd.DataFrame({"range": cells.table["first"][now].to_numpy("int64") >> shift})
        rows = sizes.join(F.broadcast(sizes.sparkSession.createDataFrame(wanted)), F.shiftright("hash", shift) == F.col("range"), "left_semi")
        cells = Cells(pd.concat([cells.table[~now], _cells(rows, max(0, shift - FINER))]))
    return cells.even_cuts(shards) if cells.total else []


def write_shards(docs: DataFrame, path: str, shards: int = 16) -> DataFrame:
    """Write ``docs`` (doc_id, text and others) below ``path``, a folder ``shard=k`` for each shard, and read them back.

    The largest shard is as small as it can be while rows of equal text share a shard; a row takes the UTF-8 bytes
    of its text and one more. NULL counts as an empty text. Adds ``shard`` (from 0) and ``slot``, a row's place in
    its shard (from 0); columns of these names are replaced. With fewer texts than shards, some shards are empty.
    """
    docs = docs.drop("shard", "slot")
    text = F.coalesce("text", F.lit(""))
    digest, place = free_name(docs, "text_hash"), free_name(docs, "place")
    hashed = docs.withColumn(digest, F.xxhash64(text))
    cuts = find_cuts(settled(hashed.select(F.col(digest).alias("hash"), (F.octet_length(text) + 1).cast("long").alias("size"))), shards)
    shard = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<long>"), lambda cut: cut < F.col(digest)))
    order = ["shard", digest, "doc_id"]
    rows = hashed.withColumn("shard", shard).repartitionByRange(*order).sortWithinPartitions(*order).drop(digest).withColumn(place, F.monotonically_increasing_id())
    rows.write.partitionBy("shard").parquet(path)
    return read_shards(docs.sparkSession, path, rows.schema, place)


def read_shards(spark: SparkSession, path: str, schema: StructType, place: str = "place") -> DataFrame:
    """The rows of ``write_shards`` with their slots. ``place`` numbers rows in order, with gaps between written parts."""
    stored = spark.read.schema(schema).parquet(path)
    part = F.shiftright(place, 33)
    parts = stored.groupBy("shard", part.alias("part")).agg(F.min(place).alias("start"), F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(F.col("shard").alias("in_shard"), F.col("part").alias("in_part"), (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("start")).alias("offset"))
    # One row for each written file, so small enough to send everywhere.
    found = stored.join(F.broadcast(offsets), (F.col("shard") == F.col("in_shard")) & (part == F.col("in_part")))
    return found.select(*[stored[c] for c in stored.columns if c not in (place, "shard")], "shard", (F.col(place) + F.col("offset")).alias("slot"))
