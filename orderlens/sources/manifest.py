"""File manifests: size and SHA-256 digest of each data file, computed by the executors.

SHA-256 needs the bytes of a file in order. Small files are read whole, each by one task. Spark cuts large files into blocks,
which are kept as pieces in the shared folder; then one task after another carries on a file's digest over its next part,
all files side by side. So neither the memory nor the bytes that a task reads grow with a file.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import settled_copy
from orderlens.sources import digests

#: Files above this size are hashed in parts of about this size, which are made of pieces.
PART_BYTES, PIECE_BYTES = 128 << 20, 4 << 20
#: Spark's line reader unpacks files with these endings, so they are read whole (up to 2 GB).
PACKED = r"\.(bz2|deflate|gz|lz4|snappy|zst)$"
BOM = b"\xef\xbb\xbf"


def file_manifest(spark: SparkSession, places: str | list[str], pattern: str = "*.parquet") -> DataFrame:
    """One row per file matching ``pattern`` at or below ``places`` (files or folders): base name, size and upper-case
    SHA-256."""

    def read(kind: str, **options: str) -> DataFrame:
        found = spark.read.format(kind).options(pathGlobFilter=pattern, recursiveFileLookup="true", **options).load(places)
        large = (F.col("_metadata.file_size") > PART_BYTES) & ~F.col("_metadata.file_name").rlike(PACKED)
        return found.withColumn("large", large & F.lit(digests.can_continue()))

    files = read("binaryFile")
    name = F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name")
    whole = files.where("NOT large").select(name, F.col("length").alias("size_bytes"), F.upper(F.sha2(F.col("content"), 256)).alias("sha256"))
    large = files.where("large").select(name, "length", "_metadata.file_path").collect()
    if not large:
        return whole
    lines = read("text", lineSep="\n").where("large").select("_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary"))
    found = _digests(lines, {r["file_path"]: r["length"] for r in large})
    rows = [(r["file_name"], r["length"], found[r["file_path"]]) for r in large]
    return whole.unionByName(spark.createDataFrame(rows, "file_name string, size_bytes bigint, sha256 string"))


def _digests(lines: DataFrame, sizes: dict[str, int]) -> dict[str, str]:
    """The digest of each file in ``sizes``, from its lines with the starts of their blocks."""
    numbers = {path: n for n, path in enumerate(sizes)}
    part_bytes, piece_bytes = PART_BYTES, PIECE_BYTES
    pieces = settled_copy(
        lines.mapInArrow(lambda rows: _pieces(rows, numbers, part_bytes, piece_bytes), "file int, part int, block bigint, at bigint, size bigint, content binary")
    )
    read = {r["file"]: r["size"] for r in pieces.groupBy("file").agg(F.sum("size").alias("size")).collect()}
    # Lines come without a byte order mark before the first and without the line break after the last.
    left_out = {n: sizes[path] - read.get(n, 0) for path, n in numbers.items()}
    if odd := [path for path, n in numbers.items() if left_out[n] not in (0, 1, len(BOM), len(BOM) + 1)]:
        raise OSError(f"files changed while they were read: {odd}")
    states = {n: digests.add(digests.begin(), BOM if left_out[n] >= len(BOM) else b"") for n in numbers.values()}
    for part in sorted(r["part"] for r in pieces.select("part").distinct().collect()):
        dealt = pieces.where(F.col("part") == part).repartitionById(len(sizes), "file").sortWithinPartitions("block", "at")
        carried = dealt.select("file", "content").mapInArrow(lambda rows, states=dict(states): _carry_on(rows, states), "file int, state binary")
        states |= {r["file"]: bytes(r["state"]) for r in carried.collect()}
    ends = {n: b"\n" if left_out[n] in (1, len(BOM) + 1) else b"" for n in states}
    return {path: digests.finish(digests.add(states[n], ends[n])).hex().upper() for path, n in numbers.items()}


def _pieces(batches: Iterator[pa.RecordBatch], numbers: dict[str, int], part_bytes: int, piece_bytes: int) -> Iterator[pa.RecordBatch]:
    """Put the lines of each block together again, with the line breaks between them."""

    def piece(path: str, block: int, at: int, content: bytearray) -> pa.RecordBatch:
        row = {"file": numbers[path], "part": at // part_bytes, "block": block, "at": at, "size": len(content), "content": bytes(content)}
        types = {"file": pa.int32(), "part": pa.int32(), "content": pa.binary()}
        return pa.record_batch({k: pa.array([v], types.get(k, pa.int64())) for k, v in row.items()})

    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for (path, block), lines in groupby(rows, key=itemgetter(0, 1)):
        at, content, first = block, bytearray(), block == 0
        for _, _, line in lines:
            content += line if first else b"\n" + line
            first = False
            if len(content) >= piece_bytes:
                yield piece(path, block, at, content)
                at, content = at + len(content), bytearray()
        if content:
            yield piece(path, block, at, content)


def _carry_on(batches: Iterator[pa.RecordBatch], states: dict[int, bytes]) -> Iterator[pa.RecordBatch]:
    """The states of the digests after the given pieces, which come in order."""
    after = {}
    for batch in batches:
        for file, content in zip(batch["file"].to_pylist(), batch["content"], strict=True):
            after[file] = digests.add(after.get(file, states[file]), content.as_py())
    yield pa.record_batch({"file": pa.array(list(after), pa.int32()), "state": pa.array(list(after.values()), pa.binary())})
