"""Web archives (.warc.zst) with one compressed frame for each record and a shared dictionary.

The dictionary is built from a sample of the pages and leads every archive in a skippable frame, so an
archive can be read alone, from any record on. Pages with equal payloads are stored once; the others
are revisit records that refer to the first.
"""

from __future__ import annotations

import hashlib
import io
import struct
import time
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import hashed_share, settled

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES, SAMPLE_PAGES, SAMPLE_BYTES = 65_536, 1000, 16_384
#: Payload bytes after which a task begins another archive, and the smallest payload that is stored once.
ARCHIVE_BYTES, LEAST_SHARED = 256_000_000, 100
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """A response record, or a revisit without payload if ``first`` names the page that holds it."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if first is not None else head + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if first is not None:
        lines += [f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {REVISIT}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(samples: list[bytes]) -> bytes:
    """A Zstandard dictionary from records; empty if they are too few or too short for one."""
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, samples)) // 8), samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def read_archive(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive, from its start."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't start with a dictionary frame")
    dictionary = stream.read(size)
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    lines = io.BufferedReader(reader.stream_reader(stream, read_across_frames=True), 1 << 20)
    while lines.readline():
        headers = {}
        while line := lines.readline().strip():
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = lines.read(int(headers["Content-Length"]))
        lines.read(4)
        yield headers, block


def write_archives(pages: DataFrame, path: str) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) to archives below ``path``; returns their files and record counts.

    NULL html is an empty payload, a NULL url an empty address. Of pages with equal payloads of at least
    ``LEAST_SHARED`` bytes the one with the smallest page_id holds the payload. Each task writes files of its
    own under new names, and only those of tasks that ended well are returned.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", body.alias("payload"), F.sha2(body, 256).alias("digest"))
    shared = keyed.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    # Computed beforehand, so that the join isn't tied to the aggregate's partitions and Spark can split a payload with very many copies.
    shared = settled(shared.where("n > 1").select("digest", "first"))
    rows = keyed.join(shared, "digest", "left").withColumn("first", F.expr("nullif(first, page_id)"))
    date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
    some = hashed_share(pages, "page_id", SAMPLE_PAGES).select("page_id", "url", F.substring(body, 1, SAMPLE_BYTES).alias("payload")).toPandas()
    dictionary = build_dictionary([record(None if pd.isna(i) else int(i), u, bytes(p), "0" * 64, None, date) for i, u, p in some.itertuples(index=False)])

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = _store(path)
        compress = zstandard.ZstdCompressor(level=6, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None).compress
        done, out, name, held, records = [], None, "", 0, 0
        store.create_dir(folder, recursive=True)
        for batch in batches:
            number = lambda x: None if pd.isna(x) else int(x)
            for page_id, url, payload, digest, first in batch[["page_id", "url", "payload", "digest", "first"]].itertuples(index=False):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    out, held, records = store.open_output_stream(f"{folder}/{name}", compression=None), 0, 0
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                out.write(compress(record(number(page_id), url, bytes(payload), digest, number(first), date)))
                held, records = held + len(payload), records + 1
                if held >= ARCHIVE_BYTES:
                    out.close()
                    done.append((f"{path}/{name}", records))
                    out = None
        if out is not None:
            out.close()
            done.append((f"{path}/{name}", records))
        yield pd.DataFrame(done, columns=["file", "records"])

    return settled(rows.mapInPandas(write, "file string, records long"))


def read_archives(spark: SparkSession, files: DataFrame) -> DataFrame:
    """The records of archives (column file): page_id, payload_bytes, payload_digest, record_type, refers_to and payload (NULL for revisits).

    A response's digest is computed from the payload read.
    """

    def page(value: str | None) -> int | None:
        number = (value or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        table = lambda rows: pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})
        for batch in batches:
            for file in batch["file"]:
                store, inner = _store(file)
                rows, held = [], 0
                with store.open_input_stream(inner, compression=None) as stream:
                    for headers, block in read_archive(stream):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        whole = headers["WARC-Type"] == "response"
                        size = int(head.rpartition(b"Content-Length: ")[2])
                        digest = hashlib.sha256(payload).hexdigest() if whole else headers["WARC-Payload-Digest"].removeprefix("sha256:")
                        rows.append((page(headers["WARC-Record-ID"]), len(payload) if whole else size, digest, headers["WARC-Type"], page(headers.get("WARC-Refers-To")), payload if whole else None))
                        held += len(payload)
                        if held > 16_000_000 or len(rows) >= 10_000:
                            yield table(rows)
                            rows, held = [], 0
                yield table(rows)

    kinds = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return files.select("file").repartition(max(1, files.count())).mapInPandas(read, kinds)
