"""Which version of a stored table set holds: a small numbered file for each switch, the last of which counts.

A file gets its number by a rename once it is complete, so a stop at any moment leaves the version before in place.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from orderlens.session import file_names, read_text, rename, write_text

FOLDER = "_versions"


def _numbers(spark: SparkSession, store: str) -> list[int]:
    names = file_names(spark, f"{store}/{FOLDER}")
    return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json"))


def current(spark: SparkSession, store: str) -> dict | None:
    """What the last switch said, or None before the first."""
    numbers = _numbers(spark, store)
    return json.loads(read_text(spark, f"{store}/{FOLDER}/{numbers[-1]:08}.json")) if numbers else None


def switch(spark: SparkSession, store: str, content: dict) -> None:
    """Make ``content`` hold from now on. Raises if another writer has switched at the same moment."""
    number = max(_numbers(spark, store), default=0) + 1
    path = f"{store}/{FOLDER}/{number:08}"
    write_text(spark, f"{path}.new", json.dumps(content, sort_keys=True))
    if not rename(spark, f"{path}.new", f"{path}.json"):
        raise RuntimeError(f"{store} was changed by another writer; version {number} isn't published")
