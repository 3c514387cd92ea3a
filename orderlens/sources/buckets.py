"""Keyed tables that are kept current batch by batch: rows lie in buckets of their key, and a batch rewrites only the
buckets that it touches.

New buckets are written beside the old ones and take their place in one step, so a reader never sees half a batch and
a stopped batch can simply be applied again. Old versions stay until the storage's own clean-up removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.session import settled_copy
from orderlens.sources import pointer

STATE, BUCKET = "state", "_bucket"


def read_buckets(spark: SparkSession, store: str, table: str = STATE, only: list[int] | None = None) -> DataFrame | None:
    """A table as of the last batch, or the given buckets of it; None before the first batch."""
    now = pointer.current(spark, store)
    if now is None:
        return None
    schema, places = StructType.fromJson(now["schemas"][table]), now["places"][table]
    paths = [f"{store}/{version}/{table}/{BUCKET}={b}" for b, version in places.items() if only is None or int(b) in only]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def update_buckets(
    new: DataFrame,
    store: str,
    key: str,
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
    derived: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
    buckets: int = 64,
    batch: int | None = None,
) -> list[int]:
    """Merge ``new`` rows into the state below ``store`` and return the buckets that were rewritten.

    ``merge`` gets the touched buckets' old rows (None at first) and the new ones, each with its bucket in ``_bucket``.
    If it returns that column, its rows must be dealt by it already and are written as they lie; otherwise they are dealt
    out here. Tables in ``derived`` are computed from what it returns and have ``key`` too. ``buckets`` holds from the first batch on: choose it so that one fits
    a few tasks. Batches numbered by ``batch`` are applied once: one that isn't newer than the last is left out.
    """
    spark = new.sparkSession
    now = pointer.current(spark, store) or {"buckets": buckets, "batch": None, "schemas": {}, "places": {}}
    if batch is not None and now["batch"] is not None and batch <= now["batch"]:
        return []

    def bucketed(rows: DataFrame) -> DataFrame:
        return rows.withColumn(BUCKET, F.pmod(F.xxhash64(key), F.lit(now["buckets"])).cast("int"))

    new = settled_copy(bucketed(new))
    touched = sorted(r[BUCKET] for r in new.select(BUCKET).distinct().collect())
    old = read_buckets(spark, store, STATE, touched)
    version, rows = f"v-{uuid.uuid4().hex[:12]}", merge(None if old is None else bucketed(old), new)
    for table, derive in {STATE: lambda state: state, **(derived or {})}.items():
        # Large buckets are written by several tasks and small ones together.
        found, path = derive(rows), f"{store}/{version}/{table}"
        dealt = found if BUCKET in found.columns else bucketed(found).hint("rebalance", BUCKET)
        dealt.write.partitionBy(BUCKET).parquet(path)
        found = found.drop(BUCKET)
        written = spark.read.schema(StructType([*found.schema.fields, *new.select(BUCKET).schema.fields])).parquet(path)
        filled = {str(r[BUCKET]): version for r in written.select(BUCKET).distinct().collect()}
        others = {b: v for b, v in now["places"].get(table, {}).items() if int(b) not in touched}
        now["places"][table], now["schemas"][table] = {**others, **filled}, found.schema.jsonValue()
        if table == STATE:
            rows = written.drop(BUCKET)
    pointer.switch(spark, store, {**now, "batch": now["batch"] if batch is None else batch})
    return touched
