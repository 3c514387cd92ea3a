"""All-or-nothing load of the seven source CSV files into typed Parquet tables.

Each source, a file or a folder of files, is parsed once into a staging folder. Only if no cell of any table was
rejected are the typed tables written and counted, and the new version takes effect in one step. Readers see either
the version before or the new one, never a mix. A load that was stopped leaves nothing that a rerun would read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlens.schemas import SPECS, TABLE_NAMES, TableSpec
from orderlens.session import delete_own, file_names
from orderlens.sources import pointer
from orderlens.sources.csv_io import SourceError, cast_cells, cast_with_rejects, check_header, listed_rejects, numbered, read_records, read_strings


def read_published(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A table of the version that holds now."""
    now = pointer.current(spark, target.rstrip("/"))
    if now is None:
        raise FileNotFoundError(f"nothing published under {target}")
    return spark.read.parquet(f"{target.rstrip('/')}/{now['version']}/{name}")


def _refuse_used(spark: SparkSession, target: str) -> None:
    """Stopped loads leave folders of versions that never took effect; anything else makes a target used."""
    foreign = [n for n in file_names(spark, target) if not n.startswith("v-") and n != pointer.FOLDER]
    if foreign or pointer.current(spark, target):
        raise FileExistsError(f"load target {target} is not empty; pass replace=True to publish a new version")


def _typed_table(parsed: DataFrame, path: str, spec: TableSpec) -> DataFrame:
    """The declared columns of parsed rows. A missing surrogate becomes the record's number in its source, so it is
    unique and rises along the files; rows that repeat a line key are copies and are kept once."""
    if spec.surrogate and spec.surrogate not in parsed.columns:
        parsed = numbered(parsed, path).withColumnRenamed("_line", spec.surrogate)
    typed = parsed.select(*spec.columns)
    return typed.dropDuplicates() if spec.dedupe_on_key else typed


def load_source_tables(spark: SparkSession, sources: dict[str, str], target: str, replace: bool = False) -> DataFrame:
    """Load all seven tables or none and report (table_name, rows_read, rows_loaded).

    ``sources`` maps each table name to its CSV file or folder. A non-empty target is refused unless ``replace``."""
    target = target.rstrip("/")
    if not replace:
        _refuse_used(spark, target)
    missing = [n for n in TABLE_NAMES if n not in sources]
    if missing:
        raise SourceError(f"no source file given for {missing}")
    headers = {n: check_header(spark, sources[n], SPECS[n]) for n in TABLE_NAMES}

    version = f"v-{uuid.uuid4().hex[:12]}"
    staging, parsing = f"{target}/{version}", f"{target}/{version}-parsed"
    read, loaded = {}, {}
    try:
        parsed = {}
        for n in TABLE_NAMES:
            cast_cells(read_records(spark, sources[n], headers[n]), SPECS[n]).write.parquet(f"{parsing}/{n}")
            parsed[n] = spark.read.parquet(f"{parsing}/{n}")
            found = parsed[n].agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.size("_rejects") > 0).alias("bad")).first()
            if found["bad"]:
                sample = listed_rejects(numbered(parsed[n], sources[n])).limit(5).collect()
                raise SourceError(f"{n}: unconvertible cells, for example {[tuple(r) for r in sample]}")
            read[n] = found["rows"]
        for n in TABLE_NAMES:
            typed, given = _typed_table(parsed[n], sources[n], SPECS[n]), Observation()
            typed.observe(given, F.count(F.lit(1)).alias("rows")).write.parquet(f"{staging}/{n}")
            loaded[n] = spark.read.parquet(f"{staging}/{n}").count()
            expected = given.get["rows"] if SPECS[n].dedupe_on_key else read[n]
            if loaded[n] != expected:
                raise SourceError(f"{n}: wrote {loaded[n]} rows, expected {expected}; version {version} not published")
        pointer.switch(spark, target, {"version": version, "tables": loaded})
    except Exception:
        delete_own(spark, staging)  # this run's unpublished version
        raise
    finally:
        delete_own(spark, parsing)  # this run's parsed sources
    return spark.createDataFrame([(n, read[n], loaded[n]) for n in TABLE_NAMES], "table_name string, rows_read bigint, rows_loaded bigint")


def validate_sources(spark: SparkSession, sources: dict[str, str]) -> DataFrame:
    """Dry run: header and cell checks for every table, writing nothing. Returns every reject."""
    frames = []
    for n in TABLE_NAMES:
        check_header(spark, sources[n], SPECS[n])
        frames.append(cast_with_rejects(read_strings(spark, sources[n], SPECS[n]), SPECS[n])[1])
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
