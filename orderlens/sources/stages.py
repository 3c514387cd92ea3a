"""Dataset builds in stages: each writes a table, checks it as written and saves a report that the next one requires."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.common import conform, count_where
from orderlens.session import fresh_path
from orderlens.sources.csv_io import export_verified_csv
from orderlens.sources.reports import StageFailedError, require_passed, write_check_report

Check = tuple[str, bool, str]
PASSED, FAILED, REFUSED = "passed", "failed", "refused"


@dataclass(frozen=True)
class Stage:
    """``build`` makes the rows, ``rows`` counts how many there must be, ``checks`` adds (name, passed, detail) about the
    written table, and ``export`` is the schema of its key-sorted CSV copy, if it has one."""

    name: str
    key: tuple[str, ...]
    build: Callable[[], DataFrame]
    rows: Callable[[], int] | None = None
    checks: Callable[[DataFrame], list[Check]] | None = None
    export: str | None = None


def key_checks(stage: Stage, written: DataFrame) -> tuple[int, list[Check]]:
    """The table's size, and whether it has one row for each key and as many rows as it must."""
    missing = F.greatest(*[F.col(k).isNull().cast("int") for k in stage.key], F.lit(0)) > 0
    per_key = written.groupBy(*stage.key).agg(F.count("*").alias("n"))
    found = per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), count_where(F.col("n") > 1).alias("repeated"), count_where(missing).alias("missing")).first()
    checks = [("one_row_per_key", found["repeated"] == found["missing"] == 0, f"keys repeated: {found['repeated']}, NULL: {found['missing']}")]
    if stage.rows:
        wanted = stage.rows()
        checks.append(("row_count", found["rows"] == wanted, f"rows: {found['rows']}, expected: {wanted}"))
    return found["rows"], checks


def totals(source: DataFrame, columns: list[str]) -> Row:
    """How many rows there are, as ``rows``, and the sum of each column."""
    return source.agg(F.count(F.lit(1)).alias("rows"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns]).first()


def total_checks(written: DataFrame, source: Row, columns: dict[str, str], tolerance: float = 0.01) -> list[Check]:
    """Whether sums of ``written`` columns come within ``tolerance`` of the ``source`` totals they map to."""
    ours = totals(written, list(columns))
    return [(f"total_{a}", abs(ours[a] - source[b]) <= tolerance, f"table: {ours[a]}, source: {source[b]}") for a, b in columns.items()]


def run_stage(spark: SparkSession, stage: Stage, store: str) -> tuple[str, int]:
    """Write, check, report and export one table below ``store``; a table that exists isn't overwritten."""
    path = table_path(store, stage.name)
    stage.build().write.parquet(path)
    written = spark.read.parquet(path)
    rows, checks = key_checks(stage, written)
    if stage.checks:
        checks += stage.checks(written)
    report = write_check_report(spark.createDataFrame(checks, "check_name string, passed boolean, detail string"), report_path(store, stage.name))
    if report["passed"] and stage.export:
        export_verified_csv(conform(written, stage.export), f"{store}/csv/{stage.name}", list(stage.key))
    return PASSED if report["passed"] else FAILED, rows


def table_path(store: str, name: str) -> str:
    return f"{store.rstrip('/')}/tables/{name}"


def report_path(store: str, name: str) -> str:
    return f"{store.rstrip('/')}/reports/{name}.json"


def release(spark: SparkSession, stages: list[Stage], store: str) -> DataFrame:
    """Run ``stages`` in turn: one whose predecessor has no report, or one that failed, is refused and writes nothing."""
    found, before = [], None
    for i, stage in enumerate(stages, 1):
        try:
            if before:
                require_passed(spark, report_path(store, before))
            status, rows = run_stage(spark, stage, store)
        except (FileNotFoundError, StageFailedError):
            status, rows = REFUSED, 0
        found.append((i, stage.name, status, rows))
        before = stage.name
    return spark.createDataFrame(found, "stage_order int, stage string, status string, rows_written bigint")


def built(spark: SparkSession, stage: Stage, store: str | None = None) -> DataFrame:
    """One table on its own, with all steps of its stage; an error if a check fails."""
    store = store or fresh_path(spark, stage.name)
    run_stage(spark, stage, store)
    require_passed(spark, report_path(store, stage.name))
    return spark.read.parquet(table_path(store, stage.name))
