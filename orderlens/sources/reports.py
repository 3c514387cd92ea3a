"""Check reports: named pass/fail checks saved as JSON for the next stage to require."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import exists, read_text, write_text


class StageFailedError(RuntimeError):
    """A report says that a stage didn't pass its checks."""


def write_check_report(checks: DataFrame, path: str) -> dict:
    """Save checks (check_name, passed, detail) with the overall verdict as one JSON document.

    The checks are aggregated by the executors into one row (names, verdicts and details are small
    and bounded by the number of checks), then written through Hadoop's file system."""
    row = checks.agg(
        F.coalesce(F.bool_and("passed"), F.lit(False)).alias("passed"),
        F.sort_array(F.collect_list(F.struct("check_name", "passed", "detail"))).alias("checks"),
    ).first()
    report = {"passed": bool(row["passed"]), "checks": [c.asDict() for c in row["checks"]]}
    write_text(checks.sparkSession, path, json.dumps(report, indent=2, sort_keys=True))
    return report


def require_passed(spark: SparkSession, path: str) -> dict:
    """Read a previous stage's report and fail unless it passed."""
    if not exists(spark, path):
        raise FileNotFoundError(f"check report {path} is missing")
    report = json.loads(read_text(spark, path))
    if not report.get("passed"):
        failed = [c["check_name"] for c in report.get("checks", []) if not c.get("passed")]
        raise StageFailedError(f"previous stage failed its checks: {failed}")
    return report
