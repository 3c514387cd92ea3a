"""Staged dataset builds: every stage checked as written, and none started after one that failed."""

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from orderlens.plans import audit, datasets, reviews
from orderlens.session import read_text
from orderlens.sources import tables as T
from orderlens.sources.reports import StageFailedError
from orderlens.sources.stages import Stage, built, release, report_path, run_stage, table_path

NAMES = ["selected_reviews", "clean_orders", "order_analysis", "order_item_analysis"]


def test_release_of_dirty_sources_passes_and_gives_the_builds_rows(spark, data_root, tmp_path):
    t, store = T.load(spark, f"{data_root}/odd"), str(tmp_path / "release")
    found = datasets.release_datasets(spark, t, store).collect()
    jobs = [reviews.select_order_reviews, datasets.build_clean_orders, datasets.build_order_analysis, datasets.build_order_item_analysis]
    assert [tuple(r) for r in found] == [(i, n, "passed", job(spark, f"{data_root}/odd").count()) for i, (n, job) in enumerate(zip(NAMES, jobs, strict=True), 1)]
    alone = datasets.build_order_analysis(spark, f"{data_root}/odd")
    table = spark.read.parquet(table_path(store, "order_analysis")).select(*[F.col(f.name).cast(f.dataType) for f in alone.schema])
    assert table.exceptAll(alone).isEmpty() and alone.exceptAll(table).isEmpty()
    checks = {c["check_name"] for c in json.loads(read_text(spark, report_path(store, "order_analysis")))["checks"]}
    assert checks == {"one_row_per_key", "row_count", "total_items_price_total", "total_items_freight_total", "total_payment_total"}
    assert spark.read.option("header", True).csv(f"{store}/csv/clean_orders").count() == found[1]["rows_written"]


def test_a_repeated_order_fails_its_stage_and_stops_the_rest(spark, data_root, tmp_path):
    t, store = T.load(spark, f"{data_root}/odd"), str(tmp_path / "release")
    orders = t.purchase_orders
    twice = replace(t, purchase_orders=orders.union(orders.orderBy("order_id").limit(1)))
    found = datasets.release_datasets(spark, twice, store).collect()
    assert [r["status"] for r in found] == ["passed", "failed", "refused", "refused"]
    assert [r["rows_written"] > 0 for r in found] == [True, True, False, False]
    assert not (tmp_path / "release/tables/order_analysis").exists() and not (tmp_path / "release/csv/clean_orders").exists()


def test_wrong_totals_and_missing_reports(spark, tmp_path):
    rows = spark.createDataFrame([(1, 2.0), (2, 3.5)], "id int, price double")
    good = Stage("good", ("id",), lambda: rows)
    short = Stage("short", ("id",), lambda: rows.limit(1), rows.count)
    with pytest.raises(StageFailedError):
        built(spark, short, str(tmp_path / "a"))
    run_stage(spark, good, str(tmp_path / "b"))
    with pytest.raises(Exception, match="(?i)exists"):
        run_stage(spark, good, str(tmp_path / "b"))
    assert [r["status"] for r in release(spark, [short, good], str(tmp_path / "c")).collect()] == ["failed", "refused"]


def test_raw_report_is_saved(spark, data_root, tmp_path):
    path = str(tmp_path / "raw.json")
    rows = {r["check_name"]: r["passed"] for r in audit.raw_quality_report(spark, f"{data_root}/sf0.001", path).collect()}
    saved = json.loads(read_text(spark, path))
    assert saved["passed"] == rows.pop("overall") and {c["check_name"]: c["passed"] for c in saved["checks"]} == rows
