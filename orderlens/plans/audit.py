"""Reconciliation and check-report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.common import conform
from orderlens.operators import datasets as D
from orderlens.operators import metrics as M
from orderlens.operators import quality as Q
from orderlens.operators import reconcile as RC
from orderlens.operators import rollups as U
from orderlens.plans import delivery as PD
from orderlens.plans import quality as PQ
from orderlens.plans.common import analysis, clean, tables
from orderlens.schemas import REFERENCES
from orderlens.session import fresh_path, settled_copy
from orderlens.sources.reports import write_check_report


def money_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    out = RC.money_control_totals(analysis(spark, data_dir), U.distinct_lines(t.order_lines), U.distinct_payments(t.order_payments))
    return conform(out, "total_name string, raw_total decimal(24,2), derived_total decimal(24,2), difference decimal(25,2), passed boolean")


def payment_difference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(
        RC.payment_difference_audit(analysis(spark, data_dir)),
        "matched bigint, overpaid bigint, underpaid bigint, missing_side bigint, min_abs_gap double, median_abs_gap double, max_abs_gap double",
    )


def row_invariant_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(RC.check_invariants(clean(spark, data_dir), RC.clean_order_rules()), "rule string, violations bigint")


def clean_orders_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(RC.clean_orders_summary(clean(spark, data_dir)), "metric string, value double")


def analysis_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the order and line analysis tables, as (metric, value) rows."""
    t = tables(spark, data_dir)
    ia = D.order_item_analysis(t.order_lines, t.purchase_orders, t.products, t.category_names, t.shoppers)
    return conform(RC.analysis_dataset_summary(analysis(spark, data_dir), ia, t.shoppers), "metric string, value double")


def delivery_metric_set(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Delivery and review headline metrics as (metric_name, value) rows."""
    c = D.build_clean_orders(orders, reviews)
    return Q.union_all(
        [
            RC.to_metrics(M.delivery_population(c)),
            RC.to_metrics(M.delay_summary(c)),
            RC.to_metrics(M.review_population(c)),
            RC.to_metrics(M.review_summary(c), "review_"),
        ]
    )


def _reshuffled(df: DataFrame, offset: int) -> DataFrame:
    """The same rows spread round-robin over a different number of partitions than the scan gave
    them (the session's shuffle partition count plus ``offset``), so a rerun sees other partition
    boundaries and row orders while keeping the cluster's full parallelism."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n + offset)


def reconcile_metrics(spark: SparkSession, data_dir: str, tolerance: float = 0.0) -> DataFrame:
    """Rerun stability: the headline metrics computed from the tables as read, against a rerun
    from a differently partitioned copy of the same tables. A deterministic build passes every
    metric."""
    t = tables(spark, data_dir)
    expected = delivery_metric_set(t.purchase_orders, t.order_reviews)
    actual = delivery_metric_set(_reshuffled(t.purchase_orders, 1), _reshuffled(t.order_reviews, 3))
    return conform(RC.reconcile_metrics(expected, actual, tolerance), "metric_name string, expected double, actual double, passed boolean")


def diff_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun comparison of the order analysis table: the build from the tables as read against a
    rebuild from differently partitioned inputs; a deterministic build gives all zeros."""
    t = tables(spark, data_dir)
    left = D.build_order_analysis(t.purchase_orders, t.order_reviews, t.order_lines, t.order_payments, t.products, t.category_names)
    right = D.build_order_analysis(
        _reshuffled(t.purchase_orders, 1),
        _reshuffled(t.order_reviews, 3),
        _reshuffled(t.order_lines, 5),
        _reshuffled(t.order_payments, 7),
        t.products,
        t.category_names,
    )
    cols = ["order_id", "items_price_total", "items_freight_total", "items_total", "payment_total", "payment_difference",
            "item_count", "single_category", "primary_payment_type", "delay_days", "delay_hours_raw", "transit_days",
            "selected_review_score", "review_eligibility_reason"]
    return conform(
        RC.diff_tables(left.select(*cols), right.select(*cols), ["order_id"]),
        "column_name string, left_only_rows bigint, right_only_rows bigint, mismatched_rows bigint",
    )


#: The share of orders that may break each rule about the order of an order's dates.
MOST_ANOMALIES = 0.05


def raw_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw-data audit as named pass/fail checks with a detail text each."""
    t = tables(spark, data_dir).as_dict()
    checks = []
    prof = PQ.table_profile(spark, data_dir)
    checks.append(prof.select(
        F.concat(F.lit("profile:"), "table_name").alias("check_name"),
        # Copies of whole rows are dropped by the builds; other rows that share a key are not.
        ((F.col("key_null_rows") == 0) & (F.col("key_repeat_rows") <= F.col("duplicate_rows"))).alias("passed"),
        F.concat_ws(" ", F.concat(F.lit("rows="), F.col("row_count")), F.concat(F.lit("duplicate_rows="), F.col("duplicate_rows")),
                    F.concat(F.lit("key_repeat_rows="), F.col("key_repeat_rows"))).alias("detail"),
    ))
    for c, col, p, pc in REFERENCES:
        s, _ = Q.foreign_key_audit(t[c], col, t[p], pc, f"{c}.{col}")
        checks.append(s.select(
            F.concat(F.lit("orphans:"), "relationship").alias("check_name"),
            (F.col("orphan_rate") <= 0.01).alias("passed"),
            F.concat(F.lit("orphan_rows="), F.col("orphan_rows")).alias("detail"),
        ))
    anomalies = PQ.date_anomaly_counts(spark, data_dir)
    most = F.lit(MOST_ANOMALIES * t["purchase_orders"].count())
    checks.append(anomalies.select(
        F.concat(F.lit("date_rule:"), "rule").alias("check_name"),
        (F.col("orders") <= most).alias("passed"),
        F.concat(F.lit("orders="), F.col("orders")).alias("detail"),
    ))
    cov = PD.monthly_coverage(spark, data_dir)
    checks.append(cov.agg(F.count(F.lit(1)).alias("m"), F.min("purchase_month").alias("lo"), F.max("purchase_month").alias("hi")).select(
        F.lit("coverage:months").alias("check_name"),
        (F.col("m") > 0).alias("passed"),
        F.concat_ws(" ", F.concat(F.lit("months="), F.col("m")), F.col("lo"), F.col("hi")).alias("detail"),
    ))
    rc = PQ.table_row_counts(spark, data_dir)
    checks.append(rc.select(
        F.concat(F.lit("rows:"), "table_name").alias("check_name"),
        (F.col("rows") > 0).alias("passed"),
        F.concat(F.lit("rows="), F.col("rows")).alias("detail"),
    ))
    return Q.union_all(checks)


def raw_quality_report(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    """Every raw-data check with its verdict, plus an ``overall`` row that passes only when all do.

    The checks are saved as one report at ``report``, by default a new file below the shared folder, which the
    next stage can require to have passed."""
    checks = settled_copy(raw_quality_checks(spark, data_dir))
    write_check_report(checks, report or fresh_path(spark, "raw-quality") + ".json")
    # The overall row comes from the same pass over the checks: a window over all checks (a fixed
    # number of rows set by the code, not by the data) adds the verdict, and the first check also
    # emits the overall row. A union with a separate aggregate would run every audit twice.
    every = Window.partitionBy()
    w = checks.select(
        "*",
        F.bool_and("passed").over(every).alias("_all"),
        F.count(F.lit(1)).over(every).alias("_n"),
        F.row_number().over(Window.orderBy("check_name")).alias("_i"),
    )
    own = F.struct("check_name", "passed", "detail")
    total = F.struct(F.lit("overall").alias("check_name"), F.col("_all").alias("passed"), F.concat(F.lit("checks="), F.col("_n")).alias("detail"))
    rows = w.select(F.explode(F.when(F.col("_i") == 1, F.array(own, total)).otherwise(F.array(own))).alias("_r")).select("_r.*")
    return conform(rows, "check_name string, passed boolean, detail string")
