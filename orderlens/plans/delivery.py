"""Delivery-delay and review-score jobs over the clean order table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions import orders as O
from orderlens.functions.common import conform, flag
from orderlens.operators import metrics as M
from orderlens.plans.common import analysis, clean, tables


def reviews_by_delay_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """How review scores change with delivery delay, per delay band."""
    return conform(
        M.reviews_by_delay_band(clean(spark, data_dir)),
        "delay_category string, orders bigint, score_sum bigint, mean_score double, low_orders bigint, low_rate double, "
        "high_orders bigint, high_rate double, score_1 bigint, score_2 bigint, score_3 bigint, score_4 bigint, score_5 bigint",
    )


def delivery_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(
        M.delivery_population(clean(spark, data_dir)),
        "total_orders bigint, delivered_orders bigint, delivery_eligible_orders bigint, delivered_not_eligible bigint",
    )


def delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(
        M.delay_summary(clean(spark, data_dir)),
        "eligible_orders bigint, delayed_orders bigint, on_time_orders bigint, delayed_rate double, mean_delay_days double, "
        "mean_delay_when_delayed double, median_delay_days double",
    )


def delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(
        M.delay_distribution(clean(spark, data_dir)),
        "delay_category string, severity_rank int, orders bigint, denominator bigint, share double",
    )


def transit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    o = tables(spark, data_dir).purchase_orders
    t = o.withColumn("is_transit_eligible", flag(O.is_transit_eligible())).withColumn("transit_days", O.transit_days())
    return conform(M.transit_summary(t), "transit_orders bigint, mean_transit_days double, median_transit_days double")


def delivery_anomaly_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(
        M.delivery_anomaly_sensitivity(clean(spark, data_dir)),
        "sample_scope string, orders bigint, delayed_orders bigint, delayed_rate double, mean_delay_days double",
    )


def review_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(
        M.review_population(clean(spark, data_dir)),
        "total_orders bigint, orders_with_valid_score bigint, review_eligible_orders bigint, delivery_eligible_not_review_eligible bigint",
    )


def review_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(M.review_distribution(clean(spark, data_dir)), "review_score int, orders bigint, denominator bigint, share double")


def review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(
        M.review_summary(clean(spark, data_dir)),
        "orders bigint, mean_score double, low_orders bigint, low_rate double, high_orders bigint, high_rate double",
    )


def review_anomaly_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(
        M.review_anomaly_sensitivity(clean(spark, data_dir)),
        "sample_scope string, orders bigint, mean_score double, low_orders bigint, low_rate double, high_orders bigint, high_rate double",
    )


def delivery_days_score_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(M.delivery_days_score_grid(clean(spark, data_dir)), "delivery_days bigint, review_score int, orders bigint")


def primary_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(
        M.primary_month_trend(clean(spark, data_dir)),
        "purchase_month string, is_boundary_month boolean, eligible_orders bigint, delayed_rate double, review_orders bigint, "
        "mean_score double, low_rate double, orders_change double",
    )


def continuous_delay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(M.continuous_delay_audit(clean(spark, data_dir)), "band string, orders bigint")


def case_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(M.case_exemplars(clean(spark, data_dir)), "case_name string, order_id string, delay_days int")


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(
        M.calendar_dimension(tables(spark, data_dir).purchase_orders), "day date, year int, month int, year_month string, orders bigint"
    )


def monthly_lifecycle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(
        M.monthly_lifecycle_counts(tables(spark, data_dir).purchase_orders),
        "month string, purchases bigint, approvals bigint, carrier_handoffs bigint, customer_deliveries bigint, estimated_deliveries bigint",
    )


def boundary_month_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(
        M.boundary_month_evidence(tables(spark, data_dir).purchase_orders),
        "purchase_month string, orders bigint, active_days bigint, calendar_days int, orders_per_active_day double, "
        "orders_per_calendar_day double, prev_month_orders bigint, next_month_orders bigint, is_boundary_month boolean",
    )


def monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(
        M.monthly_coverage(tables(spark, data_dir).purchase_orders),
        "purchase_month string, orders bigint, first_purchase timestamp_ntz, last_purchase timestamp_ntz, active_days bigint",
    )


def gmv_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(M.gmv_by_payment_type(analysis(spark, data_dir)), "primary_payment_type string, orders bigint, gmv decimal(24,2)")
