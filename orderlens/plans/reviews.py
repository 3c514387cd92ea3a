"""Review selection jobs and review-table audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.common import conform, count_where
from orderlens.functions.reviews import is_valid_score
from orderlens.operators import reviews as R
from orderlens.operators.relational import merge_single_rows
from orderlens.plans.common import tables
from orderlens.plans.datasets import dataset_stages
from orderlens.sources.stages import built


def select_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest valid review per order, with the basis of the choice and audit counts, as written and checked against the source."""
    return conform(
        built(spark, dataset_stages(tables(spark, data_dir))["selected_reviews"]),
        "order_id string, review_row_id bigint, review_id string, review_score int, selection_basis string, "
        "review_record_count bigint, valid_review_count bigint, min_valid_score int, has_conflicting_scores int",
    )


def review_audit_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(
        R.review_audit(tables(spark, data_dir).order_reviews),
        "order_id string, total_reviews bigint, valid_reviews bigint, invalid_reviews bigint, distinct_valid_scores bigint, "
        "min_valid_score int, max_valid_score int, latest_score int, latest_band string, min_band string, "
        "selection_basis string, has_missing_answer_time int",
    )


def unresolved_review_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(
        R.unresolved_ties(tables(spark, data_dir).order_reviews),
        "order_id string, review_answer_timestamp timestamp_ntz, review_creation_date timestamp_ntz, review_id string, "
        "review_rows bigint, distinct_scores bigint",
    )


def review_selection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = R.selection_basis(R.review_order_stats(tables(spark, data_dir).order_reviews)).filter(F.col("valid_reviews") > 0)
    return conform(R.selection_summary(stats), "section string, value string, orders bigint")


def review_selection_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = tables(spark, data_dir).order_reviews
    return conform(R.selection_integrity(R.select_order_reviews(reviews), reviews),
                   "selected_rows bigint, orders_selected_twice bigint, selections_missing_from_raw bigint, "
                   "invalid_selected_scores bigint, orders_with_valid_review bigint, coverage_matches boolean")


def review_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    r = tables(spark, data_dir).order_reviews
    per = r.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("review_score").alias("scores"),
    )
    out = per.agg(
        F.count(F.lit(1)).alias("reviewed_orders"),
        count_where(F.col("n") > 1).alias("orders_with_multiple_reviews"),
        count_where(F.col("scores") > 1).alias("orders_with_conflicting_scores"),
        F.coalesce(F.max("n"), F.lit(0)).alias("max_reviews_per_order"),
    )
    return conform(out, "reviewed_orders bigint, orders_with_multiple_reviews bigint, orders_with_conflicting_scores bigint, max_reviews_per_order bigint")


def review_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    r = tables(spark, data_dir).order_reviews
    content = [c for c in r.columns if c != "review_row_id"]
    ids = r.groupBy("review_id").agg(F.count(F.lit(1)).alias("n"))
    dups = r.groupBy(*content).agg(F.count(F.lit(1)).alias("n"))
    base = r.agg(
        F.count(F.lit(1)).alias("review_rows"),
        count_where(F.col("review_score").isNull()).alias("missing_scores"),
        count_where(~is_valid_score(F.col("review_score"))).alias("invalid_scores"),
    )
    rep = ids.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repeated_review_id_rows"))
    dup = dups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("duplicate_rows"))
    out = merge_single_rows(base, rep, dup)
    return conform(out, "review_rows bigint, missing_scores bigint, invalid_scores bigint, repeated_review_id_rows bigint, duplicate_rows bigint")
