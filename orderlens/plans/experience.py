"""What goes with low scores, and how sellers stay: regression, comment words, rank sensitivity and cohorts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import orders as O
from orderlens.functions.common import conform, count_where, ratio
from orderlens.functions.reviews import is_low
from orderlens.operators import reviews as R
from orderlens.operators import rollups as U
from orderlens.operators.regression import logistic_regression
from orderlens.operators.segments import rank_sensitivity
from orderlens.plans.common import clean, tables
from orderlens.session import settled_copy

#: The normal quantile of a two-sided interval of 95%.
Z95 = 1.959964
#: The longest runs of letters, combining marks and decimal digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def low_score_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratios of a low score for delay, delivery time, order size and freight, each with the others held fixed.

    They show association, not cause. No rows if the orders don't determine them."""
    lines = U.distinct_lines(tables(spark, data_dir).order_lines)
    sizes = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"), (F.sum("price").cast("double") / 100).alias("price_hundreds"), (F.sum("freight_value").cast("double") / 100).alias("freight_hundreds")
    )
    orders = clean(spark, data_dir).where("is_review_eligible = 1").select(
        "order_id",
        is_low(F.col("selected_review_score")).cast("int").alias("low"),
        F.greatest("delay_days", F.lit(0)).alias("late_days"),
        F.date_diff(F.to_date(O.ACTUAL), F.to_date(O.PURCHASE)).alias("delivery_days"),
    )
    features = ["late_days", "delivery_days", "item_count", "price_hundreds", "freight_hundreds"]
    fit = logistic_regression(settled_copy(orders.join(sizes, "order_id").select("low", *features)), "low", features)
    rows = []
    if fit:
        for term, b, s in zip(fit.terms, fit.coefficients.tolist(), fit.errors.tolist(), strict=True):
            rows.append((term, math.exp(b), math.exp(b - Z95 * s), math.exp(b + Z95 * s), fit.rows))
    return spark.createDataFrame(rows, "term string, odds_ratio double, ci_low double, ci_high double, orders bigint")


def low_score_comment_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of the customers' comments, with how much more often than others it stands in those of low-scored orders."""
    reviews = tables(spark, data_dir).order_reviews
    text = reviews.select("order_id", "review_row_id", "review_comment_title", "review_comment_message")
    chosen = R.select_order_reviews(reviews).select("order_id", "review_row_id", is_low(F.col("review_score")).alias("low"))
    words = [F.coalesce(F.regexp_extract_all(F.lower(c), F.lit(f"({WORD})"), F.lit(1)), F.array().cast("array<string>")) for c in ("review_comment_title", "review_comment_message")]
    said = text.where("review_comment_title IS NOT NULL OR review_comment_message IS NOT NULL")
    comments = settled_copy(said.join(chosen, ["order_id", "review_row_id"]).select("low", F.array_union(*words).alias("words")))
    low_share = comments.agg(ratio(count_where(F.col("low")), F.count(F.lit(1)))).first()[0]
    found = comments.select("low", F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("comments"), count_where(F.col("low")).alias("low_comments"))
    share = ratio(F.col("low_comments"), F.col("comments"))
    return conform(
        found.withColumn("low_share", share).withColumn("lift", ratio(share, F.lit(low_share))),
        "word string, comments bigint, low_comments bigint, low_share double, lift double",
    )


def segment_rank_sensitivity(spark: SparkSession, data_dir: str, min_orders: int = 30) -> DataFrame:
    """How the score ranks of states, categories and sellers move when an order's lowest valid score replaces its latest."""
    t = tables(spark, data_dir)
    orders = settled_copy(clean(spark, data_dir).where("is_review_eligible = 1").select("order_id", "customer_id", F.col("selected_review_score").alias("latest"), F.col("min_valid_score").alias("minimum")))
    lines = U.distinct_lines(t.order_lines)
    category = F.coalesce(F.col("product_category_name_english"), F.col("product_category_name"), F.lit("unknown"))
    labels = {
        "category": U.enrich_line_categories(lines, t.products, t.category_names).select("order_id", category.alias("segment")).distinct(),
        "seller": lines.select("order_id", F.col("seller_id").alias("segment")).distinct(),
    }
    members = orders.join(t.shoppers.select("customer_id", F.col("customer_state").alias("segment")), "customer_id", "left").select(F.lit("state").alias("dimension"), "segment", "latest", "minimum")
    for dimension, of_orders in labels.items():
        members = members.union(orders.join(of_orders, "order_id").select(F.lit(dimension), "segment", "latest", "minimum"))
    return conform(
        rank_sensitivity(members, min_orders),
        "dimension string, segment string, review_orders bigint, latest_mean double, minimum_mean double, latest_rank int, minimum_rank int, rank_change int",
    )


def monthly_seller_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers by the month of their first sale: how many still sell in each later month, and how much of their first month's GMV remains."""
    t = tables(spark, data_dir)
    orders = t.purchase_orders.where("order_status = 'delivered'").select("order_id", F.trunc(O.PURCHASE, "month").alias("month"))
    gmv = F.sum(F.col("price") + F.col("freight_value"))
    monthly = settled_copy(U.distinct_lines(t.order_lines).join(orders, "order_id").groupBy("seller_id", "month").agg(gmv.alias("gmv")))
    first = monthly.groupBy("seller_id").agg(F.min("month").alias("cohort"))
    sales = monthly.join(first, "seller_id").groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_sellers"), F.sum("gmv").alias("gmv"))
    last = monthly.agg(F.max("month")).first()[0]
    # Months without sales have a row too; a cohort's size and base are those of its own month.
    months = F.explode(F.sequence("cohort", F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("month")
    grid = sales.where("month = cohort").select("cohort", F.col("active_sellers").alias("cohort_sellers"), F.col("gmv").alias("base"), months)
    found = grid.join(sales, ["cohort", "month"], "left").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        F.date_format("month", "yyyy-MM").alias("sale_month"),
        F.months_between("month", "cohort").alias("months_since_first"),
        "cohort_sellers",
        F.coalesce("active_sellers", F.lit(0)).alias("active_sellers"),
        F.coalesce("gmv", F.lit(0)).alias("gmv"),
        ratio(F.coalesce("gmv", F.lit(0)), F.col("base")).alias("gmv_retention"),
    )
    return conform(
        found,
        "cohort_month string, sale_month string, months_since_first int, cohort_sellers bigint, active_sellers bigint, gmv decimal(24,2), gmv_retention double",
    )
