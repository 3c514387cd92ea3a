"""Segment scorecards, statistical tests and sensitivity jobs over review-eligible orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.common import conform
from orderlens.functions.reviews import is_low
from orderlens.operators import rollups as U
from orderlens.operators import segments as G
from orderlens.operators import stats as ST
from orderlens.plans.common import clean, tables

SCORECARD_COLS = (
    "orders bigint, delayed_rate double, mean_delay_days double, review_orders bigint, mean_score double, "
    "low_rate double, score_gap double, score_rank int"
)

ORDER_COLS = ["order_id", "is_delivery_eligible", "delay_days", "is_review_eligible", "selected_review_score"]


def state_scorecard(spark: SparkSession, data_dir: str, min_orders: int = 30) -> DataFrame:
    t = tables(spark, data_dir)
    c = clean(spark, data_dir)
    members = c.select(*ORDER_COLS, "customer_id").join(t.shoppers.select("customer_id", "customer_state"), "customer_id", "left")
    card = G.scorecard(members, "customer_state", G.overall_mean_score(c), min_orders)
    return conform(card, "customer_state string, " + SCORECARD_COLS)


def _line_members(spark: SparkSession, data_dir: str, label_col) -> tuple[DataFrame, DataFrame]:
    t = tables(spark, data_dir)
    c = clean(spark, data_dir)
    lines = U.enrich_line_categories(U.distinct_lines(t.order_lines), t.products, t.category_names)
    labels = lines.select("order_id", label_col.alias("_label")).distinct()
    return c, c.select(*ORDER_COLS).join(labels, "order_id", "inner")


def category_scorecard(spark: SparkSession, data_dir: str, min_orders: int = 30) -> DataFrame:
    label = F.coalesce(F.col("product_category_name_english"), F.col("product_category_name"), F.lit("unknown"))
    c, members = _line_members(spark, data_dir, label)
    card = G.scorecard(members.withColumnRenamed("_label", "category"), "category", G.overall_mean_score(c), min_orders)
    return conform(card, "category string, " + SCORECARD_COLS)


def seller_scorecard(spark: SparkSession, data_dir: str, min_orders: int = 30) -> DataFrame:
    # Sellers come straight from the lines: the product and category joins add nothing to a
    # (order, seller) pair, so they are left out of this plan.
    t = tables(spark, data_dir)
    c = clean(spark, data_dir)
    lines = U.distinct_lines(t.order_lines)
    labels = lines.select("order_id", "seller_id").distinct()
    members = c.select(*ORDER_COLS).join(labels, "order_id", "inner")
    # The clean table holds one row per order, so a semi join counts each order with lines once.
    with_lines = c.join(lines.select("order_id"), "order_id", "left_semi")
    card = G.scorecard(members, "seller_id", G.overall_mean_score(with_lines), min_orders)
    return conform(card, "seller_id string, " + SCORECARD_COLS)


def segment_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    c = clean(spark, data_dir).filter(F.col("is_review_eligible") == 1).select("order_id", "customer_id")
    lines = U.enrich_line_categories(U.distinct_lines(t.order_lines), t.products, t.category_names)
    on_lines = c.join(lines.select("order_id", "seller_id", "product_category_name"), "order_id", "inner")
    seller = G.group_size_profile(on_lines, "seller_id", "seller")
    category = G.group_size_profile(on_lines.filter(F.col("product_category_name").isNotNull()), "product_category_name", "category")
    state = G.group_size_profile(
        c.join(t.shoppers.select("customer_id", "customer_state"), "customer_id", "inner").filter(F.col("customer_state").isNotNull()),
        "customer_state",
        "state",
    )
    return conform(
        seller.unionByName(category).unionByName(state),
        "dimension string, groups bigint, groups_10 bigint, groups_20 bigint, groups_30 bigint, groups_50 bigint, "
        "q25 double, q50 double, q75 double, q90 double",
    )


def _review_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(spark, data_dir).filter(F.col("is_review_eligible") == 1)


def delay_score_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _review_eligible(spark, data_dir).select("delay_days", F.col("selected_review_score").alias("score"))
    return conform(ST.spearman(s, "delay_days", "score"), "n bigint, rho double, p_value double, ci_low double, ci_high double")


def delay_low_score_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _review_eligible(spark, data_dir)
    out = ST.chi_square_2x2(s, F.col("delay_days") > 0, is_low(F.col("selected_review_score")))
    return conform(
        out,
        "n bigint, delayed_low bigint, delayed_not_low bigint, ontime_low bigint, ontime_not_low bigint, chi_square double, "
        "p_value double, cramers_v double",
    )


def delay_score_mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _review_eligible(spark, data_dir).select("delay_days", F.col("selected_review_score").alias("score"))
    return conform(
        ST.mann_whitney(s, F.col("delay_days") > 0, "score"),
        "n_delayed bigint, n_on_time bigint, u double, z double, p_value double, rank_biserial double",
    )


def low_score_rate_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _review_eligible(spark, data_dir)
    return conform(
        ST.rate_difference(s, F.col("delay_days") > 0, is_low(F.col("selected_review_score"))),
        "n1 bigint, x1 bigint, n0 bigint, x0 bigint, rate_difference double, diff_ci_low double, diff_ci_high double, "
        "risk_ratio double, rr_ci_low double, rr_ci_high double",
    )


def score_rule_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(
        G.score_rule_sensitivity(clean(spark, data_dir)),
        "score_rule string, band string, orders bigint, mean_score double, low_rate double, high_rate double",
    )


def _weight_band(col: str) -> F.Column:
    w = F.col(col)
    return (
        F.when(w.isNull(), F.lit("unknown"))
        .when(w < 500, F.lit("lt_500g"))
        .when(w < 2000, F.lit("500g_2kg"))
        .when(w < 10000, F.lit("2kg_10kg"))
        .otherwise(F.lit("ge_10kg"))
    )


def low_score_factor_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customer region, product category, seller, primary payment type and product
    attributes by how strongly their values separate low from other review scores."""
    t = tables(spark, data_dir)
    r = _review_eligible(spark, data_dir).select(
        "order_id", "customer_id", is_low(F.col("selected_review_score")).alias("is_low")
    )
    overall = r.agg(F.avg(F.col("is_low").cast("double"))).first()[0]
    lines = U.distinct_lines(t.order_lines).select("order_id", "product_id", "seller_id")
    prod = t.products.select("product_id", "product_category_name", "product_photos_qty", "product_weight_g")
    lp = lines.join(prod, "product_id", "left")
    region = r.join(t.shoppers.select("customer_id", "customer_state"), "customer_id", "left").select(
        F.lit("customer_state").alias("dimension"), F.coalesce("customer_state", F.lit("unknown")).alias("value"), "order_id", "is_low"
    )
    line_dims = lp.select(
        "order_id",
        F.explode(
            F.array(
                F.struct(F.lit("product_category").alias("dimension"), F.coalesce("product_category_name", F.lit("unknown")).alias("value")),
                F.struct(F.lit("seller").alias("dimension"), F.col("seller_id").alias("value")),
                F.struct(
                    F.lit("photos_qty").alias("dimension"),
                    F.coalesce(F.col("product_photos_qty").cast("string"), F.lit("unknown")).alias("value"),
                ),
                F.struct(F.lit("weight_band").alias("dimension"), _weight_band("product_weight_g").alias("value")),
            )
        ).alias("d"),
    ).select("order_id", "d.dimension", "d.value").distinct()
    line_members = line_dims.join(r.select("order_id", "is_low"), "order_id", "inner")
    pays = U.order_payments_rollup(U.distinct_payments(t.order_payments)).select("order_id", "primary_payment_type")
    payment = r.join(pays, "order_id", "left").select(
        F.lit("primary_payment_type").alias("dimension"), F.coalesce("primary_payment_type", F.lit("none")).alias("value"), "order_id", "is_low"
    )
    members = region.unionByName(line_members.select("dimension", "value", "order_id", "is_low")).unionByName(payment)
    return conform(
        G.factor_screen(members, overall),
        "dimension string, value string, orders bigint, low_orders bigint, low_rate double, rate_gap double, "
        "chi_square double, degrees_of_freedom int, cramers_v double, dimension_rank int",
    )
