"""Sales, customer and dashboard-measure jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import orders as O
from orderlens.functions.common import conform, count_where, ratio
from orderlens.operators import customers as C
from orderlens.operators import datasets as D
from orderlens.operators import metrics as M
from orderlens.operators import reviews as R
from orderlens.operators import rollups as U
from orderlens.operators.relational import top_k
from orderlens.plans.common import order_fact, tables
from orderlens.sources.stages import Stage, built


def category_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    out = M.category_contribution(U.distinct_lines(t.order_lines), t.purchase_orders, t.products, t.category_names, t.order_reviews)
    return conform(out, "category string, orders bigint, gmv decimal(24,2), avg_item_value double, avg_review_score double")


def delivery_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return conform(
        M.delivery_experience(t.purchase_orders, t.order_reviews),
        "delivery_status string, orders bigint, avg_delivery_days double, avg_review_score double, low_score_pct double",
    )


def sales_kpis_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    money = U.distinct_lines(t.order_lines).groupBy("order_id").agg((F.sum("price") + F.sum("freight_value")).alias("gmv"))
    return conform(
        M.sales_kpis(D.with_order_measures(t.purchase_orders).join(money, "order_id", "left"), ["purchase_month"]),
        "purchase_month string, delivered_orders bigint, delivered_gmv decimal(24,2), average_order_value double",
    )


def _lines_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    lines = U.enrich_line_categories(U.distinct_lines(t.order_lines), t.products, t.category_names)
    return lines.withColumnRenamed("product_category_name_english", "category_english")


def item_gmv_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _lines_with_category(spark, data_dir)
    return conform(M.item_gmv(f, ["category_english"]), "category_english string, item_gmv decimal(24,2), lines bigint")


def top_categories(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    f = _lines_with_category(spark, data_dir)
    g = M.item_gmv(f.filter(F.col("category_english").isNotNull()), ["category_english"])
    out = top_k(g, [F.col("item_gmv").desc(), F.col("category_english").asc()], k)
    return conform(out, "rank int, category_english string, item_gmv decimal(24,2)")


def top_states(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    f = order_fact(spark, data_dir).filter(F.col("customer_unique_id").isNotNull())
    g = M.sales_kpis(f, ["customer_state"])
    out = top_k(g, [F.col("delivered_gmv").desc(), F.col("customer_state").asc()], k)
    return conform(out, "rank int, customer_state string, delivered_gmv decimal(24,2), delivered_orders bigint")


def repeat_customer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(
        M.repeat_customer_kpis(order_fact(spark, data_dir), ["customer_state"]),
        "customer_state string, delivered_customers bigint, repeat_customers bigint, repeat_rate double",
    )


def late_delivery_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(
        M.late_delivery_kpis(D.with_order_measures(tables(spark, data_dir).purchase_orders), ["purchase_month"]),
        "purchase_month string, late_orders bigint, orders_with_promise bigint, late_rate double, avg_delivery_days double",
    )


def review_score_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    scored = t.purchase_orders.join(R.order_review_means(t.order_reviews), "order_id", "left")
    return conform(
        M.review_score_kpis(D.with_order_measures(scored), ["purchase_month"]),
        "purchase_month string, average_review_score double, late_order_review_score double, on_time_order_review_score double",
    )


def monthly_gmv_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return conform(
        M.monthly_gmv_growth(t.purchase_orders, U.distinct_lines(t.order_lines)),
        "month_start date, orders bigint, gmv decimal(24,2), avg_order_value double, growth_pct double",
    )


def state_late_rate(spark: SparkSession, data_dir: str, min_orders: int = 30) -> DataFrame:
    return conform(
        M.state_late_rate(order_fact(spark, data_dir), min_orders),
        "customer_state string, delivered_orders bigint, late_orders bigint, orders_with_promise bigint, late_rate double",
    )


def rfm_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    stage = Stage("rfm_customers", ("customer_unique_id",), lambda: C.rfm_customers(t.purchase_orders, t.shoppers, U.distinct_lines(t.order_lines)))
    return conform(
        built(spark, stage),
        "customer_unique_id string, recency_days int, frequency bigint, monetary decimal(22,2)",
    )


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    m = C.rfm_measures(t.purchase_orders, t.shoppers, U.distinct_lines(t.order_lines))
    return conform(
        C.rfm_segments(m),
        "customer_unique_id string, last_purchase timestamp_ntz, frequency bigint, monetary decimal(24,2), r_score int, "
        "f_score int, m_score int, rfm_score string, segment string",
    )


def top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    t = tables(spark, data_dir)
    rfm = C.rfm_customers(t.purchase_orders, t.shoppers, U.distinct_lines(t.order_lines))
    return conform(
        C.top_customers(rfm, k),
        "rank int, customer_unique_id string, frequency bigint, monetary decimal(22,2), recency_days int",
    )


def hot_seller_delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller and purchase month: lines, orders, delivered and late shares.

    One seller holds about a tenth of all lines. Lines are first reduced to (seller, month, order)
    with map-side partial aggregation, so the hot seller's rows are combined inside every task
    before the shuffle, and the final per-(seller, month) groups hold one row per order."""
    t = tables(spark, data_dir)
    o = t.purchase_orders.select(
        "order_id",
        O.purchase_month().alias("purchase_month"),
        O.is_delivered().alias("_delivered"),
        F.coalesce(O.is_late_timestamp(), F.lit(False)).alias("_late"),
    )
    lines = U.distinct_lines(t.order_lines).select("order_id", "seller_id")
    per_order = lines.join(o, "order_id", "inner").groupBy("seller_id", "purchase_month", "order_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.max("_delivered").alias("_delivered"), F.max("_late").alias("_late")
    )
    g = per_order.groupBy("seller_id", "purchase_month").agg(
        F.sum("_lines").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
        count_where(F.col("_delivered")).alias("delivered_orders"),
        count_where(F.col("_late")).alias("late_orders"),
    ).withColumn("late_share", ratio(F.col("late_orders"), F.col("delivered_orders")))
    return conform(
        g,
        "seller_id string, purchase_month string, lines bigint, orders bigint, delivered_orders bigint, late_orders bigint, late_share double",
    )


def approx_persons_by_month(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct purchasing persons per month with HyperLogLog++ sketches (fixed-size
    state per group, merged across tasks), capped by the exact order count."""
    t = tables(spark, data_dir)
    o = t.purchase_orders.select("customer_id", O.purchase_month().alias("purchase_month"))
    x = o.join(t.shoppers.select("customer_id", "customer_unique_id"), "customer_id", "inner")
    g = x.groupBy("purchase_month").agg(
        F.count(F.lit(1)).alias("orders"), F.approx_count_distinct("customer_unique_id", rsd).alias("_approx")
    )
    return conform(g.withColumn("persons_approx", F.least(F.col("_approx"), F.col("orders"))), "purchase_month string, orders bigint, persons_approx bigint")


QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_transit_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate transit-day quantiles from mergeable quantile sketches; each returned value is
    an observed value whose rank error is at most about 1/accuracy of the count."""
    o = tables(spark, data_dir).purchase_orders.filter(O.is_transit_eligible())
    d = O.transit_days_raw()
    wide = o.agg(
        F.percentile_approx(d, list(QUANTILES), accuracy).alias("_q"),
        F.count(F.lit(1)).alias("orders"),
    )
    arr = F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("_q").alias("v"))
    out = wide.select(F.explode(arr).alias("z"), "orders").select(
        F.col("z.q").alias("q"), F.col("z.v").alias("transit_days_q"), "orders"
    )
    return conform(out, "q double, transit_days_q double, orders bigint")
