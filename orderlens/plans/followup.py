"""Jobs on repeat purchases, late handovers to the carrier, and examples of order shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.common import conform
from orderlens.plans.common import tables


def customer_repeat_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between a person's consecutive delivered orders, as a distribution per state of the later one."""
    t = tables(spark, data_dir)
    bought = t.purchase_orders.where("order_status = 'delivered'").join(t.shoppers, "customer_id").select("customer_unique_id", "customer_state", "order_id", "order_purchase_timestamp")
    # Most people buy once; only the others need their purchases in order.
    again = bought.groupBy("customer_unique_id").count().where("count > 1").select("customer_unique_id")
    order = Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp", "order_id")
    day = F.to_date("order_purchase_timestamp")
    gaps = bought.join(again, "customer_unique_id").withColumn("days", F.date_diff(day, F.lag(day).over(order))).where("days IS NOT NULL")
    # Whole days are few, so exact quantiles need one row for each state and number of days.
    spread = gaps.groupBy("customer_state", "days").agg(F.count("*").alias("n"))
    quantiles = [F.expr(f"percentile(days, {q / 100}, n)").alias(f"q{q}") for q in (25, 50, 75, 90)]
    found = spread.groupBy("customer_state").agg(F.sum("n").alias("intervals"), (F.sum(F.col("days") * F.col("n")) / F.sum("n")).alias("mean_days"), *quantiles)
    persons = gaps.groupBy("customer_state").agg(F.count_distinct("customer_unique_id").alias("persons"))
    return conform(
        found.join(persons, "customer_state"),
        "customer_state string, intervals bigint, persons bigint, mean_days double, q25 double, q50 double, q75 double, q90 double",
    )


def seller_late_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller, how many orders reach the carrier after the shipping limit and how many delayed deliveries follow."""
    t = tables(spark, data_dir)
    dates = ("order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date")
    orders = t.purchase_orders.where("order_status = 'delivered'").dropna(subset=list(dates)).select("order_id", *dates)
    limits = t.order_lines.groupBy("order_id", "seller_id").agg(F.min("shipping_limit_date").alias("first_limit"))
    late, delayed = F.col(dates[0]) > F.col("first_limit"), F.to_date(dates[1]) > F.to_date(dates[2])
    found = limits.join(orders, "order_id").groupBy("seller_id").agg(
        F.count("*").alias("orders"),
        F.count_if(late).alias("late_handovers"),
        (F.count_if(late) / F.count("*")).alias("late_handover_rate"),
        F.count_if(delayed).alias("delayed_orders"),
        F.count_if(delayed & late).alias("delayed_after_late_handover"),
        F.count_if(delayed & ~late).alias("delayed_after_timely_handover"),
    )
    return conform(
        found,
        "seller_id string, orders bigint, late_handovers bigint, late_handover_rate double, delayed_orders bigint, "
        "delayed_after_late_handover bigint, delayed_after_timely_handover bigint",
    )


def order_shape_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of eight order shapes the order with the smallest id that shows it, NULL if none does."""
    t = tables(spark, data_dir)
    lines = t.order_lines.distinct().join(t.products.select("product_id", "product_category_name"), "product_id", "left")
    many = lambda c: F.coalesce(F.min(c) < F.max(c), F.lit(False))
    items = lines.groupBy("order_id").agg(F.count("*").alias("items"), many("seller_id").alias("sellers"), many("product_category_name").alias("categories"))
    payments = t.order_payments.distinct().groupBy("order_id").agg(F.count("*").alias("payments"), many("payment_type").alias("types"))
    shaped = t.purchase_orders.select("order_id").join(items, "order_id", "left").join(payments, "order_id", "left")
    cases = {
        "single_item_single_payment": "items = 1 AND payments = 1",
        "multiple_items": "items > 1",
        "multiple_sellers": "sellers",
        "multiple_payment_records": "payments > 1",
        "multiple_payment_types": "types",
        "multiple_categories": "categories",
        "missing_payment": "payments IS NULL",
        "missing_item": "items IS NULL",
    }
    firsts = shaped.agg(*[F.min(F.when(F.expr(rule), F.col("order_id"))).alias(name) for name, rule in cases.items()])
    return firsts.select(F.explode(F.array(*[F.struct(F.lit(n).alias("case_name"), F.col(n).alias("order_id")) for n in cases])).alias("c")).select("c.*")
