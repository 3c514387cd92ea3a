"""Assembled datasets: clean orders, order analysis, line analysis and the older fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import orders as O
from orderlens.functions.common import flag
from orderlens.functions.reviews import is_valid_score
from orderlens.operators import reviews as R
from orderlens.operators import rollups as U

REVIEW_REASONS = ("delivery_ineligible", "no_selected_review", "eligible")


def checked_join(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "left", cardinality: str = "many_to_one") -> DataFrame:
    """Equi-join that fails at run time unless the keys have the declared cardinality.

    The check is a per-key row count over the same hash partitioning and sort the join itself uses,
    so it adds no shuffle; a violating key raises an error inside the job instead of silently
    multiplying rows."""
    keys = [on] if isinstance(on, str) else list(on)
    if cardinality not in ("many_to_one", "one_to_one"):
        raise ValueError(f"unsupported cardinality {cardinality!r}")

    def guard(df: DataFrame, side: str) -> DataFrame:
        n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
        msg = f"{side} join keys {keys} are not unique ({cardinality})"
        keyed = F.lit(True)
        for k in keys:
            keyed = keyed & F.col(k).isNotNull()
        ok = F.when(keyed & (F.col("_key_rows") > 1), F.raise_error(F.lit(msg))).otherwise(F.lit(True))
        return df.withColumn("_key_rows", n).filter(ok).drop("_key_rows")

    if how in ("left", "left_outer", "inner", "left_semi", "left_anti"):
        # Right rows with a NULL key can never match in these joins; dropping them first keeps them
        # from piling up in one window partition.
        present = F.lit(True)
        for k in keys:
            present = present & F.col(k).isNotNull()
        right = right.filter(present)
    r = guard(right, "right")
    left_in = guard(left, "left") if cardinality == "one_to_one" else left
    return left_in.join(r, keys, how)


def clean_orders(orders: DataFrame, selected: DataFrame) -> DataFrame:
    """Every order with its delay, band, anomaly, eligibility and period columns and its selected
    review. Review counts and flags default to 0 for orders without a selected review; other
    review columns stay NULL."""
    sel = selected.select(
        "order_id",
        F.col("review_row_id").alias("selected_review_row_id"),
        F.col("review_id").alias("selected_review_id"),
        F.col("review_score").alias("selected_review_score"),
        F.col("selection_basis").alias("review_selection_basis"),
        F.col("review_record_count"),
        F.col("valid_review_count"),
        F.col("min_valid_score"),
        F.col("has_conflicting_scores"),
    )
    base = O.with_order_features(orders)
    out = base.join(sel, "order_id", "left")
    score = F.col("selected_review_score")
    eligible = (F.col("is_delivery_eligible") == 1) & is_valid_score(score)
    return (
        out.withColumn("review_record_count", F.coalesce(F.col("review_record_count"), F.lit(0)).cast("bigint"))
        .withColumn("valid_review_count", F.coalesce(F.col("valid_review_count"), F.lit(0)).cast("bigint"))
        .withColumn("has_multiple_reviews", flag(F.col("review_record_count") > 1))
        .withColumn("has_conflicting_scores", F.coalesce(F.col("has_conflicting_scores"), F.lit(0)).cast("int"))
        .withColumn("is_review_eligible", flag(eligible))
        .withColumn(
            "review_eligibility_reason",
            F.when(F.col("is_delivery_eligible") != 1, F.lit("delivery_ineligible"))
            .when(score.isNull(), F.lit("no_selected_review"))
            .when(~is_valid_score(score), F.lit("invalid_selected_review_score"))
            .otherwise(F.lit("eligible")),
        )
    )


def build_clean_orders(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    return clean_orders(orders, R.select_order_reviews(reviews))


def order_analysis(clean: DataFrame, items_rollup: DataFrame, payments_rollup: DataFrame) -> DataFrame:
    """One row per order: clean-order fields plus line and payment roll-ups and transit time.

    Both roll-ups are keyed by order_id and come out hash-partitioned on it, so the two left joins
    reuse that partitioning and only the order table is shuffled."""
    items = items_rollup.withColumnRenamed("price_sum", "items_price_total").withColumnRenamed("freight_sum", "items_freight_total")
    pays = payments_rollup.withColumnRenamed("payment_records", "payment_record_count")
    out = clean.join(items, "order_id", "left").join(pays, "order_id", "left")
    zero = F.lit(0)
    has_items = F.col("item_count").isNotNull()
    has_pay = F.col("payment_record_count").isNotNull()
    return (
        out.withColumn("has_items", flag(has_items))
        .withColumn("has_payments", flag(has_pay))
        .withColumn(
            "payment_difference",
            F.when(has_items & has_pay, F.col("payment_total") - F.col("items_total")),
        )
        .withColumn("item_count", F.coalesce(F.col("item_count"), zero).cast("bigint"))
        .withColumn("distinct_products", F.coalesce(F.col("distinct_products"), zero).cast("bigint"))
        .withColumn("distinct_sellers", F.coalesce(F.col("distinct_sellers"), zero).cast("bigint"))
        .withColumn("distinct_categories", F.coalesce(F.col("distinct_categories"), zero).cast("bigint"))
        .withColumn("items_price_total", F.coalesce(F.col("items_price_total"), F.lit(0).cast("decimal(22,2)")))
        .withColumn("items_freight_total", F.coalesce(F.col("items_freight_total"), F.lit(0).cast("decimal(22,2)")))
        .withColumn("items_total", F.coalesce(F.col("items_total"), F.lit(0).cast("decimal(23,2)")))
        .withColumn("payment_record_count", F.coalesce(F.col("payment_record_count"), zero).cast("bigint"))
        .withColumn("is_transit_eligible", flag(O.is_transit_eligible()))
        .withColumn("transit_days", O.transit_days())
    )


def build_order_analysis(orders: DataFrame, reviews: DataFrame, lines: DataFrame, payments: DataFrame, products: DataFrame, category_names: DataFrame) -> DataFrame:
    clean = build_clean_orders(orders, reviews)
    items = U.order_items_rollup(U.enrich_line_categories(U.distinct_lines(lines), products, category_names))
    pays = U.order_payments_rollup(U.distinct_payments(payments), with_gaps=False)
    return order_analysis(clean, items, pays)


def order_item_analysis(lines: DataFrame, orders: DataFrame, products: DataFrame, category_names: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Each distinct line of an existing order with category, translation, customer and delivery
    fields. Lines of missing orders are dropped by the inner join."""
    return line_analysis(U.distinct_lines(lines), orders, products, category_names, shoppers)


def line_analysis(lines: DataFrame, orders: DataFrame, products: DataFrame, category_names: DataFrame, shoppers: DataFrame) -> DataFrame:
    """``order_item_analysis`` of lines that don't repeat."""
    enriched = U.enrich_line_categories(lines, products, category_names)
    cust = shoppers.select("customer_id", "customer_unique_id", "customer_state")
    o = O.with_order_features(orders).select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "purchase_month",
        "is_delivery_eligible",
        "delay_days",
        "delay_category",
        "is_delayed",
        "has_date_anomaly",
        "is_primary_month",
    )
    return enriched.join(o, "order_id", "inner").join(cust, "customer_id", "left")


def with_order_measures(orders: DataFrame) -> DataFrame:
    """Orders with their purchase month and year, delivery time and timestamp lateness."""
    return (
        orders.withColumn("purchase_month", O.purchase_month())
        .withColumn("purchase_year", F.year(F.col(O.PURCHASE)))
        .withColumn("is_delivered", F.col("order_status") == F.lit(O.DELIVERED))
        .withColumn("delivery_days", O.delivery_days_since_purchase())
        .withColumn("is_late", O.is_late_timestamp())
    )


def legacy_order_fact(orders: DataFrame, shoppers: DataFrame, lines: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """The older order table: line money, payment sums, mean review score and timestamp lateness.

    Children stay NULL for orders without them. Every join is declared many-to-one and checked."""
    items = U.distinct_lines(lines).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.count_distinct("product_id").cast("bigint").alias("product_count"),
        F.sum("price").alias("price_total"),
        F.sum("freight_value").alias("freight_total"),
    ).withColumn("gmv", F.col("price_total") + F.col("freight_total"))
    pays = U.distinct_payments(payments).groupBy("order_id").agg(
        F.sum("payment_value").alias("payment_total"),
        F.count(F.lit(1)).alias("payment_count"),
        F.max("payment_installments").alias("max_installments"),
    )
    revs = R.order_review_means(reviews)
    cust = shoppers.select("customer_id", "customer_unique_id", "customer_state")
    fact = checked_join(orders, cust, "customer_id", "left")
    fact = checked_join(fact, items, "order_id", "left")
    fact = checked_join(fact, pays, "order_id", "left")
    fact = checked_join(fact, revs, "order_id", "left")
    return with_order_measures(fact)


def legacy_item_fact(lines: DataFrame, products: DataFrame, category_names: DataFrame, order_fact: DataFrame) -> DataFrame:
    """The older line table: every distinct line with product attributes, English category and its
    order's fields. Lines whose order is missing are kept with NULL order fields."""
    prod = products.select(
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )
    trans = category_names.select(
        "product_category_name", F.col("product_category_name_english").alias("product_category_english")
    )
    of = order_fact.select(
        "order_id",
        "order_status",
        "purchase_month",
        "purchase_year",
        "customer_unique_id",
        "customer_state",
        "is_delivered",
        "is_late",
        "review_score_mean",
    )
    out = checked_join(U.distinct_lines(lines), prod, "product_id", "left")
    out = checked_join(out, trans, "product_category_name", "left")
    return checked_join(out, of, "order_id", "left")


def sliced_order_lines(lines: DataFrame, orders: DataFrame, shoppers: DataFrame, years=None, states=None, statuses=None) -> DataFrame:
    """Lines of orders passing year, state and status filters.

    Filters flow one way: customers and dates select orders, orders select lines (a semi-join).
    Nothing about lines feeds back into the order selection."""
    o = orders.select("order_id", "customer_id", "order_status", F.year(F.col(O.PURCHASE)).alias("purchase_year"))
    cust = shoppers.select("customer_id", "customer_state")
    o = o.join(cust, "customer_id", "inner" if states else "left")
    if years:
        o = o.filter(F.col("purchase_year").isin(*years))
    if states:
        o = o.filter(F.col("customer_state").isin(*states))
    if statuses:
        o = o.filter(F.col("order_status").isin(*statuses))
    o = o.select("order_id", "purchase_year", "customer_state", "order_status")
    return U.distinct_lines(lines).join(o, "order_id", "inner")
