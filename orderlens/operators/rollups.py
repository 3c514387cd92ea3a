"""Order-grain roll-ups of order lines and payments.

Lines and payments fan out per order, so each is reduced to one row per order before any join
(joining children directly multiplies rows). Repeated identical rows are dropped first. The
de-duplication is keyed by the whole row and the roll-up by order_id; each combines rows map-side
before its shuffle, so an order holding a large share of all lines is spread over many tasks by
the whole-row key and reaches the order-keyed shuffle already reduced to one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.common import flag


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop rows repeated in every column (a whole-row hash aggregate with map-side combining)."""
    return df.dropDuplicates()


def distinct_lines(order_lines: DataFrame) -> DataFrame:
    return distinct_rows(order_lines)


def distinct_payments(order_payments: DataFrame) -> DataFrame:
    return distinct_rows(order_payments)


def enrich_line_categories(lines: DataFrame, products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Add product category, English name, item_total and the two category flags to lines.

    ``category_names`` is a fixed-size lookup (it does not grow with orders); Spark broadcasts it
    from its size statistics. ``products`` grows with the data, so its join is left to the planner
    (sort-merge with AQE splitting the partitions of the few very popular products).
    """
    prod = products.select("product_id", "product_category_name", F.lit(True).alias("_has_product"))
    trans = category_names.select("product_category_name", "product_category_name_english")
    out = (
        lines.join(prod, "product_id", "left")
        .join(trans, "product_category_name", "left")
        .withColumn("item_total", F.col("price") + F.col("freight_value"))
        .withColumn("has_missing_category", flag(F.col("product_category_name").isNull()))
        .withColumn(
            "has_untranslated_category",
            flag(F.col("product_category_name").isNotNull() & F.col("product_category_name_english").isNull()),
        )
    )
    return out.drop("_has_product")


def order_items_rollup(enriched_lines: DataFrame) -> DataFrame:
    """Per order with lines: counts, sums, price statistics and category summary.

    Distinct counts are ``count_distinct``, which Spark plans as an aggregate keyed by (order,
    value) below the per-order one: an order with a very large share of all lines is then reduced
    across many tasks and never gathered into one in-memory set. The single category is the
    minimum of a one-value group. The mean price divides the exact decimal sum, so it does not
    depend on the order in which partial sums arrive."""
    cat = F.col("product_category_name")
    cat_en = F.col("product_category_name_english")
    return enriched_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.count_distinct("product_id").alias("distinct_products"),
        F.count_distinct("seller_id").alias("distinct_sellers"),
        F.count_distinct(cat).alias("_n_cats"),
        F.min(cat).alias("_cat"),
        F.min(cat_en).alias("_cat_en"),
        F.max(cat_en).alias("_last_cat_en"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("_n_price"),
        F.sum("freight_value").alias("freight_sum"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.max("has_missing_category").alias("any_missing_category"),
        F.max("has_untranslated_category").alias("any_untranslated"),
    ).select(
        "order_id",
        "item_count",
        "distinct_products",
        "distinct_sellers",
        F.col("_n_cats").cast("bigint").alias("distinct_categories"),
        flag(F.col("distinct_sellers") > 1).alias("has_multiple_sellers"),
        flag(F.col("distinct_products") > 1).alias("has_multiple_products"),
        flag(F.col("item_count") > 1).alias("has_multiple_items"),
        flag(F.col("_n_cats") > 1).alias("has_multiple_categories"),
        "price_sum",
        "freight_sum",
        (F.col("price_sum") + F.col("freight_sum")).alias("items_total"),
        "min_price",
        "max_price",
        (F.col("price_sum").cast("double") / F.col("_n_price")).alias("mean_price"),
        F.when(F.col("_n_cats") == 1, F.col("_cat")).alias("single_category"),
        F.when((F.col("_n_cats") == 1) & (F.col("_cat_en") == F.col("_last_cat_en")), F.col("_cat_en")).alias("single_category_english"),
        F.col("any_missing_category").cast("int").alias("any_missing_category"),
        F.col("any_untranslated").cast("int").alias("any_untranslated"),
    )


def payment_type_totals(payments: DataFrame) -> DataFrame:
    """Per (order, payment type): summed value, records and instalment maximum."""
    return payments.groupBy("order_id", "payment_type").agg(
        F.sum("payment_value").alias("type_value"),
        F.count(F.lit(1)).alias("type_records"),
        F.max("payment_installments").alias("type_max_installments"),
    )


def order_payments_rollup(payments: DataFrame, with_gaps: bool = True) -> DataFrame:
    """Per order with payments: records, total, types, instalments, flags and the primary type.

    The primary type is the one with the largest summed value, ties to the first in binary string
    order: ``min(struct(-value, type))`` picks it in the same aggregate, with no self-join. The
    sequence numbers of n records are exactly 1..n when they are n distinct values from 1 to n, so
    the gap flag needs only counts and bounds, never the list of an order's records. It takes a second
    pass over the payments, which ``with_gaps=False`` leaves out along with the flag."""
    by_type = payment_type_totals(payments)
    agg = by_type.groupBy("order_id").agg(
        F.sum("type_records").alias("payment_records"),
        F.sum("type_value").alias("payment_total"),
        F.count(F.lit(1)).alias("distinct_types"),
        F.max("type_max_installments").alias("max_installments"),
        F.min(F.struct((-F.col("type_value")).alias("neg"), F.col("payment_type").alias("t"), F.col("type_value").alias("v"))).alias("_primary"),
    )
    n = F.col("payment_records")
    rollup = [
        "order_id",
        n.cast("bigint").alias("payment_records"),
        "payment_total",
        F.col("distinct_types").cast("bigint").alias("distinct_types"),
        F.col("max_installments").cast("bigint").alias("max_installments"),
        flag(n > 1).alias("has_multiple_payments"),
        flag(F.col("distinct_types") > 1).alias("has_multiple_types"),
        F.col("_primary")["t"].alias("primary_payment_type"),
        F.col("_primary")["v"].alias("primary_type_value"),
    ]
    if not with_gaps:
        return agg.filter(F.col("order_id").isNotNull()).select(*rollup)
    seq = payments.groupBy("order_id").agg(
        F.count_distinct("payment_sequential").alias("_seq_distinct"),
        F.min("payment_sequential").alias("_seq_min"),
        F.max("payment_sequential").alias("_seq_max"),
    )
    exact = (F.col("_seq_distinct") == n) & (F.col("_seq_min") == 1) & (F.col("_seq_max") == n)
    return agg.join(seq, "order_id", "inner").select(*rollup, flag(~F.coalesce(exact, F.lit(False))).alias("has_sequence_gap"))


def gap_sequences(payments: DataFrame, rollup: DataFrame) -> DataFrame:
    """The sorted sequence numbers of each order whose numbering is not 1..n (the list is the
    result asked for, so it is built only for those orders)."""
    gaps = rollup.filter(F.col("has_sequence_gap") == 1).select("order_id")
    rows = payments.join(gaps, "order_id", "left_semi")
    return rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        # One-element arrays keep a NULL number in the list (collect_list skips NULL values).
        F.sort_array(F.flatten(F.collect_list(F.array(F.col("payment_sequential").cast("bigint"))))).alias("sequence"),
    )
