"""Raw-data audit jobs over the seven source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens.functions import orders as O
from orderlens.functions.common import conform, count_where, ratio
from orderlens.functions.reviews import is_valid_score
from orderlens.operators import metrics as M
from orderlens.operators import quality as Q
from orderlens.operators import reviews as R
from orderlens.operators.quarantine import part_rows, rejections, value_rules
from orderlens.operators.relational import merge_single_rows, unpivot_row
from orderlens.plans.common import tables
from orderlens.schemas import REFERENCES, SPECS, TABLE_NAMES
from orderlens.session import fresh_path


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir).as_dict()
    return conform(Q.union_all([Q.row_count(t[n], n) for n in TABLE_NAMES]), "table_name string, rows bigint")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir).as_dict()
    frames = []
    for n in TABLE_NAMES:
        spec = SPECS[n]
        excl = (spec.surrogate,) if spec.surrogate else ()
        frames.append(Q.profile_table(t[n], n, list(spec.key), excl))
    return conform(
        Q.union_all(frames),
        "table_name string, row_count bigint, column_count int, duplicate_rows bigint, key_null_rows bigint, "
        "key_repeat_rows bigint, missing_cells bigint",
    )


def column_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir).as_dict()
    out = Q.union_all([Q.missing_profile(t[n], n) for n in TABLE_NAMES]).filter(F.col("null_count") > 0)
    out = out.orderBy(F.col("null_rate").desc(), "table_name", "column_name")
    return conform(out, "table_name string, column_name string, null_count bigint, null_rate double")


def column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir).as_dict()
    frames = [f for f in (Q.column_ranges(t[n], n) for n in TABLE_NAMES) if f is not None]
    return conform(Q.union_all(frames), "table_name string, column_name string, min_value string, max_value string, null_count bigint")


DUPLICATE_KEYS = (
    ("purchase_orders", ("order_id",)),
    ("shoppers", ("customer_id",)),
    ("products", ("product_id",)),
    ("order_lines", ("order_id", "order_item_id")),
    ("order_payments", ("order_id", "payment_sequential")),
    ("order_reviews", ("review_id",)),
)


def duplicate_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir).as_dict()
    frames = [
        Q.duplicate_groups(t[n], list(cols)).select(F.lit(f"{n}:{','.join(cols)}").alias("key_name"), "*")
        for n, cols in DUPLICATE_KEYS
    ]
    return conform(Q.union_all(frames), "key_name string, duplicate_groups bigint, surplus_rows bigint")


def _ref_label(child: str, column: str) -> str:
    return f"{child}.{column}"


def foreign_key_audit(spark: SparkSession, data_dir: str, orphans: str | None = None) -> DataFrame:
    """How each reference between the tables holds. The rows that refer to nothing are written to a folder for each
    reference below ``orphans``, by default a new one in the shared folder."""
    t, store = tables(spark, data_dir).as_dict(), orphans or fresh_path(spark, "orphans")
    frames = []
    for c, col, p, pc in REFERENCES:
        label = _ref_label(c, col)
        summary, rows = Q.foreign_key_audit(t[c], col, t[p], pc, label)
        rows.write.parquet(f"{store}/{label}")
        frames.append(summary)
    return conform(
        Q.union_all(frames),
        "relationship string, child_rows bigint, non_null_keys bigint, matched_rows bigint, unmatched_rows bigint, "
        "orphan_rows bigint, orphan_rate double",
    )


def quarantine_source_rows(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Every key whose rows break a rule of the schema, after writing accepted and rejected rows apart."""
    parted = part_rows(tables(spark, data_dir).as_dict(), store or fresh_path(spark, "quarantine"))
    return conform(rejections(parted), "table_name string, row_key string, rule string, source_rows bigint")


def distinct_key_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir).as_dict()
    frames = [Q.distinct_key_match(t[c], col, t[p], pc, _ref_label(c, col)) for c, col, p, pc in REFERENCES]
    return conform(Q.union_all(frames), "relationship string, distinct_child_keys bigint, matched_keys bigint, match_rate double")


FREQUENCY_COLUMNS = (
    ("purchase_orders", "order_status"),
    ("order_reviews", "review_score"),
    ("order_payments", "payment_type"),
    ("shoppers", "customer_state"),
)


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir).as_dict()
    frames = [Q.value_frequencies(t[n], c, f"{n}.{c}") for n, c in FREQUENCY_COLUMNS]
    return conform(Q.union_all(frames), "column_name string, value string, rows bigint")


def missing_dates_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    o = tables(spark, data_dir).purchase_orders
    g = o.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col(O.APPROVED).isNull()).alias("missing_approved"),
        F.count_if(F.col(O.CARRIER).isNull()).alias("missing_carrier"),
        F.count_if(F.col(O.ACTUAL).isNull()).alias("missing_customer_delivery"),
    )
    return conform(g, "order_status string, orders bigint, missing_approved bigint, missing_carrier bigint, missing_customer_delivery bigint")


def date_anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    o = tables(spark, data_dir).purchase_orders
    rules = [(name, O.rule_broken(a, b)) for name, a, b in O.DATE_RULES]
    wide = o.agg(*[F.sum(expr).alias(f"r{i}") for i, (_, expr) in enumerate(rules)], count_where(O.has_date_anomaly() == 1).alias("any"))
    items = [(name, F.coalesce(F.col(f"r{i}"), F.lit(0))) for i, (name, _) in enumerate(rules)] + [("any_rule", F.col("any"))]
    return conform(unpivot_row(wide, "rule", "orders", items), "rule string, orders bigint")


NUMERIC_SANITY = (
    ("order_lines", "price"),
    ("order_lines", "freight_value"),
    ("order_payments", "payment_value"),
    ("order_payments", "payment_installments"),
    ("products", "product_weight_g"),
    ("products", "product_length_cm"),
    ("products", "product_height_cm"),
    ("products", "product_width_cm"),
)


def numeric_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir).as_dict()
    frames = [Q.numeric_sanity(t[n], c, f"{n}.{c}") for n, c in NUMERIC_SANITY]
    return conform(
        Q.union_all(frames),
        "column_name string, missing bigint, zero bigint, negative bigint, non_positive bigint, min_value double, max_value double",
    )


def customer_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    s = tables(spark, data_dir).shoppers
    base = s.agg(
        F.count(F.lit(1)).alias("customer_rows"),
        F.count_if(F.col("customer_id").isNull()).alias("missing_customer_id"),
        F.count_if(F.col("customer_unique_id").isNull()).alias("missing_unique_id"),
        F.count_if(F.col("customer_zip_code_prefix").isNull()).alias("missing_zip"),
        F.count_if(F.col("customer_city").isNull()).alias("missing_city"),
        F.count_if(F.col("customer_state").isNull()).alias("missing_state"),
    )
    per = (
        s.filter(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(F.count_distinct("customer_id").alias("_ids"))
        .agg(F.count(F.lit(1)).alias("distinct_persons"), count_where(F.col("_ids") > 1).alias("persons_with_several_ids"))
    )
    return conform(
        merge_single_rows(base, per),
        "customer_rows bigint, missing_customer_id bigint, missing_unique_id bigint, missing_zip bigint, missing_city bigint, "
        "missing_state bigint, distinct_persons bigint, persons_with_several_ids bigint",
    )


def join_fanout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-order child counts joined onto orders; the three-way join size is predicted as the sum
    of count products instead of being materialised."""
    t = tables(spark, data_dir)
    i = t.order_lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("i"))
    p = t.order_payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("p"))
    r = t.order_reviews.groupBy("order_id").agg(F.count(F.lit(1)).alias("r"))
    o = t.purchase_orders.select("order_id").join(i, "order_id", "left").join(p, "order_id", "left").join(r, "order_id", "left")
    ci, cp, cr = (F.coalesce(F.col(c), F.lit(0)) for c in ("i", "p", "r"))
    out = o.agg(
        count_where(ci == 1).alias("orders_one_line"),
        count_where(ci > 1).alias("orders_many_lines"),
        count_where(cp == 1).alias("orders_one_payment"),
        count_where(cp > 1).alias("orders_many_payments"),
        count_where(cr == 1).alias("orders_one_review"),
        count_where(cr > 1).alias("orders_many_reviews"),
        count_where((ci > 1) & (cp > 1)).alias("orders_many_lines_and_payments"),
        F.coalesce(F.sum(ci * cp * cr), F.lit(0)).alias("predicted_join_rows"),
    )
    return conform(
        out,
        "orders_one_line bigint, orders_many_lines bigint, orders_one_payment bigint, orders_many_payments bigint, "
        "orders_one_review bigint, orders_many_reviews bigint, orders_many_lines_and_payments bigint, predicted_join_rows bigint",
    )


def sample_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return conform(M.sample_funnel(t.purchase_orders, R.valid_review_orders(t.order_reviews)), "step string, step_order int, orders bigint")


def grain_check(spark: SparkSession, data_dir: str, table: str = "order_lines", keys=("order_id", "order_item_id"), expected_rows: int | None = None) -> DataFrame:
    df = tables(spark, data_dir).as_dict()[table]
    if expected_rows is None:
        expected_rows = df.count()
    return conform(
        Q.grain_check(df, list(keys), expected_rows),
        "row_count bigint, distinct_keys bigint, null_key_rows bigint, is_unique boolean, matches_expected boolean",
    )


def translation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Untranslated product categories with their products and lines, plus one totals row."""
    t = tables(spark, data_dir)
    cats = t.products.filter(F.col("product_category_name").isNotNull())
    trans = t.category_names.select("product_category_name").distinct().withColumn("_t", F.lit(True))
    prod = cats.select("product_id", "product_category_name").join(trans, "product_category_name", "left")
    lines = t.order_lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("_lines"))
    per_cat = (
        prod.join(lines, "product_id", "left")
        .groupBy("product_category_name")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.coalesce(F.sum("_lines"), F.lit(0)).alias("lines"),
            F.max(F.col("_t").isNotNull()).alias("_translated"),
        )
    )
    untrans = per_cat.filter(~F.col("_translated")).select(
        F.col("product_category_name").alias("category"),
        F.lit(None).cast("bigint").alias("source_categories"),
        F.lit(None).cast("bigint").alias("translated_categories"),
        "products",
        "lines",
    )
    total = per_cat.agg(
        F.count(F.lit(1)).alias("source_categories"),
        count_where(F.col("_translated")).alias("translated_categories"),
        F.coalesce(F.sum(F.when(~F.col("_translated"), F.col("products"))), F.lit(0)).alias("products"),
        F.coalesce(F.sum(F.when(~F.col("_translated"), F.col("lines"))), F.lit(0)).alias("lines"),
    ).select(F.lit(None).cast("string").alias("category"), "*")
    return conform(
        untrans.unionByName(total),
        "category string, source_categories bigint, translated_categories bigint, products bigint, lines bigint",
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per schema rule: keys, references, NOT NULL, non-negative numbers, score range."""
    t = tables(spark, data_dir).as_dict()
    frames = []
    for n in TABLE_NAMES:
        spec = SPECS[n]
        frames.append(Q.duplicate_groups(t[n], list(spec.key)).select(F.lit(f"pk:{n}").alias("rule"), F.col("surplus_rows").alias("violations")))
    for c, col, p, pc in REFERENCES:
        summary, _ = Q.foreign_key_audit(t[c], col, t[p], pc, col)
        frames.append(summary.select(F.lit(f"fk:{c}.{col}").alias("rule"), F.col("orphan_rows").alias("violations")))
    for n in TABLE_NAMES:
        spec = SPECS[n]
        df = t[n]
        items = [(rule, count_where(broken)) for rule, broken in value_rules(df, spec).items()]
        if items:
            wide = df.agg(*[e.alias(f"v{i}") for i, (_, e) in enumerate(items)])
            frames.append(unpivot_row(wide, "rule", "violations", [(name, F.col(f"v{i}")) for i, (name, _) in enumerate(items)]))
    return conform(Q.union_all(frames), "rule string, violations bigint")


def child_coverage_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per status and overall (``rollup``): share of orders, missing delivery dates and coverage
    by reviews, valid scores, lines and payments. Children are reduced to distinct order keys."""
    t = tables(spark, data_dir)

    def keys(df: DataFrame, name: str, cond=None) -> DataFrame:
        d = df.filter(cond) if cond is not None else df
        return d.select("order_id").distinct().withColumn(name, F.lit(True))

    o = (
        t.purchase_orders.select("order_id", "order_status", O.ACTUAL)
        .join(keys(t.order_reviews, "_rev"), "order_id", "left")
        .join(keys(t.order_reviews, "_valid", is_valid_score(F.col("review_score"))), "order_id", "left")
        .join(keys(t.order_lines, "_lines"), "order_id", "left")
        .join(keys(t.order_payments, "_pay"), "order_id", "left")
    )
    g = o.rollup("order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col(O.ACTUAL).isNull()).alias("missing_actual"),
        F.count_if(F.col("_rev").isNull()).alias("unreviewed"),
        F.count_if(F.col("_valid").isNotNull()).alias("validly_scored"),
        F.count_if(F.col("_lines").isNotNull()).alias("with_lines"),
        F.count_if(F.col("_pay").isNotNull()).alias("with_payments"),
        F.grouping("order_status").alias("_total"),
    )
    # The rolled-up result has one row per status plus the total, so this window is bounded.
    total = F.max(F.when(F.col("_total") == 1, F.col("orders"))).over(Window.partitionBy())
    out = g.withColumn("share_of_orders", F.round(ratio(F.col("orders"), total), 4))
    return conform(
        out,
        "order_status string, orders bigint, share_of_orders double, missing_actual bigint, unreviewed bigint, "
        "validly_scored bigint, with_lines bigint, with_payments bigint",
    )
