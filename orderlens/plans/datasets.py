"""Dataset build jobs: clean orders, order and line analysis tables, older fact tables, roll-ups."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.common import conform
from orderlens.operators import datasets as D
from orderlens.operators import reviews as R
from orderlens.operators import rollups as U
from orderlens.plans.common import item_fact, order_fact, tables
from orderlens.session import fresh_path, settled_copy
from orderlens.sources.stages import Check, Stage, built, release, table_path, total_checks, totals
from orderlens.sources.tables import Tables

CLEAN_ORDERS_SCHEMA = (
    "order_id string, order_status string, delay_days int, delay_hours_raw double, delay_category string, "
    "is_delayed int, has_date_anomaly int, is_delivery_eligible int, delivery_eligibility_reason string, "
    "purchase_month string, is_primary_month int, selected_review_score int, is_review_eligible int, "
    "review_eligibility_reason string"
)

ORDER_ANALYSIS_SCHEMA = (
    "order_id string, item_count bigint, distinct_products bigint, distinct_sellers bigint, "
    "items_price_total decimal(22,2), items_freight_total decimal(22,2), items_total decimal(22,2), "
    "single_category string, payment_record_count bigint, payment_total decimal(22,2), "
    "primary_payment_type string, max_installments bigint, payment_difference decimal(22,2), "
    "is_transit_eligible int, transit_days double"
)

ORDER_ITEM_ANALYSIS_SCHEMA = (
    "order_id string, order_item_id bigint, product_id string, seller_id string, price decimal(12,2), "
    "freight_value decimal(12,2), item_total decimal(13,2), product_category_name string, "
    "product_category_name_english string, has_missing_category int, has_untranslated_category int, "
    "customer_unique_id string, customer_state string, is_delivery_eligible int, delay_days int"
)

LEGACY_ORDER_FACT_SCHEMA = (
    "order_id string, customer_unique_id string, customer_state string, order_status string, purchase_month string, "
    "item_count bigint, product_count bigint, price_total decimal(22,2), freight_total decimal(22,2), gmv decimal(22,2), "
    "payment_total decimal(22,2), payment_count bigint, max_installments bigint, review_score_mean double, "
    "review_count bigint, is_delivered boolean, delivery_days double, is_late boolean"
)

LEGACY_ITEM_FACT_SCHEMA = (
    "order_id string, order_item_id bigint, product_id string, seller_id string, price decimal(12,2), "
    "freight_value decimal(12,2), product_category_name string, product_category_english string, "
    "product_weight_g bigint, order_status string, purchase_month string, is_delivered boolean, is_late boolean, "
    "review_score_mean double"
)


def dataset_stages(t: Tables, read: Callable[[str], DataFrame] | None = None) -> dict[str, Stage]:
    """The stages of the analysis datasets in order. ``read`` gives the table of an earlier stage; without it,
    each stage computes what it needs of the earlier ones itself. Repeated lines and payments are dropped once for all stages."""
    read = read or (lambda name: stages[name].build())
    lines = cache(lambda: settled_copy(U.distinct_lines(t.order_lines)))
    payments = cache(lambda: settled_copy(U.distinct_payments(t.order_payments)))
    line_totals = cache(lambda: totals(known(lines()), ["price", "freight_value"]))
    orders = t.purchase_orders.select("order_id")

    def known(children: DataFrame) -> DataFrame:
        return children.join(orders, "order_id", "left_semi")

    def selection_checks(written: DataFrame) -> list[Check]:
        found, ties = R.selection_integrity(written, t.order_reviews).first(), R.unresolved_ties(t.order_reviews).count()
        return [
            ("selected_in_source", found["selections_missing_from_raw"] == 0, f"missing: {found['selections_missing_from_raw']}"),
            ("valid_scores", found["invalid_selected_scores"] == 0, f"invalid: {found['invalid_selected_scores']}"),
            ("unresolved_ties", True, f"reviews that only their row id tells apart: {ties} groups"),
        ]

    def order_totals(written: DataFrame) -> list[Check]:
        of_lines = total_checks(written, line_totals(), {"items_price_total": "price", "items_freight_total": "freight_value"})
        return of_lines + total_checks(written, totals(known(payments()), ["payment_value"]), {"payment_total": "payment_value"})

    def order_analysis() -> DataFrame:
        items = U.order_items_rollup(U.enrich_line_categories(lines(), t.products, t.category_names))
        return D.order_analysis(read("clean_orders"), items, U.order_payments_rollup(payments(), with_gaps=False))

    stages = {
        s.name: s
        for s in (
            Stage("selected_reviews", ("order_id",), lambda: R.select_order_reviews(t.order_reviews), R.valid_review_orders(t.order_reviews).count, selection_checks),
            Stage("clean_orders", ("order_id",), lambda: D.clean_orders(t.purchase_orders, read("selected_reviews")), orders.count, export=CLEAN_ORDERS_SCHEMA),
            Stage("order_analysis", ("order_id",), order_analysis, orders.count, order_totals, ORDER_ANALYSIS_SCHEMA),
            Stage(
                "order_item_analysis",
                ("order_id", "order_item_id"),
                lambda: D.line_analysis(lines(), t.purchase_orders, t.products, t.category_names, t.shoppers),
                lambda: line_totals()["rows"],
                lambda written: total_checks(written, line_totals(), {"price": "price", "freight_value": "freight_value"}),
                ORDER_ITEM_ANALYSIS_SCHEMA,
            ),
        )
    }
    return stages


def release_datasets(spark: SparkSession, t: Tables, store: str) -> DataFrame:
    """Build the analysis datasets below ``store``, each from the written table of the stage before."""
    return release(spark, list(dataset_stages(t, lambda name: spark.read.parquet(table_path(store, name))).values()), store)


def staged_dataset_release(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Selected reviews, clean orders, order analysis and line analysis, each started only after the report of the one before has passed."""
    return release_datasets(spark, tables(spark, data_dir), store or fresh_path(spark, "release"))


def build_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with delay measures, bands, anomalies, eligibility, purchase month and review, as written, checked and exported."""
    return conform(built(spark, dataset_stages(tables(spark, data_dir))["clean_orders"]), CLEAN_ORDERS_SCHEMA)


def build_order_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide order table at one row per order: clean fields plus line, payment and transit roll-ups."""
    return conform(built(spark, dataset_stages(tables(spark, data_dir))["order_analysis"]), ORDER_ANALYSIS_SCHEMA)


def build_order_item_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line of an existing order with its category, customer and delivery fields."""
    return conform(built(spark, dataset_stages(tables(spark, data_dir))["order_item_analysis"]), ORDER_ITEM_ANALYSIS_SCHEMA)


def build_legacy_order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = tables(spark, data_dir).purchase_orders
    stage = Stage("legacy_order_fact", ("order_id",), lambda: order_fact(spark, data_dir), orders.count)
    return conform(built(spark, stage), LEGACY_ORDER_FACT_SCHEMA)


def build_legacy_item_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = U.distinct_lines(tables(spark, data_dir).order_lines)
    stage = Stage("legacy_item_fact", ("order_id", "order_item_id"), lambda: item_fact(spark, data_dir), lines.count)
    return conform(built(spark, stage), LEGACY_ITEM_FACT_SCHEMA)


def order_items_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    r = U.order_items_rollup(U.enrich_line_categories(U.distinct_lines(t.order_lines), t.products, t.category_names))
    return conform(
        r,
        "order_id string, item_count bigint, distinct_products bigint, distinct_sellers bigint, distinct_categories bigint, "
        "has_multiple_sellers int, price_sum decimal(22,2), freight_sum decimal(22,2), min_price decimal(12,2), "
        "max_price decimal(12,2), mean_price double, single_category string, any_missing_category int, any_untranslated int",
    )


def order_payments_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    r = U.order_payments_rollup(U.distinct_payments(tables(spark, data_dir).order_payments))
    return conform(
        r,
        "order_id string, payment_records bigint, payment_total decimal(22,2), distinct_types bigint, max_installments bigint, "
        "has_multiple_payments int, has_multiple_types int, has_sequence_gap int",
    )


def primary_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    r = U.order_payments_rollup(U.distinct_payments(tables(spark, data_dir).order_payments), with_gaps=False)
    return conform(
        r.withColumnRenamed("distinct_types", "payment_types"),
        "order_id string, primary_payment_type string, primary_type_value decimal(22,2), payment_types bigint",
    )


def payment_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    payments = U.distinct_payments(tables(spark, data_dir).order_payments)
    gaps = U.gap_sequences(payments, U.order_payments_rollup(payments))
    return conform(gaps, "order_id string, payment_rows bigint, sequence array<bigint>")


def sliced_order_lines(spark: SparkSession, data_dir: str, years=(2018,), states=("SP", "RJ"), statuses=None) -> DataFrame:
    """Lines of orders passing the dashboard's year, state and status slicers."""
    t = tables(spark, data_dir)
    s = D.sliced_order_lines(t.order_lines, t.purchase_orders, t.shoppers, years=years, states=states, statuses=statuses)
    return conform(
        s,
        "order_id string, order_item_id bigint, product_id string, price decimal(12,2), freight_value decimal(12,2), "
        "purchase_year int, customer_state string, order_status string",
    )
