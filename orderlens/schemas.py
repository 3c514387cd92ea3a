"""Declared schemas, keys and rules of the seven marketplace source tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    # Rows equal on the key are copies of one record; loading keeps one of each.
    dedupe_on_key: bool = False
    surrogate: str | None = None
    parents: tuple[tuple[str, str, str], ...] = field(default=())  # (column, parent table, parent column)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


CATEGORY_NAMES = TableSpec(
    "category_names",
    _struct(("product_category_name", T.StringType()), ("product_category_name_english", T.StringType())),
    key=("product_category_name",),
    not_null=("product_category_name", "product_category_name_english"),
)

SHOPPERS = TableSpec(
    "shoppers",
    _struct(
        ("customer_id", T.StringType()),
        ("customer_unique_id", T.StringType()),
        ("customer_zip_code_prefix", T.LongType()),
        ("customer_city", T.StringType()),
        ("customer_state", T.StringType()),
    ),
    key=("customer_id",),
    not_null=("customer_city", "customer_id", "customer_state", "customer_unique_id", "customer_zip_code_prefix"),
)

PRODUCTS = TableSpec(
    "products",
    _struct(
        ("product_id", T.StringType()),
        ("product_category_name", T.StringType()),
        ("product_name_lenght", T.LongType()),
        ("product_description_lenght", T.LongType()),
        ("product_photos_qty", T.LongType()),
        ("product_weight_g", T.LongType()),
        ("product_length_cm", T.LongType()),
        ("product_height_cm", T.LongType()),
        ("product_width_cm", T.LongType()),
    ),
    key=("product_id",),
    not_null=("product_id",),
)

PURCHASE_ORDERS = TableSpec(
    "purchase_orders",
    _struct(
        ("order_id", T.StringType()),
        ("customer_id", T.StringType()),
        ("order_status", T.StringType()),
        ("order_purchase_timestamp", TS),
        ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    key=("order_id",),
    not_null=("customer_id", "order_estimated_delivery_date", "order_id", "order_purchase_timestamp", "order_status"),
    parents=(("customer_id", "shoppers", "customer_id"),),
)

ORDER_LINES = TableSpec(
    "order_lines",
    _struct(
        ("order_id", T.StringType()),
        ("order_item_id", T.LongType()),
        ("product_id", T.StringType()),
        ("seller_id", T.StringType()),
        ("shipping_limit_date", TS),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    key=("order_id", "order_item_id"),
    not_null=("freight_value", "order_id", "order_item_id", "price", "product_id", "seller_id", "shipping_limit_date"),
    dedupe_on_key=True,
    parents=(("order_id", "purchase_orders", "order_id"), ("product_id", "products", "product_id")),
)

ORDER_PAYMENTS = TableSpec(
    "order_payments",
    _struct(
        ("order_id", T.StringType()),
        ("payment_sequential", T.LongType()),
        ("payment_type", T.StringType()),
        ("payment_installments", T.LongType()),
        ("payment_value", MONEY),
    ),
    key=("order_id", "payment_sequential"),
    not_null=("order_id", "payment_installments", "payment_sequential", "payment_type", "payment_value"),
    dedupe_on_key=True,
    parents=(("order_id", "purchase_orders", "order_id"),),
)

ORDER_REVIEWS = TableSpec(
    "order_reviews",
    _struct(
        ("review_row_id", T.LongType()),
        ("review_id", T.StringType()),
        ("order_id", T.StringType()),
        ("review_score", T.IntegerType()),
        ("review_comment_title", T.StringType()),
        ("review_comment_message", T.StringType()),
        ("review_creation_date", TS),
        ("review_answer_timestamp", TS),
    ),
    key=("review_row_id",),
    not_null=("order_id", "review_creation_date", "review_id", "review_row_id"),
    surrogate="review_row_id",
    parents=(("order_id", "purchase_orders", "order_id"),),
)

SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in (CATEGORY_NAMES, SHOPPERS, PRODUCTS, PURCHASE_ORDERS, ORDER_LINES, ORDER_PAYMENTS, ORDER_REVIEWS)
}

# Load order: parents before children.
TABLE_NAMES: tuple[str, ...] = tuple(SPECS)

# Child-to-parent references audited by the quality jobs, as (child, column, parent, parent column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("purchase_orders", "customer_id", "shoppers", "customer_id"),
    ("order_lines", "order_id", "purchase_orders", "order_id"),
    ("order_payments", "order_id", "purchase_orders", "order_id"),
    ("order_reviews", "order_id", "purchase_orders", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
)
