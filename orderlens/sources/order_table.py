"""An order table kept current as orders, lines, payments and reviews arrive in any order and split.

The state holds each distinct order, line and payment once, by a digest of all its columns, and each order's best
review. Merging takes the union of what is known and what is new, so copies count once even when they come in
different batches, a batch that is applied again changes nothing, and rows wait for an order that comes later.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.common import row_digest
from orderlens.functions.reviews import is_valid_score
from orderlens.operators.reviews import ANSWER, CREATION
from orderlens.sources.buckets import BUCKET, read_buckets, update_buckets

ORDERS = "orders"
ORDER, LINE, PAYMENT, REVIEW = "order", "line", "payment", "review"
KEYS = ["order_id", "kind", "digest"]
#: Tasks that share the rows of a bucket when a batch is merged.
PARTS = 8
#: A review as ranked for its order: the largest is the one that counts, NULL being smallest.


BEST = "struct<answer: timestamp_ntz, creation: timestamp_ntz, review_id: string, review_row_id: bigint, review_score: int>"


def _changes(rows: DataFrame, kind: str, each: bool = False, **values: Column) -> DataFrame:
    """Rows of one table in the form of the state; ``each`` tells rows of an order apart by all their columns."""
    digest = row_digest(rows.columns) if each else F.lit(b"")
    known = {"status": "string", "amount": "decimal(14,2)", "review": BEST}
    columns = [values.get(name, F.lit(None)).cast(dtype).alias(name) for name, dtype in known.items()]
    return rows.select("order_id", F.lit(kind).alias("kind"), digest.alias("digest"), *columns)


def _merged(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Each known row once. Rows are dealt by bucket, so that they needn't move again to be written; a bucket goes to
    several tasks, and so do the rows of one order."""
    both = new if old is None else old.unionByName(new)
    dealt = both.withColumn("_part", F.pmod(F.xxhash64("order_id", "digest"), F.lit(PARTS))).repartition(BUCKET, "_part")
    return dealt.groupBy(BUCKET, "_part", *KEYS).agg(*[F.max(c).alias(c) for c in ("status", "amount", "review")]).drop("_part")


def _orders(state: DataFrame) -> DataFrame:
    def total(kind: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("amount"))).cast("decimal(24,2)")

    found = state.groupBy("order_id").agg(
        F.count_if(F.col("kind") == ORDER).alias("known"),
        F.max("status").alias("order_status"),
        F.coalesce(total(LINE), F.lit(0)).cast("decimal(24,2)").alias("items_total"),
        total(PAYMENT).alias("payment_total"),
        F.max("review.review_score").alias("review_score"),  # of one review: the state holds no more for an order
    )
    return found.where("known > 0").drop("known")


def apply_order_batch(store: str, batch: dict[str, DataFrame], buckets: int = 64) -> list[int]:
    """Bring the order table below ``store`` up to date with ``batch``: any of purchase_orders, order_lines,
    order_payments and order_reviews, by name. Returns the buckets that were rewritten."""
    best = F.struct(F.col(ANSWER).alias("answer"), F.col(CREATION).alias("creation"), "review_id", "review_row_id", "review_score")
    made = {
        "purchase_orders": lambda t: _changes(t, ORDER, status=F.col("order_status")),
        "order_lines": lambda t: _changes(t, LINE, each=True, amount=F.col("price") + F.col("freight_value")),
        "order_payments": lambda t: _changes(t, PAYMENT, each=True, amount=F.col("payment_value")),
        "order_reviews": lambda t: _changes(t.where(is_valid_score(F.col("review_score"))), REVIEW, review=best),
    }
    new = reduce(DataFrame.union, [made[name](rows) for name, rows in batch.items()])
    return update_buckets(new, store, "order_id", _merged, {ORDERS: _orders}, buckets)


def read_orders(spark: SparkSession, store: str) -> DataFrame:
    """order_id, order_status, items_total, payment_total and review_score of every order that has arrived."""
    return read_buckets(spark, store, ORDERS)
