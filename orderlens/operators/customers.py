"""Customer value: RFM measures, quintile segments and top customers.

Persons are ``customer_unique_id`` values reached through each order's ``customer_id``. One person
holds far more orders than anyone else; every per-person aggregate is a hash aggregate with map-side
partial combining, so that person's rows are pre-reduced in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import orders as O
from orderlens.operators.relational import global_row_index, ntile_from_index, top_k


def delivered_person_orders(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Delivered orders with their person; orders without a shopper row are left out."""
    d = orders.filter(F.col("order_status") == O.DELIVERED).select("order_id", "customer_id", O.PURCHASE)
    return d.join(shoppers.select("customer_id", "customer_unique_id"), "customer_id", "inner")


def order_gmv(distinct_lines: DataFrame) -> DataFrame:
    return distinct_lines.groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("gmv"))


def rfm_customers(orders: DataFrame, shoppers: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Per person with a delivered order: recency_days, frequency and monetary.

    The anchor (day after the latest delivered purchase) is one scalar, fetched with a global
    aggregate and applied as a literal. Orders are unique per order_id, so counting the person's
    order rows counts distinct orders."""
    po = delivered_person_orders(orders, shoppers).join(order_gmv(distinct_lines), "order_id", "left")
    per = po.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("gmv"), F.lit(0)).alias("monetary"),
        F.max(F.to_date(F.col(O.PURCHASE))).alias("_last_day"),
    )
    delivered = orders.filter(F.col("order_status") == O.DELIVERED)
    last = delivered.agg(F.max(F.to_date(F.col(O.PURCHASE)))).first()[0]
    anchor = F.date_add(F.lit(last), 1) if last is not None else F.lit(None).cast("date")
    return per.select(
        "customer_unique_id",
        F.datediff(anchor, F.col("_last_day")).alias("recency_days"),
        "frequency",
        F.col("monetary").cast("decimal(22,2)").alias("monetary"),
    )


def rfm_measures(orders: DataFrame, shoppers: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Per person over delivered orders with lines: last purchase, frequency and monetary."""
    po = delivered_person_orders(orders, shoppers).join(order_gmv(distinct_lines), "order_id", "inner")
    return po.groupBy("customer_unique_id").agg(
        F.max(O.PURCHASE).alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("gmv").alias("monetary"),
    )


def rfm_segments(measures: DataFrame, recent_is_high: bool = False) -> DataFrame:
    """Quintile scores and segments.

    Each score is ``ntile(5)`` over a total order (the measure, then customer_unique_id), computed
    from a distributed global row index instead of a single-partition window. By default the newest
    buyers get R = 1, as the segment rules were written; ``recent_is_high=True`` flips it."""
    n = measures.count()
    nn = F.lit(n)
    last = F.col("last_purchase").asc() if recent_is_high else F.col("last_purchase").desc()
    uid = F.col("customer_unique_id").asc()
    r = global_row_index(measures, [last, uid], "_r")
    r = r.withColumn("r_score", ntile_from_index(F.col("_r"), nn)).drop("_r")
    f = global_row_index(r, [F.col("frequency").asc(), uid], "_f")
    f = f.withColumn("f_score", ntile_from_index(F.col("_f"), nn)).drop("_f")
    m = global_row_index(f, [F.col("monetary").asc(), uid], "_m")
    m = m.withColumn("m_score", ntile_from_index(F.col("_m"), nn)).drop("_m")
    rs, fs, ms = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return m.withColumn("rfm_score", F.concat(rs.cast("string"), fs.cast("string"), ms.cast("string"))).withColumn(
        "segment",
        F.when((rs >= 4) & (fs >= 4) & (ms >= 4), F.lit("champion"))
        .when((rs >= 3) & (fs >= 3), F.lit("loyal"))
        .when((rs <= 2) & (fs >= 3), F.lit("at_risk"))
        .otherwise(F.lit("other")),
    )


def top_customers(rfm: DataFrame, k: int = 10) -> DataFrame:
    return top_k(rfm, [F.col("monetary").desc(), F.col("customer_unique_id").asc()], k)
