"""Delivery, review and sales metrics over order-grain tables.

Each metric is one aggregate over an order-grain input (the clean order table or the order fact),
so it runs as a map-side partial aggregate plus one tiny shuffle. Fixed label sets (scopes, bands,
rules) are computed as columns of a single wide aggregate and then unpivoted, so every label is
present even when its sample is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import orders as O
from orderlens.functions.common import count_where, ratio, round2, round4
from orderlens.functions.reviews import SCORES, is_high, is_low, is_valid_score
from orderlens.operators.relational import exact_median, median_row, merge_single_rows, unpivot_row
from orderlens.session import settled_copy



def _eligible():
    return F.col("is_delivery_eligible") == 1


def _review_eligible():
    return F.col("is_review_eligible") == 1


def _score():
    return F.col("selected_review_score")


def delivery_population(clean: DataFrame) -> DataFrame:
    return clean.agg(
        F.count(F.lit(1)).alias("total_orders"),
        count_where(F.col("is_delivered_order") == 1).alias("delivered_orders"),
        count_where(_eligible()).alias("delivery_eligible_orders"),
        count_where((F.col("is_delivered_order") == 1) & ~_eligible()).alias("delivered_not_eligible"),
    )


def delay_summary(clean: DataFrame) -> DataFrame:
    e = clean.filter(_eligible())
    d = F.col("delay_days")
    return e.agg(
        F.count(F.lit(1)).alias("eligible_orders"),
        count_where(d > 0).alias("delayed_orders"),
        count_where(d <= 0).alias("on_time_orders"),
        round4(ratio(count_where(d > 0), F.count(F.lit(1)))).alias("delayed_rate"),
        round4(F.avg(d)).alias("mean_delay_days"),
        round4(F.avg(F.when(d > 0, d))).alias("mean_delay_when_delayed"),
        F.round(exact_median(d), 4).alias("median_delay_days"),
    )


def delay_distribution(clean: DataFrame) -> DataFrame:
    e = clean.filter(_eligible())
    g = e.groupBy("delay_category").agg(F.count(F.lit(1)).alias("orders"))
    # The grouped result holds at most four bands, so a window over it is bounded.
    total = F.sum("orders").over(Window.partitionBy())
    return g.select(
        "delay_category",
        O.severity_rank(F.col("delay_category")).alias("severity_rank"),
        "orders",
        total.alias("denominator"),
        round4(ratio(F.col("orders"), total)).alias("share"),
    ).orderBy("severity_rank")


def transit_summary(analysis: DataFrame) -> DataFrame:
    t = settled_copy(analysis.filter(F.col("is_transit_eligible") == 1).select("transit_days"))
    means = t.agg(F.count(F.lit(1)).alias("transit_orders"), round4(F.avg("transit_days")).alias("mean_transit_days"))
    middle = median_row(t, F.col("transit_days"), "median").select(F.round("median", 4).alias("median_transit_days"))
    return merge_single_rows(means, middle)


def _scope_delay(clean: DataFrame, scopes: list[tuple[str, object]]) -> DataFrame:
    d = F.col("delay_days")
    aggs = []
    for i, (_, cond) in enumerate(scopes):
        inscope = _eligible() & cond
        aggs += [
            count_where(inscope).alias(f"o{i}"),
            count_where(inscope & (d > 0)).alias(f"d{i}"),
            F.avg(F.when(inscope, d)).alias(f"m{i}"),
        ]
    wide = clean.agg(*aggs)
    arr = F.array(
        *[
            F.struct(
                F.lit(name).alias("sample_scope"),
                F.col(f"o{i}").alias("orders"),
                F.col(f"d{i}").alias("delayed_orders"),
                round4(ratio(F.col(f"d{i}"), F.col(f"o{i}"))).alias("delayed_rate"),
                round4(F.col(f"m{i}")).alias("mean_delay_days"),
            )
            for i, (name, _) in enumerate(scopes)
        ]
    )
    return wide.select(F.explode(arr).alias("r")).select("r.*")


def anomaly_scopes():
    return [
        ("primary_all_eligible", F.lit(True)),
        ("exclude_date_anomaly", F.col("has_date_anomaly") == 0),
    ]


def delivery_anomaly_sensitivity(clean: DataFrame) -> DataFrame:
    return _scope_delay(clean, anomaly_scopes())


def review_population(clean: DataFrame) -> DataFrame:
    return clean.agg(
        F.count(F.lit(1)).alias("total_orders"),
        count_where(is_valid_score(_score())).alias("orders_with_valid_score"),
        count_where(_review_eligible()).alias("review_eligible_orders"),
        count_where(_eligible() & ~_review_eligible()).alias("delivery_eligible_not_review_eligible"),
    )


def review_distribution(clean: DataFrame) -> DataFrame:
    g = clean.filter(_review_eligible()).groupBy(_score().alias("review_score")).agg(F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy())  # at most five rows
    return g.select(
        F.col("review_score").cast("int").alias("review_score"),
        "orders",
        total.alias("denominator"),
        round4(ratio(F.col("orders"), total)).alias("share"),
    ).orderBy("review_score")


def score_aggs(score, prefix: str = "") -> list:
    """Size, mean, low and high counts and rates of a score column over the rows given."""
    n = F.count(score)
    return [
        n.alias(f"{prefix}orders"),
        round4(F.avg(score)).alias(f"{prefix}mean_score"),
        count_where(is_low(score)).alias(f"{prefix}low_orders"),
        round4(ratio(count_where(is_low(score)), n)).alias(f"{prefix}low_rate"),
        count_where(is_high(score)).alias(f"{prefix}high_orders"),
        round4(ratio(count_where(is_high(score)), n)).alias(f"{prefix}high_rate"),
    ]


def review_summary(clean: DataFrame) -> DataFrame:
    return clean.agg(*score_aggs(F.when(_review_eligible(), _score())))


def review_anomaly_sensitivity(clean: DataFrame) -> DataFrame:
    aggs = []
    for i, (_, cond) in enumerate(anomaly_scopes()):
        aggs += score_aggs(F.when(_review_eligible() & cond, _score()), prefix=f"s{i}_")
    wide = clean.agg(*aggs)
    fields = ["orders", "mean_score", "low_orders", "low_rate", "high_orders", "high_rate"]
    arr = F.array(
        *[
            F.struct(F.lit(name).alias("sample_scope"), *[F.col(f"s{i}_{f}").alias(f) for f in fields])
            for i, (name, _) in enumerate(anomaly_scopes())
        ]
    )
    return wide.select(F.explode(arr).alias("r")).select("r.*")


def reviews_by_delay_band(clean: DataFrame) -> DataFrame:
    """Score metrics per delay band over review-eligible orders: how scores move with delay."""
    r = clean.filter(_review_eligible())
    s = _score()
    g = r.groupBy("delay_category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(s).cast("bigint").alias("score_sum"),
        round4(F.avg(s)).alias("mean_score"),
        count_where(is_low(s)).alias("low_orders"),
        round4(ratio(count_where(is_low(s)), F.count(F.lit(1)))).alias("low_rate"),
        count_where(is_high(s)).alias("high_orders"),
        round4(ratio(count_where(is_high(s)), F.count(F.lit(1)))).alias("high_rate"),
        *[count_where(s == k).alias(f"score_{k}") for k in SCORES],
    )
    return g.orderBy(O.severity_rank(F.col("delay_category")))


def _review_weights(reviews: DataFrame) -> DataFrame:
    """Per order: review rows, scored rows, score sum and low-scored rows. Joining these weights is
    equivalent to joining every review row, without materialising the fan-out."""
    sc = F.col("review_score")
    return reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("rev_rows"),
        F.count(sc).alias("scored_rows"),
        F.sum(sc.cast("bigint")).alias("score_sum"),
        count_where(sc <= 2).alias("low_rows"),
    )


def category_contribution(lines: DataFrame, orders: DataFrame, products: DataFrame, category_names: DataFrame, reviews: DataFrame) -> DataFrame:
    """Delivered line value per English category, as the older query computes it: each line joins
    every review row of its order, so multi-review orders count their lines more than once."""
    delivered = orders.filter(F.col("order_status") == O.DELIVERED).select("order_id")
    prod = products.select("product_id", "product_category_name")
    trans = category_names.select("product_category_name", "product_category_name_english")
    w = _review_weights(reviews)
    x = (
        lines.join(delivered, "order_id", "left_semi")
        .join(prod, "product_id", "left")
        .join(trans, "product_category_name", "left")
        .join(w, "order_id", "left")
        .withColumn("category", F.coalesce(F.col("product_category_name_english"), F.lit("unknown")))
        .withColumn("_w", F.greatest(F.coalesce(F.col("rev_rows"), F.lit(0)), F.lit(1)))
        .withColumn("_v", F.col("price") + F.col("freight_value"))
    )
    per_order = x.groupBy("category", "order_id").agg(
        F.sum(F.col("_v") * F.col("_w")).alias("gmv"),
        F.sum("_w").alias("rows"),
        F.sum(F.coalesce(F.col("score_sum"), F.lit(0))).alias("score_sum"),
        F.sum(F.coalesce(F.col("scored_rows"), F.lit(0))).alias("scored_rows"),
    )
    g = per_order.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("gmv").alias("gmv"),
        F.sum("rows").alias("rows"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("scored_rows").alias("scored_rows"),
    )
    return g.select(
        "category",
        "orders",
        F.round(F.col("gmv"), 2).cast("decimal(24,2)").alias("gmv"),
        round2(F.col("gmv").cast("double") / F.col("rows")).alias("avg_item_value"),
        round2(ratio(F.col("score_sum"), F.col("scored_rows"))).alias("avg_review_score"),
    )


def delivery_experience(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Late against on-time delivered orders, as the older query computes it: means run over the
    order-review join rows (weights per order stand in for the join)."""
    a, e = F.col(O.ACTUAL), F.col(O.ESTIMATED)
    o = orders.filter((F.col("order_status") == O.DELIVERED) & a.isNotNull() & e.isNotNull()).select(
        "order_id",
        F.when(a > e, F.lit("late")).otherwise(F.lit("on_time")).alias("delivery_status"),
        F.datediff(F.to_date(a), F.to_date(F.col(O.PURCHASE))).alias("_days"),
    )
    w = _review_weights(reviews)
    x = o.join(w, "order_id", "left").withColumn("_w", F.greatest(F.coalesce(F.col("rev_rows"), F.lit(0)), F.lit(1)))
    g = x.groupBy("delivery_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("_days") * F.col("_w")).alias("_days_w"),
        F.sum("_w").alias("_rows"),
        F.sum("score_sum").alias("_score_sum"),
        F.sum("scored_rows").alias("_scored"),
        F.sum("low_rows").alias("_low"),
    )
    return g.select(
        "delivery_status",
        "orders",
        round2(F.col("_days_w").cast("double") / F.col("_rows")).alias("avg_delivery_days"),
        round2(ratio(F.col("_score_sum"), F.col("_scored"))).alias("avg_review_score"),
        round2(100.0 * ratio(F.col("_low"), F.col("_scored"))).alias("low_score_pct"),
    )


def sales_kpis(fact: DataFrame, by: list[str]) -> DataFrame:
    """Delivered Orders, Delivered GMV and Average Order Value (orders without lines count)."""
    delivered = F.col("is_delivered")
    return fact.groupBy(*by).agg(
        count_where(delivered).alias("delivered_orders"),
        F.coalesce(F.sum(F.when(delivered, F.col("gmv"))), F.lit(0)).cast("decimal(24,2)").alias("delivered_gmv"),
    ).withColumn("average_order_value", ratio(F.col("delivered_gmv"), F.col("delivered_orders")))


def item_gmv(item_fact: DataFrame, by: list[str]) -> DataFrame:
    """Item GMV = price sum + freight sum, whatever the order status."""
    return item_fact.groupBy(*by).agg(
        (F.sum("price") + F.sum("freight_value")).cast("decimal(24,2)").alias("item_gmv"),
        F.count(F.lit(1)).alias("lines"),
    )


def repeat_customer_kpis(fact: DataFrame, by: list[str]) -> DataFrame:
    """Delivered customers, repeat customers (two or more delivered orders inside the group) and the
    repeat rate. Aggregated by (group, person) first, then by group, so the one very active person
    is pre-combined map-side; the rate is not additive across groups."""
    d = fact.filter(F.col("is_delivered") & F.col("customer_unique_id").isNotNull())
    per = d.groupBy(*by, "customer_unique_id").agg(F.count(F.lit(1)).alias("_orders"))
    return per.groupBy(*by).agg(
        F.count(F.lit(1)).alias("delivered_customers"),
        count_where(F.col("_orders") >= 2).alias("repeat_customers"),
    ).withColumn("repeat_rate", ratio(F.col("repeat_customers"), F.col("delivered_customers")))


def late_delivery_kpis(fact: DataFrame, by: list[str]) -> DataFrame:
    late = F.col("is_late")
    return fact.groupBy(*by).agg(
        count_where(late).alias("late_orders"),
        F.count(late).alias("orders_with_promise"),
        F.avg(F.when(F.col("is_delivered"), F.col("delivery_days"))).alias("avg_delivery_days"),
    ).withColumn("late_rate", ratio(F.col("late_orders"), F.col("orders_with_promise")))


def review_score_kpis(fact: DataFrame, by: list[str]) -> DataFrame:
    """Means of per-order mean scores for delivered, late and on-time orders (NULL lateness out)."""
    s = F.col("review_score_mean")
    return fact.groupBy(*by).agg(
        F.avg(F.when(F.col("is_delivered"), s)).alias("average_review_score"),
        F.avg(F.when(F.col("is_late") == F.lit(True), s)).alias("late_order_review_score"),
        F.avg(F.when(F.col("is_late") == F.lit(False), s)).alias("on_time_order_review_score"),
    )


def monthly_gmv_growth(orders: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Per purchase month of delivered orders with lines: orders, GMV, mean order value and percent
    change from the previous month present. The monthly result is bounded by the purchase span, so
    the ``lag`` window runs over a few dozen rows whatever the data size."""
    gmv = distinct_lines.groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("gmv"))
    o = orders.filter(F.col("order_status") == O.DELIVERED).select(
        "order_id", F.to_date(F.date_trunc("month", F.col(O.PURCHASE))).alias("month_start")
    )
    m = o.join(gmv, "order_id", "inner").groupBy("month_start").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("gmv").alias("gmv")
    )
    prev = F.lag("gmv").over(Window.orderBy("month_start"))
    return m.select(
        "month_start",
        "orders",
        F.col("gmv").cast("decimal(24,2)").alias("gmv"),
        round2(F.col("gmv").cast("double") / F.col("orders")).alias("avg_order_value"),
        round2(100.0 * F.try_divide((F.col("gmv") - prev).cast("double"), prev.cast("double"))).alias("growth_pct"),
    )


def state_late_rate(fact: DataFrame, min_orders: int = 30) -> DataFrame:
    d = fact.filter(F.col("customer_state").isNotNull() & F.col("customer_unique_id").isNotNull())
    late = F.col("is_late")
    g = d.groupBy("customer_state").agg(
        count_where(F.col("is_delivered")).alias("delivered_orders"),
        count_where(late).alias("late_orders"),
        F.count(late).alias("orders_with_promise"),
    )
    return g.filter(F.col("delivered_orders") >= min_orders).withColumn(
        "late_rate", ratio(F.col("late_orders"), F.col("orders_with_promise"))
    )


def delivery_days_score_grid(clean: DataFrame) -> DataFrame:
    a = F.col(O.ACTUAL)
    d = clean.filter((F.col("is_delivered_order") == 1) & a.isNotNull() & is_valid_score(_score()))
    days = F.floor(O.seconds_between(O.PURCHASE, O.ACTUAL) / 86400).cast("bigint")
    return d.groupBy(days.alias("delivery_days"), _score().alias("review_score")).agg(F.count(F.lit(1)).alias("orders"))


def gmv_by_payment_type(analysis: DataFrame) -> DataFrame:
    """Delivered GMV by each order's primary payment type, so that the groups add up to the total."""
    d = analysis.filter((F.col("order_status") == O.DELIVERED) & (F.col("has_items") == 1))
    return d.groupBy("primary_payment_type").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("items_total").cast("decimal(24,2)").alias("gmv")
    )


def primary_month_trend(clean: DataFrame, boundary=O.BOUNDARY_MONTHS) -> DataFrame:
    e = clean.filter(_eligible())
    s = F.when(_review_eligible(), _score())
    m = e.groupBy("purchase_month").agg(
        F.count(F.lit(1)).alias("eligible_orders"),
        round4(ratio(count_where(F.col("delay_days") > 0), F.count(F.lit(1)))).alias("delayed_rate"),
        F.count(s).alias("review_orders"),
        round4(F.avg(s)).alias("mean_score"),
        round4(ratio(count_where(is_low(s)), F.count(s))).alias("low_rate"),
    ).withColumn("is_boundary_month", F.col("purchase_month").isin(*boundary))
    # Months are bounded by the purchase span; the window below orders a few dozen rows.
    w = Window.orderBy("purchase_month").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last(F.when(~F.col("is_boundary_month"), F.col("eligible_orders")), ignorenulls=True).over(w)
    return m.withColumn(
        "orders_change",
        F.when(~F.col("is_boundary_month"), round4(F.try_divide(F.col("eligible_orders").cast("double"), prev.cast("double")) - 1)),
    )


CONTINUOUS_BANDS = ("le_0", "0_to_1", "1_to_3", "3_to_7", "gt_7", "midnight_estimates")


def continuous_delay_audit(clean: DataFrame) -> DataFrame:
    e = clean.filter(_eligible())
    d = O.fractional_delay_days()
    est = F.col(O.ESTIMATED)
    conds = [
        d <= 0,
        (d > 0) & (d <= 1),
        (d > 1) & (d <= 3),
        (d > 3) & (d <= 7),
        d > 7,
        est == F.date_trunc("day", est).cast("timestamp_ntz"),
    ]
    wide = e.agg(*[count_where(c).alias(f"b{i}") for i, c in enumerate(conds)])
    return unpivot_row(wide, "band", "orders", [(name, F.col(f"b{i}")) for i, name in enumerate(CONTINUOUS_BANDS)])


def calendar_dimension(orders: DataFrame) -> DataFrame:
    """One row per day from the first to the last purchase date with the orders of that day.

    The day list is generated from the span (bounded by the calendar, not by the data) and joined to
    the per-day counts."""
    day = F.to_date(F.col(O.PURCHASE))
    counts = orders.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("orders"))
    span = orders.agg(F.min(day).alias("lo"), F.max(day).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return days.join(counts, "day", "left").select(
        "day",
        F.year("day").alias("year"),
        F.month("day").alias("month"),
        F.date_format("day", "yyyy-MM").alias("year_month"),
        F.coalesce(F.col("orders"), F.lit(0)).alias("orders"),
    )


LIFECYCLE = (
    ("purchases", O.PURCHASE),
    ("approvals", O.APPROVED),
    ("carrier_handoffs", O.CARRIER),
    ("customer_deliveries", O.ACTUAL),
    ("estimated_deliveries", O.ESTIMATED),
)


def monthly_lifecycle_counts(orders: DataFrame) -> DataFrame:
    events = orders.select(
        F.explode(
            F.array_compact(
                F.array(*[F.when(F.col(c).isNotNull(), F.struct(F.lit(n).alias("ev"), F.date_trunc("month", F.col(c)).alias("m"))) for n, c in LIFECYCLE])
            )
        ).alias("e")
    ).select("e.ev", F.to_date("e.m").alias("m"))
    counts = events.groupBy("m").agg(*[count_where(F.col("ev") == n).alias(n) for n, _ in LIFECYCLE])
    span = counts.agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("m"))
    out = months.join(counts, "m", "left")
    return out.select(
        F.date_format("m", "yyyy-MM").alias("month"), *[F.coalesce(F.col(n), F.lit(0)).alias(n) for n, _ in LIFECYCLE]
    )


def monthly_coverage(orders: DataFrame) -> DataFrame:
    p = F.col(O.PURCHASE)
    per_day = orders.groupBy(O.purchase_month().alias("purchase_month"), F.to_date(p).alias("_d")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(p).alias("_lo"), F.max(p).alias("_hi")
    )
    return per_day.groupBy("purchase_month").agg(
        F.sum("_n").alias("orders"),
        F.min("_lo").alias("first_purchase"),
        F.max("_hi").alias("last_purchase"),
        F.count(F.lit(1)).alias("active_days"),
    )


def boundary_month_evidence(orders: DataFrame, boundary=O.BOUNDARY_MONTHS) -> DataFrame:
    cov = monthly_coverage(orders).withColumn("_m", F.to_date(F.concat(F.col("purchase_month"), F.lit("-01"))))
    nb = cov.select(F.col("_m").alias("_nm"), F.col("orders").alias("_no"))
    prev = nb.select(F.add_months(F.col("_nm"), 1).alias("_m"), F.col("_no").alias("prev_month_orders"))
    nxt = nb.select(F.add_months(F.col("_nm"), -1).alias("_m"), F.col("_no").alias("next_month_orders"))
    out = cov.join(prev, "_m", "left").join(nxt, "_m", "left")
    cal = F.dayofmonth(F.last_day(F.col("_m")))
    return out.select(
        "purchase_month",
        "orders",
        "active_days",
        cal.cast("int").alias("calendar_days"),
        round4(F.col("orders") / F.col("active_days")).alias("orders_per_active_day"),
        round4(F.col("orders") / cal).alias("orders_per_calendar_day"),
        F.coalesce(F.col("prev_month_orders"), F.lit(0)).cast("bigint").alias("prev_month_orders"),
        F.coalesce(F.col("next_month_orders"), F.lit(0)).cast("bigint").alias("next_month_orders"),
        F.col("purchase_month").isin(*boundary).alias("is_boundary_month"),
    )


def delay_cases():
    return (
    ("not_applicable", F.col("delay_days").isNull()),
    ("on_time_or_early", F.col("delay_days") <= 0),
    ("slight_delay", F.col("delay_days").between(1, 3)),
    ("moderate_delay", F.col("delay_days").between(4, 7)),
    ("severe_delay", F.col("delay_days") > 7),
    ("delivered_missing_actual", (F.col("order_status") == O.DELIVERED) & F.col(O.ACTUAL).isNull()),
    ("undelivered_with_actual", (F.col("order_status") != O.DELIVERED) & F.col(O.ACTUAL).isNotNull()),
    ("actual_before_carrier", F.col(O.ACTUAL) < F.col(O.CARRIER)),
    )


def case_exemplars(clean: DataFrame, cases=None) -> DataFrame:
    """The lowest-keyed order showing each named case, in one pass of ``min(struct(key, ...))``."""
    cases = cases or delay_cases()
    wide = clean.agg(
        *[F.min(F.when(F.coalesce(c, F.lit(False)), F.struct("order_id", "delay_days"))).alias(f"c{i}") for i, (_, c) in enumerate(cases)]
    )
    long = unpivot_row(wide, "case_name", "ex", [(name, F.col(f"c{i}")) for i, (name, _) in enumerate(cases)])
    return long.select("case_name", F.col("ex.order_id").alias("order_id"), F.col("ex.delay_days").alias("delay_days"))


FUNNEL = ("all_orders", "delivered", "has_actual", "has_estimated", "has_valid_review")


def sample_funnel(orders: DataFrame, valid_review_orders: DataFrame) -> DataFrame:
    o = orders.join(valid_review_orders.withColumn("_v", F.lit(True)), "order_id", "left")
    c1 = F.col("order_status") == O.DELIVERED
    c2 = c1 & F.col(O.ACTUAL).isNotNull()
    c3 = c2 & F.col(O.ESTIMATED).isNotNull()
    c4 = c3 & F.col("_v").isNotNull()
    wide = o.agg(F.count(F.lit(1)).alias("s0"), *[count_where(c).alias(f"s{i + 1}") for i, c in enumerate([c1, c2, c3, c4])])
    arr = F.array(*[F.struct(F.lit(n).alias("step"), F.lit(i + 1).alias("step_order"), F.col(f"s{i}").alias("orders")) for i, n in enumerate(FUNNEL)])
    return wide.select(F.explode(arr).alias("r")).select("r.*")
