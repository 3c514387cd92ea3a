"""Segment scorecards, segment sizes, low-score factor screen and score-rule sensitivity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.common import count_where, ratio, round4
from orderlens.functions.reviews import is_high, is_low
from orderlens.operators.relational import bounded_rank_desc, interpolated_quantiles, rank_desc
from orderlens.session import settled_copy


def scorecard(member_orders: DataFrame, dim: str, overall_mean: float | None, min_orders: int = 30) -> DataFrame:
    """Per segment value: delay metrics over its delivery-eligible orders, score metrics over its
    review-eligible orders, the gap to the overall mean score and a rank among large segments.

    ``member_orders`` holds one row per (segment value, order) with the clean-order columns; an
    order in several segments appears once in each. The rank orders the histogram of 4-decimal mean
    scores in [1, 5], which is bounded whatever the number of segments."""
    e = F.col("is_delivery_eligible") == 1
    r = F.col("is_review_eligible") == 1
    d = F.when(e, F.col("delay_days"))
    s = F.when(r, F.col("selected_review_score"))
    g = member_orders.groupBy(dim).agg(
        count_where(e).alias("orders"),
        round4(ratio(count_where(e & (F.col("delay_days") > 0)), count_where(e))).alias("delayed_rate"),
        round4(F.avg(d)).alias("mean_delay_days"),
        F.count(s).alias("review_orders"),
        F.avg(s).alias("_mean"),
        round4(ratio(count_where(r & is_low(F.col("selected_review_score"))), F.count(s))).alias("low_rate"),
    )
    overall = F.lit(overall_mean).cast("double")
    g = g.withColumn("mean_score", round4(F.col("_mean"))).withColumn("score_gap", round4(F.col("_mean") - overall)).drop("_mean")
    return bounded_rank_desc(g, "mean_score", "score_rank", (F.col("review_orders") >= min_orders) & F.col("mean_score").isNotNull())


def overall_mean_score(clean: DataFrame) -> float | None:
    """Mean selected score over all review-eligible orders, each once (one scalar)."""
    return clean.filter(F.col("is_review_eligible") == 1).agg(F.avg("selected_review_score")).first()[0]


def group_size_profile(member_orders: DataFrame, dim: str, label: str, thresholds=(10, 20, 30, 50), qs=(0.25, 0.5, 0.75, 0.9)) -> DataFrame:
    """Distinct review-eligible orders per segment value, then the count of segments, segments
    reaching each threshold and interpolated quantiles of the sizes."""
    sizes = member_orders.select(dim, "order_id").distinct().groupBy(dim).agg(F.count(F.lit(1)).alias("_size"))
    quant = interpolated_quantiles("_size", list(qs))
    return sizes.agg(
        F.count(F.lit(1)).alias("groups"),
        *[count_where(F.col("_size") >= t).alias(f"groups_{t}") for t in thresholds],
        *[q.alias(f"q{int(round(p * 100))}") for q, p in zip(quant, qs)],
    ).select(F.lit(label).alias("dimension"), "*")


def factor_screen(member_orders: DataFrame, overall_low_rate: float | None) -> DataFrame:
    """Association of each (dimension, value) with low scores over review-eligible orders.

    Input: (dimension, value, order_id, is_low) rows. Per value: orders, low orders, low rate and
    its gap to the overall rate; per dimension: Pearson chi-square of value by low score, degrees
    of freedom and Cramer's V (2 x k table); dimensions are ranked by Cramer's V."""
    cells = member_orders.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("orders"), count_where(F.col("is_low")).alias("low_orders")
    )
    dims = cells.groupBy("dimension").agg(
        F.sum("orders").alias("_n"), F.sum("low_orders").alias("_low"), F.count(F.lit(1)).alias("_k")
    )
    # One row for each dimension. Sellers alone hold most cells, which a shuffle would put into one task.
    j = cells.join(F.broadcast(dims), "dimension")
    n, low, o, x = (F.col(c).cast("double") for c in ("_n", "_low", "orders", "low_orders"))
    e1 = o * low / n
    e0 = o * (n - low) / n
    contrib = F.when(e1 > 0, F.pow(x - e1, 2) / e1).otherwise(0.0) + F.when(e0 > 0, F.pow((o - x) - e0, 2) / e0).otherwise(0.0)
    chi = j.groupBy("dimension").agg(F.sum(contrib).alias("chi_square"), F.first("_k").alias("_k"), F.first("_n").alias("_n"))
    chi = chi.withColumn("degrees_of_freedom", (F.col("_k") - 1).cast("int")).withColumn(
        "cramers_v", F.when(F.col("_k") > 1, F.sqrt(F.col("chi_square") / F.col("_n")))
    )
    ranked = bounded_rank_desc(chi.withColumn("_v", F.round("cramers_v", 6)), "_v", "dimension_rank", F.col("cramers_v").isNotNull())
    out = cells.join(F.broadcast(ranked.select("dimension", "chi_square", "degrees_of_freedom", "cramers_v", "dimension_rank")), "dimension")
    return out.select(
        "dimension",
        "value",
        "orders",
        "low_orders",
        round4(ratio(F.col("low_orders"), F.col("orders"))).alias("low_rate"),
        round4(ratio(F.col("low_orders"), F.col("orders")) - F.lit(overall_low_rate).cast("double")).alias("rate_gap"),
        F.round("chi_square", 4).alias("chi_square"),
        "degrees_of_freedom",
        F.round("cramers_v", 6).alias("cramers_v"),
        "dimension_rank",
    )


BANDS_AND_ALL = ("on_time_or_early", "slight_delay", "moderate_delay", "severe_delay", "all")


def score_rule_sensitivity(clean_with_min: DataFrame) -> DataFrame:
    """Score metrics overall and per delay band under the latest and the minimum valid score.

    Each review-eligible order is emitted once per rule and once for its band plus once for 'all'
    (an explode of fixed, small arrays), then one grouped aggregate computes every cell."""
    r = clean_with_min.filter(F.col("is_review_eligible") == 1)
    rules = F.array(
        F.struct(F.lit("latest").alias("score_rule"), F.col("selected_review_score").alias("score")),
        F.struct(F.lit("minimum").alias("score_rule"), F.col("min_valid_score").alias("score")),
    )
    x = r.select(F.explode(rules).alias("r"), F.explode(F.array(F.col("delay_category"), F.lit("all"))).alias("band"))
    s = F.col("r.score")
    g = x.groupBy(F.col("r.score_rule").alias("score_rule"), "band").agg(
        F.count(F.lit(1)).alias("orders"),
        round4(F.avg(s)).alias("mean_score"),
        round4(ratio(count_where(is_low(s)), F.count(F.lit(1)))).alias("low_rate"),
        round4(ratio(count_where(is_high(s)), F.count(F.lit(1)))).alias("high_rate"),
    )
    return g


def rank_sensitivity(members: DataFrame, min_orders: int = 30) -> DataFrame:
    """Per (dimension, segment) of ``members`` (those, latest, minimum: one row per order): its mean under both scores, and
    its rank among the dimension's segments of ``min_orders`` or more. Means aren't rounded, and equal ones share a place."""
    found = members.groupBy("dimension", "segment").agg(F.count(F.lit(1)).alias("review_orders"), *[F.avg(c).alias(f"{c}_mean") for c in ("latest", "minimum")])
    found = settled_copy(found)
    for rule in ("latest", "minimum"):
        ranked = F.when(F.col("review_orders") >= min_orders, F.col(f"{rule}_mean"))
        found = rank_desc(found.withColumn("_ranked", ranked), "dimension", "_ranked", f"{rule}_rank").drop("_ranked")
    return found.withColumn("rank_change", F.col("minimum_rank") - F.col("latest_rank"))
