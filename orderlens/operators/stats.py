"""Statistical tests of delay against review score, reduced to histograms inside Spark.

Each test first groups the review-eligible orders by (delay, score) or (group, score). Those
histograms are bounded by the value ranges (whole delay days times five scores), not by the row
count, so the ordered windows that turn counts into mid-ranks run over a few hundred rows at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.common import count_where
from orderlens.functions.stats import Z_95, chi2_1df_p, normal_p, t_p


def _midranks(hist: DataFrame, value: str, count: str, rank: str) -> DataFrame:
    """Mid-rank of each distinct value from its count: rows before it plus (count + 1) / 2."""
    w = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(count).over(w), F.lit(0))
    return hist.withColumn(rank, before.cast("double") + (F.col(count).cast("double") + 1.0) / 2.0)


def spearman(sample: DataFrame, x: str, y: str) -> DataFrame:
    """Spearman's rho (Pearson correlation of mid-ranks), two-sided t p-value and Fisher-z 95%
    interval. NULL statistics when n < 4 or either variable is constant."""
    joint = sample.groupBy(x, y).agg(F.count(F.lit(1)).alias("_n"))
    rx = _midranks(joint.groupBy(x).agg(F.sum("_n").alias("_cx")), x, "_cx", "_rx").select(x, "_rx")
    ry = _midranks(joint.groupBy(y).agg(F.sum("_n").alias("_cy")), y, "_cy", "_ry").select(y, "_ry")
    j = joint.join(F.broadcast(rx), x).join(F.broadcast(ry), y)
    n = F.sum("_n")
    m = j.agg(
        n.alias("n"),
        F.sum(F.col("_n") * F.col("_rx")).alias("sx"),
        F.sum(F.col("_n") * F.col("_ry")).alias("sy"),
        F.sum(F.col("_n") * F.col("_rx") * F.col("_rx")).alias("sxx"),
        F.sum(F.col("_n") * F.col("_ry") * F.col("_ry")).alias("syy"),
        F.sum(F.col("_n") * F.col("_rx") * F.col("_ry")).alias("sxy"),
    )
    nn = F.col("n").cast("double")
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / nn
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / nn
    vy = F.col("syy") - F.col("sy") * F.col("sy") / nn
    ok = (F.col("n") >= 4) & (vx > 1e-9) & (vy > 1e-9)
    rho = F.when(ok, F.least(F.greatest(cov / F.sqrt(vx * vy), F.lit(-1.0)), F.lit(1.0)))
    out = m.select(F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), rho.alias("rho"))
    t = F.col("rho") * F.sqrt((F.col("n") - 2) / (1 - F.col("rho") * F.col("rho")))
    t = F.when(F.abs(F.col("rho")) >= 1.0, F.lit(float("inf")) * F.signum(F.col("rho"))).otherwise(t)
    z = F.atanh(F.when(F.abs(F.col("rho")) < 1.0, F.col("rho")))
    se = F.lit(1.0) / F.sqrt(F.col("n").cast("double") - 3)
    return out.select(
        "n",
        "rho",
        F.when(F.col("rho").isNotNull(), t_p(t, F.col("n") - 2)).alias("p_value"),
        F.when(F.abs(F.col("rho")) >= 1.0, F.col("rho")).otherwise(F.tanh(z - Z_95 * se)).alias("ci_low"),
        F.when(F.abs(F.col("rho")) >= 1.0, F.col("rho")).otherwise(F.tanh(z + Z_95 * se)).alias("ci_high"),
    )


def chi_square_2x2(sample: DataFrame, a: Column, b: Column) -> DataFrame:
    """Pearson chi-square (no continuity correction) of two yes/no conditions, with the four cells,
    1-df p-value and Cramer's V. NULL statistics when a margin is 0."""
    cells = sample.agg(
        F.count(F.lit(1)).alias("n"),
        count_where(a & b).alias("delayed_low"),
        count_where(a & ~b).alias("delayed_not_low"),
        count_where(~a & b).alias("ontime_low"),
        count_where(~a & ~b).alias("ontime_not_low"),
    )
    dl, dn, ol, on = (F.col(c).cast("double") for c in ("delayed_low", "delayed_not_low", "ontime_low", "ontime_not_low"))
    r1, r2, c1, c2 = dl + dn, ol + on, dl + ol, dn + on
    nn = F.col("n").cast("double")
    chi = F.when((r1 > 0) & (r2 > 0) & (c1 > 0) & (c2 > 0), nn * F.pow(dl * on - dn * ol, 2) / (r1 * r2 * c1 * c2))
    out = cells.withColumn("chi_square", chi)
    return out.withColumn("p_value", F.when(F.col("chi_square").isNotNull(), chi2_1df_p(F.col("chi_square")))).withColumn(
        "cramers_v", F.sqrt(F.col("chi_square") / nn)
    )


def mann_whitney(sample: DataFrame, group: Column, value: str) -> DataFrame:
    """Mann-Whitney U of ``value`` for group true against false, with tie-corrected normal z
    (no continuity correction), two-sided p-value and rank-biserial correlation."""
    h = sample.groupBy(value).agg(count_where(group).alias("_c1"), count_where(~group).alias("_c0"))
    h = h.withColumn("_t", F.col("_c1") + F.col("_c0"))
    r = _midranks(h, value, "_t", "_rank")
    m = r.agg(
        F.sum("_c1").alias("n1"),
        F.sum("_c0").alias("n0"),
        F.sum(F.col("_c1") * F.col("_rank")).alias("r1"),
        F.sum(F.pow(F.col("_t").cast("double"), 3) - F.col("_t")).alias("ties"),
    )
    n1, n0 = F.col("n1").cast("double"), F.col("n0").cast("double")
    big_n = n1 + n0
    u = F.col("r1") - n1 * (n1 + 1) / 2
    var = n1 * n0 / 12.0 * ((big_n + 1) - F.col("ties") / (big_n * (big_n - 1)))
    ok = (F.col("n1") > 0) & (F.col("n0") > 0) & (var > 1e-12)
    out = m.select(
        F.coalesce(F.col("n1"), F.lit(0)).cast("bigint").alias("n_delayed"),
        F.coalesce(F.col("n0"), F.lit(0)).cast("bigint").alias("n_on_time"),
        F.when(ok, u).alias("u"),
        F.when(ok, (u - n1 * n0 / 2) / F.sqrt(var)).alias("z"),
        F.when(ok, 2 * u / (n1 * n0) - 1).alias("rank_biserial"),
    )
    return out.withColumn("p_value", F.when(F.col("z").isNotNull(), normal_p(F.col("z")))).select(
        "n_delayed", "n_on_time", "u", "z", "p_value", "rank_biserial"
    )


def _wilson(x: Column, n: Column) -> tuple[Column, Column]:
    p = x / n
    z2 = Z_95 * Z_95
    denom = 1 + z2 / n
    center = (p + z2 / (2 * n)) / denom
    half = Z_95 / denom * F.sqrt(p * (1 - p) / n + z2 / (4 * n * n))
    return center - half, center + half


def rate_difference(sample: DataFrame, group: Column, event: Column) -> DataFrame:
    """Difference in event rate between group true (1) and false (0) with Newcombe's hybrid score
    interval, and the risk ratio with a log-normal interval."""
    c = sample.agg(
        count_where(group).alias("n1"),
        count_where(group & event).alias("x1"),
        count_where(~group).alias("n0"),
        count_where(~group & event).alias("x0"),
    )
    n1, x1, n0, x0 = (F.col(k).cast("double") for k in ("n1", "x1", "n0", "x0"))
    ok = (F.col("n1") > 0) & (F.col("n0") > 0)
    p1, p0 = x1 / n1, x0 / n0
    l1, u1 = _wilson(x1, n1)
    l0, u0 = _wilson(x0, n0)
    d = p1 - p0
    rr_ok = ok & (F.col("x1") > 0) & (F.col("x0") > 0)
    se = F.sqrt(1 / x1 - 1 / n1 + 1 / x0 - 1 / n0)
    lrr = F.log(p1 / p0)
    return c.select(
        "n1",
        "x1",
        "n0",
        "x0",
        F.when(ok, d).alias("rate_difference"),
        F.when(ok, d - F.sqrt(F.pow(p1 - l1, 2) + F.pow(u0 - p0, 2))).alias("diff_ci_low"),
        F.when(ok, d + F.sqrt(F.pow(u1 - p1, 2) + F.pow(p0 - l0, 2))).alias("diff_ci_high"),
        F.when(rr_ok, p1 / p0).alias("risk_ratio"),
        F.when(rr_ok, F.exp(lrr - Z_95 * se)).alias("rr_ci_low"),
        F.when(rr_ok, F.exp(lrr + Z_95 * se)).alias("rr_ci_high"),
    )
