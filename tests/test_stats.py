"""Statistical tests against hand-computed and brute-force values."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from orderlens.functions import stats as S
from orderlens.operators import stats as ST


def test_tail_probabilities():
    assert abs(S.normal_two_sided(1.959964) - 0.05) < 1e-6
    assert abs(S.chi2_1df_sf(3.841459) - 0.05) < 1e-6
    # Student t: two-sided p of t = 2.228 with 10 degrees of freedom is 0.05; with 1 df, p(t=1) = 0.5.
    assert abs(S.t_two_sided(2.228139, 10) - 0.05) < 1e-6
    assert abs(S.t_two_sided(1.0, 1) - 0.5) < 1e-12
    assert abs(S.t_two_sided(3.0, 40000) - S.normal_two_sided(3.0)) < 1e-5


def midrank(x):
    order = np.argsort(x, kind="mergesort")
    ranks = np.empty(len(x))
    xs = np.asarray(x)[order]
    i = 0
    while i < len(xs):
        j = i
        while j + 1 < len(xs) and xs[j + 1] == xs[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    return ranks


def test_spearman_and_mann_whitney_match_brute_force(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(-20, 15), rng.choice([1, 1, 2, 3, 4, 5, 5, 5])) for _ in range(300)]
    df = spark.createDataFrame(rows, "delay_days int, score int")
    x = np.array([r[0] for r in rows], float)
    y = np.array([r[1] for r in rows], float)
    rho = np.corrcoef(midrank(x), midrank(y))[0, 1]
    got = ST.spearman(df, "delay_days", "score").first()
    assert abs(got["rho"] - rho) < 1e-12
    z = math.atanh(rho)
    assert abs(got["ci_low"] - math.tanh(z - 1.959964 / math.sqrt(297))) < 1e-12

    ranks = midrank(y)
    delayed = x > 0
    n1, n0 = delayed.sum(), (~delayed).sum()
    u = ranks[delayed].sum() - n1 * (n1 + 1) / 2
    _, counts = np.unique(y, return_counts=True)
    n = len(y)
    var = n1 * n0 / 12 * ((n + 1) - (counts ** 3 - counts).sum() / (n * (n - 1)))
    mw = ST.mann_whitney(df, F.col("delay_days") > 0, "score").first()
    assert abs(mw["u"] - u) < 1e-9
    assert abs(mw["z"] - (u - n1 * n0 / 2) / math.sqrt(var)) < 1e-9
    assert abs(mw["rank_biserial"] - (2 * u / (n1 * n0) - 1)) < 1e-12


def test_chi_square_2x2(spark):
    rows = [(True, True)] * 20 + [(True, False)] * 10 + [(False, True)] * 30 + [(False, False)] * 140
    df = spark.createDataFrame(rows, "a boolean, b boolean")
    r = ST.chi_square_2x2(df, F.col("a"), F.col("b")).first()
    n, a, b, c, d = 200, 20, 10, 30, 140
    chi = n * (a * d - b * c) ** 2 / ((a + b) * (c + d) * (a + c) * (b + d))
    assert abs(r["chi_square"] - chi) < 1e-9
    assert abs(r["cramers_v"] - math.sqrt(chi / n)) < 1e-12
    empty_margin = ST.chi_square_2x2(spark.createDataFrame([(True, True)], "a boolean, b boolean"), F.col("a"), F.col("b")).first()
    assert empty_margin["chi_square"] is None and empty_margin["p_value"] is None


def test_newcombe_interval(spark):
    # Newcombe (1998), example (a): 56/70 against 48/80 gives a difference of 0.2 with hybrid score
    # interval 0.0524 to 0.3339.
    rows = [(True, True)] * 56 + [(True, False)] * 14 + [(False, True)] * 48 + [(False, False)] * 32
    df = spark.createDataFrame(rows, "g boolean, e boolean")
    r = ST.rate_difference(df, F.col("g"), F.col("e")).first()
    assert abs(r["rate_difference"] - 0.2) < 1e-12
    assert abs(r["diff_ci_low"] - 0.0524) < 5e-5 and abs(r["diff_ci_high"] - 0.3339) < 5e-5
    rr = (56 / 70) / (48 / 80)
    se = math.sqrt(1 / 56 - 1 / 70 + 1 / 48 - 1 / 80)
    assert abs(r["rr_ci_low"] - math.exp(math.log(rr) - 1.959964 * se)) < 1e-12
