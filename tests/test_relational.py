"""Distributed row index, ntile, bounded rank and single-row merge against brute force."""

import random

import pandas as pd
from pyspark.sql import functions as F

from orderlens.operators.relational import bounded_rank_desc, global_row_index, merge_single_rows, ntile_from_index


def test_row_index_is_a_total_order(spark):
    rng = random.Random(1)
    rows = [(f"p{i:04d}", rng.randrange(5)) for i in range(1000)]
    df = spark.createDataFrame(rows, "uid string, v int").repartition(7)
    idx = global_row_index(df, [F.col("v").desc(), F.col("uid").asc()], "i", partitions=6).toPandas()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert list(idx.sort_values("i")["uid"]) == [r[0] for r in expected]
    assert sorted(idx["i"]) == list(range(1000))


def test_ntile_matches_sql_ntile(spark):
    for n in (1, 3, 5, 7, 12, 103):
        df = spark.range(n).withColumn("tile", ntile_from_index(F.col("id"), F.lit(n)))
        ours = [r["tile"] for r in df.orderBy("id").collect()]
        sql = [r[0] for r in spark.sql(f"SELECT ntile(5) OVER (ORDER BY id) FROM range({n})").collect()]
        assert ours == sql


def test_bounded_rank_equals_sql_rank(spark):
    rng = random.Random(2)
    rows = [(f"s{i}", round(rng.choice([3.5, 4.0, 4.25, 4.0, 2.0]), 4), rng.randrange(50)) for i in range(60)]
    df = spark.createDataFrame(rows, "k string, score double, n int")
    got = bounded_rank_desc(df, "score", "r", F.col("n") >= 30).toPandas().set_index("k")["r"]
    pdf = pd.DataFrame(rows, columns=["k", "score", "n"])
    big = pdf[pdf.n >= 30]
    expect = big.score.rank(method="min", ascending=False).astype(int)
    for k, v in zip(big.k, expect):
        assert got[k] == v
    assert got[pdf[pdf.n < 30].k].isna().all()


def test_merge_single_rows(spark):
    a = spark.createDataFrame([(1, "x")], "a int, b string")
    b = spark.createDataFrame([(True,)], "c boolean")
    assert merge_single_rows(a, b).collect()[0].asDict() == {"a": 1, "b": "x", "c": True}


def test_medians_and_ranks_by_running_counts(spark):
    from orderlens.operators.relational import median_row, rank_desc

    values = [(i * 37 % 101) / 4 for i in range(400)] + [None] * 5
    df = spark.createDataFrame([("ab"[i % 2], v) for i, v in enumerate(values)], "g string, v double").repartition(7)
    known = sorted(v for v in values if v is not None)
    assert median_row(df, F.col("v"), "m").first()["m"] == (known[199] + known[200]) / 2
    assert median_row(df.limit(0), F.col("v"), "m").first()["m"] is None
    for r in rank_desc(df, "g", "v", "place").collect():
        own = [v for i, v in enumerate(values) if "ab"[i % 2] == r["g"] and v is not None]
        assert r["place"] == (None if r["v"] is None else 1 + sum(v > r["v"] for v in own))
