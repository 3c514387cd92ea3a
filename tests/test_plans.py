"""Plan properties of the main jobs: JVM-side expressions, pushdown, and results that do not depend
on input partitioning."""

import pytest

from orderlens.operators import datasets as D
from orderlens.plans import datasets, delivery, sales
from orderlens.sources import tables as T

JOBS = [delivery.reviews_by_delay_band, delivery.delay_summary, datasets.build_order_analysis, sales.category_contribution,
        sales.hot_seller_delivery_profile, datasets.build_legacy_order_fact]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, data_root, job):
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns(spark, data_root):
    df = delivery.delay_summary(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<order_status:string,order_delivered_customer_date" in plan
    assert "review_comment_message" not in plan
    # The review join feeds no delay metric; Catalyst drops it, so the review table is not read.
    assert "order_reviews.parquet" not in plan


def test_partitioning_does_not_change_results(spark, data_root):
    t = T.load(spark, f"{data_root}/odd")
    a = D.build_order_analysis(t.purchase_orders, t.order_reviews, t.order_lines, t.order_payments, t.products, t.category_names)
    b = D.build_order_analysis(
        t.purchase_orders.repartition(11), t.order_reviews.repartition(3), t.order_lines.repartition(13), t.order_payments.repartition(2),
        t.products.repartition(5), t.category_names,
    )
    cols = [c for c in a.columns if c != "payment_sequence"]
    assert a.select(cols).exceptAll(b.select(cols)).count() == 0


def test_raw_quality_report_overall_row(spark, data_root):
    from orderlens.plans import audit

    rows = audit.raw_quality_report(spark, f"{data_root}/odd").collect()
    overall = [r for r in rows if r["check_name"] == "overall"]
    others = [r for r in rows if r["check_name"] != "overall"]
    assert len(overall) == 1
    assert overall[0]["passed"] == all(r["passed"] for r in others)
    assert overall[0]["detail"] == f"checks={len(others)}"


def test_table_profile_matches_brute_force(spark, data_root):
    from functools import reduce

    from pyspark.sql import functions as F

    from orderlens.plans.quality import table_profile
    from orderlens.schemas import SPECS
    from orderlens.sources.tables import read_table

    data_dir = f"{data_root}/odd"
    got = {r["table_name"]: r.asDict() for r in table_profile(spark, data_dir).collect()}
    for n, r in got.items():
        spec = SPECS[n]
        df = read_table(spark, data_dir, n)
        content = [c for c in df.columns if c != spec.surrogate]
        key = list(spec.key)
        rows = df.count()
        assert r["row_count"] == rows
        assert r["duplicate_rows"] == rows - df.select(*content).distinct().count()
        assert r["key_repeat_rows"] == rows - df.select(*key).distinct().count()
        assert r["key_null_rows"] == df.filter(reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])).count()
        assert r["missing_cells"] == sum(df.filter(F.col(c).isNull()).count() for c in df.columns)


def test_checked_join_ignores_null_right_keys_and_rejects_repeats(spark):
    import pytest

    from orderlens.operators.datasets import checked_join

    # Made-up rows: right-side NULL keys (which never match) and one repeated key.
    left = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    right = spark.createDataFrame([("a", "x"), (None, "n1"), (None, "n2")], "k string, w string")
    rows = sorted(checked_join(left, right, "k", "left").collect(), key=lambda r: r["v"])
    assert [(r["k"], r["v"], r["w"]) for r in rows] == [("a", 1, "x"), ("b", 2, None), (None, 3, None)]
    repeated = spark.createDataFrame([("a", "x"), ("a", "y")], "k string, w string")
    with pytest.raises(Exception):
        checked_join(left, repeated, "k", "left").collect()
