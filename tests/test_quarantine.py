"""Source rows parted by the schema's rules: every rejected key, against a plain pass over all rows."""

from collections import Counter, defaultdict
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.operators.quarantine import part_rows, rejections, with_broken_rules
from orderlens.plans import quality
from orderlens.schemas import SPECS
from orderlens.sources import tables as T


def plain_rejections(tables):
    rows = {n: df.collect() for n, df in tables.items()}
    found = Counter()
    for name, spec in SPECS.items():
        seen, parents = defaultdict(int), {c: {r[pc] for r in rows[p]} for c, p, pc in spec.parents}
        for r in rows[name]:
            key = tuple(r[k] for k in spec.key)
            broken = [f"notnull:{name}.{c}" for c in spec.not_null if r[c] is None]
            broken += [f"fk:{name}.{c}" for c, known in parents.items() if r[c] is not None and r[c] not in known]
            broken += [f"nonneg:{name}.{c}" for c, v in r.asDict().items() if isinstance(v, (int, Decimal)) and c != "review_score" and v < 0]
            broken += ["range:order_reviews.review_score"] * (name == "order_reviews" and r["review_score"] is not None and not 1 <= r["review_score"] <= 5)
            broken += [f"pk:{name}"] * (seen[key] > 0)
            seen[key] += 1
            text = "|".join("" if k is None else str(k) for k in key) if len(key) > 1 or key[0] is not None else None
            found.update((name, text, rule) for rule in broken)
    return found


@pytest.fixture(scope="module")
def dirty(spark, data_root):
    """The tables with made-up faults: negative and missing values, an unknown product, and one line sent 300 times."""
    t = T.load(spark, f"{data_root}/odd")
    lines, first = t.order_lines, t.order_lines.orderBy("order_id", "order_item_id").limit(1)
    bad = first.withColumn("price", F.lit(-1).cast("decimal(12,2)")).withColumn("product_id", F.lit("none")).withColumn("seller_id", F.lit(None).cast("string"))
    nobody = t.shoppers.limit(2).withColumn("customer_id", F.lit(None).cast("string"))
    return replace(t, order_lines=lines.union(bad.withColumn("order_id", F.lit("lost"))).union(first.crossJoin(spark.range(300)).drop("id")), shoppers=t.shoppers.union(nobody)).as_dict()


def test_every_rejected_key(dirty, tmp_path):
    parted = part_rows(dirty, str(tmp_path / "parted"))
    assert {tuple(r)[:3]: r["source_rows"] for r in rejections(parted).collect()} == plain_rejections(dirty)
    for name, rows in parted.items():
        sides = {side: rows.where(F.col("outcome") == side) for side in ("accepted", "rejected")}
        assert sides["accepted"].where("size(broken_rules) > 0").isEmpty() and sides["rejected"].where("size(broken_rules) = 0").isEmpty()
        both = rows.select(dirty[name].columns)
        assert both.exceptAll(dirty[name]).isEmpty() and dirty[name].exceptAll(both).isEmpty()


def test_sums_equal_the_violation_counts(spark, data_root):
    counts = {r["rule"]: r["violations"] for r in quality.constraint_violations(spark, f"{data_root}/sf0.001").collect()}
    listed = quality.quarantine_source_rows(spark, f"{data_root}/sf0.001").groupBy("rule").agg(F.sum("source_rows").alias("n"))
    assert {r["rule"]: r["n"] for r in listed.collect()} == {rule: n for rule, n in counts.items() if n}


def test_orphans_are_listed(spark, data_root, tmp_path):
    found = quality.foreign_key_audit(spark, f"{data_root}/odd", str(tmp_path)).collect()
    for r in found:
        assert spark.read.parquet(f"{tmp_path}/{r['relationship']}").count() == r["orphan_rows"]


def test_rows_stay_where_they_are_if_few_break_a_rule(spark, data_root):
    tables, key = T.load(spark, f"{data_root}/sf0.1").as_dict(), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "100k")
        plan = with_broken_rules(tables["order_lines"], SPECS["order_lines"], tables)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
