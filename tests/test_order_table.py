"""The order table after any split of its sources into batches equals one built from all rows at once."""

import random

import pytest
from pyspark.sql import functions as F

from orderlens.operators import datasets as D
from orderlens.sources import order_table, pointer
from orderlens.sources import tables as T
from orderlens.sources.buckets import read_buckets

COLUMNS = ["order_id", "order_status", "items_total", "payment_total", "review_score"]
NAMES = ("purchase_orders", "order_lines", "order_payments", "order_reviews")


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return T.load(spark, f"{data_root}/odd")


@pytest.fixture(scope="module")
def whole(tables):
    built = D.build_order_analysis(tables.purchase_orders, tables.order_reviews, tables.order_lines, tables.order_payments, tables.products, tables.category_names)
    return sorted(map(tuple, built.withColumnRenamed("selected_review_score", "review_score").select(COLUMNS).collect()))


def content(spark, store):
    return sorted(map(tuple, order_table.read_orders(spark, store).select(COLUMNS).collect()))


@pytest.mark.parametrize("seed", [1, 2])
def test_any_split_and_repeated_batches(spark, tables, whole, tmp_path, seed):
    draw, t = random.Random(seed), tables.as_dict()
    batches = [{n: t[n].where(F.pmod(F.xxhash64(F.lit(seed), *t[n].columns), F.lit(4)) == k) for n in NAMES} for k in range(4)]
    for batch in [*draw.sample(batches, 4), draw.choice(batches)]:
        order_table.apply_order_batch(str(tmp_path), batch, buckets=4)
    assert content(spark, str(tmp_path)) == whole


def test_children_before_their_orders_and_copies_in_two_batches(spark, tables, whole, tmp_path):
    t, store = tables.as_dict(), str(tmp_path)
    order_table.apply_order_batch(store, {n: t[n] for n in NAMES[1:]}, buckets=4)
    assert content(spark, store) == []
    order_table.apply_order_batch(store, {"order_lines": t["order_lines"].limit(20), "purchase_orders": t["purchase_orders"]})
    assert content(spark, store) == whole


def test_only_touched_buckets_are_rewritten_and_a_stopped_batch_leaves_no_trace(spark, tables, whole, tmp_path, monkeypatch):
    t, store = tables.as_dict(), str(tmp_path)
    order_table.apply_order_batch(store, {n: t[n] for n in NAMES}, buckets=16)
    before = pointer.current(spark, store)["places"]["orders"]
    # A made-up payment for one order.
    late = t["order_payments"].limit(1).withColumn("payment_sequential", F.lit(99).cast("long"))
    with monkeypatch.context() as stopped:
        stopped.setattr(pointer, "switch", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            order_table.apply_order_batch(store, {"order_payments": late})
    assert content(spark, store) == whole
    (touched,) = order_table.apply_order_batch(store, {"order_payments": late})
    after = pointer.current(spark, store)["places"]["orders"]
    assert {b for b in after if after[b] != before[b]} == {str(touched)}
    assert len(set(content(spark, store)) - set(whole)) == 1


def test_lines_that_differ_by_a_microsecond_are_two(spark, tables, tmp_path):
    t, store = tables.as_dict(), str(tmp_path)
    one = t["order_lines"].where("price > 0").limit(1).withColumn("order_id", F.lit("made-up"))
    later = one.withColumn("shipping_limit_date", F.expr("shipping_limit_date + INTERVAL '0.000001' SECOND"))
    order = t["purchase_orders"].limit(1).withColumn("order_id", F.lit("made-up"))
    order_table.apply_order_batch(store, {"purchase_orders": order, "order_lines": one.union(one).union(later)}, buckets=4)
    line = one.first()
    assert content(spark, store)[0][2] == 2 * (line["price"] + line["freight_value"])
    assert {len(r["digest"]) for r in read_buckets(spark, store).where("kind = 'line'").collect()} == {16}
