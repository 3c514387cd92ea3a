"""Review selection on hand-built rows covering every selection basis and the odd cases."""

import datetime as dt
import random

from orderlens.operators import reviews as R
from orderlens.schemas import ORDER_REVIEWS


def ts(day, hour=0):
    return dt.datetime(2018, 1, day, hour, 0, 0)


def reviews_df(spark, rows):
    # (row_id, review_id, order_id, score, creation, answer); comment columns are left empty.
    full = [(r, rid, o, s, None, None, c, a) for r, rid, o, s, c, a in rows]
    return spark.createDataFrame(full, ORDER_REVIEWS.schema)


ROWS = [
    # single review
    (1, "r1", "o1", 5, ts(1), ts(2)),
    # latest answer wins, untied
    (2, "r2", "o2", 1, ts(1), ts(3)),
    (3, "r3", "o2", 4, ts(1), ts(5)),
    # same answer time, later creation decides
    (4, "r4", "o3", 2, ts(1), ts(6)),
    (5, "r5", "o3", 3, ts(2), ts(6)),
    # tied on both times: review_id decides (binary order: lower-case after upper-case)
    (6, "AAA", "o4", 5, ts(1), ts(6)),
    (7, "aaa", "o4", 1, ts(1), ts(6)),
    # only invalid scores: no selection, audit says no_valid_score
    (8, "r8", "o5", None, ts(1), ts(2)),
    (9, "r9", "o5", 9, ts(1), None),
    # one valid among several, no answer time: NULL answers rank last
    (10, "r10", "o6", 0, ts(3), ts(4)),
    (11, "r11", "o6", 4, ts(1), None),
    # same review_id loaded twice: the row id breaks the tie
    (12, "dup", "o7", 2, ts(1), ts(2)),
    (13, "dup", "o7", 2, ts(1), ts(2)),
    # a NULL answer loses to any answer time
    (14, "r14", "o8", 1, ts(9), None),
    (15, "r15", "o8", 5, ts(1), ts(2)),
]


def test_selection_basis_and_choice(spark):
    sel = {r["order_id"]: r for r in R.select_order_reviews(reviews_df(spark, ROWS)).collect()}
    assert set(sel) == {"o1", "o2", "o3", "o4", "o6", "o7", "o8"}
    assert sel["o1"]["selection_basis"] == "single_review"
    assert (sel["o2"]["review_row_id"], sel["o2"]["selection_basis"]) == (3, "latest_answer_timestamp")
    assert (sel["o3"]["review_row_id"], sel["o3"]["selection_basis"]) == (5, "latest_creation_date")
    assert (sel["o4"]["review_id"], sel["o4"]["selection_basis"]) == ("aaa", "review_id_tiebreaker")
    assert (sel["o6"]["review_row_id"], sel["o6"]["selection_basis"]) == (11, "latest_creation_date")
    assert (sel["o7"]["review_row_id"], sel["o7"]["selection_basis"]) == (13, "review_id_tiebreaker")
    assert (sel["o8"]["review_row_id"], sel["o8"]["selection_basis"]) == (15, "latest_answer_timestamp")
    assert sel["o2"]["min_valid_score"] == 1 and sel["o2"]["has_conflicting_scores"] == 1
    assert sel["o7"]["has_conflicting_scores"] == 0
    assert sel["o6"]["review_record_count"] == 2 and sel["o6"]["valid_review_count"] == 1


def test_audit_counts_every_row(spark):
    audit = {r["order_id"]: r for r in R.review_audit(reviews_df(spark, ROWS)).collect()}
    assert len(audit) == 8
    o5 = audit["o5"]
    assert (o5["total_reviews"], o5["valid_reviews"], o5["invalid_reviews"]) == (2, 0, 2)
    assert o5["selection_basis"] == "no_valid_score" and o5["latest_score"] is None
    assert o5["distinct_valid_scores"] is None and o5["has_missing_answer_time"] == 1
    assert (audit["o2"]["latest_band"], audit["o2"]["min_band"]) == ("high", "low")
    assert audit["o4"]["distinct_valid_scores"] == 2


def brute_force(rows):
    """Selection by sorting each order's valid reviews in Python."""
    out = {}
    by_order = {}
    for r in rows:
        by_order.setdefault(r[2], []).append(r)
    for o, rs in by_order.items():
        valid = [r for r in rs if r[3] is not None and 1 <= r[3] <= 5]
        if not valid:
            continue

        def key(r):
            return (r[5] is not None, r[5] or dt.datetime.min, r[4] is not None, r[4] or dt.datetime.min, r[1].encode(), r[0])

        best = max(valid, key=key)
        out[o] = best[0]
    return out


def test_matches_brute_force_on_random_rows(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        order = f"o{rng.randrange(60)}"
        answer = None if rng.random() < 0.2 else ts(rng.randrange(1, 4), rng.randrange(2))
        rows.append((i, rng.choice(["a", "b", "B"]), order, rng.choice([None, 0, 1, 2, 3, 4, 5, 5, 9]), ts(rng.randrange(1, 3)), answer))
    got = {r["order_id"]: r["review_row_id"] for r in R.select_order_reviews(reviews_df(spark, rows)).collect()}
    assert got == brute_force(rows)


def test_split_summaries_merge_exactly(spark):
    rng = random.Random(5)
    rows = [
        (i, rng.choice(["a", "b"]), f"o{rng.randrange(25)}", rng.choice([None, 1, 3, 5, 6]), ts(rng.randrange(1, 3)),
         None if rng.random() < 0.3 else ts(rng.randrange(1, 3)))
        for i in range(200)
    ]
    whole = reviews_df(spark, rows)
    first = reviews_df(spark, rows[:90])
    second = reviews_df(spark, rows[90:])
    merged = R.merge_review_states(R.review_state(first), R.review_state(second))
    a = R.selection_from_stats(R.finalize_review_state(merged))
    b = R.select_order_reviews(whole)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_unresolved_ties(spark):
    rows = [(1, "x", "o1", 1, ts(1), ts(2)), (2, "x", "o1", 5, ts(1), ts(2)), (3, "y", "o2", 4, ts(1), None), (4, "y", "o2", 4, ts(1), None)]
    ties = R.unresolved_ties(reviews_df(spark, rows)).collect()
    assert [(t["order_id"], t["review_rows"], t["distinct_scores"]) for t in ties] == [("o1", 2, 2)]


def test_every_level_combines_before_its_shuffle(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = R.review_order_stats(reviews_df(spark, ROWS))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    lines = plan.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    # No whole-order repartition: a hot order must not land in one task before any reduction.
    assert "REPARTITION_BY_COL" not in plan
    assert len(exchanges) == 3
    for i in exchanges:
        assert "partial_" in lines[i + 1]
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_hot_order_spread_over_many_partitions(spark):
    # One order holds a third of all rows, spread over many input partitions, with many ties.
    rng = random.Random(11)
    rows = []
    for i in range(1500):
        order = "hot" if i % 3 == 0 else f"o{rng.randrange(200)}"
        answer = None if rng.random() < 0.1 else ts(rng.randrange(1, 3), rng.randrange(2))
        rows.append((i, rng.choice(["a", "b", "c"]), order, rng.choice([None, 1, 2, 3, 4, 5, 7]), ts(rng.randrange(1, 3)), answer))
    df = reviews_df(spark, rows).repartition(16)
    sel = {r["order_id"]: r for r in R.select_order_reviews(df).collect()}
    assert {o: r["review_row_id"] for o, r in sel.items()} == brute_force(rows)
    hot = [r for r in rows if r[2] == "hot"]
    assert sel["hot"]["review_record_count"] == len(hot)
    assert sel["hot"]["valid_review_count"] == sum(1 for r in hot if r[3] is not None and 1 <= r[3] <= 5)
