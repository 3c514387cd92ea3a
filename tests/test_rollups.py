"""Order roll-ups of lines and payments against Python over hand-built rows, including one order
that holds a third of all rows, repeated rows and NULL categories."""

import decimal
import random

from orderlens.operators import rollups as U

D = decimal.Decimal


def lines_df(spark, rows):
    schema = (
        "order_id string, order_item_id int, product_id string, seller_id string, price decimal(12,2), "
        "freight_value decimal(12,2), product_category_name string, product_category_name_english string, "
        "has_missing_category int, has_untranslated_category int"
    )
    return spark.createDataFrame(rows, schema)


def make_lines(rng):
    cats = [("moveis", "furniture"), ("beleza", "beauty"), ("sem_traducao", None), (None, None)]
    rows = []
    for i in range(1200):
        order = "hot" if i % 3 == 0 else f"o{rng.randrange(150)}"
        cat, en = rng.choice(cats)
        rows.append((
            order, i, f"p{rng.randrange(40)}", f"s{rng.randrange(12)}", D(rng.randrange(100, 9999)) / 100,
            D(rng.randrange(0, 999)) / 100, cat, en, int(cat is None), int(cat is not None and en is None),
        ))
    # a small order whose lines share one category
    rows += [("single", 1, "p1", "s1", D("10.00"), D("1.00"), "moveis", "furniture", 0, 0),
             ("single", 2, "p2", "s1", D("5.50"), D("1.00"), "moveis", "furniture", 0, 0)]
    return rows


def expected_items(rows):
    out = {}
    by = {}
    for r in rows:
        by.setdefault(r[0], []).append(r)
    for o, rs in by.items():
        cats = {r[6] for r in rs if r[6] is not None}
        cats_en = {r[7] for r in rs if r[7] is not None}
        prices = [r[4] for r in rs]
        out[o] = {
            "item_count": len(rs),
            "distinct_products": len({r[2] for r in rs}),
            "distinct_sellers": len({r[3] for r in rs}),
            "distinct_categories": len(cats),
            "price_sum": sum(prices),
            "freight_sum": sum(r[5] for r in rs),
            "min_price": min(prices),
            "max_price": max(prices),
            "mean_price": float(sum(prices)) / len(prices),
            "single_category": next(iter(cats)) if len(cats) == 1 else None,
            "single_category_english": next(iter(cats_en)) if len(cats) == 1 and len(cats_en) == 1 else None,
            "any_missing_category": max(r[8] for r in rs),
        }
    return out


def test_items_rollup_matches_python(spark):
    rows = make_lines(random.Random(2))
    got = {r["order_id"]: r.asDict() for r in U.order_items_rollup(lines_df(spark, rows).repartition(12)).collect()}
    want = expected_items(rows)
    assert set(got) == set(want)
    for o, w in want.items():
        for k, v in w.items():
            if k == "mean_price":
                assert abs(got[o][k] - v) < 1e-9, (o, k)
            else:
                assert got[o][k] == v, (o, k, got[o][k], v)
    assert got["single"]["single_category"] == "moveis" and got["hot"]["single_category"] is None


def test_distinct_lines_drops_only_full_repeats(spark):
    rows = make_lines(random.Random(4))
    doubled = rows + rows[:50] + [rows[0]]
    df = lines_df(spark, doubled).repartition(9)
    assert U.distinct_lines(df).count() == len(set(doubled))


def payments_df(spark, rows):
    return spark.createDataFrame(
        rows, "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value decimal(12,2)"
    )


def test_sequence_gap_flag_and_lists(spark):
    rng = random.Random(8)
    rows = [("hot", i, rng.choice(["credit_card", "voucher"]), 1, D("1.00")) for i in range(1, 601)]
    rows += [
        ("ok", 1, "boleto", 1, D("5.00")), ("ok", 2, "voucher", 1, D("5.00")),
        ("skip", 1, "voucher", 1, D("1.00")), ("skip", 3, "voucher", 1, D("1.00")),
        ("repeat", 1, "voucher", 1, D("1.00")), ("repeat", 1, "credit_card", 1, D("2.00")),
        ("zero", 0, "voucher", 1, D("1.00")),
        ("nullseq", None, "voucher", 1, D("1.00")), ("nullseq", 1, "voucher", 1, D("2.00")),
    ]
    df = payments_df(spark, rows).repartition(7)
    roll = U.order_payments_rollup(df)
    flags = {r["order_id"]: r["has_sequence_gap"] for r in roll.collect()}
    assert flags == {"hot": 0, "ok": 0, "skip": 1, "repeat": 1, "zero": 1, "nullseq": 1}
    lists = {r["order_id"]: (r["payment_rows"], r["sequence"]) for r in U.gap_sequences(df, roll).collect()}
    assert lists["skip"] == (2, [1, 3])
    assert lists["repeat"] == (2, [1, 1])
    assert lists["zero"] == (1, [0])
    assert lists["nullseq"] == (2, [None, 1])
    assert set(lists) == {"skip", "repeat", "zero", "nullseq"}
