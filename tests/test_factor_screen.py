"""The low-score screen against sums worked out in plain Python, on made-up orders."""

from collections import Counter

import pytest

from orderlens.operators.segments import factor_screen


def test_screen_matches_plain_sums(spark):
    rows = [("state", "SP" if i % 3 else "RJ", str(i), i % 4 == 0 or i % 3 == 0) for i in range(60)]
    rows += [("seller", f"s{i % 5}", str(i), i % 5 == 1) for i in range(60)] + [("band", "only", str(i), i % 2 == 0) for i in range(10)]
    found = {(r["dimension"], r["value"]): r for r in factor_screen(spark.createDataFrame(rows, "dimension string, value string, order_id string, is_low boolean"), 0.25).collect()}
    cells = Counter((d, v, low) for d, v, _, low in rows)
    assert len(found) == len({(d, v) for d, v, *_ in rows})
    for d in ("state", "seller", "band"):
        values = sorted({v for e, v, *_ in rows if e == d})
        n, low = sum(cells[d, v, x] for v in values for x in (True, False)), sum(cells[d, v, True] for v in values)
        chi = 0.0
        for v in values:
            total = cells[d, v, True] + cells[d, v, False]
            for x, share in ((True, low / n), (False, 1 - low / n)):
                chi += (cells[d, v, x] - total * share) ** 2 / (total * share)
            r = found[d, v]
            assert (r["orders"], r["low_orders"]) == (total, cells[d, v, True])
            assert r["low_rate"] == pytest.approx(cells[d, v, True] / total, abs=1e-4)
        for v in values:
            assert found[d, v]["chi_square"] == pytest.approx(chi, abs=1e-4)
            assert found[d, v]["cramers_v"] == (pytest.approx((chi / n) ** 0.5, abs=1e-6) if len(values) > 1 else None)
    assert [found[k]["dimension_rank"] for k in (("seller", "s0"), ("state", "SP"), ("band", "only"))] == [1, 2, None]
