"""Order-level columns on hand-built orders: delay, bands, anomalies, eligibility and periods."""

import datetime as dt

from orderlens.functions import orders as O
from orderlens.schemas import PURCHASE_ORDERS


def t(m, d, h=0):
    return dt.datetime(2017, m, d, h, 0, 0)


# (order_id, status, purchase, approved, carrier, actual, estimated); made up for the test.
ORDERS = [
    ("a", "delivered", t(3, 1), t(3, 1, 2), t(3, 2), t(3, 10, 23), t(3, 10)),  # same calendar day: 0 days, on time
    ("b", "delivered", t(3, 1), t(3, 1, 2), t(3, 2), t(3, 12, 1), t(3, 10)),  # 2 days late
    ("c", "delivered", t(3, 1), None, t(3, 2), t(3, 17), t(3, 10)),  # 7 days: moderate; NULL approval never breaks a rule
    ("d", "delivered", t(3, 1), t(3, 1), t(3, 2), t(3, 18), t(3, 10)),  # 8 days: severe
    ("e", "delivered", t(3, 1), t(3, 1), None, None, t(3, 10)),  # missing actual
    ("f", "canceled", t(3, 1), t(2, 27), t(3, 5), t(3, 4), t(3, 10)),  # approval before purchase, actual before carrier
    ("g", "delivered", t(9, 5), t(9, 5), t(9, 6), t(9, 8), None),  # missing estimated
    ("h", None, t(12, 5), None, None, None, None),  # unknown status counts as not delivered
]


def orders_df(spark, rows):
    return spark.createDataFrame([(r[0], f"cust-{r[0]}", *r[1:]) for r in rows], PURCHASE_ORDERS.schema)


def test_columns(spark):
    df = orders_df(spark, ORDERS)
    rows = {r["order_id"]: r for r in O.with_order_features(df).collect()}
    assert [rows[k]["delay_days"] for k in "abcdefgh"] == [0, 2, 7, 8, None, -6, None, None]
    assert [rows[k]["delay_category"] for k in "abcd"] == ["on_time_or_early", "slight_delay", "moderate_delay", "severe_delay"]
    assert rows["e"]["delay_category"] == "not_applicable" and rows["e"]["is_delayed"] is None
    assert rows["f"]["is_delayed"] == 0  # set for any status
    assert [rows[k]["has_date_anomaly"] for k in "abcdefgh"] == [0, 0, 0, 0, 0, 1, 0, 0]
    assert [rows[k]["delivery_eligibility_reason"] for k in "aefgh"] == [
        "eligible",
        "missing_actual_delivery_date",
        "not_delivered",
        "missing_estimated_delivery_date",
        "not_delivered",
    ]
    assert rows["b"]["delay_hours_raw"] == 49.0
    assert (rows["g"]["purchase_month"], rows["g"]["is_primary_month"]) == ("2017-09", 1)
    assert rows["h"]["is_primary_month"] == 1


def test_boundary_months_and_transit(spark):
    df = orders_df(
        spark,
        [("x", "delivered", dt.datetime(2016, 9, 4, 21, 15), None, dt.datetime(2016, 9, 5), dt.datetime(2016, 9, 6, 12), dt.datetime(2016, 9, 30))],
    )
    r = O.with_order_features(df).withColumn("transit", O.transit_days()).first()
    assert (r["purchase_month"], r["is_primary_month"]) == ("2016-09", 0)
    assert r["transit"] == 1.5
