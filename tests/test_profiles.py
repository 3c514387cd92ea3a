"""Profiles, summaries and sketches against pandas over the same tables."""

import pandas as pd
import pytest

from orderlens.plans import audit, datasets, quality, reviews, sales


@pytest.fixture
def folder(data_root):
    return f"{data_root}/odd"


def read(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def test_missing_values_of_each_column(spark, folder):
    found = {(r["table_name"], r["column_name"]): r for r in quality.column_missing_profile(spark, folder).collect()}
    for name in {t for t, _ in found}:
        table = read(folder, name)
        for column, missing in table.isna().sum().items():
            r = found.get((name, column))
            assert (r["null_count"] if r else 0) == missing
            assert not r or r["null_rate"] == pytest.approx(missing / len(table), abs=1e-4)


def test_ranges_of_numbers(spark, folder):
    rows = [r for r in quality.column_ranges(spark, folder).collect() if r["table_name"] == "products"]
    table = read(folder, "products")
    assert rows
    for r in rows:
        column = table[r["column_name"]]
        assert (float(r["min_value"]), float(r["max_value"]), r["null_count"]) == (column.min(), column.max(), column.isna().sum())


def test_approximate_persons_stay_near_the_exact_count(spark, folder):
    orders, people = read(folder, "purchase_orders"), read(folder, "shoppers")
    joined = orders.merge(people[people["customer_id"].notna()], on="customer_id")
    exact = joined.groupby(joined["order_purchase_timestamp"].dt.strftime("%Y-%m"))["customer_unique_id"].nunique()
    found = {r["purchase_month"]: r["persons_approx"] for r in sales.approx_persons_by_month(spark, folder).collect() if r["purchase_month"]}
    assert set(found) == set(exact.index)
    assert all(abs(found[m] - n) <= 2 + 0.05 * n for m, n in exact.items())


def test_review_summary_adds_up_to_the_selected_reviews(spark, folder):
    chosen = reviews.select_order_reviews(spark, folder).groupBy("selection_basis").count().collect()
    summary = reviews.review_selection_summary(spark, folder).where("section = 'basis' AND orders > 0").collect()
    assert {r["value"]: r["orders"] for r in summary} == dict(map(tuple, chosen))


def test_order_summary_counts_the_clean_orders(spark, folder):
    clean = datasets.build_clean_orders(spark, folder).toPandas()
    found = dict(map(tuple, audit.clean_orders_summary(spark, folder).select("metric", "value").collect()))
    assert found["orders"] == len(clean)
    assert found["date_anomaly_orders"] == clean["has_date_anomaly"].sum()
