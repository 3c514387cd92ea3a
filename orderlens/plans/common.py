"""Shared inputs for the jobs: the clean order table and the order fact, built lazily."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import datasets as D
from orderlens.operators import rollups as U
from orderlens.sources import tables as S


def tables(spark: SparkSession, data_dir: str) -> S.Tables:
    return S.load(spark, data_dir)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return D.build_clean_orders(t.purchase_orders, t.order_reviews)


def analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return D.build_order_analysis(t.purchase_orders, t.order_reviews, t.order_lines, t.order_payments, t.products, t.category_names)


def order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return D.legacy_order_fact(t.purchase_orders, t.shoppers, t.order_lines, t.order_payments, t.order_reviews)


def item_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    fact = D.legacy_order_fact(t.purchase_orders, t.shoppers, t.order_lines, t.order_payments, t.order_reviews)
    return D.legacy_item_fact(t.order_lines, t.products, t.category_names, fact)


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.distinct_lines(tables(spark, data_dir).order_lines)
