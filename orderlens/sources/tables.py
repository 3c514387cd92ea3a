"""Access to the seven source tables stored as Parquet under one data directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderlens.schemas import SPECS, TABLE_NAMES
from orderlens.session import configure


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One source table, read lazily so that filters and column pruning reach the Parquet scan."""
    if name not in SPECS:
        raise KeyError(f"unknown table {name!r}")
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass
class Tables:
    """The source tables of one data set, each a lazy DataFrame."""

    category_names: DataFrame
    shoppers: DataFrame
    products: DataFrame
    purchase_orders: DataFrame
    order_lines: DataFrame
    order_payments: DataFrame
    order_reviews: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in TABLE_NAMES}


def load(spark: SparkSession, data_dir: str) -> Tables:
    configure(spark)
    return Tables(**{n: read_table(spark, data_dir, n) for n in TABLE_NAMES})
