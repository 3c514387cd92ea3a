"""Export, manifest and publishing jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.common import conform
from orderlens.operators import datasets as D
from orderlens.plans.common import tables
from orderlens.plans.datasets import CLEAN_ORDERS_SCHEMA, dataset_stages
from orderlens.session import fresh_path, settled_copy
from orderlens.sources import csv_io, manifest, publish
from orderlens.sources.tables import Tables


def export_clean_orders_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the clean order table as key-sorted CSV (refusing an existing target) and report what
    reading it back gives. Without a target, a new folder below the shared folder is used."""
    target = target or fresh_path(spark, "clean_orders_csv")
    t = tables(spark, data_dir)
    clean = conform(D.build_clean_orders(t.purchase_orders, t.order_reviews), CLEAN_ORDERS_SCHEMA)
    return csv_io.export_verified_csv(settled_copy(clean), target, ["order_id"])


def file_manifest(spark: SparkSession, data_dir: str, pattern: str = "*.parquet") -> DataFrame:
    """Size and SHA-256 of the files below a data directory whose names match ``pattern``, by default all Parquet files."""
    return conform(manifest.file_manifest(spark, data_dir, pattern), "file_name string, size_bytes bigint, sha256 string")


def dataset_builders(t: Tables, store: str | None = None) -> dict[str, Callable[[], DataFrame]]:
    """The derived datasets exposed to SQL users, in dependency order. With a ``store``, each is built from those before
    it as published there; without one, from the source tables alone."""
    spark = t.order_reviews.sparkSession
    read = (lambda name: spark.read.parquet(publish.dataset_path(store, name))) if store else None
    return {name: stage.build for name, stage in dataset_stages(t, read).items()}


def publish_derived_datasets(spark: SparkSession, data_dir: str, store: str, mode: str = "resume") -> DataFrame:
    """Materialise the derived datasets under ``store`` and register them as views."""
    return publish.publish_datasets(spark, dataset_builders(tables(spark, data_dir), store), store, mode)
