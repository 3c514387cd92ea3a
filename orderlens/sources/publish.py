"""Publishing derived datasets for SQL users, with resume after an interrupted build.

Each dataset is materialised as Parquet under a store folder, with Spark's ``_SUCCESS`` marker as
the completion flag, and exposed as a temporary view of the same name. Modes:

* ``create``  - build every dataset; refuse if any already exists;
* ``require`` - build nothing; fail unless every dataset exists;
* ``resume``  - build only the datasets that are missing or incomplete.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderlens.session import exists

MODES = ("create", "require", "resume")


def dataset_path(store: str, name: str) -> str:
    return f"{store.rstrip('/')}/{name}"


def is_complete(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def publish_datasets(spark: SparkSession, builders: dict[str, Callable[[], DataFrame]], store: str, mode: str = "resume") -> DataFrame:
    """Materialise and register datasets; returns (dataset, action, rows) per dataset."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    status = []
    for name, build in builders.items():
        path = dataset_path(store, name)
        done = is_complete(spark, path)
        if mode == "create" and exists(spark, path):
            raise FileExistsError(f"dataset {name} already exists at {path}")
        if mode == "require" and not done:
            raise FileNotFoundError(f"dataset {name} is missing at {path}")
        if done:
            action = "reused"
        else:
            # An incomplete folder from a stopped run of this build is replaced as a whole.
            build().write.mode("overwrite").parquet(path)
            action = "built"
        df = spark.read.parquet(path)
        df.createOrReplaceTempView(name)
        status.append((name, action, df.count()))
    return spark.createDataFrame(status, "dataset string, action string, rows bigint")
