"""Tables of texts, pages and embeddings, reliable cuts of a plan's lineage, and free column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import shared_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that a lost executor costs no rerun."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (Spark compares names without case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def hashed_share(df: DataFrame, key: str, most: int, by: str | None = None) -> DataFrame:
    """About ``most`` rows of ``df``, or of each value of ``by``, chosen by a hash of ``key``; all rows where they are no more.

    The choice is the same on every run, and what is chosen doesn't grow with the number of partitions.
    NULLs of ``by`` are left out; it must have few values.
    """
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(1)), F.lit(1 << 40)) / (1 << 40)
    if by is None:
        return df.where(draw < most / max(most, df.count()))
    rates = df.groupBy(by).agg((F.lit(most) / F.greatest(F.lit(most), F.count("*"))).alias("share_taken"))
    return df.join(F.broadcast(rates), by).where(draw < F.col("share_taken")).drop("share_taken")
