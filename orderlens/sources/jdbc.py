"""Relational database sink and source over JDBC.

Typed tables are written in batched inserts from every task at once (``numPartitions`` caps the
number of open connections by coalescing first), and read back in parallel slices of a numeric or
date column: each slice is one task with its own ``WHERE lower <= col < upper`` query. A query can
be read in place of a table; it is wrapped as a derived table so that it can be sliced as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WRITE_MODES = ("append", "overwrite", "error", "errorifexists", "ignore")


def source_relation(table: str | None = None, query: str | None = None) -> str:
    """The ``dbtable`` value for a table name or a query (as a derived table)."""
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    if table is not None:
        return table
    return f"({query.strip().rstrip(';')}) source_query"


def write_options(url: str, table: str, batch_size: int = 5000, num_partitions: int | None = None,
                  truncate: bool = False, properties: dict[str, str] | None = None) -> dict[str, str]:
    """Options of a batched JDBC write. ``truncate`` keeps the table definition on overwrite."""
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    opts = {"url": url, "dbtable": table, "batchsize": str(batch_size), "truncate": str(truncate).lower()}
    if num_partitions is not None:
        opts["numPartitions"] = str(num_partitions)
    opts.update(properties or {})
    return opts


def read_options(url: str, relation: str, partition_column: str | None = None, lower_bound=None, upper_bound=None,
                 num_partitions: int | None = None, fetch_size: int = 10000,
                 properties: dict[str, str] | None = None) -> dict[str, str]:
    """Options of a JDBC read, sliced on ``partition_column`` when given. The bounds only set the
    slice width; rows outside them still land in the first or last slice."""
    opts = {"url": url, "dbtable": relation, "fetchsize": str(fetch_size)}
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        opts.update({
            "partitionColumn": partition_column,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": str(num_partitions),
        })
    opts.update(properties or {})
    return opts


def write_table(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 5000,
                num_partitions: int | None = None, truncate: bool = False,
                properties: dict[str, str] | None = None) -> None:
    """Write ``df`` to a database table in batched inserts from all tasks."""
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}")
    opts = write_options(url, table, batch_size, num_partitions, truncate, properties)
    df.write.format("jdbc").options(**opts).mode(mode).save()


def column_bounds(spark: SparkSession, url: str, relation: str, column: str,
                  properties: dict[str, str] | None = None) -> tuple:
    """Minimum and maximum of a column, computed by the database (one small query)."""
    query = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {relation}"
    opts = {"url": url, "query": query}
    opts.update(properties or {})
    row = spark.read.format("jdbc").options(**opts).load().first()
    return row["lo"], row["hi"]


def read_table(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
               partition_column: str | None = None, num_partitions: int | None = None, fetch_size: int = 10000,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table or a query, in ``num_partitions`` parallel slices of ``partition_column`` when
    given (its bounds are asked from the database)."""
    relation = source_relation(table, query)
    lo = hi = None
    if partition_column is not None:
        lo, hi = column_bounds(spark, url, relation, partition_column, properties)
        if lo is None:
            partition_column = None  # empty source: one plain read
    opts = read_options(url, relation, partition_column, lo, hi, num_partitions if partition_column else None,
                        fetch_size, properties)
    return spark.read.format("jdbc").options(**opts).load()
