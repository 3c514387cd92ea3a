"""Relational helpers: long-form reshaping, exact medians, bounded ranks and distributed row numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import settled_copy, shared_dir


def unpivot_row(df: DataFrame, label: str, value: str, items: list[tuple[str, Column]], keep: list[str] | None = None) -> DataFrame:
    """Turn named aggregate columns into (label, value) rows; every label is always present."""
    keep = keep or []
    arr = F.array(*[F.struct(F.lit(name).alias(label), expr.alias(value)) for name, expr in items])
    return df.select(*keep, F.explode(arr).alias("_r")).select(*keep, f"_r.{label}", f"_r.{value}")


def exact_median(col: str | Column) -> Column:
    """Exact median (middle value or mean of the two middle values) as an aggregate.

    ``percentile`` keeps a value -> count map per partition and merges the maps, so its memory is
    the number of distinct values; use it on day- or cent-resolution values, whose distinct count is
    bounded by their range rather than by the row count."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile(c, F.lit(0.5))


def interpolated_quantiles(col: str | Column, qs: list[float]) -> list[Column]:
    c = F.col(col) if isinstance(col, str) else col
    return [F.percentile(c, F.lit(q)) for q in qs]


def bounded_rank_desc(df: DataFrame, value: str, rank_col: str, eligible: Column) -> DataFrame:
    """SQL ``rank()`` by ``value`` descending among eligible rows (ties share a place, gap after);
    NULL for ineligible rows.

    The rank of a value is 1 + the number of eligible rows with a larger value, so only the histogram
    of distinct values is ordered. Callers pass values rounded to a fixed number of decimals within
    a fixed range (for example 4-decimal mean scores in [1, 5], at most 40,001 values), which bounds
    that histogram regardless of data size."""
    hist = df.filter(eligible).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.withColumn(rank_col, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int")).drop("_n")
    out = df.join(F.broadcast(ranks), value, "left")
    return out.withColumn(rank_col, F.when(eligible, F.col(rank_col)).cast("int"))


def global_row_index(df: DataFrame, order: list[Column], name: str = "row_index", partitions: int | None = None) -> DataFrame:
    """0-based position of every row in a total order, computed without a single-partition window.

    Rows are range-partitioned on the sort key and sorted inside each partition; each row's position
    within its partition comes from ``monotonically_increasing_id`` (partition id in the upper bits,
    row number in the lower 33). The per-partition row counts (one row per partition) give the
    offsets. The partitioned data is checkpointed to the shared folder first, so the counts and the
    rows come from the same materialised copy even if an executor is lost. The sort key must be a
    total order (add a unique tie-break column)."""
    shared_dir(df.sparkSession)
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    with_part = ranged.withColumn("_part", F.shiftright(F.col("_mid"), 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(w), F.lit(0))).select("_part", "_offset")
    out = with_part.join(F.broadcast(offsets), "_part", "inner")
    return out.withColumn(name, F.col("_offset") + F.col("_local")).drop("_mid", "_part", "_local", "_offset")


def running_counts(groups: DataFrame, order: list[Column], name: str = "before") -> DataFrame:
    """``groups`` with the sum of ``n`` over all rows that come earlier in ``order``.

    Rows are dealt out by ranges of the order; each task adds up one range, and the totals of the ranges, a row for
    each, shift its sums. So no task holds all groups, however many there are."""
    ranged = settled_copy(groups.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranged.groupBy("_range").agg(F.sum("n").alias("_n")).select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_shift"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return ranged.join(F.broadcast(shifts), "_range").withColumn(name, F.col("_shift") + F.coalesce(F.sum("n").over(within), F.lit(0))).drop("_range", "_shift")


def median_row(df: DataFrame, value: Column, name: str) -> DataFrame:
    """One row with the exact median of ``value`` (mean of the two middle values, NULL without any) for any number of
    distinct values: the middle ones are picked out by running counts."""
    counts = running_counts(df.select(value.alias("value")).where(F.col("value").isNotNull()).groupBy("value").agg(F.count(F.lit(1)).alias("n")), [F.col("value").asc()])
    n = counts.agg(F.sum("n")).first()[0] or 0

    def at(place: int) -> Column:
        return F.max(F.when((F.col("before") <= place) & (F.lit(place) < F.col("before") + F.col("n")), F.col("value"))).cast("double")

    return counts.agg(((at((n - 1) // 2) + at(n // 2)) / 2).alias(name))


def rank_desc(df: DataFrame, within: str, value: str, name: str) -> DataFrame:
    """``df`` with SQL's ``rank()`` by ``value``, highest first, in each group ``within`` (not NULL); NULL values have none."""
    groups = df.where(F.col(value).isNotNull()).groupBy(within, value).agg(F.count(F.lit(1)).alias("n"))
    places = running_counts(groups, [F.col(within).asc(), F.col(value).desc()])
    starts = places.groupBy(within).agg(F.min("before").alias("_start"))
    ranks = places.join(starts, within).select(within, value, (F.col("before") - F.col("_start") + 1).cast("int").alias(name))
    return df.join(ranks, [within, value], "left")


def ntile_from_index(index: Column, n: Column, tiles: int = 5) -> Column:
    """``ntile(tiles)`` from a 0-based position among n rows: the first n mod tiles tiles hold one
    extra row."""
    q = F.floor(n / tiles)
    rem = n % tiles
    big = rem * (q + 1)
    return (
        F.when(q == 0, index + 1)
        .when(index < big, F.floor(index / (q + 1)) + 1)
        .otherwise(rem + F.floor((index - big) / q) + 1)
        .cast("int")
    )


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of a total order with a 1-based rank (a distributed take-ordered)."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def merge_single_rows(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates with distinct column names into one row.

    Each frame is padded with typed NULLs for the other frames' columns, the frames are unioned and
    a global ``max`` per column keeps the one non-NULL value, so no join between frames is needed."""
    cols = [(f.name, f.dataType) for df in frames for f in df.schema.fields]
    parts = []
    for df in frames:
        own = set(df.columns)
        parts.append(df.select(*[F.col(n) if n in own else F.lit(None).cast(t).alias(n) for n, t in cols]))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.agg(*[F.max(n).alias(n) for n, _ in cols])
