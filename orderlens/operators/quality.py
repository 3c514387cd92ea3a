"""Data-quality profiles and audits that work on any table given its columns and keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.common import count_where, ratio
from orderlens.operators.relational import merge_single_rows

NUMERIC_TYPES = (T.LongType, T.IntegerType, T.DecimalType, T.ShortType, T.ByteType)
TIME_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_count(df: DataFrame, label: str, name: str = "table_name", value: str = "rows") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(value)).select(F.lit(label).alias(name), value)


def duplicate_groups(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row: key values held by more than one row, and surplus rows (rows minus distinct key
    values). Grouping keys treat NULL as a value, so NULL forms its own group."""
    g = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return g.agg(
        count_where(F.col("_n") > 1).alias("duplicate_groups"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("surplus_rows"),
    )


def profile_table(df: DataFrame, label: str, key: list[str], exclude_from_duplicates: tuple[str, ...] = ()) -> DataFrame:
    """Rows, columns, fully repeated rows, NULL-key rows, repeated keys and missing cells."""
    content = [c for c in df.columns if c not in exclude_from_duplicates]
    if set(key) <= set(content):
        out = _nested_profile(df, key, content)
    else:
        base = df.agg(
            F.count(F.lit(1)).alias("row_count"),
            count_where(reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])).alias("key_null_rows"),
            reduce(lambda a, b: a + b, [F.count_if(F.col(c).isNull()) for c in df.columns]).alias("missing_cells"),
        )
        dup = duplicate_groups(df, content).select(F.col("surplus_rows").alias("duplicate_rows"))
        rep = duplicate_groups(df, key).select(F.col("surplus_rows").alias("key_repeat_rows"))
        out = merge_single_rows(base, dup, rep)
    return out.select(
        F.lit(label).alias("table_name"),
        "row_count",
        F.lit(len(df.columns)).alias("column_count"),
        "duplicate_rows",
        "key_null_rows",
        "key_repeat_rows",
        "missing_cells",
    )


def _nested_profile(df: DataFrame, key: list[str], content: list[str]) -> DataFrame:
    """The profile in one scan when the key is part of the compared content.

    Rows are first grouped by their whole content (map-side partial counts, so repeated rows cost
    one partial row per task); those distinct rows are then grouped by key. Every measure is a sum
    over the two levels, so the table is read once instead of once per measure."""
    others = [c for c in df.columns if c not in content]
    row_nulls = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("bigint") for c in content])
    distinct_rows = df.groupBy(*content).agg(
        F.count(F.lit(1)).alias("_n"),
        (F.sum(reduce(lambda a, b: a + b, [F.col(c).isNull().cast("bigint") for c in others])) if others else F.lit(0)).alias("_other_nulls"),
    )
    per_key = distinct_rows.groupBy(*key).agg(
        F.sum("_n").alias("_kn"),
        F.sum(F.col("_n") - 1).alias("_dup"),
        F.sum(row_nulls * F.col("_n") + F.col("_other_nulls")).alias("_miss"),
    )
    key_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    return per_key.agg(
        F.coalesce(F.sum("_kn"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(key_null, F.col("_kn"))), F.lit(0)).cast("bigint").alias("key_null_rows"),
        F.coalesce(F.sum("_miss"), F.lit(0)).cast("bigint").alias("missing_cells"),
        F.coalesce(F.sum("_dup"), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.coalesce(F.sum(F.col("_kn") - 1), F.lit(0)).cast("bigint").alias("key_repeat_rows"),
    )


def missing_profile(df: DataFrame, label: str) -> DataFrame:
    """NULL count and rate per column, one wide aggregate unpivoted to long form."""
    n = F.count(F.lit(1))
    wide = df.agg(n.alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(df.columns)])
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("null_count")) for i, c in enumerate(df.columns)])
    return wide.select(F.lit(label).alias("table_name"), F.explode(arr).alias("r"), "_rows").select(
        "table_name", "r.column_name", "r.null_count", F.round(ratio(F.col("r.null_count"), F.col("_rows")), 4).alias("null_rate")
    )


def _as_text(c: F.Column, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, TIME_TYPES):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def column_ranges(df: DataFrame, label: str) -> DataFrame:
    """Minimum, maximum (as text) and NULL count of every numeric and timestamp column."""
    fields = [f for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES + TIME_TYPES)]
    if not fields:
        return None
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs += [F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}"), F.count_if(c.isNull()).alias(f"_n{i}")]
    wide = df.agg(*aggs)
    arr = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                _as_text(F.col(f"_lo{i}"), f.dataType).alias("min_value"),
                _as_text(F.col(f"_hi{i}"), f.dataType).alias("max_value"),
                F.col(f"_n{i}").alias("null_count"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return wide.select(F.lit(label).alias("table_name"), F.explode(arr).alias("r")).select("table_name", "r.*")


def foreign_key_audit(child: DataFrame, column: str, parent: DataFrame, parent_column: str, label: str) -> tuple[DataFrame, DataFrame]:
    """Child rows, non-NULL keys, matched, unmatched and orphan rows for one reference, and the
    orphan rows themselves. The parent side is reduced to its distinct keys and the child side to a count
    per key before the join, so a key that many rows refer to costs one row."""
    keys = parent.select(F.col(parent_column).alias("_pk")).filter(F.col("_pk").isNotNull()).distinct().withColumn("_hit", F.lit(True))
    per_key = child.groupBy(F.col(column).alias("_pk")).agg(F.count(F.lit(1)).alias("_rows"))

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_rows"))), F.lit(0)).cast("bigint")

    known, hit = F.col("_pk").isNotNull(), F.col("_hit").isNotNull()
    summary = per_key.join(keys, "_pk", "left").agg(
        rows_where(F.lit(True)).alias("child_rows"),
        rows_where(known).alias("non_null_keys"),
        rows_where(hit).alias("matched_rows"),
        rows_where(known & ~hit).alias("orphan_rows"),
    ).select(
        F.lit(label).alias("relationship"),
        "child_rows",
        "non_null_keys",
        "matched_rows",
        (F.col("child_rows") - F.col("matched_rows")).alias("unmatched_rows"),
        "orphan_rows",
        F.round(ratio(F.col("orphan_rows"), F.col("child_rows")), 6).alias("orphan_rate"),
    )
    orphans = child.filter(F.col(column).isNotNull()).join(keys, child[column] == keys["_pk"], "left_anti")
    return summary, orphans


def distinct_key_match(child: DataFrame, column: str, parent: DataFrame, parent_column: str, label: str) -> DataFrame:
    ck = child.select(F.col(column).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    pk = parent.select(F.col(parent_column).alias("_k")).filter(F.col("_k").isNotNull()).distinct().withColumn("_hit", F.lit(True))
    j = ck.join(pk, "_k", "left")
    return j.agg(F.count(F.lit(1)).alias("distinct_child_keys"), count_where(F.col("_hit").isNotNull()).alias("matched_keys")).select(
        F.lit(label).alias("relationship"),
        "distinct_child_keys",
        "matched_keys",
        F.round(ratio(F.col("matched_keys"), F.col("distinct_child_keys")), 6).alias("match_rate"),
    )


def value_frequencies(df: DataFrame, column: str, label: str) -> DataFrame:
    return df.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(label).alias("column_name"), "value", "rows"
    )


def numeric_sanity(df: DataFrame, column: str, label: str) -> DataFrame:
    c = F.col(column)
    return df.agg(
        F.count_if(c.isNull()).alias("missing"),
        count_where(c == 0).alias("zero"),
        count_where(c < 0).alias("negative"),
        count_where(c <= 0).alias("non_positive"),
        F.min(c).cast("double").alias("min_value"),
        F.max(c).cast("double").alias("max_value"),
    ).select(F.lit(label).alias("column_name"), "*")


def grain_check(df: DataFrame, keys: list[str], expected_rows: int | None) -> DataFrame:
    """Rows, distinct key tuples (NULL counted as a value), NULL-key rows, uniqueness and agreement
    with an expected size. Distinct keys come from ``distinct()``, not COUNT(DISTINCT), so NULLs
    count as values."""
    base = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        count_where(reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])).alias("null_key_rows"),
    )
    dk = df.select(*keys).distinct().agg(F.count(F.lit(1)).alias("distinct_keys"))
    out = merge_single_rows(base, dk)
    exp = F.lit(expected_rows) if expected_rows is not None else F.lit(None).cast("bigint")
    return out.select(
        "row_count",
        "distinct_keys",
        "null_key_rows",
        ((F.col("row_count") == F.col("distinct_keys")) & (F.col("null_key_rows") == 0)).alias("is_unique"),
        F.coalesce(F.col("row_count") == exp, F.lit(False)).alias("matches_expected"),
    )
