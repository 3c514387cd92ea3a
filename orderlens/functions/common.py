"""Small Column helpers shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def row_digest(columns: list[str]) -> Column:
    """16 bytes that tell rows apart by all of ``columns``, NULLs included, and take less room than the values."""
    text = F.to_json(F.array(*[F.col(c).cast("string") for c in columns]))
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def round4(c: Column) -> Column:
    return F.round(c.cast("double"), 4)


def round2(c: Column) -> Column:
    return F.round(c.cast("double"), 2)


def flag(cond: Column) -> Column:
    """A 0/1 integer flag; a NULL condition counts as 0."""
    return F.coalesce(cond, F.lit(False)).cast("int")


def count_where(cond: Column) -> Column:
    """Rows where cond is true, as bigint; 0 on empty input."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def conform(df: DataFrame, schema: str) -> DataFrame:
    """Project and cast to an output schema given as ``"name type, name type, ..."``."""
    cols = []
    for part in _split_schema(schema):
        name, dtype = part.strip().split(" ", 1)
        cols.append(F.col(name).cast(dtype.strip()).alias(name))
    return df.select(*cols)


def _split_schema(schema: str) -> list[str]:
    parts, depth, cur = [], 0, []
    for ch in schema:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    if cur:
        parts.append("".join(cur))
    return [p for p in parts if p.strip()]


def labels_position(col: Column, labels: list[str] | tuple[str, ...]) -> Column:
    """1-based position of a value in a label list (0 when absent), for sorting by a fixed order."""
    return F.array_position(F.array(*[F.lit(v) for v in labels]), col)


def order_by_labels(df: DataFrame, col: str, labels: list[str] | tuple[str, ...]) -> DataFrame:
    return df.orderBy(labels_position(F.col(col), labels))
