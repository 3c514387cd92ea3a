"""Compare a job's result with its reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "orderlens" / "plans" / "sql"
TABLES = ("category_names", "shoppers", "products", "purchase_orders", "order_lines", "order_payments", "order_reviews")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def run_reference(data_dir: str, name: str, sql: str | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql or reference_sql(name))
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6f}" if isinstance(v, float) else str(v)) for v in row)


def _decimals(x: float) -> int:
    text = repr(float(x))
    if "e" in text or "." not in text:
        return 0
    return len(text.split(".")[1])


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        a, b = float(a), float(b)
        if abs(a - b) <= tol * max(1.0, abs(a), abs(b)):
            return True
        # Values rounded to d <= 4 decimals may differ in the last digit when the exact value is a
        # tie that binary doubles cannot hold (engines round the nearest double, not the tie).
        d = max(_decimals(a), _decimals(b))
        return d <= 4 and abs(a - b) <= 1.0001 * 10 ** -d
    return a == b


def compare(spark_rows: list, spark_cols: list[str], ref_cols: list[str], ref_rows: list[tuple], tol: float = 1e-9) -> list[str]:
    """Differences between two results as readable lines; empty when they agree."""
    problems = []
    if [c.lower() for c in spark_cols] != [c.lower() for c in ref_cols]:
        problems.append(f"columns differ: {spark_cols} vs {ref_cols}")
        return problems
    s = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    d = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_key)
    if len(s) != len(d):
        problems.append(f"row counts differ: {len(s)} vs {len(d)}")
    for i, (a, b) in enumerate(zip(s, d)):
        bad = [spark_cols[j] for j in range(len(a)) if not _close(a[j], b[j], tol)]
        if bad:
            problems.append(f"row {i} differs in {bad}: {a} vs {b}")
            if len(problems) > 5:
                break
    return problems
