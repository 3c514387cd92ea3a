"""Every job that has a reference SQL statement agrees with DuckDB running it on the same tables."""

import pytest
from oracle import SQL_DIR, compare, run_reference

from orderlens.plans import audit, datasets, delivery, experience, followup, quality, reviews, sales, segments

MODULES = [delivery, reviews, datasets, sales, quality, segments, audit, followup, experience]
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    df = job(name)(spark, data_dir)
    rows = df.collect()
    cols, ref = run_reference(data_dir, name)
    problems = compare(rows, df.columns, cols, ref)
    assert not problems, "\n".join(problems)
