"""Source-to-target inventory: each CSV source against its loaded table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.common import row_digest
from orderlens.operators.quality import duplicate_groups
from orderlens.operators.relational import merge_single_rows
from orderlens.schemas import SPECS, TABLE_NAMES
from orderlens.sources.csv_io import BAD_RECORD, first_line, parse_header, read_strings, source_files
from orderlens.sources.loader import read_published


def source_target_inventory(spark: SparkSession, sources: dict[str, str], target: str) -> DataFrame:
    """Per table: rows, fields, name agreement and fully repeated rows on both sides. The
    surrogate review_row_id is left out of the repeated-row comparison."""
    frames = []
    for n in TABLE_NAMES:
        spec = SPECS[n]
        header = parse_header(first_line(spark, source_files(spark, sources[n])[0]))
        src = read_strings(spark, sources[n], spec).drop("_file", "_line", BAD_RECORD)
        tgt = read_published(spark, target, n)
        content_src = [c for c in src.columns if c != spec.surrogate]
        content_tgt = [c for c in tgt.columns if c != spec.surrogate]
        s_rows = src.agg(F.count(F.lit(1)).alias("source_rows"))
        t_rows = tgt.agg(F.count(F.lit(1)).alias("target_rows"))
        s_dup = duplicate_groups(src.select(row_digest(content_src).alias("row")), ["row"]).select(F.col("surplus_rows").alias("source_duplicate_rows"))
        t_dup = duplicate_groups(tgt.select(row_digest(content_tgt).alias("row")), ["row"]).select(F.col("surplus_rows").alias("target_duplicate_rows"))
        row = merge_single_rows(s_rows, t_rows, s_dup, t_dup)
        frames.append(
            row.select(
                F.lit(n).alias("table_name"),
                "source_rows",
                "target_rows",
                F.lit(len(header)).alias("source_fields"),
                F.lit(len(tgt.columns)).alias("target_fields"),
                F.lit(header == tgt.columns).alias("names_match"),
                "source_duplicate_rows",
                "target_duplicate_rows",
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
