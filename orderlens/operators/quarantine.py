"""Source rows parted into those that keep the schema's rules and those that don't, with the rules that each one breaks."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.schemas import SPECS, TableSpec
from orderlens.session import settled_copy

ACCEPTED, REJECTED = "accepted", "rejected"
OUTCOME, BROKEN, ROW = "outcome", "broken_rules", "_row"


def value_rules(df: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """The rules that a row keeps or breaks by its own values, as conditions that hold where it breaks them."""
    rules = {f"notnull:{spec.name}.{c}": F.col(c).isNull() for c in spec.not_null}
    rules |= {f"nonneg:{spec.name}.{f.name}": F.col(f.name) < 0 for f in df.schema.fields if isinstance(f.dataType, (T.LongType, T.DecimalType))}
    if spec.name == "order_reviews":
        rules["range:order_reviews.review_score"] = ~F.col("review_score").between(1, 5)
    return rules


def with_broken_rules(rows: DataFrame, spec: TableSpec, tables: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with the names of the rules that each breaks, references being looked up in ``tables``.

    Repeated keys and unknown references are found per value and written first. These sets are small in usable data;
    Spark then knows their size and sends them to the rows instead of shuffling those.
    """
    conditions = value_rules(rows, spec)

    same_key = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in spec.key])

    def keys(found: DataFrame, *more: Column) -> DataFrame:
        return found.groupBy(*[F.col(k).alias(f"_{k}") for k in spec.key]).agg(F.count(F.lit(1)).alias("_n"), *more)

    repeated = settled_copy(keys(rows).where("_n > 1"))
    # Rows that share a key need a name that stays the same when a task is repeated, to keep one of several equal ones.
    again = settled_copy(rows.join(repeated, same_key, "left_semi").withColumn(ROW, F.monotonically_increasing_id()))
    marked = again.join(keys(again, F.min(ROW).alias("_kept")), same_key).select(*rows.columns, (F.col("_kept") != F.col(ROW)).alias("_surplus"))
    found = rows.join(repeated, same_key, "left_anti").withColumn("_surplus", F.lit(False)).union(marked)
    conditions[f"pk:{spec.name}"] = F.col("_surplus")

    for column, parent, parent_column in spec.parents:
        known, name = tables[parent].select(F.col(parent_column).alias("_known")), f"_unknown_{column}"
        named = rows.select(F.col(column).alias(name)).where(F.col(name).isNotNull()).distinct()
        unknown = settled_copy(named.join(known, F.col(name) == F.col("_known"), "left_anti"))
        found = found.join(unknown, F.col(column) == F.col(name), "left")
        conditions[f"fk:{spec.name}.{column}"] = F.col(name).isNotNull()

    broken = F.array_compact(F.array(*[F.when(broken, F.lit(rule)) for rule, broken in conditions.items()]))
    return found.select(*rows.columns, broken.alias(BROKEN))


def part_rows(tables: dict[str, DataFrame], store: str) -> dict[str, DataFrame]:
    """Write each table's accepted and rejected rows below ``store`` and return them with ``broken_rules`` and ``outcome``.

    A table lies in ``store``/name, with a folder for each outcome. Raises unless both add up to the source rows.
    """
    parted = {}
    for name, rows in tables.items():
        marked = with_broken_rules(rows, SPECS[name], tables)
        outcome = F.when(F.size(BROKEN) == 0, F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))
        marked.withColumn(OUTCOME, outcome).write.partitionBy(OUTCOME).parquet(f"{store}/{name}")
        parted[name] = read_parted(rows.sparkSession, store, name, marked.schema)
        counts = {r[OUTCOME]: r["count"] for r in parted[name].groupBy(OUTCOME).count().collect()}
        if (source := rows.count()) != sum(counts.values()):
            raise RuntimeError(f"{name}: {source} source rows, but {counts} written")
    return parted


def read_parted(spark: SparkSession, store: str, name: str, schema: T.StructType) -> DataFrame:
    """A written table; filter ``outcome`` to read only one side."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField(OUTCOME, T.StringType())])).parquet(f"{store}/{name}")


def rejections(parted: dict[str, DataFrame]) -> DataFrame:
    """table_name, row_key, rule and source_rows for every key value whose rows break a rule. Parts of a key are joined with ``|``."""
    listed = None
    for name, rows in parted.items():
        key = [F.col(k).cast("string") for k in SPECS[name].key]
        row_key = key[0] if len(key) == 1 else F.array_join(F.array(*key), "|", "")
        own = rows.where(F.col(OUTCOME) == REJECTED).select(F.lit(name).alias("table_name"), row_key.alias("row_key"), F.explode(BROKEN).alias("rule"))
        listed = own if listed is None else listed.union(own)
    return listed.groupBy("table_name", "row_key", "rule").agg(F.count(F.lit(1)).alias("source_rows"))
