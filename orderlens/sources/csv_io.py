"""Typed CSV reading with header checks and reject reporting, and key-sorted CSV export.

Files are read as strings with ``multiLine`` so that quoted line breaks stay inside one record;
such a file is not splittable, so parallelism comes from reading many files at once: a source can be one
file or a folder of files, which give the same rows and record numbers. Each typed
column is then converted with a pattern guard plus ``try_cast``, which lets one pass list every
unconvertible cell instead of stopping at the first.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.schemas import TableSpec
from orderlens.session import exists, file_names, nonempty

BOM = "﻿"
TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
LONG_PATTERN = r"^-?[0-9]+$"
INT_PATTERN = r"^[0-9]+$"
MONEY_PATTERN = r"^[0-9]{1,10}(\.[0-9]{1,2})?$"


class SourceError(RuntimeError):
    """A source file is missing, has the wrong header, or holds unconvertible cells."""


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a file (its header), read through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    return (line or "").lstrip(BOM).rstrip("\r")


def parse_header(line: str) -> list[str]:
    out, cur, quoted, i = [], [], False, 0
    while i < len(line):
        ch = line[i]
        if quoted:
            if ch == '"' and i + 1 < len(line) and line[i + 1] == '"':
                cur.append('"')
                i += 1
            elif ch == '"':
                quoted = False
            else:
                cur.append(ch)
        elif ch == '"':
            quoted = True
        elif ch == ",":
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    out.append("".join(cur))
    return out


#: Holds the text of records whose number of fields is wrong.
BAD_RECORD = "_record"


def source_files(spark: SparkSession, path: str) -> list[str]:
    """The files of a source: the path itself, or what a folder holds, in the order of their names."""
    names = [n for n in file_names(spark, path) if not n.startswith(("_", "."))]
    return [path] if names == [path.rstrip("/").rsplit("/", 1)[-1]] else [f"{path.rstrip('/')}/{n}" for n in sorted(names)]


def check_header(spark: SparkSession, path: str, spec: TableSpec) -> list[str]:
    """Fail unless the source exists and the header of each of its files equals the declared columns in names, case
    and order. The surrogate column may be missing from all files."""
    files = source_files(spark, path) if exists(spark, path) else []
    if not files:
        raise SourceError(f"{spec.name}: source file {path} does not exist")
    with ThreadPoolExecutor(16) as readers:
        headers = list(readers.map(lambda f: parse_header(first_line(spark, f)), files))
    for file, header in zip(files, headers, strict=True):
        if header not in (spec.columns, [c for c in spec.columns if c != spec.surrogate]) or header != headers[0]:
            raise SourceError(f"{spec.name}: header {header} of {file} differs from declared columns {spec.columns}")
    return headers[0]


def read_records(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """All columns of a source as strings, plus ``_file`` (base name) and ``_mid``, which rises within each file.

    Each file is read by one task, since quoted line breaks keep it from being split; many files are read in parallel."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in [*columns, BAD_RECORD]])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", BAD_RECORD)
        .option("columnPruning", False)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
        .withColumn("_file", F.col("_metadata.file_name"))
        .withColumn("_mid", F.monotonically_increasing_id())
    )


def numbered(records: DataFrame, path: str) -> DataFrame:
    """``records`` with ``_line``, a record's number from 1 as if the source's files were one, and its name in ``_file``."""
    files = records.groupBy("_file").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file.
    offsets = files.select("_file", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    found = records.join(F.broadcast(offsets), "_file").withColumn("_line", F.col("_mid") + F.col("_offset"))
    return found.withColumn("_file", F.lit(path.rstrip("/").rsplit("/", 1)[-1])).drop("_mid", "_offset")


def read_strings(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """All declared columns of a source as strings plus its name in ``_file`` and the record's number in ``_line``."""
    return numbered(read_records(spark, path, spec.columns), path)


def _converted(c: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, is_reject) for one string column."""
    if isinstance(dtype, T.LongType):
        ok = c.rlike(LONG_PATTERN)
        return F.when(ok, c.try_cast("bigint")), ~ok | c.try_cast("bigint").isNull()
    if isinstance(dtype, T.IntegerType):
        ok = c.rlike(INT_PATTERN)
        return F.when(ok, c.try_cast("int")), ~ok | c.try_cast("int").isNull()
    if isinstance(dtype, T.DecimalType):
        ok = c.rlike(MONEY_PATTERN)
        v = c.try_cast(dtype.simpleString())
        return F.when(ok, v), ~ok | v.isNull()
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        ok = c.rlike(TS_PATTERN)
        v = F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
        return F.when(ok, v), ~ok | v.isNull()
    return c, F.lit(False)


def cast_cells(strings: DataFrame, spec: TableSpec) -> DataFrame:
    """``strings`` with the declared types and ``_rejects``: the column_name and value of each cell that doesn't convert.

    Empty cells are NULL and never rejected; string columns never reject. A record with too many or too few fields is
    a reject of its own, listed whole under the column name ``_record``."""
    typed_cols, reject_items = [], []
    for f in spec.schema.fields:
        if f.name not in strings.columns:
            continue
        c = F.col(f.name)
        value, bad = _converted(c, f.dataType)
        typed_cols.append(value.cast(f.dataType).alias(f.name))
        reject_items.append(F.when(c.isNotNull() & bad, F.struct(F.lit(f.name).alias("column_name"), c.alias("value"))))
    if BAD_RECORD in strings.columns:
        # Spark gives a bad record's text only along with another column.
        bad = F.col(BAD_RECORD).isNotNull() & F.coalesce(F.length(spec.columns[-1]) >= 0, F.lit(True))
        reject_items.append(F.when(bad, F.struct(F.lit(BAD_RECORD).alias("column_name"), F.col(BAD_RECORD).alias("value"))))
    place = [c for c in ("_file", "_line", "_mid") if c in strings.columns]
    return strings.select(*typed_cols, *place, F.array_compact(F.array(*reject_items)).alias("_rejects"))


def listed_rejects(cells: DataFrame) -> DataFrame:
    """file_name, line_number, column_name and value of every rejected cell."""
    return cells.select(F.col("_file").alias("file_name"), F.col("_line").alias("line_number"), F.explode("_rejects").alias("r")).select("file_name", "line_number", "r.*")


def cast_with_rejects(strings: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """The typed rows of a source and its rejected cells."""
    cells = cast_cells(strings, spec)
    return cells.drop("_file", "_line", "_rejects"), listed_rejects(cells)


def export_csv(df: DataFrame, path: str, columns: list[str], order_by: list[str], overwrite: bool = False) -> None:
    """Key-sorted UTF-8 CSV with fixed columns, LF line ends and NULL as an empty field.

    The global sort range-partitions the rows, so part files hold consecutive key ranges and are
    written in parallel (no coalesce to one file). An existing target is refused unless
    ``overwrite``."""
    spark = df.sparkSession
    if not overwrite and nonempty(spark, path):
        raise FileExistsError(f"export target {path} already exists")
    (
        df.select(*columns)
        .orderBy(*order_by)
        .write.mode("overwrite" if overwrite else "errorifexists")
        .option("header", True)
        .option("lineSep", "\n")
        .option("encoding", "UTF-8")
        .option("nullValue", "")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_back_summary(spark: SparkSession, path: str, key: str, columns: list[str]) -> DataFrame:
    """Rows, distinct keys, first and last key in file order, and the header of an exported CSV."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    back = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
        .withColumn("_file", F.col("_metadata.file_name"))
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    pos = F.struct(F.regexp_extract("_file", r"part-(\d+)", 1).try_cast("long").alias("part"), "_file", "_mid", key)
    # One pass over the files, which are the largest copy of the table.
    found = back.agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.count_distinct(key).alias("distinct_keys"),
        F.min(pos)[key].alias("first_key"),
        F.max(pos)[key].alias("last_key"),
        F.min("_file").alias("_first_file"),
    ).first()
    header = first_line(spark, f"{path.rstrip('/')}/{found['_first_file']}") if found["_first_file"] else ",".join(columns)
    return spark.createDataFrame([(*found[:4], header)], "data_rows bigint, distinct_keys bigint, first_key string, last_key string, header string")


def export_verified_csv(df: DataFrame, path: str, order_by: list[str]) -> DataFrame:
    """Export ``df`` and read it back: its summary, or an error unless rows, keys and header are those that were to be written."""
    spark, columns, key = df.sparkSession, df.columns, order_by[0]
    export_csv(df, path, columns, order_by)
    found = read_back_summary(spark, path, key, columns)
    wanted = df.agg(F.count(F.lit(1)).alias("data_rows"), F.count_distinct(key).alias("distinct_keys"), F.min(key).alias("first_key"), F.max(key).alias("last_key")).first()
    row = found.first()
    differs = {k: (v, wanted[k]) for k, v in row.asDict().items() if k in wanted and v != wanted[k]}
    if differs or row["header"] != ",".join(columns):
        raise SourceError(f"{path} doesn't hold what was exported (read, written): {differs}")
    return found


def read_csv_inferred(
    spark: SparkSession, path: str, date_cols: list[str] | tuple[str, ...] = (), sampling_ratio: float = 1.0
) -> DataFrame:
    """CSV with a header, column types inferred from the data and the named columns parsed as
    ``yyyy-MM-dd HH:mm:ss`` timestamps (an unparseable value becomes NULL).

    This is the quick path for exploratory reads; the typed loader is the checked one. Inference
    reads the sampled rows once before the real scan, so on very large inputs pass a
    ``sampling_ratio`` below 1. Date columns are read as text first so that inference cannot turn
    them into another type; the parse then runs inside Spark's generated code."""
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("inferSchema", True)
        .option("samplingRatio", sampling_ratio)
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("preferDate", False)
    )
    df = reader.csv(path)
    if not date_cols:
        return df
    missing = [c for c in date_cols if c not in df.columns]
    if missing:
        raise ValueError(f"date columns {missing} are not in {path}")
    schema = T.StructType(
        [T.StructField(f.name, T.StringType() if f.name in date_cols else f.dataType, True) for f in df.schema.fields]
    )
    typed = reader.schema(schema).csv(path)
    return typed.select(
        *[
            F.try_to_timestamp(F.col(c).cast("string"), F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz").alias(c)
            if c in date_cols
            else F.col(c)
            for c in typed.columns
        ]
    )
