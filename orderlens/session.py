"""Spark session defaults and shared-storage helpers."""

from __future__ import annotations


import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on.

    Calendar logic (month labels, day differences, seconds between timestamps) must not shift with
    the cluster's zone, so the session zone is pinned to UTC. AQE stays on so that shuffle partition
    counts and skewed join partitions are re-planned from runtime sizes.
    """
    for key, value in DEFAULT_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "orderlens") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder that all machines share: ``spark.checkpoint.dir`` or, where a session has none, the folder
    given to ``ensure_checkpoint_dir``.

    Jobs that cut lineage or stage intermediate tables write below it, so that lost executors can be
    replaced without recomputing from scratch.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        raise RuntimeError("no shared folder: set spark.checkpoint.dir or call ensure_checkpoint_dir")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def ensure_checkpoint_dir(spark: SparkSession, fallback) -> str:
    """Use ``fallback`` (a shared path, or a callable returning one) only where the session names no folder."""
    sc = spark.sparkContext
    if not spark.conf.get("spark.checkpoint.dir", None) and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(fallback() if callable(fallback) else fallback)
    return shared_dir(spark)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder for one run's output."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def settled_copy(df):
    """``df`` computed once and kept in the shared folder, for jobs that read it several times."""
    path = fresh_path(df.sparkSession, "copy")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_fs_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through Hadoop's file system so any shared store works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def nonempty(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    if fs.isFile(hpath):
        return True
    return len(fs.listStatus(hpath)) > 0


def file_names(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder; none if it doesn't exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(hpath)] if fs.exists(hpath) else []


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker or report file through Hadoop's file system (overwrites)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a path this run created itself (staging folders); never call it on inputs."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    jvm = spark.sparkContext._jvm
    s = jvm.org.apache.hadoop.fs.Path(src)
    d = jvm.org.apache.hadoop.fs.Path(dst)
    fs = s.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.rename(s, d))
