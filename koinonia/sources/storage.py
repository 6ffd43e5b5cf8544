"""Snapshot storage for star tables on plain Parquet.

Parquet folders have no transactions, so every write goes to a folder of its
own and becomes visible only through a commit marker written after all data
is in place:

    <root>/<table>/v=<n>-<attempt>/...   data of version n, written by one attempt
    <root>/_commits/<n>                  marker: version n is complete, held by <attempt>

A fact may instead be kept by month. Its marker then lists the folders of each
month, and a version refers to the folders of earlier ones wherever nothing
changed, so that a small change writes little.

Readers take the highest committed version and the attempt its marker names.
A stopped or failed run leaves the previous snapshot readable; its own folders
are never read and never removed by later runs (each attempt writes new
folders, nothing is overwritten). File access goes through the Hadoop
FileSystem of the path, so the same code works on a local disk, HDFS or an
object store.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file, whole or not at all; fails if it already exists."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        raise FileExistsError(path)
    _, draft = _fs(spark, f"{p.getParent()}/.{p.getName()}-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(draft, p):
        raise FileExistsError(path)


def read_marker(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def new_attempt() -> str:
    """A fresh attempt id; every run writes its folders under its own id."""
    return uuid.uuid4().hex[:12]


def _info(spark: SparkSession, root: str, version: int) -> dict | None:
    """What a marker says, or None if it was never completed."""
    try:
        return json.loads(read_marker(spark, f"{root}/_commits/{version}"))
    except ValueError:
        return None


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions with a complete marker, in order."""
    named = sorted(int(n) for n in list_names(spark, f"{root}/_commits") if n.isdigit())
    return [n for n in named if _info(spark, root, n) is not None]


def latest_version(spark: SparkSession, root: str) -> int | None:
    """The current version: the highest one whose marker is complete."""
    named = sorted((int(n) for n in list_names(spark, f"{root}/_commits") if n.isdigit()), reverse=True)
    return next((n for n in named if _info(spark, root, n) is not None), None)


def next_version(spark: SparkSession, root: str) -> int:
    """A number above every marker, incomplete ones included."""
    return max((int(n) for n in list_names(spark, f"{root}/_commits") if n.isdigit()), default=0) + 1


def is_committed(spark: SparkSession, root: str, version: int) -> bool:
    return path_exists(spark, f"{root}/_commits/{version}") and _info(spark, root, version) is not None


def commit_info(spark: SparkSession, root: str, version: int) -> dict:
    """What the commit marker of ``version`` records: its attempt and notes."""
    return json.loads(read_marker(spark, f"{root}/_commits/{version}"))


def version_path(root: str, table: str, version: int, attempt: str) -> str:
    return f"{root}/{table}/v={version}-{attempt}"


def write_version(df: DataFrame, root: str, table: str, version: int, attempt: str) -> str:
    """Write one table's data for ``version`` in a new folder; not visible until committed.

    Tables with a ``date_key`` are sorted by it within each output file, so
    Parquet row-group statistics let date-window filters skip most of a fact.
    """
    path = version_path(root, table, version, attempt)
    if "date_key" in df.columns:
        df = df.sortWithinPartitions("date_key")
    df.write.mode("errorifexists").parquet(path)
    return path


def write_versions(frames: dict[str, DataFrame], root: str, version: int, attempt: str,
                   parallel: int = 4) -> dict[str, str]:
    """Write several tables of one version as concurrent Spark jobs; returns their paths.

    Independent writes of a build are many small jobs; submitting them from a
    few threads lets the scheduler overlap them instead of leaving executors
    idle between jobs. Any failure is raised after the others finish, and
    nothing is committed by this call.
    """
    if parallel <= 1 or len(frames) <= 1:
        return {t: write_version(df, root, t, version, attempt) for t, df in frames.items()}
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = {t: pool.submit(write_version, df, root, t, version, attempt) for t, df in frames.items()}
        return {t: f.result() for t, f in futures.items()}


def commit(spark: SparkSession, root: str, version: int, attempt: str, **notes) -> None:
    """Make ``version`` (as written by ``attempt``) the current snapshot under ``root``."""
    write_marker(spark, f"{root}/_commits/{version}", json.dumps({"attempt": attempt, **notes}))


def read_path(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_version(spark: SparkSession, root: str, table: str, version: int, schema=None) -> DataFrame:
    """One table of a committed version."""
    info = commit_info(spark, root, version)
    if table in info.get("months", {}):
        return read_months(spark, root, info["months"][table])
    return read_path(spark, version_path(root, table, version, info["attempt"]), schema)


def write_months(df: DataFrame, root: str, table: str, version: int, attempt: str, day: str = "date_key") -> dict[str, list[str]]:
    """Write rows in one folder for each month of their date key; returns the folders, relative to ``root``."""
    path = version_path(root, table, version, attempt)
    # Spark splits a month that holds too much for one task.
    spread = df.withColumn("month", (F.col(day) / 100).cast("int")).hint("rebalance", F.col("month")).sortWithinPartitions("month", day)
    spread.write.mode("errorifexists").partitionBy("month").parquet(path)
    folders = [name for name in list_names(df.sparkSession, path) if name.startswith("month=")]
    return {name.partition("=")[2]: [f"{path[len(root) + 1:]}/{name}"] for name in folders}


def read_months(spark: SparkSession, root: str, kept: dict, months=None) -> DataFrame:
    """The rows of a fact kept by month, given as its schema and folders; of all months or some."""
    schema = StructType.fromJson(kept["schema"])
    paths = [f"{root}/{path}" for month, folders in kept["folders"].items() if months is None or month in months for path in folders]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_current(spark: SparkSession, root: str, table: str, schema=None) -> DataFrame | None:
    """The table's data at the latest committed version, or None before the first commit."""
    v = latest_version(spark, root)
    if v is None:
        return None
    return read_version(spark, root, table, v, schema)
