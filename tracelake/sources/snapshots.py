"""Versioned Parquet tables: every write is a new complete version, readers take the newest.

Plain Parquet has no MERGE. A table that is rewritten from itself (an upsert)
writes `<root>/version=<n>` and readers pick the greatest version that has a
`_SUCCESS` marker, so a failed write is never seen and a reader never sees a
half-replaced table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def numbered_folders(spark: SparkSession, root: str, name: str, marker: str | None = None) -> list[int]:
    """The numbers of the folders `<name>=<number>` in `root` (of those that hold `marker`, if one is given), ascending."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    found = [status.getPath() for status in fs.listStatus(path) if status.getPath().getName().startswith(f"{name}=")]
    return sorted(int(p.getName().split("=", 1)[1]) for p in found if marker is None or fs.exists(jvm.org.apache.hadoop.fs.Path(p, marker)))


def versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions of the table, ascending."""
    return numbered_folders(spark, root, "version", "_SUCCESS")


def latest_path(spark: SparkSession, root: str) -> str | None:
    v = versions(spark, root)
    return f"{root.rstrip('/')}/version={v[-1]:06d}" if v else None


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    path = latest_path(spark, root)
    return spark.read.parquet(path) if path else None


def write_version(df: DataFrame, root: str, version: int | None = None) -> str:
    """Write `df` as a new version of the table (default: the next) and return its path."""
    version = version or max(versions(df.sparkSession, root), default=0) + 1
    path = f"{root.rstrip('/')}/version={version:06d}"
    df.write.mode("overwrite").parquet(path)
    return path
