"""Readers for log lines and labelling inputs kept as Parquet tables.

A lines table holds one row per line read from a log file: path, line_no,
written_at (when the line reached the file) and line (its raw text). A folder
of such tables uses the names below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelake.session import apply_required_conf

LINE_COLUMNS = ["path", "line_no", "written_at", "line"]

SESSION_LINES = "session_lines"
HISTORY_LINES = "history_lines"
SESSION_DIGESTS = "session_digests"
LABEL_LINES = "label_lines"
LABEL_REPLIES = "label_replies"
INGEST_RUNS = "ingest_runs"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder. Days and hours of all reports are UTC, so the session is set to it."""
    apply_required_conf(spark)
    return spark.read.parquet(table_path(folder, name))


def spread(lines: DataFrame) -> DataFrame:
    """Spread lines over all cores when the scan yields fewer partitions than that.

    Parsing is the costly step and runs where the lines are read; a file with a
    single row group would otherwise be parsed by one task. Large inputs
    already have more partitions than cores and are left as they are.
    Only for plain scans: to count the partitions after a shuffle, Spark would run it.
    """
    target = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < target:
        return lines.repartition(target)
    return lines


def read_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spread(read_table(spark, folder, name).select(*LINE_COLUMNS))


def read_log_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The session/subagent lines table and the history lines table of a folder."""
    return read_lines(spark, folder, SESSION_LINES), read_lines(spark, folder, HISTORY_LINES)
