"""Select the three log layouts from lines tables and tag each line with its layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.paths import is_history_file, is_session_file, is_subagent_file

SCAN_COLUMNS = ["path", "line_no", "line"]


def _one_per_line(lines: DataFrame, distinct: bool) -> DataFrame:
    # Rows sharing (path, line_no) are copies of one delivered line.
    return lines.dropDuplicates(["path", "line_no"]) if distinct else lines


def scan_session_logs(session_lines: DataFrame, distinct: bool = True) -> DataFrame:
    """Lines of top-level session files, projects/<project>/<session>.jsonl."""
    return _one_per_line(session_lines.filter(is_session_file(F.col("path"))), distinct)


def scan_subagent_logs(session_lines: DataFrame, distinct: bool = True) -> DataFrame:
    """Lines of subagent files, projects/<project>/<session>/subagents/<agent>.jsonl."""
    return _one_per_line(session_lines.filter(is_subagent_file(F.col("path"))), distinct)


def scan_history_log(history_lines: DataFrame, distinct: bool = True) -> DataFrame:
    """Lines of prompt history files, <root>/history.jsonl."""
    return _one_per_line(history_lines.filter(is_history_file(F.col("path"))), distinct)


def scan_all_logs(
    session_lines: DataFrame | None, history_lines: DataFrame | None, distinct: bool = True
) -> DataFrame:
    """All three layouts as one stream of lines tagged with `source`.

    The layout is decided per row by a path pattern in the same scan, so the
    session table is read once. A missing table adds no rows.
    """
    parts = []
    if session_lines is not None:
        path = F.col("path")
        source = F.when(is_subagent_file(path), F.lit("subagent")).when(is_session_file(path), F.lit("session"))
        parts.append(session_lines.withColumn("source", source).filter(F.col("source").isNotNull()))
    if history_lines is not None:
        parts.append(history_lines.filter(is_history_file(F.col("path"))).withColumn("source", F.lit("history")))
    if not parts:
        raise ValueError("no log lines to scan")
    tagged = parts[0]
    for part in parts[1:]:
        tagged = tagged.unionByName(part)
    return _one_per_line(tagged, distinct)
