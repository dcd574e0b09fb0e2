"""Expressions over log file paths: layout, project directory, session of a file."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# <root>/projects/<project>/<session>.jsonl
SESSION_FILE = r"/projects/[^/]*/[^/]*\.jsonl$"
# <root>/projects/<project>/<session>/subagents/<agent>.jsonl
SUBAGENT_FILE = r"/projects/[^/]*/[^/]*/subagents/[^/]*\.jsonl$"
# <root>/history.jsonl
HISTORY_FILE = r"/history\.jsonl$"

# The segment after the last '/projects/' that is followed by a segment and a '/'.
# Greedy '.*' backtracks from the end, so the last qualifying '/projects/' wins.
PROJECT_OF_PATH = r"(?s)^.*/projects/([^/]+)/.*$"

# Session id named by a file: <session>.jsonl or <session>/subagents/<agent>.jsonl.
SESSION_OF_FILE = r"/projects/[^/]*/([^/]*)\.jsonl$"
SESSION_OF_SUBAGENT_FILE = r"/projects/[^/]*/([^/]*)/subagents/[^/]*\.jsonl$"

SOURCES = ("session", "subagent", "history")


def project_of(path: Column) -> Column:
    """Project directory of a log path; the whole path when it has none."""
    return F.regexp_replace(path, PROJECT_OF_PATH, "$1")


def is_session_file(path: Column) -> Column:
    return path.rlike(SESSION_FILE) & ~path.rlike(SUBAGENT_FILE)


def is_subagent_file(path: Column) -> Column:
    return path.rlike(SUBAGENT_FILE)


def is_history_file(path: Column) -> Column:
    return path.rlike(HISTORY_FILE)


def source_of(path: Column) -> Column:
    """The layout a log path belongs to; NULL for other paths."""
    return (
        F.when(is_subagent_file(path), F.lit("subagent"))
        .when(is_session_file(path), F.lit("session"))
        .when(is_history_file(path), F.lit("history"))
    )


def in_subagents(path: Column) -> Column:
    return path.contains("/subagents/")


def session_of_file(path: Column) -> Column:
    """Session a session or subagent file belongs to, from its name; NULL for other paths."""
    return (
        F.when(is_subagent_file(path), F.regexp_extract(path, SESSION_OF_SUBAGENT_FILE, 1))
        .when(is_session_file(path), F.regexp_extract(path, SESSION_OF_FILE, 1))
    )
