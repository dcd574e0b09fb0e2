"""The regular report run, and SQL views, over the event store."""

from __future__ import annotations

from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.operators.events import BLOCK_COLUMNS, EVENT_COLUMNS
from tracelake.plans import reports as R
from tracelake.plans.event_store import blocks_of, read_events

# In the order in which they are published. Reports on content blocks come with True.
REPORTS: list[tuple[Callable[[DataFrame], DataFrame], bool]] = [
    (R.overview, False),
    (R.daily_activity, False),
    (R.project_activity, False),
    (R.model_usage, False),
    (R.tool_usage, True),
    (R.hourly_distribution, False),
    (R.tokens_per_turn, False),
    (R.longest_sessions, False),
    (R.top_sessions_by_tokens, False),
    (R.first_questions, False),
    (R.slowest_turns, False),
    (R.turn_duration_by_project, False),
    (R.weekly_tokens, False),
    (R.pr_links, False),
    (R.session_summaries, False),
    (R.git_branches, False),
    (R.versions_over_time, False),
    (R.cache_hit_ratio, False),
    (R.bash_commands, True),
    (R.file_access, True),
    (R.grep_patterns, True),
    (R.subagent_usage, True),
    (R.history_entries, False),
]

#: Reports that run side by side, so that the last tasks of one don't leave the cluster idle.
AT_ONCE = 4

# Rows of each view by record type; a type that is missing or no text counts as ''.
ROWS_BY_TYPE = """
WITH documents AS (
  SELECT CASE WHEN schema_of_variant(variant_get(data, '$.type')) = 'STRING' THEN variant_get(data, '$.type', 'string') ELSE '' END AS type FROM raw
), raw_counts AS (SELECT type, count(*) AS raw_rows FROM documents GROUP BY type
), event_counts AS (SELECT type, count(*) AS event_rows FROM events GROUP BY type
), block_counts AS (SELECT type, count(*) AS blocks FROM content_blocks GROUP BY type)
SELECT type, coalesce(raw_rows, 0) AS raw_rows, coalesce(event_rows, 0) AS event_rows, coalesce(blocks, 0) AS blocks
FROM raw_counts FULL JOIN event_counts USING (type) LEFT JOIN block_counts USING (type)
ORDER BY type
"""


def publish_reports(spark: SparkSession, store: str, out: str) -> DataFrame:
    """Write every report on the stored events as the table `<out>/<report>`, in place of the one before.

    Returns position, report and row_count. The store must not be loaded into meanwhile.
    """
    events = read_events(spark, store)
    blocks = blocks_of(events)

    def publish(position: int, report: Callable[[DataFrame], DataFrame], on_blocks: bool) -> tuple[int, str, int]:
        table = f"{out}/{report.__name__}"
        report(blocks if on_blocks else events).write.mode("overwrite").parquet(table)
        return position, report.__name__, spark.read.parquet(table).count()

    with ThreadPool(AT_ONCE) as pool:
        written = pool.starmap(inheritable_thread_target(spark)(publish), [(position, *own) for position, own in enumerate(REPORTS, 1)], chunksize=1)
    return spark.createDataFrame(written, "position bigint, report string, row_count bigint")


def open_log_views(spark: SparkSession, store: str) -> None:
    """Register the views `raw`, `events` and `content_blocks` over the stored events, for any SQL statement.

    `raw` has each record's document as a VARIANT, so its fields are open to queries (`data:message.model`).
    """
    stored = read_events(spark, store)
    stored.select("path", F.parse_json("data").alias("data"), "metadata").createOrReplaceTempView("raw")
    stored.select(*EVENT_COLUMNS).createOrReplaceTempView("events")
    blocks_of(stored).select(*BLOCK_COLUMNS).createOrReplaceTempView("content_blocks")


def query_log_views(spark: SparkSession, store: str, statement: str = ROWS_BY_TYPE) -> DataFrame:
    """The rows of an SQL statement over the log views, which stay open to further statements."""
    open_log_views(spark, store)
    return spark.sql(statement)
