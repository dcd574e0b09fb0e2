"""Reports that put records together first: calls with results, rows of one reply, sessions of a pull request.

Each takes typed events or content blocks, as those of `tracelake.plans.reports` do. Records
are reduced to one row per key before any join, so a busy session or project is never held
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.functions.jsontext import json_string
from tracelake.functions.measures import week_start, whole_seconds_between
from tracelake.plans.reports import chat, named_models, tool_calls, total

col = F.col
DEFAULT_PAUSE_SECONDS = 30 * 60
TOKENS = ["input_tokens", "output_tokens", "cache_read", "cache_creation"]


def _millis(ts: Column) -> Column:
    return F.unix_millis(ts).cast("decimal(20,0)")


def tool_call_outcomes(blocks: DataFrame) -> DataFrame:
    """Per tool: its calls, how many were answered or failed, and the mean wait for a result.

    A result answers the calls of its session that have the id it names. A call with several
    results counts once and waits for the earliest.
    """
    link = ["session_id", "call_id"]
    calls = tool_calls(blocks).groupBy(*link, "tool_name").agg(
        F.count(F.lit(1)).alias("calls"), F.count("ts").alias("timed"), F.sum(_millis(col("ts"))).alias("called_ms"))
    results = blocks.where((col("type") == "user") & (col("block_type") == "tool_result") & (col("answers_id") != "")).groupBy(
        "session_id", col("answers_id").alias("call_id")).agg(F.bool_or("is_error").alias("failed"), F.min("ts").alias("answered_at"))
    joined = calls.join(results.withColumn("answered", F.lit(True)), link, "left")
    waited = col("answered_at").isNotNull()
    per_tool = joined.groupBy("tool_name").agg(
        F.sum("calls").alias("calls"),
        F.coalesce(F.sum(F.when(col("answered"), col("calls"))), F.lit(0)).alias("answered"),
        F.coalesce(F.sum(F.when(col("failed"), col("calls"))), F.lit(0)).alias("failed"),
        F.sum(F.when(waited & (col("timed") > 0), _millis(col("answered_at")) * col("timed") - col("called_ms"))).alias("wait_ms"),
        F.sum(F.when(waited, col("timed"))).alias("waits"),
    )
    mean = F.when(col("waits") > 0, col("wait_ms").cast("double") / (F.lit(1000.0) * col("waits")))
    return per_tool.select("tool_name", "calls", "answered", "failed", mean.alias("mean_wait_sec")).orderBy(col("calls").desc(), "tool_name")


def billable_tokens(events: DataFrame) -> DataFrame:
    """Tokens per UTC day, project and model, where the rows that log one model reply count once.

    Rows with the same model and message id are one reply, wherever they stand. It belongs to
    the day and project of its earliest row and has the greatest of their token counts.
    """
    own = F.when(col("message_id") == "", F.struct("path", "line_no"))  # a row without an id is a reply of its own
    first = F.min_by(F.struct("ts", "project"), F.struct(col("ts").isNull(), "ts", "path", "line_no"))
    replies = named_models(events).groupBy("model", "message_id", own.alias("own")).agg(
        F.count(F.lit(1)).alias("log_rows"), *[F.max(c).alias(c) for c in TOKENS], first.alias("first"))
    return replies.groupBy(F.to_date("first.ts").alias("day"), col("first.project").alias("project"), "model").agg(
        F.count(F.lit(1)).alias("replies"), F.sum("log_rows").alias("log_rows"), *[total(c).alias(c) for c in TOKENS],
    ).orderBy(col("day").asc_nulls_last(), "project", "model")


def pull_request_effort(events: DataFrame) -> DataFrame:
    """Per pull request: its links, and the messages, output tokens and time span of all sessions that link to it."""
    links = events.where(col("type") == "pr-link").groupBy(col("pr_repository").alias("repo"), col("pr_number").alias("pr"), "session_id").agg(
        F.count(F.lit(1)).alias("links"))
    sessions = events.where(col("session_id") != "").groupBy("session_id").agg(
        F.count_if(col("type") == "user").alias("user_msgs"),
        F.count_if(col("type") == "assistant").alias("assistant_msgs"),
        total(F.when(col("type") == "assistant", col("output_tokens"))).alias("output_tokens"),
        F.min("ts").alias("started"), F.max("ts").alias("ended"),
    )
    sums = [total(c).alias(c) for c in ("user_msgs", "assistant_msgs", "output_tokens")]
    return links.join(sessions, "session_id", "left").groupBy("repo", "pr").agg(
        F.sum("links").alias("links"), F.count_if(col("session_id") != "").alias("sessions"), *sums, F.min("started").alias("started"), F.max("ended").alias("ended"),
    ).orderBy("repo", "pr")


def usage_by_user(events: DataFrame) -> DataFrame:
    """Activity per user and week. The user is named by the metadata of the load that brought a record."""
    user = json_string(F.try_parse_json("metadata"), "$.user")
    return chat(events).groupBy(user.alias("user"), week_start(col("ts")).alias("week")).agg(
        F.count_if(col("type") == "user").alias("user_msgs"),
        F.count_if(col("type") == "assistant").alias("assistant_msgs"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("project").alias("projects"),
        total("output_tokens").alias("output_tokens"),
    ).orderBy("user", col("week").asc_nulls_last())


def work_stretches(events: DataFrame, pause_seconds: int = DEFAULT_PAUSE_SECONDS) -> DataFrame:
    """Stretches of messages per project with no pause longer than `pause_seconds` within.

    Messages are counted in slots as long as the pause first. Those of one slot always belong
    together, so only slots are compared, and there are no more of them than time has passed.
    """
    pause = pause_seconds * 1_000_000
    rows = chat(events).where("ts is not null").withColumn("slot", F.floor(F.unix_micros("ts") / F.lit(max(pause, 1))))
    slots = rows.groupBy("project", "slot").agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("messages"))
    in_time = Window.partitionBy("project").orderBy("slot")
    waited = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_time))
    marked = slots.withColumn("new", F.when(waited <= pause, 0).otherwise(1)).withColumn("stretch", F.sum("new").over(in_time))
    sessions = rows.select("project", "slot", "session_id").distinct().join(marked.select("project", "slot", "stretch"), ["project", "slot"])
    sessions = sessions.groupBy("project", "stretch").agg(F.count_distinct("session_id").alias("sessions"))
    stretches = marked.groupBy("project", "stretch").agg(F.min("first").alias("started"), F.max("last").alias("ended"), F.sum("messages").alias("messages"))
    return stretches.join(sessions, ["project", "stretch"]).select(
        "project", "started", "ended", whole_seconds_between(col("started"), col("ended")).alias("duration_sec"), "messages", "sessions",
    ).orderBy("project", "started")
