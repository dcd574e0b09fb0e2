"""Reports over typed events (`events`) and content blocks (`blocks`).

Each report is a plain function from DataFrames to a DataFrame: a filter, one
grouped aggregate (partial aggregation before the shuffle is automatic) and an
ordering. Top-k reports take `k` and break ties on the remaining output
columns so that results are deterministic; Spark plans `orderBy().limit(k)` as
a per-partition top-k followed by a final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions.measures import (
    percent_half_even,
    prefix,
    strip_leading_space,
    whole_seconds_between,
    week_start,
)
from tracelake.functions.paths import in_subagents
from tracelake.operators.events import CHAT_TYPES, SYNTHETIC_MODEL

col = F.col


def _count_type(t: str) -> Column:
    return F.count_if(col("type") == t)


def total(c: str | Column) -> Column:
    """The sum, 0 without values and null when it doesn't fit a bigint; a corrupt count never fails a report."""
    return F.coalesce(F.sum((col(c) if isinstance(c, str) else c).cast("decimal(20,0)")), F.lit(0)).try_cast("bigint")


def _distinct(c: str) -> Column:
    return F.count_distinct(c)


def chat(events: DataFrame) -> DataFrame:
    return events.filter(col("type").isin(*CHAT_TYPES))


def assistant(events: DataFrame) -> DataFrame:
    return events.filter(col("type") == "assistant")


def named_models(events: DataFrame) -> DataFrame:
    return assistant(events).filter(~col("model").isin("", SYNTHETIC_MODEL))


def turns(events: DataFrame) -> DataFrame:
    return events.filter((col("type") == "system") & (col("subtype") == "turn_duration"))


def tool_calls(blocks: DataFrame) -> DataFrame:
    return blocks.filter((col("type") == "assistant") & (col("block_type") == "tool_use"))


def history(events: DataFrame) -> DataFrame:
    return events.filter(col("path").endswith("history.jsonl"))


def _top(df: DataFrame, k: int, *order: Column) -> DataFrame:
    return df.orderBy(*order).limit(k)


def _token_sums() -> list[Column]:
    return [
        total("input_tokens").alias("input_tokens"),
        total("output_tokens").alias("output_tokens"),
        total("cache_read").alias("cache_read"),
        total("cache_creation").alias("cache_creation"),
    ]


# --- activity ---------------------------------------------------------------

def overview(events: DataFrame) -> DataFrame:
    return events.agg(
        F.count(F.lit(1)).alias("total_rows"),
        _count_type("user").alias("user_messages"),
        _count_type("assistant").alias("assistant_messages"),
        _count_type("progress").alias("progress_updates"),
        _distinct("session_id").alias("sessions"),
        _distinct("project").alias("projects"),
    )


def _activity_measures() -> list[Column]:
    return [
        _count_type("user").alias("user_msgs"),
        _count_type("assistant").alias("assistant_msgs"),
        _distinct("session_id").alias("sessions"),
        total("output_tokens").alias("output_tokens"),
    ]


def daily_activity(events: DataFrame) -> DataFrame:
    return (
        chat(events).groupBy(F.to_date("ts").alias("day")).agg(*_activity_measures())
        .orderBy(col("day").asc_nulls_last())
    )


def project_activity(events: DataFrame) -> DataFrame:
    return (
        chat(events).groupBy("project").agg(*_activity_measures())
        .orderBy(col("user_msgs").desc(), col("project"))
    )


def hourly_distribution(events: DataFrame) -> DataFrame:
    return (
        chat(events).groupBy(F.hour("ts").alias("hour"))
        .agg(_count_type("user").alias("user_msgs"), _count_type("assistant").alias("assistant_msgs"))
        .orderBy(col("hour").asc_nulls_last())
    )


def weekly_active_projects(events: DataFrame) -> DataFrame:
    return (
        chat(events).groupBy(week_start(col("ts")).alias("week"))
        .agg(
            _distinct("project").alias("projects"),
            _distinct("session_id").alias("sessions"),
            _count_type("user").alias("user_msgs"),
            _count_type("assistant").alias("assistant_msgs"),
            total("output_tokens").alias("output_tokens"),
        )
        .orderBy(col("week").asc_nulls_last())
    )


# --- models and tokens ------------------------------------------------------

def model_usage(events: DataFrame) -> DataFrame:
    return (
        named_models(events).groupBy("model")
        .agg(F.count(F.lit(1)).alias("messages"), *_token_sums(), _distinct("session_id").alias("sessions"))
        .orderBy(col("messages").desc(), col("model"))
    )


def daily_model_usage(events: DataFrame) -> DataFrame:
    return (
        named_models(events).groupBy(F.to_date("ts").alias("day"), "model")
        .agg(F.count(F.lit(1)).alias("messages"), *_token_sums(), _distinct("session_id").alias("sessions"))
        .orderBy(col("day").asc_nulls_last(), col("model"))
    )


def project_model_usage(events: DataFrame) -> DataFrame:
    return (
        named_models(events).groupBy("project", "model")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            total("output_tokens").alias("output_tokens"),
            total("input_tokens").alias("input_tokens"),
            _distinct("session_id").alias("sessions"),
        )
        .orderBy(col("messages").desc(), col("project"), col("model"))
    )


def tokens_per_turn(events: DataFrame) -> DataFrame:
    return named_models(events).groupBy("model").agg(
        F.count(F.lit(1)).alias("turns"),
        F.avg("output_tokens").alias("avg_output"),
        F.avg("input_tokens").alias("avg_input"),
        F.max("output_tokens").alias("max_output"),
        F.avg("cache_read").alias("avg_cache_read"),
    )


def weekly_tokens(events: DataFrame) -> DataFrame:
    return (
        assistant(events).groupBy(week_start(col("ts")).alias("week")).agg(*_token_sums())
        .orderBy(col("week").asc_nulls_last())
    )


def _cache_columns(grouped) -> DataFrame:
    return grouped.agg(
        total("cache_read").alias("cache_read"), total("cache_creation").alias("cache_created")
    ).withColumn("cache_hit_pct", percent_half_even(col("cache_read"), col("cache_created")))


def cache_hit_ratio(events: DataFrame) -> DataFrame:
    return _cache_columns(assistant(events).groupBy(F.to_date("ts").alias("day"))).orderBy(
        col("day").asc_nulls_last()
    )


def cache_hit_by_model(events: DataFrame) -> DataFrame:
    per_model = (
        assistant(events).filter(col("model") != "").groupBy("model")
        .agg(
            total("cache_read").alias("cache_read"),
            total("cache_creation").alias("cache_created"),
            total("input_tokens").alias("input_tokens"),
        )
    )
    return per_model.withColumn(
        "cache_hit_pct", percent_half_even(col("cache_read"), col("cache_created"))
    ).orderBy(col("model"))


# --- sessions ---------------------------------------------------------------

def _session_chat_groups(events: DataFrame) -> DataFrame:
    return chat(events).groupBy("session_id", "project").agg(
        F.min("ts").alias("started"),
        F.max("ts").alias("ended"),
        _count_type("user").alias("user_msgs"),
        _count_type("assistant").alias("assistant_msgs"),
        total("output_tokens").alias("output_tokens"),
    )


def longest_sessions(events: DataFrame, k: int = 20) -> DataFrame:
    groups = _session_chat_groups(events).withColumn(
        "duration_sec", whole_seconds_between(col("started"), col("ended"))
    )
    return _top(
        groups.select("session_id", "project", "started", "ended", "duration_sec",
                      "user_msgs", "assistant_msgs", "output_tokens"),
        k, col("duration_sec").desc_nulls_last(), col("session_id"), col("project"),
    )


def top_sessions_by_tokens(events: DataFrame, k: int = 20) -> DataFrame:
    groups = _session_chat_groups(events).select(
        "session_id", "project", "user_msgs", "assistant_msgs", "output_tokens"
    )
    return _top(groups, k, col("output_tokens").desc(), col("session_id"), col("project"))


def session_stats(events: DataFrame) -> DataFrame:
    """Every session (per project): span, messages, tokens, tool calls, turns and subagent files."""
    rows = events.filter(col("session_id") != "")
    is_asst = col("type") == "assistant"

    def assistant_total(c: str) -> Column:
        return total(F.when(is_asst, col(c)))

    stats = rows.groupBy("session_id", "project").agg(
        F.min("ts").alias("started"),
        F.max("ts").alias("ended"),
        _count_type("user").alias("user_msgs"),
        _count_type("assistant").alias("assistant_msgs"),
        assistant_total("output_tokens").alias("output_tokens"),
        assistant_total("input_tokens").alias("input_tokens"),
        assistant_total("cache_read").alias("cache_read"),
        assistant_total("cache_creation").alias("cache_creation"),
        total(F.when(is_asst, col("tool_uses"))).alias("tool_calls"),
        F.count_if((col("type") == "system") & (col("subtype") == "turn_duration")).alias("turns"),
        F.count_distinct(F.when(in_subagents(col("path")), col("path"))).alias("subagent_files"),
    )
    return stats.select(
        "session_id", "project", "started", "ended",
        whole_seconds_between(col("started"), col("ended")).alias("duration_sec"),
        "user_msgs", "assistant_msgs", "output_tokens", "input_tokens", "cache_read", "cache_creation",
        "tool_calls", "turns", "subagent_files",
    )


def subagent_activity(events: DataFrame) -> DataFrame:
    return (
        events.filter(in_subagents(col("path"))).groupBy("project", "session_id")
        .agg(
            F.count_distinct("path").alias("files"),
            F.count(F.lit(1)).alias("records"),
            _count_type("assistant").alias("assistant_msgs"),
            total("output_tokens").alias("output_tokens"),
            F.min("ts").alias("started"),
            F.max("ts").alias("ended"),
        )
    )


def first_questions(events: DataFrame, k: int = 30) -> DataFrame:
    openers = events.filter(
        (col("type") == "user") & (col("parent_uuid") == "") & (col("content_text") != "")
    ).select("session_id", "project", "ts", prefix(col("content_text"), 150).alias("question"))
    return _top(openers, k, col("ts").desc_nulls_last(), col("session_id"), col("project"), col("question"))


# --- turns ------------------------------------------------------------------

def slowest_turns(events: DataFrame, k: int = 20) -> DataFrame:
    rows = turns(events).select(
        "project", "session_id", "ts", (col("duration_ms") / F.lit(1000.0)).alias("duration_sec"), "duration_ms"
    )
    return _top(
        rows, k, col("duration_ms").desc(), col("project"), col("session_id"), col("ts").asc_nulls_last()
    ).select("project", "session_id", "ts", "duration_sec")


def turn_duration_by_project(events: DataFrame) -> DataFrame:
    return (
        turns(events).groupBy("project")
        .agg(
            (F.avg("duration_ms") / F.lit(1000.0)).alias("avg_sec"),
            (F.max("duration_ms") / F.lit(1000.0)).alias("max_sec"),
            F.count(F.lit(1)).alias("turns"),
        )
        .orderBy(col("avg_sec").desc(), col("project"))
    )


# --- pull requests, summaries, branches, versions ---------------------------

def pr_links(events: DataFrame) -> DataFrame:
    return (
        events.filter(col("type") == "pr-link")
        .select(col("pr_repository").alias("repo"), col("pr_number").alias("pr"), col("pr_url").alias("url"), "ts")
        .orderBy(col("ts").desc_nulls_last(), col("repo"), col("pr"), col("url"))
    )


def pr_links_by_repo(events: DataFrame) -> DataFrame:
    return (
        events.filter(col("type") == "pr-link").groupBy(col("pr_repository").alias("repo"))
        .agg(
            F.count(F.lit(1)).alias("links"),
            _distinct("pr_number").alias("prs"),
            _distinct("session_id").alias("sessions"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .orderBy(col("links").desc(), col("repo"))
    )


def session_summaries(events: DataFrame) -> DataFrame:
    return (
        events.filter((col("type") == "summary") & (col("summary") != ""))
        .orderBy("path", "line_no")
        .select("summary", "project")
    )


def git_branches(events: DataFrame, k: int = 30) -> DataFrame:
    groups = (
        chat(events).filter(col("git_branch") != "")
        .groupBy(col("git_branch").alias("branch"), "project")
        .agg(_count_type("user").alias("user_msgs"), _distinct("session_id").alias("sessions"))
    )
    return _top(groups, k, col("user_msgs").desc(), col("branch"), col("project"))


def _user_versions(events: DataFrame) -> DataFrame:
    return events.filter((col("type") == "user") & (col("version") != ""))


def versions_over_time(events: DataFrame) -> DataFrame:
    return (
        _user_versions(events).groupBy("version")
        .agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"), _distinct("session_id").alias("sessions"))
        .orderBy(col("first_seen").asc_nulls_last(), col("version"))
    )


def version_adoption_daily(events: DataFrame) -> DataFrame:
    return (
        _user_versions(events).groupBy(F.to_date("ts").alias("day"), "version")
        .agg(_distinct("session_id").alias("sessions"), F.count(F.lit(1)).alias("user_msgs"))
        .orderBy(col("day").asc_nulls_last(), col("version"))
    )


# --- history ----------------------------------------------------------------

def history_entries(events: DataFrame, k: int = 20) -> DataFrame:
    rows = history(events).select(
        F.date_trunc("second", col("ts")).alias("ts"),
        col("history_project").alias("project"),
        prefix(col("display"), 200).alias("prompt"),
    )
    return _top(rows, k, col("ts").desc_nulls_last(), col("project"), col("prompt"))


def history_by_project(events: DataFrame) -> DataFrame:
    return (
        history(events).groupBy(col("history_project").alias("project"), F.to_date("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count_if(strip_leading_space(col("display")).startswith("/")).alias("commands"),
            total(F.length("display")).alias("chars"),
        )
        .orderBy(col("project"), col("day").asc_nulls_last())
    )


# --- tools ------------------------------------------------------------------

def tool_usage(blocks: DataFrame) -> DataFrame:
    return (
        tool_calls(blocks).groupBy("tool_name")
        .agg(F.count(F.lit(1)).alias("calls"), _distinct("session_id").alias("sessions"))
        .orderBy(col("calls").desc(), col("tool_name"))
    )


def project_tool_usage(blocks: DataFrame) -> DataFrame:
    return (
        tool_calls(blocks).groupBy("project", "tool_name")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            _distinct("session_id").alias("sessions"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .orderBy(col("calls").desc(), col("project"), col("tool_name"))
    )


def session_tool_calls(blocks: DataFrame) -> DataFrame:
    return (
        tool_calls(blocks).filter(col("session_id") != "").groupBy("session_id", "tool_name")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(in_subagents(col("path"))).alias("in_subagents"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def _named_tool(blocks: DataFrame, *names: str) -> DataFrame:
    return tool_calls(blocks).filter(col("tool_name").isin(*names))


def bash_commands(blocks: DataFrame, k: int = 30) -> DataFrame:
    groups = (
        _named_tool(blocks, "Bash").groupBy(col("command").alias("cmd"), col("description").alias("descr"))
        .agg(F.count(F.lit(1)).alias("times"))
    )
    return _top(groups, k, col("times").desc(), col("cmd"), col("descr"))


def file_access(blocks: DataFrame, k: int = 30) -> DataFrame:
    groups = (
        _named_tool(blocks, "Read", "Edit", "Write")
        .groupBy(col("file_path").alias("file"), col("tool_name").alias("tool"))
        .agg(F.count(F.lit(1)).alias("times"))
    )
    return _top(groups, k, col("times").desc(), col("file"), col("tool"))


def grep_patterns(blocks: DataFrame, k: int = 30) -> DataFrame:
    groups = (
        _named_tool(blocks, "Grep").groupBy("pattern")
        .agg(F.count(F.lit(1)).alias("times"), _distinct("session_id").alias("sessions"))
    )
    return _top(groups, k, col("times").desc(), col("pattern"))


def subagent_usage(blocks: DataFrame, k: int = 30) -> DataFrame:
    groups = (
        _named_tool(blocks, "Task")
        .groupBy(col("subagent_type").alias("subagent"), prefix(col("prompt"), 100).alias("prompt_preview"))
        .agg(F.count(F.lit(1)).alias("times"))
    )
    return _top(groups, k, col("times").desc(), col("subagent"), col("prompt_preview"))


# --- ingestion health -------------------------------------------------------

def late_lines(events: DataFrame, lag_seconds: int = 86400) -> DataFrame:
    """Per file: records written to disk more than `lag_seconds` after their own timestamp."""
    lag_us = F.unix_micros(col("written_at")) - F.unix_micros(col("ts"))
    rows = events.filter(col("ts").isNotNull()).select("path", lag_us.alias("lag_us"))
    per_file = rows.groupBy("path").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(col("lag_us") > F.lit(lag_seconds * 1_000_000)).alias("late"),
        F.max("lag_us").alias("max_lag_us"),
    )
    return per_file.filter(col("late") > 0).select(
        "path", "records", "late", (col("max_lag_us") / F.lit(1_000_000)).cast("bigint").alias("max_lag_sec")
    )
