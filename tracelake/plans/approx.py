"""Approximate reports for very large logs.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries. Both merge per-partition sketches, so memory per task is bounded
whatever the number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.plans.reports import chat, tool_calls, turns

col = F.col

# Relative standard deviation of the distinct-count sketch. A 5% bound at 95%
# probability needs rsd <= 2.5%; 1% leaves a wide margin.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: rank error at most turns / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _approx_distinct(c: str):
    estimate = F.approx_count_distinct(c, DISTINCT_RSD)
    return F.when(F.count(c) > 0, F.greatest(estimate, F.lit(1))).otherwise(F.lit(0)).cast("bigint")


def approx_overview(events: DataFrame) -> DataFrame:
    return events.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(col("type") == "user").alias("user_messages"),
        F.count_if(col("type") == "assistant").alias("assistant_messages"),
        F.count_if(col("type") == "progress").alias("progress_updates"),
        _approx_distinct("session_id").alias("sessions"),
        _approx_distinct("project").alias("projects"),
    )


def approx_daily_sessions(events: DataFrame) -> DataFrame:
    return (
        chat(events).groupBy(F.to_date("ts").alias("day"))
        .agg(
            F.count_if(col("type") == "user").alias("user_msgs"),
            F.count_if(col("type") == "assistant").alias("assistant_msgs"),
            _approx_distinct("session_id").alias("sessions"),
            F.coalesce(F.sum("output_tokens"), F.lit(0)).cast("bigint").alias("output_tokens"),
        )
        .orderBy(col("day").asc_nulls_last())
    )


def approx_turn_duration_quantiles(events: DataFrame) -> DataFrame:
    q = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_project = turns(events).groupBy("project").agg(F.count(F.lit(1)).alias("turns"), q.alias("q"))
    return per_project.select(
        "project", "turns",
        col("q")[0].cast("bigint").alias("p50_ms"),
        col("q")[1].cast("bigint").alias("p90_ms"),
        col("q")[2].cast("bigint").alias("p99_ms"),
    ).orderBy("project")


def frequent_bash_commands(blocks: DataFrame, support: float = 0.01) -> DataFrame:
    """Every shell command used in at least `support` of all Bash calls, with its count.

    Counts are exact (a grouped count combined map-side); the threshold is a
    scalar subquery over the same blocks.
    """
    bash = tool_calls(blocks).filter(col("tool_name") == "Bash").select(col("command").alias("cmd"))
    counts = bash.groupBy("cmd").agg(F.count(F.lit(1)).alias("times"))
    total = bash.agg(F.count(F.lit(1))).scalar()
    return (
        counts.filter(col("times") >= total * F.lit(support))
        .select("cmd", "times")
        .orderBy(col("times").desc(), col("cmd"))
    )
