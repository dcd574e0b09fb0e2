"""Split log lines into valid JSON objects and bad lines, and account for the bad ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.jsontext import is_single_object, parse_wrapped, strip_ws, unwrap

CHECKED_COLUMNS = ["source", "path", "line_no", "line", "valid"]
DEFAULT_MAX_BAD_RATIO = 0.1


def check_lines(tagged: DataFrame) -> DataFrame:
    """Drop blank lines and add `text` (stripped line), `valid` and `doc` (the parsed object).

    The object is parsed once here and carried on as a VARIANT, so later stages
    read fields without parsing the text again.
    """
    stripped = tagged.withColumn("text", strip_ws(F.col("line"))).filter(F.col("text") != "")
    with_parse = stripped.withColumn("_wrapped", parse_wrapped(F.col("text")))
    valid = is_single_object(F.col("text"), F.col("_wrapped"))
    return (
        with_parse.withColumn("valid", valid)
        .withColumn("doc", F.when(F.col("valid"), unwrap(F.col("_wrapped"))))
        .drop("_wrapped")
    )


def filter_valid_json(tagged: DataFrame) -> DataFrame:
    """Every non-blank line with its `valid` flag."""
    return check_lines(tagged).select(*CHECKED_COLUMNS)


def valid_lines(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("valid"))


def bad_lines(checked: DataFrame) -> DataFrame:
    return checked.filter(~F.col("valid"))


def write_quarantine(checked: DataFrame, path: str, extra: list[str] | None = None) -> None:
    """Append the invalid lines to a quarantine table."""
    cols = CHECKED_COLUMNS + (extra or [])
    bad_lines(checked).select(*cols).write.mode("append").parquet(path)


def error_budget(checked: DataFrame, max_ratio: float = DEFAULT_MAX_BAD_RATIO) -> DataFrame:
    """Per layout: lines, bad lines, their ratio and whether it exceeds `max_ratio`."""
    per_source = checked.groupBy("source").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(~F.col("valid")).alias("bad")
    )
    ratio = (F.col("bad").cast("double") / F.col("total").cast("double")).alias("ratio")
    return per_source.select(
        "source", "total", "bad", ratio, (ratio > F.lit(max_ratio)).alias("exceeded")
    )


class ErrorBudgetExceeded(ValueError):
    """A log layout has more bad lines than a load may have."""


def enforce_budget(budget_rows: list, fail: bool) -> None:
    over = [r["source"] for r in budget_rows if r["exceeded"]]
    if fail and over:
        raise ErrorBudgetExceeded(f"bad-line ratio exceeded for: {', '.join(sorted(over))}")


def bad_lines_by_file(checked: DataFrame) -> DataFrame:
    """Per file with bad lines: its lines, bad lines, first bad line and whether the last line is bad."""
    per_file = checked.groupBy("path", "source").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("valid")).alias("bad"),
        F.min(F.when(~F.col("valid"), F.col("line_no"))).alias("first_bad"),
        F.max_by(~F.col("valid"), F.col("line_no")).alias("last_is_bad"),
    )
    return per_file.filter(F.col("bad") > 0)
