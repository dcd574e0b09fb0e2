"""Export the records of sessions that can be shared, and take them back when a newer label forbids it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.operators.dedup import dedup_latest, with_key_texts
from tracelake.operators.validate import valid_lines
from tracelake.plans.pipeline import checked_lines


def shareable_records(session_lines: DataFrame, labels: DataFrame) -> DataFrame:
    """The newest copy of each record of the sessions whose label says that they hold nothing sensitive.

    Records without a session can't be cleared and are held back. Sessions are picked before
    copies are compared, as a record's session is part of its key.
    """
    cleared = labels.where(~F.col("sensitive_info") & (F.col("session_id") != "")).select(F.col("session_id").alias("cleared"))
    lines = valid_lines(checked_lines(session_lines, None, distinct=False))
    own = with_key_texts(lines).join(cleared, F.col("session_id") == F.col("cleared"), "left_semi").select(*lines.columns)
    return dedup_latest(own).select("path", "line_no", "session_id", "data")


def export_shareable(session_lines: DataFrame, labels: DataFrame, out: str) -> DataFrame:
    """Write the shareable records to the table `out` and return it.

    The table is replaced as a whole, so nothing of a session that is now held back stays in it.
    """
    shareable_records(session_lines, labels).write.mode("overwrite").parquet(out)
    return session_lines.sparkSession.read.parquet(out)
