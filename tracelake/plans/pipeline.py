"""From raw log lines to the typed event and content-block tables.

    lines -> scan (layout tag) -> check (strict JSON) -> key -> dedup -> typed events
                                                                     -> content blocks

Copies of one delivered line (same path and line_no) need no separate pass:
they are identical, share their record key and collapse in the dedup
aggregate. The whole chain is one scan stage plus one shuffle.

A report names the fields it reads. They are typed in the scan stage, and only
they go through the dedup shuffle, not the log text or its parsed form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.functions.measures import prefix
from tracelake.operators.dedup import LOSSLESS, latest_per_key, with_key_texts
from tracelake.operators.events import block_structs, event_fields, public_events, text_of_content, typed_records
from tracelake.operators.scan import scan_all_logs
from tracelake.operators.validate import check_lines, valid_lines
from tracelake.sources.tables import read_log_tables

RECORD_CARRY = ["written_at", "path", "line_no", "doc"]


def checked_lines(session_lines: DataFrame | None, history_lines: DataFrame | None, distinct: bool = True) -> DataFrame:
    """Non-blank lines of all layouts with `valid`, `text` and `doc`."""
    return check_lines(scan_all_logs(session_lines, history_lines, distinct=distinct))


def deduped_records(session_lines: DataFrame | None, history_lines: DataFrame | None, key: str = LOSSLESS) -> DataFrame:
    """The newest copy of every record, carrying its parsed `doc`."""
    checked = checked_lines(session_lines, history_lines, distinct=False)
    return latest_per_key(with_key_texts(valid_lines(checked)), key, carry=RECORD_CARRY)


def events_from_lines(session_lines: DataFrame | None, history_lines: DataFrame | None, key: str = LOSSLESS) -> DataFrame:
    """Typed events (with internal `doc` and `written_at`) from lines tables."""
    return typed_records(deduped_records(session_lines, history_lines, key))


def fields_from_lines(
    session_lines: DataFrame | None, history_lines: DataFrame | None, fields: list[str],
    block_fields: list[str] | None = None, key: str = LOSSLESS, cut: dict[str, int] | None = None,
) -> DataFrame:
    """The named fields of typed events, and with `block_fields` one row per content block with those as well.

    `text` is the plain text of a message. `cut` says how many characters of a field are needed.
    """
    cut, typed = cut or {}, event_fields() | {"text": text_of_content()}
    carried = [(prefix(typed[name], cut[name]) if name in cut else typed[name]).alias(name) for name in fields]
    if block_fields:
        carried.append(block_structs(block_fields, cut).alias("blocks"))
    keyed = with_key_texts(valid_lines(checked_lines(session_lines, history_lines, distinct=False)))
    events = latest_per_key(keyed.withColumn("event", F.struct(*carried)), key, carry=["event"]).select("event.*")
    return events.select(*fields, F.explode("blocks").alias("block")).select(*fields, "block.*") if block_fields else events


def events_from_folder(spark: SparkSession, folder: str, key: str = LOSSLESS) -> DataFrame:
    session_lines, history_lines = read_log_tables(spark, folder)
    return events_from_lines(session_lines, history_lines, key)


def typed_events(session_lines: DataFrame | None, history_lines: DataFrame | None, key: str = LOSSLESS) -> DataFrame:
    return public_events(events_from_lines(session_lines, history_lines, key))
