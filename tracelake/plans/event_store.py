"""A stored table of typed events by day, kept current by loads, so that reports never parse logs again.

    <store>/events   one row per record (lossless key): every typed field, the content blocks,
                     the record's text, and the metadata of the load that brought it; partitioned
                     by `day`, the UTC date of the record's time
    <store>/loads    which load brought lines of which day

A load parses only the lines it brings. It merges them with the stored rows of the days they
belong to and rewrites those days; all others stay as they are. A record never changes its
day, as its time is part of its key. Repeating a load gives the same rows.

Reports run on `read_events` and `read_blocks`. A period given to them prunes the days that
are read, and Parquet reads only the columns that a report names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.operators.dedup import KEY_TEXTS, with_key_texts
from tracelake.operators.events import BLOCK_COLUMNS, BLOCK_LINK_FIELDS, BLOCK_STRING_FIELDS, block_structs, event_fields
from tracelake.operators.scan import scan_all_logs
from tracelake.operators.validate import check_lines, valid_lines
from tracelake.plans import ingest as I
from tracelake.plans.reports import total
from tracelake.session import TEXT_CODEC
from tracelake.session import store as store_rows

col = F.col

BLOCK_FIELDS = [*BLOCK_STRING_FIELDS, *BLOCK_LINK_FIELDS, "is_error"]
RUNS_AT_ONCE = 200
# Which copy of a record is the newest is told from these.
WINNER_FIELDS = ["written_at", "path", "line_no", "loaded_at", "run_id"]


def without_loads(lines: DataFrame) -> DataFrame:
    """Lines that a single load brings, with the metadata '{}'."""
    return lines.select("*", F.lit(None).cast("bigint").alias("run_id"), F.lit(None).cast("timestamp").alias("loaded_at"), F.lit(I.EMPTY_METADATA).alias("metadata"))


def typed_lines(session_lines: DataFrame | None, history_lines: DataFrame | None) -> DataFrame:
    """Valid lines in the store's form: the only place where their text is parsed."""
    keyed = with_key_texts(valid_lines(check_lines(scan_all_logs(session_lines, history_lines, distinct=False))))
    keyless = col("uuid") == ""
    key = F.struct(*KEY_TEXTS, F.when(keyless, col("path")).alias("path"), F.when(keyless, F.sha2("text", 256)).alias("text"))
    fields = [c.alias(name) for name, c in event_fields().items()]
    typed = keyed.select(key.alias("key"), *fields, block_structs(BLOCK_FIELDS).alias("blocks"), col("text").alias("data"), "metadata", "run_id", "loaded_at")
    return typed.withColumn("day", F.to_date("ts"))


def newest_records(typed: DataFrame) -> DataFrame:
    """One row per record key: the copy written last, then that of the greatest path and line.

    `typed` needs `day`, `key` and `WINNER_FIELDS`; its other fields are kept, so a report leaves out what it doesn't read.
    """
    rest = [c for c in typed.columns if c not in ("key", "day")]
    best = F.max_by(F.struct(*rest), F.struct("written_at", "path", "line_no", col("loaded_at").isNull(), "loaded_at", "run_id"))
    return typed.groupBy("day", "key").agg(best.alias("record")).select("day", "key", "record.*")


def update_events(spark: SparkSession, store: str, typed: DataFrame) -> list[dt.date | None]:
    """Bring typed lines into the store and return the days that were rewritten."""
    typed = store_rows(typed)
    days = [r["day"] for r in typed.select("day").distinct().collect()]
    if not days:
        return []
    merged = typed
    if I.path_exists(spark, f"{store}/events"):
        old = spark.read.schema(typed.schema).parquet(f"{store}/events").where(I.days_filter(days))
        merged = typed.unionByName(old)
    # The ranges bring copies of a record together and lay out the table, in one shuffle. Old days are replaced only when all rows are written.
    ranges = merged.repartitionByRange(*I.text_partitions(merged), "day", "key")
    laid_out = newest_records(ranges).sortWithinPartitions("day", "key")
    laid_out.write.mode("overwrite").option("compression", TEXT_CODEC).option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{store}/events")
    typed.select("day", "run_id", "loaded_at").distinct().coalesce(1).write.mode("append").parquet(f"{store}/loads")
    return days


def catch_up(spark: SparkSession, store: str, session_lines: DataFrame, history_lines: DataFrame, runs: DataFrame, at_once: int = RUNS_AT_ONCE) -> None:
    """Bring all lines into the store, in the order of the loader runs and `at_once` runs at a time."""
    accepted = I.attach_metadata(runs).where("accepted").join(runs.select("run_id", "started_at"), "run_id")
    starts = sorted(r["started_at"] for r in accepted.select("started_at").collect())
    bounds = [None, *starts[at_once - 1 :: at_once], None]
    for after, until in zip(bounds, bounds[1:]):
        span = F.lit(True) if after is None else col("written_at") > F.lit(after)
        span = span if until is None else span & (col("written_at") <= F.lit(until))
        brought = [I.with_loads(lines.where(span), runs) for lines in (session_lines, history_lines)]
        update_events(spark, store, typed_lines(*brought))


def read_events(spark: SparkSession, store: str, since: dt.date | None = None, until: dt.date | None = None) -> DataFrame:
    """Stored events, all or those of the days from `since` to `until`; events without a time belong to no period."""
    events = spark.read.parquet(f"{store}/events")
    for bound, kept in ((since, col("day") >= F.lit(since)), (until, col("day") <= F.lit(until))):
        events = events if bound is None else events.where(kept)
    return events


def blocks_of(events: DataFrame) -> DataFrame:
    """One row per content block of stored events, with the fields of its record that reports on blocks read."""
    rows = events.select("path", "line_no", "session_id", "ts", "project", "type", F.posexplode("blocks").alias("pos", "block"))
    return rows.select(*[c for c in BLOCK_COLUMNS if c not in BLOCK_STRING_FIELDS and c != "pos"], col("pos").cast("bigint").alias("pos"), "block.*")


def stored_days(spark: SparkSession, store: str) -> DataFrame:
    """Per day of the store: its events, sessions and output tokens, how many loads brought lines of it, and the run of the last one."""
    days = read_events(spark, store).groupBy("day").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("session_id").alias("sessions"), total("output_tokens").alias("output_tokens"))
    loads = spark.read.parquet(f"{store}/loads").distinct().groupBy(col("day").alias("_day")).agg(
        F.count(F.lit(1)).alias("loads"), F.max_by("run_id", F.struct(col("loaded_at").isNull(), "loaded_at", "run_id")).alias("last_run_id"))
    return days.join(loads, col("day").eqNullSafe(col("_day"))).drop("_day")
