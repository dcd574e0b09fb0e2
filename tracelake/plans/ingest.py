"""Loading log lines into a deduplicated raw table on plain Parquet.

Tables (all Parquet, under folders the caller names):

* landing: every valid line of every run, partitioned by `run_id`. A run writes
  only its own partition (dynamic partition overwrite), so a retried run
  replaces its rows instead of adding them twice.
* raw: one row per record key, partitioned by `day` (UTC date of the record's
  time) and range-sorted by (session_id, ts_text, uuid) within a day. A load
  rewrites only the days its lines touch.
* quarantine: invalid lines with their run.

Deduplication keeps the copy with the latest written_at, then greatest path,
then greatest line_no; between equal copies the later run wins.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tracelake.session import TEXT_CODEC, materialize, store
from tracelake.functions.jsontext import is_single_object, json_timestamp, strip_ws
from tracelake.operators.dedup import KEY_TEXTS, LOSSLESS, key_columns, with_key_texts
from tracelake.operators.scan import scan_all_logs
from tracelake.operators.validate import check_lines, enforce_budget, error_budget, valid_lines
from tracelake.sources import snapshots
from tracelake.sources.files import read_log_directory

col = F.col

RAW_COLUMNS = ["path", "line_no", "session_id", "ts_text", "uuid", "data", "metadata"]
STORED_COLUMNS = [
    "day", "path", "line_no", "session_id", "ts_text", "uuid", "data", "metadata", "written_at", "line_hash", "run_id",
]
# Stored tables are read by this schema, since a table can be there without any row yet.
STORED_SCHEMA = (
    "path string, line_no bigint, session_id string, ts_text string, uuid string, data string, metadata string, "
    "written_at timestamp, line_hash string, run_id bigint, day date"
)
WINNER_ORDER = ["written_at", "path", "line_no", "run_id"]
EMPTY_METADATA = "{}"
# Loads that a line can belong to are looked up by the stretch of time it was written in.
STRETCH_SECONDS = 600
# A task sorts the rows of about this much log text when a table is laid out.
TASK_TEXT_BYTES = 64_000_000


class MetadataRejected(ValueError):
    """The metadata given to a load is not exactly one JSON object."""


# --- metadata ---------------------------------------------------------------

def metadata_text(raw: Column) -> Column:
    return F.coalesce(strip_ws(raw), F.lit(EMPTY_METADATA))


def attach_metadata(runs: DataFrame) -> DataFrame:
    """Per loader run: the metadata text, whether it is one JSON object, and the value rows carry."""
    text = metadata_text(col("metadata"))
    return runs.select(
        "run_id", text.alias("text"), is_single_object(text).alias("accepted"),
    ).withColumn("stored", F.when(col("accepted"), col("text")))


def checked_metadata(spark: SparkSession, metadata: str | None) -> str:
    """The stored form of `metadata`; raises MetadataRejected when it is not one JSON object."""
    row = spark.range(1).select(
        metadata_text(F.lit(metadata).cast("string")).alias("text")
    ).select("text", is_single_object(col("text")).alias("ok")).first()
    if not row["ok"]:
        raise MetadataRejected(f"metadata is not one JSON object: {row['text'][:80]!r}")
    return row["text"]


def run_info(runs: DataFrame, run_id: int | None) -> dict:
    """started_at, stored metadata and acceptance of one run (when run_id is None, the greatest accepted one)."""
    meta = attach_metadata(runs).join(runs.select("run_id", "started_at"), "run_id")
    chosen = meta.orderBy(col("accepted").desc(), col("run_id").desc()).first() if run_id is None else meta.filter(col("run_id") == run_id).first()
    if chosen is None:
        raise ValueError(f"no loader run {run_id}")
    return chosen.asDict()


# --- landing ----------------------------------------------------------------

def keyed_lines(checked: DataFrame) -> DataFrame:
    """Checked lines with what a load stores of them: key texts, day and the text, but no longer the parsed document."""
    return with_key_texts(checked).select(
        F.to_date(json_timestamp(col("doc"), "$.timestamp")).alias("day"), "source", "path", "line_no", *KEY_TEXTS, "text", "valid",
        F.when(~col("valid"), col("line")).alias("line"), col("written_at").cast("timestamp").alias("written_at"),
    )


def landing_rows(checked: DataFrame, metadata: str, run_id: int) -> DataFrame:
    """Valid checked lines in landing form, with key texts, day and a hash of the text."""
    return landed_rows(keyed_lines(checked), metadata, run_id)


def landed_rows(keyed: DataFrame, metadata: str | Column, run_id: int | Column) -> DataFrame:
    """The valid ones of `keyed_lines` in landing form."""
    return valid_lines(keyed).select(
        "day", "path", "line_no", *KEY_TEXTS,
        col("text").alias("data"),
        F.lit(metadata).alias("metadata"),
        "written_at",
        F.sha2(col("text"), 256).alias("line_hash"),
        F.lit(run_id).cast("bigint").alias("run_id"),
    )


def append_landing(rows: DataFrame, landing: str) -> None:
    """Write one run's rows as its own partition; a retried run replaces its partition."""
    (
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", TEXT_CODEC)
        .partitionBy("run_id").parquet(landing)
    )


def read_run(spark: SparkSession, landing: str, run_id: int) -> DataFrame:
    return spark.read.schema(STORED_SCHEMA).parquet(landing).filter(col("run_id") == run_id)


# --- raw --------------------------------------------------------------------

def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def text_partitions(rows: DataFrame) -> list[int]:
    """The number of partitions for stored rows with log text (`data`), as first argument of a repartition.

    Empty while the session's number of shuffle partitions will do. Beyond that the number grows
    with the text, so that a task never has more to sort.
    """
    size = rows.agg(F.sum(F.octet_length("data").cast("bigint")).alias("bytes")).first()["bytes"] or 0
    needed = -(-size // TASK_TEXT_BYTES)
    return [needed] if needed > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []


def stored_key() -> list[Column]:
    """Grouping columns of stored rows for the lossless key."""
    keyless = col("uuid") == ""
    return [*map(col, KEY_TEXTS), F.when(keyless, col("path")).alias("_kpath"), F.when(keyless, col("line_hash")).alias("_ktext")]


def dedup_stored(rows: DataFrame, key: str = LOSSLESS, partitions: int | None = None) -> DataFrame:
    """One stored row per record key, the latest copy by WINNER_ORDER, range-sorted by day and key.

    A record's day follows from its key, so rows are dealt by ranges of both before they are
    grouped: one shuffle brings copies together and lays out the table. Without the lossless
    key one key may hold a large share of the rows, so those are grouped first.
    """
    carried = [c for c in STORED_COLUMNS if c not in (*KEY_TEXTS, "day")]
    order = [col(c) for c in ("day", *KEY_TEXTS)]
    ranges = lambda df, *by: df.repartitionByRange(partitions, *by) if partitions else df.repartitionByRange(*by)
    winner = lambda columns: F.max_by(F.struct(*columns), F.struct(*WINNER_ORDER)).alias("_w")
    if key != LOSSLESS:
        best = rows.withColumn("text", col("data")).groupBy(*key_columns(key)).agg(winner(["day", *carried]))
        return ranges(best.select(*KEY_TEXTS, "_w.*"), *order).sortWithinPartitions(*order).select(*STORED_COLUMNS)
    keyed = rows.select(*stored_key(), "day", *carried)
    grouping = ["day", *KEY_TEXTS, "_kpath", "_ktext"]
    best = ranges(keyed, *grouping).groupBy(*grouping).agg(winner(carried))
    return best.select("day", *KEY_TEXTS, "_w.*").sortWithinPartitions(*order).select(*STORED_COLUMNS)


def days_filter(days: list) -> Column:
    known = [d for d in days if d is not None]
    cond = col("day").isin(*known) if known else F.lit(False)
    if any(d is None for d in days):
        cond = cond | col("day").isNull()
    return cond


def compact(spark: SparkSession, new_rows: DataFrame, raw: str, key: str = LOSSLESS, partitions: int | None = None) -> list:
    """Merge `new_rows` (landing form) into the raw table, rewriting only the days they touch.

    Returns the list of rewritten days. A dynamic overwrite replaces their folders only after
    all rows are written elsewhere, so the old rows can be read meanwhile.
    """
    days = [r["day"] for r in new_rows.select("day").distinct().collect()]
    if not days:
        return []
    merged = new_rows.select(*STORED_COLUMNS)
    if path_exists(spark, raw):
        old = spark.read.schema(STORED_SCHEMA).parquet(raw).filter(days_filter(days)).select(*STORED_COLUMNS)
        merged = merged.unionByName(old)
    partitions = partitions or next(iter(text_partitions(merged)), None)
    laid_out = dedup_stored(merged, key, partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    laid_out.option("compression", TEXT_CODEC).partitionBy("day").parquet(raw)
    return days


def read_raw(spark: SparkSession, raw: str) -> DataFrame:
    if not path_exists(spark, raw):
        return empty_raw(spark)
    return spark.read.schema(STORED_SCHEMA).parquet(raw)


def empty_raw(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "day date, path string, line_no bigint, session_id string, ts_text string, uuid string, data string, "
            "metadata string, written_at timestamp, line_hash string, run_id bigint"
    )


def compact_raw(spark: SparkSession, landing: str, raw: str, run_ids: list[int] | None = None) -> DataFrame:
    """Compact landing rows (all, or only the given runs') into the raw table and return it."""
    rows = spark.read.schema(STORED_SCHEMA).parquet(landing)
    if run_ids is not None:
        rows = rows.filter(col("run_id").isin(*run_ids))
    compact(spark, rows, raw)
    return read_raw(spark, raw)


# --- loads ------------------------------------------------------------------

@dataclass
class LoadResult:
    table: DataFrame
    stats: dict = field(default_factory=dict)
    budget: list = field(default_factory=list)


def lines_until(lines: DataFrame | None, started_at) -> DataFrame | None:
    """Lines that existed when a run started (written at or before `started_at`)."""
    if lines is None or started_at is None:
        return lines
    return lines.filter(col("written_at") <= F.lit(started_at))


def load_lines(
    spark: SparkSession,
    session_lines: DataFrame | None,
    history_lines: DataFrame | None,
    work: str,
    run_id: int,
    metadata: str | None = EMPTY_METADATA,
    max_bad_ratio: float = 0.1,
    fail_on_budget: bool = False,
    key: str = LOSSLESS,
    distinct: bool = True,
) -> LoadResult:
    """One load: check metadata, validate, quarantine, check the budget, append, compact.

    `distinct` drops copies of a line (same path and line_no); lines read from files have none.
    """
    stored_meta = checked_metadata(spark, metadata)
    read = Observation()  # blank lines are read as well, but go no further
    scanned = scan_all_logs(session_lines, history_lines, distinct=distinct).observe(read, F.count(F.lit(1)).alias("lines"))
    checked = store(keyed_lines(check_lines(scanned)))
    budget = [r.asDict() for r in error_budget(checked, max_bad_ratio).collect()]
    enforce_budget(budget, fail_on_budget)
    (
        checked.filter(~col("valid")).select("source", "path", "line_no", "line", F.lit(run_id).alias("run_id"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id")
        .parquet(f"{work}/quarantine")
    )
    append_landing(landed_rows(checked, stored_meta, run_id), f"{work}/landing")
    new_rows = read_run(spark, f"{work}/landing", run_id)
    days = compact(spark, new_rows, f"{work}/raw", key)
    totals = checked.agg(
        F.count_distinct("path").alias("files"), F.count_if(~col("valid")).alias("bad"),
    ).first()
    stats = {
        "run_id": run_id, "files": totals["files"], "lines_read": read.get["lines"], "bad_lines": totals["bad"],
        "rows_appended": new_rows.count(), "days_rewritten": len(days),
    }
    table = read_raw(spark, f"{work}/raw")
    return LoadResult(table, {**stats, "rows_stored": table.count()}, budget)


def load_log_directory(spark: SparkSession, base: str, work: str, run_id: int = 1, metadata: str | None = EMPTY_METADATA, **load_options) -> LoadResult:
    """Load the logs of every log root below the folder `base`; paths are stored without `base`."""
    return load_lines(spark, *read_log_directory(spark, base), work, run_id, metadata, **{"distinct": False} | load_options)


def ingest_once(
    spark: SparkSession,
    session_lines: DataFrame | None,
    history_lines: DataFrame | None,
    runs: DataFrame,
    work: str,
    run_id: int | None = None,
    **load_options,
) -> LoadResult:
    """A full load as loader run `run_id` (default: the latest) sees the logs.

    A run whose metadata is not one JSON object stores nothing; the result then
    carries the (unchanged) raw table and the reason in `stats`.
    """
    info = run_info(runs, run_id)
    if not info["accepted"]:
        return LoadResult(read_raw(spark, f"{work}/raw"), {"run_id": info["run_id"], "rejected": info["text"]})
    return load_lines(
        spark,
        lines_until(session_lines, info["started_at"]),
        lines_until(history_lines, info["started_at"]),
        work,
        info["run_id"],
        info["stored"],
        **load_options,
    )


# --- periodic rescans ---------------------------------------------------------

def _stretch(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(STRETCH_SECONDS * 1_000_000)).cast("bigint")


def with_loads(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Lines with `run_id`, `loaded_at` and `metadata` of the loader run that brought them.

    That is the first accepted run that started when the line was there. Lines written after
    the last run come with the closing load, which has no run and the metadata '{}'.
    """
    accepted = attach_metadata(runs).where("accepted").join(runs.select("run_id", "started_at"), "run_id")
    in_turn = Window.orderBy("started_at", "run_id")  # one row for each loader run
    spans = accepted.select("run_id", "started_at", "stored", F.lag("started_at").over(in_turn).alias("after"))
    first = spans.where("after is null").first()
    lines = lines.withColumn("_stretch", _stretch(col("written_at")))
    if first is None:
        first = {"run_id": None, "started_at": None, "stored": None}
    later = spans.where("after < started_at").select(
        col("run_id").alias("_run"), col("started_at").alias("_until"), col("stored").alias("_stored"), "after",
        F.explode(F.sequence(_stretch(col("after")), _stretch(col("started_at")))).alias("_stretch"),
    )
    joined = lines.join(later, (lines["_stretch"] == later["_stretch"]) & (col("written_at") > col("after")) & (col("written_at") <= col("_until")), "left")
    early = col("written_at") <= F.lit(first["started_at"]).cast("timestamp")
    return joined.select(
        *[c for c in lines.columns if c != "_stretch"],
        F.when(early, F.lit(first["run_id"])).otherwise(col("_run")).cast("bigint").alias("run_id"),
        F.when(early, F.lit(first["started_at"])).otherwise(col("_until")).cast("timestamp").alias("loaded_at"),
        F.coalesce(F.when(early, F.lit(first["stored"])).otherwise(col("_stored")), F.lit(EMPTY_METADATA)).alias("metadata"),
    )


def rescan_changed_files(spark: SparkSession, session_lines: DataFrame | None, history_lines: DataFrame | None, runs: DataFrame, work: str) -> dict[str, int]:
    """Bring the raw table under `work` up to date with all loader runs since the last call; returns counts.

    The files are listed first, with the lines they held at the last of these runs. Those that
    are new or hold more lines than in the manifest are read again, whole; no others are read.
    Their rows carry the id and metadata of the last run that found the file grown. A run whose
    metadata is rejected brings nothing, so its changes come with the next one.

    The manifest (path, lines, run_id) is written last: a call that fails is simply repeated.
    """
    manifest = snapshots.read_latest(spark, f"{work}/manifest")
    done = None if manifest is None else manifest.agg(F.max("run_id").alias("run_id")).first()["run_id"]
    pending = runs if done is None else runs.where(col("run_id") > done)
    accepted = attach_metadata(pending).where("accepted").join(pending.select("run_id", "started_at"), "run_id")
    last = accepted.agg(F.max("run_id").alias("run_id"), F.max("started_at").alias("started_at")).first()
    stats = {"files_listed": 0, "files_reloaded": 0, "rows_loaded": 0, "bad_lines": 0}
    if last["run_id"] is None:
        return stats

    tables = [lines_until(lines, last["started_at"]) for lines in (session_lines, history_lines)]
    entries = reduce(DataFrame.unionByName, [lines.select("path", "line_no", "written_at") for lines in tables if lines is not None])
    load = F.max(F.struct("loaded_at", "run_id", "metadata")).alias("load")
    listed = materialize(with_loads(entries, pending).groupBy("path").agg(F.count_distinct("line_no").alias("lines"), load))
    before = spark.createDataFrame([], "path string, _lines bigint") if manifest is None else manifest.select("path", col("lines").alias("_lines"))
    grown = listed.join(before, "path", "left").where(col("lines") > F.coalesce("_lines", F.lit(0)))
    grown = materialize(grown.select("path", "load.run_id", "load.metadata"))

    changed = [None if lines is None else lines.join(grown, "path", "left_semi") for lines in tables]
    # Copies of a line are told apart only where they count: among bad lines, and in the counts. Compaction leaves one of each record.
    checked = store(keyed_lines(check_lines(scan_all_logs(*changed, distinct=False))).join(grown, "path"))
    bad = checked.where(~col("valid")).select("source", "path", "line_no", "line", "run_id").dropDuplicates(["path", "line_no"])
    bad.repartition("run_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(f"{work}/quarantine")
    compact(spark, landed_rows(checked, col("metadata"), col("run_id")), f"{work}/raw")
    snapshots.write_version(listed.select("path", "lines", F.lit(last["run_id"]).cast("bigint").alias("run_id")), f"{work}/manifest")
    lines = checked.select("path", "line_no", "valid").dropDuplicates(["path", "line_no"])
    counts = lines.agg(F.count_if("valid").alias("rows_loaded"), F.count_if(~col("valid")).alias("bad_lines")).first()
    return stats | {"files_listed": listed.count(), "files_reloaded": grown.count()} | counts.asDict()
