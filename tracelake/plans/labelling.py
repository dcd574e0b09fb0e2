"""Resumable session labelling: digests -> pending sessions -> batches -> prompts -> labels.

Each step is a distributed table operation: the resume check is an anti-join,
batch numbers come from a range-partitioned numbering, prompts are grouped per
batch (at most `size` rows each), and labels are upserted by a keyed max_by.
The labelling model is a function supplied by the caller; this module never
sends prompts anywhere itself.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelake.session import materialize
from tracelake.functions.jsontext import at, is_single_object, kind
from tracelake.functions.paths import project_of, session_of_file
from tracelake.operators.numbering import number_rows
from tracelake.sources import upserts

col = F.col

DIGEST_COLUMNS = ["session_id", "project", "summary", "user_msgs", "conversation"]
DIGEST_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("project", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("user_msgs", T.LongType()),
    T.StructField("conversation", T.StringType()),
])

LABEL_FLAGS = ["remarkable", "user_corrected_agent", "agent_was_right", "sensitive_info"]
LABEL_DETAILS = ["remarkable_reason", "correction_detail", "agent_right_detail", "sensitive_detail"]
LABEL_COLUMNS = [
    "session_id", "remarkable", "remarkable_reason", "user_corrected_agent", "correction_detail",
    "agent_was_right", "agent_right_detail", "sensitive_info", "sensitive_detail",
]

DEFAULT_BATCH_SIZE = 20
DEFAULT_MIN_CHARS = 50
SESSION_MARKER = "=== SESSION"

# Instructions placed before the sessions of every batch prompt.
DEFAULT_HEADER = """Each section below records one session of a person with a coding agent. Every flag asks a question about it, and has a detail that names what you found:

remarkable, remarkable_reason: would a colleague learn something from this session, such as an unexpected cause or a rare way to solve a problem?
user_corrected_agent, correction_detail: did the person point out a mistake that the agent then took back?
agent_was_right, agent_right_detail: did the person object, and did what followed bear the agent out?
sensitive_info, sensitive_detail: does the text show secrets, access data or facts of someone's private life?

A program reads your answer as JSON Lines: for each section an object with its session_id, the flags as booleans and the details as strings. What the text doesn't show is false, with an empty detail.

"""

# Python's str.strip() white space: Unicode White_Space plus the ASCII separators 0x1c-0x1f.
_SPACE = r"[\s\x{1c}-\x{1f}]"
_STRIP_SPACE = rf"(?U)^{_SPACE}+|{_SPACE}+$"


def strip_space(text: Column) -> Column:
    return F.regexp_replace(text, _STRIP_SPACE, "")


# --- digests ----------------------------------------------------------------

def load_digests(digests: DataFrame) -> DataFrame:
    """Digest rows, identical rows counted once; rows sharing a session id are all kept."""
    return digests.select(*DIGEST_COLUMNS).distinct()


def read_digest_file(spark: SparkSession, path: str, json_array: bool = True) -> DataFrame:
    """Digests from a file holding one JSON array, or JSON lines when `json_array` is False."""
    reader = spark.read.schema(DIGEST_SCHEMA)
    df = reader.option("multiLine", "true").json(path) if json_array else reader.json(path)
    return load_digests(df)


def meaningful_sessions(digests: DataFrame, min_chars: int = DEFAULT_MIN_CHARS) -> DataFrame:
    """Digests whose conversation is longer than `min_chars` characters (code points)."""
    return digests.filter(col("conversation").isNotNull() & (F.length("conversation") > F.lit(min_chars)))


def _object_of(text: Column) -> Column:
    stripped = strip_space(text)
    return F.when(is_single_object(stripped), F.try_parse_json(stripped))


def _string_field(doc: Column, path: str) -> Column:
    value = at(doc, path)
    return F.when(kind(value) == "STRING", F.try_variant_get(value, "$", "string"))


def classified_ids(label_lines: DataFrame) -> DataFrame:
    """Distinct session ids of label-file lines that are one JSON object with a string session_id."""
    doc = _object_of(col("line"))
    ids = label_lines.select(_string_field(doc, "$.session_id").alias("session_id"))
    return ids.filter(col("session_id").isNotNull()).distinct()


def pending_sessions(meaningful: DataFrame, ids: DataFrame) -> DataFrame:
    """Meaningful digests whose session id is not yet labelled (a hash anti-join)."""
    return meaningful.join(ids.select("session_id"), "session_id", "left_anti").select(*DIGEST_COLUMNS)


def classification_progress(meaningful: DataFrame, ids: DataFrame, pending: DataFrame) -> DataFrame:
    """One row: meaningful digests, labelled ids (with or without digest) and pending digests."""
    tagged = (
        meaningful.select(F.lit("m").alias("t"))
        .unionByName(ids.select(F.lit("c").alias("t")))
        .unionByName(pending.select(F.lit("r").alias("t")))
    )
    return tagged.agg(
        F.count_if(col("t") == "m").alias("meaningful"),
        F.count_if(col("t") == "c").alias("classified"),
        F.count_if(col("t") == "r").alias("remaining"),
    )


# --- batches and prompts ----------------------------------------------------

def batch_order() -> list[Column]:
    return [col(c).asc_nulls_first() for c in DIGEST_COLUMNS]


def assign_batches(pending: DataFrame, size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Number pending digests in session id order and cut them into batches of `size`."""
    numbered = number_rows(pending, batch_order(), out="_n", ranges=1)
    return numbered.select(
        (col("_n") / F.lit(size)).cast("bigint").alias("batch_id"),
        (col("_n") % F.lit(size)).cast("bigint").alias("pos"),
        *DIGEST_COLUMNS,
    )


def session_section() -> Column:
    summary = F.when(
        col("summary").isNotNull() & (col("summary") != ""), F.concat(F.lit("Summary: "), col("summary"), F.lit("\n"))
    ).otherwise(F.lit(""))
    return F.concat(
        F.lit(f"{SESSION_MARKER} "), F.coalesce(col("session_id"), F.lit("")), F.lit(" ===\n"),
        F.lit("Project: "), F.coalesce(col("project"), F.lit("")), F.lit("\n"),
        summary,
        F.lit("User messages: "), F.coalesce(col("user_msgs").cast("string"), F.lit("")), F.lit("\n"),
        F.coalesce(col("conversation"), F.lit("")), F.lit("\n\n"),
    )


def render_prompts(batched: DataFrame, header: str = DEFAULT_HEADER) -> DataFrame:
    """One prompt per batch: the header, then each session's section in `pos` order."""
    sections = batched.select("batch_id", "pos", session_section().alias("section"))
    per_batch = sections.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.array_sort(F.collect_list(F.struct("pos", "section"))).alias("_parts"),
    )
    body = F.array_join(F.transform(col("_parts"), lambda p: p["section"]), "")
    return per_batch.select("batch_id", "n_sessions", F.concat(F.lit(header), body).alias("prompt"))


def batch_name(batch_id: Column) -> Column:
    return F.format_string("batch_%03d", batch_id)


def local_or_uri(path: str) -> str:
    """A path pyarrow can open: 'file:' URIs become plain absolute paths."""
    if path.startswith("file:"):
        return "/" + path[len("file:"):].lstrip("/")
    return path


def _file_writer(out_dir: str):
    target = local_or_uri(out_dir)

    def write(batches):
        import pyarrow.fs as pafs

        fs, base = pafs.FileSystem.from_uri(target)
        fs.create_dir(base, recursive=True)
        for pdf in batches:
            for name, prompt in zip(pdf["batch_name"], pdf["prompt"]):
                tmp = f"{base}/.{name}.txt.tmp"
                with fs.open_output_stream(tmp) as f:
                    f.write(prompt.encode("utf-8"))
                fs.move(tmp, f"{base}/{name}.txt")
            yield pd.DataFrame({
                "batch_name": pdf["batch_name"],
                "batch_id": pdf["batch_id"].astype("int64"),
                "chars": pdf["prompt"].str.len().astype("int64"),
            })
    return write


def write_batches(prompts: DataFrame, out_dir: str) -> DataFrame:
    """Write each prompt to `<out_dir>/batch_NNN.txt` (exact text) and return what was written.

    Files are written by the tasks that hold the prompts; a retried task
    rewrites the same files. `out_dir` should be new for every run.
    """
    named = prompts.select(batch_name(col("batch_id")).alias("batch_name"), "batch_id", "prompt")
    written = named.repartition("batch_id").mapInPandas(
        _file_writer(out_dir), "batch_name string, batch_id bigint, chars bigint"
    )
    return materialize(written)


def prepare_batches(
    digests: DataFrame, label_lines: DataFrame, out_dir: str, header: str = DEFAULT_HEADER, size: int = DEFAULT_BATCH_SIZE, min_chars: int = DEFAULT_MIN_CHARS
) -> tuple[DataFrame, dict]:
    """Write a prompt file for each batch of sessions still to label.

    Returns a row per file (batch_name, n_sessions, chars) and the run's counts: meaningful,
    classified and remaining sessions, batches and total_chars.
    """
    meaningful = meaningful_sessions(digests, min_chars)
    ids = classified_ids(label_lines)
    pending = pending_sessions(meaningful, ids)
    counts = classification_progress(meaningful, ids, pending).first().asDict()
    prompts = materialize(render_prompts(assign_batches(pending, size), header))
    written = write_batches(prompts, out_dir).join(prompts.select("batch_id", "n_sessions"), "batch_id")
    totals = batch_stats(prompts).first().asDict()
    return written.select("batch_name", "n_sessions", "chars"), {**counts, **totals}


def batch_stats(prompts: DataFrame) -> DataFrame:
    return prompts.agg(
        F.count(F.lit(1)).alias("batches"),
        F.coalesce(F.sum(F.length("prompt")), F.lit(0)).cast("bigint").alias("total_chars"),
    )


AUDIT_SCHEMA = "batch string, sessions bigint, total_files bigint"


def audit_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per batch file: the lines starting with the session marker, and the number of files."""
    pattern = f"{out_dir.rstrip('/')}/batch_*.txt"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    if found is None or len(found) == 0:
        return spark.createDataFrame([], AUDIT_SCHEMA)
    files = spark.read.text(pattern, wholetext=True).select(
        F.regexp_replace(col("_metadata.file_name"), r"\.txt$", "").alias("batch"),
        F.regexp_count(col("value"), F.lit(f"(?md)^{SESSION_MARKER}")).cast("bigint").alias("sessions"),
    )
    total = files.select(F.count(F.lit(1))).scalar()
    return files.select("batch", "sessions", total.cast("bigint").alias("total_files"))


# --- labels -----------------------------------------------------------------

def _label_fields(doc: Column) -> list[Column]:
    flags = []
    for name in LABEL_FLAGS:
        value = at(doc, f"$.{name}")
        flags.append(F.when(kind(value) == "BOOLEAN", F.try_variant_get(value, "$", "boolean")).alias(name))
    details = []
    for name in LABEL_DETAILS:
        value = at(doc, f"$.{name}")
        k = kind(value)
        details.append(
            F.when(k == "STRING", F.try_variant_get(value, "$", "string"))
            .when(k.isNull() | (k == "VOID"), F.lit(""))
            .alias(name)
        )
    return [_string_field(doc, "$.session_id").alias("session_id"), *flags, *details]


def _label_is_complete() -> Column:
    checks = [col("session_id").isNotNull()] + [col(c).isNotNull() for c in LABEL_FLAGS + LABEL_DETAILS]
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    return ok


def _typed_label_lines(lines: DataFrame, text: str, keep: list[str]) -> DataFrame:
    doc = _object_of(col(text))
    return lines.select(*keep, F.length(strip_space(col(text))).alias("_len"), *_label_fields(doc))


def reply_label_lines(replies: DataFrame) -> DataFrame:
    """Every line of every reply (failed calls give none), typed, with `accepted`."""
    pieces = replies.filter(col("response").isNotNull() & col("error").isNull()).select(
        "reply_id", "replied_at", "sent_ids",
        F.posexplode(F.split(col("response"), "\n", -1)).alias("line_index", "piece"),
    )
    typed = _typed_label_lines(pieces, "piece", ["reply_id", "line_index", "replied_at", "sent_ids", "piece"])
    accepted = _label_is_complete() & F.coalesce(F.array_contains(col("sent_ids"), col("session_id")), F.lit(False))
    return typed.withColumn("line_index", col("line_index").cast("bigint")).withColumn("accepted", accepted)


def parse_labels(replies: DataFrame) -> DataFrame:
    """Accepted label lines of model replies."""
    return reply_label_lines(replies).filter(col("accepted")).select(
        "reply_id", "line_index", "replied_at", *LABEL_COLUMNS
    )


def rejected_reply_lines(replies: DataFrame) -> DataFrame:
    """Non-empty reply lines that were not accepted, for quarantine."""
    return reply_label_lines(replies).filter(~col("accepted") & (col("_len") > 0)).select(
        "reply_id", "line_index", col("piece").alias("line")
    )


def file_labels(label_lines: DataFrame) -> DataFrame:
    """Label-file lines accepted by the label rule (no sent-id check), with their line_no."""
    typed = _typed_label_lines(label_lines, "line", ["line_no"])
    return typed.filter(_label_is_complete()).select("line_no", *LABEL_COLUMNS)


def _ranked_candidates(from_file: DataFrame | None, from_replies: DataFrame | None) -> DataFrame:
    parts = []
    if from_file is not None:
        parts.append(from_file.select(
            *LABEL_COLUMNS, F.lit(None).cast("bigint").alias("reply_id"),
            F.struct(F.lit(0).alias("src"), F.lit(None).cast("timestamp").alias("at"),
                     F.lit(None).cast("bigint").alias("reply"), col("line_no").cast("bigint").alias("idx")).alias("_rank"),
        ))
    if from_replies is not None:
        parts.append(from_replies.select(
            *LABEL_COLUMNS, "reply_id",
            F.struct(F.lit(1).alias("src"), col("replied_at").alias("at"),
                     col("reply_id").alias("reply"), col("line_index").alias("idx")).alias("_rank"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CLASSIFICATION_COLUMNS = LABEL_COLUMNS + ["reply_id"]


def upsert_candidates(candidates: DataFrame) -> DataFrame:
    """Keep the highest-ranked candidate per session (rank column `_rank` is kept)."""
    carried = [c for c in CLASSIFICATION_COLUMNS if c != "session_id"] + ["_rank"]
    best = candidates.groupBy("session_id").agg(
        F.max_by(F.struct(*[col(c) for c in carried]), col("_rank")).alias("_w")
    )
    return best.select("session_id", *[col(f"_w.{c}").alias(c) for c in carried])


def upsert_labels(label_lines: DataFrame | None, replies: DataFrame | None) -> DataFrame:
    """One label per session: reply labels rank above file lines, newer replies above older."""
    from_file = file_labels(label_lines) if label_lines is not None else None
    from_replies = parse_labels(replies) if replies is not None else None
    return upsert_candidates(_ranked_candidates(from_file, from_replies)).select(*CLASSIFICATION_COLUMNS)


def _newest_labels(candidates: DataFrame) -> DataFrame:
    return upsert_candidates(candidates.drop("batch")).withColumn("batch", F.lit(None).cast("bigint"))


def upsert_into_table(spark: SparkSession, table_root: str, label_lines: DataFrame | None,
                      replies: DataFrame | None, batch: int | None = None) -> DataFrame:
    """Add new candidates to the stored classification table and return it. Only the new labels are written."""
    from_file = file_labels(label_lines) if label_lines is not None else None
    from_replies = parse_labels(replies) if replies is not None else None
    upserts.upsert(upsert_candidates(_ranked_candidates(from_file, from_replies)), table_root, _newest_labels, batch)
    return read_labels(spark, table_root)


def read_labels(spark: SparkSession, table_root: str) -> DataFrame:
    """The stored classification table: the newest label of each session."""
    found = upserts.read_merged(spark, table_root, _newest_labels)
    return upsert_candidates(_ranked_candidates(file_labels(spark.createDataFrame([], "line_no bigint, line string")), None)) if found is None else found.drop("batch")


# --- labelling runs ---------------------------------------------------------

REPLY_SCHEMA = "batch_id bigint, batch_name string, response string, error string"


def _model_caller(model_fn: Callable[[str], str]):
    def call(batches):
        for pdf in batches:
            responses, errors = [], []
            for prompt in pdf["prompt"]:
                try:
                    responses.append(model_fn(prompt))
                    errors.append(None)
                except Exception as exc:
                    responses.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({
                "batch_id": pdf["batch_id"].astype("int64"),
                "batch_name": pdf["batch_name"],
                "response": responses,
                "error": errors,
            })
    return call


def label_batches(prompts: DataFrame, model_fn: Callable[[str], str]) -> DataFrame:
    """Call `model_fn` on every prompt in the executors; one reply or one error per batch.

    The replies are checkpointed before they are returned, so a retried task
    or a later re-read never calls the model again for the same run.
    """
    named = prompts.select("batch_id", batch_name(col("batch_id")).alias("batch_name"), "prompt")
    replies = named.repartition("batch_id").mapInPandas(_model_caller(model_fn), REPLY_SCHEMA)
    return materialize(replies)


def replies_with_ids(replies: DataFrame, batched: DataFrame, first_reply_id: int, replied_at: dt.datetime) -> DataFrame:
    """Attach sent session ids, a reply id and a reply time to raw model replies."""
    sent = batched.groupBy("batch_id").agg(F.collect_list("session_id").alias("sent_ids"))
    return replies.join(sent, "batch_id").select(
        (F.lit(first_reply_id) + col("batch_id")).cast("bigint").alias("reply_id"),
        "batch_name", "sent_ids", F.lit(replied_at).cast("timestamp").alias("replied_at"), "response", "error",
    )


def label_until_done(
    spark: SparkSession,
    digests: DataFrame,
    label_lines: DataFrame | None,
    model_fn: Callable[[str], str],
    work: str,
    size: int = DEFAULT_BATCH_SIZE,
    min_chars: int = DEFAULT_MIN_CHARS,
    header: str = DEFAULT_HEADER,
) -> DataFrame:
    """Batch, label and store until nothing is pending or a round stores no new label.

    Progress lives in the classification table under `work`, so a stopped run
    resumes where it left off.
    """
    table = f"{work}/classification"
    meaningful = meaningful_sessions(load_digests(digests), min_chars)
    if read_labels(spark, table).isEmpty():
        upsert_into_table(spark, table, label_lines, None)
    next_reply = 0
    while True:
        labelled = read_labels(spark, table).select("session_id")
        pending = pending_sessions(meaningful, labelled)
        batched = assign_batches(pending, size)
        prompts = render_prompts(batched, header)
        raw = label_batches(prompts, model_fn)
        replies = replies_with_ids(raw, batched, next_reply, dt.datetime.now(dt.timezone.utc))
        replies = materialize(replies)
        n_replies = replies.count()
        if n_replies == 0:
            break
        next_reply += n_replies
        before = labelled.count()
        after = upsert_into_table(spark, table, None, replies).count()
        if after == before:
            break
    return read_labels(spark, table).select(*CLASSIFICATION_COLUMNS)


# --- reports on labelling ---------------------------------------------------

def _digest_project(digests: DataFrame) -> DataFrame:
    return digests.groupBy("session_id").agg(F.min("project").alias("project"))


def label_flag_counts(labels: DataFrame, digests: DataFrame) -> DataFrame:
    """Per project: labelled sessions and how many carry each flag."""
    joined = labels.join(_digest_project(digests), "session_id", "left")
    return joined.groupBy("project").agg(
        F.count(F.lit(1)).alias("labelled"),
        *[F.count_if(col(f)).alias(f) for f in LABEL_FLAGS],
    )


def labelled_session_activity(labels: DataFrame, stats: DataFrame) -> DataFrame:
    """Labels joined with per-session activity (one row per session and project)."""
    return labels.join(stats, "session_id").select(
        "session_id", "project", "remarkable", "user_corrected_agent", "sensitive_info",
        "user_msgs", "assistant_msgs", "output_tokens", "duration_sec", "tool_calls",
    )


def labelling_backlog_by_project(digests: DataFrame, ids: DataFrame, min_chars: int = DEFAULT_MIN_CHARS) -> DataFrame:
    """Per project: digests, meaningful sessions, those labelled and those pending."""
    flagged = digests.join(ids.select("session_id", F.lit(True).alias("_done")), "session_id", "left").select(
        "project", "session_id",
        (col("conversation").isNotNull() & (F.length("conversation") > F.lit(min_chars))).alias("_m"),
        F.coalesce(col("_done"), F.lit(False)).alias("_done"),
    )
    sid = col("session_id")
    return flagged.groupBy("project").agg(
        F.count_distinct(sid).alias("digests"),
        F.count_distinct(F.when(col("_m"), sid)).alias("meaningful"),
        F.count_distinct(F.when(col("_m") & col("_done"), sid)).alias("classified"),
        F.count_distinct(F.when(col("_m") & ~col("_done"), sid)).alias("pending"),
    )


def label_reply_outcomes(replies: DataFrame) -> DataFrame:
    """Per reply: sessions sent, labels accepted, lines rejected, sessions missing, and failure."""
    lines = replies.filter(col("response").isNotNull()).select(
        "reply_id", "sent_ids", F.explode(F.split(col("response"), "\n", -1)).alias("piece")
    )
    nonempty = lines.filter(F.length(strip_space(col("piece"))) > 0).groupBy("reply_id").agg(
        F.count(F.lit(1)).alias("_lines")
    )
    accepted_rows = parse_labels(replies)
    accepted = accepted_rows.groupBy("reply_id").agg(
        F.count_distinct("session_id").alias("_accepted_ids"), F.count(F.lit(1)).alias("_accepted_lines")
    )
    out = replies.join(nonempty, "reply_id", "left").join(accepted, "reply_id", "left")
    sent = F.size(F.array_distinct(col("sent_ids"))).cast("bigint")
    acc = F.coalesce(col("_accepted_ids"), F.lit(0)).cast("bigint")
    return out.select(
        "reply_id", "batch_name", sent.alias("sent"), col("error").isNotNull().alias("failed"),
        acc.alias("accepted"),
        (F.coalesce(col("_lines"), F.lit(0)) - F.coalesce(col("_accepted_lines"), F.lit(0))).cast("bigint").alias("rejected"),
        (sent - acc).alias("missing"),
    )


# --- digests from logs --------------------------------------------------------

PART_MESSAGES = 1000
MESSAGE_FIELDS = ["session_id", "type", "ts", "uuid", "path", "line_no", "text"]


def session_transcripts(events: DataFrame) -> DataFrame:
    """Every session's messages with text, numbered from 0 in the order ts (null last), uuid, path, line_no.

    `events` needs the fields `MESSAGE_FIELDS`. Messages are numbered over a range partitioning of all sessions, so no task sorts a whole session.
    """
    said = events.filter((col("session_id") != "") & col("type").isin("user", "assistant")).select(
        "session_id", "type", "ts", "uuid", "path", "line_no", "text"
    ).filter(col("text") != "")
    order = [col("session_id"), col("ts").asc_nulls_last(), col("uuid"), col("path"), col("line_no")]
    numbered = number_rows(said, order, "_n")
    starts = numbered.groupBy("session_id").agg(F.min("_n").alias("_start"))
    return numbered.join(starts, "session_id").select(
        "session_id", (col("_n") - col("_start")).alias("pos"), "type", "ts", "path", "line_no", "text"
    )


def session_digests(events: DataFrame) -> DataFrame:
    """One digest per session from typed events of session files, with its whole conversation.

    The text is joined in parts of `PART_MESSAGES` messages, then the few parts of each session.
    `session_transcripts` has the messages themselves, for sessions too long for one text.
    """
    chat_rows = events.filter((col("session_id") != "") & col("type").isin("user", "assistant"))
    sessions = chat_rows.groupBy("session_id").agg(
        F.min_by(col("project"), F.struct(col("ts").isNull(), "ts", "uuid", "path", "line_no")).alias("project"),
        F.count_if(col("type") == "user").alias("user_msgs"),
    )

    def joined(place: str, text: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(col(place), text.alias("text")))), lambda x: x["text"]), "\n")

    lines = session_transcripts(events).withColumn("_part", F.floor(col("pos") / PART_MESSAGES))
    parts = lines.groupBy("session_id", "_part").agg(joined("pos", F.concat(col("type"), F.lit(": "), col("text"))).alias("part"))
    conversation = parts.groupBy("session_id").agg(joined("_part", col("part")).alias("conversation"))
    summaries = (
        events.filter((col("type") == "summary") & (col("summary") != ""))
        .select(session_of_file(col("path")).alias("session_id"), project_of(col("path")).alias("project"), "summary")
        .filter(col("session_id").isNotNull())
        .groupBy("session_id", "project").agg(F.max("summary").alias("summary"))
    )
    return (
        sessions.join(conversation, "session_id", "left")
        .join(summaries, ["session_id", "project"], "left")
        .select("session_id", "project", "summary", "user_msgs", F.coalesce(col("conversation"), F.lit("")).alias("conversation"))
    )

