"""Runnable jobs: each reads the tables of a folder and returns its result DataFrame.

A folder holds the tables named in `tracelake.sources.tables` (session_lines,
history_lines, session_digests, label_lines, label_replies, ingest_runs).
Jobs that write (loads, compaction, batch files) put their tables under a fresh
folder in the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.operators import dedup as D
from tracelake.operators import validate as V
from tracelake.operators.events import content_blocks, public_events
from tracelake.operators.scan import SCAN_COLUMNS
from tracelake.operators import scan as S
from tracelake.operators import threads as T
from tracelake.plans import approx as A
from tracelake.plans import effort as E
from tracelake.plans import event_store as ES
from tracelake.plans import ingest as I
from tracelake.plans import labelling as L
from tracelake.plans import pipeline as P
from tracelake.plans import publish as PUB
from tracelake.plans import reports as R
from tracelake.plans import search as SE
from tracelake.plans import sharing as SH
from tracelake.session import materialize, work_dir
from tracelake.sources.tables import (
    INGEST_RUNS,
    LABEL_LINES,
    LABEL_REPLIES,
    SESSION_DIGESTS,
    read_log_tables,
    read_table,
)

TOKENS = ["input_tokens", "output_tokens", "cache_read", "cache_creation"]
SESSION_FIELDS = ["type", "subtype", "path", "project", "session_id", "ts", "tool_uses", *TOKENS]


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return P.events_from_folder(spark, folder)


def _fields(spark: SparkSession, folder: str, *fields: str, cut: dict[str, int] | None = None) -> DataFrame:
    """Typed events with the named fields only, texts cut as in `cut`; a report shuffles no more than it reads."""
    return P.fields_from_lines(*read_log_tables(spark, folder), list(fields), cut=cut)


def _tool_fields(spark: SparkSession, folder: str, fields: list[str], *block_fields: str, cut: dict[str, int] | None = None) -> DataFrame:
    """Content blocks with the named fields of their record and of themselves, and their block_type."""
    return P.fields_from_lines(*read_log_tables(spark, folder), fields, ["block_type", *block_fields], cut=cut)


# --- scans, validity, keys ---------------------------------------------------

def scan_session_logs(spark: SparkSession, folder: str) -> DataFrame:
    session_lines, _ = read_log_tables(spark, folder)
    return S.scan_session_logs(session_lines).select(*SCAN_COLUMNS)


def scan_subagent_logs(spark: SparkSession, folder: str) -> DataFrame:
    session_lines, _ = read_log_tables(spark, folder)
    return S.scan_subagent_logs(session_lines).select(*SCAN_COLUMNS)


def scan_history_log(spark: SparkSession, folder: str) -> DataFrame:
    _, history_lines = read_log_tables(spark, folder)
    return S.scan_history_log(history_lines).select(*SCAN_COLUMNS)


def scan_all_logs(spark: SparkSession, folder: str) -> DataFrame:
    session_lines, history_lines = read_log_tables(spark, folder)
    return S.scan_all_logs(session_lines, history_lines).select("source", *SCAN_COLUMNS)


def _checked(spark: SparkSession, folder: str) -> DataFrame:
    return P.checked_lines(*read_log_tables(spark, folder), distinct=True)


def filter_valid_json(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Every line with its `valid` flag; bad lines are also written to the table `quarantine`."""
    checked = _checked(spark, folder)
    V.write_quarantine(checked, quarantine or work_dir(spark, "quarantine"))
    return checked.select(*V.CHECKED_COLUMNS)


def ingest_error_budget(spark: SparkSession, folder: str, max_ratio: float = V.DEFAULT_MAX_BAD_RATIO) -> DataFrame:
    return V.error_budget(_checked(spark, folder), max_ratio)


def bad_lines_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return V.bad_lines_by_file(_checked(spark, folder))


def dedup_latest(spark: SparkSession, folder: str, key: str = D.LOSSLESS) -> DataFrame:
    checked = P.checked_lines(*read_log_tables(spark, folder), distinct=False)
    return D.dedup_latest(V.valid_lines(checked), key)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return D.duplicate_keys(V.valid_lines(_checked(spark, folder)))


def typed_events(spark: SparkSession, folder: str) -> DataFrame:
    return public_events(_events(spark, folder))


def content_blocks_job(spark: SparkSession, folder: str) -> DataFrame:
    return content_blocks(_events(spark, folder)).select(
        "path", "line_no", "pos", "session_id", "ts", "project", "type", "block_type", "tool_name",
        "command", "description", "file_path", "pattern", "subagent_type", "prompt",
    )


def late_lines(spark: SparkSession, folder: str, lag_seconds: int = 86400) -> DataFrame:
    return R.late_lines(_fields(spark, folder, "path", "ts", "written_at"), lag_seconds)


# --- reports over events -----------------------------------------------------

def overview(spark: SparkSession, folder: str) -> DataFrame:
    return R.overview(_fields(spark, folder, "type", "session_id", "project"))


def daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_activity(_fields(spark, folder, "type", "ts", "session_id", "output_tokens"))


def project_activity(spark: SparkSession, folder: str) -> DataFrame:
    return R.project_activity(_fields(spark, folder, "type", "project", "session_id", "output_tokens"))


def model_usage(spark: SparkSession, folder: str) -> DataFrame:
    return R.model_usage(_fields(spark, folder, "type", "model", "session_id", *TOKENS))


def hourly_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return R.hourly_distribution(_fields(spark, folder, "type", "ts"))


def tokens_per_turn(spark: SparkSession, folder: str) -> DataFrame:
    return R.tokens_per_turn(_fields(spark, folder, "type", "model", *TOKENS))


def longest_sessions(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return R.longest_sessions(_fields(spark, folder, "type", "session_id", "project", "ts", "output_tokens"), k)


def top_sessions_by_tokens(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return R.top_sessions_by_tokens(_fields(spark, folder, "type", "session_id", "project", "ts", "output_tokens"), k)


def first_questions(spark: SparkSession, folder: str, k: int = 30) -> DataFrame:
    return R.first_questions(_fields(spark, folder, "type", "parent_uuid", "session_id", "project", "ts", "content_text", cut={"content_text": 150}), k)


def slowest_turns(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return R.slowest_turns(_fields(spark, folder, "type", "subtype", "project", "session_id", "ts", "duration_ms"), k)


def turn_duration_by_project(spark: SparkSession, folder: str) -> DataFrame:
    return R.turn_duration_by_project(_fields(spark, folder, "type", "subtype", "project", "duration_ms"))


def weekly_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return R.weekly_tokens(_fields(spark, folder, "type", "ts", *TOKENS))


def pr_links(spark: SparkSession, folder: str) -> DataFrame:
    return R.pr_links(_fields(spark, folder, "type", "ts", "pr_repository", "pr_number", "pr_url"))


def session_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return R.session_summaries(_fields(spark, folder, "type", "path", "line_no", "project", "summary"))


def git_branches(spark: SparkSession, folder: str, k: int = 30) -> DataFrame:
    return R.git_branches(_fields(spark, folder, "type", "git_branch", "project", "session_id"), k)


def versions_over_time(spark: SparkSession, folder: str) -> DataFrame:
    return R.versions_over_time(_fields(spark, folder, "type", "version", "ts", "session_id"))


def cache_hit_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return R.cache_hit_ratio(_fields(spark, folder, "type", "ts", "cache_read", "cache_creation"))


def history_entries(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return R.history_entries(_fields(spark, folder, "path", "ts", "history_project", "display", cut={"display": 200}), k)


def session_stats(spark: SparkSession, folder: str) -> DataFrame:
    return R.session_stats(_fields(spark, folder, *SESSION_FIELDS))


def daily_model_usage(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_model_usage(_fields(spark, folder, "type", "model", "ts", "session_id", *TOKENS))


def subagent_activity(spark: SparkSession, folder: str) -> DataFrame:
    return R.subagent_activity(_fields(spark, folder, "type", "path", "project", "session_id", "ts", "output_tokens"))


def pr_links_by_repo(spark: SparkSession, folder: str) -> DataFrame:
    return R.pr_links_by_repo(_fields(spark, folder, "type", "ts", "session_id", "pr_repository", "pr_number"))


def history_by_project(spark: SparkSession, folder: str) -> DataFrame:
    return R.history_by_project(_fields(spark, folder, "path", "ts", "history_project", "display"))


def cache_hit_by_model(spark: SparkSession, folder: str) -> DataFrame:
    return R.cache_hit_by_model(_fields(spark, folder, "type", "model", "input_tokens", "cache_read", "cache_creation"))


def weekly_active_projects(spark: SparkSession, folder: str) -> DataFrame:
    return R.weekly_active_projects(_fields(spark, folder, "type", "ts", "project", "session_id", "output_tokens"))


def version_adoption_daily(spark: SparkSession, folder: str) -> DataFrame:
    return R.version_adoption_daily(_fields(spark, folder, "type", "version", "ts", "session_id"))


def project_model_usage(spark: SparkSession, folder: str) -> DataFrame:
    return R.project_model_usage(_fields(spark, folder, "type", "project", "model", "session_id", "input_tokens", "output_tokens"))


# --- reports over content blocks ---------------------------------------------

def tool_usage(spark: SparkSession, folder: str) -> DataFrame:
    return R.tool_usage(_tool_fields(spark, folder, ["type", "session_id"], "tool_name"))


def bash_commands(spark: SparkSession, folder: str, k: int = 30) -> DataFrame:
    return R.bash_commands(_tool_fields(spark, folder, ["type"], "tool_name", "command", "description"), k)


def file_access(spark: SparkSession, folder: str, k: int = 30) -> DataFrame:
    return R.file_access(_tool_fields(spark, folder, ["type"], "tool_name", "file_path"), k)


def grep_patterns(spark: SparkSession, folder: str, k: int = 30) -> DataFrame:
    return R.grep_patterns(_tool_fields(spark, folder, ["type", "session_id"], "tool_name", "pattern"), k)


def subagent_usage(spark: SparkSession, folder: str, k: int = 30) -> DataFrame:
    return R.subagent_usage(_tool_fields(spark, folder, ["type"], "tool_name", "subagent_type", "prompt", cut={"prompt": 100}), k)


def project_tool_usage(spark: SparkSession, folder: str) -> DataFrame:
    return R.project_tool_usage(_tool_fields(spark, folder, ["type", "session_id", "project", "ts"], "tool_name"))


def session_tool_calls(spark: SparkSession, folder: str) -> DataFrame:
    return R.session_tool_calls(_tool_fields(spark, folder, ["type", "session_id", "path", "ts"], "tool_name"))


def tool_call_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return E.tool_call_outcomes(_tool_fields(spark, folder, ["type", "session_id", "ts"], "tool_name", "call_id", "answers_id", "is_error"))


# --- effort -------------------------------------------------------------------

def billable_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return E.billable_tokens(_fields(spark, folder, "type", "model", "message_id", "path", "line_no", "ts", "project", *TOKENS))


def pull_request_effort(spark: SparkSession, folder: str) -> DataFrame:
    return E.pull_request_effort(_fields(spark, folder, "type", "session_id", "ts", "output_tokens", "pr_repository", "pr_number"))


def work_stretches(spark: SparkSession, folder: str, pause_seconds: int = E.DEFAULT_PAUSE_SECONDS) -> DataFrame:
    return E.work_stretches(_fields(spark, folder, "type", "ts", "project", "session_id"), pause_seconds)


def usage_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Activity per user and week, with each line under the metadata of the loader run that brought it."""
    lines = [I.with_loads(table, _runs(spark, folder)) for table in read_log_tables(spark, folder)]
    typed = ES.typed_lines(*lines).select("day", "key", *ES.WINNER_FIELDS, "metadata", "type", "ts", "session_id", "project", "output_tokens")
    return E.usage_by_user(ES.newest_records(typed))


# --- approximate reports -----------------------------------------------------

def approx_overview(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_overview(_fields(spark, folder, "type", "session_id", "project"))


def approx_daily_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_daily_sessions(_fields(spark, folder, "type", "ts", "session_id", "output_tokens"))


def approx_turn_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_turn_duration_quantiles(_fields(spark, folder, "type", "subtype", "project", "duration_ms"))


def frequent_bash_commands(spark: SparkSession, folder: str, support: float = 0.01) -> DataFrame:
    return A.frequent_bash_commands(_tool_fields(spark, folder, ["type"], "tool_name", "command"), support)



# --- labelling ----------------------------------------------------------------

def _digests(spark: SparkSession, folder: str) -> DataFrame:
    return L.load_digests(read_table(spark, folder, SESSION_DIGESTS))


def _label_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LABEL_LINES)


def _replies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LABEL_REPLIES)


def _pending(spark: SparkSession, folder: str, min_chars: int = L.DEFAULT_MIN_CHARS) -> DataFrame:
    meaningful = L.meaningful_sessions(_digests(spark, folder), min_chars)
    return L.pending_sessions(meaningful, L.classified_ids(_label_lines(spark, folder)))


def load_digests(spark: SparkSession, folder: str) -> DataFrame:
    return _digests(spark, folder)


def meaningful_sessions(spark: SparkSession, folder: str, min_chars: int = L.DEFAULT_MIN_CHARS) -> DataFrame:
    return L.meaningful_sessions(_digests(spark, folder), min_chars)


def classified_ids(spark: SparkSession, folder: str) -> DataFrame:
    return L.classified_ids(_label_lines(spark, folder))


def pending_sessions(spark: SparkSession, folder: str, min_chars: int = L.DEFAULT_MIN_CHARS) -> DataFrame:
    return _pending(spark, folder, min_chars)


def classification_progress(spark: SparkSession, folder: str, min_chars: int = L.DEFAULT_MIN_CHARS) -> DataFrame:
    meaningful = L.meaningful_sessions(_digests(spark, folder), min_chars)
    ids = L.classified_ids(_label_lines(spark, folder))
    return L.classification_progress(meaningful, ids, L.pending_sessions(meaningful, ids))


def assign_batches(spark: SparkSession, folder: str, size: int = L.DEFAULT_BATCH_SIZE) -> DataFrame:
    return L.assign_batches(_pending(spark, folder), size).select("batch_id", "pos", "session_id", "project")


def render_prompts(spark: SparkSession, folder: str, header: str = L.DEFAULT_HEADER,
                   size: int = L.DEFAULT_BATCH_SIZE) -> DataFrame:
    return L.render_prompts(L.assign_batches(_pending(spark, folder), size), header)


def batch_stats(spark: SparkSession, folder: str, header: str = L.DEFAULT_HEADER,
                size: int = L.DEFAULT_BATCH_SIZE) -> DataFrame:
    return L.batch_stats(render_prompts(spark, folder, header, size))


def write_batches(spark: SparkSession, folder: str, out_dir: str | None = None, header: str = L.DEFAULT_HEADER,
                  size: int = L.DEFAULT_BATCH_SIZE) -> DataFrame:
    out_dir = out_dir or work_dir(spark, "batches")
    return L.write_batches(render_prompts(spark, folder, header, size), out_dir)


def prepare_label_batches(spark: SparkSession, folder: str, out_dir: str | None = None,
                          header: str = L.DEFAULT_HEADER, size: int = L.DEFAULT_BATCH_SIZE,
                          min_chars: int = L.DEFAULT_MIN_CHARS) -> DataFrame:
    """The preparation job: one prompt file per pending batch, with the run's progress on every row."""
    written, counts = L.prepare_batches(
        _digests(spark, folder), _label_lines(spark, folder), out_dir or work_dir(spark, "batches"), header, size, min_chars
    )
    print(f"{counts['batches']} batches with {counts['total_chars']} characters; {counts['remaining']} of {counts['meaningful']} sessions were left to label")
    return written.select("*", *[F.lit(counts[c]).cast("bigint").alias(c) for c in ("meaningful", "classified", "remaining")])


def audit_batches(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the batch files for the folder's digests and labels, then audit them."""
    out_dir = out_dir or work_dir(spark, "batches")
    write_batches(spark, folder, out_dir)
    return L.audit_batches(spark, out_dir)


def parse_labels(spark: SparkSession, folder: str, rejected: str | None = None) -> DataFrame:
    """Accepted labels of all replies; the other lines go to the table `rejected`."""
    replies = _replies(spark, folder)
    L.rejected_reply_lines(replies).write.parquet(rejected or work_dir(spark, "rejected-labels"))
    return L.parse_labels(replies)


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return L.upsert_labels(_label_lines(spark, folder), _replies(spark, folder))


def upsert_labels(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Bring the stored classification table up to date and return it."""
    stored = L.upsert_into_table(spark, table or work_dir(spark, "labels"), _label_lines(spark, folder), _replies(spark, folder))
    return stored.select(*L.CLASSIFICATION_COLUMNS)


def label_flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return L.label_flag_counts(_labels(spark, folder), _digests(spark, folder))


def labelled_session_activity(spark: SparkSession, folder: str) -> DataFrame:
    session_lines, _ = read_log_tables(spark, folder)
    stats = R.session_stats(P.fields_from_lines(session_lines, None, SESSION_FIELDS))
    return L.labelled_session_activity(_labels(spark, folder), stats)


def labelling_backlog_by_project(spark: SparkSession, folder: str, min_chars: int = L.DEFAULT_MIN_CHARS) -> DataFrame:
    return L.labelling_backlog_by_project(_digests(spark, folder), L.classified_ids(_label_lines(spark, folder)), min_chars)


def label_reply_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return L.label_reply_outcomes(_replies(spark, folder))


def session_digests(spark: SparkSession, folder: str) -> DataFrame:
    session_lines, _ = read_log_tables(spark, folder)
    # Read three times, so it is stored once instead of being typed and deduplicated each time.
    return L.session_digests(materialize(P.fields_from_lines(session_lines, None, [*L.MESSAGE_FIELDS, "project", "summary"])))


def session_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    session_lines, _ = read_log_tables(spark, folder)
    return L.session_transcripts(P.fields_from_lines(session_lines, None, L.MESSAGE_FIELDS))


def search_sessions(spark: SparkSession, folder: str, query: str = "flaky timeout", index: str | None = None) -> DataFrame:
    """Index the words of all sessions, then find those with every word of `query`."""
    index = index or work_dir(spark, "words")
    SE.write_word_index(session_transcripts(spark, folder), index)
    return SE.search_sessions(spark, index, query)


def shareable_sessions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the records of all sessions that are cleared by their newest label."""
    session_lines, _ = read_log_tables(spark, folder)
    return SH.export_shareable(session_lines, _labels(spark, folder), out or work_dir(spark, "shareable"))


# --- loads ----------------------------------------------------------------------

def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, INGEST_RUNS)


def attach_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return I.attach_metadata(_runs(spark, folder))


def append_raw(spark: SparkSession, folder: str, run_id: int | None = None, work: str | None = None) -> DataFrame:
    """Append one run's valid lines (as that run saw the logs) to a landing table and return them."""
    work = work or work_dir(spark, "load")
    info = I.run_info(_runs(spark, folder), run_id)
    empty = spark.createDataFrame([], "path string, line_no bigint, data string, metadata string, run_id bigint")
    if not info["accepted"]:
        return empty
    session_lines, history_lines = read_log_tables(spark, folder)
    checked = P.checked_lines(
        I.lines_until(session_lines, info["started_at"]), I.lines_until(history_lines, info["started_at"]), distinct=True
    )
    I.append_landing(I.landing_rows(checked, info["stored"], info["run_id"]), f"{work}/landing")
    return I.read_run(spark, f"{work}/landing", info["run_id"]).select("path", "line_no", "data", "metadata", "run_id")


def compact_raw(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Land every valid line as often as it was delivered, then compact the landing table into the raw table."""
    work = work or work_dir(spark, "load")
    checked = P.checked_lines(*read_log_tables(spark, folder), distinct=False)
    I.append_landing(I.landing_rows(checked, I.EMPTY_METADATA, 0), f"{work}/landing")
    raw = I.compact_raw(spark, f"{work}/landing", f"{work}/raw")
    return raw.select("day", "path", "line_no", "session_id", "ts_text", "uuid", "data")


def ingest_once(spark: SparkSession, folder: str, run_id: int | None = None, work: str | None = None) -> DataFrame:
    work = work or work_dir(spark, "load")
    session_lines, history_lines = read_log_tables(spark, folder)
    result = I.ingest_once(spark, session_lines, history_lines, _runs(spark, folder), work, run_id)
    return result.table.select(*I.RAW_COLUMNS)


def ingest_changed_files(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The raw table after all loader runs have rescanned the logs, reloading only new or grown files.

    With the `work` folder of an earlier call, only runs since then are made up for.
    """
    work = work or work_dir(spark, "rescans")
    I.rescan_changed_files(spark, *read_log_tables(spark, folder), _runs(spark, folder), work)
    return I.read_raw(spark, f"{work}/raw").select(*I.RAW_COLUMNS, "run_id")


def event_store(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Bring the lines of all loader runs into the event store, and describe its days."""
    store = store or work_dir(spark, "events")
    ES.catch_up(spark, store, *read_log_tables(spark, folder), _runs(spark, folder))
    return ES.stored_days(spark, store)


def _stored_logs(spark: SparkSession, folder: str, store: str | None) -> str:
    store = store or work_dir(spark, "events")
    ES.update_events(spark, store, ES.typed_lines(*[ES.without_loads(table) for table in read_log_tables(spark, folder)]))
    return store


def publish_reports(spark: SparkSession, folder: str, out: str | None = None, store: str | None = None) -> DataFrame:
    """Load the folder's logs into the event store and write all reports on it as tables."""
    return PUB.publish_reports(spark, _stored_logs(spark, folder, store), out or work_dir(spark, "reports"))


def query_log_views(spark: SparkSession, folder: str, statement: str = PUB.ROWS_BY_TYPE, store: str | None = None) -> DataFrame:
    """Load the folder's logs into the event store and run an SQL statement over the log views."""
    return PUB.query_log_views(spark, _stored_logs(spark, folder, store), statement)


def thread_depths(spark: SparkSession, folder: str) -> DataFrame:
    session_lines, _ = read_log_tables(spark, folder)
    return T.thread_depths(P.fields_from_lines(session_lines, None, ["session_id", "uuid", "parent_uuid"]))
