"""Load folders of log files, and check the counts and side tables that loads and labelling runs leave."""

import json

import pytest

from tracelake import jobs
from tracelake.operators.validate import ErrorBudgetExceeded
from tracelake.plans import ingest as I
from tracelake.plans import labelling as L
from tracelake.session import work_dir
from tracelake.sources.tables import read_table


def _record(n, session="s1"):
    return json.dumps({"type": "user", "sessionId": session, "timestamp": f"2026-02-03T10:00:{n:02d}.000Z", "uuid": f"u{n}"})


def test_directory_load(spark, tmp_path):
    # Made-up logs: two roots at different depths, a blank line, a broken line and a resumed session.
    files = {
        "/home/a b/.agent/projects/c++ é/s1.jsonl": [_record(1), "", _record(2), '{"type": "us', _record(1)],
        "/home/a b/.agent/projects/c++ é/s1/subagents/agent-1.jsonl": [_record(3), "x\r" + _record(4)],
        "/srv/projects/x/.agent/history.jsonl": ['{"display": "hello", "timestamp": 1770112800000}'],
    }
    for name, lines in files.items():
        file = tmp_path / name[1:]
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes("".join(line + "\n" for line in lines).encode())
    work = work_dir(spark, "directory-test")
    result = I.load_log_directory(spark, str(tmp_path), work)
    own, sub, history = files
    expected = [(own, 3), (own, 5), (sub, 1), (history, 1)]
    assert sorted((r.path, r.line_no) for r in result.table.collect()) == sorted(expected)
    counts = {k: result.stats[k] for k in ("files", "lines_read", "bad_lines", "rows_stored")}
    assert counts == {"files": 3, "lines_read": 8, "bad_lines": 2, "rows_stored": 4}
    bad = spark.read.parquet(f"{work}/quarantine").collect()
    assert sorted((r.path, r.line_no) for r in bad) == [(own, 4), (sub, 2)]
    again = I.load_log_directory(spark, str(tmp_path), work, run_id=2)
    assert sorted((r.path, r.line_no) for r in again.table.collect()) == sorted(expected)
    with pytest.raises(ErrorBudgetExceeded):
        I.load_log_directory(spark, str(tmp_path), work, run_id=3, fail_on_budget=True)
    with pytest.raises(I.MetadataRejected):
        I.load_log_directory(spark, str(tmp_path), work, run_id=4, metadata="[]")


def test_bad_lines_and_rejected_labels_are_kept(spark, odd, tmp_path):
    checked = jobs.filter_valid_json(spark, odd, str(tmp_path / "bad"))
    assert spark.read.parquet(str(tmp_path / "bad")).count() == checked.where("not valid").count() > 0
    accepted = jobs.parse_labels(spark, odd, str(tmp_path / "rejected"))
    rejected = spark.read.parquet(str(tmp_path / "rejected"))
    pieces = [
        (r.reply_id, n) for r in read_table(spark, odd, "label_replies").collect() if r.response is not None and r.error is None
        for n, piece in enumerate(r.response.split("\n")) if piece.strip(" \t\r\n")
    ]
    assert sorted(tuple(r) for r in accepted.select("reply_id", "line_index").union(rejected.select("reply_id", "line_index")).collect()) == sorted(pieces)


def test_stored_labels_do_not_change_when_upserted_again(spark, odd, tmp_path):
    first = {r.session_id: tuple(r) for r in jobs.upsert_labels(spark, odd, str(tmp_path)).collect()}
    assert first and first == {r.session_id: tuple(r) for r in jobs.upsert_labels(spark, odd, str(tmp_path)).collect()}


def test_prepared_batches_report_what_was_written(spark, odd, tmp_path):
    written, counts = L.prepare_batches(read_table(spark, odd, "session_digests"), read_table(spark, odd, "label_lines"), str(tmp_path / "batches"))
    texts = {p.stem: p.read_bytes().decode() for p in (tmp_path / "batches").glob("*.txt")}
    assert {r.batch_name: r.chars for r in written.collect()} == {name: len(text) for name, text in texts.items()}
    assert counts["batches"] == len(texts) and counts["total_chars"] == sum(map(len, texts.values()))
    assert sum(r.n_sessions for r in written.collect()) == counts["remaining"]
