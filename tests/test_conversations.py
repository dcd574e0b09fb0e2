"""Whole conversations, streams whose batches lack good or bad lines, and UTC days in any session. All rows are made up."""

import datetime as dt
import json

from tracelake import jobs
from tracelake.plans import labelling, pipeline

LINES = "path string, line_no bigint, written_at timestamp, line string"
WHEN = dt.datetime(2026, 3, 1, 12)


def _line(n, session="s1", at="2026-03-01T02:00:00.000Z", text="hello"):
    data = {"type": "user", "sessionId": session, "uuid": f"u{n:05d}", "timestamp": at, "message": {"role": "user", "content": f"{text} {n}"}}
    return (f"/r/projects/p/{session}.jsonl", n, WHEN, json.dumps(data))


def test_long_session_keeps_every_message(spark):
    rows = [_line(n, text="word " * 30) for n in range(2500)] + [_line(1, "s2")]
    events = pipeline.events_from_lines(spark.createDataFrame(rows, LINES), None)
    found = {r["session_id"]: r for r in labelling.session_digests(events).collect()}
    assert found["s1"]["conversation"] == "\n".join(f"user: {'word ' * 30} {n}" for n in range(2500))
    assert found["s2"]["conversation"] == "user: hello 1"
    positions = [r["pos"] for r in labelling.session_transcripts(events).where("session_id = 's1'").collect()]
    assert sorted(positions) == list(range(2500))


def test_days_are_utc_in_any_session(spark, sf0001):
    expected = sorted(map(tuple, jobs.hourly_distribution(spark, sf0001).collect()), key=str)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(map(tuple, jobs.hourly_distribution(spark, sf0001).collect()), key=str) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_run_before_the_first_line_loads_nothing(spark, sf0001):
    assert jobs.append_raw(spark, sf0001, run_id=1).count() == 0
    assert jobs.ingest_once(spark, sf0001, run_id=1).count() == 0
