"""The event store keeps to the days a load touches; reports and SQL run on it."""

import datetime as dt
import os
from collections import defaultdict

import pyarrow.parquet as pq

from tracelake import jobs
from tracelake.operators.events import EVENT_COLUMNS
from tracelake.plans import event_store as ES
from tracelake.plans import publish as PUB

import brute as B


def _bag(df):
    return sorted(map(str, df.collect()))


def test_store_equals_typed_events_and_counts_loads(spark, odd, tmp_path):
    found = {r["day"]: tuple(r)[1:] for r in jobs.event_store(spark, odd, str(tmp_path)).collect()}
    assert _bag(ES.read_events(spark, str(tmp_path)).select(*EVENT_COLUMNS)) == _bag(jobs.typed_events(spark, odd))

    runs = [(B.utc(r["started_at"]), r["run_id"], r["metadata"]) for r in pq.read_table(f"{odd}/ingest_runs.parquet").to_pylist()]
    runs = sorted((s, n) for s, n, m in runs if B.strict_object((m if m is not None else "{}").strip(B.JSON_WS)) is not None)
    closing = (dt.datetime.max, None)
    loads, days = defaultdict(set), defaultdict(list)
    for _, _, written_at, _, doc in B.valid_records(B.log_rows(odd)):
        ts = B.time_of(doc.get("timestamp"))
        loads[ts and ts.date()].add(next((r for r in runs if r[0] >= written_at), closing))
    for r in B.newest(B.log_rows(odd)):
        days[r["ts"] and r["ts"].date()].append(r)
    expected = {d: (len(own), len({r["session_id"] for r in own}), sum(r["tokens"][1] for r in own), len(loads[d]), max(loads[d])[1]) for d, own in days.items()}
    assert found == expected


def _line(n, day, tokens=1):
    return ("/r/projects/p/s.jsonl", n, dt.datetime(2026, 3, n), f'{{"type":"assistant","sessionId":"s","uuid":"u{day}","timestamp":"2026-02-{day:02d}T10:00:00Z","message":{{"usage":{{"output_tokens":{tokens}}}}}}}')


def test_loads_touch_only_their_days(spark, tmp_path):
    def load(*rows):
        lines = spark.createDataFrame(rows, "path string, line_no bigint, written_at timestamp, line string")
        return ES.update_events(spark, str(tmp_path), ES.typed_lines(ES.without_loads(lines), None))

    def files():
        return {(folder, f) for folder, _, names in os.walk(tmp_path / "events") for f in names if f.endswith(".parquet")}

    assert set(load(_line(1, 3), _line(2, 4), _line(3, 5))) == {dt.date(2026, 2, d) for d in (3, 4, 5)}
    before = files()
    assert load(_line(4, 4, tokens=7)) == [dt.date(2026, 2, 4)]  # a late, newer copy of a known record
    assert {os.path.basename(folder) for folder, _ in before ^ files()} == {"day=2026-02-04"}
    rows = {r["day"].day: (r["events"], r["output_tokens"]) for r in ES.stored_days(spark, str(tmp_path)).collect()}
    assert rows == {3: (1, 1), 4: (1, 7), 5: (1, 1)}
    load(_line(4, 4, tokens=7))
    assert rows == {r["day"].day: (r["events"], r["output_tokens"]) for r in ES.stored_days(spark, str(tmp_path)).collect()}

    week = ES.read_events(spark, str(tmp_path), since=dt.date(2026, 2, 4), until=dt.date(2026, 2, 4))
    assert {os.path.basename(os.path.dirname(f)) for f in week.inputFiles()} >= {"day=2026-02-04"}
    plan = week._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "parse_json" not in plan
    assert [r["output_tokens"] for r in week.collect()] == [7]


def test_published_reports_equal_single_ones(spark, sf0001, tmp_path):
    for _ in range(2):  # a second run replaces the tables
        summary = jobs.publish_reports(spark, sf0001, str(tmp_path / "out"), str(tmp_path / "store")).collect()
    assert [r["position"] for r in summary] == list(range(1, 24))
    for r in summary:
        single = getattr(jobs, r["report"])(spark, sf0001)
        table = spark.read.parquet(str(tmp_path / "out" / r["report"]))
        assert table.columns == single.columns and _bag(table) == _bag(single), r["report"]
        assert r["row_count"] == table.count()


def test_log_views_answer_own_statements(spark, odd, tmp_path):
    by_type = jobs.query_log_views(spark, odd, store=str(tmp_path)).collect()
    assert by_type and all(r["raw_rows"] == r["event_rows"] for r in by_type)
    assert sum(r["blocks"] for r in by_type) == jobs.content_blocks_job(spark, odd).count()
    statement = "SELECT data:message.model::string AS model, count(*) AS n FROM raw JOIN events USING (path) WHERE metadata = '{}' GROUP BY ALL LIMIT 3"
    assert PUB.query_log_views(spark, str(tmp_path), statement).columns == ["model", "n"]
    assert spark.sql("SELECT count(*) FROM content_blocks WHERE tool_name = 'Bash'").first()[0] > 0
