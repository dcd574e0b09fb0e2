"""Reports that match or regroup records, against plain Python over the odd tables."""

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tracelake import jobs
from tracelake.plans import effort as E

import brute as B


@pytest.fixture(scope="module")
def records(odd):
    return B.newest(B.log_rows(odd))


def _rows(df):
    return sorted((tuple(B.utc(v) if isinstance(v, dt.datetime) else v for v in r) for r in df.collect()), key=str)


def _monday(ts):
    return None if ts is None else ts.date() - dt.timedelta(days=ts.weekday())


def test_tool_call_outcomes(spark, odd, records):
    results, calls = defaultdict(list), defaultdict(list)
    for r in records:
        content = B.at(r["doc"], "message", "content")
        for block in content if isinstance(content, list) else []:
            if B.string(B.at(block, "type")) == "tool_result" and r["type"] == "user":
                results[r["session_id"], B.string(block.get("tool_use_id"))].append((r["ts"], block.get("is_error") is True))
            if B.string(B.at(block, "type")) == "tool_use" and r["type"] == "assistant":
                calls[B.string(block.get("name"))].append((r["session_id"], B.string(block.get("id")), r["ts"]))
    found = {r[0]: r[1:] for r in jobs.tool_call_outcomes(spark, odd).collect()}
    assert found.keys() == calls.keys()
    for tool, own in calls.items():
        answers = [(ts, results[session, name]) for session, name, ts in own if name and (session, name) in results]
        waits = [(min(t for t, _ in got if t) - ts).total_seconds() for ts, got in answers if ts and any(t for t, _ in got)]
        assert found[tool][:3] == (len(own), len(answers), sum(any(bad for _, bad in got) for _, got in answers))
        assert found[tool][3] == (pytest.approx(sum(waits) / len(waits)) if waits else None)


def test_billable_tokens(spark, odd, records):
    replies = defaultdict(list)
    for r in records:
        if r["type"] == "assistant" and r["model"] not in ("", "<synthetic>"):
            replies[r["model"], r["message_id"] or (r["path"], r["line_no"])].append(r)
    sums = defaultdict(lambda: [0] * 6)
    for (model, _), rows in replies.items():
        first = min(rows, key=lambda r: (r["ts"] is None, r["ts"] or 0, r["path"], r["line_no"]))
        own = sums[first["ts"] and first["ts"].date(), first["project"], model]
        for k, n in enumerate([1, len(rows), *(max(r["tokens"][k] for r in rows) for k in range(4))]):
            own[k] += n
    found = jobs.billable_tokens(spark, odd)
    assert _rows(found) == sorted(((*k, *v) for k, v in sums.items()), key=str)
    per_model = Counter()
    for r in found.collect():
        per_model[r["model"]] += r["log_rows"]
    assert per_model == {r["model"]: r["messages"] for r in jobs.model_usage(spark, odd).collect()}


def test_pull_request_effort(spark, odd, records):
    links, sessions = defaultdict(list), defaultdict(list)
    for r in records:
        sessions[r["session_id"]].append(r)
        if r["type"] == "pr-link":
            links[B.string(r["doc"].get("prRepository")), B.number(r["doc"].get("prNumber"))].append(r["session_id"])
    expected = []
    for name, own in links.items():
        rows = [r for s in set(own) - {""} for r in sessions[s]]
        times = [r["ts"] for r in rows if r["ts"]]
        counts = [sum(r["type"] == t for r in rows) for t in B.CHAT]
        tokens = sum(r["tokens"][1] for r in rows if r["type"] == "assistant")
        expected.append((*name, len(own), len(set(own) - {""}), *counts, tokens, min(times, default=None), max(times, default=None)))
    assert _rows(jobs.pull_request_effort(spark, odd)) == sorted(expected, key=str)


@pytest.mark.parametrize("pause", [0, 60, 1800])
def test_work_stretches(spark, odd, records, pause):
    expected, by_project = [], defaultdict(list)
    for r in records:
        if r["type"] in B.CHAT and r["ts"]:
            by_project[r["project"]].append((r["ts"], r["session_id"]))
    for project, rows in by_project.items():
        stretches = []
        for ts, session in sorted(rows):
            if not stretches or ts - stretches[-1][-1][0] > dt.timedelta(seconds=pause):
                stretches.append([])
            stretches[-1].append((ts, session))
        for own in stretches:
            first, last = own[0][0], own[-1][0]
            seconds = (last.replace(microsecond=0) - first.replace(microsecond=0)).total_seconds()
            expected.append((project, first, last, int(seconds), len(own), len({s for _, s in own})))
    assert _rows(jobs.work_stretches(spark, odd, pause)) == sorted(expected, key=str)


def test_usage_by_user(spark, odd):
    runs = [(B.utc(r["started_at"]), r["run_id"], r["metadata"]) for r in pq.read_table(f"{odd}/ingest_runs.parquet").to_pylist()]
    runs = sorted((s, n, B.strict_object((m if m is not None else "{}").strip(B.JSON_WS))) for s, n, m in runs)
    runs = [r for r in runs if r[2] is not None]

    def user(written_at):
        return B.string(next((meta for started, _, meta in runs if started >= written_at), {}).get("user"))

    groups = defaultdict(list)
    for r in B.newest(B.log_rows(odd), user):
        if r["type"] in B.CHAT:
            groups[r["load"], _monday(r["ts"])].append(r)
    expected = [
        (*k, *(sum(r["type"] == t for r in own) for t in B.CHAT), len({r["session_id"] for r in own}), len({r["project"] for r in own}), sum(r["tokens"][1] for r in own))
        for k, own in groups.items()
    ]
    assert _rows(jobs.usage_by_user(spark, odd)) == sorted(expected, key=str)


def test_calls_without_times_and_repeated_ids(spark):
    # Made-up blocks: one call without an id, two with the same id, and results that fail or come twice.
    day = dt.datetime(2026, 2, 2)
    blocks = [("assistant", "tool_use", "s", day, "Bash", "", "", False), ("assistant", "tool_use", "s", day, "Bash", "a", "", False),
              ("assistant", "tool_use", "s", None, "Bash", "a", "", False), ("assistant", "tool_use", "t", day, "Read", "a", "", False),
              ("user", "tool_result", "s", day + dt.timedelta(seconds=3), "", "", "a", True), ("user", "tool_result", "s", day + dt.timedelta(seconds=1), "", "", "a", False),
              ("user", "tool_result", "s", day, "", "", "", True)]
    df = spark.createDataFrame(blocks, "type string, block_type string, session_id string, ts timestamp, tool_name string, call_id string, answers_id string, is_error boolean")
    assert [tuple(r) for r in E.tool_call_outcomes(df).collect()] == [("Bash", 3, 2, 2, 1.0), ("Read", 1, 0, 0, None)]
