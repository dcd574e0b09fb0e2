"""Jobs on log lines, digests and labels against plain-Python versions, over small tables with nulls, repeated rows and repeated keys."""

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from brute import JSON_WS, SESSION_RE, SUBAGENT_RE, at, log_rows, newest, number, record_key, strict_object, string, utc, valid_records
from tracelake import jobs


def _bag(df):
    return Counter(map(tuple, df.collect()))


def _table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _source(path):
    return "session" if SESSION_RE.search(path) else "subagent" if SUBAGENT_RE.search(path) else "history"


@pytest.fixture(scope="module")
def lines(odd):
    """(path, line_no) -> (written_at, line)"""
    return {r[:2]: r[2:] for r in log_rows(odd)}


@pytest.fixture(scope="module")
def judged(lines):
    """path -> {line_no: whether the line is valid}, without blank lines."""
    found = defaultdict(dict)
    for (path, line_no), (_, line) in lines.items():
        if text := line.strip(JSON_WS):
            found[path][line_no] = strict_object(text) is not None
    return found


def test_scans_return_every_line_of_their_layout_once(spark, odd, lines):
    expected = Counter((_source(path), path, line_no, line) for (path, line_no), (_, line) in lines.items())
    assert _bag(jobs.scan_all_logs(spark, odd)) == expected
    scans = {"session": jobs.scan_session_logs, "subagent": jobs.scan_subagent_logs, "history": jobs.scan_history_log}
    for source, scan in scans.items():
        assert _bag(scan(spark, odd)) == Counter(r[1:] for r in expected if r[0] == source)


def test_error_budget_counts(spark, odd, judged):
    total, bad = Counter(), Counter()
    for path, own in judged.items():
        total[_source(path)] += len(own)
        bad[_source(path)] += list(own.values()).count(False)
    assert _bag(jobs.ingest_error_budget(spark, odd)) == Counter((s, n, bad[s], bad[s] / n, bad[s] / n > 0.1) for s, n in total.items())


def test_bad_lines_by_file(spark, odd, judged):
    expected = Counter()
    for path, own in judged.items():
        if wrong := [n for n, valid in own.items() if not valid]:
            expected[path, _source(path), len(own), len(wrong), min(wrong), max(own) in wrong] += 1
    assert expected and _bag(jobs.bad_lines_by_file(spark, odd)) == expected


def test_duplicate_keys(spark, odd):
    copies = defaultdict(list)
    for path, _, _, text, doc in valid_records(log_rows(odd)):
        copies[record_key(doc, path, text, lossless=False)].append((path, text))
    expected = Counter((*key, len(own), len({p for p, _ in own}), len({t for _, t in own}), key[2] == "") for key, own in copies.items() if len(own) > 1)
    assert expected and _bag(jobs.duplicate_keys(spark, odd)) == expected


def test_append_raw_stores_the_lines_of_the_last_accepted_run(spark, odd):
    runs = {r["run_id"]: r for r in _table(odd, "ingest_runs") if r["metadata"] is None or strict_object(r["metadata"].strip(JSON_WS)) is not None}
    run = runs[max(runs)]
    metadata = (run["metadata"] or "{}").strip(JSON_WS)
    present = [r for r in log_rows(odd) if r[2] <= utc(run["started_at"])]
    expected = Counter((path, line_no, text, metadata, run["run_id"]) for path, line_no, _, text, _ in valid_records(present))
    assert expected and _bag(jobs.append_raw(spark, odd)) == expected


def test_digests_and_what_is_pending(spark, odd):
    names = ["session_id", "project", "summary", "user_msgs", "conversation"]
    digests = {tuple(r[n] for n in names) for r in _table(odd, "session_digests")}
    labels = [strict_object(r["line"].strip(JSON_WS)) or {} for r in _table(odd, "label_lines")]
    classified = {x["session_id"] for x in labels if isinstance(x.get("session_id"), str)}
    assert _bag(jobs.load_digests(spark, odd)) == Counter(digests)
    assert _bag(jobs.classified_ids(spark, odd)) == Counter((x,) for x in classified)
    pending = Counter(d for d in digests if len(d[4] or "") > 50 and d[0] not in classified)
    assert pending and _bag(jobs.pending_sessions(spark, odd)) == pending


def test_label_reports(spark, odd):
    labels = {r["session_id"]: r for r in jobs.upsert_labels(spark, odd).collect()}
    projects = defaultdict(set)
    for r in _table(odd, "session_digests"):
        projects[r["session_id"]].add(r["project"])
    flags = ["remarkable", "user_corrected_agent", "agent_was_right", "sensitive_info"]
    counts = defaultdict(lambda: [0] * 5)
    for session, label in labels.items():
        own = counts[min(projects[session], default=None)]
        own[0] += 1
        for k, flag in enumerate(flags, 1):
            own[k] += bool(label[flag])
    assert _bag(jobs.label_flag_counts(spark, odd)) == Counter((p, *own) for p, own in counts.items())

    told, measured = ["remarkable", "user_corrected_agent", "sensitive_info"], ["user_msgs", "assistant_msgs", "output_tokens", "duration_sec", "tool_calls"]
    stats = [r for r in jobs.session_stats(spark, odd).collect() if r["session_id"] in labels]
    expected = Counter((r["session_id"], r["project"], *(labels[r["session_id"]][c] for c in told), *(r[c] for c in measured)) for r in stats)
    assert expected and _bag(jobs.labelled_session_activity(spark, odd)) == expected


def _near(found, exact):
    return abs(found - exact) <= 0.05 * exact and (found > 0) == (exact > 0)


def test_approximate_counts(spark, odd):
    found, exact = jobs.approx_overview(spark, odd).first(), jobs.overview(spark, odd).first()
    assert found[:4] == exact[:4] and all(map(_near, found[4:], exact[4:]))
    found, exact = [{r["day"]: r for r in job(spark, odd).collect()} for job in (jobs.approx_daily_sessions, jobs.daily_activity)]
    assert found.keys() == exact.keys()
    for day, own in found.items():
        assert (own["user_msgs"], own["assistant_msgs"], own["output_tokens"]) == tuple(exact[day][c] for c in ("user_msgs", "assistant_msgs", "output_tokens"))
        assert _near(own["sessions"], exact[day]["sessions"])


def test_approximate_quantiles_and_frequent_commands(spark, odd):
    turns, commands = defaultdict(list), Counter()
    for r in newest(log_rows(odd)):
        if r["type"] == "system" and r["doc"].get("subtype") == "turn_duration":
            turns[r["project"]].append(number(r["doc"].get("durationMs")))
        content = at(r["doc"], "message", "content")
        for block in content if r["type"] == "assistant" and isinstance(content, list) else []:
            if at(block, "type") == "tool_use" and at(block, "name") == "Bash":
                commands[string(at(block, "input", "command"))] += 1

    found = {r["project"]: r for r in jobs.approx_turn_duration_quantiles(spark, odd).collect()}
    assert found.keys() == turns.keys()
    for project, own in turns.items():
        own.sort()
        assert found[project]["turns"] == len(own)
        for q, name in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")):
            rank, slack = math.ceil(q * len(own)), max(1, len(own) / 100)
            assert found[project][name] in own[max(0, math.ceil(rank - slack) - 1) : math.floor(rank + slack)]

    found, total = dict(map(tuple, jobs.frequent_bash_commands(spark, odd).collect())), commands.total()
    assert {c for c, n in commands.items() if n >= 0.01 * total} <= found.keys()
    assert all(commands[c] >= 0.005 * total and abs(n - commands[c]) <= 0.005 * total for c, n in found.items())
