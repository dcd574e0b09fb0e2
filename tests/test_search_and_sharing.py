"""Session search against a plain count of words, and exports that follow the newest labels."""

import json
import math
import unicodedata
from collections import Counter, defaultdict

import pytest

from tracelake import jobs
from tracelake.plans import search, sharing

import brute as B


def _words(text):
    return "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text.lower()).split()


def _plain_search(messages, query):
    sessions = defaultdict(list)
    for r in messages:
        sessions[r["session_id"]].append((Counter(_words(r["text"])), r["ts"]))
    totals = {s: sum((c for c, _ in own), Counter()) for s, own in sessions.items()}
    asked, out = sorted(set(_words(query))), {}
    for s, own in sessions.items():
        if asked and all(totals[s][w] for w in asked):
            hit = [ts for c, ts in own if any(c[w] for w in asked)]
            score = sum(totals[s][w] * math.log(len(sessions) / sum(t[w] > 0 for t in totals.values())) for w in asked)
            out[s] = (sum(totals[s][w] for w in asked), len(hit), max((t for t in hit if t), default=None), pytest.approx(score))
    return out


def test_search_equals_plain_count(spark, odd, tmp_path):
    messages = jobs.session_transcripts(spark, odd).collect()
    common = Counter(w for r in messages for w in _words(r["text"])).most_common(40)
    jobs.search_sessions(spark, odd, index=str(tmp_path))
    for query in ("flaky timeout", "Réparer", f"{common[0][0].upper()}, {common[-1][0]}! {common[0][0]}", "", "-- !", "nosuchword"):
        found = search.search_sessions(spark, str(tmp_path), query).collect()
        assert {r["session_id"]: tuple(r)[1:] for r in found} == _plain_search(messages, query), query


def test_export_holds_cleared_sessions_only(spark, odd, tmp_path):
    cleared = {r["session_id"] for r in jobs.upsert_labels(spark, odd).collect() if not r["sensitive_info"]}
    rows = [r for r in B.log_rows(odd) if not r[0].endswith("/history.jsonl")]
    expected = {(r["path"], r["line_no"]): r["text"] for r in B.newest(rows) if B.key_text(r["doc"].get("sessionId")) in cleared - {""}}
    found = jobs.shareable_sessions(spark, odd, str(tmp_path)).collect()
    assert expected and {(r["path"], r["line_no"]): r["data"] for r in found} == expected and len(found) == len(expected)


def test_newer_label_takes_a_session_back(spark, tmp_path):
    lines = [(f"/r/projects/p/{s}.jsonl", n, None, json.dumps({"sessionId": s, "uuid": f"{s}{n}"})) for s in ("a", "b", "c") for n in (1, 2)]
    lines = spark.createDataFrame(lines + [("/r/projects/p/a.jsonl", 3, None, '{"type":"summary"}')], "path string, line_no bigint, written_at timestamp, line string")

    def export(**sensitive):
        labels = spark.createDataFrame(list(sensitive.items()), "session_id string, sensitive_info boolean")
        return Counter(r["session_id"] for r in sharing.export_shareable(lines, labels, str(tmp_path / "out")).collect())

    assert export(a=False, b=False) == {"a": 2, "b": 2}
    assert export(a=False, b=True) == {"a": 2}
    assert not any(b'"b1"' in f.read_bytes() for f in (tmp_path / "out").rglob("*.parquet"))
