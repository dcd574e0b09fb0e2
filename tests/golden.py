"""A small hand-written session log (made up for the tests) and helpers to load it."""

from __future__ import annotations

import datetime as dt

W = dt.datetime(2024, 2, 1, 0, 0, 0)

S1 = "/logs/projects/alpha/s1.jsonl"
S1_AGENT = "/logs/projects/alpha/s1/subagents/agent-1.jsonl"
S2 = "/logs/projects/beta/s2.jsonl"
HIST = "/logs/history.jsonl"

S1_LINES = [
    '{"type":"user","sessionId":"s1","uuid":"u1","parentUuid":null,"timestamp":"2024-01-07T23:59:58.900Z","gitBranch":"main","version":"1.0.0","message":{"content":"Réparer le test"}}',
    '{"type":"assistant","sessionId":"s1","uuid":"a1","timestamp":"2024-01-07T23:59:59.500Z","gitBranch":"main","message":{"model":"model-a","usage":{"input_tokens":10,"output_tokens":100,"cache_read_input_tokens":1,"cache_creation_input_tokens":15},"content":[{"text":"ok","type":"text"},{"input":{"command":"ls","description":"list"},"name":"Bash","type":"tool_use"},{"input":{"file_path":"/a.py"},"name":"Read","type":"tool_use"}]}}',
    '{"type":"assistant","sessionId":"s1","uuid":"a2","timestamp":"2024-01-08T00:00:01.100Z","message":{"model":"model-a","content":[{"input":{"pattern":"TODO"},"name":"Grep","type":"tool_use"},{"input":{"prompt":"find it","subagent_type":"search"},"name":"Task","type":"tool_use"}]}}',
    '{"type":"system","subtype":"turn_duration","sessionId":"s1","uuid":"y1","timestamp":"2024-01-08T00:00:02.000Z","durationMs":1500}',
    '{"type":"progress","sessionId":"s1","uuid":"g1","timestamp":"2024-01-08T00:00:03.000Z"}',
    '{"type":"pr-link","sessionId":"s1","timestamp":"2024-01-08T00:00:04.000Z","prRepository":"acme/app","prNumber":7,"prUrl":"https://example.com/pr/7"}',
    '{"type":"summary","summary":"Fix test"}',
    '{"type":"user","sessionId":"s1","uuid":"u1","parentUuid":null,"timestamp":"2024-01-07T23:59:58.900Z","gitBranch":"main","version":"1.0.0","message":{"content":"Réparer le test"}}',
    '{"type":"user","sessionId":"s1","uu',
]
AGENT_LINES = [
    '{"type":"user","sessionId":"s1","uuid":"u2","timestamp":"2024-01-08T00:00:00.000Z","message":{"content":[{"text":"find it","type":"text"}]}}',
]
S2_LINES = [
    '{"type":"user","sessionId":"s2","uuid":"u3","parentUuid":"x","timestamp":"2024-01-08T09:00:00.000Z","version":"1.1.0","message":{"content":"go on"}}',
    '{"type":"assistant","sessionId":"s2","uuid":"a3","timestamp":"2024-01-08T09:00:01.000Z","message":{"model":"<synthetic>","usage":{"output_tokens":7},"content":[]}}',
    '{"type":"summary","summary":"Continue"}',
]
HIST_LINES = ['{"timestamp":1704671998900,"project":"/src/alpha","display":"Réparer le test"}']


def _rows(path, lines):
    return [(path, i, W + dt.timedelta(seconds=i), line) for i, line in enumerate(lines)]


def session_rows():
    return _rows(S1, S1_LINES) + _rows(S1_AGENT, AGENT_LINES) + _rows(S2, S2_LINES)


def history_rows():
    return _rows(HIST, HIST_LINES)


SCHEMA = "path string, line_no bigint, written_at timestamp, line string"


def tables(spark):
    return spark.createDataFrame(session_rows(), SCHEMA), spark.createDataFrame(history_rows(), SCHEMA)
