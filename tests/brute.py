"""Plain-Python versions of the record rules, used as independent references in tests."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

JSON_WS = " \t\n\r"


def strict_object(text: str):
    """The parsed object when `text` is exactly one JSON object without repeated keys, else None."""
    def no_repeats(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(pairs)

    def no_constants(name):
        raise ValueError(name)

    try:
        value = json.loads(text, object_pairs_hook=no_repeats, parse_constant=no_constants)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def key_text(value) -> str:
    if isinstance(value, str):
        return value
    if isinstance(value, bool) or value is None:
        return ""
    if isinstance(value, (int, float)):
        return json.dumps(value)
    return ""


def record_key(obj: dict, path: str, text: str, lossless: bool = True) -> tuple:
    triple = (key_text(obj.get("sessionId")), key_text(obj.get("timestamp")), key_text(obj.get("uuid")))
    if lossless and triple[2] == "":
        return triple + (path, text)
    return triple


def valid_records(rows):
    """(path, line_no, written_at, text, obj) for valid lines; rows are (path, line_no, written_at, line)."""
    seen = set()
    out = []
    for path, line_no, written_at, line in rows:
        if (path, line_no) in seen:
            continue
        seen.add((path, line_no))
        text = line.strip(JSON_WS)
        if not text or not text.startswith("{"):
            continue
        obj = strict_object(text)
        if obj is not None:
            out.append((path, line_no, written_at, text, obj))
    return out


SESSION_RE = re.compile(r"/projects/[^/]*/[^/]*\.jsonl$")
SUBAGENT_RE = re.compile(r"/projects/[^/]*/[^/]*/subagents/[^/]*\.jsonl$")
HISTORY_RE = re.compile(r"/history\.jsonl$")


def in_layouts(rows, history: bool):
    if history:
        return [r for r in rows if HISTORY_RE.search(r[0])]
    return [r for r in rows if SESSION_RE.search(r[0]) or SUBAGENT_RE.search(r[0])]


def simulate_rescans(session_rows, history_rows, runs):
    """Replay loader runs one by one with a manifest; returns {key: (path, line_no, data, metadata, run_id)}.

    runs: (run_id, started_at, metadata_text_or_None, accepted) in run_id order.
    """
    rows = in_layouts(session_rows, False) + in_layouts(history_rows, True)
    manifest: dict[str, int] = {}
    stored = {}
    for run_id, started_at, meta, accepted in runs:
        if not accepted:
            continue
        present = [r for r in rows if r[2] <= started_at]
        counts: dict[str, set] = {}
        for path, line_no, _, _ in present:
            counts.setdefault(path, set()).add(line_no)
        sizes = {p: len(s) for p, s in counts.items()}
        reload = {p for p, n in sizes.items() if n > manifest.get(p, 0)}
        for path, line_no, written_at, text, obj in valid_records([r for r in present if r[0] in reload]):
            k = record_key(obj, path, text)
            rank = (written_at, path, line_no, run_id)
            if k not in stored or stored[k][0] < rank:
                stored[k] = (rank, (path, line_no, text, meta, run_id))
        manifest = sizes
    return {k: v[1] for k, v in stored.items()}


# --- typed events -----------------------------------------------------------

ISO_TIME = re.compile(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)", re.ASCII)
CHAT = ("user", "assistant")


def at(value, *names):
    for name in names:
        value = value.get(name) if isinstance(value, dict) else None
    return value


def string(value) -> str:
    return value if isinstance(value, str) else ""


def number(value) -> int:
    if isinstance(value, str) and re.fullmatch("[0-9]+", value) and int(value) < 2**63:
        return int(value)
    return value if isinstance(value, int) and not isinstance(value, bool) else 0


def time_of(value):
    """ISO text or epoch milliseconds as a UTC time without zone, cut to milliseconds; None when unreadable."""
    if isinstance(value, str) and re.fullmatch("[0-9]+", value) and int(value) < 253402300800000:
        value = int(value)
    if isinstance(value, int) and not isinstance(value, bool):
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=value)
    if isinstance(value, str) and ISO_TIME.fullmatch(value):
        try:
            found = dt.datetime.fromisoformat(value).astimezone(dt.timezone.utc).replace(tzinfo=None)
        except ValueError:
            return None
        return found.replace(microsecond=found.microsecond // 1000 * 1000)
    return None


def project_of(path: str) -> str:
    found = re.search(r".*/projects/([^/]+)/", path, re.S)
    return found[1] if found else path


def log_rows(folder: str) -> list[tuple]:
    """Lines of both log tables whose path is one of the three layouts, with times in UTC."""
    rows = []
    for name, history in (("session_lines", False), ("history_lines", True)):
        table = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        rows += in_layouts([(r["path"], r["line_no"], utc(r["written_at"]), r["line"]) for r in table], history)
    return rows


def utc(time: dt.datetime) -> dt.datetime:
    return time.astimezone(dt.timezone.utc).replace(tzinfo=None) if time.tzinfo else time


def newest(rows, carry=lambda r: None) -> list[dict]:
    """The newest copy of each record as a dictionary of what the reports read; `carry(row)` is kept as `load`."""
    best = {}
    for path, line_no, written_at, text, doc in valid_records(rows):
        key, rank = record_key(doc, path, text), (written_at, path, line_no)
        if key not in best or best[key][0] < rank:
            best[key] = (rank, doc, text)
    return [
        {
            "path": rank[1], "line_no": rank[2], "doc": doc, "text": text, "load": carry(rank[0]), "type": string(doc.get("type")), "session_id": string(doc.get("sessionId")),
            "ts": time_of(doc.get("timestamp")), "project": project_of(rank[1]), "model": string(at(doc, "message", "model")), "message_id": string(at(doc, "message", "id")),
            "tokens": [number(at(doc, "message", "usage", k)) for k in ("input_tokens", "output_tokens", "cache_read_input_tokens", "cache_creation_input_tokens")],
        }
        for rank, doc, text in best.values()
    ]
