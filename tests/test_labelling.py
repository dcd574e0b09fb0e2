import json

from pyspark.sql import functions as F

from tracelake.operators.numbering import number_rows
from tracelake.plans import labelling as L
from tracelake.session import work_dir
from tracelake.sources.tables import read_table

DIGEST = "session_id string, project string, summary string, user_msgs bigint, conversation string"


def _digests(spark, n, conv_len=60):
    rows = [(f"s{i:04d}", f"p{i % 3}", "" if i % 4 == 0 else f"sum {i}", i, "x" * conv_len) for i in range(n)]
    return spark.createDataFrame(rows, DIGEST)


def test_number_rows_is_a_dense_global_order(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("k")).repartition(7)
    got = sorted((r.k, r.row_number) for r in number_rows(df, [F.col("k")], partitions=5).collect())
    assert [n for _, n in got] == list(range(5000))


def test_meaningful_boundary(spark):
    rows = [("a", "p", None, 1, "x" * 50), ("b", "p", None, 1, "x" * 51), ("c", "p", None, 1, None),
            ("d", "p", None, 1, ""), ("e", "p", None, 1, "é" * 51)]
    got = {r.session_id for r in L.meaningful_sessions(spark.createDataFrame(rows, DIGEST)).collect()}
    assert got == {"b", "e"}


def test_batches_cover_every_pending_session_once(spark):
    for n in (0, 20, 21, 41):
        batched = L.assign_batches(_digests(spark, n), 20).collect()
        assert len(batched) == n
        ids = sorted(r.session_id for r in batched)
        assert [r.session_id for r in sorted(batched, key=lambda r: (r.batch_id, r.pos))] == ids
        sizes = {}
        for r in batched:
            sizes[r.batch_id] = sizes.get(r.batch_id, 0) + 1
        assert all(v == 20 for k, v in sizes.items() if k != max(sizes, default=0))


def test_prompt_layout_and_audit(spark):
    digests = _digests(spark, 21).union(spark.createDataFrame(
        [("zz", "p", None, None, "user: see\n=== SESSION quoted ===\nmore text here to pass the length rule")], DIGEST))
    prompts = L.render_prompts(L.assign_batches(digests, 20), header="H\n")
    first = prompts.filter("batch_id = 0").first().prompt
    assert first.startswith("H\n=== SESSION s0000 ===\nProject: p0\nUser messages: 0\n" + "x" * 60 + "\n\n")
    assert "=== SESSION s0001 ===\nProject: p1\nSummary: sum 1\nUser messages: 1\n" in first
    last = prompts.filter("batch_id = 1").first().prompt
    assert "User messages: \n" in last
    out = work_dir(spark, "batches-test")
    written = {r.batch_name: r.chars for r in L.write_batches(prompts, out).collect()}
    assert written == {"batch_000": len(first), "batch_001": len(last)}
    audit = {r.batch: (r.sessions, r.total_files) for r in L.audit_batches(spark, out).collect()}
    assert audit == {"batch_000": (20, 2), "batch_001": (3, 2)}
    local = L.local_or_uri(out)
    with open(f"{local}/batch_001.txt", encoding="utf-8") as f:
        assert f.read() == last


def _label(sid, **kw):
    base = {"session_id": sid, "remarkable": False, "remarkable_reason": "", "user_corrected_agent": False,
            "correction_detail": "", "agent_was_right": False, "agent_right_detail": "", "sensitive_info": False,
            "sensitive_detail": ""}
    base.update(kw)
    return json.dumps(base)


REPLIES = "reply_id bigint, batch_name string, sent_ids array<string>, replied_at timestamp, response string, error string"


def test_parse_and_upsert_labels(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 6, 1)
    # Made-up model replies: prose, a fence, a text flag, an unknown id and a repeated label.
    response = "\n".join([
        "Here you go:", "```json", _label("a", remarkable=True, remarkable_reason="odd"),
        _label("b").replace("false", '"true"', 1), _label("zz"), "  " + _label("c") + "  ", "```", "",
    ])
    replies = spark.createDataFrame([
        (1, "batch_000", ["a", "b", "c"], t0, response, None),
        (2, "batch_000", ["a", "b", "c"], t0 + dt.timedelta(hours=1), _label("a", remarkable=False), None),
        (3, "batch_001", ["d"], t0, None, "timeout"),
    ], REPLIES)
    parsed = {(r.reply_id, r.session_id) for r in L.parse_labels(replies).collect()}
    assert parsed == {(1, "a"), (1, "c"), (2, "a")}
    outcomes = {r.reply_id: (r.sent, r.failed, r.accepted, r.rejected, r.missing)
                for r in L.label_reply_outcomes(replies).collect()}
    assert outcomes == {1: (3, False, 2, 5, 1), 2: (3, False, 1, 0, 2), 3: (1, True, 0, 0, 1)}
    lines = spark.createDataFrame([(0, _label("a", remarkable=True)), (1, _label("e")), (2, "broken {"),
                                   (3, '{"session_id": null}'), (4, _label("e", sensitive_info=True))],
                                  "line_no bigint, line string")
    assert {r.session_id for r in L.classified_ids(lines).collect()} == {"a", "e"}
    table = {r.session_id: r for r in L.upsert_labels(lines, replies).collect()}
    assert set(table) == {"a", "c", "e"}
    assert table["a"].reply_id == 2 and table["a"].remarkable is False
    assert table["e"].reply_id is None and table["e"].sensitive_info is True


def test_progress_on_tables(spark, sf001):
    digests = L.load_digests(read_table(spark, sf001, "session_digests"))
    meaningful = L.meaningful_sessions(digests)
    ids = L.classified_ids(read_table(spark, sf001, "label_lines"))
    pending = L.pending_sessions(meaningful, ids)
    row = L.classification_progress(meaningful, ids, pending).first()
    assert (row.meaningful, row.classified, row.remaining) == (meaningful.count(), ids.count(), pending.count())
    backlog = L.labelling_backlog_by_project(digests, ids).collect()
    assert all(r.classified + r.pending == r.meaningful for r in backlog)
