import datetime as dt

import duckdb
from pyspark.sql import functions as F

from tracelake.plans import ingest as I
from tracelake.plans import pipeline as P
from tracelake.session import work_dir
from tracelake.sources.tables import read_log_tables, read_table

from brute import simulate_rescans, strict_object
from golden import tables


def test_metadata_rules(spark):
    runs = spark.createDataFrame(
        [(1, '{"a":"it\'s"}'), (2, None), (3, "[1,2]"), (4, '"ws"'), (5, "{host: x}"), (6, " {} ")],
        "run_id bigint, metadata string")
    got = {r.run_id: (r.text, r.accepted, r.stored) for r in I.attach_metadata(runs).collect()}
    assert got[1] == ('{"a":"it\'s"}', True, '{"a":"it\'s"}')
    assert got[2] == ("{}", True, "{}")
    assert not got[3][1] and not got[4][1] and not got[5][1]
    assert got[6] == ("{}", True, "{}")


def test_load_twice_equals_once(spark):
    session, history = tables(spark)
    work = work_dir(spark, "load-test")
    first = I.load_lines(spark, session, history, work, 1, '{"m":1}')
    once = sorted((r.path, r.line_no, r.data) for r in first.table.collect())
    again = I.load_lines(spark, session, history, work, 2, '{"m":2}')
    twice = sorted((r.path, r.line_no, r.data) for r in again.table.collect())
    assert once == twice and len(once) == 12
    assert {r.metadata for r in again.table.collect()} == {'{"m":2}'}
    assert first.stats["bad_lines"] == 1


def test_compaction_matches_dedup(spark, sf0001):
    session, history = read_log_tables(spark, sf0001)
    work = work_dir(spark, "compact-test")
    checked = P.checked_lines(session, history)
    I.append_landing(I.landing_rows(checked, "{}", 0), f"{work}/landing")
    I.append_landing(I.landing_rows(checked, "{}", 1), f"{work}/landing")
    raw = I.compact_raw(spark, f"{work}/landing", f"{work}/raw")
    from tracelake import jobs
    expected = sorted((r.path, r.line_no, r.data) for r in jobs.dedup_latest(spark, sf0001).collect())
    assert sorted((r.path, r.line_no, r.data) for r in raw.collect()) == expected
    assert raw.filter("run_id = 1").count() == raw.count()


def test_rescan_replay_matches_run_by_run_simulation(spark, sf0001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    s = con.sql(f"select path,line_no,written_at,line from '{sf0001}/session_lines.parquet'").fetchall()
    h = con.sql(f"select path,line_no,written_at,line from '{sf0001}/history_lines.parquet'").fetchall()
    runs = []
    for rid, started, meta in con.sql(
            f"select run_id, started_at, metadata from '{sf0001}/ingest_runs.parquet' order by run_id").fetchall():
        text = meta.strip(" \t\n\r") if meta is not None else "{}"
        runs.append((rid, started.replace(tzinfo=None), text, strict_object(text) is not None))
    s = [(p, n, w.replace(tzinfo=None), line) for p, n, w, line in s]
    h = [(p, n, w.replace(tzinfo=None), line) for p, n, w, line in h]
    expected = sorted(simulate_rescans(s, h, runs).values())
    tables = read_log_tables(spark, sf0001)
    log = read_table(spark, sf0001, "ingest_runs")

    def stored(work):
        return sorted((r.path, r.line_no, r.data, r.metadata, r.run_id) for r in I.read_raw(spark, f"{work}/raw").collect())

    at_once, in_turns = work_dir(spark, "rescan"), work_dir(spark, "rescan")
    all_files = I.rescan_changed_files(spark, *tables, log, at_once)
    assert stored(at_once) == expected
    # Runs made up for in several calls leave the same table, and later calls reload grown files alone.
    middle = runs[len(runs) // 2][0]
    I.rescan_changed_files(spark, *tables, log.where(F.col("run_id") <= middle), in_turns)
    later = I.rescan_changed_files(spark, *tables, log, in_turns)
    assert stored(in_turns) == expected
    assert 0 < later["files_reloaded"] < all_files["files_reloaded"] == later["files_listed"]
    assert I.rescan_changed_files(spark, *tables, log, in_turns)["files_listed"] == 0


def test_rescan_reloads_a_grown_file_whole(spark):
    session, history = tables(spark)
    work = work_dir(spark, "rescan-test")
    late = dt.datetime(2100, 1, 1)
    runs = spark.createDataFrame([(1, late, '{"n":1}'), (2, late + dt.timedelta(1), "[]"), (3, late + dt.timedelta(2), '{"n":3}')], "run_id bigint, started_at timestamp, metadata string")
    first = I.rescan_changed_files(spark, session.filter("line_no < 3"), history, runs.where("run_id = 1"), work)
    assert first["files_reloaded"] == first["files_listed"] == 4
    # A run with rejected metadata stores nothing.
    assert I.rescan_changed_files(spark, session, history, runs.where("run_id < 3"), work)["files_reloaded"] == 0
    assert I.rescan_changed_files(spark, session, history, runs, work)["files_reloaded"] == 1
    full = I.load_lines(spark, session, history, work_dir(spark, "rescan-ref"), 1, "{}")
    rows = I.read_raw(spark, f"{work}/raw").collect()
    assert sorted((r.path, r.line_no) for r in rows) == sorted((r.path, r.line_no) for r in full.table.collect())
    grown = {r.path for r in session.where("line_no >= 3").select("path").distinct().collect()}
    assert all((r.run_id, r.metadata) == ((3, '{"n":3}') if r.path in grown else (1, '{"n":1}')) for r in rows)


def test_compaction_shuffles_rows_once(spark):
    rows = spark.createDataFrame([("p", 1, "s", "t", "u", "{}", "{}", None, "h", 1, None)], I.STORED_SCHEMA)
    plan = I.dedup_stored(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == plan.count("Exchange rangepartitioning") == 1
