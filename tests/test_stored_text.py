"""How much text loads, reports and the word index move and hold at once."""

import glob
import re

import pyarrow.parquet as pq
import pytest

from tracelake import jobs
from tracelake.plans import event_store as ES
from tracelake.plans import ingest as I
from tracelake.plans import search as SE
from tracelake.session import store, work_dir

from golden import tables


def _codecs(folder):
    files = glob.glob(f"{folder.removeprefix('file:')}/**/*.parquet", recursive=True)
    return {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files if pq.ParquetFile(f).metadata.num_row_groups}


def test_working_rows_are_stored_small(spark):
    assert _codecs(store(spark.range(3)).inputFiles()[0].replace("file://", "").rsplit("/", 1)[0]) == {"ZSTD"}


@pytest.mark.parametrize("table", ["landing", "raw"])
def test_loaded_text_is_stored_small(spark, table):
    work = work_dir(spark, "codec-test")
    I.load_lines(spark, *tables(spark), work, 1)
    assert _codecs(f"{work}/{table}") == {"ZSTD"}


def test_lines_are_landed_without_a_shuffle_of_their_text(spark, sf0001, monkeypatch):
    plans, append = [], I.append_landing
    monkeypatch.setattr(I, "append_landing", lambda rows, landing: (plans.append(rows._jdf.queryExecution().optimizedPlan().toString()), append(rows, landing)))
    jobs.compact_raw(spark, sf0001)
    assert len(plans) == 1 and "Aggregate" not in plans[0]


def test_more_text_is_laid_out_by_more_tasks(spark, monkeypatch):
    lines, texts = tables(spark), spark.createDataFrame([("x" * 100,)] * 10, "data string")
    assert I.text_partitions(texts) == []
    monkeypatch.setattr(I, "TASK_TEXT_BYTES", 10)
    assert I.text_partitions(texts) == [100]
    asked = []
    monkeypatch.setattr(I, "text_partitions", lambda rows: asked.append(rows.count()) or [9])
    I.load_lines(spark, *lines, work_dir(spark, "ranges-test"), 1)
    ES.update_events(spark, work_dir(spark, "ranges-test"), ES.typed_lines(*[ES.without_loads(t) for t in lines]))
    assert len(asked) == 2 and min(asked) > 0


def test_usage_by_user_carries_no_text_through_deduplication(spark, sf0001):
    plan = jobs.usage_by_user(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    winner = next(line for line in plan.splitlines() if re.search(r"Aggregate .*max_by", line))
    assert not re.search(r"\b(content_text|blocks|data)\b", winner[winner.index("max_by"):])


def test_words_are_counted_within_their_message(spark):
    said = spark.createDataFrame([("a", 0, "b a B, c! a b"), ("a", 1, ""), ("b", 0, "x")], "session_id string, pos bigint, text string").selectExpr("*", "timestamp'2025-01-01' AS ts")
    counted = SE.counted_words(said)
    assert sorted((r.session_id, r.pos, r.word, r.n) for r in counted.collect()) == [("a", 0, "a", 2), ("a", 0, "b", 3), ("a", 0, "c", 1), ("b", 0, "x", 1)]
    assert "Aggregate" not in counted._jdf.queryExecution().optimizedPlan().toString()
