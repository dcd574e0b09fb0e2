"""Operators and pipeline stages give extra columns back unchanged, whatever their names."""

import pytest

import corpus_pipeline
from tracelake.llm import secret_ledger, sentence_spans, url_rules
from tracelake.session import work_dir

NAMES = ["row", "rule", "page", "doc", "blob", "version", "id", "content", "covered", "_id", "_content", "_covered", "_kept", "_blob", "a.b"]
STAGES = {
    "repeats": lambda spark, df: sentence_spans.remove_repeats(df),
    "urls": lambda spark, df: url_rules.judge_urls(df),
    "secrets": lambda spark, df: secret_ledger.find_secrets(df, work_dir(spark, "ledger")),
} | {f"stage {name}": lambda spark, df, stage=stage: stage(spark, df, "") for name, stage in corpus_pipeline.STAGES[:4]}


@pytest.mark.parametrize("name", STAGES)
def test_extra_columns_come_back(spark, name):
    text = "Words of a made-up text that no other one has, and {} more of them to pass all rules that ask for twenty words or more, as they should."
    rows = [(n, text.format(f"{n} {n * 7} {n * n} x{n}"), "en", "web", 120, f"https://a.org/{n}", *[f"{c}{n}" for c in NAMES]) for n in range(3)]
    fields = ["doc_id bigint", "text string", "lang string", "source string", "n_chars bigint", "url string", *[f"`{c}` string" for c in NAMES]]
    found = STAGES[name](spark, spark.createDataFrame(rows, ", ".join(fields))).collect()
    assert sorted(tuple(r[c] for c in ["doc_id", *NAMES]) for r in found) == [(r[0], *r[6:]) for r in rows]


def test_many_url_rules_from_a_table(spark):
    rules = spark.range(50_000).selectExpr("concat('site', id, '.com/') AS pattern", "'block' AS action")
    pages = spark.createDataFrame([(f"http://www.site{n}.com/x",) for n in (5, 49_999, 50_000)] + [(None,)], "url string")
    assert [r["verdict"] for r in url_rules.judge_urls(pages, rules=rules).orderBy("url").collect()] == ["allow", "block", "block", "allow"]


def test_second_run_with_a_ledger_scans_nothing(spark):
    docs, ledger = spark.createDataFrame([("password = made-up-for-this-test",), (None,)], "text string"), work_dir(spark, "ledger")
    first = sorted(map(str, secret_ledger.find_secrets(docs, ledger).collect()))
    known = secret_ledger.read_ledger(spark, ledger).count()
    assert sorted(map(str, secret_ledger.find_secrets(docs, ledger).collect())) == first
    assert secret_ledger.read_ledger(spark, ledger).count() == known == 2
