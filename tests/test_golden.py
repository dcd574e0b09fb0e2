import datetime as dt

from tracelake.operators.dedup import LOSSLESS, TRIPLE
from tracelake.operators.events import content_blocks
from tracelake.plans import pipeline as P
from tracelake.plans import reports as R

from golden import tables


def _events(spark, key=LOSSLESS):
    return P.events_from_lines(*tables(spark), key=key)


def test_dedup_counts(spark):
    assert _events(spark).count() == 12
    assert _events(spark, TRIPLE).count() == 11


def test_overview_and_daily(spark):
    ev = _events(spark)
    assert tuple(R.overview(ev).first()) == (12, 3, 3, 1, 3, 3)
    daily = [tuple(r) for r in R.daily_activity(ev).collect()]
    assert daily == [(dt.date(2024, 1, 7), 1, 1, 1, 100), (dt.date(2024, 1, 8), 2, 2, 2, 7)]


def test_sessions_and_models(spark):
    ev = _events(spark)
    assert [tuple(r) for r in R.model_usage(ev).collect()] == [("model-a", 2, 10, 100, 1, 15, 1)]
    assert [tuple(r) for r in R.tokens_per_turn(ev).collect()] == [("model-a", 2, 50.0, 5.0, 100, 0.5)]
    longest = [tuple(r) for r in R.longest_sessions(ev).collect()]
    assert longest[0][0] == "s1" and longest[0][4] == 3 and longest[1][4] == 1
    cache = [tuple(r) for r in R.cache_hit_ratio(ev).collect()]
    assert cache == [(dt.date(2024, 1, 7), 1, 15, 6.2), (dt.date(2024, 1, 8), 0, 0, 0.0)]
    weeks = [tuple(r) for r in R.weekly_tokens(ev).collect()]
    assert weeks == [(dt.date(2024, 1, 1), 10, 100, 1, 15), (dt.date(2024, 1, 8), 0, 7, 0, 0)]


def test_tools_and_text(spark):
    ev = _events(spark)
    blocks = content_blocks(ev)
    assert sorted(tuple(r) for r in R.tool_usage(blocks).collect()) == [
        ("Bash", 1, 1), ("Grep", 1, 1), ("Read", 1, 1), ("Task", 1, 1)]
    assert [tuple(r) for r in R.subagent_usage(blocks).collect()] == [("search", "find it", 1)]
    questions = [tuple(r) for r in R.first_questions(ev).collect()]
    assert [q[3] for q in questions] == ['[{"text":"find it","type":"text"}]', "Réparer le test"]
    assert [tuple(r) for r in R.session_summaries(ev).collect()] == [("Fix test", "alpha"), ("Continue", "beta")]
    hist = [tuple(r) for r in R.history_entries(ev).collect()]
    assert hist == [(dt.datetime(2024, 1, 7, 23, 59, 58), "/src/alpha", "Réparer le test")]
    assert [tuple(r) for r in R.slowest_turns(ev).collect()] == [("alpha", "s1", dt.datetime(2024, 1, 8, 0, 0, 2), 1.5)]
