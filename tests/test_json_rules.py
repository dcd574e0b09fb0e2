import datetime as dt

import pytest
from pyspark.sql import functions as F

from tracelake.functions.jsontext import (
    is_single_object, json_int, json_key_text, json_string, json_text_of_array, json_timestamp, strip_ws,
)
from tracelake.functions.measures import percent_half_even, whole_seconds_between, week_start
from tracelake.functions.paths import project_of, session_of_file

# Made-up lines covering the validity rules.
VALIDITY = [
    ('{"a":1}', True), ('  {"a":1}\t', True), ('{"a":1} junk', False), ('{"a":1}{"b":2}', False),
    ('{"a":1},{"b":2}', False), ('{"a":1}]', False), ('{"a":1}}', False), ('{"a":1,"a":2}', False),
    ('{"x":{"a":1,"a":2}}', False), ('[1,2]', False), ('"s"', False), ('12', False), ('null', False),
    ('{"a":"\\x"}', False), ('{"a":NaN}', False), ("{'a':1}", False), ('{"a":01}', False),
    ('{"a":"tab\there"}', False), ('{"a":1', False), ('{"a":[1,2,]}', False), ('{"a":1}//c', False),
    ('{"a":"café \\u00e9"}', True), ('{"Ab":{"aB":[1,{"c":null}]}}', True), ('{}', True),
]


def test_single_object_rule(spark):
    df = spark.createDataFrame([(t, e) for t, e in VALIDITY], "line string, expected boolean")
    got = df.select("line", "expected", is_single_object(strip_ws(F.col("line"))).alias("valid")).collect()
    wrong = [(r.line, r.expected) for r in got if bool(r.valid) != r.expected]
    assert not wrong


def test_typed_reads(spark):
    docs = [
        '{"s":"x","n":12,"t":"2026-03-17T07:54:27.0109+02:00","k":1772859899470}',
        '{"s":5,"n":"0042","t":"2026-03-17T05:54:27Z","k":"n/a"}',
        '{"s":null,"n":"4x","t":"","k":12.5}',
        '{"n":1.0,"t":"1704671998900","c":[{"type":"text","text":"hé"},{"b":1,"a":[2]}]}',
        '{"n":-3,"t":1704671998900,"c":"plain"}',
    ]
    df = spark.createDataFrame([(d,) for d in docs], "j string").select(F.parse_json("j").alias("d"), "j")
    rows = df.select(
        json_string(F.col("d"), "$.s").alias("s"),
        json_int(F.col("d"), "$.n").alias("n"),
        json_timestamp(F.col("d"), "$.t").alias("t"),
        json_key_text(F.col("d"), "k", F.col("j")).alias("k"),
        json_text_of_array(F.col("d"), "$.c").alias("c"),
    ).collect()
    assert [r.s for r in rows] == ["x", "", "", "", ""]
    assert [r.n for r in rows] == [12, 42, 0, 0, -3]
    assert rows[0].t == dt.datetime(2026, 3, 17, 5, 54, 27, 10000)
    assert rows[1].t == dt.datetime(2026, 3, 17, 5, 54, 27)
    assert rows[2].t is None
    assert rows[3].t == rows[4].t == dt.datetime(2024, 1, 7, 23, 59, 58, 900000)
    assert [r.k for r in rows] == ["1772859899470", "n/a", "12.5", "", ""]
    assert rows[3].c == '[{"text":"hé","type":"text"},{"a":[2],"b":1}]'
    assert rows[4].c == "plain" and rows[0].c == ""


def test_number_keys_keep_their_text(spark):
    cases = {
        '{"k":12.50}': "12.50", '{"k":12.5}': "12.5", '{"k" : 1e3 }': "1e3", '{"k":-0}': "-0", '{"k":7}': "7", '{"k":123456789012345678901234567890}': "123456789012345678901234567890",
        # The same name in texts, in nested objects before and after, and as the value of another field.
        r'{"a":"\"k\":1.10 \\","b":{"k":2.20,"c":[{"k":3.30}]},"k":4.40,"d":[[{"k":5.50}]],"e":"k"}': "4.40",
        '{"b":{"k":2.20},"a{":"}","k":null}': "", '{"b":"k","k":"6.60"}': "6.60",
    }
    long = '{"a":"' + r"\n" * 50_000 + '","k":1.50}'
    df = spark.createDataFrame([(c,) for c in [*cases, long]], "j string")
    assert [r[0] for r in df.select(json_key_text(F.parse_json("j"), "k", F.col("j"))).collect()] == [*cases.values(), "1.50"]


@pytest.mark.parametrize("path,project", [
    ("/r/projects/alpha/s.jsonl", "alpha"),
    ("/r/projects/alpha/s/subagents/a.jsonl", "alpha"),
    ("/mnt/projects/archive/.agent/projects/-home-x/s.jsonl", "-home-x"),
    ("/mnt/projects/archive/.agent/history.jsonl", "archive"),
    ("/home/u/.agent/history.jsonl", "/home/u/.agent/history.jsonl"),
    ("/r/projects/c++ lib/s.jsonl", "c++ lib"),
])
def test_project_of_path(spark, path, project):
    row = spark.range(1).select(project_of(F.lit(path)).alias("p"), session_of_file(F.lit(path)).alias("s")).first()
    assert row.p == project


def test_measures(spark):
    row = spark.range(1).select(
        percent_half_even(F.lit(1).cast("bigint"), F.lit(15).cast("bigint")).alias("a"),
        percent_half_even(F.lit(0).cast("bigint"), F.lit(0).cast("bigint")).alias("b"),
        percent_half_even(F.lit(3).cast("bigint"), F.lit(5).cast("bigint")).alias("c"),
        percent_half_even(F.lit(2).cast("bigint"), F.lit(1).cast("bigint")).alias("d"),
        whole_seconds_between(
            F.lit(dt.datetime(2024, 1, 7, 23, 59, 58, 900000)), F.lit(dt.datetime(2024, 1, 8, 0, 0, 1, 100000))
        ).alias("e"),
        week_start(F.lit(dt.datetime(2024, 1, 14, 12, 0))).alias("f"),
    ).first()
    assert row.a == 6.2 and row.b == 0.0 and row.c == 37.5 and row.d == 66.7
    assert row.e == 3
    assert row.f == dt.date(2024, 1, 8)
