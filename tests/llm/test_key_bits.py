from tracelake.llm.key_bits import with_presence


def test_rows_without_a_partner_are_told_apart(spark):
    keys = spark.createDataFrame([(n,) for n in [*range(0, 2000, 2), None]], "id bigint")
    rows = spark.createDataFrame([(n, "text") for n in [*range(2000), None]], "id bigint, text string")
    found = {r["id"]: r["present"] for r in with_presence(rows, keys, "id").collect()}
    assert len(found) == 2001 and all(present for n, present in found.items() if n is None or n % 2 == 0)
    assert sum(found[n] for n in range(1, 2000, 2)) < 10  # keys may share a bit
    assert not any(r["present"] for r in with_presence(rows, keys.limit(0), "id").collect())
