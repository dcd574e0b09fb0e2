"""Stages of the corpus pipeline on small made-up rows."""

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_token_ids_keep_the_order_of_the_mix(spark, tmp_path):
    # Later files are larger, and Spark reads the largest first.
    rows = [(n, "word " * (1 + n * n), "en", "web", 0) for n in range(60)]
    spark.createDataFrame(rows, DOCS).repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{tmp_path}/mix")
    encoded = corpus_pipeline.encode_texts(spark, spark.read.parquet(f"{tmp_path}/mix"), "")
    encoded.write.parquet(f"{tmp_path}/ids")
    found = spark.read.parquet(f"{tmp_path}/ids").select("position", "doc_id").collect()
    assert sorted(map(tuple, found)) == [(n, n) for n in range(60)]


def test_a_repeated_id_loses_only_the_copy(spark):
    long, other = (" ".join(f"{c}{n}" for n in range(40)) for c in "ab")
    rows = [(1, long), (2, long + " end"), (2, other), (3, other), (None, long), (None, "alone here"), (4, ""), (5, None)]
    docs = spark.createDataFrame([(n, t, "en", "web", 0) for n, t in rows], DOCS)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").select("doc_id", "text").collect()
    assert set(map(tuple, left)) == {(1, long), (2, other), (None, "alone here"), (4, ""), (5, None)} and len(left) == 5


def test_documents_alone_in_their_group_are_not_shuffled(spark):
    rows = [(n, " ".join(f"w{n}x{k}" for k in range(30)), "en", "web", 0) for n in range(50)]
    docs = spark.createDataFrame([*rows, rows[0], (50, *rows[1][1:])], DOCS)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r["doc_id"] for r in left.collect()) == list(range(50))
    plan = left._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lstrip().startswith("Union")  # of the documents left in place and those that were compared
