"""Full-text search over sessions by a stored word index.

    <index>/postings   how often a word stands in a message, partitioned by a hash of the word
                       and sorted by it, so a search reads only what its words need
    <index>/sessions   the sessions that have messages

A word is a longest run of letters, marks and decimal digits, in lower case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

col = F.col

WORD = r"[\p{L}\p{M}\p{Nd}]+"
BUCKETS = 64
FOUND = "session_id string, hits bigint, messages bigint, last_ts timestamp, score double"


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def counted_words(messages: DataFrame) -> DataFrame:
    """One row per message and word, with how often it stands there.

    The words of a message are sorted, and the distance from a word's first place to that of the
    next word is its count. So no task keeps a table of the words of all its messages.
    """
    by_place = messages.select("session_id", "pos", "ts", F.array_sort(words_of(col("text"))).alias("words"))
    is_first = lambda word, place: (place == 0) | (word != F.get("words", place - 1))
    marked = F.transform("words", lambda word, place: F.when(is_first(word, place), F.struct(word.alias("word"), place.alias("place"))))
    firsts = by_place.select("session_id", "pos", "ts", F.size("words").alias("size"), F.filter(marked, lambda mark: mark.isNotNull()).alias("firsts"))
    counted = F.transform("firsts", lambda own, k: F.struct(own["word"].alias("word"), (F.coalesce(F.get("firsts", k + 1)["place"], "size") - own["place"]).cast("bigint").alias("n")))
    return firsts.select("session_id", "pos", "ts", F.inline(counted))


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def write_word_index(messages: DataFrame, index: str) -> None:
    """Index messages (session_id, pos, ts, text), in place of what the index had before."""
    postings = counted_words(messages).withColumn("bucket", _bucket(col("word")))
    order = ["bucket", "word", "session_id", "pos"]  # ranges also split the messages of a common word
    postings.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").partitionBy("bucket").parquet(f"{index}/postings")
    messages.select("session_id").distinct().write.mode("overwrite").parquet(f"{index}/sessions")


def search_sessions(spark: SparkSession, index: str, query: str) -> DataFrame:
    """Sessions that hold every word of `query`: hits, the messages with hits, the latest time among them, and a score.

    The score adds up, for each word, its occurrences times the logarithm of how rare it is
    among sessions.
    """
    words = spark.range(1).select(F.array_sort(F.array_distinct(words_of(F.lit(query)))).alias("words")).first()["words"]
    if not words:
        return spark.createDataFrame([], FOUND)
    buckets = [r["b"] for r in spark.createDataFrame([(w,) for w in words], "word string").select(_bucket(col("word")).alias("b")).collect()]
    postings = spark.read.parquet(f"{index}/postings").where(col("bucket").isin(buckets) & col("word").isin(words))
    counts = [F.sum(F.when(col("word") == w, col("n"))).alias(f"n{k}") for k, w in enumerate(words)]
    per_session = postings.groupBy("session_id").agg(*counts, F.count_distinct("pos").alias("messages"), F.max("ts").alias("last_ts"))
    own = [col(f"n{k}") for k in range(len(words))]
    holding = per_session.agg(*[F.count(c) for c in own]).first()
    sessions = spark.read.parquet(f"{index}/sessions").count()
    score = sum((c * F.log(F.lit(sessions / max(n, 1))) for c, n in zip(own, holding)), F.lit(0.0))
    return per_session.dropna(subset=[f"n{k}" for k in range(len(words))]).select(
        "session_id", sum(own[1:], own[0]).alias("hits"), "messages", "last_ts", score.alias("score")).orderBy(col("score").desc(), "session_id")
