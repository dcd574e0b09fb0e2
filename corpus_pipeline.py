"""Prepare a corpus for training: quality rules, near duplicates, secrets, source mix, token ids.

Each stage takes and returns the columns of `documents`; the last returns token ids and
each document's position in the mix. A stage's result is written as Parquet and read again
as the input of the next, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelake.llm import jaccard_join, piece_codec, quality_outliers, secret_ledger, source_mix
from tracelake.llm.key_bits import with_presence
from tracelake.llm.queries import MODEL_FILE
from tracelake.session import materialize, work_dir


def _columns(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in docs.columns]


def _packed(docs: DataFrame) -> DataFrame:
    """Each document as one column `doc`, with `row`, a hash that tells it apart by all that it holds; so rows without an id can be joined as well."""
    return docs.select(F.struct(*_columns(docs)).alias("doc"), F.xxhash64(*_columns(docs)).alias("row"))


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    known = _packed(docs)
    judged = quality_outliers.judge_quality(known.select("row", "doc.text", "doc.lang", "doc.source"))
    rejected = judged.where(~F.col("kept")).select("row").distinct()
    return known.join(rejected, "row", "left_anti").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    known = _packed(docs)  # ids may be missing or repeated
    found = jaccard_join.near_duplicates(known.select("row", "doc.text"), id="row")
    groups = materialize(found.groupBy("row", "component_id").agg(F.count(F.lit(1)).alias("copies")))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    first = materialize(groups.join(known.select("row", "doc.doc_id").distinct(), "row").groupBy("component_id").agg(F.min(place).alias("first")).select("first.row"))
    # Most documents are the only one of their group. They stay where they are; only the others are shuffled.
    doubtful = groups.where("copies > 1").select("row").union(groups.join(first, "row", "left_anti").select("row"))
    judged = with_presence(known, doubtful, "row", "doubtful")
    chosen = judged.where("doubtful").join(first, "row", "left_semi").dropDuplicates(["row"])
    return judged.where("not doubtful").union(chosen.select(*judged.columns)).select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret replaced by a mark."""
    found = secret_ledger.find_secrets(docs, work_dir(spark, "secret-ledger"))
    clean = secret_ledger.redact(F.col("text"), F.col("secrets"))
    return found.withColumn("text", clean).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*_columns(docs))


def interleave_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in the order in which training should read them."""
    mixed = source_mix.mix_sources(docs, size=F.length("text").cast("bigint"))
    return mixed.repartitionByRange("mix_slot", "mix_start").sortWithinPartitions("mix_slot", "mix_start").select(*_columns(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and `position`, its place in the mix from 0 on; sorted by it.

    The mix is the order of the rows in the Parquet files of `docs`. Spark reads files in an order
    of its own, so places come from the files' names and row numbers.
    """
    model = piece_codec.read_model(spark, f"file://{os.environ['TOKENIZER_DIR']}/{MODEL_FILE}")
    rows = docs.select("doc_id", "lang", "source", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("at"))
    before = Window.orderBy(F.length("file"), "file").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    starts = rows.groupBy("file").agg(F.count(F.lit(1)).alias("n")).select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    placed = rows.join(F.broadcast(starts), "file").withColumn("position", F.col("start") + F.col("at"))
    placed = placed.repartitionByRange("position").sortWithinPartitions("position")
    encoded = placed.select("position", "doc_id", "lang", "source", piece_codec.encode_column(F.coalesce("text", F.lit("")), model).alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", interleave_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
