"""Each operator of this package over a folder of corpus tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.llm import chat_format, compressed_quality, hamming_search, hash_tree, jaccard_join, phrase_tries, piece_codec, quality_outliers, secret_ledger, sentence_spans, source_mix, toxicity, url_rules
from tracelake.session import work_dir
from tracelake.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id and text of every document, null texts as empty ones."""
    return read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def piece_digests(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Encode every document and decode it again; digests of both tell whether two runs or machines agree."""
    own = piece_codec.read_model(spark, model or f"file://{os.environ['TOKENIZER_DIR']}/{MODEL_FILE}")
    encoded = _texts(spark, folder).select("doc_id", piece_codec.encode_column(F.col("text"), own).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(piece_codec.decode_column(F.col("ids"), own), 256).alias("decoded_sha256"),
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which to read all documents so that sources mix by the square root of their size in characters."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", F.length("text").cast("bigint").alias("chars"))
    return source_mix.mix_sources(docs, size=F.col("chars"))


def document_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document: counts and a digest of the three basic kinds, and all spans.

    With the ledger of an earlier run, only texts that it has not seen are scanned.
    """
    found = secret_ledger.find_secrets(_texts(spark, folder), ledger or work_dir(spark, "secret-ledger")).drop("text")
    basic = ["assign", "access", "hex"]
    kinds = F.transform("secrets", lambda x: x["kind"])
    counts = [(F.size("secrets") - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in basic]
    own = F.filter("secrets", lambda x: x["kind"].isin(basic))
    return found.select("doc_id", *counts, F.sha2(secret_ledger.span_text(own), 256).alias("base_sha256"), secret_ledger.span_text(F.col("secrets")).alias("spans"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each crawled page by its URL."""
    judged = url_rules.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"))
    site_rule = F.when(F.col("pattern").isin([r.pattern for r in url_rules.SITE_RULES]), F.col("pattern"))
    return judged.select("page_id", "host", "path", site_rule.alias("rule"), "verdict", "pattern")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most similar vectors of every vector whose id is divisible by 100."""
    return hamming_search.nearest_vectors(read_table(spark, folder, "embeddings"), F.col("id") % 100 == 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    judged = quality_outliers.judge_quality(docs)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the result."""
    made = chat_format.format_conversations(turns).select("*", chat_format.read_turns(F.col("formatted")).alias("turns"))
    told = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    masked = F.transform("loss_spans", lambda x: F.substring(F.col("formatted"), x["start"].cast("int") + 1, (x["end"] - x["start"]).cast("int")))
    made = made.withColumn("learned", F.array_join(F.transform(masked, chat_format.unescape), ""))
    return made.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"), F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document, or an earlier place in it, already has."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return sentence_spans.remove_repeats(docs)


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return jaccard_join.near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels of a fifth of the documents are held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _texts(spark, folder)
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    network = toxicity.train_on(labels, docs)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score_column(F.col("text"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Sign all documents with one hash, and check each against it after line breaks were lost in half of them."""
    docs = read_table(spark, folder, "documents")
    columns = ["doc_id", "source", "lang", "n_chars"]
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, hash_tree.row_digest(*columns, F.replace("text", F.lit("\n"), F.lit(""))))
    leaf = hash_tree.row_digest(*columns, "text")
    proved = hash_tree.prove_rows(docs.select("doc_id", "source", leaf.alias("leaf"), F.coalesce(altered, leaf).alias("found")))
    root = hash_tree.folded(F.col("found"), F.col("proof"))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(hash_tree.siblings(F.col("proof")), 256).alias("proof_sha256"), root.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def scored_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of good quality of every document; labels of a fifth of the documents are held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _texts(spark, folder)
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", "quality")
    judge = compressed_quality.train_on(labels, docs)
    scored = docs.select("doc_id", held_out.alias("held_out"), compressed_quality.score_column(F.col("text"), judge).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most closely bound phrases of each language."""
    return phrase_tries.fixed_phrases(read_table(spark, folder, "documents").select("lang", "text"))
