"""Record keys and keyed deduplication: the newest copy of each record wins.

Deduplication is a grouped `max_by`, not a window. Its partial aggregate keeps one
candidate per key in every map task before the shuffle, so a key that holds a
large share of all rows (records without key fields) is combined map-side
instead of being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions.jsontext import json_key_text

KEY_TEXTS = ["session_id", "ts_text", "uuid"]
LOSSLESS = "lossless"
TRIPLE = "triple"

# Winner order: latest written_at, then greatest path, then greatest line_no.
WINNER_ORDER = ["written_at", "path", "line_no"]


def with_key_texts(valid: DataFrame) -> DataFrame:
    """Add the key texts of top-level sessionId, timestamp and uuid."""
    doc = F.col("doc")
    return valid.select(
        "*",
        json_key_text(doc, "sessionId", F.col("text")).alias("session_id"),
        json_key_text(doc, "timestamp", F.col("text")).alias("ts_text"),
        json_key_text(doc, "uuid", F.col("text")).alias("uuid"),
    )


def key_columns(key: str) -> list[Column]:
    """Grouping columns of a record key.

    'triple' is the three key texts. 'lossless' also keys a record without uuid
    on its file and a hash of its text, so keyless records of different files
    or texts stay apart.
    """
    triple = [F.col(c) for c in KEY_TEXTS]
    if key == TRIPLE:
        return triple
    if key != LOSSLESS:
        raise ValueError(f"unknown key {key!r}")
    keyless = F.col("uuid") == ""
    return triple + [
        F.when(keyless, F.col("path")).alias("_kpath"),
        F.when(keyless, F.sha2(F.col("text"), 256)).alias("_ktext"),
    ]


def latest_per_key(
    keyed: DataFrame, key: str = LOSSLESS, carry: list[str] | None = None, order: list[str] | None = None
) -> DataFrame:
    """One row per record key: the carried columns of the copy that sorts last by `order`."""
    order = order or WINNER_ORDER
    carry = carry or [c for c in keyed.columns if c not in KEY_TEXTS]
    winner = F.max_by(F.struct(*[F.col(c) for c in carry]), F.struct(*[F.col(c) for c in order]))
    grouped = keyed.groupBy(*key_columns(key)).agg(winner.alias("_w"))
    return grouped.select(*KEY_TEXTS, *[F.col(f"_w.{c}").alias(c) for c in carry])


def dedup_latest(valid: DataFrame, key: str = LOSSLESS) -> DataFrame:
    """The deduplicated records: path, line_no, the key texts and data (the stripped line)."""
    keyed = with_key_texts(valid)
    deduped = latest_per_key(keyed, key, carry=["written_at", "path", "line_no", "text"])
    return deduped.select("path", "line_no", *KEY_TEXTS, F.col("text").alias("data"))


def duplicate_keys(valid: DataFrame) -> DataFrame:
    """Record keys (triple form) held by two or more lines, with how the copies differ."""
    keyed = with_key_texts(valid)
    per_key = keyed.groupBy(*KEY_TEXTS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("path").alias("files"),
        F.count_distinct(F.sha2(F.col("text"), 256)).alias("variants"),
    )
    return per_key.filter(F.col("copies") >= 2).select(
        *KEY_TEXTS, "copies", "files", "variants", (F.col("uuid") == "").alias("keyless")
    )
