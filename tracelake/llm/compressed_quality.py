"""Judge the quality of texts by how well they compress with the words of good and of bad ones.

A compressor that may refer to a dictionary of good texts makes good texts smaller than one
with a dictionary of bad texts does, and the other way round. Both dictionaries are raw
passages of labelled texts. A text is compressed in short windows, so that its end counts as
much as its start. The difference of the two sizes over their sum is the text's evidence.

Logistic calibration on other labelled texts turns it into the probability of good quality.
It also knows the sizes over the text's length, since text that repeats itself compresses
well with any dictionary and leaves little evidence.

Training reads a bounded sample: at most `sample` labelled texts of each class, chosen by hash
of their ids. Half of them give `PASSAGES` passages for each dictionary, drawn from all places
of the texts; the other half are for calibration.

Defined results: each row gets a score of its own, also repeated rows. Null and empty texts
get the score that follows from no evidence. If one of the classes has no text to learn from,
all scores are the share of good labels (0.5 without labels). An empty table gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.session import materialize

PASSAGES = 300  # of each class
PASSAGE = 1000  # characters of a passage, and bytes of a window
LEVEL = 9


@dataclass(frozen=True)
class Judge:
    """Dictionaries of bad and good passages, and the weights of the calibration (see `evidence`)."""

    passages: tuple[bytes, bytes]
    weights: tuple[float, ...]


def compressors(passages: tuple[bytes, bytes]) -> list[zstandard.ZstdCompressor]:
    made = []
    for own in passages:
        words = zstandard.ZstdCompressionDict(own, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(dict_data=words, level=LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False))
    return made


def sizes(text: str | None, by: list[zstandard.ZstdCompressor]) -> list[int]:
    """Bytes of the text, and of its windows compressed with each dictionary."""
    data = (text or "").encode()
    windows = [data[k : k + PASSAGE] for k in range(0, len(data), PASSAGE)]
    return [len(data), *(sum(len(one.compress(w)) for w in windows) for one in by)]


def evidence(found: np.ndarray) -> np.ndarray:
    """Inputs of the calibration for rows of `sizes`: constant, difference, and how well the text compresses at all."""
    length, bad, good = np.maximum(found, 1).astype(float).T
    ratio = np.minimum((bad + good) / (2 * length), 1)
    return np.stack([np.ones(len(found)), 20 * (bad - good) / (bad + good), ratio, ratio**2], 1)


def calibrate(found: np.ndarray, good: np.ndarray, ridge: float = 0.01) -> tuple[float, ...]:
    """Weights of a logistic regression, by Newton's method."""
    x, weights = evidence(found), np.zeros(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (good - p) - ridge * weights
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(4), slope)
        weights = weights + step
        if np.abs(step).max() < 1e-9:
            break
    return tuple(map(float, weights))


def _sizes_column(text: Column, passages: tuple[bytes, bytes]) -> Column:
    kept: list[zstandard.ZstdCompressor] = []  # made once for each Python worker

    def run(texts: pa.Array) -> pa.Array:
        kept.extend([] if kept else compressors(passages))
        return pa.array([sizes(t.as_py(), kept) for t in texts], pa.list_(pa.int64()))

    return F.arrow_udf(run, "array<bigint>")(text)


def score_column(text: Column, judge: Judge | float) -> Column:
    """The probability that each text is of good quality."""
    if isinstance(judge, float):
        return F.lit(judge)
    kept: list[zstandard.ZstdCompressor] = []

    def run(texts: pa.Array) -> pa.Array:
        kept.extend([] if kept else compressors(judge.passages))
        found = np.array([sizes(t.as_py(), kept) for t in texts], np.int64).reshape(-1, 3)
        return pa.array(1 / (1 + np.exp(-np.clip(evidence(found) @ np.array(judge.weights), -30, 30))))

    return F.arrow_udf(run, "double")(text)


def train_on(labels: DataFrame, docs: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality", sample: int = 4000) -> Judge | float:
    """Learn from labelled texts (1: good, 0: bad); without texts of both classes, the share of good labels."""
    place = F.xxhash64(F.col(id), F.lit("quality"))
    usable = labels.where(F.col(id).isNotNull()).select(F.col(id), F.col(label).cast("int").alias("good"), place.alias("place"))
    parts = [usable.where(F.col("good") == own).orderBy("place", id).limit(sample) for own in (0, 1)]
    chosen = materialize(parts[0].union(parts[1]))  # 2 * `sample` ids at most
    known = materialize(docs.select(id, F.col(text).alias("text")).join(F.broadcast(chosen), id).where("text <> ''"))

    starts = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / PASSAGE).cast("int"))
    passages = known.where("place % 2 = 0").select("good", "place", "text", F.explode(starts).alias("at"))
    passages = passages.select("good", F.xxhash64("place", "at").alias("order"), F.substring("text", F.col("at") * PASSAGE + 1, F.lit(PASSAGE)).alias("passage"))
    words = [[r["passage"] for r in passages.where(F.col("good") == own).orderBy("order", "passage").limit(PASSAGES).collect()] for own in (0, 1)]
    found = []
    if all(words):
        joined = tuple("\n".join(own).encode() for own in words)
        found = known.where("place % 2 <> 0").select("good", _sizes_column(F.col("text"), joined).alias("sizes")).collect()
    good = np.array([r["good"] for r in found], float)
    if len(set(good)) < 2:
        share = labels.agg(F.avg(F.col(label).cast("double"))).first()[0]
        return 0.5 if share is None else float(share)
    return Judge(joined, calibrate(np.array([r["sizes"] for r in found]), good))
