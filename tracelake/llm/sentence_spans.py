"""Remove passages that already stand elsewhere, by runs of consecutive sentences.

Runs of consecutive sentences are hashed and joined over all texts. The first occurrence
of a run (least id, then position) stays; the sentences that any later occurrence covers
are removed. Each sentence begins one run and ends another: the shortest ones that hold
`least` words, however many sentences that takes. They overlap, so a long repeated passage
goes as a whole whatever stands around it, and chance repeats of short sentences stay. A
text with fewer words is one run, which only equal texts have.

Only whole sentences go. Where sentences have 20 words at most, any 50 words in a row hold
12 words of whole ones, so no repeat of that length stays whole. A repeat inside longer
sentences stays, as do the parts of sentences at the ends of a repeated passage. Covered
sentences that can't belong to a repeat of `passage` words stay too, such as a licence line or
a common phrase between short sentences of a text's own (see `long_enough`).

Sentences end at `.`, `!` or `?` before white space and at line breaks. They compare by
what stands between white space, in lower case.

Counts and first occurrences are aggregated before any row moves, and only repeated runs
are joined back. The commonest runs are joined in parts, so the occurrences of a passage
that many texts share never meet in one task.

Defined results: one row for each input row; null and empty texts have no sentences and
stay as they are. Texts that are copies of an earlier one become empty. Texts without an
id come after all others. Rows that share both id and text (or text alone, without an id)
are one text to the rule "first occurrence" and keep rows of their own. All other columns come
back as they are, except for input columns named like the two that are added.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.session import materialize

#: A run is common if it has more than one in COMMON of all repeated occurrences, so fewer than COMMON runs are. Each is joined in PARTS parts.
COMMON = 1000
PARTS = 64
END = re.compile(r"[.!?]+\s+|\n\s*")


def sentences(text: str) -> list[str]:
    """The text cut into sentences; joined again they give the text unchanged."""
    ends = [m.end() for m in END.finditer(text)]
    return [part for a, b in zip([0, *ends], [*ends, len(text)]) if (part := text[a:b])]


def runs(text: str, least: int) -> list[tuple[int, int, int]]:
    """(hash, first sentence, number of sentences) of the shortest runs with `least` words that begin or end at a sentence."""
    split = [part.lower().split() for part in sentences(text)]
    prints = [xxhash.xxh3_64_digest(" ".join(words)) for words in split]
    before = [0]
    for words in split:
        before.append(before[-1] + len(words))
    spans, end, start = set(), 0, 0
    if 0 < before[-1] < least:
        spans.add((0, len(split)))
    for k in range(len(split)):
        while end < len(split) and before[end] - before[k] < least:
            end += 1
        if before[end] - before[k] >= least:
            spans.add((k, end))
        while before[k + 1] - before[start + 1] >= least:
            start += 1
        if before[k + 1] - before[start] >= least:
            spans.add((start, k + 1))
    return [(xxhash.xxh3_64_intdigest(b"".join(prints[a:b])), a, b - a) for a, b in spans]


def _run_rows(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, len(batch), 500)):
                found = [runs(t or "", least) for t in part.column(1).to_pylist()]
                rows = np.array([x for own in found for x in own], np.uint64).reshape(-1, 3).view(np.int64)
                owners = pa.array(np.repeat(np.arange(len(found)), [len(own) for own in found]))
                keys = [part.column(k).take(owners) for k in (0, 2)]
                yield pa.RecordBatch.from_arrays([*keys, *(pa.array(rows[:, k]) for k in range(3))], names=["id", "content", "hash", "start", "size"])

    return read


def long_enough(split: list[str], covered: set[int], passage: int) -> set[int]:
    """The covered sentences that can belong to a repeated passage of `passage` words.

    Such a passage may begin and end within the sentences around a covered stretch, so all
    their words but one count as well. A text that is covered as a whole is a copy.
    """
    if len(covered) == len(split):
        return covered
    words, kept, at = [len(part.split()) for part in split], set(), 0
    while at < len(split):
        end = at
        while end in covered:
            end += 1
        around = (max(words[at - 1] - 1, 0) if at else 0) + (max(words[end] - 1, 0) if end < len(split) else 0)
        if end > at and sum(words[at:end]) + around >= passage:
            kept.update(range(at, end))
        at = end + 1
    return kept


def _without(text: Column, covered: Column, passage: int) -> Column:
    """The text without its repeated passages, given the positions of covered sentences, and how many sentences went."""

    def run(texts: pa.Array, lists: pa.Array) -> pa.Array:
        out = []
        for t, places in zip(texts.to_pylist(), lists.to_pylist()):
            split = sentences(t) if t and places else []
            gone = long_enough(split, set(places or ()), passage) if split else set()
            out.append({"text": "".join(part for k, part in enumerate(split) if k not in gone) if gone else t, "gone": len(gone)})
        return pa.array(out, pa.struct([("text", pa.string()), ("gone", pa.int64())]))

    return F.arrow_udf(run, "text string, gone bigint")(text, covered)


def _joined_in_parts(spans: DataFrame, first: DataFrame) -> DataFrame:
    """`spans` with the `first` occurrence of their run; runs that occur once are left out."""
    total = first.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    parts = F.when(F.col("n") * COMMON > total, PARTS).otherwise(1)
    common = first.where(parts > 1).select("hash", parts.alias("parts"))
    dealt = spans.join(F.broadcast(common), "hash", "left").withColumn("part", F.pmod(F.xxhash64("id", "content", "start"), F.coalesce("parts", F.lit(1))).cast("int"))
    return dealt.join(first.select("hash", "first", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part")), ["hash", "part"])


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", least: int = 12, passage: int = 50) -> DataFrame:
    """`docs` with repeated passages taken out of `text`, and `removed_sentences` and `removed_chars`."""
    kept = [c for c in docs.columns if c not in ("removed_sentences", "removed_chars")]
    content = F.xxhash64(F.col(text))  # tells apart texts whose id is null or repeated
    # The row travels in one column, so that its names can't clash with those used here.
    named = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(id).cast("bigint").alias("id"), F.col(text).alias("text"), content.alias("content"))
    spans = named.select("id", "text", "content").mapInArrow(_run_rows(least), "id bigint, content bigint, hash bigint, start bigint, size bigint")
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "content", "start")
    first = materialize(spans.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first")).where("n > 1"))
    later = _joined_in_parts(spans, first).where(~(F.col("id").eqNullSafe(F.col("first.id")) & (F.col("content") == F.col("first.content")) & (F.col("start") == F.col("first.start"))))
    covered = later.select("id", "content", F.explode(F.sequence("start", F.expr("start + size - 1"))).alias("at")).groupBy("id", "content").agg(F.collect_set("at").alias("covered"))
    covered = covered.withColumnsRenamed({"id": "other_id", "content": "other_content"})
    joined = named.join(covered, F.col("id").eqNullSafe(F.col("other_id")) & (F.col("content") == F.col("other_content")), "left")
    out = joined.select("row", "text", _without(F.col("text"), F.col("covered"), passage).alias("new"))
    columns = [(F.col("new.text") if c == text else F.col(f"row.`{c}`")).alias(c) for c in kept]
    removed = F.coalesce(F.length("text") - F.length("new.text"), F.lit(0)).cast("bigint")
    return out.select(*columns, F.col("new.gone").alias("removed_sentences"), removed.alias("removed_chars"))
