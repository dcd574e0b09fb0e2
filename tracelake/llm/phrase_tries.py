"""Find the fixed phrases of each language: runs of words that stand together more often than chance.

A phrase can only be frequent if the phrases within it are. So phrases are found by length.
For each length, the frequent phrases one word shorter are packed into double-array tries and
broadcast. A task moves the states of all its text positions through a trie at once, word by
word. A position begins a candidate if the trie accepts its words and those one further on; the
candidate is the accepting state with the next word. Candidates are counted within the task, and
Spark sums the tasks' counts. They are never listed beforehand: joining frequent phrases to get
that list would pair all neighbours of a common word.

Words are known by codes, dense numbers of the frequent words of all languages. Texts are
coded once and read in that form afterwards. A table of words and a trie hold `PART` entries at
most. If there are more, texts are read once for each part, so what is broadcast stays bounded.

Words have A-Z in lower case and stand between blanks and tabs. `.,;:!?` and line breaks end a
piece of text, and phrases never span two pieces.

Defined results: null and empty texts have no words. Repeated rows count as often as they
stand. Texts without a language have the language 'und'. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelake.operators.numbering import number_rows
from tracelake.session import materialize

PART = 500_000
SLICE = 4_000_000  # bytes of text, or coded words, that are worked on at once
BLANK, BREAK = 1, 2

_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = BLANK
_KIND[list(b".,;:!?\n\v\f\r")] = BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Stretches of a column of about `SLICE` bytes, with their starts; one value at least."""
    ends, at = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)), 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE, "right")))
        yield at, texts.slice(at, end - at)
        at = end


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of some texts, which of them begin a piece, and the number of the first word of each text."""
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    kind = _KIND[data]
    inside = kind == 0
    new_text = np.zeros(len(data) + 1, bool)
    new_text[bounds[:-1]] = True
    begins = inside & new_text[:-1]
    begins[1:] |= inside[1:] & ~inside[:-1]
    starts = np.flatnonzero(begins)
    pieces = np.cumsum((kind == BREAK) | new_text[:-1], dtype=np.int32)[starts]
    offsets = np.append(np.cumsum(inside, dtype=np.int64)[starts] - 1, np.count_nonzero(inside))
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[inside]]))
    return words, np.diff(pieces, prepend=-1) != 0, np.searchsorted(starts, bounds)


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
    codes = batch.column("lang").dictionary_encode()
    for k, lang in enumerate(codes.dictionary.to_pylist()):
        yield lang, np.flatnonzero(codes.indices.to_numpy() == k)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, rows in _by_language(batch):
            for _, texts in _slices(batch.column("text").take(pa.array(rows))):
                found = split_words(texts)[0].value_counts()
                words = found.field("values").cast(pa.string())
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words), pa.string()), words, found.field("counts")], names=["lang", "word", "count"])


def _coder(known: pa.Table) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the codes of known words (lang, word, code) to `codes`: 32 bits a word, and a 0 before each piece."""
    tables = {lang: known.filter(pc.equal(known["lang"], lang)) for lang in pc.unique(known["lang"]).to_pylist()}
    words = {lang: t["word"].combine_chunks().cast(pa.large_string()) for lang, t in tables.items()}
    numbers = {lang: np.append(t["code"].to_numpy(), 0).astype(np.int32) for lang, t in tables.items()}

    def code(lang: str, texts: pa.Array) -> list[bytes]:
        found, first, bounds = split_words(texts)
        places = np.arange(len(found)) + np.cumsum(first)
        out = np.zeros(len(found) + np.count_nonzero(first), np.int32)
        if lang in words:
            out[places] = numbers[lang][pc.fill_null(pc.index_in(found, words[lang]), -1).to_numpy(zero_copy_only=False)]
        ends = np.append(places - 1, len(out))[bounds]  # each text's first word begins a piece
        return [out[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, rows in _by_language(batch):
                own = batch.take(pa.array(rows))
                for at, texts in _slices(own.column("text")):
                    before = own.column("codes").slice(at, len(texts)).to_pylist()
                    codes = [a if b is None else np.maximum(np.frombuffer(a, np.int32), np.frombuffer(b, np.int32)).tobytes() for a, b in zip(code(lang, texts), before)]
                    yield pa.RecordBatch.from_arrays([own.column("lang").slice(at, len(texts)), texts, pa.array(codes, pa.binary())], names=["lang", "text", "codes"])

    return run


class DoubleArray:
    """A trie of equally long phrases of word codes, in two arrays.

    Codes are read as bytes, the highest first. State s goes on with byte b to cell
    `base[s] + b` if `check` names s there. Cells are the states; 0 is the root and 1 is dead.
    """

    def __init__(self, phrases: np.ndarray):
        self.digits = max(1, (int(phrases.max(initial=1)).bit_length() + 7) // 8)
        keys = np.stack([(phrases >> 8 * d) & 255 for d in reversed(range(self.digits))], 2).reshape(len(phrases), -1)
        self.base, self.check = np.zeros(256, np.int32), np.full(512, -1, np.int32)
        self.check[:2] = -2  # taken
        rng = np.random.default_rng(0)
        at = np.zeros(len(keys), np.int64)
        for byte in keys.T:
            edges, own = np.unique(at << 8 | byte, return_inverse=True)
            at = self._place(edges >> 8, edges & 255, rng)[own]
        self.number = np.full(len(self.check), -1, np.int32)
        self.number[at] = np.arange(len(at))

    def _place(self, states: np.ndarray, bytes_: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Cells for all children (state, byte) of one level: random places until no two meet."""
        parents, family, sizes = np.unique(states, return_inverse=True, return_counts=True)
        wide = sizes > 8  # large families get 256 cells of their own
        base = np.zeros(len(parents), np.int64)
        start, room = len(self.check), 4 * int(sizes[~wide].sum()) + 256
        base[wide] = start + room + 256 * np.arange(np.count_nonzero(wide))
        self.check = np.append(self.check, np.full(room + 256 * (np.count_nonzero(wide) + 1), -1, np.int32))
        self.base = np.append(self.base, np.zeros(len(self.check) - len(self.base), np.int32))
        self.check[base[family[wide[family]]] + bytes_[wide[family]]] = states[wide[family]]
        left = np.flatnonzero(~wide[family])
        while len(left):
            base[np.unique(family[left])] = rng.integers(start, start + room - 255, len(np.unique(family[left])))
            cells = base[family[left]] + bytes_[left]
            free = self.check[cells] == -1
            claims = np.full(len(self.check), -1, np.int64)
            claims[cells[free]] = family[left][free]
            lost = np.bincount(family[left], ~free | (claims[cells] != family[left]), len(parents)) > 0
            kept = ~lost[family[left]]
            self.check[cells[kept]] = states[left[kept]]
            left = left[~kept]
        self.base[parents] = base
        return base[family] + bytes_

    def accepted(self, codes: np.ndarray, length: int) -> np.ndarray:
        """For each position, the number of the phrase of `length` words that begins there, or -1."""
        out = np.full(len(codes), -1, np.int32)
        places = np.flatnonzero(codes[: len(codes) - length + 1])
        states = np.zeros(len(places), np.int64)
        for word in range(length):
            for digit in reversed(range(self.digits)):
                cells = self.base[states] + ((codes[places + word] >> 8 * digit) & 255)
                alive = self.check[cells] == states
                places, states = places[alive], cells[alive].astype(np.int64)
        out[places] = self.number[states]
        return out


def _longer(shared, length: int, alone: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of candidates: a known phrase of `length` words (its number in the trie) and the code of the next word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = shared.value
        for batch in batches:
            for _, part in _slices(batch.column("codes")):
                codes = np.append(np.frombuffer(b"".join(part.to_pylist()), np.int32), 0)
                known = trie.accepted(codes, length)
                begins = np.flatnonzero((known[:-1] >= 0) & (known[1:] >= 0 if alone else True))
                begins = begins[begins + length < len(codes)]
                after = codes[begins + length]
                keys = (known[begins].astype(np.int64) << 32 | after)[after > 0]
                keys, place = np.unique(keys, return_inverse=True)
                counts = np.bincount(place, minlength=len(keys))
                yield pa.RecordBatch.from_arrays([pa.array(keys >> 32), pa.array(keys & 0xFFFFFFFF), pa.array(counts)], names=["number", "code", "count"])

    return run


def _parts(table: DataFrame, columns: list[str]) -> Iterator[tuple[int, pa.Table]]:
    """The rows of a table numbered from 1 on by `code` or `number`, at most `PART` at a time, with the number before each part."""
    order = columns[-1]
    for start in range(0, table.agg(F.max(order)).first()[0] or 0, PART):
        yield start, table.where(F.col(order).between(start + 1, start + PART)).select(*columns).orderBy(order).toArrow()


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to `longest` words that stand at least `least` times (lang, phrase, size, count), and each language's number of words (lang, n)."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counted = materialize(texts.mapInArrow(_word_counts, "lang string, word string, count bigint").groupBy("lang", "word").agg(F.sum("count").alias("count")))
    words = number_rows(counted.where(F.col("count") >= least), [F.col("lang"), F.col("word")], "code").withColumn("code", F.col("code") + 1)
    words = materialize(words)

    coded = texts.withColumn("codes", F.lit(None).cast("binary"))
    for start, part in _parts(words, ["lang", "word", "code"]):
        coded = coded if start == 0 else materialize(coded)
        coded = coded.mapInArrow(_coder(part), "lang string, text string, codes binary")
    coded = materialize(coded.select("codes").where("codes is not null"))

    level = words.select("lang", F.col("word").alias("phrase"), F.array("code").alias("codes"), F.lit(1).alias("size"), "count", F.col("code").alias("number"))
    levels = [level]
    for size in range(2, longest + 1):
        found = None
        alone = level.where(F.col("number") > PART).isEmpty()
        for start, part in _parts(level, ["codes", "number"]):
            phrases = part["codes"].combine_chunks().flatten().to_numpy().reshape(-1, size - 1)
            shared = spark.sparkContext.broadcast(DoubleArray(phrases))
            counts = coded.mapInArrow(_longer(shared, size - 1, alone), "number bigint, code bigint, count bigint")
            counts = counts.groupBy("number", "code").agg(F.sum("count").alias("count")).where(F.col("count") >= least)
            counts = materialize(counts.withColumn("number", F.col("number") + start + 1))
            shared.unpersist()
            found = counts if found is None else found.unionByName(counts)
        if found is None:
            break
        grown = found.join(level.select("lang", "phrase", "codes", "number"), "number").join(words.select("code", "word"), "code")
        grown = grown.select("lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), F.concat("codes", F.array("code")).alias("codes"), F.lit(size).alias("size"), "count")
        level = number_rows(grown, [F.col("lang"), F.col("phrase")], "number").withColumn("number", F.col("number") + 1)
        level = materialize(level)
        levels.append(level)
    phrases = levels[0]
    for more in levels[1:]:
        phrases = phrases.unionByName(more)
    return phrases.select("lang", "phrase", "size", "count"), counted.groupBy("lang").agg(F.sum("count").alias("n"))


def fixed_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, longest: int = 5, best: int = 2000) -> DataFrame:
    """The `best` phrases of each language, by how much more often they stand than their parts would by chance.

    A phrase of count a, cut into parts of counts l and r, scores floor(1000 * a * n / (l * r))
    in a language of n words; its lowest-scoring cut counts. Phrases that only ever stand
    inside the same longer phrase are left out.
    """
    phrases, totals = frequent_phrases(docs, text, lang, least, longest)
    several = phrases.where("size > 1")
    cuts = several.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.selectExpr("*", "substring_index(phrase, ' ', k) AS head", "substring_index(phrase, ' ', k - size) AS tail")
    heads = phrases.select("lang", F.col("phrase").alias("head"), F.col("count").alias("l"))
    tails = phrases.select("lang", F.col("phrase").alias("tail"), F.col("count").alias("r"))
    cuts = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(totals, "lang")
    exact = "(1000 * cast(count as decimal(18,0)) * cast(n as decimal(15,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))"
    scored = cuts.groupBy("lang", "phrase", F.col("count").alias("a"), "n").agg(F.min(F.struct(F.expr(exact).alias("score"), "k", "l", "r")).alias("cut"))

    inner = "explode(array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size))) AS phrase"
    inner = several.where("size > 2").selectExpr("lang", inner, "count AS a").distinct()
    ranked = scored.join(inner, ["lang", "phrase", "a"], "left_anti").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
