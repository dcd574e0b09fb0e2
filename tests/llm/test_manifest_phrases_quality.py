"""Dataset manifest, phrases and compression scores against plain versions, on made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracelake.llm import compressed_quality, hash_tree, phrase_tries

DOCS = "doc_id bigint, text string, source string, lang string, proof int, at int"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][k : k + 3]) for k in range(0, len(levels[-1]), 3)])
    return levels


def _siblings(levels, at):
    found = ""
    for level in levels[:-1]:
        run = at - at % 3
        found += "".join(level[run:at] + level[at + 1 : run + 3])
        at //= 3
    return found


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 2, "": 3, "a": 9, "é": 10, "b": 244, "c": 730}])
def test_manifest_equals_plain_tree(spark, sizes):
    # Columns named like those of the tree must not disturb it.
    rows = [(n if n else None, f"text {n}" if n % 5 else None, source, "en", 1, 2) for source, size in sizes.items() for n in range(size)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("leaf", hash_tree.row_digest("doc_id", "text"))
    found = hash_tree.prove_rows(docs).withColumn("folded", hash_tree.folded(F.col("leaf"), F.col("proof"))).withColumn("beside", hash_tree.siblings(F.col("proof")))
    found = {(r["source"], r["doc_id"]): r for r in found.collect()}
    assert len(found) == len(rows)

    def digest(n, text):
        return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (n, text)])

    names = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {source: _tree([digest(r[0], r[1]) for r in rows if r[2] == source]) for source in names}
    top = _tree([trees[source][-1][0] for source in names])
    for k, source in enumerate(names):
        for n in range(sizes[source]):
            r = found[source, n or None]
            assert (r["leaf"], r["subroot"], r["root"]) == (trees[source][0][n], trees[source][-1][0], top[-1][0])
            assert r["folded"] == r["root"] and r["beside"] == _siblings(trees[source], n) + _siblings(top, k) and r["at"] == 2


def test_manifest_of_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "x", "a", "en", 1, 2)] * 5, DOCS).withColumn("leaf", hash_tree.row_digest("doc_id", "text"))
    proved = hash_tree.prove_rows(docs).withColumn("folded", hash_tree.folded(F.col("leaf"), F.col("proof"))).collect()
    assert len(proved) == 5 and all(r["folded"] == r["root"] for r in proved)
    assert hash_tree.prove_rows(docs.limit(0)).count() == 0


def _plain_phrases(rows, least):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[k : k + n]) for n in range(1, 6) for k in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inner = {p[k : k + n] for p, a in frequent.items() for n in range(2, len(p)) for k in range(len(p) - n + 1) if own[p[k : k + n]] == a}
        for p, a in frequent.items():
            if p not in inner:
                score, _, left, right = min((1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                out.append((lang, " ".join(p), a, left, right, totals[lang], score))
    return sorted(out)


@pytest.mark.parametrize("part", [500_000, 7])
def test_phrases_equal_plain_counts(spark, monkeypatch, part):
    monkeypatch.setattr(phrase_tries, "PART", part)
    rng = random.Random(5)
    words = ["of", "the", "Straße", "ÉTÉ", "x\x1cy", "new york", "as soon as possible", "a"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", "\t ", ", ", "\n"]) for _ in range(rng.randint(0, 60))), rng.choice(["en", "de", None])) for _ in range(40)]
    rows += [(None, "en"), ("", None), (" . ", "fr"), ("the of " * 3000, "de")]
    found = phrase_tries.fixed_phrases(spark.createDataFrame(rows, "text string, lang string"), least=4).drop("rank").collect()
    assert sorted(map(tuple, found)) == _plain_phrases(rows, 4)


def test_phrases_of_empty_table(spark):
    assert phrase_tries.fixed_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_double_array_accepts_its_phrases_only():
    rng = np.random.default_rng(1)
    phrases = np.unique(rng.integers(1, 3000, (4000, 2)) ** 2 % 70_000 + 1, axis=0)
    trie = phrase_tries.DoubleArray(phrases)
    codes = np.append(np.concatenate([phrases.ravel(), rng.integers(0, 70_000, 5000)]), 0).astype(np.int32)
    known = {tuple(p): k for k, p in enumerate(phrases.tolist())}
    expected = [known.get(tuple(pair), -1) for pair in zip(codes[:-1].tolist(), codes[1:].tolist())] + [-1]
    assert trie.accepted(codes, 2).tolist() == expected


def test_compression_tells_held_out_texts_apart(spark):
    rng = random.Random(2)
    good, bad = [["".join(rng.choice(letters) for _ in range(6)) for _ in range(60)] for letters in ("abcdefgh", "stuvwxyz")]
    rows = [(n, " ".join(rng.choice(bad if n % 3 == 0 else good) for _ in range(rng.randint(5, 400)))) for n in range(300)]
    docs = spark.createDataFrame([*rows, (None, "x"), (1000, None), (1001, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(n, int(n % 3 > 0)) for n in range(200)] + [(None, 1), (5000, 0)], "doc_id bigint, quality int")
    judge = compressed_quality.train_on(labels, docs)
    scores = {r["doc_id"]: r["score"] for r in docs.select("doc_id", compressed_quality.score_column(F.col("text"), judge).alias("score")).collect()}
    assert len(scores) == 303 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[n] >= 0.5) == (n % 3 > 0) for n in range(200, 300)) >= 97
    assert scores[1000] == scores[1001]
    assert compressed_quality.train_on(labels.where("quality = 1"), docs) == 1.0
    assert compressed_quality.train_on(labels.limit(0), docs.limit(0)) == 0.5
