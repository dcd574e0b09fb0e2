"""Reject texts whose statistics don't belong to their language and source.

Each text gets a vector of transformed statistics: the square roots of its shares of
symbols and capitals, its shares of repeated lines and repeated passages, and the
logarithm of its mean word length. Short texts are drawn towards the ordinary, as
their shares say little.

For each language and source the centre and spread come from the minimum covariance
determinant: of all subsets with a given share of the texts, the one whose covariance
has the least determinant describes the clean bulk, however odd the rest is. It is
approached by concentration steps: measure all Mahalanobis distances, keep the nearest
share, estimate again. A text beyond `cutoff` standard deviations is rejected.

Sums over groups are the only thing that is gathered, so a source of any size is spread
over all tasks. Groups with fewer than `least` texts are judged with their language's
estimate, and languages with fewer with that of all texts.

Defined results: null texts count as empty, null languages and sources as groups of
their own. Texts without words have no statistics; only the basic rules judge them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.session import materialize

BLANK = r"\x20\x09-\x0D"
WINDOW = 8
STATISTICS = ["symbols", "capitals", "lines", "repeats", "length"]
#: Least standard deviation of a statistic: a clean source may have no symbol at all, yet one symbol is no fault.
FLOOR = 0.06
#: Estimates of up to this many groups (about 300 bytes each) go to every task; more are joined by group and part.
BROADCAST_GROUPS = 50_000
PARTS = 64


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` without its text but with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines and n_capitals.

    n_repeat_words counts the words in runs of eight that occur twice or more in the text.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in counts and c != text]).alias("row")
    df = docs.select(own, F.coalesce(F.col(text), F.lit("")).alias("text"))
    df = df.select(
        "row", F.regexp_extract_all("text", F.lit(f"[^{BLANK}]+"), F.lit(0)).alias("words"),
        F.expr(rf"filter(split(text, '\n', -1), x -> x rlike '[^\\x20\\x09-\\x0D]')").alias("lines"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]", ""))).alias("n_symbols"),
        (F.length("text") - F.length(F.regexp_replace("text", r"\p{Lu}", ""))).alias("n_capitals"),
    )
    df = df.select(
        "row", "n_symbols", "n_capitals", F.size("words").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"),
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"), F.expr("transform(words, w -> xxhash64(w))").alias("hashes"),
    )
    run = f"if(size(hashes) < {WINDOW}, array(), transform(sequence(1, size(hashes) - {WINDOW - 1}), i -> xxhash64(slice(hashes, i, {WINDOW}))))"
    df = df.withColumn("runs", F.expr(run)).drop("hashes")
    # Only texts with a repeated run go on to find where its copies stand.
    df = df.withColumn("sorted", F.expr("if(size(array_distinct(runs)) < size(runs), sort_array(transform(runs, (x, i) -> struct(x as run, i as i))), array())")).drop("runs")
    again = "filter(sorted, (x, i) -> (i > 0 and sorted[i - 1].run = x.run) or (i < size(sorted) - 1 and sorted[i + 1].run = x.run))"
    df = df.withColumn("starts", F.expr(f"sort_array(transform({again}, x -> x.i))")).drop("sorted")
    covered = f"aggregate(starts, struct(0L as n, -{WINDOW} as last), (a, s) -> struct(a.n + least({WINDOW}, s - a.last) as n, s as last), a -> a.n)"
    df = df.withColumn("n_repeat_words", F.expr(covered))
    return df.select("row.*", *[F.col(c).cast("bigint").alias(c) for c in counts])


def _statistics() -> list[Column]:
    return [
        F.sqrt(F.col("n_symbols") / (F.col("word_chars") + 100)).alias("symbols"), F.sqrt(F.col("n_capitals") / (F.col("word_chars") + 100)).alias("capitals"),
        (F.col("n_dup_lines") / (F.col("n_lines") + 10)).alias("lines"), (F.col("n_repeat_words") / (F.col("n_words") + 100)).alias("repeats"),
        F.log((F.col("word_chars") + 100) / (F.col("n_words") + 20)).alias("length"),
    ]


def _join_groups(rows: DataFrame, table: DataFrame, key: str, few: bool, how: str = "inner") -> DataFrame:
    """Join rows with a table of one row for each group. No group goes to one task, not even that of all texts."""
    if few:
        return rows.join(F.broadcast(table), key, how)
    parts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(PARTS - 1).cast("bigint")))
    return rows.join(table.withColumn("part", parts), [key, "part"], how)


def _estimate(rows: DataFrame) -> DataFrame:
    """Per group: mean vector and Cholesky factor of the covariance, from sums alone."""
    p = len(STATISTICS)
    means = [F.avg(c).alias(f"m{i}") for i, c in enumerate(STATISTICS)]
    products = [F.covar_pop(STATISTICS[i], STATISTICS[j]).alias(f"c{i}{j}") for i in range(p) for j in range(i + 1)]
    return _factor(rows.groupBy("group").agg(*means, *products))


def _factor(estimates: DataFrame) -> DataFrame:
    """Replace the covariance by its Cholesky factor l (covariance = l * l')."""
    p = len(STATISTICS)
    for i in range(p):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") + (FLOOR**2 if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            estimates = estimates.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(FLOOR**2 / 100))) if i == j else rest / F.col(f"l{j}{j}"))
    return estimates.drop(*[f"c{i}{j}" for i in range(p) for j in range(i + 1)])


def _measured(rows: DataFrame) -> DataFrame:
    """`rows`, joined with their group's estimate, with the squared Mahalanobis distance as `distance`."""
    own, total = rows, F.lit(0.0)
    for i, c in enumerate(STATISTICS):
        rest = F.col(c) - F.col(f"m{i}")
        for k in range(i):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"y{k}")
        own, total = own.withColumn(f"y{i}", rest / F.col(f"l{i}{i}")), total + F.col(f"y{i}") * F.col(f"y{i}")
    return own.withColumn("distance", total).drop(*[f"{x}{i}" for i in range(len(STATISTICS)) for x in "my"], *[f"l{i}{k}" for i in range(len(STATISTICS)) for k in range(i + 1)])


def _bulk(rows: DataFrame, share: float, steps: int, least: int) -> DataFrame:
    """The estimate of each group after `steps` concentration steps; groups with fewer than `least` rows have none."""
    medians = rows.groupBy("group").agg(F.count(F.lit(1)).alias("n"), *[F.percentile_approx(c, 0.5, 1000).alias(f"m{i}") for i, c in enumerate(STATISTICS)])
    p = len(STATISTICS)
    plain = [F.lit(FLOOR if i == k else 0.0).alias(f"l{i}{k}") for i in range(p) for k in range(i + 1)]
    current = materialize(medians.where((F.col("n") >= least) | (F.col("group.level") == 0)).select("*", *plain).drop("n"))  # a row for each group
    few = current.count() <= BROADCAST_GROUPS
    for _ in range(steps):
        measured = _measured(_join_groups(rows, current, "group", few))
        near = measured.groupBy("group").agg(F.percentile_approx("distance", share, 1000).alias("within"))
        current = materialize(_estimate(_join_groups(measured, near, "group", few).where(F.col("distance") <= F.col("within"))))
    return current


def judge_quality(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", share: float = 0.75, steps: int = 4, cutoff: float = 6.0, least: int = 50) -> DataFrame:
    """`docs` without the text, with its counts, base_failed, distance (null without words) and kept.

    base_failed: fewer than 20 words, or over 30 % of them in repeated runs. A text is kept if
    it passes that and lies within `cutoff` of its group's centre. Input columns with these
    names are replaced.
    """
    counted = materialize(text_counts(docs.drop("base_failed", "distance", "kept"), text))  # small rows; the steps below read them again and again
    given = F.struct(*[F.col(f"`{c}`") for c in counted.columns]).alias("row")
    levels = [(2, F.col(lang), F.col(source)), (1, F.col(lang), F.lit(None)), (0, F.lit(None), F.lit(None))]
    groups = [
        F.struct(F.lit(level).alias("level"), F.coalesce(F.concat(F.lit("="), a), F.lit("")).alias("lang"), F.coalesce(F.concat(F.lit("="), b), F.lit("")).alias("source"))
        for level, a, b in levels
    ]
    rows = counted.select(given, F.array(*groups).alias("groups"), (F.monotonically_increasing_id() % PARTS).alias("part"), *_statistics())
    bulk = materialize(_bulk(rows.where("row.n_words > 0").select(F.explode("groups").alias("group"), "part", *STATISTICS), share, steps, least))
    few = bulk.count() <= BROADCAST_GROUPS
    # The narrowest group that has an estimate judges the text.
    known = [bulk.select(F.col("group").alias(f"group{level}"), F.struct(*[c for c in bulk.columns if c != "group"]).alias(f"bulk{level}")) for level in (2, 1, 0)]
    for at, own in enumerate(known):
        rows = _join_groups(rows.withColumn(own.columns[0], F.col("groups")[at]), own, own.columns[0], few, "left")
    measured = _measured(rows.select("row", *STATISTICS, F.coalesce("bulk2", "bulk1", "bulk0").alias("bulk")).select("row", *STATISTICS, "bulk.*"))
    # The nearest part of a normal cloud is narrower than the whole.
    judged = measured.select("row.*", F.when(F.col("row.n_words") > 0, F.sqrt(F.col("distance") / _consistency(share))).alias("distance"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(*counted.columns, failed.alias("base_failed"), "distance", (~failed & F.coalesce(F.col("distance") <= cutoff, F.lit(False))).alias("kept"))


def _consistency(share: float) -> float:
    """What the covariance of the nearest `share` of a normal cloud must be multiplied by to give that of all of it."""
    p = len(STATISTICS)

    def below(x: float, k: int) -> float:  # chi-squared distribution function
        term = total = 1 / (k / 2)
        for n in range(1, 300):
            term *= x / 2 / (k / 2 + n)
            total += term
        return total * math.exp(-x / 2 + k / 2 * math.log(x / 2) - math.lgamma(k / 2))

    low, high = 1e-6, 200.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if below(mid, p) < share else (low, mid)
    return share / below(low, p + 2)
