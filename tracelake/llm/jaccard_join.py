"""Near-duplicate groups: texts linked when their sets of word shingles have a Jaccard similarity of 0.8 or more.

Exact, and without comparing all pairs:

1. Texts with the same set are one class, told by its digest; only one member goes on.
2. Each class files the first of its shingles in inverted lists. The order is the same for all
   sets and has common shingles last (`common_shingles`), so a passage that many texts quote
   makes no candidates of them. Linked sets have so much in common that at least `_slack` + 1
   of the filed ones must meet, so classes with fewer shared ones are done, and the rest drop
   their longest lists (`candidate_lists`).
3. Classes that still meet in a list form candidate groups (connected by lists, not pairs).
4. Inside a group, each set asks which others share T of its shingles (T-occurrence search
   by DivideSkip, `links_within`): its short inverted lists are merged and counted, and the
   few candidates left are looked up in the long ones by binary search. Only links that
   join two parts leave the task. A large group is cut into blocks, and a task takes two:
   first every block meets block 0, which joins most copies of a text. Then only the texts
   outside the largest part so found still meet all others, so the work on a group of
   near copies grows with its size, not with its square.
5. The links' connected components are the result.

Words are runs between white space, with A-Z in lower case; a shingle is five of them, and
a text with fewer words has one shingle of all. Shingles are 64-bit hashes.

Defined results: null and blank texts have no shingles and are linked with nothing. A
null id takes no part in groups of its own but comes back with the group of texts equal to
its own. Rows with the same id are one text to the search. An empty table gives no rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.llm.key_bits import with_presence
from tracelake.session import materialize

WORDS = 5
#: Shingles in a block of texts; a short text counts as one of LEAST.
BLOCK = 2_000_000
LEAST = 1000
#: Tasks over which the texts of one large group are spread when they learn about their group.
SALTS = 64
CACHED_WORDS = 500_000
#: One text in SAMPLED tells which shingles are common: those that OFTEN texts of the sample have, MOST_COMMON at most.
#: This decides only the order in which shingles are filed; links are the same in any order.
SAMPLED = 16
OFTEN = 3
MOST_COMMON = 1_000_000
SIGNATURE = "id bigint, n bigint, digest binary, filed array<bigint>"


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < CACHED_WORDS:
            self[word] = value
        return value


_hashes = _WordHashes()


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def shingles(text: str | None) -> np.ndarray:
    """The sorted set of a text's shingle hashes."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    own = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    size = min(WORDS, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = _mixed(total + own[k : k + len(total)])
    return np.unique(total)


def _least_common(n: int) -> int:
    """How many shingles a set of n must share with any that it is linked with."""
    return -(-4 * n // 5)


def _slack(n: int) -> int:
    return n // 24 + 1


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(k, 1000) for batch in batches for k in range(0, len(batch), 1000))


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _slices(batches):
        found = np.concatenate([np.empty(0, np.uint64), *map(shingles, part.column(0).to_pylist())])
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["shingle"])


def common_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that many texts (id, text) have, in ascending order, and how many of a sample have each."""
    sample = texts.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLED)) == 0).select("text")
    counts = sample.mapInArrow(_shingle_rows, "shingle bigint").groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= OFTEN)
    most = counts.orderBy(F.desc("n"), "shingle").limit(MOST_COMMON).toArrow()
    values = most.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(values)
    return values[order], most.column("n").to_numpy()[order]


def _rare_first(found: np.ndarray, common: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A sorted set of shingles in the order of filing: by how common they are, then by value."""
    if not len(common) or not len(found):
        return found
    spot = np.minimum(np.searchsorted(common, found), len(common) - 1)
    return found[np.argsort(np.where(common[spot] == found, counts[spot], 0), kind="stable")]


def _signer(common: np.ndarray, counts: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            sets = [shingles(t) for t in part.column(1).to_pylist()]
            filed = [_rare_first(s, common, counts)[: len(s) - _least_common(len(s)) + 1 + _slack(len(s))] for s in sets]
            ends = np.cumsum([0, *map(len, filed)])
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*filed, np.empty(0, np.uint64)]).view(np.int64))),
            ], names=["id", "n", "digest", "filed"])

    return sign


def signatures(texts: DataFrame) -> DataFrame:
    """For each of `texts` (id, text): the size n and digest of its set, and the shingles under which it is filed."""
    return texts.mapInArrow(_signer(*common_shingles(texts)), SIGNATURE)


def text_classes(signed: DataFrame) -> DataFrame:
    """One signature for all texts with the same set, under the smallest id."""
    return signed.where("digest is not null and id is not null").groupBy("digest").agg(F.min("id").alias("id"), F.any_value("n").alias("n"), F.any_value("filed").alias("filed"))


def candidate_lists(classes: DataFrame) -> DataFrame:
    """(list, id): the inverted lists in which linked classes must meet, without lists of one."""
    need = F.expr("cast(ceil(0.8 * n) as bigint) div 24 + 2")  # _slack of the smallest partner, plus 1
    filed = classes.select("id", need.cast("int").alias("need"), F.explode("filed").alias("list"))
    shared = filed.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("list"))).where("size > 1")
    own = Window.partitionBy("id")
    ranked = shared.withColumns({"all": F.count(F.lit(1)).over(own), "rank": F.row_number().over(own.orderBy("size", "list"))})
    return ranked.where("rank <= all - need + 1").select("list", "id")


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of a partition by one from each id to the smallest that they reach."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    pairs = [(root(x), x) for x in parent if root(x) != x]
    yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in pairs], pa.int64()) for i in (0, 1)], names=["a", "b"])


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in the edges (a, b): the smallest id that can be reached.

    Edges are contracted within partitions of bounded size first, so that few rounds over all are left.
    """
    stars = edges.select("a", "b").hint("rebalance").mapInArrow(_stars, "a bigint, b bigint")
    edges = stars.repartition("b").mapInArrow(_stars, "a bigint, b bigint")  # now little more than one edge for each id
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct())
    labels = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "id").select("id", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("id").alias("component"), F.col("component").alias("far"))
        after = materialize(lower.join(jump, "component", "left").select("id", "before", F.least("component", "far").alias("component")))
        labels = after.select("id", "component")
        if after.where("before != component").isEmpty():
            return labels


def links_within(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect the linked sets of a group (a spanning forest), by T-occurrence search."""
    order = sorted(range(len(sets)), key=lambda k: len(sets[k]))
    parent = list(range(len(sets)))

    def root(k: int) -> int:
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    sizes = np.array([len(sets[k]) for k in order])
    values, places = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)
    members = np.repeat(np.arange(len(order)), sizes)
    by_value = np.argsort(places, kind="stable")
    lists, starts = members[by_value], np.concatenate([[0], np.cumsum(np.bincount(places, minlength=len(values)))])
    ends, at, found = starts[:-1].copy(), 0, []  # the index grows with the sets that have asked
    for k, size in enumerate(sizes):
        own = places[at : at + size]
        at += size
        lengths = ends[own] - starts[own]
        least = _least_common(int(size))
        if np.count_nonzero(lengths) >= least:
            ranked = own[np.argsort(lengths, kind="stable")]
            # Leave out as many of the longest lists as still lets the short ones tell candidates.
            n_long = int(least / (0.01 * np.log(max(int(lengths.max()), 2)) + 1)) - 1 if least > 1 else 0
            short, long = ranked[: len(ranked) - n_long], ranked[len(ranked) - n_long :]
            seen = np.bincount(np.concatenate([lists[starts[v] : ends[v]] for v in short]), minlength=k)
            candidates = np.flatnonzero(seen >= least - n_long)
            candidates = candidates[sizes[candidates] >= least]
            count = seen[candidates]
            for v in long:
                if not len(candidates):
                    break
                one = lists[starts[v] : ends[v]]
                if len(one):
                    spot = np.searchsorted(one, candidates)
                    count = count + (one[np.minimum(spot, len(one) - 1)] == candidates)
            for c in candidates[100 * count >= 80 * (size + sizes[candidates] - count)]:
                a, b = order[k], order[c]
                if root(a) != root(b):
                    parent[root(a)] = root(b)
                    found.append((a, b))
        ends[own] += 1
    return found


def _group_links(group: pa.Table) -> pa.Table:
    ids = group.column("id").to_pylist()
    found = links_within([shingles(t) for t in group.column("text").to_pylist()])
    return pa.table({"a": pa.array([ids[a] for a, _ in found], pa.int64()), "b": pa.array([ids[b] for _, b in found], pa.int64())})


def _blocks(size: Column) -> Column:
    return F.ceil(size / BLOCK).cast("int")


def _number(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id"), F.greatest(blocks, F.lit(1))).cast("int")


def _spread(groups: DataFrame) -> DataFrame:
    """A row of each group for every salt, so that joining them doesn't bring a large group into one task."""
    return groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))


def _block_links(texts: DataFrame, dealt: DataFrame) -> DataFrame:
    """Links (a, b) between texts whose blocks meet: `dealt` has id, component, block and the blocks from 0 to `last` that it meets."""
    met = dealt.select("id", "component", "block", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("other"))
    placed = met.select("id", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return materialize(texts.join(placed, "id").groupBy("component", "low", "high").applyInArrow(_group_links, "a bigint, b bigint"))


def _links(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Links that connect all linked texts of the candidate groups (id, component, size)."""
    totals = groups.groupBy("component").agg(_blocks(F.sum("size")).alias("blocks")).where("blocks > 1")
    dealt = groups.withColumn("salt", _number(F.lit(SALTS))).join(_spread(totals), ["component", "salt"], "left")
    dealt = dealt.withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("block", _number(F.col("blocks")))
    links = _block_links(texts, dealt.withColumn("last", F.when(F.col("block") == 0, F.col("blocks") - 1).otherwise(0)))
    large = dealt.where("blocks > 2").select("id", "component", "salt", "size")  # with two blocks all have met
    if large.isEmpty():
        return links
    found = components(links).select("id", F.col("component").alias("found"))
    large = large.join(found, "id", "left").withColumn("found", F.coalesce("found", "id"))
    parts = large.groupBy("component", "found").agg(F.sum("size").alias("size"))
    main = parts.groupBy("component").agg(
        F.max_by("found", F.struct("size", "found")).alias("main"), _blocks(F.max("size")).alias("main_blocks"), _blocks(F.sum("size") - F.max("size")).alias("rest"))
    # The rest has the first numbers and meets all blocks; those of the main part meet only the rest.
    inside = F.col("found") == F.col("main")
    again = large.join(_spread(main.where("rest > 0")), ["component", "salt"]).select(
        "id", "component", F.when(inside, F.col("rest") + _number(F.col("main_blocks"))).otherwise(_number(F.col("rest"))).alias("block"),
        F.when(inside, F.col("rest") - 1).otherwise(F.col("rest") + F.col("main_blocks") - 1).alias("last"))
    return links.union(_block_links(texts, again))


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """id, n_shingles and component_id (the smallest id reachable by links) of each row of `docs`."""
    texts = docs.select(F.col(id).cast("bigint").alias("id"), F.col(text).alias("text"))
    signed = materialize(signatures(texts))
    classes = text_classes(signed)
    meeting = materialize(candidate_lists(classes))
    hubs = meeting.groupBy("list").agg(F.min("id").alias("hub"))
    groups = components(meeting.join(hubs, "list").where("id != hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct())

    sized = groups.join(classes.select("id", F.greatest("n", F.lit(LEAST)).alias("size")), "id")
    grouped = with_presence(texts, groups, "id").where("present").drop("present")  # most texts are in no group and need no shuffle
    joined = components(_links(grouped, sized))

    firsts = classes.select("digest", F.col("id").alias("first"))
    known = signed.select("id", "n", "digest").join(firsts, "digest", "left").join(joined.select(F.col("id").alias("first"), "component"), "first", "left")
    return known.select(F.col("id").alias(id), F.col("n").alias("n_shingles"), F.coalesce("component", "first", "id").alias("component_id"))
