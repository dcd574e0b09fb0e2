"""Interleave sources so that any stretch of the mix holds them in their target weights.

Pfair scheduling on a line of slots: a source with weight w owns the blocks
0, 1, 2, ...; block j may not start before slot floor(j / w) and must be done by
slot ceil((j + 1) / w). Filling each slot with the released block of the earliest
deadline keeps every source less than one block away from its share of the slots
so far.

Weights are whole numbers of slots in a cycle, after which the order repeats. So only
one cycle is worked out, by a priority queue with an entry for each source, however
large the input is; each block finds its place by its number within the cycle. A cycle
has at least 500,000 slots and 1,000 for each source, so rounding hardly moves a weight.

Rows of a source are dealt to its blocks in hash order, which also shuffles them.
Their position comes from sums by hash range, never from one sort of a source.

Defined results: every row appears exactly once. When a source has no blocks left,
the others keep their ratios. Rows with the same key are told apart by what they hold.
Weights must be above 0. Null and empty source names
are one source. A null or negative size counts as 0. An empty table gives an empty
mix. Columns of the input named like an output column are replaced.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.session import work_dir

#: A source has STRETCHES stretches of as many hash ranges; sums run over the ranges of a stretch, then over the stretches.
STRETCHES = 256
CYCLE = 500_000
SLOTS_PER_SOURCE = 1000
#: This many blocks of the cycle are stored at a time, and a cycle of no more goes to every task.
PART = 500_000
OUTPUT = ["mix_slot", "mix_start", "mix_block", "mix_release", "mix_deadline"]


def cycle_shares(weights: list[float], slots: int) -> list[int]:
    """How many of about `slots` slots each source gets: its weight's share to within one slot, but at least one."""
    total = sum(weights)
    ends = [0, *(round(slots * end / total) for end in accumulate(weights))]
    return [max(1, end - start) for start, end in zip(ends, ends[1:])]


def schedule(shares: list[int], blocks: list[int]) -> Iterator[tuple[int, int, int, int, int]]:
    """(source, block, slot, release, deadline) of the blocks of one cycle, by slot.

    Source k has `shares[k]` slots of the cycle and `blocks[k]` blocks in all.
    """
    total = sum(shares)
    waiting = [(0, k, 0) for k, n in enumerate(blocks) if n > 0]
    ready: list[tuple[int, int, int, int]] = []
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            release, k, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * total // shares[k]), k, block, release))
        deadline, k, block, release = heapq.heappop(ready)
        yield k, block, slot, release, deadline
        if block + 1 < min(blocks[k], shares[k]):
            heapq.heappush(waiting, ((block + 1) * total // shares[k], k, block + 1))
        slot += 1


def _stored_cycle(totals: DataFrame, weights: dict[str, float] | None, smoothing: float, block: int, slots: int | None) -> tuple[DataFrame, DataFrame, int]:
    """(source, share), the cycle's blocks by source and `turn_block`, and the cycle's length. `totals` has one row per source.

    Without weights a source weighs its size to the power `smoothing`; a source that
    `weights` leaves out gets the least weight in it.
    """
    if weights and min(weights.values()) <= 0:
        raise ValueError("weights must be above 0")
    spark = totals.sparkSession
    sizes = {r["source"]: r["size"] for r in totals.orderBy("source").collect()}
    own = [float(weights.get(s, min(weights.values())) if weights else max(n, 1) ** smoothing) for s, n in sizes.items()]
    shares = cycle_shares(own, slots or max(CYCLE, SLOTS_PER_SOURCE * len(own)))
    names, steps, folder, parts = list(sizes), schedule(shares, [n // block + 1 for n in sizes.values()]), work_dir(spark, "mix"), []
    while (part := list(islice(steps, PART))) or not parts:
        columns = list(zip(*part)) or [()] * 5
        table = {"source": pa.array([names[k] for k in columns[0]], pa.string())}
        table |= {c: pa.array(x, pa.int64()) for c, x in zip(["turn_block", "slot", "release", "deadline"], columns[1:])}
        parts.append(f"{folder}/{len(parts)}")
        spark.createDataFrame(pa.table(table)).coalesce(1).write.parquet(parts[-1])
    stored = spark.read.parquet(*parts)
    by_source = spark.createDataFrame(pa.table({"source": pa.array(names, pa.string()), "share": pa.array(shares, pa.int64())}))
    return by_source, F.broadcast(stored) if len(parts) == 1 else stored, sum(shares)


def _sum_before(order: str | Column, *group: str) -> Column:
    """The sizes of all rows of the group that come before this one."""
    before = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("size").over(before), F.lit(0))


def mix_sources(
    rows: DataFrame, source: str = "source", key: str = "doc_id", size: Column | None = None, weights: dict[str, float] | None = None,
    smoothing: float = 0.5, block: int = 100_000, slots: int | None = None,
) -> DataFrame:
    """`rows` with their place in the mix; order by `mix_slot`, then `mix_start`.

    `size` measures a row (default: 1) and `block` is a block's size in that unit; a
    row belongs to the block in which it starts. `mix_start` is the row's start within
    its source, `mix_block` its block there, `mix_release` and `mix_deadline` the slots
    between which that block may stand. `slots` sets the length of a cycle.
    """
    measure = F.greatest(F.coalesce((F.lit(1) if size is None else size).cast("bigint"), F.lit(0)), F.lit(0))
    kept = [c for c in rows.columns if c not in OUTPUT]
    place = F.xxhash64(F.col(key), F.lit("mix"))
    plain = [F.col(f"`{c}`") for c in kept if not any(t in rows.schema[c].dataType.simpleString() for t in ("map<", "variant"))]  # types that have a hash
    own = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"), measure.alias("size"),
        F.coalesce(F.col(key).cast("string"), F.lit("")).alias("key"), place.alias("place"), F.pmod(place, F.lit(STRETCHES**2)).alias("part"), F.xxhash64(F.lit(0), *plain).alias("tie"),
    )
    sums = own.groupBy("source", "part").agg(F.sum("size").alias("size"))
    sums = sums.withColumn("stretch", F.expr(f"part div {STRETCHES}"))
    stretches = sums.groupBy("source", "stretch").agg(F.sum("size").alias("size"))
    by_source, cycle, length = _stored_cycle(stretches.groupBy("source").agg(F.sum("size").alias("size")), weights, smoothing, int(block), slots)
    stretches = stretches.select("source", "stretch", _sum_before("stretch", "source").alias("first")).join(by_source, "source")
    starts = sums.select("source", "stretch", "part", _sum_before("part", "source", "stretch").alias("offset")).join(stretches, ["source", "stretch"])
    in_order = F.struct("place", "key", "size", "tie")
    placed = own.withColumn("within", _sum_before(in_order, "source", "part")).join(starts, ["source", "part"])
    placed = placed.withColumn("mix_start", F.col("first") + F.col("offset") + F.col("within")).withColumn("mix_block", F.expr(f"mix_start div {int(block)}"))
    placed = placed.withColumns({"turn_block": F.expr("mix_block % share"), "turn": F.expr(f"mix_block div share * {length}L")}).join(cycle, ["source", "turn_block"])
    slot, release, deadline = [(F.col("turn") + F.col(c)).alias(f"mix_{c}") for c in ("slot", "release", "deadline")]
    return placed.select("row.*", slot, "mix_start", "mix_block", release, deadline)
