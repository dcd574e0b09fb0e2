"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is a list of 16-bit segments. The index files each code under the value of
every segment. A search looks up, segment by segment, the values at distance 0 from
its own, then 1, 2 and so on. Once all values up to radius r are done in each of m
segments, any code not met yet differs by more than r bits in every segment, hence by
m * (r + 1) bits or more. A query is settled when its k-th verified distance lies below
that, which proves that nothing is missing. Only unsettled queries go on.

Equal codes are one entry of the index with their smallest ids, so a vector that a
third of all rows share costs no more than another. Ties go to the smaller id.

Defined results: rows with a null or empty vector, or with a null in it, neither ask
nor answer. Fewer than k other rows give fewer neighbours. Repeated ids count once
for each distinct vector. Vectors of different lengths are never neighbours.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.operators.numbering import number_rows
from tracelake.session import materialize

SEGMENT = 16
QUERIES_AT_ONCE = 20_000
ROWS_AT_ONCE = 1000


def sign_code(vector: Column) -> Column:
    """One bit for each dimension (1: above zero), as 16-bit integers."""
    bits = F.transform(vector, lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1), (i % SEGMENT).cast("int"))).otherwise(F.lit(0)))
    starts = F.sequence(F.lit(0), F.ceil(F.size(vector) / SEGMENT).cast("int") - 1)
    return F.transform(starts, lambda s: F.aggregate(F.slice(bits, s * SEGMENT + 1, F.lit(SEGMENT)), F.lit(0), lambda a, b: a + b))


def _distance(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)


def nearest_codes(codes: DataFrame, asks: Column, k: int = 10) -> DataFrame:
    """The k nearest rows of each row of `codes` (id, code) for which `asks` holds, itself left out.

    Returns query_id, position (from 1), neighbor_id and distance in bits.
    """
    spark = codes.sparkSession
    rows = codes.where(F.col("id").isNotNull() & F.col("code").isNotNull()).select("id", "code").distinct()
    first = Window.partitionBy("code").orderBy("id")
    # k + 1 ids are enough: a query may be one of them.
    entries = materialize(
        rows.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= k + 1).groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )
    queries = materialize(rows.where(asks).select(F.col("id").alias("query_id"), F.col("code").alias("asked"), F.lit(0).alias("radius")))
    index = entries.select("code", "ids", F.posexplode("code").alias("segment", "value"))
    # The values at each distance from 0: 65,536 rows, whatever the input.
    masks = spark.range(1 << SEGMENT).select(F.col("id").cast("int").alias("mask"), F.bit_count("id").alias("radius"))
    best = Window.partitionBy("query_id").orderBy("distance", "neighbor_id")

    open_queries, found, results = queries, None, []
    for radius in range(SEGMENT + 1):
        values = open_queries.select("query_id", "asked", "radius", F.posexplode("asked").alias("segment", "own"))
        values = values.join(F.broadcast(masks), "radius").withColumn("value", F.col("own").bitwiseXOR(F.col("mask")))
        met = values.join(index, ["segment", "value"]).where(F.size("asked") == F.size("code"))
        met = met.select("query_id", _distance("asked", "code").alias("distance"), F.explode("ids").alias("neighbor_id"), F.size("asked").alias("segments"))
        met = met.where(F.col("neighbor_id") != F.col("query_id"))
        if found is not None:
            met = met.unionByName(found.join(open_queries.select("query_id"), "query_id"))
        ranked = met.distinct().withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
        found = materialize(ranked)
        done = found.where((F.col("position") == k) & (F.col("distance") < F.col("segments") * (radius + 1))).select("query_id")
        results.append(found.join(done, "query_id") if radius < SEGMENT else found)
        found = found.drop("position")
        open_queries = materialize(open_queries.join(done, "query_id", "left_anti").withColumn("radius", F.col("radius") + 1))
        if open_queries.isEmpty():
            break
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out.select("query_id", "position", "neighbor_id", F.col("distance").cast("bigint").alias("distance"))


def _unit(vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Vectors of length 1 (or 0) for each number of dimensions, with their places in the column."""
    rows, sizes = vectors.to_pylist(), pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out = {}
    for size in np.unique(sizes):
        places = np.flatnonzero(sizes == size)
        own = np.array([rows[p] for p in places], np.float64)
        norms = np.linalg.norm(own, axis=1, keepdims=True)
        out[int(size)] = places, own / np.where(norms > 0, norms, 1)
    return out


def _closer(shared, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each batch and query, the k rows that are most similar and no less so than the query's bound."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked: pa.Table = shared.value
        query_ids, bounds = (asked.column(c).to_numpy() for c in ("id", "bound"))
        queries = _unit(asked.column("vector").combine_chunks())
        for batch in batches:
            for part in (batch.slice(at, ROWS_AT_ONCE) for at in range(0, len(batch), ROWS_AT_ONCE)):
                ids = part.column("id").to_numpy()
                for size, (rows, own) in _unit(part.column("vector")).items():
                    if size not in queries:
                        continue
                    places, other = queries[size]
                    # Single precision finds what can reach the bound; double precision decides.
                    rough = own.astype(np.float32) @ other.astype(np.float32).T
                    row, query = np.nonzero(rough >= bounds[places].astype(np.float32) - 1e-4)
                    near = np.einsum("ij,ij->i", own[row], other[query])
                    asker, answer = query_ids[places[query]], ids[rows[row]]
                    order = np.lexsort((-near, answer, asker))
                    order = order[(asker != answer)[order]]
                    again = (np.diff(asker[order], prepend=-1) == 0) & (np.diff(answer[order], prepend=-1) == 0)
                    again[:1] = False
                    order = order[~again]
                    order = order[np.lexsort((answer[order], -near[order], asker[order]))]
                    _, starts, sizes = np.unique(asker[order], return_index=True, return_counts=True)
                    order = order[np.arange(len(order)) - np.repeat(starts, sizes) < k]
                    yield pa.RecordBatch.from_arrays([pa.array(asker[order]), pa.array(answer[order]), pa.array(near[order])], names=["query_id", "neighbor_id", "similarity"])

    return run


def nearest_vectors(vectors: DataFrame, asks: Column, id: str = "vec_id", vector: str = "embedding", k: int = 10) -> DataFrame:
    """The k most similar rows (by cosine) of each row of a table of vectors for which `asks`, a condition on `id`, holds.

    Sign codes tell roughly what is near. The search over them gives each query k rows, and the
    similarity of the last one is a bound that all true neighbours reach. Then every row is
    compared with the queries, in blocks of `QUERIES_AT_ONCE`, and those that reach the bound
    are ranked. So the result is exact. Returns query_id, position, neighbor_id and similarity.
    """
    spark = vectors.sparkSession
    usable = F.col(vector).isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull()) & F.col(id).isNotNull()
    rows = vectors.where(usable).select(F.col(id).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    coded = nearest_codes(rows.select("id", sign_code(F.col("vector")).alias("code")), asks, k)

    queries = rows.where(asks).distinct()
    near = rows.select(F.col("id").alias("neighbor_id"), F.col("vector").alias("other"))
    pairs = coded.select(F.col("query_id").alias("id"), "neighbor_id").join(queries, "id").join(near, "neighbor_id").where(F.size("vector") == F.size("other"))

    def dot(a: str, b: str) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)

    cosine = F.coalesce(F.try_divide(dot("vector", "other"), F.sqrt(dot("vector", "vector") * dot("other", "other"))), F.lit(0.0))
    best = pairs.groupBy("id", "neighbor_id").agg(F.max(cosine).alias("near")).groupBy("id").agg(F.min("near").alias("bound"), F.count(F.lit(1)).alias("n"))
    bound = F.when(F.col("n") == k, F.col("bound")).otherwise(-2.0)
    asked = number_rows(queries.join(best, "id", "left").select("id", "vector", F.coalesce(bound, F.lit(-2.0)).alias("bound")), [F.col("id"), F.col("vector")], "number")
    asked = materialize(asked)

    found = spark.createDataFrame([], "query_id bigint, neighbor_id bigint, similarity double")
    for start in range(0, asked.count(), QUERIES_AT_ONCE):
        block = asked.where(F.col("number").between(start, start + QUERIES_AT_ONCE - 1)).select("id", "vector", "bound").toArrow()
        shared = spark.sparkContext.broadcast(block)
        found = found.unionByName(materialize(rows.mapInArrow(_closer(shared, k), found.schema)))
        shared.unpersist()
    order = Window.partitionBy("query_id").orderBy(F.col("similarity").desc(), "neighbor_id")
    ranked = found.groupBy("query_id", "neighbor_id").agg(F.max("similarity").alias("similarity")).withColumn("position", F.row_number().over(order))
    return ranked.where(F.col("position") <= k).select("query_id", "position", "neighbor_id", "similarity")
