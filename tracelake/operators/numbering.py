"""Consecutive row numbers in a global order without a single-partition window.

`row_number()` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned on the order instead: each partition is
sorted locally, numbered from its own first row, and shifted by the number of
rows in all earlier partitions. The table of per-partition counts has one row
per partition, so broadcasting it is bounded by the partition count, not the
data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.session import materialize

# monotonically_increasing_id() keeps the partition index in the upper 31 bits
# and the row's position within the partition in the lower 33 bits.
_ROW_BITS = 33


def number_rows(df: DataFrame, order: list[Column], out: str = "row_number", partitions: int | None = None, ranges: int | None = None) -> DataFrame:
    """Add `out`, the 0-based position of each row in `order` (which must be a total order).

    Only the first `ranges` columns of `order` (default: all) tell partitions apart. Spark
    samples those to plan the ranges, so leave out columns that hold long texts.
    """
    first = order[:ranges]
    ranged = df.repartitionByRange(partitions, *first) if partitions else df.repartitionByRange(*first)
    local = (
        ranged.sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), _ROW_BITS))
    )
    # Materialise once so that counting and numbering see the same partitions,
    # and a lost executor cannot renumber rows that files were already named after.
    local = materialize(local)
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )
