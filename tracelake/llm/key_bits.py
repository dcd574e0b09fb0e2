"""Leave rows out of a join before they are shuffled, by a bitmap of the keys on its other side.

The bitmap has a bit for each of BITS hash values: 16 MB at most, whatever the number of keys.
It is broadcast, so rows that can't find a partner stay where they are. A row without a partner
may pass, since keys can share a bit; the join itself stays exact. Null is a key like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27
PART = 1 << 15  # bits in a row of the bitmap


def _bit(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS))


def with_presence(rows: DataFrame, keys: DataFrame, key: str, name: str = "present") -> DataFrame:
    """`rows` with a column that is false only where `keys` doesn't have the row's `key`."""
    bits = keys.select(_bit(key).alias("_bit")).groupBy(F.floor(F.col("_bit") / PART).alias("_part")).agg(
        F.bitmap_construct_agg(F.col("_bit") % PART).alias("_bits"))
    placed = rows.select("*", F.floor(_bit(key) / PART).alias("_part"), (_bit(key) % PART).cast("int").alias("_at"))
    byte = F.conv(F.hex(F.expr("substring(_bits, _at div 8 + 1, 1)")), 16, 10).cast("int")
    found = F.coalesce(byte.bitwiseAND(F.expr("shiftleft(1, _at % 8)")) != 0, F.lit(False))
    return placed.join(F.broadcast(bits), "_part", "left").select(*[F.col(f"`{c}`") for c in rows.columns], found.alias(name))
