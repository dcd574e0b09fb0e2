"""Measures shared by several reports, each defined once."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_seconds_floor(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Floor of end's epoch seconds minus floor of start's (second boundaries crossed)."""
    return (epoch_seconds_floor(end) - epoch_seconds_floor(start)).cast("bigint")


def week_start(ts: Column) -> Column:
    """The Monday on or before the UTC date of `ts`."""
    return F.trunc(F.to_date(ts), "week")


def percent_half_even(part: Column, other: Column) -> Column:
    """100 * part / (part + other) to one decimal, halves to even, 0.0 when both are 0.

    Rounding is done on exact integers, so a true half such as 6.25 always goes
    to the even digit, whatever its binary floating-point form.
    """
    total = part + other
    scaled = part * F.lit(1000)
    q = F.floor(scaled / total).cast("bigint")
    rem = scaled - q * total
    tenths = (
        F.when(rem * 2 > total, q + 1)
        .when((rem * 2 == total) & (q % 2 == 1), q + 1)
        .otherwise(q)
    )
    return F.when(total == 0, F.lit(0.0)).otherwise(tenths.cast("double") / F.lit(10.0))


def prefix(text: Column, n: int) -> Column:
    """The first n characters (Unicode code points)."""
    return F.substring(text, 1, n)


# Python's str.isspace() set: Unicode White_Space plus the ASCII separators 0x1c-0x1f.
LEADING_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+"


def strip_leading_space(text: Column) -> Column:
    return F.regexp_replace(text, LEADING_SPACE, "")
