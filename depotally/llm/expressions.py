"""Column expressions over arrays that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]"
BLOCK = 128


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` worked out once however often `use` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def indexes(size: Column) -> Column:
    """0, 1, ... size - 1; empty unless `size` is positive."""
    return F.when(size > 0, F.sequence(F.lit(0), (size - 1).cast("int"))).otherwise(F.array().cast("array<int>"))


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda sum_, x: sum_ + x)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each value of an integer array, 0 combined with all values before it, as with a sum or a maximum.

    Each step copies what it has so far, so blocks are worked out apart and then combined.
    """
    def scan(part: Column) -> Column:
        start = F.struct(F.lit(0).alias("all"), F.array().cast("array<int>").alias("before"))
        return F.aggregate(part, start, lambda state, x: F.struct(
            combine(state["all"], x).alias("all"), F.concat(state["before"], F.array(state["all"])).alias("before")))

    blocks = let(values, lambda v: F.transform(
        indexes(F.ceil(F.size(v) / BLOCK)), lambda b: scan(F.slice(v, b * BLOCK + 1, F.lit(BLOCK)))))
    return let(blocks, lambda own: F.flatten(F.zip_with(
        own, scan(F.transform(own, lambda b: b["all"]))["before"],
        lambda b, earlier: F.transform(b["before"], lambda x: combine(earlier, x)))))


def white_space_words(text: Column) -> Column:
    """Array of the runs of anything but ASCII white space."""
    return F.array_remove(F.split(text, f"{WHITE}+"), "")
