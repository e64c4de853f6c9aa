"""Array expressions shared by the operators that use built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates words: space and \t to \r.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """Runs of characters other than white space, in order; null for a null text."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def runs(items: Column, size: int) -> Column:
    """A 64-bit hash of every run of ``size`` consecutive items (none if there are fewer)."""

    def hashes(xs: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(xs) - size)
        hashed = F.transform(places, lambda i: F.xxhash64(*[F.get(xs, i + k) for k in range(size)]))
        return F.when(F.size(xs) >= size, hashed).otherwise(F.array().cast("array<bigint>"))

    return bind(items, hashes)
