"""Group totals attached to every row.

A window ``sum(x) OVER (PARTITION BY polity, year)`` sends each whole group to
one task and buffers it there.  Census periods are few and one polity can hold
a large part of all rows, so that plan concentrates work.  Instead the totals
are aggregated (with map-side partial aggregation, so a hot group is combined
before the shuffle) and joined back on the group keys.  The aggregated side has
one row per group; adaptive execution broadcasts it when its measured size is
small and otherwise keeps a shuffle join whose skewed partitions it splits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_group_aggregates(
    df: DataFrame, keys: list[str], aggregates: dict[str, Column]
) -> DataFrame:
    """Add one column per aggregate, computed over the rows sharing ``keys``.

    Null keys form their own group (null-safe join back), so no row is lost
    and rows with a missing key still see the total of their group.
    """
    if not keys:
        # A whole-table aggregate is a scalar subquery: computed once, with
        # partial aggregation, and read by every row as a constant.
        packed = df.agg(F.struct(*[expr.alias(name) for name, expr in aggregates.items()]).alias("__t"))
        scalar = packed.scalar()
        return df.withColumns({name: scalar.getField(name) for name in aggregates})
    aliases = {k: f"__grp_{i}" for i, k in enumerate(keys)}
    totals = df.groupBy(*[F.col(k).alias(aliases[k]) for k in keys]).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    cond = reduce(
        lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(aliases[k])) for k in keys]
    )
    return df.join(totals, on=cond, how="left").drop(*aliases.values())


def attach_group_sum(
    df: DataFrame, keys: list[str], value: str, name: str, zero_if_empty: bool = True
) -> DataFrame:
    """Add the sum of ``value`` over the group, skipping nulls.

    With ``zero_if_empty`` a group whose values are all null totals 0, as a
    sum that drops missing values does; otherwise it totals null.
    """
    total = F.sum(F.col(value))
    if zero_if_empty:
        total = F.coalesce(total, F.lit(0))
    return attach_group_aggregates(df, keys, {name: total})


def attach_group_count(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Add the number of rows in the group."""
    return attach_group_aggregates(df, keys, {name: F.count(F.lit(1))})


def strict_sum(value: str | Column) -> Column:
    """Sum that is null when any input is null (a missing value poisons it)."""
    c = F.col(value) if isinstance(value, str) else value
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))
