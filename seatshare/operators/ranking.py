"""Exact row numbers within groups without sending a whole group to one task.

``row_number() OVER (PARTITION BY g ORDER BY v)`` sorts every group inside a
single task; an unpartitioned window sorts the whole table in one task.  When
one group holds a large share of all rows that task becomes the bottleneck.

Here the rows are range-partitioned on the group, the sort key *and* its
tie-breakers, so a large group is cut wherever the sampled bounds fall, also in the
middle of a run of equal or null keys.  Each task sorts its range and knows the
place of every row in it.  One small row per task then gives the number of rows
in all earlier ranges, and one row per group the place where the group begins:

    number in group = rows in earlier ranges + place in range - start of group

Bounds are sampled, so two computations of the same plan may cut the rows at
different points.  The sorted rows are therefore written once to the shared
folder and both sums read them from there; a lost executor rereads the files.

Only rows that are equal in the group, the key and every tie-breaker stay together.
Their order among themselves is not defined, as with a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatshare.operators.totals import attach_group_aggregates
from seatshare.sources.tables import cut_lineage

# ``monotonically_increasing_id`` keeps the task in the high bits and the row in these.
_ROW_BITS = 33


def number_table(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add the place (from 1) of every row in the whole table under ``order``."""
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = cut_lineage(ordered.withColumn("__rk_at", F.monotonically_increasing_id()))
    task = F.shiftright("__rk_at", _ROW_BITS)
    sizes = placed.groupBy(task.alias("__rk_task")).agg(F.count(F.lit(1)).alias("__rk_size"))
    # One row per task of the sort: as small as a table gets, whatever the data.
    earlier = Window.orderBy("__rk_task").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("__rk_task", F.coalesce(F.sum("__rk_size").over(earlier), F.lit(0)).alias("__rk_before"))
    out = placed.withColumn("__rk_task", task).join(F.broadcast(before), "__rk_task")
    row = F.col("__rk_at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return out.withColumn(name, F.col("__rk_before") + row + 1).select(*[c for c in df.columns if c != name], name)


def number_rows(
    df: DataFrame,
    partition_by: list[str],
    key: str | Column,
    descending: bool,
    tiebreak: list[Column],
    name: str,
    dtype: str = "int",
) -> DataFrame:
    """Number rows from 1 within each ``partition_by`` group.

    Order: ``key`` descending or ascending with nulls last, then the ``tiebreak``
    sort expressions.  Rows with null in ``partition_by`` form groups of their own.
    Returns ``df`` with a column ``name`` of type ``dtype`` (``"bigint"`` for groups
    beyond two billion rows).
    """
    work = df.drop(name)
    if not isinstance(key, str):
        # Computed once per row instead of in every comparison of the sort.
        work, key = work.withColumn("__rk_key", key), "__rk_key"
    in_key_order = F.desc_nulls_last(key) if descending else F.asc_nulls_last(key)
    placed = number_table(work, [*[F.asc(c) for c in partition_by], in_key_order, *tiebreak], "__rk_place")
    number = F.col("__rk_place")
    if partition_by:
        placed = attach_group_aggregates(placed, partition_by, {"__rk_start": F.min("__rk_place")})
        number = number - F.col("__rk_start") + 1
    return placed.withColumn(name, number.cast(dtype)).select(*[c for c in df.columns if c != name], name)
