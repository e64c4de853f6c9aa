"""Colour-scale positions for map metrics.

A sequential scale maps the range of a metric over all facets (years) to
0..1; a diverging scale centres zero at 0.5.  Extents are per group and are
aggregated and joined back, so no group is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatshare.operators.totals import attach_group_aggregates


def rescale_by_group(
    df: DataFrame, group: list[str], value: str, linear: str | None, diverging: str | None
) -> DataFrame:
    """Add linear ``(v - lo) / (hi - lo)`` and diverging ``0.5 + v / (2 m)`` positions.

    ``lo``, ``hi`` and ``m = max |v|`` are taken over the non-null values of
    each group.  A flat range gives 0.5, as does ``m = 0``; a null value gives null.
    """
    v = F.col(value).cast("double")
    work = attach_group_aggregates(
        df, group, {"__lo": F.min(v), "__hi": F.max(v), "__m": F.max(F.abs(v))}
    )
    if linear:
        span = F.col("__hi") - F.col("__lo")
        work = work.withColumn(
            linear,
            F.when(v.isNull(), F.lit(None).cast("double"))
            .when(span == 0, F.lit(0.5))
            .otherwise((v - F.col("__lo")) / span),
        )
    if diverging:
        work = work.withColumn(
            diverging,
            F.when(v.isNull(), F.lit(None).cast("double"))
            .when(F.col("__m") == 0, F.lit(0.5))
            .otherwise(F.lit(0.5) + v / (F.lit(2.0) * F.col("__m"))),
        )
    return work.drop("__lo", "__hi", "__m")
