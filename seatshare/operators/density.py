"""Kernel density of a value per group, for violin charts.

Gaussian kernel, Silverman's rule-of-thumb bandwidth
``0.9 * min(sd, IQR / 1.34) * n^(-1/5)`` and a grid of evenly spaced points
from each group's minimum to its maximum.  The density is the exact kernel
sum, not a binned or FFT approximation.

Scale: equal values are first collapsed into weights, the quartiles come from
exact ranks (no group is buffered in one task), and each distinct value fans
out over the grid inside one code-generated stage whose partial aggregation
folds it to one row per group and grid point before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatshare.operators.ranking import number_rows
from seatshare.operators.totals import attach_group_aggregates


def _quartile_positions(p: float) -> tuple[F.Column, F.Column]:
    """1-based lower rank and interpolation weight of quantile ``p`` (type 7)."""
    h = (F.col("__n") - 1) * p + 1
    lower = F.floor(h).cast("bigint")
    return lower, h - lower


def group_bandwidth(values: DataFrame, group: list[str], value: str) -> DataFrame:
    """Per group: n, min, max, sample sd, type-7 quartiles and the bandwidth."""
    v = values.select(*group, F.col(value).cast("double").alias("__v")).where(F.col("__v").isNotNull())
    ranked = number_rows(v, group, "__v", False, [], "__r", dtype="bigint")
    ranked = attach_group_aggregates(ranked, group, {"__n": F.count(F.lit(1))})
    lo25, f25 = _quartile_positions(0.25)
    lo75, f75 = _quartile_positions(0.75)
    ranked = ranked.select(
        "*", lo25.alias("__l25"), f25.alias("__f25"), lo75.alias("__l75"), f75.alias("__f75")
    )
    r, x = F.col("__r"), F.col("__v")
    stats = ranked.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(x).alias("lo"),
        F.max(x).alias("hi"),
        F.stddev_samp(x).alias("sd"),
        F.max(F.when(r == F.col("__l25"), x)).alias("__a25"),
        F.max(F.when(r == F.col("__l25") + 1, x)).alias("__b25"),
        F.max(F.col("__f25")).alias("__w25"),
        F.max(F.when(r == F.col("__l75"), x)).alias("__a75"),
        F.max(F.when(r == F.col("__l75") + 1, x)).alias("__b75"),
        F.max(F.col("__f75")).alias("__w75"),
    )
    q25 = F.col("__a25") + F.col("__w25") * (F.coalesce(F.col("__b25"), F.col("__a25")) - F.col("__a25"))
    q75 = F.col("__a75") + F.col("__w75") * (F.coalesce(F.col("__b75"), F.col("__a75")) - F.col("__a75"))
    spread = F.least(F.col("sd"), (q75 - q25) / 1.34)
    # Fallbacks when the spread is zero: sd, then |value| (all values are equal), then 1.
    base = (
        F.when(spread > 0, spread)
        .when(F.col("sd") > 0, F.col("sd"))
        .when(F.abs(F.col("lo")) > 0, F.abs(F.col("lo")))
        .otherwise(F.lit(1.0))
    )
    bw = F.lit(0.9) * base * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    return stats.select(*group, "n", "lo", "hi", "sd", bw.alias("bandwidth"))


def kernel_density(
    values: DataFrame, group: list[str], value: str, grid_points: int = 512, min_values: int = 2
) -> DataFrame:
    """Density on ``grid_points`` points per group: ``(group, point_idx, x, density, bandwidth)``.

    Groups with fewer than ``min_values`` values are dropped.
    """
    stats = group_bandwidth(values, group, value).where(F.col("n") >= min_values)
    weights = (
        values.select(*group, F.col(value).cast("double").alias("__v"))
        .where(F.col("__v").isNotNull())
        .groupBy(*group, "__v")
        .agg(F.count(F.lit(1)).alias("__w"))
    )
    fanned = weights.join(stats.select(*group, "n", "lo", "hi", "bandwidth"), on=group, how="inner")
    fanned = fanned.withColumn("point_idx", F.explode(F.sequence(F.lit(0), F.lit(grid_points - 1))))
    step = (F.col("hi") - F.col("lo")) / F.lit(float(grid_points - 1))
    x = F.col("lo") + F.col("point_idx") * step
    z = (x - F.col("__v")) / F.col("bandwidth")
    kernel = F.col("__w") * F.exp(F.lit(-0.5) * z * z)
    norm = F.col("n") * F.col("bandwidth") * F.lit(math.sqrt(2.0 * math.pi))
    dens = fanned.groupBy(*group, "point_idx").agg(
        F.sum(kernel).alias("__k"),
        F.first(x).alias("x"),
        F.first(norm).alias("__norm"),
        F.first("bandwidth").alias("bandwidth"),
    )
    return dens.select(
        *group,
        F.col("point_idx").cast("int").alias("point_idx"),
        "x",
        (F.col("__k") / F.col("__norm")).alias("density"),
        "bandwidth",
    )
