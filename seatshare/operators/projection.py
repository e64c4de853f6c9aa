"""Spherical Albers equal-area conic projection of vertex tables.

With standard parallels ``p1`` and ``p2`` (radians): ``n = (sin p1 + sin p2) / 2``,
``C = cos^2 p1 + 2 n sin p1``, ``r(phi) = sqrt(C - 2 n sin phi) / n``,
``t = n (lon - lon0)``, ``x = r(lat) sin t`` and ``y = r(lat0) - r(lat) cos t``
(Snyder, *Map Projections: A Working Manual*, 1987).  The origin of each group
is the centre of its longitude and latitude ranges.  Unit sphere; a negative
square-root argument gives null.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatshare.operators.totals import attach_group_aggregates


def albers(df: DataFrame, group: list[str], lon: str = "long", lat: str = "lat", p1: float = 39.0, p2: float = 45.0) -> DataFrame:
    """Add projected ``x`` and ``y`` with a per-group origin."""
    phi1, phi2 = math.radians(p1), math.radians(p2)
    n = (math.sin(phi1) + math.sin(phi2)) / 2.0
    c = math.cos(phi1) ** 2 + 2.0 * n * math.sin(phi1)
    work = attach_group_aggregates(
        df, group,
        {"__lo_lon": F.min(lon), "__hi_lon": F.max(lon), "__lo_lat": F.min(lat), "__hi_lat": F.max(lat)},
    )
    lon0 = (F.col("__lo_lon") + F.col("__hi_lon")) / 2.0
    lat0 = (F.col("__lo_lat") + F.col("__hi_lat")) / 2.0

    def radius(phi_deg: F.Column) -> F.Column:
        arg = F.lit(c) - F.lit(2.0 * n) * F.sin(F.radians(phi_deg))
        return F.when(arg >= 0, F.sqrt(arg) / F.lit(n))

    theta = F.lit(n) * F.radians(F.col(lon) - lon0)
    r = radius(F.col(lat))
    work = work.withColumn("x", r * F.sin(theta)).withColumn("y", radius(lat0) - r * F.cos(theta))
    return work.drop("__lo_lon", "__hi_lon", "__lo_lat", "__hi_lat")
