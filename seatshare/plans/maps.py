"""Map-ready tables: unit outlines joined to metrics, projected and coloured.

Vertices carry the unit name in lower case; title-casing it gives the name
used by the census tables.  Names that differ in other ways (for example a
no-break space) find no match, as exact joins should.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatshare.functions.columns import title_case
from seatshare.operators.projection import albers
from seatshare.operators.scale import rescale_by_group
from seatshare.plans.indices import REPORT_YEARS, house_index_report, log_index_rows
from seatshare.plans.seats import seat_population_panel_job
from seatshare.sources.tables import cut_lineage, load

# Census years drawn as map facets.
MAP_YEARS = (1790, 1820, 1850, 1900, 1930, 1950, 1980, 1990, 2010)
VERTEX_COLUMNS = ["long", "lat", "group", "order"]


def named_vertices(vertices: DataFrame, name: str = "name") -> DataFrame:
    """Vertices with the title-cased region as the unit name."""
    return vertices.withColumn(name, title_case("region"))


def choropleth_frame(panel: DataFrame, vertices: DataFrame, years: tuple[int, ...] = MAP_YEARS) -> DataFrame:
    """Every vertex of a unit joined to its panel rows in the chosen years."""
    p = panel.where(F.col("year").isin(list(years))).select("polity", "name", "year", "share_pop", "senator_power")
    v = named_vertices(vertices.select("polity", "region", *VERTEX_COLUMNS))
    joined = v.join(p, ["polity", "name"], "inner")
    return joined.select(
        "polity", "name", "year", *VERTEX_COLUMNS,
        F.bround(F.col("share_pop") * 100, 0).alias("share_pct"),
        F.coalesce(F.col("senator_power"), F.lit(0.0)).alias("senator_power"),
    )


def house_index_map_frame(report: DataFrame, vertices: DataFrame) -> DataFrame:
    """Every vertex of a unit joined to its house report rows."""
    r = report.select("polity", "state_name", "year", "rep_index", "senate_rep_index")
    v = named_vertices(vertices.select("polity", "region", *VERTEX_COLUMNS), "state_name")
    joined = v.join(r, ["polity", "state_name"], "inner")
    return joined.select("polity", "state_name", "year", *VERTEX_COLUMNS, "rep_index", "senate_rep_index")


def project_vertices(vertices: DataFrame, p1: float = 39.0, p2: float = 45.0) -> DataFrame:
    """Albers projection with the origin at the centre of each polity."""
    return albers(vertices, ["polity"], p1=p1, p2=p2)


def projected_choropleth(panel: DataFrame, vertices: DataFrame, years: tuple[int, ...] = MAP_YEARS) -> DataFrame:
    """Projected vertices per year with the percent share and its colour position.

    The projection origin comes from all vertices of the polity, so it is
    computed before the join to the panel.
    """
    projected = project_vertices(vertices.select("polity", "region", *VERTEX_COLUMNS))
    p = panel.where(F.col("year").isin(list(years))).select(
        "polity", "name", "year", F.bround(F.col("share_pop") * 100, 0).alias("share_pct")
    )
    v = named_vertices(projected.select("polity", "region", "group", "order", "x", "y"))
    # Colours span the units that are drawn; the panel has few rows, the outlines many.
    drawn = named_vertices(vertices.select("polity", "region").distinct()).select("polity", "name")
    coloured = cut_lineage(p.join(drawn, ["polity", "name"], "left_semi"))
    coloured = rescale_by_group(coloured, ["polity"], "share_pct", "fill", None)
    return v.join(coloured, ["polity", "name"], "inner").select(
        "polity", "name", "year", "group", "order", "x", "y", "share_pct", "fill"
    )


# ---------------------------------------------------------------- entry points


def _vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "map_vertices", ["polity", "region", *VERTEX_COLUMNS])


def _map_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    # Whole census years are kept, so totals and shares stay as they are.
    return seat_population_panel_job(spark, data_dir, MAP_YEARS)


def choropleth_frame_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices with population share and senator power for the map years."""
    return choropleth_frame(_map_panel(spark, data_dir), _vertices(spark, data_dir))


def house_index_map_frame_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices with house and senate indices for the report years."""
    rows = log_index_rows(
        load(spark, data_dir, "unit_seats"),
        load(spark, data_dir, "unit_codes"),
        load(spark, data_dir, "unit_population", ["polity", "name", "year", "population"]),
        REPORT_YEARS,
    )
    return house_index_map_frame(house_index_report(rows), _vertices(spark, data_dir))


def albers_projection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected vertices per polity."""
    out = project_vertices(_vertices(spark, data_dir))
    return out.select("order", "group", "polity", "region", "x", "y")


def projected_choropleth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw-ready projected map data with colour positions."""
    return projected_choropleth(_map_panel(spark, data_dir), _vertices(spark, data_dir))
