"""Find the population table's spelling of names in the other tables.

Exact joins lose units and places whose names differ in case, spaces or punctuation.
One job lists every name with the spelling that the population side uses for it, another
shortens place names for charts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatshare.functions.columns import replace_in_turn
from seatshare.operators.totals import attach_group_count
from seatshare.plans.crosswalk import crosswalk_from_facts
from seatshare.plans.municipal import normalize_roster
from seatshare.sources.tables import cut_lineage, load


# Applied in this order: ``bridge`` has to go before the ``ridge`` in it.
SHORT_FORMS = (
    ("bridge", "brg"),
    ("ridge", "rdg"),
    (" Junction", " Jct"),
    (" Springs", " Spgs"),
    (" Landing", " Lndg"),
    (" Center", " Ctr"),
    ("s Location", " Loc"),
    ("St. ", "St "),
)


def bare_name(name: Column) -> Column:
    """Lower case without white space, punctuation or a final ``territory``; null if nothing is left."""
    trimmed = F.regexp_replace(F.lower(name), r"(?U)^\s+|\s+$", "")
    bare = F.regexp_replace(F.regexp_replace(trimmed, r"(?U)\s+territory$", ""), r"(?U)[\s\p{P}]+", "")
    return F.when(bare != "", bare)


def distinct_names(table: DataFrame, name: str, source: str | None = None) -> DataFrame:
    """Distinct non-null names per polity, polities in lower case."""
    extra = [F.lit(source).alias("source")] if source else []
    named = table.select(F.lower("polity").alias("polity"), *extra, F.col(name).alias("name"))
    return named.where(F.col("name").isNotNull()).distinct()


def resolve(names: DataFrame, targets: DataFrame) -> DataFrame:
    """The best ``target`` for every name (``polity``, ``source``, ``name``).

    An equal spelling wins over one that differs in case, and that over any other;
    within each the first by code point.
    """
    wanted = names.withColumn("__bare", bare_name(F.col("name")))
    known = targets.select(
        F.col("polity").alias("__polity"), F.col("name").alias("target"), bare_name(F.col("name")).alias("__target")
    )
    joined = wanted.join(known, (F.col("polity") == F.col("__polity")) & (F.col("__bare") == F.col("__target")), "left")
    same_case = F.lower("target") == F.lower("name")
    distance = F.when(F.col("target") == F.col("name"), 0).when(same_case, 1).otherwise(2)
    best = F.min(F.when(F.col("target").isNotNull(), F.struct(distance.alias("distance"), F.col("target"))))
    found = joined.groupBy("polity", "source", "name").agg(best.alias("best"))
    return found.select(
        "polity", "source", "name", F.col("best.target").alias("target"),
        F.coalesce(F.col("best.distance") < 2, F.lit(False)).alias("same"),
    )


def short_names(places: DataFrame, replacements: Iterable[tuple[str, str]] = SHORT_FORMS) -> DataFrame:
    """A short name for every municipality of a polity, or its full one where two would get the same."""
    names = places.select("polity", "municipality").distinct()
    named = attach_group_count(names.withColumn("short", replace_in_turn("municipality", replacements)), ["polity", "short"], "sharing")
    short = F.when(F.col("sharing") == 1, F.col("short")).otherwise(F.col("municipality"))
    return named.select("polity", "municipality", short.alias("short_name"))


def short_place_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short but distinct municipality names for crowded charts."""
    return short_names(load(spark, data_dir, "municipal_estimates", ["polity", "municipality"]))


def name_resolution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit names sought in the population table and place names in the estimates."""
    roster = normalize_roster(load(spark, data_dir, "roster_rows"), load(spark, data_dir, "county_headings"))
    units = distinct_names(load(spark, data_dir, "unit_subgroup", ["polity", "name"]), "name", "unit_subgroup")
    units = units.union(distinct_names(load(spark, data_dir, "unit_codes", ["polity", "name"]), "name", "unit_codes"))
    units = units.union(distinct_names(load(spark, data_dir, "map_vertices", ["polity", "region"]), "region", "map_vertices"))
    places = distinct_names(crosswalk_from_facts(load(spark, data_dir, "district_facts")), "town", "district_facts")
    places = places.union(distinct_names(roster, "municipality", "roster_rows"))
    populated = distinct_names(load(spark, data_dir, "unit_population", ["polity", "name"]), "name")
    estimated = distinct_names(load(spark, data_dir, "municipal_estimates", ["polity", "municipality"]), "municipality")
    return resolve(cut_lineage(units), populated).union(resolve(cut_lineage(places), estimated))
