"""How fair an apportionment is, for each polity and census year.

These jobs go from the index of a single unit to statements about a whole house or
senate: what a fair apportionment would have been, how unequal the real one is, who can
hold a majority and whom each party stands for.

A unit is a code with a name in the lookup.  Of several apportionments that fall on one
census year only a polity's latest counts, and repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatshare.functions.columns import log_band, log_ratio, nearest_decade, ratio
from seatshare.operators.apportion import equal_proportions
from seatshare.operators.ranking import number_rows
from seatshare.operators.totals import attach_group_aggregates
from seatshare.plans.census import KEYS, census_panel, senator_power_panel
from seatshare.sources.tables import cut_lineage, load, sorted_join

PARTY_YEAR = 2010


def latest_apportionment(seats: DataFrame) -> DataFrame:
    """Seat rows of each polity's latest apportionment per census year (``year``)."""
    dated = seats.select("polity", "code", "seats", F.col("year").alias("__held"), nearest_decade("year").alias("year"))
    last = dated.groupBy("polity", "year").agg(F.max("__held").alias("__held"))
    return dated.join(sorted_join(last), ["polity", "year", "__held"], "left_semi").drop("__held")


def seated_units(seats: DataFrame, codes: DataFrame, population: DataFrame, people: str) -> DataFrame:
    """One row per unit and census year that has both seats and people.

    ``population`` has ``polity``, ``name``, ``year`` and the column ``people``.
    """
    names = codes.select("polity", "code", "name").distinct()
    seated = latest_apportionment(seats).where("seats > 0")
    named = seated.join(sorted_join(names), ["polity", "code"])
    joined = named.join(sorted_join(population.select(*KEYS, people)), KEYS)
    units = joined.groupBy("polity", F.col("code").alias("state"), "year").agg(
        F.max("name").alias("state_name"), F.max(people).alias(people), F.max("seats").alias("n_reps")
    )
    return units.where(F.col(people) > 0)


def fair_house_apportionment(units: DataFrame) -> DataFrame:
    """Add each unit's fair share of its house (``fair_seats``) to ``seated_units``."""
    columns = ["polity", "state", "year", "state_name", "apportioned_pop", "n_reps"]
    fair = equal_proportions(
        units.select(*columns), ["polity", "year"], "state", "apportioned_pop", "n_reps", "fair_seats", "house_size"
    )
    return fair.select(*columns, "house_size", "fair_seats", (F.col("n_reps") - F.col("fair_seats")).alias("difference"))


def senate_majority(population: DataFrame, codes: DataFrame) -> DataFrame:
    """The smallest population whose units hold more than half of an equal-seat senate."""
    units = (
        population.where(F.col("population") > 0)
        .join(codes.select("polity", "name").distinct(), ["polity", "name"], "left_semi")
        .groupBy(*KEYS).agg(F.max("population").alias("population"))
    )
    units = cut_lineage(attach_group_aggregates(cut_lineage(units), ["polity", "year"], {"n_units": F.count(F.lit(1))}))
    ranked = number_rows(units, ["polity", "year"], "population", False, [F.asc("name")], "nth", dtype="bigint")
    needed = F.floor(F.col("n_units") / 2) + 1
    return (
        ranked.groupBy("polity", "year").agg(
            F.max("n_units").alias("n_units"),
            F.max(needed).alias("majority_units"),
            F.sum("population").alias("total_pop"),
            F.sum(F.when(F.col("nth") <= needed, F.col("population"))).alias("majority_pop"),
        )
        .withColumn("majority_share", ratio("majority_pop", "total_pop"))
    )


def party_representation(legislators: DataFrame, codes: DataFrame, population: DataFrame, year: int = PARTY_YEAR) -> DataFrame:
    """Each party's share of senators against the share of people they stand for."""
    names = codes.select("polity", F.col("code").alias("state"), "name").distinct()
    people = population.where((F.col("year") == year) & (F.col("population") > 0)).groupBy("polity", "name").agg(
        F.max("population").alias("people")
    )
    senators = legislators.where("type = 'sen'").groupBy("polity", "state", "party").agg(F.count(F.lit(1)).alias("n"))
    # One row per unit and party: small enough to read several times.
    held = cut_lineage(senators.join(names, ["polity", "state"]).join(people, ["polity", "name"]))
    held = attach_group_aggregates(held, ["polity", "state"], {"unit_senators": F.sum("n")})
    part = F.col("people") * F.col("n") / F.col("unit_senators")
    parties = held.groupBy("polity", "party").agg(F.sum("n").alias("n_senators"), F.sum(part).alias("pop"))
    parties = attach_group_aggregates(
        parties, ["polity"], {"__senators": F.sum("n_senators"), "__people": F.sum("pop")}
    )
    shares = parties.select(
        "polity", "party", "n_senators",
        ratio("n_senators", "__senators").alias("seat_share"), "pop", ratio("pop", "__people").alias("pop_share"),
    )
    shares = shares.withColumn("rep_index", log_ratio("seat_share", "pop_share"))
    return shares.withColumn("band", log_band("rep_index"))


def representation_inequality(units: DataFrame) -> DataFrame:
    """Malapportionment and best-to-worst ratios of house and senate per census year."""
    totals = {"n_units": F.count(F.lit(1)), "__seats": F.sum("n_reps"), "__people": F.sum("population")}
    units = attach_group_aggregates(cut_lineage(units), ["polity", "year"], totals)
    people = ratio("population", "__people")
    weight = ratio("n_reps", "population")
    return units.groupBy("polity", "year").agg(
        F.max("n_units").alias("n_units"),
        (F.sum(F.abs(ratio("n_reps", "__seats") - people)) / 2).alias("house_malapportionment"),
        (F.sum(F.abs(ratio(F.lit(1), F.col("n_units")) - people)) / 2).alias("senate_malapportionment"),
        (F.max(weight) / F.min(weight)).alias("house_ratio"),
        (F.max("population") / F.min("population")).alias("senate_ratio"),
    )


def senator_power_change(power: DataFrame) -> DataFrame:
    """Change of each unit's senator power since its previous and its first census."""
    defined = power.where(F.col("senator_power").isNotNull())
    once = defined.groupBy(*KEYS).agg(F.max_by("senator_power", "apportioned_pop").alias("senator_power"))
    by_year = Window.partitionBy("polity", "name").orderBy("year")
    return once.select(
        *KEYS,
        "senator_power",
        F.lag("year").over(by_year).alias("prev_year"),
        (F.col("senator_power") - F.lag("senator_power").over(by_year)).alias("change"),
        (F.col("senator_power") - F.first("senator_power").over(by_year)).alias("change_since_first"),
    )


# ---------------------------------------------------------------- entry points


def _population(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "unit_population", [*KEYS, "population"])


def _codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "unit_codes", ["polity", "code", "name"])


def fair_house_apportionment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fair house seats of every unit and census year against the real ones."""
    people = census_panel(_population(spark, data_dir), load(spark, data_dir, "unit_subgroup"))
    seats = load(spark, data_dir, "unit_seats")
    return fair_house_apportionment(seated_units(seats, _codes(spark, data_dir), people, "apportioned_pop"))


def senate_majority_population_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the population that can control the senate, per polity and census year."""
    return senate_majority(_population(spark, data_dir), _codes(spark, data_dir))


def senate_party_representation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parties' senate seats against the people their senators stand for."""
    legislators = load(spark, data_dir, "legislators", ["polity", "state", "type", "party"])
    return party_representation(legislators, _codes(spark, data_dir), _population(spark, data_dir))


def representation_inequality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inequality of house and senate representation per polity and census year."""
    seats = load(spark, data_dir, "unit_seats")
    return representation_inequality(
        seated_units(seats, _codes(spark, data_dir), _population(spark, data_dir), "population")
    )


def senator_power_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of senator power from census to census."""
    return senator_power_change(
        senator_power_panel(_population(spark, data_dir), load(spark, data_dir, "unit_subgroup"))
    )
