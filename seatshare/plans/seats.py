"""House seats per unit and census year.

Apportionments are published a few years after each census (1789, 1793,
1803, ...).  The tidy seat panel aligns each to its census year by rounding to
the nearest ten with halves to even, attaches unit names from the code lookup
and adds the house size of each polity and census year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatshare.functions.columns import nearest_decade, ratio
from seatshare.operators.totals import attach_group_sum
from seatshare.plans.census import senator_power_panel
from seatshare.sources.csvio import write_csv
from seatshare.sources.tables import cut_lineage, fresh_output_folder, load

PANEL_COLUMNS = ["polity", "state", "year", "n_reps", "state_name", "total_reps"]


def tidy_seat_panel(seats: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per published apportionment, aligned to its census year.

    Two apportionments falling on one census year are both kept and both count
    in ``total_reps`` (the sum of non-null seats, 0 when all are null).
    """
    s = seats.select(
        "polity",
        F.col("code").alias("state"),
        nearest_decade("year").alias("year"),
        F.col("seats").alias("n_reps"),
    )
    names = codes.select("polity", F.col("code").alias("state"), F.col("name").alias("state_name"))
    joined = s.join(names, on=["polity", "state"], how="left")
    return attach_group_sum(joined, ["polity", "year"], "n_reps", "total_reps").select(*PANEL_COLUMNS)


def seat_share(panel: DataFrame) -> DataFrame:
    """Add ``relative_rep_power = n_reps / total_reps`` (null when undefined)."""
    return panel.withColumn("relative_rep_power", ratio("n_reps", "total_reps"))


def top_seat_shares(shares: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` unit-years with the largest seat share, ranked from 1.

    ``orderBy(...).limit(k)`` plans as a take-ordered: each task keeps only its
    best ``k`` rows, so the final ranking sees at most ``k`` rows per task.
    """
    order = [
        F.desc("relative_rep_power"), F.asc("polity"), F.asc("state"), F.asc("year"), F.asc("n_reps"),
    ]
    top = shares.where(F.col("relative_rep_power").isNotNull()).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *PANEL_COLUMNS, "relative_rep_power")


def house_size_by_year(seats: DataFrame) -> DataFrame:
    """Total seats per polity and census year with the apportionments behind it."""
    s = seats.select("polity", "year", "seats").withColumn("census_year", nearest_decade("year"))
    agg = s.groupBy("polity", "census_year").agg(
        F.coalesce(F.sum("seats"), F.lit(0)).cast("bigint").alias("total_reps"),
        F.count_if(F.col("seats") > 0).cast("bigint").alias("n_seated"),
        F.count_distinct("year").cast("bigint").alias("n_apportionments"),
    )
    return agg.select("polity", F.col("census_year").alias("year"), "total_reps", "n_seated", "n_apportionments")


def seat_period_duplicates(seats: DataFrame) -> DataFrame:
    """Units with two or more distinct apportionment years on one census year."""
    s = seats.distinct().select("polity", "code", "year").withColumn("census_year", nearest_decade("year"))
    agg = s.groupBy("polity", "code", "census_year").agg(
        F.count_distinct("year").cast("bigint").alias("n_apportionments"),
        F.sort_array(F.collect_set("year")).alias("raw_years"),
    )
    return agg.where(F.col("n_apportionments") >= 2).select(
        "polity", "code", F.col("census_year").alias("year"), "n_apportionments", "raw_years"
    )


def seat_population_panel(shares: DataFrame, power: DataFrame) -> DataFrame:
    """Full join of seat shares and senator power by polity, unit name and year.

    Null keys match each other, so units without a name in the lookup still
    meet; unmatched rows of either side keep the other side null.
    """
    left = shares.select(
        F.col("polity").alias("l_polity"), F.col("state_name").alias("l_name"), F.col("year").alias("l_year"),
        "state", "n_reps", "total_reps", "relative_rep_power",
    )
    right = power.select(
        F.col("polity").alias("r_polity"), F.col("name").alias("r_name"), F.col("year").alias("r_year"),
        "apportioned_pop", "share_pop", "senator_power",
    )
    cond = (
        F.col("l_polity").eqNullSafe(F.col("r_polity"))
        & F.col("l_name").eqNullSafe(F.col("r_name"))
        & F.col("l_year").eqNullSafe(F.col("r_year"))
    )
    joined = left.join(right, on=cond, how="full")
    return joined.select(
        F.coalesce("l_polity", "r_polity").alias("polity"),
        F.coalesce("l_name", "r_name").alias("name"),
        F.coalesce("l_year", "r_year").alias("year"),
        "state", "n_reps", "total_reps", "relative_rep_power", "apportioned_pop", "share_pop", "senator_power",
    )


# ---------------------------------------------------------------- entry points


def _seat_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return tidy_seat_panel(load(spark, data_dir, "unit_seats"), load(spark, data_dir, "unit_codes"))


def seat_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tidy seat panel from the published seat table and the code lookup, also written as CSV."""
    panel = cut_lineage(_seat_panel(spark, data_dir))
    write_csv(panel, f"{fresh_output_folder(spark, 'seat_panel')}/seats")
    return panel


def seat_share_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's share of its polity's house seats per census year."""
    return seat_share(_seat_panel(spark, data_dir))


def top_seat_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six largest seat shares across polities."""
    return top_seat_shares(seat_share_panel_job(spark, data_dir))


def house_size_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """House size per polity and census year."""
    return house_size_by_year(load(spark, data_dir, "unit_seats"))


def seat_period_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportionments that collide on one census year."""
    return seat_period_duplicates(load(spark, data_dir, "unit_seats"))


def seat_population_panel_job(
    spark: SparkSession, data_dir: str, years: tuple[int, ...] | None = None
) -> DataFrame:
    """Seat shares and senator power side by side, keeping unmatched rows.

    With ``years`` only those census years are read and joined.
    """
    seats, population, subgroup = (load(spark, data_dir, t) for t in ("unit_seats", "unit_population", "unit_subgroup"))
    if years is not None:
        seats = seats.where(nearest_decade("year").isin(list(years)))
        population = population.where(F.col("year").isin(list(years)))
    shares = seat_share(tidy_seat_panel(seats, load(spark, data_dir, "unit_codes")))
    return seat_population_panel(shares, senator_power_panel(population, subgroup))
