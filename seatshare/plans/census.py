"""Census panel: population joined to the weighted subgroup.

Historically part of a unit's population (the subgroup) counted toward
apportionment only at a weight (0.6).  These jobs build the weighted
("apportioned") population, each unit's share of its polity's total per census
year, the log power of a fixed number of senate seats, and checks of the raw
census tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatshare.functions.columns import log_band, log_ratio, ratio
from seatshare.operators.scale import rescale_by_group
from seatshare.operators.totals import attach_group_aggregates, attach_group_sum
from seatshare.sources.csvio import write_csv
from seatshare.sources.tables import cut_lineage, fresh_output_folder, load, sorted_join

# Historical weight of the subgroup in the apportionment base.
SUBGROUP_WEIGHT = 0.6
# Name of the published total row that sits among the units.
TOTAL_ROW = "Federation Total"
# Senate seats held by every unit.
SENATE_SEATS = 2
# Unit count used by the equal-seat index when none is given per period.
DEFAULT_UNITS = 50

KEYS = ["polity", "name", "year"]


def weighted_population(population: str, subgroup: str, weight: float) -> F.Column:
    """``round_half_even(population - subgroup + weight * subgroup)``, or population."""
    free = F.col(population) - F.col(subgroup)
    weighted = F.bround(free + F.lit(float(weight)) * F.col(subgroup), 0).cast("bigint")
    return F.coalesce(weighted, F.col(population))


def census_panel(population: DataFrame, subgroup: DataFrame, weight: float = SUBGROUP_WEIGHT) -> DataFrame:
    """Population left-joined to the subgroup with free and apportioned population.

    Every pair of matching rows gives a row; names are matched exactly.
    """
    p = population.select(*KEYS, "population")
    s = subgroup.select(*KEYS, "subgroup_pop")
    joined = p.join(sorted_join(s), on=KEYS, how="left")
    return joined.select(
        *KEYS,
        "population",
        "subgroup_pop",
        (F.col("population") - F.col("subgroup_pop")).alias("free_pop"),
        weighted_population("population", "subgroup_pop", weight).alias("apportioned_pop"),
    )


def population_share(census: DataFrame, exclude: str = TOTAL_ROW) -> DataFrame:
    """Share of the polity's apportioned population per census year.

    Rows with no apportioned population and the published total row are left
    out before the total is taken, so the shares of a period sum to one.
    """
    kept = census.where(F.col("apportioned_pop").isNotNull() & (F.col("name") != F.lit(exclude)))
    kept = attach_group_sum(kept, ["polity", "year"], "apportioned_pop", "total_pop")
    return kept.withColumn("share_pop", ratio("apportioned_pop", "total_pop"))


def senator_power(shares: DataFrame, seats: int = SENATE_SEATS) -> DataFrame:
    """Add ``senator_power = ln(seats / share_pop)``: the log weight of fixed seats."""
    return shares.withColumn("senator_power", log_ratio(F.lit(float(seats)), F.col("share_pop")))


def senator_power_panel(population: DataFrame, subgroup: DataFrame, seats: int = SENATE_SEATS) -> DataFrame:
    """Census panel, population shares and senator power in one table."""
    shares = population_share(census_panel(population, subgroup))
    return senator_power(shares, seats).select(
        *KEYS, "population", "subgroup_pop", "apportioned_pop", "total_pop", "share_pop", "senator_power"
    )


def weight_sensitivity(
    population: DataFrame, subgroup: DataFrame, weights: tuple[float, ...] = (0.0, 0.6, 1.0)
) -> DataFrame:
    """Apportioned population of every unit-year under each subgroup weight."""
    p = population.select(*KEYS, "population")
    s = subgroup.select(*KEYS, "subgroup_pop")
    joined = p.join(s, on=KEYS, how="left")
    fanned = joined.withColumn("weight", F.explode(F.array(*[F.lit(float(w)) for w in weights])))
    free = F.col("population") - F.col("subgroup_pop")
    weighted = F.bround(free + F.col("weight") * F.col("subgroup_pop"), 0).cast("bigint")
    return fanned.select(
        *KEYS, "weight", "population", "subgroup_pop",
        F.coalesce(weighted, F.col("population")).alias("weighted_pop"),
    )


def subgroup_share(
    population: DataFrame, subgroup: DataFrame, weight: float = SUBGROUP_WEIGHT, exclude: str = TOTAL_ROW
) -> DataFrame:
    """Subgroup share of each unit's population and the population the weight removes."""
    p = population.select(*KEYS, "population").where(F.col("name") != F.lit(exclude))
    s = subgroup.select(*KEYS, "subgroup_pop")
    joined = p.join(s, on=KEYS, how="left")
    free = F.col("population") - F.col("subgroup_pop")
    weighted = F.bround(free + F.lit(float(weight)) * F.col("subgroup_pop"), 0).cast("bigint")
    return joined.select(
        *KEYS,
        "population",
        "subgroup_pop",
        ratio("subgroup_pop", "population").alias("subgroup_frac"),
        F.when(F.col("subgroup_pop").isNotNull(), F.col("population") - weighted).alias("removed"),
    )


def equal_seat_index(population: DataFrame, n_units: int | str = DEFAULT_UNITS, exclude: str = TOTAL_ROW) -> DataFrame:
    """Log index of equal seats: ``ln((1 / n_units) / share_pop)`` with its band.

    ``n_units`` is a fixed count, or ``"count"`` for the number of units of
    each polity and year.
    """
    kept = population.select(*KEYS, "population").where(
        F.col("population").isNotNull() & (F.col("name") != F.lit(exclude))
    )
    aggs = {"total_pop": F.sum("population")}
    if n_units == "count":
        aggs["__units"] = F.count(F.lit(1))
    kept = attach_group_aggregates(kept, ["polity", "year"], aggs)
    share = ratio("population", "total_pop")
    units = F.col("__units") if n_units == "count" else F.lit(float(n_units))
    out = kept.withColumn("share_pop", share).withColumn(
        "senate_rep_index", log_ratio(ratio(F.lit(1.0), units), F.col("share_pop"))
    )
    return out.select(
        *KEYS, "population", "share_pop", "senate_rep_index",
        log_band("senate_rep_index").alias("s_ri_cat"),
    )


def total_row_reconciliation(population: DataFrame, total_name: str = TOTAL_ROW) -> DataFrame:
    """Published total row against the sum of the units, per polity and year."""
    distinct_rows = population.select(*KEYS, "population").distinct()
    is_total = F.col("name") == F.lit(total_name)
    agg = distinct_rows.groupBy("polity", "year").agg(
        F.max(F.when(is_total, F.col("population"))).alias("reported"),
        F.sum(F.when(~is_total, F.col("population"))).alias("units_sum"),
    )
    return agg.select(
        "polity", "year", "reported", "units_sum",
        (F.col("reported") - F.col("units_sum")).alias("difference"),
    )


def unmatched_unit_names(
    population: DataFrame, subgroup: DataFrame, seats: DataFrame, codes: DataFrame, total_name: str = TOTAL_ROW
) -> DataFrame:
    """Unit names that fail to join between population, subgroup and seat tables."""
    pop_names = population.where(F.col("name") != F.lit(total_name)).select("polity", "name").distinct()
    sub_names = subgroup.select("polity", "name").distinct()
    seated_codes = seats.select("polity", "code").distinct()
    seat_names = (
        codes.select("polity", "code", "name")
        .join(seated_codes, on=["polity", "code"], how="left_semi")
        .select("polity", "name")
        .distinct()
    )
    subgroup_only = sub_names.join(pop_names, ["polity", "name"], "left_anti").withColumn("problem", F.lit("subgroup_only"))
    no_seats = pop_names.join(seat_names, ["polity", "name"], "left_anti").withColumn("problem", F.lit("no_seats"))
    no_population = seat_names.join(pop_names, ["polity", "name"], "left_anti").withColumn("problem", F.lit("no_population"))
    return subgroup_only.unionByName(no_seats).unionByName(no_population)


def metric_color_scale(panel: DataFrame, metric: str = "senator_power") -> DataFrame:
    """Colour positions of a map metric per polity: linear 0..1 and diverging."""
    scaled = rescale_by_group(panel, ["polity"], metric, "fill_linear", "fill_diverging")
    return scaled.select(*KEYS, metric, "fill_linear", "fill_diverging")


# ---------------------------------------------------------------- entry points


def _census_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return census_panel(load(spark, data_dir, "unit_population"), load(spark, data_dir, "unit_subgroup"))


def census_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census panel with free and apportioned population, also written as CSV."""
    panel = cut_lineage(_census_panel(spark, data_dir))
    write_csv(panel, f"{fresh_output_folder(spark, 'census_panel')}/census")
    return panel


def population_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's share of the polity's apportioned population per year."""
    panel = _census_panel(spark, data_dir)
    return population_share(panel).select(*KEYS, "apportioned_pop", "total_pop", "share_pop")


def senator_power_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population share and the log power of two senate seats per unit-year."""
    return senator_power_panel(load(spark, data_dir, "unit_population"), load(spark, data_dir, "unit_subgroup"))


def weighted_population_sensitivity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportioned population under subgroup weights 0, 0.6 and 1."""
    return weight_sensitivity(load(spark, data_dir, "unit_population"), load(spark, data_dir, "unit_subgroup"))


def subgroup_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subgroup fraction of each unit's population and what the weight removes."""
    return subgroup_share(load(spark, data_dir, "unit_population"), load(spark, data_dir, "unit_subgroup"))


def equal_seat_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-seat log index per unit and census year."""
    return equal_seat_index(load(spark, data_dir, "unit_population"))


def total_row_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published totals against unit sums."""
    return total_row_reconciliation(load(spark, data_dir, "unit_population"))


def unmatched_unit_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that do not join across the census tables."""
    return unmatched_unit_names(
        load(spark, data_dir, "unit_population"),
        load(spark, data_dir, "unit_subgroup"),
        load(spark, data_dir, "unit_seats"),
        load(spark, data_dir, "unit_codes"),
    )


def metric_color_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour positions of senator power for maps."""
    # The colour range is joined back to the panel it was taken from: the
    # panel is written once instead of being rebuilt for each side.
    return metric_color_scale(cut_lineage(senator_power_report_job(spark, data_dir)))
