"""Representation indices: house seats and senate seats against population.

The log representation index of a unit is ``ln(seat_share / population_share)``
within its polity and census year: zero is parity, positive means more seats
than its population warrants.  The senate index replaces the seat share with
an equal share ``1 / n_units``.  Population shares are taken over the rows that
joined to the seat panel, so units without seats or without a population row
are handled the way the published seat table implies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatshare.functions.columns import log_band, log_ratio, plain_number, ratio, text_or_na
from seatshare.operators.ranking import number_rows
from seatshare.operators.totals import attach_group_aggregates, attach_group_count, attach_group_sum
from seatshare.plans.seats import tidy_seat_panel
from seatshare.sources.tables import cut_lineage, load

# Census years of the house report.
REPORT_YEARS = (1800, 1870, 1940, 2010)
# Unit count behind the equal senate share.
SENATE_UNITS = 50


def seats_with_population(panel: DataFrame, population: DataFrame) -> DataFrame:
    """Seat panel left-joined to population on polity, unit name and year."""
    pop = population.select(
        F.col("polity").alias("__p_polity"), F.col("name").alias("__p_name"),
        F.col("year").alias("__p_year"), "population",
    )
    cond = (
        (F.col("polity") == F.col("__p_polity"))
        & (F.col("state_name") == F.col("__p_name"))
        & (F.col("year") == F.col("__p_year"))
    )
    return panel.join(pop, on=cond, how="left").drop("__p_polity", "__p_name", "__p_year")


def add_log_indices(joined: DataFrame, n_units: int = SENATE_UNITS) -> DataFrame:
    """Population share, seat share, house index and senate index per row."""
    out = attach_group_sum(joined, ["polity", "year"], "population", "total_pop")
    out = out.withColumn("share_pop", ratio("population", "total_pop"))
    out = out.withColumn("seat_share", ratio("n_reps", "total_reps"))
    out = out.withColumn("rep_index", log_ratio("seat_share", "share_pop"))
    return out.withColumn("senate_rep_index", log_ratio(F.lit(1.0 / n_units), F.col("share_pop")))


def log_index_rows(seats: DataFrame, codes: DataFrame, population: DataFrame, years: tuple[int, ...] | None = None) -> DataFrame:
    """House and senate indices for every seat row, optionally for some years.

    The year filter keeps or drops whole (polity, year) groups, so it is
    applied before the totals and reaches the population scan.  The joined rows
    are read for the totals and again to attach them, so they are written once.
    """
    panel = tidy_seat_panel(seats, codes)
    if years is not None:
        panel = panel.where(F.col("year").isin(list(years)))
        population = population.where(F.col("year").isin(list(years)))
    return add_log_indices(cut_lineage(seats_with_population(panel, population)))


def report_label(state: str, share: str, index: str) -> F.Column:
    """Chart label ``'{state}: {share %, 2 places}%, RI: {index, 2 places}'``."""
    return F.concat(
        text_or_na(state), F.lit(": "), plain_number(F.col(share) * 100, 2),
        F.lit("%, RI: "), plain_number(index, 2),
    )


def house_index_report(rows: DataFrame) -> DataFrame:
    """Report columns: indices, both bands and the chart label."""
    return rows.select(
        "polity", "state", "year", "n_reps", "state_name", "total_reps", "population", "total_pop",
        "share_pop", "rep_index", "senate_rep_index",
        log_band("rep_index").alias("h_ri_cat"),
        log_band("senate_rep_index").alias("s_ri_cat"),
        report_label("state", "share_pop", "senate_rep_index").alias("label"),
    )


def representation_band_counts(rows: DataFrame) -> DataFrame:
    """Units per polity, year and house band (null band included)."""
    banded = rows.select("polity", "year", log_band("rep_index").alias("band"))
    return banded.groupBy("polity", "year", "band").agg(F.count(F.lit(1)).alias("n_units"))


def index_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the house index per year (rank error <= n / accuracy)."""
    vals = rows.where(F.col("rep_index").isNotNull())
    agg = vals.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("rep_index", [0.25, 0.5, 0.75], accuracy).alias("__q"),
    )
    return agg.select(
        "year", "n",
        F.col("__q")[0].alias("q25"), F.col("__q")[1].alias("q50"), F.col("__q")[2].alias("q75"),
    )


def index_global_rank(rows: DataFrame) -> DataFrame:
    """One global order of all unit-years by house index, descending."""
    # No index without seats and people: such rows can go before the totals are joined to them.
    vals = rows.where("n_reps <> 0 AND population <> 0").where(F.col("rep_index").isNotNull())
    ranked = number_rows(
        cut_lineage(vals.select("polity", "state", "year", "population", "rep_index")), [], "rep_index", True,
        [F.asc("polity"), F.asc("state"), F.asc("year"), F.asc_nulls_last("population")],
        "global_rank", dtype="bigint",
    )
    return ranked.select("global_rank", "polity", "state", "year", "population", "rep_index")


def unit_order_by_index(rows: DataFrame) -> DataFrame:
    """Mean and median house index per unit with chart positions in the polity."""
    vals = rows.where(F.col("rep_index").isNotNull())
    # The mean is summed in decimal so it is the same whatever order the rows
    # arrive in; a floating-point sum can differ in its last bit between two
    # computations of the same plan, and the positions must agree with it.
    per_unit = vals.groupBy("polity", "state").agg(
        F.avg(F.col("rep_index").cast("decimal(38,18)")).cast("double").alias("mean_index"),
        F.median("rep_index").alias("median_index"),
    )
    out = number_rows(per_unit, ["polity"], "mean_index", False, [F.asc("state")], "pos_mean")
    out = number_rows(out, ["polity"], "median_index", False, [F.asc("state")], "pos_median")
    return out.select("polity", "state", "mean_index", "median_index", "pos_mean", "pos_median")


def senate_index_ranking(report: DataFrame, year: int = 2010, k: int = 5) -> DataFrame:
    """Rank units by senate index in one year; label only the top and bottom ``k``."""
    rows = report.where(F.col("year") == year)
    rows = number_rows(rows, ["polity"], "senate_rep_index", True, [F.asc("state"), F.asc("n_reps")], "rank")
    rows = attach_group_count(rows, ["polity"], "__n")
    extreme = (F.col("rank") <= k) | (F.col("rank") > F.col("__n") - k)
    return rows.select(
        "polity", "state", "year", "rank", "senate_rep_index", "s_ri_cat",
        F.when(extreme, F.col("label")).alias("label"),
    )


def house_ranked_series(report: DataFrame) -> DataFrame:
    """Position of each unit by house index within its polity and year."""
    ranked = number_rows(
        report, ["polity", "year"], "rep_index", False, [F.asc("state"), F.asc("n_reps")], "position"
    )
    return ranked.select("polity", "state", "year", "position", "rep_index", "h_ri_cat")


# ---------------------------------------------------------------- entry points


def _rows(spark: SparkSession, data_dir: str, years=None) -> DataFrame:
    return log_index_rows(
        load(spark, data_dir, "unit_seats"),
        load(spark, data_dir, "unit_codes"),
        load(spark, data_dir, "unit_population", ["polity", "name", "year", "population"]),
        years,
    )


def house_index_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """House and senate indices, bands and labels for the report years."""
    return house_index_report(_rows(spark, data_dir, REPORT_YEARS))


def log_index_all_years_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """House index for every unit and census year."""
    return _rows(spark, data_dir).select(
        "polity", "state", "year", "n_reps", "population", "seat_share", "share_pop", "rep_index"
    )


def representation_band_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many units fall in each house band per polity and year."""
    return representation_band_counts(_rows(spark, data_dir))


def index_quantiles_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the house index per year."""
    return index_quantiles(_rows(spark, data_dir))


# The ranking jobs read their index table several times (range bounds, sorting,
# group counts); it is written once to the shared folder so the input tables are
# scanned once instead of once per reading.


def index_global_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global rank of all unit-years by house index."""
    return index_global_rank(_rows(spark, data_dir))


def unit_order_by_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart order of units by mean and median house index."""
    return unit_order_by_index(cut_lineage(_rows(spark, data_dir)))


def senate_index_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senate-index ranking for 2010 with labels on the extremes."""
    return senate_index_ranking(cut_lineage(house_index_report_job(spark, data_dir)))


def house_ranked_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """House index positions per polity and year for charts."""
    return house_ranked_series(cut_lineage(house_index_report_job(spark, data_dir)))
