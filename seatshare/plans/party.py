"""Senate delegations by party, joined to the representation indices.

A unit's two senators form its delegation: two Democrats give "Democrat",
none gives "Republican" (independents count as non-Democrats) and one gives
"Split / Other".  Current delegations are attached to every report year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatshare.operators.density import kernel_density
from seatshare.operators.ranking import number_rows
from seatshare.operators.reshape import one_hot
from seatshare.operators.totals import attach_group_count
from seatshare.plans.indices import REPORT_YEARS, house_index_report, log_index_rows, report_label
from seatshare.sources.tables import cut_lineage, load

# Party words that get an indicator column, in this order.
PARTIES = ("Democrat", "Republican", "Independent", "Libertarian")
# Delegation labels by number of Democratic senators.
DELEGATION_LABELS = {2: "Democrat", 1: "Split / Other", 0: "Republican"}


def senators(legislators: DataFrame) -> DataFrame:
    """Members of the senate (``type = 'sen'``)."""
    return legislators.where(F.col("type") == "sen")


def delegations(legislators: DataFrame, party_word: str = "Democrat") -> DataFrame:
    """``(polity, state, n_dem, party)`` per senate delegation."""
    agg = senators(legislators).groupBy("polity", "state").agg(
        F.count_if(F.col("party") == party_word).cast("bigint").alias("n_dem")
    )
    label = None
    for count, name in DELEGATION_LABELS.items():
        label = F.when(F.col("n_dem") == count, name) if label is None else label.when(F.col("n_dem") == count, name)
    return agg.withColumn("party", label)


def delegation_party_report(delegation: DataFrame, report: DataFrame) -> DataFrame:
    """Delegations left-joined to the report rows of their unit."""
    r = report.select("polity", "state", "year", "share_pop", "rep_index", "senate_rep_index")
    joined = delegation.join(r, on=["polity", "state"], how="left")
    return joined.select("polity", "state", "n_dem", "party", "year", "share_pop", "rep_index", "senate_rep_index")


def party_ranked_series(party_report: DataFrame, year: int = 2010, k: int = 5) -> DataFrame:
    """Units of one year ranked by senate index, with labels on the extremes."""
    rows = party_report.where(F.col("year") == year)
    rows = number_rows(rows, ["polity"], "senate_rep_index", True, [F.asc("state")], "rank")
    rows = number_rows(rows, ["polity"], "senate_rep_index", False, [F.asc("state")], "position")
    rows = attach_group_count(rows, ["polity"], "__n")
    extreme = (F.col("rank") <= k) | (F.col("rank") > F.col("__n") - k)
    return rows.select(
        "polity", "state", "party", "rank", "position", "senate_rep_index",
        F.when(extreme, report_label("state", "share_pop", "senate_rep_index")).alias("label"),
    )


def party_indicators(legislators: DataFrame, parties: tuple[str, ...] = PARTIES) -> DataFrame:
    """One row per senator with a 0/1 column per party word (exact, case-sensitive)."""
    s = senators(legislators).select("member_id", "full_name", "polity", "state", "party")
    return one_hot(s, "party", list(parties)).drop("party")


def party_level_codes(delegation: DataFrame) -> DataFrame:
    """Ordered category levels of the delegation labels, sorted and reversed.

    The distinct labels are at most the three delegation labels, so the level
    table is bounded and broadcast.
    """
    labels = delegation.select("party").where(F.col("party").isNotNull()).distinct()
    levels = labels.select(
        "party",
        F.row_number().over(Window.orderBy("party")).alias("level"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("__k"),
    )
    levels = levels.select(
        F.col("party").alias("__label"), "level", (F.col("__k") + 1 - F.col("level")).cast("int").alias("level_rev")
    )
    joined = delegation.join(F.broadcast(levels), F.col("party") == F.col("__label"), "left")
    return joined.select("polity", "state", "party", F.col("level").cast("int"), "level_rev")


def member_state_names(legislators: DataFrame, codes: DataFrame) -> DataFrame:
    """Senators with unit codes replaced by names; unknown codes stay as they are."""
    s = senators(legislators).select("member_id", "full_name", "polity", "state", "party")
    names = codes.select(F.col("polity").alias("__polity"), F.col("code").alias("__code"), F.col("name").alias("__name"))
    cond = (F.col("polity") == F.col("__polity")) & (F.col("state") == F.col("__code"))
    joined = s.join(names, cond, "left")
    return joined.select(
        "member_id", "full_name", "polity", "state", "party",
        F.coalesce(F.col("__name"), F.col("state")).alias("state_name"),
    )


def party_index_density(party_report: DataFrame, grid_points: int = 512) -> DataFrame:
    """Density of the house index per polity and delegation party (years pooled)."""
    vals = party_report.where(F.col("party").isNotNull() & F.col("rep_index").isNotNull())
    return kernel_density(vals, ["polity", "party"], "rep_index", grid_points)


# ---------------------------------------------------------------- entry points


def _report(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = log_index_rows(
        load(spark, data_dir, "unit_seats"),
        load(spark, data_dir, "unit_codes"),
        load(spark, data_dir, "unit_population", ["polity", "name", "year", "population"]),
        REPORT_YEARS,
    )
    return house_index_report(rows)


def _delegations(spark: SparkSession, data_dir: str) -> DataFrame:
    return delegations(load(spark, data_dir, "legislators", ["polity", "state", "type", "party"]))


def delegation_party_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delegation party per unit with the unit's representation indices."""
    return delegation_party_report(_delegations(spark, data_dir), _report(spark, data_dir))


def party_ranked_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """2010 senate-index ranking grouped by delegation party."""
    # Two numberings and a group count read the report: it is written once.
    return party_ranked_series(cut_lineage(delegation_party_report_job(spark, data_dir)))


def party_indicator_wide_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot party columns per senator."""
    return party_indicators(load(spark, data_dir, "legislators"))


def party_level_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category levels of delegation labels."""
    return party_level_codes(_delegations(spark, data_dir))


def member_state_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senators with unit names."""
    return member_state_names(load(spark, data_dir, "legislators"), load(spark, data_dir, "unit_codes"))


def party_index_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violin-chart densities of the house index per delegation party."""
    # Ranks, group statistics and value weights all read the report: it is written once.
    return party_index_density(cut_lineage(delegation_party_report_job(spark, data_dir)))
