"""Municipal estimates, the house roster and the municipal house index.

The local house is elected by districts that span several municipalities.
The printed roster lists each member once with the places of the district;
normalising it gives one row per member and municipality.  A municipality's
share of members against its share of population gives the linear index
``share_reps / share_pop - 1`` (zero is parity).

Text is lowercased for matching.  Because the polity code is text too, it is
lowercased with the rest; the county headings are matched on the lowercased
code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatshare.functions.columns import (
    linear_band,
    pad_left,
    plain_number,
    ratio,
    remove_punctuation,
    text_or_na,
    title_case,
    whole_number,
)
from seatshare.operators.ranking import number_rows
from seatshare.operators.reshape import explode_pieces, unpivot_columns
from seatshare.operators.totals import attach_group_aggregates, attach_group_sum
from seatshare.sources.csvio import read_csv
from seatshare.sources.tables import cut_lineage, load

ESTIMATE_COLUMNS = ["est_2000", "est_2010", "est_2017"]
ID_COLUMNS = ["polity", "county", "municipality"]
ESTIMATES_TEXT_SCHEMA = ", ".join(f"{c} string" for c in ID_COLUMNS + ESTIMATE_COLUMNS)
# Estimate year used for the current population.
CURRENT_YEAR = "2017"
# Outlier threshold for chart labels.
LABEL_THRESHOLD = 20
# Ward notes and other parenthesised parts, with the white space before them.
PARENTHETICAL = r"\s*\([^)]*\)"


def estimates_long(estimates: DataFrame) -> DataFrame:
    """One row per municipality and estimate column, nulls kept."""
    long = unpivot_columns(estimates.select(*ID_COLUMNS, *ESTIMATE_COLUMNS), ID_COLUMNS, ESTIMATE_COLUMNS, "__col", "__text")
    return long.select(
        *ID_COLUMNS,
        F.regexp_extract("__col", r"(\d{4})", 1).cast("int").alias("year"),
        whole_number("__text").alias("estimate"),
    )


def estimates_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Long typed estimates from CSV files of the wide table.

    Every column is read as text (``NA`` is null, nothing trimmed, CRLF or LF
    line ends), then unpivoted and parsed as in ``estimates_long``.
    """
    return estimates_long(read_csv(spark, path, ESTIMATES_TEXT_SCHEMA))


def tidy_population(estimates: DataFrame, year: str = CURRENT_YEAR) -> DataFrame:
    """Complete rows only, lowercased, for one estimate year.

    Rows with a null anywhere are dropped first; only then is the chosen year
    column taken, which equals unpivoting all years and keeping one.
    """
    complete = estimates.select(*ID_COLUMNS, *ESTIMATE_COLUMNS).na.drop(how="any")
    return complete.select(
        F.lower("polity").alias("polity"),
        F.lower("county").alias("county"),
        F.lower("municipality").alias("municipality"),
        F.lit(year.lower()).alias("year"),
        whole_number(f"est_{year}").alias("pop"),
    )


def normalize_roster(roster_rows: DataFrame, headings: DataFrame) -> DataFrame:
    """One row per member and municipality with the county name and district key."""
    text_cols = ["polity", "county_id", "district_num", "rep_name", "party", "municipality"]
    r = roster_rows.select(*[F.lower(c).alias(c) for c in text_cols])
    r = r.withColumn("municipality", F.regexp_replace("municipality", PARENTHETICAL, ""))
    r = explode_pieces(r, "municipality", ", ", "__piece")
    r = r.withColumn("municipality", remove_punctuation("__piece")).drop("__piece")
    r = r.withColumn("district_num", pad_left("district_num", 2, "0"))
    h = headings.select(
        F.lower("polity").alias("__h_polity"), F.col("county_id").alias("__h_county"),
        F.lower("county_name").alias("county_name"),
    )
    cond = (F.col("polity") == F.col("__h_polity")) & (F.col("county_id") == F.col("__h_county"))
    joined = r.join(h, cond, "left")
    return joined.select(
        *text_cols,
        "county_name",
        F.concat(text_or_na("county_name"), F.lit("-"), text_or_na("district_num")).alias("district"),
    )


def distinct_names(name: str) -> F.Column:
    """Exact distinct count in which a null counts as one more value."""
    return F.count_distinct(F.col(name)) + F.max(F.when(F.col(name).isNull(), 1).otherwise(0))


def distinct_member_count(roster_rows: DataFrame) -> DataFrame:
    """Distinct lowercased member names and member-place rows per polity."""
    r = roster_rows.select(
        "polity",
        F.lower("rep_name").alias("rep_name"),
        F.size(F.split(F.regexp_replace(F.lower("municipality"), PARENTHETICAL, ""), ", ", -1)).alias("__places"),
    )
    places = F.when(F.col("__places") < 1, 1).otherwise(F.col("__places"))
    return r.groupBy("polity").agg(
        distinct_names("rep_name").cast("bigint").alias("total_reps"),
        F.sum(places).cast("bigint").alias("n_rows"),
    )


def approx_member_names(roster_rows: DataFrame, legislators: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct member names per polity (roster and national)."""
    names = roster_rows.select("polity", F.lower("rep_name").alias("name")).unionByName(
        legislators.select("polity", F.lower("full_name").alias("name"))
    )
    return names.groupBy("polity").agg(F.approx_count_distinct("name", rsd).cast("bigint").alias("approx_distinct"))


def municipal_house_index(roster: DataFrame, population: DataFrame) -> DataFrame:
    """Linear house index per municipality with band and outlier label."""
    members = roster.groupBy("polity").agg(distinct_names("rep_name").cast("bigint").alias("total_reps"))
    seats = roster.groupBy("polity", "municipality").agg(F.count(F.lit(1)).alias("n_reps"))
    seats = seats.join(members, "polity", "inner").withColumn("share_reps", ratio("n_reps", "total_reps"))
    joined = seats.join(population.select("polity", "municipality", "county", "pop"), ["polity", "municipality"], "inner")
    joined = attach_group_sum(joined, ["polity"], "pop", "total_pop")
    out = joined.withColumn("share_pop", ratio("pop", "total_pop"))
    out = out.withColumn("house_rep_index", ratio("share_reps", "share_pop") - F.lit(1.0))
    label = F.concat(title_case("municipality"), F.lit(": "), plain_number("house_rep_index", 0))
    return out.select(
        "polity", "municipality", "n_reps", "total_reps", "share_reps", "county", "pop", "total_pop",
        "share_pop", "house_rep_index",
        linear_band("house_rep_index").alias("rep_group"),
        F.when(F.col("house_rep_index") > LABEL_THRESHOLD, label).alias("label"),
    )


def municipal_ranked_series(index: DataFrame) -> DataFrame:
    """Chart position of each municipality by house index within its polity."""
    ranked = number_rows(
        index, ["polity"], "house_rep_index", False, [F.asc("municipality"), F.asc("pop")], "position"
    )
    return ranked.select("polity", "municipality", "position", "house_rep_index", "rep_group", "label")


# ---------------------------------------------------------------- entry points


def estimates_long_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipal estimates in long form."""
    return estimates_long(load(spark, data_dir, "municipal_estimates"))


def municipal_population_tidy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tidy 2017 municipal population."""
    return tidy_population(load(spark, data_dir, "municipal_estimates"))


def roster_normalize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member-by-municipality roster with district keys."""
    return normalize_roster(load(spark, data_dir, "roster_rows"), load(spark, data_dir, "county_headings"))


def distinct_member_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct house members per polity."""
    return distinct_member_count(load(spark, data_dir, "roster_rows"))


def distinct_member_count_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct member names per polity."""
    return approx_member_names(load(spark, data_dir, "roster_rows"), load(spark, data_dir, "legislators"))


def municipal_house_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipal house index from the roster and the 2017 estimates."""
    return municipal_house_index(roster_normalize_job(spark, data_dir), municipal_population_tidy_job(spark, data_dir))


def municipal_ranked_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart series of the municipal house index."""
    # The numbering reads the index twice (range bounds and sorting): it is written once.
    return municipal_ranked_series(cut_lineage(municipal_house_index_job(spark, data_dir)))
