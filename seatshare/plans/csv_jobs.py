"""CSV exports of the tidy national tables, and the population round trip.

The tidy outputs are handed to spreadsheet users as CSV: a header row,
``NA`` for missing values and quotes only where a field needs them.  Row
counts are taken while the files are written (a Spark ``Observation`` on the
write), so reporting them costs no extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from seatshare.plans.census import TOTAL_ROW, census_panel
from seatshare.plans.seats import tidy_seat_panel
from seatshare.sources.csvio import read_csv, write_csv
from seatshare.sources.releases import Release, current_release
from seatshare.sources.tables import fresh_output_folder, load

CENSUS_RELEASE = "census_release"
POPULATION_SCHEMA = "polity string, name string, year int, population bigint"


def write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` as CSV under ``path`` and return the number of data rows written."""
    observed = Observation()
    write_csv(df.observe(observed, F.count(F.lit(1)).alias("rows")), path)
    return int(observed.get["rows"])


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each named table to ``{folder}/{name}``; one ``(output, rows_written)`` row each."""
    counts = [(name, write_counted(df, f"{folder}/{name}")) for name, df in tables.items()]
    return spark.createDataFrame(counts, "output string, rows_written bigint")


def census_outputs(population: DataFrame, subgroup: DataFrame, seats: DataFrame, codes: DataFrame) -> dict[str, DataFrame]:
    """The four national outputs: raw population and subgroup, tidy seats and the census panel."""
    return {
        "population": population,
        "subgroup": subgroup,
        "seats": tidy_seat_panel(seats, codes),
        "census": census_panel(population, subgroup),
    }


def census_summary(outputs: dict[str, DataFrame]) -> DataFrame:
    """Totals of the four national outputs per polity and year, without the published total rows."""
    totals = {
        "total_pop": ("population", "name", "population"),
        "total_subgroup_pop": ("subgroup", "name", "subgroup_pop"),
        "total_apportioned_pop": ("census", "name", "apportioned_pop"),
        "total_reps": ("seats", "state_name", "n_reps"),
    }
    values = None
    for total, (output, name, value) in totals.items():
        counted = F.when(~F.col(name).eqNullSafe(TOTAL_ROW), F.col(value)).cast("bigint")
        rows = outputs[output].select("polity", "year", counted.alias(total))
        values = rows if values is None else values.unionByName(rows, allowMissingColumns=True)
    return values.groupBy("polity", "year").agg(*[F.sum(total).alias(total) for total in totals])


def publish_census(spark: SparkSession, outputs: dict[str, DataFrame]) -> None:
    """Publish the national outputs with a summary made from the files themselves."""
    release = Release(spark, CENSUS_RELEASE)
    written = {name: release.add(name, rows) for name, rows in outputs.items()}
    release.add("summary", census_summary(written))
    release.publish()


def population_csv_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the population panel as CSV and read it back with the declared schema."""
    population = load(spark, data_dir, "unit_population", ["polity", "name", "year", "population"])
    folder = fresh_output_folder(spark, "population_csv")
    write_csv(population, folder)
    return read_csv(spark, folder, POPULATION_SCHEMA)


def _national_outputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return census_outputs(
        load(spark, data_dir, "unit_population", ["polity", "name", "year", "population"]),
        load(spark, data_dir, "unit_subgroup", ["polity", "name", "year", "subgroup_pop"]),
        load(spark, data_dir, "unit_seats", ["polity", "code", "year", "seats"]),
        load(spark, data_dir, "unit_codes", ["polity", "code", "name"]),
    )


def census_csv_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write population, subgroup, seats and census as CSV folders; report rows written."""
    return export_tables(spark, _national_outputs(spark, data_dir), fresh_output_folder(spark, "census_csv"))


def census_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the national tables as one release and return the summary that its readers see."""
    publish_census(spark, _national_outputs(spark, data_dir))
    return current_release(spark, CENSUS_RELEASE)["summary"]
