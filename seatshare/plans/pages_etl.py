"""Tables extracted from stored web pages.

Four page layouts feed the apportionment data:

* historical population pages: wikitables 1, 3 and 4 hold population and
  wikitable 2 the subgroup, header in row 1, names in column 1, an
  ``Admitted`` column to skip, then one column per census year;
* apportionment pages: wikitable 2 has a title row, the header in row 2,
  three note rows and data from row 6, with unit codes under ``Year``;
* house member pages: after two non-county tables, one headline and one
  table per county;
* upper-district info boxes: title cells paired with content cells.

Only each url's latest successful fetch is used.  Every page is parsed once into a
record with its polity, tables and texts, which Spark expressions take apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatshare.functions.columns import collapse_space, nearest_decade, strip_newlines, whole_number
from seatshare.operators.totals import attach_group_sum
from seatshare.plans.census import census_panel
from seatshare.plans.crosswalk import clean_category, crosswalk_from_categories, district_urls
from seatshare.plans.municipal import normalize_roster
from seatshare.sources.csvio import write_csv
from seatshare.sources.html import ASCII_SPACE
from seatshare.sources.pages import (
    fetches_per_url,
    latest_fetches,
    page_records,
    parse_pages,
    select_nodes,
    table_rows,
    url_polity,
)
from seatshare.sources.tables import cut_lineage, fresh_output_folder, load, sorted_join
from seatshare.sources.workers import ship_package

WIKITABLE = "table.wikitable"
HEADLINE = ".mw-headline"
INFO_TITLE = ".info-table-title-td"
INFO_CONTENT = ".info-table-contents-td"
POPULATION_TABLES = (1, 3, 4)
SUBGROUP_TABLE = 2
SEAT_TABLE = 2
SEAT_HEADER_ROW = 2
SEAT_FIRST_ROW = 6
# Non-county tables and headlines before the first county of a member page.
ROSTER_TABLE_OFFSET = 2
ROSTER_HEADLINE_OFFSET = 4
ROSTER_COLUMNS = ("district_num", "rep_name", "party", "municipality", "first_elected")
FOOTNOTE = r"\[[0-9]+\]"
INFOBOX_URL = r"^https://atlas\.example/([^/]+)/upper-district-([0-9]+)/overview$"


def _path_ends(suffix: str) -> F.Column:
    return F.col("url").rlike(f"^[^?#]*/{suffix}([?#].*)?$")


def current_pages(pages: DataFrame, suffix: str) -> DataFrame:
    """``polity`` and ``html`` of the latest successful fetch of each url whose path ends in ``/suffix``."""
    return latest_fetches(pages.where(_path_ends(suffix))).select(url_polity("url").alias("polity"), "html")


def _cell(cells: str | F.Column, place: int | F.Column) -> F.Column:
    """Text of a cell (from 0) without outer white space; null beyond the row."""
    return F.btrim(F.get(cells, F.lit(place) if isinstance(place, int) else place), F.lit(ASCII_SPACE))


def table_body_rows(tables: DataFrame, header: F.Column, first: int) -> DataFrame:
    """``(polity, header, cells)`` for every row of ``table`` from row ``first`` (from 1) on."""
    # The header is taken out before the rows are: else each row would carry its whole table.
    parts = tables.select("polity", header.alias("header"), F.slice("table", first, F.size("table")).alias("body"))
    return parts.select("polity", "header", F.explode("body").alias("cells"))


def census_table_values(records: DataFrame, tables: tuple[int, ...], value: str) -> DataFrame:
    """Long ``(polity, name, year, value)`` rows from the census tables of page records."""
    wanted = F.explode(F.array(*[F.get("tables", F.lit(t - 1)) for t in tables]))
    rows = table_body_rows(records.select("polity", wanted.alias("table")), F.get("table", F.lit(0)), 2)
    cells = rows.select("polity", "cells", F.posexplode("header").alias("at", "head"))
    # A null header is padding under a longer row, not a column.
    cells = cells.withColumn("head", F.btrim("head", F.lit(ASCII_SPACE))).where("at > 0 and head <> 'Admitted'")
    return cells.select(
        "polity",
        # Names stay as printed, outer spaces included, but for footnotes.
        F.regexp_replace(F.get("cells", F.lit(0)), FOOTNOTE, "").alias("name"),
        F.col("head").try_cast("int").alias("year"),
        whole_number(_cell("cells", F.col("at"))).alias(value),
    )


def population_tables(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(population, subgroup)`` panels from historical population pages."""
    # Both panels come from one parse of each page.
    records = cut_lineage(page_records(current_pages(pages, "Historical_population"), [], WIKITABLE))
    population = census_table_values(records, POPULATION_TABLES, "population")
    subgroup = census_table_values(records, (SUBGROUP_TABLE,), "subgroup_pop")
    return population, subgroup


def seat_table(pages: DataFrame, codes: DataFrame) -> DataFrame:
    """Tidy seat panel from apportionment pages (years aligned, names, totals)."""
    # Seats and their totals come from one parse of each page.
    records = cut_lineage(page_records(current_pages(pages, "Apportionment"), [], WIKITABLE))
    tables = records.select("polity", F.get("tables", F.lit(SEAT_TABLE - 1)).alias("table"))
    header = F.transform(F.get("table", F.lit(SEAT_HEADER_ROW - 1)), lambda cell: F.btrim(cell, F.lit(ASCII_SPACE)))
    rows = table_body_rows(tables, header, SEAT_FIRST_ROW)
    # Unit codes stand in the column titled Year; without one there are no codes.
    code_at = F.array_position("header", "Year").cast("int") - 1
    cells = rows.select("polity", "cells", code_at.alias("code_at"), F.posexplode("header").alias("at", "head"))
    tidy = cells.where("at <> code_at and head <> 'Statehood order'").select(
        "polity",
        F.when(F.col("code_at") >= 0, _cell("cells", F.col("code_at"))).alias("state"),
        nearest_decade(F.col("head").try_cast("int")).alias("year"),
        whole_number(_cell("cells", F.col("at"))).alias("n_reps"),
    )
    names = codes.select("polity", F.col("code").alias("state"), F.col("name").alias("state_name"))
    tidy = tidy.join(sorted_join(names), ["polity", "state"], "left")
    return attach_group_sum(tidy, ["polity", "year"], "n_reps", "total_reps").select(
        "polity", "state", "year", "n_reps", "state_name", "total_reps"
    )


def roster_tables(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(roster_rows, county_headings)`` from house member pages."""
    # Rows and headlines come from one parse of each page.
    records = cut_lineage(page_records(current_pages(pages, "House_members"), [HEADLINE], WIKITABLE))
    counties = F.slice("tables", ROSTER_TABLE_OFFSET + 1, F.size("tables"))
    tables = records.select("polity", F.posexplode(counties).alias("at", "table"))
    county_id = (F.col("at") + 1).cast("string").alias("county_id")
    rows = tables.select("polity", county_id, F.explode(F.slice("table", 2, F.size("table"))).alias("cells"))
    roster = rows.select("polity", "county_id", *[_cell("cells", i).alias(c) for i, c in enumerate(ROSTER_COLUMNS)])
    headlines = F.slice(F.get("texts", F.lit(0)), F.lit(ROSTER_HEADLINE_OFFSET + 1), F.size(counties))
    headings = records.select("polity", F.posexplode(headlines).alias("at", "headline"))
    return roster, headings.select("polity", county_id, F.lower("headline").alias("county_name"))


def infobox_pairs(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(facts, mismatches)`` from current info-box pages; facts name their ``url``.

    A page whose numbers of title and content cells differ yields no facts and
    one mismatch row ``(page_id, url, n_titles, n_contents)``.
    """
    boxes = current.where(F.col("url").rlike(INFOBOX_URL)).select("page_id", "url", "html")
    titles, contents = F.get("texts", F.lit(0)), F.get("texts", F.lit(1))
    # Facts and mismatches come from one parse of each page.
    records = cut_lineage(page_records(boxes, [INFO_TITLE, INFO_CONTENT]).select(
        "page_id", "url", titles.alias("title"), contents.alias("content")
    ))
    paired = F.size("title") == F.size("content")
    facts = records.where(paired).select("url", F.inline(F.arrays_zip("title", "content"))).select(
        "url",
        F.regexp_extract("url", INFOBOX_URL, 1).alias("polity"),
        F.regexp_extract("url", INFOBOX_URL, 2).cast("int").alias("sd_id"),
        clean_category("title").alias("category"),
        strip_newlines("content").alias("value"),
    )
    mismatches = records.where(~paired).select(
        "page_id", "url", F.size("title").cast("bigint").alias("n_titles"), F.size("content").cast("bigint").alias("n_contents")
    )
    return facts, mismatches


def district_page_urls(pages: DataFrame) -> DataFrame:
    """``(polity, sd_id, sd_url)`` for 1..largest stored district number per polity."""
    stored = pages.where(F.col("url").rlike(INFOBOX_URL)).select(
        F.regexp_extract("url", INFOBOX_URL, 1).alias("polity"),
        F.regexp_extract("url", INFOBOX_URL, 2).cast("int").alias("sd_id"),
    )
    return district_urls(stored)


# ---------------------------------------------------------------- entry points


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "source_pages")


def page_cells(pages: DataFrame) -> DataFrame:
    """Every table cell of ``pages`` with its text: ``(page_id, table_idx, row_idx, col_idx, text)``."""
    rows = table_rows(parse_pages(pages, [], "table"))
    cells = rows.select("page_id", "table_idx", "row_idx", F.posexplode("cells").alias("__at", "text"))
    return cells.select("page_id", "table_idx", "row_idx", (F.col("__at") + 1).alias("col_idx"), "text")


def clean_column_name(header: F.Column) -> F.Column:
    """Lower case, with ``_`` for each run of other characters than letters and digits; never empty."""
    name = F.regexp_replace(F.lower(F.coalesce(header, F.lit(""))), r"[^\p{L}\p{Nd}]+", "_")
    name = F.regexp_replace(name, "^_|_$", "")
    return F.when((name == "") | name.rlike(r"^\p{Nd}"), F.concat(F.lit("x"), name)).otherwise(name)


def unique_names(names: list[str]) -> list[str]:
    """Append ``_n`` to the n-th of equal names until all differ."""
    while len(set(names)) < len(names):
        seen: dict[str, int] = {}
        renamed = []
        for name in names:
            seen[name] = seen.get(name, 0) + 1
            renamed.append(f"{name}_{seen[name]}" if seen[name] > 1 else name)
        names = renamed
    return names


def table_records(pages: DataFrame) -> DataFrame:
    """One row per cell below a table's first row, under a clean name made from that row."""
    ship_package(pages.sparkSession)
    rows = cut_lineage(table_rows(parse_pages(pages, [], "table")))
    unique = F.udf(lambda names: unique_names(names), "array<string>")
    heads = rows.where("row_idx = 1").select("page_id", "table_idx", unique(F.transform("cells", clean_column_name)).alias("names"))
    named = rows.where("row_idx > 1").join(heads, ["page_id", "table_idx"])
    cells = named.select("page_id", "table_idx", "row_idx", "cells", F.posexplode("names").alias("__at", "column_name"))
    value = F.get("cells", F.col("__at"))
    return cells.select(
        "page_id", "table_idx", "row_idx", (F.col("__at") + 1).alias("col_idx"), "column_name",
        F.when(value != "", value).alias("value"),
    )


def cell_revisions(pages: DataFrame) -> DataFrame:
    """Table cells whose text differs between a fetch and the successful fetch before it."""
    fetches = pages.where(F.col("html").isNotNull())
    in_order = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    narrow = fetches.select("url", "page_id", "fetched_at")
    steps = narrow.withColumn("prev_page_id", F.lag("page_id").over(in_order)).where(F.col("prev_page_id").isNotNull())
    steps = cut_lineage(steps)
    compared = steps.select("page_id").union(steps.select("prev_page_id")).distinct()
    cells = cut_lineage(page_cells(fetches.join(compared, "page_id", "left_semi")).where("text <> ''"))
    place = ["page_id", "table_idx", "row_idx", "col_idx"]
    earlier = cells.withColumnsRenamed({"page_id": "prev_page_id", "text": "old_text"}).join(
        steps.select("page_id", "prev_page_id"), "prev_page_id"
    )
    later = cells.join(steps.select("page_id"), "page_id", "left_semi").withColumnRenamed("text", "new_text")
    both = later.join(earlier.drop("prev_page_id"), place, "full")
    changed = both.where(~F.col("old_text").eqNullSafe(F.col("new_text")))
    return changed.join(steps, "page_id").select(
        "url", "page_id", "prev_page_id", "fetched_at", *place[1:], "old_text", "new_text"
    )


def page_table_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table of every url's current page as records under clean column names."""
    current = cut_lineage(latest_fetches(_pages(spark, data_dir)).select("page_id", "url", "html"))
    return table_records(current).join(current.select("page_id", "url"), "page_id").select(
        "url", "table_idx", "row_idx", "col_idx", "column_name", "value"
    )


def page_figure_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table figures that changed from one fetch of a page to the next."""
    return cell_revisions(_pages(spark, data_dir))


def pages_for_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current copy of every stored url with its fetch count."""
    return fetches_per_url(_pages(spark, data_dir))


def page_nodes_by_selector_job(
    spark: SparkSession, data_dir: str, selector: str = "span.mw-headline", positions: list[int] | None = None
) -> DataFrame:
    """Text of nodes matching a selector on every stored page, at ``positions`` (from 1) if given."""
    parsed = parse_pages(_pages(spark, data_dir), [selector], None)
    nodes = select_nodes(parsed, selector)
    if positions is not None:
        nodes = nodes.where(F.col("node_idx").isin(positions))
    return nodes.select(F.col("page_id").cast("bigint"), F.col("node_idx").cast("int"), "text")


def page_table_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table of every stored page as a padded grid of cell texts."""
    parsed = parse_pages(_pages(spark, data_dir), [], "table")
    return table_rows(parsed)


def shared_page_node_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headings, list items and ad blocks of the shared web-page table."""
    selectors = ["h1", "li", "div.ad"]
    parsed = parse_pages(load(spark, data_dir, "pages", ["page_id", "html"]), selectors, None)
    return parsed.where(F.col("kind") == "node").select(
        "page_id", "selector", "node_idx", collapse_space("text").alias("text")
    )


def population_tables_from_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population panel from historical population pages."""
    return population_tables(_pages(spark, data_dir))[0]


def subgroup_table_from_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subgroup panel from historical population pages."""
    return population_tables(_pages(spark, data_dir))[1]


def seat_table_from_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tidy seat table from apportionment pages."""
    return seat_table(_pages(spark, data_dir), load(spark, data_dir, "unit_codes"))


def census_etl_from_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages to population, subgroup, seat and census tables, written as CSV.

    Returns the census table.  Each run writes a folder of its own; readers take the
    latest (``latest_output_folder``).
    """
    pages = _pages(spark, data_dir)
    population, subgroup = (cut_lineage(t) for t in population_tables(pages))
    seats = seat_table(pages, load(spark, data_dir, "unit_codes"))
    folder = fresh_output_folder(spark, "census_etl")
    census = cut_lineage(census_panel(population, subgroup))
    write_csv(population, f"{folder}/population")
    write_csv(subgroup, f"{folder}/subgroup")
    write_csv(seats, f"{folder}/seats")
    write_csv(census, f"{folder}/census")
    return census


def roster_from_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printed roster rows from house member pages."""
    return roster_tables(_pages(spark, data_dir))[0]


def county_headings_from_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """County headings paired with roster table positions."""
    return roster_tables(_pages(spark, data_dir))[1]


def roster_etl_from_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """House member pages to the normalized roster, written as CSV."""
    roster, headings = roster_tables(_pages(spark, data_dir))
    folder = fresh_output_folder(spark, "roster_etl")
    normalized = cut_lineage(normalize_roster(roster, headings))
    write_csv(normalized, f"{folder}/roster")
    return normalized


def district_facts_from_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Info-box key/value rows; pages with unequal cell counts are reported."""
    facts, mismatches = infobox_pairs(latest_fetches(_pages(spark, data_dir)))
    folder = fresh_output_folder(spark, "district_facts")
    write_csv(mismatches, f"{folder}/mismatched_pages")
    return facts.drop("url")


def crosswalk_etl_from_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """District url list to stored info boxes to the crosswalk, written as CSV."""
    pages = _pages(spark, data_dir)
    urls = district_page_urls(pages)
    wanted = latest_fetches(pages.join(urls.select(F.col("sd_url").alias("url")), "url", "left_semi"))
    facts, mismatches = infobox_pairs(wanted)
    folder = fresh_output_folder(spark, "crosswalk_etl")
    crosswalk = cut_lineage(crosswalk_from_categories(facts))
    write_csv(mismatches, f"{folder}/mismatched_pages")
    write_csv(crosswalk, f"{folder}/crosswalk")
    return crosswalk
