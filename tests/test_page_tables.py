"""Lenient parsing, table records and revisions on small hand-made pages."""

from __future__ import annotations

from datetime import datetime

import pytest

from seatshare.plans import pages_etl
from seatshare.sources.pages import latest_fetches, latest_in_store, page_records, store_by_url
from seatshare.sources.tables import latest_output_folder

PAGES = "page_id bigint, url string, fetched_at timestamp, html string"


def table(*rows, cls="wikitable"):
    body = "".join("<tr>" + "".join(f"<td>{c}" for c in row) for row in rows)
    return f'<table class="{cls}">{body}</table>'


def fetches(spark, *rows):
    return spark.createDataFrame([(i, u, datetime(2020, 1, day), html) for i, u, day, html in rows], PAGES)


def test_table_records(spark):
    header = ("Seats", "Seats ", "Seats_2", "1790", " -- ", "Né à")
    html = table(header, ("1", "", "3", "4", "5", "6", "7")) + table(("only",))
    got = pages_etl.table_records(fetches(spark, (1, "u", 1, html))).collect()
    assert sorted((r.row_idx, r.col_idx, r.column_name, r.value) for r in got) == [
        (2, 1, "seats", "1"), (2, 2, "seats_2", None), (2, 3, "seats_2_2", "3"), (2, 4, "x1790", "4"),
        (2, 5, "x", "5"), (2, 6, "né_à", "6"), (2, 7, "x_2", "7"),
    ]


def test_cell_revisions(spark):
    pages = fetches(
        spark,
        (1, "u", 1, table(("a", "b"), ("c",))),
        (2, "u", 2, None),
        (4, "u", 3, table(("a", "B"), ("c", ""))),
        (3, "u", 4, table(("a", "b"))),
        (9, "v", 1, table(("once",))),
    )
    got = pages_etl.cell_revisions(pages).collect()
    assert sorted((r.page_id, r.prev_page_id, r.row_idx, r.col_idx, r.old_text, r.new_text) for r in got) == [
        (3, 4, 1, 2, "B", "b"), (3, 4, 2, 1, "c", None), (4, 1, 1, 2, "b", "B"),
    ]


def test_population_ignores_cells_beyond_the_header(spark):
    url = "https://wiki.example/P1/Historical_population"
    html = table(("Name", "Admitted", "1790"), ("Ash", "1788", "1,000", "stray"))
    rows = pages_etl.population_tables(fetches(spark, (1, url, 1, html)))[0].collect()
    assert [tuple(r) for r in rows] == [("P1", "Ash", 1790, 1000)]


def test_categories_are_cleaned_once(spark, tmp_path):
    url = "https://atlas.example/P1/upper-district-{}/overview"

    def box(title):
        return f'<td class="info-table-title-td">{title}</td><td class="info-table-contents-td">Elm, Oak</td>'

    pages = fetches(spark, (1, url.format(1), 1, box("Towns:")), (2, url.format(2), 1, box("Towns::")))
    pages.write.parquet(f"{tmp_path}/source_pages.parquet")
    got = pages_etl.crosswalk_etl_from_pages_job(spark, str(tmp_path)).collect()
    assert sorted((r.sd_id, r.town) for r in got) == [(1, "elm"), (1, "oak")]
    written = latest_output_folder(spark, "crosswalk_etl", "crosswalk")
    assert spark.read.option("header", True).csv(written).count() == 2
    pages_etl.crosswalk_etl_from_pages_job(spark, str(tmp_path))
    assert latest_output_folder(spark, "crosswalk_etl", "crosswalk") > written


def test_names_stay_as_printed(spark):
    html = table(("Name", "1790")) + table(("Name", "1790")) + table((" Name ", " Admitted", " 1790 "), (" Ash [3] ", "x", " 1,2 "), (" Elm\n", "", "7"))
    url = "https://wiki.example/P1/Historical_population"
    rows = pages_etl.population_tables(fetches(spark, (1, url, 1, html)))[0].collect()
    assert sorted(map(tuple, rows)) == [("P1", " Ash  ", 1790, 12), ("P1", " Elm\n", 1790, 7)]


def test_a_parsed_page_keeps_its_columns_and_is_not_read_again(spark, tmp_path):
    url = "https://wiki.example/P1/Historical_population"
    fetches(spark, (1, url, 1, table(("Name", "1790"), ("Ash", "1")))).write.parquet(f"{tmp_path}/pages")
    population, _ = pages_etl.population_tables(spark.read.parquet(f"{tmp_path}/pages"))
    plan = population._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan and "Join" not in plan and "Exchange" not in plan
    assert [tuple(r) for r in population.collect()] == [("P1", "Ash", 1790, 1)]


def test_page_records(spark):
    pages = fetches(spark, (1, "u", 1, "<b>x<b> y </b></b>" + table((" a", "b"), ("c",))), (2, "v", 2, None), (3, "w", 3, ""))
    got = {r.url: (r.page_id, r.tables, r.texts) for r in page_records(pages, ["b", "i"], "table").collect()}
    assert got == {"u": (1, [[[" a", "b"], ["c", None]]], [["x y ", " y "], []]), "w": (3, [], [[], []])}
    assert page_records(pages, ["b"]).columns == ["page_id", "url", "fetched_at", "tables", "texts"]


def test_stored_pages_are_chosen_without_a_shuffle(spark):
    rows = [(i, f"u{i % 7}", 1 + i % 3, None if i % 5 == 0 else f"page {i}") for i in range(60)]
    pages = fetches(spark, *rows)
    store_by_url(pages, "pages_by_url", 4)
    try:
        current = latest_in_store(spark, "pages_by_url")
        assert sorted(map(tuple, current.collect())) == sorted(map(tuple, latest_fetches(pages).collect()))
        plan = current._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and plan.split("Initial Plan")[0].count("FileScan") == 1
    finally:
        spark.sql("drop table pages_by_url")
