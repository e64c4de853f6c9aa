"""Page extraction jobs on a handful of pages built here.

All pages, names and numbers below are made up for the test.  They carry the
awkward parts of crawled pages: refetches with changed content, failed
fetches, footnotes, entities, no-break spaces, unclosed cells, scripts that
hold markup, colspans and nested tables.
"""

from __future__ import annotations

import datetime as dt
import re
import tempfile
import time

import pytest

from seatshare.plans import pages_etl, streams

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)

POPULATION_PAGE = """<html><body><script>var s = "</p><table class='wikitable'>";</script>
<table class="wikitable sortable"><tr><th>Name</th><th>Admitted</th><th>1790</th><th>1800</th></tr>
<tr><td>Elm[1]</td><td>1789<td>1,234</td><td>&mdash;</td></tr>
<tr><td>Federal&nbsp; District</td><td></td><td>10</td><td>20</td></tr></table>
<table class="other"><tr><td>not counted</td></tr></table>
<table class="wikitable"><tr><th>Name</th><th>Admitted</th><th>1790</th></tr>
<tr><td>Elm Territory</td><td>1789</td><td>0</td></tr></table>
<table class="wikitable"><tr><th>Name</th><th>1810</th></tr><tr><td>Oak</td><td>5,000</td></tr></table>
<table class="wikitable"><tr><th>Name</th><th>Admitted</th><th>1820</th></tr><tr><td>Oak</td><td></td><td>7</td></tr>
</table></body></html>"""

OLD_POPULATION_PAGE = """<table class="wikitable"><tr><th>Name</th><th>1790</th></tr>
<tr><td>Stale</td><td>1</td></tr></table>"""

SEAT_PAGE = """<table class="wikitable"><tr><td>intro</td></tr></table>
<table class="wikitable"><tr><th colspan="5">House seats</th></tr>
<tr><th>Statehood order</th><th>Year</th><th>1789</th><th>1793</th><th>1803</th></tr>
<tr><td colspan="5">note one</td></tr><tr><td colspan="5">note two</td></tr><tr><td colspan="5">note three</td></tr>
<tr><td>1</td><td>EL</td><td>2</td><td>3</td><td></td></tr>
<tr><td>2</td><td>ZZ</td><td>1</td><td></td><td>4</td></tr></table>"""

ROSTER_PAGE = """<h2><span class="mw-headline">Contents</span></h2><h2><span class="mw-headline">Leaders</span></h2>
<h2><span class="mw-headline">Summary</span></h2><h2><span class="mw-headline">Members</span></h2>
<table class="wikitable"><tr><td>leaders</td></tr></table><table class="wikitable"><tr><td>summary</td></tr></table>
<h3><span class="mw-headline">Lake</span></h3>
<table class="wikitable"><tr><th>District</th><th>Name</th><th>Party</th><th>Places</th><th>Since</th></tr>
<tr><td> 3 </td><td>Ann Smith</td><td>Democratic</td><td>Elm (Wards 1, 2), St. Ann&#39;s</td><td>2012&dagger;</td></tr>
<tr><td>4</td><td>Bob Jones</td></tr></table>
<h3><span class="mw-headline">Pine &amp; Co</span></h3>
<table class="wikitable"><tr><th>District</th><th>Name</th><th>Party</th><th>Places</th><th>Since</th></tr>
<tr><td>12<td>Cy Park<td>Republican<td>Oak<td>2010[a]</table>"""

INFOBOX_PAGE = """<table><tr><td class="info-table-title-td">
  Towns:</td><td class="info-table-contents-td">
Elm, Oak
</td></tr><tr><td class="info-table-title-td">Grants:</td><td class="info-table-contents-td">Pine</td></tr></table>"""

OLD_INFOBOX_PAGE = """<td class="info-table-title-td">Towns:</td><td class="info-table-contents-td">Ash</td>"""

MISMATCHED_INFOBOX_PAGE = """<td class="info-table-title-td">Towns:</td><td class="info-table-contents-td">Ash</td>
<td class="info-table-title-td">Cities:</td>"""

NESTED_TABLE_PAGE = """<table><tr><td colspan="2">a</td></tr>
<tr><td>b<table><tr><td>n</td></tr></table></td><td>c</td><td> d </td></tr></table>"""

SHARED_PAGE = """<h1> Hello   World </h1><ul><li>one<li>two</ul>
<div class="ad x">Buy <b>now</b></div><div class="Ad">no</div>
<!-- <li>hidden</li> --><script>var s = '<li>x</li>';</script>"""

HOST = "https://wiki.example/P0000009"
BOX = "https://atlas.example/P0000009/upper-district-{}/overview"

SOURCE_PAGES = [
    (1, f"{HOST}/Historical_population", T0, OLD_POPULATION_PAGE),
    (2, f"{HOST}/Historical_population", T0 + dt.timedelta(days=1), POPULATION_PAGE),
    (3, f"{HOST}/Historical_population", T0 + dt.timedelta(days=2), None),
    (4, f"{HOST}/Apportionment", T0, SEAT_PAGE),
    (5, f"{HOST}/House_members", T0, ROSTER_PAGE),
    (6, BOX.format(2), T0, OLD_INFOBOX_PAGE),
    (7, BOX.format(2), T0 + dt.timedelta(hours=1), INFOBOX_PAGE),
    (8, BOX.format(2), T0 + dt.timedelta(hours=2), None),
    (9, BOX.format(3), T0, MISMATCHED_INFOBOX_PAGE),
    (10, "https://wiki.example/misc/Nested", T0, NESTED_TABLE_PAGE),
]


@pytest.fixture(scope="module")
def page_dir(spark):
    folder = tempfile.mkdtemp(prefix="seatshare-pages-")
    spark.createDataFrame(SOURCE_PAGES, "page_id bigint, url string, fetched_at timestamp, html string").write.parquet(
        f"{folder}/source_pages.parquet"
    )
    spark.createDataFrame([("P0000009", "EL", "Elm")], "polity string, code string, name string").write.parquet(
        f"{folder}/unit_codes.parquet"
    )
    spark.createDataFrame([(1, SHARED_PAGE)], "page_id bigint, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_population_tables_use_latest_successful_fetch(spark, page_dir):
    got = rows(pages_etl.population_tables_from_pages_job(spark, page_dir))
    assert got == sorted([
        ("P0000009", "Elm", 1790, 1234),
        ("P0000009", "Elm", 1800, None),
        ("P0000009", "Federal  District", 1790, 10),
        ("P0000009", "Federal  District", 1800, 20),
        ("P0000009", "Oak", 1810, 5000),
        ("P0000009", "Oak", 1820, 7),
    ], key=repr)


def test_subgroup_table_keeps_zero_and_suffix(spark, page_dir):
    got = rows(pages_etl.subgroup_table_from_pages_job(spark, page_dir))
    assert got == [("P0000009", "Elm Territory", 1790, 0)]


def test_seat_table_rounds_years_and_totals(spark, page_dir):
    got = rows(pages_etl.seat_table_from_pages_job(spark, page_dir))
    assert got == sorted([
        ("P0000009", "EL", 1790, 2, "Elm", 6),
        ("P0000009", "EL", 1790, 3, "Elm", 6),
        ("P0000009", "EL", 1800, None, "Elm", 4),
        ("P0000009", "ZZ", 1790, 1, None, 6),
        ("P0000009", "ZZ", 1790, None, None, 6),
        ("P0000009", "ZZ", 1800, 4, None, 4),
    ], key=repr)


def rows_that_carry_tables(df, capsys):
    """Steps of the plan that take out rows and repeat their whole table beside each."""
    df.explain()
    steps = re.findall(r"Generate \w*explode\(.*\), \[(.*?)\], (?:true|false), \[", capsys.readouterr().out)
    assert steps
    return [kept for kept in steps if re.search(r"\btable#", kept)]


def test_seat_rows_do_not_carry_their_table(spark, page_dir, capsys):
    assert not rows_that_carry_tables(pages_etl.seat_table_from_pages_job(spark, page_dir), capsys)


def test_census_rows_do_not_carry_their_table(spark, page_dir, capsys):
    assert not rows_that_carry_tables(pages_etl.population_tables_from_pages_job(spark, page_dir), capsys)


def test_roster_rows_and_headings(spark, page_dir):
    got = rows(pages_etl.roster_from_pages_job(spark, page_dir))
    assert got == sorted([
        ("P0000009", "1", "3", "Ann Smith", "Democratic", "Elm (Wards 1, 2), St. Ann's", "2012†"),
        ("P0000009", "1", "4", "Bob Jones", None, None, None),
        ("P0000009", "2", "12", "Cy Park", "Republican", "Oak", "2010[a]"),
    ], key=repr)
    heads = rows(pages_etl.county_headings_from_pages_job(spark, page_dir))
    assert heads == [("P0000009", "1", "lake"), ("P0000009", "2", "pine & co")]


def test_roster_etl_normalizes(spark, page_dir):
    got = rows(pages_etl.roster_etl_from_pages_job(spark, page_dir))
    assert got == sorted([
        ("p0000009", "1", "03", "ann smith", "democratic", "elm", "lake", "lake-03"),
        ("p0000009", "1", "03", "ann smith", "democratic", "st anns", "lake", "lake-03"),
        ("p0000009", "1", "04", "bob jones", None, None, "lake", "lake-04"),
        ("p0000009", "2", "12", "cy park", "republican", "oak", "pine & co", "pine & co-12"),
    ], key=repr)


def test_infobox_facts_pair_cells_and_skip_mismatched_pages(spark, page_dir):
    got = rows(pages_etl.district_facts_from_pages_job(spark, page_dir))
    assert got == sorted([("P0000009", 2, "towns", "Elm, Oak"), ("P0000009", 2, "grants", "Pine")], key=repr)
    walk = rows(pages_etl.crosswalk_etl_from_pages_job(spark, page_dir))
    assert walk == sorted([
        ("P0000009", 2, "towns", "elm"), ("P0000009", 2, "towns", "oak"), ("P0000009", 2, "grants", "pine grant"),
    ], key=repr)


def test_infobox_stream_matches_batch(spark, page_dir):
    batch = rows(pages_etl.district_facts_from_pages_job(spark, page_dir))
    assert rows(streams.infobox_stream_facts_job(spark, page_dir)) == batch


def test_latest_page_stream_keeps_newest_successful_fetch(spark, page_dir):
    got = {r.url: r.page_id for r in streams.latest_page_stream_job(spark, page_dir).collect()}
    assert got == {
        f"{HOST}/Historical_population": 2, f"{HOST}/Apportionment": 4, f"{HOST}/House_members": 5,
        BOX.format(2): 7, BOX.format(3): 9, "https://wiki.example/misc/Nested": 10,
    }


def test_pages_for_urls_counts_fetches(spark, page_dir):
    got = {r.url: (r.page_id, r.n_fetches) for r in pages_etl.pages_for_urls_job(spark, page_dir).collect()}
    assert got[f"{HOST}/Historical_population"] == (2, 3)
    assert got[BOX.format(2)] == (7, 3)


def test_table_cells_colspan_padding_and_nesting(spark, page_dir):
    df = pages_etl.page_table_cells_job(spark, page_dir).where("page_id = 10")
    assert rows(df) == sorted([
        (10, 1, 1, ["a", "a", None]),
        (10, 1, 2, ["bn", "c", "d"]),
        (10, 2, 1, ["n"]),
    ], key=repr)


def test_nodes_by_selector(spark, page_dir):
    df = pages_etl.page_nodes_by_selector_job(spark, page_dir).where("page_id = 5")
    assert [r.text for r in df.orderBy("node_idx").collect()] == [
        "Contents", "Leaders", "Summary", "Members", "Lake", "Pine & Co",
    ]


def test_shared_page_node_text(spark, page_dir):
    got = rows(pages_etl.shared_page_node_text_job(spark, page_dir))
    assert got == sorted([
        (1, "h1", 1, "Hello World"), (1, "li", 1, "one"), (1, "li", 2, "two"), (1, "div.ad", 1, "Buy now"),
    ], key=repr)


def test_page_stream_resumes_after_a_restart(spark):
    # Made-up fetches: the second file holds a late, older fetch of one url
    # (it must not replace the newer copy), a new url and a newer refetch.
    schema = "page_id bigint, url string, fetched_at timestamp, html string"
    folder = tempfile.mkdtemp(prefix="seatshare-stream-")
    source, table, checkpoint = f"{folder}/source", f"{folder}/table", f"{folder}/checkpoint"
    first = [
        (1, "https://x.example/a", T0 + dt.timedelta(hours=2), "<p>a2</p>"),
        (2, "https://x.example/c", T0, "<p>c0</p>"),
        (3, "https://x.example/d", T0, None),
    ]
    spark.createDataFrame(first, schema).write.mode("append").parquet(source)
    streams.run_latest_pages(spark, source, table, checkpoint)
    after_first = {r.url: r.page_id for r in streams.read_latest_pages(spark, table).collect()}
    assert after_first == {"https://x.example/a": 1, "https://x.example/c": 2}

    second = [
        (4, "https://x.example/a", T0, "<p>a0 arrives late</p>"),
        (5, "https://x.example/b", T0, "<p>b0</p>"),
        (6, "https://x.example/c", T0 + dt.timedelta(hours=1), "<p>c1</p>"),
        (7, "https://x.example/d", T0 + dt.timedelta(hours=1), None),
    ]
    spark.createDataFrame(second, schema).write.mode("append").parquet(source)
    streams.run_latest_pages(spark, source, table, checkpoint, files_per_batch=1)
    expected = {"https://x.example/a": 1, "https://x.example/b": 5, "https://x.example/c": 6}
    assert {r.url: r.page_id for r in streams.read_latest_pages(spark, table).collect()} == expected

    # Nothing new: a third run leaves the table as it is.
    streams.run_latest_pages(spark, source, table, checkpoint)
    assert {r.url: r.page_id for r in streams.read_latest_pages(spark, table).collect()} == expected
