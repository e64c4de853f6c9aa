"""Reports on inputs small enough to work out by hand, and the CSV files that jobs write."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from seatshare.plans import census, indices, municipal, party, seats
from seatshare.sources.tables import latest_output_folder

SEATS = "polity string, code string, year int, seats bigint"
CODES = "polity string, code string, name string"
PEOPLE = "polity string, name string, year int, population bigint"


def report(spark):
    """Two units share 10 seats and 1,000 people; one code has no name."""
    rows = [("P", "A", 1803, 6), ("P", "B", 1803, 4), ("P", "?", 1803, None), ("P", "A", 1893, 9)]
    panel = indices.log_index_rows(
        spark.createDataFrame(rows, SEATS),
        spark.createDataFrame([("P", "A", "Ash"), ("P", "B", "Birch")], CODES),
        spark.createDataFrame([("P", "Ash", 1800, 800), ("P", "Birch", 1800, 200), ("P", "Ash", 1890, 5)], PEOPLE),
        indices.REPORT_YEARS,
    )
    return indices.house_index_report(panel)


def test_house_index_report(spark):
    found = {r.state: r for r in report(spark).collect()}
    assert set(found) == {"A", "B", "?"}
    a, b = found["A"], found["B"]
    assert (a.total_reps, a.total_pop, a.share_pop, a.h_ri_cat) == (10, 1000, 0.8, "Underrepresented")
    assert a.rep_index == pytest.approx(math.log(0.75))
    assert b.rep_index == pytest.approx(math.log(2)) and b.h_ri_cat == "Overrepresented"
    # ln(0.02 / 0.8) = -3.69
    assert (a.label, found["?"].label) == ("A: 80%, RI: -3.69", "?: NA%, RI: NA")


def test_index_global_rank_leaves_out_units_without_seats_or_people(spark):
    seat_rows = [("P", "A", 1803, 3), ("P", "B", 1803, 1), ("P", "C", 1803, 0), ("P", "D", 1803, None), ("P", "E", 1803, 2)]
    seat_rows += [("P", "F", 1803, 4), ("P", None, 1803, 1), (None, "A", 1803, 1)]
    people = [("Ash", 30), ("Birch", 12), ("Birch", 20), ("Cedar", 40), ("Dill", 5), ("Fir", 0)]
    rows = indices.log_index_rows(
        spark.createDataFrame(seat_rows, SEATS),
        spark.createDataFrame([("P", n[0], n) for n in ("Ash", "Birch", "Cedar", "Dill", "Elm", "Fir")], CODES),
        spark.createDataFrame([("P", n, 1800, p) for n, p in people], PEOPLE),
    )
    got = sorted(indices.index_global_rank(rows).collect())
    assert [tuple(r)[:5] for r in got] == [(1, "P", "A", 1800, 30), (2, "P", "B", 1800, 12), (3, "P", "B", 1800, 20)]
    # 11 seats and 107 people in all, also those of units without an index.
    assert [r.rep_index for r in got] == pytest.approx([math.log(s / 11 * 107 / p) for s, p in ((3, 30), (1, 12), (1, 20))])


def test_index_rows_are_joined_once(spark, small_dir, capsys):
    indices.log_index_all_years_job(spark, small_dir).explain()
    assert "FileScan" not in capsys.readouterr().out


def test_delegation_party_report(spark):
    members = [("P", "A", "Democrat"), ("P", "A", "Independent"), ("P", "B", "Democrat"), ("P", "B", "Democrat")]
    members += [("P", "C", "Democrat")] * 3 + [("P", "D", "Independent")] * 2
    table = spark.createDataFrame([(p, s, "sen", x) for p, s, x in members], "polity string, state string, type string, party string")
    got = party.delegation_party_report(party.delegations(table), report(spark)).collect()
    assert sorted((r.state, r.n_dem, r.party, r.year) for r in got) == [
        ("A", 1, "Split / Other", 1800), ("B", 2, "Democrat", 1800), ("C", 3, None, None), ("D", 0, "Republican", None)
    ]


def test_municipal_house_index(spark):
    roster = spark.createDataFrame(
        [("p", "ann", "elm"), ("p", "bob", "elm"), ("p", "bob", "oak"), ("p", "cy", "gone")],
        "polity string, rep_name string, municipality string",
    )
    people = spark.createDataFrame(
        [("p", "elm", "lake", 99), ("p", "oak", "lake", 1)], "polity string, municipality string, county string, pop bigint"
    )
    found = {r.municipality: r for r in municipal.municipal_house_index(roster, people).collect()}
    assert set(found) == {"elm", "oak"}
    # Three members: Elm holds 2/3 of them for 99 % of the people, Oak 1/3 for 1 %.
    assert found["elm"].house_rep_index == pytest.approx(2 / 3 / 0.99 - 1)
    assert (found["elm"].rep_group, found["elm"].label) == ("Underrepresented", None)
    assert (found["oak"].rep_group, found["oak"].label) == ("Overrepresented", "Oak: 32")


def test_panels_are_written_as_csv(spark, small_dir):
    for job, name, table in ((seats.seat_panel_job, "seat_panel", "seats"), (census.census_panel_job, "census_panel", "census")):
        rows = job(spark, small_dir)
        folder = latest_output_folder(spark, name, table)
        written = spark.read.option("header", True).csv(folder)
        assert written.columns == rows.columns
        assert written.count() == rows.count()
        nulls = rows.where(f"{rows.columns[3]} is null").count()
        assert written.where(f"{rows.columns[3]} = 'NA'").count() == nulls
        job(spark, small_dir)
        assert latest_output_folder(spark, name, table) > folder
