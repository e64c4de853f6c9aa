"""Releases that readers see whole, and short names made by ordered replacements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from seatshare.functions.columns import replace_in_turn
from seatshare.plans import csv_jobs, names
from seatshare.sources.releases import Release, current_release


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_readers_see_the_newest_finished_release(spark):
    first = spark.createDataFrame([("a\nb", 1), (None, None)], "name string, n bigint")
    second = spark.createDataFrame([("c", 2.5)], "name string, n double")
    assert current_release(spark, "test_release") == {}
    release = Release(spark, "test_release")
    assert rows(release.add("one", first)) == rows(first)
    release.add("two", second)
    assert current_release(spark, "test_release") == {}
    release.publish()

    # This run breaks off after its first table.
    broken = Release(spark, "test_release")
    broken.add("one", second)
    with pytest.raises(Exception):
        broken.add("two", second.select(F.raise_error(F.lit("made up for the test")).alias("n")))
    seen = current_release(spark, "test_release")
    assert {name: rows(df) for name, df in seen.items()} == {"one": rows(first), "two": rows(second)}

    later = Release(spark, "test_release")
    later.add("one", second)
    later.publish()
    assert {name: rows(df) for name, df in current_release(spark, "test_release").items()} == {"one": rows(second)}
    with pytest.raises(ValueError):
        later.add("one", second)


def test_census_summary_leaves_out_total_rows_but_keeps_their_year(spark):
    keys = "polity string, name string, year int"
    population = spark.createDataFrame(
        [("P", "Ash", 1790, 10), ("P", "Ash", 1790, 10), ("P", "Elm", 1790, None), ("P", "Federation Total", 1790, 99),
         ("P", "Federation Total", 1800, 5)], f"{keys}, population bigint",
    )
    subgroup = spark.createDataFrame([("P", "Ash", 1790, 5), ("P", "Elm", 1810, 3)], f"{keys}, subgroup_pop bigint")
    seats = spark.createDataFrame([("P", "A", 1793, 2), ("P", "X", 1793, 1)], "polity string, code string, year int, seats bigint")
    codes = spark.createDataFrame([("P", "A", "Ash")], "polity string, code string, name string")
    got = csv_jobs.census_summary(csv_jobs.census_outputs(population, subgroup, seats, codes))
    assert rows(got) == [("P", 1790, 20, 5, 16, 3), ("P", 1800, None, None, None, None), ("P", 1810, None, 3, None, None)]


def test_replacements_apply_in_turn(spark):
    df = spark.createDataFrame([("aXbXa.b",), ("none",), ("",), (None,)], "t string")
    pairs = [("X", "ab"), ("ab", "c"), ("bc", "!"), (".", "")]
    # The second pair finds text that the first one made; the third finds none that is left.
    want = []
    for (text,) in df.collect():
        for old, new in pairs:
            text = text and text.replace(old, new)
        want.append(text)
    assert [r[0] for r in df.select(replace_in_turn("t", pairs)).collect()] == want


def test_short_names_stay_distinct(spark):
    places = ["St. Elmbridge Center", "Oakridge", "Elm", "Elm", "Fox Center", "Fox Ctr", "ash Center", "Bells Location"]
    df = spark.createDataFrame([("P", n) for n in places] + [("Q", "Fox Center")], "polity string, municipality string")
    assert {tuple(r)[:2]: r.short_name for r in names.short_names(df).collect()} == {
        ("P", "St. Elmbridge Center"): "St Elmbrg Ctr", ("P", "Oakridge"): "Oakrdg", ("P", "Elm"): "Elm",
        ("P", "Fox Center"): "Fox Center", ("P", "Fox Ctr"): "Fox Ctr", ("P", "ash Center"): "ash Ctr",
        ("P", "Bells Location"): "Bell Loc", ("Q", "Fox Center"): "Fox Ctr",
    }
