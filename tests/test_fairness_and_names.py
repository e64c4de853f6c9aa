"""Fairness of apportionments and name resolution on small hand-made inputs."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest

from seatshare.operators import apportion
from seatshare.operators.apportion import equal_proportions
from seatshare.plans import fairness, names
from seatshare.plans.census import census_panel


def table(spark, schema, *rows):
    return spark.createDataFrame(list(rows), schema)


def small_table(spark, columns, values):
    """A table that Spark knows to be small, as it takes a well compressed one to be."""
    return spark.sql(f"SELECT * FROM VALUES ({values}) AS t({columns})")


SEATS = "polity string, code string, year int, seats bigint"
CODES = "polity string, code string, name string"
PEOPLE = "polity string, name string, year int, population bigint"


def dealt_one_by_one(people, seats):
    held = [1] * len(people)
    for _ in range(seats - len(people)):
        best = max(range(len(people)), key=lambda i: (Fraction(people[i] ** 2, held[i] * (held[i] + 1)), people[i], -i))
        held[best] += 1
    return held


def test_equal_proportions(spark):
    rng = random.Random(3)
    houses = [([9, 9, 9], 4), ([1_000_000, 1], 10), ([6, 3], 3), ([6, 2], 6), ([5], 1), ([7], 30), ([4, 4], 2)]
    # Multiples of one number make many exact ties.
    houses += [([rng.choice([2, 6, 12, 20]) * 7 for _ in range(n)], n + rng.randrange(60)) for n in range(1, 25)]
    houses += [([int(rng.paretovariate(0.5) * 1000) % 10**9 + 1 for _ in range(n)], n * 9) for n in (2, 10, 60)]
    houses += [([10**15 + i // 2 for i in range(9)], 400)]
    rows = [
        (str(h), f"u{i:03}", p, seats - len(people) + 1 if i == 0 else 1)
        for h, (people, seats) in enumerate(houses) for i, p in enumerate(people)
    ]
    units = spark.createDataFrame(rows, "house string, unit string, people bigint, seats bigint")
    got = equal_proportions(units, ["house"], "unit", "people", "seats", "fair").collect()
    want = [(str(h), f"u{i:03}", n) for h, house in enumerate(houses) for i, n in enumerate(dealt_one_by_one(*house))]
    assert sorted((r.house, r.unit, r.fair) for r in got) == sorted(want)


def test_few_seats_are_ranked(spark, monkeypatch):
    ranked = []

    def counting(seats, *args, **options):
        ranked.append(seats.count())
        return number_rows(seats, *args, **options)

    number_rows = apportion.number_rows
    monkeypatch.setattr(apportion, "number_rows", counting)
    people = [1000 + 37 * i * i % 90_001 for i in range(300)]
    units = spark.createDataFrame(
        [("h", f"u{i:03}", p, 10) for i, p in enumerate(people)], "house string, unit string, people bigint, seats int"
    )
    got = sorted(equal_proportions(units, ["house"], "unit", "people", "seats", "fair").collect())
    assert ranked[0] < len(people) / 2
    assert [r.fair for r in got] == dealt_one_by_one(people, 3000)
    assert {r.house_size for r in got} == {3000}


def test_census_panel_broadcasts_no_table(spark, capsys):
    people = small_table(spark, "polity, name, year, population", "'P', 'Elm', 1800, 90L")
    census_panel(people, people.withColumnRenamed("population", "subgroup_pop")).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_seated_units_broadcast_no_table(spark, capsys):
    seats = small_table(spark, "polity, code, year, seats", "'P', 'EL', 1803, 2L")
    codes = small_table(spark, "polity, code, name", "'P', 'EL', 'Elm'")
    people = small_table(spark, "polity, name, year, population", "'P', 'Elm', 1800, 90L")
    fairness.seated_units(seats, codes, people, "population").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_seated_units_use_the_latest_apportionment(spark):
    seats = table(
        spark, SEATS, ("P", "A", 1789, 9), ("P", "A", 1793, 2), ("P", "A", 1793, 2), ("P", "B", 1793, 1),
        ("P", "C", 1793, 0), ("P", "?", 1793, 4), ("P", "B", 1789, None),
    )
    codes = table(spark, CODES, ("P", "A", "Ash"), ("P", "B", "Birch"), ("P", "C", "Cedar"))
    people = table(spark, PEOPLE, ("P", "Ash", 1790, 50), ("P", "Ash", 1790, 60), ("P", "Birch", 1790, 40), ("P", "Cedar", 1790, 5))
    units = fairness.seated_units(seats, codes, people, "population")
    assert sorted(map(tuple, units.collect())) == [("P", "A", 1790, "Ash", 60, 2), ("P", "B", 1790, "Birch", 40, 1)]
    row = fairness.representation_inequality(units).first()
    assert tuple(row)[:3] == ("P", 1790, 2)
    assert tuple(row)[3:] == pytest.approx((2 / 3 - 0.6, 0.1, (2 / 60) / (1 / 40), 1.5))
    fair = fairness.fair_house_apportionment(units.withColumnRenamed("population", "apportioned_pop"))
    assert sorted((r.state, r.house_size, r.fair_seats, r.difference) for r in fair.collect()) == [("A", 3, 2, 0), ("B", 3, 1, 0)]


def test_a_latest_apportionment_without_seats_hides_earlier_ones(spark):
    seats = table(
        spark, SEATS, ("P", "A", 1789, 5), ("P", "A", 1793, 0), ("Q", "A", 1789, 5), ("Q", "A", 1793, None),
        ("R", "A", 1793, 0), ("R", "A", 1793, 4), (None, "A", 1793, 4), ("R", None, 1793, 4), ("R", "A", None, 4),
    )
    codes = table(spark, CODES, *[(p, "A", n) for p in "PQR" for n in ("Ash", "Oak")])
    people = table(spark, PEOPLE, *[(p, "Ash", 1790, 50) for p in "PQR"], ("R", "Oak", 1790, None), ("R", "Ash", None, 9))
    units = fairness.seated_units(seats, codes, people, "population")
    assert [tuple(r) for r in units.collect()] == [("R", "A", 1790, "Oak", 50, 4)]


def test_senate_majority(spark):
    people = [("P", n, 1800, p) for n, p in (("A", 10), ("B", 20), ("C", 20), ("D", 50), ("Total", 100))]
    people += [("P", "A", 1800, 5), ("P", "E", 1800, None), ("P", "A", 1810, 7)]
    codes = [("P", n.lower(), n) for n in "ABCDE"]
    got = fairness.senate_majority(table(spark, PEOPLE, *people), table(spark, CODES, *codes)).collect()
    assert sorted(map(tuple, got)) == [("P", 1800, 4, 3, 100, 50, 0.5), ("P", 1810, 1, 1, 7, 7, 1.0)]


def test_party_representation(spark):
    members = table(
        spark, "polity string, state string, type string, party string",
        ("P", "a", "sen", "X"), ("P", "a", "sen", "Y"), ("P", "b", "sen", "X"), ("P", "b", "rep", "Y"), ("P", "?", "sen", "Y"),
    )
    codes = table(spark, CODES, ("P", "a", "A"), ("P", "b", "B"))
    people = table(spark, PEOPLE, ("P", "A", 2010, 80), ("P", "B", 2010, 20), ("P", "B", 2000, 900))
    rows = {r.party: r for r in fairness.party_representation(members, codes, people).collect()}
    assert (rows["X"].n_senators, rows["X"].pop, rows["X"].band) == (2, 60.0, "Overrepresented")
    assert rows["Y"].rep_index == pytest.approx(math.log((1 / 3) / 0.4))


def test_senator_power_change(spark):
    schema = "polity string, name string, year int, apportioned_pop bigint, senator_power double"
    rows = [("P", "A", 1800, 5, 2.0), ("P", "A", 1800, 9, 1.0), ("P", "A", 1810, 5, None), ("P", "A", 1830, 5, 0.5)]
    got = fairness.senator_power_change(table(spark, schema, *rows)).collect()
    assert sorted(tuple(r)[2:] for r in got) == [(1800, 1.0, None, None, 0.0), (1830, 0.5, 1800, -0.5, -0.5)]


def test_name_resolution(spark):
    known = ["Elm Grove", "elm grove", "Oak", "OAK", "Federal  District", "Éire"]
    targets = table(spark, "polity string, name string", *[("p", n) for n in known])
    sought = ["Elm Grove", "ELM GROVE", "Oak Territory", "federal district", "Eire", " - ", "elm-grove"]
    wanted = table(spark, "polity string, source string, name string", *[("p", "s", n) for n in sought])
    got = {r.name: (r.target, r.same) for r in names.resolve(wanted, targets).collect()}
    assert got == {
        "Elm Grove": ("Elm Grove", True),
        "ELM GROVE": ("Elm Grove", True),
        "Oak Territory": ("OAK", False),
        "federal district": ("Federal  District", False),
        "Eire": (None, False),
        " - ": (None, False),
        "elm-grove": ("Elm Grove", False),
    }
