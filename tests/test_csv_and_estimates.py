"""CSV round trips and the approximate aggregates, over whole sample tables.

Round trips must give back exactly the rows written. The approximate
queries are held to their error bounds against exact answers computed by
DuckDB over the same tables.
"""

from __future__ import annotations

import math
import tempfile
from collections import Counter

import pytest

from seatshare.plans import csv_jobs, indices, municipal, reference_sql
from tests.compare import duckdb_rows

SCALES = ["odd", "sf0.01"]


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("scale", SCALES)
def test_population_round_trip_is_exact(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    back = csv_jobs.population_csv_roundtrip_job(spark, data_dir)
    assert back.columns == ["polity", "name", "year", "population"]
    original = spark.read.parquet(f"{data_dir}/unit_population.parquet").select(*back.columns)
    assert _multiset(back) == _multiset(original)


@pytest.mark.parametrize("scale", SCALES)
def test_census_export_counts_every_row(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    got = {r.output: r.rows_written for r in csv_jobs.census_csv_export_job(spark, data_dir).collect()}

    def count(sql):
        return duckdb_rows(f"SELECT count(*) FROM ({sql})", data_dir)[1][0][0]

    assert got == {
        "population": count("SELECT * FROM unit_population"),
        "subgroup": count("SELECT * FROM unit_subgroup"),
        "seats": count(reference_sql.ALL["seat_panel_tidy"]),
        "census": count(reference_sql.ALL["census_panel"]),
    }


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_members_within_bounds(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    got = {r.polity: r.approx_distinct for r in municipal.distinct_member_count_approx_job(spark, data_dir).collect()}
    _, exact_rows = duckdb_rows(
        """
        SELECT polity, COUNT(DISTINCT name) FROM (
          SELECT polity, lower(rep_name) AS name FROM roster_rows
          UNION ALL SELECT polity, lower(full_name) FROM legislators
        ) GROUP BY polity
        """,
        data_dir,
    )
    exact = dict(exact_rows)
    assert set(got) == set(exact)
    for polity, n in exact.items():
        assert abs(got[polity] - n) <= 0.06 * n, (polity, got[polity], n)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_quartiles_within_rank_error(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    got = {r.year: r for r in indices.index_quantiles_approx_job(spark, data_dir).collect()}
    _, rows = duckdb_rows(
        f"SELECT year, rep_index FROM ({reference_sql.ALL['log_index_all_years']}) WHERE rep_index IS NOT NULL",
        data_dir,
    )
    per_year = {}
    for year, v in rows:
        per_year.setdefault(year, []).append(v)
    assert set(got) == set(per_year)
    for year, vals in per_year.items():
        vals.sort()
        n = len(vals)
        assert got[year].n == n
        for p, q in ((0.25, got[year].q25), (0.5, got[year].q50), (0.75, got[year].q75)):
            target = max(1, math.ceil(p * n))
            # Ranks (1-based) held by the returned value; equal values share a range of ranks.
            first = next(i for i, v in enumerate(vals, start=1) if v >= q - 1e-12 * max(1.0, abs(q)))
            last = max(i for i, v in enumerate(vals, start=1) if v <= q + 1e-12 * max(1.0, abs(q)))
            slack = 0.01 * n
            assert first - slack <= target <= last + slack, (year, p, q, first, last, target)
