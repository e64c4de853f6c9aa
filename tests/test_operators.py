"""Composite operators checked against brute-force versions on small inputs.

The inputs are built here and carry the rows that break naive plans: one
group holding a third of all rows, null group keys, null and tied sort keys,
groups whose values are all equal and groups of a single value.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatshare.operators import ranking
from seatshare.operators.density import kernel_density
from seatshare.operators.ranking import number_rows, number_table
from seatshare.operators.totals import attach_group_count, attach_group_sum, strict_sum


def _skewed_rows(n: int = 600, seed: int = 7):
    """(row_id, grp, v): group 'hot' holds a third of the rows; keys and values have nulls and ties."""
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        if i % 3 == 0:
            grp = "hot"
        elif i % 17 == 0:
            grp = None
        else:
            grp = f"g{rnd.randint(0, 9)}"
        r = rnd.random()
        if r < 0.08:
            v = None
        elif r < 0.4:
            v = float(rnd.randint(0, 4))  # many ties
        else:
            v = rnd.uniform(-50, 50)
        out.append((i, grp, v))
    return out


def _brute_numbers(rows, descending, by_group=True):
    """row_number with nulls last, NaN above every number and row_id as the tie-breaker."""
    groups = {}
    for rid, grp, v in rows:
        groups.setdefault(grp if by_group else "*", []).append((rid, v))
    out = {}
    for members in groups.values():
        def key(t):
            rid, v = t
            if v is None:
                return (2, 0.0, rid)
            if math.isnan(v):
                return (0 if descending else 1, 0.0, rid)
            if v == 0:
                v = 0.0  # -0.0 and 0.0 are equal keys
            return (1 if descending else 0, -v if descending else v, rid)
        for pos, (rid, _) in enumerate(sorted(members, key=key), start=1):
            out[rid] = pos
    return out


# Doubles that are easily misordered: zeros of both signs,
# infinities, NaN, subnormals, the extremes and the neighbours of powers of two.
AWKWARD = [
    0.0, -0.0, math.inf, -math.inf, math.nan, 5e-324, -5e-324, 2.2250738585072014e-308,
    1.7976931348623157e308, -1.7976931348623157e308, 1.0, -1.0, 3.0, 0.1, -0.3,
    *(math.ldexp(1.0, e) for e in (-1074, -1022, -3, 1, 10, 52, 1023)),
    *(math.nextafter(math.ldexp(1.0, e), 0.0) for e in (-1021, -3, 1, 10, 53, 1023)),
    *(math.nextafter(math.ldexp(1.0, e), math.inf) for e in (-1022, -3, 1, 10, 53)),
    *(-math.nextafter(math.ldexp(1.0, e), 0.0) for e in (-3, 1, 10)),
    1.0 + 1 / 16, math.nextafter(1.0 + 1 / 16, 0.0), 1.0 + 15 / 16, math.nextafter(2.0, 0.0),
]


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("tasks", [1, 4, 64])
def test_number_rows_matches_single_window(spark, descending, tasks):
    rows = _skewed_rows() + [(10_000 + i, "hot" if i % 2 else "g1", v) for i, v in enumerate(AWKWARD * 2)]
    df = spark.createDataFrame(rows, "row_id int, grp string, v double").repartition(tasks)
    got = number_rows(df, ["grp"], "v", descending, [F.asc("row_id")], "n")
    assert got.columns == ["row_id", "grp", "v", "n"]
    result = {r.row_id: r.n for r in got.collect()}
    assert result == _brute_numbers(rows, descending)


def test_number_rows_over_whole_table(spark):
    rows = _skewed_rows(seed=11)
    df = spark.createDataFrame(rows, "row_id int, grp string, v double")
    got = number_rows(df, [], "v", True, [F.asc("row_id")], "n", dtype="bigint")
    result = {r.row_id: r.n for r in got.collect()}
    assert result == _brute_numbers(rows, True, by_group=False)
    assert sorted(result.values()) == list(range(1, len(rows) + 1))


def test_number_rows_sorts_by_a_column_without_copying_it(spark):
    df = spark.range(9).select(F.col("id").alias("v"), (F.col("id") % 2).alias("g"))
    sorted_columns = []

    def noting(rows, *args):
        sorted_columns.append(rows.columns)
        return number_table(rows, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ranking, "number_table", noting)
        by_column = number_rows(df, ["g"], "v", True, [], "n")
        by_expression = number_rows(df, ["g"], -F.col("v"), False, [], "n")
    assert sorted_columns[0] == ["v", "g"]
    assert by_column.columns == by_expression.columns == ["v", "g", "n"]
    assert sorted(by_column.collect()) == sorted(by_expression.collect())


@pytest.fixture
def small_tasks(spark):
    """Keep the tasks of a shuffle apart, however few rows they hold."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("value", [None, 1.5])
def test_one_group_of_equal_or_null_keys_is_numbered_by_many_tasks(spark, small_tasks, value):
    rows = [(i * 7919 % 6007, "hot", value if i % 9 else float(i)) for i in range(6000)]
    df = spark.createDataFrame(rows, "row_id int, grp string, v double").repartition(3)
    got = number_rows(df, ["grp"], "v", False, [F.asc("row_id")], "n").withColumn("task", F.spark_partition_id())
    found = got.collect()
    assert {r.row_id: r.n for r in found} == _brute_numbers(rows, False)
    of_one_key = [r.task for r in found if r.v == value]
    tasks = set(of_one_key)
    assert len(tasks) >= 6 and max(map(of_one_key.count, tasks)) < 2000


def test_numbering_replaces_the_column_and_takes_empty_tables(spark):
    df = spark.createDataFrame([(3, "x"), (1, "x"), (2, None)], "v int, n string")
    assert sorted(map(tuple, number_rows(df, [], "v", True, [], "n").collect())) == [(1, 3), (2, 2), (3, 1)]
    assert number_rows(df.where("v > 9"), ["n"], "v", True, [], "m").collect() == []
    assert number_table(df.where("v > 9"), [F.asc("v")], "m").collect() == []


def test_group_totals_keep_null_keys_and_all_null_groups(spark):
    rows = [("a", 1), ("a", 2), ("a", None), (None, 5), (None, None), ("b", None), ("b", None)]
    df = spark.createDataFrame(rows, "k string, x int")
    summed = attach_group_sum(df, ["k"], "x", "t")
    counted = attach_group_count(summed, ["k"], "n")
    got = sorted(((r.k, r.x, r.t, r.n) for r in counted.collect()), key=repr)
    assert got == sorted([
        ("a", 1, 3, 3), ("a", 2, 3, 3), ("a", None, 3, 3),
        (None, 5, 5, 2), (None, None, 5, 2),
        ("b", None, 0, 2), ("b", None, 0, 2),
    ], key=repr)
    strict = attach_group_sum(df, ["k"], "x", "t", zero_if_empty=False).where(F.col("k") == "b")
    assert {r.t for r in strict.collect()} == {None}


def test_group_totals_over_whole_table(spark):
    df = spark.createDataFrame([(1,), (None,), (4,)], "x int")
    got = attach_group_sum(df, [], "x", "t").collect()
    assert [r.t for r in got] == [5, 5, 5]


def test_strict_sum_is_null_when_any_value_is_missing(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", 2), ("b", 3)], "k string, x int")
    got = {r.k: r.s for r in df.groupBy("k").agg(strict_sum("x").alias("s")).collect()}
    assert got == {"a": None, "b": 5}


def _brute_density(values, grid_points):
    v = np.asarray(values, dtype=float)
    n = len(v)
    sd = float(np.std(v, ddof=1))
    q25, q75 = np.percentile(v, [25, 75])  # linear interpolation between ranks
    spread = min(sd, (q75 - q25) / 1.34)
    if spread > 0:
        base = spread
    elif sd > 0:
        base = sd
    elif abs(v[0]) > 0:
        base = abs(v[0])
    else:
        base = 1.0
    h = 0.9 * base * n ** -0.2
    xs = np.linspace(v.min(), v.max(), grid_points)
    dens = np.exp(-0.5 * ((xs[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    return h, xs, dens


def test_kernel_density_matches_direct_sum(spark):
    rnd = random.Random(3)
    groups = {
        "wide": [rnd.gauss(0, 1) for _ in range(200)] + [0.5] * 40,  # one value repeated many times
        "narrow_iqr": [1.0] * 30 + [1.0, 2.0, 9.0],  # IQR is zero, so sd is used
        "constant": [-2.5] * 5,  # sd and IQR zero: |value| is used
        "zeros": [0.0, 0.0],  # every fallback is zero: bandwidth 0.9 * 1 * n^-0.2
        "single": [3.0],  # fewer than two values: dropped
    }
    rows = [(g, v) for g, vals in groups.items() for v in vals] + [("wide", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    grid = 16
    got = kernel_density(df, ["g"], "v", grid_points=grid).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, {})[r.point_idx] = r
    assert set(by_group) == {"wide", "narrow_iqr", "constant", "zeros"}
    for g, points in by_group.items():
        h, xs, dens = _brute_density(groups[g], grid)
        assert sorted(points) == list(range(grid))
        for i in range(grid):
            assert points[i].bandwidth == pytest.approx(h, rel=1e-9)
            assert points[i].x == pytest.approx(xs[i], rel=1e-9, abs=1e-12)
            assert points[i].density == pytest.approx(dens[i], rel=1e-9, abs=1e-15)


def test_density_integrates_to_about_one(spark):
    rnd = random.Random(5)
    vals = [rnd.gauss(10, 2) for _ in range(500)]
    df = spark.createDataFrame([("a", v) for v in vals], "g string, v double")
    pts = sorted((r.x, r.density) for r in kernel_density(df, ["g"], "v", grid_points=512).collect())
    xs = np.array([p[0] for p in pts])
    ys = np.array([p[1] for p in pts])
    area = float(np.sum((ys[1:] + ys[:-1]) / 2 * np.diff(xs)))
    # The grid stops at the data's extremes, so a little mass lies outside it.
    assert 0.9 < area <= 1.0


def test_number_rows_is_the_same_under_other_task_layouts(spark):
    # A recomputed stage (after a lost executor) must give every row the same number.
    rows = _skewed_rows(n=900, seed=19)
    df = spark.createDataFrame(rows, "row_id int, grp string, v double")
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("1", "7", "32"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            shuffled = df.repartition(int(partitions), "row_id")
            got = number_rows(shuffled, ["grp"], "v", True, [F.asc("row_id")], "n")
            results.append({r.row_id: r.n for r in got.collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2] == _brute_numbers(rows, True)
