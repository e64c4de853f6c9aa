"""Groups of similar documents against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from seatshare.llm import jaccard
from seatshare.llm.components import connected_components, merge_components

SCHEMA = "set_id string, doc_id bigint, text string, root string"


def shingles(text):
    lowered = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return frozenset(tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()


def expected(rows, percent):
    sets = [(i, shingles(t)) for i, t in rows]
    group = {i: i for i, _ in sets}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                group[high] = low
    return sorted((i, len(s), find(i)) for i, s in sets)


def corpus(rng):
    words = [f"w{i}" for i in range(400)]
    common = rng.choices(words, k=30)
    rows = []
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([3, 5, 20, 90, 200]))
        for _ in range(rng.choice([1, 4, 25])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 30))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy if rng.random() < 0.7 else common + copy))
    rows += [None, "", " \n", "a b", "A  b", "a b c", *rows[:10], rows[0].upper()]
    return list(zip(rng.sample(range(5000), len(rows)), rows, strict=True))


@pytest.mark.parametrize(
    ("seed", "percent", "block", "few"), [(1, 85, 1024, 16), (2, 60, 1024, 2), (3, 85, 5, 16), (4, 70, 7, 3)]
)
def test_matches_brute_force(spark, monkeypatch, seed, percent, block, few):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", block)
    monkeypatch.setattr(jaccard, "FEW_SETS", few)
    rows = corpus(random.Random(seed))
    documents = spark.createDataFrame([("clash", i, t, "clash") for i, t in rows], SCHEMA).repartition(3)
    got = jaccard.similar_groups(documents, percent=percent).collect()
    want = expected(rows, percent)
    assert len({c for _, _, c in want}) < len(want)
    assert sorted(map(tuple, got)) == want


def test_repeated_ids_and_no_rows(spark):
    one, two = "a b c d e", "v w x y z"
    rows = [("", 1, one, ""), ("", 1, one, ""), ("", 5, one, ""), ("", 5, two, ""), ("", 7, two, ""), ("", 8, None, "")]
    got = jaccard.similar_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (1, 1), (5, 1), (5, 1), (7, 1), (8, 8)]
    assert jaccard.similar_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_rows_without_an_id_pass_links_on(spark):
    words = [f"w{i}" for i in range(60)]
    first, middle, last = (" ".join(words[i : i + 50]) for i in (0, 3, 6))
    rows = [("", 4, first, ""), ("", None, middle, ""), ("", 9, last, ""), ("", None, "a b", ""), ("", None, None, "")]
    got = jaccard.similar_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.n_shingles, r.doc_id or 0, r.component_id) for r in got if r.n_shingles > 1) == [
        (47, 0, 4), (47, 4, 4), (47, 9, 4)
    ]
    assert [(r.doc_id, r.component_id) for r in got if r.n_shingles < 2] == [(None, None)] * 2


def test_overlap_counts_over_blocks_of_shingles(monkeypatch):
    monkeypatch.setattr(jaccard, "PRODUCT_COLUMNS", 7)
    rng = random.Random(5)
    sets = [set(rng.sample(range(80), rng.randint(1, 40))) for _ in range(30)]
    got = jaccard.overlap_counts([np.array(sorted(s), dtype=np.uint64) for s in sets])
    assert all(got[i, j] == len(a & b) for i, a in enumerate(sets) for j, b in enumerate(sets) if i != j)


def test_long_and_short_sets_that_link_are_near_in_a_column():
    rng = np.random.default_rng(1)
    whole = np.unique(rng.integers(0, 1 << 63, 1100, dtype=np.uint64))
    sets = [whole[:n] for n in (1100, 1090, 1000, 990)] + [np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64)) for n in (1000, 1100)]
    near = jaccard.near_in_column(
        np.array([len(s) for s in sets]), [jaccard.parities(s) for s in sets], np.arange(len(sets)), 85
    )
    assert near[:4, :4].sum() == 12
    assert not near[4:].any()


def test_spanning_forest_connects_what_the_matrix_connects():
    near = np.zeros((7, 7), dtype=bool)
    for i, j in [(0, 2), (2, 3), (1, 3), (5, 6), (0, 3)]:
        near[i, j] = near[j, i] = True
    edges = jaccard.spanning_forest(near).T.tolist()
    assert len(edges) == 4
    assert {frozenset(e) for e in edges} <= {frozenset(e) for e in [(0, 2), (2, 3), (1, 3), (5, 6), (0, 3)]}


def grouped(roots):
    groups = {}
    for r in roots.collect():
        groups.setdefault(r.root, set()).add(r.node)
    return sorted(map(sorted, groups.values()))


def test_components_of_chains_stars_and_cliques(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    clique = [(i, j) for i in range(300, 310) for j in range(300, i)]
    roots = connected_components(spark.createDataFrame([*chain, *star, *clique, (9, 9)], "a bigint, b bigint"))
    assert grouped(roots) == [[7, *range(200, 260)], [*range(100, 161)], [*range(300, 310)]]
    more = spark.createDataFrame([(110, 310), (301, 302), (1, 2), (2, 205)], "a bigint, b bigint")
    assert grouped(merge_components(roots, more)) == [[1, 2, 7, *range(200, 260)], [*range(100, 161), 310], [*range(300, 310)]]
