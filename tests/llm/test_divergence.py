"""Distances between sources against a plain version over all terms."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from seatshare.llm import divergence
from seatshare.llm.divergence import source_divergence, source_divergence_job
from seatshare.sources.tables import load


def small(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text)


def expected(rows, least=10, top=10):
    rows = [tuple(v or "" for v in row) for row in rows]
    terms = {r: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", small(r[2])) for r in rows}
    out = []
    for lang in {r[0] for r in rows}:
        documents = Counter(t for r in rows if r[0] == lang for t in set(terms[r]))
        kept = {t for t, n in documents.items() if n >= least}
        counts = {s: Counter() for s in {r[1] for r in rows if r[0] == lang}}
        for r in rows:
            if r[0] == lang:
                counts[r[1]].update(t for t in terms[r] if t in kept)
        whole = sum(counts.values(), Counter())

        def chance(c, term):
            return 1 + 10**9 * (c[term] + 2) // (c.total() + 2 * len(kept))

        def distance(a, b, term):
            p, q = chance(a, term), chance(b, term)
            return (p - q) ** 2 // (p + q)

        for source, mine in counts.items():
            pairs = [(sum(distance(mine, c, t) for t in kept), s) for s, c in counts.items() if s != source]
            marks = [(distance(mine, whole, t), t) for t in mine if chance(mine, t) > chance(whole, t)]
            for part, found, most in (("pair", pairs, None), ("term", marks, top)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                out += [(lang, source, part, item, value, i) for i, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("terms_per_block", [3, 1000])
def test_matches_plain_version(spark, monkeypatch, terms_per_block):
    rng = random.Random(terms_per_block)
    words = [f"{a}{b}" for a in "abcdeÉé" for b in ["x", "Y", "z", "ß", ""]]
    rows = []
    for i in range(120):
        source = rng.choice(["s1", "s1", "s2", "s3", None, "s4 "])
        skewed = words[: 5 + 5 * (i % 6)]
        rows.append((rng.choice(["en", "en", "fr", None]), source, rng.choice([" ", "-", "1", "\n"]).join(rng.choices(skewed, k=rng.randint(0, 40)))))
    rows += [("en", "s1", None), ("only", "a", "rare words"), ("only", "b", ""), ("only", None, None), ("lone", "a", "word"), rows[0], rows[0]]
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, count int").repartition(3)
    got = source_divergence(df, 10, 4, terms_per_block).collect()
    assert sorted(map(tuple, got)) == expected(rows, 10, 4)


def test_counts_do_not_depend_on_when_they_are_passed_on(monkeypatch):
    import pyarrow as pa

    texts = ["one two  two", "Two ÉÉ three", "", "one" * 9 + " x"]
    batch = pa.record_batch([pa.array(["en"] * 4), pa.array(["a", "b", "a", "a"]), pa.array(texts)], ["lang", "source", "text"])

    def totals():
        found = Counter()
        for out in divergence.count_terms(iter([batch])):
            for r in out.to_pylist():
                found[r["source"], r["term"], "count"] += r["count"]
                found[r["source"], r["term"], "documents"] += r["documents"]
        return found

    whole = totals()
    assert whole["a", "two", "count"] == 2 and whole["a", "two", "documents"] == 1 and whole["b", "ÉÉ", "count"] == 1
    monkeypatch.setattr(divergence, "PIECE_BYTES", 2)
    monkeypatch.setattr(divergence, "HELD_TERMS", 1)
    assert totals() == whole


def test_counts_beyond_64_bits_stay_exact(spark):
    row = spark.createDataFrame([(3 * 10**12 + 1, 7 * 10**12, 5)], "count bigint, total bigint, n_terms bigint")
    got = row.select(divergence._chance("count", "total")).first()[0]
    assert got == 1 + 10**9 * (3 * 10**12 + 3) // (7 * 10**12 + 10)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job(spark, data_root, folder):
    rows = [tuple(r) for r in load(spark, f"{data_root}/{folder}", "documents", ["lang", "source", "text"]).collect()]
    assert sorted(map(tuple, source_divergence_job(spark, f"{data_root}/{folder}").collect())) == expected(rows)
