"""Fingerprints: estimates against exact sets, merging, and neighbours in id order."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from seatshare.llm.fingerprints import (
    containment,
    distinct_shingles,
    fingerprint_job,
    merge,
    resemblance,
    sketch,
)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_estimates(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(50)]
    rows = [(None, ""), ("a b", "a  b\n"), ("a b", "b a"), ("a", None)]
    for size in (3, 40, 100, 3000):
        for shared in (0, 0.5, 0.9, 1):
            base = rng.choices(vocabulary, k=size)
            cut = int(size * shared)
            rows.append((" ".join(base), " ".join(base[:cut] + rng.choices(vocabulary, k=size - cut))))
    table = spark.createDataFrame(rows, "a string, b string").select(
        "*", sketch(F.col("a")).alias("x"), sketch(F.col("b")).alias("y")
    )
    x, y = F.col("x"), F.col("y")
    for r in table.select(
        "a", "b", resemblance(x, y).alias("j"), containment(x, y).alias("c"), distinct_shingles(x).alias("n")
    ).collect():
        a, b = shingles(r.a), shingles(r.b)
        exact = len(a | b) < 128
        near = 1e-9 if exact else 0.15
        assert abs(r.j - (len(a & b) / len(a | b) if a | b else 1)) <= near
        assert abs(r.c - (len(a & b) / len(a) if a else 1)) <= 2 * near
        assert abs(r.n - len(a)) <= len(a) * (0 if exact else 0.3)


def test_parts_merge_into_the_whole(spark):
    words = [str(i * i) for i in range(900)]
    parts = (" ".join(words[:500]), " ".join(words[496:]))
    row = spark.createDataFrame([(" ".join(words), *parts)], "whole string, a string, b string").select(
        sketch(F.col("whole")).alias("w"), merge(sketch(F.col("a")), sketch(F.col("b"))).alias("m")
    ).first()
    assert row.w == row.m


def check_edited(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id bigint, text string, sketch string").write.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id: r for r in fingerprint_job(spark, str(folder)).collect()}
    assert len(found) == len(rows)
    ordered = sorted(((i, t or "") for i, t, _ in rows), reverse=True)
    for (doc_id, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert found[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[doc_id].n_chars == len(text)


def test_neighbours_over_many_groups(spark, tmp_path):
    rng = random.Random(9)
    ids = [*range(3000), *(rng.randrange(10**12) for _ in range(500)), -5]
    check_edited(spark, tmp_path, [(i, rng.choice(["é🙂x", "", None, "abc def " * 9]), "clash") for i in set(ids)])


def test_one_and_no_document(spark, tmp_path):
    check_edited(spark, tmp_path / "one", [(7, "abcdef", "clash")])
    check_edited(spark, tmp_path / "none", [])
