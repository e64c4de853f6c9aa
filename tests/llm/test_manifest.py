"""The Merkle manifest against a plain recursive version."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from seatshare.llm.manifest import add_proofs, folded_root, leaf_digest, manifest_job, proof_digest
from seatshare.sources.tables import load


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """Top digest and, for every node, its siblings on each level."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for proof, i in zip(steps, at, strict=True):
            run, place = runs[i // 8], i % 8
            proof.append((run[:place], run[place + 1 :]))
        at = [i // 8 for i in at]
        nodes = [digest(*run) for run in runs]
    return nodes[0], steps


def expected(rows):
    """``(doc_id, leaf)`` to subroot, root and siblings, for rows of ``(doc_id, group, leaf)``."""
    groups = {}
    for doc_id, group, leaf in rows:
        groups.setdefault(group, []).append((doc_id is None, doc_id, leaf))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = [climb([leaf for _, _, leaf in sorted(groups[g], key=lambda r: (r[0], r[1] or 0, r[2]))]) for g in order]
    root, above = climb([top for top, _ in tops])
    out = []
    for g, (top, steps), rest in zip(order, tops, above, strict=True):
        members = sorted(groups[g], key=lambda r: (r[0], r[1] or 0, r[2]))
        out += [(doc_id, leaf, top, root, below + rest) for (_, doc_id, leaf), below in zip(members, steps, strict=True)]
    return out


@pytest.mark.parametrize(
    "sizes", [{"a": 1}, {"a": 8}, {"a": 9}, {"a": 1, None: 1}, {"b": 70, "a": 3, None: 65, "": 1, "é": 8}, {f"g{i}": i % 3 + 1 for i in range(70)}]
)
def test_matches_plain_version(spark, sizes):
    rng = random.Random(3)
    rows = [(rng.choice([None, rng.randrange(50), 2**62 + i]), g, f"text {i}") for g, n in sizes.items() for i in range(n)]
    rows.append(rows[0])  # a repeated row
    df = spark.createDataFrame([(i, g, t, "kept") for i, g, t in rows], "doc_id bigint, lang string, text string, path string")
    leaves = df.select("doc_id", "lang", leaf_digest(F.col("doc_id"), F.col("text")).alias("leaf"), "path", F.lit(1).alias("width"))
    got = add_proofs(leaves, "lang", "doc_id", "leaf").select(
        "*", folded_root(F.col("leaf"), F.col("path")).alias("folded"), proof_digest(F.col("path")).alias("proof")
    ).collect()
    want = expected([(i, g, leaf_of(i, t)) for i, g, t in rows])
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in got), key=str) == sorted(
        ((i, leaf, top, root, digest(*("".join(a + b) for a, b in steps))) for i, leaf, top, root, steps in want), key=str
    )
    assert all(r.folded == r.root and r.width == 1 for r in got)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id bigint, lang string, leaf string")
    assert add_proofs(empty, "lang", "doc_id", "leaf").collect() == []


def test_fields_cannot_run_into_each_other(spark):
    rows = [("a", "b"), ("ab", ""), ("ab", None), (None, "ab"), ("a1:b", ""), ("-", "-")]
    df = spark.createDataFrame(rows, "x string, y string")
    got = [r[0] for r in df.select(leaf_digest(F.col("x"), F.col("y"))).collect()]
    assert got == [leaf_of(*r) for r in rows] and len(set(got)) == len(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_finds_every_changed_document(spark, data_root, folder):
    docs = load(spark, f"{data_root}/{folder}", "documents").collect()
    # The job's own test of the manifest: capital letters of every third document made small.
    changed = {
        leaf_of(d.doc_id, d.source, d.lang, d.n_chars, d.text)
        for d in docs if d.text and d.doc_id is not None and zlib.crc32(str(d.doc_id).encode()) % 3 == 0
        and any("A" <= c <= "Z" for c in d.text)
    }
    want = expected([(d.doc_id, d.lang, leaf_of(d.doc_id, d.source, d.lang, d.n_chars, d.text)) for d in docs])
    got = manifest_job(spark, f"{data_root}/{folder}").collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in got), key=str) == sorted(
        ((i, leaf, top, root, digest(*("".join(a + b) for a, b in steps))) for i, leaf, top, root, steps in want), key=str
    )
    assert {r.leaf for r in got if not r.verified} == changed
