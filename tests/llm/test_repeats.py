"""Repeated byte strings against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from seatshare.llm import repeats
from seatshare.llm.repeats import maximal_repeats, remove_repeats, repeat_groups, repeat_removal_job
from seatshare.sources.tables import load


def expected(rows, least):
    """Per row: id, size, removed bytes, gaps and what is left."""
    earliest, out = {}, []
    texts = [(2**63 - 1 if i is None else i, (t or "").encode()) for i, t in rows]
    for doc_id, text in texts:
        for i in range(len(text) - least + 1):
            string = text[i : i + least]
            earliest[string] = min(doc_id, earliest.get(string, doc_id))
    for (doc_id, _), (order, text) in zip(rows, texts, strict=True):
        gone = np.zeros(len(text) + 1, dtype=int)
        for i in range(len(text) - least + 1):
            if earliest[text[i : i + least]] < order:
                gone[i : i + least] = 1
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((doc_id, len(text), int(gone.sum()), int((np.diff(gone, prepend=0) == 1).sum()), kept))
    return sorted(out, key=str)


def made_up(rng, n, least):
    shared = ["".join(rng.choices("abé\0", k=rng.randint(1, 3 * least))) for _ in range(6)]
    rows = []
    for doc_id in rng.sample(range(-500, 500), n):
        parts = [rng.choice([*shared, f"own{doc_id}", "", "aaaaaaaaaaaa", "é "]) for _ in range(rng.randint(0, 7))]
        rows.append((doc_id, "".join(parts)))
    return rows + [(900, None), (901, ""), (902, rows[0][1]), (902, rows[1][1] + "z"), (None, rows[2][1]), (None, "new"), rows[3], rows[3]]


@pytest.mark.parametrize(("seed", "least", "most_sharing"), [(1, 7, 10**6), (2, 20, 10**6), (3, 20, 3)])
def test_matches_brute_force(spark, monkeypatch, seed, least, most_sharing):
    rng = random.Random(seed)
    rows = made_up(rng, 120, least)
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 1500)
    documents = spark.createDataFrame([(i, t, "kept", "own") for i, t in rows], "doc_id bigint, text string, id string, n_spans string")
    got = remove_repeats(documents.repartition(3), least, most_sharing).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got), key=str) == expected(rows, least)
    assert {r.id for r in got} == {"kept"}


@pytest.mark.parametrize("seed", range(5))
def test_suffix_arrays_find_every_maximal_repeat(monkeypatch, seed):
    monkeypatch.setattr(repeats, "HELD_OCCURRENCES", 10)
    monkeypatch.setattr(repeats, "HELD_SUFFIXES", 60)
    rng = random.Random(seed)
    texts = ["".join(rng.choices("ab\0", weights=[8, 3, 1], k=rng.randint(0, 30))).encode() for _ in range(12)]
    ids = np.array([rng.randrange(6) for _ in texts])
    places = {}
    for t, text in enumerate(texts):
        for i in range(len(text)):
            for end in range(i + 5, len(text) + 1):
                places.setdefault(text[i:end], set()).add((t, i))
    want = set()
    for string, found in places.items():
        left = {texts[t][i - 1] if i else (t, i) for t, i in found}
        right = {texts[t][i + len(string)] if i + len(string) < len(texts[t]) else (t, i) for t, i in found}
        if len({ids[t] for t, _ in found}) > 1 and len(left) > 1 and len(right) > 1:
            want.add((string, frozenset(found), min(ids[t] for t, _ in found)))
    bounds = np.append(0, np.cumsum([len(t) for t in texts]))
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    groups = {}
    found = [occurrence for turn in maximal_repeats(data, bounds, ids, 5) for occurrence in zip(*turn, strict=True)]
    for repeat, length, first, text, at in found:
        start = at - bounds[text]
        string = texts[text][start : start + length]
        groups.setdefault((repeat, string, first), set()).add((text, start))
    assert {(string, frozenset(found), first) for (_, string, first), found in groups.items()} == want


def test_groups_list_all_occurrences(spark):
    passage = "a passage that three documents have in common, word by word"
    rows = [(1, f"one {passage} end"), (2, f"2 {passage}."), (3, passage), (4, "something else that is long enough to count here")]
    got = repeat_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), 40).collect()
    texts, groups = dict(rows), {}
    for r in got:
        groups.setdefault(r.repeat, []).append((r.doc_id, texts[r.doc_id][r.start : r.start + r.length]))
    assert all(len({t for _, t in found}) == 1 for found in groups.values())
    # The space before the passage is common to the first two only.
    assert {tuple(sorted(i for i, _ in found)) for found in groups.values()} == {(1, 2), (1, 2, 3)}
    covered = {r.start + k for r in got if r.doc_id == 3 for k in range(r.length)}
    assert covered == set(range(len(passage)))


def test_anchors_are_reported_in_few_small_rows():
    text = "".join(random.Random(4).choices("abcdefgh", k=100_000))
    none = pa.table({"id": pa.array([], pa.int64()), "key": pa.array([], pa.int64())})
    blocks = [pa.table({"block": [b], "id": [b], "key": [b], "text": [t]}) for b, t in enumerate([text, text[50_000:] * 2])]
    reports = [repeats.report_anchors(block, none, 50, 40) for block in blocks]
    runs = list(repeats.anchor_runs(np.array([0, len(text)]), np.frombuffer(text.encode(), np.uint8), 50, 40))
    anchors = np.unique(np.concatenate([run[0] for run in runs]))
    assert reports[0].num_rows <= 256 < len(anchors) / 10
    by_share = pa.concat_tables(reports)
    marks = [repeats.mark_shared(by_share.filter(pc.equal(by_share["share"], s)), 2) for s in set(by_share["share"].to_pylist())]
    marks = pa.concat_tables(marks)
    shared, common = repeats._shared_anchors(runs, marks.filter(pc.equal(marks["block"], 0)))
    other = repeats.anchor_runs(np.array([0, len(text)]), np.frombuffer((text[50_000:] * 2).encode(), np.uint8), 50, 40)
    assert shared.tolist() == np.intersect1d(anchors, np.concatenate([run[0] for run in other])).tolist()
    assert not common.any()


def test_long_periodic_text_takes_little_memory():
    # Made-up texts: one pattern over and over, beside many short passages that two documents share.
    rng = random.Random(5)
    passages = ["".join(rng.choices("abcdefgh", k=120)) for _ in range(1500)]
    texts = [f"{i}{'+-' * 10_000}{i}{''.join(f'{i}{p}' for p in passages)}" for i in (1, 2)]
    rows = pa.table({"block": [0, 0], "id": [1, 2], "key": [1, 2], "text": texts})
    none = rows.select(["block", "id", "key"]).slice(0, 0).append_column("share", pa.array([], pa.int64()))
    reports = repeats.report_anchors(rows, none, 50, 40)
    marks = pa.concat_tables([repeats.mark_shared(reports.slice(i, 1), 10) for i in range(len(reports))])
    notes = pa.concat_tables([marks, none], promote_options="default")
    around = repeats.text_around_anchors(rows, notes, 50, 40, False).sort_by("part").combine_chunks()
    tracemalloc.start()
    found = pa.Table.from_batches(repeats.scan_for_cover(iter(around.to_batches()), 50))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50 << 20
    gone = np.zeros(len(texts[1]), dtype=bool)
    for start, length in zip(found["start"].to_pylist(), found["length"].to_pylist(), strict=True):
        gone[start : start + length] = True
    assert set(found["id"].to_pylist()) == {2}
    assert "".join(c for c, g in zip(texts[1], gone, strict=True) if not g) == "2" * 1502


@pytest.mark.parametrize("seed", range(5))
def test_longest_prefix_of_an_earlier_document(seed):
    rng = random.Random(seed)
    suffixes = sorted("".join(rng.choices("ab", k=12)) for _ in range(60))
    ids = np.array([rng.randrange(8) for _ in suffixes])

    def common(a, b):
        return next((k for k in range(12) if a[k] != b[k]), 12)

    shared = np.array([0, *(common(a, b) for a, b in zip(suffixes, suffixes[1:], strict=False))])
    want = [max((common(a, b) for b, j in zip(suffixes, ids, strict=True) if j < i), default=0) for a, i in zip(suffixes, ids, strict=True)]
    assert repeats.longest_earlier(shared, ids).tolist() == want


def test_periodic_text_matches_brute_force(spark):
    # Made-up texts of patterns that go on for much longer than the strings compared.
    rng = random.Random(6)
    rows = [(i, "".join(rng.choice(["=", "-+", "abc ", f"own {i} "]) * rng.randint(1, 90) for _ in range(5))) for i in range(40)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"), 20).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got), key=str) == expected(rows, 20)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job(spark, data_root, folder):
    rows = [tuple(r) for r in load(spark, f"{data_root}/{folder}", "documents", ["doc_id", "text"]).collect()]
    got = repeat_removal_job(spark, f"{data_root}/{folder}").collect()
    want = [(*row[:4], hashlib.sha256(row[4]).hexdigest()) for row in expected(rows, 50)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
