"""Removal of repeated passages against a brute-force version."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seatshare.llm.passages import COUNTED_WINDOWS, remove_repeated_passages, spread_windows
from seatshare.llm.words import row_slices, split_words, window_hashes

SCHEMA = "doc_id bigint, n_removed string, text string, start string"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def expected(rows, window):
    earliest = {}
    for doc_id, text in rows:
        words = words_of(text)
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            earliest[key] = min(doc_id, earliest.get(key, doc_id))
    out = []
    for doc_id, text in rows:
        words = words_of(text)
        gone = set()
        for i in range(len(words) - window + 1):
            if earliest[tuple(words[i : i + window])] < doc_id:
                gone |= set(range(i, i + window))
        out.append((doc_id, len(words), len(gone), [w for i, w in enumerate(words) if i not in gone]))
    return sorted(out)


@pytest.mark.parametrize(("seed", "window"), [(1, 4), (2, 7), (3, 1), (4, 12)])
def test_matches_brute_force(spark, seed, window):
    rng = random.Random(seed)
    shared = [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 3 * window))) for _ in range(6)]
    rows = []
    for doc_id in rng.sample(range(1000), 150):
        parts = [rng.choice([*shared, f"own{doc_id} x", "été\x0b\x1c ", "\n\n", "a a a a a a a a"]) for _ in range(rng.randint(0, 9))]
        rows.append((doc_id, rng.choice([" ", "\n"]).join(parts)))
    rows += [(2001, None), (2002, ""), (2003, rows[0][1]), (2003, rows[0][1]), (2003, rows[1][1] + " z")]
    documents = spark.createDataFrame([(i, "clash", t, "kept") for i, t in rows], SCHEMA).repartition(5)
    got = remove_repeated_passages(documents, window).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, words_of(r.text)) for r in got) == expected(rows, window)
    assert {r.start for r in got} == {"kept"}
    split = remove_repeated_passages(documents, window, 3).collect()
    assert sorted(map(tuple, split), key=str) == sorted(map(tuple, got), key=str)
    texts = dict(rows[:-3])
    assert all(r.text == texts[r.doc_id] for r in got if r.n_removed == 0 and r.doc_id in texts and r.doc_id != 2001)


def test_windows_around_a_common_passage_are_spread(spark):
    rng = random.Random(6)
    shared = " ".join(f"s{i}" for i in range(30))

    def own():
        return " ".join(f"w{rng.randrange(10**9)}" for _ in range(25))

    rows = [(i, f"{own()} {shared} {own()}") for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    keyed = documents.withColumn("text_key", F.xxhash64("text"))

    def most_under_one_anchor(most_windows):
        runs = spread_windows(keyed, 20, most_windows).where("hashes is not null")
        return runs.groupBy("anchor").agg(F.sum("count").alias("n")).agg(F.max("n")).first()[0]

    assert most_under_one_anchor(10**6) > 1000
    assert most_under_one_anchor(200) <= 200 + 4 * COUNTED_WINDOWS  # four batches
    got = remove_repeated_passages(documents, 20, 200).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, words_of(r.text)) for r in got) == expected(rows, 20)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_word_hashes_depend_on_the_word_alone():
    texts = pa.array(["one two\tthree", None, "", " two ", "ONE two three two one\x0cone", "é\x85é"])
    words = split_words(texts, fold_case=True)
    found = [[bytes(words.data[s:e]).decode() for s, e in zip(words.start[a:b], words.end[a:b])]
             for a, b in zip(words.first, words.first[1:])]
    assert found == [words_of((t or "").lower()) for t in texts.to_pylist()]
    by_word = {}
    for word, value in zip(sum(found, []), words.hash.tolist(), strict=True):
        assert by_word.setdefault(word, value) == value
    assert len(set(by_word.values())) == len(by_word)
    runs = window_hashes(words.hash, 9)
    assert (runs[2] == window_hashes(words.hash[2:], 9)[0]) and len(runs) == len(words.hash) - 8
    batch = pa.record_batch([texts], ["text"])
    assert sum((part.column(0).to_pylist() for part in row_slices(batch, 0, 5)), []) == texts.to_pylist()
