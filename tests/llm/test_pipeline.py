"""The corpus pipeline on the odd sample tables with planted rows, stage by stage."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from seatshare.llm import languages
from seatshare.llm.tokens import pack_ids, tokenizer_text, without_limits
from seatshare.sources.tables import load

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
REST = "lang string, source string, n_chars bigint"


def run_stages(spark, docs, folder):
    """Each stage's result, written and read again as the next stage's input."""
    out = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = out[name] = spark.read.parquet(f"{folder}/{name}")
    return out


@pytest.fixture(scope="module")
def stages(spark, data_root, tmp_path_factory):
    documents = load(spark, f"{data_root}/odd", "documents").select(*COLUMNS)
    words = [w for r in documents.where("lang = 'en'").limit(40).collect() for w in (r.text or "").split()]
    rng = random.Random(11)

    def prose(size):
        return " ".join(rng.sample(words, size))

    shared, original = prose(80), prose(300)
    # Made up for the test: a near copy, a repeated passage, a credential and texts without words.
    planted = [
        (10**6, original), (10**6 + 1, original + " end"), (10**6 + 2, f"{prose(90)} {shared} {prose(90)}"),
        (10**6 + 3, f"{prose(120)} {shared} {prose(120)}"), (10**6 + 4, f"{prose(60)} password: hunter2hunter2 {prose(60)}"),
        (10**6 + 5, None), (10**6 + 6, " 12 !"), (10**6, original),
    ]
    rows = spark.createDataFrame([(i, t, None, "s", 0) for i, t in planted], documents.schema)
    return run_stages(spark, documents.union(rows), str(tmp_path_factory.mktemp("corpus")))


def texts(frame):
    return {r.doc_id - 10**6: r.text for r in frame.where("doc_id >= 1000000").collect()}


def test_each_stage_does_its_part(stages):
    for name, frame in list(stages.items())[:-1]:
        assert frame.columns == COLUMNS, name
    assert set(texts(stages["language"])) == {0, 1, 2, 3, 4}
    assert {r.lang for r in stages["language"].where("doc_id >= 1000000").collect()} == {"en"}
    assert set(texts(stages["near_duplicates"])) == {0, 2, 3, 4}
    assert stages["near_duplicates"].count() == stages["near_duplicates"].select("doc_id").distinct().count()
    before, after = texts(stages["near_duplicates"]), texts(stages["repeated_passages"])
    assert {i: len((before[i] or "").split()) - len(after[i].split()) for i in after} == {0: 0, 2: 0, 3: 80, 4: 0}
    assert "hunter2" not in texts(stages["secrets"])[4] and "[REDACTED]" in texts(stages["secrets"])[4]


def test_packing_keeps_every_document(stages):
    packed, documents = stages["packing"], stages["secrets"]
    assert packed.select("doc_id").distinct().count() == documents.count()
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").count() == 0
    ids = {}
    for r in packed.orderBy("doc_id", "piece").collect():
        ids[r.doc_id] = ids.get(r.doc_id, b"") + r.ids
    tokenizer = without_limits(tokenizer_text())
    for r in documents.collect():
        assert ids[r.doc_id] == pack_ids([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1])


def test_texts_that_share_an_id_or_have_none_are_judged_alone(spark):
    rng = random.Random(12)
    a, b, c, d, e = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(120)) for _ in range(5))
    # Made up for the test: ids 2 and null stand for several documents each.
    rows = [(1, a), (2, a + " end"), (2, b), (2, c), (2, c), (None, d), (None, e), (None, b + " end")]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], f"doc_id bigint, text string, {REST}")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").localCheckpoint()
    want = sorted([(1, a), (2, b), (2, c), (0, d), (0, e)])
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == want
    left = corpus_pipeline.without_repeated_passages(spark, kept, "")
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == want


def test_documents_in_several_languages_stay(spark, data_root):
    docs = load(spark, f"{data_root}/sf0.01", "documents").select(*COLUMNS)
    by_language = {}
    for r in docs.where("length(text) > 900").select("lang", "text").limit(2000).collect():
        by_language.setdefault(r.lang, r.text)
    mixed = " ".join(by_language[x][:900] for x in sorted(by_language)[:4])
    row = spark.createDataFrame([(10**9, mixed, None, "s", 0)], docs.schema)
    model = languages.fit(docs)
    assert languages.predict(row, model).first().score < 0.5
    assert corpus_pipeline.known_language(spark, docs.union(row), "").where("doc_id = 1000000000").count() == 1


def test_empty_table(spark, stages, tmp_path):
    assert run_stages(spark, stages["language"].limit(0), str(tmp_path))["packing"].count() == 0
