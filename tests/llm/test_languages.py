"""Language mixtures on held-out documents and on texts made of two languages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from seatshare.llm.languages import fit, held_out, language_job, predict
from seatshare.sources.tables import load


@pytest.fixture(scope="module")
def documents(spark, data_root):
    return load(spark, f"{data_root}/sf0.01", "documents")


@pytest.fixture(scope="module")
def model(documents):
    return fit(documents.where(~held_out(F.col("doc_id"))), per_language=100)


def test_held_out_accuracy(spark, data_root, documents):
    found = language_job(spark, f"{data_root}/sf0.01")
    told = documents.select("doc_id", "lang", F.length("text").alias("size"))
    rows = found.join(told, "doc_id").where("held_out and size > 40").collect()
    assert len(rows) > 100
    assert sum(r.lang_pred == r.lang for r in rows) / len(rows) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_mixtures(spark, documents, model):
    texts = {r.lang: r.text for r in documents.where(held_out(F.col("doc_id")) & (F.length("text") > 2000)).collect()}
    rows = [(f"{a} {b}", texts[a][:1500] + "\n" + texts[b][:500]) for a in texts for b in texts if a != b]
    for r in predict(spark.createDataFrame(rows, "pair string, text string"), model).collect():
        a, b = r.pair.split()
        assert r.lang_pred == a
        assert abs(r.shares.get(b, 0) - 0.25) < 0.12


def test_odd_texts(spark, model):
    rows = [(None, "a"), ("", "b"), ("12 !\n", "c"), ("é", "d"), ("я", "e"), ("the", "f"), ("the", "f")]
    table = spark.createDataFrame(rows, "text string, score string")
    got = predict(table, model).collect()
    assert [r.lang_pred == "und" for r in got] == [True, True, True, False, False, False, False]
    assert predict(table.limit(0), model).collect() == []
    nothing = fit(spark.createDataFrame([], "doc_id bigint, text string, lang string"))
    assert {r.lang_pred for r in predict(table, nothing).collect()} == {"und"}
