"""From raw documents to packed training sequences, in stages.

Each stage is ``(name, function)``; the function takes ``(spark, docs, data_dir)`` and
returns a DataFrame that is written out and read again as the next one's ``docs``.  All
stages but the last return the columns of ``documents``.

* ``language``: documents whose language cannot be told are dropped; ``lang`` becomes the
  language found, or the main one of several.
* ``near_duplicates``: of each group of similar texts the one with the smallest id stays.
* ``repeated_passages``: passages of 50 words that an earlier document holds are cut out;
  documents that lose all their words are dropped.
* ``secrets``: credentials and keys in the texts are replaced by a marker.
* ``packing``: the texts are encoded and packed into sequences; one row per piece, with its
  token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatshare.llm import jaccard, languages, packing, passages, secrets
from seatshare.llm.tokens import SharedTokenizer
from seatshare.sources.tables import cut_lineage, fresh_output_folder, load

NEAR_SHINGLE_WORDS, NEAR_PERCENT = 5, 80


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one or more known languages, under the main one."""
    model = languages.fit(docs.where(~languages.held_out(F.col("doc_id"))))
    found = languages.predict(docs, model)
    return found.where(F.col("lang_pred") != languages.UNDETERMINED).withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without near copies of smaller id, and one of each repeated row.

    Texts are judged one by one, also where they share an id; those without an id come last.
    """
    rows = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    texts = rows.select(F.col("__row").alias("doc_id"), "text")
    groups = jaccard.similar_groups(texts, NEAR_SHINGLE_WORDS, NEAR_PERCENT)
    members = groups.select(F.col("doc_id").alias("__row"), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "__row")
    firsts = (
        members.join(rows.select("__row", "doc_id").distinct(), "__row")
        .groupBy("component_id").agg(F.min(order).alias("first"))
        .select(F.col("first.__row").alias("__row"))
    )
    once = Window.partitionBy("__row").orderBy("text")
    return (
        rows.join(firsts, "__row", "left_semi")
        .withColumn("__nth", F.row_number().over(once))
        .where("__nth = 1")
        .select(*docs.columns)
    )


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the words that no earlier document has in the same passage."""
    kept = passages.remove_repeated_passages(docs)
    left = kept.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    return left.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a marker in place of each secret."""
    versions = docs.select(F.col("doc_id").alias("path"), "text")
    ledger = cut_lineage(secrets.scan(versions, secrets.empty_ledger(spark)))
    return secrets.redact(docs, ledger).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each piece of each document and where they go in the training sequences."""
    return packing.pack_documents(docs, SharedTokenizer(spark))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeated_passages),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs = load(spark, data_dir, "documents")
    folder = fresh_output_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
