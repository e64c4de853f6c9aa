"""Exact token totals for every context limit, from one length histogram.

Documents are encoded once and counted by their encoded length.  Running sums
over that histogram then answer, for every length taken as a context limit, how
many documents fit, how many tokens all documents hold when cut at the limit and
which share of the documents is no longer.  ``D`` distinct lengths need at least
``D * D / 2`` tokens, so the histogram has a few million rows for any corpus and
its running sums fit in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatshare.llm.tokens import SharedTokenizer
from seatshare.sources.tables import load
from seatshare.sources.workers import ship_package


def encoded_lengths(documents: DataFrame, tokenizer: SharedTokenizer, text: str = "text") -> DataFrame:
    """``n_tokens`` of every row's text; a null text counts as empty (0 tokens)."""

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder()
        for batch in batches:
            counts = [len(encoder.ids(t)) // 4 for t in batch.column(0).to_pylist()]
            yield pa.record_batch([pa.array(counts, pa.int64())], ["n_tokens"])
        encoder.forget()

    ship_package(documents.sparkSession)
    raw = documents.select(F.col(text).cast("binary").alias("text"))
    return raw.mapInArrow(lengths, "n_tokens bigint")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """``(n_tokens, n_docs)``: documents by encoded length."""
    return lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs"))


def totals_by_limit(histogram: DataFrame) -> DataFrame:
    """One row per length in the histogram, read as a context limit.

    ``docs_within`` documents fit whole and ``docs_over`` are longer;
    ``quantile`` is the share that fits.  ``truncated_tokens`` counts the tokens
    left when longer documents are cut at the limit and ``lost_tokens`` those
    cut off.  An empty histogram gives no rows.
    """
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    tokens = F.col("n_tokens") * F.col("n_docs")
    over = F.coalesce(F.sum("n_docs").over(longer), F.lit(0))
    tokens_over = F.coalesce(F.sum(tokens).over(longer), F.lit(0))
    sums = histogram.select(
        F.col("n_tokens").alias("context_limit"),
        "n_docs",
        over.alias("docs_over"),
        tokens_over.alias("__tokens_over"),
        F.sum("n_docs").over(everything).alias("total_docs"),
        F.sum(tokens).over(everything).alias("total_tokens"),
    )
    lost = F.col("__tokens_over") - F.col("context_limit") * F.col("docs_over")
    within = F.col("total_docs") - F.col("docs_over")
    return sums.select(
        "context_limit",
        "n_docs",
        within.alias("docs_within"),
        "docs_over",
        (within / F.col("total_docs")).alias("quantile"),
        (F.col("total_tokens") - lost).alias("truncated_tokens"),
        lost.alias("lost_tokens"),
        "total_tokens",
    )


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of ``documents`` for every context limit."""
    documents = load(spark, data_dir, "documents", ["text"])
    return totals_by_limit(length_histogram(encoded_lengths(documents, SharedTokenizer(spark))))
