"""How far the sources of a language differ from each other in the words they use.

Each source has a word distribution over the terms that its language keeps.  Two of them are
compared term by term with ``(p - q) ** 2 / (p + q)``, in whole numbers throughout, so that
every run gives the same figures.  A term that a source lacks has a small probability too, so
absent terms count as well.

A pair of sources is one task's work only in slices: terms are dealt into blocks, and for each
block and unordered pair the two sorted lists of (term, probability) are merged.  The shorter
list is looked up in the longer one.  Terms that both, one or neither list holds are priced
separately, the last by their number alone, so the work follows the terms that occur.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatshare.sources.tables import cut_lineage, load
from seatshare.sources.workers import ship_package

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
# Both lists of a pair hold at most this many terms.
TERMS_PER_BLOCK = 1024
TERM = re.compile(rb"[a-z\x80-\xff]+")
BETWEEN_TERMS = re.compile(rb"[^a-z\x80-\xff]")
# Text split at a time, and distinct terms of documents counted before a task passes them on.
PIECE_BYTES = 1 << 20
HELD_TERMS = 2_000_000
# A term that occurs ``c`` times among ``n`` in ``v`` terms has 1 + 10^9 (c + 2) / (n + 2 v).
PROBABILITY = "1 + 1000000000BD * ({count} + 2) div ({total} + 2 * n_terms)"


def _pieces(text: bytes) -> Iterator[bytes]:
    """Cut a long text between terms."""
    at = 0
    while len(text) - at > PIECE_BYTES and (cut := BETWEEN_TERMS.search(text, at + PIECE_BYTES)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, from (lang, source, text) rows."""
    uses: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    held = 0

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, documents) in uses.items():
            terms = pa.array(counts.keys(), pa.binary()).cast(pa.string())
            group = [pa.repeat(pa.scalar(value, pa.string()), len(terms)) for value in (lang, source)]
            totals = [pa.array(counts.values(), pa.int64()), pa.array([documents[t] for t in counts], pa.int64())]
            yield pa.record_batch([*group, terms, *totals], ["lang", "source", "term", "count", "documents"])
        uses.clear()

    for batch in batches:
        texts = batch.column(2).cast(pa.binary())
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts, strict=True):
            counts, documents = uses.setdefault((lang, source), (Counter(), Counter()))
            seen: set[bytes] = set()
            for piece in _pieces(text.as_py().lower()):
                terms = TERM.findall(piece)
                counts.update(terms)
                seen.update(terms)
            documents.update(seen)
            held += len(seen)
            if held > HELD_TERMS:
                yield from flush()
                held = 0
    yield from flush()


def _distance(p: np.ndarray | int, q: np.ndarray | int) -> np.ndarray | int:
    return (p - q) * (p - q) // (p + q)


def merge_pair(a: tuple[np.ndarray, np.ndarray, int], b: tuple[np.ndarray, np.ndarray, int], n_terms: int) -> int:
    """Distance of two sorted lists of (terms, probabilities, probability of an absent term)."""
    (short, p, p_absent), (long, q, q_absent) = sorted((a, b), key=lambda side: len(side[0]))
    at = np.searchsorted(long, short)
    common = at < len(long)
    common[common] = long[at[common]] == short[common]
    alone = np.ones(len(long), dtype=bool)
    alone[at[common]] = False
    absent = n_terms - len(short) - int(alone.sum())
    return int(
        _distance(p[common], q[at[common]]).sum() + _distance(p[~common], q_absent).sum()
        + _distance(p_absent, q[alone]).sum() + absent * _distance(p_absent, q_absent)
    )


def merge_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One distance for each row of two lists."""
    for batch in batches:
        sides = []
        for side in ("a", "b"):
            lists = [batch.column(f"{name}_{side}") for name in ("terms", "chances")]
            bounds = lists[0].offsets.to_numpy()
            flat = [column.values.to_numpy(zero_copy_only=False) for column in lists]
            absent = batch.column(f"absent_{side}").to_pylist()
            sides.append([(*(f[lo:hi] for f in flat), none) for lo, hi, none in zip(bounds[:-1], bounds[1:], absent, strict=True)])
        values = map(merge_pair, *sides, batch.column("block_terms").to_pylist())
        yield pa.record_batch(
            [batch.column("lang"), batch.column("source_a"), batch.column("source_b"), pa.array(values, pa.int64())],
            ["lang", "source", "item", "value"],
        )


def _kept_terms(documents: DataFrame, least_documents: int) -> DataFrame:
    """Counts by language, source and term, of the terms that enough documents of the language hold."""
    counted = documents.select("lang", "source", "text").mapInArrow(
        count_terms, "lang string, source string, term string, count bigint, documents bigint"
    )
    # Tasks have added up their own counts.  One shuffle then serves both groupings.
    by_source = counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("count").alias("count"), F.sum("documents").alias("documents")
    )
    of_term = Window.partitionBy("lang", "term")
    return (
        by_source.withColumn("in_language", F.sum("documents").over(of_term))
        .where(F.col("in_language") >= least_documents)
        .withColumn("lang_count", F.sum("count").over(of_term))
        .withColumn("first", F.row_number().over(of_term.orderBy("source")) == 1)
        .select("lang", "source", "term", "count", "lang_count", "first")
    )


def _chance(count: str, total: str) -> Column:
    return F.expr(PROBABILITY.format(count=count, total=total)).cast("bigint")


def _pair_distances(kept: DataFrame, groups: DataFrame, most_terms: int, terms_per_block: int) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value`` for every two sources of a language, both ways."""
    blocks = max(1, -(-most_terms // terms_per_block))
    block = F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int")
    numbered = kept.withColumn("block", block).withColumn(
        "id", F.dense_rank().over(Window.partitionBy("lang", "block").orderBy("term"))
    )
    sizes = numbered.groupBy("lang", "block").agg(F.max("id").alias("block_terms"))
    lists = numbered.groupBy("lang", "source", "block").agg(F.sort_array(F.collect_list(F.struct("id", "chance"))).alias("list"))
    # A source without a term of some block still takes part in it.
    grid = groups.select("lang", "source", "absent", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    grid = grid.join(sizes, ["lang", "block"]).join(lists, ["lang", "source", "block"], "left")
    ids, chances = F.coalesce("list.id", F.array().cast("array<int>")), F.coalesce("list.chance", F.array().cast("array<bigint>"))
    sides = cut_lineage(grid.select("lang", "block", "block_terms", "source", "absent", ids.alias("terms"), chances.alias("chances")))
    a, b = (
        sides.select("lang", "block", *extra, *[F.col(c).alias(f"{c}_{side}") for c in ("source", "absent", "terms", "chances")])
        for side, extra in (("a", ["block_terms"]), ("b", []))
    )
    pairs = a.join(b, ["lang", "block"]).where("source_a < source_b")
    merged = pairs.mapInArrow(merge_pairs, "lang string, source string, item string, value bigint")
    one_way = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source < item")
    summed = one_way.join(merged.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), ["lang", "source", "item"], "left")
    # Without any kept term there is nothing to tell sources apart.
    summed = summed.withColumn("value", F.coalesce("value", F.lit(0)))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    return summed.select("lang", both.alias("way"), "value").select("lang", "way.*", "value")


def source_divergence(
    documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS, terms_per_block: int = TERMS_PER_BLOCK
) -> DataFrame:
    """Compare the sources of each language: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Rows of part ``pair`` give the distance to each other source, those of part ``term`` the
    ``top_terms`` terms that a source uses more than its language does.  A null language,
    source or text reads as an empty one.  Repeated rows count each time; an empty table
    gives an empty one.  Only the columns ``lang``, ``source`` and ``text`` are read.
    """
    ship_package(documents.sparkSession)
    documents = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = cut_lineage(_kept_terms(documents, least_documents))
    languages = kept.groupBy("lang").agg(F.count_if("first").alias("n_terms"), F.sum("count").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = documents.select("lang", "source").distinct().join(languages, "lang", "left").join(totals, ["lang", "source"], "left")
    groups = groups.fillna(0, ["n_terms", "lang_total", "total"])
    groups = cut_lineage(groups.withColumn("absent", F.when(F.col("n_terms") > 0, _chance("0", "total"))))
    most_terms = groups.agg(F.max("n_terms")).first()[0] or 0

    kept = kept.join(groups, ["lang", "source"]).withColumn("chance", _chance("count", "total"))
    pairs = _pair_distances(kept.select("lang", "source", "term", "chance"), groups, most_terms, terms_per_block)
    language_chance = _chance("lang_count", "lang_total")
    more = kept.withColumn("usual", language_chance).where("count > 0 and chance > usual")
    terms = more.select("lang", "source", F.col("term").alias("item"), F.expr("(chance - usual) * (chance - usual) div (chance + usual)").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (
        pairs.withColumns({"part": F.lit("pair"), "rank": rank}).select(columns)
        .unionByName(terms.withColumns({"part": F.lit("term"), "rank": rank}).where(F.col("rank") <= top_terms).select(columns))
    )


def source_divergence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that mark each source."""
    return source_divergence(load(spark, data_dir, "documents", ["lang", "source", "text"]))
