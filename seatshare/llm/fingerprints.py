"""Fingerprints of documents: the smallest hashes of their word shingles.

A fingerprint keeps the ``k`` smallest distinct hashes of all five-word shingles.  It
is a uniform sample of the shingles, and the same one whatever order or parts the text
came in: the fingerprint of a whole is the merge of its parts' fingerprints.  Two
fingerprints give estimates of how alike two texts are, how much of one is in the other
and how many distinct shingles each has; up to ``k`` shingles the answers are exact.

Everything runs on Spark's built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatshare.llm.arrays import bind, runs, words
from seatshare.sources.tables import load

SHINGLE_WORDS = 5
SIZE = 128
# Hashes are cut to 48 bits, twelve hexadecimal digits.
HASH_BITS, HASH_DIGITS = 48, 12
# Neighbours in id order are found within groups of about this many documents.
GROUP_DOCUMENTS = 512
MOST_GROUPS = 100_000


def _smallest(hashes: Column, size: int) -> Column:
    return F.slice(F.array_sort(F.array_distinct(hashes)), 1, size)


def sketch(text: Column, size: int = SIZE) -> Column:
    """Sorted array of the smallest shingle hashes.

    A text with fewer than five words is one shingle; without words, or null, it has
    none.
    """

    def hashes(found: Column) -> Column:
        short = F.array(F.xxhash64(found))
        all_hashes = F.when(F.size(found) >= SHINGLE_WORDS, runs(found, SHINGLE_WORDS)).otherwise(short)
        return F.when(F.size(found) > 0, all_hashes).otherwise(F.array().cast("array<bigint>"))

    found = bind(words(F.coalesce(text, F.lit(""))), hashes)
    return _smallest(F.transform(found, lambda h: F.shiftrightunsigned(h, 64 - HASH_BITS)), size)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of two parts together."""
    return _smallest(F.concat(a, b), size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of all shingles that both texts have; 1 for two texts without any."""
    return bind(
        merge(a, b, size),
        lambda both: F.when(F.size(both) == 0, F.lit(1.0)).otherwise(
            F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both)
        ),
    )


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles."""
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise(
        (size - 1) * F.lit(float(2**HASH_BITS)) / F.element_at(a, -1)
    )


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 if ``a`` has none."""
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(shared / distinct_shingles(a, size), F.lit(1.0)))


def as_text(a: Column) -> Column:
    """A sketch as a compact string; equal sketches give equal strings."""
    digits = F.transform(a, lambda h: F.lpad(F.hex(h), HASH_DIGITS, "0"))
    return F.base64(F.unhex(F.array_join(digits, "")))


def with_next(documents: DataFrame) -> tuple[DataFrame, Window]:
    """Documents in groups of neighbouring ids, and the window that walks a group downwards.

    ``F.lead`` over the window gives every row the document with the next smaller id,
    and the smallest id the largest.  For that, the last document of a group also
    appears as a ``__guest`` in the group that it follows on; drop guests afterwards.
    Texts are shuffled once.  Equal ids follow each other in the order of their texts.
    """
    low, high, count = documents.agg(F.min("doc_id"), F.max("doc_id"), F.count(F.lit(1))).first()
    groups = min(MOST_GROUPS, count // GROUP_DOCUMENTS + 1)
    width = ((high or 0) - (low or 0)) // groups + 1
    grouped = documents.withColumn("__group", F.floor((F.col("doc_id") - (low or 0)) / width))
    # One row per group, at most MOST_GROUPS: small enough for one task and a broadcast.
    tops = grouped.groupBy(F.col("__group").alias("__of")).agg(F.max("doc_id").alias("__top"))
    first = Window.partitionBy().orderBy("__of").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tops = tops.select(
        "__of",
        "__top",
        F.coalesce(F.lead("__of").over(Window.partitionBy().orderBy("__of")), F.first("__of").over(first)).alias("__host"),
    )
    own = F.struct(F.col("__group").alias("group"), F.lit(0).alias("guest"))
    guest = F.struct(F.col("__host").alias("group"), F.lit(1).alias("guest"))
    is_top = F.col("doc_id") == F.col("__top")
    placed = (
        grouped.join(F.broadcast(tops), F.col("__group") == F.col("__of"))
        .withColumn("__place", F.explode(F.when(is_top, F.array(own, guest)).otherwise(F.array(own))))
        .select(*documents.columns, F.col("__place.group").alias("__group"), F.col("__place.guest").alias("__guest"))
    )
    return placed, Window.partitionBy("__group").orderBy("__guest", F.desc("doc_id"), "text")


def fingerprint_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all of ``documents``, of an edited copy of each, and their likeness.

    The edited copy has its last third replaced by the beginning of the next document.
    """
    documents = load(spark, data_dir, "documents", ["doc_id", "text"]).withColumn("text", F.coalesce("text", F.lit("")))
    placed, downwards = with_next(documents)
    length = F.length("text")
    third = F.floor(length / 3).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), length - third), F.substr("following", F.lit(1), third))
    sketched = (
        placed.withColumn("following", F.lead("text").over(downwards))
        .withColumn("edited", edited)
        .withColumn("sketch", sketch(F.col("text")))
        .withColumn("next_sketch", F.lead("sketch").over(downwards))
        .where("__guest = 0")
        .select(
            "doc_id",
            length.cast("bigint").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            "sketch",
            sketch(F.col("edited")).alias("edited_sketch"),
            "next_sketch",
        )
    )
    a, b = F.col("sketch"), F.col("edited_sketch")
    return sketched.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(a).alias("fingerprint"),
        as_text(b).alias("edited_fingerprint"),
        resemblance(a, b).alias("near_edited"),
        resemblance(a, F.col("next_sketch")).alias("near_next"),
        distinct_shingles(a).alias("n_shingles"),
        containment(a, b).alias("kept_in_edited"),
    )
