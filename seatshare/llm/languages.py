"""Which languages a document is written in, and in what proportions.

Each language is a distribution over hashed four-byte sequences, counted in labelled
documents.  A document is a mixture of languages: expectation-maximisation finds the
proportions under which its own sequences are most likely.  More languages always fit
a little better, so a language stays in the mixture only if it raises the likelihood by
more than a penalty that grows with the logarithm of the document's length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatshare.llm.words import row_slices, utf8_bytes
from seatshare.sources.tables import load
from seatshare.sources.workers import ship_package

# The model is fitted on about this many labelled documents of each language.
DOCUMENTS_PER_LANGUAGE = 2000
BUCKET_BITS = 16
PENALTY = 3.0
ROUNDS = 12
UNDETERMINED = "und"

# Sequences ignore ASCII case and treat all that is no letter in ASCII as a space.
_FOLDED = np.full(256, 0x20, dtype=np.uint32)
_FOLDED[0x80:] = np.arange(0x80, 0x100)
for _upper, _lower in zip(range(0x41, 0x5B), range(0x61, 0x7B), strict=True):
    _FOLDED[[_upper, _lower]] = _lower

PREDICTED = [
    T.StructField("lang_pred", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("shares", T.MapType(T.StringType(), T.DoubleType())),
]


@dataclass(frozen=True)
class LanguageModel:
    """``likelihood[l, b]``: probability of sequence bucket ``b`` in ``languages[l]``."""

    languages: list[str]
    likelihood: np.ndarray


def sequence_buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of every four-byte sequence of a text (or of several in a row)."""
    folded = _FOLDED[data]
    if len(folded) < 4:
        return np.zeros(0, dtype=np.uint32)
    packed = folded[:-3] | folded[1:-2] << np.uint32(8) | folded[2:-1] << np.uint32(16) | folded[3:] << np.uint32(24)
    return packed * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS)


def buckets_by_row(texts: pa.Array) -> Iterator[np.ndarray]:
    """Buckets of each text; a short text is read as if padded with spaces."""
    bounds, data = utf8_bytes(texts)
    found = sequence_buckets(data)
    for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - begin >= 4:
            yield found[begin : end - 3]
        else:
            yield sequence_buckets(np.concatenate((data[begin:end], np.full(4, 0x20, dtype=np.uint8))))


def fit(labelled: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Learn the languages of ``labelled`` (``doc_id``, ``text``, ``lang``).

    Rows without a language or text are ignored.  Of a language with more than
    ``per_language`` documents about that many are read, chosen by a hash of their id.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    steps = 1_000_000
    place = F.pmod(F.xxhash64("doc_id"), F.lit(steps))
    chosen = F.lit(False)
    for language, size in sizes.items():
        chosen = chosen | ((F.col("lang") == language) & (place < steps * per_language // size))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, dtype=np.int64))
        for batch in batches:
            for part in row_slices(batch, 1):
                for language, found in zip(part.column(2).to_pylist(), buckets_by_row(part.column(1)), strict=True):
                    totals[language] += np.bincount(found, minlength=1 << BUCKET_BITS)
        columns = [pa.array(list(totals), pa.string()), pa.array([t.tobytes() for t in totals.values()], pa.binary())]
        yield pa.record_batch(columns, ["lang", "counts"])

    # One row comes back for each language: 512 KB, whatever the corpus holds.
    rows = labelled.where(chosen).repartition("lang").mapInArrow(count, "lang string, counts binary").collect()
    counts = {r["lang"]: np.frombuffer(r["counts"], dtype=np.int64) for r in rows}
    languages = sorted(counts)
    smoothed = [(counts[x] + 0.5) / (counts[x] + 0.5).sum() for x in languages]
    return LanguageModel(languages, np.array(smoothed, dtype=np.float32).reshape(-1, 1 << BUCKET_BITS))


def proportions(likelihood: np.ndarray, weights: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, float]:
    """Most likely mixture of the rows of ``likelihood``, and its log-likelihood."""
    shares = np.full(len(likelihood), 1 / len(likelihood), dtype=np.float32)
    total = weights.sum()
    for _ in range(rounds if len(likelihood) > 1 else 0):
        shares = shares * (likelihood @ (weights / (shares @ likelihood))) / total
    return shares, float(weights @ np.log(shares @ likelihood))


def mixture(likelihood: np.ndarray, buckets: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """Each language's share in a text, 0 for the languages that do not earn their place."""
    found, counts = np.unique(buckets, return_counts=True)
    weights = counts.astype(np.float32)
    seen = likelihood[:, found]
    kept = np.arange(len(likelihood))
    shares, fit_now = proportions(seen, weights)
    price = penalty * np.log(1 + len(buckets))
    while len(kept) > 1:
        fewer = np.delete(kept, np.argmin(shares))
        new_shares, new_fit = proportions(seen[fewer], weights)
        if fit_now - new_fit > price:
            break
        kept, shares, fit_now = fewer, new_shares, new_fit
    out = np.zeros(len(likelihood))
    out[kept] = shares / shares.sum()
    return out


def predict(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred``, its share of the text (``score``) and all ``shares``.

    A text that is null or has no letter, or any text if the model knows no language, is
    ``und`` with score 0 and no shares.  Existing columns of these names are replaced;
    other columns are passed through.
    """
    spark = documents.sparkSession
    ship_package(spark)
    documents = documents.drop(*[f.name for f in PREDICTED])
    columns = documents.columns
    place = columns.index("text")
    shared = spark.sparkContext.broadcast(model)

    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, likelihood = shared.value.languages, shared.value.likelihood
        for batch in batches:
            for part in row_slices(batch, place):
                names, scores, shares = [], [], []
                lettered = part.column(len(columns)).to_pylist()
                for found, has_letter in zip(buckets_by_row(part.column(place)), lettered, strict=True):
                    mixed = mixture(likelihood, found) if has_letter and languages else np.zeros(1)
                    best = int(np.argmax(mixed))
                    names.append(languages[best] if mixed[best] else UNDETERMINED)
                    scores.append(float(mixed[best]))
                    shares.append([(languages[i], float(mixed[i])) for i in np.flatnonzero(mixed)])
                yield pa.record_batch(
                    [
                        *part.columns[:-1],
                        pa.array(names, pa.string()),
                        pa.array(scores, pa.float64()),
                        pa.array(shares, pa.map_(pa.string(), pa.float64())),
                    ],
                    [*columns, *[f.name for f in PREDICTED]],
                )

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("__has_letter")
    return documents.select("*", has_letter).mapInArrow(guess, T.StructType([*documents.schema.fields, *PREDICTED]))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of all of ``documents``, learned from three quarters of their labels."""
    model = fit(load(spark, data_dir, "documents", ["doc_id", "text", "lang"]).where(~held_out(F.col("doc_id"))))
    return predict(load(spark, data_dir, "documents", ["doc_id", "text"]), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "shares"
    )
