"""Pack documents into as few fixed-length training sequences as possible.

A document is its token ids and an end id.  Only documents longer than a
sequence are cut.  The packing itself depends on nothing but the pieces'
lengths, so it is planned on the driver from the histogram of lengths, which has
at most ``capacity`` rows however large the corpus is:

* pieces longer than a third of a sequence go at most two to a sequence; they
  are matched greedily, longest first, each with the longest partner that fits;
* shorter pieces then go, longest first, where they leave the smallest gap.

The plan says which ranks of each length go where.  Spark ranks the pieces of
every length (in slices, so that a very common length is no single task's work)
and each piece looks up its place.  Token ids travel compressed and come out packed.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatshare.llm.tokens import SharedTokenizer
from seatshare.sources.tables import cut_lineage, load
from seatshare.sources.workers import ship_package

SEQUENCE_TOKENS = 4096
END_ID = 1

PIECES = "doc_id bigint, piece int, start bigint, length bigint, compressed_ids binary"
PLACED = "doc_id bigint, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint"

# Ids are stored and shuffled once each; this takes well under half of their size.
CODEC = "zstd"
# Rows expanded at a time, which bounds a worker's memory whatever the batch size.
ROWS_AT_ONCE = 500


def cut_pieces(
    documents: DataFrame, tokenizer: SharedTokenizer, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Encode every document and cut the ones longer than ``capacity``.

    A null text is an empty document: one piece that holds just the end id.
    ``compressed_ids`` are the piece's packed ids, end id included, under ``CODEC``.
    Columns of ``documents`` other than ``doc_id`` and ``text`` are ignored.
    """
    end, width = end_id.to_bytes(4, "little"), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, codec = tokenizer.encoder(), pa.Codec(CODEC)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = encoder.ids(text) + end
                for at in range(0, len(ids), width):
                    piece = ids[at : at + width]
                    rows.append((doc_id, at // width, at // 4, len(piece) // 4, codec.compress(piece, asbytes=True)))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.record_batch(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["doc_id", "piece", "start", "length", "compressed_ids"],
            )
        encoder.forget()

    ship_package(documents.sparkSession)
    raw = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    return raw.mapInArrow(cut, PIECES)


class PackingPlan:
    """Where the pieces of every length go.

    A step ``(length, rank, per_sequence, sequence, offset)`` places the pieces of
    a length from ``rank`` on, ``per_sequence`` to each sequence from ``sequence``
    on, the first one at ``offset``.  Every step uses up a length or a group of
    equally filled sequences, and a group's gap at least halves each time it takes
    shorter pieces, so the number of steps depends on the capacity alone.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.steps: list[tuple[int, int, int, int, int]] = []
        self._next_rank = dict.fromkeys(counts, 0)
        self._gaps: list[tuple[int, int, int]] = []  # (gap, first sequence, how many), sorted
        self._match_large({n: c for n, c in counts.items() if 3 * n > capacity})
        for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
            self._best_fit(length, counts[length])

    def _open(self, how_many: int) -> int:
        first = self.sequences
        self.sequences += how_many
        return first

    def _place(self, length: int, how_many: int, per_sequence: int, sequence: int, offset: int) -> None:
        self.steps.append((length, self._next_rank[length], per_sequence, sequence, offset))
        self._next_rank[length] += how_many

    def _leave_gap(self, gap: int, sequence: int, how_many: int) -> None:
        if gap and how_many:
            insort(self._gaps, (gap, sequence, how_many))

    def _match_large(self, left: dict[int, int]) -> None:
        lengths = sorted(left)
        while lengths:
            long = lengths.pop()
            count = left[long]
            if 2 * long <= self.capacity and count > 1:
                pairs = count // 2
                first = self._open(pairs)
                self._place(long, 2 * pairs, 2, first, 0)
                self._leave_gap(self.capacity - 2 * long, first, pairs)
                count -= 2 * pairs
            while count:
                at = bisect_right(lengths, self.capacity - long) - 1
                partner = lengths[at] if at >= 0 else 0
                pairs = min(count, left[partner]) if partner else count
                first = self._open(pairs)
                self._place(long, pairs, 1, first, 0)
                self._leave_gap(self.capacity - long - partner, first, pairs)
                count -= pairs
                if partner:
                    self._place(partner, pairs, 1, first, long)
                    left[partner] -= pairs
                    if not left[partner]:
                        del lengths[at]

    def _best_fit(self, length: int, count: int) -> None:
        while count:
            at = bisect_left(self._gaps, (length, -1, -1))
            if at < len(self._gaps):
                gap, sequence, how_many = self._gaps.pop(at)
            else:
                gap, how_many = self.capacity, -(-count // (self.capacity // length))
                sequence = self._open(how_many)
            each = gap // length
            full = min(how_many, count // each)
            rest = count - full * each if full < how_many else 0
            if full:
                self._place(length, full * each, each, sequence, self.capacity - gap)
                self._leave_gap(gap - each * length, sequence, full)
            if rest:
                self._place(length, rest, rest, sequence + full, self.capacity - gap)
                self._leave_gap(gap - rest * length, sequence + full, 1)
            used = full + bool(rest)
            self._leave_gap(gap, sequence + used, how_many - used)
            count -= full * each + rest

    def table(self) -> np.ndarray:
        """The steps as a sorted int64 array, ready for look-up by length and rank."""
        return np.array(sorted(self.steps), dtype=np.int64).reshape(-1, 5)


def rank_by_length(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0 (column ``rank``).

    Each length is dealt into slices by a hash of the document; ranks run within a
    slice and start where the slices before it end.
    """
    slices = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices)))
    inside = Window.partitionBy("length", "slice").orderBy("doc_id", "piece", "compressed_ids")
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sliced.groupBy("length", "slice").agg(F.count(F.lit(1)).alias("size"))
        .select("length", "slice", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("slice_start"))
    )
    return (
        sliced.withColumn("rank", F.row_number().over(inside) - 1)
        .join(starts, ["length", "slice"])
        .withColumn("rank", F.col("rank") + F.col("slice_start"))
        .drop("slice", "slice_start")
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece a ``sequence_id`` and the ``offset`` where it starts there.

    Sequences are filled from offset 0 without gaps: the ``ids`` of a sequence's pieces,
    joined in the order of their offsets, are its tokens.  They are packed as
    little-endian unsigned 32-bit integers.  ``pieces`` is evaluated more
    than once and should be stored.  An empty table stays empty.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    table = spark.sparkContext.broadcast(PackingPlan(counts, capacity).table())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, ranks, each, sequences, offsets = table.value.T
        key, codec = (lengths << 44) + ranks, pa.Codec(CODEC)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                length, rank = (batch.column(n).to_numpy() for n in ("length", "rank"))
                step = np.searchsorted(key, (length << 44) + rank, side="right") - 1
                nth = rank - ranks[step]
                sequence = sequences[step] + nth // each[step]
                offset = offsets[step] + nth % each[step] * length
                compressed = batch.column("compressed_ids").to_pylist()
                ids = [codec.decompress(c, 4 * n, asbytes=True) for c, n in zip(compressed, length.tolist(), strict=True)]
                kept = batch.select(["doc_id", "piece", "start", "length"]).append_column("ids", pa.array(ids, pa.binary()))
                yield kept.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    return rank_by_length(pieces).mapInArrow(place, PLACED)


def pack_documents(documents: DataFrame, tokenizer: SharedTokenizer, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode, cut and pack ``documents`` (``doc_id``, ``text``): one row per piece, with its token ids."""
    return pack(cut_lineage(cut_pieces(documents, tokenizer, capacity)), capacity)


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All of ``documents`` packed into sequences of at most 4096 tokens, with a checksum of each piece's ids."""
    packed = pack_documents(load(spark, data_dir, "documents", ["doc_id", "text"]), SharedTokenizer(spark))
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
