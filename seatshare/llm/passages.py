"""Remove passages that an earlier document already holds.

Every run of ``window`` consecutive words gets a Rabin-Karp hash.  A window whose
words also start in a document with a smaller id is repeated text; all words that
such windows cover are removed, so overlapping windows merge into the longest
possible intervals.

Equal windows have to meet in one task to be counted.  Shipping each window on its
own would multiply the corpus, so consecutive windows travel together: every window
has an anchor, the smallest hash of the shorter word runs inside it, and windows
that share an anchor form one row.  Equal windows have equal anchors, so grouping
by anchor loses none.  Text that repeats within one batch is settled there first;
however often a passage occurs, each batch sends it at most once.

Where a passage is common, the windows across its edges hold different neighbouring
text but often share an anchor inside the passage.  Anchors with very many windows are
therefore found first, and their windows travel one by one, each under its own hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatshare.llm.words import row_slices, split_words, window_hashes, word_bounds
from seatshare.sources.tables import load
from seatshare.sources.workers import ship_package

WINDOW_WORDS = 50
NO_ID = 2**63 - 1
# Windows under one anchor that a task may have to hold, at some 100 bytes each.
MOST_WINDOWS = 500_000
# Anchors with fewer windows in a batch of a few MB are not counted there.  An anchor of
# one passage in one document has at most as many windows as a window has words.
COUNTED_WINDOWS = 100

# A row holds ``count`` windows from word ``start`` on: either their hashes, still to
# be compared, or none when all of them are known to repeat an earlier document.
WINDOW_RUNS = "anchor bigint, doc_id bigint, text_key bigint, start int, count int, hashes binary"
RUN_COLUMNS = ["anchor", "doc_id", "text_key", "start", "count", "hashes"]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbours, from minima within fixed blocks."""
    count = len(values) - width + 1
    if count <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def later_copies(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Which windows also occur in a document with a smaller id."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    begins = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    earliest = np.minimum.reduceat(doc_ids[order], begins)
    found = np.empty(len(hashes), dtype=bool)
    found[order] = doc_ids[order] > np.repeat(earliest, np.diff(np.append(begins, len(hashes))))
    return found


def _batch(*columns: np.ndarray, hashes: pa.Array | None = None) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32())
    arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
    return pa.record_batch([*arrays, pa.nulls(len(arrays[0]), pa.binary()) if hashes is None else hashes], RUN_COLUMNS)


def _settle(
    anchor: np.ndarray, doc: np.ndarray, key: np.ndarray, start: np.ndarray, count: np.ndarray, hashes: np.ndarray
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Compare window runs with each other.

    Returns the intervals of windows that repeat an earlier document, and for every
    run whether all of its windows do.
    """
    _, group, sizes = np.unique(anchor, return_inverse=True, return_counts=True)
    shared = sizes[group] > 1
    repeats = np.zeros(len(hashes), dtype=bool)
    run = np.repeat(np.arange(len(anchor)), count)
    open_windows = shared[run]
    if open_windows.any():
        repeats[open_windows] = later_copies(hashes[open_windows], doc[run][open_windows])
    begin = np.cumsum(count) - count
    at = np.flatnonzero(repeats)
    runs = run[at]
    word = start[runs] + at - begin[runs]
    apart = (np.diff(word) != 1) | (np.diff(doc[runs]) != 0) | (np.diff(key[runs]) != 0)
    first = np.flatnonzero(np.append(True, apart)[: len(at)])
    lengths = np.diff(np.append(first, len(at)))
    runs = runs[first]
    # Known intervals are spread by their document, not by the text they share.
    known = _batch(doc[runs] * 0x9E3779B1 + key[runs], doc[runs], key[runs], word[first], lengths)
    return known, np.add.reduceat(repeats, begin) == count if len(count) else np.zeros(0, dtype=bool)


def window_runs(
    texts: pa.Array, doc: np.ndarray, key: np.ndarray, window: int, common: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """The windows of a few documents as rows of ``WINDOW_RUNS``.

    Windows whose anchor is in ``common`` have their own hash as anchor instead.
    """
    words = split_words(texts)
    part = max(1, window // 4)
    hashes = window_hashes(words.hash, window)
    if not len(hashes):
        return
    anchors = sliding_minimum(window_hashes(words.hash, part), window - part + 1)
    row = np.repeat(np.arange(len(doc)), np.diff(words.first))
    whole = np.flatnonzero(row[: len(hashes)] == row[window - 1 :])  # windows inside one document
    if not len(whole):
        return
    hashes, anchors, row = hashes[whole], anchors[whole], row[whole]
    if len(common):
        anchors = np.where(np.isin(anchors, common), hashes, anchors)
    begin = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])))
    count = np.diff(np.append(begin, len(whole)))
    row, anchor = row[begin], anchors[begin].view(np.int64)
    start = whole[begin] - words.first[row]
    known, settled = _settle(anchor, doc[row], key[row], start, count, hashes)
    yield known
    kept = hashes[np.repeat(~settled, count)]
    left = ~settled
    offsets = np.append(0, np.cumsum(count[left] * 8)).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), int(left.sum()), [None, pa.py_buffer(offsets), pa.py_buffer(kept)])
    yield _batch(anchor[left], doc[row][left], key[row][left], start[left], count[left], hashes=packed)


def common_anchors(documents: DataFrame, window: int, most_windows: int) -> np.ndarray:
    """Anchors that more than ``most_windows`` windows share, after each batch is settled.

    A batch leaves out anchors with fewer than ``COUNTED_WINDOWS`` windows, so a count may
    be short by that many for each batch.
    """
    least, none = min(COUNTED_WINDOWS, most_windows), np.zeros(0, dtype=np.uint64)

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, 1):
                doc, key = part.column(0).to_numpy(), part.column(2).to_numpy()
                for runs in window_runs(part.column(1), doc, key, window, none):
                    if runs.column("hashes").null_count:
                        continue
                    anchor, at = np.unique(runs.column("anchor").to_numpy(), return_inverse=True)
                    windows = np.bincount(at, runs.column("count").to_numpy(), len(anchor)).astype(np.int64)
                    many = windows >= least
                    yield pa.record_batch([pa.array(anchor[many]), pa.array(windows[many])], ["anchor", "windows"])

    counted = documents.mapInArrow(count_windows, "anchor bigint, windows bigint").groupBy("anchor").agg(
        F.sum("windows").alias("windows")
    )
    found = counted.where(F.col("windows") > most_windows).select("anchor").collect()
    return np.array([r.anchor for r in found], dtype=np.int64).view(np.uint64)


def spread_windows(documents: DataFrame, window: int, most_windows: int = MOST_WINDOWS) -> DataFrame:
    """All windows as ``WINDOW_RUNS``, so that equal ones share an anchor and ``common_anchors`` are split."""
    documents = documents.select("doc_id", "text", "text_key")
    common = common_anchors(documents, window, most_windows)

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, 1):
                doc, key = part.column(0).to_numpy(), part.column(2).to_numpy()
                yield from window_runs(part.column(1), doc, key, window, common)

    return documents.mapInArrow(hash_windows, WINDOW_RUNS)


def repeated_windows(documents: DataFrame, window: int = WINDOW_WORDS, most_windows: int = MOST_WINDOWS) -> DataFrame:
    """``doc_id``, ``text_key`` and intervals (``start``, ``count``) of repeated windows.

    ``documents`` has ``doc_id``, ``text`` and ``text_key``, a hash of the text that
    tells apart rows with the same id.  It is evaluated twice.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows arrive in anchor order: hold back the last anchor until it is complete.
        held: list[pa.RecordBatch] = []
        for batch in batches:
            anchor = batch.column(0).to_numpy()
            if not len(anchor):
                continue
            cut = int(np.searchsorted(anchor, anchor[-1]))
            if cut:
                yield settle_rows([*held, batch.slice(0, cut)])
                held = []
            elif held and held[-1].column(0)[0].as_py() != anchor[-1]:
                yield settle_rows(held)
                held = []
            held.append(batch.slice(cut))
        if held:
            yield settle_rows(held)

    def settle_rows(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(batches).combine_chunks()
        known = rows.filter(rows["hashes"].is_null())
        rows = rows.filter(rows["hashes"].is_valid())
        columns = [rows[c].to_numpy() for c in RUN_COLUMNS[:5]]
        hashes = np.frombuffer(b"".join(rows["hashes"].to_pylist()), dtype=np.uint64)
        found, _ = _settle(*columns, hashes)
        return pa.Table.from_batches([*known.to_batches(), found]).combine_chunks().to_batches()[0] if len(known) else found

    return (
        spread_windows(documents, window, most_windows)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(compare, WINDOW_RUNS)
        .select("doc_id", "text_key", "start", "count")
    )


def cut_words(text: bytes, spans: list[dict], window: int) -> tuple[bytes, int]:
    """Remove the words that windows cover; the white space after them goes too."""
    start, _ = word_bounds(np.frombuffer(text, dtype=np.uint8))
    gone = np.zeros(len(start) + 1, dtype=np.int64)
    for span in spans:
        gone[span["start"]] += 1
        gone[span["start"] + span["count"] + window - 1] -= 1
    gone = np.cumsum(gone)[:-1] > 0
    edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False]))))
    places = np.append(start, len(text))
    kept, at = [], 0
    for a, b in edges.reshape(-1, 2):
        kept.append(text[at : places[a]])
        at = places[b]
    return b"".join([*kept, text[at:]]), int(gone.sum())


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS, most_windows: int = MOST_WINDOWS
) -> DataFrame:
    """``documents`` without repeated passages, plus ``n_words`` and ``n_removed``.

    Layout between the words that stay is kept, and a text that loses no word is
    unchanged.  A null text stays null and counts no words.  Rows with equal ids do not
    take text from each other, so repeated rows get equal results.  Rows without an id
    come after all others.  Existing columns
    named ``n_words`` or ``n_removed`` are replaced; other columns are passed through.
    Anchors with more than ``most_windows`` windows are split among tasks.
    """
    ship_package(documents.sparkSession)
    documents = documents.drop("n_words", "n_removed")
    columns = documents.columns
    keyed = documents.withColumn("__key", F.xxhash64("text")).withColumn("__id", F.coalesce("doc_id", F.lit(NO_ID)))
    named = keyed.select(F.col("__id").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.col("__key").alias("text_key"))
    spans = (
        repeated_windows(named, window, most_windows)
        .groupBy(F.col("doc_id").alias("__doc"), F.col("text_key").alias("__text_key"))
        .agg(F.collect_list(F.struct("start", "count")).alias("__spans"))
    )
    joined = keyed.join(
        spans, (F.col("__id") == F.col("__doc")) & (F.col("__key") == F.col("__text_key")), "left"
    ).select(*columns, "__spans")
    place = columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, total, removed = [], [], []
            raw = batch.column(place).cast(pa.binary()).to_pylist()
            for text, found in zip(raw, batch.column(len(columns)).to_pylist(), strict=True):
                total.append(len(text.split()) if text else 0)
                text, lost = cut_words(text, found, window) if found else (text, 0)
                texts.append(text)
                removed.append(lost)
            arrays = batch.columns[:-1]
            arrays[place] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.record_batch(
                [*arrays, pa.array(total, pa.int64()), pa.array(removed, pa.int64())], [*columns, "n_words", "n_removed"]
            )

    counts = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    return joined.mapInArrow(cut, T.StructType([*documents.schema.fields, *counts]))


def passage_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 50 words repeated from earlier ones go."""
    kept = remove_repeated_passages(load(spark, data_dir, "documents", ["doc_id", "text"]))
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))
