"""Exact BPE encoding and decoding, with very long texts encoded in parallel.

Short texts are encoded where they are read.  A long text is cut into leaves
that Spark deals out to all tasks.  The leaves' encodings are then concatenated
pairwise, as a binary tree.  A cut may have split a word, a character sequence or
a special token, so at each join a window around the cut is encoded again and
grown until it agrees with both sides:

* the tokenizer reads a text as a series of pieces (its pre-tokens) and looks
  only a few characters ahead, so two scans that both begin a piece at some
  position go on alike from there;
* a position left of the cut where both the left side and the window begin a
  piece, and one right of the cut where both the window and the right side do,
  therefore bound the only tokens that the cut can have changed.

If no such positions turn up the window ends up as the whole text, so the result
is always the one that encoding the text in one call gives.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seatshare.llm.tokens import SharedTokenizer
from seatshare.llm.words import row_slices
from seatshare.sources.tables import load
from seatshare.sources.workers import ship_package

LEAF_CHARS = 32_768
FIRST_REACH = 128
# More than any special token's length and any look-ahead of a pre-token pattern.
LOOK_AHEAD = 32

LEAVES = "__row bigint, doc_id bigint, __leaf int, __text string"
ENCODED_LEAVES = f"{LEAVES}, __ids binary, __starts binary, __first binary"
ENCODED = "doc_id bigint, ids binary"
DECODED = f"{ENCODED}, decoded string"


class Encoding(NamedTuple):
    """A text's ids, and where its pieces start in the text and among the ids."""

    text: str
    ids: np.ndarray
    starts: np.ndarray
    first: np.ndarray


def stands_alone(text: str, at: int) -> bool:
    """Whether the character at ``at`` never combines with the ones before it."""
    char = text[at]
    return char < "\u0300" or not (unicodedata.category(char)[0] == "M" or "\u1160" <= char <= "\u11ff")


def cut_before(text: str, at: int) -> int:
    """The last position up to ``at`` where a cut separates no combined character."""
    while at > 0 and not stands_alone(text, at):
        at -= 1
    return at


def leaves(text: str, size: int) -> list[str]:
    """Cut a text into parts of about ``size`` characters, at least one."""
    cuts = [0]
    while len(text) - cuts[-1] > size:
        at = cut_before(text, cuts[-1] + size)
        if at <= cuts[-1]:  # nothing but combining characters: look ahead instead
            at = cuts[-1] + size
            while at < len(text) and not stands_alone(text, at):
                at += 1
            if at == len(text):
                break
        cuts.append(at)
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]


def encode_text(tokenizer: Tokenizer, text: str) -> Encoding:
    """Encode one text in one call."""
    found = tokenizer.encode(text, add_special_tokens=False)
    piece = np.array([-1 if w is None else w for w in found.word_ids], dtype=np.int64)
    first = np.flatnonzero(np.diff(piece, prepend=-2))
    offsets = found.offsets
    starts = np.array([offsets[i][0] for i in first], dtype=np.int64)
    return Encoding(text, np.array(found.ids, dtype="<u4"), starts, first)


def _agreement(ours: np.ndarray, theirs: np.ndarray, low: int, high: int, text: str, last: bool) -> int | None:
    """The last (or first) position from ``low`` to ``high`` where both begin a piece."""
    shared = np.intersect1d(ours[(ours >= low) & (ours <= high)], theirs)
    for at in shared[::-1] if last else shared:
        if stands_alone(text, int(at)):
            return int(at)
    return None


def join(tokenizer: Tokenizer, left: Encoding, right: Encoding, reach: int = FIRST_REACH) -> Encoding:
    """The encoding of ``left.text + right.text``."""
    text, cut = left.text + right.text, len(left.text)
    right_starts = right.starts + cut
    while True:
        low = cut_before(text, max(0, cut - reach))
        high = min(len(text), cut + reach)
        while high < len(text) and not stands_alone(text, high):
            high += 1
        window = encode_text(tokenizer, text[low:high])
        starts = window.starts + low
        begin = 0 if low == 0 else _agreement(starts, left.starts, low, cut - LOOK_AHEAD, text, last=True)
        end = len(text) if high == len(text) else _agreement(
            starts, right_starts, cut, high - LOOK_AHEAD, text, last=False
        )
        if begin is not None and end is not None:
            break
        reach *= 2
    parts, shift = [], 0
    for side, at, frm, to in ((left, left.starts, 0, begin), (window, starts, begin, end), (right, right_starts, end, len(text) + 1)):
        a, b = np.searchsorted(at, (frm, to))
        bounds = np.append(side.first, len(side.ids))
        parts.append((side.ids[bounds[a] : bounds[b]], at[a:b], side.first[a:b] - bounds[a] + shift))
        shift += int(bounds[b] - bounds[a])
    return Encoding(text, *(np.concatenate(p) for p in zip(*parts, strict=True)))


def join_all(tokenizer: Tokenizer, parts: list[Encoding]) -> Encoding:
    """Concatenate neighbours pairwise until one encoding is left."""
    while len(parts) > 1:
        joined = [join(tokenizer, a, b) for a, b in zip(parts[::2], parts[1::2])]
        parts = joined + parts[len(parts) - len(parts) % 2 :]
    return parts[0]


def decode_ids(tokenizer: Tokenizer, ids: bytes) -> str:
    """The text that the tokenizer makes of packed ids, special tokens included."""
    return tokenizer.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)


def encode(
    documents: DataFrame, tokenizer: SharedTokenizer, leaf_chars: int = LEAF_CHARS, with_decoded: bool = False
) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) of every row.

    ``with_decoded`` adds the ``decoded`` text in the same pass, which saves sending all
    ids to a second set of Python workers.  A null text counts as empty and has no ids.
    Rows are kept one for one, also repeated ones; columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    ship_package(documents.sparkSession)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.length("text") > leaf_chars

    def result(doc_ids: pa.Array, ids: list[bytes]) -> pa.RecordBatch:
        columns = {"doc_id": doc_ids, "ids": pa.array(ids, pa.binary())}
        if with_decoded:
            whole = tokenizer.encoder().tokenizer
            columns["decoded"] = pa.array([decode_ids(whole, i) for i in ids], pa.string())
        return pa.RecordBatch.from_pydict(columns)

    def encode_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder()
        for batch in batches:
            for part in row_slices(batch, 1):
                yield result(part.column(0), [encoder.ids(t) for t in part.column(1).to_pylist()])
        encoder.forget()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (row, doc_id, n, part)
                for row, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                for n, part in enumerate(leaves(text, leaf_chars))
            ]
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.string())
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.record_batch(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["__row", "doc_id", "__leaf", "__text"]
            )

    def encode_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = tokenizer.encoder().tokenizer
        for batch in batches:
            found = [encode_text(whole, t) for t in batch.column(3).to_pylist()]
            for name, values in (
                ("__ids", [e.ids for e in found]),
                ("__starts", [e.starts.astype(np.int32) for e in found]),
                ("__first", [e.first.astype(np.int32) for e in found]),
            ):
                batch = batch.append_column(name, pa.array([v.tobytes() for v in values], pa.binary()))
            yield batch

    def join_leaves(group: pa.Table) -> pa.Table:
        rows = sorted(group.to_pylist(), key=lambda r: r["__leaf"])
        parts = [
            Encoding(
                r["__text"],
                np.frombuffer(r["__ids"], "<u4"),
                np.frombuffer(r["__starts"], np.int32),
                np.frombuffer(r["__first"], np.int32),
            )
            for r in rows
        ]
        ids = join_all(tokenizer.encoder().tokenizer, parts).ids.tobytes()
        return pa.Table.from_batches([result(pa.array([rows[0]["doc_id"]], pa.int64()), [ids])])

    schema = DECODED if with_decoded else ENCODED
    short = texts.where(~is_long).select("doc_id", F.col("text").cast("binary")).mapInArrow(encode_short, schema)
    numbered = texts.where(is_long).select(F.monotonically_increasing_id().alias("__row"), "doc_id", "text")
    encoded = (
        numbered.mapInArrow(cut, LEAVES)
        .repartition("__row", "__leaf")
        .mapInArrow(encode_leaves, ENCODED_LEAVES)
    )
    return short.unionByName(encoded.groupBy("__row").applyInArrow(join_leaves, schema))


def decode(encoded: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    """``doc_id``, ``ids`` and their ``decoded`` text, special tokens included."""
    ship_package(encoded.sparkSession)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = tokenizer.encoder().tokenizer
        for batch in batches:
            found = [decode_ids(whole, ids) for ids in batch.column(1).to_pylist()]
            yield batch.append_column("decoded", pa.array(found, pa.string()))

    return encoded.select("doc_id", "ids").mapInArrow(texts, DECODED)


def bpe_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all of ``documents``; digests of the ids and of the decoded text."""
    tokenizer = SharedTokenizer(spark)
    documents = load(spark, data_dir, "documents", ["doc_id", "text"])
    return encode(documents, tokenizer, with_decoded=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
