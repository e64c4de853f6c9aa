"""Remove byte strings that an earlier document already holds, found in suffix arrays.

Two suffixes that share ``least`` bytes also share the anchor of these bytes: the smallest
hash of the shorter strings inside them.  So the suffix array of a corpus falls into parts, one
for each anchor, that Spark sorts and tasks scan on their own.  A part holds only the text
around its anchor.

1. **Which anchors matter.**  Blocks of documents report their anchors, packed in shares, and
   get back a bit for each.  Those that a single
   document holds, most of them, end here.  Exact copies of whole texts are known before
   and take no part.
2. **Suffix arrays.**  Around each anchor that is left, suffixes are sorted and the lengths of
   the prefixes that neighbours share are scanned with a stack.  That gives the tree of common
   prefixes; each of its nodes is a string with all its occurrences.  A node is a maximal repeat
   if its occurrences differ in the byte to their left; all others are part of a longer one.
3. **Removal.**  Every occurrence of a repeat in a later document than its first is cut out.  For
   this the tree is walked from its root, to the longest prefix of each suffix that an earlier
   document has as well, without a list of all occurrences.

A repeat that reaches beyond the text around one anchor is listed as several overlapping ones,
which merge when they are cut out.  Text that documents of one block have in the same form is
settled there, so that a block sends one copy of it.  Anchors that very many documents share,
such as those at the edges of a common passage, are split: each of their strings of ``least`` bytes
is a part of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatshare.llm.passages import sliding_minimum
from seatshare.llm.words import mix, utf8_bytes, window_hashes
from seatshare.sources.tables import load
from seatshare.sources.workers import ship_package

LEAST_BYTES = 50
ANCHOR_BYTES = 16
NO_ID = 2**63 - 1
# Text of the documents that are looked at together, and bytes hashed at a time.
BLOCK_BYTES = 1 << 20
STEP_BYTES = 1 << 18
# Documents around one anchor that a task sorts at once, at some 100 bytes each.
MOST_SHARING = 50_000
PART_ROWS = 8_000
# Suffixes that are sorted, and occurrences of repeats that are held, at a time.
HELD_SUFFIXES = 100_000
HELD_OCCURRENCES = 200_000

BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64))
REPEATS = pa.schema([("repeat", pa.int64()), ("length", pa.int32()), ("id", pa.int64()), ("start", pa.int32())])
SPANS = pa.schema([("id", pa.int64()), ("key", pa.int64()), ("start", pa.int32()), ("length", pa.int32())])


def _spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``first[i]``, ``first[i] + 1`` and so on, ``count[i]`` numbers for each ``i``."""
    return np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())


def string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of every string of ``size`` bytes, made step by step to keep little at once."""
    steps = range(0, max(1, len(data) - size + 1), STEP_BYTES)
    return np.concatenate([window_hashes(BYTE_HASHES[data[at : at + STEP_BYTES + size - 1]], size) for at in steps])


def anchor_runs(bounds: np.ndarray, data: np.ndarray, least: int, bits: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``anchor`` (of ``bits`` bits), ``row``, ``start`` and ``count`` of neighbouring strings with the same anchor.

    Periodic text keeps its anchor for thousands of bytes; it is cut into runs of ``least`` strings,
    so that all text around an anchor is short.
    """
    size = max(1, min(ANCHOR_BYTES, least // 2))
    row_of = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
    for at in range(0, len(data) - least + 1, STEP_BYTES):
        hashes = BYTE_HASHES[data[at : at + STEP_BYTES + least - 1]]
        anchors = sliding_minimum(window_hashes(hashes, size), least - size + 1) >> np.uint64(64 - bits)
        row = row_of[at : at + len(anchors)]
        whole = np.flatnonzero(row == row_of[at + least - 1 : at + least - 1 + len(anchors)])
        if not len(whole):
            continue
        anchors, row = anchors[whole].view(np.int64), row[whole]
        begin = np.flatnonzero(np.append(True, (np.diff(anchors) != 0) | (np.diff(row) != 0)))
        runs = -(-np.diff(np.append(begin, len(whole))) // least)
        begin = np.repeat(begin, runs) + least * _spread(np.zeros_like(runs), runs)
        yield anchors[begin], row[begin], at + whole[begin], np.diff(np.append(begin, len(whole)))


def _row_keys(ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return mix(ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + keys.view(np.uint64))


def _texts(rows: pa.Table, copies: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, text keys, bounds and bytes of the rows that are not copies of an earlier text."""
    ids, keys = (rows[c].to_numpy() for c in ("id", "key"))
    known = _row_keys(copies["id"].to_numpy().astype(np.int64), copies["key"].to_numpy().astype(np.int64))
    left = ~np.isin(_row_keys(ids, keys), known)
    return ids[left], keys[left], *utf8_bytes(rows["text"].filter(pa.array(left)).combine_chunks())


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers below 2 ** 32, all first bytes before all second ones, which compresses well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def report_anchors(rows: pa.Table, copies: pa.Table, least: int, bits: int) -> pa.Table:
    """The anchors of one block, each with the number of its documents, in shares by their upper bits.

    A share holds the steps between its sorted anchors.
    """
    _, _, bounds, data = _texts(rows, copies)
    found = [run[:2] for run in anchor_runs(bounds, data, least, bits)]
    anchor, row = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in (0, 1))
    order = np.lexsort((row, anchor))
    anchor, row = anchor[order], row[order]
    fresh = np.append(True, np.diff(anchor) != 0)[: len(anchor)]
    begin = np.flatnonzero(fresh)
    documents = np.add.reduceat((fresh | np.append(True, np.diff(row) != 0)[: len(row)]).astype(np.int32), begin) if len(begin) else begin
    share, lower = anchor[begin] >> 32, anchor[begin] & 0xFFFFFFFF
    shares, first = np.unique(share, return_index=True)
    turns = list(zip(first, np.append(first, len(share))[1:], strict=True))
    steps = [_pack(np.diff(lower[at:end], prepend=0)) for at, end in turns]
    counts = [_pack(documents[at:end]) for at, end in turns]
    columns = [pa.repeat(rows["block"][0], len(shares)), pa.array(shares, pa.int64()), pa.array(steps, pa.binary()), pa.array(counts, pa.binary())]
    return pa.table(columns, ["block", "share", "steps", "documents"])


def mark_shared(reports: pa.Table, most_sharing: int) -> pa.Table:
    """For one share of the anchors, bits that tell each block which several and which very many documents hold."""
    anchors = [np.cumsum(_unpack(steps), dtype=np.int64) for steps in reports["steps"].to_pylist()]
    counts = np.concatenate([_unpack(documents) for documents in reports["documents"].to_pylist()])
    _, place = np.unique(np.concatenate(anchors), return_inverse=True)
    sharing = np.bincount(place, weights=counts)[place]
    ends = np.cumsum([len(a) for a in anchors])[:-1]
    marks = [[np.packbits(m).tobytes() for m in np.split(sharing > least, ends)] for least in (1, most_sharing)]
    columns = [reports["block"], reports["share"], pa.array([len(a) for a in anchors], pa.int32()), *(pa.array(m, pa.binary()) for m in marks)]
    return pa.table(columns, ["block", "share", "anchors", "shared", "common"])


def _shared_anchors(runs: list[tuple[np.ndarray, ...]], marks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The sorted anchors of a block that several documents hold, and which of them very many do."""
    anchors = np.unique(np.concatenate([np.zeros(0, np.int64), *(run[0] for run in runs)]))
    marks, sizes = marks.sort_by("share"), marks.sort_by("share")["anchors"].to_pylist()
    shared, common = (
        np.concatenate([np.zeros(0, bool), *(np.unpackbits(np.frombuffer(m, np.uint8), count=n).astype(bool) for m, n in zip(marks[c].to_pylist(), sizes, strict=True))])
        for c in ("shared", "common")
    )
    return anchors[shared], common[shared]


def _covered(size: int, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Which of ``size`` bytes lie in any of the given stretches."""
    depth = np.zeros(size + 1, dtype=np.int32)
    np.add.at(depth, start, 1)
    np.subtract.at(depth, start + length, 1)
    return np.cumsum(depth, dtype=np.int32, out=depth)[:-1] > 0


def _neighbours(order: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """Where any of ``columns`` differs from the row before, in ``order``."""
    changed = np.ones(len(order), dtype=bool)
    changed[1:] = np.logical_or.reduce([c[order][1:] != c[order][:-1] for c in columns])
    return changed


def _digests(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A hash of each string ``data[start:start + size]``."""
    if not len(start):
        return np.zeros(0, dtype=np.int64)
    powers = np.multiply.accumulate(np.full(int(size.max()), 0xC2B2AE3D27D4EB4F, dtype=np.uint64))
    terms = BYTE_HASHES[data[_spread(start, size)]] * powers[_spread(np.zeros_like(start), size)]
    return mix(np.add.reduceat(terms, np.cumsum(size) - size)).view(np.int64)


def text_around_anchors(rows: pa.Table, notes: pa.Table, least: int, bits: int, settle: bool) -> pa.Table:
    """Text around the anchors marked in ``notes``, as rows of ``AROUND``.

    With ``settle``, and always around common anchors, text that an earlier document of the
    block has in the same form is known to repeat: it is listed without its bytes.
    """
    is_copy = notes["share"].is_null()
    ids, keys, bounds, data = _texts(rows, notes.filter(is_copy))
    runs = list(anchor_runs(bounds, data, least, bits))
    anchors, common = _shared_anchors(runs, notes.filter(pc.invert(is_copy)))
    strings = string_hashes(data if common.any() else data[:0], least)
    pieces = [[np.zeros(0, dtype=np.int64)] * 6]
    for anchor, row, start, count in runs:
        at = np.searchsorted(anchors, anchor)
        hit = at < len(anchors)
        hit[hit] = anchors[at[hit]] == anchor[hit]
        often = hit.copy()
        often[hit] = common[at[hit]]
        few = hit & ~often
        size = count[few] + least - 1
        pieces.append([anchor[few], row[few], start[few], size, _digests(data, start[few], size), np.full(few.sum(), settle)])
        single = _spread(start[often], count[often])
        digest = strings[single].view(np.int64)
        pieces.append([digest, np.repeat(row[often], count[often]), single, np.full(len(single), least), digest, np.ones(len(single), dtype=bool)])
    part, row, start, size, digest, settled = (np.concatenate(column) for column in zip(*pieces, strict=True))

    order = np.argsort(digest)
    first = np.flatnonzero(_neighbours(order, digest)) if len(order) else order
    earliest = np.empty(len(digest), dtype=np.int64)
    if len(order):
        earliest[order] = np.repeat(np.minimum.reduceat(ids[row[order]], first), np.diff(np.append(first, len(order))))
    known = (ids[row] > earliest) & settled.astype(bool)

    def table(part: np.ndarray, row: np.ndarray, start: np.ndarray, size: np.ndarray, text: pa.Array) -> pa.Table:
        columns = [part, ids[row], keys[row], start - bounds[row], size]
        return pa.table([*(pa.array(c, f.type) for c, f in zip(columns, AROUND, strict=False)), text], schema=AROUND)

    left = ~known
    ends = np.append(0, np.cumsum(size[left])).astype(np.int32)
    turns = np.array_split(np.flatnonzero(left), left.sum() // PART_ROWS + 1)
    text = np.concatenate([data[_spread(start[turn], size[turn])] for turn in turns])
    text = pa.Array.from_buffers(pa.binary(), int(left.sum()), [None, pa.py_buffer(ends), pa.py_buffer(text)])
    open_text = table(part[left], row[left], start[left], size[left], text)
    # Known text merges into long stretches, which need no comparison and are dealt by their document.
    order = np.flatnonzero(known)[np.lexsort((start[known], row[known]))]
    row, start, end = row[order], start[order], (start + size)[order]
    begin = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (start[1:] > end[:-1]))[: len(row)])
    last = np.append(begin, len(row))[1:] - 1
    stretch = table(ids[row[begin]], row[begin], start[begin], end[last] - start[begin], pa.nulls(len(begin), pa.binary()))
    return pa.concat_tables([open_text, stretch])


AROUND = pa.schema(
    [("part", pa.int64()), ("id", pa.int64()), ("key", pa.int64()), ("start", pa.int32()), ("length", pa.int32()), ("bytes", pa.binary())]
)


def prefix_tree(shared: np.ndarray) -> np.ndarray:
    """Nodes (depth, first, end) of the tree of common prefixes, from one scan with a stack.

    ``shared[i]`` is the length of the prefix that suffixes ``i - 1`` and ``i`` have in common.
    """
    nodes, stack = [], [(0, 0)]
    for i, depth in enumerate([*shared[1:].tolist(), 0], 1):
        first = i - 1
        while stack[-1][0] > depth:
            length, first = stack.pop()
            nodes.append((length, first, i))
        if stack[-1][0] < depth:
            stack.append((depth, first))
    return np.array(nodes, dtype=np.int64).reshape(-1, 3)


def suffix_arrays(data: np.ndarray, bounds: np.ndarray, ids: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Sorted suffixes of texts, a bounded number at a time.

    Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``.  Yields, for each suffix, its text, its position in
    ``data``, the byte to its left and the length of the prefix it shares with the one before, or 0 if
    that is below ``least``.  Suffixes are left out if all that begin with the same ``least`` bytes belong
    to one id, or follow the same byte and so are part of longer repeats.
    """
    at = _spread(bounds[:-1], np.maximum(np.diff(bounds) - least + 1, 0))
    hashes = string_hashes(data, least)[at]
    # Suffixes meet by their first ``least`` bytes, so those of other hashes can wait for their turn.
    turns = len(at) // HELD_SUFFIXES + 1
    turn_of = (hashes % np.uint64(turns)).astype(np.int32)
    for turn in range(turns):
        mine = turn_of == turn
        yield _sort_suffixes(data, bounds, ids, at[mine], hashes[mine], least)


def _sort_suffixes(data: np.ndarray, bounds: np.ndarray, ids: np.ndarray, at: np.ndarray, hashes: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """``suffix_arrays`` of the suffixes at ``at``."""
    text = np.searchsorted(bounds, at, "right") - 1
    # The order of suffixes that differ in their first ``least`` bytes has no meaning.
    order = np.argsort(hashes)
    begin = np.flatnonzero(_neighbours(order, hashes)) if len(order) else np.zeros(0, np.int64)
    size = np.diff(np.append(begin, len(order)))
    # The byte to the left; a text's first suffix has none and differs from all others.
    left = np.where(at == bounds[text], -1 - np.arange(len(at)), data[at - 1])
    keep = size > 1
    for values in (ids[text], left):
        ordered = values[order]
        if len(begin):
            keep &= np.minimum.reduceat(ordered, begin) < np.maximum.reduceat(ordered, begin)
    chosen = order[np.repeat(keep, size)]
    group = np.repeat(np.arange(int(keep.sum())), size[keep])
    text, at, left = text[chosen], at[chosen], left[chosen]

    # Within a group, suffixes are sorted by the bytes that follow, eight at a time.
    length = bounds[text + 1] - at
    padded = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(8, np.uint8)), 8)
    following = []
    for k in range(least, int(length.max(initial=0)), 8):
        word = np.ascontiguousarray(padded[np.minimum(at + k, len(data))]).view(">u8").ravel().astype(np.uint64)
        beyond = (8 * np.clip(8 - (length - k), 0, 7)).astype(np.uint64)
        following.append(np.where(length > k, word >> beyond << beyond, np.uint64(0)))
    order = np.lexsort((length, *following[::-1], group))
    text, at, left, length, group = (c[order] for c in (text, at, left, length, group))
    shared, equal = np.full(len(at), least), np.append(False, group[1:] == group[:-1])[: len(at)]
    shared[~equal] = 0
    for word in following:
        differ = np.append(np.uint64(0), word[order][1:] ^ word[order][:-1])[: len(at)]
        same = np.full(len(at), 8)
        same[differ > 0] = sum((differ[differ > 0] < np.uint64(1 << 8 * k)).astype(np.int64) for k in range(1, 8))
        shared[equal] += same[equal]
        equal &= differ == 0
    shared[1:] = np.minimum(shared[1:], np.minimum(length[1:], length[:-1]))
    return text, at, left, shared


def maximal_repeats(data: np.ndarray, bounds: np.ndarray, ids: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Maximal strings of ``least`` bytes or more that texts of several ids hold.

    Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``.  Yields, for each occurrence, the number of
    its repeat, the length, the smallest id, the text and the position in ``data``.
    """
    known = 0
    for text, at, left, shared in suffix_arrays(data, bounds, ids, least):
        depth, first, end = prefix_tree(shared).T
        changes = np.cumsum(np.append(0, left[1:] != left[:-1])[: len(at)])
        maximal = changes[end - 1] > changes[first]
        depth, first, end = depth[maximal], first[maximal], end[maximal]
        edges, owners = np.ravel(np.column_stack([first, end])), np.append(ids[text], NO_ID)
        earliest, latest = (f.reduceat(owners, edges)[::2] if len(edges) else edges for f in (np.minimum, np.maximum))
        several = earliest < latest
        depth, first, end, earliest = (c[several] for c in (depth, first, end, earliest))
        size = end - first
        turn = np.cumsum(size) // HELD_OCCURRENCES
        for at_once in np.split(np.arange(len(size)), np.flatnonzero(np.diff(turn)) + 1):
            member, times = _spread(first[at_once], size[at_once]), size[at_once]
            yield *(np.repeat(c, times) for c in (at_once + known, depth[at_once], earliest[at_once])), text[member], at[member]
        # There are fewer repeats than suffixes.
        known += len(at)


def longest_earlier(shared: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each suffix of a suffix array, the length of its longest prefix that a smaller id has as well.

    ``shared`` is as in ``prefix_tree``.  The tree is walked level by level from its root, and only
    branches that hold several ids are followed.
    """
    longest, place = np.zeros(len(shared), dtype=np.int64), np.arange(len(shared))
    for depth in np.unique(shared[shared > 0]):
        begin = np.flatnonzero(shared < depth)
        if not len(begin):
            break
        size = np.diff(np.append(begin, len(shared)))
        later = ids > np.repeat(np.minimum.reduceat(ids, begin), size)
        longest[place[later]] = depth
        several = np.repeat(np.logical_or.reduceat(later, begin), size)
        place, shared, ids = place[several], shared[several], ids[several]
    return longest


def later_cover(data: np.ndarray, bounds: np.ndarray, ids: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Text, position in ``data`` and length of what repeats cover in texts after their first one."""
    starts = np.zeros(len(data) + 1, dtype=np.int32)
    for text, at, _, shared in suffix_arrays(data, bounds, ids, least):
        length = longest_earlier(shared, ids[text])
        starts[at[length > 0]] += 1
        np.subtract.at(starts, (at + length)[length > 0], 1)
    gone = np.cumsum(starts, dtype=np.int32) > 0
    opens, closes = gone & ~np.append(False, gone[:-1]), gone.copy()
    opens[bounds] = gone[bounds]
    closes[:-1] &= ~gone[1:] | opens[1:]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return np.searchsorted(bounds, start, "right") - 1, start, end - start


def _whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows arrive sorted by part: pass them on in tables that split no part."""
    held, rows, wanted = [], 0, PART_ROWS
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows < wanted:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        part = table["part"].to_numpy()
        cut = int(np.searchsorted(part, part[-1]))
        if cut:
            yield table.slice(0, cut)
        held, rows = table.slice(cut).to_batches(), table.num_rows - cut
        wanted = max(PART_ROWS, 2 * rows)
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()


def _table(columns: list, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def scan_for_groups(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """All occurrences of all repeats (``REPEATS``)."""
    for table in _whole_parts(batches):
        known = table.filter(table["bytes"].is_null()).combine_chunks()
        yield _table([[None] * len(known), *(known[c].to_pylist() for c in ("length", "id", "start"))], REPEATS)
        rows = table.filter(table["bytes"].is_valid())
        part, ids, start = (rows[c].to_numpy() for c in ("part", "id", "start"))
        bounds, data = utf8_bytes(rows["bytes"].combine_chunks())
        for repeat, length, _, text, at in maximal_repeats(data, bounds, ids, least):
            # Named by the part and the number in it, which other parts cannot share.
            name = mix(part[text].view(np.uint64) + repeat.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            yield _table([name.view(np.int64), length, ids[text], start[text] + at - bounds[text]], REPEATS)


def scan_for_cover(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """What repeats cover in later documents (``SPANS``)."""
    for table in _whole_parts(batches):
        yield from table.filter(table["bytes"].is_null()).select(SPANS.names).to_batches()
        rows = table.filter(table["bytes"].is_valid())
        ids, key, start = (rows[c].to_numpy() for c in ("id", "key", "start"))
        bounds, data = utf8_bytes(rows["bytes"].combine_chunks())
        text, at, length = later_cover(data, bounds, ids, least)
        yield _table([ids[text], key[text], start[text] + at - bounds[text], length], SPANS)


def cut_repeats(rows: pa.Table, spans: pa.Table, least: int) -> pa.Table:
    """What is left of the texts of one block; a span without a start covers a whole text."""
    bounds, data = utf8_bytes(rows["text"].combine_chunks())
    row_keys = _row_keys(rows["id"].to_numpy(), rows["key"].to_numpy())
    order = np.argsort(row_keys)
    span_keys = _row_keys(spans["id"].to_numpy().astype(np.int64), spans["key"].to_numpy().astype(np.int64))
    first, end = (np.searchsorted(row_keys[order], span_keys, side) for side in ("left", "right"))
    # Repeated rows are equal and lose the same.
    row, span = order[_spread(first, end - first)], np.repeat(np.arange(len(span_keys)), end - first)
    whole = spans["start"].is_null().to_numpy()[span]
    start = bounds[row] + np.where(whole, 0, spans["start"].fill_null(0).to_numpy()[span])
    length = np.where(whole, bounds[row + 1] - bounds[row], spans["length"].fill_null(0).to_numpy()[span])
    gone = _covered(len(data), start[length >= least], length[length >= least])
    opens = gone & ~np.append(False, gone[:-1])[: len(gone)]
    inner = bounds[:-1][np.diff(bounds) > 0]
    opens[inner] = gone[inner]
    # Positions of removed bytes and of gaps, counted up to each bound.
    removed, runs = (np.searchsorted(np.flatnonzero(marks), bounds) for marks in (gone, opens))
    kept_bounds = (bounds - removed).astype(np.int64)
    kept = pa.Array.from_buffers(pa.large_binary(), len(row_keys), [None, pa.py_buffer(kept_bounds), pa.py_buffer(data[~gone])])
    counts = [np.diff(bounds), np.diff(removed), np.diff(runs)]
    return pa.table(
        [rows["row"], kept.cast(pa.binary()), *[pa.array(c, pa.int64()) for c in counts]],
        ["row", "kept", "n_bytes", "n_removed", "n_spans"],
    )


def _block(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_blocks))


def _in_blocks(documents: DataFrame) -> tuple[DataFrame, int]:
    """``block``, ``id``, ``key`` and ``text`` of every document, other columns packed in ``row``."""
    n_blocks = (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    text = F.coalesce("text", F.lit(""))
    others = F.struct(*[c for c in documents.columns if c != "text"]).alias("row")
    rows = documents.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64(text).alias("key"), text.alias("text"), others)
    return rows.withColumn("block", _block(n_blocks)), n_blocks


def _whole_copies(rows: DataFrame) -> DataFrame:
    """``block``, ``id`` and ``key`` of texts that a document with a smaller id has as well."""
    narrow = rows.select("block", "id", "key", F.md5("text").alias("digest"))
    first = narrow.groupBy("digest").agg(F.min("id").alias("first"))
    return narrow.join(first, "digest").where("id > first").select("block", "id", "key")


def _with_notes(rows: DataFrame, notes: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str | T.StructType) -> DataFrame:
    # New columns: the notes come from the same rows, and Spark has to tell the two sides apart.
    notes = notes.select(*[F.col(c).alias(c) for c in notes.columns])
    return rows.groupBy("block").cogroup(notes.groupBy("block")).applyInArrow(work, schema)


def _parts(rows: DataFrame, n_blocks: int, copies: DataFrame, least: int, most_sharing: int, settle: bool) -> DataFrame:
    """The text around all shared anchors, each part sorted together in one task."""
    # Anchors are compared in at least 256 shares, and in more where these would outgrow a task.
    bits = 32 + min(16, max(8, (n_blocks >> 5).bit_length()))
    reported = _with_notes(
        rows, copies, lambda texts, known: report_anchors(texts, known, least, bits),
        "block bigint, share bigint, steps binary, documents binary",
    )
    marks = reported.groupBy("share").applyInArrow(
        lambda reports: mark_shared(reports, most_sharing), "block bigint, share bigint, anchors int, shared binary, common binary"
    )
    around = _with_notes(
        rows, marks.unionByName(copies, allowMissingColumns=True), lambda texts, known: text_around_anchors(texts, known, least, bits, settle),
        "part bigint, id bigint, key bigint, start int, length int, bytes binary",
    )
    return around.repartition("part").sortWithinPartitions("part")


def repeat_groups(documents: DataFrame, least: int = LEAST_BYTES, most_sharing: int = MOST_SHARING) -> DataFrame:
    """All occurrences of strings that several documents hold: ``repeat``, ``length``, ``doc_id``, ``start``.

    Rows with the same ``repeat`` are one string.  Exact copies of a whole text are left out but for the
    one with the smallest id.  Of strings around anchors that more than ``most_sharing`` documents
    share, later occurrences in one block of documents have no ``repeat``.
    """
    ship_package(documents.sparkSession)
    rows, n_blocks = _in_blocks(documents.select("doc_id", "text"))
    parts = _parts(rows, n_blocks, _whole_copies(rows), least, most_sharing, settle=False)
    found = parts.mapInArrow(lambda batches: scan_for_groups(batches, least), "repeat bigint, length int, id bigint, start int")
    return found.select("repeat", "length", F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "start")


def remove_repeats(documents: DataFrame, least: int = LEAST_BYTES, most_sharing: int = MOST_SHARING) -> DataFrame:
    """What is left of each document without the strings that documents of smaller id hold.

    ``text`` is replaced by ``kept`` (the bytes that stay, which may end within a character),
    ``n_bytes``, ``n_removed`` and ``n_spans``, the number of gaps.  Other columns are passed
    through, existing ones with these names replaced.  A null text is an empty one.  Rows with equal ids do not take
    text from each other; rows without an id come after all others.  An empty table gives
    an empty one.
    """
    ship_package(documents.sparkSession)
    rows, n_blocks = _in_blocks(documents.drop("kept", "n_bytes", "n_removed", "n_spans"))
    copies = _whole_copies(rows)
    spans = _parts(rows, n_blocks, copies, least, most_sharing, settle=True).mapInArrow(
        lambda batches: scan_for_cover(batches, least), "id bigint, key bigint, start int, length int"
    )
    spans = spans.withColumn("block", _block(n_blocks))
    counts = "kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"
    schema = T.StructType([rows.schema["row"], *T.StructType.fromDDL(counts)])
    left = _with_notes(
        rows, spans.unionByName(copies, allowMissingColumns=True), lambda texts, found: cut_repeats(texts, found, least), schema
    )
    return left.select("row.*", "kept", "n_bytes", "n_removed", "n_spans")


def repeat_removal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once strings of 50 bytes repeated from earlier ones go."""
    left = remove_repeats(load(spark, data_dir, "documents", ["doc_id", "text"]))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
