"""Link documents whose word shingles overlap, and group them by their links.

Two documents link when their sets of four-word shingles have a Jaccard similarity of at
least ``percent``.  The overlap counts are a product of the sparse document-by-shingle
incidence matrix with its transpose, worked out in blocks:

1. **Blocks that can hold links.**  Documents of similar enough sets must share one of the
   first ``n - least overlap + 1`` shingles in any fixed order.  Documents that meet in such
   a column, and whose sizes and parity bits allow enough overlap, belong to one cluster.
   Outside the clusters the product has no entry that counts.  Each column adds only as many
   pairs as hold its documents together.  The least shingles by hash come first: they already
   bring most copies together, so few columns are left that join different clusters.
2. **The product.**  Each cluster is dealt into blocks of bounded size, and each pair of
   blocks whose sets are not yet linked is one group of rows in a task.  Overlap counts are
   added up over blocks of shingles; pairs below the bound that follows from the sizes of
   their sets are dropped.
3. **Groups.**  Of the links in a pair of blocks only a spanning forest leaves the task: it
   joins the same documents as all links do.

Documents with equal sets are one row of the matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatshare.llm.components import connected_components, merge_components
from seatshare.llm.words import mix, row_slices, shingles, split_words
from seatshare.sources.tables import cut_lineage, load, store
from seatshare.sources.workers import ship_package

SHINGLE_WORDS = 4
PERCENT = 85
# Hash bins with one parity bit each; sets of more than ``PARITY_BINS`` shingles have the wider number.
PARITY_BINS, WIDE_PARITY_BINS = 1024, 4096
# Hash bins whose weights order the columns, and how many of them travel in one row.
WEIGHT_BINS, WEIGHTS_PER_ROW = 1 << 20, 1 << 10
# Most sets, and most shingles, in one block of rows.
BLOCK_ROWS, BLOCK_SHINGLES = 1024, 1 << 20
# Shingles of the product that are multiplied at a time.
PRODUCT_COLUMNS = 1024
# Sets in a column up to which its pairs are listed one by one.
FEW_SETS = 16
# How many of its least shingles by hash each set is first compared by.
LEAST_SHINGLES = 4

PROFILES = (
    "doc_id bigint, reader bigint, set_id bigint, n_shingles bigint,"
    " least_shingles array<bigint>, first_shingles array<bigint>, parity binary"
)


def sets_of(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted shingle hashes of every text, A to Z in lower case."""
    words = split_words(texts, fold_case=True)
    for row in range(len(texts)):
        yield shingles(words.of(row), size)


def set_name(found: np.ndarray) -> int:
    """A 64-bit hash of a whole set, as Spark's ``bigint``."""
    return int(mix(np.array([mix(found).sum() + np.uint64(len(found))], dtype=np.uint64)).view(np.int64)[0])


def pack_set(found: np.ndarray) -> bytes:
    """The upper six bytes of every hash: enough to count overlaps, a quarter less to ship."""
    return (found >> np.uint64(16)).view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpack_set(packed: bytes) -> np.ndarray:
    """The hashes of ``pack_set``, still in order."""
    hashes = np.zeros((len(packed) // 6, 8), dtype=np.uint8)
    hashes[:, :6] = np.frombuffer(packed, dtype=np.uint8).reshape(-1, 6)
    return hashes.view(np.uint64).ravel()


def parities(found: np.ndarray) -> bytes:
    """For each hash bin, whether it holds an odd number of the set's shingles."""
    count = WIDE_PARITY_BINS if len(found) > PARITY_BINS else PARITY_BINS
    bins = (found & np.uint64(count - 1)).astype(np.int64)
    return np.packbits((np.bincount(bins, minlength=count) & 1).astype(bool)).tobytes()


def parity_rows(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bits of ``parities`` as they are (padded) and in ``PARITY_BINS`` bins, and which are wide."""
    full = np.frombuffer(b"".join(p.ljust(WIDE_PARITY_BINS // 8, b"\0") for p in packed), np.uint64)
    full = full.reshape(len(packed), -1)
    folded = np.bitwise_xor.reduce(full.reshape(len(packed), -1, PARITY_BINS // 64), axis=1)
    return full, folded, np.array([len(p) * 8 > PARITY_BINS for p in packed], dtype=bool)


def column_weights(documents: DataFrame, size: int) -> np.ndarray:
    """How many shingles of the corpus fall in each of ``WEIGHT_BINS`` hash bins.

    A shingle that many documents hold makes its bin heavy.  The weights only order the
    columns, so a bin that is heavy for another reason costs nothing but time.
    """
    blocks = WEIGHT_BINS // WEIGHTS_PER_ROW

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WEIGHT_BINS, dtype=np.int64)
        for batch in batches:
            for part in row_slices(batch, 0):
                found = np.concatenate(list(sets_of(part.column(0), size)))
                total += np.bincount(weight_bin(found), minlength=WEIGHT_BINS)
        rows = [row.astype(np.uint32).tobytes() for row in total.reshape(blocks, -1)]
        yield pa.record_batch([pa.array(range(blocks), pa.int32()), pa.array(rows, pa.binary())], ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                totals[block] = totals.get(block, 0) + np.frombuffer(counts, dtype=np.uint32).astype(np.int64)
        rows = [t.tobytes() for t in totals.values()]
        yield pa.record_batch([pa.array(list(totals), pa.int32()), pa.array(rows, pa.binary())], ["block", "counts"])

    schema = "block int, counts binary"
    summed = documents.select("text").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema)
    weights = np.zeros((blocks, WEIGHTS_PER_ROW), dtype=np.int64)
    for row in summed.collect():  # 8 MB in all, whatever the corpus holds
        weights[row["block"]] = np.frombuffer(row["counts"], dtype=np.int64)
    return weights.ravel()


def weight_bin(found: np.ndarray) -> np.ndarray:
    """The weight bin of every shingle hash."""
    return (found % np.uint64(WEIGHT_BINS)).astype(np.int64)


def first_columns(found: np.ndarray, order: np.ndarray, percent: int) -> np.ndarray:
    """The shingles of a set that a similar set must share one of: the first in ``order``."""
    count = len(found) - -(-percent * len(found) // 100) + 1
    place = (order[weight_bin(found)] << np.uint64(44)) | (found >> np.uint64(20))
    return found[np.argpartition(place, count - 1)[:count]]


def profile(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """What the search for clusters needs of every document (columns ``PROFILES``).

    ``set_id`` is a hash of the whole set.  Copies within a batch list their shingles once.
    """
    # Only the order of the weights matters; ranks fit the bits above the hash.
    ranks = np.unique(column_weights(documents, size), return_inverse=True)[1].astype(np.uint32)
    order = documents.sparkSession.sparkContext.broadcast(ranks)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = order.value.astype(np.uint64)
        for batch in batches:
            listed: set[int] = set()
            for part in row_slices(batch, 2):
                ids, sizes, least, first, bits = [], [], [], [], []
                for found in sets_of(part.column(2), size):
                    count = len(found)
                    name = set_name(found)
                    ids.append(name)
                    sizes.append(count)
                    bits.append(parities(found))
                    if name in listed or not count:
                        least.append([])
                        first.append([])
                        continue
                    listed.add(name)
                    least.append(found[:LEAST_SHINGLES].view(np.int64))
                    first.append(first_columns(found, rank, percent).view(np.int64))
                yield pa.record_batch(
                    [
                        part.column(0),
                        part.column(1),
                        pa.array(ids, pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.array(least, pa.list_(pa.int64())),
                        pa.array(first, pa.list_(pa.int64())),
                        pa.array(bits, pa.binary()),
                    ],
                    ["doc_id", "reader", "set_id", "n_shingles", "least_shingles", "first_shingles", "parity"],
                )

    return documents.select("doc_id", "reader", "text").mapInArrow(describe, PROFILES)


def shared_columns(profiles: DataFrame, shingles: str) -> DataFrame:
    """``(shingle, set_id)`` of those in column ``shingles`` that more than one set lists."""

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows arrive in order; the last one of a batch is compared with the next batch.
        held: tuple[int, int, bool] | None = None
        for batch in batches:
            shingle, name = (batch.column(i).to_numpy() for i in (0, 1))
            waiting = False
            if held is not None:
                shingle, name = np.append(held[0], shingle), np.append(held[1], name)
                waiting = held[2]
            fresh = np.append(True, (shingle[1:] != shingle[:-1]) | (name[1:] != name[:-1]))
            shingle, name = shingle[fresh], name[fresh]
            same = shingle[1:] == shingle[:-1]
            keep = np.append(waiting, same) | np.append(same, False)
            held = (int(shingle[-1]), int(name[-1]), bool(keep[-1]))
            yield pa.record_batch([pa.array(shingle[:-1][keep[:-1]]), pa.array(name[:-1][keep[:-1]])], ["shingle", "set_id"])
        if held is not None and held[2]:
            yield pa.record_batch([pa.array([held[0]], pa.int64()), pa.array([held[1]], pa.int64())], ["shingle", "set_id"])

    rows = profiles.select(F.explode(shingles).alias("shingle"), "set_id")
    return rows.repartition("shingle").sortWithinPartitions("shingle", "set_id").mapInArrow(
        shared, "shingle bigint, set_id bigint"
    )


def block_of(set_id: Column, blocks: Column, turn: int = 0) -> Column:
    """One of ``blocks`` blocks for a set, dealt anew in every ``turn``."""
    return F.pmod(F.xxhash64(set_id, F.lit(turn)), blocks).cast("int")


def pairs_of_blocks(own: Column, partners: Column) -> Column:
    """The pairs (``left``, ``right``) of block ``own`` with each of the first ``partners`` blocks."""
    return F.transform(
        F.sequence(F.lit(0), partners - 1),
        lambda k: F.struct(F.least(k, own).alias("left"), F.greatest(k, own).alias("right")),
    )


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in order of their first three columns, cut only where one of these changes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(3)])
        cut = int(np.argmax((key == key[:, -1:]).all(axis=0)))
        last = [held[-1].column(i)[-1].as_py() for i in range(3)] if held else key[:, 0].tolist()
        if cut or last != key[:, 0].tolist():
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def group_bounds(table: pa.Table) -> np.ndarray:
    """Where the groups of ``whole_groups`` begin, and the end of the last one."""
    keys = np.stack([table.column(i).to_numpy().astype(np.int64) for i in range(3)])
    return np.flatnonzero(np.concatenate(([True], (np.diff(keys) != 0).any(axis=0), [True]))) if len(table) else np.zeros(1, int)


def spanning_forest(near: np.ndarray) -> np.ndarray:
    """Edges (two rows of indices) that connect what the symmetric matrix ``near`` connects."""
    np.fill_diagonal(near, False)
    waiting = near.any(axis=1)
    edges = [np.zeros((2, 0), dtype=np.int64)]
    while waiting.any():
        reached = np.array([waiting.argmax()])
        waiting[reached] = False
        while len(reached):
            seen = near[reached] & waiting
            fresh = np.flatnonzero(seen.any(axis=0))
            edges.append(np.stack((reached[seen[:, fresh].argmax(axis=0)], fresh)))
            waiting[fresh] = False
            reached = fresh
    return np.concatenate(edges, axis=1)


def may_link(size: np.ndarray, other: np.ndarray, differ: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes, with at least ``differ`` shingles in one only, can be similar enough."""
    fits = (100 * size >= percent * other) & (100 * other >= percent * size)
    return fits & ((100 + percent) * differ <= (100 - percent) * (size + other))


def bins_that_differ(bits: np.ndarray, rare: np.ndarray) -> np.ndarray:
    """In how many bins each of the rows ``rare`` differs from every row."""
    signs = np.unpackbits(bits.view(np.uint8), axis=1).astype(np.float32) * 2 - 1
    return (signs.shape[1] - signs[rare] @ signs.T) / 2


def near_in_column(size: np.ndarray, packed: list[bytes], root: np.ndarray, percent: int) -> np.ndarray:
    """Which sets of one large column may link, as a matrix; only pairs of different ``root`` count."""
    roots, held = np.unique(root, return_counts=True)
    # One set of each such pair is outside the most frequent root.
    rare = np.flatnonzero(root != roots[held.argmax()])
    full, folded, wide = parity_rows(packed)
    differ = np.where(wide[rare, None] == wide, bins_that_differ(full, rare), bins_that_differ(folded, rare))
    fits = may_link(size[rare, None], size, differ, percent) & (root[rare, None] != root)
    near = np.zeros((len(size), len(size)), dtype=bool)
    near[rare] = fits
    near[:, rare] |= fits.T
    return near


def candidates(shared: DataFrame, sets: DataFrame, roots: DataFrame | None, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` that connect the sets which may link and share a column.

    ``shared`` comes from ``shared_columns``; ``sets`` has ``n_shingles`` and ``parity`` of
    each ``set_id``.  Sets that ``roots`` (``node``, ``root``) has already brought together
    are not compared again.
    """
    if roots is None:
        shared = shared.withColumn("root", F.col("set_id"))
    else:
        shared = shared.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
        shared = shared.withColumn("root", F.coalesce("root", "set_id"))
    blocks = F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks")
    open_columns = shared.groupBy("shingle").agg(
        blocks, F.min("root").alias("low"), F.max("root").alias("high")
    ).where("low <> high")
    placed = shared.join(open_columns.select("shingle", "blocks"), "shingle").withColumn(
        "pair", F.explode(pairs_of_blocks(block_of(F.col("set_id"), F.col("blocks")), F.col("blocks")))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            bounds = group_bounds(table)
            name, size, root = (table[c].to_numpy() for c in ("set_id", "n_shingles", "root"))
            packed = table["parity"].to_pylist()
            full, folded, wide = parity_rows(packed)
            lengths = np.diff(bounds)
            found = [np.zeros((2, 0), dtype=np.int64)]
            for begin, end in zip(bounds[:-1][lengths > FEW_SETS], bounds[1:][lengths > FEW_SETS], strict=True):
                part = slice(begin, end)
                found.append(name[part][spanning_forest(near_in_column(size[part], packed[part], root[part], percent))])
            end = np.repeat(bounds[1:], lengths)
            i = np.flatnonzero(np.repeat(lengths <= FEW_SETS, lengths))
            for apart in range(1, FEW_SETS):
                i = i[i + apart < end[i]]
                a = i[root[i] != root[i + apart]]
                differ = np.bitwise_count(folded[a] ^ folded[a + apart]).sum(axis=1, dtype=np.int64)
                alike = wide[a] & wide[a + apart]
                differ[alike] = np.bitwise_count(full[a[alike]] ^ full[a[alike] + apart]).sum(axis=1, dtype=np.int64)
                a = a[may_link(size[a], size[a + apart], differ, percent)]
                found.append(np.stack((name[a], name[a + apart])))
            pairs = np.unique(np.sort(np.concatenate(found, axis=1), axis=0), axis=1)
            yield pa.record_batch([pa.array(pairs[0], pa.int64()), pa.array(pairs[1], pa.int64())], ["a", "b"])

    return (
        placed.select("shingle", "pair.left", "pair.right", "set_id", "root")
        .join(sets.select("set_id", "n_shingles", "parity"), "set_id")
        .select("shingle", "left", "right", "set_id", "root", "n_shingles", "parity")
        .repartition("shingle", "left", "right")
        .sortWithinPartitions("shingle", "left", "right", "set_id")
        .mapInArrow(compare, "a bigint, b bigint")
        .distinct()
    )


def overlap_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of ``sets`` share: the incidence matrix times its transpose.

    Shingles are multiplied in blocks, in order of the first set that holds them; each block
    touches only the sets that hold one of its shingles.
    """
    counts = np.zeros((len(sets), len(sets)), dtype=np.float32)  # exact below 2**24
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, first, column, held = np.unique(np.concatenate(sets), return_index=True, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(held > 1)
    place = np.full(len(held), -1)
    place[shared[np.argsort(first[shared])]] = np.arange(len(shared))
    column = place[column]
    order = np.argsort(column, kind="stable")[np.count_nonzero(column < 0) :]
    row, column = row[order], column[order]
    for begin in range(0, len(shared), PRODUCT_COLUMNS):
        low, high = np.searchsorted(column, (begin, begin + PRODUCT_COLUMNS))
        rows, at = np.unique(row[low:high], return_inverse=True)
        block = np.zeros((len(rows), PRODUCT_COLUMNS), dtype=np.float32)
        block[at, column[low:high] - begin] = 1
        counts[np.ix_(rows, rows)] += block @ block.T
    return counts


def without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop rows whose first four columns equal those of the row before."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(4)])
        fresh = np.append(last is None or bool((key[:, 0] != last).any()), (np.diff(key) != 0).any(axis=0))
        last = key[:, -1]
        yield batch.filter(pa.array(fresh))


def multiply(clusters: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect the similar sets of each cluster.

    ``clusters`` has ``root``, ``left``, ``right``, ``set_id`` and the packed ``shingles``.
    """

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(without_repeats(batches)):
            bounds = group_bounds(table)
            name = table["set_id"].to_numpy()
            found = [np.zeros((2, 0), dtype=np.int64)]
            for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
                sets = [unpack_set(s) for s in table["shingles"][begin:end].to_pylist()]
                size = np.array([len(s) for s in sets])
                both = overlap_counts(sets).astype(np.int64)
                similar = 100 * both >= percent * (size[:, None] + size - both)
                found.append(name[begin:end][spanning_forest(similar)])
            pairs = np.concatenate(found, axis=1)
            yield pa.record_batch([pa.array(pairs[0], pa.int64()), pa.array(pairs[1], pa.int64())], ["a", "b"])

    return (
        clusters.select("root", "left", "right", "set_id", "shingles")
        .repartition("root", "left", "right")
        .sortWithinPartitions("root", "left", "right", "set_id")
        .mapInArrow(links, "a bigint, b bigint")
    )


def with_shingles(documents: DataFrame, places: DataFrame, size: int) -> DataFrame:
    """The whole set of each row of ``places``, once for each of its ``pairs`` of blocks."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, 3):
                found = list(sets_of(part.column(3), size))
                # Another text may go by the same id.
                same = pa.array(np.array([set_name(s) for s in found], dtype=np.int64) == part.column(0).to_numpy())
                columns = [*part.columns[:3], pa.array(map(pack_set, found), pa.binary())]
                yield pa.record_batch(columns, ["set_id", "root", "pairs", "shingles"]).filter(same)

    texts = documents.select("reader", "text").join(places, "reader").select("set_id", "root", "pairs", "text")
    schema = "set_id bigint, root bigint, pairs array<struct<left: int, right: int>>, shingles binary"
    whole = texts.mapInArrow(hashes, schema).withColumn("pair", F.explode("pairs"))
    return whole.select("root", "pair.left", "pair.right", "set_id", "shingles")


def blocks_needed(counts: Column | None = None) -> Column:
    """How many blocks the sets of a group fill; with ``counts``, only those for which it is true."""
    size = F.col("n_shingles") if counts is None else F.when(counts, F.col("n_shingles"))
    return F.ceil(F.greatest(F.count(size) / BLOCK_ROWS, F.sum(size) / BLOCK_SHINGLES)).cast("int")


def cluster_links(documents: DataFrame, sets: DataFrame, clusters: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect the similar sets of all ``clusters`` (``node``, ``root``).

    A cluster of one block is done in one go.  The sets of a larger one are first dealt into
    blocks twice, which brings copies together wherever they lie.  Then only sets of different
    parts need comparing, and one of each such pair is outside the largest part: that part is
    sent once for each block of the others, and not for each of its own.
    """
    members = clusters.withColumnRenamed("node", "set_id").join(sets.drop("parity"), "set_id")
    blocks = members.groupBy("root").agg(blocks_needed().alias("blocks"))
    members = store(members.join(blocks, "root"), "clusters")
    once, again = (
        F.struct(F.lit(turn).alias("left"), block_of(F.col("set_id"), F.col("blocks"), turn).alias("right"))
        for turn in (0, 1)
    )
    dealt = members.withColumn("pairs", F.when(F.col("blocks") > 1, F.array(once, again)).otherwise(F.array(once)))
    links = store(multiply(with_shingles(documents, dealt.drop("n_shingles", "blocks"), size), percent), "links")

    parts = connected_components(links).select(F.col("node").alias("set_id"), F.col("root").alias("part"))
    large = members.where("blocks > 1").drop("blocks").join(parts, "set_id", "left")
    large = large.withColumn("part", F.coalesce("part", "set_id"))
    counts = large.groupBy("root", "part").agg(F.count(F.lit(1)).alias("n"))
    largest = counts.groupBy("root").agg(F.max(F.struct("n", "part"))["part"].alias("largest"), F.count("n").alias("parts"))
    split = large.join(largest.where("parts > 1"), "root").withColumn("inside", F.col("part") == F.col("largest"))
    needed = split.groupBy("root").agg(
        blocks_needed(~F.col("inside")).alias("others"), blocks_needed(F.col("inside")).alias("own")
    )
    block = F.when(F.col("inside"), F.col("others") + block_of(F.col("set_id"), F.col("own"))).otherwise(
        block_of(F.col("set_id"), F.col("others"))
    )
    partners = F.when(F.col("inside"), F.col("others")).otherwise(F.col("others") + F.col("own"))
    crossed = split.join(needed, "root").withColumn("pairs", pairs_of_blocks(block, partners))
    crossed = store(crossed.select("root", "set_id", "reader", "pairs"), "clusters")
    return links.union(store(multiply(with_shingles(documents, crossed, size), percent), "links"))


def similar_groups(documents: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``documents``.

    ``component_id`` is the smallest id that links lead to, the document's own included.
    A text with fewer than ``size`` words is one shingle; a null text or one without words
    has none and links with nothing.  Rows with the same id count as one document that has
    the links of each of them.  Rows without an id are documents of their own: they pass links
    on, and their ``component_id`` is null only if no document they lead to has an id.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    ship_package(documents.sparkSession)
    documents = documents.select("doc_id", F.coalesce("doc_id", F.xxhash64("text")).alias("reader"), "text")
    profiles = cut_lineage(profile(documents, size, percent))
    filled = profiles.where("n_shingles > 0")
    sets = store(
        filled.groupBy("set_id").agg(
            F.min("reader").alias("reader"), F.first("n_shingles").alias("n_shingles"), F.first("parity").alias("parity")
        ),
        "sets",
    )
    near = candidates(cut_lineage(shared_columns(profiles, "least_shingles")), sets, None, percent)
    clusters = connected_components(near)
    near = candidates(cut_lineage(shared_columns(profiles, "first_shingles")), sets, clusters, percent)
    clusters = merge_components(clusters, store(near, "candidates"))
    links = cluster_links(documents, sets, clusters, size, percent)

    # Documents with the same id, or the same set, belong together too.
    same_id = filled.groupBy("doc_id").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b")).where("a <> b")
    several = filled.join(same_id.select("doc_id", "a"), "doc_id").select("a", F.col("set_id").alias("b"))
    roots = connected_components(links.union(several))
    placed = profiles.select("doc_id", "set_id", "n_shingles").join(
        roots.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    placed = placed.withColumn("root", F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_id")))
    smallest = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def similarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies in all of ``documents``."""
    return similar_groups(load(spark, data_dir, "documents", ["doc_id", "text"]))
