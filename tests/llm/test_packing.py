"""Packing: complete, gapless and close to the fewest sequences."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from seatshare.llm.packing import PackingPlan, pack_documents
from seatshare.llm.tokens import SharedTokenizer, pack_ids, tokenizer_text

SCHEMA = "source string, doc_id bigint, text string, length string, piece string"


def places(counts, capacity):
    """Every piece of a plan as (length, sequence, offset)."""
    steps = defaultdict(list)
    for length, rank, each, sequence, offset in PackingPlan(counts, capacity).table().tolist():
        steps[length].append((rank, each, sequence, offset))
    for length, count in counts.items():
        for rank in range(count):
            first, each, sequence, offset = [s for s in steps[length] if s[0] <= rank][-1]
            nth = rank - first
            yield length, sequence + nth // each, offset + nth % each * length


def assert_gapless(placed, capacity):
    sequences = defaultdict(list)
    for length, sequence, offset in placed:
        sequences[sequence].append((offset, length))
    for items in sequences.values():
        end = 0
        for offset, length in sorted(items):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


@pytest.mark.parametrize("seed", range(20))
def test_plan_places_every_piece_once_and_wastes_little(seed):
    rng = random.Random(seed)
    capacity = rng.choice([7, 64, 4096])
    counts = Counter(
        min(capacity, max(1, int(rng.lognormvariate(rng.uniform(0, 7), 1)))) for _ in range(rng.choice([1, 40, 3000]))
    )
    placed = list(places(counts, capacity))
    assert Counter(length for length, _, _ in placed) == counts
    used = assert_gapless(placed, capacity)
    above_half = sum(c for n, c in counts.items() if 2 * n > capacity)
    fewest = max(-(-sum(n * c for n, c in counts.items()) // capacity), above_half)
    assert used <= fewest * 11 / 9 + 1


def test_large_pieces_pair_up():
    # 60+40 and 50+50: pairing 50 with 40 first would need a third sequence.
    assert PackingPlan({60: 1, 50: 2, 40: 1}, 100).sequences == 2


def test_documents_round_trip(spark):
    rng = random.Random(5)
    words = ["data", "Spark's", "été", "x", "12,5", "<|endoftext|>"]
    texts = [" ".join(rng.choices(words, k=rng.choice([0, 1, 5, 60, 700]))) for _ in range(80)] + [None, "", " \n"]
    rows = [("s", i, t, "clash", "clash") for i, t in enumerate(texts)]
    got = pack_documents(spark.createDataFrame(rows, SCHEMA), SharedTokenizer(spark), capacity=256).collect()

    tokenizer = Tokenizer.from_str(tokenizer_text())
    want = set()
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(ids), 256)):
            part = ids[start : start + 256]
            want.add((i, piece, start, len(part), pack_ids(part)))
    assert len(got) == len(want)
    assert {(r.doc_id, r.piece, r.start, r.length, bytes(r.ids)) for r in got} == want
    assert_gapless([(r.length, r.sequence_id, r.offset) for r in got], 256)


def test_repeated_rows_and_empty_table(spark):
    rows = [("s", 1, "a b c", "", "")] * 5
    got = pack_documents(spark.createDataFrame(rows, SCHEMA), SharedTokenizer(spark), capacity=10).collect()
    assert len(got) == 5
    assert_gapless([(r.length, r.sequence_id, r.offset) for r in got], 10)
    assert pack_documents(spark.createDataFrame([], SCHEMA), SharedTokenizer(spark)).collect() == []
