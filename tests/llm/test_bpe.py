"""Encoding by parts gives exactly what one tokenizer call gives."""

from __future__ import annotations

import random

import pytest

from seatshare.llm.bpe import decode, encode, encode_text, join_all, leaves
from seatshare.llm.tokens import SharedTokenizer, TextEncoder, pack_ids, tokenizer_text, without_limits

# Made-up fragments that are easy to cut wrongly.
FRAGMENTS = [
    "the ", "unbreakable", "'re", "'ll", "''s", "12345", "<|endoftext|>", "<|END", "e\u0301", "J\u030c", "\u0323\u0302",
    "ᄒ\u1161\u11ab", "中文字", "ß", "İ", "\u00a0", "\x1c", "\u2003", " \n\t", "***", "?!", "🙂", "ΑΣ ", "aaaaaaaaaaaaa",
]


@pytest.fixture(scope="module")
def whole():
    return without_limits(tokenizer_text())


def random_text(rng, size):
    pool = rng.sample(FRAGMENTS, rng.randint(1, len(FRAGMENTS)))
    return "".join(rng.choices(pool, k=size))


@pytest.mark.parametrize("seed", range(40))
def test_joined_leaves_equal_one_call(whole, seed):
    rng = random.Random(seed)
    text = random_text(rng, rng.choice([3, 50, 600]))
    parts = leaves(text, rng.choice([5, 40, 300]))
    assert "".join(parts) == text
    assert join_all(whole, [encode_text(whole, p) for p in parts]).ids.tolist() == whole.encode(text).ids


@pytest.mark.parametrize("seed", range(40))
def test_remembered_words_equal_one_call(whole, seed):
    rng = random.Random(seed)
    text = random_text(rng, 300)
    assert TextEncoder(tokenizer_text()).ids(text.encode()) == pack_ids(whole.encode(text).ids)


def test_other_tokenizers_are_called_on_whole_texts():
    text = tokenizer_text(name="byte_bpe_50k.json")
    encoder = TextEncoder(text)
    assert not encoder.by_word
    assert encoder.ids(b"a  b \n c") == pack_ids(without_limits(text).encode("a  b \n c").ids)


def test_every_row_round_trips(spark, whole):
    rng = random.Random(1)
    texts = [random_text(rng, k) for k in (1, 10, 100, 900)] * 2 + [None, "", " ", "x" * 3000, "\u0301" * 900]
    rows = [("clash", i // 2, t) for i, t in enumerate(texts)]
    tokenizer = SharedTokenizer(spark)
    documents = spark.createDataFrame(rows, "ids string, doc_id bigint, text string")
    got = decode(encode(documents, tokenizer, leaf_chars=200), tokenizer).collect()
    want = [(i, whole.encode(t or "").ids) for _, i, t in rows]
    assert sorted((r.doc_id, bytes(r.ids), r.decoded) for r in got) == sorted(
        (i, pack_ids(ids), whole.decode(ids, skip_special_tokens=False)) for i, ids in want
    )
    again = encode(documents, tokenizer, leaf_chars=200, with_decoded=True).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))
    assert encode(documents.limit(0), tokenizer).collect() == []
