"""Whole jobs over the sample tables against plain Python over the same rows."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib

import pytest

from seatshare.llm import bpe, jaccard, packing, passages, quality, token_counts, warc
from seatshare.llm.tokens import pack_ids, tokenizer_text, without_limits
from seatshare.sources.tables import load
from tests.llm.test_jaccard import expected as expected_groups
from tests.llm.test_passages import expected as expected_passages
from tests.llm.test_quality import expected as expected_measures


def sha256(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in load(spark, folder, "documents", ["doc_id", "text"]).collect()}


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = without_limits(tokenizer_text())
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def test_bpe_round_trip(spark, folder, ids):
    tokenizer = without_limits(tokenizer_text())
    assert {r.doc_id: tuple(r)[1:] for r in bpe.bpe_round_trip_job(spark, folder).collect()} == {
        i: (len(x), sha256(pack_ids(x)), sha256(tokenizer.decode(x, skip_special_tokens=False))) for i, x in ids.items()
    }


def test_token_counts(spark, folder, ids):
    lengths = [len(x) for x in ids.values()]
    rows = token_counts.token_counts_job(spark, folder).collect()
    assert sorted(r.context_limit for r in rows) == sorted(set(lengths))
    for r in rows:
        assert r.truncated_tokens == sum(min(n, r.context_limit) for n in lengths)
        assert r.lost_tokens == sum(lengths) - r.truncated_tokens
        assert r.docs_within == sum(n <= r.context_limit for n in lengths)
        assert r.quantile == pytest.approx(r.docs_within / len(lengths))


def test_packing(spark, folder, ids):
    rows = packing.packing_job(spark, folder).collect()
    assert sum(r.length for r in rows) == sum(len(x) + 1 for x in ids.values())
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(pack_ids([*ids[r.doc_id], 1][r.start : r.start + r.length]))
    used = len({r.sequence_id for r in rows})
    assert used <= 1.02 * sum(r.length for r in rows) / 4096 + 1


def test_quality_rules(spark, folder, texts):
    for r in quality.quality_rules_job(spark, folder).collect():
        counts = expected_measures(texts[r.doc_id])
        assert tuple(r)[1:6] == counts
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (r.kept and r.base_failed)


def test_passages(spark, folder, texts):
    got = {r.doc_id: tuple(r)[1:] for r in passages.passage_dedup_job(spark, folder).collect()}
    assert got == {i: (n, gone, sha256(" ".join(kept))) for i, n, gone, kept in expected_passages(texts.items(), 50)}


def test_similar_groups(spark, folder, texts):
    got = sorted(map(tuple, jaccard.similarity_job(spark, folder).collect()))
    assert got == expected_groups(list(texts.items()), 85)


def test_warc(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in load(spark, folder, "pages", ["page_id", "html"]).collect()}
    first = {}
    for page_id in sorted(pages):
        first.setdefault(pages[page_id], page_id)
    want = {}
    for page_id, payload in pages.items():
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original = first[payload] if first[payload] != page_id else None
        want[page_id] = (len(payload), digest, "revisit" if original is not None else "response", original)
    rows = warc.warc_round_trip_job(spark, folder).collect()
    assert len(rows) == len(pages)
    assert {r.page_id: tuple(r)[1:] for r in rows} == want
    assert all(re.fullmatch("[A-Z2-7]{32}", r.payload_digest) for r in rows)
