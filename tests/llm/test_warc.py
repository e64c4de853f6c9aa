"""Archives round trip, revisits refer to the first equal payload, captures assemble."""

from __future__ import annotations

import base64
import hashlib
import random

import pytest

from seatshare.llm.warc import RECORDS, assemble, read_warc, records_in, write_warc

SCHEMA = "record_id string, page_id bigint, url string, html string, digest string"


def pages(spark, rows):
    return spark.createDataFrame([("clash", i, u, h, "clash") for i, u, h in rows], SCHEMA)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "warc")


def random_rows():
    rng = random.Random(4)
    parts = ["\r\n\r\n", "WARC/1.1\r\n", "Content-Length: 9", "é🙂", "<p>", "x" * 500, "\x00"]
    bodies = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(40)] + [None, ""]
    return [(i, rng.choice([f"http://a.example/{i}", "bad url\r\n", None]), rng.choice(bodies)) for i in range(200)]


@pytest.mark.parametrize("least_bytes", [0, 600])
def test_round_trip(spark, folder, least_bytes):
    rows = random_rows()
    write_warc(pages(spark, rows).repartition(7), folder, least_bytes)
    captures = {r.metadata.fields["page-id"]: r for r in assemble(read_warc(spark, folder)).collect()}
    assert sorted(captures) == sorted(str(i) for i, _, _ in rows)
    first = {}
    for i, _, html in sorted(rows, key=lambda r: r[0]):
        payload = (html or "").encode()
        capture = captures[str(i)]
        original = first.setdefault(payload, i) if len(payload) >= least_bytes else i
        assert capture.response.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert capture.response.payload_bytes == len(payload)
        assert bytes(capture.response.payload) == (payload if original == i else b"")
        if original != i:
            assert capture.response.record_type == "revisit"
            assert capture.response.refers_to == captures[str(original)].record_id
        else:
            assert (capture.response.record_type, capture.response.refers_to) == ("response", None)


def test_repeated_rows_make_one_capture_and_no_rows_make_none(spark, folder):
    write_warc(pages(spark, [(1, "http://a.example/", "x")] * 3), folder)
    assert assemble(read_warc(spark, folder)).count() == 1
    write_warc(pages(spark, []), folder + "-none")
    assert assemble(read_warc(spark, folder + "-none")).collect() == []


def test_captures_may_lack_records(spark):
    response = {"record_id": "r", "record_type": "response"}
    request = {"record_id": "q", "record_type": "request", "concurrent_to": "elsewhere"}
    captures = assemble(spark.createDataFrame([response, request], RECORDS)).collect()
    assert [(c.record_id, c.request, c.metadata) for c in captures] == [("r", None, None)]


def test_archives_of_other_writers():
    archive = (
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
        b"WARC/1.0\r\nwarc-type: response\r\nContent-Type: application/http; msgtype=response\r\n"
        b"Content-Length: 22\r\n\r\nHTTP/1.1 200 OK\r\n\r\nhey\r\n\r\n"
    )
    assert [(r["record_type"], r["payload"]) for r in records_in(archive)] == [("warcinfo", None), ("response", b"hey")]
