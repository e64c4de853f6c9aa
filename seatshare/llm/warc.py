"""Write fetched pages as WARC archives and read archives back, one row per capture.

Each page becomes a capture of three records: the request, the response and a
metadata record.  Request and metadata name the response in ``WARC-Concurrent-To``.
A page whose payload was already archived is written as a revisit, without the
payload, that names the first response in ``WARC-Refers-To``.

Archives are plain text to Spark's writer: records are built from column expressions
and end with the blank lines that WARC asks for.  Reading takes whole files, as a
record's length stands in its header; a file holds a bounded number of captures.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatshare.sources.tables import fresh_output_folder, load, store
from seatshare.sources.workers import ship_package

CAPTURES_PER_FILE = 4000
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Digits of number base 32 as Spark writes them, and of the base32 text encoding.
NUMBER_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

RECORDS = (
    "record_id string, record_type string, target_uri string, concurrent_to string, refers_to string, "
    "payload_digest string, payload_bytes bigint, payload binary, fields map<string,string>"
)
RECORD_FIELDS = [f.split()[0] for f in RECORDS.split(", ")]


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a string or binary column."""
    digest = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), NUMBER_DIGITS, BASE32_DIGITS)


def _record_id(kind: str, page_id: Column, digest: Column) -> Column:
    name = F.md5(F.concat_ws("/", F.lit(kind), page_id.cast("string"), digest))
    parts = [F.substring(name, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(headers: dict[str, Column | str], block: Column) -> Column:
    """A record up to, not including, the blank lines after it; null headers are left out."""
    lines = [F.concat(F.lit(f"{k}: "), F.lit(v) if isinstance(v, str) else v) for k, v in headers.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, length), F.lit("\r\n\r\n"), block)


def first_captures(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``(digest, first_id)`` of payloads of at least ``least_bytes`` that several pages share."""
    payload = F.coalesce("html", F.lit(""))
    named = pages.select("page_id", base32_sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes"))
    shared = named.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("pages")
    )
    return shared.where("pages > 1").select("digest", "first_id")


def write_warc(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = UNKNOWN_DATE) -> None:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) under a new ``folder``.

    Of the pages with equal payloads of at least ``least_bytes`` the one with the
    smallest id is the response; the others revisit it.  A null ``html`` is an empty
    payload and a null ``url`` leaves out the target.  Rows that repeat both id and
    payload have the same record ids, so they read back as one capture.
    """
    body = pages.select(
        "page_id",
        F.regexp_replace("url", r"[\x00-\x20]+", "%20").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
    ).withColumn("own_digest", base32_sha1(F.col("html")))
    # Few shared payloads are broadcast, many are not.
    known = store(first_captures(pages, least_bytes), "shared_payloads")
    rows = body.join(known, F.col("own_digest") == F.col("digest"), "left")

    revisits = F.col("first_id").isNotNull() & (F.col("first_id") != F.col("page_id"))
    digest, url = F.col("own_digest"), F.col("url")
    response_id = _record_id("response", F.col("page_id"), digest)
    common = {"WARC-Date": date, "WARC-Target-URI": url}
    head = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"),
        F.lit("\r\n\r\n"),
    )
    request = _record(
        {
            "WARC-Type": "request",
            "WARC-Record-ID": _record_id("request", F.col("page_id"), digest),
            **common,
            "WARC-Concurrent-To": response_id,
            "Content-Type": "application/http;msgtype=request",
        },
        F.concat(F.lit("GET "), F.coalesce(url, F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n")),
    )
    response = _record(
        {
            "WARC-Type": F.when(revisits, "revisit").otherwise("response"),
            "WARC-Record-ID": response_id,
            **common,
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), digest),
            "WARC-Profile": F.when(revisits, REVISIT_PROFILE),
            "WARC-Refers-To": F.when(revisits, _record_id("response", F.col("first_id"), digest)),
            "Content-Type": "application/http;msgtype=response",
        },
        F.concat(head, F.when(revisits, "").otherwise(F.col("html"))),
    )
    metadata = _record(
        {
            "WARC-Type": "metadata",
            "WARC-Record-ID": _record_id("metadata", F.col("page_id"), digest),
            **common,
            "WARC-Concurrent-To": response_id,
            "Content-Type": "application/warc-fields",
        },
        F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit("\r\n")),
    )
    end = "\r\n\r\n"
    capture = F.concat(request, F.lit(end), response, F.lit(end), metadata)
    rows.select(capture.alias("value")).write.option("lineSep", end).option(
        "maxRecordsPerFile", CAPTURES_PER_FILE
    ).text(folder)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n") if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def records_in(archive: bytes) -> Iterator[dict]:
    """The records of an uncompressed archive, in order."""
    at = 0
    while (begin := archive.find(b"WARC/", at)) >= 0:
        body = archive.index(b"\r\n\r\n", begin) + 4
        head = _fields(archive[archive.index(b"\r\n", begin) + 2 : body - 4])
        at = body + int(head["content-length"])
        kind, block = head.get("content-type", ""), archive[body:at]
        payload, fields = None, {}
        if kind.startswith("application/http"):
            http, _, payload = block.partition(b"\r\n\r\n")
            fields = _fields(http.partition(b"\r\n")[2])
        elif kind.startswith("application/warc-fields"):
            fields = _fields(block)
        length = fields.get("content-length", "")
        yield {
            "record_id": head.get("warc-record-id"),
            "record_type": head.get("warc-type"),
            "target_uri": head.get("warc-target-uri"),
            "concurrent_to": head.get("warc-concurrent-to"),
            "refers_to": head.get("warc-refers-to"),
            "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "payload_bytes": int(length) if length.isdecimal() else None,
            "payload": payload,
            "fields": list(fields.items()),
        }


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, one row each.

    ``payload_bytes`` is the length that the HTTP headers give, which for a revisit is
    that of the payload it refers to.
    """
    ship_package(spark)
    strings = [pa.string()] * 6
    kinds = [*strings, pa.int64(), pa.binary(), pa.map_(pa.string(), pa.string())]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                found = list(records_in(archive.as_py()))
                columns = [pa.array([r[n] for r in found], k) for n, k in zip(RECORD_FIELDS, kinds, strict=True)]
                yield pa.record_batch(columns, RECORD_FIELDS)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInArrow(parse, RECORDS)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: ``record_id`` and the nested ``response``, ``request``, ``metadata``.

    Requests and metadata join the response or revisit that they are concurrent to.  A
    capture without one of them has a null there; records that name no known response
    belong to no capture.  Drop columns of ``records`` that are not needed, payloads above
    all, before they are shuffled here.
    """
    answers = records.where(F.col("record_type").isin("response", "revisit")).dropDuplicates(["record_id"])
    captures = answers.select("record_id", F.struct(*[F.col(c) for c in records.columns]).alias("response"))
    for kind in ("request", "metadata"):
        others = records.where(F.col("record_type") == kind).dropDuplicates(["concurrent_to"])
        nested = F.struct("record_id", "target_uri", "fields").alias(kind)
        captures = captures.join(
            others.select(F.col("concurrent_to").alias("record_id"), nested), "record_id", "left"
        )
    return captures


def measure_payloads(records: DataFrame) -> DataFrame:
    """Replace payloads by the size and digest that they have, and revisits' by those they state."""
    whole = F.col("record_type") == "response"
    return records.withColumns(
        {
            "payload_bytes": F.when(whole, F.octet_length("payload").cast("bigint")).otherwise(F.col("payload_bytes")),
            "payload_digest": F.when(whole, base32_sha1(F.col("payload"))).otherwise(F.col("payload_digest")),
        }
    ).drop("payload")


def warc_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all of ``pages``, read the archives back and describe each page's capture."""
    folder = fresh_output_folder(spark, "warc")
    write_warc(load(spark, data_dir, "pages", ["page_id", "url", "html"]), folder)
    captures = assemble(measure_payloads(read_warc(spark, folder))).select(
        F.col("metadata.fields")["page-id"].cast("bigint").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        "response.record_type",
        "record_id",
        # A response stands for itself: one shared null key would meet in a single task.
        F.coalesce("response.refers_to", "record_id").alias("original"),
    )
    originals = captures.select(F.col("record_id").alias("original"), F.col("page_id").alias("original_page"))
    return captures.join(originals, "original", "left").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original_page")).alias("refers_to"),
    )
