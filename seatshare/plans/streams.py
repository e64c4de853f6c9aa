"""Streaming jobs over the crawled page feed.

Both jobs read ``source_pages`` as a file stream and keep, for each url, what its newest
successful fetch holds (see ``seatshare.streaming.upsert``).  They run until the feed has no
unprocessed files and return the current table.  Table and progress lie in a folder named
after the job and its source, so the job run again goes on where it stopped.

* ``latest_page_stream``: the current row of every url.
* ``infobox_stream_facts``: the info-box key/value rows of each upper-district page; a newer
  fetch replaces all rows of its url, also by none when the new copy has no usable info box.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatshare.plans.pages_etl import INFOBOX_URL, infobox_pairs
from seatshare.sources.tables import cut_lineage, shared_folder, table_path
from seatshare.streaming.upsert import newest_per_url, page_stream, read_current, run_to_end, successful

CURRENT_PAGE_SCHEMA = "url string, page_id bigint, fetched_at timestamp, html string"
FACTS = "array<struct<category:string,value:string>>"
INFOBOX_SCHEMA = f"url string, page_id bigint, fetched_at timestamp, polity string, sd_id int, facts {FACTS}"


def newest_pages(batch: DataFrame) -> DataFrame:
    """The newest successful fetch of every url in a batch."""
    return newest_per_url(successful(batch))


def newest_infoboxes(batch: DataFrame) -> DataFrame:
    """The newest successful fetch of every info-box url in a batch, as its facts (possibly none)."""
    boxes = cut_lineage(newest_pages(batch.where(F.col("url").rlike(INFOBOX_URL))))
    facts, _ = infobox_pairs(boxes)
    by_url = facts.groupBy("url").agg(F.collect_list(F.struct("category", "value")).alias("facts"))
    return boxes.join(by_url, "url", "left").select(
        "url", "page_id", "fetched_at",
        F.regexp_extract("url", INFOBOX_URL, 1).alias("polity"),
        F.regexp_extract("url", INFOBOX_URL, 2).cast("int").alias("sd_id"),
        F.coalesce("facts", F.array().cast(FACTS)).alias("facts"),
    )


def run_latest_pages(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Upsert the newest successful fetch of each url in ``source`` into ``table``."""
    run_to_end(page_stream(spark, source, files_per_batch), newest_pages, table, checkpoint)


def read_latest_pages(spark: SparkSession, table: str) -> DataFrame:
    """The current ``(url, page_id, fetched_at, html)`` of every url."""
    return read_current(spark, table, CURRENT_PAGE_SCHEMA)


def run_infobox_facts(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Upsert the info-box facts of each upper-district url's newest fetch into ``table``."""
    run_to_end(page_stream(spark, source, files_per_batch), newest_infoboxes, table, checkpoint)


def read_infobox_facts(spark: SparkSession, table: str) -> DataFrame:
    """Current ``(polity, sd_id, category, value)`` rows."""
    current = read_current(spark, table, INFOBOX_SCHEMA)
    return current.select("polity", "sd_id", F.inline("facts")).select("polity", "sd_id", "category", "value")


def _stream_folder(spark: SparkSession, job: str, source: str) -> str:
    return f"{shared_folder(spark)}/seatshare-streams/{job}-{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def latest_page_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored pages into a url-keyed table of current copies."""
    source = table_path(data_dir, "source_pages")
    folder = _stream_folder(spark, "latest_pages", source)
    run_latest_pages(spark, source, f"{folder}/table", f"{folder}/checkpoint")
    return read_latest_pages(spark, f"{folder}/table")


def infobox_stream_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored pages into current info-box key/value rows."""
    source = table_path(data_dir, "source_pages")
    folder = _stream_folder(spark, "infobox_facts", source)
    run_infobox_facts(spark, source, f"{folder}/table", f"{folder}/checkpoint")
    return read_infobox_facts(spark, f"{folder}/table")
