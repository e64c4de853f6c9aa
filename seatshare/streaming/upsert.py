"""Streaming upsert of crawled pages: one current fetch per url.

A crawler keeps appending fetches.  The current copy of a url is its fetch with html and
the latest ``fetched_at`` (ties to the larger ``page_id``); fetches can arrive late and
out of order, so an older fetch seen later must never replace a newer one.

The stream keeps no state of its own.  Each micro-batch is reduced to the newest fetch of
each url and written to its own folder ``batch_id=N``, overwritten if the batch is
replayed, so a restart neither loses nor repeats rows.  A reader takes the newest fetch of
each url over all batches, whatever order they came in.  ``compact`` writes that result as
a snapshot, from which later reads start.  Progress lives in the checkpoint folder, which
must be on storage shared by the cluster.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAGE_SCHEMA = "page_id bigint, url string, fetched_at timestamp, html string"
BATCH, SNAPSHOT = "batch_id", "snapshot"


def newest_per_url(fetches: DataFrame) -> DataFrame:
    """Of the rows of each ``url`` the one with the latest ``fetched_at``, then ``page_id``."""
    rest = [c for c in fetches.columns if c != "url"]
    newest = F.max_by(F.struct(*rest), F.struct("fetched_at", "page_id")).alias("__row")
    return fetches.groupBy("url").agg(newest).select("url", "__row.*").select(*fetches.columns)


def successful(pages: DataFrame) -> DataFrame:
    """Fetches that have html; failed ones never become current."""
    return pages.where(F.col("html").isNotNull()).select("url", "page_id", "fetched_at", "html")


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def page_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet pages at ``path`` (a folder of files, or one file)."""
    fs, hpath = _fs_and_path(spark, path)
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())


def finished_parts(spark: SparkSession, table: str) -> dict[str, list[int]]:
    """Numbers of the batches and snapshots whose write finished (they hold ``_SUCCESS``)."""
    fs, pattern = _fs_and_path(spark, f"{table}/*/_SUCCESS")
    parts: dict[str, list[int]] = {BATCH: [], SNAPSHOT: []}
    for status in fs.globStatus(pattern) or []:
        kind, _, number = status.getPath().getParent().getName().partition("=")
        if kind in parts:
            parts[kind].append(int(number))
    return parts


def read_current(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The newest row of every url (``schema`` names the row's columns)."""
    parts = finished_parts(spark, table)
    start = max(parts[SNAPSHOT], default=-1)
    folders = [f"{table}/{BATCH}={n}" for n in parts[BATCH] if n > start]
    folders += [f"{table}/{SNAPSHOT}={start}"] if start >= 0 else []
    if not folders:
        return spark.createDataFrame([], schema)
    return newest_per_url(spark.read.schema(schema).parquet(*folders))


def compact(spark: SparkSession, table: str, schema: str) -> None:
    """Write the current rows as a snapshot up to the latest batch; older files are kept."""
    parts = finished_parts(spark, table)
    last = max(parts[BATCH], default=-1)
    if last > max(parts[SNAPSHOT], default=-1):
        read_current(spark, table, schema).write.parquet(f"{table}/{SNAPSHOT}={last}")


def run_to_end(pages: DataFrame, prepare: Callable[[DataFrame], DataFrame], table: str, checkpoint: str) -> None:
    """Write ``prepare(batch)`` for everything the source holds now, then stop.

    Started again with the same checkpoint, it continues after the last committed batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        prepare(batch).write.mode("overwrite").parquet(f"{table}/{BATCH}={batch_id}")

    query = pages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    query.trigger(availableNow=True).start().awaitTermination()
