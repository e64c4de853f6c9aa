"""Parquet tables and the shared work folder.

Tables are stored one Parquet dataset per name under a data folder
(``{data_dir}/{name}.parquet``).  Reads select only the columns a job uses, so
the scan reads just those columns and filters reach the Parquet reader.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of a named table under a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read a named table, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def sorted_join(df: DataFrame) -> DataFrame:
    """Have the next join of ``df`` sort both sides instead of sending one to every executor.

    Spark judges a table by the size of its files.  Names and years that repeat take up to a
    hundred times as much memory as they do in Parquet, so a table that grows with the data
    can pass for a small one and fill the driver's memory on its way to the executors.
    """
    return df.hint("merge")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs.

    It is the folder named by ``spark.checkpoint.dir``.  On a local master with
    no such setting a fresh temporary folder is created and set, so tests and
    single-machine runs work; on a cluster the setting is required because a
    machine-local folder is not visible to every executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    context_dir = spark.sparkContext.getCheckpointDir()
    if configured and not context_dir:
        # Set on a running session: checkpoints need it on the context too.
        spark.sparkContext.setCheckpointDir(configured)
    if not configured:
        configured = context_dir
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="seatshare-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_output_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` inside the shared folder.

    Nothing written by an earlier run is touched; names sort by the time of the run.
    """
    return f"{shared_folder(spark)}/seatshare-out/{job}/{time.time_ns():020d}-{uuid.uuid4().hex}"


def latest_output_folder(spark: SparkSession, job: str, output: str) -> str | None:
    """Folder of ``output`` from the latest run of ``job`` that finished writing it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    pattern = path(f"{shared_folder(spark)}/seatshare-out/{job}/*/{output}/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return max((status.getPath().getParent().toString() for status in found or []), default=None)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared folder and read it from there.

    Used where an expensive stage (parsing pages) feeds several branches of a
    plan: each branch would otherwise recompute it.  The checkpoint is
    reliable, so a lost executor rereads the files instead of reparsing.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Like ``cut_lineage``, but the result is a table of known size, so Spark can tell a
    small side of a join, which it may broadcast, from a large one.
    """
    folder = fresh_output_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
