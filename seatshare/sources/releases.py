"""Publish several tables together, so that readers see all of them or none.

Each release is a folder of its own with one CSV output per table and a manifest that lists
them.  The manifest is written last: a release without one is unfinished and nobody reads it.
Readers take every table from the newest finished release, so they never combine the tables
of two runs, and a run that fails leaves the release before it as it was.

Tables are read with line breaks in fields allowed.  Each file is then one task's work, which is
what it was when Spark wrote it.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seatshare.sources.csvio import read_csv, write_csv
from seatshare.sources.tables import fresh_output_folder, latest_output_folder

MANIFEST = "manifest"


class Release:
    """A release that is being written; ``publish`` makes it the current one."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder = spark, fresh_output_folder(spark, name)
        self.schemas: dict[str, StructType] = {}

    def add(self, table: str, rows: DataFrame) -> DataFrame:
        """Write one table and return it as its readers will see it."""
        if table == MANIFEST or table in self.schemas:
            raise ValueError(f"a release holds one table named {table!r} at most")
        write_csv(rows, f"{self.folder}/{table}", mode="errorifexists")
        self.schemas[table] = rows.schema
        return read_csv(self.spark, f"{self.folder}/{table}", rows.schema)

    def publish(self) -> None:
        """List the tables and finish the release."""
        listed = [(table, schema.json()) for table, schema in self.schemas.items()]
        manifest = self.spark.createDataFrame(listed, "table string, schema string")
        manifest.coalesce(1).write.json(f"{self.folder}/{MANIFEST}")


def current_release(spark: SparkSession, name: str) -> dict[str, DataFrame]:
    """The tables of the newest finished release; none before the first one."""
    manifest = latest_output_folder(spark, name, MANIFEST)
    if manifest is None:
        return {}
    folder = manifest.rsplit("/", 1)[0]
    return {
        r.table: read_csv(spark, f"{folder}/{r.table}", StructType.fromJson(json.loads(r.schema)))
        for r in spark.read.schema("table string, schema string").json(manifest).collect()
    }
