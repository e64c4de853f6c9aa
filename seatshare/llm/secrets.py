"""Find secrets in every version of every text, scanning no text twice.

Texts are content-addressed: versions with equal text are one blob, named by its
SHA-256.  A ledger holds, for each blob, the rules (with their versions) that have
been run on it and what they found.  A scan reads only blobs with a pending rule,
runs only the pending rules and appends to the ledger; findings are then joined back
to every path that ever held the blob.  A changed rule gets a new version and is the
only one to run again.

Positions count characters from 0; ends are exclusive.  Everything runs on Spark's
built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatshare.sources.tables import cut_lineage, load


@dataclass(frozen=True)
class Rule:
    """A pattern whose leftmost matches count if group ``value`` has ``least`` characters."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


# The order of the rules orders findings that start at the same character.  Matches
# of one character class are maximal runs, so there a minimum length can stand in the
# pattern itself.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value=2,
        least=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}", least=16),
    Rule("hex", r"[0-9a-f]{32,}", least=32),
)

REDACTED = "[REDACTED]"
SPANS = "array<struct<start:bigint,size:bigint>>"
LEDGER = "blob_id string, rules array<string>, findings array<struct<start:bigint,place:int,kind:string,rule:string,end:bigint>>"


def empty_ledger(spark: SparkSession) -> DataFrame:
    """A ledger that has seen no blob."""
    return spark.createDataFrame([], LEDGER)


def blob_id(text: Column) -> Column:
    """Content address of a text; a null text is the empty blob."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def matches(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Findings in ``blobs`` (``blob_id``, ``text``, ``pending`` rule names), one per row.

    A match starts after all text between earlier matches and after those matches, so
    its position is a running sum of their lengths.
    """
    pending = {r.name: F.array_contains("pending", r.name) for r in rules}
    found = blobs.select(
        "blob_id",
        "text",
        *[F.when(pending[r.name], F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0))).alias(r.kind) for r in rules],
    ).where(_any([F.size(r.kind) > 0 for r in rules]))

    def lengths(strings: Column) -> Column:
        return F.transform(strings, F.length)

    def parts(place: int, rule: Rule) -> Column:
        hit = F.size(rule.kind) > 0
        values = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.value))
        return F.struct(
            F.lit(place).alias("place"),
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.name).alias("rule"),
            F.lit(rule.least).alias("least"),
            F.when(
                hit,
                F.arrays_zip(
                    lengths(F.col(rule.kind)).alias("whole"),
                    lengths(values).alias("value"),
                    lengths(F.split("text", rule.pattern)).alias("before"),
                ),
            ).alias("parts"),
        )

    one_rule = found.select("blob_id", F.explode(F.array(*[parts(i, r) for i, r in enumerate(rules)])).alias("r"))
    one_match = one_rule.select("blob_id", "r.*", F.posexplode("r.parts").alias("nth", "part")).select(
        "blob_id", "place", "kind", "rule", "least", "nth", "part.*"
    )
    so_far = Window.partitionBy("blob_id", "place").orderBy("nth")
    before = F.sum("before").over(so_far)
    earlier = F.coalesce(F.sum("whole").over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        one_match.withColumn("start", before + earlier)
        .where(F.col("value") >= F.col("least"))
        .select("blob_id", "start", "place", "kind", "rule", (F.col("start") + F.col("whole")).alias("end"))
    )


def scan(versions: DataFrame, ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """New ledger rows for the blobs of ``versions`` (``path``, ``text``) with pending rules.

    Append them to the ledger.  Of the versions that share a blob one is read, also
    where whole rows are repeated.
    """
    named = versions.select(F.xxhash64("path").alias("place"), "text", blob_id(F.col("text")).alias("blob_id"))
    seen = ledger.select("blob_id", F.explode("rules").alias("rule")).groupBy("blob_id").agg(
        F.collect_set("rule").alias("seen")
    )
    all_rules = F.array(*[F.lit(r.name) for r in rules])
    pending = (
        named.groupBy("blob_id")
        .agg(F.min("place").alias("reader"))
        .join(seen, "blob_id", "left")
        .withColumn("pending", F.array_except(all_rules, F.coalesce("seen", F.array().cast("array<string>"))))
        .where(F.size("pending") > 0)
        .select("reader", F.col("blob_id").alias("unseen"), "pending")
    )
    pending = cut_lineage(pending)
    reading = (F.col("place") == F.col("reader")) & (F.col("blob_id") == F.col("unseen"))
    # A blob has one reader, so this leaves one row per blob; with the join's own keys
    # the texts are not shuffled again.
    once = named.join(pending, reading).dropDuplicates(["place", "blob_id"])
    blobs = once.select("blob_id", F.coalesce("text", F.lit("")).alias("text"), "pending")
    findings = matches(blobs, rules).groupBy("blob_id").agg(
        F.sort_array(F.collect_set(F.struct("start", "place", "kind", "rule", "end"))).alias("findings")
    )
    return (
        pending.select(F.col("unseen").alias("blob_id"), F.col("pending").alias("rules"))
        .join(findings, "blob_id", "left")
        .withColumn("findings", F.coalesce("findings", F.array().cast(findings.schema["findings"].dataType)))
    )


def findings_by_path(versions: DataFrame, ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``path``, ``blob_id`` and the ``findings`` of the current rules, for every version.

    Versions without findings get an empty list; repeated rows are kept.
    """
    current = [r.name for r in rules]
    found = ledger.select("blob_id", F.explode("findings").alias("f")).where(F.col("f.rule").isin(current))
    by_blob = found.groupBy("blob_id").agg(F.sort_array(F.collect_set("f")).alias("findings"))
    return (
        versions.select("path", blob_id(F.col("text")).alias("blob_id"))
        .join(by_blob, "blob_id", "left")
        .withColumn("findings", F.coalesce("findings", F.array().cast(by_blob.schema["findings"].dataType)))
    )


def redact(documents: DataFrame, ledger: DataFrame, marker: str = REDACTED) -> DataFrame:
    """``documents`` with ``marker`` in place of every finding; overlapping findings share one.

    Findings are looked up by the text itself, so repeated ids do no harm.  Texts without
    findings, null ones included, stay as they are.
    """
    found = ledger.select("blob_id", F.explode("findings").alias("f")).groupBy("blob_id").agg(
        F.sort_array(F.collect_set("f")).alias("findings")
    )

    def add(seen: Column, f: Column) -> Column:
        clear = F.struct(seen["end"].alias("start"), (f["start"] - seen["end"]).alias("size"))
        apart = (f["start"] >= seen["end"]) & ((f["start"] > seen["end"]) | (seen["end"] == 0))
        return F.struct(
            F.greatest(seen["end"], f["end"]).alias("end"),
            F.when(apart, F.concat(seen["clear"], F.array(clear))).otherwise(seen["clear"]).alias("clear"),
        )

    start = F.struct(F.lit(0).cast("bigint").alias("end"), F.array().cast(SPANS).alias("clear"))
    rest = F.array(F.struct(F.col("__cover.end").alias("start"), F.length("text").cast("bigint").alias("size")))
    parts = F.transform(
        F.concat("__cover.clear", rest), lambda s: F.substr("text", (s["start"] + 1).cast("int"), s["size"].cast("int"))
    )
    covers = found.select(F.col("blob_id").alias("__blob"), F.aggregate("findings", start, add).alias("__cover"))
    joined = documents.withColumn("__id", blob_id(F.col("text"))).join(covers, F.col("__id") == F.col("__blob"), "left")
    text = F.when(F.col("__blob").isNull(), F.col("text")).otherwise(F.array_join(parts, marker))
    return joined.withColumn("text", text).select(*documents.columns)


def secret_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all of ``documents``: counts per kind, spans and a digest of the spans."""
    versions = load(spark, data_dir, "documents", ["doc_id", "text"]).withColumnRenamed("doc_id", "path")
    found = findings_by_path(versions, cut_lineage(scan(versions, empty_ledger(spark))))
    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        F.col("path").alias("doc_id"), *[count(r.kind) for r in RULES], F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans")
    )
