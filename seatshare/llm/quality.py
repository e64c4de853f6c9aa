"""Quality rules for web text with limits that follow each language and source.

Every document gets a few measurements.  Fixed rules reject fragments and texts that
mostly repeat themselves.  For the rest, the usual range of each measurement is learned
per language and source from KLL quantile sketches: a document is rejected if it lies
outside the quartiles by more than a few times their distance.  Sketches are small and
merge, so a corpus is summarised in one pass, and languages and sources with few
documents borrow the merged sketch of their language.

Everything runs on Spark's built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatshare.llm.arrays import WHITE_SPACE, bind, runs, words
from seatshare.sources.tables import cut_lineage, load

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
REPEAT_WORDS = 3
SPREAD = 3.0
# Groups with fewer documents use the sketches of their whole language.
LEAST_GROUP = 200


@dataclass(frozen=True)
class Measure:
    """A ratio whose usual range is learned; ``slack`` is allowed beyond it in any group."""

    name: str
    ratio: Column
    slack: float


def measures() -> tuple[Measure, ...]:
    """The measurements with learned limits."""
    per_word = F.greatest("n_words", F.lit(1))
    return (
        Measure("word_length", F.col("word_chars") / per_word, 1.0),
        Measure("symbol_ratio", F.col("n_symbols") / per_word, 0.1),
        Measure("repeat_ratio", F.col("n_repeat_words") / per_word, 0.3),
        Measure("dup_line_ratio", F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), 0.35),
    )


def words_in_repeated_runs(items: Column, size: int = REPEAT_WORDS) -> Column:
    """How many words lie in a run of ``size`` words that occurs more than once."""

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(found: Column) -> Column:
            def twice(x: Column, k: Column) -> Column:
                same_before = F.get(found, k - 1)["h"] == x["h"]
                same_after = F.get(found, k + 1)["h"] == x["h"]
                return F.coalesce(same_before, F.lit(False)) | F.coalesce(same_after, F.lit(False))

            return F.array_sort(F.transform(F.filter(found, twice), lambda x: x["i"]))

        start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
        total = F.aggregate(
            bind(placed, repeated),
            start,
            lambda seen, i: F.struct(
                (seen["total"] + i + size - F.greatest(seen["end"], i)).alias("total"), (i + size).alias("end")
            ),
            lambda seen: seen["total"],
        )
        # Most texts repeat no run: the sort is only for those that do.
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), total).otherwise(0)

    return bind(runs(items, size), covered)


def measure(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts that the rules use.

    A null text has no words.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    length = F.length(text)
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, WHITE_SPACE, "") != "")

    def line_counts(found: Column) -> Column:
        return F.struct(F.size(found).alias("lines"), (F.size(found) - F.size(F.array_distinct(found))).alias("dups"))

    def word_counts(found: Column) -> Column:
        return F.struct(F.size(found).alias("words"), words_in_repeated_runs(found).alias("repeats"))

    counted = documents.select(
        "doc_id",
        "lang",
        "source",
        F.length(F.translate(text, WHITE_SPACE, "")).cast("bigint").alias("word_chars"),
        (length - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        bind(lines, line_counts).alias("line"),
        bind(words(text), word_counts).alias("word"),
    )
    return counted.select(
        "doc_id",
        "lang",
        "source",
        F.col("word.words").cast("bigint").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.col("line.dups").cast("bigint").alias("n_dup_lines"),
        F.col("word.repeats").cast("bigint").alias("n_repeat_words"),
        F.col("line.lines").cast("bigint").alias("n_lines"),
    )


def base_failed() -> Column:
    """Too short, or more than half of the words lie in repeated runs."""
    repeated = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    return (F.col("n_words") < LEAST_WORDS) | repeated


def learned_limits(measured: DataFrame, spread: float = SPREAD, least_group: int = LEAST_GROUP) -> DataFrame:
    """The range of every measure for each ``lang`` and ``source`` (columns ``<name>_low``, ``<name>_high``)."""
    ratios = measures()
    sketches = measured.where(~base_failed()).groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("docs"), *[F.kll_sketch_agg_double(m.ratio).alias(m.name) for m in ratios]
    )
    sketches = cut_lineage(sketches)
    languages = sketches.groupBy(F.col("lang").alias("__lang")).agg(
        *[F.kll_merge_agg_double(m.name).alias(f"{m.name}_all") for m in ratios]
    )
    both = sketches.join(languages, F.col("lang").eqNullSafe(F.col("__lang")))
    limits = []
    for m in ratios:
        sketch = F.when(F.col("docs") >= least_group, F.col(m.name)).otherwise(F.col(f"{m.name}_all"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        reach = spread * (high - low) + m.slack
        limits += [(low - reach).alias(f"{m.name}_low"), (high + reach).alias(f"{m.name}_high")]
    return both.select(F.col("lang").alias("__lang"), F.col("source").alias("__source"), *limits)


def apply_rules(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to the measurements.

    Null languages and sources form groups of their own.  ``measured`` is read twice
    and should be stored.
    """
    limits = learned_limits(measured)
    same_group = F.col("lang").eqNullSafe(F.col("__lang")) & F.col("source").eqNullSafe(F.col("__source"))
    usual = F.lit(True)
    for m in measures():
        usual = usual & m.ratio.between(F.col(f"{m.name}_low"), F.col(f"{m.name}_high"))
    return (
        measured.join(limits, same_group, "left")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(False)))
        .select(*measured.columns, "base_failed", "kept")
    )


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and decision for all of ``documents``."""
    documents = load(spark, data_dir, "documents", ["doc_id", "text", "lang", "source"])
    return apply_rules(cut_lineage(measure(documents))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
