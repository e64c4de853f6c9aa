"""Stored web pages: latest successful fetch per url and one parse per page.

Crawled pages can be fetched several times; a failed fetch has no html.  The
current copy of a url is its fetch with html and the latest ``fetched_at``
(ties to the larger ``page_id``).  It is chosen on the narrow columns first
(url, time, id: map-side combined, so a url fetched very often is reduced
before the shuffle) and only the winning ids are joined back to the html.

Crawls that are read often are better stored once with ``store_by_url``: a url's fetches
then lie together, and ``latest_in_store`` picks the current copies in one pass that
shuffles nothing.

There are two ways to parse pages, each once per page:

* ``page_records`` applies a table function to every page and keeps the page's other
  columns beside its tables and texts, as nested arrays.  Header cells, titles and contents
  are then found by their place in an array, without windows or joins.
* ``parse_pages`` emits one long table of nodes and table rows, for jobs that return them
  as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatshare.sources import html as html_helper
from seatshare.sources.workers import ship_package

PARSED_SCHEMA = (
    "page_id bigint, kind string, selector string, node_idx int, row_idx int, "
    "text string, cells array<string>"
)


def _ship_helper_by_value() -> None:
    """Send the parser helper to Python workers with the task closure."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(html_helper)


def latest_fetch_ids(pages: DataFrame) -> DataFrame:
    """``(url, page_id)`` of each url's latest fetch that has html."""
    ok = pages.where(F.col("html").isNotNull()).select("url", "fetched_at", "page_id")
    best = ok.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("__best"))
    return best.select("url", F.col("__best.page_id").alias("page_id"))


def latest_fetches(pages: DataFrame) -> DataFrame:
    """The current copy of every url that has one (all columns of ``pages``)."""
    ids = latest_fetch_ids(pages).select(F.col("page_id").alias("__winner"))
    return pages.join(ids, pages["page_id"] == ids["__winner"], "left_semi")


def store_by_url(pages: DataFrame, table: str, buckets: int) -> None:
    """Store fetches as the new table ``table``, in ``buckets`` parts that keep a url's fetches together.

    A bucket should hold some hundred MB.  ``has_html`` tells successful fetches from failed ones
    without reading their html.
    """
    stored = pages.withColumn("has_html", F.col("html").isNotNull()).repartition(buckets, "url")
    stored.write.bucketBy(buckets, "url").sortBy("url", "fetched_at").saveAsTable(table)


def latest_in_store(spark: SparkSession, table: str) -> DataFrame:
    """The current copy of every url of a table made by ``store_by_url``."""
    newest_first = Window.partitionBy("url").orderBy(F.desc("fetched_at"), F.desc("page_id"))
    ranked = spark.table(table).where("has_html").withColumn("__nth", F.row_number().over(newest_first))
    return ranked.where("__nth = 1").drop("__nth", "has_html")


def fetches_per_url(pages: DataFrame) -> DataFrame:
    """One row per distinct url: its current copy (or nulls) and its fetch count."""
    narrow = pages.select("url", "fetched_at", "page_id", F.col("html").isNotNull().alias("__ok"))
    best = narrow.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.max(F.when(F.col("__ok"), F.struct("fetched_at", "page_id"))).alias("__best"),
    )
    best = best.select("url", "n_fetches", F.col("__best.page_id").alias("__winner"))
    body = pages.select(F.col("page_id").alias("__pid"), "fetched_at", "html")
    joined = best.join(body, F.col("__winner") == F.col("__pid"), "left")
    return joined.select(
        "url", F.col("__pid").alias("page_id"), F.col("fetched_at").cast("timestamp").alias("fetched_at"), "html",
        F.col("n_fetches").cast("bigint"),
    )


def url_polity(url: str | F.Column = "url") -> F.Column:
    """First path segment after the host (``https://host/P0000001/...`` -> ``P0000001``)."""
    c = F.col(url) if isinstance(url, str) else url
    return F.regexp_extract(c, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/([^/?#]+)", 1)


class PageParts:
    """Table function: the tables (rows of cells) and selected texts of one page, in one row."""

    def eval(self, html: str, selectors: list[str], table_selector: str):
        nodes, rows, n_tables = html_helper.extract(html, list(selectors), table_selector or None, trim=False)
        tables = [[] for _ in range(n_tables)]
        for table, _, cells in rows:
            tables[table - 1].append(cells)
        texts = {selector: {} for selector in selectors}
        for selector, place, text in nodes:
            texts[selector][place] = text
        yield tables, [[found[place] for place in sorted(found)] for found in texts.values()]


def page_records(pages: DataFrame, selectors: list[str], table_selector: str = "") -> DataFrame:
    """Every page with html as one record: its other columns, ``tables`` and ``texts``.

    ``tables[t][r][c]`` is the text of a cell of the tables that match ``table_selector``, padded
    with nulls to the table's width; ``texts[s]`` holds the texts of the nodes that match
    ``selectors[s]``.  All are in document order and keep their white space.
    """
    ship_package(pages.sparkSession)
    parts = F.udtf(PageParts, returnType="tables array<array<array<string>>>, texts array<array<string>>", useArrow=True)
    wanted = F.array(*map(F.lit, selectors)).cast("array<string>")
    parsed = parts(F.col("html").outer(), wanted, F.lit(table_selector))
    return pages.where(F.col("html").isNotNull()).lateralJoin(parsed).drop("html")


def parse_pages(
    pages: DataFrame, node_selectors: list[str], table_selector: str | None = None
) -> DataFrame:
    """Parse each page once; emit node texts and table rows.

    Output (``PARSED_SCHEMA``): ``kind = 'node'`` rows carry ``selector``,
    ``node_idx`` and ``text``; ``kind = 'row'`` rows carry the table number
    among tables matching ``table_selector`` in ``node_idx``, ``row_idx`` and
    ``cells``; one ``kind = 'tables'`` row per page carries the count of
    matching tables in ``node_idx``.  Pages without html are skipped.
    """
    _ship_helper_by_value()
    selectors = list(node_selectors)
    table_sel = table_selector

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = {k: [] for k in ("page_id", "kind", "selector", "node_idx", "row_idx", "text", "cells")}

            def add(pid, kind, sel, idx, row, text, cells):
                out["page_id"].append(pid)
                out["kind"].append(kind)
                out["selector"].append(sel)
                out["node_idx"].append(idx)
                out["row_idx"].append(row)
                out["text"].append(text)
                out["cells"].append(cells)

            for pid, doc in zip(batch["page_id"], batch["html"]):
                if doc is None:
                    continue
                nodes, rows, n_tables = html_helper.extract(doc, selectors, table_sel)
                for sel, idx, text in nodes:
                    add(int(pid), "node", sel, idx, None, text, None)
                if table_sel is not None:
                    add(int(pid), "tables", table_sel, n_tables, None, None, None)
                    for t_idx, r_idx, cells in rows:
                        add(int(pid), "row", table_sel, t_idx, r_idx, None, cells)
            if not out["page_id"]:
                # An empty frame would carry float columns that Arrow cannot
                # turn into the list of cells.
                continue
            frame = pd.DataFrame(out)
            frame["node_idx"] = frame["node_idx"].astype("Int32")
            frame["row_idx"] = frame["row_idx"].astype("Int32")
            yield frame

    return pages.select("page_id", "html").where(F.col("html").isNotNull()).mapInPandas(run, PARSED_SCHEMA)


def select_nodes(parsed: DataFrame, selector: str) -> DataFrame:
    """``(page_id, node_idx, text)`` of one selector from parsed pages."""
    return parsed.where((F.col("kind") == "node") & (F.col("selector") == selector)).select(
        "page_id", "node_idx", "text"
    )


def table_rows(parsed: DataFrame) -> DataFrame:
    """``(page_id, table_idx, row_idx, cells)`` from parsed pages."""
    return parsed.where(F.col("kind") == "row").select(
        "page_id", F.col("node_idx").alias("table_idx"), "row_idx", "cells"
    )
