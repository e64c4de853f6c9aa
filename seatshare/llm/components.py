"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatshare.sources.tables import store

# Each round reads tables that the last one wrote.  A checkpoint would carry the
# constraints of all earlier rounds along, which take the planner longer and longer.
JOB = "components"


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (``a``, ``b``): one root per component.

    In every round each node moves onto the neighbour, or itself, that a hash newly drawn
    for the round puts first, and links inside a merged node vanish.  This merges a fixed
    share of the nodes in expectation, whether they form a chain, a star or a clique, so
    the number of rounds grows with the logarithm of the largest component.
    """
    links = store(links.where("a <> b").select("a", "b").distinct(), JOB)
    ends = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    roots = store(ends.withColumn("root", F.col("node")), JOB)
    turn = 0
    while not links.isEmpty():
        turn += 1

        def rank(node: str, turn: int = turn) -> Column:
            return F.struct(F.xxhash64(F.col(node), F.lit(turn)), F.col(node).alias("node"))

        both = links.union(links.select("b", "a"))
        best = both.groupBy("a").agg(F.min(rank("b")).alias("near")).select(
            "a", F.least(F.col("near"), rank("a"))["node"].alias("onto")
        )
        best = store(best, JOB)
        onto_a = best.select("a", F.col("onto").alias("new_a"))
        onto_b = best.select(F.col("a").alias("b"), F.col("onto").alias("new_b"))
        moved = links.join(onto_a, "a").join(onto_b, "b").where("new_a <> new_b")
        links = store(moved.select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct(), JOB)
        moves = best.select(F.col("a").alias("root"), "onto")
        roots = store(
            roots.join(moves, "root", "left").select("node", F.coalesce("onto", "root").alias("root")), JOB
        )
    return roots


def merge_components(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``connected_components`` after more ``links`` (``a``, ``b``) join a graph with known ``roots``.

    Only components that the new links touch are worked on.
    """
    root_a, root_b = (roots.select(F.col("node").alias(x), F.col("root").alias(f"root_{x}")) for x in "ab")
    between = links.join(root_a, "a", "left").join(root_b, "b", "left").select(
        F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b")
    )
    # Links keep their ends as nodes even where both lie in one component.
    ends = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    known = roots.unionByName(ends.join(roots, "node", "left_anti").withColumn("root", F.col("node")))
    merged = connected_components(between).select(F.col("node").alias("root"), F.col("root").alias("onto"))
    return known.join(merged, "root", "left").select("node", F.coalesce("onto", "root").alias("root"))
