"""A Merkle manifest of a table: one digest for all rows, and a proof for each of them.

Every row is a leaf.  The leaves of a group (a language) are hashed in runs of ``FAN_OUT``,
the results again, and so on up to one digest for the group; the groups' digests are hashed
in the same way up to the root.  Whoever holds the root can check a single row with the
digests of its siblings on the way up, without reading any other row.

Proofs are found by pointer jumping.  At first every inner node holds the siblings of one
step and points to its parent.  Each round joins the table with itself: a node appends the
steps of the node that it points to and takes over its pointer, so distances double and a
tree of ``d`` levels needs about ``log2(d)`` joins.  Leaves, the bulk of the tree, join their
parent's finished path once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatshare.operators.ranking import number_table
from seatshare.sources.tables import cut_lineage, load

FAN_OUT = 8
# The tree over the groups; groups are numbered from 0.
TOP = -1
NODE = ["tree", "level", "position"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def field_text(value: Column) -> Column:
    """A value so that no two lists of values read the same: ``-`` for null, else length and text."""
    text = value.cast("string")
    return F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def leaf_digest(*values: Column) -> Column:
    """Digest of one row from its values in order."""
    return F.sha2(F.concat(*[field_text(v) for v in values]), 256)


def _node(tree: Column, level: Column, position: Column) -> Column:
    return F.struct(tree.cast("bigint").alias("tree"), level.cast("int").alias("level"), position.cast("bigint").alias("position"))


def _parent(n_groups: int) -> tuple[Column, Column]:
    """The node above a node, null for the root, and the node's place among its siblings.

    ``width`` is the number of nodes that the node's tree has in its level.
    """
    tree, level, position = (F.col(c) for c in NODE)
    inside = F.col("width") > 1
    above = F.when(inside, _node(tree, level + 1, F.floor(position / FAN_OUT)))
    if n_groups > 1:
        top = _node(F.lit(TOP), F.lit(1), F.floor(tree / FAN_OUT))
        above = F.when(~inside & (tree != TOP), top).otherwise(above)
    return above, F.when(inside, position % FAN_OUT).otherwise(tree % FAN_OUT).cast("int")


def _levels(nodes: DataFrame, width: int) -> list[DataFrame]:
    """All inner nodes above ``nodes``, level by level, with the digests they are made of."""
    found, level = [], 0
    while width > 1:
        level, width = level + 1, -(-width // FAN_OUT)
        runs = (
            nodes.where("width > 1")
            .groupBy("tree", F.floor(F.col("position") / FAN_OUT).alias("position"))
            .agg(F.sort_array(F.collect_list(F.struct("position", "digest"))).alias("run"), F.max("width").alias("width"))
        )
        kids = runs.select(
            "tree", F.lit(level).alias("level"), "position", F.col("run.digest").alias("kids"),
            F.ceil(F.col("width") / FAN_OUT).alias("width"),
        )
        nodes = cut_lineage(kids.withColumn("digest", F.sha2(F.array_join("kids", ""), 256)))
        found.append(nodes)
    return found


def _step(kids: Column, place: Column) -> Column:
    """What stands left and right of a node's digest when its run is hashed."""
    left, right = F.slice(kids, F.lit(1), place), F.slice(kids, place + 2, F.lit(FAN_OUT))
    return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))


def _paths(inner: DataFrame, n_groups: int, depth: int) -> DataFrame:
    """``node``, ``kids`` and the steps from each inner node to the root."""
    above, place = _parent(n_groups)
    nodes = inner.select(_node(*map(F.col, NODE)).alias("node"), "kids", above.alias("above"), place.alias("place"))
    parents = nodes.select(F.col("node").alias("above"), F.col("kids").alias("run"), F.col("above").isNull().alias("at_root"))
    step = F.array(_step(F.col("run"), F.col("place"))).alias("path")
    paths = cut_lineage(nodes.join(parents, "above").select("node", step, "above", "at_root"))
    reach = 1
    while reach < depth:
        ahead = paths.select(
            F.col("node").alias("above"), F.col("path").alias("more"), F.col("above").alias("further"), F.col("at_root").alias("ends")
        )
        # Nodes that have reached the root stay out of the join, where they would share one key.
        jumped = paths.where("not at_root").join(ahead, "above").select(
            "node", F.concat("path", "more").alias("path"), F.col("further").alias("above"), F.col("ends").alias("at_root")
        )
        paths = cut_lineage(paths.where("at_root").unionByName(jumped))
        reach *= 2
    return nodes.select("node", "kids").join(paths.select("node", "path"), "node", "left")


def add_proofs(leaves: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``path``, the siblings on the way to the root.

    Leaves stand in the order of ``order`` within their ``group``, equal ones in that of their
    digest and those without a value last; the groups follow in their own order, a null group
    first.  Repeated rows are leaves of their own.  Other columns are passed through; existing
    ones named ``subroot``, ``root`` or ``path`` are replaced.  An empty table gives an empty one.
    """
    leaves = cut_lineage(leaves.drop("subroot", "root", "path"))
    columns = leaves.columns
    ranked = number_table(
        leaves, [F.asc_nulls_first(group), F.asc_nulls_last(order), F.asc(digest)], "__place"
    ).withColumn("__group", F.struct(F.col(group)))
    groups = ranked.groupBy("__group").agg(F.min("__place").alias("__start"), F.count(F.lit(1)).alias("__size"))
    groups = cut_lineage(number_table(groups, [F.asc("__start")], "__nth"))
    widest, n_groups = groups.agg(F.max("__size"), F.count(F.lit(1))).first()
    placed = ranked.join(groups, "__group").select(
        F.struct(*columns).alias("row"), (F.col("__nth") - 1).alias("tree"), F.lit(0).alias("level"),
        (F.col("__place") - F.col("__start")).alias("position"), F.col("__size").alias("width"), F.col(digest).alias("digest"),
    )
    placed = cut_lineage(placed)

    node_columns = [*NODE, "width", "digest"]
    lower = _levels(placed.select(*node_columns), widest or 0)
    subroots = placed.select(*node_columns).where("width = 1")
    for nodes in lower:
        subroots = subroots.unionByName(nodes.select(*node_columns).where("width = 1"))
    subroots = cut_lineage(subroots)
    tops = subroots.select(
        F.lit(TOP).alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("position"), F.lit(n_groups).alias("width"), "digest"
    )
    upper = _levels(tops, n_groups)
    root = (upper[-1] if upper else subroots).select("digest").first()

    above, place = _parent(n_groups)
    rows = placed.withColumns({"above": above, "place": place}).join(
        subroots.select("tree", F.col("digest").alias("subroot")), "tree"
    )
    no_steps = F.array().cast("array<struct<left:string,right:string>>")
    if not lower and not upper:
        path = no_steps
    else:
        inner = [*lower, *upper]
        every = inner[0]
        for nodes in inner[1:]:
            every = every.unionByName(nodes)
        rows = rows.join(_paths(every, n_groups, len(inner)).withColumnRenamed("node", "above"), "above")
        path = F.concat(F.array(_step(F.col("kids"), F.col("place"))), F.coalesce("path", no_steps))
    return rows.select("row.*", "subroot", F.lit(root.digest if root else None).cast("string").alias("root"), path.alias("path"))


def folded_root(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings."""
    return F.aggregate(path, digest, lambda below, step: F.sha2(F.concat(step.left, below, step.right), 256))


def proof_digest(path: Column) -> Column:
    """One digest for all siblings on the path, to compare proofs with."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step.left, step.right)), ""), 256)


def manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, and whether it exposes a change of case in a third of them."""
    documents = load(spark, data_dir, "documents")
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = leaf_digest(*values, F.col("text"))
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    found = F.when(changed, leaf_digest(*values, F.translate("text", UPPER, LOWER))).otherwise(F.col("leaf"))
    leaves = documents.withColumn("leaf", leaf).select("doc_id", "lang", "leaf", found.alias("found"))
    proved = add_proofs(leaves, "lang", "doc_id", "leaf").withColumn("folded_root", folded_root(F.col("found"), F.col("path")))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
