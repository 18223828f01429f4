"""Depth-first walk of parent/child trees (process tables, device hierarchies).

The walk doubles its reach in every round: pieces of path of length 1, 2, 4 and
so on are joined end to end, so a chain of 20,000 nodes takes 16 rounds.
Pre-order positions then follow without sorting a whole tree in one task:
a node's position is ``1 + depth + sum of the subtree sizes of the earlier
siblings of itself and of each ancestor``. Subtree sizes come from counting
each node's ancestors (an explode of the paths and one aggregation), and
sibling offsets from range-sliced running sums within each parent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsense.functions.ordered import running_sums
from fieldsense.session import cut_lineage


def walk(nodes: DataFrame, id_col: str = "pid", parent_col: str = "parent_pid",
         roots: DataFrame | None = None) -> DataFrame:
    """Every node reachable from a root with ``root_id``, ``depth`` and ``path``.

    Roots are the rows whose parent is null unless ``roots`` (a table of
    ids) is given. A node already on its path is not visited again, so a
    cycle ends the walk. Orphans are never reached.
    """
    if roots is None:
        start = nodes.where(F.col(parent_col).isNull()).select(F.col(id_col).alias("node"))
    else:
        start = roots.select(F.col(roots.columns[0]).alias("node"))

    def joined(lower: DataFrame, upper: DataFrame) -> DataFrame:
        """Every piece of ``lower`` set below each piece of ``upper`` that ends where it begins."""
        below = lower.select(F.col("top").alias("__meet"), F.col("node").alias("__node"), F.col("path").alias("__path"))
        path = F.concat("path", F.slice("__path", F.lit(2), F.size("__path") - 1))
        both = upper.join(below, F.col("node") == F.col("__meet")).select("top", F.col("__node").alias("node"), path.alias("path"))
        return both.where(F.size(F.array_distinct("path")) == F.size("path"))

    # paths from a root with fewer than ``length`` steps, and all pieces of exactly ``length`` steps
    reached = start.select(F.col("node").alias("top"), "node", F.array("node").alias("path"))
    pieces = nodes.where(F.col(parent_col).isNotNull() & (F.col(parent_col) != F.col(id_col))).select(
        F.col(parent_col).alias("top"), F.col(id_col).alias("node"), F.array(parent_col, id_col).alias("path"))
    while True:
        further = cut_lineage(joined(pieces, reached))
        if further.isEmpty():
            break
        reached = reached.unionByName(further)
        pieces = cut_lineage(joined(pieces, pieces))
    return reached.select(F.col("top").alias("root_id"), "node", (F.size("path") - 1).alias("depth"), "path")


def preorder(walked: DataFrame) -> DataFrame:
    """Add ``ord``: 1-based depth-first pre-order position within each root's walk,
    children visited in ascending id."""
    # subtree size of every node = number of walked nodes that have it on their path
    sizes = walked.select("root_id", F.explode("path").alias("node")).groupBy("root_id", "node").agg(
        F.count(F.lit(1)).alias("size"))
    with_parent = walked.select("root_id", "node", "depth",
                                F.when(F.col("depth") > 0, F.element_at("path", -2)).alias("parent"))
    sib = with_parent.join(sizes, on=["root_id", "node"])
    # nodes of earlier siblings: running sum of sizes within a parent, minus the node's own size
    sib = running_sums(sib, ["root_id", "parent"], [F.col("node").asc()], F.col("node"),
                       {"__upto": F.col("size")})
    offsets = sib.select("root_id", "node", (F.col("__upto") - F.col("size")).alias("before"))
    per_step = walked.select("root_id", "node", "depth", F.explode("path").alias("step")).join(
        offsets.select("root_id", F.col("node").alias("step"), "before"), on=["root_id", "step"])
    ords = per_step.groupBy("root_id", "node").agg(
        (F.sum("before") + F.first("depth") + F.lit(1)).cast("long").alias("ord"))
    return walked.join(ords, on=["root_id", "node"])


def subtree_listing(nodes: DataFrame, id_col: str = "pid", parent_col: str = "parent_pid",
                    indent: int = 5) -> DataFrame:
    """Pre-order walk of every tree with the indented listing line of each node."""
    walked = preorder(walk(nodes, id_col, parent_col))
    info = nodes.select(F.col(id_col).alias("node"), "name", "state")
    out = walked.join(info, on="node")
    line = F.concat(F.repeat(F.lit(" "), F.col("depth") * indent), F.lit("name: "), F.col("name"),
                    F.lit(", pid: ["), F.col("node").cast("string"), F.lit("], state: "),
                    F.col("state").cast("string"))
    return out.select(F.col("root_id").alias("root_pid"), F.col("node").alias(id_col),
                      F.col("depth").cast("int").alias("depth"), "ord", "path", line.alias("line"))
