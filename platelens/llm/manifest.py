"""A hash tree over a dataset: one root for all rows, and a short proof per row.

Rows are hashed, and the hashes of a group in their order become the leaves of
its tree: every run of consecutive nodes is hashed to one parent until a single
node is left. The tops of all groups form one more tree, whose top is the root.
Whoever knows the root can check a single row with its proof, the siblings on
the way up.

At each level a row finds its siblings with lag and lead columns of fixed
offsets, of which its slot and the length of its run leave the right ones, and
the first row of every run hashes the parent. Windows are cut into blocks of
whole runs, so no task holds a whole group or level.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platelens.functions.joins import join_groups, materialize

# Consecutive nodes that are hashed to one parent.
RUN = 8
# Nodes per window; a multiple of RUN.
BLOCK = RUN**4
PROOF_TYPE = "array<struct<before:string,after:string>>"


def record_digest(*values: Column) -> Column:
    """SHA-256 (hexadecimal) of values in order, each with its length in bytes, so that no two records look alike.

    Null is told apart from empty text. Numbers count as decimal text.
    """
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def siblings(proof: Column) -> Column:
    """All sibling hashes of a proof as one text, from the leaf's level upwards."""
    return F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), "")


def number_nodes(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add the place ``pos`` (from 0) of every row in its ``tree`` and the tree's size ``n``.

    Rows are dealt to tasks by ranges of tree and order. A row's place is its
    place within the task plus the rows of its tree in the tasks before, so even a
    tree that holds most rows is never in one task.
    """
    keys = ["tree", *order]
    placed = materialize(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                         .withColumn("_at", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.shiftright("_at", 33))  # the upper bits number the task
    runs = placed.groupBy("tree", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    tree = Window.partitionBy("tree").orderBy("_part")
    before = F.coalesce(F.sum("_rows").over(tree.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "_part", (before - F.col("_first")).alias("_shift"),
                       F.sum("_rows").over(Window.partitionBy("tree")).alias("n"))
    return (join_groups(placed, runs, ["tree", "_part"]).withColumn("pos", F.col("_at") + F.col("_shift"))
            .drop("_at", "_part", "_shift"))


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add ``slot``, the place in the run, and the hashes ``before`` and ``after`` a node in its run."""
    near = Window.partitionBy("tree", F.floor(F.col("pos") / BLOCK)).orderBy("pos")
    slot = F.col("pos") % RUN
    length = F.least(F.lit(RUN), F.col("n") - F.col("pos") + slot)
    before = [F.when(slot >= i, F.lag("node", i).over(near)).otherwise("") for i in range(RUN - 1, 0, -1)]
    after = [F.when(slot + i < length, F.lead("node", i).over(near)).otherwise("") for i in range(1, RUN)]
    return nodes.select("*", slot.alias("slot"), F.concat(*before).alias("before"), F.concat(*after).alias("after"))


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """The levels of all trees from the leaves up: ``tree, pos, n, node``. A tree's top is its only node of a level."""
    levels = [leaves]
    while not (several := levels[-1].where("n > 1")).isEmpty():
        parents = _with_siblings(several).where("slot = 0").select(
            "tree", F.floor(F.col("pos") / RUN).alias("pos"), F.ceil(F.col("n") / RUN).alias("n"),
            F.sha2(F.concat("before", "node", "after"), 256).alias("node"))
        levels.append(materialize(parents))
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, [x.where("n = 1").select("tree", "node") for x in levels])


def _prove(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Add the ``proof`` of every leaf. ``above`` has the proof of each tree's top (``tree, proof``) and what else is to be added."""
    extra = [c for c in above.columns if c not in ("tree", "proof")]
    known = None
    for nodes in reversed(levels):
        top = join_groups(nodes.where("n = 1"), above, ["tree"])
        if known is not None:
            parents = known.select("tree", F.col("pos").alias("parent"), F.col("proof").alias("_upper"), *extra)
            below = (_with_siblings(nodes.where("n > 1")).withColumn("parent", F.floor(F.col("pos") / RUN))
                     .join(parents, ["tree", "parent"])
                     .withColumn("proof", F.concat(F.array(F.struct("before", "after")), "_upper"))
                     .drop("slot", "before", "after", "parent", "_upper"))
            top = top.unionByName(below)
        known = top if nodes is levels[0] else materialize(top)
    return known


def add_proofs(rows: DataFrame, tree: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that hold their own hash in ``leaf``.

    Every value of ``tree`` has its own tree over its rows in ascending ``order``;
    null is a value, and comes first in both. Rows with equal ``order`` follow by
    their hashes, and equal rows are leaves of their own. An empty table gives no
    rows. Other columns are kept, whatever their names.
    """
    kept = F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in rows.columns]).alias("row")
    name = F.coalesce(F.concat(F.lit("."), F.col(tree)), F.lit(""))  # null sorts before every name
    leaves = materialize(rows.select(name.alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("node"), kept,
                                     F.monotonically_increasing_id().alias("copy")))
    levels = _grow(number_nodes(leaves, ["key", "node", "copy"]).drop("key", "copy"))
    subroots = materialize(_tops(levels))
    upper = _grow(number_nodes(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node",
                                               F.col("node").alias("subroot")), ["name"]))
    root = _tops(upper).select("tree", F.col("node").alias("root"), F.array().cast(PROOF_TYPE).alias("proof"))
    above = _prove(upper, root).select(F.col("name").alias("tree"), "subroot", "root", "proof")
    return _prove(levels, materialize(above)).select("row.*", "subroot", "root", "proof")
