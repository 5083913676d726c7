"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platelens.functions.joins import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map every value in columns ``a`` and ``b`` of ``links`` to the smallest value it is connected with.

    Returns ``node, root`` with one row per linked value that is not its own
    root. Every round links each node's larger neighbours, then its smaller
    ones, to its smallest neighbour, until all components are stars around
    their smallest value. A node's neighbours are only ever reduced to their
    minimum, so a node with very many links is no problem for one task. The
    links of every round are written to the shared folder, which cuts the
    lineage. Links with a null end, self links and repeated links are ignored;
    no links give no rows.
    """
    down = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .where("a is not null and b is not null and a <> b").distinct())
    down, before = materialize(down), None
    while True:
        state = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return down.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = (down.select(F.col("b").alias("a"), F.col("a").alias("far")).join(smallest, "a")
                  .select(F.col("far").alias("a"), F.col("low").alias("b")).distinct())
        larger = materialize(larger)
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        down = materialize(smaller.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
