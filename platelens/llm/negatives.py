"""Hard negatives for contrastive training, by Fagin's threshold algorithm.

For an anchor, its best rows of the same label are the positives. A hard
negative is a row of another label that scores well, but clearly below the
positive: its score lies in a window that the positive's score sets.

Rows are cut into blocks, each with one list per dimension, sorted by that
component. For an anchor the lists are read from the end that its own component
favours, so no row still unread can score above the sum of what the lists have
reached. Rows met are scored in whole numbers, and reading stops once that sum
is below the last score kept in every window.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from platelens.functions.joins import materialize

POSITIVES = 5
NEGATIVES = 10
# Hundredths of the positive's score between which a negative's score must lie.
LOWEST, HIGHEST = 30, 90
# Components are multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 256
# Rows and anchors that meet in one task at most.
BLOCK_ROWS, BLOCK_ANCHORS = 16_384, 1_024
# Places of every list that are read first; each further reading takes as many again as all before.
FIRST_DEPTH = 32


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, vector`` with whole components, one row per id.

    Rows with a null id, label, vector or component, with a component that is
    not finite, or whose length differs from the most common one take no part. Of
    different rows under one id, that with the smallest label and vector counts.
    """
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    usable = (vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("x"))
              .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("x", finite)))
    length = usable.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    whole = F.transform("x", lambda x: F.floor(x * scale))
    return (usable.where(F.size("x") == (length["size"] if length else 0))
            .groupBy("vec_id").agg(F.min(F.struct("label", whole.alias("vector"))).alias("row"))
            .select("vec_id", "row.label", "row.vector"))


def _matrix(vectors: pa.ChunkedArray, rows: int) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(rows, -1)


class SortedLists:
    """The rows of one block, with the order of their values in every dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.rising = np.argsort(vectors, axis=0, kind="stable")
        self.dimensions = np.arange(vectors.shape[1])

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: Iterable[tuple[float, float]],
             k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the first ``k`` allowed rows whose score lies in each window, by score and then id."""
        size, depth, windows = len(self.ids), 0, list(windows)
        met = np.zeros(size, dtype=bool)
        rows, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        while True:
            reach = min(size, max(FIRST_DEPTH, 2 * depth))
            places = np.arange(depth, reach)[:, None]
            read = self.rising[np.where(anchor > 0, size - 1 - places, places), self.dimensions]
            fresh = np.zeros(size, dtype=bool)
            fresh[read] = True
            fresh &= ~met
            met |= fresh
            new = np.flatnonzero(fresh & allowed)
            rows, scores = np.concatenate([rows, new]), np.concatenate([scores, self.vectors[new] @ anchor])
            depth = reach
            threshold = self.vectors[read[-1], self.dimensions] @ anchor if depth < size else -math.inf
            found, settled = [], True
            for low, high in windows:
                at = np.flatnonzero((scores >= low) & (scores <= high))
                first = at[np.lexsort((self.ids[rows[at]], -scores[at]))[:k]]
                found.append((self.ids[rows[first]], scores[first]))
                settled &= bool(threshold < (scores[first[-1]] if len(first) == k else low))
            if settled:
                return found


def _search(entries: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The first ``k`` rows per window of every anchor, as ``anchor_id, window, vec_id, score, rank``.

    ``anchors`` has ``anchor_id, label, vector`` and ``windows``, an array of
    ``id, low, high``. Every block of rows meets every block of anchors in one task,
    which passes on at most ``k`` rows per window.
    """
    blocks = lambda df, size: max(1, -(-df.count() // size))
    row_blocks, anchor_blocks = blocks(entries, BLOCK_ROWS), blocks(anchors, BLOCK_ANCHORS)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    left = entries.withColumn("rows", deal("vec_id", row_blocks)).withColumn("asked", every(anchor_blocks))
    right = anchors.withColumn("asked", deal("anchor_id", anchor_blocks)).withColumn("rows", every(row_blocks))

    def meet(entries: pa.Table, anchors: pa.Table) -> pa.Table:
        out = []
        if len(entries) and len(anchors):
            lists = SortedLists(entries["vec_id"].to_numpy(), _matrix(entries["vector"], len(entries)))
            labels = entries["label"].to_numpy()
            for anchor_id, label, vector, windows in zip(
                    anchors["anchor_id"].to_pylist(), anchors["label"].to_pylist(),
                    _matrix(anchors["vector"], len(anchors)), anchors["windows"].to_pylist(), strict=True):
                allowed = (labels == label) & (lists.ids != anchor_id) if same_label else labels != label
                found = lists.best(vector, allowed, [(w["low"], w["high"]) for w in windows], k)
                out += [(np.full(len(ids), anchor_id), np.full(len(ids), w["id"]), ids, scores)
                        for w, (ids, scores) in zip(windows, found, strict=True)]
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*out, strict=True)] or [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(("anchor_id", "window", "vec_id", "score"), columns, strict=True)))

    near = left.groupBy("rows", "asked").cogroup(right.groupBy("rows", "asked")).applyInArrow(
        meet, "anchor_id long, window long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest: int = LOWEST, highest: int = HIGHEST) -> DataFrame:
    """For each anchor and each of its positives, the best negatives below the positive.

    ``vectors`` has ``vec_id, label, embedding``; ``anchors`` holds the ``vec_id`` of
    the rows to search for. Scores are inner products of whole vectors, exact
    within 64 bits; ties go to the smaller id. A negative scores from ``lowest`` to
    ``highest`` hundredths of its positive, so a positive with a negative score
    has none. Fewer rows are returned where fewer fit. ``whole_vectors`` says which
    rows take part; an empty table gives no rows.
    """
    entries = materialize(whole_vectors(vectors))
    asked = materialize(entries.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi")
                        .withColumnRenamed("vec_id", "anchor_id"))
    anything = F.array(F.struct(F.lit(0).cast("long").alias("id"), F.lit(-(1 << 62)).alias("low"), F.lit(1 << 62).alias("high")))
    best = materialize(_search(entries, asked.withColumn("windows", anything), True, positives)
                       .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    # Whole scores between the two shares: rounded up below and down above.
    window = F.struct(F.col("positive_id").alias("id"), (-F.floor(-F.col("positive_score") * lowest / 100)).alias("low"),
                      F.floor(F.col("positive_score") * highest / 100).alias("high"))
    windows = best.where("positive_score >= 0").groupBy("anchor_id").agg(F.collect_list(window).alias("windows"))
    found = _search(entries, materialize(asked.join(windows, "anchor_id")), False, negatives)
    return (found.withColumnRenamed("window", "positive_id").join(best, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
