"""Nearest neighbours by an inverted multi-index.

Each half of a vector is quantised with its own small codebook; a cell is a
pair of codes. A query takes cells in order of the summed distance of its
halves to the two centroids until they hold enough entries, and these are
compared by their original vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType
from pyspark.sql.window import Window

from platelens.functions.joins import materialize
from platelens.llm.tables import read_corpus

NEIGHBOURS = 10
# Centroids per half. A row's codes of the second half fit the bits of a long.
CENTROIDS = 64
SAMPLE_VECTORS = 20_000
# A query looks at cells until they hold this many entries and this share of all. Vectors without any
# cluster structure need a share this large for a recall above 0.9; clustered ones do with far less.
LEAST_ENTRIES = 5_000
LEAST_SHARE = 0.6
# Entries and queries that meet in one task at most.
BLOCK_ROWS = 8_192
QUERY_EVERY = 100


def _squares(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((x**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * x @ centres.T, 0)


def fit_codebook(x: np.ndarray, size: int = CENTROIDS, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """Centroids of ``x`` by k-means from random distinct rows; fewer if there are fewer distinct rows."""
    distinct = np.unique(x, axis=0)
    centres = distinct[np.random.default_rng(seed).permutation(len(distinct))[:size]]
    for _ in range(rounds):
        code = _squares(x, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, code, x)
        counts = np.bincount(code, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def cells_by_distance(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of codes in order of the sum of their distances, with a heap that holds a front of pairs."""
    rows, cols = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    a, b = first[rows].tolist(), second[cols].tolist()
    front = [(a[0] + b[0], 0, 0)]
    while front:
        _, i, j = heapq.heappop(front)
        yield int(rows[i]), int(cols[j])
        if j + 1 < len(b):
            heapq.heappush(front, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(front, (a[i + 1] + b[0], i + 1, 0))


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` without null and zero vectors and those with null or non-finite components."""
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, least_entries: int = LEAST_ENTRIES,
                       least_share: float = LEAST_SHARE) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for each row of ``queries``.

    Both tables have ``vec_id, embedding``. ``score`` is the Euclidean distance
    in double precision. A query's own id is no candidate; ties go to the
    smaller id, and if fewer candidates exist, all are returned. Null and zero
    vectors, those with null or non-finite components and those whose length
    differs from the most common one take no part. Rows repeated under one id
    count once. Every usable row is indexed; only the codebooks are fitted on a
    sample of ``SAMPLE_VECTORS`` rows.
    """
    entries = usable_vectors(vectors)
    length = entries.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    result = "query_id long, rank int, vec_id long, score double"
    if length is None:
        return vectors.sparkSession.createDataFrame([], result)
    size = length["n"]
    entries = entries.where(F.size("vector") == size)
    sample = np.array([r[0] for r in entries.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_VECTORS)
                      .select("vector").collect()])
    half = size // 2
    books = [fit_codebook(sample[:, :half]), fit_codebook(sample[:, half:])]

    @F.arrow_udf(StructType([StructField("one", IntegerType()), StructField("two", IntegerType())]))
    def encode(rows: pa.Array) -> pa.Array:
        x = _matrix(rows)
        codes = [_squares(part, book).argmin(1).astype(np.int32)
                 for part, book in zip((x[:, :half], x[:, half:]), books, strict=True)]
        return pa.StructArray.from_arrays([pa.array(c) for c in codes], ["one", "two"])

    indexed = materialize(entries.dropDuplicates(["vec_id"]).withColumn("code", encode("vector"))
                          .select("vec_id", "vector", "code.one", "code.two"))
    # At most CENTROIDS squared rows.
    counts = np.zeros((len(books[0]), len(books[1])), np.int64)
    for one, two, n in indexed.groupBy("one", "two").count().collect():
        counts[one, two] = n
    needed = max(least_entries, least_share * counts.sum())

    @F.arrow_udf(ArrayType(StructType([StructField("one", IntegerType()), StructField("twos", LongType())])))
    def probe(rows: pa.Array) -> pa.Array:
        x = _matrix(rows)
        first, second = _squares(x[:, :half], books[0]), _squares(x[:, half:], books[1])
        out = []
        for a, b in zip(first, second, strict=True):
            found, taken = 0, np.zeros(len(a), np.uint64)
            for one, two in cells_by_distance(a, b):
                if found >= needed:
                    break
                if counts[one, two]:
                    found += int(counts[one, two])
                    taken[one] |= np.uint64(1) << np.uint64(two)
            out.append([{"one": int(i), "twos": int(taken[i].view(np.int64))} for i in np.flatnonzero(taken)])
        return pa.array(out, pa.list_(pa.struct([("one", pa.int32()), ("twos", pa.int64())])))

    asked = materialize(usable_vectors(queries).where(F.size("vector") == size).dropDuplicates(["vec_id"])
                        .select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"),
                                F.explode(probe("vector")).alias("cells")).select("query_id", "query", "cells.*"))
    query_parts = max(1, -(-asked.select("query_id").distinct().count() // BLOCK_ROWS))
    parts = F.element_at(F.array(*[F.lit(max(1, -(-int(n) // BLOCK_ROWS))) for n in counts.sum(1)]), F.col("one") + 1)
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    spread = F.xxhash64("vec_id")
    left = (indexed.withColumn("part", F.pmod(spread, parts).cast("int"))
            .withColumn("query_part", every(F.lit(query_parts))))
    right = (asked.withColumn("part", every(parts))
             .withColumn("query_part", F.pmod(F.xxhash64("query_id"), F.lit(query_parts)).cast("int")))
    keys = ["one", "part", "query_part"]

    def rerank(entries: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(entries) and len(queries):
            ids, x = entries["vec_id"].to_numpy(), _matrix(entries["vector"])
            bit = np.uint64(1) << entries["two"].to_numpy().astype(np.uint64)
            for query_id, q, twos in zip(queries["query_id"].to_pylist(), _matrix(queries["query"]),
                                         queries["twos"].to_numpy().view(np.uint64), strict=True):
                at = np.flatnonzero((bit & twos > 0) & (ids != query_id))
                distance = np.sqrt(((x[at] - q) ** 2).sum(1))
                if len(at) > k:
                    near = distance <= np.partition(distance, k - 1)[k - 1]
                    at, distance = at[near], distance[near]
                best = np.lexsort((ids[at], distance))[:k]
                found.append((np.full(len(best), query_id), ids[at][best], distance[best]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(rerank, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest embeddings to every hundredth one in ``folder``."""
    vectors = read_corpus(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
