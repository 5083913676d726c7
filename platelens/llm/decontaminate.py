"""Find benchmark passages in training documents by winnowing.

Of every run of consecutive k-gram hashes the smallest is kept as a mark.
Equal passages of at least ``run + k - 1`` words keep equal marks, so any
shared passage of that length is found by an equi-join of marks. The join only
names candidates: their words are then compared, and hits are extended to the
whole shared passage.
"""

from __future__ import annotations

from binascii import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from platelens.functions.joins import materialize
from platelens.llm.tables import broadcast_within, read_corpus

WINDOW_WORDS = 13
GRAM_WORDS = 5
# A document counts as contaminated from one hit word in this many on.
WORDS_PER_HIT = 20

# Lower-cases A-Z and turns every ASCII byte that is neither letter nor digit into a space.
WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all other characters beyond ASCII; none for null."""
    return (text or b"").translate(WORD_BYTES).split()


def gram_hashes(words: list[bytes], k: int) -> np.ndarray:
    """A hash of every ``k`` consecutive words."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(crc32, words), np.uint64, len(words))
    h = np.full(n, k, np.uint64)
    for i in range(k):
        h = (h ^ codes[i:n + i]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return h


def marks(words: list[bytes], k: int, run: int) -> np.ndarray:
    """The smallest of every ``run`` consecutive ``k``-gram hashes, each value once."""
    h = gram_hashes(words, k)
    n = len(h) - run + 1
    if n <= 0:
        return h[:0]
    low = h[:n].copy()
    for i in range(1, run):
        np.minimum(low, h[i:n + i], out=low)
    return np.unique(low[np.concatenate(([True], low[1:] != low[:-1]))])


def _scheme(n_words: int, window: int) -> tuple[int, int]:
    """Gram length and run for items of ``n_words``; short items are one gram, looked up everywhere."""
    if n_words < window:
        return n_words, 1
    k = min(GRAM_WORDS, window)
    return k, window - k + 1


def _marks_column(text: Column, schemes: list[tuple[int, int]]) -> Column:
    @F.arrow_udf(ArrayType(LongType()))
    def of_all(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts.cast(pa.binary()).to_pylist():
            words = words_of(text)
            found.append(np.concatenate([marks(words, k, run) for k, run in schemes]))
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))

    return of_all(text)


class PassageIndex:
    """The marks of a few items, to find their passages in one document."""

    def __init__(self, items: list[tuple[int, list[bytes]]], window: int = WINDOW_WORDS):
        self.items, self.window = items, window
        self.places: dict[int, dict[int, list[tuple[int, int]]]] = {}
        for i, (_, words) in enumerate(items):
            if not words:
                continue
            k, run = _scheme(len(words), window)
            kept, h = set(marks(words, k, run).tolist()), gram_hashes(words, k).tolist()
            for at, value in enumerate(h):
                if value in kept:
                    self.places.setdefault(k, {}).setdefault(value, []).append((i, at))

    def hits(self, words: list[bytes]) -> tuple[int, set[int]]:
        """Words inside a shared passage, and the ids of the items it is shared with."""
        edges, ids = np.zeros(len(words) + 1, np.int64), set()
        for k, places in self.places.items():
            h = gram_hashes(words, k)
            seen_until: dict[tuple[int, int], int] = {}
            for at in np.flatnonzero(np.isin(h, np.fromiter(places, np.uint64, len(places)))).tolist():
                for i, place in places[int(h[at])]:
                    item_id, item = self.items[i]
                    if seen_until.get((i, at - place), -1) > at:
                        continue
                    start, end = at, at
                    while end < len(words) and place + end - at < len(item) and words[end] == item[place + end - at]:
                        end += 1
                    while start and place + start - at and words[start - 1] == item[place + start - at - 1]:
                        start -= 1
                    seen_until[i, at - place] = end
                    if end - start >= min(self.window, len(item)):
                        edges[start] += 1
                        edges[end] -= 1
                        ids.add(item_id)
        return int((np.cumsum(edges[:-1]) > 0).sum()), ids


def _hits_column(text: Column, items: Column, window: int) -> Column:
    kind = StructType([StructField("n_words", LongType()), StructField("n_hit", LongType()),
                       StructField("items", ArrayType(StringType()))])

    @F.arrow_udf(kind)
    def of_all(texts: pa.Array, items: pa.Array) -> pa.Array:
        rows, indexes = [], {}
        for text, given in zip(texts.cast(pa.binary()).to_pylist(), items, strict=True):
            words, n_hit, ids = words_of(text), 0, set()
            if given.is_valid:
                given = given.as_py()
                key = tuple((x["item_id"], x["text"]) for x in given)
                if key not in indexes:
                    if len(indexes) > 1000:
                        indexes.clear()
                    indexes[key] = PassageIndex([(i, words_of(t.encode())) for i, t in key], window)
                n_hit, ids = indexes[key].hits(words)
            rows.append({"n_words": len(words), "n_hit": n_hit, "items": sorted(map(str, ids))})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()),
                                         ("items", pa.list_(pa.string()))]))

    return of_all(text, items)


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """All columns of ``documents`` and a struct ``benchmark_hits`` with ``n_words``, ``n_hit`` and ``items``.

    A window is ``window`` consecutive words of an item, or all words of a
    shorter one. ``n_hit`` counts the document's words inside any occurrence of
    a window, ``items`` names the items with an occurring window, as sorted
    strings. Null, empty and wordless texts have no words and no hits; items
    without an id or words take no part; repeated rows are treated alike, and
    an item id that stands for several texts is named once. A column of
    ``documents`` that is already called ``benchmark_hits`` is replaced.
    """
    items = (benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct())
    lengths = F.arrow_udf(lambda t: pa.array([len(words_of(x)) for x in t.cast(pa.binary()).to_pylist()], pa.int64()),
                          LongType())
    items = materialize(items.withColumn("n", F.least(lengths("text"), F.lit(window))).where("n > 0"))
    # At most one scheme per length up to the window.
    schemes = {n: _scheme(n, window) for (n,) in items.select("n").distinct().collect()}
    ids = documents.select(F.col("doc_id"), F.col("text"))
    if not schemes:
        candidates = ids.sparkSession.createDataFrame([], "doc_id long, items array<struct<item_id:long,text:string>>")
    else:
        wanted = None
        for n, scheme in schemes.items():
            of_length = items.where(F.col("n") == n).select("item_id", F.explode(_marks_column(F.col("text"), [scheme])).alias("mark"))
            wanted = of_length if wanted is None else wanted.unionByName(of_length)
        # First find documents with any wanted mark, so that only their marks meet the items.
        wanted = materialize(wanted.distinct())
        found = (ids.select("doc_id", F.explode(_marks_column(F.col("text"), list(schemes.values()))).alias("mark"))
                 .join(wanted, "mark").select("doc_id", "item_id").distinct())
        candidates = (found.join(items.select("item_id", "text"), "item_id").groupBy("doc_id")
                      .agg(F.sort_array(F.collect_set(F.struct("item_id", "text"))).alias("items")))
    # Names longer than any column of the documents cannot clash with one.
    free = "_" * (1 + max(map(len, documents.columns)))
    doc, found_items = f"{free}doc", f"{free}items"
    candidates = materialize(candidates.select(F.col("doc_id").alias(doc), F.col("items").alias(found_items)))
    held = F.aggregate(found_items, F.lit(16).cast("long"), lambda n, x: n + 24 + F.octet_length(x["text"]))
    joined = documents.drop("benchmark_hits").join(
        broadcast_within(candidates, held), F.col("doc_id").eqNullSafe(F.col(doc)), "left")
    return (joined.withColumn("benchmark_hits", _hits_column(F.col("text"), F.col(found_items), window))
            .drop(doc, found_items))


def is_contaminated(hits: Column, words_per_hit: int = WORDS_PER_HIT) -> Column:
    """Whether at least one word in ``words_per_hit`` is inside a benchmark passage."""
    return (hits["n_hit"] > 0) & (hits["n_hit"] * words_per_hit >= hits["n_words"])


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document in ``folder`` is shared with its benchmark, one row per document."""
    hits = F.col("benchmark_hits")
    return (benchmark_hits(read_corpus(spark, folder, "documents").select("doc_id", "text"),
                           read_corpus(spark, folder, "benchmark"))
            .select("doc_id", hits["n_words"].alias("n_words"), hits["n_hit"].alias("n_hit"),
                    F.size(hits["items"]).cast("long").alias("n_items"),
                    F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"),
                    is_contaminated(hits).alias("contaminated")))
