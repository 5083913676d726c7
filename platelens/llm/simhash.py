"""Near-duplicate documents by SimHash fingerprints, linked by a self-join of binary tries.

Two fingerprints are linked if they differ in few bits. The 64 bits are cut
into one block more than the allowed differences. Seen as a ring, there is
always a block to start from such that the first block agrees, the first two
differ in at most one bit, the first three in at most two, and so on. So one
trie per starting block is joined with itself: node pairs go down together,
add up their differing bits, and are left as soon as they exceed what their
depth allows. The upper trie levels are a shuffle key, the lower ones are
walked inside a task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from platelens.functions.joins import materialize
from platelens.llm.components import connected_components
from platelens.llm.tables import broadcast_within, read_corpus

BITS = 64
SHINGLE_WORDS = 4
MAX_DIFFERING_BITS = 4
HASH_SEED = 42
# Fingerprints that a trie node's task holds on average, and at most before the node is split.
NODE_FINGERPRINTS = 4096
NODE_MAX = 4 * NODE_FINGERPRINTS
# Node pairs that are taken down a level at once, and leaf pairs below which a node pair is compared directly.
PAIRS_AT_ONCE = 1 << 15
DIRECT_PAIRS = 64


def simhash_text(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as an unsigned number; 0 without words.

    Words are split at ASCII white space with A-Z lower-cased. Every shingle
    counts as often as it occurs; a bit is 1 if it is set in over half of them.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[shingle_words - 1:].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], HASH_SEED) for i, j in zip(first, last, strict=True)),
                         np.uint64, len(last))
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 15):
        part = hashes[start:start + (1 << 15)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << int(bit) for bit in np.flatnonzero(counts * 2 > len(hashes)))


@F.arrow_udf(LongType())
def simhash(texts: pa.Array) -> pa.Array:
    """SimHash of every text, as a signed 64-bit number; null counts as empty."""
    values = (simhash_text(t or b"") for t in texts.cast(pa.binary()).to_pylist())
    return pa.array(np.fromiter(values, np.uint64, len(texts)).view(np.int64))


def _blocks(max_bits: int) -> list[int]:
    """Widths of the bit blocks, one more than the allowed differences."""
    return [len(part) for part in np.array_split(np.arange(BITS), max_bits + 1)]


def _merge(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups of each pair; ``label`` points every item to the first item of its group."""
    while True:
        low, high = np.minimum(label[left], label[right]), np.maximum(label[left], label[right])
        if (low == high).all():
            return
        np.minimum.at(label, high, low)
        while (label[label] != label).any():
            label[:] = label[label]


def _near(values: np.ndarray, left: np.ndarray, right: np.ndarray, max_bits: int) -> np.ndarray:
    return np.bitwise_count(values[left] ^ values[right]) <= max_bits


def group_by_trie(values: np.ndarray, depth: int, widths: list[int]) -> np.ndarray:
    """Group sorted, distinct fingerprints that agree in their first ``depth`` bits and are linked.

    Node pairs are index ranges of ``values``. A pair whose fingerprints all
    lie in one group already can add no link and is skipped, so dense groups
    do not cost all their pairs. Returns for each value the index of its
    group's first value.
    """
    max_bits = len(widths) - 1
    allowed = np.repeat(np.arange(len(widths)), widths)
    label = np.arange(len(values))
    if len(values) > 1:
        close = np.flatnonzero(_near(values, label[:-1], label[1:], max_bits))
        _merge(label, close, close + 1)
    root = np.array([[0, len(values), 0, len(values), 0]])
    todo = [(depth, root)] if len(values) > 1 else []
    while todo:
        depth, pairs = todo.pop()
        if len(pairs) > PAIRS_AT_ONCE:
            todo.append((depth, pairs[PAIRS_AT_ONCE:]))
            pairs = pairs[:PAIRS_AT_ONCE]
        changes = np.concatenate(([0], np.cumsum(label[1:] != label[:-1])))
        a, a_end, b, b_end, errors = pairs.T
        one_group = (changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1]) & (label[a] == label[b])
        pairs = pairs[~one_group]
        a, a_end, b, b_end, errors = pairs.T
        sizes = (a_end - a) * (b_end - b)
        direct = (sizes <= DIRECT_PAIRS) | (depth == BITS)
        if direct.any():
            d, n = pairs[direct], sizes[direct]
            k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            width = np.repeat(d[:, 3] - d[:, 2], n)
            left, right = np.repeat(d[:, 0], n) + k // width, np.repeat(d[:, 2], n) + k % width
            near = _near(values, left, right, max_bits)
            _merge(label, left[near], right[near])
        pairs = pairs[~direct]
        if not len(pairs):
            continue
        a, a_end, b, b_end, errors = pairs.T
        bit = np.uint64(1 << (BITS - 1 - depth))
        above = ~np.uint64((1 << (BITS - depth)) - 1)
        a_mid, b_mid = (np.clip(np.searchsorted(values, (values[x] & above) | bit), x, end)
                        for x, end in ((a, a_end), (b, b_end)))
        same = a == b
        below = np.concatenate([
            np.stack([a, a_mid, b, b_mid, errors], 1), np.stack([a_mid, a_end, b_mid, b_end, errors], 1),
            np.stack([a, a_mid, b_mid, b_end, errors + 1], 1),
            np.stack([a_mid, a_end, b, b_mid, errors + 1], 1)[~same],
        ])
        below = below[(below[:, 4] <= allowed[depth]) & (below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3])]
        if len(below):
            todo.append((depth + 1, below))
    return label


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_DIFFERING_BITS) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints at ``max_bits`` or fewer differing bits.

    ``fingerprints`` has distinct values in column ``fp`` and should be a
    written table. Not every pair is returned: each task gives one link per
    fingerprint to the first of its group, which connects the same documents.
    A trie node with very many fingerprints is dealt out in parts, each pair of
    parts to its own task.
    """
    widths = _blocks(max_bits)
    starts = [sum(widths[:i]) for i in range(len(widths))]
    n = fingerprints.count()
    depth = min(widths[-1], max(0, math.ceil(math.log2(max(1, n) / NODE_FINGERPRINTS))))
    most = max(NODE_MAX, 4 * n >> depth)
    turned = F.explode(F.array(*[
        F.struct(F.lit(i).alias("start"), (F.shiftleft("fp", s).bitwiseOR(F.shiftrightunsigned("fp", BITS - s))
                                           if s else F.col("fp")).alias("turned"))
        for i, s in enumerate(starts)])).alias("t")
    top = F.shiftrightunsigned("t.turned", BITS - depth) if depth else F.lit(0).cast("long")
    leaves = fingerprints.select(turned).select("t.start", top.alias("node"), "t.turned")
    # At most 2^depth nodes per starting block, and depth is at most a block's width.
    parts = (leaves.groupBy("start", "node").count()
             .select("start", "node", F.ceil(F.col("count") / most).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("turned"), "parts").cast("int")
    dealt = (leaves.join(F.broadcast(parts), ["start", "node"])
             .withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("start", "node", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"),
                     "turned"))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(group["turned"].to_numpy().view(np.uint64))
        start = int(group["start"].iloc[0])
        order = widths[start:] + widths[:start]
        label = group_by_trie(values, depth, order)
        linked = np.flatnonzero(label != np.arange(len(values)))
        back = np.uint64(starts[start])
        if back:
            values = (values >> back) | (values << (np.uint64(BITS) - back))
        return pd.DataFrame({"a": values[linked].view(np.int64), "b": values[label[linked]].view(np.int64)})

    return dealt.groupBy("start", "node", "one", "two").applyInPandas(link, "a long, b long")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    max_bits: int = MAX_DIFFERING_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id``, one row per row of ``documents``.

    ``component_id`` is the smallest id among all documents reachable over
    links of ``max_bits`` or fewer differing bits, the document's own included.
    Null, empty and blank texts have fingerprint 0 and are linked like others.
    Rows repeated under one id give repeated rows; a null id belongs to the
    component of its text but never names it. An empty table gives no rows.
    """
    prints = materialize(documents.select(F.col(id_col).alias("doc_id"), simhash(F.col(text_col)).alias("fp")))
    distinct = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")))
    roots = connected_components(fingerprint_links(distinct.select("fp"), max_bits))
    grouped = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "root", F.coalesce("root", "fp"))
    lowest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count("*").alias("prints"))
    # A fingerprint of one document without links is its own component and needs no lookup.
    shared = materialize(grouped.join(lowest, "root").where("copies > 1 or prints > 1").select("fp", "component_id"))
    return (prints.join(broadcast_within(shared, 16), "fp", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                    F.coalesce("component_id", "doc_id").alias("component_id")))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document in ``folder``."""
    return near_duplicates(read_corpus(spark, folder, "documents"))


def keep_one_of_each(documents: DataFrame, max_bits: int = MAX_DIFFERING_BITS) -> DataFrame:
    """``documents`` with only the smallest id of each near-duplicate component; all columns are kept.

    Rows repeated under one id count as one document, of which one row stays,
    if their texts are near duplicates; other texts under the same id are
    documents of their own. Rows without an id cannot be named as copies and
    all stay.
    """
    key = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("digest")))
    groups = materialize(near_duplicates(documents.select(key.alias("key"), "text"), "key", max_bits=max_bits)
                         .where("doc_id is not null"))
    named = groups.select(F.col("doc_id.doc_id").alias("id"), "doc_id.digest",
                          (F.col("doc_id") != F.col("component_id")).alias("copy"))
    copies = named.where("copy").select("id", "digest").distinct()
    repeated = materialize(named.where("not copy").groupBy("id", "digest").count().where("count > 1")
                           .select("id", "digest"))

    def matched(keys: DataFrame, how: str) -> DataFrame:
        keys = broadcast_within(keys, 16)
        same = (documents["doc_id"] == keys["id"]) & (F.xxhash64(documents["text"]) == keys["digest"])
        return documents.join(keys, same, how)

    if repeated.isEmpty():
        return matched(materialize(copies), "left_anti")
    return matched(materialize(copies.unionByName(repeated)), "left_anti").unionByName(
        matched(repeated, "left_semi").dropDuplicates(["doc_id", "text"]))
