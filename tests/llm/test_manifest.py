"""Dataset roots and proofs against a plain hash tree."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from platelens.llm.manifest import add_proofs, fold, record_digest, siblings


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Top of the tree and, per leaf, its siblings from the leaf's level up."""
    nodes, owners, proofs = list(leaves), [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    proofs[leaf] += [nodes[j] for j in run if j != i]
        owners = [[x for i in run for x in owners[i]] for run in runs]
        nodes = [digest(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("sizes", [{"en": 700, None: 9, "": 1, "é": 8, "z": 65}, {"en": 3}, {str(i): 1 + i % 2 for i in range(20)}])
def test_proofs_match_a_plain_tree(spark, sizes):
    rng = random.Random(1)
    rows = [(i, lang, rng.choice([None, "", "Text\n", "é😀", "x" * 5000])) for i, lang in
            enumerate(lang for lang, n in sizes.items() for _ in range(n))]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, lang string, subroot string").repartition(5)
    leaf = record_digest(*[F.col(c) for c in docs.columns])
    spoilt = F.when(F.col("doc_id") % 3 == 0, F.sha2("lang", 256)).otherwise(leaf)
    proven = add_proofs(docs.select("doc_id", "lang", leaf.alias("leaf"), spoilt.alias("received")), "lang", "doc_id")
    got = {r.doc_id: r for r in proven.select("*", siblings(F.col("proof")).alias("path"),
                                              fold(F.col("received"), F.col("proof")).alias("folded")).collect()}
    assert len(got) == len(rows)

    def encode(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    order = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: sorted(r for r in rows if r[1] == lang) for lang in order}
    built = {lang: plain_tree([digest(*map(encode, r)) for r in own]) for lang, own in trees.items()}
    root, above = plain_tree([built[lang][0] for lang in order])
    for lang, upper in zip(order, above, strict=True):
        for row, proof in zip(trees[lang], built[lang][1], strict=True):
            r = got[row[0]]
            assert (r.leaf, r.subroot, r.root) == (digest(*map(encode, row)), built[lang][0], root)
            assert r.path == "".join(proof + upper)
            assert (r.folded == root) == (row[0] % 3 != 0)


def test_repeated_and_missing_rows_have_proofs(spark):
    docs = spark.createDataFrame([(1, "a", "x")] * 30 + [(None, None, None)] * 3 + [(1, "a", "y")],
                                 "doc_id long, lang string, tree string")
    leaves = docs.withColumn("leaf", record_digest(*[F.col(c) for c in docs.columns]))
    proven = add_proofs(leaves, "lang", "doc_id")
    assert proven.columns == [*leaves.columns, "subroot", "root", "proof"]
    assert proven.where(fold(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 34
    assert add_proofs(leaves.limit(0), "lang", "doc_id").count() == 0
