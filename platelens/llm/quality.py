"""Document quality scores from a sparse ensemble of rules.

Shallow trees are grown on statistics of labelled texts. Every path from a
root to a node is a rule, a conjunction of thresholds. A lasso logistic
regression keeps the few rules that carry weight, and these become one Spark
column expression that scores any table in a single pass.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platelens.functions.joins import materialize
from platelens.llm.columns import once
from platelens.llm.tables import read_corpus

# Labelled rows that the rules are fitted on, taken by the hash of their id.
MAX_TRAINING_ROWS = 20_000
TREES = 16
TREE_DEPTH = 3
LASSO = 0.002
# Documents from this score on are kept.
ACCEPTED_SCORE = 0.3
# The examples are few numbers each, and the fit passes over them hundreds of times.
FIT_PARTITIONS = 2

Rule = tuple[tuple[int, str, float], ...]


def text_statistics(text: Column) -> Column:
    """Numbers that describe a whole text; an empty or null one counts as a single empty word."""
    text = F.coalesce(text, F.lit(""))
    kept = lambda others: F.length(F.regexp_replace(text, others, ""))

    def measure(seen: Column) -> Column:
        chars = F.greatest(F.length(text), F.lit(1))
        return F.array(*[x.cast("double") for x in (
            F.length(text),
            F.length(text) / seen["words"],  # characters per word
            seen["distinct"] / seen["words"],
            F.log1p(seen["distinct"]) / F.log1p(seen["words"]),  # growth of the vocabulary, whatever the length
            seen["letters"] / chars,
            kept(r"[^\p{Lu}]++") / F.greatest(seen["letters"], F.lit(1)),  # upper case
            kept(r"[\p{L}\p{N}\s]++") / chars,  # symbols
            kept(r"[^0-9]++") / chars,
            kept(r"[^.,;:?!]++") / seen["words"],
        )])

    return once(F.split(F.trim(text), r"\s+"), lambda words: once(F.struct(
        F.size(words).alias("words"), F.size(F.array_distinct(words)).alias("distinct"),
        kept(r"[^\p{L}]++").alias("letters")), measure))


def tree_rules(description: str) -> list[Rule]:
    """The path to every node but the root, from a tree model's printed form."""
    rules, path = set(), []
    for line in description.splitlines():
        step = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if "Tree " in line:
            path = []
        elif step:
            indent = len(step[1])
            path = [x for x in path if x[0] < indent] + [(indent, (int(step[2]), step[3], float(step[4])))]
            rules.add(_shortest([x[1] for x in path]))
    return sorted(rules)


def _shortest(conditions: list[tuple[int, str, float]]) -> Rule:
    """Keep the tightest threshold per statistic and direction."""
    tight: dict[tuple[int, str], float] = {}
    for feature, sign, value in conditions:
        pick = min if sign == "<=" else max
        tight[feature, sign] = pick(value, tight.get((feature, sign), value))
    return tuple(sorted((f, s, v) for (f, s), v in tight.items()))


def holds(rule: Rule, statistics: Column) -> Column:
    """Whether all conditions of a rule hold for an array of statistics."""
    out = F.lit(True)
    for feature, sign, value in rule:
        out &= statistics[feature] <= value if sign == "<=" else statistics[feature] > value
    return out


class RuleEnsemble:
    """Weighted rules over text statistics, applied as a column expression."""

    def __init__(self, intercept: float, weights: dict[Rule, float]):
        self.intercept, self.weights = intercept, weights

    def score(self, statistics: Column) -> Column:
        """Probability from 0 to 1 that a text is good."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total += F.when(holds(rule, statistics), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))

    def score_text(self, text: Column) -> Column:
        """Probability from 0 to 1 that a text is good; null counts as empty."""
        return once(text_statistics(text), self.score)


def fit_rules(examples: DataFrame) -> RuleEnsemble:
    """Fit on columns ``statistics`` (array of doubles) and ``label`` (0.0 or 1.0).

    Without examples of both labels there is nothing to tell apart: every text
    then gets the same score, that of the label seen, or 0.5 without any.
    """
    seen = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    if len(seen) < 2:
        return RuleEnsemble({0.0: -5.0, 1.0: 5.0}.get(next(iter(seen), None), 0.0), {})
    trees = RandomForestClassifier(featuresCol="x", numTrees=TREES, maxDepth=TREE_DEPTH, maxBins=64,
                                   featureSubsetStrategy="0.5", seed=7)
    forest = trees.fit(examples.select("label", array_to_vector("statistics").alias("x")))
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return RuleEnsemble(0.0, {})
    fired = F.array(*[holds(r, F.col("statistics")).cast("double") for r in rules])
    lasso = LogisticRegression(featuresCol="x", elasticNetParam=1.0, regParam=LASSO, standardization=False, maxIter=60)
    model = lasso.fit(materialize(examples.select("label", fired.alias("fired"))).coalesce(FIT_PARTITIONS)
                      .select("label", array_to_vector("fired").alias("x")))
    weights = {r: float(w) for r, w in zip(rules, model.coefficients.toArray(), strict=True) if abs(w) > 1e-6}
    return RuleEnsemble(float(model.intercept), weights)


def is_held_out(doc_id: Column) -> Column:
    """Every fifth document by a checksum of its id is never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def quality_model(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> RuleEnsemble:
    """Learn from at most ``max_rows`` labelled documents that are not held out.

    Rows with a null id or label are left out. Only the text is looked at.
    """
    chosen = (labels.select("doc_id", F.col("quality").cast("double").alias("label"))
              .where(F.col("label").isin(0.0, 1.0) & ~is_held_out(F.col("doc_id")))
              .orderBy(F.xxhash64("doc_id"), "label").limit(max_rows))
    texts = documents.select("doc_id", "text")
    examples = (texts.join(F.broadcast(chosen), "doc_id")  # at most max_rows ids
                .select("label", text_statistics(F.col("text")).alias("statistics")))
    return fit_rules(materialize(examples).coalesce(FIT_PARTITIONS))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document in ``folder``, one row per document.

    ``predicted`` is 1 from a score of 0.3 on. Null, empty and very long texts
    are scored by their statistics like others; repeated rows score alike.
    """
    documents = read_corpus(spark, folder, "documents")
    model = quality_model(documents, read_corpus(spark, folder, "labels"))
    scored = documents.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                              model.score_text(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED_SCORE).cast("int"))
