"""From raw documents to a training mix, in stages that each read what the one before has written.

``STAGES`` names the stages in order. Each takes (spark, documents, folder of
tables) and returns a table; all but the last return documents. ``run`` applies
them to the ``documents`` table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platelens.functions.joins import materialize
from platelens.llm.decontaminate import benchmark_hits, is_contaminated
from platelens.llm.mixing import mix_sources
from platelens.llm.private import mask_private
from platelens.llm.quality import ACCEPTED_SCORE, quality_model
from platelens.llm.simhash import keep_one_of_each
from platelens.llm.tables import read_corpus


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject; the rules are learned from the folder's ``labels``."""
    model = quality_model(docs, read_corpus(spark, folder, "labels"))
    return docs.where(model.score_text(F.col("text")) >= ACCEPTED_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a telling share."""
    hits = benchmark_hits(docs, read_corpus(spark, folder, "benchmark"))
    return hits.where(~is_contaminated(F.col("benchmark_hits"))).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and credentials in the texts by the names of their kinds."""
    masked = mask_private(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """When to read which document in training, with small sources raised."""
    return mix_sources(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``; stages are written to the checkpoint folder."""
    docs = read_corpus(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
