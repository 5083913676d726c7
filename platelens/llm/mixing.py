"""Mix sources by temperature: raise small sources, within a limit on repeats.

Each source's share of all tokens is raised to an exponent from 0 (all sources
equal) to 1 (shares as they are). The exponent is searched for so that the mix
reaches a target entropy as far as no source is read more often than allowed.
The largest source is read once, so every document is in the mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from platelens.functions.joins import materialize
from platelens.llm.tables import broadcast_within, read_corpus

MAX_COPIES = 2.0
# Of the entropy of equal shares.
TARGET_ENTROPY = 0.98
# Documents in a block; each block gives its share to every pass over the source.
BLOCK_DOCUMENTS = 4096
# Exponents tried at once, and how often the bracket is narrowed.
SECTIONS = 32
NARROWINGS = 4
SEED = 17


def count_tokens(text: Column) -> Column:
    """White-space separated words; at least 1, so that every document takes part."""
    return F.greatest(F.size(F.split(F.trim(F.coalesce(text, F.lit(""))), r"\s++")), F.lit(1)).cast("long")


def mixing_exponent(totals: DataFrame, max_copies: float = MAX_COPIES, target_entropy: float = TARGET_ENTROPY) -> float:
    """The exponent for sources with the given ``tokens``.

    Both measures fall as the exponent grows, so the bracket around each
    crossing is cut into equal sections again and again. Only one row per
    tried exponent reaches the driver, however many sources there are.
    """
    sources, most = totals.agg(F.count("*"), F.max("tokens")).first()
    if sources < 2:
        return 1.0
    weight = F.pow(F.col("tokens") / most, F.col("exponent"))

    def last_before(crossed, low: float = 0.0, high: float = 1.0) -> tuple[float, float]:
        for _ in range(NARROWINGS):
            tried = [low + (high - low) * i / SECTIONS for i in range(SECTIONS + 1)]
            rows = (totals.select("tokens", F.explode(F.array(*map(F.lit, tried))).alias("exponent"))
                    .groupBy("exponent")
                    .agg(F.max(weight * most / F.col("tokens")).alias("copies"),
                         F.sum(weight).alias("sum"), F.sum(weight * F.ln(weight)).alias("weighted"))
                    .orderBy("exponent").collect())
            entropy = [(math.log(r["sum"]) - r["weighted"] / r["sum"]) / math.log(sources) for r in rows]
            at = next((i for i, r in enumerate(rows) if crossed(r["copies"], entropy[i])), None)
            if not at:
                return (low, low) if at == 0 else (high, high)
            low, high = tried[at - 1], tried[at]
        return low, high

    # Up to one exponent the repeats exceed the limit; from the other on the mix is too uneven.
    _, allowed = last_before(lambda copies, entropy: copies <= max_copies)
    even, _ = last_before(lambda copies, entropy: entropy < target_entropy)
    return max(allowed, even)


def mix_sources(documents: DataFrame, max_copies: float = MAX_COPIES, target_entropy: float = TARGET_ENTROPY,
                seed: int = SEED) -> DataFrame:
    """``doc_id, source, n_tokens, weight, epoch, mix_block, position``: one row per reading of a document.

    ``weight`` is the source's share of the mix. A source that is to be read
    2.3 times gives every document twice and 0.3 of each block's tokens a third
    time. Reading the rows by ``mix_block`` and ``position`` gives every
    stretch all sources in proportion, each pass in a new order. A null source
    is one of its own, under an empty name; empty texts count one token;
    repeated rows are documents of their own. An empty table gives no rows.
    """
    lengths = materialize(documents.select("doc_id", F.coalesce("source", F.lit("")).alias("source"),
                                           count_tokens(F.col("text")).alias("n_tokens")))
    totals = materialize(lengths.groupBy("source").agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("documents")))
    exponent = mixing_exponent(totals, max_copies, target_entropy)
    most = totals.agg(F.max("tokens")).first()[0] or 1
    share = F.pow(F.col("tokens") / most, F.lit(exponent))
    all_shares = totals.agg(F.sum(share)).first()[0] or 1.0
    plan = totals.select(
        "source", (share / all_shares).alias("weight"),
        F.greatest(share * most / F.col("tokens"), F.lit(1.0)).alias("copies"),
        F.ceil(F.col("documents") / BLOCK_DOCUMENTS).cast("int").alias("blocks"))
    held = F.octet_length("source") + 32
    key = lambda *salt: F.xxhash64(F.lit(seed), *salt, "doc_id")
    placed = (lengths.join(broadcast_within(materialize(plan), held), "source")
              .withColumn("block", F.pmod(key(), "blocks")))
    block = Window.partitionBy("source", "block")
    before = F.sum("n_tokens").over(block.orderBy(key(F.lit("extra")), "doc_id")
                                    .rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n_tokens")
    extra = before < (F.col("copies") - F.floor("copies")) * F.sum("n_tokens").over(block)
    epochs = F.floor("copies").cast("int") + extra.cast("int")
    return (placed.withColumn("epochs", epochs)
            .withColumn("epoch", F.explode(F.sequence(F.lit(1), "epochs")))
            .select("doc_id", "source", "n_tokens", "weight", "epoch",
                    F.pmod(key("epoch"), F.lit(1 << 10)).cast("int").alias("mix_block"),
                    key("epoch", F.lit("order")).alias("position")))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents in ``folder``."""
    return mix_sources(read_corpus(spark, folder, "documents").select("doc_id", "source", "text"))
