"""Stored files that largely hold the same measurements, found without comparing every pair of files.

A measurement is a cell's well, site, number and channel values. Two files
overlap when the smaller one shares at least ``min_share`` of its distinct
measurements with the other. Three facts keep the work near to the size of the
result:

- Files with exactly the same measurements are one class and are compared once.
- A measurement found in one class only can join nothing, and most are.
- If the smaller class has ``n`` measurements and needs ``k`` common ones, any
  ``n - k + 1`` of its measurements hold a common one. The rarest are taken, so
  that a measurement found in every file brings hardly any classes together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platelens.functions.columns import channel_columns, qcol
from platelens.functions.joins import broadcast_if_small, materialize

# Groups that a class's measurements of one frequency are dealt to, to take the rarest without sorting them.
PREFIX_SLICES = 256
TOKEN = ["one", "two"]


def measurement_tokens(cell_data: DataFrame) -> DataFrame:
    """Distinct measurements per file as ``file_id, one, two``, two halves of a 128-bit hash.

    The hash skips nulls, so which values are missing is hashed as well.
    """
    parts = ["well", "site", "cell", *channel_columns(cell_data)]
    missing = F.concat(*[F.when(qcol(c).isNull(), "1").otherwise("0") for c in parts])
    values = [missing, *[qcol(c) for c in parts]]
    return cell_data.select("file_id", F.xxhash64(*values).alias("one"),
                            F.xxhash64(F.lit("second"), *values).alias("two")).distinct()


def _fewest_needed(n: Column, min_share: float) -> Column:
    """A number of common measurements that every pair of the wanted share reaches."""
    return F.greatest(F.lit(1), F.floor(n * F.lit(min_share))).cast("long")


def _rarest(shared: DataFrame, classes: DataFrame, min_share: float) -> DataFrame:
    """Of each class's shared measurements, enough of the rarest ones to hold one that any partner has.

    Measurements are taken by whole slices of equal frequency, so only counts per slice are sorted.
    """
    sliced = shared.withColumn("slice", F.pmod("one", F.lit(PREFIX_SLICES)))
    counts = sliced.groupBy("file_id", "frequency", "slice").agg(F.count("*").alias("c"))
    so_far = Window.partitionBy("file_id").orderBy("frequency", "slice")
    whole = Window.partitionBy("file_id")
    before = F.coalesce(F.sum("c").over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    taken = (counts.join(classes.select("file_id", "n"), "file_id")
             .select("file_id", "frequency", "slice", "n", before.alias("before"), F.sum("c").over(whole).alias("all"))
             .where(F.col("before") < F.col("all") - _fewest_needed(F.col("n"), min_share) + 1))
    return sliced.join(taken.select("file_id", "frequency", "slice"), ["file_id", "frequency", "slice"], "left_semi")


def overlapping_files(cell_data: DataFrame, stored_files: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Pairs of files with at least ``min_share`` of the smaller one's distinct measurements in common.

    Columns: ``file_a`` < ``file_b``, ``n_shared``, ``share`` and ``same_bytes``,
    which says whether both have the same stored hash (null if one is not stored).
    Equal measurements of a file count once, nulls equal nulls, and the order of
    lines plays no part.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    tokens = materialize(measurement_tokens(cell_data))
    files = materialize(tokens.groupBy("file_id").agg(
        F.count("*").alias("n"), F.bit_xor("one").alias("_x"), F.bit_xor("two").alias("_y"),
        F.sum(F.shiftright("one", 20)).alias("_s")))
    signature = ["n", "_x", "_y", "_s"]
    first = broadcast_if_small(files.groupBy(*signature).agg(F.min("file_id").alias("class")), bound=files)
    members = materialize(files.join(first, signature).select("file_id", "n", "class"))
    classes = members.where("file_id = class").select("file_id", "n")

    own = tokens.join(broadcast_if_small(classes.select("file_id"), bound=members), "file_id", "left_semi")
    frequent = own.groupBy(*TOKEN).agg(F.count("*").alias("frequency")).where("frequency > 1")
    shared = materialize(own.join(frequent, TOKEN))
    sizes = broadcast_if_small(classes, bound=members)
    small = (_rarest(shared, classes, min_share).join(sizes, "file_id")
             .select(*TOKEN, F.col("file_id").alias("small"), F.col("n").alias("n_small")))
    large = shared.join(sizes, "file_id").select(*TOKEN, F.col("file_id").alias("large"), F.col("n").alias("n_large"))
    smaller = (F.col("n_small") < F.col("n_large")) | (
        (F.col("n_small") == F.col("n_large")) & (F.col("small") < F.col("large")))
    candidates = materialize(small.join(large, TOKEN).where(smaller).select("small", "large", "n_small").distinct())

    ours = shared.select(*TOKEN, F.col("file_id").alias("small")).join(broadcast_if_small(candidates), "small")
    theirs = shared.select(*TOKEN, F.col("file_id").alias("large"))
    counted = (ours.join(theirs, [*TOKEN, "large"]).groupBy("small", "large", "n_small").agg(F.count("*").alias("n_shared"))
               .withColumn("share", F.col("n_shared") / F.col("n_small")).where(F.col("share") >= min_share))

    left = members.select(F.col("class").alias("small"), F.col("file_id").alias("left"))
    right = members.select(F.col("class").alias("large"), F.col("file_id").alias("right"))
    between = counted.join(left, "small").join(right, "large").select("left", "right", "n_shared", "share")
    within = (members.select("class", "n", F.col("file_id").alias("left"))
              .join(members.select("class", F.col("file_id").alias("right")), "class").where("left < right")
              .select("left", "right", F.col("n").alias("n_shared"), F.lit(1.0).alias("share")))
    pairs = between.unionByName(within).select(F.least("left", "right").alias("file_a"),
                                               F.greatest("left", "right").alias("file_b"), "n_shared", "share")
    hashes = broadcast_if_small(stored_files.select("file_id", "sha256"))
    return (pairs.join(hashes.select(F.col("file_id").alias("file_a"), F.col("sha256").alias("_a")), "file_a", "left")
            .join(hashes.select(F.col("file_id").alias("file_b"), F.col("sha256").alias("_b")), "file_b", "left")
            .select("file_a", "file_b", "n_shared", "share", (F.col("_a") == F.col("_b")).alias("same_bytes")))
