"""How far the intensity distributions of replicate plates lie apart.

The Kolmogorov-Smirnov distance of two files is the largest difference of their
running shares over all values. The values of each file are sent to the requests
it takes part in, once each, and all pairs of a request are compared there, so
what is moved grows with the members and not with their pairs. A request with
very many values is cut into ranges of values that are compared on their own.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platelens.functions import fits
from platelens.functions.columns import channel_columns, qcol
from platelens.functions.joins import broadcast_if_small, deal_groups, materialize, small_table
from platelens.operators.cells import distinct_cells

cloudpickle.register_pickle_by_value(fits)

# Lines of a file whose values are kept together in one row.
CHUNK_LINES = 65_536
# Files that one task compares to all others of a request.
BLOCK_FILES = 64
# Values of a request and channel from which they are cut into ranges of about this many, at most RANGES.
RANGE_VALUES = 4_000_000
RANGES = 256


def _values(cell_data: DataFrame, files: DataFrame) -> DataFrame:
    """The values of ``files`` per channel, as arrays ``held`` of at most ``CHUNK_LINES``; null and NaN are left out."""
    channels = channel_columns(cell_data)
    cells = distinct_cells(cell_data.select("file_id", "line_no", *[qcol(c) for c in channels]).join(files, "file_id", "left_semi"))
    numbers = [qcol(c).cast("double") for c in channels]
    chunks = cells.groupBy("file_id", F.floor(F.col("line_no") / CHUNK_LINES).alias("_chunk")).agg(
        *[F.collect_list(F.when(~F.isnan(v), v)).alias(f"_v{i}") for i, v in enumerate(numbers)])
    entries = F.array(*[F.struct(F.lit(c.lower()).alias("channel"), F.col(f"_v{i}").alias("held")) for i, c in enumerate(channels)])
    return chunks.select("file_id", F.inline(entries)).where(F.size("held") > 0)


def _ranges(members: DataFrame, values: DataFrame, range_values: int) -> DataFrame:
    """Values ``bounds`` at which a group's values of a channel are cut, for groups with more than ``range_values``."""
    sizes = materialize(values.groupBy("file_id", "channel").agg(F.sum(F.size("held")).alias("n")))
    crowded = materialize(members.join(sizes, "file_id").groupBy("group", "channel").agg(F.sum("n").alias("n"))
                          .where(F.col("n") > range_values))
    steps = [i / RANGES for i in range(1, RANGES)]
    cuts = (members.select("group", "file_id").join(values, "file_id").join(broadcast_if_small(crowded), ["group", "channel"])
            .select("group", "channel", "n", F.explode("held").alias("value"))
            .groupBy("group", "channel", "n").agg(F.percentile_approx("value", steps, 10 * RANGES).alias("cuts")))
    every = F.greatest(F.lit(1), F.floor(F.lit(RANGES * range_values) / F.col("n"))).cast("int")
    return cuts.select("group", "channel", every.alias("every"), "cuts").select(
        "group", "channel", F.array_distinct(F.filter("cuts", lambda _, i: (i + 1) % F.col("every") == 0)).alias("bounds"))


def file_distances(pairs: DataFrame, cell_data: DataFrame, range_values: int = RANGE_VALUES) -> DataFrame:
    """Per pair ``file_a, file_b`` and channel of which both files have values: ``size_a, size_b, distance``.

    ``pairs`` also names the ``comparison_id`` in which files meet; those that meet in several are compared in the
    largest. Null and NaN values are left out; every measured line counts once.
    """
    request = Window.partitionBy("comparison_id")
    met = (pairs.select("comparison_id", "file_a", "file_b").distinct().withColumn("_n", F.count(F.lit(1)).over(request))
           .groupBy("file_a", "file_b").agg(F.max(F.struct("_n", "comparison_id")).alias("_in"))
           .select("file_a", "file_b", "_in.comparison_id"))
    block = F.floor((F.dense_rank().over(request.orderBy("file_a")) - 1) / BLOCK_FILES)
    met = materialize(met.select("file_a", "file_b", F.struct("comparison_id", block.alias("block")).alias("group")))
    others = met.groupBy("group", F.col("file_a").alias("file_id")).agg(F.collect_list("file_b").alias("others"))
    members = materialize(met.select("group", F.explode(F.array("file_a", "file_b")).alias("file_id")).distinct()
                          .join(others, ["group", "file_id"], "left"))

    values = materialize(_values(cell_data, small_table(members.select("file_id").distinct())))
    bounds = small_table(_ranges(members, values, range_values))
    # Each range holds the values between two bounds; those up to its lower bound are only counted.
    last = F.coalesce(F.size("bounds"), F.lit(0))
    low, high = F.get("bounds", F.col("range") - 1), F.get("bounds", F.col("range"))
    whole = F.col("bounds").isNull()
    dealt = (values.join(broadcast_if_small(members), "file_id").join(bounds, ["group", "channel"], "left")
             .withColumn("range", F.explode(F.sequence(F.lit(0), F.when(whole, F.lit(0)).otherwise(last))))
             .select("group", "channel", "range", "file_id", "others", F.size("held").alias("size"),
                     F.when(whole | low.isNull(), F.lit(0)).otherwise(F.size(F.filter("held", lambda v: v <= low))).alias("before"),
                     F.when(whole, F.col("held")).otherwise(F.filter("held", lambda v: (low.isNull() | (v > low)) & (high.isNull() | (v < high))))
                     .alias("held")))
    gaps = deal_groups(dealt, ["group", "channel", "range"]).groupBy("group", "channel", "range").applyInPandas(
        fits.largest_gaps, "file_a long, file_b long, channel string, size_a long, size_b long, gap long")
    return gaps.groupBy("file_a", "file_b", "channel", "size_a", "size_b").agg(
        (F.max("gap") / F.col("size_a") / F.col("size_b")).alias("distance"))


def replicate_intensity_shift(valid: DataFrame, cell_data: DataFrame) -> DataFrame:
    """Per valid request, pair of members and channel: the distance of their values before gating, from 0 to 1.

    ``valid`` is ``replicates.valid_members``. Files that meet in several requests
    are compared once, and two links of one file have distance 0.
    """
    a = valid.select("comparison_id", F.col("link_id").alias("link_a"), F.col("file_id").alias("_a"))
    b = valid.select("comparison_id", F.col("link_id").alias("link_b"), F.col("file_id").alias("_b"))
    links = materialize(a.join(b, "comparison_id").where("link_a < link_b").select(
        "comparison_id", "link_a", "link_b", (F.col("_a") > F.col("_b")).alias("turned"),
        F.least("_a", "_b").alias("file_a"), F.greatest("_a", "_b").alias("file_b")))
    distances = file_distances(links, cell_data)
    return links.join(distances, ["file_a", "file_b"]).select(
        "comparison_id", "link_a", "link_b", "channel", F.when(F.col("turned"), F.col("size_b")).otherwise(F.col("size_a")).alias("n_a"),
        F.when(F.col("turned"), F.col("size_a")).otherwise(F.col("size_b")).alias("n_b"), "distance")
