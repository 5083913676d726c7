"""Channel intensity profiles: histograms, summary statistics, quantiles and correlations.

Statistics are computed wide, one aggregate per channel column in a single
grouped pass, and only the small results are turned long. This keeps the
cell table at its original row count through every exchange.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platelens.functions.columns import (channel_columns, pearson_from, pearson_parts, plate_col, plate_row,
                                        qcol)
from platelens.functions.joins import small_table
from platelens.operators.cells import distinct_cells
from platelens.operators.order_stats import exact_median

BINS = 400
DECILES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
SKETCH_ACCURACY = 10000
# Rows from which a well's cells are not brought to one task.
CROWDED_WELL = 100_000


def _explode_channels(df: DataFrame, keys: Sequence[str], channels: Sequence[str], fields: dict) -> DataFrame:
    """Turn per-channel columns ``<field>_<channel>`` into one row per channel."""
    entries = F.array(*[F.struct(F.lit(c.lower()).alias("channel"),
                                 *[F.col(f"{f}_{c}").alias(f) for f in fields]) for c in channels])
    return df.select(*keys, F.explode(entries).alias("_e")).select(*keys, "_e.channel", *[
        F.col(f"_e.{f}").cast(t).alias(f) for f, t in fields.items()])


def _bin(v, top) -> "F.Column":
    """Bin of a value on [0, top] with the top value in the last bin; top 0 puts every value in bin 0."""
    raw = F.floor((v * F.lit(float(BINS))) / top)
    return F.when(v.isNull() | (v < 0), None).when(top == 0, F.lit(0)).otherwise(F.least(raw, F.lit(BINS - 1))).cast("int")


def _histogram(cells: DataFrame, keys: Sequence[str], channels: Sequence[str], maxima: DataFrame | None,
               scalar_max: dict | None = None) -> DataFrame:
    rows = cells if maxima is None else cells.join(small_table(maxima), list(keys))
    entries = []
    for c in channels:
        top = scalar_max[c] if scalar_max is not None else F.col(f"max_{c}")
        entries.append(F.struct(F.lit(c.lower()).alias("channel"), top.alias("max_value"),
                                _bin(qcol(c), top).alias("bin")))
    long = rows.select(*keys, F.explode(F.array(*entries)).alias("_h")).where(F.col("_h.bin").isNotNull())
    return (long.groupBy(*keys, "_h.channel", "_h.max_value", "_h.bin")
            .agg(F.count(F.lit(1)).alias("n")))


def channel_histogram(cell_data: DataFrame) -> DataFrame:
    """Per file and channel: the maximum and a 400-bin histogram of non-negative values, non-empty bins only."""
    channels = channel_columns(cell_data)
    maxima = cell_data.groupBy("file_id").agg(*[F.max(qcol(c)).alias(f"max_{c}") for c in channels])
    cells = distinct_cells(cell_data.select("file_id", "line_no", *[qcol(c) for c in channels]))
    return _histogram(cells, ["file_id"], channels, maxima).select("file_id", "channel", "max_value", "bin", "n")


def pooled_channel_histogram(cell_data: DataFrame) -> DataFrame:
    """Per channel: a 400-bin histogram over all files with the channel's global maximum.

    The maxima are scalar subqueries, evaluated once and inlined as constants.
    """
    channels = channel_columns(cell_data)
    scalar_max = {c: cell_data.select(F.max(qcol(c))).scalar() for c in channels}
    cells = distinct_cells(cell_data.select("file_id", "line_no", *[qcol(c) for c in channels]))
    return _histogram(cells, [], channels, None, scalar_max).select("channel", "max_value", "bin", "n")


def channel_summary_stats(cell_data: DataFrame) -> DataFrame:
    """Per file and channel: count, min, max, mean, sample deviation and exact zeros of the non-null values."""
    channels = channel_columns(cell_data)
    cells = distinct_cells(cell_data.select("file_id", "line_no", *[qcol(c) for c in channels]))
    aggs = []
    for c in channels:
        v = qcol(c)
        aggs += [F.count(v).alias(f"n_{c}"), F.min(v).alias(f"min_value_{c}"), F.max(v).alias(f"max_value_{c}"),
                 F.avg(v).alias(f"mean_value_{c}"), F.stddev_samp(v).alias(f"sd_value_{c}"),
                 F.count_if(v == 0).alias(f"n_zero_{c}")]
    wide = cells.groupBy("file_id").agg(*aggs)
    fields = {"n": "long", "min_value": "double", "max_value": "double", "mean_value": "double",
              "sd_value": "double", "n_zero": "long"}
    return _explode_channels(wide, ["file_id"], channels, fields).where("n > 0")


def well_channel_means(cell_data: DataFrame) -> DataFrame:
    """Per file, well and channel: number of non-null values and their mean."""
    channels = channel_columns(cell_data)
    cells = distinct_cells(cell_data.select("file_id", "line_no", "well", *[qcol(c) for c in channels]))
    aggs = []
    for c in channels:
        aggs += [F.count(qcol(c)).alias(f"n_{c}"), F.avg(qcol(c)).alias(f"mean_value_{c}")]
    wide = cells.groupBy("file_id", "well").agg(*aggs)
    long = _explode_channels(wide, ["file_id", "well"], channels, {"n": "long", "mean_value": "double"})
    return long.where("n > 0").select("file_id", plate_row(F.col("well")).alias("plate_row"),
                                      plate_col(F.col("well")).alias("plate_col"), "channel", "n", "mean_value")


def _long_values(cell_data: DataFrame, keys: Sequence[str]) -> DataFrame:
    channels = channel_columns(cell_data)
    cells = distinct_cells(cell_data.select("file_id", "line_no", *[k for k in keys if k != "file_id"],
                                            *[qcol(c) for c in channels]))
    entries = F.array(*[F.struct(F.lit(c.lower()).alias("channel"), qcol(c).alias("value")) for c in channels])
    return (cells.select(*keys, F.explode(entries).alias("_e"))
            .select(*keys, "_e.channel", "_e.value").where(F.col("value").isNotNull()))


def well_channel_medians(cell_data: DataFrame, crowded_from: int = CROWDED_WELL) -> DataFrame:
    """Per file, well and channel: the exact median of the non-null values (mean of the middle two when even).

    Wells are many and nearly all small, so the cells of a well are brought together and each channel's median
    is taken there. Only wells with ``crowded_from`` rows or more, of which there are few, go through ``exact_median``,
    which needs no group in one place.
    """
    channels, well = channel_columns(cell_data), ["file_id", "well"]
    crowded = small_table(cell_data.groupBy(*well).count().where(F.col("count") >= crowded_from).select(*well))
    cells = distinct_cells(cell_data.select("file_id", "line_no", "well", *[qcol(c) for c in channels]))
    aggs = []
    for c in channels:
        aggs += [F.count(qcol(c)).alias(f"n_{c}"), F.median(qcol(c)).alias(f"median_value_{c}")]
    wide = cells.join(crowded, well, "left_anti").drop("line_no").repartition(*well).groupBy(*well).agg(*aggs)
    medians = _explode_channels(wide, well, channels, {"n": "long", "median_value": "double"}).where("n > 0")
    if not crowded.isEmpty():
        long = _long_values(cell_data.join(crowded, well, "left_semi"), well)
        medians = medians.unionByName(exact_median(long, [*well, "channel"], "value").withColumnRenamed("median", "median_value"))
    return medians.select("file_id", plate_row(F.col("well")).alias("plate_row"),
                          plate_col(F.col("well")).alias("plate_col"), "channel", "n", "median_value")


def channel_quantiles_approx(cell_data: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Approximate deciles of every channel per file from mergeable quantile sketches (rank error n / accuracy)."""
    channels = channel_columns(cell_data)
    cells = distinct_cells(cell_data.select("file_id", "line_no", *[qcol(c) for c in channels]))
    aggs = []
    for c in channels:
        aggs += [F.count(qcol(c)).alias(f"n_{c}"),
                 F.percentile_approx(qcol(c), list(DECILES), accuracy).alias(f"q_{c}")]
    wide = cells.groupBy("file_id").agg(*aggs)
    long = _explode_channels(wide, ["file_id"], channels, {"n": "long", "q": "array<double>"}).where("n > 0")
    return (long.select("file_id", "channel", F.posexplode("q").alias("_i", "value"))
            .select("file_id", "channel", F.round(F.lit(0.1) * (F.col("_i") + 1), 1).alias("q"), "value"))


def well_median_approx(cell_data: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Approximate median per file, well and channel, with the exact count of values."""
    channels = channel_columns(cell_data)
    cells = distinct_cells(cell_data.select("file_id", "line_no", "well", *[qcol(c) for c in channels]))
    aggs = []
    for c in channels:
        aggs += [F.count(qcol(c)).alias(f"n_{c}"),
                 F.percentile_approx(qcol(c), 0.5, accuracy).alias(f"median_value_{c}")]
    wide = cells.groupBy("file_id", "well").agg(*aggs)
    long = _explode_channels(wide, ["file_id", "well"], channels, {"n": "long", "median_value": "double"})
    return long.where("n > 0").select("file_id", plate_row(F.col("well")).alias("plate_row"),
                                      plate_col(F.col("well")).alias("plate_col"), "channel", "n", "median_value")


def distinct_cells_approx(cell_data: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ``(well, site, cell)`` per file with HyperLogLog++ sketches; no exchange of cell rows."""
    key = F.xxhash64("well", "site", "cell")
    return cell_data.groupBy("file_id").agg(F.approx_count_distinct(key, rsd).cast("long").alias("approx_cells"))


def channel_correlation(cell_data: DataFrame) -> DataFrame:
    """Per file and channel pair: cells with both values and their Pearson correlation (null if undefined)."""
    channels = channel_columns(cell_data)
    cells = distinct_cells(cell_data.select("file_id", "line_no", *[qcol(c) for c in channels]))
    pairs = list(combinations(channels, 2))
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = qcol(a).isNotNull() & qcol(b).isNotNull()
        x, y = F.when(both, qcol(a)), F.when(both, qcol(b))
        aggs += [F.count_if(both).alias(f"n_{i}"), *pearson_parts(x, y, str(i))]
    wide = cells.groupBy("file_id").agg(*aggs)
    entries = F.array(*[F.struct(
        F.lit(a.lower()).alias("channel_a"), F.lit(b.lower()).alias("channel_b"), F.col(f"n_{i}").alias("n"),
        pearson_from(F.col(f"n_{i}"), str(i)).alias("pearson_r")) for i, (a, b) in enumerate(pairs)])
    return (wide.select("file_id", F.explode(entries).alias("_p"))
            .select("file_id", "_p.channel_a", "_p.channel_b", F.col("_p.n").cast("long").alias("n"), "_p.pearson_r")
            .where("n > 0"))


def sample_cells_per_well(cell_data: DataFrame, k: int = 50, seed: int = 17, salts: int = 16,
                          lines_distinct: bool = False) -> DataFrame:
    """A uniform sample of ``min(k, m)`` cells from every well with ``m`` cells.

    Each cell gets a stable pseudo-random key from a hash of its line key, so
    a retried task picks the same cells. The ``k`` smallest keys of a well are
    found in two steps: first within ``salts`` hash slices of the well, then
    over the at most ``salts * k`` survivors, so a very large well never sits
    in one task. ``lines_distinct`` says the input already holds one row per line.
    """
    cells = cell_data if lines_distinct else distinct_cells(cell_data)
    keyed = (cells.withColumn("_key", F.xxhash64(F.lit(seed), "file_id", "line_no"))
             .withColumn("_salt", F.pmod(F.xxhash64(F.lit(seed + 1), "line_no"), F.lit(salts))))
    first = Window.partitionBy("file_id", "well", "_salt").orderBy("_key", "line_no")
    local = keyed.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    final = Window.partitionBy("file_id", "well").orderBy("_key", "line_no")
    picked = local.withColumn("_r", F.row_number().over(final)).where(F.col("_r") <= k)
    return picked.select(*cell_data.columns)


def otsu_thresholds(histogram: DataFrame) -> DataFrame:
    """Otsu's threshold per file and channel from its 400-bin histogram.

    For a split ``k`` the classes are bins below ``k`` and the rest; the score
    is ``w0 * w1 * (m0 - m1)^2`` with bin centres ``(b + 0.5) * max / 400``.
    Empty bins add nothing, so the score is constant between non-empty bins
    and only ``k = b + 1`` for non-empty bins ``b`` (and ``k = 1``) can be the
    lowest best split. Windows run over at most 400 rows per channel.
    """
    keys = ["file_id", "channel"]
    h = histogram.where("max_value > 0").withColumn(
        "_centre", (F.col("bin") + 0.5) * F.col("max_value") / F.lit(float(BINS)))
    whole = Window.partitionBy(*keys)
    upto = Window.partitionBy(*keys).orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = (h.withColumn("_N", F.sum("n").over(whole))
         .withColumn("_S", F.sum(F.col("n") * F.col("_centre")).over(whole))
         .withColumn("_c0", F.sum("n").over(upto))
         .withColumn("_s0", F.sum(F.col("n") * F.col("_centre")).over(upto)))
    c0, c1 = F.col("_c0").cast("double"), (F.col("_N") - F.col("_c0")).cast("double")
    w0, w1 = c0 / F.col("_N"), c1 / F.col("_N")
    m0, m1 = F.col("_s0") / c0, (F.col("_S") - F.col("_s0")) / c1
    score = F.when((c0 > 0) & (c1 > 0), w0 * w1 * (m0 - m1) * (m0 - m1)).otherwise(F.lit(0.0))
    candidates = s.where(F.col("bin") <= BINS - 2).select(*keys, "max_value", (F.col("bin") + 1).alias("_k"),
                                                          score.alias("_score"))
    best = candidates.groupBy(*keys, "max_value").agg(F.max(F.struct("_score", (-F.col("_k")).alias("_nk"))).alias("_b"))
    baseline = F.struct(F.lit(0.0).alias("_score"), F.lit(-1).alias("_nk"))
    chosen = best.select(*keys, "max_value", F.greatest(F.col("_b"), baseline).alias("_b"))
    all_keys = histogram.where("max_value > 0").select(*keys, "max_value").distinct()
    return (all_keys.join(chosen, [*keys, "max_value"], "left")
            .select(*keys, F.coalesce(-F.col("_b._nk"), F.lit(1)).cast("int").alias("best_k"))
            .join(all_keys, keys)
            .select(*keys, "best_k", (F.col("best_k") * F.col("max_value") / F.lit(float(BINS))).alias("threshold")))
