"""Cell populations per stored file: mixture-based thresholds, principal components and k-means clusters.

Each method touches the cell table in Spark passes (binned counts, moments,
distance assignment with per-cluster sums); only bounded per-file summaries go
through pandas in a task.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platelens.functions import fits
from platelens.functions.columns import channel_columns, qcol
from platelens.functions.joins import broadcast_if_small, deal_groups, materialize, small_table
from platelens.operators.cells import distinct_cells
from platelens.operators.profiles import sample_cells_per_well

cloudpickle.register_pickle_by_value(fits)

# Width of the bins of natural logs. Against the least standard deviation of a component (0.05) it changes the
# mean log-likelihood per value by less than 0.0001 (half the variance of a bin's values over that of a component).
LOG_STEP = 0.002


def _log_mixtures(cell_data: DataFrame) -> DataFrame:
    """Components and threshold per file and channel, fitted to the natural logs of all values above 0.

    One pass sums the logs per bin; the bins of a file and channel are as many
    as its logs span, whatever the number of cells, so one task fits them.
    """
    channels = channel_columns(cell_data)
    cells = distinct_cells(cell_data.select("file_id", "line_no", *[qcol(c) for c in channels]))
    entries = F.array(*[F.struct(F.lit(c.lower()).alias("channel"), F.when(qcol(c) > 0, F.ln(qcol(c))).alias("log"))
                        for c in channels])
    logs = (cells.select("file_id", F.explode(entries).alias("_e")).select("file_id", "_e.channel", "_e.log")
            .where(F.abs("log") < float("inf")))
    bins = logs.groupBy("file_id", "channel", F.floor(F.col("log") / LOG_STEP).alias("_bin")).agg(
        F.count("*").alias("n"), F.sum("log").alias("sum"), F.min("log").alias("low"), F.max("log").alias("high"))
    schema = ("file_id long, channel string, n long, weight_dim double, weight_bright double, mean_dim double, "
              "mean_bright double, sd_dim double, sd_bright double, log_threshold double, threshold double")
    return deal_groups(bins, ["file_id", "channel"]).groupBy("file_id", "channel").agg(
        F.collect_list("n").alias("counts"), F.collect_list("sum").alias("sums"), F.min("low").alias("low"),
        F.max("high").alias("high")).mapInPandas(fits.mixture_components, schema)


def channel_mixture_components(cell_data: DataFrame) -> DataFrame:
    """Per file and channel with a value above 0: the two normal densities that its log intensities mix.

    Null, zero, negative and non-finite values are left out. Parameters are null
    with fewer than two distinct logs.
    """
    return _log_mixtures(cell_data).drop("log_threshold", "threshold")


def gate_mixture_threshold(cell_data: DataFrame) -> DataFrame:
    """The components of ``channel_mixture_components`` with the intensity that splits dim from bright cells."""
    return _log_mixtures(cell_data)


def _present(cell_data: DataFrame, channels: list[str]) -> DataFrame:
    """Per file: standardisation moments of every channel it has (a channel with any non-null value)."""
    aggs = []
    for c in channels:
        aggs += [F.count(qcol(c)).alias(f"_n_{c}"), F.avg(qcol(c)).alias(f"_m_{c}"),
                 F.stddev_pop(qcol(c)).alias(f"_s_{c}")]
    return cell_data.groupBy("file_id").agg(*aggs)


def _z(c: str) -> Column:
    """A channel value standardised with its file's moments (0 spread gives 0)."""
    s = F.col(f"_s_{c}")
    return F.when(s > 0, (qcol(c) - F.col(f"_m_{c}")) / s).otherwise(F.lit(0.0))


def _complete(c_list: list[str]) -> Column:
    """A cell has every channel its file has."""
    ok = F.lit(True)
    for c in c_list:
        ok = ok & ((F.col(f"_n_{c}") == 0) | qcol(c).isNotNull())
    return ok


def cell_pca_embedding(cell_data: DataFrame, k: int = 2) -> DataFrame:
    """Each cell's coordinates on its file's leading ``k`` principal components of standardised channels.

    Moments come from one pass (sums of standardised products per file),
    the axes from a small eigen-decomposition per file, and the projection
    is a built-in expression per cell. Cells missing one of their file's
    channels are left out.
    """
    channels = channel_columns(cell_data)
    cells = distinct_cells(cell_data.select("file_id", "line_no", "well", *[qcol(c) for c in channels]))
    moments = small_table(_present(cells, channels))
    z = cells.join(moments, "file_id").where(_complete(channels))
    pairs = list(combinations_with_replacement(channels, 2))
    prods = z.groupBy("file_id").agg(F.count(F.lit(1)).alias("_rows"), *[
        F.avg(F.when(F.col(f"_n_{a}") > 0, _z(a) * _z(b))).alias(f"_p_{a}_{b}") for a, b in pairs])
    present = F.filter(F.array(*[F.when(F.col(f"_n_{c}") > 0, F.lit(c)) for c in channels]), lambda x: x.isNotNull())
    corr_entries = []
    for a in channels:
        for b in channels:
            x, y = (a, b) if channels.index(a) <= channels.index(b) else (b, a)
            corr_entries.append(F.when((F.col(f"_n_{a}") > 0) & (F.col(f"_n_{b}") > 0),
                                       F.coalesce(F.col(f"_p_{x}_{y}"), F.lit(0.0))))
    stats = prods.join(moments, "file_id").where(F.col("_rows") > 1).select(
        "file_id", present.alias("channels"),
        F.filter(F.array(*corr_entries), lambda v: v.isNotNull()).alias("corr"), F.lit(k).alias("k"))
    axes_schema = "file_id long, component int, channels array<string>, loadings array<double>, explained double"
    axes = stats.groupBy("file_id").applyInPandas(fits.principal_axes, axes_schema)
    loading = F.map_from_arrays("channels", "loadings")
    wide = axes.groupBy("file_id").agg(
        *[F.max(F.when(F.col("component") == i + 1, F.lit(1))).alias(f"_has{i + 1}") for i in range(k)],
        *[F.max(F.when(F.col("component") == i + 1, F.try_element_at(loading, F.lit(c)))).alias(f"_l{i + 1}_{c}")
          for i in range(k) for c in channels])
    scored = z.join(broadcast_if_small(materialize(wide), bound=moments), "file_id")
    coords = []
    for i in range(k):
        total = F.lit(0.0)
        for c in channels:
            total = total + F.coalesce(F.col(f"_l{i + 1}_{c}"), F.lit(0.0)) * _z(c)
        coords.append(F.when(F.col(f"_has{i + 1}").isNotNull(), total).alias(f"pc{i + 1}"))
    return scored.select("file_id", "line_no", "well", *coords)


# Cells per file whose clusters the start centres come from.
START_CELLS = 10_000


def cell_clusters_kmeans(cell_data: DataFrame, k: int = 4, seed: int = 7, tolerance: float = 1e-6) -> DataFrame:
    """Each cell's k-means cluster within its file on standardised channels, with the cluster's centre.

    Lloyd's algorithm runs as Spark passes. Centres are one wide row per file
    (``k`` times channels columns), so the distance to every centre and the
    nearest one are plain arithmetic columns in generated code. Every round
    averages the assigned cells per cluster; the small centre table is
    written each round so the plan does not grow. A file leaves the rounds when
    the summed squares of its centres' moves, in standard deviations, are at most
    ``tolerance``; further rounds would change the cluster of hardly any cell.
    Whenever half of the files have left, the cells of the others are written
    apart, so that later rounds read no more than they need.
    Start centres are those that a sample of at most ``START_CELLS`` cells per
    file settles on, so that few passes over all cells remain. ``centre`` is the
    cluster's mean in original units.
    """
    channels = channel_columns(cell_data)
    m = len(channels)
    # The input is de-duplicated once and written; every round then reads the written copy.
    cells = cell_data.select("file_id", "line_no", "well", *[qcol(c) for c in channels]).distinct()
    moments = small_table(_present(cells, channels))
    feats = [F.when(F.col(f"_n_{c}") > 0, _z(c)).otherwise(F.lit(0.0)).alias(f"_x{i}") for i, c in enumerate(channels)]
    z = materialize(cells.join(moments, "file_id").where(_complete(channels))
                    .select("file_id", "line_no", "well", *[qcol(c) for c in channels], *feats,
                            F.xxhash64(F.lit(seed), "file_id", "line_no").alias("_key")))
    xs = [f"_x{i}" for i in range(m)]
    sample = sample_cells_per_well(z.withColumn("well", F.lit("")), k=START_CELLS, seed=seed, lines_distinct=True)
    starts = (deal_groups(sample.select("file_id", "_key", "line_no", *xs), ["file_id"]).groupBy("file_id")
              .applyInPandas(lambda cells: fits.settled_centres(cells, xs, k),
                             ", ".join(["file_id long", "cluster int", *[f"{x} double" for x in xs]])))

    def wide(long: DataFrame) -> DataFrame:
        """Centres per file as columns ``_c<j>_<i>`` (null for an empty cluster)."""
        return long.groupBy("file_id").agg(*[
            F.max(F.when(F.col("cluster") == j, F.col(x))).alias(f"_c{j}_{i}") for j in range(k) for i, x in enumerate(xs)])

    def assign(points: DataFrame, centres: DataFrame) -> DataFrame:
        joined = points.join(broadcast_if_small(centres, bound=moments), "file_id")
        dists = []
        for j in range(k):
            d = F.lit(0.0)
            for i, x in enumerate(xs):
                diff = F.col(x) - F.col(f"_c{j}_{i}")
                d = d + diff * diff
            dists.append(F.struct(F.coalesce(d, F.lit(float("inf"))).alias("distance"), F.lit(j).alias("cluster")))
        # Every distance stands in the expression once, which keeps the generated code small enough to be compiled.
        nearest = F.least(*dists) if k > 1 else dists[0]
        return joined.withColumn("cluster", nearest["cluster"])

    centres = materialize(wide(starts).withColumn("_shift", F.lit(float("inf"))))
    points, n_files = z, centres.count()
    while n_moving := (moving := centres.where(F.col("_shift") > tolerance)).count():
        if 2 * n_moving <= n_files:
            points, n_files = materialize(points.select("file_id", *xs).join(
                broadcast_if_small(moving.select("file_id"), bound=moments), "file_id", "left_semi")), n_moving
        moved = assign(points, moving.drop("_shift")).groupBy("file_id", "cluster").agg(*[F.avg(x).alias(x) for x in xs])
        updated = wide(moved)
        names = [f"_c{j}_{i}" for j in range(k) for i in range(m)]
        shift = F.lit(0.0)
        for name in names:
            diff = F.coalesce(updated[name] - centres[name], F.lit(0.0))
            shift = shift + diff * diff
        centres = materialize(centres.join(updated, "file_id", "left").select(
            centres["file_id"], *[F.coalesce(updated[name], centres[name]).alias(name) for name in names],
            shift.alias("_shift")))
    centres = centres.drop("_shift")
    final = assign(z, centres).select("file_id", "line_no", "well", "cluster", *[qcol(c) for c in channels])
    means = final.groupBy("file_id", "cluster").agg(*[F.avg(qcol(c)).alias(c) for c in channels])
    centre_map = means.select("file_id", "cluster", F.map_from_entries(F.filter(F.array(*[
        F.struct(F.lit(c.lower()).alias("k"), F.col(c).alias("v")) for c in channels]),
        lambda e: e["v"].isNotNull())).alias("centre"))
    return final.select("file_id", "line_no", "well", "cluster").join(
        small_table(centre_map), ["file_id", "cluster"]).select(
        "file_id", "line_no", "well", "cluster", "centre")
