"""Plate-level views and assay quality over well summaries.

Every input here is already one row per grid well, so groups are bounded by
plate size and windows per link are safe.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platelens.functions.columns import channel_columns, percent, qcol, round_half_even
from platelens.functions.joins import small_table
from platelens.operators.cells import distinct_cells
from platelens.operators.layouts import trim_space
from platelens.operators.order_stats import nearest_rank_percentile

METRICS = ("n_cells", "n_positive", "pct_positive")
ROBUST_SCALE = 1.4826


def heatmap_cells(summary: DataFrame, decimals: int = 1) -> DataFrame:
    """Display data per link, metric and well: rounded value, value with zeros masked, and the colour range."""
    long = summary.select("link_id", "plate_row", "plate_col", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in METRICS])).alias("_m"))
    value = round_half_even(F.col("_m.v"), decimals) if decimals is not None else F.col("_m.v")
    rounded = long.select("link_id", F.col("_m.metric").alias("metric"), "plate_row", "plate_col", value.alias("value"))
    per_plate = Window.partitionBy("link_id", "metric")
    return rounded.select(
        "link_id", "metric", "plate_row", "plate_col", "value",
        F.when(F.col("value") != 0, F.col("value")).alias("shown"),
        F.when(F.col("metric") == "pct_positive", F.lit(100.0)).otherwise(F.max("value").over(per_plate)).alias("color_max"))


def heatmap_figures(annotated: DataFrame, compared: DataFrame) -> DataFrame:
    """All that is needed to draw the heatmaps of job files and comparisons, one row per figure and well.

    ``annotated`` holds labelled well summaries, ``compared`` the labelled
    replicate statistics. Values are rounded for display, zeros are not shown,
    percentages and their means are coloured from 0 to 100 and other figures
    up to their largest value. The hover text names the well by its labels, or
    by its plate axes without a layout.
    """
    def figures(wells: DataFrame, subject: str, key: str, titles: dict[str, str]) -> DataFrame:
        metrics = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.lit(t).alias("title"),
                                               F.col(m).cast("double").alias("v")) for m, t in titles.items()]))
        return wells.select(
            F.lit(subject).alias("subject"), F.col(key).alias("subject_id"), "plate_row", "plate_col",
            F.coalesce("row_label", "plate_row").alias("row_label"), F.coalesce("col_label", "plate_col").alias("col_label"),
            F.coalesce("well_label", F.concat_ws("_", "plate_row", "plate_col")).alias("well_label"), metrics.alias("_m"))

    wells = figures(annotated, "job_file", "link_id",
                    {"n_cells": "Count", "n_positive": "Count", "pct_positive": "Percent"}).unionByName(
        figures(compared, "comparison", "comparison_id", {"mean_pct": "Mean percentage", "sd_pct": "Std"}))
    value = F.col("value")
    text = (F.when(value.isNull(), "nan").when(F.col("_m.title") == "Count", value.cast("long").cast("string"))
            .otherwise(F.format_string("%.1f", value)))
    hover = F.concat(F.lit("Row: "), "row_label", F.lit("<br>Col: "), "col_label", F.lit("<br>Cell: "), "well_label",
                     F.lit("<br>"), "_m.title", F.lit(": "), text)
    figure = Window.partitionBy("subject", "subject_id", "_m.metric")
    return wells.withColumn("value", round_half_even(F.col("_m.v"), 1)).select(
        "subject", "subject_id", "_m.metric", "plate_row", "plate_col", "row_label", "col_label", "value",
        F.when(value != 0, value).alias("shown"),
        F.when(F.col("_m.metric").isin("pct_positive", "mean_pct"), 100.0).otherwise(F.max(value).over(figure)).alias("color_max"),
        hover.alias("hover_text"))


def plate_position_scores(summary: DataFrame) -> DataFrame:
    """Percent positive of every well without its row and column effects, and a robust score of what remains.

    Median polish takes the median of each plate row, then of each plate
    column, off the grid until a round lowers the sum of absolute values by
    less than 1%. Each task holds one plate, whose size is bounded. The score
    divides by the scaled median of absolute residuals and is null if that is 0.
    """
    def polish(plate: pd.DataFrame) -> pd.DataFrame:
        grid = plate.pivot(index="plate_row", columns="plate_col", values="pct_positive")
        left = grid.to_numpy(dtype=float, copy=True)
        before, after = np.inf, np.abs(left).sum()
        while after > 0 and before - after >= 0.01 * before or np.isinf(before):
            before = after
            left -= np.median(left, axis=1, keepdims=True)
            left -= np.median(left, axis=0, keepdims=True)
            after = np.abs(left).sum()
        left[np.abs(left) <= 1e-9] = 0.0
        scale = ROBUST_SCALE * np.median(np.abs(left))
        residual = left[grid.index.get_indexer(plate["plate_row"]), grid.columns.get_indexer(plate["plate_col"])]
        return plate.assign(residual=residual, score=residual / scale if scale else None)

    return (summary.select("link_id", "plate_row", "plate_col", "pct_positive").groupBy("link_id")
            .applyInPandas(polish, "link_id long, plate_row string, plate_col string, pct_positive double, "
                                   "residual double, score double"))


def well_summary_rollup(summary: DataFrame) -> DataFrame:
    """Totals per link and plate row, per link and plate column, and per plate, with a pooled percentage."""
    rolled = summary.groupingSets(
        [["link_id", "plate_row"], ["link_id", "plate_col"], ["link_id"]], "link_id", "plate_row", "plate_col"
    ).agg(F.sum("n_cells").cast("long").alias("n_cells"), F.sum("n_positive").cast("long").alias("n_positive"),
          F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 1, "row").when(F.col("_g") == 2, "col").otherwise("plate")
    return rolled.select("link_id", level.alias("level"), "plate_row", "plate_col", "n_cells", "n_positive",
                         percent(F.col("n_positive"), F.col("n_cells")).alias("pct_positive"))


def control_kind(label) -> "F.Column":
    """'pos' or 'neg' for control well labels (trimmed, any case), else null."""
    t = F.lower(trim_space(label))
    return F.when(t == "pos", "pos").when(t == "neg", "neg")


def plate_zprime(annotated: DataFrame) -> DataFrame:
    """Z-prime per link between wells labelled as positive and as negative controls."""
    kinds = annotated.withColumn("_kind", control_kind(F.col("well_label"))).where(F.col("_kind").isNotNull())
    pos, neg = F.col("_kind") == "pos", F.col("_kind") == "neg"
    stats = kinds.groupBy("link_id").agg(
        F.count_if(pos).alias("n_pos"), F.count_if(neg).alias("n_neg"),
        F.avg(F.when(pos, F.col("pct_positive"))).alias("mean_pos"),
        F.avg(F.when(neg, F.col("pct_positive"))).alias("mean_neg"),
        F.stddev_samp(F.when(pos, F.col("pct_positive"))).alias("sd_pos"),
        F.stddev_samp(F.when(neg, F.col("pct_positive"))).alias("sd_neg"))
    ok = (F.col("n_pos") >= 2) & (F.col("n_neg") >= 2) & (F.col("mean_pos") != F.col("mean_neg"))
    z = F.lit(1.0) - F.lit(3.0) * (F.col("sd_pos") + F.col("sd_neg")) / F.abs(F.col("mean_pos") - F.col("mean_neg"))
    return stats.withColumn("z_prime", F.when(ok, z))


def well_zscore_outliers(summary: DataFrame, cutoff: float = 3.0) -> DataFrame:
    """Robust z-score of each well's percentage against its plate's median and median absolute deviation."""
    plate = Window.partitionBy("link_id")
    with_median = summary.withColumn("_median", F.median("pct_positive").over(plate))
    with_mad = with_median.withColumn("_mad", F.median(F.abs(F.col("pct_positive") - F.col("_median"))).over(plate))
    z = F.when(F.col("_mad") != 0, (F.col("pct_positive") - F.col("_median")) / (F.lit(ROBUST_SCALE) * F.col("_mad")))
    return with_mad.select("link_id", "plate_row", "plate_col", "pct_positive", z.alias("robust_z")).withColumn(
        "outlier", F.coalesce(F.abs(F.col("robust_z")) > cutoff, F.lit(False)))


def plate_edge_effect(summary: DataFrame) -> DataFrame:
    """Mean percentage of edge wells (first or last row or column in text order) against interior wells."""
    plate = Window.partitionBy("link_id")
    edge = ((F.col("plate_row") == F.min("plate_row").over(plate)) | (F.col("plate_row") == F.max("plate_row").over(plate))
            | (F.col("plate_col") == F.min("plate_col").over(plate)) | (F.col("plate_col") == F.max("plate_col").over(plate)))
    marked = summary.withColumn("_edge", edge)
    stats = marked.groupBy("link_id").agg(
        F.count_if("_edge").alias("n_edge"), F.count_if(~F.col("_edge")).alias("n_inner"),
        F.avg(F.when(F.col("_edge"), F.col("pct_positive"))).alias("mean_edge"),
        F.avg(F.when(~F.col("_edge"), F.col("pct_positive"))).alias("mean_inner"))
    return stats.withColumn("difference", F.col("mean_edge") - F.col("mean_inner"))


def condition_summary(annotated: DataFrame, job_files: DataFrame) -> DataFrame:
    """Per job and well label: wells, pooled cells and positives, pooled and mean percentage."""
    labelled = annotated.where(F.col("well_label").isNotNull()).join(job_files.select("link_id", "job_id"), "link_id")
    stats = labelled.groupBy("job_id", "well_label").agg(
        F.count(F.lit(1)).alias("n_wells"), F.sum("n_cells").cast("long").alias("n_cells"),
        F.sum("n_positive").cast("long").alias("n_positive"), F.avg("pct_positive").alias("mean_pct"))
    return stats.select("job_id", "well_label", "n_wells", "n_cells", "n_positive",
                        percent(F.col("n_positive"), F.col("n_cells")).alias("pooled_pct"), "mean_pct")


def negative_control_thresholds(labels: DataFrame, job_files: DataFrame, stored_files: DataFrame,
                                cell_data: DataFrame, percentile: int = 99) -> DataFrame:
    """Per link and channel: the nearest-rank percentile of cells in wells labelled as negative controls."""
    neg_wells = (labels.where(control_kind(F.col("well_label")) == "neg")
                 .select("link_id", F.concat("plate_row", "plate_col").alias("well")))
    links = (job_files.select("link_id", "file_id").join(neg_wells, "link_id")
             .join(stored_files.select("file_id", F.transform("channels", F.lower).alias("_channels")), "file_id"))
    channels = channel_columns(cell_data)
    cells = distinct_cells(cell_data.select("file_id", "line_no", "well", *[qcol(c) for c in channels]))
    entries = F.array(*[F.struct(F.lit(c.lower()).alias("channel"), qcol(c).alias("value")) for c in channels])
    values = (cells.join(small_table(links), ["file_id", "well"])
              .select("link_id", "_channels", F.explode(entries).alias("_e"))
              .where(F.array_contains("_channels", F.col("_e.channel")) & F.col("_e.value").isNotNull())
              .select("link_id", F.col("_e.channel").alias("channel"), F.col("_e.value").alias("value")))
    stats = nearest_rank_percentile(values, ["link_id", "channel"], "value", percentile)
    return stats.select("link_id", "channel", "n", F.col("value").alias("threshold"))
