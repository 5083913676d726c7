"""Plate layouts: labels for rows, columns and wells, bound by grid position.

A layout's lists bind by position in the plate's sorted axes, row-major for
wells, so one layout fits any plate of that shape. A blank (empty string)
label falls back to its default; a label of spaces is kept as is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Leading or trailing white space of any kind, Unicode included.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def trim_space(label: Column) -> Column:
    """A label trimmed of white space at both ends, Unicode spaces included."""
    return F.regexp_replace(label, _EDGE_SPACE, "")


def _label(labels: Column, index: Column, default: Column) -> Column:
    return F.coalesce(F.nullif(F.get(labels, index), F.lit("")), default)


def label_grid(links: DataFrame, profile: DataFrame) -> DataFrame:
    """Labels for every grid well of each link.

    ``links`` has ``link_id``, ``file_id`` and the layout's ``row_labels``,
    ``col_labels`` and ``well_labels``; ``profile`` is ``plate_profile``.
    """
    grid = (links.join(profile.select("file_id", "plate_rows", "plate_cols"), "file_id")
            .select("link_id", "row_labels", "col_labels", "well_labels", "plate_cols",
                    F.posexplode("plate_rows").alias("_i", "plate_row"))
            .select("link_id", "row_labels", "col_labels", "well_labels", "_i", "plate_row",
                    F.size("plate_cols").alias("_n_cols"), F.posexplode("plate_cols").alias("_j", "plate_col")))
    row_label = _label(F.col("row_labels"), F.col("_i"), F.col("plate_row"))
    col_label = _label(F.col("col_labels"), F.col("_j"), F.col("plate_col"))
    labelled = grid.select("link_id", "plate_row", "plate_col", "well_labels", "_i", "_j", "_n_cols",
                           row_label.alias("row_label"), col_label.alias("col_label"))
    well_label = _label(F.col("well_labels"), F.col("_i") * F.col("_n_cols") + F.col("_j"),
                        F.concat_ws("_", F.col("row_label"), F.col("col_label")))
    return labelled.select("link_id", "plate_row", "plate_col", "row_label", "col_label", well_label.alias("well_label"))


def links_with_layouts(job_files: DataFrame, jobs: DataFrame, layouts: DataFrame) -> DataFrame:
    """Links whose job has a layout found in ``layouts``, with that layout's label lists."""
    return (job_files.select("link_id", "job_id", "file_id")
            .join(jobs.select("job_id", "layout_id"), "job_id")
            .join(layouts.select("layout_id", "row_labels", "col_labels", "well_labels"), "layout_id"))


def resolve_labels(job_files: DataFrame, jobs: DataFrame, layouts: DataFrame, profile: DataFrame) -> DataFrame:
    """Row, column and well labels for each job file's grid wells from its job's layout."""
    return label_grid(links_with_layouts(job_files, jobs, layouts), profile)


def annotate_wells(summary: DataFrame, labels: DataFrame) -> DataFrame:
    """Well summaries with their resolved labels attached (null without a layout); raw axes stay."""
    return summary.join(labels, ["link_id", "plate_row", "plate_col"], "left")


def matching_layouts(job_files: DataFrame, jobs: DataFrame, layouts: DataFrame, profile: DataFrame) -> DataFrame:
    """For every job file, the layouts of its plate's shape that its job's owner owns or that are public."""
    links = (job_files.select("link_id", "job_id", "file_id")
             .join(jobs.select("job_id", F.col("owner_id").alias("_job_owner")), "job_id")
             .join(profile.select("file_id", "n_rows", "n_cols"), "file_id"))
    lay = layouts.select("layout_id", F.col("owner_id").alias("_layout_owner"), "public", "row_count", "col_count")
    cond = ((links["n_rows"] == lay["row_count"]) & (links["n_cols"] == lay["col_count"])
            & (lay["public"] | F.coalesce(lay["_layout_owner"] == links["_job_owner"], F.lit(False))))
    return links.join(lay, cond).select("link_id", "layout_id")


def dedupe_layouts(uploads: DataFrame, layouts: DataFrame) -> DataFrame:
    """Each uploaded layout mapped to the lowest stored layout with equal name, shape and labels that the uploader may use."""
    u = (uploads.where(F.col("row_labels").isNotNull())
         .select("upload_id", F.col("owner_id").alias("_u_owner"), "layout_name",
                 F.col("row_labels").alias("_u_rows"), F.col("col_labels").alias("_u_cols"),
                 F.col("well_labels").alias("_u_wells"))
         .dropDuplicates(["upload_id"]))
    lay = layouts.select("layout_id", "name", F.col("owner_id").alias("_l_owner"), "public", "row_count",
                         "col_count", "row_labels", "col_labels", "well_labels")
    cond = ((u["layout_name"] == lay["name"]) & (F.size(u["_u_rows"]) == lay["row_count"])
            & (F.size(u["_u_cols"]) == lay["col_count"]) & (u["_u_rows"] == lay["row_labels"])
            & (u["_u_cols"] == lay["col_labels"]) & (u["_u_wells"] == lay["well_labels"])
            & (lay["public"] | F.coalesce(lay["_l_owner"] == u["_u_owner"], F.lit(False))))
    return u.join(lay, cond, "left").groupBy("upload_id").agg(F.min("layout_id").alias("layout_id"))


def layout_label_audit(layouts: DataFrame) -> DataFrame:
    """Per layout: whether each label list fits the declared shape, and counts of blank and padded labels."""
    lists = [F.col("row_labels"), F.col("col_labels"), F.col("well_labels")]
    blank = sum((F.size(F.filter(a, lambda x: x == "")) for a in lists), F.lit(0))
    padded = sum((F.size(F.filter(a, lambda x: x != trim_space(x))) for a in lists), F.lit(0))
    return layouts.select(
        "layout_id",
        (F.size("row_labels") == F.col("row_count")).alias("rows_ok"),
        (F.size("col_labels") == F.col("col_count")).alias("cols_ok"),
        (F.size("well_labels") == F.col("row_count") * F.col("col_count")).alias("wells_ok"),
        blank.cast("long").alias("n_blank"), padded.cast("long").alias("n_padded"))


def layout_usage(layouts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per layout: jobs using it, their distinct owners and the latest job creation time."""
    used = jobs.groupBy("layout_id").agg(F.count(F.lit(1)).alias("n_jobs"),
                                         F.countDistinct("owner_id").alias("n_owners"),
                                         F.max("created_at").alias("last_used_at"))
    return (layouts.select("layout_id").join(used, "layout_id", "left")
            .select("layout_id", F.coalesce("n_jobs", F.lit(0)).alias("n_jobs"),
                    F.coalesce("n_owners", F.lit(0)).alias("n_owners"), "last_used_at"))
