"""The catalog of stored files, jobs and layouts: identity, usage, quota and integrity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platelens.functions.columns import utc_date

DEFAULT_QUOTA_GB = 5.0
BYTES_PER_GB = 10 ** 9
DEFAULT_RETIRE_BEFORE = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

def dedupe_files(stored_files: DataFrame) -> DataFrame:
    """Every stored file mapped to the lowest file id with the same content hash, across owners."""
    canonical = stored_files.groupBy("sha256").agg(F.min("file_id").alias("canonical_file_id"))
    return (stored_files.select("file_id", "sha256").join(canonical, "sha256", "left")
            .select("file_id", "sha256", "canonical_file_id",
                    (F.col("file_id") != F.col("canonical_file_id")).alias("is_copy")))


def quota_bytes(quota_gb) -> "F.Column":
    """A quota in decimal GB as whole bytes, 5 GB when unset."""
    return F.floor(F.coalesce(quota_gb, F.lit(DEFAULT_QUOTA_GB)) * F.lit(float(BYTES_PER_GB))).cast("long")


def storage_usage(owners: DataFrame, jobs: DataFrame, job_files: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Per owner: bytes of the distinct stored files their jobs use, against their quota."""
    used_files = (jobs.select("job_id", "owner_id").join(job_files.select("job_id", "file_id"), "job_id")
                  .select("owner_id", "file_id").distinct()
                  .join(stored_files.select("file_id", "size_bytes"), "file_id"))
    used = used_files.groupBy("owner_id").agg(F.sum("size_bytes").cast("long").alias("_used"))
    return (owners.select("owner_id", "quota_gb").join(used, "owner_id", "left")
            .select("owner_id", F.coalesce("_used", F.lit(0)).cast("long").alias("used_bytes"),
                    quota_bytes(F.col("quota_gb")).alias("quota_bytes"))
            .withColumn("over_quota", F.col("used_bytes") > F.col("quota_bytes")))


def unreferenced_assets(jobs: DataFrame, job_files: DataFrame, stored_files: DataFrame, layouts: DataFrame,
                        retire_before: dt.datetime = DEFAULT_RETIRE_BEFORE) -> DataFrame:
    """Files and layouts no surviving job uses once jobs created before ``retire_before`` retire; nothing is deleted."""
    surviving = jobs.where(F.col("created_at") >= F.lit(retire_before))
    kept_files = job_files.join(surviving.select("job_id"), "job_id", "left_semi").select("file_id")
    files = (stored_files.select(F.col("file_id").alias("asset_id"))
             .join(kept_files.withColumnRenamed("file_id", "asset_id"), "asset_id", "left_anti")
             .select(F.lit("file").alias("asset_type"), "asset_id"))
    kept_layouts = surviving.where(F.col("layout_id").isNotNull()).select(F.col("layout_id").alias("asset_id"))
    lays = (layouts.where(~F.col("keep_when_unused")).select(F.col("layout_id").alias("asset_id"))
            .join(kept_layouts, "asset_id", "left_anti")
            .select(F.lit("layout").alias("asset_type"), "asset_id"))
    return files.unionByName(lays)


def catalog_integrity(job_files: DataFrame, jobs: DataFrame, stored_files: DataFrame, cell_data: DataFrame,
                      layouts: DataFrame, comparison_requests: DataFrame) -> DataFrame:
    """Broken references across the catalog and the stored cells, one row per finding."""
    files = stored_files.select("file_id")
    cell_files = cell_data.select("file_id").distinct()

    def finding(kind: str, df: DataFrame, subject: str) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), F.col(subject).cast("long").alias("subject_id"))

    parts = [
        finding("link_missing_file", job_files.join(files, "file_id", "left_anti"), "link_id"),
        finding("link_missing_job", job_files.join(jobs.select("job_id"), "job_id", "left_anti"), "link_id"),
        finding("file_without_cells", files.join(cell_files, "file_id", "left_anti"), "file_id"),
        finding("cells_without_file", cell_files.join(files, "file_id", "left_anti"), "file_id"),
        finding("job_missing_layout", jobs.where(F.col("layout_id").isNotNull())
                .join(layouts.select("layout_id"), "layout_id", "left_anti"), "job_id"),
        finding("request_missing_job", comparison_requests.join(jobs.select("job_id"), "job_id", "left_anti"),
                "comparison_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def _month(ts) -> "F.Column":
    return F.trunc(utc_date(ts), "month")


def owner_activity_monthly(jobs: DataFrame, job_files: DataFrame) -> DataFrame:
    """Per job owner and UTC calendar month: jobs created, their links and the distinct files linked."""
    j = jobs.select("job_id", "owner_id", _month(F.col("created_at")).alias("month"))
    per_job = job_files.groupBy("job_id").agg(F.count(F.lit(1)).alias("_links"))
    counts = (j.join(per_job, "job_id", "left").groupBy("owner_id", "month")
              .agg(F.count(F.lit(1)).alias("n_jobs"), F.coalesce(F.sum("_links"), F.lit(0)).cast("long").alias("n_links")))
    files = (j.join(job_files.select("job_id", "file_id"), "job_id")
             .groupBy("owner_id", "month").agg(F.countDistinct("file_id").alias("n_files")))
    return (counts.join(files, [counts["owner_id"].eqNullSafe(files["owner_id"]), counts["month"] == files["month"]], "left")
            .select(counts["owner_id"], counts["month"], "n_jobs", "n_links",
                    F.coalesce(files["n_files"], F.lit(0)).alias("n_files")))


def storage_growth_monthly(stored_files: DataFrame) -> DataFrame:
    """Per uploader and UTC month: files stored, their bytes, and the running total over that uploader's months."""
    monthly = (stored_files.groupBy("owner_id", _month(F.col("stored_at")).alias("month"))
               .agg(F.count(F.lit(1)).alias("n_files"), F.sum("size_bytes").cast("long").alias("new_bytes")))
    running = Window.partitionBy("owner_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("cum_bytes", F.sum("new_bytes").over(running).cast("long"))


def check_shapes(jobs: DataFrame, job_files: DataFrame, layouts: DataFrame, comparison_requests: DataFrame,
                 profile: DataFrame) -> DataFrame:
    """Jobs with mixed plate shapes or an ill-fitting layout, and requests with mixed shapes or too few members."""
    shaped = job_files.select("link_id", "job_id", "file_id").join(profile.select("file_id", "n_rows", "n_cols"), "file_id")
    in_jobs = shaped.join(jobs.select("job_id", "layout_id"), "job_id")
    mixed = (in_jobs.groupBy("job_id").agg(F.countDistinct("n_rows", "n_cols").alias("_s")).where("_s > 1")
             .select(F.lit("job_mixed_shapes").alias("kind"), F.col("job_id").alias("subject_id")))
    lay = layouts.select("layout_id", "row_count", "col_count")
    misfit = (in_jobs.join(lay, "layout_id")
              .where((F.col("row_count") != F.col("n_rows")) | (F.col("col_count") != F.col("n_cols")))
              .select(F.lit("layout_mismatch").alias("kind"), F.col("job_id").alias("subject_id")).distinct())
    requested = comparison_requests.select("comparison_id", "job_id").distinct()
    existing = requested.join(jobs.select("job_id"), "job_id", "left_semi")
    members = existing.join(shaped.select("job_id", "link_id", "n_rows", "n_cols"), "job_id")
    n_jobs = existing.groupBy("comparison_id").agg(F.countDistinct("job_id").alias("_jobs"))
    n_members = members.groupBy("comparison_id").agg(F.count(F.lit(1)).alias("_members"),
                                                     F.countDistinct("n_rows", "n_cols").alias("_shapes"))
    per_request = (requested.select("comparison_id").distinct().join(n_jobs, "comparison_id", "left")
                   .join(n_members, "comparison_id", "left"))
    small = (per_request.where((F.coalesce("_jobs", F.lit(0)) < 2) | (F.coalesce("_members", F.lit(0)) < 2))
             .select(F.lit("comparison_too_small").alias("kind"), F.col("comparison_id").alias("subject_id")))
    request_mixed = (per_request.where(F.col("_shapes") > 1)
                     .select(F.lit("comparison_mixed_shapes").alias("kind"), F.col("comparison_id").alias("subject_id")))
    return mixed.unionByName(misfit).unionByName(small).unionByName(request_mixed)
