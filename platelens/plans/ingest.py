"""Ingest save requests: validate uploads, match content to stored files, check shapes, labels and quota, store accepted batches.

A batch is one save request. Verdicts are computed first for all uploads,
written once, and the side outputs are derived from that written table, so
the uploads are hashed and parsed once per run.

The store keeps a map from content hash, save request and upload to the ids
handed out for them. It is written before any table, so a run that was cut
short or is repeated finds the same ids, and its anti-joins against the store
write nothing new, however the catalog has grown in between. Contents and
layouts that an earlier run has stored are used again. Cell rows are written
first and the catalog rows (files, layouts, jobs, links) after them. One run at
a time may write to a store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platelens.functions.columns import CELL_KEYS, is_decimal
from platelens.operators.catalog import storage_usage
from platelens.operators.layouts import dedupe_layouts
from platelens.operators.uploads import new_bytes_per_batch, read_cells, upload_sizes, validate_rows
from platelens.sources import storage

# Channel columns that the stored cell table always has; channels of other names are added as they come.
CELL_CHANNELS = ("dapi", "nanog", "gata6", "pax6", "ki67", "edu")
VERDICT_COLUMNS = ["upload_id", "batch_id", "sha256", "duplicate_of", "accepted", "reason"]


def ingest_verdicts(uploads: DataFrame, upload_lines: DataFrame, stored_files: DataFrame, jobs: DataFrame,
                    job_files: DataFrame, owners: DataFrame, sizes: DataFrame | None = None,
                    parsed: DataFrame | None = None, usage: DataFrame | None = None) -> DataFrame:
    """One verdict per upload with its hash, the stored copy it duplicates, and the first failing reason.

    ``sizes`` (``upload_sizes``) and ``parsed`` (``read_cells``) may be passed
    in when they are already materialised; ``usage`` (``storage_usage``) when
    quota must be judged against an earlier snapshot.
    """
    u = uploads.dropDuplicates(["upload_id"])
    sizes = upload_sizes(uploads, upload_lines) if sizes is None else sizes
    parsed = read_cells(uploads, upload_lines) if parsed is None else parsed
    duplicates = stored_files.groupBy("sha256").agg(F.min("file_id").alias("duplicate_of"))
    valid = validate_rows(uploads, upload_lines).select("upload_id", F.col("valid").alias("_good"))
    shapes = (parsed.groupBy("upload_id")
              .agg(F.countDistinct(F.substring("well", 1, 1)).alias("_rows"),
                   F.countDistinct(F.substr(F.col("well"), F.lit(2))).alias("_cols")))
    per_upload = (u.select("upload_id", "batch_id", "owner_id", "row_labels", "col_labels")
                  .join(sizes.select("upload_id", "sha256", "size_bytes"), "upload_id")
                  .join(duplicates, "sha256", "left").join(valid, "upload_id", "left")
                  .join(shapes, "upload_id", "left")
                  .withColumn("_good", F.coalesce("_good", F.lit(False))))
    usage = (storage_usage(owners, jobs, job_files, stored_files) if usage is None else usage) \
        .select("owner_id", "used_bytes", "quota_bytes")
    batches = (per_upload.groupBy("batch_id").agg(
        F.count_if(~F.col("_good")).alias("_n_bad"), F.countDistinct("_rows", "_cols").alias("_n_shapes"),
        F.min("_rows").alias("_b_rows"), F.min("_cols").alias("_b_cols"), F.min("owner_id").alias("_owner"))
        .join(new_bytes_per_batch(sizes, stored_files), "batch_id")
        .join(usage, F.col("_owner") == usage["owner_id"], "left")
        .select("batch_id", "_n_bad", "_n_shapes", "_b_rows", "_b_cols",
                (F.coalesce("used_bytes", F.lit(0)) + F.col("new_bytes")
                 > F.coalesce("quota_bytes", F.lit(5 * 10 ** 9))).alias("_over")))
    judged = per_upload.join(batches, "batch_id")
    misfit = F.col("row_labels").isNotNull() & (
        F.coalesce(F.size("row_labels") != F.col("_b_rows"), F.lit(True))
        | F.coalesce(F.size("col_labels") != F.col("_b_cols"), F.lit(True)))
    reason = (F.when(~F.col("_good"), "bad_file").when(F.col("_n_bad") > 0, "batch_has_bad_file")
              .when(F.col("_n_shapes") > 1, "shape_mismatch").when(misfit, "layout_mismatch")
              .when(F.col("_over"), "over_quota"))
    return judged.select("upload_id", "batch_id", "sha256", "duplicate_of", reason.isNull().alias("accepted"),
                         reason.alias("reason"))


def hand_out_ids(spark: SparkSession, wanted: DataFrame, catalog: DataFrame, path: str) -> DataFrame:
    """Give every ``kind, key`` of ``wanted`` an id for good and return the map kept at ``path``: ``kind, key, id``.

    Keys that the map holds keep their id. A new one gets its ``number`` (a
    positive one, unique per kind) on top of the highest id of its kind in the map and in
    ``catalog`` (``kind, id``), so ids are never given twice and no table has to
    be numbered in one task.
    """
    known = None
    if storage.exists(spark, f"{path}/_SUCCESS"):
        known = spark.read.parquet(path)
        wanted = wanted.join(known, ["kind", "key"], "left_anti")
        catalog = catalog.unionByName(known.select("kind", "id"))
    highest = catalog.groupBy("kind").agg(F.max("id").alias("_highest"))  # one row per kind
    new = wanted.join(F.broadcast(highest), "kind", "left").select(
        "kind", "key", (F.coalesce("_highest", F.lit(0)) + F.col("number")).cast("long").alias("id"))
    if known is None or not wanted.isEmpty():
        new.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _ids(handed_out: DataFrame, kind: str, key: str, key_type: str, name: str) -> DataFrame:
    """The ids of one kind as columns ``key`` and ``name``."""
    return handed_out.where(F.col("kind") == kind).select(F.col("key").cast(key_type).alias(key), F.col("id").alias(name))


def _stored(spark: SparkSession, path: str, like: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the stored table at ``path``; without one, no rows of the type of ``like``."""
    if storage.exists(spark, f"{path}/_SUCCESS"):
        return spark.read.parquet(path).select(columns)
    return like.select(columns).limit(0)


def _stored_thresholds(items, channels) -> "F.Column":
    """Threshold text to store: the typed items joined by ';', or one 0 per channel if any item is blank or not a number."""
    bad = (F.size(items) == 0) | F.exists(items, lambda x: ~F.coalesce(is_decimal(x), F.lit(False)))
    zeros = F.array_join(F.transform(channels, lambda c: F.lit("0")), ";")
    return F.when(bad, zeros).otherwise(F.array_join(items, ";"))


def _append_new(spark: SparkSession, rows: DataFrame, path: str, key: str) -> None:
    """Append rows whose ``key`` the stored table at ``path`` does not hold yet; write nothing if none are new."""
    if storage.exists(spark, f"{path}/_SUCCESS"):
        rows = rows.join(spark.read.parquet(path).select(key), key, "left_anti")
    if not rows.isEmpty():
        rows.write.mode("append").parquet(path)


def ingest_experiments(spark: SparkSession, uploads: DataFrame, upload_lines: DataFrame, stored_files: DataFrame,
                       jobs: DataFrame, job_files: DataFrame, owners: DataFrame, layouts: DataFrame,
                       store_dir: str, channels: tuple[str, ...] = CELL_CHANNELS,
                       usage: DataFrame | None = None) -> DataFrame:
    """Judge every upload and store the accepted batches below ``store_dir``; return the verdicts.

    Stored tables: ``cell_data``, ``stored_files``, ``layouts``, ``jobs`` and
    ``job_files``, with the catalog's columns. Running again on the same
    input stores nothing new.
    """
    run_dir = f"{store_dir}/_runs/{uuid.uuid4().hex}"
    upload_sizes(uploads, upload_lines).write.parquet(f"{run_dir}/sizes")
    read_cells(uploads, upload_lines).write.parquet(f"{run_dir}/parsed")
    all_sizes = spark.read.parquet(f"{run_dir}/sizes")
    parsed = spark.read.parquet(f"{run_dir}/parsed")
    ingest_verdicts(uploads, upload_lines, stored_files, jobs, job_files, owners, all_sizes, parsed, usage) \
        .write.parquet(f"{run_dir}/verdicts")
    verdicts = spark.read.parquet(f"{run_dir}/verdicts")

    u = uploads.dropDuplicates(["upload_id"])
    accepted = verdicts.where("accepted").join(u.drop("batch_id"), "upload_id")
    headers = parsed.select("upload_id", "channels").dropDuplicates(["upload_id"])
    accepted = accepted.join(headers, "upload_id", "left")

    # Files: one per new content hash, defined by the first upload carrying it.
    new_files = (accepted.where(F.col("duplicate_of").isNull())
                 .groupBy("sha256").agg(F.min(F.struct("upload_id", "owner_id", "received_at", "channels")).alias("_f")))

    def wanted(kind: str, key: str, number: str, rows: DataFrame) -> DataFrame:
        return rows.select(F.lit(kind).alias("kind"), F.col(key).cast("string").alias("key"), F.col(number).alias("number"))

    def taken(kind: str, key: str, rows: DataFrame) -> DataFrame:
        return rows.select(F.lit(kind).alias("kind"), F.col(key).cast("long").alias("id"))

    requests = accepted.select("batch_id").distinct()
    handed_out = hand_out_ids(
        spark,
        wanted("file", "sha256", "_f.upload_id", new_files).unionByName(wanted("link", "upload_id", "upload_id", accepted))
        .unionByName(wanted("job", "batch_id", "batch_id", requests))
        .unionByName(wanted("layout", "batch_id", "batch_id", requests)),
        taken("file", "file_id", stored_files).unionByName(taken("link", "link_id", job_files))
        .unionByName(taken("job", "job_id", jobs)).unionByName(taken("layout", "layout_id", layouts)),
        f"{store_dir}/ids")
    files = new_files.join(_ids(handed_out, "file", "sha256", "string", "file_id"), "sha256").select(
        "file_id", F.col("_f.owner_id").alias("owner_id"),
        F.concat(F.lit("uploads/"), F.col("_f.owner_id").cast("string"), F.lit("/"), F.substring("sha256", 1, 16),
                 F.lit(".csv")).alias("path"),
        F.lit(None).cast("long").alias("size_bytes"), "sha256",
        F.transform(F.col("_f.channels"), F.upper).alias("channels"), F.col("_f.received_at").alias("stored_at"),
        F.col("_f.upload_id").alias("_source"))
    sizes = all_sizes.select("upload_id", F.col("size_bytes").alias("_size"))
    files = (files.join(sizes, files["_source"] == sizes["upload_id"])
             .withColumn("size_bytes", F.col("_size")).drop("_size", "upload_id"))

    # Cell rows of each new file, from its defining upload, one column per stored channel.
    by_name = F.map_from_arrays(F.transform("channels", F.lower), F.col("values"))
    # Names only, a few per kind of assay. A channel called like a key column gets a suffix.
    named = headers.select(F.explode(F.transform("channels", F.lower)).alias("c")).distinct().collect()
    channels = [*channels, *sorted({r["c"] for r in named} - set(channels))]
    cells = (parsed.join(files.select("file_id", F.col("_source").alias("upload_id")), "upload_id")
             .select("file_id", "line_no", "well", "site", "cell",
                     *[F.try_element_at(by_name, F.lit(c)).alias(f"{c}_channel" if c in CELL_KEYS else c)
                       for c in channels]))

    # Jobs, layouts and links per accepted batch.
    first = accepted.groupBy("batch_id").agg(
        F.min(F.struct("upload_id", "owner_id", "file_name", "job_name", "layout_name", "layout_public",
                       "row_labels", "col_labels", "well_labels")).alias("_u"),
        F.max("received_at").alias("created_at"))
    stem = F.regexp_replace(F.col("_u.file_name"), r"\.[^.]*$", "")
    job_name = F.coalesce(F.col("_u.job_name"), F.concat(stem, F.lit("_experiment")))
    batch = first.select("batch_id", F.col("_u.upload_id").alias("upload_id"), F.col("_u.owner_id").alias("owner_id"),
                         job_name.alias("job_name"), F.col("_u.layout_name").alias("layout_name"),
                         F.col("_u.layout_public").alias("layout_public"), F.col("_u.row_labels").alias("row_labels"),
                         F.col("_u.col_labels").alias("col_labels"), F.col("_u.well_labels").alias("well_labels"),
                         "created_at")
    known = [c for c in layouts.columns if c != "created_at"]
    found = dedupe_layouts(uploads, layouts.select(known).unionByName(
        _stored(spark, f"{store_dir}/layouts", layouts, known))).withColumnRenamed("layout_id", "_found")
    with_layout = (batch.join(found, "upload_id", "left")
                   .join(_ids(handed_out, "layout", "batch_id", "long", "_new"), "batch_id")
                   .withColumn("layout_id", F.when(F.col("row_labels").isNotNull(), F.coalesce("_found", "_new")))
                   .drop("_new"))
    new_layouts = with_layout.where(F.col("row_labels").isNotNull() & F.col("_found").isNull()).select(
        "layout_id", "owner_id", F.coalesce("layout_name", F.concat("job_name", F.lit("_annotation"))).alias("name"),
        F.coalesce("layout_public", F.lit(False)).alias("public"), F.lit(False).alias("keep_when_unused"),
        F.size("row_labels").cast("int").alias("row_count"), F.size("col_labels").cast("int").alias("col_count"),
        "row_labels", "col_labels", "well_labels", "created_at")
    # Equal new layouts of several batches become the first one that each owner may use.
    labelled = (with_layout.join(new_layouts.select("layout_id", "name"), "layout_id").drop("layout_name")
                .withColumnRenamed("name", "layout_name"))
    shared = dedupe_layouts(labelled, new_layouts).withColumnRenamed("layout_id", "_shared")
    with_layout = (with_layout.join(shared, "upload_id", "left")
                   .withColumn("layout_id", F.coalesce("_shared", "layout_id")).drop("_shared"))
    # Layouts, jobs and links all follow from these rows.
    with_layout.write.parquet(f"{run_dir}/requests")
    with_layout = spark.read.parquet(f"{run_dir}/requests")
    new_layouts = new_layouts.join(with_layout.select("layout_id"), "layout_id", "left_semi")
    new_jobs = with_layout.join(_ids(handed_out, "job", "batch_id", "long", "job_id"), "batch_id").select(
        "job_id", "owner_id", F.col("job_name").alias("name"), "layout_id", "created_at", "batch_id")
    file_of = files.select(F.col("file_id").alias("_new_file"), "sha256")
    new_links = (accepted.join(file_of, "sha256", "left").join(new_jobs.select("job_id", "batch_id"), "batch_id")
                 .join(_ids(handed_out, "link", "upload_id", "long", "link_id"), "upload_id")
                 .select("link_id", "job_id",
                         F.coalesce("duplicate_of", "_new_file").alias("file_id"), "owner_id",
                         F.col("file_name").alias("original_file_name"),
                         _stored_thresholds(F.col("thresholds"), F.coalesce("channels", F.array().cast("array<string>")))
                         .alias("thresholds")))

    _append_new(spark, cells, f"{store_dir}/cell_data", "file_id")
    _append_new(spark, files.drop("_source"), f"{store_dir}/stored_files", "sha256")
    _append_new(spark, new_layouts, f"{store_dir}/layouts", "layout_id")
    _append_new(spark, new_jobs.drop("batch_id"), f"{store_dir}/jobs", "job_id")
    _append_new(spark, new_links, f"{store_dir}/job_files", "link_id")
    return verdicts.select(*VERDICT_COLUMNS)
