"""Ready-made jobs over a folder of catalog tables.

Each function takes a session and the folder holding the catalog tables
(``<folder>/<table>.parquet``), builds its plan from the operators and returns
the result as a DataFrame; nothing is collected to the driver. Jobs that also
write tables put them below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from platelens.operators import cells as cells_ops
from platelens.operators import gating
from platelens.operators import catalog, controls, doses, effects, layouts, overlaps, patterns, populations, profiles, quality
from platelens.operators import replicates, shifts
from platelens.operators import uploads as uploads_ops
from platelens.operators import wells as wells_ops
from platelens.plans import analyse, ingest, refresh, reports, summaries
from platelens.functions.joins import materialize
from platelens.session import checkpoint_root, work_folder
from platelens.sources.catalog import Catalog
from platelens.streaming import ingest as stream_ingest
from platelens.streaming import release as stream_release
from platelens.streaming import uploads as stream_uploads
from platelens.streaming import well_counts as stream_counts


def _catalog(spark: SparkSession, folder: str) -> Catalog:
    return Catalog(spark, folder)


# Cells and wells

def split_well(spark: SparkSession, folder: str) -> DataFrame:
    return wells_ops.split_well(_catalog(spark, folder).cell_data)


def well_counts(spark: SparkSession, folder: str) -> DataFrame:
    return wells_ops.well_counts(_catalog(spark, folder).cell_data)


def dense_grid(spark: SparkSession, folder: str) -> DataFrame:
    return wells_ops.dense_grid(_catalog(spark, folder).cell_data)


def plate_profile(spark: SparkSession, folder: str) -> DataFrame:
    return wells_ops.plate_profile(_catalog(spark, folder).cell_data)


def site_count(spark: SparkSession, folder: str) -> DataFrame:
    return cells_ops.site_count(_catalog(spark, folder).cell_data)


def site_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cells_ops.site_cell_counts(_catalog(spark, folder).cell_data)


def channel_values(spark: SparkSession, folder: str) -> DataFrame:
    return cells_ops.channel_values(_catalog(spark, folder).cell_data)


def duplicate_cell_lines(spark: SparkSession, folder: str) -> DataFrame:
    return cells_ops.duplicate_cell_lines(_catalog(spark, folder).cell_data)


# Thresholds and gating

def threshold_gate(spark: SparkSession, folder: str) -> DataFrame:
    return gating.threshold_gate(_catalog(spark, folder).cell_data)


def resolve_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    return gating.resolve_thresholds(c.job_files, c.stored_files)


def gate_by_experiment(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    return gating.gate_by_experiment(c.job_files, c.stored_files, c.cell_data)


def well_summary(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    return gating.well_summary(c.job_files, c.stored_files, c.cell_data)


def percent_positive(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage positive from two count tables: the grid totals of each link's file and its positive counts."""
    c = _catalog(spark, folder)
    positives = (gating.well_summary(c.job_files, c.stored_files, c.cell_data).where("n_positive > 0")
                 .select("link_id", "plate_row", "plate_col", "n_positive"))
    totals = c.job_files.select("link_id", "file_id").join(wells_ops.dense_grid(c.cell_data), "file_id")
    return wells_ops.percent_positive(totals, positives)


def rethreshold_experiments(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    return gating.rethreshold_experiments(c.job_files, c.stored_files, c.cell_data)


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return gating.threshold_sweep(_catalog(spark, folder).cell_data)


def threshold_audit(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    return gating.threshold_audit(c.job_files, c.stored_files)


def plate_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return wells_ops.plate_matrix(well_summary(spark, folder))


# Channel profiles

def channel_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.channel_histogram(_catalog(spark, folder).cell_data)


def pooled_channel_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.pooled_channel_histogram(_catalog(spark, folder).cell_data)


def channel_summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.channel_summary_stats(_catalog(spark, folder).cell_data)


def well_channel_means(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.well_channel_means(_catalog(spark, folder).cell_data)


def well_channel_medians(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.well_channel_medians(_catalog(spark, folder).cell_data)


def channel_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.channel_quantiles_approx(_catalog(spark, folder).cell_data)


def well_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.well_median_approx(_catalog(spark, folder).cell_data)


def distinct_cells_approx(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.distinct_cells_approx(_catalog(spark, folder).cell_data)


def channel_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.channel_correlation(_catalog(spark, folder).cell_data)


def sample_cells_per_well(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.sample_cells_per_well(_catalog(spark, folder).cell_data)


def otsu_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.otsu_thresholds(profiles.channel_histogram(_catalog(spark, folder).cell_data))


# Layouts and labels

def _summary_of(c: Catalog):
    return lambda links: gating.well_summary(links, c.stored_files, c.cell_data, link_bound=c.job_files)


def _profile(c: Catalog) -> DataFrame:
    """Plate profiles (one row per file), written once when a job reads them in several places."""
    return materialize(wells_ops.plate_profile(c.cell_data))


def resolve_labels(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    return layouts.resolve_labels(c.job_files, c.jobs, c.layouts, _profile(c))


def annotate_wells(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    labels = layouts.resolve_labels(c.job_files, c.jobs, c.layouts, _profile(c))
    return layouts.annotate_wells(gating.well_summary(c.job_files, c.stored_files, c.cell_data), labels)


def matching_layouts(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    return layouts.matching_layouts(c.job_files, c.jobs, c.layouts, _profile(c))


def dedupe_layouts(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    return layouts.dedupe_layouts(c.uploads, c.layouts)


def layout_label_audit(spark: SparkSession, folder: str) -> DataFrame:
    return layouts.layout_label_audit(_catalog(spark, folder).layouts)


def layout_usage(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    return layouts.layout_usage(c.layouts, c.jobs)


# Replicate comparisons

def compare_experiments(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    return replicates.compare_experiments(c.comparison_requests, c.jobs, c.job_files, c.layouts, _profile(c),
                                          _summary_of(c))


def replicate_mean(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    out = replicates.compare_experiments(c.comparison_requests, c.jobs, c.job_files, c.layouts, _profile(c),
                                         _summary_of(c), with_labels=False)
    return out.select("comparison_id", "plate_row", "plate_col", "mean_pct")


def replicate_stddev(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    out = replicates.compare_experiments(c.comparison_requests, c.jobs, c.job_files, c.layouts, _profile(c),
                                         _summary_of(c), with_labels=False)
    return out.select("comparison_id", "plate_row", "plate_col", "sd_pct")


def sigma_clipped_replicate_mean(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    return replicates.sigma_clipped_replicate_mean(c.comparison_requests, c.jobs, c.job_files, _profile(c),
                                                   _summary_of(c))


def comparison_member_outliers(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    return replicates.comparison_member_outliers(c.comparison_requests, c.jobs, c.job_files, _profile(c), _summary_of(c))


def replicate_correlation(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    return replicates.replicate_correlation(c.comparison_requests, c.jobs, c.job_files, _profile(c), _summary_of(c))


def replicate_intensity_shift(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    members = replicates.comparison_members(c.comparison_requests, c.jobs, c.job_files)
    return shifts.replicate_intensity_shift(materialize(replicates.valid_members(members, _profile(c))), c.cell_data)


def misplaced_replicates(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    profile = _profile(c)
    valid = materialize(replicates.valid_members(replicates.comparison_members(c.comparison_requests, c.jobs, c.job_files), profile))
    member_links = c.job_files.join(valid.select("link_id").distinct(), "link_id", "left_semi")
    return patterns.misplaced_replicates(valid, _summary_of(c)(member_links), profile)


def comparison_channel_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Answer from the file summaries kept below the checkpoint folder, keyed by the table folder's name."""
    c = _catalog(spark, folder)
    store = f"{checkpoint_root(spark)}/platelens/file_summaries/{_folder_key(folder)}"
    return summaries.comparison_channel_quantiles(spark, c.comparison_requests, c.jobs, c.job_files, c.cell_data, store)


# Plate views and assay quality

def heatmap_cells(spark: SparkSession, folder: str) -> DataFrame:
    return quality.heatmap_cells(well_summary(spark, folder))


def heatmap_figures(spark: SparkSession, folder: str) -> DataFrame:
    return quality.heatmap_figures(annotate_wells(spark, folder), compare_experiments(spark, folder))


def plate_position_scores(spark: SparkSession, folder: str) -> DataFrame:
    return quality.plate_position_scores(well_summary(spark, folder))


def plate_spatial_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.plate_spatial_patterns(well_summary(spark, folder))


def well_summary_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return quality.well_summary_rollup(well_summary(spark, folder))


def plate_zprime(spark: SparkSession, folder: str) -> DataFrame:
    return quality.plate_zprime(annotate_wells(spark, folder))


def well_zscore_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.well_zscore_outliers(well_summary(spark, folder))


def plate_edge_effect(spark: SparkSession, folder: str) -> DataFrame:
    return quality.plate_edge_effect(well_summary(spark, folder))


def condition_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.condition_summary(annotate_wells(spark, folder), _catalog(spark, folder).job_files)


def negative_control_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    labels = layouts.resolve_labels(c.job_files, c.jobs, c.layouts, _profile(c))
    return quality.negative_control_thresholds(labels, c.job_files, c.stored_files, c.cell_data)


def control_trained_scores(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    return controls.control_trained_scores(c.job_files, c.jobs, c.layouts, c.stored_files, c.cell_data, _profile(c))


def treatment_profiles(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    labels = layouts.resolve_labels(c.job_files, c.jobs, c.layouts, _profile(c))
    return controls.treatment_profiles(c.job_files, c.stored_files, labels, profiles.well_channel_means(c.cell_data))


def treatment_effects(spark: SparkSession, folder: str) -> DataFrame:
    return effects.treatment_effects(annotate_wells(spark, folder), _catalog(spark, folder).job_files)


def control_drift(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    labels = layouts.resolve_labels(c.job_files, c.jobs, c.layouts, _profile(c))
    return effects.control_drift(labels, c.job_files, c.stored_files, profiles.well_channel_means(c.cell_data))


def dose_response_curves(spark: SparkSession, folder: str) -> DataFrame:
    return doses.dose_response_curves(annotate_wells(spark, folder), _catalog(spark, folder).job_files)


# Catalog

def overlapping_files(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    return overlaps.overlapping_files(c.cell_data, c.stored_files)


def dedupe_files(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.dedupe_files(_catalog(spark, folder).stored_files)


def storage_usage(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    return catalog.storage_usage(c.owners, c.jobs, c.job_files, c.stored_files)


def unreferenced_assets(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    return catalog.unreferenced_assets(c.jobs, c.job_files, c.stored_files, c.layouts)


def catalog_integrity(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    return catalog.catalog_integrity(c.job_files, c.jobs, c.stored_files, c.cell_data, c.layouts,
                                     c.comparison_requests)


def owner_activity_monthly(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    return catalog.owner_activity_monthly(c.jobs, c.job_files)


def storage_growth_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.storage_growth_monthly(_catalog(spark, folder).stored_files)


def check_shapes(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    return catalog.check_shapes(c.jobs, c.job_files, c.layouts, c.comparison_requests, _profile(c))


# Uploads

def validate_headers(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    return uploads_ops.validate_headers(c.uploads, c.upload_lines)


def validate_rows(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    return uploads_ops.validate_rows(c.uploads, c.upload_lines)


def read_cells(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    return uploads_ops.read_cells(c.uploads, c.upload_lines)


def preview_cells(spark: SparkSession, folder: str) -> DataFrame:
    return uploads_ops.preview_cells(read_cells(spark, folder))


def upload_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    return uploads_ops.upload_fingerprints(c.upload_lines, c.stored_files)


def upload_arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    return uploads_ops.upload_arrival_delays(_catalog(spark, folder).uploads)


def quota_overruns(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    return uploads_ops.quota_overruns(c.uploads, c.upload_lines, c.owners, c.jobs, c.job_files, c.stored_files)


# Jobs that write tables below the session's checkpoint folder

def analyse_experiments(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    return analyse.analyse_experiments(spark, c.job_files, c.stored_files, c.cell_data,
                                       work_folder(spark, "analyse_experiments"))


def experiment_report(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    summary = gating.well_summary(c.job_files, c.stored_files, c.cell_data)
    return reports.experiment_report(spark, summary, c.job_files, c.jobs, c.stored_files, c.cell_data,
                                     work_folder(spark, "experiment_report"))


def comparison_report(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    profile = _profile(c)
    valid = replicates.valid_members(replicates.comparison_members(c.comparison_requests, c.jobs, c.job_files),
                                     profile)
    member_links = c.job_files.join(valid.select("link_id").distinct(), "link_id", "left_semi")
    summary = gating.well_summary(member_links, c.stored_files, c.cell_data)
    compared = replicates.compare_experiments(c.comparison_requests, c.jobs, c.job_files, c.layouts, profile,
                                              _summary_of(c), with_labels=False)
    rows = reports.comparison_report_rows(compared, valid, summary, c.job_files, c.jobs, c.cell_data)
    return reports.comparison_report(spark, rows, work_folder(spark, "comparison_report"))


def export_matrices(spark: SparkSession, folder: str) -> DataFrame:
    return reports.export_matrices(spark, well_summary(spark, folder), work_folder(spark, "export_matrices"))


def screen_hits(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    profile = _profile(c)
    valid = materialize(replicates.valid_members(
        replicates.comparison_members(c.comparison_requests, c.jobs, c.job_files), profile))
    members = c.job_files.join(valid.select("link_id").distinct(), "link_id", "left_semi")
    scores = quality.plate_position_scores(_summary_of(c)(members))
    labels = layouts.resolve_labels(members, c.jobs, c.layouts, profile).select("link_id", "plate_row", "plate_col", "well_label")
    return reports.hit_lists(spark, replicates.screen_hits(valid, scores, labels, profile), work_folder(spark, "screen_hits"))


def export_positive_cells(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    return reports.export_positive_cells(spark, c.job_files, c.stored_files, c.cell_data,
                                         work_folder(spark, "export_positive_cells"))


def refresh_well_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Merge into the stored summary table kept below the checkpoint folder, keyed by the table folder's name."""
    c = _catalog(spark, folder)
    table = f"{checkpoint_root(spark)}/platelens/well_summaries/{_folder_key(folder)}"
    return refresh.refresh_well_summaries(spark, c.job_files, c.stored_files, c.cell_data, table)


def _folder_key(folder: str) -> str:
    return hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:16]


def ingest_experiments(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the uploads and store accepted batches in a store kept below the checkpoint folder."""
    c = _catalog(spark, folder)
    store = f"{checkpoint_root(spark)}/platelens/store/{_folder_key(folder)}"
    return ingest.ingest_experiments(spark, c.uploads, c.upload_lines, c.stored_files, c.jobs, c.job_files, c.owners,
                                     c.layouts, store)


# Streams over the table folder; checkpoints and result tables live below the checkpoint folder

def _stream_dirs(spark: SparkSession, name: str, folder: str) -> tuple[str, str]:
    base = f"{checkpoint_root(spark)}/platelens/streams/{name}/{_folder_key(folder)}"
    return f"{base}/checkpoint", f"{base}/table"


def _table_glob(folder: str, table: str) -> str:
    """A glob naming one table's files, which a file stream source accepts for a single-file table too."""
    return f"{folder.rstrip('/')}/{table}.parquet*"


def stream_well_counts(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    checkpoint, table = _stream_dirs(spark, "stream_well_counts", folder)
    return stream_counts.stream_well_counts(spark, _table_glob(folder, "cell_data"), c.cell_data.schema,
                                            checkpoint, table)


def validate_uploads_stream(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    checkpoint, table = _stream_dirs(spark, "validate_uploads_stream", folder)
    return stream_uploads.validate_uploads_stream(
        spark, _table_glob(folder, "uploads"), c.uploads.schema, _table_glob(folder, "upload_lines"),
        c.upload_lines.schema, checkpoint, table)


def release_save_requests_stream(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    checkpoint, table = _stream_dirs(spark, "release_save_requests_stream", folder)
    sources = {name: (_table_glob(folder, name), getattr(c, name).schema) for name in stream_release.FACTS}
    return stream_release.release_save_requests_stream(spark, sources, checkpoint, table)


# Cell populations

def gate_mixture_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return populations.gate_mixture_threshold(_catalog(spark, folder).cell_data)


def channel_mixture_components(spark: SparkSession, folder: str) -> DataFrame:
    return populations.channel_mixture_components(_catalog(spark, folder).cell_data)


def cell_pca_embedding(spark: SparkSession, folder: str) -> DataFrame:
    return populations.cell_pca_embedding(_catalog(spark, folder).cell_data)


def cell_clusters_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    return populations.cell_clusters_kmeans(_catalog(spark, folder).cell_data)


def ingest_experiments_stream(spark: SparkSession, folder: str) -> DataFrame:
    c = _catalog(spark, folder)
    checkpoint, table = _stream_dirs(spark, "ingest_experiments_stream", folder)
    return stream_ingest.ingest_experiments_stream(
        spark, _table_glob(folder, "uploads"), c.uploads.schema, _table_glob(folder, "upload_lines"),
        c.upload_lines.schema, c.stored_files, c.jobs, c.job_files, c.owners, c.layouts, checkpoint, table, complete=True)
