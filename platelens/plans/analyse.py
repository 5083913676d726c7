"""Analyse every saved job file: well summaries, channel histograms and site counts, written as tables.

Histograms and site counts are computed once per stored file and then keyed
by link, so a file linked by several jobs is profiled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platelens.operators.cells import site_count
from platelens.operators.gating import well_summary
from platelens.operators.profiles import channel_histogram


def analyse_experiments(spark: SparkSession, job_files: DataFrame, stored_files: DataFrame, cell_data: DataFrame,
                        out_dir: str) -> DataFrame:
    """Write ``well_summary``, ``channel_histogram`` and ``site_count`` per link below ``out_dir``; return the summaries.

    Only links with a stored file and cell rows appear in any output; histograms
    and site counts also cover links whose thresholds cannot be applied. The
    returned rows are read back from the written table.
    """
    summary = well_summary(job_files, stored_files, cell_data)
    summary.repartition("link_id").sortWithinPartitions("link_id", "plate_row", "plate_col") \
        .write.mode("errorifexists").parquet(f"{out_dir}/well_summary")
    written = spark.read.parquet(f"{out_dir}/well_summary")
    links = (job_files.select("link_id", "file_id").join(stored_files.select("file_id"), "file_id", "left_semi"))
    (links.join(channel_histogram(cell_data), "file_id")
     .select("link_id", "file_id", "channel", "max_value", "bin", "n")
     .write.mode("errorifexists").parquet(f"{out_dir}/channel_histogram"))
    (links.join(site_count(cell_data), "file_id").select("link_id", "file_id", "site_count")
     .write.mode("errorifexists").parquet(f"{out_dir}/site_count"))
    return written.select("link_id", "plate_row", "plate_col", "n_cells", "n_positive", "pct_positive")

