"""Stored summaries of every file's intensities, from which questions about many files are answered.

A summary is a quantile sketch per file and channel. Its size does not grow with
the file, and sketches of any files can be merged, so only cells of files that
have no summary yet are ever read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platelens.functions.columns import channel_columns, qcol
from platelens.functions.joins import broadcast_if_small, materialize
from platelens.operators.cells import distinct_cells
from platelens.sources import storage

# Size of a sketch. The rank of a quantile is then off by about 0.2% of the values, merged or not.
SKETCH_SIZE = 2_000
# Files that are named in the scan's own filter, so that it can skip the others' data.
NAMED_FILES = 1_000
DECILES = tuple(i / 10 for i in range(1, 10))


def summarise_files(spark: SparkSession, files: DataFrame, cell_data: DataFrame, store_dir: str) -> DataFrame:
    """Make sure that every ``file_id`` of ``files`` is summarised; return all sketches: ``file_id, channel, sketch``.

    A file's cells must not change once it has a summary. A run that was cut short
    may leave equal sketches twice, of which one is taken.
    """
    done, sketches = f"{store_dir}/files", f"{store_dir}/sketches"
    new = files.select("file_id").distinct()
    if storage.exists(spark, f"{done}/_SUCCESS"):
        new = new.join(spark.read.parquet(done), "file_id", "left_anti")
    new = materialize(new)
    if not new.isEmpty() or not storage.exists(spark, f"{sketches}/_SUCCESS"):
        named = [r.file_id for r in new.limit(NAMED_FILES + 1).collect()]
        cells = (cell_data.where(F.col("file_id").isin(named)) if len(named) <= NAMED_FILES
                 else cell_data.join(broadcast_if_small(new), "file_id", "left_semi"))
        channels = channel_columns(cell_data)
        value = lambda c: F.when(~F.isnan(qcol(c).cast("double")), qcol(c).cast("double"))
        per_file = distinct_cells(cells.select("file_id", "line_no", *[qcol(c) for c in channels])).groupBy("file_id").agg(
            *[F.struct(F.lit(c.lower()).alias("channel"), F.count(value(c)).alias("n"),
                       F.kll_sketch_agg_double(value(c), SKETCH_SIZE).alias("sketch")).alias(f"_{i}") for i, c in enumerate(channels)])
        (per_file.select("file_id", F.inline(F.array(*[F.col(f"_{i}") for i in range(len(channels))]))).where("n > 0")
         .select("file_id", "channel", "sketch").write.mode("append").parquet(sketches))
        new.write.mode("append").parquet(done)
    return spark.read.parquet(sketches).groupBy("file_id", "channel").agg(F.min("sketch").alias("sketch"))


def comparison_channel_quantiles(spark: SparkSession, comparison_requests: DataFrame, jobs: DataFrame, job_files: DataFrame,
                                 cell_data: DataFrame, store_dir: str) -> DataFrame:
    """Deciles of each channel over all cells of a comparison's files: ``comparison_id, channel, q, n, value``.

    A file counts once per request, however many links lead to it, and large files
    weigh more. Requests are answered from the sketches alone.
    """
    asked = materialize(comparison_requests.select("comparison_id", "job_id").join(jobs.select("job_id"), "job_id", "left_semi")
                        .join(job_files.select("job_id", "file_id"), "job_id").select("comparison_id", "file_id").distinct())
    sketches = summarise_files(spark, asked, cell_data, store_dir)
    merged = (asked.join(sketches, "file_id").groupBy("comparison_id", "channel")
              .agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")))
    deciles = F.array(*[F.struct(F.lit(q).alias("q"), F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias("value"))
                        for q in DECILES])
    return (merged.select("comparison_id", "channel", F.kll_sketch_get_n_double("sketch").alias("n"), F.inline(deciles))
            .select("comparison_id", "channel", "q", "n", "value"))
