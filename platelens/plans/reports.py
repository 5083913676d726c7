"""Reports and exports per job file and per comparison request, written as tables and CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platelens.operators.cells import site_count
from platelens.operators.gating import gate_cells, link_gates, resolve_thresholds
from platelens.functions.columns import channel_columns
from platelens.operators.wells import plate_matrix

METRICS = ("n_cells", "n_positive", "pct_positive")


def _names(job_files: DataFrame, jobs: DataFrame) -> DataFrame:
    """File and experiment names per link: ``unnamed`` for a missing file name, the file name for a missing job name."""
    file_name = F.coalesce(F.col("original_file_name"), F.lit("unnamed"))
    return (job_files.select("link_id", "job_id", "file_id", "original_file_name")
            .join(jobs.select("job_id", F.col("name").alias("_job_name")), "job_id", "left")
            .select("link_id", "file_id", file_name.alias("file_name"),
                    F.coalesce(F.col("_job_name"), file_name).alias("experiment_name")))


def _long(summary: DataFrame, metrics=METRICS) -> DataFrame:
    return (summary.select("link_id", "plate_row", "plate_col", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("_m"))
        .select("link_id", "_m.metric", "plate_row", "plate_col", "_m.value"))


def experiment_report_rows(summary: DataFrame, job_files: DataFrame, jobs: DataFrame, stored_files: DataFrame,
                           cell_data: DataFrame) -> DataFrame:
    """Per link, metric and grid well: names, site count, resolved thresholds in channel order, and the value."""
    thresholds = (resolve_thresholds(job_files, stored_files).groupBy("link_id")
                  .agg(F.array_sort(F.collect_list(F.struct("position", "threshold"))).alias("_t"))
                  .select("link_id", F.col("_t.threshold").alias("thresholds")))
    meta = (_names(job_files, jobs).join(site_count(cell_data), "file_id", "left").join(thresholds, "link_id", "left")
            .select("link_id", "file_name", "experiment_name", "site_count", "thresholds"))
    return (_long(summary).join(meta, "link_id")
            .select("link_id", "file_name", "experiment_name", "site_count", "thresholds", "metric",
                    "plate_row", "plate_col", "value"))


def experiment_report(spark: SparkSession, summary: DataFrame, job_files: DataFrame, jobs: DataFrame,
                      stored_files: DataFrame, cell_data: DataFrame, out_dir: str) -> DataFrame:
    """Write one report per link (a Parquet folder per ``link_id``) and return the rows read back."""
    rows = experiment_report_rows(summary, job_files, jobs, stored_files, cell_data)
    (rows.repartition("link_id").sortWithinPartitions("link_id", "metric", "plate_row", "plate_col")
     .write.mode("errorifexists").partitionBy("link_id").parquet(out_dir))
    back = spark.read.parquet(out_dir)
    # Ids in folder names are read back as the narrowest type that holds them.
    return back.select(F.col("link_id").cast("long").alias("link_id"), "file_name", "experiment_name", "site_count", "thresholds", "metric",
                       "plate_row", "plate_col", "value")


def comparison_report_rows(compared: DataFrame, members: DataFrame, summary: DataFrame, job_files: DataFrame,
                           jobs: DataFrame, cell_data: DataFrame) -> DataFrame:
    """Member sections (counts and percentages per member well) followed by the mean and deviation sections.

    ``compared`` is ``compare_experiments``; ``members`` has ``comparison_id``
    and ``link_id`` of valid requests.
    """
    meta = (_names(job_files, jobs).join(site_count(cell_data), "file_id", "left")
            .select("link_id", "file_name", "experiment_name", "site_count"))
    member_rows = (members.select("comparison_id", "link_id")
                   .join(_long(summary, ("n_cells", "pct_positive")), "link_id")
                   .join(meta, "link_id", "left")
                   .select("comparison_id", F.lit("member").alias("section"), "link_id", "file_name",
                           "experiment_name", F.col("site_count").cast("long").alias("site_count"), "metric",
                           "plate_row", "plate_col", "value"))
    stat_rows = compared.select("comparison_id", "plate_row", "plate_col", F.explode(F.array(
        F.struct(F.lit("mean").alias("section"), F.lit("mean_pct").alias("metric"), F.col("mean_pct").alias("value")),
        F.struct(F.lit("sd").alias("section"), F.lit("sd_pct").alias("metric"), F.col("sd_pct").alias("value")),
    )).alias("_s")).select(
        "comparison_id", "_s.section", F.lit(None).cast("long").alias("link_id"),
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("string").alias("experiment_name"),
        F.lit(None).cast("long").alias("site_count"), "_s.metric", "plate_row", "plate_col", "_s.value")
    return member_rows.unionByName(stat_rows)


def comparison_report(spark: SparkSession, rows: DataFrame, out_dir: str) -> DataFrame:
    """Write one report per request (a Parquet folder per ``comparison_id``) and return the rows read back."""
    (rows.repartition("comparison_id").sortWithinPartitions("comparison_id", "section", "link_id", "metric")
     .write.mode("errorifexists").partitionBy("comparison_id").parquet(out_dir))
    back = spark.read.parquet(out_dir)
    return back.select(F.col("comparison_id").cast("long").alias("comparison_id"), "section", "link_id", "file_name", "experiment_name", "site_count", "metric",
                       "plate_row", "plate_col", "value")


def matrix_lines(summary: DataFrame) -> DataFrame:
    """CSV text of every link's three plate matrices: a header of plate columns, then one line per plate row.

    Plates differ in their columns, so each link and metric gets its own header.
    ``_order`` puts the header first and rows in text order.
    """
    rows = plate_matrix(summary, ["link_id"], METRICS)
    header = (rows.groupBy("link_id", "metric").agg(F.first("plate_cols").alias("plate_cols"))
              .select("link_id", "metric", F.lit(0).alias("_kind"), F.lit("").alias("_row"),
                      F.concat_ws(",", F.lit("plate_row"), F.array_join("plate_cols", ",")).alias("value")))
    body = rows.select("link_id", "metric", F.lit(1).alias("_kind"), F.col("plate_row").alias("_row"),
                       F.concat_ws(",", F.col("plate_row"),
                                   F.array_join(F.transform("values", lambda v: _number_text(v)), ",")).alias("value"))
    return header.unionByName(body)


def _number_text(v):
    """Unrounded text of a value: whole numbers without a fraction, others with Java's shortest round-trip digits."""
    return F.when(v == F.floor(v), v.cast("long").cast("string")).otherwise(v.cast("string"))


def export_matrices(spark: SparkSession, summary: DataFrame, out_dir: str) -> DataFrame:
    """Write one CSV per link and metric (``<out_dir>/link_id=<id>/metric=<m>/``) and return them read back long.

    Each link and metric goes to one task, which writes its header first and
    its rows in text order.
    """
    lines = matrix_lines(summary)
    (lines.repartition("link_id", "metric").sortWithinPartitions("link_id", "metric", "_kind", "_row")
     .select("link_id", "metric", "value").write.mode("errorifexists").partitionBy("link_id", "metric").text(out_dir))
    return read_matrices(spark, out_dir)


def read_matrices(spark: SparkSession, out_dir: str) -> DataFrame:
    """Plate-matrix CSV files back in long form: link, metric, plate row, plate column and value.

    One scan; the lines of each file (one plate matrix, as many lines as the
    plate has rows) are grouped to pair every row with its file's header.
    """
    raw = spark.read.text(out_dir).select("link_id", "metric", F.col("_metadata.file_path").alias("_path"),
                                          F.split("value", ",", -1).alias("_f"))
    files = raw.groupBy("link_id", "metric", "_path").agg(F.collect_list("_f").alias("_lines"))
    header = F.get(F.filter("_lines", lambda f: f[0] == "plate_row"), 0)
    header = F.slice(header, 2, F.size(header))
    body = files.select("link_id", "metric", header.alias("_cols"),
                        F.explode(F.filter("_lines", lambda f: f[0] != "plate_row")).alias("_f"))
    cells = F.transform("_cols", lambda c, i: F.struct(c.alias("plate_col"), F.get(F.col("_f"), i + 1).alias("text")))
    return (body.select(F.col("link_id").cast("long").alias("link_id"), F.col("metric").cast("string").alias("metric"),
                        F.col("_f")[0].alias("plate_row"), F.explode(cells).alias("_c"))
            .select("link_id", "metric", "plate_row", "_c.plate_col", F.col("_c.text").cast("double").alias("value")))


def export_positive_cells(spark: SparkSession, job_files: DataFrame, stored_files: DataFrame, cell_data: DataFrame,
                          out_dir: str) -> DataFrame:
    """Write every link's positive cells with all their measurements, partitioned by link; return them read back."""
    gates = link_gates(job_files, stored_files, channel_columns(cell_data))
    positives = (gate_cells(cell_data, gates, keep_columns=True, link_bound=job_files)
                 .where("is_positive").drop("is_positive"))
    columns = ["link_id", *cell_data.columns]
    # Rebalancing brings a link's rows together but splits a link that is too large for one task.
    (positives.select(*columns).hint("rebalance", "link_id").write.mode("errorifexists").partitionBy("link_id").parquet(out_dir))
    return spark.read.parquet(out_dir).select(F.col("link_id").cast("long").alias("link_id"), *columns[1:])


def hit_lists(spark: SparkSession, hits: DataFrame, folder: str) -> DataFrame:
    """Write one list of called wells per comparison, strongest first, and return all wells.

    ``hits`` is ``screen_hits``; it is written once as a table, from which lists and result are read.
    """
    hits.write.parquet(f"{folder}/wells")
    wells = spark.read.parquet(f"{folder}/wells")
    (wells.where("call is not null").withColumn("strength", F.abs("score")).repartition("comparison_id")
     .sortWithinPartitions("comparison_id", F.desc("strength"), "plate_row", "plate_col").drop("strength")
     .write.option("header", True).partitionBy("comparison_id").csv(f"{folder}/lists"))
    return wells
