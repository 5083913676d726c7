"""Validate uploads continuously as their records and lines arrive.

Lines may arrive twice, out of order or late, and a line's verdict depends on
the channel count in the file's header, which may come after it. So the
stream does not judge lines; it reduces each line to a few features (its
kind, whether it fits the row grammar apart from the channel count, and its
field count) and aggregates per upload and feature with a count and the
lowest line number. That state is small per upload whatever the file size.
After each micro-batch the verdicts of the uploads it touched are recomputed
from the aggregate table and appended to the verdict table; readers take the
newest row of every key from both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platelens.operators.uploads import ROW_PATTERN, header_check
from platelens.streaming import tables
from platelens.streaming.well_counts import use_state_store

FEATURE_KEYS = ["upload_id", "kind", "ok", "n"]
VERDICT_COLUMNS = ["upload_id", "valid", "n_data_lines", "n_bad_lines", "first_bad_line"]


def line_features(lines: DataFrame) -> DataFrame:
    """Per line: ``kind`` (upload record 0, header 1, data 2), ``ok`` and ``n``.

    For a header, ``ok`` is its verdict and ``n`` its channel count; for a data
    line, ``ok`` says whether it fits the row grammar and ``n`` is its number of
    value fields, which must equal the header's channel count.
    """
    h = header_check(F.col("text"))
    kind = F.when(F.col("line_no") == 0, 0).when(F.col("line_no") == 1, 1).otherwise(2)
    ok = (F.when(F.col("line_no") == 0, F.lit(True)).when(F.col("line_no") == 1, h["valid"])
          .otherwise(F.col("text").rlike(ROW_PATTERN)))
    n = (F.when(F.col("line_no") == 0, F.lit(0)).when(F.col("line_no") == 1, F.coalesce(F.size(h["channels"]), F.lit(-1)))
         .otherwise(F.size(F.split(F.col("text"), ",", -1)) - 3))
    return lines.select("upload_id", "line_no", kind.alias("kind"), ok.alias("ok"), n.cast("int").alias("n"))


def verdicts_from_features(features: DataFrame) -> DataFrame:
    """``validate_rows`` verdicts from the aggregated line features of each upload."""
    header = (features.where("kind = 1")
              .select("upload_id", F.col("ok").alias("_hv"), F.col("n").alias("_hn")))
    data = features.where("kind = 2").join(header, "upload_id", "left")
    bad = ~(F.col("ok") & (F.col("n") == F.col("_hn")))
    per = data.groupBy("upload_id").agg(
        F.sum("lines").alias("_nd"), F.sum(F.when(bad, F.col("lines")).otherwise(0)).alias("_nb"),
        F.min(F.when(bad, F.col("first_line"))).alias("_fb"))
    ids = features.select("upload_id").distinct()
    out = ids.join(header, "upload_id", "left").join(per, "upload_id", "left")
    hv = F.coalesce(F.col("_hv"), F.lit(False))
    n_data = F.coalesce(F.col("_nd"), F.lit(0))
    n_bad = F.when(hv, F.coalesce(F.col("_nb"), F.lit(0)))
    return out.select("upload_id", (hv & (n_data >= 2) & (n_bad == 0)).alias("valid"),
                      n_data.cast("long").alias("n_data_lines"), n_bad.cast("long").alias("n_bad_lines"),
                      F.when(hv, F.col("_fb")).cast("long").alias("first_bad_line"))


def validate_uploads_stream(spark: SparkSession, uploads_source: str, uploads_schema: StructType,
                            lines_source: str, lines_schema: StructType, checkpoint_dir: str, table_dir: str,
                            state_store: str | None = "rocksdb") -> DataFrame:
    """Process all available upload records and lines; return the verdict table after the run."""
    use_state_store(spark, state_store)
    records = (spark.readStream.schema(uploads_schema).parquet(uploads_source)
               .select("upload_id", F.lit(0).cast("long").alias("line_no"), F.lit(None).cast("string").alias("text")))
    lines = spark.readStream.schema(lines_schema).parquet(lines_source).select("upload_id", "line_no", "text")
    distinct = records.unionByName(lines).dropDuplicates(["upload_id", "line_no"])
    features = (line_features(distinct).groupBy(*FEATURE_KEYS)
                .agg(F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line")))
    features_dir, verdict_dir = f"{table_dir}/features", f"{table_dir}/verdicts"

    def merge(batch: DataFrame, batch_id: int) -> None:
        tables.append_update(features_dir, batch_id, batch)
        touched = batch.select("upload_id").distinct()
        current = tables.read_latest(spark, features_dir, FEATURE_KEYS)
        fresh = verdicts_from_features(current.join(touched, "upload_id", "left_semi"))
        tables.append_update(verdict_dir, batch_id, fresh)

    query = (features.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
             .foreachBatch(merge).trigger(availableNow=True).start())
    query.awaitTermination()
    result = tables.read_latest(spark, verdict_dir, ["upload_id"])
    if result is None:
        return spark.createDataFrame([], ", ".join(
            ["upload_id long", "valid boolean", "n_data_lines long", "n_bad_lines long", "first_bad_line long"]))
    return result.select(*VERDICT_COLUMNS)
