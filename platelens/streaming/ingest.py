"""Run the save-request ingest continuously over uploads and their lines as they arrive.

Both inputs are read as file streams and every micro-batch is appended to a
staging table; offsets live in the stream checkpoints, and a re-run
micro-batch only appends copies, which the ingest drops like any repeated
delivery. Only the caller can know when a save request is complete, and closes
it then (``release.released_requests`` tells which ones are). When the
available input has been read, the batch ingest judges and stores the closed
requests that have no verdict yet, with quota measured against the usage
snapshot taken when the stream first started. Open requests wait, however many
runs it takes. An upload is judged once, so verdicts and stored tables always
agree.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platelens.functions.joins import materialize
from platelens.operators.catalog import storage_usage
from platelens.plans.ingest import VERDICT_COLUMNS, ingest_experiments
from platelens.sources import storage


def _stage(spark: SparkSession, source: str, schema: StructType, checkpoint: str, target: str) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(target)

    query = (spark.readStream.schema(schema).parquet(source).writeStream
             .option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start())
    query.awaitTermination()


def ingest_experiments_stream(spark: SparkSession, uploads_source: str, uploads_schema: StructType,
                              lines_source: str, lines_schema: StructType, stored_files: DataFrame, jobs: DataFrame,
                              job_files: DataFrame, owners: DataFrame, layouts: DataFrame, checkpoint_dir: str,
                              store_dir: str, complete: bool = False, closed: DataFrame | None = None) -> DataFrame:
    """Stage all available uploads and lines, judge the closed requests not judged before, and return every verdict.

    ``closed`` holds the ``batch_id`` of requests for which nothing new will come;
    it is remembered, so a run after a stop judges them too. ``complete`` says that
    all input has arrived, which closes every request.
    """
    snapshots = f"{checkpoint_dir}/usage_at_start"
    taken = sorted(n for n in storage.child_dirs(spark, snapshots)
                   if storage.exists(spark, f"{snapshots}/{n}/_SUCCESS"))
    if not taken:
        taken = [uuid.uuid4().hex]
        storage_usage(owners, jobs, job_files, stored_files).write.parquet(f"{snapshots}/{taken[0]}")
    usage = spark.read.parquet(f"{snapshots}/{taken[0]}")
    closings = f"{checkpoint_dir}/closed"
    if closed is not None:
        closed.select(F.col("batch_id").cast("long")).distinct().write.mode("append").parquet(closings)
    _stage(spark, uploads_source, uploads_schema, f"{checkpoint_dir}/uploads", f"{checkpoint_dir}/staged/uploads")
    _stage(spark, lines_source, lines_schema, f"{checkpoint_dir}/lines", f"{checkpoint_dir}/staged/lines")
    verdict_dir = f"{store_dir}/verdicts"
    none = spark.createDataFrame([], "upload_id long, batch_id long, sha256 string, duplicate_of long, accepted boolean, "
                                     "reason string")
    if not storage.exists(spark, f"{checkpoint_dir}/staged/uploads"):
        return none
    uploads = spark.read.parquet(f"{checkpoint_dir}/staged/uploads")
    lines = (spark.read.parquet(f"{checkpoint_dir}/staged/lines")
             if storage.exists(spark, f"{checkpoint_dir}/staged/lines")
             else spark.createDataFrame([], lines_schema))
    if storage.exists(spark, f"{verdict_dir}/_SUCCESS"):
        uploads = uploads.join(spark.read.parquet(verdict_dir).select("upload_id"), "upload_id", "left_anti")
    if not complete:
        if not storage.exists(spark, f"{closings}/_SUCCESS"):
            return none
        uploads = uploads.join(spark.read.parquet(closings).distinct(), "batch_id", "left_semi")
    uploads = materialize(uploads.select(uploads_schema.names))
    if not uploads.isEmpty() or not storage.exists(spark, f"{verdict_dir}/_SUCCESS"):
        (ingest_experiments(spark, uploads, lines.join(uploads.select("upload_id").distinct(), "upload_id", "left_semi"),
                            stored_files, jobs, job_files, owners, layouts, f"{store_dir}/tables", usage=usage)
         .write.mode("append").parquet(verdict_dir))
    return spark.read.parquet(verdict_dir).select(*VERDICT_COLUMNS)
