"""Release save requests as soon as all their announced files and lines have arrived.

Announcements, upload records and lines arrive in any order, late and repeatedly.
Every micro-batch is first reduced to one row per announcement and one bitmap
per file and 32,768 lines, in which a repeated line sets the same bit again.
What is known after a batch is written as a new version, made from the version
before and the batch alone. So a batch that is run again after a stop gives the
same version, and a request is released in exactly one of them. Bitmaps are
kept for incomplete files only.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platelens.functions.joins import materialize
from platelens.streaming import tables

# Per stream: the column that names what a record is about, and the number it tells.
FACTS = {
    "save_requests": ("batch_id", "n_files"),
    "upload_line_counts": ("upload_id", "n_lines"),
    "uploads": ("upload_id", "batch_id"),
    "upload_lines": ("upload_id", "line_no"),
}
FILES = "upload_id long, batch_id long, n_lines long, complete boolean"
LINES = "upload_id long, bucket long, bits binary"
REQUESTS = "batch_id long, n_files long, n_complete long, released boolean, released_now boolean"
BUCKET_LINES = 8 * 4096


def _lines_up_to(last: F.Column) -> F.Column:
    """How many of a bitmap's lines are at most ``last``, a line number counted from the bitmap's start."""
    whole = F.floor(last / 8).cast("int")
    rest = F.conv(F.hex(F.substring("bits", whole + 1, F.lit(1))), 16, 10).cast("int")
    left = F.call_function("shiftleft", F.lit(1), (last % 8).cast("int")) - 1
    return (F.when(last >= BUCKET_LINES, F.bitmap_count("bits")).when(last <= 0, 0)
            .otherwise(F.bitmap_count(F.substring("bits", F.lit(1), whole)) + F.bit_count(rest.bitwiseAND(left))))


def _news(batch: DataFrame) -> DataFrame:
    """A micro-batch of ``kind, id, number`` with lines reduced to bitmaps."""
    line = F.col("kind") == "upload_lines"
    return batch.where(~line | (F.col("number") > 0)).groupBy(
        "kind", "id", F.when(line, F.bitmap_bucket_number("number")).alias("bucket")).agg(
        F.max("number").alias("number"), F.bitmap_construct_agg(F.when(line, F.bitmap_bit_position("number"))).alias("bits"))


def _told(news: DataFrame, kind: str, **columns: str) -> DataFrame:
    return news.where(F.col("kind") == kind).select(*[F.expr(e).alias(c) for c, e in columns.items()])


def _update(known: Mapping[str, DataFrame], news: DataFrame, write) -> None:
    """Write files, lines and requests after a micro-batch; requests come last and complete the version."""
    files = (known["files"].unionByName(_told(news, "uploads", upload_id="id", batch_id="number"), allowMissingColumns=True)
             .unionByName(_told(news, "upload_line_counts", upload_id="id", n_lines="number"), allowMissingColumns=True)
             .groupBy("upload_id").agg(F.max("batch_id").alias("batch_id"), F.max("n_lines").alias("n_lines"),
                                       F.coalesce(F.max("complete"), F.lit(False)).alias("complete")))
    lines = (known["lines"].unionByName(_told(news, "upload_lines", upload_id="id", bucket="bucket", bits="bits"))
             .groupBy("upload_id", "bucket").agg(F.bitmap_or_agg("bits").alias("bits")))
    arrived = (lines.join(files.where("n_lines is not null and not complete").select("upload_id", "n_lines"), "upload_id")
               .groupBy("upload_id").agg(F.sum(_lines_up_to(F.col("n_lines") - (F.col("bucket") - 1) * BUCKET_LINES))
                                         .alias("n_arrived")))
    whole = (F.col("n_lines") == F.coalesce("n_arrived", F.lit(0))) & F.col("batch_id").isNotNull()
    files = write("files", files.join(arrived, "upload_id", "left").select(
        "upload_id", "batch_id", "n_lines", (F.col("complete") | F.coalesce(whole, F.lit(False))).alias("complete")))
    write("lines", lines.join(files.where("complete").select("upload_id"), "upload_id", "left_anti"))

    counted = files.where("batch_id is not null").groupBy("batch_id").agg(F.count_if("complete").alias("n_complete"))
    requests = (known["requests"].select("batch_id", "n_files", "released")
                .unionByName(_told(news, "save_requests", batch_id="id", n_files="number"), allowMissingColumns=True)
                .unionByName(counted.select("batch_id"), allowMissingColumns=True)
                .groupBy("batch_id").agg(F.max("n_files").alias("n_files"), F.coalesce(F.max("released"), F.lit(False)).alias("before"))
                .join(counted, "batch_id", "left").withColumn("n_complete", F.coalesce("n_complete", F.lit(0))))
    ready = F.coalesce(F.col("n_complete") >= F.col("n_files"), F.lit(False))
    write("requests", requests.select("batch_id", "n_files", "n_complete", (F.col("before") | ready).alias("released"),
                                      (~F.col("before") & ready).alias("released_now")))


def release_save_requests_stream(spark: SparkSession, sources: Mapping[str, tuple[str, StructType]], checkpoint_dir: str,
                                 table_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Process what has arrived and return ``batch_id, n_files, n_complete, released`` for every request.

    ``sources`` gives path and schema of the four tables in ``FACTS``. A request
    is released once as many of its files as announced are complete, which may be
    in any micro-batch; ``released_requests`` lists them. Requests that never get all
    their files stay open.
    """
    def facts(name: str) -> DataFrame:
        path, schema = sources[name]
        reader = spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        about, number = FACTS[name]
        return reader.parquet(path).select(F.lit(name).alias("kind"), F.col(about).cast("long").alias("id"),
                                           F.col(number).cast("long").alias("number"))

    def state(before: int | None = None) -> dict[str, DataFrame]:
        """The newest version, or the newest one of an earlier micro-batch."""
        versions = [(n, path) for n, path in tables.updates(spark, f"{table_dir}/requests") if before is None or n < before]
        if not versions:
            return {k: spark.createDataFrame([], s) for k, s in (("files", FILES), ("lines", LINES), ("requests", REQUESTS))}
        version = versions[-1][1].rsplit("/", 1)[1]
        return {k: spark.read.parquet(f"{table_dir}/{k}/{version}") for k in ("files", "lines", "requests")}

    def process(batch: DataFrame, number: int) -> None:
        version = f"v={number}.{uuid.uuid4().hex[:12]}"

        def write(name: str, rows: DataFrame) -> DataFrame:
            rows.write.parquet(f"{table_dir}/{name}/{version}")
            return spark.read.parquet(f"{table_dir}/{name}/{version}")

        _update(state(before=number), materialize(_news(batch)), write)

    records = facts("save_requests")
    for name in list(FACTS)[1:]:
        records = records.unionByName(facts(name))
    query = (records.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(process)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return state()["requests"].select("batch_id", "n_files", "n_complete", "released")


def released_requests(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every released request once: ``batch_id``."""
    versions = dict(tables.updates(spark, f"{table_dir}/requests"))  # one attempt per micro-batch
    if not versions:
        return spark.createDataFrame([], "batch_id long")
    return spark.read.parquet(*versions.values()).where("released_now").select("batch_id")
