"""Per-well cell counts of stored files, kept current while cell rows stream in.

Rows of one ``(file_id, line_no)`` may arrive several times and at any time.
The stream drops repeats with a de-duplicating state store keyed by the line
key, counts cells per file and well with a streaming aggregation, and appends
each micro-batch's updated counts to the result table. Progress, seen
line keys and counts live in the checkpoint, so a restart resumes where the
last committed micro-batch ended and counts nothing twice.

The seen-key state grows with the number of distinct lines, so by default the
RocksDB state store keeps it on disk, with checkpoints to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from platelens.streaming import tables

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_state_store(spark: SparkSession, state_store: str | None) -> None:
    if state_store == "rocksdb":
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def stream_well_counts(spark: SparkSession, source: str, schema: StructType, checkpoint_dir: str, table_dir: str,
                       max_files_per_trigger: int | None = None, state_store: str | None = "rocksdb") -> DataFrame:
    """Process every cell file available under ``source`` (a folder or glob) and return the counts table.

    Runs with an available-now trigger: it reads what has arrived, commits,
    and stops; calling it again later continues from the checkpoint.
    """
    use_state_store(spark, state_store)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    cells = reader.parquet(source)
    counts = (cells.select("file_id", "line_no", "well").dropDuplicates(["file_id", "line_no"])
              .groupBy("file_id", "well").count().withColumnRenamed("count", "n_cells"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        tables.append_update(table_dir, batch_id, batch)

    query = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
             .foreachBatch(merge).trigger(availableNow=True).start())
    query.awaitTermination()
    result = tables.read_latest(spark, table_dir, ["file_id", "well"])
    if result is None:
        return spark.createDataFrame([], "file_id long, well string, n_cells long")
    return result.select("file_id", "well", "n_cells")
