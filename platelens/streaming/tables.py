"""Result tables kept current by streaming micro-batches.

Each micro-batch appends only its updated rows, as ``<table>/v=<batch id>.<attempt>``,
and readers take the newest row of every key. A batch that is re-run after a
failure has the same id and input, so any complete attempt of it holds the
same rows and the table is exactly-once; nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platelens.sources import storage


def updates(spark: SparkSession, table_dir: str) -> list[tuple[int, str]]:
    """Complete updates as ``(batch id, folder)``, oldest first."""
    found = []
    for name in storage.child_dirs(spark, table_dir):
        number = name[2:].split(".", 1)[0]
        if name.startswith("v=") and number.isdigit() and storage.exists(spark, f"{table_dir}/{name}/_SUCCESS"):
            found.append((int(number), f"{table_dir}/{name}"))
    return sorted(found)


def append_update(table_dir: str, batch_id: int, rows: DataFrame) -> None:
    """Write the rows that micro-batch ``batch_id`` has updated, one per key."""
    rows.write.parquet(f"{table_dir}/v={batch_id}.{uuid.uuid4().hex[:12]}")


def read_latest(spark: SparkSession, table_dir: str, keys: Sequence[str]) -> DataFrame | None:
    """The newest row of every key, or nothing before the first update."""
    folders = dict(updates(spark, table_dir))  # one complete attempt per batch
    if not folders:
        return None
    rows = spark.read.parquet(*folders.values())
    batch = F.regexp_extract("_metadata.file_path", r"/v=([0-9]+)\.[0-9a-f]+/[^/]*$", 1).cast("long")
    others = [c for c in rows.columns if c not in keys]
    return (rows.select("*", batch.alias("_batch")).groupBy(*keys)
            .agg(F.max_by(F.struct(*others), "_batch").alias("_newest"))
            .select(*keys, "_newest.*").select(*rows.columns))
