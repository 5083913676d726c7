"""Reading corpus tables and joining side tables whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes of ids and texts that a side table may hold to be sent to every executor.
BROADCAST_MAX_BYTES = 32 << 20


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def broadcast_within(df: DataFrame, row_bytes, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast of ``df`` if the sum of ``row_bytes`` over its rows is at most ``max_bytes``.

    ``df`` should be a written table, as it is read once for the check. Above
    the limit the join shuffles both sides.
    """
    total = df.agg(F.sum(F.lit(row_bytes) if isinstance(row_bytes, int) else row_bytes)).first()[0] or 0
    return F.broadcast(df) if total <= max_bytes else df
