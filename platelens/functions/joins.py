"""Join helpers: broadcast a side only behind a checked size bound."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a narrow key table (ids and a few numbers) that are safe to broadcast.
BROADCAST_MAX_ROWS = 500_000
# Parts that a group's rows are dealt to when its table is too large to broadcast.
SALTS = 32


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, bound: DataFrame | None = None) -> DataFrame:
    """Hint a broadcast of ``df`` when it has at most ``max_rows`` rows.

    The check counts ``bound`` when given, a catalog table with at least as
    many rows as ``df`` (for example all links when ``df`` holds some of them),
    so the check never has to run ``df``'s own plan. Above the bound no hint
    is given: the join shuffles, and adaptive execution can still switch to a
    broadcast from runtime sizes or split skewed keys.
    """
    n = (bound if bound is not None else df).limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def small_table(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """A small table derived from large ones, written once and broadcast if its checked size allows.

    Writing it first means the size check and the join read the written rows
    instead of recomputing them from the large inputs.
    """
    return broadcast_if_small(materialize(df), max_rows)


def join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str], max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``rows`` to ``groups``, which has one row per value of ``keys``, without bringing a group together.

    The group table is written and broadcast if its checked size allows. Above
    that it is repeated for every salt and joined on key and salt, so a group
    with a large share of all rows is dealt to several tasks.
    """
    groups, keys = materialize(groups), list(keys)
    if groups.limit(max_rows + 1).count() <= max_rows:
        return rows.join(F.broadcast(groups), keys)
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *rows.columns), F.lit(SALTS)).cast("int")
    salted = groups.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("_salt", salt).join(salted, [*keys, "_salt"]).drop("_salt")


def deal_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bring each group of small rows to one of many tasks, for work per group that costs far more than its bytes.

    Adaptive execution joins small partitions by size, which would leave all fits to one task; a partition count
    that is asked for is kept.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def materialize(df: DataFrame) -> DataFrame:
    """Write a small table that several branches of one plan read, so it is computed once.

    Branches that prune different columns of a shared aggregate do not share
    its exchange, so without this each would scan the cell table again. The
    table is written as Parquet below the session's checkpoint folder (a
    shared store that survives executor loss), which also cuts its lineage.
    Without a checkpoint folder the plan is returned unchanged.
    """
    spark = df.sparkSession
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        return df
    path = f"{root.rstrip('/')}/platelens/intermediate/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
