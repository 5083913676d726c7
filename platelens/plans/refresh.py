"""Keep a stored table of well summaries current, recomputing only job files whose inputs changed.

The table is a folder of numbered snapshots, ``<table>/v=<n>.<attempt>/rows``
and ``.../state``; a snapshot counts once its ``state`` folder is complete,
and readers take the highest complete one. Nothing is overwritten: an
interrupted attempt leaves an incomplete folder that readers skip. ``state`` holds, per
link, what its result depends on: file, threshold text, the stored file's
hash and channels, and a digest of the file's cell rows.

A run compares the current state with the stored one. Links that are new or
changed are gated and counted again (only their cells are read through the
join), links that no longer exist or no longer qualify are dropped, and the
rows of all other links are carried over unchanged from the previous
snapshot. When nothing changed nothing is written, so a rerun is a no-op.
Old snapshots are kept; removing them is left to the table's owner.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platelens.operators.gating import well_summary
from platelens.sources import storage

ROW_COLUMNS = ["link_id", "plate_row", "plate_col", "n_cells", "n_positive", "pct_positive"]
STATE_COLUMNS = ["link_id", "file_id", "thresholds", "sha256", "channels", "n_rows", "rows_sum"]


def _complete_versions(spark: SparkSession, table_dir: str) -> list[tuple[int, str]]:
    found = []
    for name in storage.child_dirs(spark, table_dir):
        number = name[2:].split(".", 1)[0]
        if name.startswith("v=") and number.isdigit() and storage.exists(spark, f"{table_dir}/{name}/state/_SUCCESS"):
            found.append((int(number), f"{table_dir}/{name}"))
    return sorted(found)


def latest_version(spark: SparkSession, table_dir: str) -> int | None:
    """The highest complete snapshot number, or None for a new table."""
    found = _complete_versions(spark, table_dir)
    return found[-1][0] if found else None


def read_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    found = _complete_versions(spark, table_dir)
    return spark.read.parquet(f"{found[-1][1]}/rows") if found else None


def link_state(job_files: DataFrame, stored_files: DataFrame, cell_data: DataFrame) -> DataFrame:
    """What each link's summary depends on. The cell digest is the sum of row hashes per file, in any order."""
    files = cell_data.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.xxhash64(*cell_data.columns).cast("decimal(38,0)")).alias("rows_sum"))
    return (job_files.select("link_id", "file_id", "thresholds")
            .join(stored_files.select("file_id", "sha256", "channels"), "file_id")
            .join(files, "file_id").select(*STATE_COLUMNS))


def refresh_well_summaries(spark: SparkSession, job_files: DataFrame, stored_files: DataFrame, cell_data: DataFrame,
                           table_dir: str) -> DataFrame:
    """Merge current well summaries into the table at ``table_dir`` and return the table after the run."""
    state = link_state(job_files, stored_files, cell_data)
    found = _complete_versions(spark, table_dir)
    version, current = (found[-1] if found else (None, None))
    old_state = spark.read.parquet(f"{current}/state") if found else None
    # A snapshot whose state holds other columns, from another release, is computed anew.
    comparable = found and set(old_state.columns) == set(STATE_COLUMNS)
    if not comparable:
        changed = state.select("link_id")
        kept_rows = None
        removed_any = False
    else:
        same = [state[c].eqNullSafe(old_state[c]) for c in STATE_COLUMNS]
        cond = same[0]
        for s in same[1:]:
            cond = cond & s
        unchanged = state.join(old_state, cond, "left_semi").select("link_id")
        changed = state.select("link_id").join(unchanged, "link_id", "left_anti")
        old_rows = spark.read.parquet(f"{current}/rows")
        kept_rows = old_rows.join(unchanged, "link_id", "left_semi")
        removed_any = old_state.select("link_id").join(state.select("link_id"), "link_id", "left_anti").limit(1).count() > 0
    if comparable and not removed_any and changed.limit(1).count() == 0:
        return spark.read.parquet(f"{current}/rows").select(*ROW_COLUMNS)
    fresh = well_summary(job_files.join(changed, "link_id", "left_semi"), stored_files, cell_data).select(*ROW_COLUMNS)
    rows = fresh if kept_rows is None else kept_rows.select(*ROW_COLUMNS).unionByName(fresh)
    target = f"{table_dir}/v={(version or 0) + 1}.{uuid.uuid4().hex[:12]}"
    (rows.repartition("link_id").sortWithinPartitions("link_id", "plate_row", "plate_col")
     .write.parquet(f"{target}/rows"))
    # Links without result rows keep their state too, or every run would compute them again.
    state.write.parquet(f"{target}/state")
    return spark.read.parquet(f"{target}/rows").select(*ROW_COLUMNS)
