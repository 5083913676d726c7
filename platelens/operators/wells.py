"""Wells, plate grids and per-well counts.

Plate axes are text: the row is the first character of the well id and the
column is the rest, so ``B2``, ``B02`` and ``B002`` are different columns and
``"10"`` sorts before ``"2"``. A plate's grid is its observed rows times its
observed columns; wells of the grid without cells count 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platelens.functions.columns import percent, plate_col, plate_row
from platelens.operators.cells import line_block, line_set


def with_axes(df: DataFrame, well: str = "well") -> DataFrame:
    """Add ``plate_row`` and ``plate_col`` split from a well id column."""
    return df.withColumn("plate_row", plate_row(F.col(well))).withColumn("plate_col", plate_col(F.col(well)))


def split_well(cell_data: DataFrame) -> DataFrame:
    """One row per distinct ``(file_id, well)`` with its plate row and column."""
    return with_axes(cell_data.select("file_id", "well").distinct())


def well_counts(cell_data: DataFrame) -> DataFrame:
    """Cells per file and observed well, pooling all sites."""
    line = F.col("line_no")
    return (cell_data.groupBy("file_id", "well", line_block(line).alias("_block")).agg(line_set(line).alias("_lines"))
            .groupBy("file_id", "well").agg(F.sum(F.bit_count("_lines")).alias("n_cells")))


def densify(per_well: DataFrame, keys: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Complete per-well metrics to each plate's grid, filling empty wells with 0.

    ``per_well`` has one row per key and observed ``well``. One aggregation per
    plate gathers its axes and a map from well id to metrics; the grid is then
    the product of the two sorted axes. A plate's grid is bounded by its size,
    so no group grows with the number of cells.
    """
    keys = list(keys)
    plates = per_well.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("well"), F.struct(*[F.col(m) for m in metrics])))).alias("_wells"),
        F.array_sort(F.collect_set(plate_row(F.col("well")))).alias("_rows"),
        F.array_sort(F.collect_set(plate_col(F.col("well")))).alias("_cols"),
    )
    grid = (plates.select(*keys, "_wells", "_cols", F.explode("_rows").alias("plate_row"))
            .select(*keys, "_wells", "plate_row", F.explode("_cols").alias("plate_col")))
    hit = F.try_element_at(F.col("_wells"), F.concat(F.col("plate_row"), F.col("plate_col")))
    return grid.select(*keys, "plate_row", "plate_col",
                       *[F.coalesce(hit[m], F.lit(0)).cast("long").alias(m) for m in metrics])


def dense_grid(cell_data: DataFrame) -> DataFrame:
    """Every stored plate completed to observed rows times observed columns, with cell counts."""
    return densify(well_counts(cell_data), ["file_id"], ["n_cells"])


def plate_profile_from_counts(counts: DataFrame) -> DataFrame:
    """``plate_profile`` from per-well counts ``(file_id, well, n_cells)``."""
    return (counts.groupBy("file_id").agg(
        F.sum("n_cells").cast("long").alias("n_cells"),
        F.array_sort(F.collect_set(plate_row(F.col("well")))).alias("plate_rows"),
        F.array_sort(F.collect_set(plate_col(F.col("well")))).alias("plate_cols"))
        .withColumn("n_rows", F.size("plate_rows").cast("int"))
        .withColumn("n_cols", F.size("plate_cols").cast("int"))
        .withColumn("shape", F.concat_ws("x", F.col("n_rows").cast("string"), F.col("n_cols").cast("string"))))


def plate_profile(cell_data: DataFrame) -> DataFrame:
    """Per file: cell count, sorted distinct rows and columns, their sizes and the shape ``"<rows>x<cols>"``."""
    return plate_profile_from_counts(well_counts(cell_data))


def percent_positive(totals: DataFrame, positives: DataFrame, keys: Sequence[str] = ("link_id",)) -> DataFrame:
    """Percentage positive from two count tables joined on key and well.

    ``totals`` has ``n_cells`` and ``positives`` has ``n_positive`` per key,
    ``plate_row`` and ``plate_col``. A well in only one table, or with no
    cells, is 0%.
    """
    on = [*keys, "plate_row", "plate_col"]
    joined = totals.select(*on, "n_cells").join(positives.select(*on, "n_positive"), on, "full_outer")
    return joined.select(*on, F.when(F.col("n_cells").isNull() | F.col("n_positive").isNull(), F.lit(0.0))
                         .otherwise(percent(F.col("n_positive"), F.col("n_cells"))).alias("pct_positive"))


def plate_matrix(per_well: DataFrame, keys: Sequence[str] = ("link_id",),
                 metrics: Sequence[str] = ("n_cells", "n_positive", "pct_positive")) -> DataFrame:
    """Reshape per-well metrics on a dense grid to one line per plate row.

    Plates differ in their columns, so instead of a pivot with one table-wide
    column set each line carries its plate's columns in text order
    (``plate_cols``) and the metric values in the same order (``values``).
    One row per key, metric and plate row.
    """
    keys = list(keys)
    long = per_well.select(*keys, "plate_row", "plate_col", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics
    ])).alias("_m")).select(*keys, "_m.metric", "plate_row", "plate_col", "_m.value")
    lines = long.groupBy(*keys, "metric", "plate_row").agg(
        F.array_sort(F.collect_list(F.struct("plate_col", "value"))).alias("_cells"))
    return lines.select(*keys, "metric", "plate_row",
                        F.col("_cells.plate_col").alias("plate_cols"), F.col("_cells.value").alias("values"))
