"""Cell-level operators over the stored cell table.

Rows of one ``(file_id, line_no)`` are copies of one measured line, so every
operator counts a line once. The de-duplication hashes on the full key
``(file_id, line_no)``, which spreads even a file holding a large share of all
rows evenly over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platelens.functions.columns import channel_columns, qcol
from platelens.functions.joins import materialize


# Repeated line keys up to which their rows are set apart with a broadcast instead of a full exchange.
REPEATED_KEYS_MAX = 2_000_000
# Columns up to which exchanging the rows costs hardly more than exchanging their keys.
NARROW_COLUMNS = 4
# Neighbouring lines that one 64-bit number tells apart.
LINE_BLOCK = 64


def distinct_cells(cell_data: DataFrame) -> DataFrame:
    """One row per measured line ``(file_id, line_no)``.

    Rows sharing a line key are identical copies, so one copy per key is kept.
    A selection of few columns goes through one hash de-duplication, which
    reads the table once. For wide rows, exchanging all of them to find the copies would be the widest shuffle
    of the job, so the repeated keys are found first with a count per key,
    which exchanges only the two key columns after map-side combining. When
    that key table is written and its checked size allows a broadcast, rows
    of keys that occur once pass straight through with no exchange, and only
    the rows of repeated keys are de-duplicated. Otherwise (or without a
    checkpoint folder to write to) all rows go through one hash
    de-duplication over the selected columns, which must include the keys.
    """
    if "file_id" not in cell_data.columns or "line_no" not in cell_data.columns:
        raise ValueError("distinct_cells needs the line key columns file_id and line_no")
    spark = cell_data.sparkSession
    if len(cell_data.columns) <= NARROW_COLUMNS or not spark.sparkContext.getCheckpointDir():
        return cell_data.distinct()
    repeated = materialize(cell_data.groupBy("file_id", "line_no").count().where("count > 1")
                           .select("file_id", "line_no"))
    if repeated.limit(REPEATED_KEYS_MAX + 1).count() > REPEATED_KEYS_MAX:
        return cell_data.distinct()
    keys = F.broadcast(repeated)
    once = cell_data.join(keys, ["file_id", "line_no"], "left_anti")
    copies = cell_data.join(keys, ["file_id", "line_no"], "left_semi").distinct()
    return once.unionByName(copies)


def line_set(line_no: Column, where: Column | None = None) -> Column:
    """Aggregate: which lines of a block of neighbouring ones occur, as one bit each; with ``where``, those that fulfil it.

    Group by ``line_block`` besides other keys. Copies of a line set the same bit,
    so a line counts once although its number is no key of the aggregation, which
    then holds a row per block in memory and not one per line.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(line_no, F.lit(LINE_BLOCK)).cast("int"))
    return F.coalesce(F.bit_or(bit if where is None else F.when(where, bit)), F.lit(0).cast("long"))


def line_block(line_no: Column) -> Column:
    """The block of ``LINE_BLOCK`` neighbouring lines that a line is in."""
    return F.shiftright(line_no.cast("long"), 6)


def channel_values(cell_data: DataFrame) -> DataFrame:
    """One row per cell and channel with a non-null value; ``channel`` is the lower-case column name."""
    channels = channel_columns(cell_data)
    cells = distinct_cells(cell_data)
    keys = [c for c in ("file_id", "line_no", "well", "site", "cell") if c in cells.columns]
    long = cells.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(c.lower()).alias("channel"), qcol(c).cast("double").alias("value")) for c in channels
    ])).alias("_cv"))
    return (long.select(*keys, F.col("_cv.channel").alias("channel"), F.col("_cv.value").alias("value"))
            .where(F.col("value").isNotNull()))


def site_count(cell_data: DataFrame) -> DataFrame:
    """The reported number of sites of each file: its largest site number, not a distinct count."""
    return cell_data.groupBy("file_id").agg(F.max("site").cast("long").alias("site_count"))


def site_cell_counts(cell_data: DataFrame) -> DataFrame:
    """Cells per file, well (exact text) and imaging site."""
    return (distinct_cells(cell_data.select("file_id", "line_no", "well", "site"))
            .groupBy("file_id", "well", "site").agg(F.count(F.lit(1)).alias("n_cells")))


def duplicate_cell_lines(cell_data: DataFrame) -> DataFrame:
    """Per file: all rows, distinct lines, re-delivered rows and repeated measurement lines.

    A repeated line is a distinct line number whose well, site, cell and all
    channel values (nulls equal) match an earlier line of the same file.
    """
    channels = channel_columns(cell_data)
    rows = cell_data.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_rows"))
    measurement = ["well", "site", "cell", *channels]
    groups = (distinct_cells(cell_data).groupBy("file_id", *[qcol(c) for c in measurement])
              .agg(F.count(F.lit(1)).alias("_lines")))
    per_file = groups.groupBy("file_id").agg(F.sum("_lines").cast("long").alias("n_lines"),
                                             F.count(F.lit(1)).alias("_measurements"))
    return (rows.join(per_file, "file_id")
            .select("file_id", "n_rows", "n_lines",
                    (F.col("n_rows") - F.col("n_lines")).alias("n_redelivered"),
                    (F.col("n_lines") - F.col("_measurements")).alias("n_repeated")))
