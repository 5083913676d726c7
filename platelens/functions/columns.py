"""Column helpers: well ids, channel columns, numbers and rounding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Key columns of a cell row; every other column of cell_data is a channel.
CELL_KEYS = ("file_id", "line_no", "well", "site", "cell")

# A decimal number as typed into a threshold field: digits with an optional
# fraction, or a fraction alone, with an optional sign.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def channel_columns(cell_data: DataFrame) -> list[str]:
    """Channel columns of a cell table, in table order."""
    return [c for c in cell_data.columns if c not in CELL_KEYS]


def qcol(name: str) -> Column:
    """A column by name, quoted so that any header text is safe."""
    return F.col("`" + name.replace("`", "``") + "`")


def utc_date(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def plate_row(well: Column) -> Column:
    """Plate row of a well id: its first character, case kept."""
    return F.substring(well, 1, 1)


def plate_col(well: Column) -> Column:
    """Plate column of a well id: the rest after the first character, as text."""
    return F.substr(well, F.lit(2))


def is_decimal(text: Column) -> Column:
    return text.rlike(DECIMAL_PATTERN)


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole, multiplying first and unrounded; 0 when whole is 0 or missing."""
    return F.coalesce(F.try_divide(F.lit(100.0) * part.cast("double"), whole.cast("double")), F.lit(0.0))


def round_half_even(value: Column, decimals: int) -> Column:
    """rint(v * 10^d) / 10^d in double precision (half to even, as NumPy rounds)."""
    scale = float(10 ** decimals)
    return F.rint(value * F.lit(scale)) / F.lit(scale)


def null_if_nan(value: Column) -> Column:
    return F.when(~F.isnan(value), value)


def pearson_parts(x: Column, y: Column, tag: str) -> list[Column]:
    """Aggregates for a Pearson correlation of x and y, to finish with ``pearson_from``."""
    return [F.covar_pop(x, y).alias(f"_cov_{tag}"), F.var_pop(x).alias(f"_vx_{tag}"), F.var_pop(y).alias(f"_vy_{tag}")]


def pearson_from(n: Column, tag: str) -> Column:
    """Pearson's r from ``pearson_parts``; null below two pairs or when either side has no variance."""
    vx, vy = F.col(f"_vx_{tag}"), F.col(f"_vy_{tag}")
    return F.when((n >= 2) & (vx > 0) & (vy > 0), F.col(f"_cov_{tag}") / F.sqrt(vx * vy))
