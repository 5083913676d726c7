"""Builders for small test tables and a comparison of Spark results with DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

CELL_SCHEMA_TAIL = "file_id long, line_no long, well string, site long, cell long"
TABLES = ("owners", "stored_files", "cell_data", "layouts", "jobs", "job_files", "comparison_requests", "uploads",
          "upload_lines", "save_requests", "upload_line_counts")


def cells(spark, rows, channels=("oct4", "sox17")):
    """Cell rows ``(file_id, line_no, well, site, cell, *values)`` with the given channel columns."""
    schema = CELL_SCHEMA_TAIL + "".join(f", {c} double" for c in channels)
    return spark.createDataFrame(rows, schema)


def one_well(spark, values, channels=("oct4", "sox17"), well="B02"):
    """Cells of file 1 in one well, site 1, numbered from 1, with the given value tuples."""
    rows = [(1, i + 2, well, 1, i + 1, *[float(x) for x in v]) for i, v in enumerate(values)]
    return cells(spark, rows, channels)


def link(spark, thresholds, channels=("OCT4", "SOX17"), file_id=1, link_id=10):
    job_files = spark.createDataFrame(
        [(link_id, 100, file_id, 1, "plate.csv", thresholds)],
        "link_id long, job_id long, file_id long, owner_id long, original_file_name string, thresholds string")
    stored = spark.createDataFrame([(file_id, 1, "p", 10, "h", list(channels))],
                                   "file_id long, owner_id long, path string, size_bytes long, sha256 string, "
                                   "channels array<string>")
    return job_files, stored


def canon(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, pd.Timestamp):
        value = value.tz_convert("UTC").tz_localize(None) if value.tzinfo else value
        return value.to_pydatetime().isoformat()
    if isinstance(value, dt.datetime):
        return (value.astimezone(dt.timezone.utc).replace(tzinfo=None) if value.tzinfo else value).isoformat()
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time()).isoformat()
    return value


def rows_of(frame: pd.DataFrame, columns) -> list:
    out = []
    for rec in frame[list(columns)].itertuples(index=False):
        out.append(tuple(canon(None if (v is None or (isinstance(v, float) and math.isnan(v))) else v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duckdb_rows(folder, sql: str, columns) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return rows_of(con.execute(sql).df(), columns)


def assert_same_rows(spark_df, expected: list, columns=None):
    columns = columns or spark_df.columns
    got = rows_of(spark_df.toPandas(), columns)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6), (g, e)
            else:
                assert a == b, (g, e)
