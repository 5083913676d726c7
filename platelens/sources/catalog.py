"""The catalog tables, stored as one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "owners", "stored_files", "cell_data", "layouts", "jobs", "job_files",
    "comparison_requests", "uploads", "upload_lines", "save_requests", "upload_line_counts",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}")
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Catalog:
    """Lazy access to the catalog tables of one folder: ``Catalog(spark, d).cell_data``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
