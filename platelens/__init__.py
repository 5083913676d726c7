"""platelens: Spark jobs for multi-well plate microscopy data.

Every function takes and returns DataFrames keyed by stored file (``file_id``),
job file (``link_id``) or comparison request, so one job handles any number of
experiments. ``platelens.run`` holds ready-made jobs that read the catalog
tables from a folder of Parquet files.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "run"]
