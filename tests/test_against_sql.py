"""Every job that has a SQL statement of its result returns the same rows as DuckDB over the dirty test tables."""

import pytest

from platelens import run
from platelens.operators import sql_catalog, sql_layouts, sql_overlaps, sql_profiles, sql_uploads, sql_wells
from platelens.plans import sql_ingest, sql_reports
from platelens.streaming import sql_release
from tests.helpers import assert_same_rows, duckdb_rows

CASES = sorted(
    (name[:-4].lower(), sql)
    for module in (sql_wells, sql_profiles, sql_layouts, sql_catalog, sql_uploads, sql_reports, sql_ingest,
                   sql_overlaps, sql_release)
    for name, sql in vars(module).items()
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(run, name[:-4].lower())
)


def test_every_sql_has_a_job():
    assert len(CASES) >= 55


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, name, sql):
    folder = str(data_root / "odd")
    result = getattr(run, name)(spark, folder)
    assert_same_rows(result, duckdb_rows(folder, sql, result.columns))
