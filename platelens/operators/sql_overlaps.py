"""SQL stating which files overlap, in a dialect DuckDB runs."""

OVERLAPPING_FILES_SQL = """
WITH m AS (
  SELECT DISTINCT file_id, concat_ws('/', well, site, cell, coalesce(dapi::text, '-'), coalesce(nanog::text, '-'),
         coalesce(gata6::text, '-'), coalesce(pax6::text, '-'), coalesce(ki67::text, '-'), coalesce(edu::text, '-')) AS t
  FROM cell_data),
n AS (SELECT file_id, count(*) AS n FROM m GROUP BY file_id),
s AS (SELECT a.file_id AS file_a, b.file_id AS file_b, count(*) AS n_shared
      FROM m a JOIN m b ON a.t = b.t AND a.file_id < b.file_id GROUP BY a.file_id, b.file_id)
SELECT s.file_a, s.file_b, s.n_shared, s.n_shared / least(na.n, nb.n) AS share, fa.sha256 = fb.sha256 AS same_bytes
FROM s JOIN n na ON na.file_id = s.file_a JOIN n nb ON nb.file_id = s.file_b
LEFT JOIN stored_files fa ON fa.file_id = s.file_a LEFT JOIN stored_files fb ON fb.file_id = s.file_b
WHERE s.n_shared / least(na.n, nb.n) >= 0.5
"""
