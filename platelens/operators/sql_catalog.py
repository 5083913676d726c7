"""SQL stating what the catalog operators return, in a dialect DuckDB runs."""

DEDUPE_FILES_SQL = """
SELECT f.file_id, f.sha256, c.canonical_file_id, f.file_id <> c.canonical_file_id AS is_copy
FROM stored_files f JOIN (SELECT sha256, min(file_id) AS canonical_file_id FROM stored_files GROUP BY sha256) c
  ON c.sha256 = f.sha256
"""

STORAGE_USAGE_SQL = """
WITH u AS (
  SELECT x.owner_id, sum(f.size_bytes) AS used FROM (
    SELECT DISTINCT j.owner_id, jf.file_id FROM jobs j JOIN job_files jf ON jf.job_id = j.job_id
  ) x JOIN stored_files f ON f.file_id = x.file_id GROUP BY x.owner_id
)
SELECT o.owner_id, CAST(coalesce(u.used, 0) AS BIGINT) AS used_bytes,
       CAST(floor(coalesce(o.quota_gb, 5.0) * 1e9) AS BIGINT) AS quota_bytes,
       coalesce(u.used, 0) > CAST(floor(coalesce(o.quota_gb, 5.0) * 1e9) AS BIGINT) AS over_quota
FROM owners o LEFT JOIN u ON u.owner_id = o.owner_id
"""

UNREFERENCED_ASSETS_SQL = """
WITH s AS (SELECT job_id, layout_id FROM jobs WHERE created_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00')
SELECT 'file' AS asset_type, file_id AS asset_id FROM stored_files
WHERE file_id NOT IN (SELECT file_id FROM job_files WHERE job_id IN (SELECT job_id FROM s) AND file_id IS NOT NULL)
UNION ALL
SELECT 'layout', layout_id FROM layouts
WHERE NOT keep_when_unused AND layout_id NOT IN (SELECT layout_id FROM s WHERE layout_id IS NOT NULL)
"""

CATALOG_INTEGRITY_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'link_missing_file' AS kind, link_id AS subject_id FROM job_files
   WHERE file_id NOT IN (SELECT file_id FROM stored_files)
  UNION ALL SELECT 'link_missing_job', link_id FROM job_files WHERE job_id NOT IN (SELECT job_id FROM jobs)
  UNION ALL SELECT 'file_without_cells', file_id FROM stored_files
   WHERE file_id NOT IN (SELECT file_id FROM cell_data)
  UNION ALL SELECT DISTINCT 'cells_without_file', file_id FROM cell_data
   WHERE file_id NOT IN (SELECT file_id FROM stored_files)
  UNION ALL SELECT 'job_missing_layout', job_id FROM jobs
   WHERE layout_id IS NOT NULL AND layout_id NOT IN (SELECT layout_id FROM layouts)
  UNION ALL SELECT 'request_missing_job', comparison_id FROM comparison_requests
   WHERE job_id NOT IN (SELECT job_id FROM jobs)
)
"""

OWNER_ACTIVITY_MONTHLY_SQL = """
WITH j AS (SELECT job_id, owner_id, CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month FROM jobs)
SELECT j.owner_id, j.month, count(DISTINCT j.job_id) AS n_jobs, count(jf.link_id) AS n_links,
       count(DISTINCT jf.file_id) AS n_files
FROM j LEFT JOIN job_files jf ON jf.job_id = j.job_id
GROUP BY j.owner_id, j.month
"""

STORAGE_GROWTH_MONTHLY_SQL = """
WITH m AS (
  SELECT owner_id, CAST(date_trunc('month', stored_at AT TIME ZONE 'UTC') AS DATE) AS month,
         count(*) AS n_files, CAST(sum(size_bytes) AS BIGINT) AS new_bytes
  FROM stored_files GROUP BY ALL
)
SELECT *, CAST(sum(new_bytes) OVER (PARTITION BY owner_id ORDER BY month) AS BIGINT) AS cum_bytes FROM m
"""

CHECK_SHAPES_SQL = """
WITH prof AS (
  SELECT file_id, count(DISTINCT substr(well, 1, 1)) AS n_rows, count(DISTINCT substr(well, 2)) AS n_cols
  FROM cell_data GROUP BY file_id
),
shaped AS (SELECT jf.link_id, jf.job_id, p.n_rows, p.n_cols FROM job_files jf JOIN prof p ON p.file_id = jf.file_id),
in_jobs AS (SELECT s.*, j.layout_id FROM shaped s JOIN jobs j ON j.job_id = s.job_id),
req AS (SELECT DISTINCT comparison_id, job_id FROM comparison_requests),
ex AS (SELECT * FROM req WHERE job_id IN (SELECT job_id FROM jobs)),
mem AS (SELECT ex.comparison_id, s.link_id, s.n_rows, s.n_cols FROM ex JOIN shaped s ON s.job_id = ex.job_id),
per_req AS (
  SELECT r.comparison_id,
         (SELECT count(DISTINCT job_id) FROM ex WHERE ex.comparison_id = r.comparison_id) AS n_jobs,
         (SELECT count(*) FROM mem WHERE mem.comparison_id = r.comparison_id) AS n_members,
         (SELECT count(DISTINCT n_rows || 'x' || n_cols) FROM mem WHERE mem.comparison_id = r.comparison_id) AS n_shapes
  FROM (SELECT DISTINCT comparison_id FROM req) r
)
SELECT 'job_mixed_shapes' AS kind, job_id AS subject_id FROM in_jobs GROUP BY job_id
HAVING count(DISTINCT n_rows || 'x' || n_cols) > 1
UNION ALL
SELECT DISTINCT 'layout_mismatch', i.job_id FROM in_jobs i JOIN layouts l ON l.layout_id = i.layout_id
WHERE l.row_count <> i.n_rows OR l.col_count <> i.n_cols
UNION ALL
SELECT 'comparison_too_small', comparison_id FROM per_req WHERE n_jobs < 2 OR n_members < 2
UNION ALL
SELECT 'comparison_mixed_shapes', comparison_id FROM per_req WHERE n_shapes > 1
"""

THRESHOLD_AUDIT_SQL = """
SELECT jf.link_id, CAST(len(sf.channels) AS INTEGER) AS n_channels,
       CAST(CASE WHEN jf.thresholds IS NOT NULL THEN len(string_split(jf.thresholds, ';')) END AS INTEGER) AS n_items,
       CASE WHEN sf.file_id IS NULL THEN 'no_file'
            WHEN jf.thresholds IS NULL THEN 'null'
            WHEN len(string_split(jf.thresholds, ';')) > len(sf.channels) THEN 'too_long'
            WHEN len(list_filter(string_split(jf.thresholds, ';'),
                 lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))) > 0 THEN 'defaulted'
            WHEN len(string_split(jf.thresholds, ';')) < len(sf.channels) THEN 'short'
            WHEN len(list_filter(string_split(jf.thresholds, ';'), lambda x: CAST(x AS DOUBLE) <> 0)) = 0 THEN 'all_zero'
            ELSE 'ok' END AS status
FROM job_files jf LEFT JOIN stored_files sf ON sf.file_id = jf.file_id
"""

THRESHOLD_SWEEP_SQL = """
WITH c AS (SELECT DISTINCT file_id, line_no, well, ki67 FROM cell_data),
files AS (SELECT file_id FROM c GROUP BY file_id HAVING count(ki67) > 0),
w AS (SELECT file_id, substr(well, 1, 1) AS plate_row, substr(well, 2) AS plate_col, well FROM c
      WHERE file_id IN (SELECT file_id FROM files) GROUP BY file_id, well),
grid AS (SELECT DISTINCT a.file_id, a.plate_row, b.plate_col FROM w a JOIN w b ON a.file_id = b.file_id),
t AS (SELECT unnest([0.0, 250.0, 500.0, 1000.0, 2000.0, 4000.0, 8000.0]::DOUBLE[]) AS threshold),
counts AS (
  SELECT c.file_id, substr(c.well, 1, 1) AS plate_row, substr(c.well, 2) AS plate_col, t.threshold,
         count(*) AS n, count(*) FILTER (WHERE t.threshold = 0 OR c.ki67 >= t.threshold) AS p
  FROM c JOIN files f ON f.file_id = c.file_id CROSS JOIN t GROUP BY ALL
)
SELECT g.file_id, g.plate_row, g.plate_col, t.threshold, CAST(coalesce(k.n, 0) AS BIGINT) AS n_cells,
       CAST(coalesce(k.p, 0) AS BIGINT) AS n_positive,
       CASE WHEN coalesce(k.n, 0) = 0 THEN 0.0 ELSE 100.0::DOUBLE * k.p / k.n END AS pct_positive
FROM grid g CROSS JOIN t
LEFT JOIN counts k ON k.file_id = g.file_id AND k.plate_row = g.plate_row AND k.plate_col = g.plate_col
 AND k.threshold = t.threshold
"""
