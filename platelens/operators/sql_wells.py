"""SQL stating what the well and gating operators return, in a dialect DuckDB runs.

Each constant states, independently of the DataFrame code, what its operator
returns over the catalog tables registered as views under their own names.
The tests compare the operators with them.
"""

# Distinct measured lines and per-link thresholds by lower-case channel name,
# with null text as zeros, bad items as zeros, short lists ungated and long
# lists dropped.
_THRESHOLDS = """
cells AS (SELECT DISTINCT file_id, line_no, well, site, cell, dapi, nanog, gata6, pax6, ki67, edu FROM cell_data),
links AS (
  SELECT jf.link_id, jf.job_id, jf.file_id, jf.thresholds, sf.channels,
         CASE WHEN jf.thresholds IS NULL THEN NULL ELSE string_split(jf.thresholds, ';') END AS items
  FROM job_files jf JOIN stored_files sf ON sf.file_id = jf.file_id
),
ok_links AS (SELECT * FROM links WHERE items IS NULL OR len(items) <= len(channels)),
positions AS (
  SELECT link_id, channels, items, thresholds, unnest(generate_series(1, len(channels))) AS i FROM ok_links
),
thr AS (
  SELECT link_id, i - 1 AS position, channels[i] AS channel,
         CASE WHEN thresholds IS NULL THEN 0.0::DOUBLE
              WHEN i > len(items) THEN NULL
              WHEN regexp_full_match(items[i], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(items[i] AS DOUBLE)
              ELSE 0.0::DOUBLE END AS threshold,
         thresholds IS NULL OR (i <= len(items)
              AND NOT regexp_full_match(items[i], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS defaulted
  FROM positions
)
"""

# Per-link threshold columns, the gate per cell, and the well summary on each link's grid.
_GATE_SUMMARY = """
gate AS (
  SELECT l.link_id, l.file_id,
         max(threshold) FILTER (WHERE lower(channel) = 'dapi') AS t_dapi,
         max(threshold) FILTER (WHERE lower(channel) = 'nanog') AS t_nanog,
         max(threshold) FILTER (WHERE lower(channel) = 'gata6') AS t_gata6,
         max(threshold) FILTER (WHERE lower(channel) = 'pax6') AS t_pax6,
         max(threshold) FILTER (WHERE lower(channel) = 'ki67') AS t_ki67,
         max(threshold) FILTER (WHERE lower(channel) = 'edu') AS t_edu,
         coalesce(bool_or(threshold > 0), false) AS gate_on
  FROM ok_links l LEFT JOIN thr t ON t.link_id = l.link_id
  GROUP BY l.link_id, l.file_id
),
gated AS (
  SELECT g.link_id, c.file_id, c.line_no, c.well,
         (NOT g.gate_on) OR (
           (t_dapi IS NULL OR coalesce(c.dapi >= t_dapi AND NOT isnan(c.dapi), false)) AND
           (t_nanog IS NULL OR coalesce(c.nanog >= t_nanog AND NOT isnan(c.nanog), false)) AND
           (t_gata6 IS NULL OR coalesce(c.gata6 >= t_gata6 AND NOT isnan(c.gata6), false)) AND
           (t_pax6 IS NULL OR coalesce(c.pax6 >= t_pax6 AND NOT isnan(c.pax6), false)) AND
           (t_ki67 IS NULL OR coalesce(c.ki67 >= t_ki67 AND NOT isnan(c.ki67), false)) AND
           (t_edu IS NULL OR coalesce(c.edu >= t_edu AND NOT isnan(c.edu), false))) AS is_positive
  FROM gate g JOIN cells c ON c.file_id = g.file_id
),
per_well AS (
  SELECT link_id, substr(well, 1, 1) AS plate_row, substr(well, 2) AS plate_col,
         count(*) AS n, count(*) FILTER (WHERE is_positive) AS p
  FROM gated GROUP BY link_id, well
),
grid AS (
  SELECT DISTINCT a.link_id, a.plate_row, b.plate_col FROM per_well a JOIN per_well b ON a.link_id = b.link_id
),
summary AS (
  SELECT g.link_id, g.plate_row, g.plate_col,
         CAST(coalesce(w.n, 0) AS BIGINT) AS n_cells, CAST(coalesce(w.p, 0) AS BIGINT) AS n_positive,
         CASE WHEN coalesce(w.n, 0) = 0 THEN 0.0::DOUBLE ELSE 100.0::DOUBLE * w.p / w.n END AS pct_positive
  FROM grid g LEFT JOIN per_well w
    ON w.link_id = g.link_id AND w.plate_row = g.plate_row AND w.plate_col = g.plate_col
)
"""

_LINK_THRESHOLDS = _THRESHOLDS + "," + _GATE_SUMMARY

# Run-time thresholds by channel name replace the stored ones: NANOG 500, KI67 1000, DAPI 0.
RETHRESHOLD_EXPERIMENTS_SQL = """WITH
cells AS (SELECT DISTINCT file_id, line_no, well, site, cell, dapi, nanog, gata6, pax6, ki67, edu FROM cell_data),
ok_links AS (SELECT jf.link_id, jf.file_id, sf.channels FROM job_files jf JOIN stored_files sf ON sf.file_id = jf.file_id),
thr AS (
  SELECT link_id, channel,
         CASE lower(channel) WHEN 'nanog' THEN 500.0 WHEN 'ki67' THEN 1000.0 WHEN 'dapi' THEN 0.0 END AS threshold
  FROM (SELECT link_id, unnest(channels) AS channel FROM ok_links)
),""" + _GATE_SUMMARY + """
SELECT link_id, plate_row, plate_col, n_cells, n_positive, pct_positive FROM summary
"""

WELL_SUMMARY_SQL = "WITH " + _LINK_THRESHOLDS + """
SELECT link_id, plate_row, plate_col, n_cells, n_positive, pct_positive FROM summary
"""

RESOLVE_THRESHOLDS_SQL = "WITH " + _LINK_THRESHOLDS + """
SELECT link_id, CAST(position AS INTEGER) AS position, channel, threshold, defaulted FROM thr
"""

GATE_BY_EXPERIMENT_SQL = "WITH " + _LINK_THRESHOLDS + """
SELECT link_id, file_id, line_no, well, is_positive FROM gated
"""

WELL_COUNTS_SQL = """
SELECT file_id, well, count(*) AS n_cells
FROM (SELECT DISTINCT file_id, line_no, well FROM cell_data) GROUP BY file_id, well
"""

SPLIT_WELL_SQL = """
SELECT DISTINCT file_id, well, substr(well, 1, 1) AS plate_row, substr(well, 2) AS plate_col FROM cell_data
"""

DENSE_GRID_SQL = """
WITH w AS (
  SELECT file_id, substr(well, 1, 1) AS plate_row, substr(well, 2) AS plate_col, count(*) AS n
  FROM (SELECT DISTINCT file_id, line_no, well FROM cell_data) GROUP BY file_id, well
),
grid AS (SELECT DISTINCT a.file_id, a.plate_row, b.plate_col FROM w a JOIN w b ON a.file_id = b.file_id)
SELECT g.file_id, g.plate_row, g.plate_col, CAST(coalesce(w.n, 0) AS BIGINT) AS n_cells
FROM grid g LEFT JOIN w ON w.file_id = g.file_id AND w.plate_row = g.plate_row AND w.plate_col = g.plate_col
"""

PLATE_PROFILE_SQL = """
WITH c AS (SELECT DISTINCT file_id, line_no, well FROM cell_data)
SELECT file_id, count(*) AS n_cells,
       list_sort(list_distinct(list(substr(well, 1, 1)))) AS plate_rows,
       list_sort(list_distinct(list(substr(well, 2)))) AS plate_cols,
       CAST(count(DISTINCT substr(well, 1, 1)) AS INTEGER) AS n_rows,
       CAST(count(DISTINCT substr(well, 2)) AS INTEGER) AS n_cols,
       count(DISTINCT substr(well, 1, 1)) || 'x' || count(DISTINCT substr(well, 2)) AS shape
FROM c GROUP BY file_id
"""

SITE_COUNT_SQL = "SELECT file_id, max(site) AS site_count FROM cell_data GROUP BY file_id"

SITE_CELL_COUNTS_SQL = """
SELECT file_id, well, site, count(*) AS n_cells
FROM (SELECT DISTINCT file_id, line_no, well, site FROM cell_data) GROUP BY file_id, well, site
"""

THRESHOLD_GATE_SQL = """
SELECT DISTINCT file_id, line_no FROM cell_data
WHERE nanog IS NOT NULL AND NOT isnan(nanog) AND nanog >= 500
  AND ki67 IS NOT NULL AND NOT isnan(ki67) AND ki67 >= 1000
"""

CHANNEL_VALUES_SQL = """
SELECT * FROM (
  UNPIVOT (SELECT DISTINCT file_id, line_no, well, site, cell, dapi, nanog, gata6, pax6, ki67, edu FROM cell_data)
  ON dapi, nanog, gata6, pax6, ki67, edu INTO NAME channel VALUE value
) WHERE value IS NOT NULL
"""

DUPLICATE_CELL_LINES_SQL = """
WITH r AS (SELECT file_id, count(*) AS n_rows, count(DISTINCT line_no) AS n_lines FROM cell_data GROUP BY file_id),
m AS (
  SELECT file_id, count(*) AS n_measurements FROM (
    SELECT DISTINCT file_id, well, site, cell, dapi, nanog, gata6, pax6, ki67, edu
    FROM (SELECT DISTINCT * FROM cell_data)) GROUP BY file_id
)
SELECT r.file_id, r.n_rows, r.n_lines, r.n_rows - r.n_lines AS n_redelivered, r.n_lines - m.n_measurements AS n_repeated
FROM r JOIN m ON m.file_id = r.file_id
"""

STREAM_WELL_COUNTS_SQL = WELL_COUNTS_SQL

PERCENT_POSITIVE_SQL = "WITH " + _LINK_THRESHOLDS + f"""
SELECT jf.link_id, g.plate_row, g.plate_col, coalesce(s.pct_positive, 0.0) AS pct_positive
FROM job_files jf JOIN ({DENSE_GRID_SQL}) g USING (file_id)
LEFT JOIN summary s ON s.link_id = jf.link_id AND s.plate_row = g.plate_row AND s.plate_col = g.plate_col
"""
