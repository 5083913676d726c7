"""SQL stating what the analysis, report and export jobs return, in a dialect DuckDB runs."""

from platelens.operators.sql_layouts import _COMPARE
from platelens.operators.sql_wells import _LINK_THRESHOLDS, WELL_SUMMARY_SQL

ANALYSE_EXPERIMENTS_SQL = WELL_SUMMARY_SQL
REFRESH_WELL_SUMMARIES_SQL = WELL_SUMMARY_SQL

# Metadata per link: names with their fallbacks, site count and thresholds in channel order.
_META = """,
long AS (
  SELECT link_id, 'n_cells' AS metric, plate_row, plate_col, CAST(n_cells AS DOUBLE) AS value FROM summary
  UNION ALL SELECT link_id, 'n_positive', plate_row, plate_col, CAST(n_positive AS DOUBLE) FROM summary
  UNION ALL SELECT link_id, 'pct_positive', plate_row, plate_col, pct_positive FROM summary
),
sc AS (SELECT file_id, max(site) AS site_count FROM cell_data GROUP BY file_id),
tl AS (SELECT link_id, list(threshold ORDER BY position) AS thresholds FROM thr GROUP BY link_id),
meta AS (
  SELECT jf.link_id, coalesce(jf.original_file_name, 'unnamed') AS file_name,
         coalesce(j.name, jf.original_file_name, 'unnamed') AS experiment_name, sc.site_count, tl.thresholds
  FROM job_files jf LEFT JOIN jobs j ON j.job_id = jf.job_id LEFT JOIN sc ON sc.file_id = jf.file_id
  LEFT JOIN tl ON tl.link_id = jf.link_id
)
"""

EXPERIMENT_REPORT_SQL = "WITH " + _LINK_THRESHOLDS + _META + """
SELECT l.link_id, m.file_name, m.experiment_name, m.site_count, m.thresholds, l.metric, l.plate_row, l.plate_col, l.value
FROM long l JOIN meta m ON m.link_id = l.link_id
"""

EXPORT_MATRICES_SQL = "WITH " + _LINK_THRESHOLDS + _META + """
SELECT link_id, metric, plate_row, plate_col, value FROM long
"""

COMPARISON_REPORT_SQL = "WITH " + _COMPARE + _META.replace("tl AS", "tl0 AS").replace("LEFT JOIN tl ON tl.link_id = jf.link_id", "") \
    .replace(", sc.site_count, tl.thresholds", ", sc.site_count") + """
SELECT v.comparison_id, 'member' AS section, v.link_id, m.file_name, m.experiment_name, m.site_count,
       l.metric, l.plate_row, l.plate_col, l.value
FROM vmem v JOIN long l ON l.link_id = v.link_id AND l.metric IN ('n_cells', 'pct_positive')
LEFT JOIN meta m ON m.link_id = v.link_id
UNION ALL
SELECT comparison_id, 'mean', NULL, NULL, NULL, NULL, 'mean_pct', plate_row, plate_col, mean_pct FROM compared
UNION ALL
SELECT comparison_id, 'sd', NULL, NULL, NULL, NULL, 'sd_pct', plate_row, plate_col, sd_pct FROM compared
"""

EXPORT_POSITIVE_CELLS_SQL = "WITH " + _LINK_THRESHOLDS + """
SELECT g.link_id, c.file_id, c.line_no, c.well, c.site, c.cell, c.dapi, c.nanog, c.gata6, c.pax6, c.ki67, c.edu
FROM gated g JOIN cells c ON c.file_id = g.file_id AND c.line_no = g.line_no
WHERE g.is_positive
"""
