"""SQL stating labels, replicate comparisons and plate quality results, in a dialect DuckDB runs."""

from platelens.operators.sql_wells import _LINK_THRESHOLDS

# Per stored file: sorted distinct plate rows and columns of its distinct lines.
_PROFILE = """
prof AS (
  SELECT file_id, list_sort(list_distinct(list(substr(well, 1, 1)))) AS rows_,
         list_sort(list_distinct(list(substr(well, 2)))) AS cols_,
         count(DISTINCT substr(well, 1, 1)) AS n_rows, count(DISTINCT substr(well, 2)) AS n_cols
  FROM (SELECT DISTINCT file_id, line_no, well FROM cell_data) GROUP BY file_id
)
"""

# Labels of every grid well of links whose job has a stored layout.
_LABELS = """
lk AS (
  SELECT jf.link_id, jf.file_id, l.row_labels, l.col_labels, l.well_labels
  FROM job_files jf JOIN jobs j ON j.job_id = jf.job_id JOIN layouts l ON l.layout_id = j.layout_id
),
lg AS (SELECT lk.*, p.rows_, p.cols_, unnest(generate_series(1, len(p.rows_))) AS i FROM lk JOIN prof p ON p.file_id = lk.file_id),
lg2 AS (SELECT *, unnest(generate_series(1, len(cols_))) AS j FROM lg),
lab AS (
  SELECT link_id, rows_[i] AS plate_row, cols_[j] AS plate_col,
         coalesce(nullif(row_labels[i], ''), rows_[i]) AS row_label,
         coalesce(nullif(col_labels[j], ''), cols_[j]) AS col_label,
         well_labels[(i - 1) * len(cols_) + j] AS raw_well
  FROM lg2
),
labels AS (
  SELECT link_id, plate_row, plate_col, row_label, col_label,
         coalesce(nullif(raw_well, ''), row_label || '_' || col_label) AS well_label
  FROM lab
)
"""

RESOLVE_LABELS_SQL = "WITH " + _PROFILE + "," + _LABELS + "SELECT * FROM labels"

_ANNOTATED = _LINK_THRESHOLDS + "," + _PROFILE + "," + _LABELS + """,
annotated AS (
  SELECT s.*, l.row_label, l.col_label, l.well_label
  FROM summary s LEFT JOIN labels l
    ON l.link_id = s.link_id AND l.plate_row = s.plate_row AND l.plate_col = s.plate_col
)
"""

ANNOTATE_WELLS_SQL = "WITH " + _ANNOTATED + "SELECT * FROM annotated"

# Members of valid comparison requests and per-well statistics on the first member's grid.
_COMPARE = _ANNOTATED + """,
req AS (SELECT DISTINCT comparison_id, position, job_id FROM comparison_requests),
jp AS (SELECT comparison_id, job_id, min(position) AS job_position
       FROM req WHERE job_id IN (SELECT job_id FROM jobs) GROUP BY comparison_id, job_id),
mem AS (SELECT jp.comparison_id, jp.job_id, jp.job_position, jf.link_id, jf.file_id
        FROM jp JOIN job_files jf ON jf.job_id = jp.job_id),
chk AS (
  SELECT m.comparison_id, count(DISTINCT m.job_id) AS n_jobs, count(*) AS n_members,
         count(*) FILTER (WHERE p.file_id IS NULL) AS no_cells,
         count(DISTINCT p.n_rows || 'x' || p.n_cols) AS n_shapes
  FROM mem m LEFT JOIN prof p ON p.file_id = m.file_id GROUP BY m.comparison_id
),
valid AS (SELECT comparison_id, n_members FROM chk WHERE n_jobs >= 2 AND n_members >= 2 AND no_cells = 0 AND n_shapes = 1),
vmem AS (SELECT m.* FROM mem m WHERE m.comparison_id IN (SELECT comparison_id FROM valid)),
first_m AS (
  SELECT comparison_id, link_id, file_id FROM (
    SELECT *, row_number() OVER (PARTITION BY comparison_id ORDER BY job_position, link_id) AS rn FROM vmem) WHERE rn = 1
),
fg AS (SELECT f.comparison_id, f.link_id, unnest(p.rows_) AS plate_row, p.cols_ FROM first_m f JOIN prof p ON p.file_id = f.file_id),
grid_c AS (SELECT comparison_id, link_id, plate_row, unnest(cols_) AS plate_col FROM fg),
vals AS (SELECT m.comparison_id, m.link_id, s.plate_row, s.plate_col, s.pct_positive AS pct
         FROM vmem m JOIN summary s ON s.link_id = m.link_id),
st AS (SELECT comparison_id, plate_row, plate_col, count(pct) AS present, avg(pct) AS mean_,
              stddev_samp(pct) AS sds, stddev_pop(pct) AS sdp
       FROM vals GROUP BY comparison_id, plate_row, plate_col),
compared AS (
  SELECT g.comparison_id, g.plate_row, g.plate_col, v.n_members,
         CASE WHEN coalesce(st.present, 0) = v.n_members THEN st.mean_ END AS mean_pct,
         CASE WHEN coalesce(st.present, 0) = v.n_members AND v.n_members > 1
              THEN CASE WHEN v.n_members < 30 THEN st.sds ELSE st.sdp END END AS sd_pct,
         l.row_label, l.col_label, l.well_label
  FROM grid_c g JOIN valid v ON v.comparison_id = g.comparison_id
  LEFT JOIN st ON st.comparison_id = g.comparison_id AND st.plate_row = g.plate_row AND st.plate_col = g.plate_col
  LEFT JOIN labels l ON l.link_id = g.link_id AND l.plate_row = g.plate_row AND l.plate_col = g.plate_col
)
"""

COMPARE_EXPERIMENTS_SQL = "WITH " + _COMPARE + "SELECT * FROM compared"

REPLICATE_MEAN_SQL = "WITH " + _COMPARE + "SELECT comparison_id, plate_row, plate_col, mean_pct FROM compared"

REPLICATE_STDDEV_SQL = "WITH " + _COMPARE + "SELECT comparison_id, plate_row, plate_col, sd_pct FROM compared"

REPLICATE_CORRELATION_SQL = "WITH " + _COMPARE + """,
pairs AS (SELECT a.comparison_id, a.link_id AS link_a, b.link_id AS link_b
          FROM vmem a JOIN vmem b ON a.comparison_id = b.comparison_id AND a.link_id < b.link_id),
shared AS (
  SELECT a.comparison_id, a.link_id AS link_a, b.link_id AS link_b, count(*) AS n_wells,
         CASE WHEN count(*) >= 2 AND var_pop(a.pct) > 0 AND var_pop(b.pct) > 0
              THEN covar_pop(a.pct, b.pct) / sqrt(var_pop(a.pct) * var_pop(b.pct)) END AS pearson_r
  FROM vals a JOIN vals b ON a.comparison_id = b.comparison_id AND a.plate_row = b.plate_row
   AND a.plate_col = b.plate_col AND a.link_id < b.link_id
  GROUP BY a.comparison_id, a.link_id, b.link_id
)
SELECT p.comparison_id, p.link_a, p.link_b, CAST(coalesce(s.n_wells, 0) AS BIGINT) AS n_wells, s.pearson_r
FROM pairs p LEFT JOIN shared s ON s.comparison_id = p.comparison_id AND s.link_a = p.link_a AND s.link_b = p.link_b
"""

MATCHING_LAYOUTS_SQL = "WITH " + _PROFILE + """
SELECT jf.link_id, l.layout_id
FROM job_files jf JOIN jobs j ON j.job_id = jf.job_id JOIN prof p ON p.file_id = jf.file_id
JOIN layouts l ON l.row_count = p.n_rows AND l.col_count = p.n_cols AND (l.public OR l.owner_id = j.owner_id)
"""

DEDUPE_LAYOUTS_SQL = """
WITH u AS (SELECT DISTINCT upload_id, owner_id, layout_name, row_labels, col_labels, well_labels
           FROM uploads WHERE row_labels IS NOT NULL)
SELECT u.upload_id, min(l.layout_id) AS layout_id
FROM u LEFT JOIN layouts l
  ON l.name = u.layout_name AND l.row_count = len(u.row_labels) AND l.col_count = len(u.col_labels)
 AND l.row_labels = u.row_labels AND l.col_labels = u.col_labels AND l.well_labels = u.well_labels
 AND (l.public OR l.owner_id = u.owner_id)
GROUP BY u.upload_id
"""

LAYOUT_LABEL_AUDIT_SQL = """
SELECT layout_id, len(row_labels) = row_count AS rows_ok, len(col_labels) = col_count AS cols_ok,
       len(well_labels) = row_count * col_count AS wells_ok,
       CAST(len(list_filter(row_labels, lambda x: x = '')) + len(list_filter(col_labels, lambda x: x = ''))
            + len(list_filter(well_labels, lambda x: x = '')) AS BIGINT) AS n_blank,
       CAST(len(list_filter(row_labels, lambda x: x <> regexp_replace(x, '^\\s+|\\s+$', '', 'g')))
            + len(list_filter(col_labels, lambda x: x <> regexp_replace(x, '^\\s+|\\s+$', '', 'g')))
            + len(list_filter(well_labels, lambda x: x <> regexp_replace(x, '^\\s+|\\s+$', '', 'g'))) AS BIGINT) AS n_padded
FROM layouts
"""

LAYOUT_USAGE_SQL = """
SELECT l.layout_id, count(j.job_id) AS n_jobs, count(DISTINCT j.owner_id) AS n_owners,
       timezone('UTC', max(j.created_at)) AS last_used_at
FROM layouts l LEFT JOIN jobs j ON j.layout_id = l.layout_id GROUP BY l.layout_id
"""

HEATMAP_CELLS_SQL = "WITH " + _LINK_THRESHOLDS + """,
long AS (
  SELECT link_id, 'n_cells' AS metric, plate_row, plate_col, CAST(n_cells AS DOUBLE) AS v FROM summary
  UNION ALL SELECT link_id, 'n_positive', plate_row, plate_col, CAST(n_positive AS DOUBLE) FROM summary
  UNION ALL SELECT link_id, 'pct_positive', plate_row, plate_col, pct_positive FROM summary
),
r AS (SELECT link_id, metric, plate_row, plate_col, round_even(v * 10.0, 0) / 10.0 AS value FROM long)
SELECT link_id, metric, plate_row, plate_col, value, CASE WHEN value <> 0 THEN value END AS shown,
       CASE WHEN metric = 'pct_positive' THEN 100.0 ELSE max(value) OVER (PARTITION BY link_id, metric) END AS color_max
FROM r
"""

WELL_SUMMARY_ROLLUP_SQL = "WITH " + _LINK_THRESHOLDS + """
SELECT link_id,
       CASE grouping(plate_row, plate_col) WHEN 1 THEN 'row' WHEN 2 THEN 'col' ELSE 'plate' END AS level,
       plate_row, plate_col, CAST(sum(n_cells) AS BIGINT) AS n_cells, CAST(sum(n_positive) AS BIGINT) AS n_positive,
       CASE WHEN sum(n_cells) = 0 THEN 0.0 ELSE 100.0::DOUBLE * sum(n_positive) / sum(n_cells) END AS pct_positive
FROM summary GROUP BY GROUPING SETS ((link_id, plate_row), (link_id, plate_col), (link_id))
"""

PLATE_ZPRIME_SQL = "WITH " + _ANNOTATED + """,
k AS (SELECT link_id, pct_positive,
             CASE lower(regexp_replace(well_label, '^\\s+|\\s+$', '', 'g')) WHEN 'pos' THEN 'pos' WHEN 'neg' THEN 'neg' END AS kind
      FROM annotated),
s AS (
  SELECT link_id, count(*) FILTER (WHERE kind = 'pos') AS n_pos, count(*) FILTER (WHERE kind = 'neg') AS n_neg,
         avg(pct_positive) FILTER (WHERE kind = 'pos') AS mean_pos, avg(pct_positive) FILTER (WHERE kind = 'neg') AS mean_neg,
         stddev_samp(pct_positive) FILTER (WHERE kind = 'pos') AS sd_pos,
         stddev_samp(pct_positive) FILTER (WHERE kind = 'neg') AS sd_neg
  FROM k WHERE kind IS NOT NULL GROUP BY link_id
)
SELECT *, CASE WHEN n_pos >= 2 AND n_neg >= 2 AND mean_pos <> mean_neg
               THEN 1 - 3 * (sd_pos + sd_neg) / abs(mean_pos - mean_neg) END AS z_prime
FROM s
"""

WELL_ZSCORE_OUTLIERS_SQL = "WITH " + _LINK_THRESHOLDS + """,
m AS (SELECT *, median(pct_positive) OVER (PARTITION BY link_id) AS med FROM summary),
d AS (SELECT *, median(abs(pct_positive - med)) OVER (PARTITION BY link_id) AS mad FROM m),
z AS (SELECT link_id, plate_row, plate_col, pct_positive,
             CASE WHEN mad <> 0 THEN (pct_positive - med) / (1.4826 * mad) END AS robust_z FROM d)
SELECT *, coalesce(abs(robust_z) > 3, false) AS outlier FROM z
"""

PLATE_EDGE_EFFECT_SQL = "WITH " + _LINK_THRESHOLDS + """,
e AS (SELECT *, plate_row = min(plate_row) OVER w OR plate_row = max(plate_row) OVER w
                OR plate_col = min(plate_col) OVER w OR plate_col = max(plate_col) OVER w AS edge
      FROM summary WINDOW w AS (PARTITION BY link_id)),
s AS (SELECT link_id, count(*) FILTER (WHERE edge) AS n_edge, count(*) FILTER (WHERE NOT edge) AS n_inner,
             avg(pct_positive) FILTER (WHERE edge) AS mean_edge, avg(pct_positive) FILTER (WHERE NOT edge) AS mean_inner
      FROM e GROUP BY link_id)
SELECT *, mean_edge - mean_inner AS difference FROM s
"""

CONDITION_SUMMARY_SQL = "WITH " + _ANNOTATED + """
SELECT jf.job_id, a.well_label, count(*) AS n_wells, CAST(sum(a.n_cells) AS BIGINT) AS n_cells,
       CAST(sum(a.n_positive) AS BIGINT) AS n_positive,
       CASE WHEN sum(a.n_cells) = 0 THEN 0.0 ELSE 100.0::DOUBLE * sum(a.n_positive) / sum(a.n_cells) END AS pooled_pct,
       avg(a.pct_positive) AS mean_pct
FROM annotated a JOIN job_files jf ON jf.link_id = a.link_id
WHERE a.well_label IS NOT NULL
GROUP BY jf.job_id, a.well_label
"""

NEGATIVE_CONTROL_THRESHOLDS_SQL = "WITH " + _LINK_THRESHOLDS + "," + _PROFILE + "," + _LABELS + """,
neg AS (SELECT link_id, plate_row || plate_col AS well FROM labels
        WHERE lower(regexp_replace(well_label, '^\\s+|\\s+$', '', 'g')) = 'neg'),
lv AS (
  SELECT n.link_id, v.channel, v.value
  FROM neg n JOIN job_files jf ON jf.link_id = n.link_id
  JOIN stored_files sf ON sf.file_id = jf.file_id
  JOIN (SELECT file_id, well, channel, value
        FROM (UNPIVOT cells ON dapi, nanog, gata6, pax6, ki67, edu INTO NAME channel VALUE value)
        WHERE value IS NOT NULL) v ON v.file_id = jf.file_id AND v.well = n.well
  WHERE list_contains(list_transform(sf.channels, lambda x: lower(x)), v.channel)
),
r AS (SELECT *, row_number() OVER (PARTITION BY link_id, channel ORDER BY value) AS rn,
             count(*) OVER (PARTITION BY link_id, channel) AS n FROM lv)
SELECT link_id, channel, n, value AS threshold FROM r WHERE rn = (99 * n + 99) // 100
"""
