r"""SQL stating what the upload operators return, in a dialect DuckDB runs."""

from platelens.operators.sql_catalog import STORAGE_USAGE_SQL

# Distinct lines, every upload id, and header verdicts with channel lists.
_HEADERS = r"""
l AS (SELECT DISTINCT upload_id, line_no, text, eol FROM upload_lines),
ids AS (SELECT upload_id FROM uploads UNION SELECT upload_id FROM upload_lines),
h AS (SELECT upload_id, string_split(regexp_replace(text, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), ',') AS f
      FROM l WHERE line_no = 1),
hk AS (SELECT upload_id, f, coalesce(len(f) >= 3 AND f[1] = 'Well' AND f[2] = 'Site' AND f[3] = 'Cell', false) AS keys_ok
       FROM h),
hc AS (SELECT upload_id, keys_ok, CASE WHEN keys_ok THEN f[4:] END AS channels FROM hk),
vh AS (
  SELECT i.upload_id,
         coalesce(hc.keys_ok
           AND len(list_distinct(list_transform(hc.channels, lambda x: lower(x)))) = len(hc.channels)
           AND NOT list_has_any(list_transform(hc.channels, lambda x: lower(x)), ['well', 'site', 'cell']), false) AS valid,
         hc.channels
  FROM ids i LEFT JOIN hc ON hc.upload_id = i.upload_id
),
d AS (SELECT l.upload_id, l.line_no, l.text, vh.valid, len(vh.channels) AS n
      FROM l JOIN vh ON vh.upload_id = l.upload_id WHERE l.line_no >= 2),
db AS (SELECT *, NOT (regexp_full_match(text, '[A-Z][0-9]{0,3},[0-9]+,[0-9]+(,[0-9]+(\.[0-9]*)?)*')
                      AND len(string_split(text, ',')) = n + 3) AS bad FROM d),
g AS (SELECT upload_id, count(*) AS nd, count(*) FILTER (WHERE valid AND bad) AS nb,
             min(line_no) FILTER (WHERE valid AND bad) AS fb FROM db GROUP BY upload_id),
vr AS (
  SELECT vh.upload_id, vh.valid AND coalesce(g.nd, 0) >= 2 AND coalesce(g.nb, 0) = 0 AS valid,
         CAST(coalesce(g.nd, 0) AS BIGINT) AS n_data_lines,
         CAST(CASE WHEN vh.valid THEN coalesce(g.nb, 0) END AS BIGINT) AS n_bad_lines,
         CAST(CASE WHEN vh.valid THEN g.fb END AS BIGINT) AS first_bad_line
  FROM vh LEFT JOIN g ON g.upload_id = vh.upload_id
),
rc AS (
  SELECT d.upload_id, d.line_no, string_split(d.text, ',') AS f, vh.channels
  FROM d JOIN vh ON vh.upload_id = d.upload_id
  WHERE d.upload_id IN (SELECT upload_id FROM vr WHERE valid)
),
cells_read AS (
  SELECT upload_id, line_no, f[1] AS well, TRY_CAST(f[2] AS BIGINT) AS site, TRY_CAST(f[3] AS BIGINT) AS cell,
         channels, list_transform(f[4:], lambda x: CAST(x AS DOUBLE)) AS "values"
  FROM rc
)
"""

VALIDATE_HEADERS_SQL = "WITH " + _HEADERS + "SELECT upload_id, valid, channels FROM vh"

VALIDATE_ROWS_SQL = "WITH " + _HEADERS + "SELECT * FROM vr"

READ_CELLS_SQL = "WITH " + _HEADERS + "SELECT * FROM cells_read"

PREVIEW_CELLS_SQL = "WITH " + _HEADERS + """
SELECT upload_id, line_no, well, site, cell, channels, "values" FROM (
  SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY line_no) AS rn FROM cells_read) WHERE rn <= 5
"""

# Hash and size of every upload's bytes: text and terminator in line order.
_DIGESTS = """
dg AS (
  SELECT upload_id, sha256(string_agg(text || eol, '' ORDER BY line_no)) AS sha256,
         CAST(sum(strlen(text) + strlen(eol)) AS BIGINT) AS size_bytes
  FROM (SELECT DISTINCT upload_id, line_no, text, eol FROM upload_lines) GROUP BY upload_id
)
"""

UPLOAD_FINGERPRINTS_SQL = "WITH " + _DIGESTS + """
SELECT d.upload_id, d.sha256, d.size_bytes,
       (SELECT min(file_id) FROM stored_files s WHERE s.sha256 = d.sha256) AS stored_match,
       (SELECT min(upload_id) FROM dg e WHERE e.sha256 = d.sha256) AS first_upload
FROM dg d
"""

UPLOAD_ARRIVAL_DELAYS_SQL = """
WITH u AS (SELECT DISTINCT upload_id, submitted_at, received_at FROM uploads)
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS n_uploads,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(submitted_at)) / 1e6 > 86400) AS n_late,
       max((epoch_us(received_at) - epoch_us(submitted_at)) / 1e6) AS max_delay_s
FROM u GROUP BY ALL
"""

QUOTA_OVERRUNS_SQL = "WITH " + _DIGESTS + """,
usage AS (""" + STORAGE_USAGE_SQL + """),
u AS (SELECT DISTINCT upload_id, batch_id, owner_id FROM uploads),
us AS (SELECT u.*, coalesce(dg.sha256, sha256('')) AS sha256, coalesce(dg.size_bytes, 0) AS size_bytes
       FROM u LEFT JOIN dg ON dg.upload_id = u.upload_id),
fresh AS (SELECT batch_id, sum(size_bytes) AS nb FROM (
            SELECT DISTINCT batch_id, sha256, size_bytes FROM us
            WHERE sha256 NOT IN (SELECT sha256 FROM stored_files WHERE sha256 IS NOT NULL)) GROUP BY batch_id),
b AS (SELECT batch_id, min(owner_id) AS owner_id FROM us GROUP BY batch_id)
SELECT b.batch_id, b.owner_id, CAST(coalesce(usage.used_bytes, 0) AS BIGINT) AS used_bytes,
       CAST(coalesce(fresh.nb, 0) AS BIGINT) AS new_bytes,
       CAST(coalesce(usage.quota_bytes, 5000000000) AS BIGINT) AS quota_bytes,
       coalesce(usage.used_bytes, 0) + coalesce(fresh.nb, 0) > coalesce(usage.quota_bytes, 5000000000) AS over_quota
FROM b LEFT JOIN fresh ON fresh.batch_id = b.batch_id LEFT JOIN usage ON usage.owner_id = b.owner_id
"""

VALIDATE_UPLOADS_STREAM_SQL = VALIDATE_ROWS_SQL
