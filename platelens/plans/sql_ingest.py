"""SQL stating the ingest verdicts, in a dialect DuckDB runs."""

from platelens.operators.sql_catalog import STORAGE_USAGE_SQL
from platelens.operators.sql_uploads import _DIGESTS, _HEADERS

INGEST_EXPERIMENTS_SQL = "WITH " + _HEADERS + "," + _DIGESTS + """,
usage AS (""" + STORAGE_USAGE_SQL + """),
u AS (SELECT DISTINCT upload_id, batch_id, owner_id, row_labels, col_labels FROM uploads),
us AS (SELECT u.*, coalesce(dg.sha256, sha256('')) AS sha256, coalesce(dg.size_bytes, 0) AS size_bytes
       FROM u LEFT JOIN dg ON dg.upload_id = u.upload_id),
dup AS (SELECT sha256, min(file_id) AS duplicate_of FROM stored_files GROUP BY sha256),
shp AS (SELECT upload_id, count(DISTINCT substr(well, 1, 1)) AS r, count(DISTINCT substr(well, 2)) AS c
        FROM cells_read GROUP BY upload_id),
pu AS (SELECT us.*, dup.duplicate_of, coalesce(vr.valid, false) AS good, shp.r, shp.c
       FROM us LEFT JOIN dup ON dup.sha256 = us.sha256 LEFT JOIN vr ON vr.upload_id = us.upload_id
       LEFT JOIN shp ON shp.upload_id = us.upload_id),
fresh AS (SELECT batch_id, sum(size_bytes) AS nb FROM (
            SELECT DISTINCT batch_id, sha256, size_bytes FROM us
            WHERE sha256 NOT IN (SELECT sha256 FROM stored_files WHERE sha256 IS NOT NULL)) GROUP BY batch_id),
b AS (SELECT batch_id, count(*) FILTER (WHERE NOT good) AS n_bad, count(DISTINCT r || 'x' || c) AS n_shapes,
             min(r) AS br, min(c) AS bc, min(owner_id) AS owner FROM pu GROUP BY batch_id),
bq AS (SELECT b.*, coalesce(usage.used_bytes, 0) + coalesce(fresh.nb, 0) > coalesce(usage.quota_bytes, 5000000000) AS over_
       FROM b LEFT JOIN fresh ON fresh.batch_id = b.batch_id LEFT JOIN usage ON usage.owner_id = b.owner),
judged AS (
  SELECT pu.upload_id, pu.batch_id, pu.sha256, pu.duplicate_of,
         CASE WHEN NOT pu.good THEN 'bad_file'
              WHEN bq.n_bad > 0 THEN 'batch_has_bad_file'
              WHEN bq.n_shapes > 1 THEN 'shape_mismatch'
              WHEN pu.row_labels IS NOT NULL AND (coalesce(len(pu.row_labels) <> bq.br, true)
                   OR coalesce(len(pu.col_labels) <> bq.bc, true)) THEN 'layout_mismatch'
              WHEN bq.over_ THEN 'over_quota' END AS reason
  FROM pu JOIN bq ON bq.batch_id = pu.batch_id
)
SELECT upload_id, batch_id, sha256, duplicate_of, reason IS NULL AS accepted, reason FROM judged
"""

INGEST_EXPERIMENTS_STREAM_SQL = INGEST_EXPERIMENTS_SQL
