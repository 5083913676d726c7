"""SQL stating which save requests are released, in a dialect DuckDB runs."""

RELEASE_SAVE_REQUESTS_STREAM_SQL = """
WITH f AS (SELECT DISTINCT upload_id, batch_id FROM uploads),
n AS (SELECT DISTINCT upload_id, n_lines FROM upload_line_counts),
l AS (SELECT n.upload_id, count(DISTINCT line_no) AS arrived FROM n JOIN upload_lines u
      ON u.upload_id = n.upload_id AND u.line_no BETWEEN 1 AND n.n_lines GROUP BY n.upload_id),
c AS (SELECT f.batch_id, count(*) AS n_complete FROM f JOIN n ON n.upload_id = f.upload_id
      LEFT JOIN l ON l.upload_id = f.upload_id WHERE coalesce(l.arrived, 0) = n.n_lines GROUP BY f.batch_id),
r AS (SELECT DISTINCT batch_id, n_files FROM save_requests),
b AS (SELECT batch_id FROM r UNION SELECT batch_id FROM f)
SELECT b.batch_id, r.n_files, coalesce(c.n_complete, 0) AS n_complete,
       coalesce(coalesce(c.n_complete, 0) >= r.n_files, false) AS released
FROM b LEFT JOIN r ON r.batch_id = b.batch_id LEFT JOIN c ON c.batch_id = b.batch_id
"""
