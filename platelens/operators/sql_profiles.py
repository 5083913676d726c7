"""SQL stating what the channel profile operators return, in a dialect DuckDB runs."""

from itertools import combinations

_CHANNELS = ("dapi", "nanog", "gata6", "pax6", "ki67", "edu")

# Distinct measured lines, and their non-null values one row per channel.
_VALUES = """
c AS (SELECT DISTINCT file_id, line_no, well, dapi, nanog, gata6, pax6, ki67, edu FROM cell_data),
v AS (SELECT file_id, line_no, well, channel, value
      FROM (UNPIVOT c ON dapi, nanog, gata6, pax6, ki67, edu INTO NAME channel VALUE value)
      WHERE value IS NOT NULL)
"""

CHANNEL_HISTOGRAM_SQL = "WITH " + _VALUES + """,
m AS (SELECT file_id, channel, max(value) AS max_value FROM v GROUP BY file_id, channel)
SELECT v.file_id, v.channel, m.max_value,
       CAST(CASE WHEN m.max_value = 0 THEN 0 ELSE least(floor(v.value * 400 / m.max_value), 399) END AS INTEGER) AS bin,
       count(*) AS n
FROM v JOIN m ON m.file_id = v.file_id AND m.channel = v.channel
WHERE v.value >= 0
GROUP BY ALL
"""

POOLED_CHANNEL_HISTOGRAM_SQL = "WITH " + _VALUES + """,
m AS (SELECT channel, max(value) AS max_value FROM v GROUP BY channel)
SELECT v.channel, m.max_value,
       CAST(CASE WHEN m.max_value = 0 THEN 0 ELSE least(floor(v.value * 400 / m.max_value), 399) END AS INTEGER) AS bin,
       count(*) AS n
FROM v JOIN m ON m.channel = v.channel
WHERE v.value >= 0
GROUP BY ALL
"""

CHANNEL_SUMMARY_STATS_SQL = "WITH " + _VALUES + """
SELECT file_id, channel, count(*) AS n, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, stddev_samp(value) AS sd_value, count(*) FILTER (WHERE value = 0) AS n_zero
FROM v GROUP BY file_id, channel
"""

WELL_CHANNEL_MEANS_SQL = "WITH " + _VALUES + """
SELECT file_id, substr(well, 1, 1) AS plate_row, substr(well, 2) AS plate_col, channel,
       count(*) AS n, avg(value) AS mean_value
FROM v GROUP BY file_id, well, channel
"""

WELL_CHANNEL_MEDIANS_SQL = "WITH " + _VALUES + """
SELECT file_id, substr(well, 1, 1) AS plate_row, substr(well, 2) AS plate_col, channel,
       count(*) AS n, quantile_cont(value, 0.5) AS median_value
FROM v GROUP BY file_id, well, channel
"""

# Every pair of channels in table order, with the cells that have both values.
_PAIRS = "\nUNION ALL\n".join(
    f"SELECT file_id, '{a}' AS channel_a, '{b}' AS channel_b, {a} AS x, {b} AS y FROM c "
    f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
    for a, b in combinations(_CHANNELS, 2))

CHANNEL_CORRELATION_SQL = """
WITH c AS (SELECT DISTINCT file_id, line_no, dapi, nanog, gata6, pax6, ki67, edu FROM cell_data),
pairs AS (""" + _PAIRS + """)
SELECT file_id, channel_a, channel_b, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson_r
FROM pairs GROUP BY file_id, channel_a, channel_b
"""
