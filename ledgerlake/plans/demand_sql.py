"""Reference SQL for the deterministic demand steps, written for DuckDB over the stored tables."""

_TRIMMED = """
WITH tr AS (SELECT * FROM rental_hours WHERE count IS NOT NULL),
st AS (SELECT avg(count) AS m, stddev_samp(count) AS s FROM tr),
kept AS (SELECT tr.* FROM tr, st WHERE abs(tr.count - st.m) <= 3 * st.s)
"""

TRIMMED_TRAINING_HOURS_SQL = _TRIMMED + "SELECT * FROM kept"

RENTAL_CALENDAR_FEATURES_SQL = _TRIMMED + """
, pool AS (SELECT * FROM kept UNION ALL SELECT * FROM rental_hours WHERE count IS NULL)
SELECT station_id, datetime, CAST(substr(datetime, 1, 10) AS DATE) AS date,
       CAST(hour(strptime(datetime, '%Y-%m-%d %H:%M:%S')) AS INTEGER) AS hour,
       CAST(year(strptime(datetime, '%Y-%m-%d %H:%M:%S')) AS INTEGER) AS year,
       CAST(isodow(strptime(datetime, '%Y-%m-%d %H:%M:%S')) - 1 AS INTEGER) AS weekday,
       CAST(month(strptime(datetime, '%Y-%m-%d %H:%M:%S')) AS INTEGER) AS month,
       count
FROM pool
"""
