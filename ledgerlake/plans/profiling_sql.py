"""Reference SQL for the rental profiles, written for DuckDB over the stored tables."""

RENTAL_PROFILE_SQL = """
WITH h AS (
  SELECT CASE WHEN count IS NOT NULL THEN 'train' ELSE 'test' END AS split,
         CAST(season AS DOUBLE) AS season, CAST(holiday AS DOUBLE) AS holiday,
         CAST(workingday AS DOUBLE) AS workingday, CAST(weather AS DOUBLE) AS weather,
         temp, atemp, humidity, windspeed, CAST(casual AS DOUBLE) AS casual,
         CAST(registered AS DOUBLE) AS registered, CAST(count AS DOUBLE) AS count
  FROM rental_hours
), long AS (
  UNPIVOT h ON season, holiday, workingday, weather, temp, atemp, humidity, windspeed,
              casual, registered, count
  INTO NAME "column" VALUE value
)
SELECT split, "column", count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM long
WHERE value IS NOT NULL AND (split = 'train' OR "column" NOT IN ('casual', 'registered', 'count'))
GROUP BY split, "column"
"""

_COLUMNS = [("station_id", "bigint"), ("datetime", "string"), ("season", "int"), ("holiday", "int"),
            ("workingday", "int"), ("weather", "int"), ("temp", "double"), ("atemp", "double"),
            ("humidity", "double"), ("windspeed", "double"), ("casual", "bigint"),
            ("registered", "bigint"), ("count", "bigint")]

RENTAL_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", '{t}' AS type, count({c}) AS non_null, count(*) AS rows FROM rental_hours"
    for c, t in _COLUMNS)

RENTAL_HISTOGRAMS_SQL = """
WITH v AS (
  SELECT 'count' AS series, CAST(count AS DOUBLE) AS value FROM rental_hours WHERE count IS NOT NULL
  UNION ALL SELECT 'log_count', ln(count) FROM rental_hours WHERE count > 0
  UNION ALL SELECT 'windspeed', windspeed FROM rental_hours WHERE windspeed IS NOT NULL
), st AS (
  SELECT series, min(value) AS lo_all, max(value) AS hi_all, count(*) AS total FROM v GROUP BY series
), b AS (
  SELECT v.series,
         CASE WHEN hi_all = lo_all THEN 0
              ELSE least(floor((value - lo_all) / ((hi_all - lo_all) / 20)), 19) END AS bin,
         count(*) AS n
  FROM v JOIN st ON st.series = v.series GROUP BY 1, 2
), g AS (
  SELECT series, lo_all, hi_all, total,
         unnest(CASE WHEN hi_all = lo_all THEN [0] ELSE range(0, 20) END) AS bin
  FROM st
), r AS (
  SELECT g.series, CAST(g.bin AS INTEGER) AS bin,
         CASE WHEN hi_all = lo_all THEN lo_all ELSE lo_all + g.bin * ((hi_all - lo_all) / 20) END AS lo,
         CASE WHEN hi_all = lo_all THEN hi_all WHEN g.bin = 19 THEN hi_all
              ELSE lo_all + (g.bin + 1) * ((hi_all - lo_all) / 20) END AS hi,
         coalesce(b.n, 0) AS n, total
  FROM g LEFT JOIN b ON b.series = g.series AND b.bin = g.bin
)
SELECT series, bin, lo, hi, n, CASE WHEN hi > lo THEN n / (total * (hi - lo)) END AS density FROM r
"""

RENTAL_DENSITY_SQL = """
WITH v AS (SELECT CAST(count AS DOUBLE) AS v FROM rental_hours WHERE count IS NOT NULL),
st AS (SELECT count(*) AS n, stddev_samp(v) AS sd, quantile_cont(v, 0.25) AS q1,
              quantile_cont(v, 0.75) AS q3, min(v) AS lo, max(v) AS hi FROM v),
p AS (SELECT n, lo, hi, (hi - lo) / 99 AS step,
             1.059 * least(sd, (q3 - q1) / 1.349) * pow(CAST(n AS DOUBLE), -0.2) AS h FROM st),
g AS (SELECT unnest(range(0, 100)) AS k)
SELECT CAST(k AS INTEGER) AS k, lo + k * step AS x,
       sum(exp(-0.5 * pow((lo + k * step - v) / h, 2))) / (n * h * sqrt(2 * pi())) AS density
FROM g, p, v
GROUP BY k, lo, step, n, h
"""
