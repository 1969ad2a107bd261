"""DuckDB SQL equivalents of the observation history views."""

from foreglass.plans.shared_sql import SERIES_CTE

ALIGN_MEASURES = f"""WITH {SERIES_CTE}
SELECT city, hour_start, t.val AS temp, h.val AS hum
FROM (FROM hourly WHERE measure = 'temperature') t
FULL JOIN (FROM hourly WHERE measure = 'humidity') h USING (city, hour_start)"""

DAILY_WEATHER_SUMMARY = f"""
SELECT city, hour_start::DATE::TIMESTAMP AS day_start, count(temp)::INT AS temp_hours,
  count(hum)::INT AS hum_hours, count(temp + hum)::INT AS paired_hours, min(temp) AS temp_min,
  max(temp) AS temp_max, avg(temp) AS temp_mean, avg(hum) AS hum_mean
FROM ({ALIGN_MEASURES}) WHERE coalesce(temp, hum) IS NOT NULL GROUP BY ALL"""

OBSERVED_SERIES = f"WITH {SERIES_CTE} SELECT city, measure, hour_start, val FROM series"

CLEAN_SERIES = f"""WITH {SERIES_CTE}
SELECT city, measure, seq, hour_start, val, val - previous AS diff_1,
  diff_1 - lag(val - previous) OVER (PARTITION BY city, measure ORDER BY seq) AS diff_2
FROM series"""

SERIES_PROFILE = f"""WITH {SERIES_CTE},
delivered AS (SELECT city, measure, count(DISTINCT reading_id) AS n_readings FROM readings GROUP BY ALL)
SELECT city, measure, n_readings, count(val) AS n_values, count(hour_start) - count(val) AS n_dropped,
  min(hour_start) FILTER (val IS NOT NULL) AS first_hour, max(hour_start) FILTER (val IS NOT NULL) AS last_hour,
  min(val) AS min_val, max(val) AS max_val, avg(val) AS mean_val, stddev_samp(val) AS stddev_val,
  CASE WHEN n_values = 0 THEN 'empty' WHEN n_values < 30 THEN 'short' WHEN min_val = max_val THEN 'constant'
    ELSE 'ready' END AS status
FROM delivered LEFT JOIN hourly USING (city, measure) GROUP BY city, measure, n_readings"""

SERIES_GAPS = f"""WITH {SERIES_CTE},
gaps AS (
  SELECT city, measure, previous_hour + INTERVAL 1 HOUR AS gap_start, hour_start - INTERVAL 1 HOUR AS gap_end,
    date_diff('hour', previous_hour, hour_start) - 1 AS n_hours, val - previous AS jump
  FROM series WHERE n_hours > 0)
SELECT * EXCLUDE (jump),
  (SELECT count(*) FROM hourly h
   WHERE h.city = g.city AND h.measure = g.measure AND hour_start BETWEEN gap_start AND gap_end) AS n_reported,
  jump
FROM gaps g"""

SERIES_AUTOCORRELATION = f"""WITH {SERIES_CTE},
sequences AS (
  SELECT city, measure, 0 AS d, seq, val AS w FROM series
  UNION ALL SELECT city, measure, 1, seq, val - previous FROM series WHERE seq > 1),
centred AS (
  SELECT *, w - avg(w) OVER one AS c, count(*) OVER one * var_pop(w) OVER one AS squares FROM sequences
  WINDOW one AS (PARTITION BY city, measure, d)
  QUALIFY max(seq) OVER one >= 30 AND max(w) OVER one - min(w) OVER one > 1e-9),
shifted AS (
  SELECT * REPLACE (seq + lag AS seq) FROM (SELECT *, unnest(generate_series(1, 24))::INT AS lag FROM centred))
SELECT city, measure, d, lag, count(*) AS n_pairs, sum(a.c * b.c) / any_value(a.squares) AS acf
FROM centred a JOIN shifted b USING (city, measure, d, seq) GROUP BY ALL"""
