"""DuckDB SQL for the nightly load log."""

BACKFILL_DAILY_HISTORY = """WITH
delivered AS (
  SELECT city, measure, date_trunc('hour', observed_at) AS hour_start, observed_at::DATE AS observed_day,
    delivered_at::DATE AS arrived, if(isfinite(val), val, NULL) AS val,
    dense_rank() OVER (ORDER BY is_later, reading_id) AS age
  FROM (SELECT *, false AS is_later FROM readings UNION ALL SELECT *, true FROM later_readings)
  WHERE observed_at IS NOT NULL),
slots AS (
  SELECT delivery_day, observed_day, measure, max(arrived) = delivery_day AS touched,
    min(arrived) = delivery_day AS is_new, arg_max_null(val, age) AS held,
    arg_max_null(val, age) FILTER (arrived < delivery_day) AS held_before
  FROM (SELECT DISTINCT arrived AS delivery_day, observed_day FROM delivered) JOIN delivered USING (observed_day)
  WHERE arrived <= delivery_day GROUP BY delivery_day, observed_day, city, measure, hour_start)
SELECT delivery_day, observed_day, count(*) FILTER (is_new) AS n_inserted,
  count(*) FILTER (touched AND NOT is_new AND held IS DISTINCT FROM held_before) AS n_changed,
  count(*) FILTER (touched AND NOT is_new AND held IS NOT DISTINCT FROM held_before) AS n_unchanged,
  count(*) AS n_stored, count(*) - count(held) AS n_missing, avg(held) FILTER (measure = 'temperature') AS temp_mean
FROM slots GROUP BY delivery_day, observed_day"""
