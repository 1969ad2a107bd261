"""DuckDB SQL equivalents of the provider response jobs."""

from foreglass.plans.shared_sql import (
    MODELS_CTE,
    PROVIDER_ENTRIES_CTE,
    SERIES_CTE,
    forecast_steps_cte,
)

_PREDICTION_EXPR = """coalesce(
  list({'hour': hour, 'temp': temp, 'hum': hum} ORDER BY entry_no) FILTER (day_no <= r.periods // 24), [])"""

_FUTURE_ENTRIES_CTE = """
ahead AS (
  SELECT * FROM (
    SELECT *, 'temperature' AS measure, temp AS provided FROM entries
    UNION ALL SELECT *, 'humidity', hum FROM entries)
  WHERE forecast_at > fetched_at AND provided IS NOT NULL)"""

PROVIDER_FORECAST_DOCUMENTS = f"""WITH {PROVIDER_ENTRIES_CTE}
SELECT response_id, r.city, periods, {_PREDICTION_EXPR} AS prediction
FROM readable r LEFT JOIN entries USING (response_id) GROUP BY response_id, r.city, periods"""

FLATTEN_PROVIDER_HOURS = f"""WITH {PROVIDER_ENTRIES_CTE}
SELECT response_id, city, entry_no, day_no, hour, forecast_at,
  floor((epoch_us(forecast_at) - epoch_us(fetched_at)) / 60e6)::BIGINT AS lead_minutes, temp, hum
FROM entries"""

VALIDATE_PROVIDER_RESPONSES = f"""WITH {PROVIDER_ENTRIES_CTE},
served AS (
  SELECT entries.*, forecast_at - lag(forecast_at) OVER (PARTITION BY response_id ORDER BY entry_no) AS stride
  FROM entries JOIN readable USING (response_id) WHERE day_no <= periods // 24),
checked AS (
  SELECT response_id, count(entry_no)::INT AS n_entries, count(forecast_at) AS n_times,
    count(temp + hum) AS n_complete, bool_or(stride <> INTERVAL 1 HOUR) AS uneven
  FROM readable LEFT JOIN served USING (response_id) GROUP BY response_id)
SELECT response_id, periods, n_entries, CASE
  WHEN n_entries IS NULL AND json_type(answer, '$.error') <> 'NULL' THEN 'provider_error'
  WHEN n_entries IS NULL THEN 'unreadable' WHEN periods NOT IN (24, 48, 72) THEN 'bad_periods'
  WHEN n_entries <> periods THEN 'wrong_length' WHEN n_times < n_entries THEN 'bad_time'
  WHEN uneven THEN 'not_hourly' WHEN n_complete < n_entries THEN 'missing_value' ELSE 'ok' END AS verdict
FROM answers LEFT JOIN checked USING (response_id)"""

ANSWER_PROVIDER_REQUESTS = f"""WITH {PROVIDER_ENTRIES_CTE},
matched AS (
  SELECT request_id, q.periods, response_id
  FROM forecast_requests q LEFT JOIN readable a
    ON a.city = q.city AND fetched_at::DATE = requested_at::DATE AND fetched_at <= requested_at
    AND a.periods >= q.periods AND q.periods IN (24, 48, 72)
  WHERE service = 'provider'
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, response_id DESC) = 1)
SELECT request_id, periods,
  CASE WHEN response_id IS NOT NULL THEN 'ok' WHEN periods IN (24, 48, 72) THEN 'no_response'
    ELSE 'bad_periods' END AS status,
  response_id, if(response_id IS NULL, NULL, {_PREDICTION_EXPR}) AS prediction
FROM matched r LEFT JOIN entries USING (response_id) GROUP BY request_id, periods, response_id"""

PROVIDER_FORECAST_ERROR = f"""WITH {PROVIDER_ENTRIES_CTE}, {SERIES_CTE}, {_FUTURE_ENTRIES_CTE}
SELECT city, measure, (forecast_at::DATE - fetched_at::DATE)::INT AS lead_days, count(*) AS n_pairs,
  avg(provided - val) AS bias, avg(abs(provided - val)) AS mae, sqrt(avg(pow(provided - val, 2))) AS rmse
FROM (SELECT *, date_trunc('hour', forecast_at) AS hour_start FROM ahead)
JOIN series USING (city, measure, hour_start) GROUP BY ALL"""

MODEL_VS_PROVIDER = f"""
WITH RECURSIVE {PROVIDER_ENTRIES_CTE}, {SERIES_CTE}, {_FUTURE_ENTRIES_CTE}, {MODELS_CTE}, {forecast_steps_cte("newest", "72")},
last_word AS (
  SELECT *, forecast_at AS hour_start FROM ahead
  QUALIFY row_number() OVER (
    PARTITION BY city, measure, forecast_at ORDER BY fetched_at DESC, response_id DESC, entry_no DESC) = 1)
SELECT city, measure, count(*)::INT AS n_hours, avg(abs(forecast - val)) AS model_mae,
  avg(abs(provided - val)) AS provider_mae, avg(abs(forecast - provided)) AS mean_gap
FROM steps JOIN last_word USING (city, measure, forecast_at) JOIN series USING (city, measure, hour_start)
GROUP BY ALL"""
