"""DuckDB SQL equivalents of the individual job steps."""

from foreglass.plans.forecasting_sql import PAIRED_HOURLY_FORECAST
from foreglass.plans.preparation_sql import CLASS_COUNTS
from foreglass.plans.shared_sql import (
    HORIZONS_CTE,
    MODELS_CTE,
    PROVIDER_ENTRIES_CTE,
    SERIES_CTE,
    forecast_steps_cte,
)

CITY_OBSERVATIONS = f"""WITH {SERIES_CTE}
SELECT city, measure, hour_start, val FROM hourly WHERE city = 'Port Velmora'"""

CACHED_MODELS = f"""WITH {MODELS_CTE}
SELECT model_id, city, measure, len(ar)::INT AS p, d, len(ma)::INT AS q, CASE
  WHEN model_id IN (SELECT model_id FROM whole) THEN NULL
  WHEN last_hour <> date_trunc('hour', last_hour) THEN 'off_the_hour'
  WHEN coalesce(d, -1) NOT IN (0, 1, 2) THEN 'bad_differencing_order'
  WHEN len(ar) + len(ma) + len(tail_values) + len(tail_residuals) IS NULL THEN 'missing_list'
  WHEN list_bool_and(list_transform(
    [intercept] || ar || ma || tail_values || tail_residuals, lambda x: coalesce(isfinite(x), false)))
  THEN 'short_tail' ELSE 'not_finite' END AS defect
FROM arima_models"""

FORECASTS_FROM_MIDNIGHT = f"""WITH RECURSIVE {MODELS_CTE}, {forecast_steps_cte("newest", "72")}
SELECT city, measure, step, (SELECT max(trained_at)::DATE FROM arima_models) + to_hours(step - 1) AS forecast_at,
  forecast
FROM steps"""

FORECASTS_BY_STEP = f"""WITH RECURSIVE {MODELS_CTE}, {forecast_steps_cte("newest", "72")}
SELECT city, step, t.forecast AS temp, h.forecast AS hum
FROM steps t JOIN steps h USING (city, step) WHERE t.measure = 'temperature' AND h.measure = 'humidity'"""

MODEL_HORIZONS = f"""WITH {HORIZONS_CTE}
SELECT city, periods, step, hour, temp, hum FROM ({PAIRED_HOURLY_FORECAST}) JOIN horizons ON step <= periods"""

PROVIDER_HORIZONS = f"""WITH {PROVIDER_ENTRIES_CTE}, {HORIZONS_CTE}
SELECT city, periods, entry_no AS step, hour, temp, hum FROM entries JOIN horizons ON 24 * day_no <= periods
WHERE response_id IN (SELECT max(response_id) FROM readable GROUP BY city)"""

RESPONSE_DAYS = f"""WITH {PROVIDER_ENTRIES_CTE}
SELECT response_id, day_no::INT AS day_no,
  coalesce(list({{'hour': hour, 'temp': temp, 'hum': hum}} ORDER BY entry_no) FILTER (entry_no > 0), []) AS entries
FROM listed_days LEFT JOIN entries USING (response_id, day_no) GROUP BY response_id, day_no"""

SERVED_DAY_COUNTS = f"""WITH {PROVIDER_ENTRIES_CTE}
SELECT response_id, periods, count(day_no)::INT AS n_days,
  (count(*) FILTER (24 * day_no <= periods))::INT AS n_served
FROM readable LEFT JOIN listed_days USING (response_id) GROUP BY response_id, periods"""

SERVED_HOURS = f"""WITH {PROVIDER_ENTRIES_CTE}
SELECT response_id, entry_no AS step, hour, temp, hum
FROM entries JOIN readable USING (response_id) WHERE 24 * day_no <= periods"""

REQUEST_ORIGINS = """
SELECT DISTINCT request_id, periods, requested_at::DATE::TIMESTAMP AS origin FROM forecast_requests"""

REQUESTED_HOURS = f"""
SELECT request_id, step, origin + to_hours(step - 1) AS hour_start
FROM (
  SELECT *, unnest(generate_series(1, periods))::INT AS step
  FROM ({REQUEST_ORIGINS}) WHERE periods IN (24, 48, 72))"""

DEMAND_BY_HOUR = f"""
SELECT strftime(hour_start, '%Y-%m-%d %H:%M') AS hour, count(*) AS n_requests FROM ({REQUESTED_HOURS}) GROUP BY ALL"""

FEATURES_AND_LABEL = "SELECT * RENAME (class_label AS label) FROM residue_pairs"

EXAMPLES_OF_CLASS = f"{FEATURES_AND_LABEL} WHERE class_label = 1"

MINORITY_SIZE = f"SELECT minority_size FROM ({CLASS_COUNTS})"

WHOLE_CLASSES = """
SELECT DISTINCT run_name, example_id, (round(class_label) + 0)::FLOAT AS label,
  (round(prediction) + 0)::FLOAT AS prediction
FROM holdout_scores"""
