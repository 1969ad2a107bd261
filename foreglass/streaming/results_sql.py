"""DuckDB reference queries for the expected result of each stream after all input is processed."""

from foreglass.plans.shared_sql import (
    BASELINE_FIT_EXPRS,
    MODELS_CTE,
    PREDICTIONS_CTE,
    PROVIDER_ENTRIES_CTE,
    SERIES_CTE,
    SHEET_CELLS_CTE,
    forecast_steps_cte,
)

REFRESH_OBSERVATIONS = f"""WITH {SHEET_CELLS_CTE}
SELECT city, measure, observed_at, val, file_id FROM sheet_cells
QUALIFY row_number() OVER (
  PARTITION BY city, measure, observed_at ORDER BY file_id DESC, record_no DESC, column_no DESC) = 1"""

STREAM_ALIGN_MEASURES = f"""WITH {SERIES_CTE}
SELECT city, hour_start, t.val AS temp, h.val AS hum, greatest(t.delivered_at, h.delivered_at) AS completed_at
FROM hourly t JOIN hourly h USING (city, hour_start)
WHERE t.measure = 'temperature' AND h.measure = 'humidity' AND t.val IS NOT NULL AND h.val IS NOT NULL"""

STREAM_DELIVERY_MONITOR = """
SELECT delivered_at::DATE AS delivery_day, measure, count(*) AS n_readings,
  count(*) FILTER (observed_at IS NULL) AS n_undated, count(*) - count(*) FILTER (isfinite(val)) AS n_missing,
  count(*) FILTER (delay > 1) AS n_late, max(delay)::INT AS max_delay_days
FROM (SELECT DISTINCT *, delivered_at::DATE - observed_at::DATE AS delay FROM readings) GROUP BY ALL"""

STREAM_LATEST_PROVIDER_FORECAST = f"""WITH {PROVIDER_ENTRIES_CTE}
SELECT city, forecast_at, temp, hum, fetched_at, response_id FROM entries WHERE forecast_at IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY city, forecast_at ORDER BY fetched_at DESC, response_id DESC, entry_no DESC) = 1"""

STREAM_MODEL_REQUESTS = f"""WITH RECURSIVE {MODELS_CTE}, {forecast_steps_cte("whole", "72")},
matched AS (
  SELECT request_id, periods, requested_at, max(model_id) FILTER (measure = 'temperature') AS temp_model,
    max(model_id) FILTER (measure = 'humidity') AS hum_model
  FROM forecast_requests JOIN whole USING (city)
  WHERE service = 'model' AND periods IN (24, 48, 72) AND trained_at <= requested_at GROUP BY ALL)
SELECT request_id, periods, t.step, strftime(requested_at::DATE + to_hours(t.step - 1), '%Y-%m-%d %H:%M') AS hour,
  t.forecast AS temp, h.forecast AS hum
FROM matched JOIN steps t ON t.model_id = temp_model JOIN steps h ON h.model_id = hum_model AND h.step = t.step
WHERE t.step <= periods"""

STREAM_AR_REFIT = f"""WITH {SERIES_CTE}
SELECT * EXCLUDE (last_val), intercept + ar_1 * last_val AS next_val
FROM (SELECT city, measure, {BASELINE_FIT_EXPRS} FROM series GROUP BY city, measure)"""

STREAM_CONFUSION_MATRIX = f"""WITH {PREDICTIONS_CTE},
counted AS (SELECT run_name, label, predicted, count(*) AS n FROM predictions GROUP BY ALL),
cells AS (
  SELECT run_name, total, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS predicted
  FROM (SELECT run_name, count(*) AS total FROM predictions GROUP BY run_name))
SELECT run_name, label, predicted, coalesce(n, 0) AS n_rows, n_rows / total AS share
FROM cells LEFT JOIN counted USING (run_name, label, predicted)"""
