"""DuckDB SQL for stored-model and baseline forecasts."""

from foreglass.plans.shared_sql import (
    BASELINE_FIT_EXPRS,
    HORIZONS_CTE,
    MODELS_CTE,
    ONE_STEP_FORECAST_EXPR,
    SERIES_CTE,
    forecast_steps_cte,
)

_K_STEP_FORECAST_EXPR = """if(ar_1 = 1, last_val + intercept * k,
  intercept * (1 - pow(ar_1, k)) / (1 - ar_1) + pow(ar_1, k) * last_val)"""

MODEL_FORECAST_DOCUMENTS = f"""WITH RECURSIVE {MODELS_CTE}, {HORIZONS_CTE}, {forecast_steps_cte("newest", "72")}
SELECT city, periods, step,
  strftime((SELECT max(trained_at)::DATE FROM arima_models) + to_hours(step - 1), '%Y-%m-%d %H:%M') AS hour,
  t.forecast AS temp, h.forecast AS hum
FROM steps t JOIN steps h USING (city, step) JOIN horizons ON step <= periods
WHERE t.measure = 'temperature' AND h.measure = 'humidity'"""

FORECAST_STORED_MODELS = f"""WITH RECURSIVE {MODELS_CTE}, {forecast_steps_cte("newest", "72")}
SELECT city, measure, model_id, step, forecast_at, forecast FROM steps"""

PAIRED_HOURLY_FORECAST = f"""WITH RECURSIVE {MODELS_CTE},
paired AS (
  SELECT *, date_diff('hour', last_hour, max(last_hour) OVER (PARTITION BY city)) AS behind
  FROM newest WHERE measure IN ('temperature', 'humidity')),
{forecast_steps_cte("paired", "72 + behind")}
SELECT city, least(t.step, h.step) AS step, strftime(forecast_at, '%Y-%m-%d %H:%M') AS hour,
  t.forecast AS temp, h.forecast AS hum
FROM steps t JOIN steps h USING (city, forecast_at)
WHERE t.measure = 'temperature' AND h.measure = 'humidity'"""

NEXT_DAY_FORECAST = f"""WITH {SERIES_CTE},
fits AS (
  SELECT city, measure, {BASELINE_FIT_EXPRS}
  FROM series WHERE measure IN ('temperature', 'humidity') GROUP BY city, measure),
hours AS (
  SELECT *, unnest(generate_series(1, 24))::INT AS step, max(last_hour) OVER (PARTITION BY city) AS origin
  FROM fits),
steps AS (
  SELECT city, measure, step, strftime(origin + to_hours(step), '%Y-%m-%d %H:%M') AS hour,
    date_diff('hour', last_hour, origin) + step AS k, {_K_STEP_FORECAST_EXPR} AS forecast
  FROM hours)
SELECT city, step, t.hour, t.forecast AS temp, h.forecast AS hum
FROM steps t JOIN steps h USING (city, step) WHERE t.measure = 'temperature' AND h.measure = 'humidity'"""

ROLLING_ORIGIN_BACKTEST = f"""WITH {SERIES_CTE}, {HORIZONS_CTE},
origins AS (SELECT DISTINCT city, measure, hour_start::DATE::TIMESTAMP AS origin FROM series),
fits AS (
  SELECT city, measure, origin, {BASELINE_FIT_EXPRS}
  FROM origins JOIN series USING (city, measure) WHERE hour_start < origin
  GROUP BY city, measure, origin HAVING count(*) >= 30),
scored AS (
  SELECT *, date_diff('hour', last_hour, hour_start) AS k, {_K_STEP_FORECAST_EXPR} AS forecast
  FROM fits JOIN series USING (city, measure) WHERE hour_start >= origin)
SELECT city, measure, origin, periods, count(*)::INT AS n_hours, avg(abs(forecast - val)) AS mae,
  avg(abs(last_val - val)) AS naive_mae
FROM scored JOIN horizons ON date_diff('hour', origin, hour_start) < periods GROUP BY ALL"""

STORED_MODEL_ERRORS = f"""WITH RECURSIVE {MODELS_CTE}, {SERIES_CTE}, {HORIZONS_CTE}, {forecast_steps_cte("whole", "72")}
SELECT model_id, city, measure, periods, count(val)::INT AS n_hours, avg(forecast - val) AS bias,
  avg(abs(forecast - val)) AS mae, sqrt(avg(pow(forecast - val, 2))) AS rmse
FROM (SELECT *, forecast_at AS hour_start FROM steps)
LEFT JOIN series USING (city, measure, hour_start) JOIN horizons ON step <= periods
GROUP BY ALL"""

FORECAST_INTERVALS = f"""WITH RECURSIVE {MODELS_CTE}, {SERIES_CTE}, {forecast_steps_cte("newest", "72")},
shocked AS (
  SELECT * REPLACE (0::DOUBLE AS intercept, list_resize([1::DOUBLE], len(ar) + d + 1, 0) AS tail_values,
    list_resize([1::DOUBLE], len(ma) + 1, 0) AS tail_residuals)
  FROM newest),
effects (model_id, step, v, e) AS (
  SELECT model_id, 1, tail_values, tail_residuals FROM shocked
  UNION ALL
  SELECT model_id, step + 1, list_prepend({ONE_STEP_FORECAST_EXPR}, v), list_prepend(0, e)
  FROM effects JOIN shocked USING (model_id) WHERE step < 72),
errors AS (
  SELECT model_id, step,
    sqrt(if(isfinite(sigma2) AND sigma2 >= 0, sigma2, NULL) * sum(v[1] * v[1]) OVER by_step) AS std_error
  FROM effects JOIN newest USING (model_id) WINDOW by_step AS (PARTITION BY model_id ORDER BY step))
SELECT city, measure, model_id, step, forecast_at, std_error,
  forecast - 1.96 * std_error AS lower_bound, forecast + 1.96 * std_error AS upper_bound, val AS actual,
  val < lower_bound - 1e-9 OR val > upper_bound + 1e-9 AS outside
FROM (SELECT *, forecast_at AS hour_start FROM steps) JOIN errors USING (model_id, step)
LEFT JOIN series USING (city, measure, hour_start)"""
