"""DuckDB SQL equivalents of the training file and model store jobs."""

from foreglass.plans.shared_sql import (
    BASELINE_FIT_EXPRS,
    MODELS_CTE,
    ONE_STEP_FORECAST_EXPR,
    SERIES_CTE,
    csv_records_cte,
    number,
)

SCAN_SERIES_CSV = f"""WITH {csv_records_cte("series_files")}
SELECT file_id, city, measure, row_number() OVER (PARTITION BY file_id ORDER BY record_no) AS seq, record_no,
  {number("cells[1]")} AS val
FROM records WHERE len(cells) = 1 AND val IS NOT NULL"""

TRAIN_BASELINE_MODELS = f"""WITH {SERIES_CTE}
SELECT city, measure, last_hour, intercept, [ar_1] AS ar, [last_val] AS tail_values
FROM (SELECT city, measure, {BASELINE_FIT_EXPRS} FROM series GROUP BY city, measure)"""

PUBLISH_MODEL_STORE = f"""WITH {MODELS_CTE},
versions AS (
  SELECT city, measure, count(*) AS n_versions,
    count(*) FILTER (model_id NOT IN (SELECT model_id FROM whole)) AS n_broken
  FROM arima_models GROUP BY city, measure)
SELECT city, measure, model_id, last_hour, len(ar)::INT AS p, d, len(ma)::INT AS q, intercept, ar, ma,
  tail_values[:len(ar) + d] AS tail_values, tail_residuals[:len(ma)] AS tail_residuals, n_versions, n_broken
FROM newest JOIN versions USING (city, measure)"""

ADVANCE_STORED_MODELS = f"""WITH RECURSIVE {MODELS_CTE}, {SERIES_CTE},
unseen AS MATERIALIZED (
  SELECT model_id, hour_start, val, row_number() OVER (PARTITION BY model_id ORDER BY hour_start) - 1 AS n_new
  FROM newest JOIN series USING (city, measure) WHERE hour_start > last_hour),
fed (model_id, n_new, new_last_hour, v, e, sse) AS (
  SELECT model_id, 0::BIGINT, last_hour, tail_values, tail_residuals, 0::DOUBLE FROM newest
  UNION ALL
  SELECT model_id, n_new + 1, hour_start, list_prepend(val, v)[:len(ar) + d],
    list_prepend(val - {ONE_STEP_FORECAST_EXPR}, e)[:len(ma)], sse + pow(val - {ONE_STEP_FORECAST_EXPR}, 2)
  FROM fed JOIN unseen USING (model_id, n_new) JOIN newest USING (model_id))
SELECT city, measure, model_id, n_new, new_last_hour, sqrt(sse / nullif(n_new, 0)) AS rmse,
  {ONE_STEP_FORECAST_EXPR} AS next_val
FROM fed JOIN newest USING (model_id) QUALIFY n_new = max(n_new) OVER (PARTITION BY model_id)"""

MODEL_COVERAGE_REPORT = f"""WITH {MODELS_CTE}, {SERIES_CTE},
observed AS (SELECT city, measure, count(*) AS n, max(hour_start) AS data_until FROM series GROUP BY ALL),
cached AS (SELECT city, measure, count(*) AS n_versions FROM arima_models GROUP BY ALL)
SELECT city, measure, model_id, coalesce(n, 0) AS n_values,
  date_diff('hour', last_hour, data_until) AS hours_behind,
  CASE WHEN n IS NULL THEN 'orphan' WHEN n_versions IS NULL THEN 'missing' WHEN model_id IS NULL THEN 'broken'
    WHEN hours_behind > 72 THEN 'stale' ELSE 'current' END AS status
FROM observed FULL JOIN (FROM cached LEFT JOIN newest USING (city, measure)) USING (city, measure)"""
