"""SQL expressions and common table expressions (CTEs) shared by the jobs' DuckDB queries."""


def number(cell: str) -> str:
    """Build SQL that parses a cell as a DOUBLE, yielding NULL unless it is a finite decimal number."""
    decimal_pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    parsed = f"TRY_CAST(trim({cell}, ' ') AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({cell}, '{decimal_pattern}') AND isfinite({parsed}) THEN {parsed} END"


def strict_timestamp_sql(text: str, pattern: str) -> str:
    """Build SQL that parses a timestamp, yielding NULL unless the text round-trips exactly through ``pattern``."""
    parsed = f"try_strptime({text}, '{pattern}')"
    return f"CASE WHEN strftime({parsed}, '{pattern}') = {text} THEN {parsed} END"


def csv_records_cte(table: str) -> str:
    """Build the CSV parsing CTEs ``files`` (with ``header``) and ``records`` (with ``record_no`` and ``cells``)."""
    return rf"""
split AS (
  SELECT * EXCLUDE (body), list_transform(
    regexp_extract_all(regexp_replace(body, '^\x{{FEFF}}', ''), '(?:"[^"]*"|[^"\r\n])+'),
    lambda line: list_transform(
      regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1),
      lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell))) AS lines
  FROM {table}),
files AS (SELECT * EXCLUDE (lines), lines[1] AS header, len(lines) - 1 AS n_records FROM split),
records AS (
  SELECT * EXCLUDE (lines), lines[1] AS header, unnest(lines[2:]) AS cells,
    generate_subscripts(lines[2:], 1) AS record_no
  FROM split)"""


def forecast_steps_cte(models_table: str, last_step: str) -> str:
    """Build the ``steps`` CTE, with one ``forecast`` per model and ``step``. Requires WITH RECURSIVE."""
    return f"""
run (model_id, step, v, e) AS (
  SELECT model_id, 0, tail_values, tail_residuals FROM {models_table}
  UNION ALL
  SELECT model_id, step + 1, list_prepend({ONE_STEP_FORECAST_EXPR}, v)[:len(ar) + d + 1], list_prepend(0, e)[:len(ma)]
  FROM run JOIN {models_table} USING (model_id)
  WHERE step < {last_step}),
steps AS (
  SELECT model_id, city, measure, step, last_hour + to_hours(step) AS forecast_at, v[1] AS forecast
  FROM run JOIN {models_table} USING (model_id)
  WHERE step > 0)"""


ONE_STEP_FORECAST_EXPR = """(intercept
  + coalesce(list_sum(list_transform(ar, lambda a, i: a * CASE d
      WHEN 0 THEN v[i] WHEN 1 THEN v[i] - v[i + 1] ELSE v[i] - 2 * v[i + 1] + v[i + 2] END)), 0)
  + coalesce(list_sum(list_transform(ma, lambda m, j: m * e[j])), 0)
  + CASE d WHEN 0 THEN 0 WHEN 1 THEN v[1] ELSE 2 * v[1] - v[2] END)"""

HORIZONS_CTE = "horizons (periods) AS (VALUES (24), (48), (72))"

SHEET_CELLS_CTE = f"""{csv_records_cte("weather_files")},
sound AS (
  SELECT *, {strict_timestamp_sql("cells[1]", "%Y-%m-%d %H:%M:%S")} AS observed_at
  FROM records WHERE len(cells) = len(header) AND observed_at IS NOT NULL),
sheet_cells AS (
  SELECT * EXCLUDE (cell), {number("cell")} AS val
  FROM (
    SELECT file_id, measure, record_no, observed_at, unnest(header) AS city, unnest(cells) AS cell,
      generate_subscripts(cells, 1)::INT AS column_no
    FROM sound)
  WHERE column_no > 1)"""

SERIES_CTE = """
hourly AS (
  SELECT city, measure, date_trunc('hour', observed_at) AS hour_start,
    if(isfinite(val), val, NULL) AS val, delivered_at
  FROM readings WHERE observed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city, measure, hour_start ORDER BY reading_id DESC) = 1),
series AS (
  SELECT city, measure, hour_start, val, row_number() OVER in_order AS seq,
    lag(val) OVER in_order AS previous, lag(hour_start) OVER in_order AS previous_hour
  FROM hourly WHERE val IS NOT NULL
  WINDOW in_order AS (PARTITION BY city, measure ORDER BY hour_start))"""

BASELINE_FIT_EXPRS = """count(*) AS n_values, max(hour_start) AS last_hour, arg_max(val, hour_start) AS last_val,
  if(count(*) >= 30 AND min(previous) < max(previous), regr_intercept(val, previous), 0) AS intercept,
  if(count(*) >= 30 AND min(previous) < max(previous), regr_slope(val, previous), 1) AS ar_1"""

MODELS_CTE = """
whole AS (
  SELECT * FROM arima_models
  WHERE last_hour = date_trunc('hour', last_hour) AND d IN (0, 1, 2)
    AND len(tail_values) >= len(ar) + d AND len(tail_residuals) >= len(ma)
    AND list_bool_and(list_transform(
      [intercept] || ar || ma || tail_values || tail_residuals, lambda x: coalesce(isfinite(x), false)))),
newest AS (SELECT * FROM whole QUALIFY model_id = max(model_id) OVER (PARTITION BY city, measure))"""

PROVIDER_ENTRIES_CTE = f"""
answers AS (SELECT * EXCLUDE (body), TRY_CAST(body AS JSON) AS answer FROM provider_responses),
readable AS (SELECT * FROM answers WHERE json_type(answer, '$.forecast.forecastday') = 'ARRAY'),
listed_days AS (
  SELECT response_id, city, fetched_at, unnest(listed) AS listed_day, generate_subscripts(listed, 1) AS day_no
  FROM (SELECT *, json_extract(answer, '$.forecast.forecastday[*]') AS listed FROM readable)),
items AS (
  SELECT response_id, city, fetched_at, day_no, unnest(listed) AS item, generate_subscripts(listed, 1) AS place
  FROM (SELECT *, json_extract(listed_day, '$.hour[*]') AS listed FROM listed_days)),
entries AS (
  SELECT response_id, city, fetched_at, day_no::INT AS day_no,
    (row_number() OVER (PARTITION BY response_id ORDER BY day_no, place))::INT AS entry_no,
    if(json_type(item, '$.time') = 'VARCHAR', item ->> 'time', NULL) AS hour,
    if(json_type(item, '$.temp_c') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), item ->> 'temp_c', NULL)::DOUBLE AS temp,
    if(json_type(item, '$.humidity') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), item ->> 'humidity', NULL)::DOUBLE
      AS hum,
    {strict_timestamp_sql("hour", "%Y-%m-%d %H:%M")} AS forecast_at
  FROM items WHERE json_type(item) = 'OBJECT')"""

PREDICTIONS_CTE = """
predictions AS (
  SELECT DISTINCT run_name, example_id, (round(class_label) = 1)::INT AS label,
    (round(prediction) = 1)::INT AS predicted
  FROM holdout_scores WHERE round(class_label) IN (0, 1) AND round(prediction) IN (0, 1))"""

ENCODED_PAIRS_CTE = """
usable AS (SELECT * FROM residue_pairs WHERE class_label IN (0, 1) AND COLUMNS(*) IS NOT NULL),
ranks AS (
  SELECT predsa_r1_m2, row_number() OVER (ORDER BY count(*) DESC, predsa_r1_m2) - 1 AS code
  FROM usable GROUP BY predsa_r1_m2),
feature_values AS (
  UNPIVOT (SELECT usable.* REPLACE (code::INT AS predsa_r1_m2) FROM usable JOIN ranks USING (predsa_r1_m2))
  ON COLUMNS(* EXCLUDE (pair_id, class_label)) INTO NAME feature VALUE val)"""
