"""DuckDB SQL equivalents of the weather sheet jobs."""

from foreglass.plans.history_sql import ALIGN_MEASURES
from foreglass.plans.shared_sql import (
    SERIES_CTE,
    SHEET_CELLS_CTE,
    csv_records_cte,
    number,
)

EXPORT_HISTORY_CSV = (
    f"SELECT city, hour_start AS observed_at, temp, hum FROM ({ALIGN_MEASURES})"
)

UNPIVOT_WIDE_CSV = f"""WITH {SHEET_CELLS_CTE}
SELECT file_id, record_no, column_no, city, measure, observed_at, val FROM sheet_cells"""

EXPORT_CITY_CSV = f"""WITH {SHEET_CELLS_CTE},
winners AS (
  SELECT * FROM sheet_cells WHERE city = 'Port Velmora' AND measure IN ('temperature', 'humidity')
  QUALIFY row_number() OVER (
    PARTITION BY measure, observed_at ORDER BY file_id DESC, record_no DESC, column_no DESC) = 1)
SELECT row_number() OVER (ORDER BY observed_at) AS line_no,
  strftime(observed_at, '%Y-%m-%d %H:%M:%S') AS date_text,
  max(val) FILTER (measure = 'temperature') AS temp, max(val) FILTER (measure = 'humidity') AS hum
FROM winners GROUP BY observed_at"""

ALIGN_BY_POSITION = f"""WITH {csv_records_cte("weather_files")},
last_files AS (
  SELECT *, delivered_at::DATE AS delivery_day FROM files
  QUALIFY file_id = max(file_id) OVER (PARTITION BY feed_id, measure, delivery_day)),
shared AS (
  SELECT feed_id, delivery_day, t.file_id AS temp_file, h.file_id AS hum_file,
    greatest(t.n_records, h.n_records) AS n_records, unnest(list_intersect(t.header[2:], h.header[2:])) AS city
  FROM last_files t JOIN last_files h USING (feed_id, delivery_day)
  WHERE t.measure = 'temperature' AND h.measure = 'humidity'),
positions AS (SELECT *, unnest(generate_series(1, n_records)) AS record_no FROM shared),
paired AS (
  SELECT p.feed_id, p.delivery_day, p.city, p.record_no, t.cells[1] AS date_text, h.cells[1] AS hum_time,
    if(len(t.cells) = len(t.header), t.cells[list_position(t.header[2:], city) + 1], NULL) AS temp_cell,
    if(len(h.cells) = len(h.header), h.cells[list_position(h.header[2:], city) + 1], NULL) AS hum_cell
  FROM positions p
  LEFT JOIN records t ON t.file_id = temp_file AND t.record_no = p.record_no
  LEFT JOIN records h ON h.file_id = hum_file AND h.record_no = p.record_no)
SELECT feed_id, delivery_day, city, record_no, date_text, {number("temp_cell")} AS temp,
  {number("hum_cell")} AS hum, coalesce(date_text = hum_time, false) AS same_time
FROM paired"""

DELIVERY_CHANGES = f"""WITH {SHEET_CELLS_CTE},
pairs AS (
  SELECT file_id AS newer, lag(file_id) OVER (PARTITION BY feed_id, measure ORDER BY file_id) AS older
  FROM (SELECT DISTINCT feed_id, measure, file_id FROM sound) QUALIFY older IS NOT NULL),
winners AS (
  SELECT * FROM sheet_cells
  QUALIFY row_number() OVER (
    PARTITION BY file_id, city, observed_at ORDER BY record_no DESC, column_no DESC) = 1),
earlier AS (SELECT * FROM pairs JOIN winners ON file_id = older),
later AS (SELECT * FROM pairs JOIN winners ON file_id = newer)
SELECT newer AS file_id, older AS previous_file_id, city, measure, observed_at,
  CASE WHEN earlier.file_id IS NULL THEN 'added' WHEN later.file_id IS NULL THEN 'withdrawn'
    ELSE 'changed' END AS change,
  earlier.val AS old_val, later.val AS new_val
FROM earlier FULL JOIN later USING (newer, older, city, measure, observed_at)
WHERE change <> 'changed' OR old_val IS DISTINCT FROM new_val"""

UPSERT_OBSERVATIONS = f"""WITH {SHEET_CELLS_CTE}, {SERIES_CTE},
updates AS (
  SELECT *, date_trunc('hour', observed_at) AS hour_start FROM sheet_cells
  QUALIFY row_number() OVER (
    PARTITION BY city, measure, hour_start ORDER BY file_id DESC, record_no DESC, column_no DESC) = 1)
SELECT city, measure, hour_start, if(file_id IS NULL, hourly.val, updates.val) AS val,
  CASE WHEN file_id IS NULL THEN 'kept' WHEN delivered_at IS NULL THEN 'inserted'
    WHEN hourly.val IS NOT DISTINCT FROM updates.val THEN 'unchanged' ELSE 'updated' END AS action
FROM hourly FULL JOIN updates USING (city, measure, hour_start)"""
