"""DuckDB SQL equivalent of the release summary's forecast rows. History is omitted because SQL cannot unzip it."""

from foreglass.plans.shared_sql import HORIZONS_CTE, MODELS_CTE, PROVIDER_ENTRIES_CTE
from foreglass.plans.training_sql import SCAN_SERIES_CSV

RELEASED_FORECASTS = f"""WITH {MODELS_CTE}, {PROVIDER_ENTRIES_CTE}, {HORIZONS_CTE},
trained AS (
  SELECT city, measure FROM ({SCAN_SERIES_CSV})
  WHERE file_id IN (SELECT max(file_id) FROM series_files GROUP BY city, measure)
  EXCEPT SELECT city, measure FROM newest),
available AS (SELECT city, measure, 0 AS is_new FROM newest UNION ALL SELECT *, 1 FROM trained)
SELECT 'model' AS product, city, periods, periods AS n_records, sum(is_new)::INT AS n_trained
FROM available, horizons WHERE measure IN ('temperature', 'humidity') GROUP BY city, periods HAVING count(*) = 2
UNION ALL
SELECT 'provider', city, periods,
  (SELECT count(*) FROM entries WHERE response_id = chosen AND 24 * day_no <= periods), 0
FROM (SELECT city, max(response_id) AS chosen FROM readable GROUP BY city), horizons"""
