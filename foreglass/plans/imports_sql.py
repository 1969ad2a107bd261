"""DuckDB SQL equivalents of the collection import jobs."""

from foreglass.plans.shared_sql import csv_records_cte, strict_timestamp_sql, number

_FIELDS_CTE = f"""{csv_records_cte("import_files")},
documents AS (SELECT * FROM records WHERE len(cells) = len(header)),
stored_fields AS (
  SELECT collection_name, file_id, record_no, generate_subscripts(cells, 1)::INT AS field_no,
    unnest(header) AS field, unnest(cells) AS text_value
  FROM documents)"""

LOAD_COLLECTIONS = f"""WITH {_FIELDS_CTE}
SELECT *, {number("text_value")} AS number_value FROM stored_fields"""

RELOAD_COLLECTIONS = f"""WITH {_FIELDS_CTE},
counted AS (SELECT *, (SELECT count(*) FROM documents d WHERE d.file_id = f.file_id) AS n FROM files f)
SELECT collection_name, max(file_id) FILTER (n > 0) AS file_id,
  arg_max(header, file_id) FILTER (n > 0) AS fields,
  coalesce(arg_max(n, file_id) FILTER (n > 0), 0) AS n_documents,
  (sum(n) - n_documents)::BIGINT AS n_replaced, count(*) FILTER (n = 0) AS n_refused
FROM counted GROUP BY collection_name"""

INFER_CSV_SCHEMA = rf"""WITH {_FIELDS_CTE},
named AS (
  SELECT collection_name, field, count(DISTINCT file_id) AS n_files
  FROM (SELECT collection_name, file_id, unnest(header) AS field FROM files) GROUP BY ALL),
trimmed AS (SELECT collection_name, field, trim(text_value, ' ') AS cell FROM stored_fields),
counted AS (
  SELECT collection_name, field, count(*) AS n_cells, count(*) FILTER (cell = '') AS n_empty
  FROM trimmed GROUP BY ALL),
typed AS (
  SELECT collection_name, field, CASE
    WHEN bool_and(regexp_full_match(cell, '[+-]?\d+') AND TRY_CAST(cell AS INT) IS NOT NULL) THEN 'int'
    WHEN bool_and(regexp_full_match(cell, '[+-]?\d+') AND TRY_CAST(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
    WHEN bool_and({number("cell")} IS NOT NULL) THEN 'double'
    WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
    WHEN bool_and({strict_timestamp_sql("cell", "%Y-%m-%d %H:%M")} IS NOT NULL
      OR {strict_timestamp_sql("cell", "%Y-%m-%d %H:%M:%S")} IS NOT NULL) THEN 'timestamp' END AS fitting
  FROM trimmed WHERE cell <> '' GROUP BY collection_name, field)
SELECT collection_name, field, n_files, coalesce(n_cells, 0) AS n_cells, coalesce(n_empty, 0) AS n_empty,
  coalesce(fitting, 'string') AS inferred_type
FROM named LEFT JOIN counted USING (collection_name, field) LEFT JOIN typed USING (collection_name, field)"""
