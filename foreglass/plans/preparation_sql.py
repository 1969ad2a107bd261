"""DuckDB SQL equivalents of the jobs that prepare labelled examples."""

from foreglass.plans.shared_sql import ENCODED_PAIRS_CTE, csv_records_cte, number

SCAN_LABELLED_CSV = f"""WITH {csv_records_cte("pair_files")},
fitting AS (SELECT file_id, record_no, if(len(cells) = 7, cells, NULL) AS cells FROM records),
parsed AS (SELECT *, list_transform(cells, lambda cell: {number("cell")}) AS numbers FROM fitting)
SELECT file_id, record_no,
  CASE WHEN cells IS NULL THEN 'ragged'
    WHEN list_bool_or(list_transform(cells, lambda cell, i: i <> 5 AND cell <> '' AND numbers[i] IS NULL))
    THEN 'bad_value' ELSE 'ok' END AS status,
  numbers[1] AS pssm_r1_m1_r, numbers[2] AS pssm_central_0_q, numbers[3] AS pssm_r2_m1_c,
  numbers[4] AS pssm_r2_m2_r, nullif(cells[5], '') AS predsa_r1_m2, numbers[6] AS pssm_r2_1_e,
  numbers[7] AS class_label
FROM parsed"""

CLASS_COUNTS = """
SELECT count(*) AS n_rows, count(*) FILTER (class_label = 0) AS n_negative,
  count(*) FILTER (class_label = 1) AS n_positive, count(*) FILTER (class_label IS NULL) AS n_unlabelled,
  count(*) FILTER (class_label NOT IN (0, 1)) AS n_other, least(n_negative, n_positive) AS minority_size,
  n_positive / nullif(n_negative + n_positive, 0) AS positive_share
FROM residue_pairs"""

ENCODE_CATEGORICALS = """
WITH ranks AS (
  SELECT predsa_r1_m2, row_number() OVER (ORDER BY count(*) DESC, predsa_r1_m2) - 1 AS code
  FROM residue_pairs WHERE class_label IN (0, 1) AND predsa_r1_m2 IS NOT NULL GROUP BY predsa_r1_m2)
SELECT residue_pairs.* REPLACE (coalesce(code, (SELECT count(*) FROM ranks))::DOUBLE AS predsa_r1_m2)
FROM residue_pairs LEFT JOIN ranks USING (predsa_r1_m2)"""

CAP_ROWS = "SELECT * FROM residue_pairs ORDER BY pair_id LIMIT 150000"

FEATURE_PROFILE_BY_CLASS = """
SELECT CASE WHEN class_label = 0 THEN 'negative' WHEN class_label = 1 THEN 'positive'
    WHEN class_label IS NULL THEN 'unlabelled' ELSE 'other' END AS class_group,
  feature, count(val) AS n_values, count(*) - count(val) AS n_null, count(*) FILTER (val < 0) AS n_below_zero,
  count(DISTINCT val) AS n_distinct, min(val) AS min_val, max(val) AS max_val, avg(val) AS mean_val,
  stddev_samp(val) AS stddev_val
FROM residue_pairs UNPIVOT INCLUDE NULLS (
  val FOR feature IN (pssm_r1_m1_r, pssm_central_0_q, pssm_r2_m1_c, pssm_r2_m2_r, pssm_r2_1_e))
GROUP BY ALL"""

FEATURE_AUC_RANKING = f"""WITH {ENCODED_PAIRS_CTE},
counted AS (SELECT feature, class_label, val, count(*) AS n FROM feature_values GROUP BY ALL),
compared AS (
  SELECT feature, sum(a.n * b.n * sign(a.val - b.val)) / sum(a.n * b.n) / 2 AS margin
  FROM counted a JOIN counted b USING (feature) WHERE a.class_label = 1 AND b.class_label = 0 GROUP BY feature)
SELECT feature, 0.5 + margin AS auc, 0.5 + abs(margin) AS strength,
  (row_number() OVER (ORDER BY abs(margin) DESC, feature))::INT AS place
FROM compared"""

FEATURES_BY_HEADER_NAME = f"""WITH {csv_records_cte("import_files")},
picked AS (
  SELECT file_id, record_no, list_transform(names, lambda name: nullif(cells[list_position(header, name)], '')) AS cells
  FROM records, (SELECT ['longitude', 'call.type', 'latitude', 'address', 'district'] AS names)
  WHERE list_has_all(header, names) AND len(cells) = len(header)),
listed AS (SELECT file_id, record_no, generate_subscripts(cells, 1) AS place, unnest(cells) AS cell FROM picked),
coded AS (
  SELECT place, cell, {number("cell")} AS number,
    row_number() OVER (PARTITION BY place ORDER BY count(*) DESC, cell) - 1 AS rank
  FROM listed WHERE cell IS NOT NULL GROUP BY place, cell),
valued AS (SELECT *, if(bool_and(number IS NOT NULL) OVER (PARTITION BY place), number, rank) AS val FROM coded)
SELECT file_id, record_no,
  if(count(val) FILTER (place < 5) = 4, list(val ORDER BY place) FILTER (place < 5), NULL) AS features,
  (max(number) FILTER (place = 5 AND number IN (0, 1)))::INT AS label
FROM listed LEFT JOIN valued USING (place, cell) GROUP BY file_id, record_no"""
