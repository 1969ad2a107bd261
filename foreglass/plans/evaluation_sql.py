"""DuckDB SQL for the metrics of logged classifier runs."""

from foreglass.plans.shared_sql import PREDICTIONS_CTE

_SCORED_CTE = """
scored AS (
  SELECT DISTINCT run_name, example_id, (round(class_label) = 1)::INT AS label, score
  FROM holdout_scores WHERE isfinite(score) AND round(class_label) IN (0, 1))"""

_THRESHOLDS_CTE = f"""{_SCORED_CTE},
thresholds AS (
  SELECT DISTINCT run_name, score AS threshold,
    (sum(label) OVER above)::BIGINT AS tp, (sum(1 - label) OVER above)::BIGINT AS fp,
    (sum(label) OVER run)::BIGINT AS n_positive, (sum(1 - label) OVER run)::BIGINT AS n_negative
  FROM scored WINDOW run AS (PARTITION BY run_name), above AS (PARTITION BY run_name ORDER BY score DESC))"""

CLASSIFICATION_METRICS = f"""WITH {PREDICTIONS_CTE}
SELECT run_name, target AS label, count(*) FILTER (actual = target) AS n_actual,
  count(*) FILTER (predicted = target) AS n_predicted,
  count(*) FILTER (actual = target AND predicted = target) AS n_correct,
  n_correct / nullif(n_predicted, 0) AS precision, n_correct / nullif(n_actual, 0) AS recall,
  2 * n_correct / nullif(n_actual + n_predicted, 0) AS f1, avg((actual = predicted)::INT) AS accuracy
FROM (SELECT run_name, label AS actual, predicted, unnest([0, 1]) AS target FROM predictions)
GROUP BY run_name, target"""

ROC_AUC = f"""WITH {_SCORED_CTE},
ranked AS (
  SELECT *, rank() OVER (PARTITION BY run_name ORDER BY score)
    + (count(*) OVER (PARTITION BY run_name, score) - 1) / 2 AS mid_rank
  FROM scored)
SELECT run_name, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
  (sum(label * mid_rank) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM ranked GROUP BY run_name"""

ROC_CURVE = f"""WITH {_THRESHOLDS_CTE}
SELECT run_name, threshold, tp, fp, tp / nullif(n_positive, 0) AS tpr, fp / nullif(n_negative, 0) AS fpr,
  tp / (tp + fp) AS precision
FROM thresholds"""

BEST_THRESHOLD = f"""WITH {_THRESHOLDS_CTE}
SELECT run_name, threshold, tp, fp, n_positive - tp AS fn, 2 * tp / (2 * tp + fp + fn) AS f1
FROM thresholds WHERE n_positive > 0
QUALIFY row_number() OVER (PARTITION BY run_name ORDER BY f1 DESC, threshold DESC) = 1"""

COMPARE_RUNS_PAIRWISE = f"""WITH {PREDICTIONS_CTE},
marked AS (SELECT run_name, example_id, label = predicted AS hit FROM predictions)
SELECT a.run_name AS run_a, b.run_name AS run_b, count(*) FILTER (a.hit AND b.hit) AS both_right,
  count(*) FILTER (a.hit AND NOT b.hit) AS only_a, count(*) FILTER (b.hit AND NOT a.hit) AS only_b,
  count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong,
  pow(only_a - only_b, 2) / nullif(only_a + only_b, 0) AS mcnemar
FROM marked a JOIN marked b USING (example_id) WHERE a.run_name < b.run_name GROUP BY run_a, run_b"""
