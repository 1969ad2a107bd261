"""DuckDB SQL for naive Bayes, the only supported classifier with a closed-form solution."""

from foreglass.plans.shared_sql import ENCODED_PAIRS_CTE

NAIVE_BAYES_SCORES = f"""WITH {ENCODED_PAIRS_CTE},
shifted AS (SELECT * REPLACE (val - min(val) OVER (PARTITION BY feature) AS val) FROM feature_values),
weights AS (
  SELECT feature, class_label, ln((sum(val) + 1) / (sum(sum(val)) OVER (PARTITION BY class_label) + 6)) AS weight
  FROM shifted GROUP BY feature, class_label),
odds AS (
  SELECT feature, sum(if(class_label = 1, weight, -weight)) AS log_odds
  FROM weights GROUP BY feature HAVING count(*) = 2),
class_odds AS (
  SELECT ln((count(*) FILTER (class_label = 1) + 1) / (count(*) FILTER (class_label = 0) + 1)) FROM usable),
scored AS (
  SELECT pair_id, class_label, 1 / (1 + exp(-(FROM class_odds) - sum(val * log_odds))) AS score
  FROM shifted JOIN odds USING (feature) GROUP BY pair_id, class_label)
SELECT *, (score > 0.5)::INT AS prediction FROM scored"""
