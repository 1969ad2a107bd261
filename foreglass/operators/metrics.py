"""Binary classification metrics, computed for multiple runs at once.

Inputs have a ``label`` of 0 or 1, a ``predicted`` class or a ``score``, and the grouping columns in
``by`` that identify a run. Run sizes may be heavily skewed: no run is sorted in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foreglass.functions.numbers import binary_class, is_finite
from foreglass.operators.ordering import latest_per_key, running_sums


def valid_logged_predictions(log_df: DataFrame) -> DataFrame:
    """Return test log rows whose label and prediction both round to 0 or 1, keeping duplicates."""
    class_cols = {
        "label": binary_class(F.col("class_label")),
        "predicted": binary_class(F.col("prediction")),
    }
    return (
        log_df.withColumns(class_cols)
        .select("run_name", "example_id", *class_cols)
        .dropna()
    )


def valid_logged_scores(log_df: DataFrame) -> DataFrame:
    """Return test log rows with a finite score and a label that rounds to 0 or 1, keeping duplicates."""
    scored = log_df.filter(is_finite("score")).withColumn(
        "label", binary_class(F.col("class_label"))
    )
    return scored.select("run_name", "example_id", "label", "score").dropna()


def confusion_counts(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``tp``, ``fp``, ``tn`` and ``fn`` per run, with 1 as the positive class."""
    return predictions.groupBy(*by).agg(
        F.expr("count_if(label = 1 AND predicted = 1) AS tp"),
        F.expr("count_if(label = 0 AND predicted = 1) AS fp"),
        F.expr("count_if(label = 0 AND predicted = 0) AS tn"),
        F.expr("count_if(label = 1 AND predicted = 0) AS fn"),
    )


def confusion_matrix(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts into four rows per run, each with its fraction of the run's total."""
    unpivot_expr = (
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (label, predicted, n_rows)"
    )
    return counts.selectExpr("*", unpivot_expr).selectExpr(
        *by, "label", "predicted", "n_rows", "n_rows / (tp + fp + tn + fn) AS share"
    )


def class_metrics(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F1 per class, and accuracy per run. Undefined metrics are null."""
    unpivot_expr = """stack(2, 0, tn + fp, tn + fn, tn, 1, tp + fn, tp + fp, tp)
        AS (label, n_actual, n_predicted, n_correct)"""
    return counts.selectExpr("*", unpivot_expr).selectExpr(
        *by,
        "label",
        "n_actual",
        "n_predicted",
        "n_correct",
        "try_divide(n_correct, n_predicted) AS precision",
        "try_divide(n_correct, n_actual) AS recall",
        "try_divide(2 * n_correct, n_actual + n_predicted) AS f1",
        "try_divide(tp + tn, tp + fp + tn + fn) AS accuracy",
    )


def count_by_score(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per run and distinct score, collapsing ties into one row."""
    return scored.groupBy(*by, "score").agg(
        F.expr("count_if(label = 1) AS positives"),
        F.expr("count_if(label = 0) AS negatives"),
    )


def rank_statistics(sliced_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ``auc`` and class sizes of each run from sliced score counts.

    Each positive-negative pair adds two to ``points`` if the positive scores higher and one if they
    tie; ``full_points`` is the maximum possible total. Pairs within a slice are counted with a window
    over that slice, and pairs across slices from the per-slice totals.
    """
    lower_scores = (
        Window.partitionBy(*by, "slice")
        .orderBy("score")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lower_slices = (
        Window.partitionBy(*by)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    positives_decimal = "cast(positives AS decimal(18, 0))"
    slice_totals = (
        sliced_counts.withColumn(
            "beaten", F.zeroifnull(F.sum("negatives").over(lower_scores))
        )
        .groupBy(*by, "slice")
        .agg(
            F.expr(f"sum({positives_decimal} * (2 * beaten + negatives)) AS points"),
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
        )
    )
    return (
        slice_totals.withColumn(
            "beaten", F.zeroifnull(F.sum("negatives").over(lower_slices))
        )
        .groupBy(*by)
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            F.expr(f"sum(points + {positives_decimal} * (2 * beaten)) AS points"),
            F.expr(f"sum({positives_decimal}) * (2 * sum(negatives)) AS full_points"),
        )
        .selectExpr("*", "try_divide(double(points), double(full_points)) AS auc")
    )


def binned_auc(scored: DataFrame, by: Sequence[str], bins: int = 1000) -> DataFrame:
    """Estimate each run's AUC in one pass, to within about ``2.4 / bins``.

    A mergeable quantile sketch splits each class into ``bins / 2`` equal-frequency bins, each represented
    by its median. Binning per class preserves the error bound regardless of class imbalance or ties.
    """
    bins_per_class = max(bins // 2, 1)
    percentiles = ", ".join(
        f"{(i + 0.5) / bins_per_class}D" for i in range(bins_per_class)
    )
    sketches = scored.groupBy(*by, "label").agg(
        F.count("*").alias("n_rows"),
        F.expr(
            f"percentile_approx(score, array({percentiles}), {10 * bins}) AS medians"
        ),
    )
    bin_medians = sketches.withColumn(
        "n_rows", F.sum("n_rows").over(Window.partitionBy(*by))
    ).select(*by, "n_rows", "label", F.explode("medians").alias("score"))
    keys = [*by, "n_rows"]
    return rank_statistics(
        count_by_score(bin_medians, keys).withColumn("slice", F.lit(0)), keys
    ).select(*keys, "auc")


def threshold_counts(sliced_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``tp`` and ``fp`` at or above each distinct score (``threshold``), along with the class sizes."""
    descending = sliced_counts.withColumn("slice", -F.col("slice"))
    cumulative = running_sums(
        descending, by, [F.desc("score")], tp="positives", fp="negatives"
    )
    return cumulative.selectExpr(
        *by,
        "score AS threshold",
        "tp",
        "fp",
        "all_tp AS n_positive",
        "all_fp AS n_negative",
    )


def curve_points(thresholds: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ROC and precision-recall curve points from the output of ``threshold_counts``."""
    return thresholds.selectExpr(
        *by,
        "threshold",
        "tp",
        "fp",
        "try_divide(tp, n_positive) AS tpr",
        "try_divide(fp, n_negative) AS fpr",
        "tp / (tp + fp) AS precision",
    )


def select_best_thresholds(thresholds: DataFrame, by: Sequence[str]) -> DataFrame:
    """Select the threshold with the best F1 for class 1 in each run. Ties go to the highest threshold."""
    candidates = thresholds.filter("n_positive > 0").selectExpr(
        *by,
        "threshold",
        "tp",
        "fp",
        "n_positive - tp AS fn",
        "2 * tp / (tp + fp + n_positive) AS f1",
    )
    return latest_per_key(candidates, by, ["f1", "threshold"])


def pairwise_mcnemar_tests(
    predictions: DataFrame, run_col: str, example_col: str
) -> DataFrame:
    """Run McNemar's test for each pair of runs on their shared examples. Duplicate rows count once.

    Each example is first reduced to an outcome pattern: which runs predicted it, and which were correct.
    Patterns are then counted, so only the aggregated counts are exploded into run pairs, not the examples.
    """
    outcome = F.struct(
        F.col(run_col).alias("run"), F.expr("label = predicted AS correct")
    )
    pattern_counts = (
        predictions.groupBy(example_col)
        .agg(F.sort_array(F.collect_set(outcome)).alias("pattern"))
        .groupBy("pattern")
        .agg(F.count("*").alias("n"))
    )
    return (
        pattern_counts.selectExpr("n", "pattern", "posexplode(pattern) AS (place, a)")
        .selectExpr("n", "a", "explode(slice(pattern, place + 2, size(pattern))) AS b")
        .groupBy(F.col("a.run").alias("run_a"), F.col("b.run").alias("run_b"))
        .agg(
            F.expr("sum(if(a.correct AND b.correct, n, 0)) AS both_right"),
            F.expr("sum(if(a.correct AND NOT b.correct, n, 0)) AS only_a"),
            F.expr("sum(if(NOT a.correct AND b.correct, n, 0)) AS only_b"),
            F.expr("sum(if(a.correct OR b.correct, 0, n)) AS both_wrong"),
        )
        .selectExpr(
            "*", "try_divide(pow(only_a - only_b, 2), only_a + only_b) AS mcnemar"
        )
    )
