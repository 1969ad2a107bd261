"""Metrics over the logged test sets of earlier classifier runs. Duplicate log rows are counted once."""

from pyspark.sql import DataFrame, SparkSession

from foreglass.operators import metrics
from foreglass.operators.ordering import slice_by_quantile
from foreglass.runtime import repartition_if_small
from foreglass.sources.tables import read_table

RUN_KEY = ["run_name"]


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and per-class precision, recall and F1 score for each run."""
    predictions = metrics.valid_logged_predictions(
        _read_holdout_scores(spark, data_dir)
    ).distinct()
    return metrics.class_metrics(
        metrics.confusion_counts(predictions, RUN_KEY), RUN_KEY
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each run, giving tied scores half credit."""
    statistics = metrics.rank_statistics(_get_score_counts(spark, data_dir), RUN_KEY)
    return statistics.select(*RUN_KEY, "n_positive", "n_negative", "auc")


def roc_auc_binned(spark: SparkSession, data_dir: str, bins: int = 1000) -> DataFrame:
    """Estimate each run's AUC from approximately ``bins`` score bins, without sorting the scores."""
    return metrics.binned_auc(
        metrics.valid_logged_scores(_read_holdout_scores(spark, data_dir)).distinct(),
        RUN_KEY,
        bins,
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on each run's ROC and precision-recall curves."""
    return metrics.curve_points(
        metrics.threshold_counts(_get_score_counts(spark, data_dir), RUN_KEY), RUN_KEY
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's score threshold that maximises F1 for the positive (contact) class."""
    return metrics.select_best_thresholds(
        metrics.threshold_counts(_get_score_counts(spark, data_dir), RUN_KEY), RUN_KEY
    )


def compare_runs_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply McNemar's test to each pair of runs on their shared examples to detect significant differences."""
    return metrics.pairwise_mcnemar_tests(
        metrics.valid_logged_predictions(_read_holdout_scores(spark, data_dir)),
        "run_name",
        "example_id",
    )


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "holdout_scores"), "example_id"
    )


def _get_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = metrics.count_by_score(
        metrics.valid_logged_scores(_read_holdout_scores(spark, data_dir)).distinct(),
        RUN_KEY,
    )
    return slice_by_quantile(
        counts, "score", like=read_table(spark, data_dir, "holdout_scores")
    )
