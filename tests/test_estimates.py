"""Tests that sketch-based reports stay within their error bounds."""

import numpy as np
import pytest

from foreglass.plans import evaluation, history
from foreglass.plans.evaluation_sql import ROC_AUC
from tests.support import query_sql, make_readings, rows


def assert_close_to_exact_auc(spark, data_dir):
    exact = sorted(zip(*query_sql(ROC_AUC, data_dir).to_pydict().values()))
    expected = [
        (run, n_pos + n_neg, auc and pytest.approx(auc, abs=0.0025))
        for run, n_pos, n_neg, auc in exact
    ]
    assert rows(evaluation.roc_auc_binned(spark, data_dir)) == expected


def test_auc_gives_half_credit_to_tied_scores(spark, inputs):
    inputs.add(
        "holdout_scores",
        [(i, "r", i // 2, 0.0, score) for i, score in enumerate([0.1, 0.5, 0.5, 0.9])],
    )
    assert rows(evaluation.roc_auc(spark, inputs.dir)) == [("r", 2, 2, 0.875)]


def test_binned_auc_is_close_to_exact_on_sample_data(spark, sample_dir):
    assert_close_to_exact_auc(spark, sample_dir)


def test_binned_auc_is_robust_to_score_range_skew_and_ties(spark, inputs):
    rng = np.random.default_rng(3)
    labels = (rng.random(30_000) < 0.002).astype(float)
    base = rng.normal(labels)
    runs = {
        "huge": np.exp(60 * base),
        "narrow": 0.5 + 1e-13 * base,
        "ties": base.round(),
        "floor": base.clip(1.5),
    }
    inputs.add(
        "holdout_scores",
        [(i, run, labels[i], 0.0, s) for run in runs for i, s in enumerate(runs[run])],
    )
    assert_close_to_exact_auc(spark, inputs.dir)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, sample_dir):
    sql = "SELECT city, measure, list(val) AS x FROM readings WHERE isfinite(val) GROUP BY ALL"
    series = {
        (row["city"], row["measure"]): np.array(row["x"])
        for row in query_sql(sql, sample_dir).to_pylist()
    }
    estimates = rows(history.approx_reading_quantiles(spark, sample_dir))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(values) for key, values in series.items()
    }
    for city, measure, n, *quantiles in estimates:
        values = series[city, measure]
        for probability, estimate in zip((0.05, 0.5, 0.95), quantiles):
            assert estimate in values
            assert (values < estimate).sum() <= (probability + 0.01) * n + 1
            assert (values <= estimate).sum() >= (probability - 0.01) * n - 1


def test_approx_coverage_is_close_and_ignores_duplicates_and_order(
    spark, inputs, other_inputs
):
    readings = make_readings(
        {(f"city {i}", "m"): [1.0] * 23 + [None] for i in range(3000)}
        | {("A", "none"): [None]}
    )
    inputs.add("readings", readings)
    other_inputs.add("readings", readings[::-1]).add("readings", readings[::7])
    populated, empty = estimates = rows(
        history.approx_delivery_coverage(spark, inputs.dir).drop("n_rows")
    )
    assert populated[2:] == (3000, pytest.approx(69_000, rel=0.05)) and empty[2:] == (
        1,
        0,
    )
    assert (
        rows(history.approx_delivery_coverage(spark, other_inputs.dir).drop("n_rows"))
        == estimates
    )
