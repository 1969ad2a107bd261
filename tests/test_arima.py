import math
from collections import defaultdict

import numpy as np
import pytest

from foreglass.functions.order_search import fit_order, search_orders
from foreglass.functions.unit_root import adf_statistic, select_differencing_order
from foreglass.plans import forecasting, steps, training
from foreglass.plans.training_sql import SCAN_SERIES_CSV
from foreglass.sources.store import Store
from tests import brute_force
from tests.brute_force import simulate_arma
from tests.support import (
    assert_same_rows,
    hour,
    model,
    query_sql,
    make_readings,
    records,
    rows,
)

EDGE_CASE_SERIES = {
    "ramp": np.arange(300) * 0.1,
    "parabola": np.arange(300.0) ** 2,
    "growth": 1.02 ** np.arange(300) + simulate_arma(300),
    "alternating": np.arange(300) % 2.0,
    "sine": np.sin(np.arange(300) / 4),
    "one step": np.r_[np.zeros(299), 1.0],
    "first differs": np.r_[1.0, np.zeros(299)],
    "spike": np.r_[simulate_arma(150), 1e12, simulate_arma(149)],
    "tiny": simulate_arma(300, [0.5]) * 1e-100,
    "high level": simulate_arma(300, [0.5]) + 1e7,
}


@pytest.fixture(scope="module")
def sample_series(sample_dir):
    return brute_force.load_series(sample_dir)


def filter_trainable(series: dict) -> dict:
    return {
        key: values
        for key, values in series.items()
        if len(values) >= 30 and np.ptp(values) > 0
    }


def group_by_series(df) -> dict[tuple, list[dict]]:
    grouped = defaultdict(list)
    for row in records(df):
        grouped[row["city"], row["measure"]].append(row)
    return grouped


def get_model_params(row: dict) -> tuple:
    return row["d"], row["intercept"], row["ar"], row["ma"]


def sum_squared_errors(values, d, intercept, ar, ma, start_index=3) -> float:
    return float(
        (brute_force.errors(values, d, intercept, ar, ma, start_index) ** 2).sum()
    )


def perturb_coefficients(coefficients: list, step_size: float):
    for i in range(len(coefficients)):
        for delta in (-step_size, step_size):
            yield [c + delta * (i == j) for j, c in enumerate(coefficients)]


def assert_good_model(values, row):
    assert brute_force.is_stationary_and_invertible(row["ar"], row["ma"])
    if len(values) >= 200:
        max_sse = 1.05 * brute_force.best_first_order_sse(values, row["d"], 0.99)
        assert (
            sum_squared_errors(values, *get_model_params(row))
            <= max_sse + 1e-24 * np.abs(values).max() ** 2
        )


def test_differencing_order_matches_integration_order():
    noise = simulate_arma(2000)
    assert [
        select_differencing_order(x)
        for x in (noise, noise.cumsum(), noise.cumsum().cumsum())
    ] == [0, 1, 2]


def test_adf_statistic_is_undefined_for_deterministic_series():
    assert [
        adf_statistic(EDGE_CASE_SERIES[name])
        for name in ("ramp", "parabola", "alternating", "sine")
    ] == [None] * 4


def test_adf_statistic_matches_reference_for_multi_block_series():
    values = simulate_arma(20_000, [0.999])
    assert adf_statistic(values) == pytest.approx(
        brute_force.dickey_fuller(values), rel=1e-8
    )


@pytest.mark.parametrize(
    ("ar", "ma"), [([0.7], []), ([0.6], [0.3]), ([], [-0.5, 0.3]), ([1.2, -0.5], [0.4])]
)
def test_known_coefficients_are_recovered(ar, ma):
    (fit,) = fit_order([simulate_arma(2000, ar, ma)], len(ar), 0, len(ma))
    assert fit["converged"] and fit["ar"] + fit["ma"] == pytest.approx(ar + ma, abs=0.1)


def test_batched_order_search_matches_per_series_search():
    series = [
        simulate_arma(n, [0.6], [0.3], seed=n).cumsum()
        for n in (40, 300, 310, 500, 900)
    ]
    assert search_orders(series, 3, 3) == [
        search_orders([values], 3, 3)[0] for values in series
    ]


def test_differencing_order_matches_ols_reference(spark, sample_dir, sample_series):
    expected = [
        (
            *key,
            len(x),
            *(brute_force.dickey_fuller(np.diff(x, d)) for d in (0, 1)),
            brute_force.differences_needed(x),
        )
        for key, x in sample_series.items()
        if len(x) >= 30
    ]
    assert_same_rows(rows(training.differencing_order(spark, sample_dir)), expected)


@pytest.mark.parametrize(("p", "d"), [(3, 1), (1, 0), (0, 2)])
def test_ar_fit_matches_ols_reference(spark, sample_dir, sample_series, p, d):
    expected = []
    for key, values in sample_series.items():
        diffs = np.diff(values, d)
        design = np.array([[1, *diffs[t - p : t][::-1]] for t in range(p, len(diffs))])
        if len(values) < 30 or np.linalg.matrix_rank(design) <= p:
            expected.append(
                (
                    *key,
                    len(values),
                    "short" if len(values) < 30 else "singular",
                    *[None] * (p + 2),
                )
            )
            continue
        solution = np.linalg.lstsq(design, diffs[p:])[0]
        expected.append(
            (
                *key,
                len(values),
                "fitted",
                *solution.tolist(),
                np.mean((diffs[p:] - design @ solution) ** 2),
            )
        )
    assert_same_rows(
        rows(training.fit_ar_models(spark, sample_dir, p, d).drop("last_hour")),
        expected,
    )


def test_ar_fit_is_singular_for_deterministic_series(spark, inputs):
    names = ("ramp", "parabola", "alternating", "sine", "one step")
    inputs.add(
        "readings",
        make_readings({(name, "m"): EDGE_CASE_SERIES[name].tolist() for name in names}),
    )
    assert set(rows(training.fit_ar_models(spark, inputs.dir), "status", "ar_1")) == {
        ("singular", None)
    }


def test_trailing_outlier_does_not_make_ar_fit_singular(spark, inputs):
    values = np.r_[simulate_arma(60, [0.5]), 1e20]
    inputs.add("readings", make_readings({("A", "m"): values.tolist()}))
    (fit,) = records(training.fit_ar_models(spark, inputs.dir, p=1, d=0))
    assert [fit["ar_1"], fit["intercept"]] == pytest.approx(
        np.polyfit(values[:-1], values[1:], 1)
    )


def test_auto_arima_differencing_order_and_residual_variance_match_reference(
    spark, sample_dir, sample_series
):
    models = group_by_series(steps.automatic_models(spark, sample_dir))
    assert models.keys() == sample_series.keys()
    assert {
        key for key, (row,) in models.items() if row["status"] == "fitted"
    } == filter_trainable(sample_series).keys()
    for key, values in filter_trainable(sample_series).items():
        (row,) = models[key]
        assert row["d"] == brute_force.differences_needed(values)
        assert row["sigma2"] == pytest.approx(
            np.mean(brute_force.errors(values, *get_model_params(row)) ** 2)
        )
        assert_good_model(values, row)


def test_fixed_order_fit_minimises_css_within_bounds(spark, inputs, sample_series):
    series = filter_trainable(sample_series) | {
        (name, "m"): values for name, values in EDGE_CASE_SERIES.items()
    }
    inputs.add(
        "readings",
        make_readings({key: values.tolist() for key, values in series.items()}),
    )
    fits = group_by_series(training.fit_arima_models(spark, inputs.dir))
    assert fits.keys() == series.keys()
    for key, (fit,) in fits.items():
        values, params = series[key], [fit["intercept"], fit["ar_1"], fit["ma_1"]]
        tolerance = 1e-24 * np.abs(values).max() ** 2
        assert max(map(abs, params[1:])) <= 0.999
        expected_css = sum_squared_errors(
            values, 1, params[0], params[1:2], params[2:], 1
        )
        assert fit["css"] == pytest.approx(expected_css, abs=tolerance, rel=1e-8)
        assert (
            fit["css"]
            <= 1.0001 * brute_force.best_first_order_sse(values, 1, 0.999, 1)
            + tolerance
        )
        for intercept, ar, ma in perturb_coefficients(params, 0.001):
            if max(abs(ar), abs(ma)) <= 0.999:
                assert (
                    sum_squared_errors(values, 1, intercept, [ar], [ma], 1)
                    >= 0.9999 * fit["css"] - tolerance
                ), key


def test_unsupported_order_is_rejected(spark, tiny_dir):
    with pytest.raises(ValueError, match="ARIMA"):
        training.fit_arima_models(spark, tiny_dir, d=3)


def test_stepwise_search_evaluates_adjacent_orders_and_selects_lowest_aic(
    spark, sample_dir, sample_series
):
    traces = group_by_series(training.auto_arima_search_trace(spark, sample_dir))
    assert traces.keys() == filter_trainable(sample_series).keys()

    def select_best(attempts):
        return min(
            (row for row in attempts if row["aic"] is not None),
            key=lambda row: (row["aic"], row["p"], row["q"]),
        )

    def is_adjacent(a, b):
        return abs(a["p"] - b["p"]) <= 1 and abs(a["q"] - b["q"]) <= 1

    for key, grid in traces.items():
        values = sample_series[key]
        attempts = sorted(
            (row for row in grid if row["attempt"]), key=lambda row: row["attempt"]
        )
        assert len(grid) == 16 and {row["d"] for row in grid} == {
            brute_force.differences_needed(values)
        }
        assert [row["attempt"] for row in attempts] == list(range(1, len(attempts) + 1))
        assert [(row["p"], row["q"]) for row in attempts[:4]] == [
            (1, 1),
            (0, 0),
            (1, 0),
            (0, 1),
        ]
        assert all(
            is_adjacent(attempts[i], select_best(attempts[:i]))
            for i in range(4, len(attempts))
        )
        assert [row for row in grid if row["chosen"]] == [best := select_best(attempts)]
        assert all(row["attempt"] for row in grid if is_adjacent(row, best))

        for row in (row for row in attempts if row["aic"] is not None):
            n = len(values) - row["d"] - 3
            sse = sum_squared_errors(values, *get_model_params(row))
            assert row["aic"] == pytest.approx(
                n * math.log(sse / n) + 2 * (row["p"] + row["q"] + 1 + (row["d"] < 2))
            )
            assert brute_force.is_stationary_and_invertible(row["ar"], row["ma"])
            assert row["d"] < 2 or row["intercept"] == 0
        best_sse = sum_squared_errors(values, *get_model_params(best))
        for params in perturb_coefficients(best["ar"] + best["ma"], 1e-3):
            assert (
                sum_squared_errors(
                    values,
                    best["d"],
                    best["intercept"],
                    params[: best["p"]],
                    params[best["p"] :],
                )
                > best_sse
            )


def test_training_persists_models_whose_forecasts_match_reference(
    spark, sample_dir, out
):
    latest_file_filter = (
        "file_id IN (SELECT max(file_id) FROM series_files GROUP BY city, measure)"
    )
    sql = f"SELECT city, measure, list(val ORDER BY seq) AS x FROM ({SCAN_SERIES_CSV}) WHERE {latest_file_filter} GROUP BY ALL"
    series = {
        (row["city"], row["measure"]): np.array(row["x"])
        for row in query_sql(sql, sample_dir).to_pylist()
    }

    models = group_by_series(training.train_forecast_models(spark, sample_dir, out))
    forecasts = group_by_series(
        forecasting.forecast_stored_models(spark, sample_dir, model_store=out).orderBy(
            "step"
        )
    )
    assert models.keys() == series.keys()
    assert (
        group_by_series(Store(spark, out).read("trace")).keys()
        == filter_trainable(series).keys()
    )
    for key, (row,) in models.items():
        values = series[key]
        assert row["n_values"] == len(values)
        if key in filter_trainable(series):
            assert (row["status"], row["d"]) == (
                "fitted",
                brute_force.differences_needed(values),
            )
            assert row["sigma2"] == pytest.approx(
                np.mean(brute_force.errors(values, *get_model_params(row)) ** 2)
            )
            assert_good_model(values, row)
        else:
            assert (row["status"], row["sigma2"], *get_model_params(row)) == (
                "fallback",
                None,
                1,
                0,
                [],
                [],
            )
        expected = brute_force.forecast(values, *get_model_params(row), 72)
        assert [step["forecast"] for step in forecasts[key]] == pytest.approx(
            expected, abs=1e-8
        )

    for key, (fit,) in group_by_series(
        steps.fixed_order_fits(spark, sample_dir)
    ).items():
        assert fit["sigma2"] == pytest.approx(
            np.mean(brute_force.errors(series[key], *get_model_params(fit), 2) ** 2)
        )


def test_edge_case_series_produce_valid_models_and_finite_forecasts(spark, inputs):
    series = {(name, "m"): values for name, values in EDGE_CASE_SERIES.items()}
    untrainable = {
        ("constant", "m"): [2.5] * 50,
        ("short", "m"): [1.0, 2.0],
        ("overflow", "m"): [1e308, 0, -1e308] * 20,
    }
    inputs.add(
        "readings",
        make_readings(
            {key: list(values) for key, values in (series | untrainable).items()}
        ),
    )
    forecasts = group_by_series(
        forecasting.auto_arima_forecast(spark, inputs.dir).orderBy("step")
    )
    assert forecasts.keys() == (series | untrainable).keys()
    assert all(
        math.isfinite(row["forecast"])
        for forecast_rows in forecasts.values()
        for row in forecast_rows
    )
    assert {row["forecast"] for row in forecasts["short", "m"]} == {2.0}
    for key, values in series.items():
        assert_good_model(values, forecasts[key][0])
        expected = brute_force.forecast(
            values, *get_model_params(forecasts[key][0]), 72
        )
        assert [row["forecast"] for row in forecasts[key]] == pytest.approx(
            expected, rel=1e-6, abs=1e-9
        )


def test_backtest_outperforms_naive_baseline(spark, sample_dir, sample_series):
    backtests = group_by_series(
        forecasting.auto_arima_backtest(spark, sample_dir).orderBy("step")
    )
    assert backtests.keys() == {
        key for key, values in sample_series.items() if len(values) >= 102
    }
    for key, forecast_rows in backtests.items():
        assert [row["actual"] for row in forecast_rows] == sample_series[key][
            -72:
        ].tolist()
        assert {row["naive"] for row in forecast_rows} == {sample_series[key][-73]}

    def median_absolute_error(column):
        return np.median(
            [
                abs(row[column] - row["actual"])
                for forecast_rows in backtests.values()
                for row in forecast_rows
            ]
        )

    assert median_absolute_error("forecast") <= 0.9 * median_absolute_error("naive")


def test_holdout_values_do_not_leak_into_backtest_model(spark, inputs):
    train_values = simulate_arma(100, [0.8]).tolist()
    inputs.add(
        "readings",
        make_readings(
            {
                ("A", "m"): train_values + [0.0] * 72,
                ("B", "m"): train_values + [500.0] * 72,
            }
        ),
    )
    result = rows(
        forecasting.auto_arima_backtest(spark, inputs.dir), "step", "forecast"
    )
    assert result[::2] == result[1::2] and len(result) == 144


def test_fit_missing_models_reuses_valid_models_and_is_idempotent(spark, inputs, out):
    values = simulate_arma(250, [0.7]).tolist()
    inputs.add(
        "readings",
        make_readings(
            {("A", "temperature"): values, ("A", "humidity"): values, ("B", "m"): [1.0]}
        ),
    )
    inputs.add(
        "arima_models",
        [
            model(1),
            model(2, d=None),
            model(3, measure="humidity", ar=None),
            model(4, "Gone"),
        ],
    )

    first_run = rows(training.fit_missing_models(spark, inputs.dir, out))
    assert [row[:5] for row in first_run] == [
        ("A", "humidity", "trained", None, hour(249)),
        ("A", "temperature", "stored", 1, hour(0)),
        ("B", "m", "fallback", None, hour(0)),
        ("Gone", "temperature", "stored", 4, hour(0)),
    ]
    second_run = rows(training.fit_missing_models(spark, inputs.dir, out))
    assert {row[2] for row in second_run} == {"stored"}
    assert [row[4:] for row in second_run] == [row[4:] for row in first_run]
