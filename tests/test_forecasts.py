import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from foreglass.operators import forecasts
from foreglass.plans import forecasting, provider, release, steps, training
from foreglass.plans.release_sql import RELEASED_FORECASTS
from foreglass.sources.store import Store
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_entry,
    make_full_days,
    hour,
    model,
    query_sql,
    make_readings,
    make_response_body,
    rows,
    make_sheet,
    stopped_before_publishing,
    make_zip,
)


def read_written_documents(store: Store) -> list[dict]:
    files = Path(store.latest().path("documents")).glob("*.json")
    return [
        json.loads(line) for path in files for line in path.read_text().splitlines()
    ]


def inject_missing_prediction(build_documents):
    def wrapper(*args):
        return build_documents(*args).withColumn(
            "prediction", F.when(F.lit(False), F.col("prediction"))
        )

    return wrapper


@pytest.fixture
def release_inputs(spark, inputs):
    inputs.add(
        "weather_archives",
        [
            (
                1,
                1,
                "humidity",
                hour(0),
                make_zip({"a.csv": make_sheet("time,A", (1, 1))}),
            )
        ],
    )
    inputs.add("series_files", [(1, "A", "humidity", "x\n70\n")])
    inputs.add("arima_models", [model(1)])
    return inputs.add(
        "provider_responses",
        [(1, "A", hour(0), 72, make_response_body(*make_full_days(2)))],
    )


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        ({"d": 0, "intercept": 1.0, "ar": [0.5]}, [6, 4, 3]),
        ({"ar": [0.5], "tail_values": [10.0, 8.0]}, [11, 11.5, 11.75]),
        ({"d": 0, "intercept": 5.0, "ma": [0.5], "tail_residuals": [2.0]}, [6, 5, 5]),
        ({"d": 2, "tail_values": [10.0, 8.0]}, [12, 14, 16]),
    ],
)
def test_forecasts_follow_arima_recurrence(spark, inputs, changes, expected):
    inputs.add("arima_models", [model(1, **changes)])
    result = rows(
        forecasting.forecast_stored_models(spark, inputs.dir, periods=3),
        "forecast_at",
        "forecast",
    )
    assert result == [(hour(step), value) for step, value in enumerate(expected, 1)]


@pytest.mark.parametrize(
    ("d", "ar", "ma"), [(0, [0.9999], []), (1, [0.5, -0.2], [0.3]), (2, [], [0.4, 0.1])]
)
def test_fast_forward_over_long_gap_matches_stepwise_forecast(spark, inputs, d, ar, ma):
    values, gap = brute_force.simulate_arma(40), 3001
    residuals = brute_force.errors(values, d, 0.01, ar, ma)
    tails = {
        "tail_values": values[::-1].tolist(),
        "tail_residuals": residuals[::-1].tolist(),
    }
    stale_model = model(1, d=d, intercept=0.01, ar=ar, ma=ma, **tails)
    inputs.add(
        "arima_models", [stale_model, model(2, measure="humidity", last_hour=hour(gap))]
    )
    temps = [
        temp
        for _, temp in rows(
            forecasting.paired_hourly_forecast(spark, inputs.dir, periods=3),
            "step",
            "temp",
        )
    ]
    assert temps == pytest.approx(
        brute_force.forecast(values, d, 0.01, ar, ma, gap + 3)[-3:], rel=1e-10
    )


def test_forecast_fast_forwards_to_far_future_reading(spark, inputs):
    gap = 60_000_000
    inputs.add(
        "readings",
        make_readings(
            {("A", "temperature"): [float(i) for i in range(33)]}, first_hour=-32
        ),
    )
    inputs.add(
        "readings",
        make_readings({("A", "humidity"): [70.0]}, first_hour=gap, first_id=100),
    )
    first_step = (
        forecasting.next_day_forecast(spark, inputs.dir).filter("step = 1").first()
    )
    assert (first_step.hour, first_step.temp) == (
        str(hour(gap + 1))[:16],
        pytest.approx(gap + 33),
    )


def test_new_model_store_serves_run_day_and_later_days(
    spark, inputs, other_inputs, out
):
    values = brute_force.simulate_arma(80, [0.7]).round(2)
    body = "\n".join(map(str, ["x", *values]))
    inputs.add(
        "series_files", [(1, "A", "temperature", body), (2, "A", "humidity", "x\n70")]
    )
    steps_served = rows(
        forecasting.train_and_serve_forecasts(
            spark, inputs.dir, out, run_day="2024-05-01"
        )
    )
    *_, temp_model, hum_model = steps_served[0]
    assert len(steps_served) == 144 and hum_model == {
        "d": 1,
        "intercept": 0,
        "ar": [],
        "ma": [],
    }
    assert [steps_served[i][3] for i in (0, -1)] == [
        "2024-05-01 00:00",
        "2024-05-03 23:00",
    ]
    expected = brute_force.forecast(values, **temp_model, periods=72)
    assert [row[4] for row in steps_served[-72:]] == pytest.approx(expected)
    from_store_df = forecasting.model_forecast_documents(
        spark, other_inputs.dir, model_store=f"{out}/models"
    )
    assert rows(from_store_df) == [row[:6] for row in steps_served]


def test_serving_undated_models_requires_run_day(spark, inputs, out):
    inputs.add(
        "series_files", [(1, "A", "temperature", "x\n5"), (2, "A", "humidity", "x\n70")]
    )
    training.train_forecast_models(spark, inputs.dir, out)
    with pytest.raises(forecasts.ReleaseValidationError, match="run_day"):
        forecasting.model_forecast_documents(spark, inputs.dir, model_store=out)


def test_forecast_rejects_zero_periods(spark, tiny_dir):
    with pytest.raises(ValueError, match="at least one period"):
        forecasting.forecast_stored_models(spark, tiny_dir, periods=0)


def test_shorter_horizon_documents_are_prefixes_of_the_longest(spark, inputs, out):
    inputs.add(
        "arima_models",
        [
            model(1, intercept=1.0),
            model(2, measure="humidity"),
            model(3, d=7),
            model(4, "B"),
        ],
    )
    forecasting.model_forecast_documents(spark, inputs.dir, out, run_day="2024-02-28")
    documents = {
        document["periods"]: document["prediction"]
        for document in read_written_documents(Store(spark, out))
    }
    assert (
        documents == {periods: documents[72][:periods] for periods in (24, 48, 72)}
        and len(documents[72]) == 72
    )
    assert documents[48][-1] == {"hour": "2024-02-29 23:00", "temp": 58.0, "hum": 10.0}
    assert rows(Store(spark, out).read("broken_models"), "model_id", "reason") == [
        (3, "bad_differencing_order")
    ]


def test_json_documents_match_forecast_steps(spark, tiny_dir):
    parsed = [
        (city, json.loads(text)["periods"], step, *item.values())
        for city, _, text in rows(steps.model_documents_as_json(spark, tiny_dir))
        for step, item in enumerate(json.loads(text)["prediction"], 1)
    ]
    assert_same_rows(parsed, rows(steps.model_horizons(spark, tiny_dir)))


def test_documents_that_fail_validation_are_not_published(
    spark, tiny_dir, out, monkeypatch
):
    monkeypatch.setattr(
        forecasts,
        "horizon_documents",
        inject_missing_prediction(forecasts.horizon_documents),
    )
    with pytest.raises(forecasts.ReleaseValidationError):
        forecasting.model_forecast_documents(spark, tiny_dir, out)
    assert Store(spark, out).latest() is None


def test_provider_documents_preserve_periods_and_nulls_and_quarantine_errors(
    spark, inputs, out
):
    dup_key_body = '{"forecast": 1, ' + make_response_body([make_entry(0, None)])[1:]
    inputs.add(
        "provider_responses",
        [(1, "A", hour(0), 72, dup_key_body), (2, "A", hour(0), 24, '{"error": 1}')],
    )
    provider.provider_forecast_documents(spark, inputs.dir, out)
    prediction = [{"hour": "2024-03-10 00:00", "temp": None, "hum": 50.0}]
    expected = {"response_id": 1, "city": "A", "periods": 72, "prediction": prediction}
    assert read_written_documents(Store(spark, out)) == [expected]
    assert rows(Store(spark, out).read("quarantine"), "body", "problem") == [
        ('{"error": 1}', "provider_error")
    ]


def test_published_and_cached_models_produce_identical_forecasts(
    spark, sample_dir, out
):
    training.publish_model_store(spark, sample_dir, out)
    from_store_df = forecasting.forecast_stored_models(
        spark, sample_dir, model_store=out
    )
    assert rows(from_store_df) == rows(
        forecasting.forecast_stored_models(spark, sample_dir)
    )
    defects = rows(
        steps.cached_models(spark, sample_dir).filter("defect IS NOT NULL"),
        "model_id",
        "defect",
    )
    assert (
        rows(Store(spark, out).read("quarantine"), "model_id", "reason")
        == defects
        != []
    )


def test_incremental_model_updates_match_single_batch(spark, inputs, out):
    values = brute_force.simulate_arma(20).tolist()
    inputs.add(
        "arima_models",
        [
            model(
                1,
                ar=[0.4],
                ma=[0.3, 0.2],
                tail_values=[1.0, 2.0],
                tail_residuals=[0.5, 0.1],
            )
        ],
    )
    inputs.add("readings", make_readings({("A", "temperature"): values[:12]}))
    training.advance_stored_models(spark, inputs.dir, out)
    inputs.add(
        "readings",
        make_readings({("A", "temperature"): values[12:]}, first_hour=12, first_id=100),
    )
    incremental_df = training.advance_stored_models(
        spark, inputs.dir, out, model_store=out
    )
    single_batch_df = training.advance_stored_models(spark, inputs.dir)
    assert rows(incremental_df, "new_last_hour", "next_val") == rows(
        single_batch_df, "new_last_hour", "next_val"
    )
    assert (rows(incremental_df, "n_new"), rows(single_batch_df, "n_new")) == (
        [(8,)],
        [(19,)],
    )


def test_release_summary_matches_python_and_sql_references(spark, sample_dir):
    cities = [
        row[0]
        for row in brute_force.build_expected_history(
            query_sql("FROM weather_archives", sample_dir).to_pylist()
        )
    ]
    expected = [("history", city, 0, cities.count(city), 0) for city in set(cities)]
    expected += zip(*query_sql(RELEASED_FORECASTS, sample_dir).to_pydict().values())
    assert_same_rows(rows(release.daily_forecast_release(spark, sample_dir)), expected)


def test_interrupted_release_resumes_without_rerunning_completed_stages(
    spark, release_inputs, out
):
    with stopped_before_publishing("/model/"):
        release.daily_forecast_release(spark, release_inputs.dir, out)
    assert rows(release.daily_forecast_release(spark, release_inputs.dir, out)) == [
        ("history", "A", 0, 1, 0),
        *(("model", "A", periods, periods, 1) for periods in (24, 48, 72)),
        *(("provider", "A", periods, min(periods, 48), 0) for periods in (24, 48, 72)),
    ]
    assert [
        len(Store(spark, out).part(s).versions())
        for s in ("history", "models", "model", "provider")
    ] == [1] * 4


def test_next_release_reads_new_input_and_reuses_trained_models(
    spark, release_inputs, out
):
    release.daily_forecast_release(spark, release_inputs.dir, out)
    release_inputs.add(
        "provider_responses", [(2, "A", hour(1), 24, make_response_body())]
    )
    summary = rows(
        release.daily_forecast_release(spark, release_inputs.dir, out).filter(
            "periods = 24"
        )
    )
    assert summary == [("model", "A", 24, 24, 0), ("provider", "A", 24, 0, 0)]


def test_release_skips_invalid_product_and_publishes_the_rest(
    spark, release_inputs, out, monkeypatch
):
    monkeypatch.setattr(
        release, "newest_documents", inject_missing_prediction(release.newest_documents)
    )
    products = rows(
        release.daily_forecast_release(spark, release_inputs.dir, out), "product"
    )
    assert set(products) == {("history",), ("model",)}
    assert Store(spark, out).part("provider").latest() is None
