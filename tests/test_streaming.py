import math
from pathlib import Path

import pytest

from foreglass.plans import forecasting, training
from foreglass.plans.preparation_sql import SCAN_LABELLED_CSV
from foreglass.sources.store import Store
from foreglass.streaming import (
    classification,
    forecasts,
    models,
    observations,
    results_sql,
)
from foreglass.streaming.ledger import record_unseen_rows
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    hour,
    model,
    query_sql,
    make_readings,
    records,
    rows,
    make_sheet,
    stopped_before_publishing,
)

EXACT_STREAMS = [
    (observations.refresh_observations, "weather_files"),
    (observations.stream_align_measures, "readings"),
    (observations.stream_delivery_monitor, "readings"),
    (forecasts.stream_latest_provider_forecast, "provider_responses"),
    (forecasts.stream_model_requests, "forecast_requests"),
    (models.stream_ar_refit, "readings"),
    (classification.stream_confusion_matrix, "holdout_scores"),
]
TABLES_ALLOWING_DUPLICATES = ("readings", "forecast_requests", "holdout_scores")


def delete_last_commit(out: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the last batch was published."""
    commits_dir = Path(out, "_checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(("job", "table"), EXACT_STREAMS)
def test_output_is_unaffected_by_order_batching_duplicates_and_restarts(
    spark, tiny_dir, inputs, out, job, table
):
    shuffled_rows = query_sql(f"FROM {table} ORDER BY hash({table})", tiny_dir)
    batch_size = math.ceil(len(shuffled_rows) / 4)
    batches = [shuffled_rows[i * batch_size : (i + 1) * batch_size] for i in range(4)]
    inputs.add("arima_models", query_sql("FROM arima_models", tiny_dir))

    inputs.add(table, batches[0])
    job(spark, inputs.dir, out)
    delete_last_commit(out)
    inputs.add(table, batches[1])
    with stopped_before_publishing("batch-1"):
        job(spark, inputs.dir, out)
    inputs.add(table, batches[2]).add(table, batches[3])
    if table in TABLES_ALLOWING_DUPLICATES:
        inputs.add(table, batches[0])
    job(spark, inputs.dir, out, files_per_batch=1)

    versions = Store(spark, out).versions()
    assert_matches_sql(
        job(spark, inputs.dir, out),
        getattr(results_sql, job.__name__.upper()),
        tiny_dir,
    )
    assert Store(spark, out).versions() == versions


def test_ledger_compaction_preserves_seen_keys(spark, out):
    store = Store(spark, out)
    for n in range(1, 7):
        with store.new_version() as version:
            assert rows(record_unseen_rows(spark.range(n), ["id"], store, version)) == [
                (n - 1,)
            ]
    assert [segment["level"] for segment in store.read_note("ledger", [])] == [1, 0, 0]


def test_newer_weather_file_upserts_values_without_deleting_rows(spark, inputs, out):
    inputs.add(
        "weather_files",
        [(1, 1, "m", hour(0), make_sheet("time,A", (1, 1), (2, 2)) + "never,1")],
    )
    observations.refresh_observations(spark, inputs.dir, out)
    inputs.add(
        "weather_files", [(2, 1, "m", hour(0), make_sheet("time,A", (2, 5), (3, 3)))]
    )
    assert [
        row[3]
        for row in rows(observations.refresh_observations(spark, inputs.dir, out))
    ] == [1, 5, 3]
    assert rows(Store(spark, out).read_appended("quarantine", "text string")) == [
        ("never,1",)
    ]


@pytest.mark.parametrize(
    "job", [observations.stream_align_measures, models.stream_ar_refit]
)
def test_nan_correction_deletes_row_and_valid_correction_restores_it(
    spark, inputs, out, job
):
    inputs.add(
        "readings",
        make_readings({("A", "humidity"): [70.0], ("A", "temperature"): [5.0]}),
    )
    initial_rows = rows(job(spark, inputs.dir, out))
    inputs.add(
        "readings", make_readings({("A", "temperature"): [math.nan]}, first_id=10)
    )
    assert rows(job(spark, inputs.dir, out)) == initial_rows[:-1]
    inputs.add("readings", make_readings({("A", "temperature"): [5.0]}, first_id=20))
    assert rows(job(spark, inputs.dir, out)) == initial_rows


def test_rejected_requests_are_quarantined_with_a_reason(spark, inputs, out):
    inputs.add(
        "arima_models", [model(1), model(2, measure="humidity", trained_at=hour(5))]
    )
    requests = [("A", 24, 5), ("A", 24, 4), ("A", 25, 5), (None, 24, 5)]
    inputs.add(
        "forecast_requests",
        [(i, city, "model", n, hour(hr)) for i, (city, n, hr) in enumerate(requests)],
    )
    assert (
        rows(forecasts.stream_model_requests(spark, inputs.dir, out), "request_id")
        == [(0,)] * 24
    )
    rejected_df = Store(spark, out).read_appended(
        "requests/part=quarantine", "request_id bigint, reason string"
    )
    assert rows(rejected_df) == [(1, "no_model"), (2, "bad_periods"), (3, "no_city")]


def test_each_record_is_scored_once_with_the_initial_model(
    spark, sample_dir, inputs, out
):
    files = query_sql("FROM pair_files", sample_dir)
    inputs.add("residue_pairs", query_sql("FROM residue_pairs", sample_dir)).add(
        "pair_files", files[:10]
    )
    classification.stream_score_pairs(spark, inputs.dir, out)
    delete_last_commit(out)
    inputs.add("pair_files", files[10:])
    scores = rows(classification.stream_score_pairs(spark, inputs.dir, out))
    assert len(Store(spark, out).part("model").versions()) == 1

    input_rows = sorted(
        zip(*query_sql(SCAN_LABELLED_CSV, sample_dir).to_pydict().values()),
        key=lambda row: row[:2],
    )
    assert [row[:3] for row in scores] == [
        (*r[:2], "rejected" if None in r[3:9] else "scored") for r in input_rows
    ]
    assert all(
        (row[2] == "rejected") == (row[3] is None) == (row[4] is None) for row in scores
    )
    labelled_scores = [
        (r[9], row[3])
        for r, row in zip(input_rows, scores)
        if row[3] is not None and r[9] in (0, 1)
    ]
    assert brute_force.auc(*zip(*labelled_scores)) >= 0.82


def test_replaces_only_drifted_model_and_serves_replacement(spark, inputs, out):
    values = brute_force.simulate_arma(260, [0.8])
    true_params = {"d": 0, "ar": [0.8], "tail_values": values[:1]}
    inputs.add(
        "arima_models",
        [
            model(1, "Right", **true_params),
            model(2, "Wrong", intercept=9.0, **true_params),
            model(3, "Young", intercept=9.0, **true_params),
            model(4, "Silent"),
        ],
    )

    def run_retraining_batch(cities, start, end):
        series = {(city, "temperature"): values[start:end] for city in cities}
        inputs.add(
            "readings", make_readings(series, first_hour=start, first_id=1000 * end)
        )
        return {
            row["city"]: row
            for row in records(models.stream_model_retraining(spark, inputs.dir, out))
        }

    assert run_retraining_batch(["Young"], 0, 30)["Young"]["decision"] == "kept"
    first = run_retraining_batch(["Right", "Wrong"], 0, 220)
    assert [first[city]["decision"] for city in ("Right", "Wrong", "Silent")] == [
        "healthy",
        "replaced",
        "waiting",
    ]
    errors = brute_force.errors(values[:220], 0, 0.0, [0.8], [])[-24:]
    assert first["Right"]["rmse"] == pytest.approx(
        math.sqrt((errors**2).mean())
    ) and first["Right"]["ar"] == [0.8]
    assert first["Wrong"]["challenger_rmse"] < 1.5 < first["Wrong"]["rmse"]

    second = run_retraining_batch(["Wrong"], 220, 260)["Wrong"]
    assert (second["decision"], second["ar"], second["last_hour"]) == (
        "healthy",
        first["Wrong"]["ar"],
        hour(259),
    )
    served_df = forecasting.forecast_stored_models(
        spark, inputs.dir, model_store=out, periods=1
    ).filter("city = 'Wrong'")
    expected = brute_force.forecast(
        values, second["d"], second["intercept"], second["ar"], second["ma"], 1
    )
    assert rows(served_df, "forecast_at", "forecast") == [
        (hour(260), pytest.approx(expected[0]))
    ]

    for _ in range(2):
        reused_model = (
            training.fit_missing_models(spark, inputs.dir, out)
            .filter("city = 'Wrong'")
            .first()
        )
        assert (reused_model.origin, reused_model.intercept) == (
            "stored",
            second["intercept"],
        )
    inputs.add("arima_models", [model(5, "Wrong")])
    assert (
        training.fit_missing_models(spark, inputs.dir, out)
        .filter("city = 'Wrong'")
        .first()
        .model_id
        == 5
    )
