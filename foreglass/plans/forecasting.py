"""Jobs that serve model forecasts and evaluate their accuracy.

Jobs with a ``model_store`` argument read a training job's output from that path if it is set, and otherwise
fall back to the model cache in the input tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreglass.functions.clock import day_start, time_literal
from foreglass.functions.reuse import evaluate_once
from foreglass.operators import accuracy, autoregression, forecasts
from foreglass.operators.arima import auto_arima
from foreglass.operators.forecasts import HORIZONS, LONGEST_HORIZON
from foreglass.operators.models import (
    as_stored_models,
    broken_models,
    get_latest_valid_models,
    end_of_last_hour,
    filter_valid_models,
)
from foreglass.operators.observations import (
    SERIES,
    is_paired_measure,
    latest_value_per_measure,
)
from foreglass.plans.history import observed_series, read_series_since
from foreglass.plans.training import read_observed_histories, train_forecast_models
from foreglass.runtime import (
    repartition_for_compute,
    repartition_if_small,
    run_in_parallel,
)
from foreglass.sources.model_store import read_models
from foreglass.sources.store import Store, Version
from foreglass.sources.text_files import write_json

# Values within this tolerance of an interval bound are treated as equal to the bound.
_ROUNDING_TOLERANCE = 1e-9


def model_forecast_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_store: str | None = None,
    run_day: str | None = None,
) -> DataFrame:
    """Publish 24, 48 and 72-hour JSON documents for every city with both temperature and humidity models.

    Hours are labelled from midnight on ``run_day``, which defaults to the latest training date;
    the system clock is never used. Returns the forecast steps read back from the documents, and writes
    invalid models to ``broken_models``.
    """
    stored_models = read_models(spark, data_dir, model_store)
    with Store(spark, output_dir).new_version() as version:
        documents, _ = run_in_parallel(
            spark,
            lambda: write_model_documents(
                get_latest_valid_models(stored_models),
                run_day or last_training_day(stored_models),
                version,
            ),
            lambda: version.write(broken_models=broken_models(stored_models)),
        )
    return forecasts.explode_document_steps(documents)


def train_and_serve_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_store: str | None = None,
    run_day: str = "2024-03-11",
) -> DataFrame:
    """Train models from the training files, store them, and publish the run day's documents from that store.

    ``model_store`` defaults to the output's ``models`` subdirectory; ``model_forecast_documents`` serves from it on
    later days. Returns the forecast steps read back from the documents, with both models' coefficients.
    """
    output_store = Store(spark, output_dir)
    model_store = model_store or output_store.part("models").root
    train_forecast_models(spark, data_dir, model_store, run_day)
    steps = model_forecast_documents(
        spark, data_dir, output_store.root, model_store, run_day
    )
    coefficient_aggs = latest_value_per_measure(
        F.struct("d", "intercept", "ar", "ma"), F.col("model_id")
    )
    models_by_city = (
        read_models(spark, data_dir, model_store).groupBy("city").agg(*coefficient_aggs)
    )
    return steps.join(models_by_city.toDF("city", "temp_model", "hum_model"), "city")


def write_model_documents(
    latest_models: DataFrame, run_day: str | None, version: Version
) -> DataFrame:
    """Write the forecast ``documents`` to ``version``, then validate and return the written output."""
    if run_day is None and not forecasts.expected_documents(latest_models).isEmpty():
        raise forecasts.ReleaseValidationError(
            "The models are undated, so their hours need a run_day."
        )
    paired = forecasts.pair_by_step(latest_models, LONGEST_HORIZON)
    documents = forecasts.horizon_documents(paired, day_start(time_literal(run_day)))
    written = write_json(documents, version.path("documents"))
    forecasts.validate_documents(
        written.filter("size(prediction) = periods"),
        forecasts.expected_documents(latest_models),
    )
    return written


def last_training_day(models: DataFrame) -> str | None:
    """Return the latest training date, or ``None`` if no model has a training timestamp."""
    return models.selectExpr("string(to_date(max(trained_at)))").first()[0]


def forecast_stored_models(
    spark: SparkSession,
    data_dir: str,
    model_store: str | None = None,
    periods: int = LONGEST_HORIZON,
) -> DataFrame:
    """Forecast every series from its stored model, starting one hour after the model's ``last_hour``."""
    latest_models = repartition_for_compute(
        get_latest_valid_models(read_models(spark, data_dir, model_store)), "model_id"
    )
    return forecasts.forecast(latest_models, periods).select(
        *SERIES, "model_id", "step", "forecast_at", "forecast"
    )


def forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    model_store: str | None = None,
    periods: int = LONGEST_HORIZON,
) -> DataFrame:
    """Compute hourly 95% prediction intervals from the latest valid models, and flag observations outside them."""
    stored_models = read_models(spark, data_dir, model_store)
    intervals = forecasts.prediction_intervals(
        repartition_for_compute(get_latest_valid_models(stored_models), "model_id"),
        periods,
    )
    actuals = read_series_since(data_dir, stored_models, "last_hour").toDF(
        *SERIES, "forecast_at", "actual"
    )
    return intervals.join(actuals, [*SERIES, "forecast_at"], "left").selectExpr(
        *intervals.columns,
        "actual",
        f"greatest(lower_bound - actual, actual - upper_bound) > {_ROUNDING_TOLERANCE} AS outside",
    )


def paired_hourly_forecast(
    spark: SparkSession,
    data_dir: str,
    model_store: str | None = None,
    periods: int = LONGEST_HORIZON,
) -> DataFrame:
    """Forecast temperature and humidity aligned by timestamp, even if a city's models end at different hours."""
    return _get_paired_steps(
        get_latest_valid_models(read_models(spark, data_dir, model_store)), periods
    )


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 24-hour temperature and humidity forecast for every city from raw readings, using AR(1) models."""
    series = observed_series(spark, data_dir).filter(is_paired_measure())
    return _get_paired_steps(autoregression.baseline_models(series), periods=24)


def auto_arima_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: int = LONGEST_HORIZON,
) -> DataFrame:
    """Select and fit an ARIMA model for every series of readings; store the ``models`` and ``forecasts``."""
    with Store(spark, output_dir).new_version() as version:
        version.write(
            models=as_stored_models(
                auto_arima(read_observed_histories(spark, data_dir)), end_of_last_hour()
            )
        )
        steps = forecasts.forecast(version.read("models"), periods)
        version.write(
            forecasts=steps.select(
                *SERIES, "step", "forecast_at", "forecast", "d", "intercept", "ar", "ma"
            )
        )
    return version.read("forecasts")


def auto_arima_backtest(
    spark: SparkSession, data_dir: str, periods: int = LONGEST_HORIZON
) -> DataFrame:
    """Backtest auto-ARIMA on each series' most recent values against a naive last-value baseline."""
    return accuracy.backtest_auto_arima(
        read_observed_histories(spark, data_dir), periods
    )


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate daily retraining: refit the AR(1) baseline at every midnight and evaluate each horizon."""
    daily_stats = autoregression.summarise_pairs_by_day(
        observed_series(spark, data_dir)
    )
    return autoregression.backtest_baseline(daily_stats, HORIZONS)


def stored_model_errors(
    spark: SparkSession, data_dir: str, model_store: str | None = None
) -> DataFrame:
    """Compute forecast errors per horizon for every valid model version against subsequent observations."""
    stored_models = read_models(spark, data_dir, model_store)
    actuals = read_series_since(data_dir, stored_models, "last_hour")
    return accuracy.model_errors(
        filter_valid_models(repartition_if_small(stored_models, "model_id")),
        actuals,
        HORIZONS,
    )


def _get_paired_steps(models: DataFrame, periods: int) -> DataFrame:
    prediction = evaluate_once(forecasts.prediction_list("first_hour")).alias(
        "prediction"
    )
    return forecasts.explode_document_steps(
        forecasts.pair_by_hour(models, periods).select("city", prediction)
    )
