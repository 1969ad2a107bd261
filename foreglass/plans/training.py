"""Jobs that fit forecast models and maintain the model store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreglass.functions.clock import add_hours, day_start, time_literal
from foreglass.functions.equation import forecast_path
from foreglass.operators import arima, models
from foreglass.operators.autoregression import baseline_models, fit_autoregression
from foreglass.operators.forecasts import LONGEST_HORIZON
from foreglass.operators.observations import SERIES
from foreglass.operators.ordering import latest_per_key
from foreglass.operators.series import collect_histories
from foreglass.plans.history import observed_series, read_series_since
from foreglass.runtime import repartition_for_compute, cached, repartition_if_small
from foreglass.sources.model_store import load_models, read_models
from foreglass.sources.series_files import parse_series_arrays, parse_series_values
from foreglass.sources.store import Store
from foreglass.sources.tables import read_table


def train_forecast_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_day: str | None = None,
) -> DataFrame:
    """Select, fit and store an ARIMA model for the latest training file of every series.

    Writes the ``models``, dated to ``run_day``, and the ``trace`` of evaluated candidates. The files have no
    timestamps, so without ``run_day`` the models are undated and jobs that timestamp their forecasts require one.
    """
    search_df = arima.search_candidates(
        parse_file_histories(read_table(spark, data_dir, "series_files"))
    )
    with Store(spark, output_dir).new_version() as version, cached(
        search_df
    ) as cached_search_df:
        version.write(
            models=with_training_dates(
                run_day, arima.select_best_models(cached_search_df)
            )
        )
        version.write(trace=arima.explode_candidates(cached_search_df))
    return version.read("models").select(
        *SERIES, "n_values", "status", "p", "d", "q", "intercept", "ar", "ma", "sigma2"
    )


def parse_file_histories(files_df: DataFrame) -> DataFrame:
    """Parse the latest training file of each series into a ``history`` array, repartitioned for fitting."""
    latest_df = latest_per_key(
        repartition_for_compute(files_df, *SERIES), SERIES, ["file_id"]
    )
    return parse_series_arrays(latest_df, "history").drop("file_id")


def with_training_dates(run_day: str | None, fitted_df: DataFrame) -> DataFrame:
    """Add timestamps to models fitted on training files, assuming each series ends the hour before ``run_day``."""
    midnight = day_start(time_literal(run_day))
    return models.as_stored_models(
        fitted_df.withColumn("last_hour", add_hours(midnight, F.lit(-1))), midnight
    )


def read_observed_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the readings of each series into a ``history`` array."""
    return collect_histories(observed_series(spark, data_dir))


def scan_series_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all single-column training files as ordered series, ignoring the header and missing values."""
    return parse_series_values(
        repartition_if_small(read_table(spark, data_dir, "series_files"), "file_id")
    )


def differencing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the differencing order of each series using the augmented Dickey-Fuller test."""
    return arima.unit_root_tests(read_observed_histories(spark, data_dir))


def fit_ar_models(
    spark: SparkSession, data_dir: str, p: int = 3, d: int = 1
) -> DataFrame:
    """Fit ARIMA(p, d, 0) to every series by unconstrained least squares."""
    return fit_autoregression(observed_series(spark, data_dir), p, d).drop("last_val")


def train_baseline_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Populate a model store with an inexpensive AR(1) baseline for every observed series."""
    store = Store(spark, output_dir)
    fitted_df = baseline_models(observed_series(spark, data_dir))
    store.publish(models=models.as_stored_models(fitted_df, models.end_of_last_hour()))
    return load_models(store).select(
        *SERIES, "last_hour", "intercept", "ar", "tail_values"
    )


def fit_arima_models(
    spark: SparkSession, data_dir: str, p: int = 1, d: int = 1, q: int = 1
) -> DataFrame:
    """Fit ARIMA(p, d, q) to every trainable series; ``css`` is its conditional sum of squares."""
    return arima.fit_arima(
        read_observed_histories(spark, data_dir), p, d, q
    ).selectExpr(
        *SERIES,
        "n_values",
        "intercept",
        *(f"ar[{i}] AS ar_{i + 1}" for i in range(p)),
        *(f"ma[{j}] AS ma_{j + 1}" for j in range(q)),
        "sse AS css",
    )


def auto_arima_search_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stepwise order search on every series, and report each candidate, its AIC and the selected order."""
    return arima.candidate_grid(
        arima.search_candidates(read_observed_histories(spark, data_dir))
    )


def fit_missing_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reuse valid models from the cache or the store, and train only the series that have none.

    Both reused and newly fitted models are stored, so a rerun trains nothing.
    """
    store = Store(spark, output_dir)
    stored_df = models.reconcile_models(
        read_models(spark, data_dir), load_models(store)
    )
    untrained_df = get_histories_without_model(
        observed_series(spark, data_dir), stored_df
    )
    fitted_df = models.as_stored_models(
        arima.auto_arima(untrained_df), models.end_of_last_hour()
    )
    version = store.publish(models=models.union_stored_and_fitted(stored_df, fitted_df))
    return version.read("models").selectExpr(
        *SERIES,
        "origin",
        "if(origin = 'stored', model_id, NULL) AS model_id",
        "last_hour",
        "d",
        "intercept",
        "ar",
        "ma",
    )


def get_histories_without_model(
    series_df: DataFrame, models_df: DataFrame
) -> DataFrame:
    """Return the histories of the hourly series that have no model.

    Uses a left join because Spark would push an anti-join down to the raw readings, where one city is a hot key.
    """
    joined_df = series_df.join(models_df.select(*SERIES, "model_id"), SERIES, "left")
    return collect_histories(joined_df.filter("model_id IS NULL"))


def publish_model_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the stored models with the latest valid cached model of each series, and read them back.

    Invalid models are written to the ``quarantine`` table with a reason.
    """
    model_cache_df = read_table(spark, data_dir, "arima_models")
    store = Store(spark, output_dir)
    valid_df = models.trim_tails(
        models.model_inventory(model_cache_df).filter("model_id IS NOT NULL")
    )
    store.publish(models=valid_df, quarantine=models.broken_models(model_cache_df))
    return load_models(store, "n_versions bigint, n_broken bigint").selectExpr(
        *SERIES,
        "model_id",
        "last_hour",
        "size(ar) AS p",
        "d",
        "size(ma) AS q",
        "intercept",
        "ar",
        "ma",
        "tail_values",
        "tail_residuals",
        "n_versions",
        "n_broken",
    )


def advance_stored_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_store: str | None = None,
) -> DataFrame:
    """Update each model's state with the readings after its ``last_hour``, without refitting, and store it.

    Returns each model's one-step-ahead RMSE on those readings and its next forecast.
    """
    stored_df = read_models(spark, data_dir, model_store)
    updated_df = models.advance_models(
        models.get_latest_valid_models(stored_df),
        read_series_since(data_dir, stored_df, "last_hour"),
    )
    version = Store(spark, output_dir).publish(models=updated_df)
    return version.read("models").select(
        *SERIES,
        "model_id",
        "n_new",
        F.col("last_hour").alias("new_last_hour"),
        "rmse",
        forecast_path(1)[0].alias("next_val"),
    )


def model_coverage_report(
    spark: SparkSession, data_dir: str, model_store: str | None = None
) -> DataFrame:
    """Report which series need training, and which models are orphaned or stale (older than the longest horizon)."""
    stored_df = read_models(spark, data_dir, model_store)
    return models.model_coverage(
        stored_df, observed_series(spark, data_dir), stale_after=LONGEST_HORIZON
    )
