"""Individual steps of the larger jobs, for inspecting intermediate results. None of them writes any data."""

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreglass.functions.clock import add_hours, day_start, format_hour, time_literal
from foreglass.functions.equation import model_validation_error
from foreglass.functions.numbers import round_to_float
from foreglass.functions.randomness import DEFAULT_SEED
from foreglass.operators import arima, forecasts, sampling
from foreglass.operators.features import FeatureEncoder
from foreglass.operators.forecasts import HORIZONS, LONGEST_HORIZON
from foreglass.operators.models import get_latest_valid_models
from foreglass.operators.observations import SERIES, get_latest_hourly_readings
from foreglass.plans.forecasting import last_training_day
from foreglass.plans.preparation import class_counts, read_usable_pairs
from foreglass.plans.provider import newest_documents, read_parsed_responses
from foreglass.plans.training import parse_file_histories, read_observed_histories
from foreglass.plans.weather import DEFAULT_CITY
from foreglass.sources.labelled import FEATURES, LABEL, PAIR_KEY
from foreglass.sources.provider import readable_responses, served_days, served_entries
from foreglass.sources.tables import read_table

_FIT_COLUMNS = [*SERIES, "n_values", "p", "d", "q", "intercept", "ar", "ma", "sigma2"]


def city_observations(
    spark: SparkSession, data_dir: str, cities: Sequence[str] = (DEFAULT_CITY,)
) -> DataFrame:
    """Return the hourly readings for the given cities. The filter is pushed down to the Parquet scan."""
    return get_latest_hourly_readings(
        read_table(spark, data_dir, "readings").filter(F.col("city").isin(*cities))
    )


def cached_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every cached model with its ARIMA order and any validation error that prevents forecasting."""
    models_df = read_table(spark, data_dir, "arima_models").withColumn(
        "defect", model_validation_error()
    )
    return models_df.selectExpr(
        "model_id", *SERIES, "array_size(ar) AS p", "d", "array_size(ma) AS q", "defect"
    )


def fixed_order_fits(
    spark: SparkSession, data_dir: str, p: int = 2, d: int = 1, q: int = 2
) -> DataFrame:
    """Fit ARIMA(p, d, q) to the latest training file of every series, without an order search."""
    fitted_df = arima.fit_arima(
        parse_file_histories(read_table(spark, data_dir, "series_files")), p, d, q
    )
    return fitted_df.select(*_FIT_COLUMNS, "aic", "converged")


def automatic_models(
    spark: SparkSession,
    data_dir: str,
    max_p: int = arima.MAX_P,
    max_q: int = arima.MAX_Q,
) -> DataFrame:
    """Return the model selected by auto-ARIMA for every observed series."""
    return arima.auto_arima(
        read_observed_histories(spark, data_dir), max_p, max_q
    ).select(*_FIT_COLUMNS, "status")


def forecasts_from_midnight(
    spark: SparkSession, data_dir: str, run_day: str | None = None
) -> DataFrame:
    """Forecast every series, timestamping step 1 at the start of the run day, as in the forecast documents."""
    models_df = read_table(spark, data_dir, "arima_models")
    origin = day_start(time_literal(run_day or last_training_day(models_df)))
    steps_df = forecasts.forecast(
        get_latest_valid_models(models_df), LONGEST_HORIZON, origin
    )
    return steps_df.select(*SERIES, "step", "forecast_at", "forecast")


def forecasts_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip each city's temperature and humidity forecasts by step, before timestamps are assigned."""
    paired_df = forecasts.pair_by_step(
        _read_current_models(spark, data_dir), LONGEST_HORIZON
    )
    zipped_df = paired_df.select("city", F.posexplode(F.arrays_zip("temp", "hum")))
    return zipped_df.selectExpr("city", "pos + 1 AS step", "col.*")


def model_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly model forecasts for each city and horizon, starting after the models' last observed hour."""
    return forecasts.explode_document_steps(
        _build_hour_aligned_documents(spark, data_dir)
    )


def model_documents_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the ``model_horizons`` forecasts as JSON response payloads."""
    payload = F.to_json(
        F.struct("periods", "prediction"), {"ignoreNullFields": "false"}
    )
    return _build_hour_aligned_documents(spark, data_dir).select(
        "city", "periods", payload.alias("document")
    )


def provider_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider's latest forecast for each city and horizon, one row per hour."""
    return forecasts.explode_document_steps(
        newest_documents(_read_valid_responses(spark, data_dir))
    )


def response_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid response into one row per day, keeping only the three served fields of each entry."""
    days_df = _read_valid_responses(spark, data_dir).select(
        "response_id", F.posexplode("days")
    )
    return days_df.selectExpr("response_id", "pos + 1 AS day_no", "col AS entries")


def served_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days in each valid response, both in total and within its ``periods`` horizon."""
    return _read_valid_responses(spark, data_dir).select(
        "response_id",
        "periods",
        F.size("days").alias("n_days"),
        F.size(served_days()).alias("n_served"),
    )


def served_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the served entries of each valid response, flattened across days."""
    served_df = _read_valid_responses(spark, data_dir).select(
        "response_id", served_entries().alias("prediction")
    )
    return forecasts.explode_document_steps(served_df)


def request_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast origin of each logged request: the start of the day it was made."""
    requests_df = read_table(spark, data_dir, "forecast_requests")
    return requests_df.select(
        "request_id", "periods", day_start("requested_at").alias("origin")
    ).distinct()


def requested_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each request with a valid horizon into one row per requested hour."""
    requests_df = request_origins(spark, data_dir).filter(
        F.col("periods").isin(*HORIZONS)
    )
    steps_df = requests_df.selectExpr(
        "request_id", "origin", "explode(sequence(1, periods)) AS step"
    )
    return steps_df.select(
        "request_id", "step", add_hours("origin", F.col("step") - 1).alias("hour_start")
    )


def demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests per forecast hour, with the hour formatted as in the forecast documents."""
    counts_df = (
        requested_hours(spark, data_dir)
        .groupBy("hour_start")
        .agg(F.count("*").alias("n_requests"))
    )
    return counts_df.select(
        format_hour(F.col("hour_start")).alias("hour"), "n_requests"
    )


def features_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the examples with the class column renamed to ``label``, as MLlib expects."""
    return read_table(spark, data_dir, "residue_pairs").select(
        *PAIR_KEY, *FEATURES, F.col(LABEL).alias("label")
    )


def examples_of_class(spark: SparkSession, data_dir: str, label: int = 1) -> DataFrame:
    """Filter the examples to one class. Null labels never match."""
    return features_and_label(spark, data_dir).filter(F.col("label") == label)


def minority_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of the minority class, or 0 if a class is absent."""
    return class_counts(spark, data_dir).select("minority_size")


def sample_per_class(
    spark: SparkSession,
    data_dir: str,
    limit: int | None = 1000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly sample exactly ``limit`` examples per class. Smaller classes are kept in full."""
    examples_df = features_and_label(spark, data_dir)
    return examples_df.filter(
        sampling.within_class_limit(examples_df, "label", PAIR_KEY, limit, seed)
    )


def balanced_examples(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Undersample the classes to equal size. Uses a single filter, since a union would scan the input twice."""
    return sample_per_class(spark, data_dir, None, seed)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature vector passed to the classifiers for each valid example."""
    examples_df = read_usable_pairs(spark, data_dir)
    vectors_df = FeatureEncoder.fit(examples_df, FEATURES).assemble(examples_df)
    return vectors_df.select(
        *PAIR_KEY,
        vector_to_array("features").alias("features"),
        F.col(LABEL).alias("label")
    )


def whole_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged labels and predictions rounded to the nearest integer, as used by the metrics."""
    scores_df = read_table(spark, data_dir, "holdout_scores")
    rounded_cols = [
        round_to_float("class_label").alias("label"),
        round_to_float("prediction").alias("prediction"),
    ]
    return scores_df.select("run_name", "example_id", *rounded_cols).distinct()


def _read_current_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_valid_models(read_table(spark, data_dir, "arima_models"))


def _read_valid_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return readable_responses(read_parsed_responses(spark, data_dir))


def _build_hour_aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    paired_df = forecasts.pair_by_hour(
        _read_current_models(spark, data_dir), LONGEST_HORIZON
    )
    return forecasts.horizon_documents(paired_df, F.col("first_hour"))
