"""Jobs that serve provider forecasts from stored responses and evaluate their accuracy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreglass.functions.clock import MINUTE_FORMAT, minutes_between, parse_time
from foreglass.operators import accuracy
from foreglass.operators.forecasts import (
    HORIZONS,
    LONGEST_HORIZON,
    validate_documents,
    with_horizons,
)
from foreglass.operators.models import get_latest_valid_models
from foreglass.operators.observations import is_paired_measure
from foreglass.operators.ordering import latest_per_key
from foreglass.operators.requests import answer_from_responses
from foreglass.plans.history import read_series_since
from foreglass.runtime import (
    repartition_for_compute,
    cached,
    materialize,
    repartition_if_small,
    run_in_parallel,
)
from foreglass.sources.model_store import read_models
from foreglass.sources.provider import (
    forecast_entries,
    parse_responses,
    readable_responses,
    served_entries,
    unreadable_responses,
)
from foreglass.sources.store import Store
from foreglass.sources.tables import read_table
from foreglass.sources.text_files import write_json


def provider_forecast_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every readable response as a JSON document in the same format as the model forecasts.

    ``periods`` is the requested horizon, regardless of how many hours were returned. Unreadable responses
    go to the ``quarantine`` table. Returns the documents read back from storage.
    """
    with Store(spark, output_dir).new_version() as version, cached(
        read_parsed_responses(spark, data_dir)
    ) as parsed:
        readable = readable_responses(parsed)
        documents = readable.select(
            "response_id", "city", "periods", served_entries().alias("prediction")
        )
        written_documents = write_json(documents, version.path("documents"))
        run_in_parallel(
            spark,
            lambda: validate_documents(
                written_documents, readable.select("response_id", "periods")
            ),
            lambda: version.write(quarantine=unreadable_responses(parsed)),
        )
    return written_documents


def read_parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored response into entries grouped by day, or record why it is unreadable."""
    return parse_responses(
        repartition_if_small(
            read_table(spark, data_dir, "provider_responses"), "response_id"
        )
    )


def newest_documents(readable: DataFrame) -> DataFrame:
    """Build one document per city and horizon from the city's latest readable response."""
    latest_responses = latest_per_key(
        readable.select("city", "response_id", "days"), ["city"], ["response_id"]
    )
    return with_horizons(latest_responses).select(
        "city", "periods", served_entries().alias("prediction")
    )


def flatten_provider_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all responses into one table of forecast hours, each with its lead time."""
    return _read_forecast_entries(spark, data_dir).select(
        "response_id",
        "city",
        "entry_no",
        "day_no",
        "hour",
        "forecast_at",
        minutes_between("fetched_at", "forecast_at").alias("lead_minutes"),
        "temp",
        "hum",
    )


def validate_provider_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each response has the requested number of consecutive hours, with temperature and humidity."""
    status_expr = f"""CASE WHEN problem IS NOT NULL THEN problem
        WHEN periods NOT IN {HORIZONS} THEN 'bad_periods'
        WHEN size(served) <> periods THEN 'wrong_length'
        WHEN exists(times, moment -> moment IS NULL) THEN 'bad_time'
        WHEN times <> transform(times, (moment, i) -> timestampadd(HOUR, i, times[0])) THEN 'not_hourly'
        WHEN exists(served, entry -> entry.temp IS NULL OR entry.hum IS NULL) THEN 'missing_value'
        ELSE 'ok' END"""
    return (
        read_parsed_responses(spark, data_dir)
        .withColumn("served", served_entries())
        .withColumn(
            "times",
            F.transform("served.hour", lambda text: parse_time(text, MINUTE_FORMAT)),
        )
        .selectExpr(
            "response_id",
            "periods",
            "array_size(served) AS n_entries",
            f"{status_expr} AS verdict",
        )
    )


def answer_provider_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each logged provider request from the latest eligible response as of the request time."""
    requests = read_table(spark, data_dir, "forecast_requests").filter(
        "service = 'provider'"
    )
    readable = materialize(
        readable_responses(read_parsed_responses(spark, data_dir)), "responses"
    )
    return answer_from_responses(requests, readable)


def provider_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the provider's forecast error by city, measure and lead time in days."""
    return accuracy.provider_errors(
        _read_forecast_entries(spark, data_dir), _read_observed_series(spark, data_dir)
    )


def model_vs_provider(
    spark: SparkSession, data_dir: str, model_store: str | None = None
) -> DataFrame:
    """Compare model and provider forecasts against observations for the same cities and hours."""
    stored_models = read_models(spark, data_dir, model_store).filter(
        is_paired_measure()
    )
    latest_models = repartition_for_compute(
        get_latest_valid_models(stored_models), "model_id"
    )
    observations = _read_observed_series(spark, data_dir)
    return accuracy.compare_with_provider(
        latest_models,
        _read_forecast_entries(spark, data_dir),
        observations,
        LONGEST_HORIZON,
    )


def _read_observed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = read_table(spark, data_dir, "provider_responses")
    return read_series_since(data_dir, responses, "fetched_at").filter(
        is_paired_measure()
    )


def _read_forecast_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_entries(readable_responses(read_parsed_responses(spark, data_dir)))
