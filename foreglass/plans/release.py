"""End-to-end daily pipeline: history, models, and the two forecast products.

Each stage publishes to its own output subdirectory under the release label. Stages already
published under that label are skipped, so rerunning the pipeline resumes an interrupted release.
"""

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreglass.operators import models
from foreglass.operators.arima import auto_arima
from foreglass.operators.forecasts import (
    ReleaseValidationError,
    validate_documents,
    with_horizons,
)
from foreglass.operators.observations import is_paired_measure
from foreglass.plans.forecasting import write_model_documents
from foreglass.plans.provider import newest_documents, read_parsed_responses
from foreglass.plans.training import parse_file_histories, with_training_dates
from foreglass.plans.weather import load_history
from foreglass.runtime import cached, run_in_parallel
from foreglass.sources.model_store import load_models, read_models
from foreglass.sources.provider import (
    parse_responses,
    readable_responses,
    unreadable_responses,
)
from foreglass.sources.store import Store, Version
from foreglass.sources.tables import read_table
from foreglass.sources.text_files import scan_json, write_json

_log = logging.getLogger(__name__)

# Maps each input table to its ID column and arrival timestamp expression.
_INPUTS = {
    "weather_archives": ("archive_id", "delivered_at"),
    "series_files": ("file_id", "cast(NULL AS timestamp_ntz)"),
    "arima_models": ("model_id", "trained_at"),
    "provider_responses": ("response_id", "fetched_at"),
}
_LISTED_FIELDS = "city string, periods int, prediction array<struct<hour: string>>"


def daily_forecast_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_day: str | None = None,
) -> DataFrame:
    """Reload the history, train missing models, then build, validate and publish both forecast products.

    A product that fails validation is logged and left unpublished, so its last valid version stays
    current and the other product is unaffected. ``run_day`` defaults to the date of the latest input.
    Returns one row per published product, city and horizon.
    """
    store = Store(spark, output_dir)
    latest_input_day, fingerprint = _describe_inputs(spark, data_dir)
    run_day = run_day or latest_input_day

    def run_stage(name: str, build: Callable[[Version], object]) -> Version | None:
        return _run_stage(
            store.part(name), f"{run_day or 'undated'}-{fingerprint}", build
        )

    def run_model_stages() -> tuple[DataFrame, Version | None]:
        trained_models = run_stage(
            "models", lambda version: _train_missing_models(data_dir, run_day, version)
        ).read("models")
        return trained_models, run_stage(
            "model",
            lambda version: write_model_documents(trained_models, run_day, version),
        )

    archives = read_table(spark, data_dir, "weather_archives")
    history_version = run_stage(
        "history", lambda version: load_history(archives, version)
    )
    (current_models, model_version), provider_version = run_in_parallel(
        spark,
        run_model_stages,
        lambda: run_stage(
            "provider", lambda version: _write_provider_forecasts(data_dir, version)
        ),
    )

    hour_counts = (
        history_version.read("collection")
        .groupBy("city")
        .agg(F.count("*").alias("n_records"))
    )
    summaries = [
        hour_counts.selectExpr(
            "'history' AS product",
            "city",
            "0 AS periods",
            "n_records",
            "0 AS n_trained",
        )
    ]
    if model_version:
        new_model_count = F.count_if(
            is_paired_measure() & (F.col("origin") != "stored")
        ).cast("int")
        trained_counts = current_models.groupBy("city").agg(
            new_model_count.alias("n_trained")
        )
        summaries.append(
            _list_documents("model", model_version).join(trained_counts, "city")
        )
    if provider_version:
        summaries.append(
            _list_documents("provider", provider_version).withColumn(
                "n_trained", F.lit(0)
            )
        )
    return reduce(DataFrame.unionByName, summaries)


def _describe_inputs(spark: SparkSession, data_dir: str) -> tuple[str | None, str]:
    """Return the date of the latest input row and a fingerprint that changes when rows are added or removed."""
    input_dfs = [
        read_table(spark, data_dir, table).selectExpr(
            f"xxhash64('{table}', {id_column}) AS hashed", f"{arrival_expr} AS arrived"
        )
        for table, (id_column, arrival_expr) in _INPUTS.items()
    ]
    summary = reduce(DataFrame.unionByName, input_dfs).selectExpr(
        "string(to_date(max(arrived)))", "hex(zeroifnull(bit_xor(hashed)))"
    )
    return tuple(summary.first())


def _run_stage(
    store: Store, release_label: str, build: Callable[[Version], object]
) -> Version | None:
    latest_version = store.latest()
    if latest_version and latest_version.label == release_label:
        return latest_version
    try:
        with store.new_version(release_label) as version:
            build(version)
    except ReleaseValidationError as error:
        _log.error("Not publishing %s: %s", store.root, error)
        return None
    return version


def _train_missing_models(data_dir: str, run_day: str | None, version: Version) -> None:
    spark = version.spark
    stored_models = models.reconcile_models(
        read_models(spark, data_dir), load_models(Store(spark, version.root))
    )
    files = models.filter_without_model(
        read_table(spark, data_dir, "series_files").filter(is_paired_measure()),
        stored_models,
    )
    version.write(
        models=models.union_stored_and_fitted(
            stored_models,
            with_training_dates(run_day, auto_arima(parse_file_histories(files))),
        )
    )


def _write_provider_forecasts(data_dir: str, version: Version) -> None:
    """Check all responses for readability, but extract forecasts only from each city's latest readable one."""
    responses = read_table(version.spark, data_dir, "provider_responses")
    with cached(
        read_parsed_responses(version.spark, data_dir).drop("days")
    ) as parse_results:
        latest_ids = (
            readable_responses(parse_results)
            .groupBy("city")
            .agg(F.max("response_id").alias("response_id"))
        )
        version.write(served=latest_ids, quarantine=unreadable_responses(parse_results))
    served_ids = version.read("served")
    readable = readable_responses(
        parse_responses(responses.join(served_ids, "response_id", "left_semi"))
    )
    written_documents = write_json(
        newest_documents(readable), version.path("documents")
    )
    validate_documents(written_documents, with_horizons(served_ids.select("city")))


def _list_documents(product: str, version: Version) -> DataFrame:
    documents = scan_json(version.spark, version.path("documents"), _LISTED_FIELDS)
    n_records = "bigint(size(prediction)) AS n_records"
    return documents.selectExpr(f"'{product}' AS product", "city", "periods", n_records)
