"""Streaming jobs for the provider and model forecast services."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreglass.operators.forecasts import explode_document_steps
from foreglass.operators.ordering import latest_per_key
from foreglass.operators.requests import answer_from_models, match_models
from foreglass.runtime import cached, repartition_if_small
from foreglass.sources.keyed_table import KeyedTable
from foreglass.sources.model_store import read_models
from foreglass.sources.provider import (
    ENTRY_TYPE,
    forecast_entries,
    parse_responses,
    readable_responses,
    unreadable_responses,
)
from foreglass.sources.store import Store, Version
from foreglass.sources.tables import stream_table
from foreglass.sources.text_files import write_json
from foreglass.streaming.ledger import record_unseen_rows
from foreglass.streaming.runner import process_available_batches

LATEST_FORECASTS = KeyedTable(
    "forecasts",
    """city string, forecast_at timestamp_ntz, temp double, hum double, fetched_at timestamp_ntz,
       response_id bigint""",
    keys=["city", "forecast_at"],
    order=["fetched_at", "response_id"],
    day="to_date(forecast_at)",
)
_ANSWER_SCHEMA = f"request_id bigint, periods int, prediction array<{ENTRY_TYPE}>"


def stream_latest_provider_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the most recently fetched provider forecast for each city and hour as responses arrive.

    Malformed responses are written to ``quarantine``. Malformed or late responses never overwrite a newer forecast.
    """
    store = Store(spark, output_dir)

    def upsert_forecasts(responses: DataFrame, version: Version) -> None:
        with cached(
            parse_responses(repartition_if_small(responses, "response_id"))
        ) as parsed:
            entries = forecast_entries(readable_responses(parsed)).filter(
                "forecast_at IS NOT NULL"
            )
            order_columns = [*LATEST_FORECASTS.order, "entry_no"]
            latest_entries = latest_per_key(
                entries.drop("periods", "day_no", "hour"),
                LATEST_FORECASTS.keys,
                order_columns,
            )
            LATEST_FORECASTS.upsert(store, version, latest_entries)
            version.write(quarantine=unreadable_responses(parsed))

    process_available_batches(
        stream_table(spark, data_dir, "provider_responses", files_per_batch),
        store,
        upsert_forecasts,
    )
    return LATEST_FORECASTS.read(store)


def stream_model_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_store: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Answer each model service request exactly once, using the models available at request time.

    Writes one JSON document per response to ``answers``, and rejected requests with a reason to
    ``requests/part=quarantine``. Returns the forecast steps of all responses written so far.
    """
    store = Store(spark, output_dir)

    def process_requests(batch: DataFrame, version: Version) -> None:
        models = read_models(spark, data_dir, model_store)
        matched = match_models(
            record_unseen_rows(batch, ["request_id"], store, version), models
        )
        accepted = version.write_screened(
            "requests", matched, F.isnull("reason")
        ).filter("part = 'accepted'")
        write_json(answer_from_models(accepted, models), version.path("answers"))

    requests = stream_table(spark, data_dir, "forecast_requests", files_per_batch)
    process_available_batches(
        requests.filter("service = 'model'").drop("service"), store, process_requests
    )
    return explode_document_steps(
        store.read_appended("answers", _ANSWER_SCHEMA, file_format="json")
    )
