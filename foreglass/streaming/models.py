"""Streaming jobs that update forecast models as readings arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreglass.operators import autoregression
from foreglass.operators.drift import (
    ASSESSMENT_SCHEMA,
    run_champion_challenger,
    measure_drift,
)
from foreglass.operators.models import (
    MODEL_COLUMNS,
    get_latest_valid_models,
    filter_without_model,
)
from foreglass.operators.observations import HOURLY_KEY, SERIES, clean_readings
from foreglass.operators.ordering import latest_per_key
from foreglass.runtime import (
    repartition_by_key_range,
    is_broadcastable,
    estimate_partition_count,
)
from foreglass.sources.keyed_table import KeyedTable
from foreglass.sources.model_store import load_models, read_models
from foreglass.sources.store import Store, Version
from foreglass.sources.tables import stream_table
from foreglass.streaming.runner import process_available_batches

HOURS = KeyedTable(
    "hours",
    "city string, measure string, hour_start timestamp_ntz, day date, val double, reading_id bigint",
    keys=[*HOURLY_KEY, "day"],
    order=["reading_id"],
    day="day",
    ranges=["day", *HOURLY_KEY],
)
DAYS = KeyedTable(
    "days",
    autoregression.DAY_SUMMARY_SCHEMA,
    autoregression.SERIES_DAY,
    removed_if="n_values IS NULL",
    day="day",
)
BASELINES = KeyedTable(
    "baselines",
    """city string, measure string, n_values bigint, last_hour timestamp_ntz, intercept double, ar_1 double,
       next_val double""",
    keys=SERIES,
    removed_if="n_values IS NULL",
)


def stream_ar_refit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update an AR(1) model and its next-hour forecast for each series.

    Each batch recomputes summaries only for the affected days, then refits only the affected series
    from their daily summaries. Late readings are therefore included without rescanning the full history.
    """
    store = Store(spark, output_dir)

    def refit(readings: DataFrame, version: Version) -> None:
        affected_days = (
            _upsert_hours(readings, store, version).select(*DAYS.keys).distinct()
        )
        partition_days = HOURS.days_in(affected_days)
        hourly = HOURS.read(store, lambda day: day in partition_days, version).filter(
            "val IS NOT NULL"
        )
        summaries = DAYS.upsert(
            store,
            version,
            _summarize_days(affected_days, hourly).hint("rebalance", "day"),
        )

        all_summaries = DAYS.read(store, as_of=version)
        # Both joins and the windows between them reuse this partitioning and sort the summaries within each partition.
        affected_series = (
            summaries.select(*SERIES)
            .repartition(estimate_partition_count(all_summaries, copies=4), *SERIES)
            .distinct()
        )
        fits = autoregression.fit_baseline_from_summaries(
            all_summaries.join(affected_series, SERIES, "left_semi")
        )
        fits = fits.selectExpr("*", "intercept + ar_1 * last_val AS next_val")
        BASELINES.upsert(store, version, affected_series.join(fits, SERIES, "left"))

    process_available_batches(
        stream_table(spark, data_dir, "readings", files_per_batch).drop("delivered_at"),
        store,
        refit,
    )
    return BASELINES.read(store)


def stream_model_retraining(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_store: str | None = None,
    files_per_batch: int | None = None,
    trial: int = 24,
    tolerance: float = 1.5,
) -> DataFrame:
    """Monitor model error as readings arrive, retrain drifted models, and promote challengers that perform better.

    A model is assessed whenever ``trial`` unseen values have arrived. It has drifted if its error on them
    exceeds ``tolerance`` times its training error, and only then is its full history needed.
    The output is itself a model store that the forecast jobs can read. Returns each series' active
    model and its latest assessment, or ``waiting`` if it has not been assessed yet.
    """
    store = Store(spark, output_dir)

    def load_active_models() -> DataFrame:
        stored_models = load_models(store, ASSESSMENT_SCHEMA)
        new_models = filter_without_model(
            get_latest_valid_models(read_models(spark, data_dir, model_store)),
            stored_models,
        )
        return stored_models.unionByName(
            new_models.selectExpr("*", "'waiting' AS decision"),
            allowMissingColumns=True,
        )

    def retrain(readings: DataFrame, version: Version) -> None:
        affected_series = (
            _upsert_hours(readings, store, version).select(*SERIES).distinct()
        )
        models = load_active_models()
        affected_models = models.select(*MODEL_COLUMNS).join(
            affected_series, SERIES, "left_semi"
        )
        (first_day,) = affected_models.selectExpr(
            "string(min(to_date(last_hour)))"
        ).first()
        recent_hourly = HOURS.read(
            store, lambda day: first_day is not None and day >= first_day, version
        )
        version.write(
            measured=measure_drift(
                affected_models,
                recent_hourly.filter("val IS NOT NULL"),
                trial,
                tolerance,
            )
        )

        drift_metrics = version.read("measured")
        any_drifted = not drift_metrics.filter("drifted").isEmpty()
        history = HOURS.read(store, lambda _: any_drifted, version).filter(
            "val IS NOT NULL"
        )
        version.write(
            models=filter_without_model(models, drift_metrics).unionByName(
                run_champion_challenger(drift_metrics, history, trial)
            )
        )

    process_available_batches(
        stream_table(spark, data_dir, "readings", files_per_batch).drop("delivered_at"),
        store,
        retrain,
    )
    return load_active_models().selectExpr(
        *SERIES,
        "decision",
        "assessed_model_id",
        "expected_rmse",
        "rmse",
        "challenger_rmse",
        "last_hour",
        "d",
        "intercept",
        "ar",
        "ma",
    )


def _upsert_hours(readings: DataFrame, store: Store, version: Version) -> DataFrame:
    day = F.to_date("hour_start")
    partitioned = repartition_by_key_range(
        clean_readings(readings), day, *HOURLY_KEY, size_of=readings
    )
    latest_readings = latest_per_key(
        partitioned.select(*HOURLY_KEY, day.alias("day"), "val", "reading_id"),
        HOURS.keys,
        HOURS.order,
    )
    return HOURS.upsert(store, version, latest_readings)


def _summarize_days(affected_days: DataFrame, hourly: DataFrame) -> DataFrame:
    """Summarise each affected day, with nulls if no values remain. Hourly rows are shuffled and sorted once."""
    n_partitions = estimate_partition_count(hourly)
    if is_broadcastable(affected_days):
        # Without a broadcast, this semi join would sort all hourly rows, just as summarising them does.
        hourly = hourly.join(affected_days, DAYS.keys, "left_semi")
    by_day = hourly.repartition(n_partitions, *SERIES, F.to_date("hour_start"))
    return affected_days.join(
        autoregression.summarise_pairs_by_day(by_day), DAYS.keys, "left"
    )
