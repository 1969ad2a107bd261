"""Streaming jobs that update observation tables as sheets and readings arrive.

Corrections can arrive arbitrarily late and out of order, so these streams have no watermark. Conflicts
are resolved by ID, never by arrival time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreglass.functions.numbers import finite_or_null
from foreglass.operators.observations import (
    PAIRED_MEASURES,
    SERIES,
    clean_readings,
    is_paired_measure,
)
from foreglass.operators.ordering import latest_per_key
from foreglass.runtime import repartition_if_small, run_in_parallel
from foreglass.sources.keyed_table import KeyedTable
from foreglass.sources.sheets import (
    CELL_ORDER,
    get_rejected_records,
    sheet_cells,
    parse_sheet_records,
)
from foreglass.sources.store import Store, Version
from foreglass.sources.tables import stream_table
from foreglass.streaming.ledger import record_unseen_rows
from foreglass.streaming.runner import process_available_batches

OBSERVATIONS = KeyedTable(
    "observations",
    "city string, measure string, observed_at timestamp_ntz, val double, file_id bigint",
    keys=[*SERIES, "observed_at"],
    order=["file_id"],
    day="to_date(observed_at)",
)
PAIRS = KeyedTable(
    "pairs",
    "city string, hour_start timestamp_ntz, temp double, hum double, completed_at timestamp_ntz",
    keys=["city", "hour_start"],
    removed_if="temp IS NULL OR hum IS NULL",
    day="to_date(hour_start)",
)
_DAILY_COUNTS_SCHEMA = """delivery_day date, measure string, n_readings bigint, n_undated bigint, n_missing bigint,
    n_late bigint, max_delay_days int"""


def refresh_observations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each delivered sheet into the observations table so that corrections replace older values.

    Keys are never deleted. Records with the wrong field count or an invalid timestamp are written to ``quarantine``.
    """
    store = Store(spark, output_dir)

    def upsert_observations(files: DataFrame, version: Version) -> None:
        records = parse_sheet_records(repartition_if_small(files, "file_id"))
        latest_cells = latest_per_key(
            sheet_cells(records), OBSERVATIONS.keys, CELL_ORDER
        )
        run_in_parallel(
            spark,
            lambda: OBSERVATIONS.upsert(store, version, latest_cells),
            lambda: version.write(quarantine=get_rejected_records(records)),
        )

    files = stream_table(spark, data_dir, "weather_files", files_per_batch)
    process_available_batches(
        files.select("file_id", "measure", "body"), store, upsert_observations
    )
    return OBSERVATIONS.read(store)


def stream_align_measures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Pair incoming temperature and humidity readings, maintaining a table of the hours that have both.

    The streaming state holds the latest reading of each measure per city and hour, so an unmatched
    reading is retained indefinitely. A correction that sets either value to null deletes the pair.
    """
    latest_aggs = []
    for name, measure in PAIRED_MEASURES.items():
        order_key = F.when(F.col("measure") == measure, F.col("reading_id"))
        latest_aggs += [
            F.max_by("val", order_key).alias(name),
            F.max_by("delivered_at", order_key).alias(f"{name}_at"),
        ]
    readings = clean_readings(
        stream_table(spark, data_dir, "readings", files_per_batch)
    )
    hourly = readings.filter(is_paired_measure()).groupBy(*PAIRS.keys).agg(*latest_aggs)
    updates = hourly.withColumn("completed_at", F.greatest("temp_at", "hum_at"))

    store = Store(spark, output_dir)
    process_available_batches(
        updates,
        store,
        lambda batch, version: PAIRS.upsert(store, version, batch),
        mode="update",
    )
    return PAIRS.read(store)


def stream_delivery_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track reading volume, missing values and late arrivals per delivery day and measure.

    Deliveries are daily, so a reading is late if it is delivered more than one day after its observation date.
    """
    readings = stream_table(spark, data_dir, "readings", files_per_batch).select(
        "reading_id",
        "measure",
        F.to_date("delivered_at").alias("delivery_day"),
        F.datediff("delivered_at", "observed_at").alias("delay"),
        finite_or_null(F.col("val")).isNull().alias("missing"),
    )
    store = Store(spark, output_dir)

    def update_counts(batch: DataFrame, version: Version) -> None:
        new_readings = record_unseen_rows(
            repartition_if_small(batch, "reading_id"),
            ["delivery_day", "reading_id"],
            store,
            version,
        )
        increments = new_readings.selectExpr(
            "delivery_day",
            "measure",
            "1L AS n_readings",
            "bigint(delay IS NULL) AS n_undated",
            "bigint(missing) AS n_missing",
            "if(delay > 1, 1L, 0L) AS n_late",
            "delay AS max_delay_days",
        )
        previous_counts = store.read_latest("daily_counts", _DAILY_COUNTS_SCHEMA)
        grouped = increments.unionByName(previous_counts).groupBy(
            "delivery_day", "measure"
        )
        sums = [
            F.sum(name).alias(name)
            for name in ("n_readings", "n_undated", "n_missing", "n_late")
        ]
        version.write(
            daily_counts=grouped.agg(
                *sums, F.max("max_delay_days").alias("max_delay_days")
            )
        )

    process_available_batches(readings, store, update_counts)
    return store.read_latest("daily_counts", _DAILY_COUNTS_SCHEMA)
