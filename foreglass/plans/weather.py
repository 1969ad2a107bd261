"""Jobs that ingest delivered weather sheets and report on the deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreglass.functions.clock import SECOND_FORMAT, format_time, hour_start
from foreglass.operators import deliveries
from foreglass.operators.observations import (
    HOURLY_KEY,
    align_cells,
    align_readings,
    classify_updates,
    get_latest_hourly_readings,
    is_paired_measure,
)
from foreglass.operators.ordering import latest_per_key, running_sums
from foreglass.runtime import cached, repartition_if_small, task_count, run_in_parallel
from foreglass.sources.archives import (
    VALIDATION_RESULT_SCHEMA,
    explode_sheets,
    validate_archives,
    unpack_archives,
)
from foreglass.sources.csv_records import explode_records, split_files
from foreglass.sources.keyed_table import KeyedTable
from foreglass.sources.sheets import (
    CELL_ORDER,
    get_rejected_records,
    sheet_cells,
    parse_sheet_records,
    with_observed_at,
)
from foreglass.sources.store import Store, Version
from foreglass.sources.tables import read_table
from foreglass.sources.text_files import write_csv

DEFAULT_CITY = "Port Velmora"

# Maps column names to the headers of exported CSV files.
_CSV_NAMES = {"observed_at": "DATE", "temp": "TEMP", "hum": "HUM"}
# Parsed records are about 30x the size of their archive, so the scan's input splits are too large for parsing.
_ZIPPED_BYTES_PER_TASK = 1 << 20

HOURLY_HISTORY = KeyedTable(
    "history",
    "city string, measure string, hour_start timestamp_ntz, day date, val double, action string, merged_in int",
    keys=[*HOURLY_KEY, "day"],
    day="day",
)


def daily_weather_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload the paired temperature and humidity history from the latest zipped deliveries.

    Every delivery is a full snapshot of its feed's sheet, so only the latest valid archive per feed and
    measure is needed, and each load is a full refresh. Returns the ``collection`` table.
    """
    with Store(spark, output_dir).new_version() as version:
        load_history(read_table(spark, data_dir, "weather_archives"), version)
    return version.read("collection")


def load_history(archives: DataFrame, version: Version) -> None:
    """Write ``csv``, ``collection``, ``archives`` and the two quarantine tables to a store version.

    New archives are validated without being parsed. Only the selected ones are then unpacked and parsed, once.
    """
    archives = repartition_if_small(archives, "archive_id")
    previous_results_df = Store(version.spark, version.root).read_latest(
        "archives", VALIDATION_RESULT_SCHEMA
    )
    version.write(archives=validate_archives(archives, previous_results_df))
    validation_df = version.read("archives")
    valid_df = validation_df.filter("problem IS NULL").filter(is_paired_measure())
    latest_df = valid_df.groupBy("feed_id", "measure").agg(
        F.max("archive_id").alias("archive_id")
    )
    selected_df = archives.join(
        latest_df.select("archive_id"), "archive_id", "left_semi"
    )
    (n_bytes,) = selected_df.selectExpr(
        "zeroifnull(sum(octet_length(zip_bytes)))"
    ).first()
    selected_df = selected_df.repartition(
        task_count(version.spark, n_bytes, _ZIPPED_BYTES_PER_TASK), "feed_id", "measure"
    )
    sheets_df = explode_sheets(unpack_archives(selected_df)).select(
        "archive_id", "sheet_no", "measure", "body"
    )
    records_df = parse_sheet_records(sheets_df).withColumn(
        "text", F.expr("if(observed_at IS NULL, text, NULL)")
    )

    def write_collection() -> None:
        aligned_df = align_cells(
            sheet_cells(records_df),
            ["archive_id", "sheet_no", "record_no", "column_no"],
        )
        version.write(collection=_round_trip_csv(aligned_df, version))

    def write_quarantine_tables() -> None:
        errors_df = validation_df.filter("problem IS NOT NULL").select(
            "archive_id", "problem"
        )
        invalid_df = archives.join(errors_df, "archive_id")
        version.write(
            quarantined_archives=invalid_df,
            quarantined_records=get_rejected_records(records_df),
        )

    with cached(records_df):
        run_in_parallel(version.spark, write_collection, write_quarantine_tables)


def unpivot_wide_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot all sheets into one long table, keeping the source file, record and column of every value.

    Records with the wrong number of fields or an invalid timestamp are written to the ``quarantine`` table.
    """
    records_df = parse_sheet_records(_read_sheets(spark, data_dir))
    Store(spark, output_dir).publish(quarantine=get_rejected_records(records_df))
    return sheet_cells(records_df).select(
        *CELL_ORDER, "city", "measure", "observed_at", "val"
    )


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every zipped delivery and list its contents, before anything is loaded."""
    archives_df = read_table(spark, data_dir, "weather_archives").select(
        "archive_id", "zip_bytes"
    )
    return deliveries.describe_archives(
        unpack_archives(repartition_if_small(archives_df, "archive_id"))
    )


def export_city_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    city: str = DEFAULT_CITY,
) -> DataFrame:
    """Export one city's newest values from all deliveries as DATE, TEMP, HUM, in rising time.

    Each export replaces the one before. Returns its lines as read back.
    """
    sheets_df = split_files(_read_sheets(spark, data_dir).filter(is_paired_measure()))
    records_df = with_observed_at(
        explode_records(sheets_df.filter(F.array_contains("header", city)))
    )
    aligned_df = align_cells(
        sheet_cells(records_df).filter(F.col("city") == city), CELL_ORDER
    )
    sorted_df = aligned_df.orderBy("observed_at").withColumn(
        "observed_at", format_time(F.col("observed_at"), SECOND_FORMAT)
    )
    with Store(spark, output_dir).new_version() as version:
        exported_df = write_csv(
            sorted_df.drop("city").withColumnsRenamed(_CSV_NAMES), version.path("csv")
        )

    by_day_df = exported_df.toDF("date_text", "temp", "hum").selectExpr(
        "*", "left(date_text, 10) AS slice", "1 AS one"
    )
    return running_sums(by_day_df, [], ["date_text"], line_no="one").select(
        "line_no", "date_text", "temp", "hum"
    )


def export_history_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all cities' paired hourly readings as CSV, and read them back."""
    aligned_df = align_readings(
        read_table(spark, data_dir, "readings")
    ).withColumnRenamed("hour_start", "observed_at")
    with Store(spark, output_dir).new_version() as version:
        return _round_trip_csv(aligned_df, version)


def align_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each day's temperature and humidity sheets by row position.

    A positional join can pair different hours (``same_time`` is false), which is why the loads join on timestamp.
    """
    return deliveries.pair_sheets_by_position(
        read_table(spark, data_dir, "weather_files")
    )


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each full delivery against the previous one, reporting added, changed and withdrawn values."""
    return deliveries.diff_consecutive_deliveries(
        read_table(spark, data_dir, "weather_files")
    )


def upsert_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered sheets into the stored hourly history, and return each row with its merge action.

    The first run initializes the history from the readings. Sheet values always overwrite stored values, even
    when null, and no rows are deleted, so the merge is idempotent. It reads and writes only the days present
    in the sheets.
    """
    store = Store(spark, output_dir)
    day_expr = "to_date(hour_start) AS day"
    if store.latest("readings") is None:
        with store.new_version("readings") as version:
            history_df = get_latest_hourly_readings(
                read_table(spark, data_dir, "readings")
            )
            HOURLY_HISTORY.upsert(
                store,
                version,
                history_df.selectExpr(
                    "*", day_expr, "'kept' AS action", "0 AS merged_in"
                ),
            )

    records_df = parse_sheet_records(_read_sheets(spark, data_dir))
    cells_df = sheet_cells(
        records_df.withColumn("hour_start", hour_start("observed_at"))
    ).drop("observed_at")
    with store.new_version("sheets") as version:
        latest_df = latest_per_key(cells_df, HOURLY_KEY, CELL_ORDER).selectExpr(
            *HOURLY_KEY, day_expr, "val"
        )
        version.write(updates=latest_df, quarantine=get_rejected_records(records_df))
        updates_df = version.read("updates")
        affected_days = HOURLY_HISTORY.days_in(updates_df)
        changes_df = classify_updates(
            updates_df, HOURLY_HISTORY.read(store, lambda day: day in affected_days)
        )
        HOURLY_HISTORY.upsert(
            store, version, changes_df.withColumn("merged_in", F.lit(version.number))
        )
    action_expr = f"if(merged_in = {version.number}, action, 'kept') AS action"
    return HOURLY_HISTORY.read(store).selectExpr(*HOURLY_KEY, "val", action_expr)


def _round_trip_csv(aligned_df: DataFrame, version: Version) -> DataFrame:
    exported_df = write_csv(
        aligned_df.withColumnsRenamed(_CSV_NAMES), version.path("csv")
    )
    # The CSV reader turns empty strings into nulls. Restore them for city, which can be empty but never null.
    return exported_df.toDF(*aligned_df.columns).fillna("", "city")


def _read_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "weather_files"), "file_id"
    ).select("file_id", "measure", "body")
