"""Clean and deduplicate raw readings and sheet cells to one value per city, measure and time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreglass.functions.clock import add_hours, day_start
from foreglass.functions.numbers import finite_or_null
from foreglass.runtime import repartition_if_small

SERIES = ["city", "measure"]
HOURLY_KEY = [*SERIES, "hour_start"]
# Measures that are pivoted into columns for serving, keyed by output column name.
PAIRED_MEASURES = {"temp": "temperature", "hum": "humidity"}


def is_paired_measure() -> Column:
    """Return a predicate that matches rows whose measure is in ``PAIRED_MEASURES``."""
    return F.col("measure").isin(*PAIRED_MEASURES.values())


def latest_value_per_measure(value: Column | str, order: Column) -> list[Column]:
    """Build ``temp`` and ``hum`` aggregates that take each measure's latest value by ``order``, even if null."""
    return [
        F.max_by(value, F.when(F.col("measure") == measure, order)).alias(name)
        for name, measure in PAIRED_MEASURES.items()
    ]


def clean_readings(readings: DataFrame) -> DataFrame:
    """Drop readings without a timestamp, add ``hour_start`` and replace non-finite values with null."""
    cleaned = readings.filter("observed_at IS NOT NULL").withColumns(
        {
            "hour_start": F.window("observed_at", "1 hour").start,
            "val": finite_or_null(F.col("val")),
        }
    )
    return (
        cleaned
        if cleaned.isStreaming
        else repartition_if_small(cleaned, "city", "hour_start", size_of=readings)
    )


def get_latest_hourly_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading per series and clock hour, even if its value is missing.

    This downsamples cities that report at high frequency before any grouping by series, so a
    series has at most 8,784 rows per year downstream.

    Most hours have a single reading, so grouping by hour would make a task buffer nearly every row it scans.
    Grouping by day, with an array slot per hour, buffers and shuffles the series key only once per day.
    """
    cleaned = readings.filter("observed_at IS NOT NULL").withColumns(
        {
            "day": F.to_date("observed_at"),
            "hour": F.hour("observed_at"),
            "val": finite_or_null(F.col("val")),
        }
    )
    hourly_aggs = [
        F.expr(f"max_by(val, if(hour = {hour}, reading_id, NULL))")
        for hour in range(24)
    ]
    return (
        repartition_if_small(cleaned, "city", "day", size_of=readings)
        .groupBy(*SERIES, "day")
        .agg(
            F.array(*hourly_aggs).alias("slots"),
            F.expr("bit_or(shiftleft(1, hour)) AS reported"),
        )
        .select(*SERIES, "day", "reported", F.posexplode("slots").alias("hour", "val"))
        .filter("bit_get(reported, hour) = 1")
        .select(*SERIES, add_hours(day_start("day"), "hour").alias("hour_start"), "val")
    )


def align_readings(readings: DataFrame) -> DataFrame:
    """Pivot the latest temperature and humidity per city and hour in one aggregation; either may be null."""
    measure_aggs = latest_value_per_measure("val", F.col("reading_id"))
    return (
        clean_readings(readings)
        .filter(is_paired_measure())
        .groupBy("city", "hour_start")
        .agg(*measure_aggs)
    )


def align_cells(cells: DataFrame, order: Sequence[str]) -> DataFrame:
    """Pivot sheet cells to one row per city and time, resolving duplicates to the latest by ``order``."""
    measure_aggs = latest_value_per_measure("val", F.struct(*order))
    return (
        cells.filter(is_paired_measure())
        .groupBy("city", "observed_at")
        .agg(*measure_aggs)
    )


def summarise_days(aligned: DataFrame) -> DataFrame:
    """Aggregate aligned hourly rows by city and day, omitting days with no values."""
    return (
        aligned.filter("temp IS NOT NULL OR hum IS NOT NULL")
        .groupBy("city", day_start("hour_start").alias("day_start"))
        .agg(
            F.expr("int(count(temp)) AS temp_hours"),
            F.expr("int(count(hum)) AS hum_hours"),
            F.expr("int(count(temp, hum)) AS paired_hours"),
            F.min("temp").alias("temp_min"),
            F.max("temp").alias("temp_max"),
            F.avg("temp").alias("temp_mean"),
            F.avg("hum").alias("hum_mean"),
        )
    )


def classify_updates(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Label each hourly update with its upsert ``action`` on the stored table: inserted, updated or unchanged."""
    existing = stored.selectExpr(*HOURLY_KEY, "val AS stored_val", "true AS is_stored")
    action_expr = """CASE WHEN is_stored IS NULL THEN 'inserted'
        WHEN val <=> stored_val THEN 'unchanged' ELSE 'updated' END AS action"""
    return updates.join(existing, HOURLY_KEY, "left").selectExpr(
        *updates.columns, action_expr
    )
