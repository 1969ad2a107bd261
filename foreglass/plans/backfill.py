"""Backfill any number of nightly loads in one pass, with the same result as applying them sequentially."""

from collections import Counter
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from foreglass.functions.clock import time_literal
from foreglass.operators.observations import (
    HOURLY_KEY,
    PAIRED_MEASURES,
    SERIES,
    clean_readings,
)
from foreglass.runtime import cached, create_local_df, task_count, run_in_parallel
from foreglass.sources.keyed_table import KeyedTable
from foreglass.sources.store import Store, Version
from foreglass.sources.tables import read_table

DAILY_HISTORY = KeyedTable(
    "history",
    "city string, measure string, hour_start timestamp_ntz, is_later boolean, reading_id bigint, val double",
    keys=HOURLY_KEY,
    day="to_date(hour_start)",
)
_LOG_SCHEMA = """delivery_day date, observed_day date, n_inserted bigint, n_changed bigint, n_unchanged bigint,
    n_stored bigint, n_missing bigint, temp_mean double"""
# Each hourly key maps to one "part". Including that column in the key lets Spark reuse the existing partitioning.
_SLOT = [*HOURLY_KEY, "part"]
_ROWS_PER_TASK = 1_000_000


def backfill_daily_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Upsert pending loads up to ``last_day`` into the history, and log each load's changes per observed day.

    A load is all readings delivered on one day. The latest reading per city, measure and hour is kept, even if it
    arrived late, and ``later_readings`` always takes precedence over ``readings``. Day partitions unaffected by the
    new loads are neither read nor written. Undated readings go to ``quarantine``. Returns the full ``log``.
    """
    store = Store(spark, output_dir)
    earlier, later = (
        read_table(spark, data_dir, name) for name in ("readings", "later_readings")
    )
    readings = earlier.withColumn("is_later", F.lit(False)).unionByName(
        later.withColumn("is_later", F.lit(True))
    )
    readings = readings.withColumn("delivery_day", F.to_date("delivered_at"))

    eligible = (
        readings.filter(F.col("delivery_day") <= F.to_date(time_literal(last_day)))
        if last_day
        else readings
    )
    applied_days = store.read_note("loads", [])
    loads = _get_pending_loads(eligible, applied_days)
    pending_days = {load.delivery_day for load in loads}
    if pending_days:
        # The timestamp predicate is pushed down to the scan, whereas the filter on the list of days is not.
        recent = readings.filter(
            F.col("delivered_at") >= time_literal(min(pending_days))
        )
        with store.new_version() as version:
            _apply_loads(
                recent.filter(F.col("delivery_day").cast("string").isin(pending_days)),
                loads,
                store,
                version,
            )
            version.write_note("loads", sorted([*applied_days, *pending_days]))
    return store.read_appended("log", _LOG_SCHEMA)


def _get_pending_loads(readings: DataFrame, applied_days: list[str]) -> list[Row]:
    """Count readings per pending load and observed day: in total (``n_readings``) and in the ``busiest`` series."""
    by_series = readings.groupBy(
        "delivery_day", F.to_date("observed_at").alias("day"), F.hash(*SERIES)
    ).count()
    by_day = by_series.groupBy(
        F.expr("string(delivery_day) AS delivery_day"),
        F.expr("string(day) AS observed_day"),
    )
    counts = by_day.agg(
        F.sum("count").alias("n_readings"), F.max("count").alias("busiest")
    )
    return [load for load in counts.collect() if load.delivery_day not in applied_days]


def _apply_loads(
    readings: DataFrame, loads: list[Row], store: Store, version: Version
) -> None:
    """Upsert readings into the history, quarantine undated rows, and write the load log.

    A single shuffle into contiguous day ranges serves the aggregation, the window and the day-partitioned write.
    """
    cleaned = clean_readings(readings)
    incoming_counts = Counter()
    max_series_sizes = Counter()
    for load in loads:
        if load.observed_day is not None:
            incoming_counts[load.observed_day] += load.n_readings
            max_series_sizes[load.observed_day] += load.busiest
    existing = DAILY_HISTORY.read(store, lambda day: day in incoming_counts)
    combined = cleaned.unionByName(existing, allowMissingColumns=True).withColumn(
        "observed_day", F.to_date("hour_start")
    )
    sizes = incoming_counts + Counter(
        dict(existing.groupBy(F.expr(f"string({DAILY_HISTORY.day})")).count().collect())
    )
    with cached(
        _build_validity_intervals(
            _get_latest_per_load(
                _repartition_by_day_size(combined, sizes, max_series_sizes)
            )
        )
    ) as intervals:
        current = intervals.filter("until IS NULL")
        run_in_parallel(
            store.spark,
            lambda: DAILY_HISTORY.replace_days(store, version, current),
            lambda: version.write(quarantine=readings.filter("observed_at IS NULL")),
        )
        # Write the log after the cache is populated to avoid recomputing the intervals on other executors.
        version.write(log=_build_load_log(intervals))


def _repartition_by_day_size(
    readings: DataFrame, sizes: Counter[str], max_series_sizes: Counter[str]
) -> DataFrame:
    """Range-partition rows by day into evenly sized partitions (``part``), using the row counts in ``sizes``.

    ``repartitionByRange`` would need an extra scan to find the boundaries. Each series gets a hashed offset within
    its day, and its hours are spread over a range the size of the day's largest series. This splits a skewed series
    across tasks while keeping each series' hours adjacent in the files, which keeps the files small.
    """
    spark = readings.sparkSession
    days = sorted(sizes)
    total_rows = max(sizes.total(), 1)
    day_offsets = accumulate((sizes[day] for day in days), initial=0)
    day_ranges = create_local_df(
        spark,
        [
            (day, offset, sizes[day], max_series_sizes[day])
            for day, offset in zip(days, day_offsets)
        ],
        "day string, start bigint, size bigint, room bigint",
    )
    n_partitions = task_count(spark, total_rows, _ROWS_PER_TASK)
    position_expr = "start + (pmod(xxhash64(city, measure), size) + room * hour(hour_start) div 24) % size"
    joined = readings.join(
        F.broadcast(day_ranges), F.col("observed_day") == F.to_date("day"), "left"
    )
    with_partition_id = joined.withColumn(
        "part", F.expr(f"int(({position_expr}) * {n_partitions} div {total_rows})")
    )
    return with_partition_id.select(
        *_SLOT, "delivery_day", "is_later", "reading_id", "val"
    ).repartitionById(n_partitions, "part")


def _get_latest_per_load(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each hourly key and load.

    Scalar aggregates allow hash aggregation, whereas ``max`` over a struct would not.
    """
    later_id = "if(is_later, reading_id, NULL)"
    return readings.groupBy(*_SLOT, "delivery_day").agg(
        F.expr(
            f"if(any(is_later), max_by(val, {later_id}), max_by(val, reading_id))"
        ).alias("val"),
        F.expr(f"coalesce(max({later_id}), max(reading_id))").alias("reading_id"),
        F.bool_or("is_later").alias("is_later"),
    )


def _build_validity_intervals(readings: DataFrame) -> DataFrame:
    """Return each hourly key's value from one load that affects it (``since``) to the next (``until``).

    Previously stored rows have a null ``since``.
    """
    load_window = Window.partitionBy(*_SLOT).orderBy("delivery_day")
    latest_reading = F.max(F.struct("is_later", "reading_id", "val"))
    return readings.select(
        *_SLOT,
        F.col("delivery_day").alias("since"),
        F.lead("delivery_day").over(load_window).alias("until"),
        latest_reading.over(
            load_window.rowsBetween(Window.unboundedPreceding, -1)
        ).alias("before"),
        latest_reading.over(
            load_window.rowsBetween(Window.unboundedPreceding, 0)
        ).alias("after"),
    ).selectExpr(
        *_SLOT,
        "since",
        "until",
        "after.*",
        "CASE WHEN before IS NULL THEN 'inserted' WHEN before.val <=> after.val THEN 'unchanged' ELSE 'changed' END"
        " AS action",
    )


def _build_load_log(intervals: DataFrame) -> DataFrame:
    """Aggregate each observed day's state after each load.

    Totals are recomputed rather than adjusted by subtraction, so a corrected outlier leaves no floating-point error.
    """
    temperature = F.when(F.col("measure") == PAIRED_MEASURES["temp"], F.col("val"))
    interval_stats = intervals.groupBy(
        F.to_date("hour_start").alias("observed_day"), "since", "until", "action"
    ).agg(
        F.count("*").alias("n"),
        F.count("val").alias("n_values"),
        F.count(temperature).alias("n_temperatures"),
        F.sum(temperature).alias("temperature_sum"),
    )
    active_intervals = (
        interval_stats.withColumn(
            "loads", F.collect_set("since").over(Window.partitionBy("observed_day"))
        )
        .withColumn("delivery_day", F.explode("loads"))
        .filter("(since > delivery_day OR until <= delivery_day) IS NOT TRUE")
    )
    return active_intervals.groupBy("delivery_day", "observed_day").agg(
        *(
            F.expr(
                f"sum(if(since = delivery_day AND action = '{action}', n, 0L)) AS n_{action}"
            )
            for action in ("inserted", "changed", "unchanged")
        ),
        F.sum("n").alias("n_stored"),
        F.expr("sum(n - n_values) AS n_missing"),
        F.expr("try_divide(sum(temperature_sum), sum(n_temperatures)) AS temp_mean"),
    )
