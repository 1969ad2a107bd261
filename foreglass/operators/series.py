"""Hourly series: cleaning, profiles, gaps and autocorrelation.

A series is the values of one city and measure in time order. Missing values are dropped and not
interpolated, so neighbours count as one step apart however long the gap between them.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from foreglass.functions.clock import add_hours, hour_start, hours_between
from foreglass.functions.numbers import finite_or_null
from foreglass.operators.observations import (
    HOURLY_KEY,
    SERIES,
    get_latest_hourly_readings,
)
from foreglass.runtime import (
    repartition_for_compute,
    repartition_if_small,
    estimate_partition_count,
)

# Shorter series are not worth a fit; they get the model that repeats the last value.
MIN_TRAINING_VALUES = 30

_FLAT = 1e-9
# A part is crowded if it has over this many times its even share of the rows.
_CROWDED = 1.5


def series_window() -> WindowSpec:
    """The window over one series."""
    return Window.partitionBy(*SERIES).orderBy("hour_start")


def hourly_series(readings: DataFrame) -> DataFrame:
    """Hourly values without the missing ones. An older reading never stands in for a dropped one."""
    return get_latest_hourly_readings(readings).filter("val IS NOT NULL")


def lag_difference(column: str) -> Column:
    """The change since the series' previous value."""
    return F.col(column) - F.lag(column).over(series_window())


def with_differences(series: DataFrame) -> DataFrame:
    """Add each value's place ``seq``, from 1, and its first and second differences."""
    ordered = series_window()
    neighbours = {
        "seq": F.row_number().over(ordered).cast("bigint"),
        "lag_1": F.lag("val").over(ordered),
        "lag_2": F.lag("val", 2).over(ordered),
    }
    return (
        repartition_for_compute(series, *SERIES)
        .withColumns(neighbours)
        .selectExpr(
            *SERIES,
            "seq",
            "hour_start",
            "val",
            "val - lag_1 AS diff_1",
            "val - lag_1 - (lag_1 - lag_2) AS diff_2",
        )
    )


def collect_histories(series: DataFrame) -> DataFrame:
    """One row per series, with its ``last_hour`` and its values in order as ``history``.

    A series has at most one value per hour, so a century of history is a 7 MB list, whatever share
    of the raw readings its city holds.
    """
    history = F.sort_array(F.collect_list(F.struct("hour_start", "val"))).val
    by_series = repartition_for_compute(series, *SERIES).groupBy(*SERIES)
    return by_series.agg(
        F.max("hour_start").alias("last_hour"), history.alias("history")
    )


def profile_series(readings: DataFrame) -> DataFrame:
    """Size, range and fitness for training of every series, empty ones included.

    The series' days are dealt into parts, in each of which one task drops copies and picks every hour's value.
    Parts are counted first, so that one which a busy series crowds can be shared among all tasks instead.
    """
    n_parts = estimate_partition_count(readings, copies=2)
    part = F.pmod(F.hash(*SERIES, F.to_date("observed_at")), n_parts)
    sizes = dict(readings.groupBy(part).count().collect())
    limit = _CROWDED * sum(sizes.values()) / n_parts
    is_crowded = part.isin([number for number, size in sizes.items() if size > limit])

    usual = _deduplicate_hours_single_shuffle(
        readings.filter(~is_crowded), part, n_parts
    )
    crowded = _deduplicate_hours_two_shuffles(readings.filter(is_crowded))
    return (
        usual.unionByName(crowded)
        .groupBy(*SERIES)
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.count("val").alias("n_values"),
            F.expr("count(hour_start) - count(val) AS n_dropped"),
            F.expr("min(hour_start) FILTER (WHERE val IS NOT NULL) AS first_hour"),
            F.expr("max(hour_start) FILTER (WHERE val IS NOT NULL) AS last_hour"),
            F.min("val").alias("min_val"),
            F.max("val").alias("max_val"),
            F.avg("val").alias("mean_val"),
            F.expr(
                "if(count(val) > 1 AND min(val) = max(val), 0D, stddev_samp(val)) AS stddev_val"
            ),
            F.expr(
                f"""CASE WHEN count(val) = 0 THEN 'empty' WHEN count(val) < {MIN_TRAINING_VALUES} THEN 'short'
                WHEN min(val) = max(val) THEN 'constant' ELSE 'ready' END AS status"""
            ),
        )
    )


def _deduplicate_hours_single_shuffle(
    readings: DataFrame, part: Column, n_parts: int
) -> DataFrame:
    """A row per distinct reading; only the newest of an hour has that ``hour_start`` and a ``val``."""
    dealt = readings.select(
        *SERIES, "observed_at", "reading_id", "val"
    ).repartitionById(n_parts, part)
    in_hour = Window.partitionBy(*HOURLY_KEY, "part").orderBy(
        F.desc("reading_id"), "observed_at", "val"
    )
    ranked = dealt.withColumns(
        {"hour_start": hour_start("observed_at"), "part": part}
    ).withColumns(
        {"place": F.row_number().over(in_hour), "first_copy": F.rank().over(in_hour)}
    )
    gives_value = F.expr(
        "place = 1 AND hour_start IS NOT NULL AND reading_id IS NOT NULL"
    )
    return ranked.filter("place = first_copy").select(
        *SERIES,
        F.when(F.col("place") == 1, F.col("hour_start")).alias("hour_start"),
        F.lit(1).alias("n_readings"),
        # Adding zero turns -0.0 into 0.0, as a grouping does.
        F.when(gives_value, finite_or_null(F.col("val")) + 0.0).alias("val"),
    )


def _deduplicate_hours_two_shuffles(readings: DataFrame) -> DataFrame:
    """A row per hour, and one for a series' undated readings. No task gathers an hour's readings, however many."""
    distinct = (
        repartition_if_small(readings, "reading_id")
        .select("reading_id", *SERIES, "observed_at", "val")
        .distinct()
    )
    return distinct.groupBy(*SERIES, hour_start("observed_at").alias("hour_start")).agg(
        F.count("*").alias("n_readings"),
        finite_or_null(
            F.expr("max_by(val, nvl2(observed_at, reading_id, NULL))")
        ).alias("val"),
    )


def find_gaps(hourly: DataFrame) -> DataFrame:
    """The runs of hours without a value between two values. ``hourly`` still has its missing values."""
    ordered = series_window()
    values = (
        repartition_for_compute(hourly, *SERIES)
        .withColumn("place", F.row_number().over(ordered))
        .filter("val IS NOT NULL")
    )
    neighbours = values.select(
        *HOURLY_KEY,
        F.lag("hour_start").over(ordered).alias("previous_hour"),
        (lag_difference("place") - 1).cast("bigint").alias("n_reported"),
        lag_difference("val").alias("jump"),
    )
    return neighbours.select(
        *SERIES,
        add_hours("previous_hour", F.lit(1)).alias("gap_start"),
        add_hours("hour_start", F.lit(-1)).alias("gap_end"),
        (hours_between("previous_hour", "hour_start") - 1).alias("n_hours"),
        "n_reported",
        "jump",
    ).filter("n_hours > 0")


def autocorrelation(series: DataFrame, max_lag: int = 24) -> DataFrame:
    """The sample autocorrelation of each series (``d`` 0) and of its first differences (``d`` 1).

    Series too short to train on, and sequences that do not vary, give no rows.
    """
    ordered = series_window()
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rise = F.last("val").over(whole) - F.first("val").over(whole)
    means = {
        "mean_0": F.avg("val").over(whole),
        "mean_1": F.try_divide(rise, F.count("*").over(whole) - 1),
    }
    earlier = {
        f"val_{lag}": F.lag("val", lag).over(ordered) for lag in range(max_lag + 2)
    }

    def centred(d: int, lag: int) -> str:
        return f"(val_{lag} - val_{lag + 1} - mean_1)" if d else f"(val_{lag} - mean_0)"

    def sums(d: int) -> str:
        now = centred(d, 0)
        products = ", ".join(
            f"sum({now} * {centred(d, lag)})" for lag in range(max_lag + 1)
        )
        return f"struct({d} AS d, max({now}) - min({now}) AS extent, array({products}) AS products)"

    return (
        repartition_for_compute(series, *SERIES)
        .withColumns(means | earlier)
        .groupBy(*SERIES)
        .agg(
            F.count("*").alias("n"), F.expr(f"array({sums(0)}, {sums(1)}) AS sequences")
        )
        .selectExpr(*SERIES, "n", "inline(sequences)")
        .filter(f"n >= {MIN_TRAINING_VALUES} AND extent > {_FLAT}")
        .selectExpr("*", "posexplode(products) AS (lag, product)")
        .filter("lag > 0 AND product IS NOT NULL")
        .selectExpr(
            *SERIES,
            "d",
            "lag",
            "n - d - lag AS n_pairs",
            "product / products[0] AS acf",
        )
    )
