"""Observation history views and data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreglass.functions.clock import hour_start, time_literal
from foreglass.functions.numbers import is_finite
from foreglass.operators import series
from foreglass.operators.observations import (
    SERIES,
    align_readings,
    get_latest_hourly_readings,
    summarise_days,
)
from foreglass.sources.tables import read_table

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error of percentile_approx is 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Distinct counts are exact up to 2 ** 14 and then have a standard error of 0.8%.
_SKETCH_BITS = 14


def align_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align temperature and humidity by city and hour, keeping hours that have only one measure."""
    return align_readings(read_table(spark, data_dir, "readings"))


def daily_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the history by city and day, weighting hours equally regardless of reporting frequency."""
    return summarise_days(align_measures(spark, data_dir))


def clean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model-ready hourly series with missing values dropped and first and second differences added."""
    return series.with_differences(observed_series(spark, data_dir))


def observed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value for each city, measure and hour, with missing values dropped."""
    return series.hourly_series(read_table(spark, data_dir, "readings"))


def read_series_since(data_dir: str, df: DataFrame, time_column: str) -> DataFrame:
    """Read the observed series starting at the earliest hour in ``time_column``, pushing the filter to the scan."""
    (earliest,) = df.selectExpr(f"string(min({time_column}))").first()
    readings = read_table(df.sparkSession, data_dir, "readings")
    return series.hourly_series(
        readings.filter(F.col("observed_at") >= hour_start(time_literal(earliest)))
    )


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' size and range, and whether it is empty, short, constant or ready for training."""
    return series.profile_series(read_table(spark, data_dir, "readings"))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps that dropping missing values hides from the models, with the change in value across each."""
    return series.find_gaps(
        get_latest_hourly_readings(read_table(spark, data_dir, "readings"))
    )


def series_autocorrelation(
    spark: SparkSession, data_dir: str, max_lag: int = 24
) -> DataFrame:
    """Compute each series' autocorrelation to guide ARIMA order selection and reveal unmodelled daily seasonality."""
    return series.autocorrelation(observed_series(spark, data_dir), max_lag)


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each series' raw readings to detect faulty sensors before training."""
    readings = read_table(spark, data_dir, "readings").filter(is_finite("val"))
    quantiles = F.percentile_approx(
        "val", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return readings.groupBy(*SERIES).agg(
        F.count("*").alias("n_values"),
        *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
    )


def approx_delivery_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cities and city-hours per delivery day and measure, as a cheap completeness check.

    A theta sketch keeps the smallest hashes, so it is unaffected by duplicates and row order.
    """
    readings = read_table(spark, data_dir, "readings")
    has_value = F.col("observed_at").isNotNull() & is_finite("val")
    sketch_keys = {
        "n_cities": F.xxhash64("city"),
        "n_city_hours": F.when(
            has_value,
            F.xxhash64("city", F.to_date("observed_at"), F.hour("observed_at")),
        ),
    }
    return readings.groupBy(
        F.to_date("delivered_at").alias("delivery_day"), "measure"
    ).agg(
        F.count("*").alias("n_rows"),
        *(
            F.theta_sketch_estimate(F.theta_sketch_agg(key, _SKETCH_BITS)).alias(name)
            for name, key in sketch_keys.items()
        ),
    )
