"""Generate point forecasts from model rows and build the documents used to serve them.

Values keep their input units and are never clamped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foreglass.functions.clock import add_hours, format_hour, hours_between
from foreglass.functions.equation import forecast_path, forecast_after_gap
from foreglass.functions.numbers import is_finite
from foreglass.functions.reuse import evaluate_once
from foreglass.operators.observations import (
    SERIES,
    is_paired_measure,
    latest_value_per_measure,
)
from foreglass.runtime import repartition_for_compute

# Supported forecast horizons, in hours.
HORIZONS = (24, 48, 72)
LONGEST_HORIZON = max(HORIZONS)


def forecast(
    models: DataFrame, periods: int, origin: Column | None = None
) -> DataFrame:
    """Explode each model into one row per 1-based ``step``, with ``forecast`` and ``forecast_at``.

    Step 1 is the hour after the model's ``last_hour``, unless ``origin`` overrides its timestamp.
    """
    first_hour = add_hours("last_hour", F.lit(1)) if origin is None else origin
    steps = models.select(
        "*", F.posexplode(forecast_path(periods)).alias("step", "forecast")
    )
    return steps.withColumns(
        {"forecast_at": add_hours(first_hour, "step"), "step": F.expr("step + 1")}
    )


def prediction_intervals(models: DataFrame, periods: int, z: float = 1.96) -> DataFrame:
    """Compute each step's ``std_error`` and a prediction interval of ``z`` standard errors around its forecast.

    Both are null unless ``sigma2`` is finite and non-negative. Standard errors come from the impulse response,
    computed by forecasting from a unit shock with no other history.
    """
    impulse_models = models.withColumn("path", forecast_path(periods)).withColumns(
        {
            "intercept": F.lit(0.0),
            "tail_values": F.expr("array_prepend(array_repeat(0D, size(ar) + d), 1D)"),
            "tail_residuals": F.expr("array_prepend(array_repeat(0D, size(ma)), 1D)"),
        }
    )
    cumulative_squares = F.aggregate(
        forecast_path(periods),
        F.lit([1.0]),
        lambda acc, weight: F.array_prepend(acc, acc[0] + weight * weight),
    )
    variance = F.when(is_finite("sigma2") & (F.col("sigma2") >= 0), F.col("sigma2"))
    std_errors = F.transform(
        F.reverse(cumulative_squares), lambda total: F.sqrt(variance * total)
    )
    paths = impulse_models.select(
        *SERIES,
        "model_id",
        "last_hour",
        "path",
        evaluate_once(std_errors).alias("errors"),
    )
    return paths.selectExpr("*", "posexplode(path) AS (i, forecast)").select(
        *SERIES,
        "model_id",
        F.expr("i + 1 AS step"),
        add_hours("last_hour", F.expr("i + 1")).alias("forecast_at"),
        F.expr("errors[i] AS std_error"),
        F.expr(f"forecast - {z}D * errors[i] AS lower_bound"),
        F.expr(f"forecast + {z}D * errors[i] AS upper_bound"),
    )


def pair_by_step(models: DataFrame, periods: int) -> DataFrame:
    """Return ``temp`` and ``hum`` forecast arrays, aligned by step, for each city that has both models."""
    by_city = repartition_for_compute(models.filter(is_paired_measure()), "city")
    return _pivot_forecasts(by_city, forecast_path(periods), ["city"])


def pair_by_hour(models: DataFrame, periods: int) -> DataFrame:
    """Like ``pair_by_step``, but align by timestamp, rolling the lagging model forward over the gap.

    Both arrays start at ``first_hour``, one hour after the later of the two ``last_hour`` values.
    """
    max_last_hour = F.max("last_hour").over(Window.partitionBy("city"))
    by_city = repartition_for_compute(
        models.filter(is_paired_measure()), "city"
    ).withColumn("ends", max_last_hour)
    models_with_gap = by_city.withColumns(
        {
            "behind": hours_between("last_hour", "ends"),
            "first_hour": add_hours("ends", F.lit(1)),
        }
    )
    return _pivot_forecasts(
        models_with_gap, forecast_after_gap(periods, "behind"), ["city", "first_hour"]
    )


def prediction_list(first_hour: Column | str) -> Column:
    """Build a document's prediction array by zipping ``temp`` and ``hum`` with formatted hourly timestamps."""
    return F.transform(
        F.arrays_zip("temp", "hum"),
        lambda pair, i: F.struct(
            format_hour(add_hours(first_hour, i)).alias("hour"),
            pair.temp.alias("temp"),
            pair.hum.alias("hum"),
        ),
    )


def with_horizons(df: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Explode each row into one row per horizon, stored in ``periods``."""
    return df.withColumn("periods", F.explode(F.lit(list(horizons))))


def horizon_documents(
    paired: DataFrame, first_hour: Column, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Build one document per city and horizon by truncating the city's paired forecast."""
    documents = with_horizons(
        paired.withColumn("prediction", prediction_list(first_hour)), horizons
    )
    return documents.selectExpr(
        "city", "periods", "slice(prediction, 1, periods) AS prediction"
    )


def expected_documents(
    models: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return the ``city`` and ``periods`` of every expected document. Assumes one model per series."""
    cities = (
        models.filter(is_paired_measure()).groupBy("city").count().filter("count = 2")
    )
    return with_horizons(cities.select("city"), horizons)


def explode_document_steps(documents: DataFrame) -> DataFrame:
    """Explode documents into one row per 1-based ``step``, with ``hour``, ``temp`` and ``hum``."""
    other_cols = [name for name in documents.columns if name != "prediction"]
    return documents.select(*other_cols, F.posexplode("prediction")).selectExpr(
        *other_cols, "pos + 1 AS step", "col.*"
    )


class ReleaseValidationError(Exception):
    """Raised when written documents fail validation before publishing."""


def validate_documents(documents: DataFrame, expected: DataFrame) -> None:
    """Raise unless every key and ``periods`` in ``expected`` matches a document with a non-null prediction."""
    valid_documents = documents.filter("prediction IS NOT NULL")
    n_failed = expected.join(valid_documents, expected.columns, "left_anti").count()
    if n_failed:
        raise ReleaseValidationError(
            f"{n_failed} documents are absent, or lack a prediction or the periods asked for."
        )


def _pivot_forecasts(models: DataFrame, path: Column, keys: list[str]) -> DataFrame:
    paths = models.select(*keys, "measure", evaluate_once(path).alias("path"))
    paired = paths.groupBy(*keys).agg(*latest_value_per_measure("path", F.lit(0)))
    return paired.filter("temp IS NOT NULL AND hum IS NOT NULL")
