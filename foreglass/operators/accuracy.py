"""Forecast accuracy metrics, computed against observed values.

Hourly forecasts are exploded from far fewer rows, so Spark underestimates their size. Both sides of
these joins grow with the data, and the merge hints prevent a broadcast based on that estimate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreglass.functions.clock import hour_start
from foreglass.operators.arima import auto_arima
from foreglass.operators.forecasts import forecast, with_horizons
from foreglass.operators.joins import lookup_join
from foreglass.operators.observations import HOURLY_KEY, PAIRED_MEASURES, SERIES
from foreglass.operators.ordering import latest_per_key
from foreglass.operators.series import MIN_TRAINING_VALUES


def model_errors(
    models: DataFrame, series: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Compute bias, MAE and RMSE for each complete model over each horizon."""
    forecasts = forecast(models, max(horizons)).selectExpr(
        "model_id", *SERIES, "forecast_at AS hour_start", "step", "forecast"
    )
    return (
        with_horizons(
            lookup_join(forecasts, series.hint("merge"), HOURLY_KEY, "left"), horizons
        )
        .filter("step <= periods")
        .groupBy("model_id", *SERIES, "periods")
        .agg(F.expr("int(count(val)) AS n_hours"), *_error_metrics())
    )


def provider_errors(entries: DataFrame, series: DataFrame) -> DataFrame:
    """Compute bias, MAE and RMSE of the provider's forecasts, by lead time in calendar days."""
    forecasts = _unpivot_future_forecasts(entries).select(
        *SERIES,
        hour_start("forecast_at").alias("hour_start"),
        F.datediff("forecast_at", "fetched_at").alias("lead_days"),
        "forecast",
    )
    joined_df = lookup_join(forecasts, series.hint("merge"), HOURLY_KEY)
    return joined_df.groupBy(*SERIES, "lead_days").agg(
        F.count("*").alias("n_pairs"), *_error_metrics()
    )


def compare_with_provider(
    models: DataFrame, entries: DataFrame, series: DataFrame, periods: int
) -> DataFrame:
    """Compare each series' model with the provider's latest forecast, over the hours that both cover."""
    order_cols = ["fetched_at", "response_id", "entry_no"]
    provider_forecasts = _unpivot_future_forecasts(entries).selectExpr(
        *SERIES, "forecast_at AS hour_start", "forecast AS provided", *order_cols
    )
    model_forecasts = forecast(models, periods).selectExpr(
        *SERIES, "forecast_at AS hour_start", "forecast"
    )
    return (
        model_forecasts.join(
            latest_per_key(provider_forecasts, HOURLY_KEY, order_cols).hint("merge"),
            HOURLY_KEY,
        )
        .join(series.hint("merge"), HOURLY_KEY)
        .groupBy(*SERIES)
        .agg(
            F.expr("int(count(*)) AS n_hours"),
            F.expr("avg(abs(forecast - val)) AS model_mae"),
            F.expr("avg(abs(provided - val)) AS provider_mae"),
            F.expr("avg(abs(forecast - provided)) AS mean_gap"),
        )
    )


def backtest_auto_arima(histories: DataFrame, periods: int) -> DataFrame:
    """Hold out the last ``periods`` values of each series, train on the rest and forecast the holdout."""
    split_df = histories.filter(
        f"size(history) >= {MIN_TRAINING_VALUES + periods}"
    ).withColumns(
        {
            "held_out": F.slice("history", -periods, periods),
            "naive": F.try_element_at("history", F.lit(-periods - 1)),
            "history": F.expr(
                f"slice(history, 1, greatest(size(history) - {periods}, 0))"
            ),
        }
    )
    return forecast(auto_arima(split_df), periods).selectExpr(
        *SERIES, "step", "held_out[step - 1] AS actual", "naive", "forecast"
    )


def _unpivot_future_forecasts(entries: DataFrame) -> DataFrame:
    measures = ", ".join(
        f"'{measure}', {column}" for column, measure in PAIRED_MEASURES.items()
    )
    return (
        entries.filter("forecast_at > fetched_at")
        .selectExpr(
            "*", f"stack({len(PAIRED_MEASURES)}, {measures}) AS (measure, forecast)"
        )
        .filter("forecast IS NOT NULL")
    )


def _error_metrics() -> list[Column]:
    return [
        F.expr("avg(forecast - val) AS bias"),
        F.expr("avg(abs(forecast - val)) AS mae"),
        F.expr("sqrt(avg((forecast - val) * (forecast - val))) AS rmse"),
    ]
