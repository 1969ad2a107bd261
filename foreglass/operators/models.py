"""Validation, staleness checks and incremental updates for stored ARIMA models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreglass.functions.clock import add_hours, hours_between
from foreglass.functions.equation import (
    EQUATION_COLUMNS,
    update_model_state,
    model_validation_error,
)
from foreglass.operators.joins import lookup_join
from foreglass.operators.observations import SERIES
from foreglass.operators.ordering import latest_per_key
from foreglass.operators.series import collect_histories

MODEL_COLUMNS = [
    "model_id",
    *SERIES,
    "trained_at",
    "last_hour",
    *EQUATION_COLUMNS,
    "sigma2",
    "replaces",
]


def filter_valid_models(models: DataFrame) -> DataFrame:
    """Return the models that pass validation and can be used for forecasting."""
    return models.filter(model_validation_error().isNull())


def broken_models(models: DataFrame) -> DataFrame:
    """Return the models that fail validation, with the error in ``reason``."""
    return models.withColumn("reason", model_validation_error()).filter(
        "reason IS NOT NULL"
    )


def get_latest_valid_models(models: DataFrame) -> DataFrame:
    """Return the latest valid model for each series, ignoring any newer invalid ones."""
    return latest_per_key(filter_valid_models(models), SERIES, ["model_id"])


def reconcile_models(cached: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest valid model for each series across the cache and a model store.

    A stored model ranks just above the one it ``replaces``, so only a newer cached model supersedes it.
    """
    combined = cached.withColumn("is_stored", F.lit(False)).unionByName(
        stored.withColumn("is_stored", F.lit(True))
    )
    ranked = filter_valid_models(combined).withColumn(
        "rank", F.coalesce("replaces", "model_id")
    )
    return latest_per_key(ranked, SERIES, ["rank", "is_stored"]).drop(
        "rank", "is_stored"
    )


def model_inventory(models: DataFrame) -> DataFrame:
    """Return one row per series in ``models`` with its latest valid model (null if none) and version counts."""
    model_struct = F.struct(*(name for name in models.columns if name not in SERIES))
    return (
        models.withColumn("defect", model_validation_error())
        .groupBy(*SERIES)
        .agg(
            F.max_by(model_struct, F.expr("if(defect IS NULL, model_id, NULL)")).alias(
                "model"
            ),
            F.count("*").alias("n_versions"),
            F.count("defect").alias("n_broken"),
        )
        .select(*SERIES, "model.*", "n_versions", "n_broken")
    )


def trim_tails(models: DataFrame) -> DataFrame:
    """Truncate the tail arrays to the lags that the ARIMA equation uses."""
    return models.withColumns(
        {
            "tail_values": F.expr("slice(tail_values, 1, size(ar) + d)"),
            "tail_residuals": F.expr("slice(tail_residuals, 1, size(ma))"),
        }
    )


def as_stored_models(fitted: DataFrame, trained_at: Column) -> DataFrame:
    """Add the id and metadata needed to store newly fitted models, without depending on the system clock.

    The ids are negative, so they never collide with ids in the cache and rank below any model added to it
    later. ``replaces`` is initially null; see ``reconcile_models``.
    """
    model_id = F.xxhash64(*SERIES, "last_hour", *EQUATION_COLUMNS).bitwiseOR(
        F.lit(-(2**63))
    )
    return fitted.withColumns(
        {
            "model_id": model_id,
            "trained_at": trained_at,
            "replaces": F.lit(None).cast("bigint"),
        }
    )


def end_of_last_hour() -> Column:
    """Return the end of ``last_hour``, the earliest time a model could have been fitted to the series."""
    return add_hours("last_hour", F.lit(1))


def filter_without_model(rows: DataFrame, current_models: DataFrame) -> DataFrame:
    """Return the rows whose series has no model in ``current_models``."""
    return lookup_join(rows, current_models.select(*SERIES), SERIES, "left_anti")


def union_stored_and_fitted(stored: DataFrame, fitted: DataFrame) -> DataFrame:
    """Union stored and newly fitted models, setting ``origin`` to stored, trained or fallback."""
    new_models = fitted.selectExpr(
        *MODEL_COLUMNS, "if(status = 'fitted', 'trained', status) AS origin"
    )
    return stored.selectExpr(*MODEL_COLUMNS, "'stored' AS origin").unionByName(
        new_models
    )


def get_new_histories(models: DataFrame, series: DataFrame) -> DataFrame:
    """Collect each series' ``history`` after its model's ``last_hour``, omitting series with no new values."""
    new_values = series.join(models.select(*SERIES, "last_hour"), SERIES).filter(
        "hour_start > last_hour"
    )
    return collect_histories(new_values.drop("last_hour"))


def advance_models(models: DataFrame, series: DataFrame) -> DataFrame:
    """Update each model's state with the observations after its ``last_hour``, without refitting coefficients.

    Advances the tail arrays and ``last_hour``. ``n_new`` is the number of observations applied, and
    ``rmse`` is their one-step-ahead root mean squared error.
    """
    new_histories = get_new_histories(models, series).withColumnRenamed(
        "last_hour", "fed_until"
    )
    joined = models.join(new_histories, SERIES, "left").withColumns(
        {
            "last_hour": F.coalesce("fed_until", "last_hour"),
            "history": F.expr("coalesce(history, array())"),
        }
    )
    return apply_observations(joined, "history").drop("fed_until", "history")


def apply_observations(models: DataFrame, observations_col: str) -> DataFrame:
    """Update each model's tails from the array in ``observations_col``, and add ``n_new`` and ``rmse``."""
    return (
        models.withColumn("fed", update_model_state(observations_col))
        .withColumns(
            {
                "tail_values": F.col("fed.tail_values"),
                "tail_residuals": F.col("fed.tail_residuals"),
                "n_new": F.size(observations_col).cast("bigint"),
                "rmse": F.sqrt(F.try_divide("fed.sse", F.size(observations_col))),
            }
        )
        .drop("fed")
    )


def model_coverage(models: DataFrame, series: DataFrame, stale_after: int) -> DataFrame:
    """Report the status of each series' current model relative to its data. ``stale_after`` is in hours."""
    series_stats = series.groupBy(*SERIES).agg(
        F.count("*").alias("n_values"), F.max("hour_start").alias("data_until")
    )
    status_expr = f"""CASE WHEN n_values IS NULL THEN 'orphan' WHEN n_versions IS NULL THEN 'missing'
        WHEN model_id IS NULL THEN 'broken' WHEN hours_behind > {stale_after} THEN 'stale' ELSE 'current' END"""
    return (
        series_stats.join(model_inventory(models), SERIES, "full")
        .withColumn("hours_behind", hours_between("last_hour", "data_until"))
        .selectExpr(
            *SERIES,
            "model_id",
            "zeroifnull(n_values) AS n_values",
            "hours_behind",
            f"{status_expr} AS status",
        )
    )
