"""Least-squares autoregression, implemented entirely with Spark aggregates and expressions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foreglass.functions.clock import day_start, hours_between
from foreglass.operators.observations import SERIES
from foreglass.operators.series import (
    MIN_TRAINING_VALUES,
    lag_difference,
    series_window,
)
from foreglass.runtime import repartition_for_compute

SERIES_DAY = [*SERIES, "day"]
DAY_SUMMARY_SCHEMA = """city string, measure string, day date, n_values bigint, last_hour timestamp_ntz,
    first_val double, last_val double, mean_x double, mean_y double, sxx double, sxy double,
    min_x double, max_x double"""

_COLLINEARITY_TOLERANCE = 1e-12
_ROUNDING_TOLERANCE = 1e-14


def fit_autoregression(series: DataFrame, p: int, d: int) -> DataFrame:
    """Fit ARIMA(p, d, 0) with an intercept to every series.

    One aggregation computes the covariances of each differenced value with its lags, and Gauss-Jordan
    elimination over those columns solves for the coefficients. ``status`` is ``short``, ``singular`` or
    ``fitted``; only fitted series have coefficients.
    """
    if p < 0 or d < 0:
        raise ValueError(f"An order cannot be negative: p={p}, d={d}.")
    diff_df = repartition_for_compute(series, *SERIES).withColumn("w", F.col("val"))
    for _ in range(d):
        diff_df = diff_df.withColumn("w", lag_difference("w"))
    lags = range(1, p + 1)
    terms = [*lags, 0]
    lagged_df = diff_df.withColumns(
        {
            f"{x}_{i}": F.lag(x, i).over(series_window())
            for i in terms
            for x in ("w", "val")
        }
    )

    complete_lags_filter = f"FILTER (WHERE w_{p} IS NOT NULL)"
    moments = lagged_df.groupBy(*SERIES).agg(
        F.count("*").alias("n_values"),
        F.max("hour_start").alias("last_hour"),
        F.max_by("val", "hour_start").alias("last_val"),
        *(F.expr(f"avg(w_{i}) {complete_lags_filter} AS mean_{i}") for i in terms),
        *(
            F.expr(
                f"covar_pop(w_{min(i, j)}, w_{max(i, j)}) {complete_lags_filter} AS s_{i}_{j}"
            )
            for i in terms
            for j in terms
        ),
        *(
            F.expr(f"pow({_ROUNDING_TOLERANCE} * max(abs(val_{k})), 2) AS noise_{k}")
            for k in lags
        ),
    )
    solved_df = moments.withColumns(
        {
            f"floor_{k}": F.expr(f"{_COLLINEARITY_TOLERANCE} * s_{k}_{k} + noise_{k}")
            for k in lags
        }
    )
    for k in lags:
        # A near-zero pivot becomes null, which propagates to everything that depends on the solution.
        pivot = f"if(s_{k}_{k} > floor_{k}, s_{k}_{k}, NULL)"
        updates = {}
        for j in terms[k:]:
            updates |= {
                f"s_{i}_{j}": F.expr(f"s_{i}_{j} - s_{i}_{k} * (s_{k}_{j} / {pivot})")
                for i in terms
            }
            updates[f"s_{k}_{j}"] = F.expr(f"s_{k}_{j} / {pivot}")
        solved_df = solved_df.withColumns(updates)

    status = f"""CASE WHEN n_values < {MIN_TRAINING_VALUES} THEN 'short'
        WHEN s_0_0 IS NULL THEN 'singular' ELSE 'fitted' END"""
    result_exprs = {
        "intercept": " - ".join(["mean_0", *(f"s_{i}_0 * mean_{i}" for i in lags)]),
        **{f"ar_{i}": f"s_{i}_0" for i in lags},
        "sigma2": "greatest(s_0_0, 0D)",
    }
    return solved_df.withColumn("status", F.expr(status)).selectExpr(
        *SERIES,
        "n_values",
        "last_hour",
        "last_val",
        "status",
        *(
            f"if(status = 'fitted', {expr}, NULL) AS {name}"
            for name, expr in result_exprs.items()
        ),
    )


def baseline_models(series: DataFrame) -> DataFrame:
    """Return each series' baseline as an ARIMA(1, 0, 0) model row, falling back to a naive last-value forecast."""
    return fit_autoregression(series, p=1, d=0).selectExpr(
        *SERIES,
        "last_hour",
        "0 AS d",
        "coalesce(intercept, 0D) AS intercept",
        "array(coalesce(ar_1, 1D)) AS ar",
        "cast(array() AS array<double>) AS ma",
        "sigma2",
        "array(last_val) AS tail_values",
        "cast(array() AS array<double>) AS tail_residuals",
    )


def summarise_pairs_by_day(series: DataFrame) -> DataFrame:
    """Aggregate each series by day into sufficient statistics for regressing value ``y`` on previous value ``x``.

    Summaries are mergeable, so a late correction only requires recomputing one day, and the fits at
    every midnight are computed in one pass. ``hours`` lists the day's values, 24 at most.
    """
    intraday_window = Window.partitionBy(*SERIES_DAY).orderBy("hour_start")
    pairs = series.withColumn("day", F.to_date("hour_start")).withColumn(
        "x", F.lag("val").over(intraday_window)
    )
    return pairs.groupBy(*SERIES_DAY).agg(
        F.count("*").alias("n_values"),
        F.max("hour_start").alias("last_hour"),
        F.min_by("val", "hour_start").alias("first_val"),
        F.max_by("val", "hour_start").alias("last_val"),
        F.regr_avgx("val", "x").alias("mean_x"),
        F.regr_avgy("val", "x").alias("mean_y"),
        F.regr_sxx("val", "x").alias("sxx"),
        F.regr_sxy("val", "x").alias("sxy"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
        F.collect_list(F.struct("hour_start", "val")).alias("hours"),
    )


def fit_cumulative_baselines(day_summaries: DataFrame) -> DataFrame:
    """Add to each day summary the baseline ``value = intercept + ar_1 * previous`` fitted through that day.

    ``n_so_far`` is the cumulative value count. With too few values, or constant lagged values, the model
    falls back to a naive last-value forecast. Central moments are merged (Chan, Golub and LeVeque,
    1983), so series with a large mean, such as air pressure, lose no precision.
    """
    lagged_df = day_summaries.withColumn(
        "eve", F.lag("last_val").over(Window.partitionBy(*SERIES).orderBy("day"))
    )
    # Each day adds two blocks of pairs: the single pair spanning midnight, then the intraday pairs.
    blocks = lagged_df.selectExpr(
        "*",
        """stack(2,
             0, nvl2(eve, 1L, 0L), eve, first_val, 0D, 0D, eve, eve,
             1, n_values - 1, mean_x, mean_y, sxx, sxy, min_x, max_x
           ) AS (block, n, x, y, xx, xy, low, high)""",
    )
    block_window = Window.partitionBy(*SERIES).orderBy("day", "block")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    preceding_aggs = {
        "n_before": "sum(n)",
        "x_before": "sum(n * x)",
        "y_before": "sum(n * y)",
    }
    weighted_delta_x = (
        "n * n_before / nullif(n + n_before, 0) * (x - x_before / nullif(n_before, 0))"
    )
    cumulative_aggs = {
        "n_pairs": "sum(n)",
        "sum_x": "sum(n * x)",
        "sum_y": "sum(n * y)",
        "all_xx": f"sum(xx + zeroifnull({weighted_delta_x} * (x - x_before / nullif(n_before, 0))))",
        "all_xy": f"sum(xy + zeroifnull({weighted_delta_x} * (y - y_before / nullif(n_before, 0))))",
        "lowest": "min(low)",
        "highest": "max(high)",
    }
    is_trainable = (
        f"n_pairs + 1 >= {MIN_TRAINING_VALUES} AND lowest < highest AND all_xx > 0"
    )
    return (
        blocks.withColumns(
            {
                name: F.expr(expr).over(preceding_window)
                for name, expr in preceding_aggs.items()
            }
        )
        .withColumns(
            {
                name: F.expr(expr).over(cumulative_window)
                for name, expr in cumulative_aggs.items()
            }
        )
        .filter("block = 1")
        .selectExpr(
            *day_summaries.columns,
            "n_pairs + 1 AS n_so_far",
            f"if({is_trainable}, (sum_y - all_xy / all_xx * sum_x) / n_pairs, 0D) AS intercept",
            f"if({is_trainable}, all_xy / all_xx, 1D) AS ar_1",
        )
    )


def fit_baseline_from_summaries(day_summaries: DataFrame) -> DataFrame:
    """Fit the baseline on the full history of each series, using its day summaries."""
    next_day = F.lead("day").over(Window.partitionBy(*SERIES).orderBy("day"))
    latest_fits = (
        fit_cumulative_baselines(day_summaries)
        .withColumn("next_day", next_day)
        .filter("next_day IS NULL")
    )
    return latest_fits.selectExpr(
        *SERIES, "n_so_far AS n_values", "last_hour", "last_val", "intercept", "ar_1"
    )


def backtest_baseline(day_summaries: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Refit the baseline at every midnight and compute its MAE and the naive forecast's MAE over each horizon."""
    daily_window = Window.partitionBy(*SERIES).orderBy(F.unix_date("day"))
    previous_fit = F.lag(
        F.struct("n_so_far", "last_hour", "last_val", "intercept", "ar_1")
    ).over(daily_window)
    actuals = F.collect_list("hours").over(
        daily_window.rangeBetween(0, (max(horizons) - 1) // 24)
    )
    origins = fit_cumulative_baselines(day_summaries).select(
        *SERIES,
        day_start("day").alias("origin"),
        previous_fit.alias("known"),
        actuals.alias("upcoming"),
    )
    # The k-step forecast is the last value plus the one-step change times 1 + ar_1 + ... + ar_1^(k-1).
    geometric_sum = """CASE WHEN ar_1 = 1 THEN k
        WHEN ar_1 > 0.5 THEN expm1(k * log1p(ar_1 - 1)) / (ar_1 - 1)
        ELSE (pow(ar_1, k) - 1) / (ar_1 - 1) END"""
    errors = (
        origins.filter(f"known.n_so_far >= {MIN_TRAINING_VALUES}")
        .selectExpr(*SERIES, "origin", "known.*", "inline(flatten(upcoming))")
        .withColumn("k", hours_between("last_hour", "hour_start"))
        .withColumn("lead_hours", hours_between("origin", "hour_start"))
        .selectExpr(
            *SERIES,
            "origin",
            "lead_hours",
            f"abs(last_val + (intercept + (ar_1 - 1) * last_val) * {geometric_sum} - val) AS miss",
            "abs(last_val - val) AS naive_miss",
        )
    )
    return (
        errors.withColumn("periods", F.explode(F.lit(list(horizons))))
        .filter("lead_hours < periods")
        .groupBy(*SERIES, "origin", "periods")
        .agg(
            F.expr("int(count(*)) AS n_hours"),
            F.avg("miss").alias("mae"),
            F.avg("naive_miss").alias("naive_mae"),
        )
    )
