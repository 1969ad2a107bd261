"""Automatic, non-seasonal ARIMA for any number of series.

The input is one row per series with its values in ``history``. Spark distributes the rows, Arrow passes
the histories to the vectorised fitter in batches, and all other columns stay in the JVM.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from foreglass.functions.order_search import CANDIDATE_TYPE, fit_order, search_orders
from foreglass.functions.unit_root import CRITICAL_VALUE, MAX_DIFFERENCES, adf_statistic
from foreglass.operators.observations import SERIES
from foreglass.operators.series import MIN_TRAINING_VALUES

# Maximum AR and MA orders for the search.
MAX_P = 3
MAX_Q = 3

_HAS_MIN_HISTORY = f"size(history) >= {MIN_TRAINING_VALUES}"
_IS_TRAINABLE = f"{_HAS_MIN_HISTORY} AND array_min(history) < array_max(history)"


def unit_root_tests(histories: DataFrame) -> DataFrame:
    """Compute Dickey-Fuller statistics for each sufficiently long series and its differences, and the implied ``d``."""

    def compute_adf_statistics(series: list[np.ndarray]) -> list[list[float | None]]:
        return [
            [adf_statistic(np.diff(values, d)) for d in range(MAX_DIFFERENCES)]
            for values in series
        ]

    diff_orders = range(MAX_DIFFERENCES)
    when_clauses = " ".join(
        f"WHEN stats[{d}] IS NULL OR stats[{d}] < {CRITICAL_VALUE} THEN {d}"
        for d in diff_orders
    )
    return (
        histories.where(_HAS_MIN_HISTORY)
        .withColumn(
            "stats",
            _apply_batch_udf(compute_adf_statistics, "array<double>", F.col("history")),
        )
        .selectExpr(
            *SERIES,
            "bigint(size(history)) AS n_values",
            *(f"stats[{d}] AS stat_{d}" for d in diff_orders),
            f"CASE {when_clauses} ELSE {MAX_DIFFERENCES} END AS d",
        )
    )


def fit_arima(histories: DataFrame, p: int, d: int, q: int) -> DataFrame:
    """Fit ARIMA(p, d, q) by conditional sum of squares to every non-constant series with enough history.

    The first ``p`` residuals are zero. Inverse roots are bounded by 0.999; ``converged`` is false
    when that constraint is active. An intercept is included unless ``d`` is 2.
    """
    if (
        min(p, q) < 0
        or not 0 <= d <= MAX_DIFFERENCES
        or p + d + q >= MIN_TRAINING_VALUES
    ):
        raise ValueError(f"ARIMA({p}, {d}, {q}) is not an order that can be fitted.")
    fit = _apply_batch_udf(
        lambda series: fit_order(series, p, d, q), CANDIDATE_TYPE, F.col("history")
    )
    fitted_df = histories.where(_IS_TRAINABLE).withColumn("fit", fit)
    return fitted_df.selectExpr(*SERIES, "bigint(size(history)) AS n_values", "fit.*")


def search_candidates(
    histories: DataFrame, max_p: int = MAX_P, max_q: int = MAX_Q
) -> DataFrame:
    """Run the stepwise order search.

    Replaces ``history`` with ``n_values``, ``newest_values``, and the ``candidates`` in evaluation
    order. Short and constant series have no candidates.
    """
    trainable_history = F.when(F.expr(_IS_TRAINABLE), F.col("history"))
    candidates = _apply_batch_udf(
        lambda series: search_orders(series, max_p, max_q),
        f"array<{CANDIDATE_TYPE}>",
        trainable_history,
    )
    return histories.withColumns(
        {
            "n_values": F.expr("bigint(size(history))"),
            "newest_values": F.slice(F.reverse("history"), 1, max_p + MAX_DIFFERENCES),
            "candidates": candidates,
        }
    ).drop("history")


def select_best_models(search_results: DataFrame) -> DataFrame:
    """Select each series' best candidate and return its ``status``, order, coefficients, tail values and residuals.

    The converged candidate with the lowest AIC is selected. ARIMA(1, d, 0) is eligible even when the
    stationarity constraint is active; otherwise a steadily rising series, whose unconstrained fits all
    have a unit root, would be forecast by its mean. Without candidates the status is ``fallback`` and
    the model repeats the last value.
    """
    passthrough_cols = [
        name
        for name in search_results.columns
        if name not in ("candidates", "newest_values")
    ]
    is_eligible = "c.converged OR (c.p = 1 AND c.q = 0 AND c.sse < double('Infinity'))"
    return search_results.selectExpr(
        "*", f"{_lowest_aic_sql(is_eligible)} AS best"
    ).selectExpr(
        *passthrough_cols,
        "nvl2(best, 'fitted', 'fallback') AS status",
        "coalesce(best.p, 0) AS p",
        "coalesce(best.d, 1) AS d",
        "coalesce(best.q, 0) AS q",
        "coalesce(best.intercept, 0D) AS intercept",
        "coalesce(best.ar, array()) AS ar",
        "coalesce(best.ma, array()) AS ma",
        "best.sigma2",
        "slice(newest_values, 1, coalesce(best.p + best.d, 1)) AS tail_values",
        "coalesce(best.tail_residuals, array()) AS tail_residuals",
    )


def auto_arima(
    histories: DataFrame, max_p: int = MAX_P, max_q: int = MAX_Q
) -> DataFrame:
    """Select and fit a model for every series."""
    return select_best_models(search_candidates(histories, max_p, max_q))


def explode_candidates(search_results: DataFrame) -> DataFrame:
    """Return the search log with one row per series and ``attempt``, including failed fits."""
    exploded_df = search_results.select(*SERIES, F.posexplode("candidates"))
    return exploded_df.selectExpr(*SERIES, "pos + 1 AS attempt", "col.*").drop(
        "tail_residuals"
    )


def candidate_grid(
    search_results: DataFrame, max_p: int = MAX_P, max_q: int = MAX_Q
) -> DataFrame:
    """Expand the search results to the full (p, q) grid. Untried and failed orders have null coefficients and AIC."""
    orders = ", ".join(
        f"struct({p} AS p, {q} AS q)"
        for p in range(max_p + 1)
        for q in range(max_q + 1)
    )
    return (
        search_results.where("candidates IS NOT NULL")
        .selectExpr(
            *SERIES,
            "candidates",
            "transform(candidates, c -> struct(c.p AS p, c.q AS q)) AS tried",
            f"{_lowest_aic_sql('c.converged')} AS best",
        )
        .selectExpr("*", f"inline(array({orders}))")
        .selectExpr(
            "*", "nullif(int(array_position(tried, struct(p, q))), 0) AS attempt"
        )
        .selectExpr(
            "*",
            "if(candidates[attempt - 1].converged, candidates[attempt - 1], NULL) AS fit",
        )
        .selectExpr(
            *SERIES,
            "p",
            "q",
            "candidates[0].d AS d",
            "attempt",
            "fit.intercept",
            "fit.ar",
            "fit.ma",
            "fit.aic",
            "p <=> best.p AND q <=> best.q AS chosen",
        )
    )


def _lowest_aic_sql(predicate: str) -> str:
    sortable_candidates = f"transform(filter(candidates, c -> {predicate}), c -> struct(c.aic, c.p, c.q, c AS candidate))"
    return f"array_min({sortable_candidates}).candidate"


def _apply_batch_udf(batch_func, result_type: str, history: Column) -> Column:
    """Call ``batch_func`` once per Arrow batch with its non-null histories as NumPy arrays."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(histories: pa.Array) -> pa.Array:
        results = iter(
            batch_func([row.values.to_numpy() for row in histories if row.is_valid])
        )
        return pa.array(
            [next(results) if row.is_valid else None for row in histories], arrow_type
        )

    # The UDF is deterministic, but marking it nondeterministic stops Spark from duplicating it in filters.
    return F.arrow_udf(apply, spark_type).asNondeterministic()(history)
