"""The ARIMA equation, implemented as expressions over the columns of a model row.

Let ``w`` be the series differenced ``d`` times and ``e`` the residuals, with hourly time steps::

    w[t] = intercept + sum(ar[i] * w[t-i]) + sum(ma[j] * e[t-j]) + e[t]

``ar`` and ``ma`` start at lag 1. ``tail_values`` (not differenced) and ``tail_residuals`` are ordered
newest first and contain all the history the equation needs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EQUATION_COLUMNS = ("d", "intercept", "ar", "ma", "tail_values", "tail_residuals")

_FORECAST_CHUNK_SIZE = 8
# Beyond this many hours, matrix exponentiation by squaring is cheaper than iterating hour by hour.
_MAX_ITERATIVE_GAP = 1024


def model_validation_error() -> Column:
    """Return the first validation error that prevents forecasting, or null if the model is valid."""
    return F.expr("""CASE
          WHEN minute(last_hour) <> 0 OR extract(SECOND FROM last_hour) <> 0 THEN 'off_the_hour'
          WHEN d IS NULL OR d NOT BETWEEN 0 AND 2 THEN 'bad_differencing_order'
          WHEN ar IS NULL OR ma IS NULL OR tail_values IS NULL OR tail_residuals IS NULL THEN 'missing_list'
          WHEN exists(concat(array(intercept), ar, ma, tail_values, tail_residuals),
                      x -> x IS NULL OR abs(x) >= double('Infinity')) THEN 'not_finite'
          WHEN size(tail_values) < size(ar) + d OR size(tail_residuals) < size(ma) THEN 'short_tail'
        END""")


def forecast_path(periods: int, gap_col: str = "0") -> Column:
    """Return the next ``periods`` point forecasts in chronological order, assuming zero future errors.

    ``gap_col`` holds the number of hours to advance first. Spark copies an array to extend it, so the
    forecasts are computed in small chunks that carry only the tail, and the result is extended once per chunk.
    """
    if periods < 1:
        raise ValueError(f"A forecast needs at least one period, not {periods}.")
    last_step = f"int({gap_col}) + {periods - 1}"
    chunk_forecasts = f"""aggregate(
        sequence(start, least(start + {_FORECAST_CHUNK_SIZE - 1}, {last_step})),
        slice(so_far, 1, size(ar) + d),
        (known, k) -> array_prepend(known, {_one_step_forecast_sql("known", "if(j >= k, tail_residuals[j - k], 0D)")}))"""
    return F.expr(f"""aggregate(
              sequence(0, {last_step}, {_FORECAST_CHUNK_SIZE}),
              tail_values,
              (so_far, start) -> concat({chunk_forecasts}, slice(so_far, size(ar) + d + 1, {periods})),
              so_far -> reverse(slice(so_far, 1, {periods})))""")


def forecast_after_gap(periods: int, gap_col: str) -> Column:
    """Compute ``forecast_path`` after skipping the number of hours in ``gap_col``, in O(log gap) time."""
    transition_matrix = _transition_matrix_sql()
    initial_state = _initial_state_sql()
    squared_matrix = f"transform(so_far.power, r -> transform(r, (_, c) -> {_dot_product_sql('r', 'transform(so_far.power, o -> o[c])')}))"
    next_state = (
        f"transform(so_far.power, r -> {_dot_product_sql('r', 'so_far.state')})"
    )
    state_after_gap = f"""aggregate(
        sequence(0, length(bin({gap_col})) - 1),
        named_struct('power', matrix, 'state', {initial_state}),
        (so_far, digit) -> named_struct(
            'power', {squared_matrix}, 'state', if(bit_get({gap_col}, digit) = 1, {next_state}, so_far.state))).state"""
    states = f"""aggregate(
        sequence(1, {periods}), array({state_after_gap}),
        (states, _) -> array_prepend(states, transform(matrix, r -> {_dot_product_sql("r", "states[0]")})))"""
    forecasts = f"transform(array({transition_matrix}), matrix -> reverse(transform(slice({states}, 1, {periods}), s -> s[1])))[0]"
    return F.when(F.col(gap_col) > _MAX_ITERATIVE_GAP, F.expr(forecasts)).otherwise(
        forecast_path(periods, gap_col)
    )


def update_model_state(observations_col: str) -> Column:
    """Update the model state from an array column of observations, ordered oldest first.

    Returns a struct with the new ``tail_values`` and ``tail_residuals``, plus ``sse``, the sum of
    squared one-step errors.
    """
    prediction = _one_step_forecast_sql("state.tail_values", "state.tail_residuals[j]")
    return F.expr(f"""aggregate(
              {observations_col},
              named_struct('tail_values', tail_values, 'tail_residuals', tail_residuals, 'sse', 0D),
              (state, actual) -> transform(array(actual - ({prediction})), miss -> named_struct(
                'tail_values', slice(concat(array(actual), state.tail_values), 1, size(ar) + d),
                'tail_residuals', slice(concat(array(miss), state.tail_residuals), 1, size(ma)),
                'sse', state.sse + miss * miss))[0])""")


def _one_step_forecast_sql(tail: str, residual_j: str) -> str:
    """Build SQL for the one-step forecast, given SQL for the latest values and the residual at index ``j``."""
    differenced = _difference_sql(tail)
    level = f"CASE d WHEN 0 THEN 0D WHEN 1 THEN {tail}[0] ELSE {tail}[0] + ({tail}[0] - {tail}[1]) END"
    ar_part = f"aggregate(transform(ar, (a, i) -> a * {differenced}), intercept, (total, term) -> total + term)"
    return f"aggregate(transform(ma, (m, j) -> m * {residual_j}), {ar_part}, (total, term) -> total + term) + {level}"


def _difference_sql(tail: str) -> str:
    diff = f"({tail}[i] - {tail}[i + 1])"
    previous_diff = f"({tail}[i + 1] - {tail}[i + 2])"
    return f"CASE d WHEN 0 THEN {tail}[i] WHEN 1 THEN {diff} ELSE {diff} - {previous_diff} END"


def _initial_state_sql() -> str:
    """Build SQL for the state vector: 1, the last value, the last difference, lagged ``w``, and lagged residuals."""
    return f"""concat(
        array(1D, if(d > 0, tail_values[0], 0D), if(d = 2, tail_values[0] - tail_values[1], 0D)),
        transform(ar, (_, i) -> {_difference_sql("tail_values")}),
        slice(tail_residuals, 1, size(ma)))"""


def _transition_matrix_sql() -> str:
    """Build SQL for the one-hour state transition matrix.

    The level and first difference are accumulated separately from ``w`` so that unit roots stay exact.
    """
    return """transform(sequence(0, 2 + size(ar) + size(ma)), r -> transform(
        concat(array(intercept, 0D, 0D), ar, ma),
        (w, c) -> CASE WHEN r = 0 THEN double(c = 0)
            WHEN r = 1 THEN w + double(c BETWEEN 1 AND d)
            WHEN r = 2 THEN if(d = 2, w + double(c = 2), 0D)
            WHEN r = 3 + size(ar) THEN 0D
            WHEN r = 3 THEN w
            ELSE double(c = r - 1) END))"""


def _dot_product_sql(left: str, right: str) -> str:
    """Build SQL for a dot product, treating zero times an overflowed value as zero rather than NaN."""
    return f"aggregate(zip_with({left}, {right}, (x, y) -> if(x = 0 OR y = 0, 0D, x * y)), 0D, (total, z) -> total + z)"
