"""Fit candidate ARIMA models to the series in an Arrow batch.

The stepwise search follows Hyndman and Khandakar (2008). This module only handles fitting: model
selection, building model rows and forecasting are implemented as Spark expressions.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

from foreglass.functions.arma_fit import TIME_BLOCK, fit_arma
from foreglass.functions.unit_root import select_differencing_order

CANDIDATE_TYPE = """struct<p: int, d: int, q: int, intercept: double, ar: array<double>, ma: array<double>,
    sse: double, sigma2: double, aic: double, tail_residuals: array<double>, converged: boolean>"""

_INITIAL_ORDERS = [(1, 1), (0, 0), (1, 0), (0, 1)]
_NEIGHBOUR_OFFSETS = [
    (1, 0),
    (0, 1),
    (1, 1),
    (-1, 0),
    (0, -1),
    (-1, -1),
    (1, -1),
    (-1, 1),
]
_SEARCH_ROOT_BOUND = 0.9999
_FIXED_ORDER_ROOT_BOUND = 0.999
_VALUES_PER_GROUP = 1 << 17


def search_orders(
    batch: Sequence[np.ndarray], max_p: int, max_q: int
) -> list[list[dict]]:
    """Run the stepwise search and return each series' candidate fits in evaluation order.

    All candidates for a series are scored on the same observations, so their AICs are comparable.
    """
    traces = [[] for _ in batch]
    for group in _group_by_padded_length(batch):
        active = {i: _DifferencedSeries(batch[i], None, max_p) for i in group}
        while specs := {
            i: spec
            for i in active
            if (spec := _next_candidate(traces[i], max_p, max_q))
        }:
            fits = _fit(
                [active[i] for i in specs],
                list(specs.values()),
                max_q,
                _SEARCH_ROOT_BOUND,
            )
            for i, candidate in zip(specs, fits):
                traces[i].append(candidate)
            active = {i: active[i] for i in specs}
    return traces


def fit_order(batch: Sequence[np.ndarray], p: int, d: int, q: int) -> list[dict]:
    """Fit ARIMA(p, d, q) to each series, starting from the best AR-only fit."""
    fits = {}
    for group in _group_by_padded_length(batch):
        differenced = [_DifferencedSeries(batch[i], d, p) for i in group]
        fits.update(
            zip(
                group,
                _fit(
                    differenced, [(p, q, [])] * len(group), q, _FIXED_ORDER_ROOT_BOUND
                ),
            )
        )
    return [fits[i] for i in range(len(batch))]


class _DifferencedSeries:
    """A differenced, standardised series and its autoregressive design matrix."""

    def __init__(self, values: np.ndarray, d: int | None, n_lags: int):
        magnitude = np.ldexp(0.5, np.frexp(np.abs(values).max())[1])
        self.d = select_differencing_order(values / magnitude) if d is None else d
        diffs = np.diff(values / magnitude, self.d)
        self.has_intercept = self.d < 2
        centre = diffs[n_lags:].mean() if self.has_intercept else 0.0
        std = np.sqrt(np.mean((diffs[n_lags:] - centre) ** 2)) or 1.0
        self.centre = float(centre) * float(magnitude)
        self.scale = float(std) * float(magnitude)

        standardised = (diffs - centre) / std
        self.n_errors = len(standardised) - n_lags
        self.design = np.zeros((n_lags + 2, _padded_length(len(values))))
        self.design[0, -self.n_errors :] = self.has_intercept
        for row, lag in enumerate([*range(1, n_lags + 1), 0], start=1):
            self.design[row, -self.n_errors :] = standardised[
                n_lags - lag : len(standardised) - lag
            ]


def _padded_length(n_values: int) -> int:
    return max(TIME_BLOCK, 1 << (n_values - 1).bit_length())


def _group_by_padded_length(batch: Sequence[np.ndarray]) -> Iterator[list[int]]:
    """Yield size-limited groups of indices for series with the same padded length.

    Padding depends only on a series' own length, so other series in the batch cannot affect its result.
    """
    indices_by_length = defaultdict(list)
    for i, values in enumerate(batch):
        indices_by_length[_padded_length(len(values))].append(i)
    for length, indices in indices_by_length.items():
        group_size = max(1, _VALUES_PER_GROUP // length)
        yield from (
            indices[start : start + group_size]
            for start in range(0, len(indices), group_size)
        )


def _next_candidate(
    trace: list[dict], max_p: int, max_q: int
) -> tuple[int, int, list[float]] | None:
    """Return the next order to try and its initial MA coefficients, or None if the search is complete."""
    visited = {(fit["p"], fit["q"]) for fit in trace}
    specs = [(p, q, []) for p, q in _INITIAL_ORDERS]
    converged = [fit for fit in trace if fit["converged"]]
    if converged:
        best = min(converged, key=lambda fit: (fit["aic"], fit["p"], fit["q"]))
        specs += [
            (best["p"] + i, best["q"] + j, best["ma"] if min(i, j) >= 0 else [])
            for i, j in _NEIGHBOUR_OFFSETS
        ]
    for p, q, initial_ma in specs:
        if 0 <= p <= max_p and 0 <= q <= max_q and (p, q) not in visited:
            return p, q, initial_ma
    return None


def _fit(
    batch: list[_DifferencedSeries], specs: list[tuple], max_q: int, root_bound: float
) -> list[dict]:
    """Fit one ``(p, q, initial_ma)`` spec per series and return the results on the original scale."""
    ar_orders, ma_orders, _ = zip(*specs)
    # All series fit the initial orders together, so those arrays need no space for higher orders. Later fits
    # use fixed shapes, since shapes that depend on other series in the batch would change floating-point rounding.
    columns, ma_width = (
        ([*range(ar_orders[0] + 1), -1], 1)
        if max(ar_orders + ma_orders) <= 1
        else (slice(None), max(max_q, 1))
    )
    design = np.stack([series.design[columns] for series in batch])
    initial_ma = np.zeros((len(batch), ma_width))
    for i, (p, _, ma) in enumerate(specs):
        design[i, 1 + p : -1] = 0
        initial_ma[i, : len(ma)] = ma
    fit, converged = fit_arma(design, np.array(ma_orders), initial_ma, root_bound)

    candidates = []
    with np.errstate(divide="ignore", over="ignore", invalid="ignore"):
        for i, (series, (p, q, _)) in enumerate(zip(batch, specs)):
            ar = fit.ar[i, :p].tolist()
            sse = fit.sse[i] * series.scale * series.scale
            n_parameters = p + q + 1 + series.has_intercept
            candidates.append(
                {
                    "p": p,
                    "d": series.d,
                    "q": q,
                    "intercept": fit.intercept[i] * series.scale
                    + series.centre * (1 - sum(ar)),
                    "ar": ar,
                    "ma": fit.ma[i, :q].tolist(),
                    "sse": sse,
                    "sigma2": sse / series.n_errors,
                    "aic": series.n_errors * np.log(sse / series.n_errors)
                    + 2 * n_parameters,
                    "tail_residuals": (fit.last_errors[i, :q] * series.scale).tolist(),
                    "converged": bool(converged[i] and sse < np.inf),
                }
            )
    return candidates
