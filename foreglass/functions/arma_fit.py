"""Conditional-sum-of-squares ARMA fitting, vectorised over the series in an Arrow batch.

Moving-average residuals depend recursively on earlier residuals, which no Spark aggregate can express,
so this is the only numerical step that runs in NumPy. Given the MA coefficients, the intercept and AR
coefficients have a least-squares solution, so Newton's method only optimises the MA coefficients.

Every array has one row per series. The stacked design matrices have shape (series, column, time), with
the columns: constant, lags 1 to p, target. Shorter series are left-padded with zeros, which produce
zero residuals and do not affect the fit.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

TIME_BLOCK = 32

_MAX_ITERATIONS = 60
_INITIAL_STEP_SIZE = 0.4
_CONVERGENCE_TOLERANCE = 1e-10
_RIDGE = 1e-13


class ArmaFit(NamedTuple):
    """Fitted coefficients, plus the gradient and Hessian of SSE / 2 with respect to the MA coefficients."""

    intercept: np.ndarray
    ar: np.ndarray
    ma: np.ndarray
    sse: np.ndarray
    last_errors: np.ndarray
    at_bound: np.ndarray
    gradient: np.ndarray
    hessian: np.ndarray


def fit_arma(
    design: np.ndarray, q: np.ndarray, initial_ma: np.ndarray, root_bound: float
) -> tuple[ArmaFit, np.ndarray]:
    """Minimise each series' sum of squared errors, keeping all inverse roots within ``root_bound``.

    ``q`` is each series' MA order: the number of coefficients in ``initial_ma`` it may use. Also returns a
    mask of fits that converged to an interior minimum rather than stopping at the bound or the step limit.
    """
    ma_mask = np.arange(initial_ma.shape[1]) < q[:, None]
    ma, ma_at_bound = enforce_root_bound(-initial_ma * ma_mask, root_bound)
    fit = _fit_given_ma(design, -ma, ma_mask, root_bound)
    trust_radius = np.full(len(q), _INITIAL_STEP_SIZE)
    converged = np.zeros(len(q), bool)
    active = np.arange(len(q))

    for _ in range(_MAX_ITERATIONS):
        step = _newton_step(fit.gradient[active], fit.hessian[active]) * ma_mask[active]
        converged[active] = (
            -(step * fit.gradient[active]).sum(axis=1)
            <= _CONVERGENCE_TOLERANCE * fit.sse[active] + _RIDGE
        )
        step_norm = np.linalg.norm(step, axis=1)
        step_size = np.minimum(step_norm, trust_radius[active])
        step *= (step_size / np.maximum(step_norm, _RIDGE))[:, None]
        ma, clipped = enforce_root_bound(-(fit.ma[active] + step), root_bound)

        still_active = (
            ~converged[active] & ~(clipped & ma_at_bound[active]) & (step_size > 1e-7)
        )
        active = active[still_active]
        ma = -ma[still_active]
        clipped = clipped[still_active]
        step_size = step_size[still_active]
        if not len(active):
            break
        trial = _fit_given_ma(design[active], ma, ma_mask[active], root_bound)
        improved = trial.sse < fit.sse[active]
        for fit_field, trial_field in zip(fit, trial):
            fit_field[active[improved]] = trial_field[improved]
        ma_at_bound[active[improved]] = clipped[improved]
        trust_radius[active] = np.where(
            improved, np.maximum(trust_radius[active], 1.5 * step_size), step_size / 3
        )

    return fit, converged & ~ma_at_bound & ~fit.at_bound


def enforce_root_bound(
    coefficients: np.ndarray, root_bound: float
) -> tuple[np.ndarray, np.ndarray]:
    """Shrink coefficients so that no inverse root exceeds ``root_bound``; also return a mask of the changed rows."""
    order = coefficients.shape[1]
    spectral_radius = np.zeros(len(coefficients))
    may_exceed_bound = np.abs(coefficients).sum(axis=1) > root_bound**order
    if may_exceed_bound.any():
        companion = np.tile(np.eye(order, k=-1), (may_exceed_bound.sum(), 1, 1))
        companion[:, 0] = coefficients[may_exceed_bound]
        spectral_radius[may_exceed_bound] = np.abs(np.linalg.eigvals(companion)).max(
            axis=1
        )
    exceeds_bound = spectral_radius > root_bound
    shrink_factor = (root_bound - _RIDGE * exceeds_bound) / np.maximum(
        spectral_radius, root_bound
    )
    return (
        coefficients * shrink_factor[:, None] ** np.arange(1, order + 1),
        exceeds_bound,
    )


def _newton_step(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Compute a Newton step using absolute Hessian eigenvalues, ensuring descent even near a saddle point."""
    eigenvalues, eigenvectors = np.linalg.eigh(hessian)
    scaled_gradient = np.einsum("sij,si->sj", eigenvectors, gradient) / np.maximum(
        np.abs(eigenvalues), 1e-8
    )
    return -np.einsum("sij,sj->si", eigenvectors, scaled_gradient)


def _fit_given_ma(
    design: np.ndarray, ma: np.ndarray, ma_mask: np.ndarray, root_bound: float
) -> ArmaFit:
    """Fit the intercept and AR terms for fixed MA coefficients, and compute the loss gradient and Hessian."""
    n_series, q = ma.shape
    residual_filter = _make_residual_filter(ma)
    filtered_design = residual_filter(design)
    regressors = filtered_design[:, :-1]
    moments = regressors @ filtered_design.swapaxes(1, 2)
    xtx, xty = moments[:, :, :-1], moments[:, :, -1:]
    xtx = xtx + _RIDGE * np.eye(xtx.shape[1]) * (xtx + 1)

    ar, at_bound = enforce_root_bound(np.linalg.solve(xtx, xty)[:, 1:, 0], root_bound)
    intercept = (xty[:, 0, 0] - (xtx[:, 0, 1:] * ar).sum(axis=1)) / xtx[:, 0, 0]
    residuals = (
        np.column_stack([-intercept, -ar, np.ones(n_series)])[:, None] @ filtered_design
    )

    filtered_residuals = residual_filter(
        np.concatenate([residuals, residuals[:, :, ::-1]], axis=1)
    )
    lag_terms, lead_terms = np.zeros((2, n_series, q, design.shape[2]))
    for lag in range(1, q + 1):
        lag_terms[:, lag - 1, lag:] = filtered_residuals[:, 0, :-lag]
        lead_terms[:, lag - 1, :-lag] = filtered_residuals[:, 1, -lag - 1 :: -1]
    gradient = -(lag_terms @ residuals.swapaxes(1, 2))[:, :, 0]
    cross_hessian = regressors @ (lag_terms + lead_terms).swapaxes(1, 2)
    sensitivity = np.linalg.solve(xtx, cross_hessian)
    sensitivity[at_bound] = 0
    sensitivity[at_bound, 0] = cross_hessian[at_bound, 0] / xtx[at_bound, 0, :1]
    hessian = (
        lag_terms @ (lag_terms + 2 * lead_terms).swapaxes(1, 2)
        - cross_hessian.swapaxes(1, 2) @ sensitivity
    )
    hessian *= ma_mask[:, None] * ma_mask[:, :, None]

    sse = np.einsum("sit,sit->s", residuals, residuals)
    tail_residuals = residuals[:, 0, : -q - 1 : -1].copy()
    return ArmaFit(
        intercept, ar, ma, sse, tail_residuals, at_bound, gradient * ma_mask, hessian
    )


def _make_residual_filter(ma: np.ndarray):
    """Return a function that solves ``e[t] = x[t] - sum(ma[j] * e[t-j])`` along the time axis.

    To avoid one Python iteration per value, each time block is solved from a zero initial state by a
    matrix product, and the residuals carried between blocks are computed by recursive doubling.
    """
    n_series, q = ma.shape
    impulse_response = np.zeros((n_series, 2 * TIME_BLOCK - 1))
    impulse_response[:, TIME_BLOCK - 1] = 1
    weights = -ma[:, ::-1]
    for t in range(TIME_BLOCK, 2 * TIME_BLOCK - 1):
        impulse_response[:, t] = np.einsum(
            "sj,sj->s", weights, impulse_response[:, t - q : t]
        )
    zero_state_response = np.ascontiguousarray(
        sliding_window_view(impulse_response, TIME_BLOCK, axis=1)[:, ::-1]
    )
    carry_response = (
        -sliding_window_view(np.hstack([ma, np.zeros_like(ma)]), q, axis=1)[:, :q]
        @ zero_state_response[:, :q]
    )

    def apply_filter(columns: np.ndarray) -> np.ndarray:
        blocks = columns.reshape(n_series, -1, TIME_BLOCK) @ zero_state_response
        n_blocks = columns.shape[2] // TIME_BLOCK
        carry_shape = (n_series, columns.shape[1], n_blocks, q)
        carry = np.zeros(carry_shape)
        carry[:, :, 1:] = blocks[:, :, : -q - 1 : -1].reshape(carry_shape)[:, :, :-1]
        flat_carry = carry.reshape(n_series, blocks.shape[1], q)
        transition = np.ascontiguousarray(carry_response[:, :, : -q - 1 : -1])
        stride = 1
        while stride < n_blocks:
            carry[:, :, stride:] += (flat_carry @ transition).reshape(carry_shape)[
                :, :, :-stride
            ]
            transition = transition @ transition
            stride = 2 * stride
        blocks += flat_carry @ carry_response
        return blocks.reshape(columns.shape)

    return apply_filter
