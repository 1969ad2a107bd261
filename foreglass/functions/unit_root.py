"""The augmented Dickey-Fuller (ADF) test (Said and Dickey, 1984) for a single series."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Large-sample 5% critical value of the test with a constant and a trend.
CRITICAL_VALUE = -3.41
MAX_DIFFERENCES = 2

_COLLINEARITY_TOLERANCE = 1e-11
_ROWS_PER_FACTORISATION = 8192


def adf_statistic(values: np.ndarray) -> float | None:
    """Return the t-statistic of the lagged level, or None if the fit is perfect or not unique.

    The n first differences are regressed on a constant, a trend, the lagged level and
    floor(cbrt(n)) lagged differences. The QR factorisation is computed block by block, so its
    memory use does not grow with the length of the series.
    """
    diffs = np.diff(values)
    n_lags = int(np.cbrt(len(diffs) + 0.5))
    n_rows = len(diffs) - n_lags
    n_coefficients = n_lags + 3
    if n_rows <= n_coefficients:
        return None

    windows = sliding_window_view(diffs, n_lags + 1)
    r_factor = np.empty((0, n_coefficients + 1))
    for start in range(0, n_rows, _ROWS_PER_FACTORISATION):
        t = np.arange(start, min(start + _ROWS_PER_FACTORISATION, n_rows))
        block = np.column_stack(
            [np.ones(len(t)), t, windows[t, :-1], values[t + n_lags], windows[t, -1]]
        )
        r_factor = np.linalg.qr(np.vstack([r_factor, block]), mode="r")

    if not np.all(
        np.abs(np.diag(r_factor))
        > _COLLINEARITY_TOLERANCE * np.abs(r_factor).max(axis=0)
    ):
        return None
    residual_std = abs(r_factor[-1, -1]) / np.sqrt(n_rows - n_coefficients)
    return float(np.sign(r_factor[-2, -2]) * r_factor[-2, -1] / residual_std)


def select_differencing_order(values: np.ndarray) -> int:
    """Return the lowest differencing order at which the ADF test rejects a unit root or is undefined."""
    for d in range(MAX_DIFFERENCES):
        statistic = adf_statistic(np.diff(values, d))
        if statistic is None or statistic < CRITICAL_VALUE:
            return d
    return MAX_DIFFERENCES
