"""Fit ARIMA models by grid search over the coefficients, using the exact Gaussian likelihood."""

from itertools import product

import numpy as np

from flightlake.models.tuning.forms import (
    SSE_FLOOR,
    Fit,
    ModelSpec,
    aicc_penalty,
    select_best_fit,
)

# The 5% critical value of the KPSS test for level stationarity.
_KPSS_CRITICAL = 0.463

# Grid points per coefficient, indexed by the number of coefficients (p + q).
_GRID_POINTS = (1, 37, 13, 7, 4)


def fit_arima(y: np.ndarray, horizon: int) -> Fit:
    """Fit ARIMA, selecting d <= 1 by the KPSS test, then p, q <= 2 by AICc (Hyndman and Khandakar, 2008)."""
    n_months = y.shape[1]
    shifted = y - y[:, :1]
    is_nonstationary = _kpss_statistic(y) > _KPSS_CRITICAL
    fit = {
        "spec": np.empty(len(y), object),
        "y_hat": np.empty((len(y), horizon)),
        "sigma": np.empty((len(y), horizon)),
    }
    for d, mask, constant_options in (
        (0, ~is_nonstationary, [True]),
        (1, is_nonstationary, [False, True]),
    ):
        if mask.any():
            candidates = [
                _build_model_spec(p, d, q, has_constant, n_months, horizon)
                for p, q, has_constant in product(range(3), range(3), constant_options)
                if p + q + has_constant + 2 < n_months - d
            ]
            for name, values in select_best_fit(shifted[mask], candidates).items():
                fit[name][mask] = values
    return fit | {"y_hat": fit["y_hat"] + y[:, :1]}


def _kpss_statistic(y: np.ndarray) -> np.ndarray:
    n_months = y.shape[1]
    centred = y - y.mean(axis=1, keepdims=True)
    n_lags = int(3 * np.sqrt(n_months) / 13)
    long_run_sse = np.square(centred).sum(axis=1) + SSE_FLOOR
    for lag in range(1, n_lags + 1):
        long_run_sse += (
            2
            * (1 - lag / (n_lags + 1))
            * (centred[:, lag:] * centred[:, :-lag]).sum(axis=1)
        )
    return np.square(centred.cumsum(axis=1)).sum(axis=1) / (n_months * long_run_sse)


def _build_model_spec(
    p: int, d: int, q: int, has_constant: bool, n_months: int, horizon: int
) -> ModelSpec:
    """Derive errors, forecasts and forecast variance from the Cholesky factor of the joint past/future covariance."""
    n_obs = n_months - d
    n_params = p + q + has_constant + 1
    chol = np.linalg.cholesky(_compute_arma_covariances(p, q, n_obs + horizon))
    chol_past = chol[:, :n_obs, :n_obs]
    chol_cross = chol[:, n_obs:, :n_obs]
    chol_future = chol[:, n_obs:, n_obs:]

    whitening = np.linalg.inv(chol_past)
    diff_matrix = np.diff(np.eye(n_months), d, axis=0)
    whitened_ones = whitening.sum(axis=2)[:, None]
    mean = (
        has_constant
        * whitened_ones
        @ whitening
        @ diff_matrix
        / np.square(whitened_ones).sum(axis=2, keepdims=True)
    )
    errors = whitening @ (diff_matrix - mean)
    y_hat = mean + chol_cross @ errors
    if d:
        y_hat = np.eye(n_months)[-1] + y_hat.cumsum(axis=1)
        chol_future = chol_future.cumsum(axis=1)

    spec = f"ARIMA({p},{d},{q}){' with drift' if d and has_constant else ''}"
    log_determinant = 2 * np.log(np.diagonal(chol_past, axis1=1, axis2=2)).sum(axis=1)
    return ModelSpec(
        settings={"spec": np.full(len(chol), spec)},
        readouts={"y_hat": y_hat},
        errors=errors,
        penalty=log_determinant + aicc_penalty(n_params, n_obs),
        variance_per_sse=np.square(chol_future).sum(axis=2) / (n_obs - n_params + 1),
    )


def _compute_arma_covariances(p: int, q: int, size: int) -> np.ndarray:
    """Compute the ARMA covariance matrix at each grid point from the steady state of its state-space form.

    The grid is over partial autocorrelations, which keeps every model stationary and invertible.
    """
    grid_values = np.linspace(-0.9, 0.9, _GRID_POINTS[p + q])
    grid_axes = [
        grid_values if is_free else [0.0] for is_free in (p > 0, p > 1, q > 0, q > 1)
    ]
    ar1, ar2, ma1, ma2 = np.array(list(product(*grid_axes))).T

    transition = np.tile(np.eye(3, k=1), (len(ar1), 1, 1))
    transition[:, 0, 0], transition[:, 1, 0] = ar1 * (1 - ar2), ar2
    ma_poly = np.stack([np.ones(len(ar1)), ma1 * (1 + ma2), ma2], axis=1)
    lyapunov_lhs = np.eye(9) - np.einsum(
        "gij,gkl->gikjl", transition, transition
    ).reshape(-1, 9, 9)
    state_cov = np.linalg.solve(
        lyapunov_lhs, np.einsum("gi,gj->gij", ma_poly, ma_poly).reshape(-1, 9, 1)
    ).reshape(-1, 3, 3)

    autocovariances = np.empty((len(ar1), size))
    for lag in range(size):
        autocovariances[:, lag], state_cov = state_cov[:, 0, 0], transition @ state_cov
    return autocovariances[:, np.abs(np.subtract.outer(range(size), range(size)))]
