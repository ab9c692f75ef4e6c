"""Exponential smoothing (ETS) and Theta forecasting models."""

from itertools import product

import numpy as np

from flightlake.models.tuning.forms import Fit, ModelSpec, aicc_penalty, select_best_fit

# Number of estimated parameters, including the error variance, for no trend, linear trend and damped trend.
_PARAMETER_COUNTS = {"ANN": 3, "AAN": 5, "AAdN": 6}
_DAMPING_FACTORS = (0.8, 0.85, 0.9, 0.95, 0.98)
_MAX_THETA = 100


def fit_ets(y: np.ndarray, horizon: int) -> Fit:
    """Fit exponential smoothing with additive errors (Hyndman, Koehler, Snyder and Grose, 2002)."""
    n_months = y.shape[1]
    grid_values = np.arange(11) / 10
    trend_grid = [
        (alpha, beta)
        for alpha, beta in product(grid_values, grid_values)
        if beta <= alpha
    ]
    grids = {
        "ANN": [(alpha, 0, 1) for alpha in np.arange(51) / 50],
        "AAN": [(alpha, beta, 1) for alpha, beta in trend_grid],
        "AAdN": [
            (alpha, beta, phi) for alpha, beta in trend_grid for phi in _DAMPING_FACTORS
        ],
    }
    candidates = [
        _fit_form(spec, grid, n_months, horizon)
        for spec, grid in grids.items()
        if _PARAMETER_COUNTS[spec] + 1 < n_months
    ]
    fit = select_best_fit(y - y[:, :1], candidates)
    return fit | {"y_hat": fit["y_hat"] + y[:, :1], "level0": fit["level0"] + y[:, 0]}


def _fit_form(spec: str, grid: list[tuple], n_months: int, horizon: int) -> ModelSpec:
    """Run the ETS recursion on weights over (y, level0, trend0), then estimate the initial state by least squares."""
    alpha, beta, phi = np.array(grid).T[:, :, None]
    has_trend = spec != "ANN"
    identity = np.tile(np.eye(n_months + 2), (len(grid), 1, 1))

    level = identity[:, n_months]
    trend = identity[:, n_months + 1] * has_trend
    errors = np.empty((len(grid), n_months, n_months + 2))
    for month in range(n_months):
        prediction = level + phi * trend
        errors[:, month] = error = identity[:, month] - prediction
        level = prediction + alpha * error
        trend = phi * trend + beta * error

    initial_state = -np.linalg.pinv(errors[:, :, n_months:]) @ errors[:, :, :n_months]
    initial_state[:, 1] *= has_trend
    y_weights = np.concatenate(
        [identity[:, :n_months, :n_months], initial_state], axis=1
    )

    trend_steps = np.cumsum(phi ** np.arange(1, horizon + 1), axis=1)
    propagated_variance = np.square(alpha + beta * trend_steps)
    variance = 1 + np.cumsum(propagated_variance, axis=1) - propagated_variance
    return ModelSpec(
        settings={
            "spec": np.full(len(grid), spec),
            "alpha": alpha[:, 0],
            "beta": beta[:, 0],
            "phi": phi[:, 0],
        },
        readouts={
            "level0": initial_state[:, 0],
            "trend0": initial_state[:, 1],
            "y_hat": (level[:, None] + trend_steps[:, :, None] * trend[:, None])
            @ y_weights,
        },
        errors=errors @ y_weights,
        penalty=np.full(len(grid), aicc_penalty(_PARAMETER_COUNTS[spec], n_months)),
        variance_per_sse=variance / (n_months - _PARAMETER_COUNTS[spec] + 1),
    )


def fit_theta(y: np.ndarray, horizon: int) -> Fit:
    """Fit the optimised Theta model (Fiorucci, Pellegrini, Louzada, Petropoulos and Koehler, 2016).

    The forecast is the linear trend weighted by ``1 - 1/theta`` plus the smoothed remainder. For each alpha
    in the grid, the weight and the initial level are estimated by least squares.
    """
    n_months, y_shifted = y.shape[1], y - y[:, :1]
    time = np.arange(n_months + horizon) - (n_months - 1) / 2
    slope = y_shifted @ time[:n_months] / np.square(time[:n_months]).sum()
    trend, future_trend = np.hsplit(
        y_shifted.mean(axis=1, keepdims=True) + np.outer(slope, time), [n_months]
    )

    alphas = np.arange(10, 100) / 100
    ses_model = _fit_form("ANN", [(alpha, 0, 1) for alpha in alphas], n_months, horizon)
    weights, sse = np.empty((2, len(y), len(alphas)))
    for index, errors in enumerate(ses_model.errors):
        series_errors = y_shifted @ errors.T
        trend_errors = trend @ errors.T
        unconstrained_weight = (series_errors * trend_errors).sum(axis=1) / (
            np.square(trend_errors).sum(axis=1) + 1e-12
        )
        weights[:, index] = np.clip(unconstrained_weight, 0, 1 - 1 / _MAX_THETA)
        sse[:, index] = np.square(
            series_errors - weights[:, index, None] * trend_errors
        ).sum(axis=1)

    best_index = sse.argmin(axis=1)
    weight = weights[np.arange(len(y)), best_index]
    alpha = alphas[best_index]
    remainder = y_shifted - weight[:, None] * trend
    smoothed = np.einsum(
        "shn,sn->sh", ses_model.readouts["y_hat"][best_index], remainder
    )
    return {
        "spec": np.full(len(y), "OTM"),
        "alpha": alpha,
        "theta": 1 / (1 - weight),
        "level0": y[:, 0]
        + (ses_model.readouts["level0"][best_index] * remainder).sum(axis=1)
        / (1 - weight),
        "y_hat": y[:, :1] + smoothed + weight[:, None] * future_trend,
        "sigma": np.sqrt(
            sse.min(axis=1, keepdims=True)
            / n_months
            * (1 + np.outer(alpha**2, np.arange(horizon)))
        ),
    }
