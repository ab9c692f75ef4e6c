"""Yearly seasonal adjustment for series with at least two full years of data."""

from collections.abc import Callable

import numpy as np

from flightlake.models.tuning.forms import SSE_FLOOR, Fit

MONTHS_PER_YEAR = 12

# F-test critical value for month effects: about the 5% significance level with two years of data.
_F_CRITICAL = 2.82


def fit_with_seasonality(
    fit_fn: Callable[[np.ndarray, int], Fit], y: np.ndarray, horizon: int
) -> Fit:
    """Remove significant month effects, fit the adjusted series and add the effects back to the forecast.

    The effects are estimated by regressing on a linear trend and month-of-year dummies.
    """
    n_months = y.shape[1]
    if n_months < 2 * MONTHS_PER_YEAR:
        return fit_fn(y, horizon)

    trend = np.arange(n_months)
    month_dummies = np.eye(MONTHS_PER_YEAR)[
        np.arange(n_months + horizon) % MONTHS_PER_YEAR
    ]
    coefficients, sse, *_ = np.linalg.lstsq(np.c_[month_dummies[:n_months], trend], y.T)
    _, sse_trend, *_ = np.linalg.lstsq(np.c_[np.ones(n_months), trend], y.T)
    is_seasonal = (sse_trend - sse) / (MONTHS_PER_YEAR - 1) > _F_CRITICAL * (
        sse + SSE_FLOOR
    ) / (n_months - MONTHS_PER_YEAR - 1)
    seasonal = (
        month_dummies
        @ (coefficients[:MONTHS_PER_YEAR] - coefficients[:MONTHS_PER_YEAR].mean(axis=0))
        * is_seasonal
    ).T

    fit = fit_fn(y - seasonal[:, :n_months], horizon)
    # Inflate sigma: estimating the effects lowers the in-sample variance and adds the same amount to the forecast variance.
    sigma_scale = np.where(
        is_seasonal,
        np.sqrt((n_months + MONTHS_PER_YEAR - 1) / (n_months - MONTHS_PER_YEAR + 1)),
        1,
    )
    return fit | {
        "spec": np.char.add(
            fit["spec"].astype(str), np.where(is_seasonal, " + season", "")
        ),
        "y_hat": fit["y_hat"] + seasonal[:, n_months:],
        "sigma": fit["sigma"] * sigma_scale[:, None],
    }
