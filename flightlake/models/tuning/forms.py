"""Model selection by the corrected Akaike information criterion (AICc)."""

from typing import NamedTuple

import numpy as np

Fit = dict[str, np.ndarray]

# Added to the sum of squared errors so that perfect fits have a finite AICc and the simplest model is selected.
SSE_FLOOR = 1e-6


class ModelSpec(NamedTuple):
    """A model specification precomputed over its parameter grid. The first axis of every array is the grid.

    ``errors`` and ``readouts`` are linear weights that map a series to its one-step errors and to
    outputs such as ``y_hat``. ``settings`` holds outputs that do not depend on the series.
    """

    settings: Fit
    readouts: Fit
    errors: np.ndarray
    penalty: np.ndarray
    variance_per_sse: np.ndarray

    def fit(self, y: np.ndarray) -> tuple[np.ndarray, Fit]:
        """Return the minimum AICc over the grid for each series, and the outputs at that grid point."""
        sse = np.stack(
            [
                np.square(error_weights @ y.T).sum(axis=0)
                for error_weights in self.errors
            ],
            axis=1,
        )
        aicc = self.errors.shape[1] * np.log(sse + SSE_FLOOR) + self.penalty
        best_idx = aicc.argmin(axis=1)
        fit = {name: values[best_idx] for name, values in self.settings.items()}
        fit |= {
            name: np.einsum("s...n,sn->s...", weights[best_idx], y)
            for name, weights in self.readouts.items()
        }
        fit["sigma"] = np.sqrt(
            sse[np.arange(len(y)), best_idx, None] * self.variance_per_sse[best_idx]
        )
        return aicc.min(axis=1), fit


def aicc_penalty(n_params: int, n_obs: int) -> float:
    return 2 * n_params * n_obs / (n_obs - n_params - 1)


def select_best_fit(y: np.ndarray, candidates: list[ModelSpec]) -> Fit:
    """Select the fit with the lowest AICc for each series, among candidates with a plausible forecast."""
    results = [candidate.fit(y) for candidate in candidates]
    best_idx = np.argmin(
        [
            np.where(_is_plausible(y, fit["y_hat"]), aicc, np.inf)
            for aicc, fit in results
        ],
        axis=0,
    )
    return {
        name: np.stack([fit[name] for _, fit in results])[best_idx, np.arange(len(y))]
        for name in results[0][1]
    }


def _is_plausible(y: np.ndarray, y_hat: np.ndarray) -> np.ndarray:
    """Check that forecasts exceed the observed range by at most a third of its width per forecast month.

    A larger overshoot indicates overfitting to the last few observations.
    """
    overshoot = np.maximum(
        y_hat.max(axis=1) - y.max(axis=1), y.min(axis=1) - y_hat.min(axis=1)
    )
    return overshoot <= np.ptp(y, axis=1) * y_hat.shape[1] / 3
