"""Delay regression with Huber loss, which prevents extreme delays from dominating the fit.

MLlib's Huber regression estimates its threshold along with the coefficients. Here the threshold is
a fixed number of minutes, so the loss is minimised with damped Newton steps, one aggregation per step.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from flightlake.errors import ConvergenceError
from flightlake.models.least_squares import (
    linear_prediction,
    build_gram_matrix,
    product_sums,
)
from flightlake.models.regression import (
    FEATURES,
    TARGET,
    TERMS,
    fit_delay_model,
    prepare_observations,
)
from flightlake.schemas import BIGINT, DOUBLE, STRING, struct
from flightlake.sources.literals import create_local_df

_MIN_DAMPING = 1e-6


class _LossEvaluation(NamedTuple):
    """The loss, negative gradient, and inlier and outlier curvature matrices at the given coefficients."""

    coefficients: np.ndarray
    loss: float
    descent: np.ndarray
    inlier_curvature: np.ndarray
    outlier_curvature: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        """Return the coefficient update: a Newton step at damping 0, or an IRLS step (which never overshoots) at 1."""
        hessian = self.inlier_curvature + damping * self.outlier_curvature
        scale = 1 / np.sqrt(np.where(np.diag(hessian) > 0, np.diag(hessian), 1))
        pseudoinverse = np.linalg.pinv(
            hessian * np.outer(scale, scale), rcond=1e-13, hermitian=True
        )
        return scale * (pseudoinverse @ (scale * self.descent))


def _evaluate_loss(
    df: DataFrame, coefficients: np.ndarray, threshold: float
) -> _LossEvaluation:
    residual = col(TARGET) - linear_prediction(coefficients, FEATURES)
    groups = (
        df.withColumn("residual", residual)
        .withColumn(
            "weight", expr(f"{threshold}D / greatest(abs(residual), {threshold}D)")
        )
        .groupBy(expr("weight < 1 AS is_outlier"))
        .agg(expr("count(*) AS n"), product_sums([*FEATURES, "residual"], "weight"))
        .collect()
    )
    inlier_gram, outlier_gram = np.zeros((2, len(TERMS) + 1, len(TERMS) + 1))
    loss = 0.0
    for group in groups:
        if group.is_outlier:
            outlier_gram = build_gram_matrix(group.product_sums)
            loss += outlier_gram[-1, -1] - group.n * threshold**2 / 2
        else:
            inlier_gram = build_gram_matrix(group.product_sums)
            loss += inlier_gram[-1, -1] / 2
    return _LossEvaluation(
        coefficients,
        loss,
        (inlier_gram + outlier_gram)[:-1, -1],
        inlier_gram[:-1, :-1],
        outlier_gram[:-1, :-1],
    )


def _minimise_loss(
    df: DataFrame,
    initial_guess: np.ndarray,
    threshold: float,
    tolerance: float,
    max_scans: int,
) -> _LossEvaluation:
    best = _evaluate_loss(df, initial_guess, threshold)
    damping = 0.01
    for _ in range(max_scans):
        predicted_reduction = best.descent @ best.step(_MIN_DAMPING) / 2
        if predicted_reduction <= tolerance * max(best.loss, 1e-6):
            return best
        trial = _evaluate_loss(df, best.coefficients + best.step(damping), threshold)
        if trial.loss < best.loss:
            best = trial
            damping = max(damping / 4, _MIN_DAMPING)
        elif damping < 1:
            damping = min(damping * 10, 1)
        else:
            return best
    raise ConvergenceError(
        f"The robust fit has not reached its least loss after {max_scans} scans."
    )


def robust_coefficients(
    flights: DataFrame,
    threshold: float = 15,
    tolerance: float = 1e-10,
    max_scans: int = 200,
) -> DataFrame:
    """Return the coefficients that minimise Huber loss (quadratic up to ``threshold`` minutes, linear beyond).

    Raises `ConvergenceError` if the fit does not converge within ``max_scans`` iterations.
    """
    ols_fit, rows = fit_delay_model(flights), []
    if ols_fit is not None:
        best = _minimise_loss(
            prepare_observations(flights),
            ols_fit.coefficients,
            float(threshold),
            tolerance,
            max_scans,
        )
        rows = [
            (term, estimate, ols_fit.n, best.loss / ols_fit.n)
            for term, estimate in zip(TERMS, best.coefficients)
        ]
    return create_local_df(
        flights.sparkSession,
        rows,
        struct(term=STRING, estimate=DOUBLE, n=BIGINT, mean_loss=DOUBLE),
    )
