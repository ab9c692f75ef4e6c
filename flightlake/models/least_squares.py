"""Ordinary least squares in a single aggregation.

Spark computes the Gram matrix (sums of pairwise products) with map-side combining. That leaves only
the normal equations to solve, one per feature, regardless of the row count.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

# Features are collinear if their correlation matrix has an eigenvalue below this threshold.
_COLLINEARITY_TOLERANCE = 1e-11
# An SSE / SST ratio below this threshold is treated as floating-point noise.
_PERFECT_FIT_TOLERANCE = 1e-14


def product_sums(terms: Sequence[str], weight: str = "1D") -> Column:
    """Return the aggregate for `build_gram_matrix`: weighted sums of all pairwise products of 1 and ``terms``."""
    pairs = combinations_with_replacement(["1D", *terms], 2)
    return expr(
        f"array({', '.join(f'sum({weight} * {a} * {b})' for a, b in pairs)}) AS product_sums"
    )


def build_gram_matrix(sums: Sequence[float]) -> np.ndarray:
    """Build the symmetric Gram matrix from ``sums``, its flattened upper triangle."""
    size = int(np.sqrt(2 * len(sums)))
    upper = np.zeros((size, size))
    upper[np.triu_indices(size)] = sums
    return upper + np.triu(upper, 1).T


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics: the row count, means and scatter matrix (centred sums of products)."""

    n: int
    means: np.ndarray
    scatter: np.ndarray

    @staticmethod
    def aggregates(variables: Sequence[str]) -> list[Column]:
        """Return the aggregate expressions required by `of`. The columns must be non-null doubles."""
        non_constant_sql = ", ".join(f"min({name}) < max({name})" for name in variables)
        return [
            expr("count(*) AS n"),
            product_sums(variables),
            expr(f"array({non_constant_sql}) AS varies"),
        ]

    @classmethod
    def of(cls, row: Mapping) -> "Moments":
        """Build from an aggregated row, centring in extended precision. Constant variables get exactly zero scatter."""
        gram = build_gram_matrix(row["product_sums"]).astype(np.longdouble)
        n = int(row["n"])
        totals = gram[0, 1:]
        non_constant = np.asarray(row["varies"], dtype=bool)
        scatter = (gram[1:, 1:] - np.outer(totals, totals) / n) * np.outer(
            non_constant, non_constant
        )
        return cls(n, (totals / n).astype(float), scatter.astype(float))

    def correlation(self, i: int, j: int) -> float | None:
        denominator = np.sqrt(self.scatter[i, i] * self.scatter[j, j])
        return (
            float(np.clip(self.scatter[i, j] / denominator, -1, 1))
            if denominator > 0
            else None
        )


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model, with the intercept first in each array.

    Constant features are not ``used`` and have coefficient 0. If ``independent`` is false, the used
    features are collinear and the coefficients are one of many solutions with the same fitted values.
    """

    n: int
    coefficients: np.ndarray
    used: np.ndarray
    independent: bool
    unit_variances: np.ndarray
    sse: float
    sst: float

    @property
    def is_unique(self) -> bool:
        return self.independent and bool(self.used.all())

    @property
    def degrees_of_freedom(self) -> int:
        return self.n - len(self.coefficients)

    @property
    def standard_errors(self) -> np.ndarray:
        return np.sqrt(self.unit_variances * self.sse / self.degrees_of_freedom)

    @property
    def r2(self) -> float | None:
        return 1 - self.sse / self.sst if self.sst > 0 else None

    @property
    def rmse(self) -> float:
        return float(np.sqrt(self.sse / self.n))


def solve(moments: Moments) -> LinearFit:
    """Regress the last variable on the remaining variables and an intercept."""
    sxx = moments.scatter[:-1, :-1]
    sxy = moments.scatter[:-1, -1]
    sst = moments.scatter[-1, -1]
    used = np.diag(sxx) > 0
    scale = used / np.sqrt(np.where(used, np.diag(sxx), 1))
    eigvals, eigvecs = np.linalg.eigh(sxx * np.outer(scale, scale))
    is_nonzero = eigvals > _COLLINEARITY_TOLERANCE
    pseudoinverse = (
        (eigvecs[:, is_nonzero] / eigvals[is_nonzero])
        @ eigvecs[:, is_nonzero].T
        * np.outer(scale, scale)
    )

    slopes = pseudoinverse @ sxy
    feature_means = moments.means[:-1]
    sse = sst - slopes @ sxy
    return LinearFit(
        n=moments.n,
        coefficients=np.r_[moments.means[-1] - slopes @ feature_means, slopes],
        used=np.r_[True, used],
        independent=bool(is_nonzero.sum() == used.sum()),
        unit_variances=np.r_[
            1 / moments.n + feature_means @ pseudoinverse @ feature_means,
            np.diag(pseudoinverse),
        ],
        sse=float(sse) if sse > _PERFECT_FIT_TOLERANCE * sst else 0.0,
        sst=float(sst),
    )


def linear_prediction(coefficients: Sequence[float], features: Sequence[str]) -> Column:
    """Return the fitted value as a native SQL expression, so scoring runs in the same stage as the scan."""
    terms = zip(coefficients, ["1", *features], strict=True)
    return expr(
        " + ".join(
            f"double('{float(coefficient)!r}') * {name}" for coefficient, name in terms
        )
    )
