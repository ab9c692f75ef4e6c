"""Critical values for confidence and prediction intervals."""

import math
from statistics import NormalDist


def normal_critical_value(level: float) -> float:
    """Return the two-sided z critical value for ``level``, rounded to seven decimals to match published tables."""
    return round(NormalDist().inv_cdf((1 + level) / 2), 7)


def t_critical_value(level: float, dof: int) -> float:
    """Return the two-sided Student's t critical value for ``level`` (Abramowitz and Stegun, 26.7.3 to 26.7.5)."""
    if dof > 2_000:
        z = NormalDist().inv_cdf((1 + level) / 2)
        return (
            z + (z**3 + z) / (4 * dof) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * dof**2)
        )
    low, high = 0.0, math.pi / 2
    for _ in range(60):
        angle = (low + high) / 2
        low, high = (
            (angle, high)
            if _t_central_probability(angle, dof) < level
            else (low, angle)
        )
    return math.sqrt(dof) * math.tan(angle)


def _t_central_probability(angle: float, dof: int) -> float:
    """Return P(|T| < t) for ``dof`` degrees of freedom, where ``angle`` is arctan(t / sqrt(dof))."""
    is_odd = dof % 2
    term, series_sum = math.cos(angle) ** is_odd, 0.0
    for power in range(is_odd, dof - 1, 2):
        series_sum += term
        term *= math.cos(angle) ** 2 * (power + 1) / (power + 2)
    return (
        2 / math.pi * (angle + math.sin(angle) * series_sum)
        if is_odd
        else math.sin(angle) * series_sum
    )
