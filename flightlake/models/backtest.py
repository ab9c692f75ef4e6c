"""Rolling-origin backtesting to check whether the best model on one test quarter also performs best on others."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def _mean_weights(months: int, _step: int) -> list[float]:
    return [1 / months] * months


def _exponential_smoothing_weights(
    months: int, _step: int, alpha: float = 0.5
) -> list[float]:
    """Return simple exponential smoothing weights for factor ``alpha``, with the first value as the initial level."""
    return [
        (alpha if index else 1) * (1 - alpha) ** (months - 1 - index)
        for index in range(months)
    ]


def _linear_trend_weights(months: int, step: int) -> list[float]:
    """Return weights that extrapolate the least-squares trend line ``step`` months ahead."""
    centered_times = [index - (months - 1) / 2 for index in range(months)]
    sum_of_squares = sum(time * time for time in centered_times)
    return [
        1 / months + time * (centered_times[-1] + step) / sum_of_squares
        for time in centered_times
    ]


# Each model is a weighted sum of its training months, so a forecast is one arithmetic expression.
MODELS: dict[str, Callable[[int, int], list[float]]] = {
    "mean": _mean_weights,
    "smoothed": _exponential_smoothing_weights,
    "trend": _linear_trend_weights,
}


def backtest(series: DataFrame, train_months: int = 9, horizon: int = 3) -> DataFrame:
    """Compute MAE and RMSE per packed series, model and horizon, across all forecast origins."""
    keys = [name for name in series.columns if name != "y"]
    window_size = train_months + horizon

    def build_error_expr(model: str, step: int) -> str:
        # The weights sum to 1. Applying them to differences gives a constant series an error of exactly 0.
        actual = f"span[{train_months + step - 1}]"
        weights = MODELS[model](train_months, step)
        return " + ".join(
            f"{weight!r}D * ({actual} - span[{index}])"
            for index, weight in enumerate(weights)
        )

    stack_rows = [
        f"'{model}', {step}, {build_error_expr(model, step)}"
        for model in MODELS
        for step in range(1, horizon + 1)
    ]
    windows_expr = f"transform(sequence(1, size(y) - {window_size} + 1, 1), first -> slice(y, first, {window_size}))"
    return (
        series.selectExpr(*keys, f"explode({windows_expr}) AS span")
        .selectExpr(
            *keys,
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (model, horizon, error)",
        )
        .groupBy(*keys, "model", "horizon")
        .agg(expr("avg(abs(error)) AS mae"), expr("sqrt(avg(error * error)) AS rmse"))
    )
