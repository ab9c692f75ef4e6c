"""Forecast packed monthly series and compare models on a holdout period.

Spark builds and partitions the series, and each task fits its Arrow batches in NumPy. Prediction
intervals, errors and ranks are SQL expressions over the result. All columns except ``y`` are series keys.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    pandas_udf,
    pmod,
    sqrt,
    struct,
    transform,
    try_divide,
)

from flightlake.models.distributions import normal_critical_value
from flightlake.models.series import Timeline
from flightlake.models.tuning.arima import fit_arima
from flightlake.models.tuning.forms import Fit
from flightlake.models.tuning.seasons import MONTHS_PER_YEAR, fit_with_seasonality
from flightlake.models.tuning.smoothing import fit_ets, fit_theta
from flightlake.scratch import checkpoint

MIN_TRAINING_MONTHS = 5


class TunedModel(NamedTuple):
    fit: Callable[[np.ndarray, int], Fit]
    parameters: tuple[str, ...]


TUNED_MODELS = {
    "arima": TunedModel(fit_arima, ()),
    "ets": TunedModel(fit_ets, ("alpha", "beta", "phi", "level0", "trend0")),
    "theta": TunedModel(fit_theta, ("alpha", "theta", "level0")),
}


def _fit_tuned_model(model: TunedModel, timeline: Timeline) -> Column:
    if timeline.train_months < MIN_TRAINING_MONTHS:
        raise ValueError(
            f"Choosing a model takes at least {MIN_TRAINING_MONTHS} training months."
        )
    fit_fn, horizon = model.fit, timeline.horizon
    field_types = {"spec": "string", **dict.fromkeys(model.parameters, "double")}
    field_types |= {"y_hat": "array<double>", "sigma": "array<double>"}

    @pandas_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in field_types.items())
    )
    def fit_batch(series: pd.Series) -> pd.DataFrame:
        y = np.stack(series)
        fit = fit_with_seasonality(fit_fn, y, horizon)
        fit["y_hat"] = _round_forecasts(fit["y_hat"], y)
        return pd.DataFrame({name: fit[name].tolist() for name in field_types})

    return fit_batch(timeline.training_values())


def _round_forecasts(y_hat: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Round off floating-point noise so that equivalent forecasts (e.g. both the mean) tie when ranked."""
    resolution = 2.0 ** (np.frexp(np.ptp(y, axis=1, keepdims=True))[1] - 40)
    return y[:, :1] + np.rint((y_hat - y[:, :1]) / resolution) * resolution


def _fit_mean_model(timeline: Timeline) -> Column:
    """ARIMA(0,0,0) needs no search: its forecast is the mean, and its error the standard deviation."""
    values = timeline.training_values()
    n_months = timeline.train_months
    mean = aggregate(values, lit(0.0), lambda acc, x: acc + x) / n_months
    sse = aggregate(values, lit(0.0), lambda acc, x: acc + F.pow(x - mean, 2))
    return struct(
        lit("ARIMA(0,0,0)").alias("spec"),
        array_repeat(mean, timeline.horizon).alias("y_hat"),
        array_repeat(sqrt(sse / max(n_months - 1, 1)), timeline.horizon).alias("sigma"),
    )


def _fit_model(model: str, timeline: Timeline) -> Column:
    """Return a struct of ``spec``, the model parameters, and ``y_hat`` and ``sigma`` arrays over the horizon."""
    return (
        _fit_mean_model(timeline)
        if model == "mean"
        else _fit_tuned_model(TUNED_MODELS[model], timeline)
    )


def explode_forecast_months(
    fits_df: DataFrame, timeline: Timeline = Timeline(), level: float = 0.9
) -> DataFrame:
    """Return one row per forecast month ``ds`` with ``y`` (if known), ``y_hat`` and interval bounds ``lo`` and ``hi``."""
    passthrough_cols = [
        name for name in fits_df.columns if name not in ("y", "y_hat", "sigma")
    ]
    margin_sql = f"{normal_critical_value(level)}D * sigma[step]"
    return fits_df.withColumn(
        "step", expr(f"explode(sequence(0, {timeline.horizon - 1}))")
    ).select(
        *passthrough_cols,
        timeline.month(col("step") + timeline.train_months).alias("ds"),
        expr(f"get(y, {timeline.train_months} + step) AS y"),
        expr("y_hat[step] AS y_hat"),
        expr(f"y_hat[step] - {margin_sql} AS lo"),
        expr(f"y_hat[step] + {margin_sql} AS hi"),
    )


def forecast(
    series: DataFrame, model: str, timeline: Timeline = Timeline(), level: float = 0.9
) -> DataFrame:
    """Forecast each series with "arima", "ets", "theta" or "mean", fitting on the training months only."""
    fits_df = series.withColumn("fit", _fit_model(model, timeline)).select(
        *series.columns, "fit.*"
    )
    return explode_forecast_months(fits_df, timeline, level)


def clip_negative_forecasts(forecast_df: DataFrame) -> DataFrame:
    """Clip forecasts and prediction intervals at 0, since counts cannot be negative."""
    return forecast_df.withColumns(
        {name: greatest(name, lit(0.0)) for name in ("y_hat", "lo", "hi")}
    )


def _estimate_seasonal_factors(series: DataFrame, timeline: Timeline) -> list[float]:
    """Estimate multiplicative seasonal factors for the first twelve months from the detrended sum of all series."""
    n_years = timeline.train_months // MONTHS_PER_YEAR
    if not n_years:
        raise ValueError(
            "Learning the season takes at least a year of training months."
        )
    totals = series.selectExpr(
        *(f"nvl(sum(y[{month}]), 0)" for month in range(n_years * MONTHS_PER_YEAR))
    ).first()
    by_year = np.reshape(totals, (n_years, MONTHS_PER_YEAR))
    first_total = by_year[0].sum()
    last_total = by_year[-1].sum()
    growth = (
        (last_total / first_total) ** (1 / max((n_years - 1) * MONTHS_PER_YEAR, 1))
        if first_total and last_total
        else 1
    )
    detrended = by_year.sum(axis=0) / growth ** np.arange(MONTHS_PER_YEAR)
    return (detrended / (detrended.mean() or 1)).tolist()


def forecast_with_shared_season(
    series: DataFrame, model: str, timeline: Timeline, level: float = 0.9
) -> DataFrame:
    """Run `forecast` with pooled yearly seasonality, as most count series are too small to estimate their own.

    Seasonal factors are estimated across all series, divided out before fitting and reapplied to the forecasts.
    A series that deviates significantly from the pooled seasonality also gets its own month effects.
    """
    series = checkpoint(series)
    factors = lit(_estimate_seasonal_factors(series, timeline))
    train_mean = _fit_mean_model(timeline)["y_hat"][0]
    adjusted = transform(
        "y",
        lambda x, month: coalesce(
            try_divide(x, factors[month % MONTHS_PER_YEAR]), train_mean
        ),
    )
    factor = factors[pmod(F.month("ds") - timeline.start.month, MONTHS_PER_YEAR)]
    forecast_df = forecast(series.withColumn("y", adjusted), model, timeline, level)
    return clip_negative_forecasts(
        forecast_df.withColumns(
            {name: col(name) * factor for name in ("y", "y_hat", "lo", "hi")}
        )
    )


def rank_models(
    series: DataFrame,
    timeline: Timeline = Timeline(),
    models: Sequence[str] = tuple(TUNED_MODELS),
    clip: bool = False,
) -> DataFrame:
    """Return one fit per series and ``model``, with its ``mae`` on the test months and its ``mae_rank``.

    All models for a series stay in one row until they are ranked, which avoids a shuffle. Using
    ``inline_outer`` stops Catalyst from inferring a non-empty filter, which would fit every model twice.
    If ``clip`` is set, negative forecasts are scored as 0.
    """

    def build_result_struct(model: str) -> str:
        steps = range(timeline.test_months)
        predictions = (
            f"greatest({model}.y_hat[{step}], 0D)" if clip else f"{model}.y_hat[{step}]"
            for step in steps
        )
        abs_errors = [
            f"abs(y[{month}] - {y_hat})"
            for month, y_hat in enumerate(predictions, timeline.train_months)
        ]
        mae = f"({' + '.join(abs_errors)}) / {len(abs_errors)}"
        return f"struct('{model}' AS model, {model}.spec, {model}.y_hat, {model}.sigma, {mae} AS mae)"

    if not timeline.test_months:
        raise ValueError("Ranking models takes at least one test month.")
    return (
        series.withColumns({model: _fit_model(model, timeline) for model in models})
        .selectExpr(
            *series.columns,
            f"array({', '.join(map(build_result_struct, models))}) AS rivals",
        )
        .selectExpr(*series.columns, "rivals.mae AS rival_maes", "inline_outer(rivals)")
        .withColumn(
            "mae_rank", expr("1 + size(filter(rival_maes, rival -> rival < mae))")
        )
        .drop("rival_maes")
    )
