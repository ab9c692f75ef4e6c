"""Jobs for the delay regression and the demand forecast. Each writes the source tables for its charts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from flightlake import tables
from flightlake.concurrency import run_concurrently
from flightlake.models import regression
from flightlake.models.forecast import (
    explode_forecast_months,
    clip_negative_forecasts,
    rank_models,
)
from flightlake.models.series import Timeline, build_flight_series, build_total_series
from flightlake.operators.metrics import SUM_KEYS, monthly_metrics
from flightlake.operators.sizing import union_all
from flightlake.plans.report import QUESTIONS, publish_result
from flightlake.schemas import DAY_KEYS, ROUTE_KEYS
from flightlake.sources.lake import Lake


def publish_delay_study(lake: Lake, gold: DataFrame) -> DataFrame:
    """Fit the delay regression on all gold rows, and return its coefficients.

    Writes the coefficients, per-row predictions and residuals, binned residuals, and residual Q-Q table.
    """
    model = regression.fit_delay_model(gold)
    predictions = regression.predict_delays(gold, model, keep=[*DAY_KEYS, *ROUTE_KEYS])
    results = {
        "delay_coefficients": regression.build_coefficient_table(lake.spark, model),
        "delay_predictions": predictions,
        "delay_residual_bins": regression.bin_residuals(predictions),
        "delay_residual_qq": regression.compute_residual_quantiles(predictions),
    }
    run_concurrently(
        lake.spark,
        *(partial(publish_result, lake, *result) for result in results.items()),
    )
    return results["delay_coefficients"]


def compare_forecasts(
    series: DataFrame,
    timeline: Timeline = Timeline(),
    level: float = 0.9,
    clip: bool = False,
) -> DataFrame:
    """Return every tuned model's forecast for each array-valued series, with its test MAE and a best-model flag.

    ``clip`` floors forecasts at 0, since those for low-volume or declining series can go negative.
    """
    keys = [name for name in series.columns if name != "y"]
    forecasts = explode_forecast_months(
        rank_models(series, timeline, clip=clip), timeline, level
    ).selectExpr(
        *keys,
        "model",
        "ds",
        "spec",
        "y",
        "y_hat",
        "lo",
        "hi",
        "mae",
        "mae_rank = 1 AS is_best",
    )
    return clip_negative_forecasts(forecasts) if clip else forecasts


def demand_forecast(
    flights: DataFrame, timeline: Timeline = Timeline(), level: float = 0.9
) -> DataFrame:
    """Run `compare_forecasts` on total monthly flights, without requiring a published silver layer."""
    return compare_forecasts(
        build_total_series(monthly_metrics(flights, by_year=True), timeline),
        timeline,
        level,
    )


def forecast_from_lake(
    lake: Lake, group_by: Sequence[str] = (), timeline: Timeline = Timeline()
) -> DataFrame:
    """Run `compare_forecasts` overall or per ``group_by`` key. Reads bronze only if silver lacks a grouping column."""
    if not group_by:
        return compare_forecasts(
            build_total_series(lake.read(tables.MONTH_SUMS), timeline), timeline
        )
    table, count_expr = (
        (tables.MONTH_SUMS, "total_flights")
        if set(group_by) <= set(SUM_KEYS)
        else (tables.FLIGHTS, "1")
    )
    return compare_forecasts(
        build_flight_series(lake.read(table), group_by, timeline, count_expr),
        timeline,
        clip=True,
    )


def publish_silver_report(lake: Lake) -> DataFrame:
    """Publish both monthly results and the demand forecast from silver only. Return them tagged by ``question``."""
    month_sums = lake.read(tables.MONTH_SUMS)
    results = {
        name: question.from_sums(month_sums)
        for name, question in QUESTIONS.items()
        if question.from_sums
    }
    results["demand_forecast"] = forecast_from_lake(lake)
    published = run_concurrently(
        lake.spark,
        *(partial(publish_result, lake, *result) for result in results.items()),
    )
    tagged = (
        df.selectExpr(f"'{name}' AS question", "*")
        for name, df in zip(results, published, strict=True)
    )
    keys = "question, month, model, ds"
    return union_all(tagged).selectExpr(
        *keys.split(", "), f"* EXCEPT ({keys}, unique_id)"
    )
