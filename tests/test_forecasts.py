"""Test the forecasts against month-by-month reference implementations and on holdout data."""

import datetime
import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from flightlake.models.daily import forecast_daily_departures
from flightlake.models.forecast import TUNED_MODELS, forecast
from flightlake.models.series import (
    Timeline,
    build_flight_series,
    hierarchy_series,
    pack_long_series,
)
from flightlake.models.tuning.arima import fit_arima
from flightlake.models.tuning.seasons import fit_with_seasonality
from flightlake.operators import questions
from flightlake.plans.silver import publish_silver
from flightlake.plans.studies import (
    demand_forecast,
    forecast_from_lake,
    publish_silver_report,
)
from flightlake.queries import forecasts as queries
from flightlake.schemas import ROUTE_KEYS
from flightlake.sources.datasets import read_flights
from tests.samples import bag, make_flight, make_df, write_datasets

Z = 1.6448536
TIME_STEPS = np.arange(9)
FORECAST_MONTHS = [
    date.date() for date in pd.date_range("2015-10-01", periods=9, freq="MS")
]


@pytest.fixture(params=["odd_dir", "data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def build_monthly_series(spark, folder, keys=ROUTE_KEYS) -> dict:
    flights_pdf = (
        read_flights(spark, folder)
        .where("year = 2015 AND month BETWEEN 1 AND 12")
        .toPandas()
    )
    counts = {
        key: np.bincount(months, minlength=13)[1:] * 1.0
        for key, months in flights_pdf.groupby(list(keys)).month
    }
    return {key: y for key, y in counts.items() if y[:9].any()}


def get_route_forecasts(spark, folder, query):
    """Yield the training values and the nine forecast rows for each route."""
    series = build_monthly_series(spark, folder)
    forecast_pdf = query(spark, folder).toPandas().sort_values("ds")
    assert len(forecast_pdf) == 9 * len(series)
    for route, route_pdf in forecast_pdf.groupby(list(ROUTE_KEYS)):
        assert list(route_pdf.ds) == FORECAST_MONTHS
        yield series[route][:9], route_pdf


def assert_prediction_interval(forecast_pdf, y_hat, margin):
    np.testing.assert_allclose(
        forecast_pdf[["y_hat", "lo", "hi"]],
        np.c_[y_hat, y_hat - margin, y_hat + margin],
        atol=1e-7,
    )


def run_ets(y, alpha, beta, phi, level, trend):
    sse, predictions = 0.0, []
    for month in range(18):
        predictions.append(level + phi * trend)
        error = y[month] - predictions[-1] if month < 9 else 0
        level = predictions[-1] + alpha * error
        trend = phi * trend + beta * error
        sse = sse + error**2
    return sse, np.array(predictions[9:])


def ets_aicc(spec, sse):
    return 9 * math.log(sse + 1e-6) + {"ANN": 10.8, "AAN": 30, "AAdN": 54}[spec]


def test_ets_matches_reference_and_beats_baselines(spark, folder):
    for y, route_pdf in get_route_forecasts(spark, folder, queries.forecast_auto_ets):
        fit = route_pdf.iloc[0]
        assert 0 <= fit.beta <= fit.alpha <= 1
        assert 0.8 <= fit.phi <= 0.98 if fit.spec == "AAdN" else fit.phi == 1
        sse, y_hat = run_ets(y, fit.alpha, fit.beta, fit.phi, fit.level0, fit.trend0)
        margin = (route_pdf.hi - route_pdf.y_hat).to_numpy()
        assert (np.diff(margin) >= -1e-12).all()
        if fit.spec == "ANN":
            assert (fit.beta, fit.trend0) == (0, 0)
            margin = Z * np.sqrt(sse / 7 * (1 + TIME_STEPS * fit.alpha**2))
        assert_prediction_interval(route_pdf, y_hat, margin)

        slope, intercept = np.polyfit(TIME_STEPS + 1, y, 1)
        baselines = [("ANN", alpha / 10, 0, 1, y[0], 0) for alpha in range(1, 10)]
        baselines += [("ANN", 0, 0, 1, y.mean(), 0), ("AAN", 0, 0, 1, intercept, slope)]
        assert ets_aicc(fit.spec, sse) <= 1e-6 + min(
            ets_aicc(spec, run_ets(y, *params)[0]) for spec, *params in baselines
        )


def run_theta(y, trend_line, alpha, theta, initial_level=None):
    theta_line = theta * y + (1 - theta) * trend_line[:9]
    levels = [theta_line[0] if initial_level is None else initial_level]
    for value in theta_line:
        levels.append(alpha * value + (1 - alpha) * levels[-1])
    predictions = (1 - 1 / theta) * trend_line + np.array(
        levels + levels[-1:] * 8
    ) / theta
    return np.square(y - predictions[:9]).sum(), predictions[9:]


def test_theta_matches_reference_and_beats_coarse_grid_search(spark, folder):
    for y, route_pdf in get_route_forecasts(spark, folder, queries.forecast_auto_theta):
        fit, trend_line = route_pdf.iloc[0], np.polyval(
            np.polyfit(TIME_STEPS, y, 1), np.arange(18)
        )
        assert 0.1 <= fit.alpha <= 0.99
        assert fit.theta >= 1
        sse, y_hat = run_theta(y, trend_line, fit.alpha, fit.theta, fit.level0)
        assert_prediction_interval(
            route_pdf, y_hat, Z * np.sqrt(sse / 9 * (1 + TIME_STEPS * fit.alpha**2))
        )
        assert sse <= 1e-9 + min(
            run_theta(y, trend_line, a / 10, theta)[0]
            for a in range(1, 10)
            for theta in (1, 2, 4, 8)
        )


def test_low_order_arima_matches_closed_form(spark, data_dir):
    specs = set()
    for y, route_pdf in get_route_forecasts(
        spark, data_dir, queries.forecast_auto_arima
    ):
        spec, diffs = route_pdf.spec.iloc[0], np.diff(y)
        specs.add(spec)
        assert np.isfinite(route_pdf[["y_hat", "lo", "hi"]]).all(axis=None)
        if spec == "ARIMA(0,0,0)":
            assert_prediction_interval(
                route_pdf, np.full(9, y.mean()), Z * y.std(ddof=1)
            )
        elif spec == "ARIMA(0,1,0)":
            assert_prediction_interval(
                route_pdf,
                np.full(9, y[-1]),
                Z * np.sqrt(np.square(diffs).mean() * (TIME_STEPS + 1)),
            )
        elif spec == "ARIMA(0,1,0) with drift":
            assert_prediction_interval(
                route_pdf,
                y[-1] + diffs.mean() * (TIME_STEPS + 1),
                Z * diffs.std(ddof=1) * np.sqrt(TIME_STEPS + 1),
            )
    assert specs > {"ARIMA(0,0,0)", "ARIMA(0,1,0)"}


@pytest.mark.parametrize(("ar", "ma"), [(-0.7, 0), (0, 0.8)])
def test_arima_fits_simulated_processes(ar, ma):
    shocks = np.random.default_rng(4).normal(size=(300, 100))
    y = np.zeros_like(shocks)
    for month in range(1, 100):
        y[:, month] = (
            ar * y[:, month - 1] + shocks[:, month] + ma * shocks[:, month - 1]
        )

    fit = fit_arima(50 + y[:, 39:-1], 1)

    errors = 50 + y[:, -1] - fit["y_hat"][:, 0]
    assert errors.std() < 1.1 * shocks[:, -1].std() < y[:, -1].std()
    assert 0.82 < np.mean(np.abs(errors) < Z * fit["sigma"][:, 0]) < 0.96


@pytest.mark.parametrize("model", TUNED_MODELS)
@pytest.mark.parametrize("months", [5, 9, 30])
def test_constant_series_has_constant_forecast(model, months):
    fit = TUNED_MODELS[model].fit(np.full((2, months), 123456.7), 4)
    assert (fit["y_hat"] == 123456.7).all()
    assert (fit["sigma"] == 0).all()


@pytest.mark.parametrize("model", TUNED_MODELS)
def test_extrapolates_linear_trend(model):
    trend_line = 1000 + 40.0 * np.arange(18)
    np.testing.assert_allclose(
        TUNED_MODELS[model].fit(trend_line[None, :9], 9)["y_hat"][0],
        trend_line[9:],
        rtol=0.005,
    )


@pytest.mark.parametrize("model", TUNED_MODELS)
def test_volatile_series_forecasts_stay_near_observed_range(model):
    noise = np.random.default_rng(6).standard_cauchy((1500, 9))
    y = np.r_[
        noise,
        noise.cumsum(axis=1),
        noise.cumsum(axis=1).cumsum(axis=1),
        [2.0**TIME_STEPS, TIME_STEPS**3.0],
    ]
    fit = TUNED_MODELS[model].fit(y, 9)
    y_range = np.ptp(y, axis=1)
    assert (fit["y_hat"].max(axis=1) <= y.max(axis=1) + 3 * y_range).all()
    assert (fit["y_hat"].min(axis=1) >= y.min(axis=1) - 3 * y_range).all()
    assert (fit["sigma"] > 0).all()


@pytest.mark.parametrize("model", TUNED_MODELS)
def test_seasonality_from_two_cycles_improves_holdout_accuracy(model):
    noise = np.random.default_rng(8).normal(size=(200, 41))
    y = 100 + 6 * np.sin(np.arange(41) * np.pi / 6) + noise

    fit = fit_with_seasonality(TUNED_MODELS[model].fit, y[:, :29], 12)

    errors = y[:, 29:] - fit["y_hat"]
    assert all(spec.endswith("+ season") for spec in fit["spec"])
    assert errors.std() < 1.5
    assert np.mean(np.abs(errors) < Z * fit["sigma"]) > 0.82
    noise_fit = fit_with_seasonality(TUNED_MODELS[model].fit, 100 + noise[:, :29], 12)
    assert np.mean([spec.endswith("+ season") for spec in noise_fit["spec"]]) < 0.1


def test_seasonal_airport_forecast_reproduces_summer_peak(spark, tmp_path):
    flights = [
        make_flight(year=year, month=month)
        for year in (2014, 2015)
        for month in (6, 7, 7, 8)
    ]
    forecast_df = queries.seasonal_airport_forecast(
        spark, write_datasets(tmp_path, {"flights": flights})
    ).orderBy("ds")
    np.testing.assert_allclose(
        forecast_df.toPandas().y_hat, [0, 0, 0, 0, 0, 1, 2, 1, 0, 0, 0, 0], atol=1e-9
    )


def test_arima_order_selection_uses_exact_likelihood():
    def reference_fit(y, impulse_response, num_params):
        autocovariance = np.correlate(impulse_response, impulse_response, "full")[
            len(impulse_response) - 1 :
        ]
        covariance = autocovariance[np.abs(np.subtract.outer(range(10), range(10)))]
        precision = np.linalg.inv(covariance[:9, :9])
        cross_covariance = covariance[9, :9]
        mean = (precision @ y).sum() / precision.sum()
        deviance = (
            9 * np.log((y - mean) @ precision @ (y - mean))
            - np.linalg.slogdet(precision)[1]
        )
        return deviance + 18 * num_params / (
            8 - num_params
        ), mean + cross_covariance @ precision @ (y - mean)

    grid = np.linspace(-0.9, 0.9, 37)
    lags = np.arange(300)
    candidates = [("ARIMA(0,0,0)", 0.0**lags, 2)]
    candidates += [("ARIMA(1,0,0)", ar**lags, 3) for ar in grid]
    candidates += [("ARIMA(0,0,1)", np.r_[1, ma, np.zeros(10)], 3) for ma in grid]
    series = np.random.default_rng(9).normal(50, 10, (150, 9))

    fit = fit_arima(series, 1)

    assert set(fit["spec"]) >= {spec for spec, _, _ in candidates}
    for y, spec, y_hat in zip(series, fit["spec"], fit["y_hat"][:, 0]):
        if any(spec == name for name, _, _ in candidates):
            (_, expected), best_spec = min(
                (reference_fit(y, impulse_response, num_params), name)
                for name, impulse_response, num_params in candidates
            )
            assert (spec, y_hat) == (best_spec, pytest.approx(expected))


def test_models_are_ranked_by_holdout_mae(spark, folder):
    series = build_monthly_series(spark, folder)
    ranking_pdf = queries.forecast_model_ranking(spark, folder).toPandas()
    assert len(ranking_pdf) == 3 * len(series)
    for route, route_pdf in ranking_pdf.groupby(list(ROUTE_KEYS)):
        actual = route_pdf.filter(regex="^y_...$").to_numpy()
        predicted = route_pdf.filter(like="y_hat").to_numpy()
        assert sorted(route_pdf.model) == ["arima", "ets", "theta"]
        assert (actual == series[route][9:]).all()
        np.testing.assert_allclose(
            route_pdf.mae, np.abs(actual - predicted).mean(axis=1)
        )
        assert (
            route_pdf.mae_rank[
                np.abs(predicted - series[route][:9].mean()).max(axis=1) < 1e-9
            ].nunique()
            <= 1
        )
        assert list(route_pdf.mae_rank) == list(route_pdf.mae.rank(method="min"))
    total_baseline_mae = sum(
        np.abs(y[9:] - y[:9].mean()).mean() for y in series.values()
    )
    assert (
        ranking_pdf.groupby(list(ROUTE_KEYS)).mae.min().sum()
        <= 1.1 * total_baseline_mae
    )


def test_demand_forecast_flags_best_model(spark, folder):
    flights_df = read_flights(spark, folder)
    totals = bag(flights_df.where("year = 2015"), "month")
    forecast_pdf = (
        queries.demand_forecast(spark, folder)
        .toPandas()
        .sort_values(["model", "ds"], ignore_index=True)
    )

    assert set(forecast_pdf.unique_id) == {"total"}
    assert list(forecast_pdf.ds) == FORECAST_MONTHS * 3
    assert (
        (forecast_pdf.lo < forecast_pdf.y_hat) & (forecast_pdf.y_hat < forecast_pdf.hi)
    ).all()
    np.testing.assert_array_equal(
        forecast_pdf.y, ([totals[10], totals[11], totals[12]] + [np.nan] * 6) * 3
    )
    np.testing.assert_allclose(
        forecast_pdf.mae,
        (forecast_pdf.y - forecast_pdf.y_hat)
        .abs()
        .groupby(forecast_pdf.model)
        .transform("mean"),
    )
    assert list(forecast_pdf.is_best) == list(
        forecast_pdf.mae == forecast_pdf.mae.min()
    )

    train_only_pdf = demand_forecast(
        flights_df.where("year = 2015 AND month <= 9")
    ).toPandas()
    output_cols = ["spec", "y_hat", "lo", "hi"]
    pd.testing.assert_frame_equal(
        train_only_pdf.sort_values(["model", "ds"], ignore_index=True)[output_cols],
        forecast_pdf[output_cols],
    )


def test_airlines_are_forecast_independently(spark, odd_dir):
    series = build_monthly_series(spark, odd_dir, ["airline"])
    forecast_pdf = (
        queries.airline_demand_forecast(spark, odd_dir).toPandas().sort_values("ds")
    )
    assert len(forecast_pdf) == 27 * len(series)
    for (airline, model), group_pdf in forecast_pdf.groupby(["airline", "model"]):
        standalone_fit = TUNED_MODELS[model].fit(series[airline,][None, :9], 9)
        y_hat = standalone_fit["y_hat"][0]
        margin = Z * standalone_fit["sigma"][0]
        expected = np.maximum(np.c_[y_hat, y_hat - margin, y_hat + margin], 0)
        np.testing.assert_allclose(
            group_pdf[["y_hat", "lo", "hi"]], expected, rtol=1e-6, atol=1e-6
        )
        np.testing.assert_allclose(
            group_pdf.mae, (group_pdf.y - group_pdf.y_hat).abs().mean()
        )


def test_silver_report_matches_queries_on_raw_flights(spark, lake, odd_dir):
    flights_df = read_flights(spark, odd_dir)
    publish_silver(lake, flights_df)
    report_df = publish_silver_report(lake)
    expected_by_question = {
        "monthly_delays": questions.monthly_delays(flights_df),
        "monthly_change": questions.monthly_change(flights_df),
        "demand_forecast": demand_forecast(flights_df).drop("unique_id"),
    }
    for name, expected_df in expected_by_question.items():
        assert bag(
            report_df.where(report_df.question == name), *expected_df.columns
        ) == bag(expected_df)
    assert bag(forecast_from_lake(lake, ["airline"])) == bag(
        queries.airline_demand_forecast(spark, odd_dir)
    )


def test_airport_forecasts_match_holdout_year_seasonality(spark, data_dir):
    # Use sf0.1: at smaller scale factors, sampling noise in the monthly totals is as large as the seasonal effect.
    data_dir = str(Path(data_dir).with_name("sf0.1"))
    forecast_pdf = queries.seasonal_airport_forecast(spark, data_dir).toPandas()
    actual_pdf = (
        spark.read.parquet(f"{data_dir}/flights_2016.parquet")
        .groupBy("month")
        .count()
        .orderBy("month")
        .toPandas()
    )
    monthly_pdf = forecast_pdf.pivot(
        index="ds", columns="origin_airport", values="y_hat"
    )
    busiest_pdf = monthly_pdf[monthly_pdf.sum().nlargest(20).index]
    assert (forecast_pdf[["y_hat", "lo", "hi"]] >= 0).all(axis=None)
    assert (
        busiest_pdf.iloc[6] > busiest_pdf.iloc[1]
    ).sum() >= 18 and busiest_pdf.LAX.iloc[6] > busiest_pdf.LAX.iloc[1]
    assert np.corrcoef(monthly_pdf.sum(axis=1), actual_pdf["count"])[0, 1] > 0.8


def test_packs_long_format_series_into_arrays(spark, odd_dir):
    packed = dict(
        pack_long_series(hierarchy_series(read_flights(spark, odd_dir))).collect()
    )
    assert packed["route:LAX>JFK"] == list(
        build_monthly_series(spark, odd_dir)["LAX", "JFK"]
    )


def test_timeline_can_span_year_boundary(spark):
    timeline = Timeline(
        datetime.date(2014, 11, 1), train_months=2, test_months=1, horizon=2
    )
    months = [(2014, 10), (2014, 11), (2014, 12), (2014, 12), (2014, 13), (2015, 1)]
    flights_df = make_df(
        spark, [make_flight(year=year, month=month) for year, month in months]
    )
    forecast_df = forecast(
        build_flight_series(flights_df, ["airline"], timeline), "mean", timeline
    )
    assert bag(forecast_df, "ds", "y", "y_hat") == {
        (datetime.date(2015, 1, 1), 1, 1.5): 1,
        (datetime.date(2015, 2, 1), None, 1.5): 1,
    }


def test_daily_forecast_is_competitive_with_weekday_mean_baseline(spark, data_dir):
    flights_pdf = read_flights(spark, data_dir).toPandas()
    dates = pd.to_datetime(flights_pdf[["year", "month", "day"]], errors="coerce")
    counts = pd.crosstab(dates, flights_pdf.origin_airport).reindex(
        pd.date_range("2014-01-01", "2015-12-31"), fill_value=0
    )
    counts = counts.loc[:, counts[:"2015-09-30"].any()]
    train = counts[:"2015-09-30"][-364:]
    actual = counts["2015-10-01":]
    baseline = train.groupby(train.index.weekday).mean().loc[actual.index.weekday]
    baseline_rmse = np.sqrt(np.square(baseline.to_numpy() - actual.to_numpy()).mean())

    forecast_pdf = queries.daily_departure_forecast(spark, data_dir).toPandas()

    np.testing.assert_array_equal(
        forecast_pdf.pivot(index="ds", columns="origin_airport", values="y"), actual
    )
    assert (
        (forecast_pdf.lo >= 0)
        & forecast_pdf.y_hat.between(forecast_pdf.lo, forecast_pdf.hi)
    ).all()
    assert (
        np.sqrt(np.square(forecast_pdf.y - forecast_pdf.y_hat).mean())
        <= 1.02 * baseline_rmse
    )
    assert forecast_pdf.y.between(forecast_pdf.lo, forecast_pdf.hi).mean() >= 0.85
    assert (forecast_pdf.hi - forecast_pdf.lo).mean() <= 4 * baseline_rmse


def test_oldest_training_day_affects_daily_forecast(spark):
    def get_forecast_total(num_old_flights):
        flights_df = make_df(
            spark, [make_flight(month=9), *[make_flight(year=2014)] * num_old_flights]
        )
        return forecast_daily_departures(flights_df).toPandas().y_hat.sum()

    assert get_forecast_total(5) > get_forecast_total(0)
