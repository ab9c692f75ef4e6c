"""Demand forecasts. Monthly models train on January to September 2015 and forecast nine months."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from flightlake.models.backtest import backtest
from flightlake.models.daily import forecast_daily_departures
from flightlake.models.forecast import (
    forecast,
    forecast_with_shared_season,
    rank_models,
)
from flightlake.models.series import (
    Timeline,
    build_flight_series,
    hierarchy_series,
    pack_monthly_series,
)
from flightlake.plans import studies
from flightlake.schemas import ROUTE_KEYS
from flightlake.sources.datasets import read_flights


def _load_route_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_flight_series(read_flights(spark, data_dir), ROUTE_KEYS)


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly flight counts overall and per airline, origin and route, split into train and test."""
    return hierarchy_series(read_flights(spark, data_dir))


MONTHLY_SERIES_SQL = """
WITH counts AS (
    SELECT unique_id, month, count(*) AS n
    FROM (SELECT month, unnest(['total', 'airline:' || airline, 'origin:' || origin_airport,
                                'route:' || origin_airport || '>' || destination_airport]) AS unique_id
          FROM flights WHERE year = 2015 AND month BETWEEN 1 AND 12) GROUP BY ALL)
SELECT unique_id, make_date(2015, month, 1) AS ds, coalesce(n, 0)::DOUBLE AS y,
       CASE WHEN month <= 9 THEN 'train' ELSE 'test' END AS split
FROM (SELECT unique_id, unnest(range(1, 13)) AS month FROM (SELECT DISTINCT unique_id FROM counts))
LEFT JOIN counts USING (unique_id, month)"""


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast total monthly flights with three tuned models and flag the best one on the test months."""
    return studies.demand_forecast(read_flights(spark, data_dir))


def airline_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three tuned models for each airline, clipping negative forecasts to 0."""
    return studies.compare_forecasts(
        build_flight_series(read_flights(spark, data_dir), ["airline"]), clip=True
    )


def seasonal_airport_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 2016 monthly departures per origin from 2014-2015, using network and per-airport seasonality."""
    timeline = Timeline(
        datetime.date(2014, 1, 1), train_months=24, test_months=0, horizon=12
    )
    series = build_flight_series(
        read_flights(spark, data_dir), ["origin_airport"], timeline
    )
    forecasts = forecast_with_shared_season(series, "ets", timeline)
    return forecasts.select("origin_airport", "ds", "spec", "y_hat", "lo", "hi")


def forecast_mean_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each route with its historical mean, including 90% prediction intervals."""
    return forecast(_load_route_series(spark, data_dir), "mean").selectExpr(
        *ROUTE_KEYS, "ds", "y AS actual", "y_hat", "lo", "hi"
    )


FORECAST_MEAN_BANDS_SQL = """
WITH counts AS (
    SELECT origin_airport, destination_airport, month, count(*) AS n
    FROM flights WHERE year = 2015 AND month BETWEEN 1 AND 12 GROUP BY ALL),
filled AS (
    SELECT origin_airport, destination_airport, month, coalesce(n, 0)::DOUBLE AS y
    FROM (SELECT *, unnest(range(1, 19)) AS month
          FROM (SELECT DISTINCT origin_airport, destination_airport FROM counts WHERE month <= 9))
    LEFT JOIN counts USING (origin_airport, destination_airport, month)),
fits AS (
    SELECT origin_airport, destination_airport, avg(y) AS y_hat, 1.6448536 * stddev_samp(y) AS reach
    FROM filled WHERE month <= 9 GROUP BY ALL)
SELECT origin_airport, destination_airport, (DATE '2014-12-01' + to_months(month::INT))::DATE AS ds,
       CASE WHEN month <= 12 THEN y END AS actual, y_hat, y_hat - reach AS lo, y_hat + reach AS hi
FROM filled JOIN fits USING (origin_airport, destination_airport) WHERE month > 9"""


def forecast_auto_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each route with an auto-selected ARIMA model, including 90% prediction intervals."""
    return forecast(_load_route_series(spark, data_dir), "arima").select(
        *ROUTE_KEYS, "ds", "spec", "y_hat", "lo", "hi"
    )


def forecast_auto_ets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each route with an auto-selected exponential smoothing model, including fitted parameters."""
    return forecast(_load_route_series(spark, data_dir), "ets").select(
        *ROUTE_KEYS,
        "ds",
        "spec",
        "alpha",
        "beta",
        "phi",
        "level0",
        "trend0",
        "y_hat",
        "lo",
        "hi",
    )


def forecast_auto_theta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each route with an optimised Theta model, including fitted parameters."""
    return forecast(_load_route_series(spark, data_dir), "theta").select(
        *ROUTE_KEYS, "ds", "alpha", "theta", "level0", "y_hat", "lo", "hi"
    )


def forecast_model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three tuned models for each route by MAE over the last quarter of 2015."""
    test_months = list(enumerate(("oct", "nov", "dec")))
    return rank_models(_load_route_series(spark, data_dir)).selectExpr(
        *ROUTE_KEYS,
        "model",
        *(f"y[{9 + step}] AS y_{month}" for step, month in test_months),
        *(f"y_hat[{step}] AS y_hat_{month}" for step, month in test_months),
        "mae",
        "mae_rank",
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backtest errors per airport over rolling nine-month training windows in 2014 and 2015."""
    return backtest(
        pack_monthly_series(
            read_flights(spark, data_dir),
            ["origin_airport"],
            datetime.date(2014, 1, 1),
            24,
        )
    )


FORECAST_BACKTEST_SQL = """
WITH counts AS (
    SELECT origin_airport, (year - 2014) * 12 + month AS t, count(*) AS n
    FROM flights WHERE year IN (2014, 2015) AND month BETWEEN 1 AND 12 GROUP BY ALL),
series AS (
    SELECT origin_airport, t, coalesce(n, 0)::DOUBLE AS y
    FROM (SELECT *, unnest(range(1, 25)) AS t FROM (SELECT DISTINCT origin_airport FROM counts))
    LEFT JOIN counts USING (origin_airport, t)),
fits AS (
    SELECT origin_airport, t, avg(y) OVER w AS mean, regr_slope(y, t) OVER w AS slope,
           list_reduce(list(y) OVER w, lambda level, next: (level + next) / 2) AS smoothed
    FROM series WINDOW w AS (PARTITION BY origin_airport ORDER BY t ROWS 8 PRECEDING) QUALIFY t BETWEEN 9 AND 21),
forecasts AS (
    SELECT origin_airport, t + horizon AS t, horizon, unnest(['mean', 'smoothed', 'trend']) AS model,
           unnest([mean, smoothed, mean + slope * (4 + horizon)]) AS y_hat
    FROM (SELECT *, unnest([1, 2, 3]) AS horizon FROM fits))
SELECT origin_airport, model, horizon, avg(abs(y - y_hat)) AS mae, sqrt(avg((y - y_hat) ** 2)) AS rmse
FROM forecasts JOIN series USING (origin_airport, t) GROUP BY ALL"""


def daily_departure_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily departures per airport for the last quarter of 2015."""
    return forecast_daily_departures(read_flights(spark, data_dir))
