"""Forecast daily departures per airport from a historical level and weekly seasonality.

Most airports have too few flights to estimate their own weekly seasonality, so their weekday shares
are shrunk towards the network-wide shares, with stronger shrinkage for smaller airports. Month effects
are omitted because they are confounded with the trend when there is less than two years of data.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    expr,
    lit,
    sequence,
    sqrt,
    struct,
    when,
)

from flightlake.models.distributions import normal_critical_value
from flightlake.operators.airports import aggregate_by_airport_day
from flightlake.scratch import checkpoint

# Half-life of the exponential decay that down-weights older training days.
HALF_LIFE_DAYS = 365

# Prior strength: the flight count at which airport and network weekday shares have equal weight.
PRIOR_FLIGHTS = 5_000


def forecast_daily_departures(
    flights: DataFrame,
    train_from: datetime.date = datetime.date(2014, 1, 1),
    train_until: datetime.date = datetime.date(2015, 9, 30),
    days_ahead: int = 92,
    level: float = 0.9,
) -> DataFrame:
    """Return actual and forecast daily departures over the horizon for each airport in the training data.

    Prediction intervals are based on each airport's training residuals, using the same decay weights.
    """
    day_lags = range((train_until - train_from).days + 1)
    if len(day_lags) < 7:
        raise ValueError(
            "Learning the weekly season takes at least a week of training days."
        )
    end_date = train_until + datetime.timedelta(days_ahead)
    date, actual = col("ds"), col("y")
    weight = when(
        date <= train_until,
        F.pow(0.5, datediff(lit(train_until), date) / HALF_LIFE_DAYS),
    )

    def weighted_weekday_mean(weekday: int) -> Column:
        total_weight = sum(
            0.5 ** (lag / HALF_LIFE_DAYS)
            for lag in day_lags[(train_until.weekday() - weekday) % 7 :: 7]
        )
        return (
            F.sum(when(F.weekday(date) == weekday, weight * actual).otherwise(0))
            / total_weight
        )

    counts_df = checkpoint(
        aggregate_by_airport_day(
            flights.filter(col("year").between(train_from.year, end_date.year))
        )
        .selectExpr("origin_airport", "flight_date AS ds", "double(total_flights) AS y")
        .filter(date.between(train_from, end_date))
    )
    train_df = counts_df.filter(date <= train_until)
    means = [weighted_weekday_mean(weekday) for weekday in range(7)]
    profile = struct(
        F.sum(weight * actual).alias("flights"),
        sum(means).alias("week"),
        array(means).alias("days"),
    )

    airport_share, network_share = (
        expr(f"{name}.days[weekday(ds)] / {name}.week") for name in ("own", "network")
    )
    airport_flights = col("own.flights")
    smoothed_share = (
        airport_flights * airport_share + PRIOR_FLIGHTS * network_share
    ) / (airport_flights + PRIOR_FLIGHTS)
    fitted_df = (
        train_df.groupBy("origin_airport")
        .agg(profile.alias("own"))
        .withColumn("network", train_df.agg(profile).scalar())
        .withColumn("ds", explode(sequence(lit(train_from), lit(end_date))))
        .select(
            "origin_airport", "ds", (col("own.week") * smoothed_share).alias("y_hat")
        )
        .join(counts_df, ["origin_airport", "ds"], "left")
        .fillna({"y": 0.0})
    )

    airport_window = Window.partitionBy("origin_airport")
    variance = F.sum(weight * F.pow(actual - col("y_hat"), 2)).over(
        airport_window
    ) / F.sum(weight).over(airport_window)
    return (
        fitted_df.withColumn("reach", normal_critical_value(level) * sqrt(variance))
        .filter(date > train_until)
        .selectExpr(
            "origin_airport",
            "ds",
            "y",
            "y_hat",
            "greatest(y_hat - reach, 0D) AS lo",
            "y_hat + reach AS hi",
        )
    )
