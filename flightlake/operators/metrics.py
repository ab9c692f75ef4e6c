"""Silver layer metrics: on-time performance per day, per airline and month, and per origin airport.

Rows with a null grouping key are excluded, and rows without a flight number are not counted as
flights. Bronze contains no such rows, but the metrics can also be computed from an unvalidated source.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from flightlake.functions import measures
from flightlake.functions.missing import all_not_null, known
from flightlake.schemas import DAY_KEYS
from flightlake.scratch import checkpoint

AIRLINE_MONTH_KEYS = ("month", "airline")
SUM_KEYS = ("year", *AIRLINE_MONTH_KEYS, "origin_airport")


def _count_aggregates() -> list[Column]:
    return [
        count("flight_number").alias("total_flights"),
        measures.delayed_count().alias("total_delayed"),
        measures.cancelled_sum().alias("total_cancelled"),
    ]


def daily_metrics(flights: DataFrame) -> DataFrame:
    """Compute daily counts, plus mean delays for non-cancelled flights. Supports streaming DataFrames."""
    return (
        flights.filter(all_not_null(*DAY_KEYS))
        .groupBy(*DAY_KEYS)
        .agg(
            *_count_aggregates(),
            measures.mean_flown_delay("departure_delay").alias("avg_departure_delay"),
            measures.mean_flown_delay("arrival_delay").alias("avg_arrival_delay"),
        )
    )


def _compute_partial_sums(flights: DataFrame, *keys: str) -> DataFrame:
    """Compute per-group sums and counts. Unlike the means and percentages derived from them, these can be rolled up."""
    departure_delay = known("departure_delay")
    arrival_delay = known("arrival_delay")
    positive_flown_delay = when(
        measures.is_flown() & (departure_delay > 0), departure_delay
    )
    return flights.groupBy(*keys).agg(
        *_count_aggregates(),
        count(departure_delay).alias("departures"),
        F.sum(departure_delay).alias("departure_minutes"),
        count(arrival_delay).alias("arrivals"),
        F.sum(arrival_delay).alias("arrival_minutes"),
        measures.on_time_count().alias("on_time_arrivals"),
        count(positive_flown_delay).alias("flown_late"),
        F.sum(positive_flown_delay).alias("flown_late_minutes"),
        measures.total_minutes("weather_delay").alias("weather_minutes"),
    )


def month_sums(flights: DataFrame) -> DataFrame:
    """Compute partial sums per year, month, airline and origin, including null keys."""
    return _compute_partial_sums(flights, *SUM_KEYS)


def _roll_up_sums(sums: DataFrame, *keys: str) -> DataFrame:
    return sums.groupBy(*keys).agg(
        *(
            expr(f"sum({name}) AS {name}")
            for name in sums.columns
            if name not in SUM_KEYS
        )
    )


def _derive_monthly_metrics(sums: DataFrame, *keys: str) -> DataFrame:
    return sums.filter(all_not_null(*keys)).select(
        *keys,
        "total_flights",
        "total_delayed",
        "total_cancelled",
        expr("try_divide(arrival_minutes, arrivals) AS avg_arrival_delay"),
        measures.percent(col("on_time_arrivals"), col("arrivals")).alias("on_time_pct"),
    )


def monthly_metrics(flights: DataFrame, by_year: bool = False) -> DataFrame:
    """Compute counts and on-time arrival metrics per month and airline. Years are combined unless ``by_year``."""
    keys = ("year", *AIRLINE_MONTH_KEYS) if by_year else AIRLINE_MONTH_KEYS
    return _derive_monthly_metrics(_compute_partial_sums(flights, *keys), *keys)


def monthly_metrics_from_sums(sums: DataFrame) -> DataFrame:
    """Compute `monthly_metrics` from the output of `month_sums`."""
    return _derive_monthly_metrics(
        _roll_up_sums(sums, *AIRLINE_MONTH_KEYS), *AIRLINE_MONTH_KEYS
    )


def _derive_airport_metrics(sums: DataFrame) -> DataFrame:
    airport_totals = checkpoint(
        sums.selectExpr(
            "origin_airport",
            "total_flights AS total_departures",
            "total_delayed",
            "total_cancelled",
            "try_divide(departure_minutes, departures) AS avg_departure_delay",
            "weather_minutes",
        )
    )
    # Rows with a null origin count toward the grand total, so filter them out last.
    total_minutes = airport_totals.agg(F.sum("weather_minutes")).scalar()
    weather_pct = when(
        total_minutes > 0, col("weather_minutes") / total_minutes * 100
    ).otherwise(0.0)
    return (
        airport_totals.withColumn("weather_delay_pct", weather_pct)
        .filter(all_not_null("origin_airport"))
        .drop("weather_minutes")
    )


def airport_metrics(flights: DataFrame) -> DataFrame:
    """Compute counts, mean departure delay and share of total weather delay minutes per origin airport."""
    return _derive_airport_metrics(_compute_partial_sums(flights, "origin_airport"))


def airport_metrics_from_sums(sums: DataFrame) -> DataFrame:
    """Compute `airport_metrics` from the output of `month_sums`."""
    return _derive_airport_metrics(_roll_up_sums(sums, "origin_airport"))
