"""Time series reports per origin airport. Window functions run over daily aggregates, never individual flights."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, try_divide, unix_date

from flightlake.functions import measures
from flightlake.functions.dates import hhmm_to_minutes, flight_date
from flightlake.schemas import DAY_KEYS


def aggregate_by_airport_day(flights: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``total_flights`` and ``aggregates`` per origin and ``flight_date``, dropping invalid dates."""
    daily = flights.groupBy("origin_airport", *DAY_KEYS).agg(
        measures.row_count().alias("total_flights"), *aggregates
    )
    return (
        daily.withColumn("flight_date", flight_date())
        .filter("flight_date IS NOT NULL")
        .drop(*DAY_KEYS)
    )


def weekday_hour_delays(flights: DataFrame) -> DataFrame:
    """Aggregate departures and delays by airport, weekday and scheduled hour. Invalid times get a null hour."""
    hour = floor(hhmm_to_minutes("scheduled_departure") / 60).cast("int")
    return flights.groupBy(
        "origin_airport", "day_of_week", hour.alias("departure_hour")
    ).agg(
        measures.row_count().alias("total_flights"),
        measures.delayed_count().alias("total_delayed"),
        measures.cancelled_count().alias("cancelled_flights"),
        measures.mean_flown_delay("departure_delay").alias("avg_departure_delay"),
    )


def airport_rolling_week(flights: DataFrame) -> DataFrame:
    """Compute each airport's traffic, cancellations and mean delay over a rolling 7-day window ending on each date."""
    delay = measures.flown_delay("departure_delay")
    daily = aggregate_by_airport_day(
        flights,
        measures.delayed_count().alias("delayed"),
        measures.cancelled_count().alias("cancellations"),
        F.sum(delay).alias("delay_minutes"),
        count(delay).alias("delay_count"),
    )
    window_7d = (
        Window.partitionBy("origin_airport").orderBy("day_number").rangeBetween(-6, 0)
    )
    return daily.withColumn("day_number", unix_date("flight_date")).select(
        "origin_airport",
        "flight_date",
        "total_flights",
        F.sum("total_flights").over(window_7d).alias("flights_7d"),
        F.sum("delayed").over(window_7d).alias("delayed_7d"),
        F.sum("cancellations").over(window_7d).alias("cancelled_7d"),
        try_divide(
            F.sum("delay_minutes").over(window_7d), F.sum("delay_count").over(window_7d)
        ).alias("avg_departure_delay_7d"),
    )


def weather_spells(flights: DataFrame, minutes_per_flight: float = 5) -> DataFrame:
    """Find runs of consecutive dates on which an airport's weather delay averaged at least ``minutes_per_flight``."""
    daily = aggregate_by_airport_day(
        flights,
        measures.cancelled_count().alias("cancelled_flights"),
        measures.total_minutes("weather_delay").alias("weather_minutes"),
    )
    disrupted_days = daily.filter(
        col("weather_minutes") >= col("total_flights") * minutes_per_flight
    )
    # Gaps and islands: date minus row number is constant across consecutive dates and changes at every gap.
    row_number = F.row_number().over(
        Window.partitionBy("origin_airport").orderBy("flight_date")
    )
    return (
        disrupted_days.withColumn("spell", unix_date("flight_date") - row_number)
        .groupBy("origin_airport", "spell")
        .agg(
            F.min("flight_date").alias("first_date"),
            F.max("flight_date").alias("last_date"),
            measures.row_count().cast("int").alias("spell_days"),
            *(
                F.sum(name).alias(name)
                for name in ("total_flights", "cancelled_flights", "weather_minutes")
            ),
        )
        .drop("spell")
    )
