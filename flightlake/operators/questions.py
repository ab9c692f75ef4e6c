"""The eight standard report queries on a flights table. Top-k results break ties by code."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    desc,
    desc_nulls_first,
    expr,
    lag,
    lit,
    row_number,
)

from flightlake.functions import measures
from flightlake.functions.missing import is_not_missing, known
from flightlake.operators.sizing import broadcast_if_small
from flightlake.schemas import DAY_KEYS, ROUTE_KEYS

MAIN_HUB = "LAX"
REPORT_YEAR = 2015

DEPARTURE_ORDER = (
    "scheduled_departure",
    "airline",
    "flight_number",
    "destination_airport",
)
DEPARTURE_COLUMNS = (
    "rn",
    "flight_number",
    "airline",
    "destination_airport",
    "scheduled_departure",
)


def top_routes(flights: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` directed routes with the most flights, including cancelled flights."""
    counts = flights.groupBy(*ROUTE_KEYS).agg(
        measures.row_count().alias("numero_vuelos_por_ruta")
    )
    return counts.orderBy(desc("numero_vuelos_por_ruta"), *ROUTE_KEYS).limit(k)


def cancellation_rates(flights: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` airlines with the highest cancellation rate."""
    return (
        flights.groupBy("airline")
        .agg(
            measures.row_count().alias("total_flights"),
            measures.cancelled_count().alias("cancelled_flights"),
        )
        .withColumn(
            "avg_cancellations", col("cancelled_flights") / col("total_flights")
        )
        .orderBy(desc("avg_cancellations"), "airline")
        .limit(k)
    )


def cancellation_reasons(flights: DataFrame) -> DataFrame:
    """Count flights per non-null cancellation reason, most frequent first, regardless of the cancellation flag."""
    return (
        flights.filter(col("cancellation_reason").isNotNull())
        .groupBy("cancellation_reason")
        .agg(measures.row_count().alias("count_cancellation_number"))
        .orderBy(desc("count_cancellation_number"), "cancellation_reason")
    )


def monthly_delays(flights: DataFrame, by_year: bool = False) -> DataFrame:
    """Aggregate positive departure delays of flown flights by month. Years are combined unless ``by_year`` is set."""
    group_keys = ("year", "month") if by_year else ("month",)
    return (
        flights.filter(
            measures.is_flown()
            & is_not_missing("departure_delay")
            & (col("departure_delay") > 0)
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("departure_delay").alias("sum_departure_delay"),
            avg("departure_delay").alias("avg_departure_delay"),
            measures.row_count().alias("count_delay_per_month"),
        )
    )


def monthly_delays_from_sums(sums: DataFrame) -> DataFrame:
    """Compute `monthly_delays` from the silver monthly sums, without scanning the flights table."""
    return (
        sums.filter("flown_late > 0")
        .groupBy("month")
        .agg(
            expr("sum(flown_late_minutes) AS sum_departure_delay"),
            expr("sum(flown_late_minutes) / sum(flown_late) AS avg_departure_delay"),
            expr("sum(flown_late) AS count_delay_per_month"),
        )
    )


def weather_airports(flights: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` origin airports by total weather delay, excluding those with no recorded value."""
    return (
        flights.filter(is_not_missing("weather_delay"))
        .groupBy("origin_airport")
        .agg(F.sum("weather_delay").alias("sum_weather_delay"))
        .orderBy(desc("sum_weather_delay"), "origin_airport")
        .limit(k)
    )


def worst_arrivals(flights: DataFrame) -> DataFrame:
    """Return each airline's most delayed arrivals, including ties. If it has no recorded delay, all its flights tie.

    A window rank would sort every flight and could send a whole airline to one task. Joining back
    the per-airline maximum avoids both. The rebalance hint lets the final sort sample the few
    matching rows instead of rescanning the flights.
    """
    arrivals = flights.select(
        "airline",
        "flight_number",
        known("arrival_delay").alias("arrival_delay"),
        *ROUTE_KEYS
    )
    max_delays = arrivals.groupBy(col("airline").alias("code")).agg(
        F.max("arrival_delay").alias("worst")
    )
    return (
        arrivals.join(
            broadcast_if_small(max_delays),
            expr("airline <=> code AND arrival_delay <=> worst"),
            "left_semi",
        )
        .withColumn("most_delay_flight_per_airline", lit(1))
        .hint("rebalance")
        .orderBy(
            desc_nulls_first("arrival_delay"), "airline", "flight_number", *ROUTE_KEYS
        )
    )


def monthly_change(flights: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Compare each month's flight count in ``year`` with the nearest earlier month that has flights."""
    year_flights = flights.filter(col("year") == year)
    return _month_over_month(
        year_flights.groupBy("year", "month").agg(
            measures.row_count().alias("total_vuelos")
        )
    )


def monthly_change_from_totals(totals: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Compute `monthly_change` from the silver daily table or monthly sums, without scanning the flights table."""
    year_totals = totals.filter(col("year") == year)
    return _month_over_month(
        year_totals.groupBy("year", "month").agg(
            F.sum("total_flights").alias("total_vuelos")
        )
    )


def _month_over_month(totals: DataFrame) -> DataFrame:
    previous_total = lag("total_vuelos").over(
        Window.partitionBy("year").orderBy("month")
    )
    change = col("total_vuelos") - previous_total
    return totals.select(
        "month",
        "total_vuelos",
        previous_total.alias("vuelos_mes_anterior"),
        change.alias("diferencia_absoluta"),
        measures.percent(change, previous_total).alias("cambio_porcentual"),
    ).orderBy("month")


def first_departures_everywhere(flights: DataFrame, k: int = 5) -> DataFrame:
    """Return the first ``k`` scheduled departures per airport and day.

    Spark also applies the limit before the shuffle, so each task shuffles only ``k`` rows per airport and day.
    """
    departure_window = Window.partitionBy(*DAY_KEYS, "origin_airport").orderBy(
        *map(asc_nulls_last, DEPARTURE_ORDER)
    )
    return (
        flights.withColumn("rn", row_number().over(departure_window))
        .filter(col("rn") <= k)
        .select(*DAY_KEYS, "origin_airport", *DEPARTURE_COLUMNS)
    )


def first_departures(
    flights: DataFrame,
    airport: str = MAIN_HUB,
    date: datetime.date | str = datetime.date(REPORT_YEAR, 1, 1),
    k: int = 5,
) -> DataFrame:
    """Return the first ``k`` scheduled departures from ``airport`` on ``date``, including cancelled flights."""
    date = datetime.date.fromisoformat(str(date))
    date_filter = (
        (col("year") == date.year)
        & (col("month") == date.month)
        & (col("day") == date.day)
    )
    candidates = flights.filter(date_filter & (col("origin_airport") == airport))
    earliest = candidates.orderBy(*map(asc_nulls_last, DEPARTURE_ORDER)).limit(k)
    return (
        first_departures_everywhere(earliest, k)
        .select(*DEPARTURE_COLUMNS)
        .orderBy("rn")
    )
