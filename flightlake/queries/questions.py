"""The eight standard analytics queries, available individually and as a combined report."""

from pyspark.sql import DataFrame, SparkSession

from flightlake import tables
from flightlake.operators import questions
from flightlake.plans.report import QUESTIONS, publish_report
from flightlake.plans.silver import publish_daily
from flightlake.queries.shared_sql import CLEAN_CTE
from flightlake.sources.datasets import read_flights
from flightlake.sources.lake import Lake


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest directed routes."""
    return questions.top_routes(read_flights(spark, data_dir))


TOP_ROUTES_SQL = """
SELECT origin_airport, destination_airport, count(*) AS numero_vuelos_por_ruta
FROM flights GROUP BY ALL ORDER BY 3 DESC, 1, 2 LIMIT 10"""


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten airlines with the highest cancellation rate."""
    return questions.cancellation_rates(read_flights(spark, data_dir))


CANCELLATION_RATES_SQL = """
SELECT airline, count(*) AS total_flights, count(*) FILTER (cancelled = 1) AS cancelled_flights,
       cancelled_flights / total_flights AS avg_cancellations
FROM flights GROUP BY 1 ORDER BY 4 DESC, 1 LIMIT 10"""


def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per cancellation reason."""
    return questions.cancellation_reasons(read_flights(spark, data_dir))


CANCELLATION_REASONS_SQL = """
SELECT cancellation_reason, count(cancellation_reason) AS count_cancellation_number
FROM flights GROUP BY 1 HAVING count_cancellation_number > 0 ORDER BY 2 DESC, 1"""


def monthly_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departure delay per month for non-cancelled flights that departed late."""
    return questions.monthly_delays(read_flights(spark, data_dir))


MONTHLY_DELAYS_SQL = f"""
WITH {CLEAN_CTE}, late AS (SELECT month, departure_delay AS lost FROM clean WHERE lost > 0 AND cancelled = 0)
SELECT month, sum(lost) AS sum_departure_delay, avg(lost) AS avg_departure_delay,
       count(lost) AS count_delay_per_month
FROM late GROUP BY 1"""


def weather_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten origin airports with the highest total weather delay."""
    return questions.weather_airports(read_flights(spark, data_dir))


WEATHER_AIRPORTS_SQL = f"""
WITH {CLEAN_CTE}
SELECT origin_airport, sum(weather_delay) AS sum_weather_delay
FROM clean GROUP BY 1 HAVING count(weather_delay) > 0 ORDER BY 2 DESC, 1 LIMIT 10"""


def worst_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight with the longest arrival delay per airline, including ties."""
    return questions.worst_arrivals(read_flights(spark, data_dir))


WORST_ARRIVALS_SQL = f"""
WITH {CLEAN_CTE}
SELECT airline, flight_number, arrival_delay, origin_airport, destination_airport,
       1 AS most_delay_flight_per_airline
FROM clean QUALIFY arrival_delay IS NOT DISTINCT FROM max(arrival_delay) OVER (PARTITION BY airline)
ORDER BY 3 DESC NULLS FIRST, 1, 2, 4, 5"""


def monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month change in flight count for 2015."""
    return questions.monthly_change(read_flights(spark, data_dir))


def monthly_change_from_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``monthly_change`` from the published daily table instead of the flight records."""
    lake = Lake.scratch(spark)
    publish_daily(lake, read_flights(spark, data_dir))
    return questions.monthly_change_from_totals(lake.read(tables.DAILY))


MONTHLY_CHANGE_SQL = """
WITH months AS (SELECT month, count(*) AS n FROM flights WHERE year = 2015 GROUP BY 1)
SELECT this.month, this.n AS total_vuelos, earlier.n AS vuelos_mes_anterior,
       this.n - earlier.n AS diferencia_absoluta, 100 * (this.n - earlier.n) / earlier.n AS cambio_porcentual
FROM months this ASOF LEFT JOIN months earlier ON this.month > earlier.month ORDER BY 1"""


def first_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five scheduled departures from the main hub on 2015-01-01."""
    return questions.first_departures(read_flights(spark, data_dir))


def first_departures_everywhere(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five scheduled departures per airport and day."""
    return questions.first_departures_everywhere(read_flights(spark, data_dir))


FIRST_DEPARTURES_EVERYWHERE_SQL = """
SELECT year, month, day, origin_airport, (row_number() OVER board)::INT AS rn,
       flight_number, airline, destination_airport, scheduled_departure
FROM flights
WINDOW board AS (PARTITION BY year, month, day, origin_airport
                 ORDER BY scheduled_departure, airline, flight_number, destination_airport)
QUALIFY rn <= 5"""

FIRST_DEPARTURES_SQL = f"""
SELECT * EXCLUDE (year, month, day, origin_airport) FROM ({FIRST_DEPARTURES_EVERYWHERE_SQL})
WHERE (origin_airport, year, month, day) = ('LAX', 2015, 1, 1) ORDER BY rn"""


def analytics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the results of all eight queries and return the row count and control total of each."""
    return publish_report(Lake.scratch(spark), read_flights(spark, data_dir))


_ANSWERS_SQL = {
    "top_routes": TOP_ROUTES_SQL,
    "cancellation_rates": CANCELLATION_RATES_SQL,
    "cancellation_reasons": CANCELLATION_REASONS_SQL,
    "monthly_delays": MONTHLY_DELAYS_SQL,
    "weather_airports": WEATHER_AIRPORTS_SQL,
    "worst_arrivals": WORST_ARRIVALS_SQL,
    "monthly_change": MONTHLY_CHANGE_SQL,
    "first_departures": FIRST_DEPARTURES_SQL,
}

ANALYTICS_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS question, count(*) AS row_count,
               coalesce(sum({QUESTIONS[name].control_column}), 0)::DOUBLE AS control_total FROM ({query})"""
    for name, query in _ANSWERS_SQL.items()
)
