"""Reports on airlines, routes, airports and aircraft."""

from pyspark.sql import DataFrame, SparkSession

from flightlake.operators import airlines, airports, rotations, routes, sketches
from flightlake.queries.shared_sql import CLEAN_CTE, DATED_CTE
from flightlake.schemas import DELAY_CAUSES
from flightlake.sources.datasets import read_dataset, read_flights


def airline_year_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by on-time performance in each year, including airline names."""
    return airlines.airline_year_scorecard(
        read_flights(spark, data_dir), read_dataset(spark, data_dir, "airlines")
    )


AIRLINE_YEAR_SCORECARD_SQL = f"""
WITH {CLEAN_CTE}, yearly AS (
    SELECT year, airline, count(*) AS total_flights,
           100 * count(*) FILTER (departure_delay > 0) / count(*) AS delayed_pct,
           100 * count(*) FILTER (cancelled = 1) / count(*) AS cancelled_pct,
           100 * count(*) FILTER (arrival_delay <= 15) / nullif(count(arrival_delay), 0) AS on_time_pct
    FROM clean GROUP BY ALL)
SELECT year, airline, (SELECT min(l.airline) FROM airlines l WHERE l.iata_code = y.airline) AS airline_name,
       total_flights, delayed_pct, cancelled_pct, on_time_pct,
       CASE WHEN on_time_pct IS NOT NULL
            THEN (SELECT 1 + count(*) FROM yearly o WHERE o.year = y.year AND o.on_time_pct > y.on_time_pct)::INT
       END AS on_time_rank,
       on_time_pct - (SELECT o.on_time_pct FROM yearly o
                      WHERE o.airline = y.airline AND o.year = y.year::INT - 1) AS on_time_change
FROM yearly y"""


def delay_cause_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each airline's monthly delay minutes by the five delay causes."""
    return airlines.delay_cause_shares(read_flights(spark, data_dir))


DELAY_CAUSE_SHARES_SQL = f"""
WITH {CLEAN_CTE}, causes AS (
    SELECT year, month, airline, cause, coalesce(sum(lost), 0) AS delay_minutes,
           count(*) FILTER (lost > 0) AS flights_affected
    FROM clean UNPIVOT INCLUDE NULLS (lost FOR cause IN ({", ".join(DELAY_CAUSES)})) GROUP BY ALL)
SELECT *, CASE WHEN sum(delay_minutes) OVER w > 0 THEN 100 * delay_minutes / sum(delay_minutes) OVER w END AS share_pct
FROM causes WINDOW w AS (PARTITION BY year, month, airline)"""


def cancellation_reason_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancellations per airline and month, pivoted by reason."""
    return airlines.cancellation_reason_matrix(read_flights(spark, data_dir))


CANCELLATION_REASON_MATRIX_SQL = """
SELECT year, month, airline, count(*) AS total_flights, count(*) FILTER (cancelled = 1) AS cancelled_flights,
       count(*) FILTER (reason = 'A') AS reason_a, count(*) FILTER (reason = 'B') AS reason_b,
       count(*) FILTER (reason = 'C') AS reason_c, count(*) FILTER (reason = 'D') AS reason_d,
       count(*) FILTER (reason NOT IN ('A', 'B', 'C', 'D')) AS reason_other,
       count(*) FILTER (cancelled = 1) - count(reason) AS reason_missing,
       count(cancellation_reason) - count(reason) AS stray_reasons
FROM (SELECT *, CASE WHEN cancelled = 1 THEN cancellation_reason END AS reason FROM flights) GROUP BY ALL"""


def top_routes_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's ten busiest routes per year."""
    return airlines.top_routes_per_airline(read_flights(spark, data_dir))


TOP_ROUTES_PER_AIRLINE_SQL = """
SELECT year, airline, (row_number() OVER (w ORDER BY count(*) DESC, origin_airport, destination_airport))::INT AS rn,
       origin_airport, destination_airport, count(*) AS total_flights,
       100 * count(*) / sum(count(*)) OVER w AS share_pct
FROM flights GROUP BY year, airline, origin_airport, destination_airport
WINDOW w AS (PARTITION BY year, airline) QUALIFY rn <= 10"""


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight and airline counts, cancellation rate and on-time performance per route."""
    return routes.route_performance(read_flights(spark, data_dir))


ROUTE_PERFORMANCE_SQL = f"""
WITH {CLEAN_CTE}, routes AS (
    SELECT origin_airport, destination_airport, count(*) AS total_flights, count(DISTINCT airline) AS airline_count,
           100 * avg((cancelled = 1)::INT) AS cancelled_pct, avg(arrival_delay) AS avg_arrival_delay,
           median(arrival_delay::DOUBLE) AS median_arrival_delay, 100 * avg((arrival_delay <= 15)::INT) AS on_time_pct
    FROM clean GROUP BY ALL)
SELECT there.*, coalesce(back.total_flights, 0) AS return_flights
FROM routes there LEFT JOIN routes back
  ON back.origin_airport = there.destination_airport AND back.destination_airport = there.origin_airport"""


def worst_arrivals_by_route_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights with the longest arrival delay per route and month, alongside the mean delay."""
    return routes.worst_arrivals_by_route_month(read_flights(spark, data_dir))


WORST_ARRIVALS_BY_ROUTE_MONTH_SQL = f"""
WITH {CLEAN_CTE}
SELECT year, month, day, origin_airport, destination_airport, airline, flight_number, arrival_delay,
       count(*) OVER w AS arrivals, avg(arrival_delay) OVER w AS avg_arrival_delay
FROM clean WHERE arrival_delay IS NOT NULL
WINDOW w AS (PARTITION BY year, month, origin_airport, destination_airport)
QUALIFY arrival_delay = max(arrival_delay) OVER w"""


def route_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month and year-over-year change in flight count per route."""
    return routes.route_monthly_change(read_flights(spark, data_dir))


ROUTE_MONTHLY_CHANGE_SQL = """
WITH counts AS (
    SELECT origin_airport, destination_airport, year, month, count(*) AS n
    FROM flights WHERE month BETWEEN 1 AND 12 GROUP BY ALL),
grid AS (
    SELECT *, unnest((SELECT list(DISTINCT {'year': year, 'month': month}) FROM counts), recursive := true)
    FROM (SELECT DISTINCT origin_airport, destination_airport FROM counts)),
compared AS (
    SELECT origin_airport, destination_airport, year, month, coalesce(n, 0) AS total_flights,
           max(coalesce(n, 0)) OVER (w RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS previous_month,
           max(coalesce(n, 0)) OVER (w RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING) AS previous_year
    FROM grid LEFT JOIN counts USING (origin_airport, destination_airport, year, month)
    WINDOW w AS (PARTITION BY origin_airport, destination_airport ORDER BY year::INT * 12 + month))
SELECT *, total_flights - previous_month AS month_change,
       100 * (total_flights - previous_month) / nullif(previous_month, 0) AS month_change_pct,
       100 * (total_flights - previous_year) / nullif(previous_year, 0) AS year_change_pct
FROM compared"""


def weekday_hour_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departures and delays per airport, weekday and hour."""
    return airports.weekday_hour_delays(read_flights(spark, data_dir))


WEEKDAY_HOUR_DELAYS_SQL = f"""
WITH {CLEAN_CTE}
SELECT origin_airport, day_of_week,
       CASE WHEN scheduled_departure BETWEEN 0 AND 2359 AND scheduled_departure % 100 < 60
            THEN scheduled_departure::INT // 100 END AS departure_hour,
       count(*) AS total_flights, count(*) FILTER (departure_delay > 0) AS total_delayed,
       count(*) FILTER (cancelled = 1) AS cancelled_flights,
       avg(departure_delay) FILTER (cancelled = 0) AS avg_departure_delay
FROM clean GROUP BY ALL"""


def airport_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight counts, cancellations and mean delay per airport over a trailing seven-day window."""
    return airports.airport_rolling_week(read_flights(spark, data_dir))


AIRPORT_ROLLING_WEEK_SQL = f"""
WITH {DATED_CTE}, aged AS (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS age FROM dated)
SELECT origin_airport, flight_date + age AS flight_date, count(*) FILTER (age = 0) AS total_flights,
       count(*) AS flights_7d, count(*) FILTER (departure_delay > 0) AS delayed_7d,
       count(*) FILTER (cancelled = 1) AS cancelled_7d,
       avg(departure_delay) FILTER (cancelled = 0) AS avg_departure_delay_7d
FROM aged GROUP BY 1, 2 HAVING total_flights > 0"""


def weather_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days with weather disruption at each airport."""
    return airports.weather_spells(read_flights(spark, data_dir))


WEATHER_SPELLS_SQL = f"""
WITH {DATED_CTE}, disrupted AS (
    SELECT origin_airport, flight_date, count(*) AS n, count(*) FILTER (cancelled = 1) AS dropped,
           sum(weather_delay) AS lost
    FROM dated GROUP BY ALL HAVING lost >= 5 * n),
starts AS (
    SELECT origin_airport, flight_date AS first_date FROM disrupted
    EXCEPT SELECT origin_airport, flight_date + 1 FROM disrupted)
SELECT d.origin_airport, first_date, max(flight_date) AS last_date, count(*)::INT AS spell_days,
       sum(n)::BIGINT AS total_flights, sum(dropped)::BIGINT AS cancelled_flights, sum(lost) AS weather_minutes
FROM disrupted d ASOF JOIN starts s ON d.origin_airport = s.origin_airport AND flight_date >= first_date
GROUP BY ALL"""


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean planned and actual turnaround time between an aircraft's legs, per airport."""
    return rotations.aircraft_turnarounds(read_flights(spark, data_dir))


_LEGS_CTE = f"""{DATED_CTE},
legs AS (
    SELECT *, row_number() OVER (PARTITION BY tail_number, flight_date
                                 ORDER BY scheduled_departure, origin_airport, destination_airport) AS leg
    FROM (SELECT tail_number, flight_date, scheduled_departure, departure_minute, origin_airport, destination_airport,
                 max(scheduled_time) AS scheduled_time, max(departure_delay) AS departure_delay,
                 max(arrival_delay) AS arrival_delay, max(late_aircraft_delay) AS late_aircraft_delay
          FROM dated WHERE cancelled = 0 AND tail_number IS NOT NULL AND departure_minute IS NOT NULL GROUP BY ALL))"""

_NEXT_LEG_JOIN_CONDITION = """a.tail_number = b.tail_number AND a.flight_date = b.flight_date AND a.leg + 1 = b.leg
        AND a.destination_airport = b.origin_airport"""

AIRCRAFT_TURNAROUNDS_SQL = f"""
WITH {_LEGS_CTE}, turns AS (
    SELECT b.origin_airport AS airport, a.arrival_delay, b.departure_delay,
           b.departure_minute - a.departure_minute - a.scheduled_time::DOUBLE AS planned
    FROM legs a JOIN legs b ON {_NEXT_LEG_JOIN_CONDITION} WHERE a.scheduled_time IS NOT NULL)
SELECT airport, count(*) AS turns, avg(planned) AS avg_planned_minutes,
       avg(planned + departure_delay - arrival_delay) AS avg_actual_minutes,
       count(*) FILTER (arrival_delay > 15) AS late_inbound,
       count(*) FILTER (arrival_delay > 15 AND departure_delay <= 0) AS recovered
FROM turns GROUP BY airport"""


def knock_on_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each chain of late-aircraft delays back to its root flight."""
    return rotations.knock_on_delay_chains(read_flights(spark, data_dir))


KNOCK_ON_DELAY_CHAINS_SQL = f"""
WITH {_LEGS_CTE}, roots AS (FROM legs b ANTI JOIN legs a ON {_NEXT_LEG_JOIN_CONDITION} AND b.late_aircraft_delay > 0)
SELECT r.tail_number, r.flight_date, r.scheduled_departure, r.origin_airport, r.destination_airport,
       r.arrival_delay AS root_arrival_delay, count(*)::INT AS legs,
       sum(l.late_aircraft_delay) FILTER (l.leg > r.leg) AS inherited_minutes,
       arg_max(l.destination_airport, l.leg) AS last_airport
FROM legs l ASOF JOIN roots r ON l.tail_number = r.tail_number AND l.flight_date = r.flight_date AND l.leg >= r.leg
GROUP BY ALL HAVING count(*) > 1"""


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate median and tail percentiles of arrival delay overall, per airline and per origin."""
    return sketches.approx_delay_percentiles(read_flights(spark, data_dir))


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of aircraft departing each airport per month and per year."""
    return sketches.approx_distinct_aircraft(read_flights(spark, data_dir))
