"""Queries that apply late-arriving flights and corrections to existing tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flightlake import schemas, tables
from flightlake.functions import measures
from flightlake.operators.corrections import apply_reports
from flightlake.operators.sizing import union_all
from flightlake.plans.bronze import load_typed_bronze, load_typed_flights
from flightlake.plans.gold import build_gold
from flightlake.plans.incremental import (
    append_to_lake,
    correct_lake,
    split_into_batches,
    merge_reports,
    refresh_reported_days,
)
from flightlake.plans.silver import publish_daily, update_silver
from flightlake.queries import shared_sql
from flightlake.queries.shared_sql import (
    CLEAN_CTE,
    FLIGHT_COLUMNS,
    FLIGHT_KEY,
    REPORTS_CTE,
    LATEST_REPORTS_CTE,
    daily_metrics_sql,
)
from flightlake.sources.datasets import (
    read_dataset,
    read_flights,
    read_star_schema,
    stream_dataset,
)
from flightlake.sources.lake import Lake
from flightlake.streaming.metrics import maintain_airport_windows


def flights_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flights into bronze, upsert all reports in batches, and return the final table."""
    lake = Lake.scratch(spark)
    load_typed_flights(lake, read_flights(spark, data_dir))
    for batch in split_into_batches(read_dataset(spark, data_dir, "flight_reports")):
        merge_reports(lake, batch)
    return lake.read(tables.FLIGHTS).select(*schemas.FLIGHT_COLUMNS, "report_id")


_CORRECTED_CTE = f"""{CLEAN_CTE}, {LATEST_REPORTS_CTE},
corrected AS (
    SELECT {FLIGHT_COLUMNS}, report_id FROM winners
    UNION ALL
    SELECT {FLIGHT_COLUMNS}, NULL FROM clean ANTI JOIN winners USING ({FLIGHT_KEY}))"""

FLIGHTS_UPSERT_SQL = f"WITH {_CORRECTED_CTE} SELECT * FROM corrected"


def silver_daily_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily metrics, then recompute the days affected by reports and flag them as ``refreshed``."""
    flights = read_flights(spark, data_dir)
    reports = read_dataset(spark, data_dir, "flight_reports")
    lake = Lake.scratch(spark)
    publish_daily(lake, flights)
    days = refresh_reported_days(lake, apply_reports(flights, reports), reports)
    flagged = lake.read(tables.DAILY).join(
        days.withColumn("refreshed", lit(True)), list(schemas.DAY_KEYS), "left"
    )
    return flagged.fillna({"refreshed": False})


SILVER_DAILY_INCREMENTAL_SQL = f"""
WITH {_CORRECTED_CTE}
SELECT daily.*, coalesce(reported, false) AS refreshed
FROM ({daily_metrics_sql("corrected")}) daily
LEFT JOIN (SELECT DISTINCT year, month, day, true AS reported FROM winners) USING (year, month, day)"""


_GOLD_GROUP_KEYS = ("year", "month", "airline_name", "origin_airport")
_CATCH_UP_COLUMNS = (
    "table_name",
    *schemas.DAY_KEYS,
    "airline",
    "airline_name",
    "origin_airport",
    "total_flights",
    "total_delayed",
    "total_cancelled",
    "avg_departure_delay",
    "avg_arrival_delay",
    "on_time_pct",
    "weather_delay_pct",
)


def lake_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a lake, append the valid files and merge the reports. Return the silver metrics and a gold summary."""
    lake = Lake.scratch(spark)
    load_typed_bronze(lake, *read_star_schema(spark, data_dir))
    update_silver(lake, lit(True))
    build_gold(lake)
    append_to_lake(lake, read_dataset(spark, data_dir, "flight_lines"))
    for batch in split_into_batches(read_dataset(spark, data_dir, "flight_reports")):
        correct_lake(lake, batch)

    metrics_by_table = {
        table.name: lake.read(table)
        for table in (tables.DAILY, tables.MONTHLY, tables.BY_AIRPORT)
    }
    metrics_by_table[tables.ENRICHED_FLIGHTS.name] = (
        lake.read(tables.ENRICHED_FLIGHTS)
        .groupBy(*_GOLD_GROUP_KEYS)
        .agg(
            measures.row_count().alias("total_flights"),
            measures.delayed_count().alias("total_delayed"),
            measures.cancelled_sum().alias("total_cancelled"),
            measures.mean_delay("departure_delay").alias("avg_departure_delay"),
            measures.mean_delay("arrival_delay").alias("avg_arrival_delay"),
        )
    )
    return union_all(
        df.withColumnRenamed("total_departures", "total_flights").withColumn(
            "table_name", lit(name)
        )
        for name, df in metrics_by_table.items()
    ).select(*_CATCH_UP_COLUMNS)


LAKE_CATCH_UP_SQL = f"""
WITH {CLEAN_CTE}, {LATEST_REPORTS_CTE}, {shared_sql.FLIGHT_FILES_CTE},
appended AS (SELECT {FLIGHT_COLUMNS} FROM clean UNION ALL SELECT {FLIGHT_COLUMNS} FROM csv_sound),
bronze AS (
    SELECT {FLIGHT_COLUMNS} FROM winners
    UNION ALL SELECT {FLIGHT_COLUMNS} FROM appended ANTI JOIN winners USING ({FLIGHT_KEY}))
SELECT {", ".join(_CATCH_UP_COLUMNS)} FROM (
    SELECT 'flights_daily' AS table_name, * FROM ({daily_metrics_sql("bronze")})
    UNION ALL BY NAME SELECT 'flights_monthly' AS table_name, * FROM ({shared_sql.monthly_metrics_sql("bronze")})
    UNION ALL BY NAME SELECT 'flights_by_airport' AS table_name, *, total_departures AS total_flights
                      FROM ({shared_sql.airport_metrics_sql("bronze")})
    UNION ALL BY NAME
    SELECT 'vuelos_analitica' AS table_name, {", ".join(_GOLD_GROUP_KEYS)}, count(*) AS total_flights,
           count(*) FILTER (departure_delay > 0) AS total_delayed, sum(cancelled)::BIGINT AS total_cancelled,
           avg(departure_delay) AS avg_departure_delay, avg(arrival_delay) AS avg_arrival_delay
    FROM ({shared_sql.gold_sql("bronze")}) GROUP BY ALL)"""


def stream_airport_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the report stream per airport over one-hour sliding windows, and return the stored table."""
    lake = Lake.scratch(spark)
    maintain_airport_windows(
        lake, stream_dataset(spark, data_dir, "flight_reports")
    ).awaitTermination()
    return lake.read_or_empty(tables.AIRPORT_WINDOWS).drop(
        *tables.AIRPORT_WINDOWS.partition_by
    )


AIRPORT_WINDOWS_SQL = f"""
WITH {REPORTS_CTE}, placed AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, issued_at) - to_minutes(unnest([0, 30])) AS window_start
    FROM (SELECT DISTINCT * FROM reports) WHERE origin_airport IS NOT NULL)
SELECT origin_airport, window_start, count(*) AS reports, count(*) FILTER (departure_delay > 0) AS delayed,
       count(*) FILTER (cancelled = 1) AS cancellations, avg(departure_delay) AS avg_departure_delay,
       count(*) FILTER (received_at > issued_at + INTERVAL 60 MINUTE) AS late_reports
FROM placed GROUP BY ALL"""
