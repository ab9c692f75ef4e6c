"""Queries that build the silver and gold layers from typed flights and read back the published tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flightlake import tables
from flightlake.concurrency import run_concurrently
from flightlake.operators import metrics
from flightlake.operators.enrich import enrich_flights
from flightlake.operators.sampling import exact_samples
from flightlake.operators.sizing import union_all
from flightlake.plans.gold import publish_gold
from flightlake.plans.silver import build_quality_report, publish_daily, publish_silver
from flightlake.queries.shared_sql import (
    CLEAN_CTE,
    GOLD_CTE,
    REPORTS_CTE,
    airport_metrics_sql,
    daily_metrics_sql,
    monthly_metrics_sql,
)
from flightlake.sources.datasets import read_dataset, read_flights, read_star_schema
from flightlake.sources.lake import Lake, Table

SAMPLE_SIZE = 500_000


def silver_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily metrics, partitioned by month, and return the stored table."""
    lake = Lake.scratch(spark)
    publish_daily(lake, read_flights(spark, data_dir))
    return lake.read(tables.DAILY)


SILVER_DAILY_SQL = f"WITH {CLEAN_CTE} {daily_metrics_sql('clean')}"


def silver_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics per month and airline, aggregated across years."""
    return metrics.monthly_metrics(read_flights(spark, data_dir))


SILVER_MONTHLY_SQL = f"WITH {CLEAN_CTE} {monthly_metrics_sql('clean')}"


def silver_monthly_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics per year, month and airline, the grain needed for multi-year time series."""
    return metrics.monthly_metrics(read_flights(spark, data_dir), by_year=True)


SILVER_MONTHLY_BY_YEAR_SQL = (
    f"WITH {CLEAN_CTE} {monthly_metrics_sql('clean', 'year, month, airline')}"
)


def silver_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics per origin airport, including its share of total weather delay."""
    return metrics.airport_metrics(read_flights(spark, data_dir))


SILVER_BY_AIRPORT_SQL = f"WITH {CLEAN_CTE} {airport_metrics_sql('clean')}"


def silver_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver quality gate on validated flights, then raw reports. Publish each only if all checks pass."""
    lake = Lake.scratch(spark)
    return union_all(
        build_quality_report(
            publish_silver(
                lake, read_dataset(spark, data_dir, source), all_or_nothing=True
            )
        ).select(lit(source).alias("source"), "table_name", "rule", "violations")
        for source in ("flights", "flight_reports")
    )


def _quality_gate_sql(source: str, cte_name: str) -> str:
    def build_checks(
        table: str,
        metrics_sql: str,
        keys: str,
        count_column: str,
        rule: str,
        condition: str,
    ) -> str:
        keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys.split())
        return f"""
        SELECT '{source}' AS source, '{table}' AS table_name,
               unnest(['not_empty', 'keys_filled', 'flights_positive', '{rule}']) AS rule,
               unnest([(count(*) = 0)::BIGINT, count(*) FILTER (NOT ({keys_not_null})), count(*) FILTER ({count_column} = 0),
                       count(*) FILTER (({condition}) IS NOT TRUE)]) AS violations
        FROM ({metrics_sql}) WHERE {keys_not_null}"""

    range_rule = "percent_in_range"
    return " UNION ALL ".join(
        [
            build_checks(
                "flights_daily",
                daily_metrics_sql(cte_name),
                "year month day",
                "total_flights",
                "cancelled_not_negative",
                "total_cancelled >= 0",
            ),
            build_checks(
                "flights_monthly",
                monthly_metrics_sql(cte_name),
                "month airline",
                "total_flights",
                range_rule,
                "on_time_pct BETWEEN 0 AND 100",
            ),
            build_checks(
                "flights_by_airport",
                airport_metrics_sql(cte_name),
                "origin_airport",
                "total_departures",
                range_rule,
                "weather_delay_pct BETWEEN 0 AND 100",
            ),
        ]
    )


SILVER_GATE_REPORT_SQL = f"""
WITH {CLEAN_CTE}, {REPORTS_CTE} {_quality_gate_sql("flights", "clean")} UNION ALL {_quality_gate_sql("flight_reports", "reports")}"""


# An analytical query on the gold table, valid in both Spark and DuckDB. The second branch adds the
# grand total row for an empty table, which Spark's ROLLUP omits.
DEPARTURES_BY_GEOGRAPHY = """
SELECT CASE grouping(origin_state) + grouping(origin_city) + grouping(origin_airport)
            WHEN 0 THEN 'airport' WHEN 1 THEN 'city' WHEN 2 THEN 'state' ELSE 'all' END AS grain,
       origin_state, origin_city, origin_airport,
       count(*) AS total_flights,
       count(*) FILTER (WHERE departure_delay > 0) AS total_delayed,
       count(*) FILTER (WHERE cancelled = 1) AS cancelled_flights,
       avg(departure_delay) AS avg_departure_delay
FROM vuelos_analitica
GROUP BY ROLLUP (origin_state, origin_city, origin_airport)
HAVING count(*) > 0
UNION ALL
SELECT 'all', NULL, NULL, NULL, 0, 0, 0, NULL WHERE NOT EXISTS (SELECT 1 FROM vuelos_analitica)"""


def origin_geography_rollup(
    spark: SparkSession, data_dir: str, query: str = DEPARTURES_BY_GEOGRAPHY
) -> DataFrame:
    """Publish the gold table and run a SQL query on it: by default, departures by airport, city and state."""
    lake = Lake.scratch(spark)
    publish_gold(lake, *read_star_schema(spark, data_dir))
    return lake.sql(query, tables.ENRICHED_FLIGHTS.layer)


ORIGIN_GEOGRAPHY_ROLLUP_SQL = (
    f"WITH {GOLD_CTE}, vuelos_analitica AS (FROM gold) {DEPARTURES_BY_GEOGRAPHY}"
)


def gold_random_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two reproducible uniform samples of the gold data, with ``SAMPLE_SIZE`` and 1,000 rows."""
    samples = exact_samples(
        enrich_flights(*read_star_schema(spark, data_dir)), [SAMPLE_SIZE, 1_000]
    )
    return union_all(
        sample.selectExpr(f"{size}L AS sample_size", "*")
        for size, sample in samples.items()
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three input tables to a dedicated schema and return the row count of each catalog table in it."""
    lake = Lake.scratch(spark)

    def write_table(name: str) -> None:
        df = read_dataset(spark, data_dir, name)
        lake.replace(Table("bronze", name, df.schema), df)

    run_concurrently(
        spark,
        *(partial(write_table, name) for name in ("airlines", "airports", "flights")),
    )
    return lake.row_counts("bronze")


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS tabla, count(*) AS filas FROM {name}"
    for name in ("airlines", "airports", "flights")
)
