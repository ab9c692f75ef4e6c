"""Data quality audits of loaded flights."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flightlake import schemas, tables
from flightlake.concurrency import run_concurrently
from flightlake.operators import audits, constraints
from flightlake.operators.metrics import monthly_metrics
from flightlake.plans.gold import publish_gold
from flightlake.plans.silver import publish_daily
from flightlake.queries.shared_sql import CLEAN_CTE, FLIGHT_KEY, GOLD_CTE
from flightlake.sources.datasets import read_flights, read_star_schema
from flightlake.sources.lake import Lake


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each relational constraint in the lake's data."""
    return constraints.constraint_report(*read_star_schema(spark, data_dir))


def _violations_sql(relation: constraints.Relation) -> list[str]:
    table = relation.name
    checks = [
        *(
            ("not_null", name, f"{table} WHERE {name} IS NULL")
            for name in relation.not_null
        ),
        *(
            ("max_length", name, f"{table} WHERE length({name}) > {limit}")
            for name, limit in relation.max_lengths.items()
        ),
        *(
            (
                "foreign_key",
                name,
                f"{table} ANTI JOIN {parent.name} ON iata_code = {table}.{name}",
            )
            for name, parent in relation.foreign_keys.items()
        ),
    ]
    if not relation.foreign_keys:
        checks.append(
            (
                "unique",
                "iata_code",
                f"(SELECT 1 FROM {table} GROUP BY iata_code HAVING count(*) > 1)",
            )
        )
    return [
        f"SELECT '{table}' AS table_name, '{rule}' AS rule, '{name}' AS column_name, count(*) AS violations FROM {from_clause}"
        for rule, name, from_clause in checks
    ]


CONSTRAINT_REPORT_SQL = " UNION ALL ".join(
    statement
    for relation in (constraints.AIRLINES, constraints.AIRPORTS, constraints.FLIGHTS)
    for statement in _violations_sql(relation)
)


def orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airline and airport codes referenced by flights but missing from the lookup tables."""
    return constraints.orphan_codes(*read_star_schema(spark, data_dir))


ORPHAN_CODES_SQL = " UNION ALL ".join(
    f"""
    SELECT *, (SELECT min(iata_code) FROM {parent.name} WHERE iata_code = upper(trim(code, ' '))) AS near_match
    FROM (SELECT '{name}' AS column_name, {name} AS code, count(*) AS total_flights,
                 min(year::INT * 100 + month) AS first_month, max(year::INT * 100 + month) AS last_month
          FROM flights WHERE {name} NOT IN (SELECT iata_code FROM {parent.name}) GROUP BY {name})"""
    for name, parent in constraints.FLIGHTS.foreign_keys.items()
)


def repeated_flight_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate flight keys, covering both exact duplicates and conflicting versions."""
    return audits.repeated_flight_keys(read_flights(spark, data_dir))


REPEATED_FLIGHT_KEYS_SQL = f"""
WITH {CLEAN_CTE}
SELECT {FLIGHT_KEY}, count(*) AS row_count, count(DISTINCT clean) AS versions,
       max(arrival_delay)::DOUBLE - min(arrival_delay) AS arrival_delay_spread
FROM clean GROUP BY ALL HAVING count(*) > 1"""


def flights_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each flight column: null count, distinct count, value range and maximum string length."""
    return audits.column_profile(read_flights(spark, data_dir))


def _profile_sql(name: str, is_string: bool) -> str:
    numeric_expr, string_expr = (
        ("NULL::DOUBLE", name) if is_string else (f"{name}::DOUBLE", "NULL::VARCHAR")
    )
    return f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_values, min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value,
           avg({numeric_expr}) AS mean_value, max(length({string_expr}))::INT AS max_length
    FROM clean"""


FLIGHTS_COLUMN_PROFILE_SQL = f"WITH {CLEAN_CTE}" + " UNION ALL ".join(
    _profile_sql(field.name, field.dataType == schemas.STRING)
    for field in schemas.FLIGHTS
)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the silver and gold layers and reconcile monthly counts across the stored tables."""
    flights, airlines, airports = read_star_schema(spark, data_dir)
    lake = Lake.scratch(spark)
    run_concurrently(
        spark,
        partial(publish_daily, lake, flights),
        partial(lake.replace, tables.MONTHLY, monthly_metrics(flights)),
        partial(publish_gold, lake, flights, airlines, airports),
    )
    return audits.layer_reconciliation(
        flights,
        *map(lake.read, (tables.DAILY, tables.MONTHLY, tables.ENRICHED_FLIGHTS)),
    )


LAYER_RECONCILIATION_SQL = f"""
WITH {GOLD_CTE}
SELECT month, n AS bronze_rows, n AS daily_total, n AS monthly_total, count(*) AS gold_rows,
       count(*) - n AS gold_surplus,
       count(*) - count(airline_name || origin_airport_name || destination_airport_name) AS gold_unnamed,
       count(*) = n AS balanced
FROM gold JOIN (SELECT month, count(*) AS n FROM flights GROUP BY month) USING (month) GROUP BY month, n"""
