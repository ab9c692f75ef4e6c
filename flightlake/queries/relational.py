"""Load and query flights over JDBC, using an embedded database unless the caller passes or configures one."""

from pyspark.sql import DataFrame, SparkSession

from flightlake.operators.constraints import AIRLINES, AIRPORTS, FLIGHTS, Relation
from flightlake.plans import relational
from flightlake.queries.shared_sql import CLEAN_CTE, FLIGHT_FILES_CTE, LOOKUP_FILES_CTE
from flightlake.schemas import DOUBLE
from flightlake.sources.datasets import read_dataset, read_flights
from flightlake.sources.deliveries import Delivery
from flightlake.sources.jdbc import Database

JDBC_URL_SETTING = "spark.flightlake.jdbc.url"


def _get_default_database(spark: SparkSession) -> Database:
    url = spark.conf.get(JDBC_URL_SETTING, None)
    return Database(spark, url) if url else Database.embedded(spark)


def _read_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    return Delivery.from_tables(
        *(
            read_dataset(spark, data_dir, name)
            for name in ("flight_lines", "lookup_lines")
        )
    )


def relational_load(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Load the CSV delivery, enforcing key and length constraints, and return the database's flights table."""
    database = database or _get_default_database(spark)
    relational.load_database(database, _read_delivery(spark, data_dir))
    return relational.read_flights(database)


def relational_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records the load would reject, each with its first constraint violation."""
    return relational.dry_run(_read_delivery(spark, data_dir))


def _first_violation_sql(relation: Relation) -> str:
    branches = [
        f"WHEN {name} IS NULL THEN 'not_null({name})'" for name in relation.not_null
    ]
    branches += [
        f"WHEN length({name}) > {limit} THEN 'max_length({name})'"
        for name, limit in relation.max_lengths.items()
    ]
    branches += [
        f"""WHEN {name} NOT IN (SELECT iata_code FROM checked_{parent.name} WHERE violation IS NULL)
            THEN 'foreign_key({name})'"""
        for name, parent in relation.foreign_keys.items()
    ]
    return f"coalesce(fault, CASE {' '.join(branches)} END)"


def _validated_lookup_cte(relation: Relation, records_cte: str) -> str:
    return f"""checked_{relation.name} AS (
    SELECT '{relation.name}.csv' AS file_name, line_no, iata_code,
           coalesce(broken, CASE WHEN line_no > min(line_no) FILTER (broken IS NULL) OVER (PARTITION BY iata_code)
                                 THEN 'unique(iata_code)' END) AS violation
    FROM (SELECT *, {_first_violation_sql(relation)} AS broken FROM {records_cte} WHERE file_name = 'live'))"""


_VALIDATED_CTE = f"""{FLIGHT_FILES_CTE}, {LOOKUP_FILES_CTE},
{_validated_lookup_cte(AIRLINES, "airline_records")}, {_validated_lookup_cte(AIRPORTS, "airport_records")},
checked_flights AS (SELECT *, {_first_violation_sql(FLIGHTS)} AS violation FROM csv_sound)"""

_WIDENED_COLUMNS_SQL = ", ".join(
    f"{'text_' if field.dataType == DOUBLE else ''}{field.name}::{field.dataType.simpleString()} AS {field.name}"
    for field in FLIGHTS.schema[1:]
)

RELATIONAL_LOAD_SQL = f"""
WITH {_VALIDATED_CTE}
SELECT row_number() OVER (ORDER BY file_name, line_no) AS flight_id, {_WIDENED_COLUMNS_SQL}
FROM checked_flights WHERE violation IS NULL"""

RELATIONAL_DRY_RUN_SQL = f"WITH {_VALIDATED_CTE} " + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, file_name, line_no, violation FROM checked_{name} WHERE violation IS NOT NULL"
    for name in ("airlines", "airports", "flights")
)


def relational_query_read(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Copy flights and airlines to the database, push down their join, show five rows and return the full result."""
    database = database or _get_default_database(spark)
    relational.copy_unchecked(
        database,
        read_flights(spark, data_dir),
        read_dataset(spark, data_dir, "airlines"),
    )
    relational.preview(database, prefix=relational.UNCHECKED).show()
    return relational.flights_with_airline_names(database, relational.UNCHECKED)


ENRICHED_FLIGHTS_WITHOUT_IDS_SQL = f"""
WITH {CLEAN_CTE}
SELECT year::INT AS year, month::INT AS month, day::INT AS day, airlines.airline AS airline_name,
       origin_airport, destination_airport, departure_delay::DOUBLE AS departure_delay,
       arrival_delay::DOUBLE AS arrival_delay
FROM clean JOIN airlines ON iata_code = clean.airline"""
