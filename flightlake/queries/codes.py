"""Queries that roll out new lookup table versions and repair airport codes."""

import logging
import string

from pyspark.sql import DataFrame, SparkSession

from flightlake import schemas, tables
from flightlake.errors import LakeError
from flightlake.operators.airport_codes import REPAIRED_ROUTE_COLUMNS, with_listed_flag
from flightlake.plans.bronze import load_typed_bronze
from flightlake.plans.codes import repair_airports, roll_out_lists
from flightlake.plans.gold import build_gold
from flightlake.queries.shared_sql import FLIGHT_KEY, LOOKUP_FILES_CTE
from flightlake.sources.datasets import read_dataset, read_flights, read_star_schema
from flightlake.sources.deliveries import Delivery
from flightlake.sources.lake import Lake
from flightlake.sources.literals import create_local_df

log = logging.getLogger(__name__)


def code_list_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish bronze and gold, roll out the live lookup tables, and return the changes (empty if rejected)."""
    lake = Lake.scratch(spark)
    load_typed_bronze(lake, *read_star_schema(spark, data_dir))
    build_gold(lake)
    lookup_delivery = Delivery.from_tables(
        create_local_df(spark, [], schemas.LINES),
        read_dataset(spark, data_dir, "lookup_lines"),
    )
    try:
        return roll_out_lists(lake, lookup_delivery)
    except LakeError as error:
        log.error("The edition was refused: %s", error)
        return lake.read_or_empty(tables.LIST_CHANGES)


def _listings(list_name: str, old_table: str, new_table: str, columns: str) -> str:
    def group_by_code_sql(table: str) -> str:
        return f"(SELECT iata_code, list_sort(list(({columns})::VARCHAR)) AS listings FROM {table} GROUP BY 1)"

    return f"""SELECT '{list_name}' AS list_name, iata_code, coalesce(len(a.listings), 0) AS old_listings,
           coalesce(len(b.listings), 0) AS new_listings
    FROM {group_by_code_sql(old_table)} a FULL JOIN {group_by_code_sql(new_table)} b USING (iata_code) WHERE a.listings IS DISTINCT FROM b.listings"""


def _gold_row_count_sql(airlines: str, airports: str) -> str:
    lookup_joins = (
        (airlines, "airline"),
        (airports, "origin_airport"),
        (airports, "destination_airport"),
    )
    return " * ".join(
        f"greatest((SELECT count(*) FROM {table} WHERE iata_code = f.{join_key}), 1)"
        for table, join_key in lookup_joins
    )


_AIRPORT_ATTRIBUTES_SQL = (
    "airport, city, state, country, nullif(latitude, 'NaN'), nullif(longitude, 'NaN')"
)

CODE_LIST_ROLLOUT_SQL = f"""
WITH {LOOKUP_FILES_CTE},
new_airlines AS (FROM airline_sound WHERE file_name = 'live'),
new_airports AS (FROM airport_sound WHERE file_name = 'live'),
changed AS ({_listings("airlines", "airlines", "new_airlines", "airline")}
    UNION ALL {_listings("airports", "airports", "new_airports", _AIRPORT_ATTRIBUTES_SQL)}),
weighed AS (
    SELECT airline, origin_airport, destination_airport, {_gold_row_count_sql("airlines", "airports")} AS before,
           {_gold_row_count_sql("new_airlines", "new_airports")} AS after FROM flights f)
SELECT list_name, iata_code,
       CASE WHEN old_listings = 0 THEN 'added' WHEN new_listings = 0 THEN 'removed' ELSE 'changed' END AS change,
       old_listings, new_listings, count(before) AS flights_affected,
       coalesce(sum(before), 0)::BIGINT AS gold_rows_before, coalesce(sum(after), 0)::BIGINT AS gold_rows_after
FROM changed LEFT JOIN weighed ON CASE list_name WHEN 'airlines' THEN iata_code = airline
                                                 ELSE iata_code IN (origin_airport, destination_airport) END
WHERE EXISTS (FROM new_airlines) AND EXISTS (FROM new_airports) GROUP BY ALL"""


def airport_code_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's repaired origin and destination codes, and whether both are in the airports lookup."""
    repaired = repair_airports(Lake.scratch(spark), read_flights(spark, data_dir))
    flagged = with_listed_flag(repaired, read_dataset(spark, data_dir, "airports"))
    return flagged.select(
        *schemas.FLIGHT_KEY, "destination_airport", *REPAIRED_ROUTE_COLUMNS, "listed"
    )


def _normalize_code_sql(column: str) -> str:
    return f"translate(trim({column}, ' '), '{string.ascii_lowercase}', '{string.ascii_uppercase}')"


AIRPORT_CODE_REPAIR_SQL = f"""
WITH tidied AS (SELECT *, {_normalize_code_sql("origin_airport")} AS src, {_normalize_code_sql("destination_airport")} AS dst FROM flights),
slots AS (
    SELECT DISTINCT airline, flight_number, scheduled_departure, unnest([0, 1]) AS side, unnest([src, dst]) AS place
    FROM tidied),
shared AS (
    SELECT a.place AS number, b.place AS code, count(*) AS n
    FROM slots a JOIN slots b USING (airline, flight_number, scheduled_departure, side)
    WHERE regexp_full_match(a.place, '[0-9]{{5}}') AND regexp_full_match(b.place, '[A-Z]{{3}}') GROUP BY ALL),
resolved AS (
    FROM shared s WHERE NOT EXISTS (FROM shared r WHERE r.number = s.number AND r.code <> s.code AND r.n >= s.n))
SELECT {FLIGHT_KEY}, destination_airport, origin_code, destination_code,
       origin_code IN (SELECT iata_code FROM airports)
       AND destination_code IN (SELECT iata_code FROM airports) AS listed
FROM (SELECT tidied.*, coalesce(a.code, src) AS origin_code, coalesce(b.code, dst) AS destination_code
      FROM tidied LEFT JOIN resolved a ON a.number = src LEFT JOIN resolved b ON b.number = dst)"""
