"""Normalize airport codes and resolve the five-digit numeric codes that some feeds send instead of IATA codes.

Flight schedules repeat, so a numeric code maps to the IATA code that appears in the same *slots* on other dates.
A slot is a combination of route end (origin or destination), airline, flight number and scheduled departure.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    rank,
    translate,
    trim,
)

from flightlake.schemas import ROUTE_KEYS

_SERVICE_KEYS = ["airline", "flight_number", "scheduled_departure"]
_NUMBER, _CODE = r"\A[0-9]{5}\z", r"\A[A-Z]{3}\z"
REPAIRED_ROUTE_COLUMNS = ("origin_code", "destination_code")


def normalize_code(column_name: str) -> Column:
    """Trim surrounding spaces and convert ASCII letters to uppercase."""
    return translate(trim(column_name), string.ascii_lowercase, string.ascii_uppercase)


def build_code_mapping(flights: DataFrame) -> DataFrame:
    """Map each raw airport ``value`` that needs correcting to its ``replacement``.

    A numeric code maps to the IATA code it shares the most slots with, unless there is no match or a tie.
    Other values are only normalized. Flights are deduplicated to distinct slots before any shuffle.
    """
    slot_keys = ["end", *_SERVICE_KEYS]
    raw_slots = flights.unpivot(
        _SERVICE_KEYS, list(ROUTE_KEYS), "end", "value"
    ).distinct()
    normalized_slots = raw_slots.select(
        *slot_keys, normalize_code("value").alias("tidied")
    ).distinct()
    numeric_codes = normalized_slots.filter(col("tidied").rlike(_NUMBER))
    iata_codes = normalized_slots.filter(col("tidied").rlike(_CODE)).withColumnRenamed(
        "tidied", "code"
    )
    resolved_codes = (
        numeric_codes.join(iata_codes, slot_keys)
        .groupBy("tidied", "code")
        .count()
        .withColumn(
            "rank", rank().over(Window.partitionBy("tidied").orderBy(desc("count")))
        )
        .filter("rank = 1")
        .groupBy("tidied")
        .agg(expr("if(count(*) = 1, max(code), NULL) AS code"))
    )
    distinct_values = (
        raw_slots.select("value")
        .distinct()
        .withColumn("tidied", normalize_code("value"))
    )
    mapping = distinct_values.join(resolved_codes, "tidied", "left").selectExpr(
        "value", "coalesce(code, tidied) AS replacement"
    )
    return mapping.filter("value != replacement")


def with_repaired_route(flights: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add `REPAIRED_ROUTE_COLUMNS` by applying a ``mapping`` from `build_code_mapping`."""
    for source_column, repaired_column in zip(
        ROUTE_KEYS, REPAIRED_ROUTE_COLUMNS, strict=True
    ):
        joined = flights.join(
            mapping.toDF(source_column, repaired_column), source_column, "left"
        )
        flights = joined.withColumn(
            repaired_column, coalesce(repaired_column, source_column)
        )
    return flights


def with_listed_flag(repaired_flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add a ``listed`` flag that is true when both repaired codes exist in the airport lookup."""
    flagged = repaired_flights
    for name in REPAIRED_ROUTE_COLUMNS:
        codes = airports.selectExpr(
            f"iata_code AS {name}", f"true AS has_{name}"
        ).distinct()
        flagged = flagged.join(codes, name, "left")
    return flagged.selectExpr(
        *repaired_flights.columns,
        "nvl(has_origin_code AND has_destination_code, false) AS listed",
    )


def find_unresolved_numeric_codes(flights: DataFrame) -> DataFrame:
    """Return each unresolved numeric code (``number``) and the ``total_flights`` using it as origin or destination."""
    route_codes = flights.select(
        explode(array_distinct(array(*ROUTE_KEYS))).alias("number")
    )
    return (
        route_codes.filter(col("number").rlike(_NUMBER))
        .groupBy("number")
        .agg(count("*").alias("total_flights"))
    )
