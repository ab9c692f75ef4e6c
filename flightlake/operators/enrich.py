"""Enrich flights by joining the airline and airport lookup tables.

The joins use no hints. Spark broadcasts a lookup whose files are within the auto-broadcast threshold, so flights
are not shuffled. Larger lookups use a shuffle join, where adaptive query execution splits skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flightlake import tables
from flightlake.functions.missing import nan_to_null


def prepare_airline_lookup(airlines: DataFrame) -> DataFrame:
    """Rename columns to match the join key: ``airline`` holds the code in flights but the name in the lookup."""
    return airlines.selectExpr("iata_code AS airline", "airline AS airline_name")


def enrich_flights(
    flights: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the gold rows by adding airline, origin and destination names to each flight.

    Unmatched codes get null names, and duplicate lookup keys produce duplicate flight rows. ``keep``
    lists additional columns to pass through. ``flights`` may be a streaming DataFrame.
    """
    origins = airports.selectExpr(
        "iata_code AS origin_airport",
        "airport AS origin_airport_name",
        "city AS origin_city",
        "state AS origin_state",
    )
    destinations = airports.selectExpr(
        "iata_code AS destination_airport", "airport AS destination_airport_name"
    )
    enriched = (
        flights.join(prepare_airline_lookup(airlines), "airline", "left")
        .join(origins, "origin_airport", "left")
        .join(destinations, "destination_airport", "left")
    )
    return nan_to_null(
        enriched.selectExpr(*keep, *tables.ENRICHED_FLIGHTS.schema.names)
    )
