"""Gold job: build a denormalized table for analysts, with flights enriched with airline and airport names."""

import logging

from pyspark.sql import DataFrame

from flightlake import tables
from flightlake.operators.enrich import enrich_flights
from flightlake.sources.lake import Lake

log = logging.getLogger(__name__)


def publish_gold(
    lake: Lake, flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> None:
    """Overwrite the gold table and its files, in a single stage from scan to write."""
    lake.replace(tables.ENRICHED_FLIGHTS, enrich_flights(flights, airlines, airports))
    log.info("Published %s", lake.name(tables.ENRICHED_FLIGHTS))


def build_gold(lake: Lake) -> None:
    """Publish gold from the three stored bronze tables. If a lookup table is empty, flights are kept with null names."""
    publish_gold(
        lake, *map(lake.read, (tables.FLIGHTS, tables.AIRLINES, tables.AIRPORTS))
    )


def update_gold(
    lake: Lake, days: DataFrame, airlines: DataFrame, airports: DataFrame
) -> None:
    """Rebuild only the partitions of the published gold table that contain ``days``."""
    flights = lake.read(tables.FLIGHTS).filter(
        lake.partitions_of(tables.ENRICHED_FLIGHTS, days)
    )
    lake.replace_partitions(
        tables.ENRICHED_FLIGHTS, enrich_flights(flights, airlines, airports)
    )
