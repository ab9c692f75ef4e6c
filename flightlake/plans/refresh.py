"""Full refresh of the lake from a delivery.

Every step fully overwrites its tables and reads only the previous step's output. An interrupted
refresh therefore needs no cleanup: rerun it with the same arguments. Parsing the delivery, by far
the most expensive step, is skipped if it already completed.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from flightlake import tables
from flightlake.operators.sizing import union_all
from flightlake.plans.bronze import load_bronze_folder, load_flights_folder
from flightlake.plans.gold import build_gold
from flightlake.plans.silver import build_silver, publish_daily
from flightlake.schemas import BIGINT, STRING, struct
from flightlake.sources.filesystem import Location
from flightlake.sources.lake import Lake, Table
from flightlake.sources.literals import create_local_df

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")

_INVENTORY_SCHEMA = struct(
    layer=STRING,
    table_name=STRING,
    row_count=BIGINT,
    flights_covered=BIGINT,
    cancelled_flights=BIGINT,
)

# Control table with the file fingerprints of the delivery and the bronze layer as of the last completed load.
_LAST_LOAD = Table(
    "control", "last_load", struct(job=STRING, delivery=STRING, bronze=STRING)
)

# (table, flight count aggregate, cancellation count aggregate)
_INVENTORY_SPECS = (
    (tables.AIRLINES, None, None),
    (tables.AIRPORTS, None, None),
    (tables.FLIGHTS, "count(*)", "sum(cancelled)"),
    (tables.DAILY, "sum(total_flights)", "sum(total_cancelled)"),
    (tables.MONTHLY, "sum(total_flights)", "sum(total_cancelled)"),
    (tables.BY_AIRPORT, "sum(total_departures)", "sum(total_cancelled)"),
    (tables.ENRICHED_FLIGHTS, "count(*)", "sum(cancelled)"),
)


def full_refresh(lake: Lake, csv_folder: str) -> DataFrame:
    """Rebuild bronze, silver and gold, stopping at the first failed layer. Return the `build_inventory` result."""
    _load_if_changed(lake, csv_folder, load_bronze_folder)
    build_silver(lake)
    build_gold(lake)
    return build_inventory(lake)


def refresh_daily(lake: Lake, csv_folder: str) -> None:
    """Refresh only bronze flights and the daily metrics. Does not require the lookup tables."""
    _load_if_changed(lake, csv_folder, load_flights_folder)
    publish_daily(lake, lake.read(tables.FLIGHTS))


def _load_if_changed(
    lake: Lake, csv_folder: str, load_fn: Callable[[Lake, str], object]
) -> None:
    """Run ``load_fn`` unless it already completed and neither the delivery nor bronze has changed since."""
    load_key = load_fn.__name__, Location(lake.spark, str(csv_folder)).fingerprint()
    bronze_dir = lake.root / tables.FLIGHTS.layer
    last_load = lake.read_or_empty(_LAST_LOAD).first()
    if last_load is not None and last_load == (*load_key, bronze_dir.fingerprint()):
        log.info("Bronze already holds exactly this delivery")
        return
    load_fn(lake, csv_folder)
    lake.replace(
        _LAST_LOAD,
        create_local_df(
            lake.spark, [(*load_key, bronze_dir.fingerprint())], _LAST_LOAD.schema
        ),
    )


def build_inventory(lake: Lake, layers: Sequence[str] = LAYERS) -> DataFrame:
    """Return each existing table's row count and the number of flights and cancellations it covers."""

    def total_sql(aggregate: str | None) -> str:
        return "bigint(NULL)" if aggregate is None else f"nvl({aggregate}, 0)"

    table_counts = (
        lake.read(table).selectExpr(
            f"'{table.layer}' AS layer",
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"{total_sql(flights_agg)} AS flights_covered",
            f"{total_sql(cancellations_agg)} AS cancelled_flights",
        )
        for table, flights_agg, cancellations_agg in _INVENTORY_SPECS
        if table.layer in layers and lake.exists(table)
    )
    return union_all(
        [create_local_df(lake.spark, [], _INVENTORY_SCHEMA), *table_counts]
    )
