"""Jobs that update the airline and airport lookup tables and repair the airport codes in flights."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flightlake import tables
from flightlake.concurrency import run_concurrently
from flightlake.functions.missing import nan_to_null
from flightlake.operators import airport_codes, code_lists
from flightlake.operators.csv_records import AIRLINES_CSV, AIRPORTS_CSV, CsvLayout
from flightlake.plans.bronze import require_sound_list
from flightlake.plans.gold import update_gold
from flightlake.schemas import DAY_KEYS, ROUTE_KEYS
from flightlake.scratch import checkpoint, stage, work_folder
from flightlake.sources.deliveries import AIRLINES_FILE, AIRPORTS_FILE, Delivery
from flightlake.sources.lake import Lake
from flightlake.sources.lines import fixed_file_splits

log = logging.getLogger(__name__)


def roll_out_lists(lake: Lake, delivery: Delivery) -> DataFrame:
    """Apply a delivery's two lookup tables to bronze and gold, and return the changed codes and their impact.

    Nothing is written if either lookup is missing or invalid, or if no code changes. Otherwise the change log
    overwrites ``list_changes``, and gold partitions with affected flights are rebuilt. The lookup tables are
    written last, so retrying a run that failed before that point detects the same changes.
    """
    lookup_tables = tables.AIRLINES, tables.AIRPORTS
    with fixed_file_splits(lake.spark), work_folder(lake.spark) as work_dir:

        def validate_and_stage(file_name: str, layout: CsvLayout) -> DataFrame:
            return stage(
                require_sound_list(delivery, file_name, layout)
                .sound_records()
                .select(layout.columns),
                work_dir,
            )

        staging_tasks = partial(
            validate_and_stage, AIRLINES_FILE, AIRLINES_CSV
        ), partial(validate_and_stage, AIRPORTS_FILE, AIRPORTS_CSV)
        old = code_lists.LookupVersion(*map(lake.read, lookup_tables))
        new = code_lists.LookupVersion(*run_concurrently(lake.spark, *staging_tasks))
        flights = lake.read(tables.FLIGHTS)
        code_diff = stage(code_lists.compare_lookup_versions(old, new), work_dir)
        changes = checkpoint(code_lists.build_change_log(flights, code_diff))
        if not changes.isEmpty():
            lake.replace(tables.LIST_CHANGES, changes)
            if lake.exists(tables.ENRICHED_FLIGHTS):
                codes_by_day = flights.select(
                    *DAY_KEYS, code_lists.explode_flight_codes()
                ).distinct()
                update_gold(
                    lake,
                    codes_by_day.join(changes, code_lists.CODE_KEYS, "left_semi"),
                    *new,
                )
            run_concurrently(
                lake.spark,
                *(
                    partial(lake.replace, *pair)
                    for pair in zip(lookup_tables, new, strict=True)
                ),
            )
    return changes


def repair_airports(lake: Lake, flights: DataFrame) -> DataFrame:
    """Write ``repaired_flights``, the airport code mapping, and the unresolved numeric codes.

    Returns ``flights`` with its original columns unchanged and the repaired codes as additional columns.
    """
    lake.replace(tables.AIRPORT_REPAIRS, airport_codes.build_code_mapping(flights))
    repaired = airport_codes.with_repaired_route(
        flights, lake.read(tables.AIRPORT_REPAIRS)
    )
    replacements = dict(
        zip(ROUTE_KEYS, map(col, airport_codes.REPAIRED_ROUTE_COLUMNS), strict=True)
    )
    lake.replace(
        tables.REPAIRED_FLIGHTS, nan_to_null(repaired.withColumns(replacements))
    )
    lake.replace(
        tables.UNRESOLVED_AIRPORTS,
        airport_codes.find_unresolved_numeric_codes(lake.read(tables.REPAIRED_FLIGHTS)),
    )
    if unresolved_count := lake.read(tables.UNRESOLVED_AIRPORTS).count():
        log.warning(
            "%d airport numbers stay unresolved: see %s",
            unresolved_count,
            lake.name(tables.UNRESOLVED_AIRPORTS),
        )
    return repaired
