"""Incremental loads of new files and reports, at a cost proportional to the change rather than the lake size.

Only the affected bronze and gold partitions are overwritten, and silver is recomputed from the affected
months. Every step is idempotent, so an interrupted run can be retried with the same input.
"""

import logging
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from flightlake import tables
from flightlake.concurrency import run_concurrently
from flightlake.operators import metrics
from flightlake.operators.corrections import apply_reports, is_accepted
from flightlake.operators.sizing import measure
from flightlake.plans.bronze import append_files
from flightlake.plans.gold import update_gold
from flightlake.plans.silver import update_silver
from flightlake.schemas import DAY_KEYS
from flightlake.sources.lake import (
    MONTH_PARTITION_COLUMNS,
    Lake,
    build_partition_filter,
)
from flightlake.sources.lines import Lines

log = logging.getLogger(__name__)


def merge_reports(lake: Lake, reports: DataFrame) -> None:
    """Upsert one batch of reports into bronze flights and quarantine the rejected reports. Idempotent."""
    run_concurrently(
        lake.spark,
        partial(_merge_accepted, lake, reports.filter(is_accepted())),
        partial(_quarantine_reports, lake, reports.filter(~is_accepted())),
    )


def _merge_accepted(lake: Lake, accepted: DataFrame) -> None:
    affected_flights = lake.read_or_empty(tables.FLIGHTS).filter(
        lake.partitions_of(tables.FLIGHTS, accepted)
    )
    merged = apply_reports(
        affected_flights, accepted, gather_by=lake.partition_columns(tables.FLIGHTS)
    )
    lake.replace_partitions(tables.FLIGHTS, merged)


def _quarantine_reports(lake: Lake, rejected: DataFrame) -> None:
    existing_ids = lake.read_or_empty(tables.REJECTED_REPORTS).select("report_id")
    new_rejects = measure(
        rejected.distinct().join(existing_ids, "report_id", "left_anti")
    )
    if new_rejects.row_count:
        log.warning(
            "Set aside %d reports that leave a required column null",
            new_rejects.row_count,
        )
        lake.append(tables.REJECTED_REPORTS, new_rejects.rows)


def split_into_batches(reports: DataFrame, num_batches: int = 2) -> Iterator[DataFrame]:
    """Split a backlog into equal ``received_at`` intervals, oldest first, so that each merge rewrites less data."""
    min_ts, max_ts = reports.agg(F.min("received_at"), F.max("received_at")).first()
    if min_ts is None:
        return
    batch_starts = [
        min_ts + (max_ts - min_ts) * index / num_batches for index in range(num_batches)
    ]
    start_filters = [
        expr(f"received_at >= TIMESTAMP_NTZ '{start.isoformat()}'")
        for start in batch_starts
    ]
    for start_filter, next_start_filter in pairwise([*start_filters, lit(False)]):
        yield reports.filter(start_filter & ~next_start_filter)


def refresh_reported_days(
    lake: Lake, flights: DataFrame, reports: DataFrame
) -> DataFrame:
    """Recompute the daily metrics for days with an accepted report, and return those days.

    ``flights`` must hold the current flights with the reports already applied. Other days are left unchanged.
    """
    days = measure(reports.filter(is_accepted()).select(*DAY_KEYS).distinct())
    affected_flights = flights.filter(
        build_partition_filter(days.rows, MONTH_PARTITION_COLUMNS)
    ).join(days.join_side(), list(DAY_KEYS), "left_semi")
    lake.upsert(tables.DAILY, metrics.daily_metrics(affected_flights), DAY_KEYS)
    return days.rows


def update_layers(lake: Lake, changed: DataFrame) -> None:
    """Propagate the ``changed`` flights, already written to bronze, to silver and, if it is published, to gold."""
    days = measure(changed.select(*DAY_KEYS).distinct())
    if days.row_count:
        updates = [
            partial(
                update_silver,
                lake,
                build_partition_filter(days.rows, MONTH_PARTITION_COLUMNS),
            )
        ]
        if lake.exists(tables.ENRICHED_FLIGHTS):
            updates.append(
                partial(
                    update_gold,
                    lake,
                    days.rows,
                    *map(lake.read, (tables.AIRLINES, tables.AIRPORTS)),
                )
            )
        run_concurrently(lake.spark, *updates)


def append_to_lake(lake: Lake, lines: Lines) -> DataFrame:
    """Append files to bronze with `append_files` and update the downstream layers."""
    return append_files(lake, lines, on_stored=partial(update_layers, lake))


def correct_lake(lake: Lake, reports: DataFrame) -> None:
    """Merge reports into bronze and update the downstream layers."""
    merge_reports(lake, reports)
    update_layers(lake, reports.filter(is_accepted()))
