"""Upsert late-arriving flights and corrections, keeping the most recently issued report per flight key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, row_number

from flightlake import tables
from flightlake.functions.missing import all_not_null, nan_to_null
from flightlake.operators.sizing import measure, anti_join_keys
from flightlake.schemas import FLIGHT_KEY, REQUIRED_FLIGHT_COLUMNS


def is_accepted() -> Column:
    """Check that a report has a value in every required flight column."""
    return all_not_null(*REQUIRED_FLIGHT_COLUMNS)


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest valid report for each flight, breaking ``issued_at`` ties by the highest ``report_id``.

    Spark keeps only each task's top-ranked report per key before the shuffle, so hot keys stay cheap.
    """
    window = Window.partitionBy(*FLIGHT_KEY).orderBy(
        desc("issued_at"), desc("report_id")
    )
    ranked = reports.filter(is_accepted()).withColumn(
        "_rank", row_number().over(window)
    )
    return nan_to_null(ranked.filter("_rank = 1").drop("_rank"))


def apply_reports(
    flights: DataFrame, reports: DataFrame, gather_by: Sequence[str] = ()
) -> DataFrame:
    """Upsert ``reports`` into bronze flights. The latest report replaces all rows with its key or inserts a new flight.

    Rows that came from a report keep its ID and issue time and are re-ranked against incoming reports,
    so the upsert is idempotent and independent of report order and batching.

    Flights without a report, which are the majority, are not shuffled. The other rows are rebalanced by
    the ``gather_by`` columns to avoid small files when the write is partitioned by those columns.
    """
    existing = tables.FLIGHTS.conform(flights)
    incoming = tables.FLIGHTS.conform(reports.filter(is_accepted()))
    incoming_keys = measure(incoming.select(*FLIGHT_KEY).distinct())
    unshuffled, shuffled_unmatched = anti_join_keys(
        existing.filter("report_id IS NULL"), incoming_keys
    )
    shuffled = get_latest_reports(
        existing.filter("report_id IS NOT NULL").unionByName(incoming)
    ).unionByName(shuffled_unmatched)
    return (
        shuffled.hint("rebalance", *gather_by) if gather_by else shuffled
    ).unionByName(unshuffled)
