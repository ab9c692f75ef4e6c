"""The silver job: build the three metric tables, run data quality checks, and publish the tables that pass.

Flights are scanned twice: for the daily table, and for the monthly aggregates that feed the other two.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row

from flightlake import tables
from flightlake.concurrency import run_concurrently
from flightlake.errors import DataQualityError
from flightlake.operators import metrics, quality
from flightlake.operators.sizing import union_all
from flightlake.schemas import DAY_KEYS
from flightlake.scratch import checkpoint
from flightlake.sources.lake import MONTH_PARTITION_COLUMNS, Lake, Table

log = logging.getLogger(__name__)


def _build_rules(
    keys: tuple[str, ...], total_column: str, extra_rule: quality.Rule
) -> tuple[quality.Rule, ...]:
    positive_total_rule = quality.row_rule(
        "flights_positive", total_column, f"{total_column} > 0"
    )
    return (
        quality.not_empty(),
        quality.keys_filled(*keys),
        positive_total_rule,
        extra_rule,
    )


_CANCELLED_NOT_NEGATIVE = quality.row_rule(
    "cancelled_not_negative", "total_cancelled", "total_cancelled >= 0"
)

RULES = {
    tables.DAILY.name: _build_rules(DAY_KEYS, "total_flights", _CANCELLED_NOT_NEGATIVE),
    tables.MONTHLY.name: _build_rules(
        metrics.AIRLINE_MONTH_KEYS,
        "total_flights",
        quality.percent_in_range("on_time_pct"),
    ),
    tables.BY_AIRPORT.name: _build_rules(
        ("origin_airport",),
        "total_departures",
        quality.percent_in_range("weather_delay_pct"),
    ),
}


@dataclass(frozen=True)
class CandidateTable:
    """A computed metric table and its quality check results, whether or not it is published."""

    table: Table
    rows: DataFrame
    report: DataFrame
    failures: list[Row]

    @property
    def passed(self) -> bool:
        return not self.failures


class QualityCheckError(DataQualityError):
    """Raised when any metric table fails its quality checks. ``candidates`` holds all three tables for inspection."""

    def __init__(self, candidates: list[CandidateTable]):
        super().__init__(_describe_failures(candidates))
        self.candidates = candidates


def _describe_failures(candidates: list[CandidateTable]) -> str:
    failures = (failure for candidate in candidates for failure in candidate.failures)
    return "; ".join(
        f"{row.table_name}: {row.violations} x {row.rule}({row.column_name})"
        for row in failures
    )


def _checked(table: Table, df: DataFrame) -> CandidateTable:
    checkpointed = checkpoint(df)
    report = quality.evaluate_rules(checkpointed, table.name, RULES[table.name])
    return CandidateTable(
        table, checkpointed, report, report.filter("violations > 0").collect()
    )


def _build_candidates_from_sums(month_sums: DataFrame) -> list[CandidateTable]:
    return run_concurrently(
        month_sums.sparkSession,
        lambda: _checked(tables.MONTHLY, metrics.monthly_metrics_from_sums(month_sums)),
        lambda: _checked(
            tables.BY_AIRPORT, metrics.airport_metrics_from_sums(month_sums)
        ),
    )


def publish_silver(
    lake: Lake, flights: DataFrame, all_or_nothing: bool = False
) -> list[CandidateTable]:
    """Overwrite the monthly aggregates and each metric table that passes its checks. Failing tables are unchanged.

    With ``all_or_nothing``, any failed check blocks all writes, so the tables never mix old and new data.
    """

    def build_sums_and_derived() -> tuple[DataFrame, list[CandidateTable]]:
        checkpointed_sums = checkpoint(metrics.month_sums(flights))
        return checkpointed_sums, _build_candidates_from_sums(checkpointed_sums)

    daily, (month_sums, derived) = run_concurrently(
        lake.spark,
        lambda: _checked(tables.DAILY, metrics.daily_metrics(flights)),
        build_sums_and_derived,
    )
    candidates = [daily, *derived]
    to_publish = [
        (tables.MONTH_SUMS, month_sums),
        *(
            (candidate.table, candidate.rows)
            for candidate in candidates
            if candidate.passed
        ),
    ]
    if all_or_nothing and not all(candidate.passed for candidate in candidates):
        to_publish = []
    run_concurrently(
        lake.spark, *(partial(lake.replace, table, df) for table, df in to_publish)
    )
    log.info(
        "Published metric tables: %s",
        ", ".join(table.name for table, _ in to_publish) or "none",
    )
    return candidates


def build_quality_report(candidates: list[CandidateTable]) -> DataFrame:
    """Return the result of every quality rule for every table."""
    return union_all(candidate.report for candidate in candidates)


def build_silver(lake: Lake, all_or_nothing: bool = False) -> list[CandidateTable]:
    """Publish silver from the bronze flights table, and raise `QualityCheckError` if any check failed."""
    candidates = publish_silver(lake, lake.read(tables.FLIGHTS), all_or_nothing)
    if not all(candidate.passed for candidate in candidates):
        raise QualityCheckError(candidates)
    return candidates


def update_silver(lake: Lake, months: Column) -> list[CandidateTable]:
    """Incrementally update all silver tables, reading only the bronze flights that match the ``months`` filter.

    A table that does not exist yet is built from all flights. Failed checks are logged but do not block writes,
    since bronze has already changed.
    """
    flights = lake.read(tables.FLIGHTS)

    def refresh_table(
        table: Table, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        if lake.exists(table):
            lake.upsert(
                table, transform(flights.filter(months)), MONTH_PARTITION_COLUMNS
            )
        else:
            lake.replace(table, transform(flights))
        return lake.read(table)

    def refresh_sums_and_derived() -> list[CandidateTable]:
        candidates = _build_candidates_from_sums(
            refresh_table(tables.MONTH_SUMS, metrics.month_sums)
        )
        run_concurrently(
            lake.spark,
            *(
                partial(lake.replace, candidate.table, candidate.rows)
                for candidate in candidates
            ),
        )
        return candidates

    daily, derived = run_concurrently(
        lake.spark,
        lambda: _checked(
            tables.DAILY, refresh_table(tables.DAILY, metrics.daily_metrics)
        ),
        refresh_sums_and_derived,
    )
    if failures := _describe_failures([daily, *derived]):
        log.warning("Silver checks failed: %s", failures)
    return [daily, *derived]


def publish_daily(lake: Lake, flights: DataFrame) -> None:
    """Overwrite only the daily metrics table."""
    lake.replace(tables.DAILY, metrics.daily_metrics(flights))
