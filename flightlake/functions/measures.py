"""On-time performance metrics shared by batch tables, streams and reports.

A flight is *delayed* if its departure delay is positive, and *on time* if it arrived at most 15 minutes late,
so one flight can be both. Missing delays count as neither and are excluded from averages.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_if,
    expr,
    lit,
    try_divide,
    when,
)

from flightlake.functions.missing import known

ON_TIME_THRESHOLD_MINUTES = 15


def is_cancelled() -> Column:
    return expr("cancelled = 1")


def is_flown() -> Column:
    return expr("cancelled = 0")


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage, or null if ``denominator`` is 0. Equal fractions give equal results."""
    return try_divide(numerator * 100.0, denominator)


def row_count() -> Column:
    return expr("count(*)")


def delayed_count() -> Column:
    return count_if(known("departure_delay") > 0)


def cancelled_count() -> Column:
    return count_if(is_cancelled())


def cancelled_sum() -> Column:
    """Sum the cancellation flag. Unlike a count, this lets quality checks detect values other than 0 and 1."""
    return expr("coalesce(sum(cancelled), 0)")


def total_minutes(name: str) -> Column:
    """Sum a column of minutes, returning 0 if there are no recorded values."""
    return coalesce(F.sum(known(name)), lit(0.0))


def mean_delay(name: str) -> Column:
    return avg(known(name))


def flown_delay(name: str) -> Column:
    """Return the delay for flights that were not cancelled, and null otherwise."""
    return when(is_flown(), known(name))


def mean_flown_delay(name: str) -> Column:
    return avg(flown_delay(name))


def on_time_count() -> Column:
    return count_if(known("arrival_delay") <= ON_TIME_THRESHOLD_MINUTES)


def on_time_percent() -> Column:
    """Return the on-time percentage of recorded arrivals, or null if no arrivals were recorded."""
    return percent(on_time_count(), count(known("arrival_delay")))
