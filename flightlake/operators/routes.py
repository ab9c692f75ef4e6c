"""Reports per directed route."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
    when,
)

from flightlake.functions import measures
from flightlake.functions.dates import month_index
from flightlake.functions.missing import is_not_missing, known
from flightlake.operators.sizing import broadcast_if_small
from flightlake.schemas import DAY_KEYS, ROUTE_KEYS
from flightlake.scratch import checkpoint


def route_performance(flights: DataFrame) -> DataFrame:
    """Compute flight count, airline count, cancellation rate and on-time performance per route.

    The exact median is computed from a histogram: flights are pre-aggregated by airline and delay value,
    so the window processes only those distinct combinations, even for the busiest route.
    """
    delay = col("delay")
    flight_count = col("flights")
    histogram = flights.groupBy(
        *ROUTE_KEYS, "airline", known("arrival_delay").alias("delay")
    ).agg(
        measures.row_count().alias("flights"),
        measures.cancelled_count().alias("cancellations"),
    )
    arrival_count = when(delay.isNotNull(), flight_count)
    route_window = Window.partitionBy(*ROUTE_KEYS).orderBy("delay")
    cumulative_histogram = histogram.withColumns(
        {
            "so_far": F.sum(arrival_count).over(
                route_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "half": F.sum(arrival_count).over(
                route_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            )
            / 2,
        }
    )
    lower_median = F.min(when(col("so_far") >= col("half"), delay)).cast("double")
    upper_median = F.min(when(col("so_far") > col("half"), delay)).cast("double")
    on_time_count = F.sum(
        when(delay <= measures.ON_TIME_THRESHOLD_MINUTES, flight_count).otherwise(0)
    )
    summary = cumulative_histogram.groupBy(*ROUTE_KEYS).agg(
        F.sum(flight_count).alias("total_flights"),
        count_distinct("airline").alias("airline_count"),
        measures.percent(F.sum("cancellations"), F.sum(flight_count)).alias(
            "cancelled_pct"
        ),
        (F.sum(delay.cast("double") * flight_count) / F.sum(arrival_count)).alias(
            "avg_arrival_delay"
        ),
        ((lower_median + upper_median) / 2).alias("median_arrival_delay"),
        measures.percent(on_time_count, F.sum(arrival_count)).alias("on_time_pct"),
    )
    return summary.withColumn("return_flights", _reverse_route_count("total_flights"))


def _reverse_route_count(column: str) -> Column:
    """Return the count in ``column`` for the reverse route, using a window over both directions to avoid a self-join."""
    bidirectional_total = F.sum(column).over(
        Window.partitionBy(least(*ROUTE_KEYS), greatest(*ROUTE_KEYS))
    )
    is_self_loop = col("origin_airport") == col("destination_airport")
    return when(is_self_loop, bidirectional_total).otherwise(
        bidirectional_total - col(column)
    )


def worst_arrivals_by_route_month(flights: DataFrame) -> DataFrame:
    """Return the most delayed arrivals per route and month, including ties, with the group's mean delay.

    The delay is part of the join key, so if the summary is too large to broadcast, a busy route's flights
    are still distributed across many tasks.
    """
    group_keys = ["year", "month", *ROUTE_KEYS]
    arrivals = flights.filter(is_not_missing("arrival_delay"))
    summary = arrivals.groupBy(*group_keys).agg(
        F.max("arrival_delay").alias("arrival_delay"),
        measures.row_count().alias("arrivals"),
        avg("arrival_delay").alias("avg_arrival_delay"),
    )
    return arrivals.join(
        broadcast_if_small(summary), [*group_keys, "arrival_delay"]
    ).select(
        *DAY_KEYS,
        *ROUTE_KEYS,
        "airline",
        "flight_number",
        "arrival_delay",
        "arrivals",
        "avg_arrival_delay",
    )


def route_monthly_change(flights: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year flight count changes per route, for every month with any traffic.

    Months in which a route has no flights are zero-filled, which reveals routes that open and close. The
    list of months is bounded by the calendar, regardless of the number of flights.
    """
    counts = checkpoint(
        flights.filter(col("month").between(1, 12))
        .groupBy(*ROUTE_KEYS, month_index().alias("period"))
        .agg(measures.row_count().alias("flights"))
    )
    periods = counts.agg(collect_set("period")).scalar()
    route_periods = counts.select(*ROUTE_KEYS).distinct().withColumn("periods", periods)
    zero_filled = (
        counts.unionByName(
            route_periods.select(
                *ROUTE_KEYS, explode("periods").alias("period"), lit(0).alias("flights")
            )
        )
        .repartition(*ROUTE_KEYS)
        .groupBy(*ROUTE_KEYS, "period")
        .agg(F.sum("flights").alias("total_flights"))
    )
    route_window = Window.partitionBy(*ROUTE_KEYS).orderBy("period")
    total = col("total_flights")
    previous_month_total = F.max(total).over(route_window.rangeBetween(-1, -1))
    previous_year_total = F.max(total).over(route_window.rangeBetween(-12, -12))
    return zero_filled.select(
        *ROUTE_KEYS,
        expr("smallint(floor(period / 12)) AS year"),
        expr("tinyint(pmod(period, 12) + 1) AS month"),
        "total_flights",
        previous_month_total.alias("previous_month"),
        previous_year_total.alias("previous_year"),
        (total - previous_month_total).alias("month_change"),
        measures.percent(total - previous_month_total, previous_month_total).alias(
            "month_change_pct"
        ),
        measures.percent(total - previous_year_total, previous_year_total).alias(
            "year_change_pct"
        ),
    )
