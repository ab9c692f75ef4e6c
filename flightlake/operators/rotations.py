"""Daily aircraft rotation analyses: turnaround times and delay propagation between legs."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    expr,
    lag,
    lead,
    lit,
    when,
)

from flightlake.functions import measures
from flightlake.functions.dates import hhmm_to_minutes, flight_date
from flightlake.functions.missing import all_not_null, known
from flightlake.schemas import ROUTE_KEYS

AIRCRAFT_DAY_KEYS = ("tail_number", "flight_date")
LEG_ORDER = ("scheduled_departure", *ROUTE_KEYS)


def get_aircraft_legs(flights: DataFrame, *measure_names: str) -> DataFrame:
    """Return flown legs that have a tail number, date and departure time, with the maximum of each measure.

    Duplicates are combined before the shuffle, so a rotation has one row per departure time and route, even
    for a placeholder tail number or a row duplicated millions of times.
    """
    return (
        flights.withColumns(
            {
                "flight_date": flight_date(),
                "minute": hhmm_to_minutes("scheduled_departure"),
            }
        )
        .filter(measures.is_flown() & all_not_null(*AIRCRAFT_DAY_KEYS, "minute"))
        .groupBy(*AIRCRAFT_DAY_KEYS, *LEG_ORDER)
        .agg(*(F.max(known(name)).alias(name) for name in measure_names))
    )


def _rotation_window() -> WindowSpec:
    return Window.partitionBy(*AIRCRAFT_DAY_KEYS).orderBy(*LEG_ORDER)


def _previous_leg_value(column: str) -> Column:
    """Return the value of ``column`` from the aircraft's previous leg on the same day."""
    return lag(column).over(_rotation_window())


def aircraft_turnarounds(flights: DataFrame) -> DataFrame:
    """Compute planned and actual turnaround times per airport, and how often late inbound aircraft departed on time."""
    legs = get_aircraft_legs(
        flights, "scheduled_time", "departure_delay", "arrival_delay"
    )
    departure_interval = (col("minute") - _previous_leg_value("minute")).cast("double")
    turnarounds = (
        legs.withColumn("minute", hhmm_to_minutes("scheduled_departure"))
        .select(
            col("origin_airport").alias("airport"),
            "departure_delay",
            _previous_leg_value("destination_airport").alias("landed_at"),
            _previous_leg_value("arrival_delay").alias("inbound_delay"),
            (departure_interval - _previous_leg_value("scheduled_time")).alias(
                "planned"
            ),
        )
        .filter("airport = landed_at AND planned IS NOT NULL")
    )
    is_late_inbound = col("inbound_delay") > measures.ON_TIME_THRESHOLD_MINUTES
    return turnarounds.groupBy("airport").agg(
        measures.row_count().alias("turns"),
        avg("planned").alias("avg_planned_minutes"),
        avg(expr("planned + departure_delay - inbound_delay")).alias(
            "avg_actual_minutes"
        ),
        count_if(is_late_inbound).alias("late_inbound"),
        count_if(is_late_inbound & (col("departure_delay") <= 0)).alias("recovered"),
    )


def knock_on_delay_chains(flights: DataFrame) -> DataFrame:
    """Find chains of consecutive legs with propagated delay, each identified by its first leg."""
    legs = get_aircraft_legs(flights, "arrival_delay", "late_aircraft_delay")
    inherits_delay = (col("late_aircraft_delay") > 0) & (
        col("origin_airport") == _previous_leg_value("destination_airport")
    )
    is_chain_start = col("starts_chain")
    running_window = _rotation_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    chained_legs = (
        legs.withColumn("starts_chain", ~coalesce(inherits_delay, lit(False)))
        .withColumns(
            {
                "chain": count_if(is_chain_start).over(running_window),
                "ends_chain": lead(is_chain_start, default=True).over(
                    _rotation_window()
                ),
            }
        )
        .filter("NOT (starts_chain AND ends_chain)")
    )
    return (
        chained_legs.groupBy(*AIRCRAFT_DAY_KEYS, "chain")
        .agg(
            *(F.max(when(is_chain_start, col(name))).alias(name) for name in LEG_ORDER),
            F.max(when(is_chain_start, col("arrival_delay"))).alias(
                "root_arrival_delay"
            ),
            measures.row_count().cast("int").alias("legs"),
            F.sum(when(~is_chain_start, col("late_aircraft_delay"))).alias(
                "inherited_minutes"
            ),
            F.max(when(col("ends_chain"), col("destination_airport"))).alias(
                "last_airport"
            ),
        )
        .drop("chain")
    )
