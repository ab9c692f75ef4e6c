"""Airline comparison reports. Each aggregates first, so window functions only run over summary rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from flightlake.functions import measures
from flightlake.functions.missing import known
from flightlake.operators.enrich import prepare_airline_lookup
from flightlake.schemas import DELAY_CAUSES, ROUTE_KEYS

# Cancellation codes: airline, weather, air system, security.
CANCELLATION_CODES = ("A", "B", "C", "D")

_AIRLINE_MONTH_KEYS = ("year", "month", "airline")


def airline_year_scorecard(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Compute each airline's annual on-time performance, rank and year-over-year change."""
    total_flights = measures.row_count()
    yearly_metrics = flights.groupBy("year", "airline").agg(
        total_flights.alias("total_flights"),
        measures.percent(measures.delayed_count(), total_flights).alias("delayed_pct"),
        measures.percent(measures.cancelled_count(), total_flights).alias(
            "cancelled_pct"
        ),
        measures.on_time_percent().alias("on_time_pct"),
    )
    airline_names = (
        prepare_airline_lookup(airlines)
        .groupBy("airline")
        .agg(F.min("airline_name").alias("airline_name"))
    )
    on_time_pct = col("on_time_pct")
    rank = F.rank().over(
        Window.partitionBy("year").orderBy(on_time_pct.desc_nulls_last())
    )
    prior_year_window = (
        Window.partitionBy("airline")
        .orderBy(col("year").cast("int"))
        .rangeBetween(-1, -1)
    )
    return yearly_metrics.join(airline_names, "airline", "left").select(
        "year",
        "airline",
        "airline_name",
        "total_flights",
        "delayed_pct",
        "cancelled_pct",
        "on_time_pct",
        when(on_time_pct.isNotNull(), rank).alias("on_time_rank"),
        (on_time_pct - F.max(on_time_pct).over(prior_year_window)).alias(
            "on_time_change"
        ),
    )


def delay_cause_shares(flights: DataFrame) -> DataFrame:
    """Break down each airline's monthly delay minutes by the five delay causes, one row per cause."""
    cause_structs = [
        struct(
            lit(cause).alias("cause"),
            measures.total_minutes(cause).alias("delay_minutes"),
            count_if(known(cause) > 0).alias("flights_affected"),
        )
        for cause in DELAY_CAUSES
    ]
    total_minutes = col("all_minutes")
    return (
        flights.groupBy(*_AIRLINE_MONTH_KEYS)
        .agg(
            array(*cause_structs).alias("causes"),
            sum(map(measures.total_minutes, DELAY_CAUSES)).alias("all_minutes"),
        )
        .select(*_AIRLINE_MONTH_KEYS, inline("causes"), "all_minutes")
        .withColumn(
            "share_pct",
            when(
                total_minutes > 0, measures.percent(col("delay_minutes"), total_minutes)
            ),
        )
        .drop("all_minutes")
    )


def cancellation_reason_matrix(flights: DataFrame) -> DataFrame:
    """Count cancellations per airline and month, pivoted by reason.

    ``stray_reasons`` counts flights that have a cancellation reason but were not cancelled.
    """
    cancelled = measures.is_cancelled()
    reason = col("cancellation_reason")
    return flights.groupBy(*_AIRLINE_MONTH_KEYS).agg(
        measures.row_count().alias("total_flights"),
        measures.cancelled_count().alias("cancelled_flights"),
        *(
            count_if(cancelled & (reason == code)).alias(f"reason_{code.lower()}")
            for code in CANCELLATION_CODES
        ),
        count_if(cancelled & ~reason.isin(*CANCELLATION_CODES)).alias("reason_other"),
        count_if(cancelled & reason.isNull()).alias("reason_missing"),
        count_if(~cancelled & reason.isNotNull()).alias("stray_reasons"),
    )


def top_routes_per_airline(flights: DataFrame, k: int = 10) -> DataFrame:
    """Return each airline's ``k`` busiest routes per year, with each route's share of its flights that year."""
    airline_year_window = Window.partitionBy("year", "airline")
    return (
        flights.groupBy("year", "airline", *ROUTE_KEYS)
        .agg(measures.row_count().alias("total_flights"))
        .select(
            "year",
            "airline",
            row_number()
            .over(airline_year_window.orderBy(desc("total_flights"), *ROUTE_KEYS))
            .alias("rn"),
            *ROUTE_KEYS,
            "total_flights",
            measures.percent(
                col("total_flights"), F.sum("total_flights").over(airline_year_window)
            ).alias("share_pct"),
        )
        .filter(col("rn") <= k)
    )
