"""Approximate statistics from mergeable sketches, whose size is independent of group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from flightlake.functions import measures
from flightlake.functions.missing import is_not_missing

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_delay_percentiles(flights: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Estimate arrival delay percentiles overall, per airline and per origin, with a rank error of 1/accuracy."""
    arrivals = flights.filter(is_not_missing("arrival_delay"))
    scope = """CASE WHEN grouping(airline) = 0 THEN 'airline'
                    WHEN grouping(origin_airport) = 0 THEN 'origin' ELSE 'all' END"""
    summary = arrivals.groupingSets(
        [(), ("airline",), ("origin_airport",)], "airline", "origin_airport"
    ).agg(
        expr(scope).alias("scope"),
        measures.row_count().alias("n"),
        percentile_approx("arrival_delay", list(PERCENTILES.values()), accuracy).alias(
            "quantiles"
        ),
    )
    return summary.select(
        "scope",
        coalesce("airline", "origin_airport").alias("code"),
        "n",
        *(
            col("quantiles")[index].cast("double").alias(name)
            for index, name in enumerate(PERCENTILES)
        ),
    )


def approx_distinct_aircraft(flights: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the number of distinct aircraft departing each airport per month and per year (null month).

    Yearly estimates merge the monthly HyperLogLog sketches, each with ``2 ** precision`` registers.
    """
    # Hash the tail number because the sketch skips empty strings.
    monthly_sketches = (
        flights.filter(measures.is_flown() & col("tail_number").isNotNull())
        .groupBy("origin_airport", "year", "month")
        .agg(
            measures.row_count().alias("departures"),
            hll_sketch_agg(xxhash64("tail_number"), precision).alias("sketch"),
        )
    )
    monthly_keys = ("origin_airport", "year", "month")
    return monthly_sketches.groupingSets(
        [monthly_keys, monthly_keys[:2]], *monthly_keys
    ).agg(
        F.sum("departures").alias("departures"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("aircraft"),
    )
