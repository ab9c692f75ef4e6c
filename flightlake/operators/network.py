"""Graph algorithms on the route network. Flights are aggregated to distinct edges once, before iterating."""

import math
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number

from flightlake.functions.dates import hhmm_to_minutes, flight_date
from flightlake.functions.measures import is_flown, row_count
from flightlake.functions.missing import all_not_null, is_not_missing
from flightlake.operators.questions import MAIN_HUB
from flightlake.operators.sizing import broadcast_if_small, measure, union_all
from flightlake.schemas import ROUTE_KEYS
from flightlake.scratch import checkpoint

_STEPS_PER_CHECKPOINT = 4


def airport_hub_rank(
    flights: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each airport's PageRank per year over flown routes, weighted by flight count.

    Scores solve ``x = 1 - damping + damping * (incoming contributions of x)`` and are then normalized to sum
    to 1, which is equivalent to teleporting from dangling nodes. Each iteration is a join and a sum. Iteration
    stops when no score's relative change since the last checkpoint exceeds ``tolerance``.
    """
    if not 0 <= damping < 1 or tolerance < 1e-13:
        raise ValueError("damping must lie in [0, 1), and tolerance be at least 1e-13.")
    node_keys = ["year", "airport"]
    edges = checkpoint(
        flights.filter(is_flown())
        .groupBy("year", *ROUTE_KEYS)
        .agg(row_count().alias("flights"))
    )
    unpivot_expr = "stack(2, origin_airport, flights, 0L, destination_airport, 0L, flights) AS (airport, departures, arrivals)"
    traffic_aggs = F.sum("departures").alias("departures"), F.sum("arrivals").alias(
        "arrivals"
    )
    airports = checkpoint(
        edges.selectExpr("year", unpivot_expr).groupBy(node_keys).agg(*traffic_aggs)
    )
    transitions = broadcast_if_small(
        edges.withColumnRenamed("origin_airport", "airport")
        .join(airports, node_keys)
        .select(
            *node_keys,
            "destination_airport",
            (damping * col("flights") / col("departures")).alias("share"),
        )
    )
    weights = airports.select(*node_keys, lit(1.0).alias("weight"))
    while True:
        weights = weights.withColumn("before", col("weight"))
        teleport_weights = weights.withColumn("weight", lit(1.0 - damping))
        for _ in range(_STEPS_PER_CHECKPOINT):
            contributions = weights.join(transitions, node_keys).selectExpr(
                "year", "destination_airport", "weight * share", "0D"
            )
            weight_aggs = F.sum("weight").alias("weight"), F.sum("before").alias(
                "before"
            )
            weights = (
                teleport_weights.union(contributions)
                .groupBy(node_keys)
                .agg(*weight_aggs)
            )
        weights, unconverged_count, _ = measure(
            weights, counting=f"abs(weight - before) > {tolerance}D * weight"
        )
        if not unconverged_count:
            break
    totals = weights.groupBy("year").agg(F.sum("weight").alias("total"))
    ranked = airports.join(weights, node_keys).join(totals, "year")
    return ranked.selectExpr(
        *node_keys, "weight / total AS score", "departures", "arrivals"
    )


def fewest_legs(flights: DataFrame) -> DataFrame:
    """Compute the minimum number of legs between each pair of airports connected by one airline's flown routes.

    Runs a multi-source breadth-first search until the frontier is empty. Origins are packed into
    bitmasks, 64 per row, so the joins process far fewer rows than there are airport pairs.
    """
    routes = measure(
        flights.filter(is_flown()).select("airline", *ROUTE_KEYS).distinct()
    )
    edges = routes.join_side().toDF("airline", "airport", "next_airport")
    origin_index = (
        row_number().over(Window.partitionBy("airline").orderBy("origin_airport")) - 1
    )
    origins = measure(
        routes.rows.select("airline", "origin_airport")
        .distinct()
        .withColumn("number", origin_index)
        .selectExpr(
            "airline", "origin_airport", "number DIV 64 AS block", "number % 64 AS bit"
        )
    )

    # Bitmasks per airport and origin block: `seen` marks origins that reach it, `fresh` those added in the last iteration.
    state = origins.rows.selectExpr(
        "airline",
        "block",
        "origin_airport AS airport",
        "shiftleft(1L, bit) AS seen",
        "shiftleft(1L, bit) AS fresh",
    )
    frontiers = []
    for legs in count(1):
        neighbors = state.filter("fresh != 0").join(edges, ["airline", "airport"])
        merged = (
            neighbors.selectExpr(
                "airline", "block", "next_airport AS airport", "0L AS seen", "fresh"
            )
            .union(state.withColumn("fresh", lit(0)))
            .groupBy("airline", "block", "airport")
            .agg(
                expr("bit_or(seen | fresh) AS seen"),
                expr("bit_or(fresh) & ~bit_or(seen) AS fresh"),
            )
        )
        sized_state = measure(merged, counting="fresh != 0")
        state = sized_state.rows
        frontiers.append(state.filter("fresh != 0").withColumn("legs", lit(legs)))
        if not sized_state.row_count:
            break

    return (
        union_all(frontiers)
        .withColumn("bit", expr("explode(sequence(0, 63))"))
        .filter("bit_get(fresh, bit) = 1")
        .join(origins.join_side(), ["airline", "block", "bit"])
        .selectExpr(
            "airline", "origin_airport", "airport AS destination_airport", "legs"
        )
    )


def earliest_arrivals(
    flights: DataFrame, hub: str = MAIN_HUB, connection_minutes: int = 30
) -> DataFrame:
    """Find the earliest scheduled arrival per date at every airport reachable from ``hub``.

    Iteration k finds the arrival times that improve with k legs, so an airport's last improving iteration
    gives the minimum leg count among its earliest itineraries. All dates are processed together.
    """
    connections = checkpoint(
        _build_timetable(flights).filter(col("destination_airport") != hub)
    )
    node_keys = ["flight_date", "airport"]
    feasible_legs = connections.filter(col("origin_airport") == hub)
    improvements = []
    for legs in count(1):
        candidates = feasible_legs.selectExpr(
            "flight_date", "destination_airport AS airport", "arrival_minute AS offer"
        )
        improved = measure(
            union_all(
                [candidates.withColumn("arrival_minute", lit(math.inf)), *improvements]
            )
            .groupBy(*node_keys)
            .agg(
                expr("min(offer) AS offer"), expr("min(arrival_minute) AS best_so_far")
            )
            .filter("offer < best_so_far")
            .selectExpr(*node_keys, "offer AS arrival_minute", f"{legs} AS legs")
        )
        improvements.append(improved.rows)
        if not improved.row_count:
            break
        frontier = improved.join_side().select(
            "flight_date",
            col("airport").alias("origin_airport"),
            (col("arrival_minute") + connection_minutes).alias("ready_minute"),
        )
        feasible_legs = connections.join(
            frontier, ["flight_date", "origin_airport"]
        ).filter("departure_minute >= ready_minute")

    final_aggs = expr("min(arrival_minute) AS arrival_minute"), expr(
        "max(legs) AS legs"
    )
    return union_all(improvements).groupBy(*node_keys).agg(*final_aggs)


def _build_timetable(flights: DataFrame) -> DataFrame:
    """Return the fastest eligible flight per date, route and departure minute."""
    return (
        flights.filter(
            is_flown()
            & is_not_missing("scheduled_time")
            & expr("diverted = 0 AND scheduled_time > 0")
        )
        .withColumns(
            {
                "flight_date": flight_date(),
                "departure_minute": hhmm_to_minutes("scheduled_departure"),
            }
        )
        .filter(all_not_null("flight_date", "departure_minute"))
        .groupBy("flight_date", *ROUTE_KEYS, "departure_minute")
        .agg(expr("departure_minute + double(min(scheduled_time)) AS arrival_minute"))
    )
