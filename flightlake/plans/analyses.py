"""Registry of the analyses that can be run by name on a loaded lake, with their input tables."""

from pyspark.sql import DataFrame

from flightlake import tables
from flightlake.models import daily, regression, risk, robust, series
from flightlake.operators import (
    airlines,
    airports,
    audits,
    constraints,
    network,
    questions,
    rotations,
    routes,
    sketches,
)
from flightlake.plans.report import QUESTIONS, publish_result
from flightlake.sources.lake import Lake

_FLIGHT_TABLES = (tables.FLIGHTS,)
_STAR_SCHEMA_TABLES = (tables.FLIGHTS, tables.AIRLINES, tables.AIRPORTS)
_LAYER_TABLES = (tables.FLIGHTS, tables.DAILY, tables.MONTHLY, tables.ENRICHED_FLIGHTS)

ANALYSES = {
    **{name: (question.answer, _FLIGHT_TABLES) for name, question in QUESTIONS.items()},
    "first_departures_everywhere": (
        questions.first_departures_everywhere,
        _FLIGHT_TABLES,
    ),
    "airline_year_scorecard": (
        airlines.airline_year_scorecard,
        (tables.FLIGHTS, tables.AIRLINES),
    ),
    "cancellation_reason_matrix": (airlines.cancellation_reason_matrix, _FLIGHT_TABLES),
    "delay_cause_shares": (airlines.delay_cause_shares, _FLIGHT_TABLES),
    "top_routes_per_airline": (airlines.top_routes_per_airline, _FLIGHT_TABLES),
    "route_performance": (routes.route_performance, _FLIGHT_TABLES),
    "route_monthly_change": (routes.route_monthly_change, _FLIGHT_TABLES),
    "worst_arrivals_by_route_month": (
        routes.worst_arrivals_by_route_month,
        _FLIGHT_TABLES,
    ),
    "airport_rolling_week": (airports.airport_rolling_week, _FLIGHT_TABLES),
    "weather_spells": (airports.weather_spells, _FLIGHT_TABLES),
    "weekday_hour_delays": (airports.weekday_hour_delays, _FLIGHT_TABLES),
    "aircraft_turnarounds": (rotations.aircraft_turnarounds, _FLIGHT_TABLES),
    "knock_on_delay_chains": (rotations.knock_on_delay_chains, _FLIGHT_TABLES),
    "airport_hub_rank": (network.airport_hub_rank, _FLIGHT_TABLES),
    "earliest_arrivals": (network.earliest_arrivals, _FLIGHT_TABLES),
    "fewest_legs": (network.fewest_legs, _FLIGHT_TABLES),
    "approx_delay_percentiles": (sketches.approx_delay_percentiles, _FLIGHT_TABLES),
    "approx_distinct_aircraft": (sketches.approx_distinct_aircraft, _FLIGHT_TABLES),
    "constraint_report": (constraints.constraint_report, _STAR_SCHEMA_TABLES),
    "orphan_codes": (constraints.orphan_codes, _STAR_SCHEMA_TABLES),
    "flights_column_profile": (audits.column_profile, _FLIGHT_TABLES),
    "repeated_flight_keys": (audits.repeated_flight_keys, _FLIGHT_TABLES),
    "layer_reconciliation": (audits.layer_reconciliation, _LAYER_TABLES),
    "delay_feature_correlations": (regression.feature_correlations, _FLIGHT_TABLES),
    "delay_regression_by_airport": (regression.fit_per_group, _FLIGHT_TABLES),
    "delay_regression_holdout": (regression.holdout_metrics, _FLIGHT_TABLES),
    "delay_regression_robust": (robust.robust_coefficients, _FLIGHT_TABLES),
    "late_arrival_risk": (risk.late_arrival_risk, _FLIGHT_TABLES),
    "monthly_series": (series.hierarchy_series, _FLIGHT_TABLES),
    "daily_departure_forecast": (daily.forecast_daily_departures, _FLIGHT_TABLES),
}


def publish_analysis(lake: Lake, name: str, **parameters) -> DataFrame:
    """Run an analysis with the given keyword ``parameters`` and publish the result under its name."""
    analysis, input_tables = ANALYSES[name]
    return publish_result(
        lake, name, analysis(*map(lake.read, input_tables), **parameters)
    )
