"""Test the operational analyses against hand-calculated results for small synthetic datasets."""

from datetime import date

from flightlake import schemas, tables
from flightlake.operators import airlines, airports, audits, rotations, routes
from tests.samples import NAN, bag, make_flight, make_df


def collect_sorted_rows(df, *columns) -> list:
    return sorted(bag(df, *columns).elements(), key=repr)


def test_scorecard_ranks_ties_equally_and_compares_only_consecutive_years(spark):
    arrival_delays = {
        (2013, "AA"): [0],
        (2015, "AA"): [15, 16],
        (2014, "BB"): [0],
        (2015, "BB"): [0, 0, 20, 20],
    }
    arrival_delays |= {(2015, "CC"): [99], (2015, "DD"): [NAN]}
    flights = [
        make_flight(year=year, airline=code, arrival_delay=delay)
        for (year, code), delays in arrival_delays.items()
        for delay in delays
    ]
    flights.append(
        make_flight(airline="DD", cancelled=1, departure_delay=5, arrival_delay=None)
    )
    airline_lookup = make_df(
        spark,
        [{"iata_code": "AA", "airline": name} for name in ("b", "B")],
        schemas.AIRLINES,
    )
    assert collect_sorted_rows(
        airlines.airline_year_scorecard(make_df(spark, flights), airline_lookup)
    ) == [
        (2013, "AA", "B", 1, 0, 0, 100, 1, None),
        (2014, "BB", None, 1, 0, 0, 100, 1, None),
        (2015, "AA", "B", 2, 0, 0, 50, 1, None),
        (2015, "BB", None, 4, 0, 0, 50, 1, -50),
        (2015, "CC", None, 1, 0, 0, 0, 3, None),
        (2015, "DD", None, 2, 50, 50, None, None, None),
    ]


def test_cancellation_reasons_match_exactly_and_invalid_reasons_are_counted_separately(
    spark,
):
    flights = [
        make_flight(cancelled=1, cancellation_reason=reason)
        for reason in ("A", "A", "D", "b", "A ", None)
    ]
    flights += [make_flight(cancellation_reason="B"), make_flight(month=2)]
    assert collect_sorted_rows(
        airlines.cancellation_reason_matrix(make_df(spark, flights))
    ) == [
        (2015, 1, "AA", 7, 6, 2, 0, 0, 1, 2, 1, 1),
        (2015, 2, "AA", 1, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_delay_cause_shares_require_positive_total(spark):
    flights = [
        make_flight(weather_delay=30, airline_delay=NAN),
        make_flight(cancelled=1, weather_delay=0, airline_delay=10),
    ]
    shares = airlines.delay_cause_shares(
        make_df(spark, [*flights, make_flight(month=2, security_delay=-1)])
    )
    assert collect_sorted_rows(
        shares.filter("month = 1"),
        "cause",
        "delay_minutes",
        "flights_affected",
        "share_pct",
    ) == [
        ("air_system_delay", 0, 0, 0),
        ("airline_delay", 10, 1, 25),
        ("late_aircraft_delay", 0, 0, 0),
        ("security_delay", 0, 0, 0),
        ("weather_delay", 30, 1, 75),
    ]
    assert collect_sorted_rows(shares.filter("month = 2"), "share_pct") == [None] * 5


def test_top_routes_break_ties_by_code_and_compute_shares_over_all_flights(spark):
    airport_pairs = ["ZZ", "ZZ", "aA", "BC", "BA"]
    flights = make_df(
        spark,
        [
            make_flight(origin_airport=origin, destination_airport=destination)
            for origin, destination in airport_pairs
        ],
    )
    assert collect_sorted_rows(airlines.top_routes_per_airline(flights, k=2)) == [
        (2015, "AA", 1, "Z", "Z", 2, 40),
        (2015, "AA", 2, "B", "A", 1, 20),
    ]


def test_route_medians_skip_missing_delays_and_self_loop_is_its_own_reverse_route(
    spark,
):
    flights = [make_flight(arrival_delay=delay) for delay in (0, 15, 25, 100)]
    flights += [make_flight(airline="aa", arrival_delay=NAN, cancelled=1)]
    for destination in ("JFK", "LAX", "SFO"):
        flights.append(
            make_flight(
                origin_airport="JFK",
                destination_airport=destination,
                arrival_delay=None,
            )
        )
    assert collect_sorted_rows(routes.route_performance(make_df(spark, flights))) == [
        ("JFK", "JFK", 1, 1, 0, None, None, None, 1),
        ("JFK", "LAX", 1, 1, 0, None, None, None, 5),
        ("JFK", "SFO", 1, 1, 0, None, None, None, 0),
        ("LAX", "JFK", 5, 2, 20, 35, 20, 50, 1),
    ]


def test_route_counts_are_zero_filled_only_for_months_with_data(spark):
    months = [(2014, 1), (2014, 1), (2015, 1), (2015, 2), (2015, 13)]
    flights = [make_flight(year=year, month=month) for year, month in months]
    changes = routes.route_monthly_change(
        make_df(
            spark, [*flights, make_flight(year=2014, month=12, origin_airport="SFO")]
        )
    )
    assert collect_sorted_rows(
        changes.filter("origin_airport = 'LAX'").drop(*schemas.ROUTE_KEYS)
    ) == [
        (2014, 1, 2, None, None, None, None, None),
        (2014, 12, 0, None, None, None, None, None),
        (2015, 1, 1, 0, 2, 1, None, -50),
        (2015, 2, 1, 1, None, 0, 0, None),
    ]


def test_worst_arrivals_include_negative_delays_ties_and_duplicates(spark):
    flights = [
        make_flight(day=day, arrival_delay=delay)
        for day, delay in [(1, -2), (1, -2), (2, -2), (3, -10), (4, NAN)]
    ]
    worst_arrivals = routes.worst_arrivals_by_route_month(
        make_df(spark, [*flights, make_flight(month=2, arrival_delay=None)])
    )
    actual = collect_sorted_rows(
        worst_arrivals, "day", "arrival_delay", "arrivals", "avg_arrival_delay"
    )
    assert actual == [(1, -2, 4, -4), (1, -2, 4, -4), (2, -2, 4, -4)]


def test_rolling_week_spans_calendar_days_and_weights_flights_equally(spark):
    flights = [
        make_flight(day=day, departure_delay=delay)
        for day, delay in [(1, 3), (1, 3), (7, 12), (8, NAN), (32, 50)]
    ]
    flights.append(make_flight(day=15, departure_delay=9, cancelled=1))
    assert airports.airport_rolling_week(make_df(spark, flights)).orderBy(
        "flight_date"
    ).collect() == [
        ("LAX", date(2015, 1, 1), 2, 2, 2, 0, 3),
        ("LAX", date(2015, 1, 7), 1, 3, 3, 0, 6),
        ("LAX", date(2015, 1, 8), 1, 2, 1, 0, 12),
        ("LAX", date(2015, 1, 15), 1, 1, 1, 1, None),
    ]


def test_weather_spell_ends_on_day_below_threshold_or_without_flights(spark):
    weather_delays = [(1, 10), (1, None), (3, 6), (4, 9), (4, NAN), (5, 7)]
    flights = [
        make_flight(day=day, weather_delay=delay) for day, delay in weather_delays
    ]
    flights.append(
        make_flight(year=2014, month=12, day=31, weather_delay=5, cancelled=1)
    )
    assert collect_sorted_rows(airports.weather_spells(make_df(spark, flights))) == [
        ("LAX", date(2014, 12, 31), date(2015, 1, 1), 2, 3, 1, 15),
        ("LAX", date(2015, 1, 3), date(2015, 1, 3), 1, 1, 0, 6),
        ("LAX", date(2015, 1, 5), date(2015, 1, 5), 1, 1, 0, 7),
    ]


def test_invalid_departure_times_are_grouped_under_null_hour(spark):
    departures = [(0, 4), (59, NAN), (960, 1), (2400, -3)]
    flights = [
        make_flight(scheduled_departure=hhmm, departure_delay=delay)
        for hhmm, delay in departures
    ]
    flights.append(
        make_flight(scheduled_departure=2359, departure_delay=8, cancelled=1)
    )
    assert collect_sorted_rows(
        airports.weekday_hour_delays(make_df(spark, flights))
    ) == [
        ("LAX", 4, 0, 2, 1, 0, 4),
        ("LAX", 4, 23, 1, 1, 1, None),
        ("LAX", 4, None, 2, 1, 0, -1),
    ]


def make_leg(departure_hhmm: int, route: str, **overrides) -> dict:
    defaults = {
        "tail_number": "N1",
        "scheduled_departure": departure_hhmm,
        "scheduled_time": 60,
    }
    return make_flight(
        **defaults | dict(zip(schemas.ROUTE_KEYS, route, strict=True)) | overrides
    )


# The first leg is duplicated, the rotation has a gap between D and E, and the last three rows are not valid legs.
ROTATION = [
    make_leg(800, "AB", arrival_delay=20),
    make_leg(800, "AB", arrival_delay=NAN, scheduled_time=50),
    make_leg(930, "BC", late_aircraft_delay=7, scheduled_time=None),
    make_leg(1100, "CD", late_aircraft_delay=3),
    make_leg(1300, "EF", late_aircraft_delay=9, arrival_delay=None),
    make_leg(1300, "FG", late_aircraft_delay=0),
    make_leg(900, "BX", cancelled=1),
    make_leg(875, "BX"),
    make_leg(900, "BX", tail_number=None),
]


def test_turnaround_requires_same_airport_and_non_null_scheduled_time(spark):
    turnarounds = rotations.aircraft_turnarounds(make_df(spark, ROTATION))
    assert collect_sorted_rows(turnarounds) == [
        ("B", 1, 30, 10, 1, 1),
        ("F", 1, -60, None, 0, 0),
    ]


def test_delay_chain_ends_at_rotation_gap_or_leg_without_late_aircraft_delay(spark):
    chains = rotations.knock_on_delay_chains(make_df(spark, ROTATION))
    assert collect_sorted_rows(chains) == [
        ("N1", date(2015, 1, 1), 800, "A", "B", 20, 3, 10, "D")
    ]


def test_column_profile_treats_nan_as_null_and_signed_zeros_as_equal(spark):
    values = [(0.0, "é🛫"), (-0.0, "a"), (9, "A"), (NAN, "a"), (None, None)]
    flights = make_df(
        spark,
        [
            make_flight(distance=distance, tail_number=tail_number)
            for distance, tail_number in values
        ],
    )
    assert collect_sorted_rows(
        audits.column_profile(flights.select("distance", "tail_number", "taxi_in"))
    ) == [
        ("distance", 5, 2, 2, 0, 9, 3, None),
        ("tail_number", 5, 1, 3, None, None, None, 2),
        ("taxi_in", 5, 5, 0, None, None, None, None),
    ]


def test_duplicates_count_as_one_version_treating_nan_as_null(spark):
    delays = [(1, None), (1, NAN), (2, 5), (2, 5), (2, -1), (3, 0)]
    flights = make_df(
        spark,
        [
            make_flight(flight_number=number, arrival_delay=delay)
            for number, delay in delays
        ],
    )
    columns = "flight_number", "row_count", "versions", "arrival_delay_spread"
    assert collect_sorted_rows(audits.repeated_flight_keys(flights), *columns) == [
        (1, 2, 1, None),
        (2, 3, 2, 6),
    ]


def test_reconciliation_reports_duplicate_and_unenriched_gold_rows(spark):
    name_fields = dict.fromkeys(
        ("airline_name", "origin_airport_name", "destination_airport_name"), "x"
    )
    silver = make_df(
        spark,
        [{"month": month, "total_flights": 1} for month in (1, 2)],
        tables.MONTHLY.schema,
    )
    gold = make_df(
        spark,
        [{"month": 1, **name_fields}, {"month": 2, **name_fields}, {"month": 2}],
        tables.ENRICHED_FLIGHTS.schema,
    )
    actual = audits.layer_reconciliation(
        make_df(spark, [make_flight(), make_flight(month=2)]), silver, silver, gold
    )
    assert collect_sorted_rows(actual) == [
        (1, 1, 1, 1, 1, 0, 0, True),
        (2, 1, 1, 1, 2, 1, 1, False),
    ]
