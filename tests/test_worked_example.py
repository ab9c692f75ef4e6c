"""Test metrics and queries against hand-calculated results for eight synthetic flights."""

import pytest

from flightlake.operators import metrics, questions
from tests.samples import NAN, make_flight, make_df

COLUMNS = (
    "year month day airline flight_number origin_airport destination_airport scheduled_departure "
    "departure_delay arrival_delay cancelled cancellation_reason weather_delay"
).split()

FLIGHTS = [
    (2015, 1, 1, "AA", 10, "LAX", "JFK", 5, 10, 15, 0, None, 15),
    (2015, 1, 1, "AA", 11, "LAX", "JFK", 5, 0, 16, 0, None, 0),
    (2015, 1, 1, "AA", 12, "LAX", "SFO", 900, 30, None, 1, "B", None),
    (2015, 1, 1, "BB", 20, "JFK", "LAX", 600, -4, None, 0, None, None),
    (2015, 1, 2, "BB", 21, "JFK", "LAX", 700, 50, 60, 0, None, 45),
    (2015, 3, 1, "AA", 13, "10397", "LAX", 800, 20, 16, 0, None, 0),
    (2015, 3, 2, "CC", 30, "SFO", "LAX", 1000, None, None, 1, "A", None),
    (2016, 1, 1, "AA", 14, "LAX", "JFK", 100, -2, -5, 0, None, None),
]

EXPECTED_UNORDERED = {
    metrics.daily_metrics: [
        (2015, 1, 1, 4, 2, 1, 2, 15.5),
        (2015, 1, 2, 1, 1, 0, 50, 60),
        (2015, 3, 1, 1, 1, 0, 20, 16),
        (2015, 3, 2, 1, 0, 1, None, None),
        (2016, 1, 1, 1, 0, 0, -2, -5),
    ],
    metrics.monthly_metrics: [
        (1, "AA", 4, 2, 1, 8.6667, 66.6667),
        (1, "BB", 2, 1, 0, 60, 0),
        (3, "AA", 1, 1, 0, 16, 0),
        (3, "CC", 1, 0, 1, None, None),
    ],
    metrics.airport_metrics: [
        ("10397", 1, 1, 0, 20, 0),
        ("JFK", 2, 1, 0, 23, 75),
        ("LAX", 4, 2, 1, 9.5, 25),
        ("SFO", 1, 0, 1, None, 0),
    ],
    questions.monthly_delays: [(1, 60, 30, 2), (3, 20, 20, 1)],
}

EXPECTED_ORDERED = {
    questions.top_routes: [
        ("LAX", "JFK", 3),
        ("JFK", "LAX", 2),
        ("10397", "LAX", 1),
        ("LAX", "SFO", 1),
        ("SFO", "LAX", 1),
    ],
    questions.cancellation_rates: [("CC", 1, 1, 1), ("AA", 5, 1, 0.2), ("BB", 2, 0, 0)],
    questions.cancellation_reasons: [("A", 1), ("B", 1)],
    questions.weather_airports: [("JFK", 45), ("LAX", 15), ("10397", 0)],
    questions.worst_arrivals: [
        ("CC", 30, None, "SFO", "LAX", 1),
        ("BB", 21, 60, "JFK", "LAX", 1),
        ("AA", 11, 16, "LAX", "JFK", 1),
        ("AA", 13, 16, "10397", "LAX", 1),
    ],
    questions.monthly_change: [(1, 5, None, None, None), (3, 2, 5, -3, -60)],
    questions.first_departures: [
        (1, 10, "AA", "JFK", 5),
        (2, 11, "AA", "JFK", 5),
        (3, 12, "AA", "SFO", 900),
    ],
}


@pytest.fixture(scope="module")
def flights(spark):
    return make_df(
        spark, [make_flight(**dict(zip(COLUMNS, values))) for values in FLIGHTS]
    )


def collect_rounded_rows(df):
    return [
        tuple(round(v, 4) if isinstance(v, float) else v for v in row)
        for row in df.collect()
    ]


@pytest.mark.parametrize("operator", EXPECTED_UNORDERED)
def test_metrics(flights, operator):
    assert (
        sorted(collect_rounded_rows(operator(flights))) == EXPECTED_UNORDERED[operator]
    )


@pytest.mark.parametrize("question", EXPECTED_ORDERED)
def test_queries_return_expected_rows_in_order(flights, question):
    assert collect_rounded_rows(question(flights)) == EXPECTED_ORDERED[question]


@pytest.mark.parametrize(
    ("question", "k"),
    [
        (questions.top_routes, 3),
        (questions.cancellation_rates, 2),
        (questions.weather_airports, 2),
        (questions.first_departures, 1),
    ],
)
def test_top_k_breaks_ties_by_ascending_code(flights, question, k):
    assert (
        collect_rounded_rows(question(flights, k=k)) == EXPECTED_ORDERED[question][:k]
    )


def test_queries_accept_airport_and_period_parameters(flights):
    assert collect_rounded_rows(
        questions.first_departures(flights, "JFK", "2015-01-02")
    ) == [(1, 21, "BB", "LAX", 700)]
    assert collect_rounded_rows(questions.monthly_change(flights, 2016)) == [
        (1, 1, None, None, None)
    ]
    by_year = questions.monthly_delays(flights, by_year=True)
    assert sorted(collect_rounded_rows(by_year)) == [
        (2015, 1, 60, 30, 2),
        (2015, 3, 20, 20, 1),
    ]


def test_total_weather_delay_includes_null_origins(spark):
    df = make_df(
        spark,
        [
            make_flight(weather_delay=10),
            make_flight(origin_airport=None, weather_delay=30),
        ],
    )
    assert collect_rounded_rows(metrics.airport_metrics(df)) == [
        ("LAX", 1, 0, 0, 0, 25)
    ]


def test_weather_delay_pct_is_zero_without_weather_delays(spark):
    df = make_df(
        spark,
        [
            make_flight(weather_delay=NAN),
            make_flight(origin_airport="JFK", weather_delay=0),
        ],
    )
    assert [row.weather_delay_pct for row in metrics.airport_metrics(df).collect()] == [
        0,
        0,
    ]
