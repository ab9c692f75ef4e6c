"""Test the graph operators against exhaustive searches and a direct linear solver."""

import datetime
from collections import Counter, defaultdict

import numpy as np
import pytest

from flightlake.operators import network
from flightlake.queries import network as queries
from flightlake.sources.datasets import read_flights
from tests.samples import bag, make_flight, make_df


@pytest.fixture(params=["odd_dir", "data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def collect_non_cancelled_flights(spark, folder):
    return read_flights(spark, folder).filter("cancelled = 0").collect()


def assert_stationary_distribution(ranks_df, flights, damping):
    expected = {}
    for year in {row.year for row in flights}:
        edges = Counter(
            (row.origin_airport, row.destination_airport)
            for row in flights
            if row.year == year
        )
        nodes = sorted({node for edge in edges for node in edge})
        adjacency = np.array(
            [[edges[source, target] for target in nodes] for source in nodes]
        )
        out_degree, num_nodes = adjacency.sum(axis=1, keepdims=True), len(nodes)
        transition_matrix = np.where(
            out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / num_nodes
        )
        scores = np.linalg.solve(
            np.eye(num_nodes) - damping * transition_matrix.T,
            np.full(num_nodes, (1 - damping) / num_nodes),
        )
        expected |= {
            (year, node): (scores[i], out_degree[i, 0], adjacency[:, i].sum())
            for i, node in enumerate(nodes)
        }
    rows = ranks_df.collect()
    assert len(rows) == len(expected)
    for row in rows:
        assert row[2:] == pytest.approx(expected[row[:2]], rel=1e-8)


def test_hub_rank_matches_stationary_distribution(spark, folder):
    assert_stationary_distribution(
        queries.airport_hub_rank(spark, folder),
        collect_non_cancelled_flights(spark, folder),
        0.85,
    )


def test_hub_rank_respects_damping_factor(spark, odd_dir):
    assert_stationary_distribution(
        network.airport_hub_rank(read_flights(spark, odd_dir), damping=0.2),
        collect_non_cancelled_flights(spark, odd_dir),
        0.2,
    )


def test_fewest_legs_matches_breadth_first_search(spark, folder):
    neighbors = defaultdict(set)
    for row in collect_non_cancelled_flights(spark, folder):
        neighbors[row.airline, row.origin_airport].add(row.destination_airport)
    expected = {}
    for airline, origin in list(neighbors):
        visited, frontier, legs = {origin}, {origin}, 0
        while (
            frontier := {
                target for source in frontier for target in neighbors[airline, source]
            }
            - visited
        ):
            visited, legs = visited | frontier, legs + 1
            expected |= {(airline, origin, target, legs): 1 for target in frontier}
    assert bag(queries.fewest_legs(spark, folder)) == expected


def test_paths_have_no_length_limit(spark):
    chain_df = make_df(
        spark,
        [
            make_flight(origin_airport=str(i), destination_airport=str(i + 1))
            for i in range(14)
        ],
    )
    expected = {("AA", str(i), str(j), j - i): 1 for j in range(15) for i in range(j)}
    assert bag(network.fewest_legs(chain_df)) == expected


def test_earliest_arrivals_match_exhaustive_search(spark, folder):
    departures = defaultdict(set)
    for row in collect_non_cancelled_flights(spark, folder):
        hours, minutes = divmod(row.scheduled_departure, 100)
        try:
            date = datetime.datetime(
                row.year, row.month, row.day, hours, minutes
            ).date()
        except ValueError:
            continue
        if row.diverted == 0 and (row.scheduled_time or 0) > 0:
            departure_minute = hours * 60 + minutes
            departures[date, row.origin_airport].add(
                (
                    departure_minute,
                    row.destination_airport,
                    departure_minute + row.scheduled_time,
                )
            )

    earliest, legs = {}, 0
    states = {(date, "LAX", -30) for date, _ in departures}
    while states:
        legs += 1
        states = {
            (date, target, arrival_minute)
            for date, source, prev_arrival_minute in states
            for departure_minute, target, arrival_minute in departures[date, source]
            if departure_minute >= prev_arrival_minute + 30
        }
        for date, airport, arrival_minute in states:
            earliest[date, airport] = min(
                earliest.get((date, airport), (arrival_minute, legs)),
                (arrival_minute, legs),
            )

    expected = {
        (*key, *arrival): 1 for key, arrival in earliest.items() if key[1] != "LAX"
    }
    assert max(row[3] for row in expected) > 1
    assert bag(queries.earliest_arrivals(spark, folder)) == expected


def test_earliest_arrivals_break_ties_by_fewest_legs(spark):
    columns = (
        "origin_airport",
        "destination_airport",
        "scheduled_departure",
        "scheduled_time",
    )
    fastest_path_to_b = [("LAX", "A", 100, 30), ("A", "B", 200, 30)]
    direct_to_b = ("LAX", "B", 100, 200)
    connection = ("B", "C", 900, 60)
    missed_connection = ("C", "D", 1029, 5)
    flights = [
        make_flight(**dict(zip(columns, leg)))
        for leg in (*fastest_path_to_b, direct_to_b, connection, missed_connection)
    ]
    arrivals_df = network.earliest_arrivals(make_df(spark, flights))
    assert bag(arrivals_df, "airport", "arrival_minute", "legs") == {
        ("A", 90, 1): 1,
        ("B", 150, 2): 1,
        ("C", 600, 2): 1,
    }
