import numpy as np
import pytest

from flightlake.operators import sketches
from flightlake.queries import operations
from flightlake.sources.datasets import read_flights


def assert_percentiles_within_tolerance(flights, estimates):
    arrivals = flights.toPandas().dropna(subset="arrival_delay")
    groups = {("all", None): arrivals.arrival_delay}
    for scope, column in (("airline", "airline"), ("origin", "origin_airport")):
        groups |= {
            (scope, code): delays
            for code, delays in arrivals.groupby(column).arrival_delay
        }
    rows = estimates.collect()
    assert len(rows) == len(groups)
    for row in rows:
        delays = groups[row.scope, row.code].to_numpy()
        assert row.n == len(delays)
        for name, quantile in sketches.PERCENTILES.items():
            assert row[name] in delays
            assert np.mean(delays <= row[name]) >= quantile - 0.001
            assert np.mean(delays < row[name]) <= quantile + 0.001


def assert_aircraft_counts_within_tolerance(flights, estimates):
    departures = flights.where("cancelled = 0 AND tail_number IS NOT NULL").toPandas()
    groups = dict(
        iter(departures.groupby(["origin_airport", "year", "month"]).tail_number)
    )
    groups |= {
        (*key, None): tail_numbers
        for key, tail_numbers in departures.groupby(
            ["origin_airport", "year"]
        ).tail_number
    }
    rows = estimates.collect()
    assert len(rows) == len(groups)
    for row in rows:
        tail_numbers = groups[row[:3]]
        assert row.departures == len(tail_numbers)
        assert row.aircraft >= 1
        assert abs(row.aircraft - tail_numbers.nunique()) <= max(
            2, 0.05 * tail_numbers.nunique()
        )


@pytest.mark.parametrize("folder", ["odd_dir", "data_dir"])
def test_estimates_are_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    flights = read_flights(spark, data_dir)
    assert_percentiles_within_tolerance(
        flights, operations.approx_delay_percentiles(spark, data_dir)
    )
    assert_aircraft_counts_within_tolerance(
        flights, operations.approx_distinct_aircraft(spark, data_dir)
    )


def test_error_bounds_hold_for_groups_exceeding_sketch_size(spark):
    flights = spark.range(300_000).selectExpr(
        "'LAX' AS origin_airport",
        "if(id < 100000, 'AA', 'BB') AS airline",
        "2015 AS year",
        "id % 3 AS month",
        "0 AS cancelled",
        "string(id DIV 2) AS tail_number",
        "float(exp(randn(1))) AS arrival_delay",
    )
    assert_percentiles_within_tolerance(
        flights, sketches.approx_delay_percentiles(flights)
    )
    assert_aircraft_counts_within_tolerance(
        flights, sketches.approx_distinct_aircraft(flights)
    )
