"""Tests for code list updates and airport code repair. All test data is synthetic."""

import pytest

from flightlake import schemas, tables
from flightlake.operators.airport_codes import with_listed_flag
from flightlake.plans.codes import repair_airports, roll_out_lists
from tests.samples import bag, make_flight, make_df


def test_numeric_id_maps_to_code_with_most_shared_slots(spark, lake):
    # 10001 shares two distinct slots with LAX and one with SFO; repeated flights in a slot count once.
    # 10002 is tied between LAX and SFO, and 10003 has no match.
    origins = {1: ["10001", "LAX"], 2: [" 10001", "lax"], 3: ["10001", *["SFO"] * 5]}
    origins |= {4: ["10002", "LAX", "SFO"], 5: ["10003"]}
    rows = [
        make_flight(flight_number=number, origin_airport=code)
        for number, codes in origins.items()
        for code in codes
    ]
    airports_df = make_df(
        spark, [{"iata_code": code} for code in ("LAX", "LAX", "JFK")], schemas.AIRPORTS
    )

    repaired_df = with_listed_flag(
        repair_airports(lake, make_df(spark, rows)), airports_df
    )

    assert dict(lake.read(tables.AIRPORT_REPAIRS).collect()) == {
        "10001": "LAX",
        " 10001": "LAX",
        "lax": "LAX",
    }
    assert dict(lake.read(tables.UNRESOLVED_AIRPORTS).collect()) == {
        "10002": 1,
        "10003": 1,
    }
    assert bag(lake.read(tables.REPAIRED_FLIGHTS), "origin_airport") == {
        "LAX": 6,
        "SFO": 6,
        "10002": 1,
        "10003": 1,
    }
    assert bag(repaired_df.filter("listed"), "origin_airport") == {
        "10001": 2,
        " 10001": 1,
        "lax": 1,
        "LAX": 2,
    }
