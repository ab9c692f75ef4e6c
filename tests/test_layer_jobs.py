"""Integration tests for the bronze, silver and gold jobs, using files on disk with synthetic data and errors."""

import gzip
import logging

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from flightlake import tables
from flightlake.errors import DataQualityError, MissingInputError
from flightlake.plans import gold, refresh, silver
from flightlake.sources import lines
from flightlake.sources.lake import Lake
from tests.samples import (
    HEADER,
    bag,
    get_file_mtimes,
    make_flight,
    make_df,
    make_csv_record,
    write_delivery,
)

VALID_LINES = [
    HEADER,
    make_csv_record(),
    make_csv_record(),
    make_csv_record(month=2, airline="ZZ", cancelled=1),
]
INVALID_LINES = [HEADER, make_csv_record(month=3), make_csv_record(origin_airport="")]


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def crash_before_write(monkeypatch, method_name, target_table):
    original_write = getattr(Lake, method_name)

    def failing_write(self, table, df):
        if table is target_table:
            raise SimulatedCrash
        original_write(self, table, df)

    monkeypatch.setattr(Lake, method_name, failing_write)


def crash_during_write(monkeypatch, target_table):
    original_write = Lake.replace

    def failing_write(self, table, df):
        if table is target_table:
            df = df.withColumn(
                "month", expr("if(month = 2, raise_error('made-up stop'), month)")
            )
        original_write(self, table, df)

    monkeypatch.setattr(Lake, "replace", failing_write)


@pytest.mark.parametrize(
    ("all_or_nothing", "daily_months"), [(False, {6: 1}), (True, {1: 1})]
)
def test_metric_table_is_unchanged_when_validation_fails(
    spark, lake, all_or_nothing, daily_months
):
    silver.publish_silver(lake, make_df(spark, [make_flight()]))
    lake.replace(
        tables.FLIGHTS, make_df(spark, [make_flight(month=6, arrival_delay=None)])
    )

    with pytest.raises(
        DataQualityError, match=r"flights_monthly: 1 x percent_in_range\(on_time_pct\)"
    ):
        silver.build_silver(lake, all_or_nothing)

    assert bag(lake.read(tables.MONTHLY), "month") == {1: 1}
    assert bag(lake.read(tables.DAILY), "month") == daily_months


def test_each_silver_quality_rule_detects_violations(spark, lake):
    def get_failed_rules(rows):
        report_df = silver.build_quality_report(
            silver.publish_silver(lake, make_df(spark, rows))
        )
        return bag(report_df.filter("violations > 0"), "rule")

    assert get_failed_rules([]) == {"not_empty": 3}
    invalid_count_rows = [make_flight(flight_number=None, cancelled=-1)]
    assert get_failed_rules(invalid_count_rows) == {
        "flights_positive": 3,
        "cancelled_not_negative": 1,
    }
    assert not any(map(lake.exists, (tables.DAILY, tables.MONTHLY, tables.BY_AIRPORT)))
    negative_delay_rows = [
        make_flight(weather_delay=9),
        make_flight(origin_airport="JFK", weather_delay=-1),
    ]
    assert get_failed_rules(negative_delay_rows) == {"percent_in_range": 1}


@pytest.mark.parametrize(
    "stop_table",
    [tables.FLIGHTS, tables.MONTHLY, tables.ENRICHED_FLIGHTS],
    ids=lambda table: table.name,
)
def test_interrupted_refresh_succeeds_on_retry(
    spark, lake, tmp_path, monkeypatch, stop_table
):
    old_flights_df = make_df(spark, [make_flight(month=9)])
    lake.replace(tables.FLIGHTS, old_flights_df)
    silver.publish_silver(lake, old_flights_df)
    input_dir = write_delivery(
        tmp_path / "csv", {"good.csv": VALID_LINES, "faulty.csv": INVALID_LINES}
    )

    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="made-up stop"
    ):
        crash_during_write(patch, stop_table)
        refresh.full_refresh(lake, input_dir)

    assert set(refresh.full_refresh(lake, input_dir).collect()) == {
        ("bronze", "airlines", 2, None, None),
        ("bronze", "airports", 2, None, None),
        ("bronze", "flights", 3, 3, 1),
        ("silver", "flights_daily", 2, 3, 1),
        ("silver", "flights_monthly", 2, 3, 1),
        ("silver", "flights_by_airport", 1, 3, 1),
        ("gold", "vuelos_analitica", 3, 3, 1),
    }
    assert bag(spark.sql(f"SHOW PARTITIONS {lake.name(tables.DAILY)}")) == {
        "month=1": 1,
        "month=2": 1,
    }
    assert bag(spark.table(lake.name(tables.ENRICHED_FLIGHTS)), "airline_name") == {
        "Añil Air, Ltd.": 2,
        None: 1,
    }


def test_refresh_skips_reload_unless_source_files_or_bronze_change(
    spark, lake, tmp_path
):
    def refresh_and_count_by_month():
        refresh.refresh_daily(lake, tmp_path / "csv")
        return bag(lake.read(tables.DAILY), "month")

    write_delivery(tmp_path / "csv", {"flights.csv": VALID_LINES})
    assert refresh_and_count_by_month() == {1: 1, 2: 1}
    original_mtimes = get_file_mtimes(lake.location(tables.FLIGHTS))
    assert refresh_and_count_by_month() == {1: 1, 2: 1}
    assert get_file_mtimes(lake.location(tables.FLIGHTS)) == original_mtimes

    lake.append(tables.FLIGHTS, make_df(spark, [make_flight(month=9)]))
    assert refresh_and_count_by_month() == {1: 1, 2: 1}
    write_delivery(tmp_path / "csv", {"flights.csv": VALID_LINES[:2]})
    assert refresh_and_count_by_month() == {1: 1}


def test_refresh_stops_at_failed_layer(lake, tmp_path):
    input_dir = write_delivery(
        tmp_path / "csv", {"flights.csv": [HEADER, make_csv_record(arrival_delay=None)]}
    )
    with pytest.raises(DataQualityError):
        refresh.full_refresh(lake, input_dir)
    assert lake.exists(tables.FLIGHTS)
    assert not lake.exists(tables.ENRICHED_FLIGHTS)


def test_gold_requires_all_bronze_tables_but_allows_empty_lookups(spark, lake):
    lake.replace(tables.FLIGHTS, make_df(spark, [make_flight()]))
    with pytest.raises(MissingInputError, match="airlines"):
        gold.build_gold(lake)
    for table in (tables.AIRLINES, tables.AIRPORTS):
        lake.replace(table, make_df(spark, [], table.schema))
    gold.build_gold(lake)
    assert bag(
        lake.read(tables.ENRICHED_FLIGHTS), "origin_airport", "airline_name"
    ) == {("LAX", None): 1}
