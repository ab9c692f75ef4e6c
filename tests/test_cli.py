"""Test every CLI subcommand against a small synthetic data lake."""

import random

import pytest

from flightlake import schemas
from flightlake.cli import main
from tests.samples import (
    HEADER,
    make_flight,
    make_csv_record,
    report,
    write_delivery,
    write_parquet,
)


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    return tmp_path_factory.mktemp("cli")


@pytest.fixture(scope="module")
def csv_folder(home):
    rng = random.Random(1)
    metric_columns = (
        "departure_delay",
        "arrival_delay",
        "distance",
        *schemas.DELAY_CAUSES,
    )
    records = [
        make_csv_record(
            month=rng.randint(1, 12),
            **{name: rng.randint(0, 60) for name in metric_columns},
        )
        for _ in range(90)
    ]
    return write_delivery(home / "csv", {"flights.csv": [HEADER, *records]})


@pytest.fixture(scope="module")
def loaded(spark, home, csv_folder):
    lake_args = ["--root", str(home / "lake"), "--namespace", "cli"]
    assert main(["refresh", "--csv-folder", csv_folder, *lake_args]) == 0
    return lake_args


@pytest.fixture
def fresh(lake, tmp_path):
    return ["--root", str(tmp_path / "lake"), "--namespace", lake.namespace]


@pytest.fixture
def run(capsys):
    """Return a helper that runs a command, asserts that it succeeds and returns the printed table rows."""

    def run_command(*argv) -> list[list[str]]:
        capsys.readouterr()
        assert main([str(argument) for argument in argv]) == 0
        table_lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [
            [cell.strip() for cell in line.strip("|").split("|")]
            for line in table_lines[1:]
        ]

    return run_command


@pytest.mark.parametrize(
    "command", ["bronze", "refresh", "silver", "gold", "silver-report"]
)
def test_missing_input_exits_with_an_error(fresh, tmp_path, command):
    folder_args = (
        ["--csv-folder", str(tmp_path / "nowhere")]
        if command in ("bronze", "refresh")
        else []
    )
    assert main([command, *fresh, *folder_args]) == 1


def test_finds_stored_tables_without_catalog_entries(spark, run, loaded):
    for layer in ("bronze", "silver", "gold"):
        spark.sql(f"DROP DATABASE cli_{layer} CASCADE")
    rows = run(
        "sql", "SELECT count(*), max(airline_name) FROM vuelos_analitica", *loaded
    )
    assert rows == [["90", "Añil Air, Ltd."]]
    counts = dict(run("counts", "--layer", "silver", *loaded))
    assert counts == {
        "flights_by_airport": "1",
        "flights_daily": "12",
        "flights_monthly": "12",
        "month_sums": "12",
    }


def test_report_and_analysis_commands(run, loaded):
    assert ["top_routes", "1", "90.0"] in run("report", *loaded)
    assert (
        len(
            run(
                "analyze",
                "first_departures",
                "--set",
                "k=2",
                "date=2015-03-01",
                "airport=LAX",
                *loaded,
            )
        )
        == 2
    )
    assert len(run("regression", *loaded)) == 8
    assert len(run("forecast", *loaded)) == 27
    assert len(run("silver-report", "--show", 99, *loaded)) == 12 + 12 + 27
    assert len(run("forecast", "--by", "airline", "--horizon", 4, *loaded)) == 12
    assert run(
        "sql", "SELECT count(*) FROM delay_predictions", "--layer", "results", *loaded
    ) == [["90"]]


def test_lookup_rollout_and_airport_repair_are_noops_for_valid_codes(
    run, loaded, csv_folder
):
    assert (
        run("roll-out-lists", "--csv-folder", csv_folder, *loaded)
        == run("repair-airports", *loaded)
        == []
    )


def test_imported_file_can_be_joined_and_result_saved(spark, run, loaded, tmp_path):
    (tmp_path / "fleet.csv").write_text(
        'CODE,Aircraft,MEAN_AGE\nAA,12,NA\n"B,""B",N/A,7.5\n'
    )
    run("import", "fleet", tmp_path / "fleet.csv", *loaded)
    fleet_df = spark.table("cli_bronze.fleet")
    assert fleet_df.dtypes == [
        ("code", "string"),
        ("aircraft", "bigint"),
        ("mean_age", "double"),
    ]
    assert fleet_df.collect() == [("AA", 12, None), ('B,"B', None, 7.5)]

    query = "SELECT month, aircraft FROM flights JOIN fleet ON airline = code"
    run("sql", query, "--layer", "bronze", "--save-as", "fleet_flights", *loaded)
    assert spark.table("cli_results.fleet_flights").count() == 90
    for name in ("flights", "../gold"):
        assert main(["import", name, str(tmp_path / "fleet.csv"), *loaded]) == 1


def test_alternative_bronze_ingestion_commands(run, fresh, csv_folder, tmp_path):
    folder_args = ["--csv-folder", csv_folder]
    assert run("inspect", "faults", *folder_args)[0][-2:] == ["90", "true"]
    run("quarantine", *folder_args, *fresh)
    run("refresh-daily", *folder_args, *fresh)
    run("number", "--row-limit", 7, *folder_args, *fresh)
    run(
        "correct",
        "--reports",
        write_parquet(tmp_path / "late.parquet", [report(1, day=2)], schemas.REPORTS),
        *fresh,
    )
    assert run("append", *folder_args, *fresh) == [["flights.csv", "true", "90", "91"]]
    assert ["numbered_flights", "7"] in run("counts", "--layer", "bronze", *fresh)


def test_stream_commands(run, loaded, fresh, csv_folder, tmp_path):
    write_parquet(tmp_path / "flights" / "a.parquet", [make_flight()], schemas.FLIGHTS)
    write_parquet(
        tmp_path / "reports" / "a.parquet", [report(1, day=2)], schemas.REPORTS
    )
    run("stream-ingest", "--landing", csv_folder, *fresh)
    run("stream-daily", "--landing", tmp_path / "flights", *fresh)
    run("stream-monthly", "--landing", tmp_path / "reports", *fresh)
    run("stream-windows", "--landing", tmp_path / "reports", *fresh)
    run("stream-names", "--landing", tmp_path / "reports", *loaded)
    streamed_counts = {"airport_windows": "2", "streamed_daily": "1"}
    derived_counts = {
        "flights_by_airport": "1",
        "flights_daily": "13",
        "flights_monthly": "12",
        "month_sums": "12",
    }
    assert (
        dict(run("counts", "--layer", "silver", *fresh))
        == streamed_counts | derived_counts
    )
    assert ["named_reports", "1"] in run("counts", *loaded)
