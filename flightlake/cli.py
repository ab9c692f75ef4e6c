"""Command-line interface with one subcommand per job. A job that fails or rejects its input exits with status 1."""

import argparse
import datetime
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from contextlib import suppress
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from flightlake import schemas, tables
from flightlake.errors import LakeError
from flightlake.models.series import Timeline
from flightlake.operators import csv_reports
from flightlake.operators.csv_records import FLIGHTS_CSV, CsvFiles
from flightlake.plans import (
    analyses,
    bronze,
    codes,
    gold,
    incremental,
    refresh,
    relational,
    report,
    silver,
    studies,
)
from flightlake.session import get_session
from flightlake.sources.deliveries import Delivery, read_flight_lines
from flightlake.sources.jdbc import Database
from flightlake.sources.lake import DEFAULT_NAMESPACE, Lake
from flightlake.sources.lines import fixed_file_splits
from flightlake.streaming import enrich, ingest, metrics
from flightlake.streaming.runs import read_parquet_stream

log = logging.getLogger("flightlake")

LAYERS = (*refresh.LAYERS, report.RESULTS_LAYER)

_INSPECTION_REPORTS = {
    "faults": lambda lines_df: CsvFiles.open(lines_df, FLIGHTS_CSV).audit(),
    "nulls": csv_reports.null_report,
    "types": csv_reports.infer_column_types,
}

_ARGUMENTS = {
    "--root": {
        "required": True,
        "help": "storage root of the lake: any path or URI that Spark can write",
    },
    "--namespace": {
        "default": DEFAULT_NAMESPACE,
        "help": "prefix of the database names (default: %(default)s)",
    },
    "--daily-partitions": {
        "action": "store_true",
        "help": "create bronze and gold with a folder per day, not month",
    },
    "--csv-folder": {
        "required": True,
        "help": "folder with airlines.csv, airports.csv and the flight files",
    },
    "--all-or-nothing": {
        "action": "store_true",
        "help": "publish no metric table unless all pass",
    },
    "--reports": {
        "required": True,
        "help": "Parquet files with late flights and corrections",
    },
    "--layer": {"choices": LAYERS, "default": "gold", "help": "(default: %(default)s)"},
    "--by": {
        "nargs": "+",
        "metavar": "COLUMN",
        "help": "one series per value of these columns, not the total",
    },
    "--start": {
        "type": datetime.date.fromisoformat,
        "default": Timeline.start,
        "help": "first training day",
    },
    "--train-months": {"type": int, "default": Timeline.train_months},
    "--test-months": {"type": int, "default": Timeline.test_months},
    "--horizon": {
        "type": int,
        "default": Timeline.horizon,
        "help": "months to forecast after training",
    },
    "--url": {"required": True, "help": "JDBC URL of the database"},
    "--jdbc-options": {
        "type": Path,
        "help": "JSON file with further JDBC options, such as user and password",
    },
    "--row-limit": {"type": int, "help": "load only the first so many flights"},
    "--split-by": {
        "help": "integer column by whose ranges the result is read in parallel"
    },
    "--landing": {"required": True, "help": "folder in which new files appear"},
    "--every": {"help": "keep running with this trigger interval, such as '1 minute'"},
    "--files-per-batch": {"type": int},
    "--set": {
        "nargs": "+",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "parameters, such as k=5",
    },
    "analysis": {
        "choices": analyses.ANALYSES,
        "metavar": "ANALYSIS",
        "help": "one of: %(choices)s",
    },
    "aspect": {"choices": _INSPECTION_REPORTS},
    "--save-as": {
        "metavar": "NAME",
        "help": "store the whole result as a table of the results layer",
    },
    "table": {"help": "name of the new bronze table"},
    "csv_file": {},
    "statement": {"help": "SQL text"},
}
_LAKE_ARGS = ("--root", "--namespace", "--daily-partitions")
_DATABASE_ARGS = ("--url", "--jdbc-options")
_STREAM_ARGS = (*_LAKE_ARGS, "--landing", "--every", "--files-per-batch")

Command = Callable[[SparkSession, Namespace], DataFrame | None]
_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def _register_command(name: str, *arg_names: str) -> Callable[[Command], Command]:
    def decorator(handler: Command) -> Command:
        _COMMANDS[name] = handler, arg_names
        return handler

    return decorator


def _create_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(spark, args.root, args.namespace, args.daily_partitions)


def _create_database_client(spark: SparkSession, args: Namespace) -> Database:
    options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    return Database(
        spark, args.url, {name: str(value) for name, value in options.items()}
    )


def _parse_parameter(assignment: str) -> tuple[str, object]:
    """Split NAME=VALUE and parse the value as JSON or an ISO date, falling back to the raw string."""
    name, _, raw_value = assignment.partition("=")
    for parse in (json.loads, datetime.date.fromisoformat):
        with suppress(ValueError):
            return name, parse(raw_value)
    return name, raw_value


@_register_command("bronze", *_LAKE_ARGS, "--csv-folder")
def _load_bronze(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the bronze tables from a CSV delivery, rejecting invalid files."""
    bronze.load_bronze_folder(_create_lake(spark, args), args.csv_folder)


@_register_command("silver", *_LAKE_ARGS, "--all-or-nothing")
def _build_silver(spark: SparkSession, args: Namespace) -> None:
    """Build, validate and publish the metric tables."""
    silver.build_silver(_create_lake(spark, args), args.all_or_nothing)


@_register_command("gold", *_LAKE_ARGS)
def _build_gold(spark: SparkSession, args: Namespace) -> None:
    """Publish flights enriched with airline and airport names."""
    gold.build_gold(_create_lake(spark, args))


@_register_command("refresh", *_LAKE_ARGS, "--csv-folder")
def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh bronze, silver and gold in order. Rerun if interrupted."""
    return refresh.full_refresh(_create_lake(spark, args), args.csv_folder)


@_register_command("refresh-daily", *_LAKE_ARGS, "--csv-folder")
def _refresh_daily(spark: SparkSession, args: Namespace) -> None:
    """Overwrite only bronze flights and the daily metrics."""
    refresh.refresh_daily(_create_lake(spark, args), args.csv_folder)


@_register_command("append", *_LAKE_ARGS, "--csv-folder")
def _append_flights(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append valid flight files not yet loaded into bronze, then update silver and gold."""
    return incremental.append_to_lake(
        _create_lake(spark, args), read_flight_lines(spark, args.csv_folder)
    )


@_register_command("quarantine", *_LAKE_ARGS, "--csv-folder")
def _load_with_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Overwrite bronze flights with all valid records and quarantine the invalid ones."""
    bronze.load_with_quarantine(
        _create_lake(spark, args), read_flight_lines(spark, args.csv_folder)
    )


@_register_command("number", *_LAKE_ARGS, "--csv-folder", "--row-limit")
def _assign_flight_ids(spark: SparkSession, args: Namespace) -> None:
    """Load flights from valid files and assign consecutive ids in file order."""
    lines_df = read_flight_lines(spark, args.csv_folder)
    bronze.load_numbered_flights(_create_lake(spark, args), lines_df, args.row_limit)


@_register_command("import", "table", "csv_file", *_LAKE_ARGS)
def _import_csv(spark: SparkSession, args: Namespace) -> None:
    """Import a CSV file as a bronze table with an inferred schema."""
    bronze.import_table(_create_lake(spark, args), args.table, args.csv_file)


@_register_command("inspect", "aspect", "--csv-folder")
def _inspect_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report validation errors, unexpected nulls or column types for flight files without ingesting them."""
    report_df = _INSPECTION_REPORTS[args.aspect](
        read_flight_lines(spark, args.csv_folder)
    )
    return report_df.orderBy(report_df.columns[:2])


@_register_command("correct", *_LAKE_ARGS, "--reports")
def _upsert_reports(spark: SparkSession, args: Namespace) -> None:
    """Upsert flight reports into bronze, then update silver and gold."""
    incremental.correct_lake(
        _create_lake(spark, args),
        spark.read.schema(schemas.REPORTS).parquet(args.reports),
    )


@_register_command("roll-out-lists", *_LAKE_ARGS, "--csv-folder")
def _update_lookup_tables(spark: SparkSession, args: Namespace) -> DataFrame:
    """Take a new edition of airlines.csv and airports.csv into bronze and gold, and show the changed codes."""
    return codes.roll_out_lists(
        _create_lake(spark, args), Delivery.from_folder(spark, args.csv_folder)
    )


@_register_command("repair-airports", *_LAKE_ARGS)
def _repair_airports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save a copy of the flights with misspelt and numeric airport codes corrected, and show the replacements."""
    lake = _create_lake(spark, args)
    codes.repair_airports(lake, lake.read(tables.FLIGHTS))
    return lake.read(tables.AIRPORT_REPAIRS)


@_register_command("silver-report", *_LAKE_ARGS)
def _run_silver_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the two monthly queries and the demand forecast using only silver tables, and save the results."""
    return studies.publish_silver_report(_create_lake(spark, args))


@_register_command("report", *_LAKE_ARGS)
def _run_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the eight standard queries and save the results. Monthly queries read from silver if available."""
    lake = _create_lake(spark, args)
    monthly_sums_df = (
        lake.read(tables.MONTH_SUMS) if lake.exists(tables.MONTH_SUMS) else None
    )
    return report.publish_report(lake, lake.read(tables.FLIGHTS), monthly_sums_df)


@_register_command("analyze", "analysis", *_LAKE_ARGS, "--set")
def _run_analysis(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one analysis and save its result."""
    return analyses.publish_analysis(
        _create_lake(spark, args),
        args.analysis,
        **dict(map(_parse_parameter, args.set)),
    )


@_register_command("regression", *_LAKE_ARGS)
def _run_regression(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit the delay regression on gold, and save its coefficients and diagnostics."""
    lake = _create_lake(spark, args)
    return studies.publish_delay_study(lake, lake.read(tables.ENRICHED_FLIGHTS))


@_register_command(
    "forecast",
    *_LAKE_ARGS,
    "--by",
    "--start",
    "--train-months",
    "--test-months",
    "--horizon",
)
def _run_forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Forecast monthly flight counts with three tuned models, and save the comparison."""
    lake = _create_lake(spark, args)
    timeline = Timeline(args.start, args.train_months, args.test_months, args.horizon)
    forecasts_df = studies.forecast_from_lake(lake, args.by or (), timeline)
    return report.publish_result(
        lake, "_".join(["demand_forecast", *(args.by or [])]), forecasts_df
    )


@_register_command("sql", "statement", *_LAKE_ARGS, "--layer", "--save-as")
def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL on the lake. Unqualified table names resolve to the given layer."""
    lake = _create_lake(spark, args)
    for layer in LAYERS:
        lake.register_layer(layer, tables.ALL)
    result_df = lake.sql(args.statement, args.layer)
    return (
        report.publish_result(lake, args.save_as, result_df)
        if args.save_as
        else result_df
    )


@_register_command("counts", *_LAKE_ARGS, "--layer")
def _count_table_rows(spark: SparkSession, args: Namespace) -> DataFrame:
    """List a layer's tables with their row counts."""
    lake = _create_lake(spark, args)
    lake.register_layer(args.layer, tables.ALL)
    return lake.row_counts(args.layer)


@_register_command("database-check", "--csv-folder")
def _validate_database_load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Dry-run a database load and show the records that would be rejected."""
    return relational.dry_run(Delivery.from_folder(spark, args.csv_folder))


@_register_command("database-load", *_DATABASE_ARGS, "--csv-folder", "--row-limit")
def _load_database(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a CSV delivery into a relational database, then show five loaded flights and the rejected records."""
    database = _create_database_client(spark, args)
    load_result = relational.load_database(
        database, Delivery.from_folder(spark, args.csv_folder), args.row_limit
    )
    relational.preview(database).show()
    return load_result.set_aside


@_register_command("database-query", "statement", *_DATABASE_ARGS, "--split-by")
def _query_database(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a query on a relational database over JDBC."""
    return _create_database_client(spark, args).read(args.statement, args.split_by)


@_register_command("database-report", *_LAKE_ARGS, *_DATABASE_ARGS)
def _run_database_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the eight standard queries on flights from the relational database, and save the results in the lake."""
    return report.publish_report(
        _create_lake(spark, args),
        relational.read_flights(_create_database_client(spark, args)),
    )


@_register_command("stream-ingest", *_STREAM_ARGS)
def _stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest flight CSV files into bronze as they land."""
    ingest.ingest_flight_files(
        _create_lake(spark, args), args.landing, args.files_per_batch, args.every
    ).awaitTermination()


@_register_command("stream-daily", *_STREAM_ARGS)
def _stream_daily(spark: SparkSession, args: Namespace) -> None:
    """Update the daily metrics from a Parquet stream of flights."""
    flights_df = read_parquet_stream(
        spark, args.landing, schemas.FLIGHTS, args.files_per_batch
    )
    metrics.maintain_daily_metrics(
        _create_lake(spark, args), flights_df, args.every
    ).awaitTermination()


def _read_report_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_parquet_stream(
        spark, args.landing, schemas.REPORTS, args.files_per_batch
    )


@_register_command("stream-monthly", *_STREAM_ARGS)
def _stream_monthly(spark: SparkSession, args: Namespace) -> None:
    """Update bronze and the monthly airline metrics from a Parquet stream of flight reports."""
    metrics.maintain_monthly_metrics(
        _create_lake(spark, args), _read_report_stream(spark, args), args.every
    ).awaitTermination()


@_register_command("stream-windows", *_STREAM_ARGS)
def _stream_window_counts(spark: SparkSession, args: Namespace) -> None:
    """Count flight reports per airport over one-hour sliding windows."""
    metrics.maintain_airport_windows(
        _create_lake(spark, args), _read_report_stream(spark, args), args.every
    ).awaitTermination()


@_register_command("stream-names", *_STREAM_ARGS)
def _stream_enriched_reports(spark: SparkSession, args: Namespace) -> None:
    """Enrich flight reports with airline and airport names and append them to gold."""
    lake = _create_lake(spark, args)
    lookup_dfs = lake.read(tables.AIRLINES), lake.read(tables.AIRPORTS)
    enrich.enrich_reports(
        lake, _read_report_stream(spark, args), *lookup_dfs, args.every
    ).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flightlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
        subparser.add_argument(
            "--show", type=int, default=40, metavar="ROWS", help="result rows to print"
        )
        subparser.set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)-7s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = get_session(f"flightlake {args.command}")
    try:
        with fixed_file_splits(spark):
            if (result_df := args.run(spark, args)) is not None:
                result_df.show(args.show, truncate=60)
    except LakeError as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    return 0
