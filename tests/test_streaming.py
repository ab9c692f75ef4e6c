"""Test crash recovery by stopping each stream, replaying its last micro-batch and processing new data."""

import datetime
from pathlib import Path

from flightlake import schemas, tables
from flightlake.plans.silver import publish_daily
from flightlake.scratch import get_checkpoint_folder
from flightlake.streaming.enrich import enrich_reports
from flightlake.streaming.ingest import ingest_flight_files
from flightlake.streaming.metrics import (
    maintain_airport_windows,
    maintain_daily_metrics,
    maintain_monthly_metrics,
)
from flightlake.streaming.runs import large_state_settings, read_parquet_stream
from tests.samples import (
    HEADER,
    NAN,
    NOON,
    bag,
    make_flight,
    make_df,
    make_csv_record,
    report,
    write_files,
    write_parquet,
)

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

REPORT_BATCHES = [
    [
        report(1, issued=0, arrival_delay=50),
        report(2, issued=45, departure_delay=8),
        report(9, day=None),
    ],
    [
        report(1, issued=0, arrival_delay=50),
        report(
            3,
            issued=29,
            received=90,
            departure_delay=NAN,
            arrival_delay=70,
            cancelled=1,
        ),
        report(4, issued=-1440, month=2, airline="ZZ", origin_airport="JFK"),
    ],
]


def delete_last_commit(lake):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    (commits_dir,) = Path(lake.root.uri.removeprefix("file:")).glob(
        "checkpoints/*/commits"
    )
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def assert_uses_rocksdb_state_store(lake):
    (offset_file,) = Path(lake.root.uri.removeprefix("file:")).glob(
        "checkpoints/*/offsets/0"
    )
    assert "RocksDBStateStoreProvider" in offset_file.read_text()
    assert lake.spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None


def run_in_batches(spark, lake, landing_dir, batches, schema, start_query):
    for batch_index, rows in enumerate(batches):
        if batch_index:
            delete_last_commit(lake)
        write_parquet(landing_dir / f"{batch_index}.parquet", rows, schema)
        start_query(
            lake, read_parquet_stream(spark, landing_dir, schema)
        ).awaitTermination()


def test_each_record_is_ingested_exactly_once(lake, tmp_path):
    landing_dir = tmp_path / "landing"
    reversed_columns = schemas.FLIGHT_COLUMNS[::-1]
    # The truncated record is synthetic test data.
    csv_lines = [HEADER, make_csv_record(), make_csv_record(), "2015,1,torn"]
    write_files(
        landing_dir,
        {"a.csv": csv_lines, "airlines.csv": ["IATA_CODE,AIRLINE", "AA,Alpha"]},
    )
    ingest_flight_files(lake, landing_dir).awaitTermination()
    delete_last_commit(lake)
    write_files(
        landing_dir,
        {
            "b.csv": csv_lines,
            "c.csv": [
                ",".join(reversed_columns),
                make_csv_record(reversed_columns, month=2),
            ],
        },
    )
    ingest_flight_files(lake, landing_dir, files_per_batch=1).awaitTermination()

    assert bag(lake.read(tables.FLIGHTS), "file_name", "month") == {
        ("a.csv", 1): 2,
        ("b.csv", 1): 2,
        ("c.csv", 2): 1,
    }
    quarantined = bag(lake.read(tables.QUARANTINE), "file_name", "line_no", "fault")
    assert quarantined == {("a.csv", 4, "malformed"): 1, ("b.csv", 4, "malformed"): 1}


def test_ingests_nested_unusually_named_and_multipart_files(lake, tmp_path):
    reversed_columns = schemas.FLIGHT_COLUMNS[::-1]
    csv_lines = [HEADER, make_csv_record()]
    landing_dir = write_files(
        tmp_path / "landing",
        {
            "2015/jan.csv": csv_lines,
            "a.csv.parts/0": csv_lines,
            "a.csv.parts/1": csv_lines[1:],
        },
    )
    ingest_flight_files(lake, landing_dir, files_per_batch=1).awaitTermination()
    new_files = {
        "2015/feb %.csv": [
            ",".join(reversed_columns),
            make_csv_record(reversed_columns, month=2),
        ],
        "_b.csv": csv_lines,
        "_late/c.csv": csv_lines,
    }
    ingest_flight_files(
        lake, write_files(tmp_path / "landing", new_files)
    ).awaitTermination()

    expected = {(name, 2): 1 for name in ("2015/jan.csv", "a.csv", *new_files)} | {
        ("a.csv", 3): 1
    }
    assert bag(lake.read(tables.FLIGHTS), "file_name", "line_no") == expected
    assert lake.read(tables.QUARANTINE).isEmpty()


def test_daily_metrics_include_late_rows_without_double_counting(spark, lake, tmp_path):
    publish_daily(lake, make_df(spark, [make_flight(month=7)]))
    batches = [
        [make_flight(departure_delay=10), make_flight(month=12)],
        [make_flight(departure_delay=20), make_flight(cancelled=1)],
    ]
    run_in_batches(
        spark,
        lake,
        tmp_path / "landing",
        batches,
        schemas.FLIGHTS,
        maintain_daily_metrics,
    )
    streamed = bag(lake.read(tables.STREAMED_DAILY))
    assert streamed == {
        (2015, 1, 1, 3, 2, 1, 15, 0): 1,
        (2015, 12, 1, 1, 0, 0, 0, 0): 1,
    }
    assert bag(lake.read(tables.DAILY), "month") == {7: 1}


def test_micro_batches_clean_up_temporary_checkpoints(spark, lake, tmp_path):
    for day in range(1, 11):
        write_parquet(
            tmp_path / "landing" / f"{day}.parquet",
            [make_flight(day=day)],
            schemas.FLIGHTS,
        )
    initial_checkpoints = get_checkpoint_folder(spark).folder_names()
    maintain_daily_metrics(
        lake, read_parquet_stream(spark, tmp_path / "landing", schemas.FLIGHTS, 1)
    ).awaitTermination()
    assert lake.read(tables.STREAMED_DAILY).count() == 10
    assert get_checkpoint_folder(spark).folder_names() == initial_checkpoints


def test_custom_state_store_provider_is_preserved(spark, settings):
    settings({STATE_STORE_PROVIDER_KEY: "made.up.Provider"})
    with large_state_settings(spark):
        assert spark.conf.get(STATE_STORE_PROVIDER_KEY) == "made.up.Provider"


def test_monthly_metrics_exclude_superseded_and_stale_reports(spark, lake, tmp_path):
    batches = [
        *REPORT_BATCHES,
        [
            report(
                5,
                month=2,
                airline="ZZ",
                origin_airport="JFK",
                arrival_delay=None,
                cancelled=1,
            )
        ],
    ]
    run_in_batches(
        spark,
        lake,
        tmp_path / "landing",
        batches,
        schemas.REPORTS,
        maintain_monthly_metrics,
    )
    assert bag(lake.read(tables.MONTHLY)) == {
        (1, "AA", 1, 1, 0, 0, 100): 1,
        (2, "ZZ", 1, 0, 1, None, None): 1,
    }


def test_enrichment_deduplicates_redelivered_reports(spark, lake, tmp_path):
    airlines = make_df(
        spark, [{"iata_code": "AA", "airline": "Alpha"}], schemas.AIRLINES
    )
    airports = make_df(spark, [], schemas.AIRPORTS)

    def start_query(lake, reports):
        return enrich_reports(lake, reports, airlines, airports)

    run_in_batches(
        spark, lake, tmp_path / "landing", REPORT_BATCHES, schemas.REPORTS, start_query
    )
    enriched = bag(
        spark.table(lake.name(tables.ENRICHED_REPORTS)), "report_id", "airline_name"
    )
    assert enriched == {(1, "Alpha"): 1, (2, "Alpha"): 1, (3, "Alpha"): 1, (4, None): 1}
    assert_uses_rocksdb_state_store(lake)


def test_windows_are_updated_by_late_reports(spark, lake, tmp_path, settings):
    settings({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    run_in_batches(
        spark,
        lake,
        tmp_path / "landing",
        REPORT_BATCHES,
        schemas.REPORTS,
        maintain_airport_windows,
    )
    assert_uses_rocksdb_state_store(lake)
    window_rows = lake.read(tables.AIRPORT_WINDOWS).drop("window_month").collect()
    assert sorted(
        (row[0], (row[1] - NOON) / datetime.timedelta(minutes=1), *row[2:])
        for row in window_rows
    ) == [
        ("JFK", -1470, 1, 0, 0, 0, 0),
        ("JFK", -1440, 1, 0, 0, 0, 0),
        ("LAX", -30, 3, 0, 1, 0, 1),
        ("LAX", 0, 4, 1, 1, 8 / 3, 1),
        ("LAX", 30, 1, 1, 0, 8, 0),
    ]
