"""Test data builders. All flights, names and malformed lines are synthetic."""

import datetime
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightlake import schemas
from flightlake.sources.datasets import SCHEMAS, dataset_path
from flightlake.sources.filesystem import Location

NAN = float("nan")
NOON = datetime.datetime(2015, 1, 1, 12)
HEADER = ",".join(schemas.FLIGHT_COLUMNS).upper()
AIRLINES_TEXT = ["IATA_CODE,AIRLINE", 'AA,"Añil Air, Ltd."', "BB,Bravo"]
AIRPORTS_TEXT = [
    "IATA_CODE,AIRPORT,CITY,STATE,COUNTRY,LATITUDE,LONGITUDE",
    "LAX,West Field,Westville,WV,Utopia,33.9,-118.4",
    "JFK,East Field,Eastville,EV,Utopia,,",
]


def make_flight(**overrides) -> dict:
    defaults = {
        "year": 2015,
        "month": 1,
        "day": 1,
        "day_of_week": 4,
        "airline": "AA",
        "flight_number": 1,
        "origin_airport": "LAX",
        "destination_airport": "JFK",
        "scheduled_departure": 900,
        "scheduled_arrival": 1400,
        "departure_delay": 0.0,
        "arrival_delay": 0.0,
        "diverted": 0,
        "cancelled": 0,
    }
    return dict.fromkeys(schemas.FLIGHT_COLUMNS) | defaults | overrides


def report(
    report_id: int, issued: int = 0, received: int | None = None, **overrides
) -> dict:
    """Build a flight report. ``issued`` and ``received`` are offsets in minutes from ``NOON``."""
    issued_at = NOON + datetime.timedelta(minutes=issued)
    received_at = (
        issued_at if received is None else NOON + datetime.timedelta(minutes=received)
    )
    return {
        "report_id": report_id,
        "issued_at": issued_at,
        "received_at": received_at,
    } | make_flight(**overrides)


def make_csv_record(columns=schemas.FLIGHT_COLUMNS, **overrides) -> str:
    """Build a CSV line for a flight. Overrides are written verbatim, without quoting or escaping."""
    values = make_flight(**overrides)
    return ",".join(
        "" if values[name] is None else str(values[name]) for name in columns
    )


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType = schemas.FLIGHTS
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_line_rows(files: dict[str, list[str]], **extra_columns) -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, "line": line, **extra_columns}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def make_lines_df(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    return make_df(spark, make_line_rows(files), schemas.LINES)


def write_files(folder: Path, files: dict[str, list[str]]) -> str:
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(folder)


def write_delivery(folder: Path, files: dict[str, list[str]]) -> str:
    """Write ``files`` to a delivery folder, adding the default airline and airport lookups unless overridden."""
    return write_files(
        folder, {"airlines.csv": AIRLINES_TEXT, "airports.csv": AIRPORTS_TEXT} | files
    )


def write_parquet(path: Path, rows: list[dict], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_datasets(folder: Path, datasets: dict[str, list[dict]]) -> str:
    for name, schema in SCHEMAS.items():
        write_parquet(Path(dataset_path(folder, name)), datasets.get(name, []), schema)
    return str(folder)


def bag(rows: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset of tuples, or of scalar values if there is only one column."""
    selected_df = rows.select(*columns) if columns else rows
    return Counter(
        row[0] if len(row) == 1 else tuple(row) for row in selected_df.collect()
    )


def get_file_mtimes(folder: Path | Location) -> dict[Path, int]:
    """Return the modification time of each Parquet file under a local folder."""
    root = (
        Path(folder.uri.removeprefix("file:"))
        if isinstance(folder, Location)
        else folder
    )
    mtimes = {path: path.stat().st_mtime_ns for path in root.rglob("*.parquet")}
    assert mtimes
    return mtimes


def make_edge_case_flight(rng: random.Random) -> dict:
    def sample_value(common: list, rare: list):
        return rng.choice(rare if rng.random() < 0.12 else common)

    def sample_metric(low: int, high: int):
        return sample_value(
            [rng.randint(low, high) * 2.5], [None, NAN, 0.0, -0.0, 15.0]
        )

    airport_codes = ["LAX", "LAX", "JFK", "SFO", "ORD"], [
        "lax",
        "JFK ",
        "10397",
        "",
        "\U0001f6eb",
        "Ａ",
    ]
    return make_flight(
        year=sample_value([2015, 2015, 2015, 2014], [2012, 2016, 0, -3, 10000]),
        month=sample_value([1, 1, 1, 2, 10, 12], [4, 9, 0, 13]),
        day=sample_value([1, 1, 2, 3], [9, 29, 31, 0, -1]),
        day_of_week=rng.randint(0, 8),
        airline=sample_value(["AA", "BB", "CC"], ["aa", " BB", "AA ", "ZZZ"]),
        flight_number=rng.randint(1, 3),
        tail_number=sample_value(["N1", "N2"], [None, "", "n1", "N" * 300]),
        origin_airport=sample_value(*airport_codes),
        destination_airport=sample_value(*airport_codes),
        scheduled_departure=sample_value(
            [5, 600, 900, 1230, 1800, 2359], [0, 975, 2400, -5]
        ),
        scheduled_time=sample_metric(-2, 90),
        departure_delay=sample_metric(-6, 30),
        arrival_delay=sample_metric(-8, 30),
        distance=sample_metric(40, 900),
        diverted=sample_value([0], [1]),
        cancelled=sample_value([0], [1, 1, 2]),
        cancellation_reason=rng.choice(
            [None, None, None, "A", "B", "C", "D", "b", "A ", "fog " * 80]
        ),
        **{
            cause: rng.choice([None, sample_metric(0, 12)])
            for cause in schemas.DELAY_CAUSES
        },
    )


def make_edge_case_flight_files() -> dict[str, list[str]]:
    reversed_columns = schemas.FLIGHT_COLUMNS[::-1]
    return {
        "a plain.csv": [
            HEADER,
            make_csv_record(),
            make_csv_record(),
            make_csv_record(day=31, month=4, airline="ZZ", cancelled=1),
        ],
        "B styles.csv": [
            "\N{BYTE ORDER MARK}" + HEADER.title() + "\r",
            "\r",
            make_csv_record(
                year="2015.00",
                month="+2",
                flight_number="32767",
                scheduled_departure="0005",
            )
            + "\r",
            "",
            make_csv_record(
                airline='"BB"',
                tail_number='"N,""1"""',
                distance='"12.3"',
                taxi_in="N/A",
                air_time='"NULL"',
            ),
            make_csv_record(
                tail_number=" padded ",
                cancellation_reason='"NA"',
                day="-128",
                arrival_delay="-0.25",
            ),
            make_csv_record(
                tail_number="N1234567890", origin_airport="JFK", weather_delay="7"
            ),
        ],
        "c reversed.csv": [
            "note," + ",".join(reversed_columns),
            '"x, y",'
            + make_csv_record(reversed_columns, month=3, origin_airport="JFK"),
        ],
        "é faults.csv": [
            HEADER,
            make_csv_record(day=2),
            HEADER,
            make_csv_record(month="128", distance="far"),
            make_csv_record(year="", distance="1e3"),
            make_csv_record(airline="NA", cancelled=""),
            make_csv_record(distance="4" + "0" * 38),
            make_csv_record(tail_number='N"1'),
            make_csv_record(tail_number='"open'),
            make_csv_record() + ",",
            " ",
        ],
        "header only.csv": ["", HEADER],
        "blank.csv": ["\N{BYTE ORDER MARK}", "", "\r"],
        "lost column.csv": [
            ",".join(reversed_columns[1:]),
            make_csv_record(reversed_columns[1:]),
        ],
        "twice named.csv": [HEADER + ",year", make_csv_record() + ",2015"],
        "unreadable.csv": ['"' + HEADER, make_csv_record()],
    }


def make_edge_case_datasets() -> dict[str, list[dict]]:
    rng = random.Random(11)
    flights = [make_edge_case_flight(rng) for _ in range(900)]
    flights += rng.choices(flights, k=60) + [
        make_flight(airline="NN", arrival_delay=delay) for delay in (None, NAN, None)
    ]

    reports = []
    for report_id in rng.sample(range(1000), 300):
        existing_key = {
            name: value
            for name, value in rng.choice(flights[:120]).items()
            if name in schemas.FLIGHT_KEY
        }
        null_override = (
            {rng.choice(schemas.REQUIRED_FLIGHT_COLUMNS): None}
            if rng.random() < 0.2
            else {}
        )
        issued = 15 * rng.randrange(8)
        values = (
            make_edge_case_flight(rng)
            | (existing_key if rng.random() < 0.7 else {})
            | null_override
        )
        reports.append(
            report(report_id, issued, issued + rng.choice([0, 60, 61, 5000]), **values)
        )

    def make_airport(code, name, city=None, state=None):
        return {"iata_code": code, "airport": name, "city": city, "state": state}

    airlines = [("AA", "Añil"), ("AA", "Alpha"), ("BB", "B" * 256), ("XYZ", "Idle")]
    return {
        "flights": flights,
        "flight_reports": reports + reports[:25],
        "airlines": [{"iata_code": code, "airline": name} for code, name in airlines],
        "airports": [
            make_airport("LAX", "West Field", "Springfield", "WV"),
            make_airport("LAX", "West Field", "Springfield", "WV"),
            make_airport("JFK", None, "Springfield", "EAST"),
            make_airport("SFO", "Bay Field", None, "WV"),
        ],
        "flight_lines": make_line_rows(make_edge_case_flight_files()),
        "lookup_lines": [
            *make_line_rows(
                {
                    "airlines.csv": [*AIRLINES_TEXT, "AA,Again"],
                    "airports.csv": AIRPORTS_TEXT,
                },
                folder="live",
            ),
            *make_line_rows(
                {"airlines.csv": ["airline,iata_code", "Namib,NA", ",CC", "torn"]},
                folder="draft",
            ),
            *make_line_rows(
                {"airports.csv": AIRPORTS_TEXT[:1], "airlines.csv": [""]}, folder="bare"
            ),
            *make_line_rows(
                {"notes.csv": ["BIG,Ü", "9223372036854775808,9223372036854775807"]},
                folder="other",
            ),
        ],
    }
