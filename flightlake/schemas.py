"""Input schemas and the column groups shared across jobs."""

from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TINYINT = ByteType()
SMALLINT = ShortType()
BIGINT = LongType()
FLOAT, DOUBLE = FloatType(), DoubleType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def struct(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``, all nullable."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


AIRLINES = struct(iata_code=STRING, airline=STRING)

AIRPORTS = struct(
    iata_code=STRING,
    airport=STRING,
    city=STRING,
    state=STRING,
    country=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
)

# Clock times are HHMM numbers, delays and durations are minutes, and distance is in miles.
FLIGHTS = struct(
    year=SMALLINT,
    month=TINYINT,
    day=TINYINT,
    day_of_week=TINYINT,
    airline=STRING,
    flight_number=SMALLINT,
    tail_number=STRING,
    origin_airport=STRING,
    destination_airport=STRING,
    scheduled_departure=SMALLINT,
    departure_time=FLOAT,
    departure_delay=FLOAT,
    taxi_out=FLOAT,
    wheels_off=FLOAT,
    scheduled_time=FLOAT,
    elapsed_time=FLOAT,
    air_time=FLOAT,
    distance=FLOAT,
    wheels_on=FLOAT,
    taxi_in=FLOAT,
    scheduled_arrival=SMALLINT,
    arrival_time=FLOAT,
    arrival_delay=FLOAT,
    diverted=TINYINT,
    cancelled=TINYINT,
    cancellation_reason=STRING,
    air_system_delay=FLOAT,
    security_delay=FLOAT,
    airline_delay=FLOAT,
    late_aircraft_delay=FLOAT,
    weather_delay=FLOAT,
)

# A report is a full flight record: it either inserts a late-arriving flight or corrects an existing one.
REPORTS = struct(
    struct(report_id=BIGINT, issued_at=TIMESTAMP, received_at=TIMESTAMP), FLIGHTS
)

# Raw text of the input files, one row per line.
LINES = struct(file_name=STRING, line_no=BIGINT, line=STRING)
LOOKUP_LINES = struct(struct(folder=STRING), LINES)

FLIGHT_COLUMNS = tuple(FLIGHTS.fieldNames())

# Columns that must be non-null in every loaded flight: all integer columns plus the airline and airport codes.
REQUIRED_FLIGHT_COLUMNS = (
    "year",
    "month",
    "day",
    "day_of_week",
    "airline",
    "flight_number",
    "origin_airport",
    "destination_airport",
    "scheduled_departure",
    "scheduled_arrival",
    "diverted",
    "cancelled",
)

DAY_KEYS = ("year", "month", "day")
ROUTE_KEYS = ("origin_airport", "destination_airport")
FLIGHT_KEY = (
    *DAY_KEYS,
    "airline",
    "flight_number",
    "origin_airport",
    "scheduled_departure",
)
DELAY_CAUSES = (
    "air_system_delay",
    "airline_delay",
    "weather_delay",
    "late_aircraft_delay",
    "security_delay",
)
