"""Data lake table definitions, grouped by layer."""

from flightlake import schemas
from flightlake.schemas import (
    BIGINT,
    DOUBLE,
    FLOAT,
    SMALLINT,
    STRING,
    TIMESTAMP,
    TINYINT,
    struct,
)
from flightlake.sources.lake import MONTH_PARTITION_COLUMNS, Table

# Bronze: validated, typed copies of the source data.

AIRLINES = Table("bronze", "airlines", schemas.AIRLINES)
AIRPORTS = Table("bronze", "airports", schemas.AIRPORTS)

# Lineage columns record each flight's source CSV line or report, which makes appends and merges idempotent.
FLIGHTS = Table(
    "bronze",
    "flights",
    struct(
        schemas.FLIGHTS,
        file_name=STRING,
        line_no=BIGINT,
        report_id=BIGINT,
        issued_at=TIMESTAMP,
    ),
    partition_by=MONTH_PARTITION_COLUMNS,
)

NUMBERED_FLIGHTS = Table(
    "bronze",
    "numbered_flights",
    struct(struct(flight_id=BIGINT, file_name=STRING), schemas.FLIGHTS),
)

LOADED_FILES = Table(
    "bronze", "loaded_files", struct(file_name=STRING, rows_added=BIGINT)
)

REJECTED_FILES = Table(
    "bronze", "refused_files", struct(file_name=STRING, reason=STRING)
)

QUARANTINE = Table(
    "bronze",
    "quarantine",
    struct(
        file_name=STRING, line_no=BIGINT, fault=STRING, column_name=STRING, line=STRING
    ),
)

REJECTED_REPORTS = Table("bronze", "rejected_reports", schemas.REPORTS)

LIST_CHANGES = Table(
    "bronze",
    "list_changes",
    struct(
        list_name=STRING,
        iata_code=STRING,
        change=STRING,
        old_listings=BIGINT,
        new_listings=BIGINT,
        flights_affected=BIGINT,
        gold_rows_before=BIGINT,
        gold_rows_after=BIGINT,
    ),
)

REPAIRED_FLIGHTS = Table(
    "bronze", "repaired_flights", schemas.FLIGHTS, partition_by=MONTH_PARTITION_COLUMNS
)

AIRPORT_REPAIRS = Table(
    "bronze", "airport_repairs", struct(value=STRING, replacement=STRING)
)

UNRESOLVED_AIRPORTS = Table(
    "bronze", "unresolved_airports", struct(number=STRING, total_flights=BIGINT)
)

# Silver: on-time performance metrics.

_COUNT_FIELDS = {"total_delayed": BIGINT, "total_cancelled": BIGINT}

DAILY = Table(
    "silver",
    "flights_daily",
    struct(
        year=SMALLINT,
        month=TINYINT,
        day=TINYINT,
        total_flights=BIGINT,
        **_COUNT_FIELDS,
        avg_departure_delay=DOUBLE,
        avg_arrival_delay=DOUBLE,
    ),
    partition_by=("month",),
)

MONTHLY = Table(
    "silver",
    "flights_monthly",
    struct(
        month=TINYINT,
        airline=STRING,
        total_flights=BIGINT,
        **_COUNT_FIELDS,
        avg_arrival_delay=DOUBLE,
        on_time_pct=DOUBLE,
    ),
)

BY_AIRPORT = Table(
    "silver",
    "flights_by_airport",
    struct(
        origin_airport=STRING,
        total_departures=BIGINT,
        **_COUNT_FIELDS,
        avg_departure_delay=DOUBLE,
        weather_delay_pct=DOUBLE,
    ),
)

# Additive pre-aggregates. Monthly and airport metrics, analytical queries and forecasts are derived from them.
MONTH_SUMS = Table(
    "silver",
    "month_sums",
    struct(
        year=SMALLINT,
        month=TINYINT,
        airline=STRING,
        origin_airport=STRING,
        total_flights=BIGINT,
        **_COUNT_FIELDS,
        departures=BIGINT,
        departure_minutes=DOUBLE,
        arrivals=BIGINT,
        arrival_minutes=DOUBLE,
        on_time_arrivals=BIGINT,
        flown_late=BIGINT,
        flown_late_minutes=DOUBLE,
        weather_minutes=DOUBLE,
    ),
    partition_by=("year",),
)

# Daily metrics for streamed flights, which may differ from the flights in bronze.
STREAMED_DAILY = Table("silver", "streamed_daily", DAILY.schema, DAILY.partition_by)

AIRPORT_WINDOWS = Table(
    "silver",
    "airport_windows",
    struct(
        origin_airport=STRING,
        window_start=TIMESTAMP,
        reports=BIGINT,
        delayed=BIGINT,
        cancellations=BIGINT,
        avg_departure_delay=DOUBLE,
        late_reports=BIGINT,
        window_month=BIGINT,
    ),
    partition_by=("window_month",),
)

# Gold: flights enriched with airline and airport names for analysts.

ENRICHED_FLIGHTS = Table(
    "gold",
    "vuelos_analitica",
    struct(
        year=SMALLINT,
        month=TINYINT,
        day=TINYINT,
        origin_airport=STRING,
        origin_airport_name=STRING,
        origin_city=STRING,
        origin_state=STRING,
        destination_airport=STRING,
        destination_airport_name=STRING,
        airline_name=STRING,
        departure_delay=FLOAT,
        arrival_delay=FLOAT,
        cancelled=TINYINT,
        cancellation_reason=STRING,
        distance=FLOAT,
        **dict.fromkeys(schemas.DELAY_CAUSES, FLOAT),
    ),
    partition_by=MONTH_PARTITION_COLUMNS,
)

ENRICHED_REPORTS = Table(
    "gold", "named_reports", struct(struct(report_id=BIGINT), ENRICHED_FLIGHTS.schema)
)

ALL = (
    AIRLINES,
    AIRPORTS,
    FLIGHTS,
    NUMBERED_FLIGHTS,
    LOADED_FILES,
    REJECTED_FILES,
    QUARANTINE,
    REJECTED_REPORTS,
    LIST_CHANGES,
    REPAIRED_FLIGHTS,
    AIRPORT_REPAIRS,
    UNRESOLVED_AIRPORTS,
    DAILY,
    MONTHLY,
    BY_AIRPORT,
    MONTH_SUMS,
    STREAMED_DAILY,
    AIRPORT_WINDOWS,
    ENRICHED_FLIGHTS,
    ENRICHED_REPORTS,
)
