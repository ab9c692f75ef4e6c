"""Common table expressions shared by the DuckDB versions of the queries."""

from flightlake import schemas
from flightlake.operators.csv_records import (
    AIRLINES_CSV,
    AIRPORTS_CSV,
    FLIGHTS_CSV,
    CsvLayout,
)

FLIGHT_COLUMNS = ", ".join(schemas.FLIGHT_COLUMNS)
FLIGHT_KEY = ", ".join(schemas.FLIGHT_KEY)
IS_ACCEPTED = " AND ".join(
    f"{name} IS NOT NULL" for name in schemas.REQUIRED_FLIGHT_COLUMNS
)
NULL_TOKENS = "('', 'NA', 'N/A', 'NaN', 'NULL')"

_NAN_TO_NULL_SQL = ", ".join(
    f"CASE WHEN NOT isnan({field.name}) THEN {field.name} END AS {field.name}"
    for field in schemas.FLIGHTS
    if field.dataType == schemas.FLOAT
)

CLEAN_CTE = f"clean AS (SELECT * REPLACE ({_NAN_TO_NULL_SQL}) FROM flights)"

REPORTS_CTE = f"reports AS (SELECT * REPLACE ({_NAN_TO_NULL_SQL}) FROM flight_reports)"

DATED_CTE = f"""{CLEAN_CTE},
dated AS (
    SELECT *, try(make_date(year, month, day)) AS flight_date,
           CASE WHEN scheduled_departure BETWEEN 0 AND 2359 AND scheduled_departure % 100 < 60
                THEN scheduled_departure // 100 * 60 + scheduled_departure % 100 END AS departure_minute
    FROM clean WHERE year BETWEEN 1 AND 9999 AND try(make_date(year, month, day)) IS NOT NULL)"""

LATEST_REPORTS_CTE = f"""{REPORTS_CTE},
winners AS (
    SELECT * FROM reports WHERE {IS_ACCEPTED}
    QUALIFY row_number() OVER (PARTITION BY {FLIGHT_KEY} ORDER BY issued_at DESC, report_id DESC) = 1)"""


def gold_sql(source: str, leading_columns: str = "") -> str:
    return f"""
    SELECT {leading_columns} year, month, day, origin_airport, src.airport AS origin_airport_name,
           src.city AS origin_city, src.state AS origin_state, destination_airport,
           dst.airport AS destination_airport_name, carrier.airline AS airline_name, departure_delay,
           arrival_delay, cancelled, cancellation_reason, distance, {", ".join(schemas.DELAY_CAUSES)}
    FROM {source}
    LEFT JOIN airlines carrier ON carrier.iata_code = {source}.airline
    LEFT JOIN airports src ON src.iata_code = origin_airport
    LEFT JOIN airports dst ON dst.iata_code = destination_airport"""


GOLD_CTE = f"{CLEAN_CTE}, gold AS ({gold_sql('clean')})"

_DELAYED_AND_CANCELLED = """count(*) FILTER (departure_delay > 0) AS total_delayed,
           coalesce(sum(cancelled), 0)::BIGINT AS total_cancelled"""


def daily_metrics_sql(source: str) -> str:
    return f"""
    SELECT year, month, day, count(flight_number) AS total_flights, {_DELAYED_AND_CANCELLED},
           avg(departure_delay) FILTER (cancelled = 0) AS avg_departure_delay,
           avg(arrival_delay) FILTER (cancelled = 0) AS avg_arrival_delay
    FROM {source} GROUP BY year, month, day"""


def monthly_metrics_sql(source: str, keys: str = "month, airline") -> str:
    return f"""
    SELECT {keys}, count(flight_number) AS total_flights, {_DELAYED_AND_CANCELLED},
           avg(arrival_delay) AS avg_arrival_delay, 100 * avg((arrival_delay <= 15)::INT) AS on_time_pct
    FROM {source} GROUP BY {keys}"""


def airport_metrics_sql(source: str) -> str:
    return f"""
    SELECT origin_airport, count(flight_number) AS total_departures, {_DELAYED_AND_CANCELLED},
           avg(departure_delay) AS avg_departure_delay,
           CASE WHEN sum(sum(weather_delay)) OVER () > 0
                THEN coalesce(sum(weather_delay), 0) / sum(sum(weather_delay)) OVER () * 100
                ELSE 0 END AS weather_delay_pct
    FROM {source} GROUP BY origin_airport"""


def split_lines_cte(name: str, source: str) -> str:
    """Build ``<name>_lines``: non-empty CSV lines split into ``fields`` and numbered by ``place`` (header = 1)."""
    field_pattern = '("(?:[^"]|"")*"|[^",]*)'
    return rf"""
{name}_texts AS (
    SELECT file_name, line_no, line, regexp_replace(
        CASE WHEN line_no = min(line_no) OVER (PARTITION BY file_name)
             THEN regexp_replace(line, '^\x{{FEFF}}', '') ELSE line END, '\r$', '') AS text
    FROM {source}),
{name}_lines AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS place,
           CASE WHEN regexp_full_match(text, '{field_pattern}(,{field_pattern})*') THEN list_transform(
               regexp_extract_all(text || ',', '{field_pattern},', 1),
               lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END) END AS fields
    FROM {name}_texts WHERE text <> '')"""


def _cast_column_sql(column: str, data_type: str) -> str:
    raw_column = f"text_{column}"
    if data_type == "string":
        return raw_column
    if data_type in ("float", "double"):
        cast_expr = f"try_cast({raw_column} AS {data_type})"
        return rf"CASE WHEN regexp_full_match({raw_column}, '[+-]?[0-9]+(\.[0-9]+)?') AND isfinite({cast_expr}) THEN {cast_expr} END"
    cast_expr = f"try_cast(split_part({raw_column}, '.', 1) AS {data_type})"
    return rf"CASE WHEN regexp_full_match({raw_column}, '[+-]?[0-9]+(\.0+)?') THEN {cast_expr} END"


def parsed_files_cte(name: str, source: str, layout: CsvLayout) -> str:
    """Build ``<name>_records`` (typed columns and parse errors) and ``<name>_sound`` (rows from error-free files)."""
    field_exprs = {
        column: f"fields[list_position(names, '{column}')]" for column in layout.columns
    }
    raw_columns = ", ".join(
        f"CASE WHEN {expr} NOT IN {NULL_TOKENS} THEN {expr} END AS text_{c}"
        for c, expr in field_exprs.items()
    )
    typed_columns = ", ".join(
        f"{_cast_column_sql(f.name, f.dataType.simpleString())} AS {f.name}"
        for f in layout.schema
    )
    invalid_branches = " ".join(
        f"WHEN text_{c} IS NOT NULL AND {c} IS NULL THEN '{c}'" for c in layout.columns
    )
    missing_branches = " ".join(
        f"WHEN text_{c} IS NULL THEN '{c}'" for c in layout.required
    )
    return f"""{split_lines_cte(name, source)},
{name}_headers AS (
    SELECT file_name, list_transform(coalesce(fields, []), lambda f: lower(f)) AS names
    FROM {name}_lines WHERE place = 1),
{name}_bound AS (
    SELECT *, list_sort(list_filter(names, lambda n: list_contains({layout.columns}, n)))
              = {sorted(layout.columns)} AS header_ok
    FROM {name}_headers),
{name}_cells AS (
    SELECT file_name, line_no, line, {raw_columns},
           CASE WHEN NOT header_ok THEN 'bad_header'
                WHEN len(fields) IS DISTINCT FROM len(names) THEN 'malformed' END AS shape_fault
    FROM {name}_lines JOIN {name}_bound USING (file_name) WHERE place > 1),
{name}_values AS (SELECT *, {typed_columns} FROM {name}_cells),
{name}_checked AS (SELECT *, CASE {invalid_branches} END AS unfit, CASE {missing_branches} END AS unfilled FROM {name}_values),
{name}_records AS (
    SELECT *, CASE WHEN shape_fault IS NOT NULL THEN shape_fault WHEN unfit IS NOT NULL THEN 'bad_number'
                   WHEN unfilled IS NOT NULL THEN 'missing_value' END AS fault,
           CASE WHEN shape_fault IS NULL THEN coalesce(unfit, unfilled) END AS column_name
    FROM {name}_checked),
{name}_sound AS (SELECT * FROM {name}_records QUALIFY count(fault) OVER (PARTITION BY file_name) = 0)"""


FLIGHT_FILES_CTE = parsed_files_cte("csv", "flight_lines", FLIGHTS_CSV)


def _lookup_versions_sql(file_name: str) -> str:
    return f"(SELECT folder AS file_name, line_no, line FROM lookup_lines l WHERE l.file_name = '{file_name}')"


# In these CTEs, ``file_name`` holds the folder name of the lookup version.
LOOKUP_FILES_CTE = f"""{parsed_files_cte("airline", _lookup_versions_sql("airlines.csv"), AIRLINES_CSV)},
{parsed_files_cte("airport", _lookup_versions_sql("airports.csv"), AIRPORTS_CSV)}"""
