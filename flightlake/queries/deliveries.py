"""Queries that validate and load a CSV delivery from the raw ``flight_lines`` and ``lookup_lines`` datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from flightlake import schemas, tables
from flightlake.operators import csv_reports
from flightlake.operators.csv_records import FLIGHTS_CSV, CsvFiles
from flightlake.operators.numbering import with_row_numbers_in_file_order
from flightlake.operators.sizing import union_all
from flightlake.plans import bronze
from flightlake.queries.shared_sql import (
    FLIGHT_COLUMNS,
    FLIGHT_FILES_CTE,
    LOOKUP_FILES_CTE,
    NULL_TOKENS,
    split_lines_cte,
)
from flightlake.scratch import checkpoint
from flightlake.sources.datasets import read_dataset, read_flights
from flightlake.sources.lake import Lake

EXTRACT_SIZES = (500_000, 500)


def _read_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "flight_lines")


def flight_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight file's column, record and error counts, and whether it passes bronze validation."""
    return CsvFiles.open(_read_flight_lines(spark, data_dir), FLIGHTS_CSV).audit()


FLIGHT_FILE_AUDIT_SQL = f"""
WITH {FLIGHT_FILES_CTE}, files AS (
    SELECT file_name, coalesce(len(names), 0)::INT AS header_fields,
           (31 - coalesce(len(list_intersect(names, {list(schemas.FLIGHT_COLUMNS)})), 0))::INT AS missing_columns
    FROM (SELECT DISTINCT file_name FROM flight_lines) LEFT JOIN csv_headers USING (file_name))
SELECT file_name, header_fields, missing_columns, count(line_no) AS records,
       count(*) FILTER (fault = 'bad_header') AS bad_header, count(*) FILTER (fault = 'malformed') AS malformed,
       count(*) FILTER (fault = 'bad_number') AS bad_number,
       count(*) FILTER (fault = 'missing_value') AS missing_value,
       count(line_no) - count(fault) AS good_records, count(line_no) > 0 AND count(fault) = 0 AS sound
FROM files LEFT JOIN csv_records USING (file_name) GROUP BY ALL"""


def flight_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null violations per flight file and required column."""
    return csv_reports.null_report(_read_flight_lines(spark, data_dir))


_NULL_COLUMN_NAMES_SQL = ", ".join(
    f"CASE WHEN text_{name} IS NULL THEN '{name}' END"
    for name in schemas.REQUIRED_FLIGHT_COLUMNS
)

FLIGHT_NULL_REPORT_SQL = f"""
WITH {FLIGHT_FILES_CTE}
SELECT file_name, column_name, count(*) AS violations, min(line_no) AS first_line_no
FROM (SELECT file_name, line_no, unnest([{_NULL_COLUMN_NAMES_SQL}]) AS column_name FROM csv_cells WHERE shape_fault IS NULL)
WHERE column_name IS NOT NULL GROUP BY ALL"""


def lookup_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each version of the two lookup tables passes validation, with the reasons for any failure."""
    return csv_reports.audit_lookup_versions(
        read_dataset(spark, data_dir, "lookup_lines")
    )


LOOKUP_GATE_REPORT_SQL = f"""
WITH {LOOKUP_FILES_CTE}, checked AS (
    SELECT file_name AS folder, 'airlines.csv' AS list, line_no, fault FROM airline_records
    UNION ALL SELECT file_name, 'airports.csv', line_no, fault FROM airport_records),
expected AS (
    SELECT folder, unnest(['airlines.csv', 'airports.csv']) AS list, list(DISTINCT file_name) AS found
    FROM lookup_lines GROUP BY folder),
files AS (
    SELECT folder, list AS file_name, list_contains(found, list) AS present, count(line_no) AS records,
           count(*) FILTER (fault = 'missing_value') AS null_keys, count(line_no) > 0 AND count(fault) = 0 AS sound
    FROM expected LEFT JOIN checked USING (folder, list) GROUP BY ALL)
SELECT *, bool_and(sound) OVER (PARTITION BY folder) AS folder_passed FROM files"""


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every delivered file to expose schema drift between files."""
    lookup_lines = read_dataset(spark, data_dir, "lookup_lines")
    lookup_lines_with_paths = lookup_lines.withColumn(
        "file_name", concat_ws("/", "folder", "file_name")
    ).drop("folder")
    lines = union_all([_read_flight_lines(spark, data_dir), lookup_lines_with_paths])
    return csv_reports.infer_column_types(lines).withColumnRenamed("file_name", "path")


CSV_TYPE_INFERENCE_SQL = rf"""
WITH delivered AS (
    FROM flight_lines UNION ALL SELECT folder || '/' || file_name, line_no, line FROM lookup_lines),
{split_lines_cte("csv", "delivered")},
cells AS (
    SELECT file_name, place, len(fields) AS width, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS field
    FROM csv_lines),
counted AS (
    SELECT file_name AS path, column_no::INT AS column_no, lower(head.field) AS column_name,
           count(cell.field) AS seen, count(*) FILTER (cell.field IN {NULL_TOKENS}) AS null_count,
           count(*) FILTER (regexp_full_match(cell.field, '[+-]?[0-9]+(\.[0-9]+)?')) AS numbers,
           count(try_cast(cell.field AS BIGINT)) FILTER (regexp_full_match(cell.field, '[+-]?[0-9]+')) AS integers
    FROM (FROM cells WHERE place = 1) head
    LEFT JOIN (FROM cells WHERE place > 1) cell USING (file_name, width, column_no) GROUP BY ALL)
SELECT path, column_no, column_name,
       CASE WHEN seen = 0 OR numbers + null_count < seen THEN 'text'
            WHEN integers = seen THEN 'integer' ELSE 'float' END AS inferred_type,
       seen - null_count AS filled_count, null_count
FROM counted"""


def bronze_quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid flight records and return the quarantine table of invalid records."""
    lake = Lake.scratch(spark)
    bronze.load_with_quarantine(lake, _read_flight_lines(spark, data_dir))
    return lake.read(tables.QUARANTINE)


BRONZE_QUARANTINE_LOAD_SQL = f"""
WITH {FLIGHT_FILES_CTE} SELECT file_name, line_no, fault, column_name, line FROM csv_records WHERE fault IS NOT NULL"""


def bronze_append_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flights into bronze, append the valid files, and return the running row total per file."""
    lake = Lake.scratch(spark)
    bronze.load_typed_flights(lake, read_flights(spark, data_dir))
    return bronze.append_files(lake, _read_flight_lines(spark, data_dir))


BRONZE_APPEND_FILES_SQL = f"""
WITH {FLIGHT_FILES_CTE}
SELECT file_name, count(line_no) > 0 AS appended, count(line_no) AS rows_added,
       ((SELECT count(*) FROM flights) + sum(count(line_no)) OVER (ORDER BY file_name))::BIGINT AS rows_total
FROM (SELECT DISTINCT file_name FROM flight_lines) LEFT JOIN csv_sound USING (file_name) GROUP BY file_name"""


def flight_ids_in_file_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records from valid files with consecutive IDs in file order, and return the resulting table."""
    lake = Lake.scratch(spark)
    bronze.load_numbered_flights(lake, _read_flight_lines(spark, data_dir))
    return lake.read(tables.NUMBERED_FLIGHTS)


FLIGHT_IDS_IN_FILE_ORDER_SQL = f"""
WITH {FLIGHT_FILES_CTE}
SELECT row_number() OVER (ORDER BY file_name, line_no) AS flight_id, file_name, {FLIGHT_COLUMNS} FROM csv_sound"""


def csv_first_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first N records in file order for each N in `EXTRACT_SIZES`, tagged by ``row_limit``."""
    records = bronze.check_flight_files(
        _read_flight_lines(spark, data_dir)
    ).sound_records()
    first_records = checkpoint(
        with_row_numbers_in_file_order(records, "record_no", limit=max(EXTRACT_SIZES))
    )
    extracts = first_records.selectExpr("record_no", *schemas.FLIGHT_COLUMNS)
    return union_all(
        extracts.filter(col("record_no") <= size).selectExpr(
            f"{size}L AS row_limit", "*"
        )
        for size in EXTRACT_SIZES
    )


CSV_FIRST_RECORDS_SQL = f"""
SELECT row_limit, flight_id AS record_no, {FLIGHT_COLUMNS}
FROM (SELECT *, unnest({list(EXTRACT_SIZES)})::BIGINT AS row_limit FROM ({FLIGHT_IDS_IN_FILE_ORDER_SQL}))
WHERE flight_id <= row_limit"""
