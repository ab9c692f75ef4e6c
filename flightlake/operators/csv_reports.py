"""Reports on delivered CSV files for diagnosing rejections and schema drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from flightlake.functions import csv_text
from flightlake.operators.csv_records import (
    AIRLINES_CSV,
    AIRPORTS_CSV,
    FLIGHTS_CSV,
    CsvFiles,
    CsvLayout,
    extract_file_headers,
    extract_record_lines,
)
from flightlake.operators.sizing import measure, union_all
from flightlake.sources.deliveries import AIRLINES_FILE, AIRPORTS_FILE
from flightlake.sources.lines import Lines, as_line_source

LOOKUP_LAYOUTS = {AIRLINES_FILE: AIRLINES_CSV, AIRPORTS_FILE: AIRPORTS_CSV}


def null_report(lines: Lines, layout: CsvLayout = FLIGHTS_CSV) -> DataFrame:
    """Count nulls in well-formed records per file and required column, with the line number of the first violation."""
    null_checks = ", ".join(
        f"if(cells[{index}] = '', '{name}', NULL)"
        for index, name in layout.required_positions
    )
    null_columns_sql = f"if(cells IS NULL, NULL, array_compact(array({null_checks})))"
    return (
        CsvFiles.open(lines, layout)
        .cells()
        .selectExpr(
            "file_name", "line_no", f"explode({null_columns_sql}) AS column_name"
        )
        .groupBy("file_name", "column_name")
        .agg(expr("count(*) AS violations"), expr("min(line_no) AS first_line_no"))
    )


def audit_lookup_versions(lookup_lines: DataFrame) -> DataFrame:
    """Check that both lookup files in each ``folder`` are present and valid, and flag folders that can be loaded."""
    folders = lookup_lines.select("folder").distinct()

    def audit_lookup_file(file_name: str, layout: CsvLayout) -> DataFrame:
        lines = lookup_lines.filter(col("file_name") == file_name).selectExpr(
            "folder AS file_name", "line_no", "line"
        )
        audit = (
            CsvFiles.open(lines, layout)
            .audit()
            .withColumnRenamed("file_name", "folder")
        )
        return folders.join(audit, "folder", "left").selectExpr(
            "folder",
            f"'{file_name}' AS file_name",
            "records IS NOT NULL AS present",
            "nvl(records, 0) AS records",
            "nvl(missing_value, 0) AS null_keys",
            "nvl(sound, false) AS sound",
        )

    file_audits = union_all(
        audit_lookup_file(file_name, layout)
        for file_name, layout in LOOKUP_LAYOUTS.items()
    )
    return file_audits.withColumn(
        "folder_passed", F.min("sound").over(Window.partitionBy("folder"))
    )


def infer_column_types(lines: Lines) -> DataFrame:
    """Infer each file's column types (integer, float or text) from its well-formed records.

    Integer columns with missing values are inferred as ``float``, matching readers without nullable integer types.
    """
    source = as_line_source(lines).indexed()
    headers = measure(extract_file_headers(source).filter("header IS NOT NULL"))
    type_counts = (
        extract_record_lines(source, headers)
        .withColumn("fields", expr(csv_text.split_fields("text")))
        .selectExpr(
            "file_name",
            "posexplode(if(size(fields) = size(header), fields, NULL)) AS (place, field)",
        )
        .groupBy(
            "file_name", "place", expr(csv_text.infer_field_type("field")).alias("kind")
        )
        .count()
    )
    header_columns = headers.rows.selectExpr(
        "file_name", "posexplode(header) AS (place, name)"
    )
    inferred_type_sql = """
        CASE WHEN count(kind) = 0 OR bool_or(kind = 'text') THEN 'text'
             WHEN bool_and(kind = 'integer') THEN 'integer'
             ELSE 'float' END"""
    return (
        union_all([header_columns, type_counts])
        .groupBy("file_name", expr("place + 1 AS column_no"))
        .agg(
            expr("lower(max(name)) AS column_name"),
            expr(f"{inferred_type_sql} AS inferred_type"),
            expr("sum(if(kind != 'missing', count, 0)) AS filled_count"),
            expr("sum(if(kind = 'missing', count, 0)) AS null_count"),
        )
    )
