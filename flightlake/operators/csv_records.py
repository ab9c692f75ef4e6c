"""Parse CSV lines into typed records and tag invalid records with their error type.

Only the per-file headers are aggregated; they are joined back to the lines, so a large file is parsed by
as many tasks as it has splits.

Most lines take the fast path (``plain``): a single regex confirms that they are valid and that Spark's parser
can read them as is. Only the rest are split and validated field by field, which is several times more expensive.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr, from_csv, lit
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from flightlake import schemas
from flightlake.functions import csv_text
from flightlake.operators.sizing import SizedDataFrame, measure, union_all
from flightlake.scratch import stage
from flightlake.sources.filesystem import Location
from flightlake.sources.lines import LineIndex, Lines, TableLines, as_line_source

# In order of precedence: a record is tagged with the first error type that applies.
ERROR_TYPES = ("bad_header", "malformed", "bad_number", "missing_value")

_AUDIT_COLUMNS = (
    "file_name",
    "header_fields",
    "missing_columns",
    "records",
    *ERROR_TYPES,
    "good_records",
    "sound",
)


@dataclass(frozen=True)
class CsvLayout:
    """The columns a CSV header must contain, and the subset that must be non-null in every record."""

    schema: StructType
    required: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required_positions(self) -> list[tuple[int, str]]:
        return [
            (index, name)
            for index, name in enumerate(self.columns)
            if name in self.required
        ]

    def parse(self, line_sql: str) -> Column:
        """Parse a fast-path record into a struct.

        Integer columns are read as doubles because the parser rejects values like 5.0 for integer types.
        """
        ddl_fields = (
            f"{f.name} {'double' if isinstance(f.dataType, IntegralType) else f.dataType.simpleString()}"
            for f in self.schema
        )
        return from_csv(expr(line_sql), ", ".join(ddl_fields), {"escape": '"'})

    def is_plain(self, line_sql: str) -> str:
        return csv_text.is_fast_path_record(line_sql, self.schema, self.required)

    def first_unfit(self, cells_sql: str) -> str:
        """Build SQL that returns the name of the first numeric column whose value is invalid for its type."""
        data_types = [field.dataType for field in self.schema]
        type_checks = " ".join(
            f"WHEN '{data_type.simpleString()}' THEN cell = '' OR {csv_text.fits('cell', data_type)}"
            for data_type in dict.fromkeys(data_types)
        )
        type_names_sql = _array_literal_sql(
            data_type.simpleString() for data_type in data_types
        )
        valid_flags_sql = f"zip_with({cells_sql}, {type_names_sql}, (cell, kind) -> CASE kind {type_checks} END)"
        return f"get({_array_literal_sql(self.columns)}, int(array_position({valid_flags_sql}, false)) - 1)"

    def first_unfilled(self, cells_sql: str) -> str:
        """Build SQL that returns the name of the first required column with a missing value."""
        branches = (
            f"WHEN {cells_sql}[{index}] = '' THEN '{name}'"
            for index, name in self.required_positions
        )
        return f"CASE {' '.join(branches)} END"


FLIGHTS_CSV = CsvLayout(schemas.FLIGHTS, schemas.REQUIRED_FLIGHT_COLUMNS)
AIRLINES_CSV = CsvLayout(schemas.AIRLINES, ("iata_code", "airline"))
AIRPORTS_CSV = CsvLayout(schemas.AIRPORTS, ("iata_code",))


def extract_file_headers(source: LineIndex | TableLines) -> DataFrame:
    """Return each file's ``records`` and ``irregular`` counts, ``header_line_no``, and ``header`` if parseable."""
    has_bom = f"top.line_no = first_line_no AND startswith(top.text, '{csv_text.BYTE_ORDER_MARK}')"
    return (
        source.summary()
        .withColumn("text", expr(f"if({has_bom}, substr(top.text, 2), top.text)"))
        .withColumn("header", expr(csv_text.split_fields("text")))
        .selectExpr(
            "file_name",
            "greatest(filled - 1, 0) AS records",
            "irregular",
            "top.line_no AS header_line_no",
            "header",
        )
    )


def extract_record_lines(
    source: LineIndex | TableLines, headers: SizedDataFrame, file_filter: str = "true"
) -> DataFrame:
    """Return the selected files' non-empty data lines, with header metadata and ``text`` stripped of a trailing CR."""
    return (
        source.lines(headers, file_filter)
        .filter(r"line NOT IN ('', '\r') AND line_no > header_line_no")
        .withColumn("text", expr(csv_text.strip_carriage_return("line")))
    )


def _resolve_header_positions(
    source: LineIndex | TableLines, layout: CsvLayout
) -> DataFrame:
    """Flag each file's header as ``in_layout_order``, or resolve the field ``positions`` of the layout's columns.

    If neither is set, the header has missing or duplicate columns. Omitting the default positions keeps
    the headers of hundreds of thousands of files small enough to broadcast.
    """
    expected_columns = _array_literal_sql(layout.columns)
    return (
        extract_file_headers(source)
        .withColumn(
            "names",
            expr(f"transform(nvl(header, array()), h -> {csv_text.ascii_lower('h')})"),
        )
        .withColumn(
            "mentions",
            expr(
                f"transform({expected_columns}, c -> size(filter(names, n -> n = c)))"
            ),
        )
        .selectExpr(
            "file_name",
            "records",
            "header_line_no",
            "size(names) AS header_fields",
            "size(filter(mentions, n -> n = 0)) AS missing_columns",
            f"names = {expected_columns} AS in_layout_order",
            f"""if(names != {expected_columns} AND forall(mentions, n -> n = 1),
                   transform({expected_columns}, c -> int(array_position(names, c)) - 1), NULL) AS positions""",
            f"names = {expected_columns} AND irregular <=> 0 AS known_plain",
        )
    )


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV files that share a layout. Columns are matched by header name, ignoring order and case.

    ``files`` holds per-file metadata and the count of files whose records still need validation.
    ``selection`` is the SQL predicate that selects which files to read.
    """

    text: LineIndex | TableLines
    layout: CsvLayout
    files: SizedDataFrame
    selection: str = "true"

    @classmethod
    def open(cls, lines: Lines, layout: CsvLayout) -> "CsvFiles":
        """Read the headers. For files in storage, the same scan identifies those with only fast-path records."""
        source = as_line_source(lines).indexed(layout.is_plain("text"))
        return cls(
            source,
            layout,
            measure(
                _resolve_header_positions(source, layout),
                counting="records > 0 AND NOT known_plain",
            ),
        )

    def cells(self, skip_plain: bool = False) -> DataFrame:
        """Return each record with its structural error (``shape_fault``) and, unless it is ``plain``, its ``cells``.

        Cells are the fields in layout order, with empty strings for missing values. Text is replaced with a
        placeholder, so joining a valid record's cells with commas produces a fast-path record.
        """
        lines = extract_record_lines(self.text, self.files, self.selection)
        is_fast_path = expr(
            f"known_plain OR in_layout_order AND {self.layout.is_plain('text')}"
        )
        if skip_plain:
            lines = lines.filter(~is_fast_path)
            is_fast_path = lit(False)

        default_positions = _array_literal_sql(range(len(self.layout.columns)))
        structural_error_sql = """CASE WHEN positions IS NULL THEN 'bad_header'
                              WHEN NOT (plain OR size(fields) <=> header_fields) THEN 'malformed' END"""
        cells_sql = f"""
            zip_with(positions, {_array_literal_sql(map(_is_string_field, self.layout.schema))}, (position, is_text) ->
                CASE WHEN {csv_text.is_missing("fields[position]")} THEN ''
                     WHEN is_text OR contains(fields[position], ',') THEN 'x'
                     ELSE fields[position] END)"""
        return (
            lines.withColumn("plain", is_fast_path)
            .withColumn(
                "positions",
                expr(f"if(in_layout_order, {default_positions}, positions)"),
            )
            .withColumn(
                "fields", expr(f"if(plain, NULL, {csv_text.split_fields('text')})")
            )
            .withColumn("shape_fault", expr(structural_error_sql))
            .withColumn(
                "cells",
                expr(f"if(plain OR shape_fault IS NOT NULL, NULL, {cells_sql})"),
            )
        )

    def records(self, skip_plain: bool = False) -> DataFrame:
        """Return typed columns for valid records, and the error type (``fault``) and ``column_name`` for invalid ones.

        Write the result out before filtering on it, or Catalyst will duplicate the validation in the filter.
        """
        layout = self.layout
        invalid_column_sql = f"if(cells IS NULL OR {layout.is_plain('text')}, NULL, {layout.first_unfit('cells')})"
        error_type_sql = """CASE WHEN shape_fault IS NOT NULL THEN shape_fault
                        WHEN unfit IS NOT NULL THEN 'bad_number'
                        WHEN unfilled IS NOT NULL THEN 'missing_value' END"""
        # Parse invalid records as empty fields: Spark 4.1's from_csv can read a stale buffer on null input.
        parser_input_sql = (
            f"if(fault IS NULL, text, '{',' * (len(layout.columns) - 1)}')"
        )
        typed_columns = [
            (
                f"if(fault IS NULL AND cells[{index}] != '', fields[positions[{index}]], parsed.{f.name}) AS {f.name}"
                if _is_string_field(f)
                else _cast_parsed_field_sql(f)
            )
            for index, f in enumerate(layout.schema)
        ]
        return (
            self.cells(skip_plain)
            .withColumn("text", expr("if(plain, text, array_join(cells, ','))"))
            .selectExpr(
                "*",
                f"{invalid_column_sql} AS unfit",
                f"{layout.first_unfilled('cells')} AS unfilled",
            )
            .selectExpr(
                "*",
                f"{error_type_sql} AS fault",
                "coalesce(unfit, unfilled) AS column_name",
            )
            .withColumn("parsed", layout.parse(parser_input_sql))
            .selectExpr(
                *schemas.LINES.names, "plain", "fault", "column_name", *typed_columns
            )
        )

    def audit(self) -> DataFrame:
        """Return column and error counts per file. A file is valid (``sound``) if it has records and no errors."""
        return self._tally(self.records(skip_plain=True)).selectExpr(*_AUDIT_COLUMNS)

    def staged_records(self, staging_dir: Location) -> DataFrame:
        """Stage `records` in ``staging_dir``, keeping the raw line only for invalid records."""
        return stage(
            self.records().withColumn("line", expr("if(fault IS NULL, NULL, line)")),
            staging_dir,
        )

    def audited(self, staged: DataFrame | None = None) -> "AuditedFiles":
        """Run the `audit` and keep its results. Pass the output of `staged_records` to avoid rereading the source."""
        slow_path_dfs = []
        if self.files.row_count:
            slow_path_dfs.append(
                self.records(skip_plain=True)
                if staged is None
                else staged.filter("NOT plain")
            )
        return AuditedFiles(
            self.text, self.layout, measure(self._tally(*slow_path_dfs)), staged
        )

    def _tally(self, *slow_path_dfs: DataFrame) -> DataFrame:
        headers = self.files.rows.drop("known_plain")
        counts = (
            records.groupBy("file_name", "fault").count() for records in slow_path_dfs
        )
        return (
            union_all(
                [
                    headers.selectExpr(
                        "*", "string(NULL) AS fault", "bigint(NULL) AS count"
                    ),
                    *counts,
                ]
            )
            .groupBy("file_name")
            .agg(
                *(expr(f"max({name}) AS {name}") for name in headers.columns[1:]),
                *(
                    expr(f"sum(if(fault = '{error_type}', count, 0)) AS {error_type}")
                    for error_type in ERROR_TYPES
                ),
                expr("sum(count) IS NULL AS known_plain"),
            )
            .withColumn("good_records", expr(" - ".join(["records", *ERROR_TYPES])))
            .withColumn("sound", expr("records > 0 AND records = good_records"))
        )


@dataclass(frozen=True)
class AuditedFiles:
    """CSV files whose records have all been validated. ``files`` holds per-file header metadata and audit results."""

    text: LineIndex | TableLines
    layout: CsvLayout
    files: SizedDataFrame
    staged: DataFrame | None = None

    @cached_property
    def _sound_totals(self) -> Row:
        valid_files = self.files.rows.filter("sound")
        return valid_files.selectExpr(
            "nvl(sum(records), 0) AS records", "bool_and(known_plain) AS all_plain"
        ).first()

    def sound_record_count(self) -> int:
        return self._sound_totals.records

    def sound_records(self) -> DataFrame:
        """Return the typed records of the valid files, skipping revalidation if they are all fast-path records."""
        if self.staged is not None:
            rejected_files = (
                self.files.join_side().filter("NOT sound").select("file_name")
            )
            return self.staged.select(
                "file_name", "line_no", *self.layout.columns
            ).join(rejected_files, "file_name", "anti")
        if not self._sound_totals.all_plain:
            valid_files = CsvFiles(
                self.text, self.layout, self.files, selection="sound"
            )
            return valid_files.records().selectExpr(
                "file_name", "line_no", *self.layout.columns
            )
        return (
            extract_record_lines(self.text, self.files, "sound")
            .withColumn("parsed", self.layout.parse("text"))
            .selectExpr(
                "file_name", "line_no", *map(_cast_parsed_field_sql, self.layout.schema)
            )
        )

    def refusals(self) -> DataFrame:
        """Return the ``file_name`` and rejection ``reason`` of each invalid file."""
        error_messages = (
            f"concat(nullif({error_type}, 0), ' of ', records, ' records with {error_type}')"
            for error_type in ERROR_TYPES
        )
        reason_sql = f"if(records = 0, 'no records', concat_ws('; ', {', '.join(error_messages)})) AS reason"
        return self.files.rows.filter("NOT sound").selectExpr("file_name", reason_sql)


def _cast_parsed_field_sql(field: StructField) -> str:
    return (
        f"cast(parsed.{field.name} AS {field.dataType.simpleString()}) AS {field.name}"
    )


def _is_string_field(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)


def _array_literal_sql(literals: Iterable[str | int | bool]) -> str:
    return f"array({', '.join(map(repr, literals))})"
