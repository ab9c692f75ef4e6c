"""Test the CSV parser against a character-level reference parser, using synthetic and deliberately malformed input."""

import gzip
import random
import re
from decimal import Decimal

import numpy as np
import pytest

from flightlake import schemas
from flightlake.operators import sizing
from flightlake.operators.csv_records import CsvFiles, CsvLayout
from flightlake.sources import lines
from tests.samples import bag, make_lines_df

LAYOUT = CsvLayout(
    schemas.struct(
        code=schemas.STRING,
        tiny=schemas.TINYINT,
        small=schemas.SMALLINT,
        real=schemas.FLOAT,
        note=schemas.STRING,
    ),
    required=("code", "small"),
)
NUMBERS = ["0", "7", "-7", "+7", "007", "7.0", "7.00", "-0", "99", "127", "-128"]
EDGE_CASE_NUMBERS = ["128", "-129", "32767", "32768", "9" * 38, "9" * 39]
EDGE_CASE_NUMBERS += [
    "7.5",
    "7.",
    ".5",
    "1e2",
    " 7",
    "7 ",
    "-",
    "\N{ARABIC-INDIC DIGIT SEVEN}",
    "7f",
    "inf",
    "1,2",
]
TEXT_VALUES = [
    "x",
    "na",
    "NAN",
    " ",
    " NA",
    "#x",
    "é",
    "a,b",
    'a"b',
    '"',
    '""',
    '",',
    "a\\",
    "\\n",
    "x" * 9000,
]
TEXT_VALUES += [
    text
    for code in (0, 9, 0x2028, 0xFEFF, 0xFFFF)
    for text in (chr(code), f"a{chr(code)}b")
] + ["a\rb"]
NULL_TOKENS = ["", "NA", "N/A", "NaN", "NULL"]


def reference_split_fields(line):
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char * (char != '"')
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "bare":
            fields[-1] += char * (state == "closed")
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + char, "bare"
    return None if state == "quoted" else fields


def reference_parse_number(text, data_type):
    parts = (text[1:] if text[0] in "+-" else text).split(".")
    if len(parts) > 2 or not all(part.isascii() and part.isdigit() for part in parts):
        return None
    value = Decimal(text)
    if data_type == schemas.FLOAT:
        return (
            float(np.float32(text))
            if abs(value) <= float(np.finfo(np.float32).max)
            else None
        )
    limit = 128 if data_type == schemas.TINYINT else 32768
    return int(value) if value == int(value) and -limit <= value < limit else None


def reference_parse_record(header, line):
    null_values = [None] * len(LAYOUT.columns)
    fields = reference_split_fields(line)
    if fields is None or len(fields) != len(header):
        return "malformed", None, *null_values
    values = {}
    for column in LAYOUT.schema:
        field = fields[header.index(column.name)]
        if field not in NULL_TOKENS:
            is_string = column.dataType == schemas.STRING
            values[column.name] = (
                field if is_string else reference_parse_number(field, column.dataType)
            )
            if values[column.name] is None:
                return "bad_number", column.name, *null_values
    for name in LAYOUT.required:
        if name not in values:
            return "missing_value", name, *null_values
    return None, None, *map(values.get, LAYOUT.columns)


def generate_random_line(rng, header):
    fields = []
    for name in header:
        valid_values = NUMBERS if name in ("tiny", "small", "real") else TEXT_VALUES
        field = rng.choice(
            rng.choices(
                [valid_values, EDGE_CASE_NUMBERS, NULL_TOKENS, TEXT_VALUES],
                [16, 2, 2, 1],
            )[0]
        )
        should_quote = rng.random() < (0.95 if set(field) & set('",') else 0.15)
        fields.append('"' + field.replace('"', '""') + '"' if should_quote else field)
    return ",".join(fields)


def test_validation_and_casting_match_reference_parser(spark):
    rng = random.Random(3)
    headers = {
        "ordered": LAYOUT.columns,
        "shuffled": ["note", "real", "extra", "code", "small", "tiny"],
    }
    files = {
        name: [
            ",".join(header),
            *(generate_random_line(rng, header) for _ in range(4000)),
        ]
        for name, header in headers.items()
    }

    records = (
        CsvFiles.open(make_lines_df(spark, files), LAYOUT)
        .records()
        .drop("plain")
        .collect()
    )

    assert len(records) == 8000
    assert {row.fault for row in records} == {
        None,
        "malformed",
        "bad_number",
        "missing_value",
    }
    for row in records:
        assert row[3:] == reference_parse_record(
            headers[row.file_name], row.line
        ), row.line[:200]


def test_bom_is_stripped_only_at_start_of_file(spark):
    bom_header = "\N{BYTE ORDER MARK}" + ",".join(LAYOUT.columns)
    files = {
        "first": [bom_header, "\N{BYTE ORDER MARK}x,1,1,1,"],
        "second": ["", bom_header, "x,1,1,1,"],
    }
    records_df = CsvFiles.open(make_lines_df(spark, files), LAYOUT).records()
    expected = {
        ("first", None, "\N{BYTE ORDER MARK}x"): 1,
        ("second", "bad_header", None): 1,
    }
    assert bag(records_df, "file_name", "fault", "code") == expected


def read_numbered_lines(source: lines.StoredLines):
    return source.indexed().lines(sizing.measure(source.names()))


def test_fast_path_accepts_exactly_in_range_integers(spark):
    layout = CsvLayout(schemas.struct(small=schemas.SMALLINT), required=())
    accepted_df = spark.range(120_000).filter(layout.is_plain("string(id)"))
    assert accepted_df.selectExpr("count(*)", "max(id)").first() == (32_768, 32_767)
