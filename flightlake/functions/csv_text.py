"""SQL expressions for parsing and validating the input CSV dialect.

Spark's CSV parser binds columns by position, accepts stray quotes and malformed numbers, and does not
report which field is invalid. These expressions validate each line first, so the parser only receives
records it can read correctly. They take and return SQL strings, for use inside SQL lambda functions.
"""

import string
from collections.abc import Collection

from pyspark.sql.types import DataType, IntegralType, StringType, StructType

# Tokens treated as null, whether quoted or unquoted.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "NULL")

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers prevent backtracking and stack overflows on very long fields.
_FIELD_PATTERN = r'(?:"((?:[^"]++|"")*+)"|([^",]*+))'
_VALID_QUOTING_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FRACTION_PATTERN = r"(?:\.[0-9]++)?+"
_ZERO_FRACTION_PATTERN = r"(?:\.0++)?+"

# Code points that Spark's parser drops or treats as line terminators.
_UNSAFE_CODE_POINTS = (0x0000, 0xFEFF, 0xFFFF)

# Integer-part digits guaranteed to fit each floating-point type, and the maximum value of each integer type.
_MAX_SAFE_DIGITS = {"float": 38, "double": 308}
_MAX_INTEGER_VALUES = {"tinyint": 127, "smallint": 32_767, "int": 2_147_483_647}


def strip_carriage_return(line: str) -> str:
    return rf"if(endswith({line}, '\r'), substr({line}, 1, length({line}) - 1), {line})"


def split_fields(line: str) -> str:
    """Split a line into unquoted fields, or return null if its quoting is malformed.

    Fields never contain a line feed, so it is safe to use as a temporary delimiter while removing quotes.
    """
    delimited = rf"regexp_replace(concat(',', {line}), r',{_FIELD_PATTERN}', '\n$1$2')"
    unquoted = f"""replace(substr({delimited}, 2), '""', '"')"""
    return (
        f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',') """
        rf"WHEN {line} RLIKE r'{_VALID_QUOTING_PATTERN}' THEN split({unquoted}, '\n') END"
    )


def ascii_lower(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def is_missing(field: str) -> str:
    return f"{field} IN ({', '.join(map(repr, NULL_TOKENS))})"


def is_number(field: str) -> str:
    """Check for plain decimal notation. A cast alone would also accept padding, exponents and 'Infinity'."""
    return rf"{field} RLIKE r'\A[+-]?[0-9]++{_FRACTION_PATTERN}\z'"


def infer_field_type(field: str) -> str:
    """Classify a field as 'missing', 'text', 'float' or 'integer' (no decimal point and fits in 64 bits)."""
    return f"""CASE WHEN {field} IS NULL OR {is_missing(field)} THEN 'missing'
                    WHEN NOT {is_number(field)} THEN 'text'
                    WHEN contains({field}, '.') OR try_cast({field} AS bigint) IS NULL THEN 'float'
                    ELSE 'integer' END"""


def fits(field: str, data_type: DataType) -> str:
    """Check that the field is a valid, in-range value of ``data_type``. Integers may be written as 5.0."""
    sql_type = data_type.simpleString()
    if isinstance(data_type, StringType):
        return "true"
    if isinstance(data_type, IntegralType):
        is_integer = rf"{field} RLIKE r'\A[+-]?[0-9]++{_ZERO_FRACTION_PATTERN}\z'"
        return f"{is_integer} AND try_cast(substring_index({field}, '.', 1) AS {sql_type}) IS NOT NULL"
    return (
        f"{is_number(field)} AND abs(try_cast({field} AS {sql_type})) < double('inf')"
    )


def is_fast_path_record(
    line: str, schema: StructType, required_columns: Collection[str]
) -> str:
    """Check whether a line with fields in schema order is guaranteed to be valid and safe to parse as is.

    A single regex over the whole line is several times cheaper than validating each field. A line that
    doesn't match may still be valid, for example if it uses NA for a missing value.
    """
    patterns = [
        (
            _build_value_pattern(field.dataType)
            if field.name in required_columns
            else f"(?:{_build_value_pattern(field.dataType)})?+"
        )
        for field in schema
    ]
    is_safe = " AND ".join(
        rf"NOT contains({line}, '\u{code_point:04X}')"
        for code_point in _UNSAFE_CODE_POINTS
    )
    return rf"({line} RLIKE r'\A{','.join(patterns)}\z' AND {is_safe})"


def _build_value_pattern(data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        null_pattern = "|".join(NULL_TOKENS)
        not_missing = rf'(?!"?+(?:{null_pattern})"?+(?:,|\z))'
        return rf'{not_missing}(?:[^",]++|"[^"]++")'
    if isinstance(data_type, IntegralType):
        return rf"-?+(?:{_build_bounded_int_pattern(_MAX_INTEGER_VALUES[data_type.simpleString()])}){_ZERO_FRACTION_PATTERN}"
    return (
        rf"-?+\d{{1,{_MAX_SAFE_DIGITS[data_type.simpleString()]}}}+{_FRACTION_PATTERN}"
    )


def _build_bounded_int_pattern(max_value: int) -> str:
    """Build a regex for 0 to ``max_value``: fewer digits, a shared prefix then a lower digit, or the value itself."""
    digits = str(max_value)
    smaller_value_patterns = (
        rf"{digits[:position]}[0-{int(digit) - 1}]\d{{{len(digits) - position - 1}}}"
        for position, digit in enumerate(digits)
        if digit != "0"
    )
    return "|".join(
        [rf"\d{{1,{len(digits) - 1}}}+(?!\d)", *smaller_value_patterns, digits]
    )
