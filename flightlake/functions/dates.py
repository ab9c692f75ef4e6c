"""Date and time expressions. Flight records store dates and times as plain integers, which may be invalid."""

from pyspark.sql import Column
from pyspark.sql.functions import col, date_add, dayofmonth, expr, last_day, when


def month_start() -> Column:
    """Return the first day of the row's month, or null if the year or month is invalid."""
    return expr(
        "make_date(if(year BETWEEN 1 AND 9999, year, NULL), if(month BETWEEN 1 AND 12, month, NULL), 1)"
    )


def flight_date() -> Column:
    """Return the row's date, or null for invalid dates such as 31 April. Never raises in ANSI mode."""
    first_day = month_start()
    day = col("day").cast("int")
    return when(
        day.between(1, dayofmonth(last_day(first_day))), date_add(first_day, day - 1)
    )


def year_month() -> Column:
    """Return the row's year and month as a YYYYMM integer."""
    return expr("int(year) * 100 + month")


def month_index() -> Column:
    """Return the months since January of year 0, so consecutive months differ by one across year boundaries."""
    return expr("int(year) * 12 + month - 1")


def hhmm_to_minutes(name: str) -> Column:
    """Convert an HHMM column to minutes after midnight, or null if the time is invalid."""
    return expr(
        f"if({name} BETWEEN 0 AND 2359 AND {name} % 100 < 60, {name} DIV 100 * 60 + {name} % 100, NULL)"
    )
