"""Monthly flight count series. A packed series is one row with key columns and an array ``y`` of monthly values."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, array_max, col, expr, lit, when

from flightlake.functions.dates import month_index
from flightlake.schemas import ROUTE_KEYS


@dataclass(frozen=True)
class Timeline:
    """The start date, train/test split and forecast horizon (months after training) of a series."""

    start: datetime.date = datetime.date(2015, 1, 1)
    train_months: int = 9
    test_months: int = 3
    horizon: int = 9

    def __post_init__(self):
        if (
            self.start.day != 1
            or self.train_months < 1
            or not 0 <= self.test_months <= self.horizon
        ):
            raise ValueError(
                "A timeline starts on a month's first day, and its horizon covers the test months."
            )

    @property
    def known_months(self) -> int:
        return self.train_months + self.test_months

    def month(self, offset: Column) -> Column:
        """Return the first day of the month ``offset`` months after the start date."""
        return add_months(lit(self.start), offset)

    def training_values(self) -> Column:
        return F.slice("y", 1, self.train_months)

    def test_values(self) -> Column:
        return F.slice("y", self.train_months + 1, self.test_months)


def pack_monthly_series(
    df: DataFrame,
    keys: Sequence[str],
    start: datetime.date,
    n_months: int,
    value_sql: str = "1",
) -> DataFrame:
    """Sum ``value_sql`` by key and month into packed series, filling missing months with 0."""
    offset = month_index() - (start.year * 12 + start.month - 1)
    sums_sql = ", ".join(
        f"double(sum(if(_offset = {index}, {value_sql}, 0)))"
        for index in range(n_months)
    )
    year_filter = col("year").between(
        start.year, start.year + (start.month + n_months - 2) // 12
    )
    return (
        df.withColumn("_offset", offset)
        .filter(
            year_filter
            & expr(f"month BETWEEN 1 AND 12 AND _offset BETWEEN 0 AND {n_months - 1}")
        )
        .groupBy(*keys)
        .agg(expr(f"array({sums_sql}) AS y"))
    )


def build_flight_series(
    flights: DataFrame,
    keys: Sequence[str] = ROUTE_KEYS,
    timeline: Timeline = Timeline(),
    value_sql: str = "1",
) -> DataFrame:
    """Build a packed flight count series for each ``keys`` group with at least one flight in the training months.

    ``value_sql`` is a SQL expression for the number of flights each row represents.
    """
    packed_df = pack_monthly_series(
        flights, keys, timeline.start, timeline.known_months, value_sql
    )
    return packed_df.filter(array_max(timeline.training_values()) > 0)


def build_total_series(
    monthly_df: DataFrame, timeline: Timeline = Timeline()
) -> DataFrame:
    """Sum ``total_flights`` by year and month into a single packed series with the ID 'total'."""
    packed_df = pack_monthly_series(
        monthly_df, [], timeline.start, timeline.known_months, "total_flights"
    )
    return packed_df.selectExpr(
        "'total' AS unique_id", "transform(y, value -> nvl(value, 0D)) AS y"
    )


def pack_long_series(series: DataFrame, timeline: Timeline = Timeline()) -> DataFrame:
    """Pack series from the long ``(unique_id, ds, y)`` format used by forecasting libraries."""
    monthly_df = series.selectExpr(
        "unique_id", "year(ds) AS year", "month(ds) AS month", "nvl(y, 0) AS value"
    )
    return pack_monthly_series(
        monthly_df, ["unique_id"], timeline.start, timeline.known_months, "value"
    )


def hierarchy_series(flights: DataFrame, timeline: Timeline = Timeline()) -> DataFrame:
    """Build long-format series for the total and each airline, origin and route, with a train/test ``split`` column."""
    ids_sql = """array('total', concat('airline:', airline), concat('origin:', origin_airport),
                     concat('route:', origin_airport, '>', destination_airport))"""
    counts_df = flights.groupBy("year", "month", "airline", *ROUTE_KEYS).count()
    exploded_df = counts_df.withColumn("unique_id", expr(f"explode({ids_sql})"))
    offset = col("offset")
    return (
        pack_monthly_series(
            exploded_df, ["unique_id"], timeline.start, timeline.known_months, "count"
        )
        .selectExpr("unique_id", "posexplode(y) AS (offset, y)")
        .select(
            "unique_id",
            timeline.month(offset).alias("ds"),
            "y",
            when(offset < timeline.train_months, "train")
            .otherwise("test")
            .alias("split"),
        )
    )
