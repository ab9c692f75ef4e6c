"""Data quality audits for loaded tables: column profiling, duplicate detection and cross-layer reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import NumericType

from flightlake.functions.measures import cancelled_sum, row_count
from flightlake.functions.missing import all_not_null, known, nan_to_null
from flightlake.operators.sizing import broadcast_if_small, union_all
from flightlake.schemas import FLIGHT_COLUMNS, FLIGHT_KEY


def column_profile(rows: DataFrame) -> DataFrame:
    """Profile each column: null count, exact distinct count, numeric min/max/mean and maximum string length.

    A single scan counts each (column, value) pair, and all statistics are derived from those counts.
    """
    stack_args = ", ".join(
        (
            f"{index}, nanvl(double(`{column.name}`), NULL), string(NULL)"
            if isinstance(column.dataType, NumericType)
            else f"{index}, double(NULL), string(`{column.name}`)"
        )
        for index, column in enumerate(rows.schema)
    )
    column_count = len(rows.columns)
    unpivoted = rows.selectExpr(
        f"stack({column_count}, {stack_args}) AS (place, number, text)"
    )
    value_counts = unpivoted.groupBy("place", "number", "text").count()
    zero_counts = rows.sparkSession.range(0, column_count, 1, 1).selectExpr(
        "int(id) AS place", "0L AS count"
    )
    profile = (
        union_all([value_counts, zero_counts])
        .groupBy("place")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(if(number IS NULL AND text IS NULL, count, 0)) AS null_count"),
            expr("count(number) + count(text) AS distinct_values"),
            expr("min(number) AS min_value"),
            expr("max(number) AS max_value"),
            expr(
                "sum(number * count) / sum(if(number IS NULL, NULL, count)) AS mean_value"
            ),
            expr("max(length(text)) AS max_length"),
        )
    )
    return profile.select(
        lit(rows.columns)[col("place")].alias("column_name"), *profile.columns[1:]
    )


def repeated_flight_keys(flights: DataFrame) -> DataFrame:
    """Find duplicate flight keys. ``versions`` is 1 for exact duplicates and higher for conflicting rows.

    Keys are counted first, so full rows are only compared for the few keys that have duplicates.
    """
    duplicate_keys = flights.groupBy(*FLIGHT_KEY).count().filter("count > 1")
    join_keys = broadcast_if_small(
        duplicate_keys.select(*(col(name).alias(f"same_{name}") for name in FLIGHT_KEY))
    )
    duplicate_rows = flights.join(
        join_keys,
        expr(" AND ".join(f"{name} <=> same_{name}" for name in FLIGHT_KEY)),
        "left_semi",
    )
    versions = nan_to_null(duplicate_rows).groupBy(*FLIGHT_COLUMNS).count()
    delay = col("arrival_delay").cast("double")
    return versions.groupBy(*FLIGHT_KEY).agg(
        F.sum("count").alias("row_count"),
        row_count().alias("versions"),
        (F.max(delay) - F.min(delay)).alias("arrival_delay_spread"),
    )


def compute_monthly_control_totals(flights: DataFrame) -> DataFrame:
    """Compute monthly control totals for reconciling a newly registered table with its source."""
    return flights.groupBy("month").agg(
        row_count().alias("row_count"),
        cancelled_sum().alias("total_cancelled"),
        F.sum(known("distance")).alias("total_distance"),
    )


def layer_reconciliation(
    bronze: DataFrame, daily: DataFrame, monthly: DataFrame, gold: DataFrame
) -> DataFrame:
    """Reconcile monthly flight counts across layers.

    Also counts gold rows added by duplicate lookup keys and gold rows missing an airline or airport name.
    """
    has_names = all_not_null(
        "airline_name", "origin_airport_name", "destination_airport_name"
    )
    layer_counts = union_all(
        [
            bronze.selectExpr("month", "1L AS bronze_rows"),
            daily.selectExpr("month", "total_flights AS daily_total"),
            monthly.selectExpr("month", "total_flights AS monthly_total"),
            gold.select(
                "month",
                expr("1L AS gold_rows"),
                (~has_names).cast("bigint").alias("gold_unnamed"),
            ),
        ]
    )
    totals = layer_counts.groupBy("month").agg(
        *(expr(f"nvl(sum({name}), 0) AS {name}") for name in layer_counts.columns[1:])
    )
    return totals.selectExpr(
        "* EXCEPT (gold_unnamed)",
        "gold_rows - bronze_rows AS gold_surplus",
        "gold_unnamed",
        "daily_total = bronze_rows AND monthly_total = bronze_rows AND gold_rows = bronze_rows AS balanced",
    )
