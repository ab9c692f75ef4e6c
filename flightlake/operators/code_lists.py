"""Compare two versions of the airline and airport lookup tables and measure the impact on flights."""

from functools import reduce
from operator import mul
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from flightlake.functions.missing import nan_to_null
from flightlake.operators.sizing import union_all

CODE_KEYS = ["list_name", "iata_code"]

_LOOKUP_BY_COLUMN = {
    "airline": "airlines",
    "origin_airport": "airports",
    "destination_airport": "airports",
}


class LookupVersion(NamedTuple):
    airlines: DataFrame
    airports: DataFrame


def compare_lookup_versions(old: LookupVersion, new: LookupVersion) -> DataFrame:
    """Return the ``change`` type and row counts (``old_listings``, ``new_listings``) per lookup and code.

    ``change`` is null when the code's rows are identical in both versions.
    """
    change_sql = """CASE WHEN sum(old) = 0 THEN 'added' WHEN sum(new) = 0 THEN 'removed'
                     WHEN bool_or(old != new) THEN 'changed' END AS change"""
    diffs = []
    for lookup_name, old_lookup, new_lookup in zip(
        LookupVersion._fields, old, new, strict=True
    ):
        combined = union_all(
            [
                old_lookup.selectExpr("*", "true AS was"),
                new_lookup.select(*old_lookup.columns),
            ]
        )
        count_exprs = F.expr("count(was) AS old"), F.expr(
            "count_if(was IS NULL) AS new"
        )
        row_counts = (
            nan_to_null(combined).groupBy(*old_lookup.columns).agg(*count_exprs)
        )
        aggregates = (
            F.expr(change_sql),
            F.expr("sum(old) AS old_listings"),
            F.expr("sum(new) AS new_listings"),
        )
        diffs.append(
            row_counts.groupBy(lit(lookup_name).alias("list_name"), "iata_code").agg(
                *aggregates
            )
        )
    return union_all(diffs)


def explode_flight_codes() -> Column:
    """Explode a flight into one `CODE_KEYS` row per code. An airport used as origin and destination appears once."""
    structs = ", ".join(
        f"struct('{name}' AS list_name, {column} AS iata_code)"
        for column, name in _LOOKUP_BY_COLUMN.items()
    )
    return F.expr(f"inline(array_distinct(array({structs})))")


def build_change_log(flights: DataFrame, lookup_diff: DataFrame) -> DataFrame:
    """Count affected flights and before/after gold rows for each changed code from `compare_lookup_versions`.

    Flights are pre-aggregated by airline and route. Gold row counts are then derived from the number of
    lookup rows per code, which avoids joining individual flights.
    """
    route_counts = flights.groupBy(*_LOOKUP_BY_COLUMN).count()
    for column, lookup_name in _LOOKUP_BY_COLUMN.items():
        count_exprs = [
            f"{version}_listings AS {version}_{column}" for version in ("old", "new")
        ]
        lookup_counts = lookup_diff.filter(col("list_name") == lookup_name).selectExpr(
            f"iata_code AS {column}", *count_exprs
        )
        route_counts = route_counts.join(lookup_counts, column, "left")

    def count_gold_rows(version: str) -> Column:
        return F.sum(
            reduce(
                mul,
                (
                    greatest(f"{version}_{column}", lit(1))
                    for column in _LOOKUP_BY_COLUMN
                ),
                col("count"),
            )
        )

    aggregates = {
        "flights_affected": F.sum("count"),
        "gold_rows_before": count_gold_rows("old"),
        "gold_rows_after": count_gold_rows("new"),
    }
    impact = (
        route_counts.select("*", explode_flight_codes())
        .groupBy(CODE_KEYS)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    return (
        lookup_diff.filter("change IS NOT NULL")
        .join(impact, CODE_KEYS, "left")
        .fillna(0, list(aggregates))
    )
