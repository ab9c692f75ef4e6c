"""Data-quality rules. A table's rules are evaluated in a single aggregation and produce one report row each."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame


class Rule(NamedTuple):
    """A data-quality rule. ``violations`` is a SQL aggregate expression that returns the violation count."""

    name: str
    column_name: str
    violations: str


def not_empty() -> Rule:
    return Rule("not_empty", "*", "if(count(*) = 0, 1, 0)")


def row_rule(name: str, column_name: str, condition: str) -> Rule:
    """Build a rule requiring every row to satisfy the SQL ``condition``. A null result counts as a violation."""
    return Rule(name, column_name, f"count_if(({condition}) IS NOT TRUE)")


def keys_filled(*columns: str) -> Rule:
    return row_rule(
        "keys_filled",
        ", ".join(columns),
        " AND ".join(f"{name} IS NOT NULL" for name in columns),
    )


def percent_in_range(column: str) -> Rule:
    return row_rule("percent_in_range", column, f"{column} BETWEEN 0 AND 100")


def evaluate_rules(df: DataFrame, table_name: str, rules: Iterable[Rule]) -> DataFrame:
    """Return one ``(table_name, rule, column_name, violations)`` row per rule, including rules that pass."""
    result_structs = ", ".join(
        f"struct('{rule.name}' AS rule, '{rule.column_name}' AS column_name, bigint({rule.violations}) AS violations)"
        for rule in rules
    )
    totals = df.selectExpr(f"array({result_structs}) AS results")
    return totals.selectExpr(f"'{table_name}' AS table_name", "inline(results)")


def check_unique(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Return a report row counting the non-null values of ``column`` that occur more than once."""
    value_counts = df.filter(f"{column} IS NOT NULL").groupBy(column).count()
    return evaluate_rules(
        value_counts, table_name, [row_rule("unique", column, "count = 1")]
    )
