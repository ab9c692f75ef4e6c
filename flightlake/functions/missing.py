"""Null and NaN handling. Spark orders NaN above all other numbers, but this project treats it as missing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def _nan_to_null_sql(name: str) -> str:
    return f"nanvl(`{name}`, NULL)"


def known(name: str) -> Column:
    """Return the floating-point column ``name`` with NaN replaced by null."""
    return expr(_nan_to_null_sql(name))


def is_not_missing(name: str) -> Column:
    """Check that ``name`` is neither null nor NaN, in a form that allows predicate pushdown of the null check."""
    return expr(f"`{name}` IS NOT NULL AND NOT isnan(`{name}`)")


def all_not_null(*names: str) -> Column:
    """Check that all the given columns are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in names))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.selectExpr(
        *(
            (
                f"{_nan_to_null_sql(name)} AS `{name}`"
                if dtype in ("float", "double")
                else f"`{name}`"
            )
            for name, dtype in df.dtypes
        )
    )
