"""Helpers to isolate input columns from an operator's working columns and to identify rows across shuffles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from flightlake.operators.numbering import with_running_total
from flightlake.operators.sizing import broadcast_if_small, measure
from flightlake.scratch import checkpoint

KEY_COLUMNS = ["id", "digest"]
NULL_ID = 2**63 - 1


def wrap_rows(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Select ``working_columns`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    return df.select(
        *(value.alias(name) for name, value in working_columns.items()),
        struct("*").alias("row")
    )


def unwrap_rows(
    wrapped: DataFrame, *names: str, **computed_columns: Column
) -> DataFrame:
    """Restore the columns nested by `wrap_rows` and append the results, which replace columns of the same name."""
    results = {name: col(name) for name in names} | computed_columns
    input_columns = [
        (
            results.pop(name.lower()).alias(name.lower())
            if name.lower() in results
            else col("row")[name].alias(name)
        )
        for name in wrapped.schema["row"].dataType.names
    ]
    return wrapped.select(
        *input_columns, *(value.alias(name) for name, value in results.items())
    )


def wrap_with_key(docs: DataFrame, *content_columns: str) -> DataFrame:
    """Wrap documents with non-null `KEY_COLUMNS` that match only if id and ``content_columns`` are equal.

    The key depends only on column values, so it is stable across task retries. It sorts by
    ``doc_id``, nulls last.
    """
    columns = [col(name) for name in ("doc_id", *content_columns)]
    digest = xxhash64(*columns, *(column.isNull() for column in columns))
    return wrap_rows(
        docs, id=coalesce(col("doc_id").cast("long"), lit(NULL_ID)), digest=digest
    )


def _tiebreak_hash() -> Column:
    """Return a hash that deterministically orders `wrap_with_key` rows with the same key."""
    return xxhash64(col("row").dropFields("text").cast("string"))


def deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep one `wrap_with_key` row per key. Each task deduplicates locally before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*KEY_COLUMNS).orderBy(_tiebreak_hash())
    )
    return df.withColumn("turn", row_number).filter("turn = 1").drop("turn")


def add_row_numbers(df: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Add ``turn``, a 1-based row number per `wrap_with_key` key, in an order determined by the other columns.

    ``duplicate_keys`` lists every key with multiple rows. Only those rows are sorted, and range partitions
    can split a key, so even a heavily skewed key is distributed across tasks.
    """
    sized_keys = measure(duplicate_keys.select(KEY_COLUMNS))
    if not sized_keys.row_count:
        return df.withColumn("turn", lit(1))
    unique_rows = df.join(sized_keys.join_side(), KEY_COLUMNS, "left_anti").withColumn(
        "turn", lit(1)
    )
    tiebreakers = {"others": _tiebreak_hash(), "serial": monotonically_increasing_id()}
    # Checkpoint so the generated id that distinguishes identical rows is stable across task retries.
    duplicates = checkpoint(
        df.join(sized_keys.join_side(), KEY_COLUMNS, "left_semi").withColumns(
            tiebreakers
        )
    )
    numbered = with_running_total(
        duplicates, [*KEY_COLUMNS, *tiebreakers], lit(1), "place"
    )
    key_offsets = broadcast_if_small(
        numbered.groupBy(KEY_COLUMNS).agg(F.min("place").alias("origin"))
    )
    return unique_rows.unionByName(
        numbered.join(key_offsets, KEY_COLUMNS).selectExpr(
            *df.columns, "place - origin + 1 AS turn"
        )
    )
