"""Running totals and consecutive row numbers that avoid a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id, struct

from flightlake.functions.measures import row_count
from flightlake.operators.sizing import broadcast_if_small
from flightlake.scratch import checkpoint

LINES_PER_BLOCK = 250_000


def _compute_partition_offsets(df: DataFrame, amount: Column) -> list[int]:
    """Return one offset per ``_part`` value: the sum of ``amount`` over all preceding partitions."""
    subtotals = dict(df.groupBy("_part").agg(F.sum(amount)).collect())
    return list(
        accumulate(
            (
                subtotals.get(part_id) or 0
                for part_id in range(max(subtotals, default=0))
            ),
            initial=0,
        )
    )


def _lookup_by_partition(values: list[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})[_part]")


def with_running_total(
    df: DataFrame, order_by: Sequence[str], amount: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the inclusive running total of the integer ``amount``. ``order_by`` must be a unique key.

    Rows are range-partitioned, and each partition's running total is offset by the sum of the preceding partitions.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_part", spark_partition_id())
    )
    running_window = (
        Window.partitionBy("_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = _compute_partition_offsets(partitioned, amount)
    # Hash partitioning would assign several ranges to one task and leave other tasks idle.
    repartitioned = partitioned.repartitionById(len(offsets), "_part")
    return repartitioned.withColumn(
        output_col, _lookup_by_partition(offsets) + F.sum(amount).over(running_window)
    ).drop("_part")


def with_row_numbers(df: DataFrame, output_col: str) -> DataFrame:
    """Add consecutive row numbers starting at 1, in arbitrary order and without shuffling ``df``."""
    # The low 33 bits of the generated ID are the row index within a partition. Checkpointing keeps them stable.
    row_index = expr("monotonically_increasing_id() & (shiftleft(1L, 33) - 1)")
    indexed = checkpoint(
        df.withColumns({"_part": spark_partition_id(), "_place": row_index})
    )
    row_number = (
        _lookup_by_partition(_compute_partition_offsets(indexed, lit(1)))
        + col("_place")
        + 1
    )
    return indexed.select(row_number.alias(output_col), *df.columns)


def with_row_numbers_in_file_order(
    records: DataFrame,
    output_col: str,
    limit: int | None = None,
    lines_per_block: int = LINES_PER_BLOCK,
) -> DataFrame:
    """Add consecutive row numbers starting at 1, ordered by ``file_name`` and then ``line_no``.

    Files are split into blocks of lines. Each block is offset by the row count of the preceding
    blocks, so sorting is per block regardless of file size. With ``limit``, only the first
    records are kept, and later blocks are filtered out before they are parsed or shuffled.
    """
    block_keys = ["file_name", "_block"]
    with_blocks = records.withColumn("_block", expr(f"line_no DIV {lines_per_block}"))
    block_sizes = with_blocks.groupBy(*block_keys).agg(row_count().alias("_size"))
    end_offsets = with_running_total(block_sizes, block_keys, col("_size"), "_end")
    start_offsets = end_offsets.selectExpr(*block_keys, "_end - _size AS _before")
    if limit is not None:
        start_offsets = start_offsets.filter(col("_before") < limit)
        last_file, last_block = start_offsets.agg(F.max(struct(*block_keys))).first()[
            0
        ] or (None, None)
        in_last_file = (col("file_name") == last_file) & (col("_block") <= last_block)
        with_blocks = with_blocks.filter((col("file_name") < last_file) | in_last_file)
    block_row_number = F.row_number().over(
        Window.partitionBy(*block_keys).orderBy("line_no")
    )
    numbered = with_blocks.join(broadcast_if_small(start_offsets), block_keys).select(
        (col("_before") + block_row_number).alias(output_col), *records.columns
    )
    return numbered if limit is None else numbered.filter(col(output_col) <= limit)
