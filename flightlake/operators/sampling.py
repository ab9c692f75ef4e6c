"""Exact-size uniform sampling, determined by the data and the seed and independent of partitioning.

Every row, including each duplicate, gets a pseudo-random sample key, and the smallest keys are selected. A hash of
a row's content gives a uniform value from which the minimum key of its copies is derived. Most rows can
therefore be filtered out during the scan, and only the remaining candidates are shuffled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expm1, expr, lit, log1p, when

from flightlake.operators.numbering import with_running_total
from flightlake.operators.sizing import broadcast_if_small, measure
from flightlake.scratch import checkpoint

_FINGERPRINT_COLUMNS = ["_high", "_low"]
_COPIES_PER_BLOCK = 65_536
_EXPECTED_SAMPLE_HITS = 40


def exact_sample(df: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample ``size`` rows without replacement, or all if there are fewer. Duplicates are treated as separate rows."""
    return exact_samples(df, [size], seed)[size]


def exact_samples(
    df: DataFrame, sizes: Sequence[int], seed: int = 0, row_total: int | None = None
) -> dict[int, DataFrame]:
    """Return an `exact_sample` per size from a single draw. Smaller samples are subsets of larger ones.

    Pass ``row_total``, if known, to avoid counting ``df``.
    """
    row_total = df.count() if row_total is None else row_total
    samples = dict.fromkeys(sizes, df)
    partial_sizes = [size for size in samples if size < row_total]
    if not partial_sizes:
        return samples

    # Oversample by six standard deviations so that a retry is extremely unlikely.
    max_size = max(partial_sizes)
    cutoff = (max_size + 6 * math.sqrt(max_size) + 20) / row_total
    while (
        candidates := measure(_draw_sample_keys_below(df, cutoff, seed))
    ).row_count < max_size and cutoff < 1:
        cutoff *= 2
    ranked = with_running_total(
        candidates.rows, ["_ticket", *_FINGERPRINT_COLUMNS, "_copy"], lit(1), "_place"
    )
    return samples | {
        size: ranked.filter(col("_place") <= size).select(*df.columns)
        for size in partial_sizes
    }


def _uniform(seed: int, copy_expr: str) -> Column:
    return expr(
        f"shiftrightunsigned(xxhash64({seed:d}L, _high, _low, {copy_expr}), 11) / pow(2, 53)"
    )


def select_candidate_rows(df: DataFrame, cutoff: float, seed: int) -> DataFrame:
    """Return all copies of the rows that may have a sample key below ``cutoff``.

    A row with n copies can only qualify if its uniform value is below ``n * cutoff``. Rows with too many copies to
    be filtered this way are detected by a small pilot sample, which misses such a row with probability below 1e-15.
    """
    # The hash skips nulls, so without the null flags (null, 1) and (1, null) would collide.
    hash_inputs = ", ".join(f"`{name}`, `{name}` IS NULL" for name in df.columns)
    hashed = df.selectExpr(
        "*",
        f"xxhash64(1, {hash_inputs}) AS _high",
        f"xxhash64(2, {hash_inputs}) AS _low",
    )
    copy_threshold = math.sqrt(_EXPECTED_SAMPLE_HITS / cutoff)
    pilot_counts = (
        hashed.sample(min(_EXPECTED_SAMPLE_HITS / copy_threshold, 1.0), seed)
        .groupBy(*_FINGERPRINT_COLUMNS)
        .count()
    )
    heavy_hitters = broadcast_if_small(
        pilot_counts.filter("count > 1").selectExpr(
            *_FINGERPRINT_COLUMNS, "true AS _frequent"
        )
    )
    is_candidate = _uniform(seed, "1L") < copy_threshold * cutoff
    return (
        hashed.join(heavy_hitters, _FINGERPRINT_COLUMNS, "left")
        .filter(is_candidate | col("_frequent"))
        .drop("_frequent")
    )


def _draw_sample_keys_below(df: DataFrame, cutoff: float, seed: int) -> DataFrame:
    """Assign sample keys and keep the rows whose key is below ``cutoff``.

    The first of a row's n copies gets the minimum of n uniform values, and the others get uniform keys above it.
    """
    copy_counts = (
        select_candidate_rows(df, cutoff, seed)
        .groupBy(*_FINGERPRINT_COLUMNS, *df.columns)
        .agg(count("*").alias("_copies"))
    )
    min_key = -expm1(log1p(-_uniform(seed, "1L")) / col("_copies"))
    sample_key = when(col("_copy") == 1, min_key).otherwise(
        min_key + (1 - min_key) * _uniform(seed, "_copy")
    )
    return (
        _explode_copies(checkpoint(copy_counts))
        .withColumn("_ticket", sample_key)
        .filter(col("_ticket") < cutoff)
    )


def _explode_copies(counts: DataFrame) -> DataFrame:
    """Explode to one row per fingerprint and ``_copy`` number, splitting heavily duplicated rows across tasks."""
    small_groups = counts.filter(col("_copies") <= _COPIES_PER_BLOCK).withColumn(
        "_first", expr("1L")
    )
    large_groups = (
        counts.filter(col("_copies") > _COPIES_PER_BLOCK)
        .withColumn(
            "_first", expr(f"explode(sequence(1L, _copies, {_COPIES_PER_BLOCK}L))")
        )
        .repartition(counts.sparkSession.sparkContext.defaultParallelism, "_first")
    )
    explode_expr = f"explode(sequence(_first, least(_copies, _first + {_COPIES_PER_BLOCK - 1}))) AS _copy"
    return small_groups.union(large_groups).selectExpr("*", explode_expr)
