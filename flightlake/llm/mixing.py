"""Mix data sources to target weights using systematic sampling."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from flightlake.llm.rows import KEY_COLUMNS, wrap_with_key, unwrap_rows, add_row_numbers
from flightlake.llm.text import word_count
from flightlake.operators.numbering import with_running_total
from flightlake.operators.sizing import broadcast_if_small
from flightlake.scratch import checkpoint

# Expected copies are summed as integer multiples of 1 / _FIXED_POINT_SCALE, so sums do not depend on partitioning.
_FIXED_POINT_SCALE = 1 << 24
# The report expands each group of duplicate rows in blocks of this size to distribute it across tasks.
_RANKS_PER_BLOCK = 1 << 16


def _join_by_source(
    df: DataFrame, per_source_df: DataFrame, how: str = "inner"
) -> DataFrame:
    lookup_df = per_source_df.withColumnRenamed("source", "same_source")
    return df.join(lookup_df, col("source").eqNullSafe(col("same_source")), how).drop(
        "same_source"
    )


def _assign_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy("source").agg(
            F.sum("weight").cast("double").alias("weight")
        )
        return _join_by_source(sources, source_weights, "left").fillna(0.0, ["weight"])
    ranked = with_running_total(
        sources.withColumn("unnamed", isnull("source")),
        ["unnamed", "source"],
        lit(1),
        "rank",
    )
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        *sources.columns,
        lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def _allocate_targets(
    sources: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess until no source exceeds its cap."""
    cap = col("source_size") * max_epochs
    weight = greatest("weight", lit(0.0))
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_budget = F.sum("source_size") * volume - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        n_capped, next_words_per_weight = sources.agg(
            count_if(is_capped),
            try_divide(remaining_budget, F.sum(when(~is_capped, weight))),
        ).first()
        if next_words_per_weight is None or n_capped <= prev_n_capped:
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = next_words_per_weight
        prev_n_capped = n_capped


def _copies(row_number: Column) -> Column:
    """Count the integers that the running total of expected copies crosses at ``row_number`` in a duplicate group."""
    end = col("start") + row_number * col("expected")
    fraction_bits = _FIXED_POINT_SCALE.bit_length() - 1
    return shiftright(end, fraction_bits) - shiftright(
        end - col("expected"), fraction_bits
    )


@dataclass(frozen=True)
class Mixture:
    """The number of times each document is sampled, as computed by `sample_mixture`."""

    docs: DataFrame
    draws: DataFrame

    def report(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``source``, ``size``, ``source_size``, source ``target`` and ``copies``."""
        n_partitions = int(
            self.draws.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        exploded = (
            self.draws.selectExpr(
                "*", f"explode(sequence(1, rows, {_RANKS_PER_BLOCK})) AS block"
            )
            .repartition(n_partitions, *KEY_COLUMNS, "block")
            .selectExpr(
                "*",
                f"explode(sequence(block, least(block + {_RANKS_PER_BLOCK - 1}, rows))) AS turn",
            )
        )
        return exploded.select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            _copies(col("turn")).alias("copies"),
        )

    def documents(self) -> DataFrame:
        """Return the input rows, each repeated as many times as it was sampled."""
        numbered_docs = add_row_numbers(
            wrap_with_key(self.docs, "source", "text"), self.draws.filter("rows > 1")
        )
        sampling_plan = self.draws.select(*KEY_COLUMNS, "start", "expected")
        docs_with_copies = numbered_docs.join(sampling_plan, KEY_COLUMNS).withColumn(
            "copies", _copies(col("turn"))
        )
        return unwrap_rows(
            docs_with_copies.select(
                "row", explode(array_repeat(lit(0), col("copies").cast("int")))
            )
        )


def sample_mixture(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    volume: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> Mixture:
    """Compute how many times to sample each document so that every ``source`` contributes its share of words.

    ``weights`` is either a table of ``source`` and ``weight``, where missing sources get weight 0, or a list
    assigned round-robin to the sources sorted by name, nulls last. The total budget is ``volume`` times
    the corpus word count, and each source is capped at ``max_epochs`` times its own word count.

    A document's expected number of copies is ``target / source_size``. These values are accumulated per source
    from one random offset, and a document is sampled once for each integer the running total crosses, so its
    count is within one of the expected value. Documents are sorted by size, so a source misses its target by
    less than its largest document. Running totals are computed per range to distribute large sources across tasks.

    Null is treated as its own source. Null or empty text has size 0, and sources with no words are not sampled.
    Ties in size are broken by a hash of ``seed`` and the row, so results are deterministic. Duplicate rows and
    null IDs are sampled like any other rows. Other columns pass through regardless of name, and empty input
    returns an empty mixture.
    """
    doc_sizes = wrap_with_key(docs, "source", "text").select(
        *KEY_COLUMNS,
        "row.doc_id",
        "row.source",
        word_count(col("row.text")).alias("size"),
    )
    groups = checkpoint(
        doc_sizes.groupBy(doc_sizes.columns).agg(count("*").alias("rows"))
    )
    source_sizes = groups.groupBy("source").agg(
        F.sum(col("size") * col("rows")).alias("source_size")
    )
    sources = _allocate_targets(
        checkpoint(_assign_weights(source_sizes, weights)),
        float(volume),
        float(max_epochs),
    )
    expected_copies = coalesce(
        F.round(try_divide("target", "source_size") * _FIXED_POINT_SCALE).cast("long"),
        lit(0),
    )
    groups_with_rates = _join_by_source(
        groups, broadcast_if_small(sources.withColumn("expected", expected_copies))
    )

    expected_group_copies = col("rows") * col("expected")
    hashed_groups = groups_with_rates.withColumn(
        "draw", xxhash64(lit(seed), *KEY_COLUMNS)
    )
    running_totals = with_running_total(
        hashed_groups,
        ["source", "size", "draw", *KEY_COLUMNS],
        expected_group_copies,
        "total",
    )
    group_offsets = checkpoint(
        running_totals.withColumn("before", col("total") - expected_group_copies)
    )
    source_offsets = broadcast_if_small(
        group_offsets.groupBy("source").agg(F.min("before").alias("origin"))
    )
    start = (
        col("before")
        - col("origin")
        + pmod(xxhash64(lit(seed), "source"), lit(_FIXED_POINT_SCALE))
    )
    return Mixture(
        docs, _join_by_source(group_offsets, source_offsets).withColumn("start", start)
    )
