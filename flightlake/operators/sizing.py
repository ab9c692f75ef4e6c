"""DataFrame size estimation and size-based join strategies."""

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr

from flightlake.scratch import checkpoint

BROADCAST_LIMIT_SETTING = "spark.flightlake.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = str(64 * 1024 * 1024)

# The Bloom filter is a table of 64-bit masks. Each key sets a few bits in one mask.
_KEYS_PER_MASK = 4
_BITS_PER_KEY = 4
_MASK_ROW_BYTES = 32


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, _DEFAULT_BROADCAST_LIMIT)
    )


class SizedDataFrame(NamedTuple):
    """A checkpointed DataFrame with its row count and estimated in-memory size."""

    rows: DataFrame
    row_count: int
    size_in_bytes: int

    def join_side(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it fits the limit. Otherwise Spark plans a shuffle join."""
        return (
            broadcast(self.rows)
            if self.size_in_bytes <= _get_broadcast_limit(self.rows)
            else self.rows
        )


def estimate_size(df: DataFrame, counting: str = "true") -> SizedDataFrame:
    """Estimate the size of an already checkpointed or staged DataFrame, and count the rows matching ``counting``."""
    size_exprs = [str(16 * len(df.columns))]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length(`{name}`), 0)")
        elif dtype.startswith(("array", "map", "struct")):
            size_exprs.append(f"coalesce(4L * octet_length(to_json(`{name}`)), 0)")
    totals = df.selectExpr(
        f"count_if({counting})", f"nvl(sum({' + '.join(size_exprs)}), 0)"
    )
    return SizedDataFrame(df, *totals.collect()[0])


def measure(df: DataFrame, counting: str = "true") -> SizedDataFrame:
    """Checkpoint ``df`` and run `estimate_size` on the result."""
    return estimate_size(checkpoint(df), counting)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint an aggregate for a join back to its source table, adding a broadcast hint if it is small enough.

    Spark estimates an aggregate to be about as large as its input, so it would shuffle the whole
    table before detecting that the other side is small. Measuring first avoids that shuffle.
    """
    return measure(df).join_side()


def anti_join_keys(df: DataFrame, keys: SizedDataFrame) -> tuple[DataFrame, DataFrame]:
    """Anti-join ``df`` with ``keys``, returning the unmatched rows in two parts: unshuffled and shuffled.

    If the keys are too large to broadcast, a Bloom filter of them is broadcast instead. Only possible matches
    are shuffled for the exact anti-join. The key columns must have the same types on both sides.
    """
    key_columns = keys.rows.columns
    broadcast_limit = _get_broadcast_limit(df)
    if keys.size_in_bytes <= broadcast_limit:
        return df.join(broadcast(keys.rows), key_columns, "left_anti"), df.limit(0)
    num_slots = max(
        min(keys.row_count // _KEYS_PER_MASK, broadcast_limit // _MASK_ROW_BYTES), 1
    )
    key_sql = ", ".join(f"`{name}`" for name in key_columns)
    slot = expr(f"pmod(xxhash64({key_sql}), {num_slots}) AS _slot")
    bits = expr(
        " | ".join(
            f"shiftleft(1L, shiftright(hash({key_sql}), {6 * n}) & 63)"
            for n in range(_BITS_PER_KEY)
        )
    )
    bloom_filter = checkpoint(keys.rows.groupBy(slot).agg(bit_or(bits).alias("_mask")))
    probed = df.select("*", slot, bits.alias("_bits")).join(
        broadcast(bloom_filter), "_slot", "left"
    )
    might_match = expr("(nvl(_mask, 0) & _bits) = _bits")
    unmatched, candidates = (
        probed.filter(condition).drop("_slot", "_bits", "_mask")
        for condition in (~might_match, might_match)
    )
    return unmatched, candidates.join(keys.rows, key_columns, "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
