"""Word tokenization for Spark columns, and Arrow text helpers for Python workers."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, size

# ASCII whitespace for use in a regex character class. ``bytes.split`` splits on the same characters.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

CHUNK_BYTES = 2 << 20
# Both the JVM and its Python workers retain the memory allocated for their largest batch.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 2 * CHUNK_BYTES}


def words(text: Column) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return size(words(text)).cast("long")


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` of ``column`` to bound task memory."""
    for batch in batches:
        if batch.num_rows:
            end_offsets = np.cumsum(
                pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
            )
            split_indices = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
            for start, end in pairwise([0, *split_indices.tolist(), batch.num_rows]):
                yield batch.slice(start, end - start)
