"""Tokenize documents and pack them into training sequences using bounded-space online best-fit bin packing."""

import math
import os
import threading
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from flightlake.llm.text import iter_chunks, to_utf8_bytes
from flightlake.llm.word_cache import WordCache

TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_FIELDS = [
    ("doc_id", pa.int64()),
    ("piece", pa.int32()),
    ("start", pa.int64()),
    ("length", pa.int64()),
]
_PIECE_SCHEMA = pa.schema([*_PIECE_FIELDS, ("ids", pa.binary())])
_PIECE_DDL = "doc_id long, piece int, start long, length long, ids binary"

# Each worker caches token ids for this many words, which takes about 100 MB.
_CACHED_WORDS = 1_700_000
_WORDS_PER_CALL, _SEPARATOR = 1_000, b" ^ "
# Workers outlive the job, so the cache is evicted after this idle timeout to free its memory.
IDLE_SECONDS = 3.0
_idle_timers: list[threading.Timer] = []


class _Encoder:
    """Encodes texts as token ids packed into bytes."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.separator_ids = self._ids(_SEPARATOR)
        self.known = WordCache(_CACHED_WORDS)

    def whole(self, texts: pa.Array) -> list[bytes]:
        return [self._ids(text).tobytes() for text in to_utf8_bytes(texts)]

    def by_word(self, texts: pa.Array) -> list[bytes]:
        """Encode ``texts`` word by word, looking up each distinct word once and tokenizing only cache misses."""
        # Unlike a cast, a view skips UTF-8 validation, so invalid bytes pass through.
        words = pc.ascii_split_whitespace(
            texts.cast(pa.large_binary()).fill_null(b"").view(pa.large_string())
        )
        dict_encoded = words.values.view(pa.large_binary()).dictionary_encode()
        ids = self.known.get(dict_encoded.dictionary, self._in_calls).take(
            dict_encoded.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), pa.scalar(b"", ids.type)
        ).to_pylist()

    def _in_calls(self, words: list[bytes]) -> list[bytes]:
        starts = range(0, len(words), _WORDS_PER_CALL)
        return [
            ids
            for start in starts
            for ids in self._each(words[start : start + _WORDS_PER_CALL])
        ]

    def _each(self, words: list[bytes]) -> list[bytes]:
        """Tokenize the joined words in one call and split the ids on the separator token.

        This costs half as much as one call per word, which is the fallback if the split is ambiguous,
        such as when a word also produces the separator token.
        """
        ids = self._ids(_SEPARATOR.join(words))
        separator_indices = (
            np.flatnonzero(ids == self.separator_ids).tolist()
            if len(self.separator_ids) == 1
            else []
        )
        if len(separator_indices) != len(words) - 1:
            return [self._ids(word).tobytes() for word in words]
        packed = ids.tobytes()
        itemsize = TOKEN_ID_DTYPE.itemsize
        return [
            packed[(prev + 1) * itemsize : end * itemsize]
            for prev, end in pairwise([-1, *separator_indices, len(ids)])
        ]

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)


def _release_memory() -> None:
    """Return memory freed by this worker's earlier tasks to the operating system."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@lru_cache(maxsize=1)
def _get_encoder(path: str, by_word: bool):
    # A task has one core, so the tokenizer should not start a thread for every core of the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    _release_memory()
    encoder = _Encoder(path)
    probe = pa.array([" Two  spaces,\ta tab and\nthe 2nd line's end. "])
    if by_word and encoder.by_word(probe) != encoder.whole(probe):
        raise ValueError(
            f"{path} does not drop white space, so it cannot be applied word by word."
        )
    return encoder.by_word if by_word else encoder.whole


def _evict_encoder() -> None:
    _get_encoder.cache_clear()
    _release_memory()


@contextmanager
def _lease_encoder(path: str, by_word: bool):
    """Yield the worker's cached encoder, then evict it unless another task requests it within `IDLE_SECONDS`."""
    while _idle_timers:
        _idle_timers.pop().cancel()
    try:
        yield _get_encoder(path, by_word)
    finally:
        timer = threading.Timer(IDLE_SECONDS, _evict_encoder)
        timer.daemon = True
        timer.start()
        _idle_timers.append(timer)


def _tokenize_and_split(
    path: str,
    by_word: bool,
    end_id: int,
    capacity: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    eos_bytes = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    itemsize = TOKEN_ID_DTYPE.itemsize
    with _lease_encoder(path, by_word) as encode:
        for chunk in iter_chunks(batches):
            pieces = []
            for doc_id, text_ids in zip(
                chunk["doc_id"].to_pylist(), encode(chunk["text"]), strict=True
            ):
                ids = text_ids + eos_bytes
                for piece_index, start in enumerate(
                    range(0, len(ids) // itemsize, capacity)
                ):
                    piece_bytes = ids[start * itemsize : (start + capacity) * itemsize]
                    pieces.append(
                        (
                            doc_id,
                            piece_index,
                            start,
                            len(piece_bytes) // itemsize,
                            piece_bytes,
                        )
                    )
            yield pa.record_batch(
                [list(column) for column in zip(*pieces, strict=True)],
                schema=_PIECE_SCHEMA,
            )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class OpenBins:
    """Tracks up to ``limit`` open bins. Bit f of the ``spaces`` bitmask is set while a bin has free capacity f."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.spaces = self.open = self.opened = 0
        self.with_space: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the fullest bin that fits it, or in a new bin. Return the bin id and the item's offset."""
        if fit_mask := self.spaces >> length:
            free_capacity = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_capacity)
        else:
            if self.open == self.limit and length < self.capacity:
                self._take(_lowest_set_bit(self.spaces))
            free_capacity, bin_id = self.capacity, self.opened
            self.opened += 1
        if remaining := free_capacity - length:
            self.with_space[remaining].append(bin_id)
            self.spaces |= 1 << remaining
            self.open += 1
        return bin_id, self.capacity - free_capacity

    def _take(self, free_capacity: int) -> int:
        bin_id = self.with_space[free_capacity].pop()
        if not self.with_space[free_capacity]:
            self.spaces ^= 1 << free_capacity
        self.open -= 1
        return bin_id


def _assign_pieces_to_bins(
    capacity: int, open_bins: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_shard = bins = None
    for batch in batches:
        assignments = np.empty((2, batch.num_rows), np.int64)
        for row, (shard, length) in enumerate(
            zip(*batch.select(["shard", "length"]).to_pydict().values())
        ):
            if shard != current_shard:
                current_shard = shard
                bins = OpenBins(capacity, open_bins)
            bin_id, offset = bins.place(length)
            assignments[:, row] = shard << 32 | bin_id, offset
        yield pa.record_batch(
            [*batch.select(_PIECE_SCHEMA.names).columns, *assignments],
            [*_PIECE_SCHEMA.names, "sequence_id", "offset"],
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    open_bins: int = 1024,
    docs_per_shard: int = 4096,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack it into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, into full-length pieces and a remainder. Returns one row
    per piece: ``doc_id``, ``piece``, its ``start`` in the document, its ``length``, its token ``ids`` as
    little-endian uint32 values, and its ``sequence_id`` and ``offset``.

    Pieces are hash-partitioned into shards, and each shard is packed with at most ``open_bins`` open sequences.
    A shard is sorted in runs of about that many pieces, longest first, so that short pieces arrive while
    the sequences they fit are still open. This takes one shuffle, and the result does not depend on the input
    partitioning.

    ``tokenizer_path`` must be a `tokenizers` file that every executor can read. Set ``by_word`` if the tokenizer
    drops whitespace: the ids are the same, but common words are tokenized once and cached.

    A null or empty text produces only ``end_id``. Null ids and duplicate rows are packed like any others. Pieces
    of equal length are ordered by ``doc_id``. Other columns are ignored, and empty input produces no pieces.
    """
    if min(capacity, open_bins, docs_per_shard) < 1:
        raise ValueError("capacity, open_bins and docs_per_shard must be positive.")
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), col("text").alias("text")
    )
    num_docs = max(texts.count(), 1)
    num_shards = math.ceil(num_docs / docs_per_shard)
    num_runs = num_shards * math.ceil(num_docs / num_shards / open_bins)
    return (
        texts.mapInArrow(
            partial(_tokenize_and_split, tokenizer_path, by_word, end_id, capacity),
            _PIECE_DDL,
        )
        .withColumn("draw", xxhash64("doc_id", "piece", "ids"))
        .withColumn("shard", pmod("draw", lit(num_shards)).cast("int"))
        .repartitionById(
            min(
                num_shards,
                int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            ),
            "shard",
        )
        .sortWithinPartitions(
            "shard",
            pmod("draw", lit(num_runs)),
            desc("length"),
            "doc_id",
            "piece",
            "draw",
        )
        .mapInArrow(
            partial(_assign_pieces_to_bins, capacity, open_bins),
            f"{_PIECE_DDL}, sequence_id long, offset long",
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output into one row per sequence: concatenated ``ids``, ``doc_ids``, ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return pieces.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )
