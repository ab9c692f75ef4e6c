"""Per-worker cache of tokenized words, stored in flat arrays for vectorized lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Longer words rarely repeat, so caching them would take space from words that do.
_LONGEST_WORD_BYTES = 32
# Capacity reserved per word. With two 8-byte offsets and 4-byte slots, this totals 60 bytes.
_WORD_BYTES, _ID_BYTES, _SLOTS = 12, 20, 3


class _StringBuffer:
    """A fixed-capacity buffer for up to ``limit`` byte strings totalling at most ``size`` bytes."""

    def __init__(self, limit: int, size: int):
        self.offsets = np.zeros(limit + 1, np.int64)
        self.data = np.empty(size, np.uint8)
        self.count = 0

    def room_for(self, lengths: np.ndarray) -> int:
        """Return how many strings with these ``lengths``, taken in order, fit in the remaining capacity."""
        max_by_size = np.searchsorted(
            np.cumsum(lengths), len(self.data) - self.offsets[self.count], "right"
        )
        return min(int(max_by_size), len(self.offsets) - 1 - self.count)

    def extend(self, strings: np.ndarray, lengths: np.ndarray) -> None:
        start = self.offsets[self.count]
        joined = np.frombuffer(b"".join(strings), np.uint8)
        self.data[start : start + len(joined)] = joined
        self.offsets[self.count + 1 : self.count + 1 + len(strings)] = (
            start + np.cumsum(lengths)
        )
        self.count += len(strings)

    def take(self, indices: pa.Array) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), self.count, buffers).take(
            indices
        )


class WordCache:
    """A cache of packed token ids for up to ``limit`` words, cleared when full to adapt to a changing vocabulary.

    Each word hashes to a slot holding the buffer index of the last word stored there. Lookups compare that word
    byte by byte, so a hash collision causes a cache miss but never returns the wrong ids.
    """

    def __init__(self, limit: int):
        self.slots = np.full(_SLOTS * limit, -1, np.int32)
        self.words = _StringBuffer(limit, _WORD_BYTES * limit)
        self.ids = _StringBuffer(limit, _ID_BYTES * limit)

    def get(
        self, words: pa.Array, tokenize: Callable[[list[bytes]], list[bytes]]
    ) -> pa.Array:
        """Return the token ids for each of the distinct ``words``, passing only cache misses to ``tokenize``."""
        word_array = words.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(hash, word_array), np.int64, len(word_array)) % len(
            self.slots
        )
        indices = self.slots[slots]
        cached_indices = pa.array(indices, mask=indices < 0)
        is_miss = (
            pc.not_equal(self.words.take(cached_indices), words)
            .fill_null(True)
            .to_numpy(zero_copy_only=False)
        )
        new_ids = np.array(tokenize(word_array[is_miss].tolist()), object)
        ids = pc.replace_with_mask(
            self.ids.take(cached_indices),
            pa.array(is_miss),
            pa.array(new_ids, pa.large_binary()),
        )
        self._remember(slots[is_miss], word_array[is_miss], new_ids)
        return ids

    def _remember(self, slots: np.ndarray, words: np.ndarray, ids: np.ndarray) -> None:
        word_bytes, id_bytes = (
            np.fromiter(map(len, strings), np.int64, len(strings))
            for strings in (words, ids)
        )
        cacheable = np.flatnonzero(word_bytes <= _LONGEST_WORD_BYTES)

        def count_insertable() -> int:
            return min(
                self.words.room_for(word_bytes[cacheable]),
                self.ids.room_for(id_bytes[cacheable]),
            )

        if count_insertable() < len(cacheable):
            self.slots.fill(-1)
            self.words.count = self.ids.count = 0
            cacheable = cacheable[: count_insertable()]
        self.slots[slots[cacheable]] = self.words.count + np.arange(len(cacheable))
        self.words.extend(words[cacheable], word_bytes[cacheable])
        self.ids.extend(ids[cacheable], id_bytes[cacheable])
