"""Fuzzy passage matching: find an earlier occurrence of a word 5-gram whose surrounding text is a near duplicate.

A *context* is a row of word hashes centered on the *seed* 5-gram, zero-padded past the ends of the text. A *run*
is a maximal exact match between two texts. An *n-gram* is a sequence of one or more consecutive words.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from flightlake.llm.alignment import SEED_WORDS, hash_ngrams_at

MATCH_FIELDS = (
    "start",
    "end",
    "source_start",
    "source_end",
    "edits",
    "run_start",
    "run_end",
)

_CONTEXTS_PER_BATCH = 256
_PAIRS_PER_BATCH = 1024
_CANDIDATES_PER_BATCH = 1 << 18
# Comparing a context with this many others costs about as much as indexing it.
_MAX_DIRECT_PAIRS = 16
# Above this posting list size, unigrams prune more candidates than bigrams.
_MAX_PAIR_POSTINGS = 63
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SALT = np.uint64(0xC2B2AE3D27D4EB4F)
_ROUNDING_TOLERANCE = 1e-9


def pad_word_hashes(
    word_hashes: np.ndarray, sizes: np.ndarray, margin: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated 32-bit word hashes with ``margin`` zeros around each text, plus text offsets and sizes."""
    lengths = np.full(2 * len(sizes) + 1, margin)
    lengths[1::2] = sizes
    padded = np.zeros(lengths.sum(), np.uint32)
    padded[(np.arange(len(lengths)) % 2 == 1).repeat(lengths)] = np.maximum(
        word_hashes, 1
    )
    return padded, np.cumsum(sizes + margin) - sizes, sizes


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one concatenated array of indices."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def find_group_ranges(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and size of each group of consecutive rows that are equal in all ``columns``."""
    is_group_start = np.ones(len(columns[0]), bool)
    is_group_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_group_start)
    return starts, np.diff(starts, append=len(is_group_start))


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    equal = (left == right) & (left != 0)
    return np.where(equal.all(axis=-1), equal.shape[-1], equal.argmin(axis=-1))


def _best_total_gains(gains: np.ndarray) -> np.ndarray:
    """For each left extension, add its gain to the best gain of any right extension that completes a passage."""
    return gains[:, 0] + np.maximum.accumulate(gains[:, 1, ::-1], axis=1)


def _hash_context_ngrams(
    sides: np.ndarray, seeds: np.ndarray, ngram_size: int, dtype: type = np.uint64
) -> np.ndarray:
    """For each word on either side of a seed, hash the seed, the side and the ``ngram_size`` words ending there."""
    salts = (2 * seeds[:, None] + np.arange(2)).astype(np.uint64) * _SALT
    hashes = sides + salts.astype(dtype)[:, :, None]
    multiplier = _MIX.astype(dtype)
    for lag in range(1, ngram_size):
        hashes *= multiplier
        hashes[:, :, lag:] += sides[:, :, :-lag]
    hashes *= multiplier
    return hashes


def _find_duplicate_indices(entries: np.ndarray, mask: int) -> np.ndarray:
    """Return the indices of duplicates in the sorted ``entries``, comparing only the bits above ``mask``."""
    equal = np.zeros(len(entries) + 1, bool)
    equal[1:-1] = (entries[1:] ^ entries[:-1]) <= mask
    return np.flatnonzero(equal[1:] | equal[:-1])


def find_duplicate_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and high bits of hashes whose high bits are duplicated, sorted by those bits, then index."""
    mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    entries = hashes & ~mask
    entries |= np.arange(len(hashes), dtype=np.uint32)
    entries.sort()
    entries = entries[_find_duplicate_indices(entries, mask)]
    return (entries & mask).view(np.int64), entries & ~mask


class _InvertedIndex:
    """Maps each hash occurrence to the contexts in other groups that contain the same hash.

    ``hashes`` has one equal-sized block per entry of ``context_ids``. IDs that share a group key must be consecutive.
    """

    def __init__(
        self, hashes: np.ndarray, context_ids: np.ndarray, group_keys: np.ndarray
    ):
        positions, hash_prefixes = find_duplicate_hashes(hashes)
        context_ids = context_ids[positions * len(context_ids) // max(len(hashes), 1)]
        distinct, repeats = find_group_ranges(hash_prefixes, context_ids)
        self.holders = context_ids[distinct]
        hash_prefixes = hash_prefixes[distinct]
        group_starts, group_sizes = find_group_ranges(
            hash_prefixes, group_keys[self.holders]
        )
        first_groups, n_groups = find_group_ranges(hash_prefixes[group_starts])
        group_ends = group_starts + group_sizes
        starts = np.repeat(group_starts[first_groups], n_groups)
        ends = np.repeat(group_ends[first_groups + n_groups - 1], n_groups)
        # One column per (hash, group), holding the posting ranges before and after it. The last column is empty.
        self.ranges = np.pad(
            np.stack([starts, group_ends, group_starts - starts, ends - group_ends]),
            ((0, 0), (0, 1)),
        )
        self.columns = np.full(len(hashes), -1, np.int32)
        self.columns[positions] = (
            np.arange(len(group_starts), dtype=np.int32)
            .repeat(group_sizes)
            .repeat(repeats)
        )
        self.counts = self.ranges[2:].sum(axis=0, dtype=np.int32)[self.columns]

    def of(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up the hashes at ``positions`` and return all (index into ``positions``, matching context ID) pairs."""
        starts, sizes = self.ranges[:, self.columns[positions]].reshape(2, -1)
        return (
            np.tile(np.arange(len(positions)), 2).repeat(sizes),
            self.holders[expand_ranges(starts, sizes)],
        )


def _iter_batch_slices(counts: np.ndarray) -> Iterator[slice]:
    """Split rows into slices by their candidate ``counts`` so that each batch fits in memory."""
    starts, sizes = find_group_ranges(np.cumsum(counts) // _CANDIDATES_PER_BATCH)
    return map(slice, starts, starts + sizes)


def _coalesce_batches(batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Merge small batches of pairs to amortize the per-batch call overhead of alignment."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, batch])
        if buffer.size >= _CANDIDATES_PER_BATCH:
            yield buffer
            buffer = buffer[:, :0]
    yield buffer


@dataclass(frozen=True)
class FuzzyPassageSearch:
    min_words: int
    min_similarity: float

    @property
    def reach(self) -> int:
        """The maximum number of words a minimum-length passage can extend on one side of its seed."""
        return self.min_words - SEED_WORDS

    @property
    def margin(self) -> int:
        """The number of context words on each side of the seed: `reach` plus room for extra words in the source."""
        return math.ceil(self.min_words / self.min_similarity) - SEED_WORDS

    def sources(
        self, contexts: np.ndarray, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (context index, source index, `MATCH_FIELDS`) rows and a mask of contexts that may match elsewhere.

        ``doc_ids`` gives each context's document and must be sorted ascending. Offsets are relative to the seed's
        start. If several sources match, the one whose run extends furthest is chosen. Runs of ``min_words`` need no
        alignment and are excluded.
        """
        sides, (seeds, closest) = self._sides(contexts), self._closest(
            contexts, doc_ids
        )
        eligible_ids = self._hopeful(sides, seeds)
        unresolved = np.count_nonzero(contexts, axis=1) >= self.min_words
        pending = eligible_ids[(closest[eligible_ids] >= 0) & unresolved[eligible_ids]]
        unresolved[pending] = (
            _common_prefix_length(sides[pending], sides[closest[pending]]).sum(axis=1)
            < self.reach
        )
        pending = pending[unresolved[pending]]
        matches = self._passages(sides, pending, closest[pending])
        matches = np.concatenate(
            [
                matches,
                self._best(
                    sides,
                    seeds,
                    doc_ids,
                    eligible_ids,
                    np.setdiff1d(pending, matches[:, 0]),
                ),
            ]
        )
        unresolved[matches[:, 0]] = False
        return matches, unresolved

    def sources_of(
        self, query_mask: np.ndarray, contexts: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return `sources` rows for the contexts in ``query_mask``, using only sources whose run starts at the seed."""
        sides = self._sides(contexts)
        seeds = np.unique(self.seeds(contexts), return_inverse=True)[1]
        eligible_ids = self._hopeful(sides, seeds)
        return self._best(
            sides, seeds, doc_ids, eligible_ids, eligible_ids[query_mask[eligible_ids]]
        )

    def seeds(self, contexts: np.ndarray) -> np.ndarray:
        """Return the hash of each context's seed 5-gram."""
        starts = np.arange(self.margin, contexts.size, contexts.shape[1])
        return hash_ngrams_at(contexts.ravel(), starts, SEED_WORDS).view(np.int64)

    def _sides(self, contexts: np.ndarray) -> np.ndarray:
        return np.stack(
            [contexts[:, self.margin - 1 :: -1], contexts[:, -self.margin :]], axis=1
        )

    def _best(
        self,
        sides: np.ndarray,
        seeds: np.ndarray,
        doc_ids: np.ndarray,
        eligible_ids: np.ndarray,
        pending: np.ndarray,
    ) -> np.ndarray:
        """Return each pending context's match among `_candidates` whose run extends furthest, the earliest on ties."""
        matches = np.empty((0, 2 + len(MATCH_FIELDS)), np.int64)
        for query_ids, source_ids in _coalesce_batches(
            self._candidates(sides, seeds, doc_ids, eligible_ids, pending)
        ):
            matches = np.concatenate(
                [matches, self._passages(sides, query_ids, source_ids)]
            )
            matches = matches[
                np.lexsort((matches[:, 1], -matches[:, -1], matches[:, 0]))
            ]
            matches = matches[find_group_ranges(matches[:, 0])[0]]
        return matches

    def _closest(
        self, contexts: np.ndarray, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's seed ID and the first earlier context with the longest common continuation, or -1."""
        suffixes = np.ascontiguousarray(
            contexts[:, self.margin : self.margin + self.min_words]
        )
        order = np.argsort(
            suffixes.view(f"S{suffixes.itemsize * self.min_words}").ravel()
        )
        prefix_lengths = np.concatenate(
            ([0], _common_prefix_length(suffixes[order[1:]], suffixes[order[:-1]]))
        )
        seeds = np.empty_like(order)
        closest = np.full(len(order), -1)
        seeds[order] = np.cumsum(prefix_lengths < SEED_WORDS)
        for depth in np.unique(prefix_lengths[prefix_lengths >= SEED_WORDS]):
            matches_neighbor = (
                np.maximum(prefix_lengths, np.append(prefix_lengths[1:], 0)) >= depth
            )
            order = order[matches_neighbor]
            prefix_lengths = prefix_lengths[matches_neighbor]
            starts = np.flatnonzero(prefix_lengths < depth)
            first_ids = np.repeat(
                np.minimum.reduceat(order, starts), np.diff(starts, append=len(order))
            )
            is_earlier = doc_ids[first_ids] < doc_ids[order]
            closest[order[is_earlier]] = first_ids[is_earlier]
        return seeds, closest

    def _spoilt(self, ngram_size: int) -> float:
        """Return an upper bound on the number of n-grams that edits can invalidate, per word of a passage.

        An extra word in the source invalidates one fewer n-gram than other edits, but also lengthens the source.
        """
        return (1 - self.min_similarity) * max(
            ngram_size, (ngram_size - 1) / self.min_similarity
        )

    def _hopeful(self, sides: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of contexts sharing enough trigrams with same-seed contexts to be part of a match."""
        order = np.argsort(seeds)
        shared_counts = np.zeros(len(seeds), np.int64)
        for start, size in zip(
            *find_group_ranges(
                np.repeat(*find_group_ranges(seeds[order])) // _CONTEXTS_PER_BATCH
            ),
            strict=True,
        ):
            batch_ids = order[start : start + size]
            mask = np.uint32((1 << int(size).bit_length()) - 1)
            batch_sides = sides[batch_ids]
            # The context index replaces the low bits of each hash, which can only cause false positives.
            entries = (
                _hash_context_ngrams(batch_sides, seeds[batch_ids], 3, np.uint32)
                & ~mask
                | np.arange(size, dtype=np.uint32)[:, None, None]
            )
            entries = np.sort(entries[batch_sides != 0])
            shared_counts[batch_ids] = np.bincount(
                entries[_find_duplicate_indices(entries, mask)] & mask, minlength=size
            )
        return np.flatnonzero(
            shared_counts
            >= self.reach - self._spoilt(3) * self.min_words - _ROUNDING_TOLERANCE
        )

    def _candidates(
        self,
        sides: np.ndarray,
        seeds: np.ndarray,
        doc_ids: np.ndarray,
        eligible_ids: np.ndarray,
        pending: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield batches of candidate pairs covering every earlier eligible match with a run starting at the seed.

        When a seed has many such pairs, its contexts are indexed by n-gram and looked up using `_probes`:
        bigrams if they are selective enough, otherwise unigrams. Contexts in one *group* have the same word before
        the seed. Pairs within a group are skipped, since they are compared at the seed where their run starts.
        """
        group_keys = seeds << 32 | sides[:, 0, 0]
        hashes_per_context = 2 * self.margin
        eligible_ids = eligible_ids[np.argsort(group_keys[eligible_ids])]
        seeds = seeds[eligible_ids]
        doc_ids = doc_ids[eligible_ids]
        group_keys = group_keys[eligible_ids]
        pending = np.flatnonzero(np.isin(eligible_ids, pending))
        seed_index = _InvertedIndex(
            seeds.astype(np.uint64) << 32, np.arange(len(eligible_ids)), group_keys
        )
        for ngram_size, max_postings in ((2, _MAX_PAIR_POSTINGS), (1, math.inf)):
            n_pairs = np.bincount(
                seeds[pending], seed_index.counts[pending], seeds.max(initial=0) + 1
            )
            indexed = np.flatnonzero(
                n_pairs[seeds] > _MAX_DIRECT_PAIRS * np.bincount(seeds)[seeds]
            )
            query_rows = np.flatnonzero(np.isin(indexed, pending))
            ngram_index = _InvertedIndex(
                _hash_context_ngrams(
                    sides[eligible_ids[indexed]], seeds[indexed], ngram_size
                ).ravel(),
                indexed,
                group_keys,
            )
            counts = ngram_index.counts.reshape(-1, 2, self.margin)[
                query_rows, :, : self.reach
            ]
            probes, min_hits = self._probes(
                sides[eligible_ids[indexed[query_rows]], :, : self.reach] != 0,
                counts,
                ngram_size,
                max_postings,
            )
            pending = np.setdiff1d(pending, indexed[query_rows[min_hits > 0]])
            counts = counts * probes
            for batch in _iter_batch_slices(counts.sum(axis=(1, 2))):
                query_ids, side, position = np.nonzero(counts[batch])
                probe_indices, source_ids = ngram_index.of(
                    query_rows[batch][query_ids] * hashes_per_context
                    + side * self.margin
                    + position
                )
                pairs = np.sort(
                    (query_ids[probe_indices] + batch.start) << 32 | source_ids
                )
                starts, hits = find_group_ranges(pairs)
                pairs = pairs[starts[hits >= min_hits[pairs[starts] >> 32]]]
                query_ids = indexed[query_rows[pairs >> 32]]
                source_ids = pairs & 0xFFFFFFFF
                yield eligible_ids[
                    np.stack([query_ids, source_ids])[
                        :,
                        (doc_ids[source_ids] < doc_ids[query_ids])
                        & (seeds[source_ids] == seeds[query_ids]),
                    ]
                ]
        for batch in _iter_batch_slices(seed_index.counts[pending]):
            batch_indices, source_ids = seed_index.of(pending[batch])
            query_ids = pending[batch][batch_indices]
            yield eligible_ids[
                np.stack([query_ids, source_ids])[
                    :, doc_ids[source_ids] < doc_ids[query_ids]
                ]
            ]

    def _probes(
        self,
        word_mask: np.ndarray,
        counts: np.ndarray,
        ngram_size: int,
        max_postings: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of each context's rarest n-grams and the minimum number of them a source must contain.

        N-grams with more than ``max_postings`` postings are excluded. If the rest prune nothing, none are selected.
        """
        probes = np.zeros(counts.shape, bool)
        min_hits = np.zeros(len(counts), np.int32)
        pending, limit = np.arange(len(counts)), 0
        while len(pending) and limit <= max_postings:
            is_rare = (counts[pending] <= limit) & word_mask[pending]
            required_hits = self._shortfall(is_rare, word_mask[pending], ngram_size)
            if ngram_size == 1:
                # A passage ends on matching words, so the source needs a rare word unless it can end on common ones.
                required_hits = np.maximum(
                    required_hits,
                    self._shortfall(is_rare, word_mask[pending] & ~is_rare, ngram_size)
                    > 0,
                )
            done = required_hits > 0
            probes[pending[done]], min_hits[pending[done]] = (
                is_rare[done],
                required_hits[done],
            )
            pending, limit = pending[~done], 4 * limit + 3
        return probes, min_hits

    def _shortfall(
        self, missing: np.ndarray, valid_ends: np.ndarray, ngram_size: int
    ) -> np.ndarray:
        """Return how many ``missing`` n-grams would have to match for a passage ending at ``valid_ends`` to qualify."""
        budget_per_word = self._spoilt(ngram_size)
        gains = np.zeros((len(missing), 2, self.reach + 1))
        slack = budget_per_word * np.arange(1, self.reach + 1) - missing.cumsum(
            axis=2, dtype=np.int32
        )
        gains[:, :, 1:] = np.where(valid_ends, slack, -np.inf)
        best_gain = _best_total_gains(gains).max(axis=1) + budget_per_word * SEED_WORDS
        return (
            np.ceil(-best_gain - _ROUNDING_TOLERANCE)
            .clip(0, 2 * self.reach)
            .astype(np.int32)
        )

    def _passages(
        self, sides: np.ndarray, query_ids: np.ndarray, source_ids: np.ndarray
    ) -> np.ndarray:
        """Verify candidate pairs and return a `sources` row for each pair that contains a matching passage."""
        matches = [np.empty((0, 2 + len(MATCH_FIELDS)), np.int64)]
        passes_prefilter = np.zeros(len(query_ids), bool)
        for start in range(0, len(query_ids), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            passes_prefilter[batch] = self._share_words(
                sides[query_ids[batch], :, : self.reach], sides[source_ids[batch]]
            )
        query_ids = query_ids[passes_prefilter]
        source_ids = source_ids[passes_prefilter]
        for start in range(0, len(query_ids), _PAIRS_PER_BATCH):
            query_batch = query_ids[start : start + _PAIRS_PER_BATCH]
            source_batch = source_ids[start : start + _PAIRS_PER_BATCH]
            is_match, *columns = self._align(sides[query_batch], sides[source_batch])
            matches.append(
                np.column_stack([query_batch, source_batch, *columns])[is_match]
            )
        return np.concatenate(matches)

    def _share_words(
        self, query_sides: np.ndarray, source_sides: np.ndarray
    ) -> np.ndarray:
        """Check whether enough query words occur in the source. Uses ten bits per hash, so allows false positives."""
        table_offsets = (np.arange(2 * len(query_sides)) << 10).reshape(-1, 2, 1)
        seen = np.zeros(table_offsets.size << 10, bool)
        seen[table_offsets | source_sides >> 22] = True
        present = seen[table_offsets | query_sides >> 22] & (query_sides != 0)
        return self._shortfall(~present, present, 1) == 0

    def _align(
        self, query_sides: np.ndarray, source_sides: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return whether each pair matches, and `MATCH_FIELDS` for its passage with the most unused edit budget."""
        edits, source_lengths = self._distances(query_sides, source_sides)
        max_edit_rate = 1 - self.min_similarity
        query_lengths = np.arange(self.reach + 1)
        pairs = np.arange(len(query_sides))
        query_gains = max_edit_rate * query_lengths - edits
        source_gains = max_edit_rate * source_lengths - edits
        use_source_length = _best_total_gains(source_gains).max(
            axis=1
        ) > _best_total_gains(query_gains).max(axis=1)
        gains = np.where(use_source_length[:, None, None], source_gains, query_gains)
        totals = _best_total_gains(gains)
        left = totals.argmax(axis=1)
        right = np.where(
            query_lengths + left[:, None] >= self.reach, gains[:, 1], -np.inf
        ).argmax(axis=1)
        run_lengths = _common_prefix_length(query_sides, source_sides)
        return (
            totals[pairs, left] + max_edit_rate * SEED_WORDS >= -_ROUNDING_TOLERANCE,
            -left,
            SEED_WORDS + right,
            -source_lengths[pairs, 0, left],
            SEED_WORDS + source_lengths[pairs, 1, right],
            edits[pairs, 0, left] + edits[pairs, 1, right],
            -run_lengths[:, 0],
            SEED_WORDS + run_lengths[:, 1],
        )

    def _distances(
        self, query_sides: np.ndarray, source_sides: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum edits ending on a matching word, and the source length, per pair, side and query length.

        Only the diagonal band a valid passage can reach is computed, so distances over budget may be overestimated.
        """
        band = int(
            (1 - self.min_similarity) * (2 * self.margin + SEED_WORDS)
            + _ROUNDING_TOLERANCE
        )
        query_sides, source_sides = (
            np.ascontiguousarray(words.reshape(-1, self.margin).T)
            for words in (query_sides, source_sides)
        )
        dtype = np.min_scalar_type(4 * self.margin)
        unreachable = np.iinfo(dtype).max
        remaining = np.arange(self.margin, 0, -1, dtype=dtype)[:, None]
        remaining = remaining.repeat(query_sides.shape[1], axis=1)
        # Each cell stores its distance plus the remaining column count, so skipping a source word adds nothing.
        table, buffer = np.full(
            (2, self.margin + 1, query_sides.shape[1]), self.margin, dtype
        )
        edits, source_lengths = np.zeros(
            (2, self.reach + 1, query_sides.shape[1]), dtype
        )
        for query_length, words in enumerate(query_sides[: self.reach], 1):
            low = max(query_length - 1 - band, 0)
            high = query_length + band
            cells = table[low : high + 1]
            buffer_cells = buffer[low : high + 1]
            columns = remaining[low:high]
            equal = (
                (source_sides[low:high] == words)
                .view(np.uint8)
                .astype(dtype, copy=False)
            )
            match_costs = (cells[:-1] - columns) | (equal - 1)
            edits[query_length] = np.where(
                words != 0, match_costs.min(axis=0), unreachable
            )
            source_lengths[query_length] = (
                self.margin
                + 1
                - ((match_costs == edits[query_length]).view(np.uint8) * columns).max(
                    axis=0
                )
            )
            np.minimum(cells[1:] + 1, cells[:-1] - equal, out=cells[1:])
            cells[0] += 1
            for step in (1 << exponent for exponent in range(band.bit_length())):
                buffer_cells[:step] = cells[:step]
                np.minimum(cells[step:], cells[:-step], out=buffer_cells[step:])
                table, buffer, cells, buffer_cells = buffer, table, buffer_cells, cells
        return tuple(
            values.T.astype(np.int32, order="C").reshape(-1, 2, self.reach + 1)
            for values in (edits, source_lengths)
        )
