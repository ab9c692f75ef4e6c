"""Seed, chain and align sequences of word hashes: the per-document steps of `passages`."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

SEED_WORDS = 5
# Exact repeats only need sparse seeds: the minimizer (smallest hash) of every 16 consecutive word 5-grams.
SEED_WINDOW = 16
# The resulting maximum offset, in words, from the start of an exact repeat to its first seed.
MAX_SEED_OFFSET = SEED_WINDOW - 1

# Chaining penalty per word advanced in either text. Each match scores SEED_WINDOW, the words a seed represents.
GAP_COST = 0.125
# Maximum gap, in edits, across which two aligned spans of a chain are merged into one passage.
MAX_GAP = 16

_WORDS_PER_BATCH = 12
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)

Match = Sequence[int]
"""An exact match as (document start, source start, length in words)."""

WordHashes = Sequence[int]
"""The word hashes of a text."""


class AlignedSpan(NamedTuple):
    """A document's word range ``[start, end)``, the source range it aligns to, and the edit count between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def similarity(self) -> float:
        return 1 - self.edits / max(
            self.end - self.start, self.source_end - self.source_start, 1
        )


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return the word hashes of each text (empty for null text). Each distinct word is hashed only once."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)
    # Leading or trailing whitespace produces an empty token.
    empty_indices = np.flatnonzero(pc.binary_length(tokens.flatten()).to_numpy() == 0)
    ends = np.cumsum(tokens.value_lengths().to_numpy())
    return np.split(
        hashes[np.delete(encoded.indices.to_numpy(), empty_indices)],
        ends - np.searchsorted(empty_indices, ends),
    )[:-1]


def hash_seeds(words: np.ndarray) -> np.ndarray:
    """Hash every word 5-gram. The hashes match those from `RangeHashes`."""
    hashes = words[SEED_WORDS - 1 :].astype(np.uint64)
    for offset in reversed(range(SEED_WORDS - 1)):
        hashes *= _HASH_BASE
        hashes += words[offset : offset + len(hashes)]
    return hashes


def hash_ngrams_at(words: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of ``width`` words at each of ``starts``. The hashes match those from `RangeHashes`."""
    if not len(starts):
        return np.empty(0, np.uint64)
    powers = np.array([1, *[_HASH_BASE] * (width - 1)], np.uint64).cumprod()
    windows = sliding_window_view(words, width)
    return np.concatenate(
        [
            windows[batch] @ powers
            for batch in np.array_split(starts, len(starts) // 1024 + 1)
        ]
    )


class RangeHashes:
    """Position-independent polynomial hashes of word ranges."""

    def __init__(self, words: np.ndarray):
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(
            words * np.full(len(words), _HASH_BASE, np.uint64).cumprod(),
            out=self.sums[1:],
        )
        self.scale = np.full(len(words), _HASH_BASE_INVERSE, np.uint64).cumprod()

    def sliding(self, width: int) -> np.ndarray:
        """Hash every sliding window of ``width`` words."""
        window_sums = self.sums[width:] - self.sums[:-width]
        return window_sums * self.scale[: len(window_sums)]

    def around(
        self, positions: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return a 32-bit hash for each position, covering its word range and its offset within that range."""
        return (
            (self.sums[ends] - self.sums[starts]) * self.scale[positions] >> 32
        ).astype(np.int32)


def select_seeds(
    words: np.ndarray, doc_lengths: np.ndarray, min_words: int
) -> tuple[np.ndarray, ...]:
    """Return the document index, start, hash, core hash and context hash of each seed in concatenated documents.

    Selection depends only on nearby words (winnowing), so every window of ``min_words`` has a seed within
    `MAX_SEED_OFFSET` words of its start, the same one in every document. A seed's core is the intersection of
    these windows, with hash 0 if the document ends before the core does. Its context is their union. Where a
    short phrase repeats consecutively, seeds with identical contexts are downsampled.
    """
    range_hashes = RangeHashes(words)
    hashes = range_hashes.sliding(SEED_WORDS)
    minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    for level in range(SEED_WINDOW.bit_length() - 1):
        minimizers = np.minimum(minimizers[: -(1 << level)], minimizers[1 << level :])
    is_seed = np.zeros(len(hashes), bool)
    ends = np.cumsum(doc_lengths)
    cross_doc_windows = np.subtract.outer(
        ends[:-1], np.arange(1, MAX_SEED_OFFSET + SEED_WORDS)
    )
    is_seed[np.delete(minimizers.astype(np.uint32), cross_doc_windows)] = True
    positions = np.flatnonzero(is_seed)
    doc_indices = np.searchsorted(ends, positions, "right")
    doc_starts = (ends - doc_lengths)[doc_indices]
    doc_ends = ends[doc_indices]
    seed_starts = positions - doc_starts
    core_ends = positions + min_words - MAX_SEED_OFFSET
    core_hashes = range_hashes.around(
        positions, positions, np.where(core_ends <= doc_ends, core_ends, positions)
    )
    context_hashes = range_hashes.around(
        positions,
        np.maximum(positions - MAX_SEED_OFFSET, doc_starts),
        np.minimum(positions + min_words, doc_ends),
    )
    dedup_keys = context_hashes + seed_starts // SEED_WINDOW
    keep_mask = np.ones(len(positions), bool)
    keep_mask[1:] = (
        (np.diff(doc_indices) != 0)
        | (np.diff(dedup_keys) != 0)
        | (np.diff(seed_starts) > SEED_WINDOW // 2)
    )
    columns = (
        doc_indices,
        seed_starts.astype(np.int32),
        hashes[positions].view(np.int64),
        core_hashes,
        context_hashes,
    )
    return tuple(column[keep_mask] for column in columns)


def hash_seed_windows(
    words: np.ndarray,
    doc_lengths: np.ndarray,
    doc_indices: np.ndarray,
    seed_starts: np.ndarray,
    min_words: int,
) -> tuple[np.ndarray, ...]:
    """Hash each window of ``min_words`` that starts at most `MAX_SEED_OFFSET` words before a seed.

    ``words`` holds concatenated documents of the given ``doc_lengths``, and ``seed_starts`` are offsets within
    the documents at ``doc_indices``. Returns the document index, start and hash of each window.
    """
    offsets = np.cumsum(doc_lengths) - doc_lengths
    starts = np.subtract.outer(seed_starts, np.arange(SEED_WINDOW))
    is_window_start = np.zeros(len(words), bool)
    is_window_start[
        (starts + offsets[doc_indices, None])[
            (starts >= 0) & (starts + min_words <= doc_lengths[doc_indices, None])
        ]
    ] = True
    positions = np.flatnonzero(is_window_start)
    doc_indices = np.searchsorted(offsets, positions, "right") - 1
    hashes = hash_ngrams_at(words, positions, min_words)
    return (
        doc_indices,
        (positions - offsets[doc_indices]).astype(np.int32),
        hashes.view(np.int64),
    )


class _PrefixMaxTree:
    """A Fenwick tree for prefix maximum queries."""

    NOTHING = (float("-inf"), -1)

    def __init__(self, size: int):
        self.nodes = [self.NOTHING] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        nodes, node_index = self.nodes, index + 1
        while node_index < len(nodes) and entry > nodes[node_index]:
            nodes[node_index] = entry
            node_index += node_index & -node_index

    def before(self, index: int) -> tuple[float, int]:
        nodes, max_entry = self.nodes, self.NOTHING
        while index:
            if nodes[index] > max_entry:
                max_entry = nodes[index]
            index &= index - 1
        return max_entry


def chain_matches(matches: Iterable[Match], max_step: int) -> Iterator[list[Match]]:
    """Group matches into colinear chains (ascending in both texts), highest score first, in O(n log n).

    The gap cost is linear in both positions, so a match's best predecessor maximises
    ``score + GAP_COST * (x + y)`` among the matches that precede it in the source. A chain is split
    wherever consecutive matches are more than ``max_step`` words apart.
    """
    matches = sorted(matches)
    if len(matches) == 1:
        yield [tuple(matches[0])]
        return
    lengths = {(x, -y): length for x, y, length in matches}
    anchors = [(x, -y, length) for (x, y), length in sorted(lengths.items())]
    steps = [
        (right[0] - left[0], right[1] - left[1]) for left, right in pairwise(anchors)
    ]
    if anchors and all(
        0 < x <= max_step and 0 < y <= max_step and GAP_COST * (x + y) < SEED_WINDOW
        for x, y in steps
    ):
        # Every match scores more than its gap penalty, so the full chain is optimal.
        yield anchors
        return
    source_starts = sorted(y for _, y, _ in anchors)
    tree = _PrefixMaxTree(len(source_starts))
    scores = []
    predecessors = []
    for index, (x, y, _) in enumerate(anchors):
        rank = bisect_left(source_starts, y)
        position_cost = GAP_COST * (x + y)
        best_score, predecessor = tree.before(rank)
        scores.append(SEED_WINDOW + max(best_score - position_cost, 0))
        predecessors.append(predecessor if best_score > position_cost else -1)
        tree.offer(rank, (scores[-1] + position_cost, index))
    visited = {-1}
    for index in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            x, y, _ = anchors[index]
            if chain and max(chain[-1][0] - x, chain[-1][1] - y) > max_step:
                yield chain[::-1]
                chain = []
            chain.append(anchors[index])
            visited.add(index)
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def _count_matching_words(
    doc: WordHashes, source: WordHashes, x: int, y: int, step: int, limit: int
) -> int:
    """Count consecutive matching words from ``x`` and ``y`` in the direction of ``step``, up to ``limit``."""
    matched = 0
    last_batch_offset = limit - _WORDS_PER_BATCH
    start = x if step > 0 else x + 1 - _WORDS_PER_BATCH
    shift = y - x
    while (
        matched <= last_batch_offset
        and doc[start : start + _WORDS_PER_BATCH]
        == source[start + shift : start + shift + _WORDS_PER_BATCH]
    ):
        matched = matched + _WORDS_PER_BATCH
        start = start + step * _WORDS_PER_BATCH
    for position in range(x + step * matched, x + step * limit, step):
        if doc[position] != source[position + shift]:
            return (position - x) * step
    return limit


def _extend_alignment(
    doc: WordHashes,
    source: WordHashes,
    x_range: range,
    y_range: range,
    edit_cost: float,
) -> tuple[int, int, int]:
    """Return the best-scoring extension along two ranges as (document words, source words, edits).

    Uses greedy X-drop extension: for each edit count, track the furthest point on each diagonal until its score
    falls more than the cost of two edits below the best (Zhang, Schwartz, Wagner and Miller 2000).
    """
    x = x_range.start
    y = y_range.start
    step = x_range.step
    x_limit = len(x_range)
    y_limit = len(y_range)
    matched = _count_matching_words(doc, source, x, y, step, min(x_limit, y_limit))
    # If the lookahead windows share no words, every diagonal would be pruned within them.
    lookahead = int(2 * edit_cost / (edit_cost - 1) + 1e-6) + 2
    offset = matched if step > 0 else 1 - matched - lookahead
    if set(doc[max(x + offset, 0) : x + offset + lookahead]).isdisjoint(
        source[max(y + offset, 0) : y + offset + lookahead]
    ):
        return matched, matched, 0
    frontier = {0: matched}
    edits = 0
    best_score = 0.0
    best_extension = (0, 0, 0)
    min_score = -2 * edit_cost
    while frontier:
        next_frontier, penalty = {}, edits * edit_cost
        for diagonal, i in frontier.items():
            limit = x_limit if x_limit < y_limit + diagonal else y_limit + diagonal
            position = x + step * i
            stop = x + step * limit
            shift = y - x - step * diagonal
            while position != stop and doc[position] == source[position + shift]:
                position += step
            i = (position - x) * step
            score = (i - diagonal if diagonal > 0 else i) - penalty
            if score > best_score:
                best_score = score
                best_extension = (i, i - diagonal, edits)
                min_score = score - 2 * edit_cost
            if score >= min_score and i < limit:
                if i > next_frontier.get(diagonal - 1, -1):
                    next_frontier[diagonal - 1] = i
                if i >= next_frontier.get(diagonal, 0):
                    next_frontier[diagonal] = i + 1
                if i >= next_frontier.get(diagonal + 1, 0):
                    next_frontier[diagonal + 1] = i + 1
        frontier, edits = next_frontier, edits + 1
    return best_extension


def _find_uncovered_exact_spans(
    doc: WordHashes,
    source: WordHashes,
    chain: Iterable[Match],
    spans: list[AlignedSpan],
    min_words: int,
) -> Iterator[AlignedSpan]:
    """Yield exact repeats of at least ``min_words`` around a chain's matches that ``spans`` does not fully cover."""
    covered = bytearray(len(doc))
    for start, end, *_ in spans:
        covered[start:end] = b"\1" * (end - start)
    for x, y, length in chain:
        lookback = MAX_SEED_OFFSET if x > MAX_SEED_OFFSET else x
        shift = y - x
        if length == SEED_WORDS or covered.find(0, x - lookback, x + min_words) < 0:
            continue
        start = x - _count_matching_words(
            doc, source, x - 1, y - 1, -1, min(lookback, y)
        )
        end = x + _count_matching_words(
            doc, source, x, y, 1, min(min_words, len(doc) - x, len(source) - y)
        )
        if end - start >= min_words and covered.find(0, start, end) >= 0:
            covered[start:end] = b"\1" * (end - start)
            yield AlignedSpan(start, end, start + shift, end + shift, 0)


def align_chain(
    doc: WordHashes,
    source: WordHashes,
    chain: Sequence[Match],
    min_words: int,
    min_similarity: float,
) -> list[AlignedSpan]:
    """Return the aligned spans along a chain that meet the ``min_words`` and ``min_similarity`` thresholds.

    Each match not already inside a span is extended in both directions and merged with the previous span if
    the gap is small. Gaps count entirely as edits, so the reported similarity is a lower bound. In repetitive
    text a span can extend past a match on another diagonal, so a final pass adds uncovered exact repeats.
    """
    edit_cost = 1 / max(1 - min_similarity, 1e-12)
    spans: list[AlignedSpan] = []
    for x, y, _ in chain:
        previous_end = spans[-1].end if spans else 0
        if x < previous_end:
            continue
        min_start = max(previous_end - min_words, 0)
        backward = _extend_alignment(
            doc,
            source,
            range(x - 1, min_start - 1, -1),
            range(y - 1, -1, -1),
            edit_cost,
        )
        forward = _extend_alignment(
            doc, source, range(x, len(doc)), range(y, len(source)), edit_cost
        )
        spans.append(
            AlignedSpan(
                x - backward[0],
                x + forward[0],
                y - backward[1],
                y + forward[1],
                backward[2] + forward[2],
            )
        )
        if len(spans) > 1:
            left, right = spans[-2:]
            gaps = right.start - left.end, right.source_start - left.source_end
            gap = max(gaps) - min(*gaps, 0)
            merged = AlignedSpan(
                left.start,
                right.end,
                left.source_start,
                right.source_end,
                left.edits + gap + right.edits,
            )
            if (
                gap <= MAX_GAP
                and left.start <= right.start
                and merged.similarity >= min_similarity
            ):
                spans[-2:] = [merged]
    valid_spans = [
        span
        for span in spans
        if span.end - span.start >= min_words and span.similarity >= min_similarity
    ]
    if valid_spans and len(chain) == 1:
        return valid_spans
    return [
        *valid_spans,
        *_find_uncovered_exact_spans(doc, source, chain, valid_spans, min_words),
    ]
