"""Remove passages that are exact or near duplicates of text in an earlier document.

1. For exact duplicates, seeds are selected consistently across all texts. A shuffle pairs the phrase at each seed with
   its first occurrence in the corpus, so a passage in n documents costs n matches per seed, not n^2. When documents
   share the phrase but differ around it, the first may contain only a fragment, so full windows are matched as well.
2. For fuzzy duplicates, every word 5-mer is a seed. Wherever a shared run starts at one, `edited` searches all its
   earlier occurrences for a matching passage. A hot seed, with too many occurrences for one task, is first searched in
   salted buckets, and only the occurrences with no source in their own bucket are then searched against the rest.
3. The matches between a document and one earlier source are chained in order.
4. Each chain is aligned against the few source tiles that it needs, and the passages are removed.

Words are hashed once and staged. The 5-mers and their contexts are many times larger than the texts, so they are
shuffled in multiple passes, each over a subset of the 5-mers, and shuffle files are released between passes.

In column and parameter names, ``lot`` is a hash bucket, ``wave`` is a pass, and ``forks`` are branch points.
"""

import gc
import math
import struct
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from itertools import islice

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    expr,
    flatten,
    inline,
    isnotnull,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from flightlake.llm import alignment, edited
from flightlake.llm.rows import (
    KEY_COLUMNS,
    NULL_ID,
    wrap_with_key,
    unwrap_rows,
    add_row_numbers,
)
from flightlake.llm.text import (
    CHUNK_BYTES,
    SMALL_BATCH_CONF,
    iter_chunks,
    to_utf8_bytes,
)
from flightlake.operators.sizing import broadcast_if_small, estimate_size, union_all
from flightlake.scratch import new_scratch_folder, stage, work_folder
from flightlake.session import with_default_settings
from flightlake.sources.filesystem import Location

TILE_WORDS = 64
_SOURCE_KEY_COLUMNS = ["source_id", "source_digest"]
_NON_SELF_MATCH_FILTER = "(id != source_id OR digest != source_digest)"

# Approximate number of 5-mers, hits or contexts that a task holds in memory at once.
_WORDS_PER_BUCKET = 1_000_000
_HITS_PER_LOT = 250_000
_CONTEXTS_PER_LOT = 8_000
# A 5-mer whose occurrences fill more than two partitions of this size is hot, and is searched one partition at a time.
CONTEXTS_PER_PART = 20_000
# Approximate uncompressed bytes shuffled in each pass, per word of the corpus. A small corpus needs only one pass.
_OCCURRENCE_WAVE, _CONTEXT_WAVE = 6, 10
MIN_WAVE_BYTES = 128 << 20

_SPARK_CONF = {
    **SMALL_BATCH_CONF,
    # Otherwise shuffle files stay on disk until JVM garbage collection triggers their cleanup.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Hashes have high cardinality, so Parquet would build a dictionary only to fall back to plain encoding.
    "parquet.enable.dictionary": "false",
}

_WORD_DTYPE = np.dtype(np.uint32)
# Documents that were hashed together form a block, within which a ``row`` number acts as a surrogate key.
_OCCURRENCE_DTYPE = np.dtype([("mark", "u8"), ("row", "i4"), ("start", "i4")])
_BRANCH_POINT_DTYPE = np.dtype([("row", "i4"), ("start", "i4"), ("parts", "i4")])
_CORE_DTYPE = np.dtype([("phrase", "u8"), ("start", "i4"), ("surroundings", "i4")])
# A hit is one occurrence of a core or a window. For windows, ``surroundings`` is always 0.
_HIT_DTYPE = np.dtype([*_CORE_DTYPE.descr, ("id", "i8"), ("digest", "i8")])
_MATCH_FORMAT = "3i"
_CHAINS_TYPE = pa.list_(
    pa.struct(
        {"matches": pa.binary(), "first_tile": pa.int32(), "last_tile": pa.int32()}
    )
)
_SEARCH_RESULT_DDL = "id long, digest long, starts array<int>, source_id long, source_digest long, source_starts array<int>, "
_SEARCH_RESULT_DDL += ", ".join(f"{name} int" for name in edited.MATCH_FIELDS)
_HOT_SEED_FIELDS = {
    "seed": "long",
    "before": "int",
    "surroundings": "long",
    "context": "binary",
    "asking": "boolean",
}
_SPAN_FIELDS = dict.fromkeys(alignment.AlignedSpan._fields, pa.int32())
_PASSAGES_TYPE = pa.list_(pa.struct({**_SPAN_FIELDS, "source_doc_id": pa.int64()}))
_REMOVAL_RESULT_TYPE = pa.struct(
    {"text": pa.binary(), "removed_words": pa.int64(), "passages": _PASSAGES_TYPE}
)


def _pack_records(records: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Pack ``records`` into a binary array, beginning a new value at each index in ``starts``."""
    offsets = pa.array(np.append(starts, len(records)) * records.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, offsets.buffers()[1], pa.py_buffer(records)]
    )


def _unpack_with_counts(
    values: pa.Array | pa.ChunkedArray, kind: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of `_pack_records`, returning all records and the record count of each value."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(kind),
        np.diff(offsets) // kind.itemsize,
    )


def _unpack_with_parent_indices(
    values: pa.Array | pa.ChunkedArray, kind: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of `_pack_records`, returning all records and the index of each record's parent value."""
    records, sizes = _unpack_with_counts(values, kind)
    return records, np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)


def _unpack_word_arrays(words: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(packed, np.uint32) for packed in words.to_pylist()]


@cache
def _freeze_worker_gc() -> None:
    """Exclude loaded libraries from this worker's garbage collection, which runs after every short task."""
    gc.collect()
    gc.freeze()


def _hash_documents(
    min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the 32-bit word hashes and the cores of each text that is long enough to be the source of a passage."""
    for chunk in iter_chunks(batches):
        hashed = enumerate(alignment.hash_words(chunk["text"]))
        if texts := {
            row: words for row, words in hashed if len(words) >= min_words // 2
        }:
            keys, sizes = chunk.select(KEY_COLUMNS).take(list(texts)), np.array(
                [len(words) for words in texts.values()]
            )
            words = np.concatenate(list(texts.values()))
            doc_indices, starts, seeds, cores, surroundings = alignment.select_seeds(
                words, sizes, min_words
            )
            phrases = seeds ^ cores.astype(np.int64) << 32
            core_indices = np.flatnonzero(cores)
            records = np.rec.fromarrays(
                [phrases, starts, surroundings], _CORE_DTYPE
            ).take(core_indices)
            columns = {
                **{name: keys[name] for name in KEY_COLUMNS},
                "block": pa.repeat(keys["digest"][0], len(texts)),
                "row": np.arange(len(texts), dtype=np.int32),
                "size": sizes,
                "words": _pack_records(
                    words.astype(np.uint32), np.cumsum(sizes) - sizes
                ),
                "cores": _pack_records(
                    records,
                    np.searchsorted(doc_indices[core_indices], np.arange(len(texts))),
                ),
            }
            yield pa.record_batch(columns)
    _freeze_worker_gc()


def _compute_bucket_ids(hashes: np.ndarray, lots: int) -> np.ndarray:
    """Return the low 32 bits of each hash modulo ``lots``. In NumPy, division is several times faster than ``%``."""
    low_bits = hashes.astype(np.uint32)
    return (low_bits - low_bits // lots * lots).astype(np.min_scalar_type(lots))


def _pack_by_bucket(records: np.ndarray, lot: np.ndarray) -> pa.RecordBatch:
    """Group ``records`` by the bucket ids in ``lot`` and pack them into one row per bucket."""
    order = np.argsort(lot, kind="stable")
    starts, _ = edited.find_group_ranges(lot.take(order))
    packed = _pack_records(records.take(order), starts)
    return pa.record_batch(
        {"lot": lot[order[starts]].astype(np.int64), "records": packed}
    )


def _build_hits(
    chunk: pa.RecordBatch, doc_indices: np.ndarray, *columns: np.ndarray
) -> np.ndarray:
    return np.rec.fromarrays(
        [*columns, *(chunk[name].to_numpy().take(doc_indices) for name in KEY_COLUMNS)],
        _HIT_DTYPE,
    )


def _iter_core_hits(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for chunk in iter_chunks(batches, column="cores"):
        cores, doc_indices = _unpack_with_parent_indices(chunk["cores"], _CORE_DTYPE)
        yield _build_hits(
            chunk, doc_indices, *(cores[name] for name in _CORE_DTYPE.names)
        )


def _iter_window_hits(
    min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for chunk in iter_chunks(batches, column="words"):
        seed_doc_indices = chunk["seeds"].value_parent_indices().to_numpy()
        seeds = chunk["seeds"].flatten().to_numpy()
        doc_indices, starts, phrases = alignment.hash_seed_windows(
            *_unpack_with_counts(chunk["words"], _WORD_DTYPE),
            seed_doc_indices,
            seeds,
            min_words,
        )
        yield _build_hits(chunk, doc_indices, phrases, starts, np.zeros_like(starts))


def _has_multiple_values(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return whether each consecutive group of the given ``sizes`` has more than one distinct value."""
    starts = np.cumsum(sizes) - sizes
    return np.logical_or.reduceat(values != np.repeat(values[starts], sizes), starts)


def _find_first_occurrences(
    hits: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """For each of the grouped ``hits``, return the index of its group's first hit in corpus order."""
    is_first = np.ones(len(hits), bool)
    for name in (*KEY_COLUMNS, "start"):
        values = np.where(is_first, hits[name], np.iinfo(_HIT_DTYPE[name]).max)
        is_first &= values == np.minimum.reduceat(values, starts).repeat(sizes)
    return np.flatnonzero(is_first).repeat(sizes)


def _match_bucket(lot: pa.Table) -> pa.Table:
    """Pair every hit whose phrase appears in an earlier document with the first occurrence of that phrase.

    That occurrence represents all earlier ones unless the phrase is ambiguous: it occurs at least three times, not
    always in the same surroundings. Each hit is then also paired with the first in its surroundings, possibly itself.
    """
    hits, _ = _unpack_with_counts(lot["records"], _HIT_DTYPE)
    hits = hits.take(edited.find_duplicate_hashes(hits["phrase"])[0])
    hits = hits.take(np.lexsort((hits["surroundings"], hits["phrase"])))
    starts, sizes = edited.find_group_ranges(hits["phrase"])
    first = _find_first_occurrences(hits, starts, sizes)
    first_in_context = _find_first_occurrences(
        hits, *edited.find_group_ranges(hits["phrase"], hits["surroundings"])
    )
    is_duplicate = np.logical_or(
        *(hits[name][first] != hits[name] for name in KEY_COLUMNS)
    )
    is_ambiguous = np.repeat(
        (sizes > 2) & _has_multiple_values(hits["surroundings"], sizes), sizes
    ) & ~(is_duplicate & (first_in_context == first))
    target_indices = np.append(
        np.flatnonzero(is_duplicate), np.flatnonzero(is_ambiguous)
    )
    source_indices = np.append(first[is_duplicate], first_in_context[is_ambiguous])
    columns = [
        hits[name][indices]
        for indices in (target_indices, source_indices)
        for name in (*KEY_COLUMNS, "start")
    ]
    return pa.table(
        columns, [*KEY_COLUMNS, "start", *_SOURCE_KEY_COLUMNS, "source_start"]
    )


def _shuffle_and_match(
    df: DataFrame, extract_hits: Callable, n_hits: int, length: int, work_dir: Location
) -> DataFrame:
    """Bucket about ``n_hits`` hits of ``length`` words by phrase hash and run `_match_bucket` on each bucket."""
    n_buckets = n_hits // _HITS_PER_LOT + 1

    def bucket_hits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_by_bucket(hits, _compute_bucket_ids(hits["phrase"], n_buckets))
            for hits in extract_hits(batches)
        )

    schema = "id long, digest long, start int, source_id long, source_digest long, source_start int"
    matched = (
        df.mapInArrow(bucket_hits, "lot long, records binary")
        .groupBy("lot")
        .applyInArrow(_match_bucket, schema)
    )
    return stage(matched, work_dir).withColumn("length", lit(length))


def _find_exact_matches(
    hashed_docs: DataFrame, n_words: int, min_words: int, work_dir: Location
) -> DataFrame:
    """Find matches that locate every duplicated window, regardless of which document contains it first.

    Only ambiguous cores need their windows matched, and only in surroundings that no earlier document has, so
    exact copies add no windows. See `alignment.select_seeds` and `_match_bucket` for these terms.
    """
    n_cores = 2 * n_words // (alignment.SEED_WINDOW + 1)
    core_matches = _shuffle_and_match(
        hashed_docs.select(*KEY_COLUMNS, "cores"),
        _iter_core_hits,
        n_cores,
        min_words - alignment.MAX_SEED_OFFSET,
        work_dir,
    )
    ambiguous_seeds = stage(
        core_matches.where(f"NOT {_NON_SELF_MATCH_FILTER}")
        .groupBy(KEY_COLUMNS)
        .agg(collect_list("start").alias("seeds")),
        work_dir,
    )
    n_windows = (
        ambiguous_seeds.agg(F.sum(F.size("seeds"))).first()[0] or 0
    ) * alignment.SEED_WINDOW
    candidate_docs = hashed_docs.select(*KEY_COLUMNS, "words").join(
        estimate_size(ambiguous_seeds).join_side(), KEY_COLUMNS
    )
    window_matches = _shuffle_and_match(
        candidate_docs,
        partial(_iter_window_hits, min_words),
        n_windows,
        min_words,
        work_dir,
    )
    return core_matches.where(_NON_SELF_MATCH_FILTER).unionByName(window_matches)


def _bucket_seed_occurrences(
    lots: int, waves: int, wave: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack one pass's 5-mers by block and bucket. ``mark`` is the high 32 hash bits, then the previous word's hash."""
    for batch in batches:
        for block_start, size in zip(
            *edited.find_group_ranges(batch["block"].to_numpy()), strict=True
        ):
            block = batch.slice(block_start, size)
            words, offsets, sizes = edited.pad_word_hashes(
                *_unpack_with_counts(block["words"], _WORD_DTYPE), 1
            )
            # Use the digest as a sentinel, so that each text is preceded by a different value.
            words[offsets - 1] = block["digest"].to_numpy().astype(np.uint32)
            hashes = alignment.hash_seeds(words)
            bucket_ids = _compute_bucket_ids(hashes, lots * waves)
            in_pass = bucket_ids // lots == wave
            boundary_positions = np.subtract.outer(
                np.append(0, offsets + sizes), np.arange(alignment.SEED_WORDS)
            )
            in_pass.put(boundary_positions, False, mode="clip")
            positions = np.flatnonzero(in_pass)
            doc_indices = np.arange(size).repeat(
                np.diff(np.searchsorted(positions, offsets), append=len(positions))
            )
            bucket_ids = bucket_ids[positions]
            records = np.empty(len(positions), _OCCURRENCE_DTYPE)
            records["mark"] = hashes[positions] >> 32 << 32 | words[positions - 1]
            records["row"], records["start"] = (
                block["row"].to_numpy()[doc_indices],
                positions - offsets[doc_indices],
            )
            bucketed = _pack_by_bucket(records, bucket_ids)
            yield bucketed.add_column(
                1, "block", pa.repeat(block["block"][0], bucketed.num_rows)
            )


def _forks(partition_size: int, lot: pa.Table) -> pa.Table:
    """Find branch points: 5-mers shared across documents after different words. Every shared run starts at one."""
    records, parent_indices = _unpack_with_parent_indices(
        lot["records"], _OCCURRENCE_DTYPE
    )
    blocks, block_indices = np.unique(lot["block"].to_numpy(), return_inverse=True)
    order, seeds = edited.find_duplicate_hashes(records["mark"] >> 32 << 32)
    starts, sizes = edited.find_group_ranges(seeds)
    is_branching = _has_multiple_values(records["mark"][order], sizes)
    order = order[edited.expand_ranges(starts[is_branching], sizes[is_branching])]
    sizes = sizes[is_branching]
    in_multiple_docs = _has_multiple_values(
        block_indices[parent_indices[order]] << 32 | records["row"][order], sizes
    )
    partition_counts = np.zeros(len(records), np.int32)
    partition_counts[order] = np.repeat(
        np.ceil(sizes / partition_size) * in_multiple_docs, sizes
    )
    selected = np.flatnonzero(partition_counts > 0)
    branch_points = np.empty(len(selected), _BRANCH_POINT_DTYPE)
    branch_points["row"], branch_points["start"], branch_points["parts"] = (
        records["row"][selected],
        records["start"][selected],
        partition_counts[selected],
    )
    starts, context_counts = edited.find_group_ranges(parent_indices[selected])
    block_ids = blocks[block_indices[parent_indices[selected[starts]]]]
    return pa.table(
        {
            "block": block_ids,
            "forks": _pack_records(branch_points, starts),
            "contexts": context_counts,
        }
    )


def _attach_branch_points(block: pa.Table, found: pa.Table) -> pa.Table:
    """Attach the branch points in ``found`` to their documents in ``block``."""
    branch_points, _ = _unpack_with_parent_indices(found["forks"], _BRANCH_POINT_DTYPE)
    branch_points = branch_points.take(
        np.argsort(branch_points["row"].astype(np.int64) << 32 | branch_points["start"])
    )
    block = block.sort_by("row")
    starts = np.searchsorted(branch_points["row"], block["row"].to_numpy())
    return block.select([*KEY_COLUMNS, "words"]).append_column(
        "forks", _pack_records(branch_points, starts)
    )


def _extract_contexts(
    margin: int, waves: int, wave: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each distinct context around a document's branch points, with all its ``starts`` in that document.

    Each 5-mer belongs to one pass. Contexts seen in an earlier document of the chunk are skipped as exact duplicates.
    """
    width = 2 * margin + alignment.SEED_WORDS
    for chunk in iter_chunks(batches, CHUNK_BYTES // 2, "words"):
        words, offsets, _ = edited.pad_word_hashes(
            *_unpack_with_counts(chunk["words"], _WORD_DTYPE), margin
        )
        branch_points, doc_indices = _unpack_with_parent_indices(
            chunk["forks"], _BRANCH_POINT_DTYPE
        )
        positions = offsets[doc_indices] + branch_points["start"]
        seeds = alignment.hash_ngrams_at(words, positions, alignment.SEED_WORDS).view(
            np.int64
        )
        pass_indices = np.flatnonzero(seeds % waves == wave)
        branch_points, doc_indices, positions, seeds = (
            column.take(pass_indices)
            for column in (branch_points, doc_indices, positions, seeds)
        )
        starts = branch_points["start"]
        context_hashes = alignment.hash_ngrams_at(words, positions - margin, width)
        order = np.lexsort((starts, context_hashes, doc_indices))
        group_starts, _ = edited.find_group_ranges(
            doc_indices[order], context_hashes[order]
        )
        starts_by_context = pa.ListArray.from_arrays(
            np.append(group_starts, len(order)).astype(np.int32), starts[order]
        )
        distinct = _find_earliest_rows(
            chunk.select(KEY_COLUMNS).take(doc_indices[order[group_starts]]),
            context_hashes[order[group_starts]],
        )
        selected = order[group_starts[distinct]]
        columns = {
            **{name: chunk[name].take(doc_indices[selected]) for name in KEY_COLUMNS},
            "starts": starts_by_context.take(distinct),
            "parts": branch_points["parts"][selected],
            "seed": seeds[selected],
            "surroundings": context_hashes[selected].view(np.int64),
        }
        for batch_start in range(0, len(selected), _CONTEXTS_PER_LOT):
            contexts = sliding_window_view(words, width)[
                positions[selected[batch_start : batch_start + _CONTEXTS_PER_LOT]]
                - margin
            ]
            packed = _pack_records(contexts.ravel(), np.arange(0, contexts.size, width))
            yield pa.record_batch(columns).slice(
                batch_start, len(packed)
            ).append_column("context", packed)


def _find_earliest_rows(
    keys: pa.Table | pa.RecordBatch, surroundings: np.ndarray
) -> np.ndarray:
    """Return the index of the earliest row for each context hash in ``surroundings``, in document order."""
    order = np.lexsort(
        (surroundings.view(np.uint64), keys["digest"].to_numpy(), keys["id"].to_numpy())
    )
    return order[np.sort(np.unique(surroundings[order], return_index=True)[1])]


def _resolve_context_keys(lot: pa.Table, results: np.ndarray) -> pa.Table:
    """Replace the context indices in search ``results`` with document keys and start positions."""
    target_indices, source_indices, *match_columns = results.T.copy()
    locations = lot.select([*KEY_COLUMNS, "starts"])
    columns = [
        *locations.take(target_indices).columns,
        *locations.take(source_indices).columns,
        *(column.astype(np.int32) for column in match_columns),
    ]
    return pa.table(
        columns,
        [
            *KEY_COLUMNS,
            "starts",
            *_SOURCE_KEY_COLUMNS,
            "source_starts",
            *edited.MATCH_FIELDS,
        ],
    )


def _sourced(search: edited.FuzzyPassageSearch, lot: pa.Table) -> pa.Table:
    """Search a bucket's contexts for passages. Contexts seen in an earlier document are skipped as exact duplicates.

    In the second search, the ``asking`` column flags the query contexts. In the first, every context is a query, and
    the passages are followed by the distinct contexts of hot seeds, with the columns in `_HOT_SEED_FIELDS`.
    """
    distinct = _find_earliest_rows(lot, lot["surroundings"].to_numpy())
    contexts = _unpack_with_counts(lot["context"], _WORD_DTYPE)[0].reshape(
        lot.num_rows, -1
    )[distinct]
    lot = lot.drop_columns("context").take(distinct)
    doc_starts = np.repeat(*edited.find_group_ranges(lot["digest"].to_numpy()))
    if "asking" in lot.column_names:
        return _resolve_context_keys(
            lot, search.sources_of(lot["asking"].to_numpy(), contexts, doc_starts)
        )
    (matches, is_unresolved), hot_indices = search.sources(
        contexts, doc_starts
    ), np.flatnonzero(lot["crowded"].to_numpy())
    hot_contexts = {
        **{name: lot[name].take(hot_indices) for name in (*KEY_COLUMNS, "starts")},
        "seed": search.seeds(contexts)[hot_indices],
        "before": contexts[hot_indices, search.margin - 1].view(np.int32),
        "surroundings": lot["surroundings"].take(hot_indices),
        "context": _pack_records(
            contexts[hot_indices].ravel(),
            np.arange(len(hot_indices)) * contexts.shape[1],
        ),
        "asking": is_unresolved[hot_indices],
    }
    return pa.concat_tables(
        [_resolve_context_keys(lot, matches), pa.table(hot_contexts)],
        promote_options="default",
    ).combine_chunks()


def _count_passes(n_bytes: int, bytes_per_pass: int) -> int:
    return math.ceil(n_bytes / max(bytes_per_pass, MIN_WAVE_BYTES))


def _find_branch_points(
    hashed_docs: DataFrame, n_words: int, output_dir: Location
) -> tuple[DataFrame, int]:
    """Return each document's words and branch points, staged in ``output_dir``, and the maximum context count."""
    n_passes = _count_passes(
        n_words * _OCCURRENCE_DTYPE.itemsize, n_words * _OCCURRENCE_WAVE
    )
    partition_size = CONTEXTS_PER_PART
    n_buckets = math.ceil(n_words / n_passes / _WORDS_PER_BUCKET)
    blocks = hashed_docs.select(*KEY_COLUMNS, "block", "row", "words")

    def find_in_pass(wave: int) -> DataFrame:
        packed = blocks.mapInArrow(
            partial(_bucket_seed_occurrences, n_buckets, n_passes, wave),
            "lot long, block long, records binary",
        )
        schema = "block long, forks binary, contexts long"
        return packed.groupBy("lot").applyInArrow(
            lambda lot: _forks(partition_size, lot), schema
        )

    def attach_to_documents(wave: int, branch_points: DataFrame) -> DataFrame:
        grouped_docs, grouped_points = (
            df.where(f"pmod(block, {n_passes}) = {wave}").groupBy("block")
            for df in (blocks, branch_points)
        )
        return grouped_docs.cogroup(grouped_points).applyInArrow(
            _attach_branch_points, "id long, digest long, words binary, forks binary"
        )

    with work_folder(hashed_docs.sparkSession) as work_dir:
        branch_points = union_all(
            stage(find_in_pass(pass_index), work_dir) for pass_index in range(n_passes)
        )
        annotated_docs = union_all(
            stage(
                attach_to_documents(pass_index, branch_points.drop("contexts")),
                output_dir,
            )
            for pass_index in range(n_passes)
        )
        return annotated_docs, branch_points.agg(F.sum("contexts")).first()[0] or 1


def _count_context_passes(
    n_contexts: int, n_words: int, search: edited.FuzzyPassageSearch
) -> int:
    return _count_passes(
        n_contexts * 4 * (2 * search.margin + alignment.SEED_WORDS),
        n_words * _CONTEXT_WAVE,
    )


def _find_fuzzy_spans(
    annotated_docs: DataFrame,
    n_words: int,
    n_contexts: int,
    search: edited.FuzzyPassageSearch,
    output_dir: Location,
) -> DataFrame:
    """Find fuzzy matches around the runs that a document shares with earlier ones, and stage them in ``output_dir``."""
    n_passes = _count_context_passes(n_contexts, n_words, search)
    spans = []
    n_buckets = math.ceil(n_contexts / n_passes / _CONTEXTS_PER_LOT)
    for pass_index in range(n_passes):
        with work_folder(annotated_docs.sparkSession) as work_dir:
            results = stage(
                _search_contexts(
                    annotated_docs, search, n_buckets, n_passes, pass_index
                ),
                work_dir,
            )
            matches = results.where("seed IS NULL").drop(*_HOT_SEED_FIELDS)
            hot_contexts = results.where("seed IS NOT NULL").select(
                *KEY_COLUMNS, "starts", *_HOT_SEED_FIELDS
            )
            if hot_contexts.where("asking").count():
                matches = matches.unionByName(
                    _search_other_partitions(
                        _partition_hot_contexts(hot_contexts, work_dir),
                        n_words,
                        search,
                        work_dir,
                    )
                )
            spans.append(stage(_explode_spans(matches), output_dir))
    return union_all(spans)


def _search_contexts(
    annotated_docs: DataFrame,
    search: edited.FuzzyPassageSearch,
    lots: int,
    waves: int,
    wave: int,
) -> DataFrame:
    """Bucket one pass's contexts by seed and search each bucket. Hot seeds are salted by context hash to limit skew."""
    schema = "id long, digest long, starts array<int>, parts int, seed long, surroundings long, context binary"
    bucket_expr = f"pmod(xxhash64(seed, if(parts > 2, pmod(xxhash64(surroundings), parts), 0)), {lots}) AS lot"
    contexts = (
        annotated_docs.where("length(forks) > 0")
        .mapInArrow(partial(_extract_contexts, search.margin, waves, wave), schema)
        .selectExpr(
            bucket_expr,
            *KEY_COLUMNS,
            "starts",
            "surroundings",
            "context",
            "parts > 2 AS crowded",
        )
    )
    schema = ", ".join(
        [
            _SEARCH_RESULT_DDL,
            *(f"{name} {data_type}" for name, data_type in _HOT_SEED_FIELDS.items()),
        ]
    )
    return contexts.groupBy("lot").applyInArrow(
        lambda lot: _sourced(search, lot), schema
    )


def _partition_hot_contexts(hot_contexts: DataFrame, work_dir: Location) -> DataFrame:
    """Range-partition ``hot_contexts`` by seed and document, dropping those after each seed's last unresolved context.

    Contexts with the seed's most common preceding word (``usual``) need not be compared with each other, so they are
    partitioned separately.
    """
    prefix_stats = hot_contexts.groupBy("seed", "before").agg(
        expr("count(*) AS n"), expr("max(if(asking, id, NULL)) AS last")
    )
    seed_stats = prefix_stats.groupBy("seed").agg(
        expr("max_by(before, n) AS usual"), expr("max(last) AS last")
    )
    candidates = hot_contexts.join(
        estimate_size(stage(seed_stats, work_dir)).join_side(), "seed"
    ).where("id <= last")
    candidates = candidates.selectExpr(
        *KEY_COLUMNS,
        "starts",
        "seed",
        "surroundings",
        "context",
        "asking",
        "before = usual AS usual",
    )
    partitioned = candidates.repartitionByRange(
        math.ceil(candidates.count() / CONTEXTS_PER_PART), "seed", "usual", *KEY_COLUMNS
    )
    return stage(partitioned.withColumn("part", spark_partition_id()), work_dir)


def _search_other_partitions(
    hot_contexts: DataFrame,
    n_words: int,
    search: edited.FuzzyPassageSearch,
    work_dir: Location,
) -> DataFrame:
    """Find passages for the hot-seed contexts that had no source in their own bucket.

    Each is sent as a query to every partition with an earlier candidate. A partition's queries are split into
    shards (``shift``) of about its own size, and the partition is replicated once per shard.
    """
    min_ids = hot_contexts.groupBy("seed", "part").agg(
        expr("min(id) AS first"), expr("min(if(usual, NULL, id)) AS rare")
    )
    queries = (
        hot_contexts.where("asking")
        .drop("part")
        .join(estimate_size(stage(min_ids, work_dir)).join_side(), "seed")
    )
    queries = queries.where("id >= if(usual, rare, first)")
    shard_counts = stage(
        queries.groupBy("part").agg(
            expr(f"ceil(count(*) / {CONTEXTS_PER_PART}) AS shifts")
        ),
        work_dir,
    )
    n_shards = shard_counts.agg(F.sum("shifts")).first()[0] or 1
    shard_counts = estimate_size(shard_counts).join_side()
    shared_columns = ["part", *KEY_COLUMNS, "starts", "surroundings", "context"]
    sharded_queries = queries.join(shard_counts, "part").selectExpr(
        *shared_columns, "asking", "pmod(xxhash64(surroundings), shifts) AS shift"
    )
    candidates = hot_contexts.join(shard_counts, "part")
    candidates = candidates.selectExpr(
        *shared_columns, "false AS asking", "explode(sequence(0L, shifts - 1)) AS shift"
    )
    # Halve the pass size, since the staged hot contexts also take up disk space.
    n_passes = _count_context_passes(
        2 * n_shards * CONTEXTS_PER_PART, n_words // 2, search
    )

    def search_shard(lot: pa.Table) -> pa.Table:
        # A context that queries its own partition appears twice, and deduplication must keep the query row.
        return _sourced(search, lot.sort_by([("asking", "descending")]))

    def run_pass(wave: int) -> DataFrame:
        pass_contexts = sharded_queries.unionByName(candidates).where(
            f"(part + shift) % {n_passes} = {wave}"
        )
        return pass_contexts.groupBy("part", "shift").applyInArrow(
            search_shard, _SEARCH_RESULT_DDL
        )

    matches = union_all(
        stage(run_pass(pass_index), work_dir) for pass_index in range(n_passes)
    )
    rank = row_number().over(
        Window.partitionBy(*KEY_COLUMNS, col("starts")[0]).orderBy(
            desc("run_end"), *_SOURCE_KEY_COLUMNS
        )
    )
    return matches.withColumn("rank", rank).where("rank = 1").drop("rank")


def _explode_spans(found: DataFrame) -> DataFrame:
    """Explode each context match into one span per occurrence of the context in the document, with absolute offsets."""
    target_exprs = (
        f"place + {name} AS {name}" for name in ("start", "end", "run_start", "run_end")
    )
    source_exprs = (
        f"source_starts[0] + {name} AS {name}"
        for name in ("source_start", "source_end")
    )
    return found.withColumn("place", explode("starts")).selectExpr(
        *KEY_COLUMNS,
        *_SOURCE_KEY_COLUMNS,
        *target_exprs,
        *source_exprs,
        "edits",
        "source_starts[0] + run_start AS source_run_start",
    )


def _build_chains(matches: DataFrame, min_words: int) -> DataFrame:
    """Return one row per chain, including single-match chains, with the range of source tiles around it."""

    def iter_packed_chains(
        found: list[alignment.Match],
    ) -> Iterator[tuple[bytes, int, int]]:
        for chain in alignment.chain_matches(found, 2 * min_words):
            first = max(chain[0][1] - min_words, 0)
            last = chain[-1][1] + chain[-1][2] + min_words
            yield b"".join(
                [struct.pack(_MATCH_FORMAT, *match) for match in chain]
            ), first // TILE_WORDS, last // TILE_WORDS

    @arrow_udf(from_arrow_type(_CHAINS_TYPE))
    def chain_matches_udf(flat_matches: pa.Array) -> pa.Array:
        triples = struct.iter_unpack(_MATCH_FORMAT, flat_matches.flatten().to_numpy())
        matches_by_pair = (
            list(islice(triples, size // 3))
            for size in flat_matches.value_lengths().to_numpy().tolist()
        )
        return pa.array(
            [
                list(iter_packed_chains(pair_matches))
                for pair_matches in matches_by_pair
            ],
            _CHAINS_TYPE,
        )

    # A document has only a few matches per word and partition, which bounds the size of these lists.
    flat_matches = flatten(
        collect_list(F.array("start", "source_start", "length"))
    ).alias("numbers")
    pairs = (
        matches.repartition(*KEY_COLUMNS)
        .groupBy(*KEY_COLUMNS, *_SOURCE_KEY_COLUMNS)
        .agg(flat_matches)
    )
    return pairs.select(
        *KEY_COLUMNS, *_SOURCE_KEY_COLUMNS, inline(chain_matches_udf("numbers"))
    )


@arrow_udf(from_arrow_type(pa.list_(pa.binary())))
def _extract_tiles(hashes: pa.Array, wanted: pa.Array) -> pa.Array:
    tiles = []
    for words, tile_indices in zip(
        _unpack_word_arrays(hashes), wanted.to_pylist(), strict=True
    ):
        tiles.append(
            [
                words[index * TILE_WORDS : (index + 1) * TILE_WORDS].tobytes()
                for index in tile_indices
            ]
        )
    return pa.array(tiles, pa.list_(pa.binary()))


def _build_alignment_inputs(
    texts: DataFrame, min_words: int, min_similarity: float
) -> DataFrame:
    """Return each matched document's ``chains``, the source ``tiles`` that they need, and its fuzzy ``spans``."""
    spark = texts.sparkSession
    schema = "id long, digest long, block long, row int, size long, words binary, cores binary"
    output_dir = new_scratch_folder(spark, "passages")
    with with_default_settings(spark, _SPARK_CONF), work_folder(spark) as work_dir:
        with work_folder(spark) as hash_dir:
            hashed_docs = stage(
                texts.mapInArrow(partial(_hash_documents, min_words), schema), hash_dir
            )
            n_words = hashed_docs.agg(F.sum("size")).first()[0] or 1
            exact_matches = _find_exact_matches(
                hashed_docs, n_words, min_words, work_dir
            )
            annotated_docs, n_contexts = _find_branch_points(
                hashed_docs, n_words, work_dir
            )
        spans = _find_fuzzy_spans(
            annotated_docs,
            n_words,
            n_contexts,
            edited.FuzzyPassageSearch(min_words, min_similarity),
            output_dir,
        )
        match_exprs = (
            "run_start AS start",
            "source_run_start AS source_start",
            "run_end - run_start AS length",
        )
        matches = exact_matches.unionByName(
            spans.selectExpr(*KEY_COLUMNS, *_SOURCE_KEY_COLUMNS, *match_exprs)
        )
        chains = stage(_build_chains(matches, min_words), output_dir)
        tile_refs = chains.select(
            *KEY_COLUMNS,
            *_SOURCE_KEY_COLUMNS,
            explode(sequence("first_tile", "last_tile")).alias("tile"),
        )
        # Deduplicate, since many chains of a repetitive document reference the same tiles.
        tile_refs = stage(tile_refs.distinct(), output_dir)
        tiles_by_source = estimate_size(
            stage(
                tile_refs.groupBy(*_SOURCE_KEY_COLUMNS).agg(
                    collect_set("tile").alias("tile")
                ),
                work_dir,
            )
        )
        sources = (
            annotated_docs.drop("forks")
            .toDF(*_SOURCE_KEY_COLUMNS, "words")
            .join(tiles_by_source.join_side(), _SOURCE_KEY_COLUMNS)
        )
        tiled_sources = sources.withColumn("words", _extract_tiles("words", "tile"))
        tiles = stage(
            tiled_sources.select(
                *_SOURCE_KEY_COLUMNS, inline(arrays_zip("tile", "words"))
            ),
            output_dir,
        )
    input_dfs = [
        chains.select(
            *KEY_COLUMNS,
            F.struct(*_SOURCE_KEY_COLUMNS, "matches", "first_tile", "last_tile").alias(
                "chain"
            ),
        ),
        tile_refs.join(tiles, [*_SOURCE_KEY_COLUMNS, "tile"]).select(
            *KEY_COLUMNS, F.struct("source_digest", "tile", "words").alias("tile")
        ),
        spans.select(*KEY_COLUMNS, F.struct(*_SPAN_FIELDS, "source_id").alias("span")),
    ]
    aggregations = (
        collect_list(name).alias(f"{name}s") for name in ("chain", "tile", "span")
    )
    return (
        union_all(input_dfs)
        .repartition(*KEY_COLUMNS)
        .groupBy(KEY_COLUMNS)
        .agg(*aggregations)
    )


def _iter_tuple_lists(lists: pa.Array) -> Iterator[list[tuple]]:
    """Yield each list of structs as tuples, treating null as empty. Converting by column is much faster than by row."""
    entries = zip(
        *(
            field.to_numpy(zero_copy_only=False).tolist()
            for field in lists.flatten().flatten()
        ),
        strict=True,
    )
    return (
        list(islice(entries, size))
        for size in lists.value_lengths().fill_null(0).to_pylist()
    )


def _align_chains(
    hashes: np.ndarray,
    chains: list[tuple],
    tiles: list[tuple],
    min_words: int,
    min_similarity: float,
) -> list[tuple]:
    target_words = array("I", hashes.astype(np.uint32).tobytes())
    words_by_tile = {(digest, index): words for digest, index, words in tiles}
    passages = set()
    for source_id, digest, packed, first_tile, last_tile in chains:
        source_words = array(
            "I",
            b"".join(
                [
                    words_by_tile[digest, index]
                    for index in range(first_tile, last_tile + 1)
                ]
            ),
        )
        offset = first_tile * TILE_WORDS
        matches = [
            (x, y - offset, length)
            for x, y, length in struct.iter_unpack(_MATCH_FORMAT, packed)
        ]
        for start, end, source_start, source_end, edits in alignment.align_chain(
            target_words, source_words, matches, min_words, min_similarity
        ):
            passages.add(
                (
                    start,
                    end,
                    source_start + offset,
                    source_end + offset,
                    edits,
                    source_id,
                )
            )
    return sorted(passages)


def _add_uncovered_spans(passages: list[tuple], spans: list[tuple]) -> list[tuple]:
    """Add spans that cover additional words, longest first. Chains miss them when edits are dense or near an end."""
    covered = bytearray(max((end for _, end, *_ in passages + spans), default=0))
    for start, end, *_ in passages:
        covered[start:end] = b"\1" * (end - start)
    added = []
    for start, end, *rest in sorted(spans, key=lambda span: (span[0] - span[1], span)):
        if covered.find(0, start, end) >= 0:
            covered[start:end] = b"\1" * (end - start)
            added.append((start, end, *rest))
    return sorted(passages + added)


def _remove_passages(
    text: bytes, passages: list[tuple]
) -> tuple[bytes, int, list[tuple]]:
    """Remove the words of the sorted ``passages`` from ``text``, along with their trailing whitespace."""
    text_bytes = np.frombuffer(b" " + text, np.uint8)
    is_space = (text_bytes == 0x20) | (text_bytes - 0x09 <= 0x0D - 0x09)
    offsets = np.append(np.flatnonzero(is_space[:-1] > is_space[1:]), len(text))
    segments = [text[: offsets[0]]]
    cursor = 0
    n_removed = 0
    for start, end, *_ in passages:
        if end > cursor:
            segments.append(text[offsets[cursor] : offsets[start]])
            cursor, n_removed = end, n_removed + end - max(start, cursor)
    output_passages = [
        (*span, None if source_id == NULL_ID else source_id)
        for *span, source_id in passages
    ]
    return b"".join([*segments, text[offsets[cursor] :]]), n_removed, output_passages


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, min_similarity: float = 0.8
) -> DataFrame:
    """Remove from each ``text`` the passages of ``min_words`` or more that also appear in a document with a smaller id.

    A passage may differ from its source by word edits, as long as one minus the edits per word is at least
    ``min_similarity``. Words are compared by hash, including case and punctuation. Every row is returned,
    with its remaining ``text``, the number of ``removed_words``, and its ``passages``: zero-based,
    end-exclusive word ranges in the document and in ``source_doc_id``. Passages may overlap.

    Every run of ``min_words`` words that appears exactly in an earlier document is removed. A fuzzy match begins
    and ends with a word of its source. One intact 5-mer is enough to find it, however many other documents contain
    that 5-mer, if it meets the length and similarity thresholds within ``min_words - 5`` words on each side of it.

    Null, empty and short texts are returned unchanged, and repetition within a single text is not removed. Long
    texts are searched in full. Null ids sort last, and ties on id are broken by a hash of the text. Among
    duplicate rows, one is processed like any document and the others are treated as full copies of it.
    Output columns overwrite existing columns of the same name, and empty input gives empty output.
    """
    if (
        min_words // 2 < alignment.SEED_WORDS + alignment.MAX_SEED_OFFSET
        or not 0.5 <= min_similarity <= 1
    ):
        raise ValueError(
            "min_words must be at least 40, and min_similarity between 0.5 and 1."
        )

    @arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_passages_udf(
        texts: pa.Array,
        original_ids: pa.Array,
        chains: pa.Array,
        tiles: pa.Array,
        spans: pa.Array,
    ) -> pa.Array:
        results = []
        batch = pa.record_batch({"text": texts})
        hashes = (
            words
            for chunk in iter_chunks([batch])
            for words in alignment.hash_words(chunk["text"])
        )
        columns = (
            to_utf8_bytes(texts),
            hashes,
            original_ids.to_pylist(),
            _iter_tuple_lists(chains),
            _iter_tuple_lists(tiles),
            _iter_tuple_lists(spans),
        )
        for text, words, original_id, doc_chains, doc_tiles, doc_spans in zip(
            *columns, strict=True
        ):
            if original_id is not None:
                size = len(text.split())
                passages = (
                    [(0, size, 0, size, 0, original_id)] if size >= min_words else []
                )
            else:
                passages = _add_uncovered_spans(
                    _align_chains(
                        words, doc_chains, doc_tiles, min_words, min_similarity
                    ),
                    doc_spans,
                )
            results.append(
                _remove_passages(text, passages) if passages else (None, 0, [])
            )
        return pa.array(results, _REMOVAL_RESULT_TYPE)

    rows = wrap_with_key(docs, "text")
    # Duplicate keys imply duplicate ids, so this step reads no text when all ids are unique.
    duplicate_ids = broadcast_if_small(
        rows.groupBy("id").count().where("count > 1").select("id")
    )
    numbered_rows = add_row_numbers(
        rows,
        rows.join(duplicate_ids, "id", "left_semi")
        .groupBy(KEY_COLUMNS)
        .count()
        .where("count > 1"),
    )
    alignment_inputs = _build_alignment_inputs(
        numbered_rows.where("turn = 1").select(*KEY_COLUMNS, "row.text"),
        min_words,
        min_similarity,
    )
    joined = numbered_rows.join(alignment_inputs, KEY_COLUMNS, "left").withColumn(
        "repeat_of", when(col("turn") > 1, col("id"))
    )
    candidate_text = when(isnotnull("chains") | isnotnull("repeat_of"), col("row.text"))
    return unwrap_rows(
        joined.select(
            "row",
            remove_passages_udf(
                candidate_text, "repeat_of", "chains", "tiles", "spans"
            ).alias("cut"),
        ),
        text=coalesce(col("cut.text").cast("string"), "row.text"),
        removed_words=col("cut.removed_words"),
        passages=col("cut.passages"),
    )
