import math
import random
import time
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from flightlake.llm import packing, queries
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_df,
    make_edge_case_documents,
    make_prose,
    with_clashing_columns,
)


def reference_free_spaces(
    lengths: list[int], capacity: int, max_open_bins: int
) -> list[int]:
    free_spaces, selected_spaces = [], []
    for length in lengths:
        best_fit = min(
            (space for space in free_spaces if space >= length), default=capacity
        )
        if best_fit < capacity:
            free_spaces.remove(best_fit)
        elif len(free_spaces) == max_open_bins and length < capacity:
            free_spaces.remove(min(free_spaces))
        free_spaces += [best_fit - length] * (best_fit > length)
        selected_spaces.append(best_fit)
    return selected_spaces


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_open_bins_match_reference_best_fit(limit):
    lengths = random.Random(limit).choices(range(1, 41), k=2_000)
    bins = packing.OpenBins(40, limit)
    assert [40 - bins.place(length)[1] for length in lengths] == reference_free_spaces(
        lengths, 40, limit
    )
    assert bins.open == sum(map(len, bins.with_space.values())) <= limit


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_pieces_preserve_token_ids_and_are_packed_contiguously(spark, name, by_word):
    path = queries.resolve_tokenizer_path(name)
    rows = make_edge_case_documents(5_000)
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 7)
        expected.update(
            (doc_id, start // 64, start, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        )
    docs = with_clashing_columns(make_df(spark, rows))
    packed = packing.pack_documents(
        docs, path, 7, capacity=64, open_bins=2, docs_per_shard=6, by_word=by_word
    )
    pieces = packed.orderBy("offset").collect()
    sequences = defaultdict(list)
    assert (
        Counter(
            (*piece[:3], tuple(np.frombuffer(piece.ids, "<u4"))) for piece in pieces
        )
        == expected
    )
    for piece in pieces:
        sequences[piece.sequence_id].append(piece)
    for sequence in packing.assemble_sequences(packed).collect():
        parts = sequences.pop(sequence.sequence_id)
        *offsets, total = accumulate((part.length for part in parts), initial=0)
        assert (sequence.offsets, sequence.ids) == (
            offsets,
            b"".join(part.ids for part in parts),
        ) and total <= 64
    assert not sequences


def test_ties_are_packed_deterministically_regardless_of_partitioning(spark):
    docs = make_df(
        spark, [(doc_id, make_prose(doc_id % 3, 10)) for doc_id in range(90)]
    )
    baseline, repartitioned = (
        sorted(queries.build_standard_packing(docs.repartition(n)).collect())
        for n in (1, 5)
    )
    assert baseline == repartitioned


def test_by_word_rejects_whitespace_preserving_tokenizer(spark):
    path = queries.resolve_tokenizer_path("byte_bpe_50k.json")
    with pytest.raises(PythonException, match="does not drop white space"):
        packing.pack_documents(
            make_df(spark, [(1, "a b")]), path, 1, by_word=True
        ).collect()


def test_empty_input_returns_no_pieces(spark):
    assert queries.build_standard_packing(make_df(spark, [])).collect() == []


def test_sequence_count_is_near_optimal_on_provided_dataset(spark, data_dir):
    pieces = queries.build_standard_packing(
        queries.read_table(spark, data_dir)
    ).collect()
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)
    min_sequences = math.ceil(
        sum(piece.length for piece in pieces) / queries.SEQUENCE_TOKENS
    )
    assert len({piece.sequence_id for piece in pieces}) <= 1.01 * min_sequences


def test_worker_caches_tokenizer_across_tasks_and_evicts_it_when_idle(monkeypatch):
    path = queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    batch = pa.record_batch({"doc_id": [1], "text": ["a b"]})
    packing._get_encoder.cache_clear()
    monkeypatch.setattr(packing, "IDLE_SECONDS", 1.0, raising=False)
    first, second = (
        list(packing._tokenize_and_split(path, True, 1, 8, [batch])) for _ in range(2)
    )
    assert first == second and packing._get_encoder.cache_info().hits == 1
    deadline = time.monotonic() + 10
    while packing._get_encoder.cache_info().currsize and time.monotonic() < deadline:
        time.sleep(0.1)
    assert packing._get_encoder.cache_info().currsize == 0


@pytest.fixture
def tokenized(monkeypatch):
    """Count how often each word is passed to the tokenizer, starting from an empty encoder cache."""
    counts = Counter()
    original = packing._Encoder._each
    monkeypatch.setattr(
        packing._Encoder,
        "_each",
        lambda self, words: counts.update(words) or original(self, words),
    )
    packing._get_encoder.cache_clear()
    yield counts
    packing._get_encoder.cache_clear()


def packed_ids(
    texts: pa.Array, rows_per_batch: int, by_word: bool = True
) -> list[bytes]:
    batches = pa.table({"doc_id": range(len(texts)), "text": texts}).to_batches(
        rows_per_batch
    )
    pieces = packing._tokenize_and_split(
        queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER),
        by_word,
        1,
        4096,
        batches,
    )
    return [ids for batch in pieces for ids in batch["ids"].to_pylist()]


def test_repeated_uncached_word_is_tokenized_once(tokenized):
    packed_ids(pa.array(["again " * 500]), 1)
    assert tokenized[b"again"] == 1


def test_full_word_cache_still_admits_new_words(tokenized, monkeypatch):
    monkeypatch.setattr(packing, "_CACHED_WORDS", 100)
    packed_ids(pa.array([make_prose(1, 300), *["latecomer"] * 20]), 1)
    assert tokenized[b"latecomer"] == 1


@pytest.mark.parametrize("cached_words", [1, 40, 10_000])
def test_token_ids_are_unaffected_by_cache_collisions_and_evictions(
    tokenized, monkeypatch, cached_words
):
    monkeypatch.setattr(packing, "_CACHED_WORDS", cached_words)
    texts = [
        *EDGE_CASE_TEXTS,
        "! ^ " + "long" * 20,
        *(make_prose(seed, 8, "ab") for seed in range(200)),
    ]
    # Synthetic byte sequences that are not valid UTF-8.
    invalid_utf8 = [b"cut \xe6\xbc", b"\xa2 \xff\x85 stray\xa0"]
    column = pa.array([*texts, *invalid_utf8] * 2, pa.binary()).view(pa.string())
    assert (
        packed_ids(column, 3)
        == packed_ids(column, 1)
        == packed_ids(column, 1_000, by_word=False)
    )
