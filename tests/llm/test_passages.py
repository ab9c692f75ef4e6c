import random
from collections import Counter

import numpy as np
import pytest

from flightlake.llm import alignment, passages, queries
from flightlake.llm.edited import FuzzyPassageSearch
from flightlake.llm.rows import KEY_COLUMNS, wrap_with_key
from tests.llm.made_up import (
    make_df,
    make_edge_case_documents,
    make_prose,
    split_words,
    with_clashing_columns,
)


def edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def collect_cleaned_documents(spark, texts: list[str]) -> list:
    return (
        passages.remove_repeated_passages(make_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )


@pytest.mark.parametrize("seed", range(20))
def test_first_chain_score_matches_quadratic_search(seed):
    rng = random.Random(seed)
    matches = sorted({(rng.randrange(400), rng.randrange(400), 5) for _ in range(80)})
    scores = {}
    for x, y, _ in matches:
        candidates = (
            score - alignment.GAP_COST * (x - a + y - b)
            for (a, b), score in scores.items()
            if a < x and b < y
        )
        scores[x, y] = alignment.SEED_WINDOW + max([0, *candidates])
    chains = list(alignment.chain_matches(matches, max_step=1_000))
    total_gap = sum(chains[0][-1]) - sum(chains[0][0])
    assert len(
        chains[0]
    ) * alignment.SEED_WINDOW - alignment.GAP_COST * total_gap == max(scores.values())
    assert sorted(match for chain in chains for match in chain) == matches


def test_removes_fifty_word_passage_but_keeps_forty_nine(spark):
    texts, expected = [], []
    for seed in range(0, 600, 5):
        shared = make_prose(seed, 50 - seed % 2)
        filler = [make_prose(seed + part, seed * part % 23) for part in (1, 2, 3, 4)]
        texts += [
            f"{filler[0]} {shared}\n{filler[1]}",
            f"{filler[2]}\t{shared}  {filler[3]}",
        ]
        expected += [texts[-2], texts[-1] if seed % 2 else f"{filler[2]}\t{filler[3]}"]
    assert [row.text for row in collect_cleaned_documents(spark, texts)] == expected


def test_edited_passage_is_aligned_with_source(spark):
    shared = make_prose(0, 400).split()
    # Synthetic edits: substituted words, a deleted word and an inserted phrase.
    edited = [
        f"other{pos}" if pos % 25 == 12 else word
        for pos, word in enumerate(shared)
        if pos != 130
    ]
    edited[250:250] = make_prose(1, 10).split()
    heavily_edited = [
        f"other{pos}" if pos % 9 > 5 else word for pos, word in enumerate(shared)
    ]
    versions = enumerate([shared, edited, heavily_edited], 2)
    texts = [
        f"{make_prose(seed, 70)} {' '.join(words)} {make_prose(-seed - 9, 30)}"
        for seed, words in versions
    ]
    source, similar, dissimilar = collect_cleaned_documents(spark, texts)
    assert source.passages == dissimilar.passages == []
    assert similar.passages == [
        (70, 70 + len(edited), 70, 470, edit_distance(shared, edited), 0)
    ]
    assert (similar.removed_words, similar.text) == (
        len(edited),
        f"{make_prose(3, 70)} {make_prose(-12, 30)}",
    )


def make_near_duplicate_pair(
    seed: int, size: int, n_edits: int, even: bool
) -> list[str]:
    """Build a synthetic source and copy that share a passage, differing by ``n_edits`` edits.

    In the copy, the passage starts at word 30 and is ``size`` words long.
    """
    rng = random.Random(seed)
    copy = make_prose(5 * seed, size).split()
    evenly_spaced = [size * (i + 1) // (n_edits + 1) for i in range(n_edits)]
    source = list(copy)
    for pos in evenly_spaced if even else rng.sample(range(1, size - 1), n_edits):
        source[pos] = (
            "other" if even else rng.choice(["other", "", f"other {copy[pos]}"])
        )
    versions = zip((5 * seed + 1, 5 * seed + 3), (source, copy), strict=True)
    return [
        " ".join([make_prose(filler_seed, 30), *words, make_prose(filler_seed + 1, 30)])
        for filler_seed, words in versions
    ]


@pytest.mark.parametrize("even", [True, False])
def test_short_edited_passages_are_found_if_one_seed_is_intact(spark, even):
    cases = [
        (size, size * edit_pct // 100)
        for size in (50, 60, 80, 100)
        for edit_pct in (5, 8, 12, 15, 18, 20)
    ] * 10
    texts = [
        text
        for seed, case in enumerate(cases)
        for text in make_near_duplicate_pair(seed, *case, even)
    ]
    rows = collect_cleaned_documents(spark, texts)
    words = [text.split() for text in texts]
    seeds = [
        {tuple(doc_words[start : start + 5]) for start in range(len(doc_words) - 4)}
        for doc_words in words
    ]
    for doc_id, (size, _) in zip(range(1, len(texts), 2), cases, strict=True):
        assert rows[doc_id - 1].passages == []
        if seeds[doc_id] & seeds[doc_id - 1]:
            assert 50 <= rows[doc_id].removed_words <= size
        for start, end, source_start, source_end, edits, source_id in rows[
            doc_id
        ].passages:
            target = words[doc_id][start:end]
            source = words[source_id][source_start:source_end]
            assert (
                len(target) >= 50
                and edit_distance(target, source)
                <= edits
                <= max(len(target), len(source)) // 5
            )


def test_waves_bound_shuffle_size_without_changing_results(spark, monkeypatch):
    texts = [
        text
        for seed in range(12)
        for text in make_near_duplicate_pair(seed, 60, 9, even=True)
    ]
    texts += [
        f"{make_prose(seed, 1_000)} five words that many share {make_prose(seed + 50, 99)}"
        for seed in range(100, 130)
    ]
    baseline = collect_cleaned_documents(spark, texts)
    n_words = sum(len(text.split()) for text in texts)
    assert [row.removed_words for row in baseline] == [0, 60] * 12 + [0] * 30
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    bytes_received = spark.sparkContext.accumulator(0)
    waves = []
    original_stage = passages.stage

    def track_input_bytes(func):
        return lambda setting, batch: bytes_received.add(batch.nbytes) or func(
            setting, batch
        )

    def stage_spy(df, folder):
        bytes_before = bytes_received.value
        staged_df = original_stage(df, folder)
        if bytes_received.value > bytes_before:
            waves.append(
                (bytes_received.value - bytes_before, spark.conf.get(cleanup_key))
            )
        return staged_df

    monkeypatch.setattr(passages, "MIN_WAVE_BYTES", 1, raising=False)
    monkeypatch.setattr(passages, "CONTEXTS_PER_PART", 2)
    monkeypatch.setattr(passages, "stage", stage_spy)
    for name in ("_forks", "_sourced"):
        monkeypatch.setattr(passages, name, track_input_bytes(getattr(passages, name)))
    assert collect_cleaned_documents(spark, texts) == baseline
    assert max(size for size, _ in waves) < 12 * n_words
    assert len(waves) > 4 and {cleanup_enabled for _, cleanup_enabled in waves} == {
        "true"
    }
    assert spark.conf.get(cleanup_key, None) is None


def test_shared_passage_is_kept_only_in_first_document(spark):
    shared = make_prose(0, 70)
    rows = collect_cleaned_documents(
        spark,
        [
            shared,
            *(
                f"{make_prose(seed, 9)} {shared} between{seed} {shared}"
                for seed in range(1, 399)
            ),
        ],
    )
    assert [row.removed_words for row in rows] == [0] + [140] * 398
    assert {passage.source_doc_id for row in rows for passage in row.passages} == {0}


def test_finds_passage_despite_fragments_in_earlier_documents(spark):
    shared = make_prose(0, 70).split()
    fragments = [
        " ".join([make_prose(start + 1, 20), *shared[start : start + 25]])
        for start in range(46)
    ]
    rows = collect_cleaned_documents(
        spark, [*fragments, " ".join(shared), " ".join(shared)]
    )
    assert [row.removed_words for row in rows] == [0] * 47 + [70]


@pytest.mark.parametrize("per_part", [20_000, 16])
def test_finds_edited_passage_despite_fragments_in_earlier_documents(
    spark, monkeypatch, per_part
):
    monkeypatch.setattr(passages, "CONTEXTS_PER_PART", per_part, raising=False)
    texts, expected = [], []
    # Synthetic edits. The edited copy has longer exact matches with its own fragments than with its source.
    for seed, edit_positions, from_copy, n_fragments in (
        (0, (20, 45), False, 46),
        (1_000, range(4, 70, 7), True, 460),
    ):
        shared = make_prose(seed, 70).split()
        copy = [
            f"other{pos}" if pos in edit_positions else word
            for pos, word in enumerate(shared)
        ]
        for i in range(n_fragments):
            texts.append(
                " ".join(
                    [
                        make_prose(seed + i + 1, 20),
                        *(copy if from_copy else shared)[i % 46 :][:25],
                    ]
                )
            )
        texts += [" ".join(shared), " ".join(copy)]
        expected += [0] * (n_fragments + 1) + [70]
    assert [
        row.removed_words for row in collect_cleaned_documents(spark, texts)
    ] == expected


def test_resolved_contexts_of_hot_seed_are_not_replicated_across_partitions(
    spark, monkeypatch
):
    texts = [
        f"{make_prose(seed, 20)} {'on and ' * 70}{make_prose(seed + 500, 20)}"
        for seed in range(1, 41)
    ]
    baseline = collect_cleaned_documents(spark, texts)
    n_occurrences = len(texts) * 136
    rows_received = spark.sparkContext.accumulator(0)
    original_func = passages._sourced
    monkeypatch.setattr(passages, "CONTEXTS_PER_PART", 200)
    monkeypatch.setattr(
        passages,
        "_sourced",
        lambda search, batch: rows_received.add(batch.num_rows)
        or original_func(search, batch),
    )
    assert [row.text for row in collect_cleaned_documents(spark, texts)] == [
        row.text for row in baseline
    ]
    assert [row.removed_words for row in baseline] == [0] + [140] * 39
    assert 0 < rows_received.value < 2 * n_occurrences


def test_passage_with_only_a_hot_seed_is_found_across_partitions(spark, monkeypatch):
    texts = [
        f"{make_prose(seed, 40)} five words that many share {make_prose(seed + 500, 40)}"
        for seed in range(1, 121)
    ]
    # Synthetic edits: replace every fifth word, except within the shared phrase.
    edit_positions = {*range(24, 40, 5), *range(45, 66, 5)}
    for i, words in enumerate(map(str.split, texts[:120:6])):
        texts.append(
            " ".join(
                f"other{i}" if pos in edit_positions else words[pos]
                for pos in range(20, 70)
            )
        )
    monkeypatch.setattr(passages, "CONTEXTS_PER_PART", 16)
    monkeypatch.setattr(passages, "_CONTEXTS_PER_LOT", 2)
    rows = collect_cleaned_documents(spark, texts)
    assert [row.passages for row in rows] == [[]] * 120 + [
        [(0, 50, 20, 70, 9, source_id)] for source_id in range(0, 120, 6)
    ]


def test_long_shared_line_does_not_trigger_all_pairs_comparison(monkeypatch):
    # Synthetic word hashes. All contexts share the same 35 words, starting at their 5-mer.
    contexts = np.random.default_rng(0).integers(1, 1 << 32, (400, 121), np.uint32)
    contexts[:, 58:93] = contexts[0, 58:93]
    comparison_counts = []
    original_share_words = FuzzyPassageSearch._share_words

    def share_words_spy(search, targets, sources):
        comparison_counts.append(len(targets))
        return original_share_words(search, targets, sources)

    monkeypatch.setattr(FuzzyPassageSearch, "_share_words", share_words_spy)
    FuzzyPassageSearch(50, 0.8).sources(contexts, np.arange(len(contexts)))
    assert sum(comparison_counts) < 2 * len(contexts)


@pytest.mark.parametrize(
    ("min_words", "min_similarity"), [(50, 0.8), (40, 0.9), (50, 1.0), (44, 0.55)]
)
def test_filtered_search_matches_all_pairs_alignment(min_words, min_similarity):
    search = FuzzyPassageSearch(min_words, min_similarity)
    rng = random.Random(min_words)

    def make_edited_side(original: list[int], edit_rate: float) -> list[int]:
        """Randomly substitute, delete and insert word hashes, possibly truncate, then zero-pad to the margin."""
        words = []
        for word in original:
            random_word = rng.randrange(1, 1 << 32)
            words += (
                rng.choice([[random_word], [], [random_word, word]])
                if rng.random() < edit_rate
                else [word]
            )
        return (words[: rng.choice([12, 30, 200])] + [0] * search.margin)[
            : search.margin
        ]

    originals = [
        [[rng.randrange(1, 1 << 32) for _ in range(99)] for _ in range(2)]
        for _ in range(50)
    ]
    versions = [
        (*rng.choice(originals), rng.uniform(-0.1, 1.2 - min_similarity))
        for _ in range(160)
    ]
    rows = [
        [
            *make_edited_side(left, rate)[::-1],
            1,
            2,
            3,
            4,
            5,
            *make_edited_side(right, rate),
        ]
        for left, right, rate in versions
    ]
    contexts = np.array(rows, np.uint32)
    doc_ids = np.arange(len(rows))
    contexts[:, search.margin - 1] = doc_ids + 6
    sides, (target_idx, source_idx) = search._sides(contexts), np.tril_indices(
        len(rows), -1
    )
    is_match, *alignment_columns = search._align(sides[target_idx], sides[source_idx])
    all_matches = np.column_stack([target_idx, source_idx, *alignment_columns])[
        is_match
    ].tolist()
    best_matches = {
        row[0]: row for row in sorted(all_matches, key=lambda row: (row[-1], -row[1]))
    }
    assert best_matches and search.sources_of(
        doc_ids >= 0, contexts, doc_ids
    ).tolist() == sorted(best_matches.values())


def test_finds_minimum_length_passage_despite_earlier_near_misses(spark):
    texts = []
    for seed in range(0, 400, 10):
        shared = make_prose(seed, 50).split()
        for i, words in enumerate([shared[:-1], shared[1:], shared, shared], 1):
            texts.append(
                " ".join(
                    [make_prose(seed + i, 20), *words, make_prose(seed + i + 4, 20)]
                )
            )
    assert [row.removed_words for row in collect_cleaned_documents(spark, texts)] == [
        0,
        0,
        0,
        50,
    ] * 40


@pytest.mark.parametrize("min_similarity", [0.8, 1.0])
def test_overlapping_excerpts_match_brute_force_window_search(spark, min_similarity):
    rng = random.Random(7)
    originals = [make_prose(seed, 150).split() for seed in range(25)]
    originals += [
        make_prose(100 + period, period).split() * (150 // period)
        for period in range(1, 20)
    ]

    def sample_excerpt() -> list[str]:
        start = rng.randrange(80)
        return rng.choice(originals)[
            start : start + rng.choice([30, 45, 49, 50, 51, 55, 64, 120])
        ]

    texts = [
        [word for _ in range(rng.randint(1, 3)) for word in sample_excerpt()]
        for _ in range(600)
    ]
    docs_df = make_df(spark, enumerate(map(" ".join, texts)))
    rows = (
        passages.remove_repeated_passages(docs_df, min_similarity=min_similarity)
        .orderBy("doc_id")
        .collect()
    )
    seen = set()
    for words, row in zip(texts, rows, strict=True):
        windows = [tuple(words[start : start + 50]) for start in range(len(words) - 49)]
        repeated = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(50)
        }
        removed = {
            pos for passage in row.passages for pos in range(passage.start, passage.end)
        }
        assert repeated == removed if min_similarity == 1 else repeated <= removed
        seen.update(windows)


def test_removes_passage_of_consecutively_repeated_phrase(spark):
    first, second = collect_cleaned_documents(
        spark, ["on and " * 300, f"{make_prose(0, 30)} {'on and ' * 5_000}"]
    )
    assert (first.removed_words, second.text) == (0, f"{make_prose(0, 30)} ")


def test_document_tiles_are_deduplicated_across_chains(spark):
    shared = make_prose(0, 100)
    texts = [
        shared,
        " ".join(f"{shared} {make_prose(seed, 9)}" for seed in range(1, 21)),
    ]
    docs_df = wrap_with_key(make_df(spark, enumerate(texts)), "text").select(
        *KEY_COLUMNS, "row.text"
    )
    (alignment_input,) = passages._build_alignment_inputs(docs_df, 50, 0.8).collect()
    assert len(alignment_input.chains) >= 20
    assert sorted(tile.tile for tile in alignment_input.tiles) == [0, 1, 2]


def test_exact_duplicates_are_found_regardless_of_batching(spark, monkeypatch):
    shared = make_prose(0, 50).split()
    versions = enumerate([shared[:-1], shared[1:], shared, shared, shared], 1)
    texts = [
        " ".join([make_prose(seed, 20), *words, make_prose(seed + 9, 20)])
        for seed, words in versions
    ]
    monkeypatch.setattr(passages, "_HITS_PER_LOT", 2, raising=False)
    assert [row.passages for row in collect_cleaned_documents(spark, texts)] == [
        []
    ] * 3 + [[(20, 70, 20, 70, 0, 2)]] * 2


def test_texts_shorter_than_core_or_window_are_unchanged(spark):
    texts = [make_prose(0, 30)] * 3 + [f"{make_prose(1, 47)} end{i}" for i in range(4)]
    assert [row.text for row in collect_cleaned_documents(spark, texts)] == texts


def test_exact_duplicate_is_not_compared_word_by_word():
    reads = []

    class ReadTrackingList(list):
        def __getitem__(self, index):
            reads.append(index)
            return super().__getitem__(index)

    # Synthetic word hashes: 1,000 shared hashes surrounded by unrelated ones.
    target, source = (
        [*range(base, base + 30), *range(1_000), *range(base + 30, base + 60)]
        for base in (2_000, 3_000)
    )
    assert alignment.align_chain(
        ReadTrackingList(target), source, [(500, 500, 35)], 50, 0.8
    ) == [(30, 1_030, 30, 1_030, 0)]
    assert len(reads) < 200


@pytest.mark.parametrize(
    ("min_similarity", "most"), [(0.5, 5), (0.6, 4), (0.75, 3), (0.8, 3), (0.9, 3)]
)
def test_alignment_tolerates_limited_consecutive_substitutions_in_both_directions(
    min_similarity, most
):
    for n_replaced in (most, most + 1):
        # Synthetic word hashes: three shared runs separated by substituted words.
        source = list(range(180 + 2 * n_replaced))
        target = [word if word % (60 + n_replaced) < 60 else -1 for word in source]
        start, end, edits = (
            (0, len(target), 2 * most)
            if n_replaced == most
            else (60 + n_replaced, 120 + n_replaced, 0)
        )
        actual = alignment.align_chain(
            target, source, [(90, 90, 5)], 50, min_similarity
        )
        assert actual == [(start, end, start, end, edits)]


@pytest.mark.parametrize(("added", "dropped"), [(19, 0), (0, 13)])
def test_search_aligns_passage_far_from_initial_diagonal(added, dropped):
    search = FuzzyPassageSearch(50, 0.8)
    # Synthetic word hashes. The left side is unchanged, and all edits on the right side are contiguous.
    left = range(1, 1 + search.margin)
    right = [*range(500, 500 + added), *range(100 + dropped, 200)][: search.margin]
    target, source = (
        np.array([[left, side]], np.uint32)
        for side in (right, range(100, 100 + search.margin))
    )
    edits, words_consumed = search._distances(target, source)
    assert (edits[0, 1, -1], words_consumed[0, 1, -1]) == (
        added + dropped,
        search.reach - added + dropped,
    )


def test_single_word_runs_match_regardless_of_length(spark):
    texts = [
        f"{f'a{n} ' * a_count}{f'b{n} ' * b_count}"
        for n in range(16)
        for a_count, b_count in ((90 + n, 70), (35, 35))
    ]
    assert [row.removed_words for row in collect_cleaned_documents(spark, texts)] == [
        0,
        70,
    ] * 16


def test_keeps_edge_case_rows_and_removes_only_duplicate_text(spark):
    rows = make_edge_case_documents()
    docs_df = with_clashing_columns(
        make_df(spark, [*rows, (None, make_prose(1, 40_000))])
    )
    result_df = passages.remove_repeated_passages(docs_df)
    assert result_df.columns == docs_df.columns
    expected = Counter([*set(rows), (11, ""), (None, "")])
    assert Counter((row.doc_id, row.text) for row in result_df.collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert collect_cleaned_documents(spark, []) == []


def test_finds_all_exact_duplicate_passages_in_dataset(spark, data_dir):
    passages_by_doc = {
        row.doc_id: row.passages
        for row in queries.repeated_passages(spark, data_dir).collect()
    }
    words_by_doc = {
        row.doc_id: split_words(row.text)
        for row in queries.read_table(spark, data_dir).collect()
    }
    seen = set()
    for doc_id, words in sorted(words_by_doc.items()):
        windows = [
            hash(tuple(words[start : start + 50])) for start in range(len(words) - 49)
        ]
        removed = {
            pos
            for passage in passages_by_doc[doc_id]
            for pos in range(passage.start, passage.end)
        }
        assert all(
            {start, start + 49} <= removed
            for start, window in enumerate(windows)
            if window in seen
        )
        seen.update(windows)
        for start, end, source_start, source_end, edits, source_id in passages_by_doc[
            doc_id
        ]:
            target = words[start:end]
            source = words_by_doc[source_id][source_start:source_end]
            assert source_id < doc_id and (
                target == source or edit_distance(target, source) <= edits
            )
