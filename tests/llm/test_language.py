import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from flightlake.llm import language, queries
from tests.llm.made_up import (
    make_df,
    make_edge_case_documents,
    make_prose,
    with_clashing_columns,
)

LABELLED_SCHEMA = "lang string, text string"
TRAINING_TEXTS = {
    "aa": [make_prose(seed, 60, "abcdeé") for seed in range(4)],
    "zz": [make_prose(9, 200, "cdexyz"), "x"],
}


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    def extract_ngrams(sample: str):
        data = b"\n" * order + sample.encode()
        return [(data[i - order : i], data[i]) for i in range(order, len(data))]

    context_counts = defaultdict(Counter)
    for context, symbol in (
        ngram for sample in training_texts for ngram in extract_ngrams(sample)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][symbol] += 1
    bits = 0.0
    for context, symbol in extract_ngrams(text):
        excluded = set()
        for counts in filter(
            None, (context_counts[context[start:]] for start in range(order + 1))
        ):
            total = len(counts) + sum(
                n for candidate, n in counts.items() if candidate not in excluded
            )
            bits += math.log2(total / (counts.get(symbol) or len(counts)))
            if symbol in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def train(spark, **options) -> language.LanguageModel:
    rows = [(lang, text) for lang, texts in TRAINING_TEXTS.items() for text in texts]
    invalid_rows = [(None, "no label"), ("nn", None), ("ee", "")]
    return language.train_language_model(
        with_clashing_columns(make_df(spark, rows + invalid_rows, LABELLED_SCHEMA)),
        **options,
    )


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference_implementation(spark, monkeypatch, order):
    model = train(spark, order=order)
    monkeypatch.setattr(language, "CHUNK_BYTES", 100)
    texts = [make_prose(20, 90, "abcdexyz"), "", "unseen 漢字", TRAINING_TEXTS["aa"][0]]
    expected = [
        [
            reference_code_length(TRAINING_TEXTS[lang], text, order)
            for lang in TRAINING_TEXTS
        ]
        for text in texts
    ]
    np.testing.assert_allclose(
        model.code_lengths([text.encode() for text in texts]), expected
    )


@pytest.mark.parametrize("max_nodes", [60, 100_000])
def test_probabilities_sum_to_one_per_context_even_when_pruned(spark, max_nodes):
    trees = train(spark, max_nodes=max_nodes).trees.values()
    assert sum(len(depth.grams) for tree in trees for depth in tree.depths) <= max_nodes
    for context in (b"\n\n\n\n", b"cde ", b"????"):
        ngrams = int.from_bytes(context) << 8 | np.arange(256)
        assert [
            np.exp2(-tree.code_lengths(ngrams)).sum() for tree in trees
        ] == pytest.approx([1, 1])


def test_pruning_preserves_node_budget_of_rare_language(spark):
    rare_text = "xyz zyx yxz"
    docs = make_df(
        spark,
        [("large", f"{make_prose(0, 500)} " * 50), ("rare", rare_text)],
        LABELLED_SCHEMA,
    )
    model = language.train_language_model(docs, max_nodes=500)
    assert list(model.trees) == ["large", "rare"]
    assert (
        sum(len(depth.grams) for tree in model.trees.values() for depth in tree.depths)
        == 500
    )
    large_lang_bits, rare_lang_bits = model.code_lengths([b"zyx xyz"])[0]
    assert (
        large_lang_bits
        > rare_lang_bits
        == pytest.approx(reference_code_length([rare_text], "zyx xyz", 4))
    )


def test_large_model_retains_all_ngrams(spark):
    text = make_prose(0, 150_000, "".join(map(chr, range(48, 123))))
    model = language.train_language_model(
        make_df(spark, [("large", text)], LABELLED_SCHEMA)
    )
    depths = model.trees["large"].depths
    assert sum(len(depth.grams) for depth in depths) > 1_000_000
    assert [depth.counts.sum() for depth in depths] == [len(text)] * 5


def test_edge_case_rows_are_classified_or_marked_undetermined(spark):
    mostly_zz_text = (
        make_prose(5, 2_000, "abcdeé") + " " + make_prose(6, 500_000, "cdexyz")
    )
    rows = [
        *make_edge_case_documents(),
        (50, "12 + 34"),
        (51, make_prose(7, 30, "abcdeé")),
        (52, mostly_zz_text),
    ]
    predictions = language.identify_language(
        with_clashing_columns(make_df(spark, rows)), train(spark)
    ).collect()
    assert Counter((row.doc_id, row.text) for row in predictions) == Counter(rows)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert (
                row.lang_pred
                == {51: "aa", 52: "zz"}.get(row.doc_id, row.lang_pred)
                in TRAINING_TEXTS
            )
            assert 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.bits_per_byte) == ("und", 0, None)


def test_language_ties_are_broken_alphabetically(spark):
    docs = make_df(spark, [("b", "same text"), ("a", "same text")], LABELLED_SCHEMA)
    predictions = language.identify_language(docs, language.train_language_model(docs))
    assert predictions.select("lang_pred", "score").collect() == [("a", 0.5)] * 2


def test_empty_training_set_predicts_undetermined(spark):
    model = language.train_language_model(make_df(spark, [], LABELLED_SCHEMA))
    assert (
        language.identify_language(make_df(spark, [(1, "text")]), model)
        .first()
        .lang_pred
        == "und"
    )
    assert language.identify_language(make_df(spark, []), train(spark)).collect() == []


def test_held_out_accuracy(spark, data_dir):
    predictions = queries.language_predictions(spark, data_dir).join(
        queries.read_table(spark, data_dir), "doc_id"
    )
    n_rows, accuracy = (
        predictions.filter("held_out")
        .selectExpr("count(*)", "avg(int(lang = lang_pred))")
        .first()
    )
    assert n_rows > 200 and accuracy > 0.95
